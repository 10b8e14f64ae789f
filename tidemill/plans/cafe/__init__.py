"""Clean cafe point-of-sale exports, imputing missing values from the menu and related columns."""
