"""Order feed pipeline: validate CSV files, publish orders as JSON and partition them by date."""
