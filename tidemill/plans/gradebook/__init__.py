"""Build the gradebook and student standings from class rosters and grades."""
