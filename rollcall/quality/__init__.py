"""Data quality checks for warehouse constraints, raw records and employee data."""
