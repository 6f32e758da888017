"""Build the report table and the purchase frequency table from the five raw tables."""
