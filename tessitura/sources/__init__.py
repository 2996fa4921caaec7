"""Reading raw tables and writing tables, CSV and JSON."""
