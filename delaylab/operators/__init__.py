"""Generic DataFrame operations. Column names are passed as arguments; nothing here is specific to flight data."""
