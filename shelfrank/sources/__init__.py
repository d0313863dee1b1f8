"""Input readers, and writers for output tables and CSV files."""
