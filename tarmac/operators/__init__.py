"""Table-to-table jobs on on-time data."""
