"""I/O for input tables, daily CSV files, stored tables and scratch space."""
