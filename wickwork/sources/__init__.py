"""I/O for input tables, candle CSV files, stored tables and scratch space."""
