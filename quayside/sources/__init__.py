"""I/O for input tables, downloaded files, stored tables and scratch space."""
