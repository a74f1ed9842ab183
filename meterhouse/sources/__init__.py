"""Storage I/O for monthly files, catalogs, stored tables and scratch space."""
