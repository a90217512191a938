"""I/O for biobank tables, CSV result files, stored tables and scratch space."""
