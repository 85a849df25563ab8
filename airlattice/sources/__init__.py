"""I/O for input tables, stored tables, the history service and the snapshot."""
