"""Request planning: which points and periods to fetch from the history service."""
