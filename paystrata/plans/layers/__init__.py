"""Jobs that combine archive and topic data."""
