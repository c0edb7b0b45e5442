"""Generic DataFrame operators used by the jobs."""
