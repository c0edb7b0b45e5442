"""Incremental versions of the counting jobs, fed by file streams."""
