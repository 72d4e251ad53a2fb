"""Data profiling of the raw feeds, before any cleaning."""
