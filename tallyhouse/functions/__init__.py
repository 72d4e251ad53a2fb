"""Column expressions that say how values are written in the feeds. None of them calls Python."""
