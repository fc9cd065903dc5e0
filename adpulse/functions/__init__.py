"""Column-level building blocks: the report window, metrics and value domains."""
