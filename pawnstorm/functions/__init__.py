"""Column-level building blocks.  Every function takes and returns Columns."""
