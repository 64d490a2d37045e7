"""Column-level helpers and the small per-document markup reader."""
