"""Column-expression helpers and the per-page HTML extraction helper."""
