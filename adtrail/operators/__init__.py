"""DataFrame operators: extraction, catalogue and lanes, cleaning, stop rules, dedup,
statistics, analytics, quality checks, similarity and models."""
