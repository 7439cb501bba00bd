"""DataFrame-to-DataFrame building blocks: conform, enrich, score, rank, check."""
