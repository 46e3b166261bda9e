"""DataFrame operators: top-1 per key, record checks, enrichment, rollups and profiling."""
