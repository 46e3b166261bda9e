"""End-to-end plans: silver and gold layers, quality reports, table jobs, merges and the
daily refresh."""
