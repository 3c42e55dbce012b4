"""Column-level helpers: filters, percentile ranks and text parsing."""
