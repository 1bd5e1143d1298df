"""DataFrame operators: pairing and diff reports, column shaping, data quality,
latest-row merges, chain resolution and weekly partitioned writes."""
