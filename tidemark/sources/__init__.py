"""Sources: CSV files (fixed, ragged, optional), binary file scans and tar
archives read across the cluster."""
