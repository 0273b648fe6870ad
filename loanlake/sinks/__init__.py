"""Writers for partitioned Parquet, per-file datasets, warehouse tables and raw files."""
