"""Storage layer: Parquet tables, relational databases and the cluster's shared scratch folder."""
