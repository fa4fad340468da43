"""Data sources and sinks: Parquet directories, JSON deliveries and databases."""
