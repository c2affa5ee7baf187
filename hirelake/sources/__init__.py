"""Warehouse sources and sinks: Parquet tables, landing files and databases."""
