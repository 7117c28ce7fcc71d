"""Sources and sinks: star tables on Parquet and the versioned table store."""

from starmart.sources.star import Star, conform, read_star, read_table, table_path

__all__ = ["Star", "conform", "read_star", "read_table", "table_path"]
