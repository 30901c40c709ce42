"""Scans and sinks: Parquet tables, JSON Lines landing files and lake folders."""
from postlake.sources.lake import new_work_dir, read_lake_table, shared_dir
from postlake.sources.parquet import (
    append_or_create,
    overwrite_sorted,
    overwrite_table,
    read_partitioned,
    read_partitioned_or_empty,
    read_table,
    read_table_or_empty,
    write_daily_partitioned,
    write_posts_partitioned,
)
from postlake.sources.sql import sql_over_views

__all__ = [
    "append_or_create",
    "new_work_dir",
    "overwrite_sorted",
    "overwrite_table",
    "read_lake_table",
    "read_partitioned",
    "read_partitioned_or_empty",
    "read_table",
    "read_table_or_empty",
    "shared_dir",
    "sql_over_views",
    "write_daily_partitioned",
    "write_posts_partitioned",
]
