"""Readers and writers: declared-schema table scans, CSV, partitioned snapshot
stores, bucketed tables and data-file listings."""

from cairn.sources.schemas import SCHEMAS
from cairn.sources.tables import (
    data_files,
    finish_rewrite,
    read_bucketed_partitions,
    read_csv,
    read_partition,
    read_table,
    replace_bucketed_partition,
    replace_partition,
    rewrite_partitions,
    staged,
    stored_partitions,
    stream_table,
    write_bucketed,
    write_partition,
    write_sorted,
)

__all__ = [
    "SCHEMAS", "data_files", "finish_rewrite", "read_bucketed_partitions", "read_csv", "read_partition",
    "read_table", "replace_bucketed_partition", "replace_partition", "rewrite_partitions", "staged",
    "stored_partitions", "stream_table", "write_bucketed", "write_partition", "write_sorted",
]
