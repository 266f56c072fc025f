"""Physical layout reports: how sort order changes the size of stored Parquet."""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cairn.sources import data_files, write_sorted


def store_layouts(df: DataFrame, layouts: Mapping[str, Sequence[str]], root: str,
                  unfold: Callable[[DataFrame], DataFrame] | None = None) -> dict[str, str]:
    """Write ``df`` once per named sort order (rows sorted inside each file)
    below ``root``, replacing earlier copies; returns layout -> folder.

    ``df`` is computed once: later layouts are written from the first one. With
    ``unfold``, which must keep the order, ``df`` holds fewer rows to sort and is
    computed for each layout; what is stored is ``unfold`` of them."""
    paths = {}
    for name, order in layouts.items():
        paths[name] = f"{root.rstrip('/')}/{name}"
        write_sorted(df, paths[name], order, unfold=unfold)
        if len(paths) == 1 and unfold is None:
            df = df.sparkSession.read.schema(df.schema).parquet(paths[name])
    return paths


def layout_files(df: DataFrame, paths: Mapping[str, str]) -> DataFrame:
    """One row per data file of each stored layout: ``layout``, ``file_path``,
    ``file_size_in_bytes`` (markers and checksums are not data files)."""
    spark = df.sparkSession
    out = None
    for name, path in paths.items():
        one = data_files(spark, path).select(F.lit(name).alias("layout"), "file_path", "file_size_in_bytes")
        out = one if out is None else out.unionByName(one)
    return out


def compare_layouts(df: DataFrame, layouts: Mapping[str, Sequence[str]], root: str,
                    unfold: Callable[[DataFrame], DataFrame] | None = None) -> DataFrame:
    """Store ``df`` under each sort order (see :func:`store_layouts`) and report
    per layout the data files, the rows read back and the total bytes."""
    spark = df.sparkSession
    paths = store_layouts(df, layouts, root, unfold)
    out = None
    for name, path in paths.items():
        files = data_files(spark, path).agg(F.count(F.lit(1)).alias("files"),
                                            F.sum("file_size_in_bytes").cast("bigint").alias("total_bytes"))
        rows = spark.read.parquet(path).agg(F.count(F.lit(1)).alias("rows"))
        one = (files.withColumn("layout", F.lit(name))
                    .join(rows.withColumn("layout", F.lit(name)), "layout")
                    .select("layout", "files", "rows", "total_bytes"))
        out = one if out is None else out.unionByName(one)
    return out
