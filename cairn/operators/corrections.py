"""Merging late records into what a store already holds."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def merge_records(held: DataFrame, late: DataFrame) -> DataFrame:
    """Distinct rows of both sides with ``copies`` and ``new_copies``.

    Both have the same columns. A row that occurs m times in ``held`` and n
    times in ``late`` is kept max(m, n) times, so merging the same late rows
    again adds nothing, and repeats within a delivery still count.
    """
    columns = held.columns
    sides = held.select(*columns, F.lit(1).alias("_held"), F.lit(0).alias("_late")).unionByName(
        late.select(*columns, F.lit(0).alias("_held"), F.lit(1).alias("_late")))
    copies = F.greatest(F.sum("_held"), F.sum("_late"))
    return sides.groupBy(*columns).agg(copies.alias("copies"), (copies - F.sum("_held")).alias("new_copies"))


def changed_rows(old: DataFrame, new: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Rows that only one side has, as ``change`` 'removed' or 'added' (NULL equals NULL)."""
    sides = old.select(*columns, F.lit(-1).alias("_n")).unionByName(new.select(*columns, F.lit(1).alias("_n")))
    return (sides.groupBy(*columns).agg(F.sum("_n").alias("_n")).where("_n != 0")
                 .withColumn("change", F.when(F.col("_n") < 0, "removed").otherwise("added")).drop("_n"))
