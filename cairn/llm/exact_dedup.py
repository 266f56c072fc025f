"""Exact deduplication with frequent texts split off.

A Misra-Gries summary names the digests that may be frequent. Their exact
groups are few, so they are broadcast and their rows never shuffle; only the
remaining digests are dealt out by value.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cairn.llm.staging import staged
from cairn.sources.tables import read_table

CAPITALS = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
FREQUENT = 1000
COUNTERS = 100_000


def ascii_lower(text: Column) -> Column:
    """Make the letters A to Z small and leave all others as they are."""
    return F.translate(text, CAPITALS, CAPITALS.lower())


def exact_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Group texts that are equal but for the case of A to Z.

    A null text counts as empty. Returns one row per input row: ``doc_id``,
    ``keep_id`` (the largest id of the group), ``group_size``, ``kept`` (whether
    the row is that one) and ``text_sha256``. Rows without an id count in
    ``group_size`` and stay only where no row of the group has one. Rows that
    repeat the kept id are all marked as kept. Other columns are ignored.
    """
    digests = staged(docs.select(
        F.col(id_col).alias("doc_id"),
        F.sha2(ascii_lower(F.coalesce(F.col(text_col), F.lit(""))), 256).alias("text_sha256")),
        "digests")
    group = [F.max("doc_id").alias("keep_id"), F.count("*").alias("group_size")]

    summary = digests.agg(F.expr(f"approx_top_k(text_sha256, {FREQUENT}, {COUNTERS})").alias("top"))
    suspects = summary.select(F.explode("top.item").alias("text_sha256"))
    # At most FREQUENT rows each, by construction of the summary.
    winners = (digests.join(F.broadcast(suspects), "text_sha256", "left_semi")
               .groupBy("text_sha256").agg(*group).filter("group_size > 1"))
    frequent = digests.join(F.broadcast(winners), "text_sha256")
    rest = digests.join(F.broadcast(winners), "text_sha256", "left_anti")
    same_text = Window.partitionBy("text_sha256")
    rest = rest.select("*", *[c.over(same_text).alias(name) for c, name in
                              ((F.max("doc_id"), "keep_id"), (F.count("*"), "group_size"))])
    return frequent.unionByName(rest).select(
        "doc_id", "keep_id", "group_size",
        F.col("doc_id").eqNullSafe(F.col("keep_id")).alias("kept"), "text_sha256")


def document_exact_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Exact-copy groups of the whole ``documents`` table."""
    return exact_duplicates(read_table(spark, folder, "documents"))


DOCUMENT_EXACT_DUPLICATES_SQL = """
WITH digests AS (
    SELECT doc_id, sha256(translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ',
                                    'abcdefghijklmnopqrstuvwxyz')) AS text_sha256
    FROM documents)
SELECT doc_id, max(doc_id) OVER same AS keep_id, count(*) OVER same AS group_size,
       doc_id = max(doc_id) OVER same AS kept, text_sha256
FROM digests WINDOW same AS (PARTITION BY text_sha256)
"""
