"""Groups of connected things and distances between them.

A graph is given as memberships: a row puts a member into a group (a user on a
device, an actor in a film), and members of a group are linked. Pairs of members
are never formed, so a group with very many members costs one row for each.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cairn.session import fresh_dir
from cairn.sources import staged


def _pull(edges: DataFrame) -> DataFrame:
    """Link every neighbour above a node to the smallest node next to it."""
    both = edges.union(edges.select("b", "a"))
    least = both.groupBy("a").agg(F.least(F.min("b"), F.first("a")).alias("least"))
    return both.where("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("least").alias("b"))


def _gather(edges: DataFrame) -> DataFrame:
    """Link every node and its neighbours below it to the smallest of those."""
    least = edges.groupBy("a").agg(F.min("b").alias("least"))
    below = edges.join(least, "a").where("b != least").select(F.col("b").alias("a"), F.col("least").alias("b"))
    return below.union(least).distinct()


def connected_groups(members: DataFrame, member: str, group: str) -> DataFrame:
    """For each member the smallest member it is connected to, as ``component``.

    Members of a group are tied to its smallest one; alternating the two steps
    above then turns every component into a star around its smallest member, in a
    number of rounds that grows with the logarithm of its size, not its length.
    """
    pairs = members.select(member, group).distinct()
    ties = (pairs.join(pairs.groupBy(group).agg(F.min(member).alias("b")), group)
                 .select(F.col(member).alias("a"), "b"))
    nodes = staged(ties.select("a").distinct(), "members")
    edges, before = staged(ties.where("a != b").distinct(), "ties"), None
    while True:
        mark = edges.agg(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if mark == before:
            break
        edges, before = staged(_gather(_pull(edges)), "ties"), mark
    return nodes.join(edges, "a", "left").select(F.col("a").alias(member), F.coalesce("b", "a").alias("component"))


def link_distances(members: DataFrame, member: str, group: str, start) -> DataFrame:
    """The least number of links from ``start`` to each member, NULL where none lead.

    Each round finds the members next to those of the last one, until there are
    no more; distances found so far are stored, one partition for each.
    """
    spark = members.sparkSession
    pairs = staged(members.select(member, group).distinct(), "memberships")
    store, distance = fresh_dir(spark, "distances"), 0
    reached = pairs.where(F.col(member) == start).select(member).distinct()
    while True:
        reached.write.parquet(f"{store}/distance={distance}")
        last = spark.read.schema(reached.schema).parquet(f"{store}/distance={distance}")
        if last.isEmpty():
            break
        found = spark.read.schema(reached.schema).parquet(*[f"{store}/distance={d}" for d in range(distance + 1)])
        groups = pairs.join(last, member, "left_semi").select(group).distinct()
        reached = pairs.join(groups, group, "left_semi").select(member).distinct().join(found, member, "left_anti")
        distance += 1
    known = spark.read.schema(reached.schema.add("distance", "integer")).parquet(store)
    return pairs.select(member).distinct().join(known, member, "left")


def largest_member(members: DataFrame, member: str, group: str):
    """The member of most groups, the smallest of those with equally many."""
    counts = members.select(member, group).distinct().groupBy(member).count()
    top = counts.orderBy(F.desc("count"), member).first()
    return None if top is None else top[0]


def component_sizes(components: DataFrame) -> DataFrame:
    """Add the number of members of each component."""
    return components.join(components.groupBy("component").agg(F.count(F.lit(1)).alias("members")), "component")
