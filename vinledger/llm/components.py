"""Connected components, within a task and across the cluster."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vinledger.session import cut_lineage


def local_components(a: np.ndarray, b: np.ndarray, size: int) -> np.ndarray:
    """Smallest node reachable from each of the nodes 0..size-1 over the links ``a``-``b``."""
    root = np.arange(size)
    while True:
        least = np.minimum(root[a], root[b])
        new = root.copy()
        np.minimum.at(new, a, least)
        np.minimum.at(new, b, least)
        np.minimum.at(new, root[a], least)
        np.minimum.at(new, root[b], least)
        new = new[new]
        if (new == root).all():
            return root
        root = new


def connected_components(links: DataFrame) -> DataFrame:
    """``node`` and ``component`` (smallest reachable node) from links ``a``-``b``.

    Only nodes with a link to another node are returned.  Each round points
    every node's larger neighbours, then its smaller ones, to the smallest
    (alternating large-star and small-star), which keeps the number of links
    at or below the input's and ends after about log(nodes) rounds.  Each
    round's links are written to the shared checkpoint folder.
    """
    def star(edges: DataFrame, larger: bool) -> DataFrame:
        if larger:
            edges = edges.union(edges.select("low", "high"))
        # Rows are (node, neighbour); in the second step only smaller neighbours.
        edges = edges.toDF("node", "other")
        least = edges.groupBy("node").agg(F.min("other").alias("least")).select(
            F.col("node").alias("of"), F.least("node", "least").alias("least"))
        joined = edges.join(least, F.col("node") == F.col("of"))
        if larger:
            out = joined.where(F.col("other") > F.col("node")).select("other", "least")
        else:
            out = joined.select("other", "least").union(joined.select("node", "least"))
        return out.toDF("high", "low").where(F.col("high") != F.col("low")).distinct()

    edges = cut_lineage(
        links.select(F.greatest("a", "b").alias("high"), F.least("a", "b").alias("low"))
        .where(F.col("high") != F.col("low")).distinct(), "links")
    before = None
    while True:
        state = edges.agg(F.count("*"), F.sum(F.xxhash64("high", "low").cast("decimal(38,0)"))).first()
        if state == before or not state[0]:
            break
        before = state
        edges = cut_lineage(star(star(edges, True), False), "links")
    found = edges.select(F.col("high").alias("node"), F.col("low").alias("component"))
    return found.union(edges.select("low", "low").distinct())


def deal_blocks(members: DataFrame, block: str, member: str, parts: str) -> DataFrame:
    """Cut large blocks into parts so that every pair of members still meets.

    ``parts`` (a column of ``members``, equal within a block) says how many.
    A member joins one task for each part of its block, its own included:
    ``low`` and ``high`` name the pair of parts and ``part`` the member's own.
    """
    return (
        members.withColumn("part", F.pmod(F.xxhash64(member), F.col(parts)).cast("int"))
        .withColumn("other", F.explode(F.sequence(F.lit(0), (F.col(parts) - 1).cast("int"))))
        .withColumns({"low": F.least("part", "other"), "high": F.greatest("part", "other")})
        .drop("other", parts)
    )


def among(rows: DataFrame, column: str, members: DataFrame, member: str) -> DataFrame:
    """Rows whose integer ``column`` is among ``members``, before they are shuffled.

    The members are sent as bitmaps, one bit for each number, so Spark can
    broadcast far more of them than as rows.  They are written first, so that
    their size is known when the join is planned; beyond its limit Spark joins
    by shuffling instead.
    """
    bitmaps = cut_lineage(members.select(F.bitmap_bucket_number(member).alias("bitmap_no"), F.col(member).alias("value"))
                          .groupBy("bitmap_no").agg(F.bitmap_construct_agg(F.bitmap_bit_position("value")).alias("bitmap")), "bitmaps")
    bit = F.bitmap_bit_position(column)
    byte = F.conv(F.hex(F.substring("bitmap", (F.shiftright(bit, 3) + 1).cast("int"), F.lit(1))), 16, 10)
    return (rows.join(bitmaps, F.bitmap_bucket_number(column) == F.col("bitmap_no"))
            .where(F.getbit(byte.cast("long"), (bit % 8).cast("int")) == 1).drop("bitmap_no", "bitmap"))
