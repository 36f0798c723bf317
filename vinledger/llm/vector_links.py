"""Near-duplicate embeddings by a forest of random-projection trees.

Each tree splits the unit sphere again and again along random directions, at
the median of a sample.  Vectors close to a split go to both sides, and several
trees catch what one misses.  Only vectors that meet in a leaf are compared,
by their exact cosine.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vinledger.llm.components import connected_components, deal_blocks, local_components
from vinledger.session import cut_lineage


@dataclass(frozen=True)
class Tree:
    """One direction per level; ``borders[level]`` holds the split of each node of that level."""

    directions: np.ndarray
    borders: list[np.ndarray]
    overlap: float

    def leaves(self, vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Rows and leaf numbers; a row near a split appears in several leaves."""
        row, node = np.arange(len(vectors)), np.zeros(len(vectors), dtype=np.int64)
        for direction, border in zip(self.directions, self.borders, strict=True):
            side = (vectors @ direction)[row] - border[node]
            left, right = side < self.overlap, side >= -self.overlap
            row, node = np.concatenate((row[left], row[right])), np.concatenate((2 * node[left], 2 * node[right] + 1))
        return row, node


def unit_vectors(values: pd.Series) -> np.ndarray:
    """The vectors as rows of length 1 in double precision."""
    vectors = np.array(values.tolist(), dtype=np.float64)
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def grow_forest(sample: np.ndarray, depth: int, trees: int, min_cosine: float, seed: int) -> list[Tree]:
    """Fit ``trees`` trees of ``depth`` levels to the unit vectors of ``sample``."""
    random = np.random.default_rng(seed)
    width = sample.shape[1]
    overlap = 0.4 * np.sqrt((2 - 2 * min_cosine) / width)
    forest = []
    for _ in range(trees):
        directions = random.normal(size=(depth, width))
        directions /= np.linalg.norm(directions, axis=1, keepdims=True)
        node, borders = np.zeros(len(sample), dtype=np.int64), []
        for level, direction in enumerate(directions):
            at = sample @ direction
            order = np.lexsort((at, node))
            starts = np.searchsorted(node[order], np.arange(2 ** level + 1))
            middle = np.minimum((starts[:-1] + starts[1:]) // 2, len(at) - 1)
            borders.append(np.where(starts[:-1] < starts[1:], at[order][middle], 0.0))
            node = 2 * node + (at >= borders[-1][node])
        forest.append(Tree(directions, borders, overlap))
    return forest


def compare_leaf(rows: pd.DataFrame, leaf: int, min_cosine: float) -> pd.DataFrame:
    """Links within one leaf, or between two parts of a large one.

    A pair counts in the first leaf that both vectors are in.  Returns for each
    vector its newly counted links (``n``) and the smallest vector it is linked
    with here (``root``).
    """
    vectors = unit_vectors(rows["embedding"])
    linked = vectors @ vectors.T >= min_cosine
    np.fill_diagonal(linked, False)
    if rows["low"].iloc[0] != rows["high"].iloc[0]:
        part = rows["part"].to_numpy()
        linked &= part[:, None] != part
    a, b = np.nonzero(linked)
    ids = rows["vec_id"].to_numpy()
    order = np.argsort(ids, kind="stable")
    place = np.empty_like(order)
    place[order] = np.arange(len(order))
    root = ids[order][local_components(place[a], place[b], len(ids))[place]]
    if len(a):
        lengths = rows["leaves"].str.len().to_numpy()
        owner, seen = np.repeat(np.arange(len(ids)), lengths), np.concatenate(rows["leaves"].to_numpy())
        owner, seen = owner[seen < leaf], seen[seen < leaf]
        if len(seen):
            names, column = np.unique(seen, return_inverse=True)
            member = np.zeros((len(ids), len(names)), dtype=np.float32)
            member[owner, column] = 1
            linked &= member @ member.T == 0
    return pd.DataFrame({"vec_id": ids, "n": (linked @ rows["copies"].to_numpy(np.float64)).astype(np.int64),
                         "root": root})


def link_vectors(embeddings: DataFrame, min_cosine: float = 0.95, trees: int = 5, leaf_size: int = 200,
                 sample_rows: int = 20_000, max_rows: int = 2000, seed: int = 11) -> DataFrame:
    """Links between vectors with a cosine of at least ``min_cosine``.

    ``embeddings`` needs ``vec_id`` (long) and ``embedding`` (array of
    numbers); other columns are ignored.  The splits are fitted to at most
    about ``sample_rows`` vectors; every vector is then searched.  Equal
    vectors are compared once.  Leaves of more than ``max_rows`` vectors are
    compared in parts, so no task holds an unbounded group.

    Returns one row per input row: ``vec_id``, ``n_links`` (other vectors
    linked directly), ``component_id`` (smallest ``vec_id`` reachable) and
    ``kept`` (is that smallest one).  Vectors that are null, empty, zero or
    hold null or non-finite numbers link with nothing; others link with vectors
    of their own length.  An empty table gives no rows.
    """
    vector = F.col("embedding").cast("array<double>")
    sound = ((F.size(vector) > 0) & F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
             & F.exists(vector, lambda x: x != 0))
    rows = embeddings.select("vec_id", F.when(F.coalesce(sound, F.lit(False)), F.col("embedding")).alias("embedding"))
    grouped = cut_lineage(rows.where(F.col("embedding").isNotNull() & F.col("vec_id").isNotNull()).groupBy("embedding")
                          .agg(F.min("vec_id").alias("vec_id"), F.count("*").alias("copies")), "vectors")
    widths = {row["width"]: row["count"] for row in grouped.groupBy(F.size("embedding").alias("width")).count().collect()}
    share = min(1.0, sample_rows / max(1, sum(widths.values())))
    sample = grouped.where(F.pmod(F.xxhash64("vec_id"), F.lit(1_000_000)) < int(share * 1_000_000) + 1)
    sample = sample.select("embedding").toPandas()["embedding"]
    # Vectors of each length have a forest of their own; leaves are numbered across all of them.
    forests, first_leaf = {}, 0
    for width, total in sorted(widths.items()):
        known = unit_vectors(sample[sample.map(len) == width]) if (sample.map(len) == width).any() else np.zeros((0, width))
        depth = max(0, int(np.ceil(np.log2(min(total / leaf_size, len(known) / 4 + 1)))))
        forests[width] = (first_leaf, depth, grow_forest(known, depth, trees, min_cosine, seed))
        first_leaf += trees << depth

    def route(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for whole in batches:
            for width, batch in whole.groupby(whole["embedding"].map(len)):
                start, depth, forest = forests[width]
                vectors = unit_vectors(batch["embedding"])
                found = [(row, leaf + (number << depth) + start) for number, tree in enumerate(forest)
                         for row, leaf in [tree.leaves(vectors)]]
                row, leaf = (np.concatenate(x) for x in zip(*found, strict=True))
                order = np.lexsort((leaf, row))
                cuts = np.searchsorted(row[order], np.arange(1, len(batch)))
                yield batch.assign(leaves=np.split(leaf[order], cuts))

    routed = grouped.mapInPandas(route, "embedding array<double>, vec_id long, copies long, leaves array<long>")
    placed = routed.withColumn("leaf", F.explode("leaves"))
    sizes = placed.groupBy("leaf").agg(F.ceil(F.count("*") / max_rows).alias("parts"))
    tasks = deal_blocks(placed.join(sizes, "leaf"), "leaf", "vec_id", "parts")
    compared = cut_lineage(tasks.groupBy("leaf", "low", "high").applyInPandas(
        lambda key, group: compare_leaf(group, int(key[0]), min_cosine), "vec_id long, n long, root long"), "compared")
    counts = compared.groupBy("vec_id").agg(F.sum("n").alias("n")).withColumnRenamed("vec_id", "first_id")
    parts = connected_components(compared.select(F.col("vec_id").alias("a"), F.col("root").alias("b")))
    groups = (grouped.select(F.col("embedding").alias("same"), F.col("vec_id").alias("first_id"), "copies")
              .join(counts, "first_id", "left")
              .join(parts.withColumnRenamed("node", "first_id"), "first_id", "left"))
    component = F.coalesce("component", "first_id", "vec_id")
    return rows.join(groups, F.col("embedding") == F.col("same"), "left").select(
        "vec_id", F.coalesce(F.col("copies") - 1 + F.coalesce("n", F.lit(0)), F.lit(0)).alias("n_links"),
        component.alias("component_id"), F.coalesce(F.col("vec_id") == component, F.lit(True)).alias("kept"))
