"""Similarity join of documents on word shingles: find every pair of near copies.

Two documents link when their sets of five-word shingles have a Jaccard
similarity of at least 0.8.  The join returns one row per document with the
smallest document id reachable by links, so a group of thousands of copies
costs thousands of rows, not millions of pairs.

How it works:

1. Documents with equal shingle sets collapse into one representative.
2. Representatives that share a band of minimum hashes fall into one cell.
   Sets of up to 100 shingles use their rarest shingles instead, of which any
   pair over the threshold shares one.  Lines that many texts repeat would
   otherwise chain unrelated documents into cells that grow with the corpus.
   A pair of larger sets exactly at the threshold is missed by all bands with
   a probability of about one in a million; more similar pairs far less often.
3. Inside a cell, shingles are hashed into groups and each document becomes
   the point of its group counts.  The points are packed into an R-tree.  The
   overlap of two documents, or of two boxes of documents, is at most the sum
   over coordinates of the smaller upper bound; pairs below the required
   overlap are skipped without looking at the shingles.
4. Surviving pairs that are not yet connected are compared exactly.

A single tree over a whole corpus would prune next to nothing, because counts
of unrelated texts are all alike in many dimensions; cells keep it local.
Cells too large for one task are compared tile by tile.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pawnstorm.llm.components import connected_components
from pawnstorm.llm.grouping import by_unit, groups, join_groups, meet, without_most_strangers
from pawnstorm.llm.shingles import shingle_hashes
from pawnstorm.session import RoundTables

BANDS, ROWS = 40, 5
SHORT = 80
LEAF = 32
# Shingles that one task compares at a time.
CELL_SHINGLES = 3_000_000
# Group counts that the points of one tree may have together.
POINT_COUNTS = 1 << 24

_starts = np.random.default_rng(20).integers(0, 2**64, BANDS * ROWS, np.uint64)
_band_salt = np.random.default_rng(21).integers(0, 2**64, (BANDS, ROWS), np.uint64) | np.uint64(1)


def band_keys(hashes: np.ndarray) -> np.ndarray:
    """Keys of which two similar sets of more than ``SHORT`` members share at least one.

    A minimum hash is the first member at or after a random point of the hash
    circle: two sets agree on it with the probability of their similarity,
    and a sorted set answers it with a binary search.
    """
    if len(hashes) <= SHORT:
        return np.empty(0, np.int64)
    minima = hashes[np.searchsorted(hashes, _starts) % len(hashes)].reshape(BANDS, ROWS)
    return (minima * _band_salt).sum(axis=1, dtype=np.uint64).view(np.int64)


def rare_keys(sets: DataFrame, percent: int, total: int) -> DataFrame:
    """The rarest shingles of each set, of which two similar sets share at least one.

    ``sets`` has ``doc_id, digest, n_shingles, shingles``; returns ``doc_id, key``.
    Shingles of a single set come first in the order but match nothing, so they
    are counted and not returned.
    """
    members = sets.select("doc_id", "digest", "n_shingles", F.explode("shingles").alias("key"))
    counts = members.groupBy("key").agg(F.count("*").alias("frequency")).filter("frequency > 1")
    shared = join_groups(members, counts.withColumn("group_rows", F.col("frequency")), ["key"], total)
    ordered = shared.groupBy("doc_id", "digest", "n_shingles").agg(
        F.sort_array(F.collect_list(F.struct("frequency", "key"))).alias("found")
    )
    # All but this many members may be missing from a similar set.
    needed = F.ceil(F.col("n_shingles") * percent / 100)
    room = (F.size("found") - needed + 1).cast("int")
    return ordered.filter(room > 0).select("doc_id", F.explode(F.slice("found", F.lit(1), room)["key"]).alias("key"))


class CountTree:
    """R-tree over group counts, bulk-loaded from points sorted by size.

    ``close(leaf)`` yields blocks of positions whose overlap with the leaf's
    members may reach the required share of their sizes.
    """

    def __init__(self, sets: list[np.ndarray], percent: int):
        self.sizes = np.array([len(s) for s in sets], np.int64)
        # More groups prune better; fewer serve for many sets, so that all points fit into bounded memory.
        bits = min(12, max(6, int(self.sizes.max()).bit_length() - 2), max(1, (POINT_COUNTS // len(sets)).bit_length() - 1))
        shift = np.uint64(64 - bits)
        width = 1 << bits
        self.points = np.stack([np.bincount((s >> shift).astype(np.int64), minlength=width) for s in sets]).astype(np.int32)
        # A similarity of p/100 needs an overlap of p/(100+p) of both sizes together.
        self.share = percent / (100 + percent)
        self.cuts = np.arange(0, len(sets), LEAF)
        self.upper = np.maximum.reduceat(self.points, self.cuts, axis=0)
        self.smallest = np.minimum.reduceat(self.sizes, self.cuts)

    def close(self, leaf: int, root: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Pairs of positions (one in ``leaf``, one in it or after it) that pass the bound.

        Leaves whose members all have the same ``root`` by now are passed over.
        """
        bound = np.minimum(self.upper[leaf], self.upper[leaf:]).sum(axis=1)
        needed = self.share * (self.smallest[leaf] + self.smallest[leaf:])
        start = self.cuts[leaf]
        own = slice(start, start + LEAF)
        for other in (bound >= needed - 1e-6).nonzero()[0] + leaf:
            begin = self.cuts[other]
            its = slice(begin, begin + LEAF)
            if (root[own] == root[start]).all() and (root[its] == root[start]).all():
                continue
            overlap = np.minimum(self.points[own, None], self.points[None, its]).sum(axis=2)
            enough = overlap >= self.share * (self.sizes[own, None] + self.sizes[None, its]) - 1e-6
            left, right = enough.nonzero()
            yield left + start, right + begin


def linked(ids: np.ndarray, sets: list[np.ndarray], tiles: np.ndarray, cross: bool, percent: int) -> list[tuple[int, int]]:
    """Edges that connect all similar sets among those given, one less than each group's size."""
    order = np.argsort([len(s) for s in sets], kind="stable")
    ids, tiles, sets = ids[order], tiles[order], [sets[i] for i in order]
    tree = CountTree(sets, percent)
    root = np.arange(len(sets))
    edges = []
    for leaf in range(len(tree.cuts)):
        for left, right in tree.close(leaf, root):
            todo = (left < right) & (root[left] != root[right])
            if cross:
                todo &= tiles[left] != tiles[right]
            for a, b in zip(left[todo].tolist(), right[todo].tolist()):
                if root[a] == root[b]:
                    continue
                total = len(sets[a]) + len(sets[b])
                common = total - len(np.union1d(sets[a], sets[b]))
                if 100 * common >= percent * (total - common):
                    edges.append((int(ids[a]), int(ids[b])))
                    root[root == root[b]] = root[a]
    return edges


def near_copies(spark: SparkSession, documents: DataFrame, percent: int = 80) -> DataFrame:
    """Group documents whose shingle sets have a Jaccard similarity of ``percent``/100 or more.

    Needs ``doc_id`` (long) and ``text``; other columns are ignored.  Returns
    one row per input row: ``doc_id, n_shingles, component_id``.  A document
    without words has no shingles and is its own component.  Rows that repeat
    a ``doc_id`` are one vertex: they share their component.  A null
    ``doc_id`` links with nothing and its component is null.
    """
    saved = RoundTables(spark, "near-copies")

    def sketch(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            sets = [shingle_hashes(t) for t in batch["text"]]
            yield pd.DataFrame(
                {
                    "doc_id": batch["doc_id"],
                    "n_shingles": [len(s) for s in sets],
                    "digest": [f"{int(s.sum(dtype=np.uint64)):x}.{int(np.bitwise_xor.reduce(s * (s >> np.uint64(7)))):x}" if len(s) else None for s in sets],
                    "bands": [band_keys(s) for s in sets],
                    "shingles": [s.view(np.int64) if len(s) * percent <= SHORT * 100 else None for s in sets],
                }
            )

    sketches = saved.save(
        documents.select("doc_id", "text").mapInPandas(
            sketch, "doc_id long, n_shingles long, digest string, bands array<long>, shingles array<long>"
        ),
        pinned=True,
    )
    known = sketches.filter("doc_id IS NOT NULL AND digest IS NOT NULL")
    firsts = known.groupBy("n_shingles", "digest").agg(
        F.min("doc_id").alias("first"), F.count("*").alias("group_rows")
    )
    total = sketches.count()
    copies = saved.save(
        join_groups(known.select("doc_id", "n_shingles", "digest"), firsts, ["n_shingles", "digest"], total), pinned=True
    )

    alone = copies.filter("doc_id = first").select("doc_id", "n_shingles", "digest").distinct()
    distinct = saved.save(known.join(alone, ["doc_id", "n_shingles", "digest"]).dropDuplicates(["doc_id", "digest"]), pinned=True)
    rare = saved.save(rare_keys(distinct, percent, total * SHORT), pinned=True)
    keys = distinct.select("doc_id", F.explode("bands").alias("key")).unionByName(rare)
    hubs = keys.groupBy("key").agg(F.min("doc_id").alias("hub"), F.max("doc_id").alias("last")).filter("hub != last")
    shared = keys.join(hubs.select("key", "hub"), "key").select(F.col("doc_id").alias("a"), F.col("hub").alias("b"))
    cells = connected_components(spark, shared)
    cells = cells.unionByName(cells.select(F.col("component_id").alias("id"), "component_id").distinct())

    members = copies.filter("doc_id = first").join(cells, F.col("doc_id") == F.col("id"))
    members = saved.save(members.select("doc_id", "n_shingles", F.col("component_id").alias("cell")).distinct(), pinned=True)
    units = meet(members, "cell", "doc_id", F.col("n_shingles"), CELL_SHINGLES, total).withColumnRenamed("doc_id", "id")
    candidates = without_most_strangers(documents.select("doc_id", "text"), "doc_id", members.select("doc_id"))
    texts = candidates.join(units, F.col("doc_id") == F.col("id"))

    def compare(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for unit in groups(batches):
            edges = linked(
                unit["id"].to_numpy(),
                [shingle_hashes(t) for t in unit["text"]],
                unit["tile"].to_numpy(),
                bool(unit["cross"].iat[0]),
                percent,
            )
            if edges:
                yield pd.DataFrame(edges, columns=["a", "b"])

    wanted = texts.filter(F.length("text") > 0).select("id", "text", "unit", "tile", "cross")
    links = by_unit(wanted).mapInPandas(compare, "a long, b long")
    found = connected_components(
        spark, links.unionByName(copies.select(F.col("doc_id").alias("a"), F.col("first").alias("b")))
    )
    return sketches.join(found, F.col("doc_id") == F.col("id"), "left").select(
        "doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id")
    )


def near_copies_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Near copies among all documents."""
    return near_copies(spark, spark.read.parquet(f"{tables_dir}/documents.parquet"))
