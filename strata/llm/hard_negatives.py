"""Hard negatives: rows of another label that score almost as high as an anchor's best partners.

All vectors are laid out along a Hilbert curve and written in blocks, each with
its own folder of Parquet files and a zone map of the least and greatest value per
dimension. For an anchor, the zone map bounds the inner product with every vector
of the block. Blocks whose bounds miss all score windows of a group of anchors
aren't read for it. Anchors are taken in groups of neighbours on the curve, and
neighbours show beforehand how high a score must be to count.

Two searches run per group: for the best rows of the anchor's own label, its
positives, and for the best rows of other labels whose scores lie in a window
below each positive's. Tasks return only their best rows of each search.

Defined cases: rows without an id, a label or a vector and rows with a null or
non-finite component take no part; shorter vectors are filled up with zeros; ties
go to the smaller id; rows with the anchor's id are never its positives; an anchor
that comes twice has its results twice. Scaled components are cut to +-2**20, so
that sums over up to 8,192 dimensions are exact.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from dataclasses import dataclass, replace
from functools import reduce

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from strata.llm.hilbert import hilbert_keys
from strata.llm.tables import stored
from strata.session import shared_dir

SCALE = 256
LARGEST = 1 << 20
# Vectors of a block, and bits per dimension of a vector's place on the curve.
BLOCK_ROWS = 4096
CURVE_BITS = 2
# Anchors of a group; a single block may add its own.
GROUP_ANCHORS = 16384
# Anchors and vectors whose scores are held together.
TILE_ANCHORS, TILE_ROWS = 256, 4096
# Neighbouring anchors that are compared to see which scores can count.
SEED_ANCHORS = 1024


def matrix(column: pa.Array) -> np.ndarray:
    """A list column whose lists are equally long."""
    column = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    values = column.flatten().to_numpy()
    return values.reshape(len(column), len(values) // max(1, len(column)))


def products(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Exact inner products of whole-number rows; halved precision where it is enough."""
    longest = [np.sqrt(np.square(m, dtype=float).sum(axis=1).max(initial=0)) for m in (a, b)]
    kind = np.float32 if longest[0] * longest[1] < 1 << 23 else np.float64
    return a.astype(kind) @ b.astype(kind).T


@dataclass
class Search:
    """Anchors and, in columns, the windows (``low`` to ``high``) of scores that they look for."""

    ids: np.ndarray
    labels: np.ndarray
    vectors: np.ndarray
    low: np.ndarray
    high: np.ndarray
    same_label: bool
    best: int

    def scores(self, part: slice, ids: np.ndarray, labels: np.ndarray, vectors: np.ndarray) -> np.ndarray:
        """Scores of some anchors with rows; -inf where the row is no candidate."""
        candidate = (self.labels[part, None] == labels) == self.same_label
        if self.same_label:
            candidate &= self.ids[part, None] != ids
        return np.where(candidate, products(self.vectors[part], vectors), -np.inf)

    def raised(self) -> Search:
        """The same search with lower ends raised to what neighbouring anchors reach already."""
        low = self.low.copy()
        for start in range(0, len(self.ids), SEED_ANCHORS):
            part = slice(start, start + SEED_ANCHORS)
            scores = self.scores(part, self.ids[part], self.labels[part], self.vectors[part])
            if len(scores) > self.best:
                for k in range(low.shape[1]):
                    inside = np.where(scores <= self.high[part, k, None], scores, -np.inf)
                    low[part, k] = np.maximum(low[part, k], np.partition(inside, -self.best, axis=1)[:, -self.best])
        return replace(self, low=low)

    def reaches(self, least: np.ndarray, greatest: np.ndarray) -> np.ndarray:
        """For each zone, the number of windows that the scores of its rows may fall into."""
        count = np.zeros(len(least), np.int64)
        for start in range(0, len(self.ids), TILE_ANCHORS):
            part = slice(start, start + TILE_ANCHORS)
            up, down = np.maximum(self.vectors[part], 0), np.minimum(self.vectors[part], 0)
            upper = products(up, greatest) + products(down, least)
            lower = products(up, least) + products(down, greatest)
            for low, high in zip(self.low[part].T, self.high[part].T):
                count += ((upper >= low[:, None]) & (lower <= high[:, None])).sum(axis=0)
        return count


def best_per_window(found: pd.DataFrame, best: int) -> pd.DataFrame:
    """The first ``best`` rows of each window: higher scores first, then smaller ids."""
    found = found.sort_values(["window", "score", "id"], ascending=[True, False, True])
    return found[found.groupby("window").cumcount() < best]


def search_rows(search: Search, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The best rows of a task's share of the blocks, per window."""
    windows = search.low.shape[1]
    low = search.low.copy()
    tiles = range(0, len(search.ids), TILE_ANCHORS)
    kept = {(start, k): pd.DataFrame({"window": [], "score": [], "id": []}, dtype="int64")
            for start in tiles for k in range(windows)}
    for batch in batches:
        for first in range(0, len(batch), TILE_ROWS):
            rows = batch.slice(first, TILE_ROWS)
            ids, labels, vectors = rows["id"].to_numpy(), rows["label"].to_numpy(), matrix(rows["x"])
            for start in tiles:
                part = slice(start, start + TILE_ANCHORS)
                scores = search.scores(part, ids, labels, vectors)
                for k in range(windows):
                    anchor, row = np.nonzero((scores >= low[part, k, None]) & (scores <= search.high[part, k, None])
                                             & (scores > -np.inf))
                    if not len(row):
                        continue
                    new = pd.DataFrame({"window": (anchor + start) * windows + k, "id": ids[row],
                                        "score": scores[anchor, row].astype(np.int64)})
                    best = kept[start, k] = best_per_window(pd.concat([kept[start, k], new]), search.best)
                    last = best[best.groupby("window").cumcount() == search.best - 1]
                    low[last["window"] // windows, k] = last["score"]
    yield pa.RecordBatch.from_pandas(pd.concat(list(kept.values()))[["window", "score", "id"]], preserve_index=False)


class VectorBlocks:
    """Vectors in blocks along a Hilbert curve, with their zone maps."""

    def __init__(self, vectors: DataFrame):
        """``vectors``: id long, label, x array<int>, is_anchor boolean."""
        self.spark = vectors.sparkSession
        count, dims, largest = vectors.agg(
            F.count("*"), F.max(F.size("x")), F.max(F.array_max(F.transform("x", F.abs)))).first()
        self.dims, largest = dims or 0, largest or 0

        @F.arrow_udf("binary")
        def place(column: pa.Array) -> pa.Array:
            cells = (matrix(column).astype(np.int64) + largest << CURVE_BITS) // (2 * largest + 1)
            return pa.array([key.tobytes() for key in hilbert_keys(cells, CURVE_BITS)], pa.binary())

        filled = F.slice(F.concat("x", F.array_repeat(F.lit(0), self.dims)), 1, self.dims) if self.dims else F.col("x")
        order = ["place", "id"]
        laid_out = (vectors.withColumn("x", filled).withColumn("place", place("x") if self.dims else F.lit(b""))
                    .repartitionByRange(count // BLOCK_ROWS + 1, *order).sortWithinPartitions(*order)
                    .drop("place").withColumn("block", F.spark_partition_id()))
        path = f"{shared_dir(self.spark)}/corpus/vector-blocks-{uuid.uuid4().hex}"
        laid_out.write.partitionBy("block").parquet(path)
        self.rows = self.spark.read.schema(laid_out.schema).parquet(path)
        self.zones = stored(self.rows.select("block", "x").mapInArrow(
            _zones, "block int, least array<int>, greatest array<int>"), "zones")

    def anchor_groups(self) -> Iterator[pa.Table]:
        """The anchors in groups of neighbouring blocks, about ``GROUP_ANCHORS`` at a time."""
        anchors = self.rows.where("is_anchor")
        first, waiting = 0, 0
        counts = sorted(anchors.groupBy("block").count().collect()) + [(None, GROUP_ANCHORS)]
        for block, count in counts:
            if waiting and waiting + count > GROUP_ANCHORS:
                span = F.col("block") >= first if block is None else F.col("block").between(first, block - 1)
                yield anchors.where(span).select("block", "id", "label", "x").toArrow().sort_by("block")
                first, waiting = block, 0
            waiting += count

    def find(self, search: Search) -> DataFrame:
        """(window, score, id, rank) of the best rows of all blocks that the search has to read."""
        shared = self.spark.sparkContext.broadcast(search)

        def windows_reached(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for zones in filter(len, batches):
                reached = shared.value.reaches(matrix(zones["least"]), matrix(zones["greatest"]))
                yield pa.RecordBatch.from_arrays([zones["block"], pa.array(reached)], ["block", "windows"])

        reached = self.zones.mapInArrow(windows_reached, "block int, windows long").where("windows > 0").select("block")
        # One number per block: broadcast, so that the other blocks' folders aren't opened.
        best = (self.rows.join(F.broadcast(reached), "block", "left_semi").select("id", "label", "x")
                .mapInArrow(lambda batches: search_rows(shared.value, batches), "window long, score long, id long"))
        order = Window.partitionBy("window").orderBy(F.desc("score"), "id")
        return best.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= search.best)


def _zones(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Least and greatest value per dimension for each stretch of rows of one block."""
    for batch in filter(len, batches):
        block, x = batch["block"].to_numpy(), matrix(batch["x"])
        starts = np.append(0, np.flatnonzero(np.diff(block)) + 1)
        yield pa.RecordBatch.from_arrays([
            pa.array(block[starts]), pa.array(list(np.minimum.reduceat(x, starts)), pa.list_(pa.int32())),
            pa.array(list(np.maximum.reduceat(x, starts)), pa.list_(pa.int32()))], ["block", "least", "greatest"])


def mine_hard_negatives(vectors: DataFrame, is_anchor: Column, id_col: str = "vec_id", vector_col: str = "embedding",
                        label_col: str = "label", positives: int = 5, negatives: int = 10,
                        low_percent: int = 30, high_percent: int = 90) -> DataFrame:
    """(anchor_id, positive_id, rank, negative_id, positive_score, negative_score).

    Scores are inner products of components scaled by ``SCALE`` and rounded down.
    Each anchor has up to ``positives`` positives, and each of these up to
    ``negatives`` rows of other labels that score ``low_percent`` to
    ``high_percent`` of the positive's score.
    """
    finite = F.forall(vector_col, lambda v: F.coalesce(F.abs(v.cast("double")) < float("inf"), F.lit(False))
                      & ~F.isnan(v.cast("double")))
    whole = F.transform(vector_col, lambda v: F.greatest(F.lit(-LARGEST), F.least(
        F.lit(LARGEST), F.floor(v.cast("double") * SCALE))).cast("int"))
    usable = vectors.where(F.col(id_col).isNotNull() & F.col(label_col).isNotNull() & F.coalesce(finite, F.lit(False)))
    blocks = VectorBlocks(usable.select(
        F.col(id_col).cast("long").alias("id"), F.col(label_col).cast("long").alias("label"), whole.alias("x"),
        F.coalesce(is_anchor, F.lit(False)).alias("is_anchor")))
    results = [blocks.spark.createDataFrame([], "anchor_id long, positive_id long, rank int, negative_id long, "
                                                "positive_score long, negative_score long")]
    for group in blocks.anchor_groups():
        everything = np.full((len(group), 1), np.inf)
        search = Search(group["id"].to_numpy(), group["label"].to_numpy(), matrix(group["x"]), -everything, everything,
                        same_label=True, best=positives).raised()
        partners = blocks.find(search).toPandas()
        score = np.full((len(group), positives), np.nan)
        score[partners["window"], partners["rank"] - 1] = partners["score"]
        # A missing positive's window is empty, as nothing equals NaN.
        near = replace(search, low=np.ceil(score * low_percent / 100), high=np.floor(score * high_percent / 100),
                       same_label=False, best=negatives).raised()
        pairs = blocks.spark.createDataFrame(pd.DataFrame({
            "window": partners["window"] * positives + partners["rank"] - 1,
            "anchor_id": search.ids[partners["window"]], "positive_id": partners["id"],
            "positive_score": partners["score"]}), "window long, anchor_id long, positive_id long, positive_score long")
        found = blocks.find(near).join(F.broadcast(pairs), "window")
        results.append(stored(found.select("anchor_id", "positive_id", "rank", F.col("id").alias("negative_id"),
                                           "positive_score", F.col("score").alias("negative_score")), "negatives"))
    return reduce(DataFrame.unionAll, results)
