"""Best-fit packing of pieces of text into as few training sequences as possible.

The work goes in supersteps. Each sorts all waiting pieces by length over ranges
and deals them out in turn, so that every lane of a bounded number of pieces has
the same mix of lengths. In its lane a task sweeps from the longest pieces down:
each length looks up its successor among the sorted gaps of the open sequences,
pieces that want the same gap get room by their rank, further pieces open new
sequences, and the gaps are sorted again. The pieces of sequences that stay less
than full wait for the next superstep, in which few enough lanes are left to fill
them up; it ends when one lane held everything or the rest gets no fuller.

Defined cases: an empty table gives an empty table; repeated rows are packed as
often as they come; lengths must lie between 1 and the capacity, and columns that
have the names of the results are refused.
"""

from __future__ import annotations

from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, LongType, StructField, StructType

from strata.llm.tables import stored

# Pieces that one task packs together; more where they are so short that they fill fewer sequences than this.
LANE_PIECES = 8192
LANE_SEQUENCES = 32
# Sequences filled to this share are done.
FULL = 0.995
# A sequence's number: its superstep and lane, then its place in the lane.
PLACE_BITS, LANE_BITS = 16, 40


def best_fit(lengths: np.ndarray, capacity: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Sequence and offset of each piece, and how much of each sequence is filled.

    The result is that of placing one piece after the other, the longest first,
    into the fullest sequence that still has room for it.
    """
    if len(lengths) and not 1 <= lengths.min() <= lengths.max() <= capacity:
        raise ValueError(f"pieces must have 1 to {capacity} tokens")
    order = np.argsort(-lengths, kind="stable")
    sequence, offset = np.empty(len(lengths), np.int64), np.empty(len(lengths), np.int64)
    gaps, owners, opened = np.empty(0, np.int64), np.empty(0, np.int64), 0
    for rows in np.split(order, np.flatnonzero(np.diff(lengths[order])) + 1) if len(order) else []:
        length = lengths[rows[0]]
        fitting = np.searchsorted(gaps, length)
        missing = len(rows) - int((gaps[fitting:] // length).sum())
        if missing > 0:
            new = -(-missing // (capacity // length))
            gaps = np.append(gaps, np.full(new, capacity))
            owners = np.append(owners, np.arange(opened, opened + new))
            opened += new
        room = gaps[fitting:] // length
        upto = np.cumsum(room)
        rank = np.arange(len(rows))
        gap = np.searchsorted(upto, rank, side="right")
        sequence[rows] = owners[fitting:][gap]
        offset[rows] = capacity - gaps[fitting:][gap] + (rank - (upto - room)[gap]) * length
        gaps[fitting:] -= np.bincount(gap, minlength=len(room)) * length
        sizes = np.argsort(gaps, kind="stable")
        sizes = sizes[np.searchsorted(gaps[sizes], 1):]
        gaps, owners = gaps[sizes], owners[sizes]
    filled = np.bincount(sequence, weights=lengths, minlength=opened).astype(np.int64)
    return sequence, offset, filled


def _pack_lanes(dealt: DataFrame, capacity: int, length_col: str, step: int, last: bool) -> DataFrame:
    """Each lane's pieces with their place; ``packing_done`` says whether their sequence stays as it is."""
    def pack(key: tuple[pa.Scalar], rows: pa.Table) -> pa.Table:
        sequence, offset, filled = best_fit(rows[length_col].to_numpy(), capacity)
        number = (step << LANE_BITS + PLACE_BITS) + (key[0].as_py() << PLACE_BITS) + sequence
        places = {"sequence_id": number, "offset": offset, "packing_done": last | (filled[sequence] >= FULL * capacity)}
        rows = rows.drop_columns("packing_lane")
        for name, values in places.items():
            rows = rows.append_column(name, pa.array(values))
        return rows

    columns = [field for field in dealt.schema if field.name != "packing_lane"]
    return dealt.groupBy("packing_lane").applyInArrow(pack, StructType([
        *columns, StructField("sequence_id", LongType()), StructField("offset", LongType()),
        StructField("packing_done", BooleanType())]))


def pack_sequences(pieces: DataFrame, capacity: int, length_col: str = "length",
                   lane_pieces: int = LANE_PIECES) -> DataFrame:
    """``pieces`` with ``sequence_id`` and ``offset``, the place where each piece starts in its sequence.

    The pieces of a sequence lie side by side from offset 0 on and have at most
    ``capacity`` tokens together. All columns travel with their piece, so heavy
    ones are better joined afterwards.
    """
    own = {"sequence_id", "offset", "packing_lane", "packing_done"}
    if own & set(pieces.columns):
        raise ValueError(f"the pieces already have columns {sorted(own & set(pieces.columns))}")
    waiting, done, step = stored(pieces, "pieces"), [], 0
    while True:
        count, tokens = waiting.agg(F.count("*"), F.coalesce(F.sum(length_col), F.lit(0))).first()
        lanes = max(1, min(-(-count // lane_pieces), tokens // (LANE_SEQUENCES * capacity)))

        # The hash splits a length that many pieces have.
        order = [F.col(length_col).desc(), F.xxhash64(*waiting.columns)]
        dealt = (waiting.repartitionByRange(*order).sortWithinPartitions(*order)
                 .withColumn("packing_lane", F.monotonically_increasing_id() % lanes))
        packed = stored(_pack_lanes(dealt, capacity, length_col, step, last=lanes == 1), "packed")
        left = packed.where("not packing_done")
        rest = left.count()
        if 2 * rest > count:  # such lengths leave gaps however they are combined
            return reduce(DataFrame.unionAll, [*done, packed.drop("packing_done")])
        done.append(packed.where("packing_done").drop("packing_done"))
        if not rest:
            return reduce(DataFrame.unionAll, done)
        waiting, step = left.select(pieces.columns), step + 1


def joined_sequences(packed: DataFrame, ids_col: str = "ids") -> DataFrame:
    """(sequence_id, ids): the ids of every sequence, its pieces joined in order."""
    parts = F.array_sort(F.collect_list(F.struct("offset", ids_col)))
    whole = F.aggregate(parts, F.lit(b""), lambda joined, part: F.concat(joined, part[ids_col]))
    return packed.groupBy("sequence_id").agg(whole.alias(ids_col))
