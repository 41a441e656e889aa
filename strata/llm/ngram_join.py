"""Similarity join of documents on the Jaccard index of their word shingles.

Documents with the same set of shingles form one class at once. The others are
found through their PartEnum signatures (``part_enum``): two similar sets share
at least one. In every group of sets with a common signature each set is first
compared with the smallest one, which joins most copies with few comparisons.
Afterwards only sets of one group that are still in different components are
compared, all of them, so no link that would join two components is missed:
pair by pair in small groups, and tile by tile in large ones.

Most pairs that share a signature are not similar. Each set has a sketch of one
or two bits per element, which shows a least number of elements in which two
sets differ. Only pairs that may be similar by it get their whole sets read and
moved, and their common elements counted. These pairs are first compared on
32-bit hashes, which halves what is shuffled. Some of these coincide by chance,
so pairs near the threshold are decided on the 64-bit elements, as are all tiles.

Defined cases: null texts and texts without words have no shingles and are
linked with nothing; a text of fewer words than a shingle is one shingle; equal
sets are always linked; repeated rows belong together; null ids are ignored
when a component is named, unless it has no other.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from strata.llm.components import connected_components
from strata.llm.part_enum import DENOMINATOR, NUMERATOR, Commonness, WordHashes, part_contents, shingle_set, signatures
from strata.llm.tables import flag_marked, mark_keys, most_frequent, once_per_worker, return_memory, stored, text_of

# Shingles whose parts a task counts together, and the contents that are known as common.
CONTENTS_AT_ONCE = 4_000_000
COMMON_CONTENTS = 500_000
# Texts whose sets and signatures a worker holds at the same time.
TEXTS_AT_ONCE = 1000
# Groups of more sets are compared inside tasks, on tiles of so many elements, instead of pair by pair.
LARGE_GROUP = 32
TILE_ELEMENTS = 1_000_000


def _portions(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The rows of ``batches``, at most ``TEXTS_AT_ONCE`` at a time. What one portion took is given back before the next."""
    for batch in batches:
        for start in range(0, batch.num_rows, TEXTS_AT_ONCE):
            yield batch.slice(start, TEXTS_AT_ONCE)
            return_memory()


def _word_hashes() -> WordHashes:
    """The worker's hashes of words. They take the place of what an earlier operator, such as a classifier, kept there."""
    return once_per_worker("word-hashes", WordHashes)


def _node(elements: np.ndarray) -> int | None:
    """A hash that stands for the whole set."""
    if not len(elements):
        return None
    mixed = (elements ^ elements >> np.uint64(32)) * np.uint64(0xD6E8FEB86659FD93)
    return int((np.add.reduce(mixed ^ mixed >> np.uint64(32)) + np.uint64(len(elements))).view(np.int64))


def _sketch(elements: np.ndarray) -> np.ndarray | None:
    """Whether the number of elements in each of at least ``len(elements)`` bins is odd, as bits of 64-bit words.

    The bins are a power of two, at least 64, so a sketch's halves combine to one of half the size.
    """
    if not len(elements):
        return None
    bins = max(64, 1 << (len(elements) - 1).bit_length())
    counts = np.bincount((elements & np.uint64(bins - 1)).view(np.int64), minlength=bins)
    return np.packbits(counts.astype(np.uint8) & 1).view(np.int64)


def shingle_rows(docs: DataFrame) -> DataFrame:
    """(id, text_key, n_shingles, node, sketch) per document of (id, text), and in further rows (content, n)
    of the parts' contents that several sets of one task share."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hashes, seen, contents, waiting = _word_hashes(), set(), [], 0
        for batch in _portions(batches):
            sets = [shingle_set(t.as_py(), hashes) for t in batch.column("text")]
            nodes = [_node(s) for s in sets]
            yield pa.RecordBatch.from_arrays(
                [batch.column("id"), batch.column("text_key"), pa.array(map(len, sets), pa.int64()), pa.array(nodes, pa.int64()),
                 pa.array(map(_sketch, sets), words), pa.nulls(len(sets), pa.int64()), pa.nulls(len(sets), pa.int64())], names)
            for elements, node in zip(sets, nodes):
                if node not in seen:
                    seen.add(node)
                    contents += [found for _, found, _, _ in part_contents(elements)]
                    waiting += len(elements)
            if waiting > CONTENTS_AT_ONCE:
                yield shared(contents, batch)
                seen, contents, waiting = set(), [], 0
        if contents:
            yield shared(contents, batch)
            contents.clear()
            return_memory()

    def shared(contents: list[np.ndarray], like: pa.RecordBatch) -> pa.RecordBatch:
        found, n = np.unique(np.concatenate(contents), return_counts=True)
        found, n = found[n > 1].view(np.int64), n[n > 1]
        none = [pa.nulls(len(n), like.column("id").type), *[pa.nulls(len(n), pa.int64())] * 3, pa.nulls(len(n), words)]
        return pa.RecordBatch.from_arrays([*none, pa.array(found), pa.array(n)], names)

    names, words = ["id", "text_key", "n_shingles", "node", "sketch", "content", "n"], pa.list_(pa.int64())
    kind = docs.schema["id"].dataType.simpleString()
    return docs.select("id", "text", F.xxhash64("text").alias("text_key")).mapInArrow(
        count, f"id {kind}, text_key long, n_shingles long, node long, sketch array<long>, content long, n long")


def shared_signatures(texts: DataFrame, contents: DataFrame) -> DataFrame:
    """Distinct (signature, node) of all signatures that several different sets have.

    ``contents`` has the counts (content, n) that order the signatures; only
    the ``COMMON_CONTENTS`` most common ones are broadcast.
    """
    common = contents.where(most_frequent(contents, COMMON_CONTENTS)).toArrow()
    shared = texts.sparkSession.sparkContext.broadcast((common["content"].to_numpy(), common["n"].to_numpy()))

    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hashes, commonness = _word_hashes(), Commonness(*shared.value)
        for batch in _portions(batches):
            sets = [s for t in batch.column(0) if len(s := shingle_set(t.as_py(), hashes))]
            found = [signatures(s, commonness) for s in sets]
            if found:
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.concatenate(found).view(np.int64)),
                     pa.array(np.repeat(np.array([_node(s) for s in sets]), [len(f) for f in found]))],
                    ["signature", "node"])

    def keep_shared(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Rows come sorted; the last row of a batch waits for what follows."""
        held = np.empty((2, 0), np.int64)
        before = None  # signature of the last row that was passed on or dropped
        for batch in batches:
            if not batch.num_rows:
                continue
            rows = np.concatenate([held, np.stack([c.to_numpy() for c in batch.columns])], 1)
            new = np.concatenate([[True], (rows[:, 1:] != rows[:, :-1]).any(0)])
            rows = rows[:, new]
            yield _shared(rows[:, :-1], before, rows[0, -1])
            before = rows[0, -2] if rows.shape[1] > 1 else before
            held = rows[:, -1:]
        yield _shared(held, before, None)

    rows = texts.select("text").mapInArrow(sign, "signature long, node long")
    return (rows.repartition("signature").sortWithinPartitions("signature", "node")
            .mapInArrow(keep_shared, "signature long, node long"))


def _shared(rows: np.ndarray, before: int | None, after: int | None) -> pa.RecordBatch:
    """The distinct sorted ``rows`` whose signature a neighbouring row has, too."""
    keys = rows[0]
    same = keys[1:] == keys[:-1]
    keep = np.zeros(len(keys), bool)
    keep[:-1] |= same
    keep[1:] |= same
    if len(keys):
        keep[0] |= before is not None and keys[0] == before
        keep[-1] |= after is not None and keys[-1] == after
    return pa.RecordBatch.from_arrays([pa.array(c[keep]) for c in rows], ["signature", "node"])


def possible_pairs(pairs: DataFrame, nodes: DataFrame) -> DataFrame:
    """The ``pairs`` (a, b) that may be similar by the sizes and sketches in ``nodes`` (node, n_shingles, sketch).

    A bin in which one set has an odd and the other an even number of elements
    holds an element that only one of them has, so no similar pair is lost.
    """
    side = lambda name: nodes.select(F.col("node").alias(name), F.col("n_shingles").alias(f"n_{name}"), F.col("sketch").alias(f"of_{name}"))
    both = pairs.join(side("b"), "b").join(side("a"), "a")
    differing = lambda x, y: F.zip_with(x, y, lambda v, w: v.bitwiseXOR(w))

    def fitted(name: str, other: str) -> Column:
        half = F.shiftright(F.size(name), 1)
        return F.when(F.size(name) > F.size(other), differing(F.slice(name, 1, half), F.slice(name, half + 1, half))).otherwise(F.col(name))

    least = F.aggregate(differing(fitted("of_a", "of_b"), fitted("of_b", "of_a")), F.lit(0), lambda n, word: n + F.bit_count(word))
    return (both.where(DENOMINATOR * F.least("n_a", "n_b") >= NUMERATOR * F.greatest("n_a", "n_b"))
            .where((DENOMINATOR + NUMERATOR) * least <= (DENOMINATOR - NUMERATOR) * (F.col("n_a") + F.col("n_b"))).select("a", "b"))


def _ends(pairs: DataFrame) -> DataFrame:
    return pairs.select(F.explode(F.array("a", "b")).alias("node")).distinct()


def _compared(pairs: DataFrame, sets: DataFrame) -> DataFrame:
    """``pairs`` (a, b) with ``union``, the size of their sets' union, and ``excess``, at least 0 if they are similar."""
    first = pairs.join(sets.select(F.col("node").alias("b"), F.col("elements").alias("of_b")), "b")
    both = first.join(sets.select(F.col("node").alias("a"), F.col("elements").alias("of_a")), "a")
    sizes = both.select("a", "b", F.size(F.array_intersect("of_a", "of_b")).cast("long").alias("common"),
                        (F.size("of_a") + F.size("of_b")).cast("long").alias("both"))
    union = F.col("both") - F.col("common")
    return sizes.select("a", "b", union.alias("union"), (DENOMINATOR * F.col("common") - NUMERATOR * union).alias("excess"))


def similar_pairs(pairs: DataFrame, nodes: DataFrame, sets_of: Callable[..., DataFrame]) -> DataFrame:
    """The ``pairs`` (a, b) whose sets are similar enough.

    ``nodes`` has the sets' sizes and sketches. ``sets_of`` gives (node, elements)
    for some nodes, with 32-bit elements or, if ``whole``, those of 64 bits.
    About union^2 / 2^33 of the short elements coincide by chance; the margin
    within which they do not decide is far above that.
    """
    possible = stored(possible_pairs(pairs, nodes), "possible-pairs")
    margin = 3 + F.col("union") / 1000 + F.col("union") * F.col("union") / 2.0**31
    near = F.abs("excess") <= (NUMERATOR + DENOMINATOR) * margin
    found = stored(_compared(possible, sets_of(_ends(possible))).select("a", "b", "excess", near.alias("near"))
                   .where("near or excess >= 0"), "compared")
    sure, open_pairs = found.where("not near").select("a", "b"), found.where("near").select("a", "b")
    if open_pairs.isEmpty():
        return sure
    return sure.unionAll(_compared(open_pairs, sets_of(_ends(open_pairs), whole=True)).where("excess >= 0").select("a", "b"))


def _sets_of(docs: DataFrame, nodes: DataFrame, members: DataFrame, whole: bool = False) -> DataFrame:
    """(node, elements) of the sets in ``nodes``, each read from the text of one of its members.

    Elements have 64 bits if ``whole``, else the upper 32 of them.
    """
    kind = pa.int64() if whole else pa.int32()

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hashes = _word_hashes()
        for batch in _portions(batches):
            sets = [s for t in batch.column(0) if len(s := shingle_set(t.as_py(), hashes))]
            yield pa.RecordBatch.from_arrays(
                [pa.array(map(_node, sets), pa.int64()), pa.array([s.view(np.int64) if whole else (s >> np.uint64(32)).astype(np.uint32).view(np.int32) for s in sets],
                                                                   pa.list_(kind))],
                ["node", "elements"])

    marks = mark_keys(members.join(nodes, "node", "left_semi").select(F.col("first.row_key")), "row_key", wanted=F.lit(True))
    marked = flag_marked(docs.select("text", F.xxhash64("id", F.xxhash64("text")).alias("row_key")), marks, "row_key")
    sets = stored(marked.where("wanted").select("text").mapInArrow(read, f"node long, elements array<{'long' if whole else 'int'}>"), "element-sets")
    # Rows that repeat an id and its text give their set more than once.
    repeated = sets.groupBy("node").count().where("count > 1")
    return sets if repeated.isEmpty() else stored(sets.dropDuplicates(["node"]), "element-sets")


def _star(groups: DataFrame) -> DataFrame:
    """Pairs (a, b) of each set with the smallest one of each of its groups."""
    centre = groups.groupBy("signature").agg(F.min("node").alias("a"))
    return groups.join(centre, "signature").where("a < node").select("a", F.col("node").alias("b")).distinct()


def _open_groups(groups: DataFrame, labels: DataFrame) -> DataFrame:
    """(signature, node, label) of the groups whose sets are in several components."""
    placed = groups.join(labels, "node", "left").select("signature", "node", F.coalesce("label", "node").alias("label"))
    several = (placed.groupBy("signature").agg(F.min("label").alias("low"), F.max("label").alias("high"))
               .where("low < high").select("signature"))
    return placed.join(several, "signature", "left_semi")


def _apart(placed: DataFrame) -> DataFrame:
    """Every pair of sets that share a group but not a component."""
    met = placed.select("signature", "label").distinct()
    met = (met.withColumnRenamed("label", "label_a").join(met.withColumnRenamed("label", "label_b"), "signature")
           .where("label_a < label_b"))
    side = lambda name: placed.select("signature", F.col("node").alias(name), F.col("label").alias(f"label_{name}"))
    return (met.join(side("a"), ["signature", "label_a"]).join(side("b"), ["signature", "label_b"])
            .select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct())


def _tiles(placed: DataFrame, sets: DataFrame) -> DataFrame:
    """The sets of large groups, dealt so that every two that share a group share a tile, too.

    Groups with common members form a block. A block of more than
    ``TILE_ELEMENTS`` elements is cut into parts, and each two parts make a tile.
    """
    centre = placed.groupBy("signature").agg(F.min("node").alias("a"))
    blocks = connected_components(placed.join(centre, "signature").select("a", F.col("node").alias("b")))
    members = (sets.join(blocks.withColumnRenamed("label", "block"), "node")
               .join(placed.select("node", "label").distinct(), "node"))
    parts = members.groupBy("block").agg(F.ceil(F.sum(F.size("elements")) / TILE_ELEMENTS).cast("int").alias("parts"))
    part = F.pmod(F.xxhash64("node"), F.col("parts")).cast("int")
    return (members.join(parts, "block").withColumn("part", part)
            .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)))
            .select("block", F.least("part", "other").alias("i"), F.greatest("part", "other").alias("j"),
                    "node", "label", "elements"))


def _links_in_tile(tile: pa.Table) -> pa.Table:
    """Links (a, b) that join the components in a tile: enough to connect them, not all there are."""
    node, label = tile["node"].to_numpy(), tile["label"].to_numpy()
    lists = tile["elements"].combine_chunks()
    sizes = np.diff(lists.offsets.to_numpy())
    owner = np.repeat(np.arange(len(node)), sizes)
    element = np.unique(lists.flatten().to_numpy(), return_inverse=True)[1]
    holders = owner[np.argsort(element, kind="stable")]
    bounds = np.concatenate([[0], np.cumsum(np.bincount(element))])
    group = np.unique(label, return_inverse=True)[1]
    first = np.cumsum(sizes) - sizes
    links = []
    for i in range(len(node)):
        own = element[first[i]:first[i] + sizes[i]]
        lengths = bounds[own + 1] - bounds[own]
        at = np.arange(lengths.sum()) + np.repeat(bounds[own] - np.cumsum(lengths) + lengths, lengths)
        common = np.bincount(holders[at], minlength=len(node))
        similar = DENOMINATOR * common >= NUMERATOR * (sizes + sizes[i] - common)
        for k in np.flatnonzero(similar & (group != group[i])):
            if group[k] != group[i]:
                links.append((min(node[i], node[k]), max(node[i], node[k])))
                group[group == group[k]] = group[i]
    a, b = np.array(links, np.int64).reshape(-1, 2).T
    return pa.table({"a": a, "b": b})


def similar_documents(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per document: id, ``text_key``, ``n_shingles`` and ``component_id``, the smallest linked id."""
    docs = docs.select(F.col(id_col).alias("id"), text_of(text_col).alias("text"))
    counted = stored(shingle_rows(docs), "shingle-rows")
    rows = counted.where("content is null")
    contents = stored(counted.where("content is not null").groupBy("content").agg(F.sum("n").alias("n")), "contents")
    nodes = stored(rows.where("node is not null").groupBy("node")
                   .agg(F.min("id").alias("first_id"),
                        F.min(F.struct("id", F.xxhash64("id", "text_key").alias("row_key"))).alias("first"),
                        F.first("n_shingles").alias("n_shingles"), F.first("sketch").alias("sketch")), "shingle-sets")
    groups = stored(shared_signatures(docs, contents), "shared-signatures")

    sets_of = lambda some, whole=False: _sets_of(docs, some, nodes, whole)
    near = stored(_star(groups), "pairs")
    links = stored(similar_pairs(near, nodes, sets_of), "similar")
    labels = connected_components(links)

    placed = stored(_open_groups(groups, labels), "open-groups")
    large = placed.groupBy("signature").count().where(F.col("count") > LARGE_GROUP).select("signature")
    few = _apart(placed.join(large, "signature", "left_anti")).join(near, ["a", "b"], "left_anti")
    many = stored(placed.join(large, "signature", "left_semi"), "large-groups")
    links = links.unionAll(stored(similar_pairs(few, nodes, sets_of), "similar"))
    if not many.isEmpty():
        tiles = _tiles(many, sets_of(many.select("node"), whole=True)).groupBy("block", "i", "j")
        links = links.unionAll(stored(tiles.applyInArrow(_links_in_tile, "a long, b long"), "similar"))
    labels = connected_components(links)

    named = nodes.join(labels, "node", "left").select("node", "first_id", F.coalesce("label", "node").alias("label"))
    names = stored(named.join(named.groupBy("label").agg(F.min("first_id").alias("component_id")), "label")
                   .select("node", "component_id"), "component-names")
    alone = rows.where("node is null").select("id", "text_key", "n_shingles", F.col("id").alias("component_id"))
    return (rows.join(names, "node").select("id", "text_key", "n_shingles", "component_id").unionAll(alone)
            .withColumnRenamed("id", id_col))


def drop_similar(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The rows of ``docs`` that stay when each group of linked documents keeps its smallest id.

    Only rows whose text may be among the dropped ones are shuffled. Rows that
    repeat both id and text stay or go together.
    """
    found = stored(similar_documents(docs, id_col, text_col), "similar-documents")
    dropped = (found.where(~F.col(id_col).eqNullSafe(F.col("component_id")))
               .select(F.col(id_col).alias("gone_id"), F.col("text_key").alias("gone_key")).distinct())
    rows = docs.select(F.struct("*").alias("row"), F.col(id_col).alias("id"), F.xxhash64(text_of(text_col)).alias("text_key"))
    rows = flag_marked(rows, mark_keys(dropped, "gone_key", maybe=F.lit(True)), "text_key")
    checked = rows.where("maybe").join(
        dropped, (F.col("text_key") == F.col("gone_key")) & F.col("id").eqNullSafe(F.col("gone_id")), "left_anti")
    return rows.where("not maybe").select("row.*").unionAll(checked.select("row.*"))
