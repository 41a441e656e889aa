"""Language-model scores of texts under a hierarchical Pitman-Yor model.

Tokens are lower-case words, then one end per text. A token's context is the
word before it, or the end for a text's first word. Each context has a
restaurant (``pitman_yor``) of the words that followed it, and all share one
parent restaurant, which knows every word and one further, unknown word. A
text's score sums the log probabilities of its tokens under the seating
averaged over the sweeps; ``perplexity`` gives it per token.

Pairs of words are counted over all training texts, and restaurants are seated
pair by pair, so a frequent context is spread over many tasks. A pair that came
once always has one table; only the others take part in the sweeps.

The probability after a context is that of the parent restaurant times the
context's share for new tables, and more if the pair was seen. So a text's
score is a sum of one entry per word and one per seen pair. The most common
entries are broadcast, ``HEAD_ENTRIES`` at most; what else a text holds is
shuffled to meet the rest of them.

Defined cases: a null text counts as empty and consists of the end alone; with
no training texts every word is unknown; repeated rows score alike.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from strata.llm.part_enum import MIX, WordHashes
from strata.llm.pitman_yor import BURN_IN, DISCOUNT, STRENGTH, SWEEPS, BatchDraws, seat
from strata.llm.tables import most_frequent, stored, text_of

# Entries of words and pairs that are broadcast.
HEAD_ENTRIES = 400_000
# Tokens whose pairs a task counts together.
TOKENS_AT_ONCE = 4_000_000
# Rows that are seated together: the most frequent pair sets the number of steps, however many rows take part.
SEATED_AT_ONCE = 500_000
END = np.zeros(1, np.uint64)


def pair_keys(before: np.ndarray, words: np.ndarray) -> np.ndarray:
    """Hashes of pairs of hashed words."""
    return (before + np.uint64(1)) * MIX + words


def count_pairs(texts: DataFrame) -> DataFrame:
    """(before, word, n) over the column ``text``: summed in each task before the shuffle."""
    def counted(parts: list[np.ndarray]) -> pa.RecordBatch:
        words = np.concatenate(parts)
        before = np.roll(words, 1)  # the last word is an end
        _, at, n = np.unique(pair_keys(before, words), return_index=True, return_counts=True)
        return pa.RecordBatch.from_arrays([pa.array(before[at].view(np.int64)), pa.array(words[at].view(np.int64)), pa.array(n)],
                                          ["before", "word", "n"])

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hashes, parts, waiting = WordHashes(), [], 0
        for batch in batches:
            for text in batch.column(0):
                parts += [hashes(text.as_py()), END]
                waiting += len(parts[-2]) + 1
                if waiting > TOKENS_AT_ONCE:
                    yield counted(parts)
                    parts, waiting = [], 0
        if parts:
            yield counted(parts)

    return (texts.select("text").mapInArrow(count, "before long, word long, n long")
            .groupBy("before", "word").agg(F.sum("n").alias("n")))


def _with_words(pairs: DataFrame, words: DataFrame) -> DataFrame:
    """``pairs`` with the context's weight for new tables (``opening``) and the word's ``chance`` in the parent restaurant."""
    return (pairs.join(words.select(F.col("key").alias("before"), "opening"), "before")
            .join(words.select(F.col("key").alias("word"), "chance"), "word"))


def in_blocks(batches: Iterator[pa.RecordBatch], rows: int = SEATED_AT_ONCE) -> Iterator[pa.Table]:
    """The batches as chunks of tables of at least ``rows`` rows each, but for the last."""
    held, waiting = [], 0
    for batch in batches:
        held.append(batch)
        waiting += batch.num_rows
        if waiting >= rows:
            yield pa.Table.from_batches(held)
            held, waiting = [], 0
    if waiting:
        yield pa.Table.from_batches(held)


def _seat_block(block: pa.Table, keys: np.ndarray, customers: str, weight: np.ndarray | float, sweep: int, times: int = 1) -> pa.Array:
    """The mean number of tables of each row's ``customers`` when they are seated several ``times``."""
    draws = BatchDraws(keys, [len(chunk) for chunk in block.column(0).chunks], sweep)
    return pa.array(sum(seat(block[customers].to_numpy(), weight, draws) for _ in range(times)) / times)


def _seated(pairs: DataFrame, words: DataFrame, sweep: int, times: int = 1) -> DataFrame:
    """(before, word, n, tables) of ``pairs``, seated anew; the mean of several ``times``."""
    def seats(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in in_blocks(batches):
            keys = block["before"].to_numpy() ^ block["word"].to_numpy()
            tables = _seat_block(block, keys, "n", block["weight"].to_numpy(), sweep, times)
            yield from block.drop_columns("weight").append_column("tables", tables).combine_chunks().to_batches()

    return (_with_words(pairs, words).select("before", "word", "n", (F.col("opening") * F.col("chance")).alias("weight"))
            .mapInArrow(seats, "before long, word long, n long, tables double"))


def _parent_seated(words: DataFrame, weight: float, sweep: int) -> DataFrame:
    """``words`` with the tables of the parent restaurant (``own``) seated anew."""
    def seats(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in in_blocks(batches):
            own = _seat_block(block, block["key"].to_numpy(), "customers", weight, sweep)
            yield from block.append_column("own", own).combine_chunks().to_batches()

    words = words.drop("own")
    return words.mapInArrow(seats, ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in words.schema) + ", own double")


class LanguageModel:
    """Counts and tables of all words and pairs, and the ``entries`` that scores are made of."""

    def __init__(self, texts: DataFrame):
        """``texts`` has the non-null column ``text``."""
        pairs = stored(count_pairs(texts), "word-pairs")
        once, several = pairs.where("n = 1"), pairs.where("n > 1")
        words = stored(
            pairs.groupBy(F.col("word").alias("key"))
            .agg(F.sum("n").alias("n"), F.count("*").cast("double").alias("customers"), F.count_if(F.col("n") == 1).alias("once_after"))
            .join(pairs.groupBy(F.col("before").alias("key"))
                  .agg(F.count("*").cast("double").alias("tables"), F.count_if(F.col("n") == 1).alias("once_before")), "key")
            .withColumns({"own": F.lit(1.0), "total": F.lit(0.0)}), "words")
        self.n_tokens, self.n_words = (x or 0 for x in words.agg(F.sum("n"), F.count("*")).first())
        kept = SWEEPS - BURN_IN
        self.unknown_chance = 0.0
        for sweep in range(SWEEPS):
            customers, own = (x or 0.0 for x in words.agg(F.sum("customers"), F.sum("own")).first())
            weight = (STRENGTH + DISCOUNT * own) / (self.n_words + 1)
            words = words.withColumns({
                "opening": STRENGTH + DISCOUNT * F.col("tables"),
                "chance": (F.col("customers") - DISCOUNT * F.col("own") + weight) / (STRENGTH + customers)})
            if sweep >= BURN_IN:
                words = words.withColumn("total", F.col("total") + F.col("chance") / kept)
                self.unknown_chance += weight / (STRENGTH + customers) / kept
            if sweep < SWEEPS - 1:
                words = stored(_parent_seated(self._with_tables(words, _seated(several, words, sweep)), weight, sweep), "words")
        words = words.withColumn("chance", F.col("total"))
        several = stored(_seated(several, words, SWEEPS, kept), "pair-tables")
        words = self._with_tables(words, several).withColumn("opening", STRENGTH + DISCOUNT * F.col("tables"))
        self.words = stored(words.select("key", "n", "opening", "chance", (F.col("opening") / (STRENGTH + F.col("n"))).alias("share")), "words")
        tables = once.withColumn("tables", F.lit(1.0)).unionAll(several)
        more = F.log10(1 + (F.col("n") - DISCOUNT * F.col("tables")) / (F.col("opening") * F.col("chance")))

        def keyed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                before, word = (batch[c].to_numpy().view(np.uint64) for c in ("before", "word"))
                yield pa.RecordBatch.from_arrays([pa.array(pair_keys(before, word).view(np.int64)), batch["n"], batch["score"]],
                                                 ["key", "n", "score"])

        of_pairs = (_with_words(tables, self.words).select("before", "word", "n", more.alias("score"))
                    .mapInArrow(keyed, "key long, n long, score double"))
        of_words = self.words.select("key", "n", F.log10(F.col("chance") * F.col("share")).alias("score"), F.lit(True).alias("is_word"))
        self.entries = stored(of_words.unionAll(of_pairs.withColumn("is_word", F.lit(False))), "model-entries")

    @staticmethod
    def _with_tables(words: DataFrame, seated: DataFrame) -> DataFrame:
        """``words`` with the tables in each word's own restaurant, and those that it has in all others (``customers``)."""
        roles = F.explode(F.array(F.struct(F.col("before").alias("key"), F.col("tables").alias("here"), F.lit(0.0).alias("elsewhere")),
                                  F.struct(F.col("word").alias("key"), F.lit(0.0).alias("here"), F.col("tables").alias("elsewhere"))))
        sums = seated.select(roles.alias("role")).select("role.*").groupBy("key").agg(F.sum("here").alias("here"), F.sum("elsewhere").alias("elsewhere"))
        plus = lambda once, more: F.col(once) + F.coalesce(F.col(more), F.lit(0.0))
        return (words.join(sums, "key", "left")
                .withColumns({"tables": plus("once_before", "here"), "customers": plus("once_after", "elsewhere")}).drop("here", "elsewhere"))

    def base(self, n):
        """Additively smoothed probability of a word that came ``n`` times."""
        return (n + 0.5) / (self.n_tokens + 0.5 * (self.n_words + 1))


def score_texts(docs: DataFrame, model: LanguageModel, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per document: id, ``n_tokens``, ``n_known``, ``base_score`` and ``score`` (log10 probabilities)."""
    base = F.when(F.col("is_word"), F.log10(model.base(F.col("n")))).otherwise(0.0)
    entries = model.entries.withColumn("base", base)
    in_head = most_frequent(model.entries, HEAD_ENTRIES)
    head = entries.where(in_head).select("key", "base", "score").orderBy("key").toArrow()
    shared = docs.sparkSession.sparkContext.broadcast([head[c].to_numpy() for c in head.column_names])

    @F.pandas_udf("n_tokens long, base double, score double, rest_words long, rest array<long>")
    def look_up(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        hashes = WordHashes()
        keys, base, score = (np.append(x, x.dtype.type(0)) for x in shared.value)
        for texts in batches:
            found = []
            for text in texts:
                words = np.concatenate([hashes(text), END])
                wanted = np.concatenate([words, pair_keys(np.roll(words, 1), words)]).view(np.int64)
                at = np.searchsorted(keys[:-1], wanted)
                known = (keys[at] == wanted) & (at < len(keys) - 1)
                found.append((len(words), base[at[known]].sum(), score[at[known]].sum(),
                              np.count_nonzero(~known[:len(words)]), wanted[~known]))
            yield pd.DataFrame(found, columns=["n_tokens", "base", "score", "rest_words", "rest"])

    scored = stored(docs.select(F.col(id_col).alias("id"), look_up(text_of(text_col)).alias("found"))
                    .select("id", "found.*", F.monotonically_increasing_id().alias("row_no")), "text-scores")
    rest = (scored.select("row_no", F.explode("rest").alias("key")).join(entries.where(~in_head), "key")
            .groupBy("row_no").agg(F.count_if("is_word").alias("met"), F.sum("base").alias("base_rest"), F.sum("score").alias("score_rest")))
    unknown = F.col("rest_words") - F.coalesce("met", F.lit(0))
    plus = lambda a, b, each: F.col(a) + F.coalesce(b, F.lit(0.0)) + unknown * float(np.log10(each))
    return scored.drop("rest").join(rest, "row_no", "left").select(
        F.col("id").alias(id_col), "n_tokens", (F.col("n_tokens") - unknown).alias("n_known"),
        F.lit(model.n_tokens).cast("long").alias("train_tokens"), plus("base", "base_rest", model.base(0)).alias("base_score"),
        plus("score", "score_rest", model.unknown_chance).alias("score"))


def perplexity(score: Column, n_tokens: Column) -> Column:
    """Inverse geometric mean probability per token of a text with log10 probability ``score``."""
    return F.pow(F.lit(10.0), -score / n_tokens)
