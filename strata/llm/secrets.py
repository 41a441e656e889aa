"""Secret scan over a trigram inverted index.

Each rule's pattern implies a Boolean query over trigrams
(``secret_rules.trigram_query``). One pass over the texts builds the postings
of the trigrams that the rules ask for; intersecting them gives each rule's
candidate texts, and only those are searched with the rule's pattern. Rules
without a mandatory trigram search every text. Postings are keyed by a hash of
the text and stay rows, so a trigram that most texts hold fills no single
group; the candidates return to the scan as bitmaps of fixed size.

Defined cases: a null text counts as empty and has no secrets; positions count
code points, from 0, end exclusive; matches of one kind never overlap and are
taken from the left; repeated rows give repeated results.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from strata.llm.secret_rules import RULES, Rule, trigram_query
from strata.llm.tables import flag_marked, mark_keys, stored, text_of


# Matches whose spans are appended to one array.
BLOCK = 64


def _trigram_pattern(trigrams: list[str]) -> str:
    """A look-ahead that captures any of ``trigrams``, also where they overlap."""
    quoted = lambda s: "".join(c if c.isalnum() else f"\\x{ord(c):02x}" for c in s)
    by_first: dict[str, list[str]] = {}
    for t in trigrams:
        by_first.setdefault(t[0], []).append(quoted(t[1:]))
    return f"(?=({'|'.join(f'{quoted(c)}(?:{"|".join(rest)})' for c, rest in sorted(by_first.items()))}))"


def candidates(texts: DataFrame, rules: tuple[Rule, ...]) -> DataFrame:
    """(rule, text_key) of every text whose trigrams satisfy the rule's query.

    ``texts`` has ``text`` and its hash ``text_key``.
    """
    queries = {r.kind: trigram_query(r.pattern) for r in rules}
    terms = [(kind, len(clauses), c, a, len(alternative), trigram)
             for kind, clauses in queries.items() for c, clause in enumerate(clauses)
             for a, alternative in enumerate(clause) for trigram in sorted(alternative)]
    pattern = _trigram_pattern(sorted({t[-1] for t in terms}))
    postings = stored(
        texts.select("text_key", F.explode(F.array_distinct(
            F.regexp_extract_all(F.lower("text"), F.lit(pattern), F.lit(1)))).alias("trigram")),
        "trigram-postings")
    wanted = texts.sparkSession.createDataFrame(
        terms, "rule string, clauses int, clause int, alternative int, needed int, trigram string")
    return (postings.distinct().join(F.broadcast(wanted), "trigram")  # as many rows as the rules have trigrams
            .groupBy("text_key", "rule", "clauses", "clause", "alternative", "needed").count()
            .where("count = needed")
            .groupBy("text_key", "rule", "clauses").agg(F.count_distinct("clause").alias("met"))
            .where("met = clauses").select("rule", "text_key"))


def _spans(text: Column, rule: Rule, order: int) -> Column:
    """Array of (start, order, end, kind) of the rule's matches in ``text``.

    Splitting at the matches gives the lengths of the gaps between them, from
    which the positions follow. Appending copies an array, so spans are gathered
    in blocks: a text with very many matches takes hardly longer per match.
    """
    pattern = F.lit(rule.pattern)
    pieces = F.arrays_zip(F.split(text, rule.pattern, -1).alias("gap"),
                          F.regexp_extract_all(text, pattern, F.lit(0)).alias("hit"),
                          F.regexp_extract_all(text, pattern, F.lit(rule.value_group)).alias("value"))
    none = F.array().cast("array<struct<start:int,rank:int,end:int,kind:string>>")

    def step(done: Column, piece: Column) -> Column:
        start = done["at"] + F.length(piece["gap"])
        end = start + F.coalesce(F.length(piece["hit"]), F.lit(0))
        span = F.struct(start.alias("start"), F.lit(order).alias("rank"), end.alias("end"),
                        F.lit(rule.kind).alias("kind"))
        keep = piece["hit"].isNotNull() & (F.length(piece["value"]) >= rule.value_chars)
        return F.struct(end.alias("at"),
                        F.when(keep, F.concat(done["spans"], F.array(span))).otherwise(done["spans"]).alias("spans"))

    def all_spans(pieces: Column) -> Column:
        def next_block(done: Column, block: Column) -> Column:
            start = F.struct(done["last"]["at"].alias("at"), none.alias("spans"))
            return F.struct(F.aggregate(F.slice(pieces, block * BLOCK + 1, BLOCK), start, step).alias("last"),
                            F.concat(done["blocks"], F.array(done["last"]["spans"])).alias("blocks"))

        begin = F.struct(F.struct(F.lit(0).alias("at"), none.alias("spans")).alias("last"),
                         F.array().cast("array<array<struct<start:int,rank:int,end:int,kind:string>>>").alias("blocks"))
        return F.aggregate(F.sequence(F.lit(0), F.floor(F.size(pieces) / BLOCK).cast("int")), begin, next_block,
                           lambda done: F.concat(F.flatten(done["blocks"]), done["last"]["spans"]))

    # The transformation of a single element gives the pieces a name, so they are found once.
    return F.when(text.rlike(rule.pattern), F.transform(F.array(pieces), all_spans)[0]).otherwise(none)


def find_secrets(docs: DataFrame, text_col: str = "text", rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """``docs`` with a column ``secrets``: (start, rank, end, kind) of every match, in order.

    It replaces a column of that name.
    """
    rows = docs.select(F.struct("*").alias("row"), text_of(text_col).alias("text"))
    rows = rows.withColumn("text_key", F.xxhash64("text"))
    indexed = tuple(r for r in rules if trigram_query(r.pattern))
    if indexed:
        found = candidates(rows.select("text", "text_key"), indexed)
        marks = mark_keys(found, "text_key", **{r.kind: F.col("rule") == r.kind for r in indexed})
        rows = flag_marked(rows, marks, "text_key")
    none = F.array().cast("array<struct<start:int,rank:int,end:int,kind:string>>")
    spans = [F.when(F.col(r.kind), _spans(F.col("text"), r, i)).otherwise(none) if r in indexed
             else _spans(F.col("text"), r, i) for i, r in enumerate(rules)]
    kept = [F.col("row")[c].alias(c) for c in docs.columns if c.lower() != "secrets"]
    return rows.select(*kept, F.array_sort(F.concat(*spans)).alias("secrets"))


def joined_spans(spans: Column) -> Column:
    """``kind:start:end`` of each span, comma-joined."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
