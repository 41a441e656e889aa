"""Training rows for the text classifiers: a bounded sample of labelled documents."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from strata.llm.tables import text_of

# Labelled documents per class that a classifier learns from, at most.
SAMPLE_PER_CLASS = 2500
FOLDS = 5


def held_out(id_col: str = "doc_id", fold: int = 0) -> Column:
    """Whether a document is kept out of training: one fold of five, by a checksum of its id."""
    return F.coalesce(F.crc32(F.col(id_col).cast("string")) % FOLDS == fold, F.lit(False))


def training_texts(docs: DataFrame, labels: DataFrame, label: str,
                   per_class: int = SAMPLE_PER_CLASS) -> DataFrame:
    """(text, label) of up to ``per_class`` labelled documents of each class.

    The documents are those whose hashed id is smallest, so the sample is the
    same on every run; held-out documents and null labels are left out. Only
    the chosen ids, bounded by ``per_class``, are broadcast to the texts' scan.
    """
    open_rows = (labels.where(F.col(label).isin(0, 1) & F.col("doc_id").isNotNull() & ~held_out())
                 .select("doc_id", F.col(label).cast("int").alias("label")).distinct())
    chosen = [open_rows.where(F.col("label") == y).orderBy(F.xxhash64("doc_id"), "doc_id").limit(per_class)
              for y in (0, 1)]
    return (docs.select("doc_id", text_of().alias("text"))
            .join(F.broadcast(chosen[0].unionAll(chosen[1])), "doc_id").select("text", "label"))
