"""The corpus operators applied to a folder of tables (``documents.parquet`` and others)."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.llm.bpe import encode_and_decode
from strata.llm.decontamination import find_benchmark, hit_words
from strata.llm.exact_dedup import duplicate_groups
from strata.llm.labelled import held_out
from strata.llm.language_model import LanguageModel, score_texts
from strata.llm.ngram_join import similar_documents
from strata.llm.packing import pack_sequences
from strata.llm.quality import score_quality, train_quality
from strata.llm.secret_rules import BASE_RULES
from strata.llm.secrets import find_secrets, joined_spans
from strata.llm.sharding import write_shards
from strata.llm.tables import text_of
from strata.llm.token_counts import count_tokens
from strata.llm.toxicity import THRESHOLD, score_toxicity, train_toxicity
from strata.llm.word_tokens import cut_pieces, encode_words

# Longest text, in tokens, that fits the context a model is trained with.
CONTEXT_TOKENS = 512
# Tokens of a packed training sequence.
SEQUENCE_TOKENS = 2048
# Texts below this quality score are judged bad; low, so that doubtful texts stay.
QUALITY_THRESHOLD = 0.3


def read(spark: SparkSession, sf_dir: str, table: str) -> DataFrame:
    return spark.read.parquet(f"{sf_dir.rstrip('/')}/{table}.parquet")


def tokenizer_file(name: str) -> str:
    """A vocabulary file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def exact_dedup(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Per document: the id of the equal text that stays, the group's size and the text's hash."""
    return duplicate_groups(read(spark, sf_dir, "documents"),
                            extra={"text_sha256": F.sha2(text_of(), 256)})


def secret_scan(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Per document: counts of the base kinds of secrets, a hash of their spans, and all spans."""
    found = find_secrets(read(spark, sf_dir, "documents").select("doc_id", "text"))
    of_kind = lambda kind: F.size(F.filter("secrets", lambda s: s["kind"] == kind)).cast("long")
    base = F.filter("secrets", lambda s: s["rank"] < len(BASE_RULES))
    return found.select("doc_id", *(of_kind(r.kind).alias(f"n_{r.kind}") for r in BASE_RULES),
                        F.sha2(joined_spans(base), 256).alias("base_sha256"),
                        joined_spans(F.col("secrets")).alias("spans"))


def token_counts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Per document: bytes, tokens, and whether it exceeds the context."""
    docs = read(spark, sf_dir, "documents").select("doc_id", "text")
    return (count_tokens(docs, tokenizer_file("byte_bpe_50k.json"))
            .select("doc_id", F.octet_length(text_of()).cast("long").alias("n_bytes"), "n_tokens",
                    (F.col("n_tokens") > CONTEXT_TOKENS).alias("over_limit")))


def bpe_round_trip(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Per document: number of token ids, their hash, and the hash of the text decoded from them."""
    ranks = tokenizer_file("byte_bpe_50k.tiktoken")
    docs = read(spark, sf_dir, "documents").select("doc_id", "text")
    coded = encode_and_decode(docs, ranks)
    return coded.select("doc_id", F.size("token_ids").cast("long").alias("n_tokens"),
                        F.sha2(F.array_join("token_ids", " "), 256).alias("ids_sha256"),
                        F.sha2("decoded", 256).alias("decoded_sha256"))


def shard_plan(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Per document: the shard it was written to, with the shard's bytes and documents."""
    written = (write_shards(read(spark, sf_dir, "documents"))
               .select("doc_id", F.octet_length(text_of()).cast("long").alias("n_bytes"), "shard"))
    sizes = written.groupBy("shard").agg(F.sum("n_bytes").alias("shard_bytes"), F.count("*").alias("shard_docs"))
    return written.join(sizes, "shard").select("doc_id", "n_bytes", "shard", "shard_bytes", "shard_docs")


def quality_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Per document: quality score and verdict; ``held_out`` rows took no part in training."""
    docs = read(spark, sf_dir, "documents").select("doc_id", "text")
    scored = score_quality(docs, train_quality(docs, read(spark, sf_dir, "labels")))
    return scored.select("doc_id", held_out().alias("held_out"), "score",
                         (F.col("score") >= QUALITY_THRESHOLD).cast("int").alias("predicted"))


def toxicity_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Per document: toxicity score and verdict; ``held_out`` rows took no part in training."""
    docs = read(spark, sf_dir, "documents").select("doc_id", "text")
    scored = score_toxicity(docs, train_toxicity(docs, read(spark, sf_dir, "labels")))
    return scored.select("doc_id", held_out().alias("held_out"), "score",
                         (F.col("score") >= THRESHOLD).cast("int").alias("predicted"))


def benchmark_overlap(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Per document: words, words that occur in the benchmark, and the items they come from."""
    found = find_benchmark(read(spark, sf_dir, "documents").select("doc_id", "text"), read(spark, sf_dir, "benchmark"))
    return found.select("doc_id", "found.n_words", hit_words().alias("n_hit"),
                        F.size("found.items").cast("long").alias("n_items"),
                        F.sha2(F.array_join("found.items", ","), 256).alias("items_sha256"),
                        (hit_words() > 0).alias("contaminated"))


def language_model_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Per document: tokens and log10 probabilities; ``held_out`` rows took no part in training."""
    docs = read(spark, sf_dir, "documents").select("doc_id", "text")
    model = LanguageModel(docs.where(~held_out(fold=1)).select(text_of().alias("text")))
    return score_texts(docs, model).select("doc_id", held_out(fold=1).alias("held_out"), "n_tokens", "n_known",
                                           "train_tokens", "base_score", "score")


def ngram_join(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Per document: size of its shingle set and the smallest id among the documents linked with it."""
    return similar_documents(read(spark, sf_dir, "documents")).drop("text_key")


def packed_sequences(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Per piece of a document: its ids' checksum, and its place in a training sequence."""
    docs = read(spark, sf_dir, "documents").select("doc_id", "text")
    coded = encode_words(docs, tokenizer_file("word_bpe_49k.json")).drop("text")
    pieces = cut_pieces(coded, SEQUENCE_TOKENS).withColumn("ids_crc32", F.crc32("ids")).drop("ids")
    return pack_sequences(pieces, SEQUENCE_TOKENS).select(
        "doc_id", "piece", "start", "length", "ids_crc32", "sequence_id", "offset")
