"""The operators over a folder of Parquet tables, with production parameters; each returns its whole result."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlake.llm.byte_pairs import encode_texts
from marketlake.llm.exact_dedup import exact_duplicates
from marketlake.llm.licenses import find_licenses
from marketlake.llm.lm_scoring import text_log_probabilities
from marketlake.llm.mixing import mix_plan
from marketlake.llm.near_dedup import near_duplicates
from marketlake.llm.packing import packed_documents
from marketlake.llm.quality import fit_quality, quality_score
from marketlake.llm.repeats import periodic_runs
from marketlake.llm.secrets import BASE_RULES, find_secrets, span_text
from marketlake.llm.sharding import balanced_shards
from marketlake.llm.vector_search import top_products

SHARDS = 24
# Documents that score below this are taken for bad.
GOOD = 0.3


def documents(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/documents.parquet")


def byte_balanced_shards(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's shard and slot, for 24 contiguous shards of near-equal size."""
    placed = balanced_shards(documents(spark, folder), SHARDS)
    return placed.select("doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot",
                         F.lit(None).cast("int").alias("grown_shard"))


def fold(id_: Column, folds: int) -> Column:
    """A fixed fold for every id, from 0; fold 0 is held out of training."""
    return F.crc32(id_.cast("string").cast("binary")) % folds


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """The place of every piece of every document in sequences of 2048 tokens."""
    return packed_documents(documents(spark, folder))


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """The quality of every document, learnt from the labels outside fold 0 of 5."""
    docs = documents(spark, folder)
    labels = spark.read.parquet(f"{folder}/labels.parquet")
    model = fit_quality(docs, labels.where(fold(F.col("doc_id"), 5) != 0))
    scored = docs.select("doc_id", (fold(F.col("doc_id"), 5) == 0).alias("held_out"),
                         quality_score(spark, model, F.col("text")).alias("score"))
    return scored.withColumn("predicted", F.when(F.col("score") >= GOOD, 1).otherwise(0))


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The five largest integer inner products of every fiftieth vector with all others.

    Components are scaled by 256 and floored; vectors with a null or non-finite component take no part.
    """
    raw = F.transform("embedding", lambda x: x.cast("double"))
    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    vectors = spark.read.parquet(f"{folder}/embeddings.parquet").where(finite)
    scaled = F.transform(raw, lambda x: F.floor(x * 256).cast("long"))
    return top_products(vectors.select(F.col("vec_id").alias("id"), scaled.alias("vector"),
                                       (F.col("vec_id") % 50 == 0).alias("is_query")), 5)


def text_probabilities(spark: SparkSession, folder: str) -> DataFrame:
    """The log-probability of every document under a language model learnt outside fold 0 of 10, and a baseline."""
    trained = fold(F.col("doc_id"), 10) != 0
    scored = text_log_probabilities(documents(spark, folder), trained)
    return scored.select("doc_id", (~trained).alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score",
                         "score")


def near_copies(spark: SparkSession, folder: str) -> DataFrame:
    """Classes of documents that share four fifths of their five-word shingles."""
    return near_duplicates(documents(spark, folder))


def exact_copies(spark: SparkSession, folder: str) -> DataFrame:
    """For every document, the newest copy of its text, which stays."""
    return exact_duplicates(documents(spark, folder), keep="largest")


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Words taken from every document so that sources come near their target weights."""
    return mix_plan(documents(spark, folder))


def secret_spans(spark: SparkSession, folder: str) -> DataFrame:
    """Counts, a digest and the spans of the secrets in every document."""
    found = find_secrets(documents(spark, folder))
    kinds = [r.kind for r in BASE_RULES]
    base = F.filter("spans", lambda s: s["kind"].isin(kinds))

    def count(kind: str) -> Column:
        return F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    return found.select("doc_id", *map(count, kinds), F.sha2(span_text(base), 256).alias("base_sha256"),
                        span_text(F.col("spans")).alias("spans"))


def license_labels(spark: SparkSession, folder: str) -> DataFrame:
    """License phrases and labels of every document."""
    found = find_licenses(documents(spark, folder))
    phrases = F.filter("spans", lambda s: s["exact"])

    def labels(spans: Column) -> Column:
        return F.array_join(F.array_sort(F.array_distinct(F.transform(spans, lambda s: s["label"]))), ",")

    return found.select(
        "doc_id", "n_words", F.size(phrases).cast("long").alias("n_base"),
        F.array_min(F.transform(phrases, lambda s: s["start"])).cast("long").alias("first_word"),
        F.array_max(F.transform(phrases, lambda s: s["start"])).cast("long").alias("last_word"),
        labels(phrases).alias("base_labels"), labels(F.col("spans")).alias("labels"),
        F.coalesce(F.array_max(F.transform("spans", lambda s: s["cover"])), F.lit(0.0)).alias("score"))


def repeat_report(docs: DataFrame) -> DataFrame:
    """How often documents repeat themselves, the longest such run, and digests of all runs and of the text without them."""
    found = periodic_runs(docs)
    longest = F.array_max(F.transform("runs", lambda r: F.struct(
        r["length"].alias("length"), (-r["start"]).alias("start"), (-r["period"]).alias("period"))))
    lines = F.transform("runs", lambda r: F.concat(F.concat_ws(",", r["start"], r["length"], r["period"]), F.lit("\n")))
    return found.withColumn("longest", longest).select(
        "doc_id", F.size("runs").cast("long").alias("n_runs"), (-F.col("longest.start")).alias("start"), "longest.length",
        (-F.col("longest.period")).alias("period"),
        F.expr("1000 * longest.length div -longest.period").alias("exponent_milli"),
        F.sha2(F.array_join(lines, ""), 256).alias("runs_sha256"), F.sha2("collapsed", 256).alias("collapsed_sha256"))


def token_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """The number and digest of every document's byte-level tokens, and the digest of what they decode to."""
    path = f"{os.environ['TOKENIZER_DIR']}/byte_bpe_50k.json"
    decoded = encode_texts(documents(spark, folder), path, decoded=True)
    return decoded.select("doc_id", F.size("ids").cast("long").alias("n_tokens"),
                          F.sha2(F.array_join(F.col("ids").cast("array<string>"), ","), 256).alias("ids_sha256"),
                          F.sha2("text", 256).alias("decoded_sha256"))
