"""From raw documents to packed training sequences, stage by stage.

Each stage takes (spark, docs, folder) and returns a DataFrame; all but the last return the columns of documents.
``run`` writes every stage's result to the shared folder and reads it back as the next one's documents, so a stage can
be looked at, or started again, by itself.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlake.llm.exact_dedup import drop_exact_duplicates
from marketlake.llm.frames import fixed
from marketlake.llm.jobs import GOOD, documents, fold
from marketlake.llm.mixing import mix_documents
from marketlake.llm.near_dedup import drop_near_duplicates
from marketlake.llm.packing import packed_documents
from marketlake.llm.quality import fit_quality, quality_score


def keep_good_text(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop the documents that the quality classifier rejects."""
    labels = spark.read.parquet(f"{folder}/labels.parquet")
    model = fit_quality(docs, labels.where(fold(F.col("doc_id"), 5) != 0))
    return docs.where(quality_score(spark, model, F.col("text")) >= GOOD)


def keep_one_copy(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep the first document of each text."""
    return drop_exact_duplicates(docs)


def keep_one_version(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one document of each group of near copies."""
    return drop_near_duplicates(docs)


def mix(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Repeat and leave out documents until the sources have their target shares."""
    return mix_documents(docs)


def pack(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Place every document in sequences of 2048 tokens."""
    return packed_documents(docs)


STAGES = [
    ("quality classifier", keep_good_text),
    ("exact dedup", keep_one_copy),
    ("near-duplicate join", keep_one_version),
    ("source mixing", mix),
    ("best-fit packing", pack),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages over the documents table."""
    docs = documents(spark, folder)
    for number, (name, stage) in enumerate(STAGES):
        docs = fixed(stage(spark, docs, folder), f"stage-{number}")
    return docs
