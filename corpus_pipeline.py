"""Turns raw documents into packed training sequences, stage by stage.

Each stage takes (spark, docs, folder): the documents that the stage before it
kept, with the columns of the documents table, and the folder of the corpus's tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from equitab.llm import decontamination, lines, packing, quality, shingles
from equitab.llm.tables import if_small, read_table, stored


def _without(docs: DataFrame, rejected: DataFrame) -> DataFrame:
    """The documents whose doc_id isn't among the rejected ones."""
    ids, _ = if_small(stored(rejected.select("doc_id").distinct(), "rejected"))
    return docs.join(ids, "doc_id", "left_anti").select(docs.columns)


def keep_good(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that the line model scores below one half."""
    labels = read_table(spark, folder, "labels").select("doc_id", F.col("quality").alias("label"))
    model = quality.fit_quality(docs, labels)
    return quality.score_quality(docs, model).where("score >= 0.5").select(docs.columns)


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Take lines that at least five documents share out of all but the latest."""
    left = lines.dedup_lines(docs, least_chars=40, least_docs=5)
    chars = F.when(F.col("n_dropped") > 0, F.length("text")).otherwise(F.col("n_chars")).cast(docs.schema["n_chars"].dataType)
    return left.withColumn("n_chars", chars).select(docs.columns)


def keep_one_of_similar(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Of documents that share 80% of their five-word shingles, keep the one with the least doc_id."""
    groups = shingles.similar_documents(docs, k=5, percent=80, sift=True)
    return _without(docs, groups.where("component_id < doc_id"))


def drop_contaminated(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents of which at least 5% stands in runs of 13 words that benchmark items hold too."""
    found = decontamination.find_contamination(docs, read_table(spark, folder, "benchmark"), window=13)
    return _without(docs, found.where("n_hit > 0 and 20 * n_hit >= n_words"))


def pack(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Tokenize what is left and pack it into sequences of 1024 tokens."""
    return packing.pack_documents(docs, capacity=1024, end_id=2)


STAGES = [
    ("quality classifier", keep_good),
    ("line dedup", drop_repeated_lines),
    ("n-gram Jaccard join", keep_one_of_similar),
    ("benchmark decontamination", drop_contaminated),
    ("best-fit packing", pack),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages over the documents table, each written to shared storage before the next one reads it."""
    docs = read_table(spark, folder, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, folder), name.replace(" ", "-"))
    return docs
