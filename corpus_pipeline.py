"""The corpus run: from raw documents to packed training sequences.

Each stage takes ``(spark, docs, sf_dir)`` and returns what it kept, with the
columns of ``documents``; the last one returns the packed sequences, piece by piece.
Every stage's result is written as Parquet and read again for the next.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fraudlens.llm import quality, queries, secrets, simhash, toxicity
from fraudlens.session import storage_root


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that don't score as toxic, by a model of this folder's labels."""
    labels = queries.table(spark, sf_dir, "labels").where(~queries.held_out())
    score = toxicity.toxicity(toxicity.learn(docs, labels))["score"]
    return docs.where(score < toxicity.THRESHOLD)


def drop_low_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that pass the word, repeat and compression rules."""
    return docs.where(quality.quality()["kept"])


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One row of each group, that with the smallest id, whichever ids repeat or are missing."""
    path = f"{storage_root(spark)}/corpus/{uuid.uuid4().hex}/numbered"
    # Stored, so that a row has the same number whenever it is read.
    numbered = docs.select(F.struct("*").alias("doc"), F.monotonically_increasing_id().alias("row"))
    numbered.write.parquet(path)
    rows = spark.read.parquet(path)
    groups = simhash.near_duplicates(rows.select(F.col("row").alias("doc_id"), "doc.text"))
    groups = groups.select(F.col("doc_id").alias("row"), "component_id")
    doc_id = F.col("doc.doc_id")
    first = rows.select("row", F.struct(doc_id.isNull(), doc_id, "row").alias("order"))
    kept = first.join(groups, "row").groupBy("component_id").agg(F.min_by("row", "order").alias("row"))
    return rows.join(kept, "row", "left_semi").select("doc.*")


def redact_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents, with a mark in place of each secret."""
    text = F.when(F.col("text").isNotNull(), secrets.redacted())
    return docs.withColumn("text", text).withColumn("n_chars", F.length("text").cast("long"))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The token ids of each piece of each document, in the order of the sequences they fill.

    The rows of a sequence follow each other, so their ``ids`` (16 bits each) joined
    together are the sequence to train on.
    """
    packed = queries.pack_documents(spark, docs, with_ids=True)
    return packed.repartitionByRange("sequence_id").sortWithinPartitions("sequence_id", "offset")


STAGES = [
    ("toxicity", drop_toxic),
    ("quality rules", drop_low_quality),
    ("near duplicates", drop_near_duplicates),
    ("secrets", redact_secrets),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to ``documents``; their results stay in the shared storage folder."""
    folder = f"{storage_root(spark)}/corpus/{uuid.uuid4().hex}"
    docs = queries.table(spark, sf_dir, "documents")
    for number, (_, stage) in enumerate(STAGES):
        path = f"{folder}/stage={number}"
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
