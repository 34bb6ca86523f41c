"""The text and vector operators applied to whole stored tables.

Each function takes ``(spark, source_dir)`` and returns one row for each row of
its table, with short digests where the operator itself gives texts, ids or files.
"""

from __future__ import annotations

import hashlib
import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fraudlens.llm import (
    byte_bpe,
    infilling,
    licenses,
    packing,
    part_codes,
    quality,
    quality_model,
    secrets,
    simhash,
    token_counts,
    token_files,
    tokenizing,
    toxicity,
    vectors,
)
from fraudlens.llm.components import saved
from fraudlens.session import storage_root

BYTE_RANKS = "byte_bpe_50k.tiktoken"
BYTE_TOKENIZER = "byte_bpe_50k.json"
WORD_TOKENIZER = "word_bpe_49k.json"
PACKED_END_ID = 2
FILE_END_ID = 1


def table(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{source_dir}/{name}.parquet")


def held_out() -> Column:
    """Whether a document is kept out of training: a quarter, by a checksum of its id."""
    return F.crc32(F.col("doc_id").cast("string")) % 4 == 2


def secret_scan(spark: SparkSession, source_dir: str) -> DataFrame:
    """Secrets in each document: counts of the three basic kinds and all spans."""
    kinds = ("assign", "access", "hex")

    def text(spans: Column) -> Column:
        return F.array_join(
            F.transform(spans, lambda x: F.concat_ws(":", x["kind"], x["start"], x["end"])), ","
        )

    def of(*kinds: str) -> Column:
        return F.filter("spans", lambda x: x["kind"].isin(*kinds))

    return (
        table(spark, source_dir, "documents")
        .select("doc_id", secrets.secret_spans().alias("spans"))
        .select(
            "doc_id",
            *(
                F.size(of(kind)).cast("long").alias(f"n_{kind}")
                for kind in kinds
            ),
            F.sha2(text(of(*kinds)), 256).alias("base_sha256"),
            text(F.col("spans")).alias("spans"),
        )
    )


def license_scan(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every paragraph that speaks of licences, with the family that it states."""
    documents = table(spark, source_dir, "documents")
    return licenses.license_statements(documents, licenses.train(spark))


def vector_groups(spark: SparkSession, source_dir: str) -> DataFrame:
    """Links and groups of near-duplicate vectors."""
    return vectors.near_duplicate_vectors(table(spark, source_dir, "embeddings"))


def bpe_round_trip(spark: SparkSession, source_dir: str) -> DataFrame:
    """Byte-level BPE ids of each document, and the text decoded from them, as digests."""
    ranks = tokenizing.vocabulary_file(BYTE_RANKS)
    return (
        table(spark, source_dir, "documents")
        .select("doc_id", byte_bpe.encode_bpe(spark, ranks).alias("ids"))
        .select("doc_id", "ids", byte_bpe.decode_bpe(spark, ranks).alias("decoded"))
        .select(
            "doc_id",
            (F.octet_length("ids") / 4).cast("long").alias("n_tokens"),
            F.sha2("ids", 256).alias("ids_sha256"),
            F.sha2("decoded", 256).alias("decoded_sha256"),
        )
    )


def simhash_groups(spark: SparkSession, source_dir: str) -> DataFrame:
    """Groups of near-duplicate documents by SimHash fingerprints."""
    found = simhash.near_duplicates(table(spark, source_dir, "documents"))
    return found.withColumn("fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")))


def quality_verdicts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Quality measures of each document and whether it is kept."""
    return (
        table(spark, source_dir, "documents")
        .select("doc_id", quality.quality().alias("quality"))
        .select("doc_id", "quality.*")
    )


def packed_sequences(spark: SparkSession, source_dir: str) -> DataFrame:
    """All documents, tokenized and packed into sequences of 1024 ids."""
    return pack_documents(spark, table(spark, source_dir, "documents"))


def pack_documents(spark: SparkSession, documents: DataFrame, with_ids: bool = False) -> DataFrame:
    """Where each piece of each document lies, with a checksum of its ids or with the ids themselves.

    The ids then have 16 bits each, which the vocabulary fits into.
    """
    ids = tokenizing.token_ids(spark, tokenizing.vocabulary_file(BYTE_TOKENIZER))
    pieces = packing.pieces(documents, PACKED_END_ID, ids=ids, id_bytes=2 if with_ids else 4)
    content = F.col("ids") if with_ids else F.crc32("ids").alias("ids_crc32")
    segment = F.spark_partition_id().alias("segment")
    return packing.pack(saved(pieces.select("doc_id", "piece", "start", "length", content, segment)))


def toxicity_scores(spark: SparkSession, source_dir: str) -> DataFrame:
    """Toxicity of each document by a model that has not seen the held-out ones."""
    documents = table(spark, source_dir, "documents")
    labels = table(spark, source_dir, "labels").where(~held_out())
    model = toxicity.learn(documents, labels)
    return documents.select("doc_id", toxicity.toxicity(model).alias("found")).select(
        "doc_id",
        held_out().alias("held_out"),
        "found.score",
        (F.col("found.score") >= toxicity.THRESHOLD).cast("int").alias("predicted"),
        "found.passages",
    )


def token_file_round_trip(spark: SparkSession, source_dir: str) -> DataFrame:
    """All documents written to token files and read back, with a checksum of their ids."""
    folder = f"{storage_root(spark)}/token_files/{uuid.uuid4().hex}"
    ids = tokenizing.token_ids(spark, tokenizing.vocabulary_file(WORD_TOKENIZER))
    files = token_files.write_token_files(
        table(spark, source_dir, "documents"), ids, FILE_END_ID, folder
    )
    return token_files.read_token_files(files, folder).select(
        "doc_id",
        "start",
        (F.octet_length("ids") / 4).cast("long").alias("n_tokens"),
        F.crc32("ids").alias("ids_crc32"),
    )


def infilled_texts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Fill-in-the-middle form of each document, and the text rebuilt from it, as digests."""
    return (
        table(spark, source_dir, "documents")
        .select("doc_id", infilling.fill_in_middle().alias("found"))
        .select("doc_id", "found.*")
        .select(
            "doc_id",
            "n",
            "form",
            "prefix_chars",
            "middle_chars",
            F.sha2("output", 256).alias("output_sha256"),
            F.sha2(infilling.restored(), 256).alias("restored_sha256"),
        )
    )


def quality_scores(spark: SparkSession, source_dir: str) -> DataFrame:
    """Quality of each document by a model that has not seen the held-out fifth of them."""
    held_out = F.crc32(F.col("doc_id").cast("string")) % 5 == 0
    documents = table(spark, source_dir, "documents")
    model = quality_model.learn(documents, table(spark, source_dir, "labels").where(~held_out))
    score = quality_model.quality_score(model).alias("score")
    return documents.select("doc_id", held_out.alias("held_out"), score).withColumn(
        "predicted", (F.col("score") >= quality_model.THRESHOLD).cast("int")
    )


def vector_codes(spark: SparkSession, source_dir: str) -> DataFrame:
    """Code and error of each vector, the error of all vectors with its label, and the codebooks' digest."""
    vectors = table(spark, source_dir, "embeddings").select("vec_id", "embedding", "label")
    coded, books = part_codes.part_codes(vectors)
    coded = saved(coded)
    errors = coded.groupBy(F.col("label").alias("of")).agg(F.sum("error").alias("label_error"))
    digest = hashlib.sha256(",".join(map(str, books.ravel().tolist())).encode()).hexdigest()
    return coded.join(errors, F.col("label").eqNullSafe(F.col("of"))).select(
        "vec_id",
        F.lower(F.hex("code")).alias("code"),
        "error",
        "label_error",
        F.lit(digest).alias("codebooks_sha256"),
    )
