"""The corpus run as a whole, and its stages on rows whose ids repeat or are missing."""

from __future__ import annotations

import os
import random
from collections import defaultdict

import numpy as np
from pyspark.sql import functions as F
from tokenizers import Tokenizer

import corpus_pipeline
from fraudlens.llm import quality, secrets
from fraudlens.session import ensure_checkpoint_dir


def test_one_row_stays_of_each_group_of_near_duplicates(spark):
    draw = random.Random(15)
    a, b, c, d = (" ".join(f"w{draw.randrange(500)}" for _ in range(80)) for _ in range(4))
    rows = [(1, a), (1, a), (1, a), (2, a), (3, b), (4, b), (4, c), (None, d), (None, d), (None, b)]
    docs = spark.createDataFrame(rows, "doc_id long, text string").repartition(3)
    clashing = docs.select("*", F.lit("x").alias("row"), F.lit(1).alias("component_id"))
    assert {x.row for x in corpus_pipeline.drop_near_duplicates(spark, clashing, "").collect()} == {"x"}
    kept = corpus_pipeline.drop_near_duplicates(spark, docs, "")
    assert kept.columns == docs.columns
    found = sorted(map(tuple, kept.collect()), key=lambda x: x[0] or 9)
    assert found == [(1, a), (3, b), (4, c), (None, d)]


def test_the_run_ends_with_packed_ids_of_clean_documents(spark):
    ensure_checkpoint_dir(spark)
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")
    packed = corpus_pipeline.run(spark, folder).collect()
    documents = spark.read.parquet(f"{folder}/documents.parquet")
    columns = ["doc_id", "text", secrets.redacted().alias("clean"), quality.quality()["kept"].alias("good")]
    texts = {x.doc_id: x for x in documents.select(*columns).collect()}
    pieces, sequences = defaultdict(dict), defaultdict(dict)
    for row in packed:
        assert len(row.ids) == 2 * row.length
        pieces[row.doc_id][row.piece] = bytes(row.ids)
        sequences[row.sequence_id][row.offset] = row.length
    tokenizer = Tokenizer.from_file(f"{os.environ['TOKENIZER_DIR']}/byte_bpe_50k.json")
    toxic = {x.doc_id for x in spark.read.parquet(f"{folder}/labels.parquet").where("toxic = 1").collect()}
    assert len(texts) / 2 < len(pieces) < len(texts) and len(toxic & set(pieces)) < len(toxic) / 2
    for doc_id, found in pieces.items():
        assert texts[doc_id].good
        ids = tokenizer.encode(texts[doc_id].clean, add_special_tokens=False).ids + [2]
        assert b"".join(x for _, x in sorted(found.items())) == np.array(ids, "<u2").tobytes()
    for places in sequences.values():
        at = 0
        for offset, length in sorted(places.items()):
            assert offset == at
            at += length
        assert at <= 1024
    # Stored in order, so that a reader finds each sequence in one place.
    order = [(x.sequence_id, x.offset) for x in packed]
    assert sum(a > b for a, b in zip(order, order[1:])) < 8
