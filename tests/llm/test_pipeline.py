"""The whole corpus pipeline on made-up documents, odd and repeated rows among them."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import functions as F

import corpus_pipeline

WORDS = [a + b for a in ("ka", "lo", "mi", "ne", "pu", "ri", "so", "ta") for b in ("ren", "lin", "mos", "dak", "vel", "tur", "bis")]


@pytest.fixture(scope="module")
def folder(spark, odd_docs, tmp_path_factory):
    pick = random.Random(11)
    texts = [" ".join(pick.choice(WORDS) for _ in range(60)).capitalize() + "." for _ in range(240)]
    toxic = {i for i in range(240) if i % 4 == 1}
    junk = {i for i in range(240) if i % 4 == 2}
    for i in toxic:
        texts[i] += " blorgh wrongh blorgh wrongh" * 3
    for i in junk:
        texts[i] = "$$ 0 ## 11 !! " * 30
    rows = [(100 + i, t, "en", f"s{i % 3}", len(t), "x", 1) for i, t in enumerate(texts)]
    docs = spark.createDataFrame(rows, odd_docs.schema).union(odd_docs).union(odd_docs)
    docs = docs.union(docs.where("doc_id IN (100, 103)"))
    path = tmp_path_factory.mktemp("corpus")
    docs.write.parquet(f"{path}/documents.parquet")
    labels = [(100 + i, int(i not in junk), int(i in toxic)) for i in range(240)]
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(f"{path}/labels.parquet")
    return str(path)


def test_stages_keep_clean_documents(spark, folder):
    packed = corpus_pipeline.run(spark, folder)
    kept = {r["doc_id"] for r in packed.select("doc_id").distinct().collect()}
    clean = {100 + i for i in range(240) if i % 4 in (0, 3)}
    assert not kept & {100 + i for i in range(240) if i % 4 in (1, 2)}
    # The mix may leave some documents of a large source out, but takes none from elsewhere.
    assert len(kept & clean) > 0.7 * len(clean)
    used = packed.groupBy("sequence_id").agg(F.sum("length").alias("n")).agg(F.max("n")).first()[0]
    assert used <= 2048


def test_no_documents(spark, folder, tmp_path):
    for table in ("documents", "labels"):
        spark.read.parquet(f"{folder}/{table}.parquet").limit(0).write.parquet(f"{tmp_path}/{table}.parquet")
    assert corpus_pipeline.run(spark, str(tmp_path)).count() == 0
