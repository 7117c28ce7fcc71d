"""Every stage of the corpus pipeline, and the whole of it, on documents with odd rows among
them. The odd rows are made up for the test."""

from __future__ import annotations

import uuid

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from starmart.session import shared_folder

ODD = [(9001, None), (9002, ""), (9003, " \n "), (9004, "12 34 ... !"), (9005, "word " * 30_000)]


@pytest.fixture(scope="module")
def folder(spark, tiny):
    """A folder of tables whose documents hold odd rows, a copy, a repeated row, a benchmark
    passage, and columns named like those that the operators make."""
    path = f"{shared_folder(spark)}/tests/corpus-{uuid.uuid4().hex}"
    documents = spark.read.parquet(f"{tiny}/documents.parquet")
    given = spark.createDataFrame(ODD, "doc_id long, text string")
    first = documents.where("length(text) > 500 and lang is not null").orderBy("doc_id").limit(1)
    benchmark = spark.read.parquet(f"{tiny}/benchmark.parquet")
    passage = benchmark.where("length(text) > 80").orderBy("item_id").limit(1).select("text")
    tainted = first.select("text").crossJoin(passage.withColumnRenamed("text", "passage")).select(
        F.lit(9007).cast("long").alias("doc_id"), F.concat_ws(" ", "text", "passage").alias("text"))
    made = given.unionByName(first.select(F.lit(9006).cast("long").alias("doc_id"), "text")).unionByName(tainted)
    everything = documents.unionByName(made, allowMissingColumns=True).unionByName(first)
    for name in ("kept", "component_id", "contaminated", "print", "score"):
        everything = everything.withColumn(name, F.lit("x"))
    everything.write.parquet(f"{path}/documents.parquet")
    benchmark.write.parquet(f"{path}/benchmark.parquet")
    spark.read.parquet(f"{tiny}/labels.parquet").write.parquet(f"{path}/labels.parquet")
    return path


@pytest.mark.parametrize("name, stage", corpus_pipeline.STAGES[:-1])
def test_a_stage_keeps_whole_rows_and_bears_odd_ones(spark, folder, name, stage):
    documents = spark.read.parquet(f"{folder}/documents.parquet")
    kept = stage(spark, documents, folder)
    assert kept.columns == documents.columns
    assert kept.exceptAll(documents).isEmpty()
    ids = {r.doc_id for r in kept.select("doc_id").collect()}
    assert len(ids) > 0.3 * documents.count()
    gone = {"quality": {9001, 9002, 9003}, "language": {9001, 9002, 9003, 9004}, "near_duplicates": {9002, 9003, 9006},
            "decontamination": {9007}}[name]
    assert not gone & ids
    assert stage(spark, documents.where("false"), folder).collect() == []


def test_rows_without_an_id_of_their_own_are_judged_by_their_text(spark, folder):
    documents = spark.read.parquet(f"{folder}/documents.parquet")
    stages = dict(corpus_pipeline.STAGES)
    clean, tainted = (documents.where(f"doc_id = {i}").first().text for i in (9006, 9007))

    def kept(name, rows):
        made = spark.createDataFrame(rows, "doc_id long, text string")
        return sorted(map(tuple, stages[name](spark, made, folder).collect()), key=repr)

    assert kept("near_duplicates", [(None, clean), (3, clean), (2, clean), (2, clean), (None, "a b c d"), (None, "a b c d")]) \
        == sorted([(2, clean), (None, "a b c d")], key=repr)
    assert kept("decontamination", [(None, clean), (None, tainted), (1, clean), (1, tainted)]) == sorted([(None, clean), (1, clean)], key=repr)
    assert (None, None) not in kept("quality", [(None, None), (None, clean), (1, clean)])


def test_the_pipeline_encodes_what_every_stage_kept(spark, folder):
    found = corpus_pipeline.run(spark, folder)
    assert found.columns == ["doc_id", "n_tokens", "ids_sha256", "decoded_sha256"]
    ids = {r.doc_id for r in found.collect()}
    assert ids and not ids & {9001, 9002, 9003, 9004, 9006, 9007}
