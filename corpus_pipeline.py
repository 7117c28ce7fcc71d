"""From raw documents to token counts of a clean training corpus.

Each stage takes the documents that the one before it kept, decides with one operator of
``starmart.llm``, and writes what it keeps as Parquet to the shared folder, so a lost
executor never sends the run back to the start.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.functions.stored import store
from starmart.llm import bpe, decontamination, jobs, language_id, quality, simhash
from starmart.llm.shared import numbered, share_import_path

# Tells documents apart within a stage, as ids may be null or repeated; a column of this name is lost.
ROW = "row_of_stage"


def keep_good(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents unlike those labelled as good."""
    labels = spark.read.parquet(f"{sf_dir}/labels.parquet")
    chosen = quality.resample(_whole(docs), jobs.good_texts(docs, labels), row_column="document")
    return chosen.where("kept").select("document.*")


def keep_identified(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents whose language cannot be told."""
    vocabulary = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    model = language_id.train_language_model(docs, vocabulary)
    found = language_id.predict_language(_whole(docs), model, row_column="document")
    return found.where("lang_pred <> 'und' and score >= 0.5").select("document.*")


def keep_one_of_each(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of near duplicates: one with the smallest id, or any
    if none has an id."""
    rows = numbered(docs, ROW)
    groups = simhash.near_duplicates(rows, id_column=ROW).select(ROW, "component_id")
    smallest = F.min(F.struct(F.col("doc_id").isNull().alias("no_id"), "doc_id", ROW))
    first = groups.join(rows.select(ROW, "doc_id"), ROW).groupBy("component_id").agg(smallest.alias("first"))
    # Stored, so that Spark knows their number: few go to every task, many are shuffled.
    return rows.join(store(first.select(f"first.{ROW}"), "first-of-each"), ROW, "left_semi").select(docs.columns)


def keep_uncontaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that hold a passage of a benchmark item."""
    benchmark = spark.read.parquet(f"{sf_dir}/benchmark.parquet")
    rows = numbered(docs, ROW)
    tainted = decontamination.find_contamination(rows, benchmark, id_column=ROW, row_column=ROW)
    return rows.join(store(tainted.where("contaminated").select(ROW), "tainted"), ROW, "left_anti").select(docs.columns)


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token counts and digests of the remaining documents. Executors are well filled after the
    stages before, so workers remember fewer words than they would by themselves."""
    return bpe.encode_documents(docs, os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), remembered=200_000)


def _whole(docs: DataFrame) -> DataFrame:
    """The ids and texts, each with its whole row beside it, so that a judging pass can filter."""
    return docs.select("doc_id", "text", F.struct(*docs.columns).alias("document"))


STAGES = [
    ("quality", keep_good),
    ("language", keep_identified),
    ("near_duplicates", keep_one_of_each),
    ("decontamination", keep_uncontaminated),
    ("encoding", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents of a folder; returns the last one's result."""
    share_import_path(spark)
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = store(stage(spark, docs, sf_dir), name)
    return docs
