"""Runnable jobs over a folder of Parquet tables: each applies one operator of this package
to a whole table. Vocabulary files come from the folder that TOKENIZER_DIR names."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.llm import (bpe, conversations, decontamination, html_text, language_id, packing, quality, simhash,
                          token_counts, vector_search, warc)
from starmart.functions.stored import work_folder
from starmart.llm.shared import share_import_path

CONTEXT_TOKENS = 4096
HELD_OUT_FOLDS = 5


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    share_import_path(spark)
    return spark.read.parquet(f"{folder}/{name}.parquet")


def _vocabulary(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def identify_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The language of every document, by a model that saw four fifths of them."""
    documents = _table(spark, folder, "documents")
    held_out = F.crc32(F.col("doc_id").cast("string")) % HELD_OUT_FOLDS == 0
    model = language_id.train_language_model(documents.where(~held_out), _vocabulary("piece_bpe_32k.model"))
    return language_id.predict_language(documents, model).select("doc_id", held_out.alias("held_out"), "lang_pred", "score")


def count_document_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Token count of every document, and whether it passes one context window."""
    return token_counts.count_tokens(_table(spark, folder, "documents"), _vocabulary("piece_bpe_32k.model"), CONTEXT_TOKENS)


def find_benchmark_passages(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of every document stand in ten-word passages of benchmark items, and
    a digest of those items' ids."""
    found = decontamination.find_contamination(_table(spark, folder, "documents"), _table(spark, folder, "benchmark"))
    return found.select("doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
                        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"), "contaminated")


def group_near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents whose fingerprints differ in at most three bits."""
    return simhash.near_duplicates(_table(spark, folder, "documents"))


def good_texts(documents: DataFrame, labels: DataFrame, most: int = 10_000) -> DataFrame:
    """Texts labelled as good and not toxic: all, or ``most`` of them chosen by
    a hash of their ids. The bound lets their ids go to every task."""
    good = labels.where("quality = 1 and coalesce(toxic, 0) = 0").join(documents.select("doc_id"), "doc_id", "left_semi") \
        .select("doc_id").distinct().orderBy(F.xxhash64("doc_id"), "doc_id").limit(most)
    return documents.join(F.broadcast(good), "doc_id", "left_semi").where("text is not null").select("text")


def select_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Which documents to keep so that the selection resembles the ones marked as good."""
    documents = _table(spark, folder, "documents")
    return quality.resample(documents, good_texts(documents, _table(spark, folder, "labels")))


def encode_and_decode(spark: SparkSession, folder: str) -> DataFrame:
    """Digests of the token ids of every document and of the text they decode to."""
    return bpe.encode_documents(_table(spark, folder, "documents"), _vocabulary("word_bpe_49k.json"))


def extract_pages(spark: SparkSession, folder: str) -> DataFrame:
    """The main text of every web page."""
    return html_text.extract_main_text(_table(spark, folder, "pages"))


def search_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 nearest vectors, by inner product, of every twentieth vector."""
    vectors = _table(spark, folder, "embeddings")
    return vector_search.top_inner_products(vectors.where("vec_id % 20 = 0"), vectors)


def render_conversations(spark: SparkSession, folder: str) -> DataFrame:
    """Every conversation that is not the beginning of a longer one, as training text."""
    return conversations.format_conversations(_table(spark, folder, "conversations"))


def archive_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Write every web page to archives in the shared folder, and read their records back."""
    archives = work_folder(spark, "archives")
    warc.write_archives(_table(spark, folder, "pages"), archives)
    return warc.read_archives(spark, archives).select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")


def pack_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """Every document, cut and packed into sequences of one context window, with a checksum
    of the token ids of each piece."""
    packed = packing.pack_documents(_table(spark, folder, "documents"), _vocabulary("word_bpe_49k.json"), capacity=CONTEXT_TOKENS)
    return packed.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")
