"""The corpus operators as jobs over a data folder.

Each job takes the session and a folder that holds the tables ``documents``,
``labels``, ``pages`` or ``benchmark`` and returns one row per document or
page, with figures that two runs can be compared by.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from volcast.llm import (decontamination, host_rules, language_model, main_text, mixing, near_duplicates, token_store,
                         toxicity, url_filter, vector_search)
from volcast.session import scratch_path

END_ID = 1
URL_RULES = {"com/": "allow", "example.com/en/": "block", "www.example.com/en/": "allow",
             "net/es/": "block", "net/fr/": "block"}


def table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def vocabulary() -> str:
    """The tokenizer file, in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def fold(column: str = "doc_id") -> F.Column:
    """A document's fold from 0 to 4, by the CRC-32 of its id as text."""
    return F.crc32(F.col(column).cast("string")) % 5


def token_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the token ids of all documents and read position, length and checksum back."""
    path = scratch_path(spark, "tokens")
    token_store.write_tokens(table(spark, data_dir, "documents"), path, vocabulary(), END_ID)
    return token_store.token_digests(token_store.read_tokens(spark, path))


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity of every document; one of five folds is held out from training."""
    docs = table(spark, data_dir, "documents")
    model = toxicity.train_toxicity(docs, table(spark, data_dir, "labels").where(fold() != 0))
    return toxicity.score_toxicity(docs.select("doc_id", "text"), model, "score").select(
        "doc_id", (fold() == 0).alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))


def host_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality counts of every document and the verdict on it and its source."""
    return host_rules.judge_hosts(table(spark, data_dir, "documents"))


def duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """The group of near duplicates that each document belongs to."""
    return near_duplicates.group_near_duplicates(table(spark, data_dir, "documents"))


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The main text of every page."""
    return main_text.main_texts(table(spark, data_dir, "pages")).select("page_id", "url", "text", "n_chars")


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much of each document a mix of all sources takes."""
    return mixing.mix_sources(table(spark, data_dir, "documents")).select(
        "doc_id", "size", "source_size", "target", "taken", "source", "copies")


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether each page's URL is allowed or blocked, and by which rule."""
    pages = table(spark, data_dir, "pages").select("page_id", "url")
    return url_filter.filter_urls(pages, URL_RULES).select("page_id", "host", "path", "rule", "verdict", "url")


def text_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Language-model scores of every document; one of five folds is held out from training."""
    docs = table(spark, data_dir, "documents")
    return language_model.score_texts(docs, "crc32(cast(doc_id as string)) % 5 <> 1")


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents that hold benchmark items, reworded ones included."""
    return decontamination.find_benchmark_text(table(spark, data_dir, "documents"), table(spark, data_dir, "benchmark"))


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten best matches, among all vectors, of every hundredth one."""
    vectors = table(spark, data_dir, "embeddings")
    return vector_search.top_matches(vectors, vectors.where("vec_id % 100 = 0"))
