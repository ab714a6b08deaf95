"""A training corpus from raw documents, in five stages.

Each stage is a function of the session, the documents that the stage before
it kept, and the data folder with the tables beside them.  All stages but the
last return documents with their columns; the last returns their token ids.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from volcast.llm import decontamination, jobs, mixing, near_duplicates, token_store, toxicity
from volcast.session import materialize, scratch_path


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove documents that the toxicity classifier rejects."""
    model = toxicity.train_toxicity(jobs.table(spark, sf_dir, "documents"), jobs.table(spark, sf_dir, "labels"))
    return toxicity.score_toxicity(docs, model, "toxicity__").where("toxicity__ < 0.5").select(docs.columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of near duplicates: the one with the smallest id."""
    groups = near_duplicates.group_near_duplicates(docs)
    copies = groups.where("doc_id <> component_id").select("doc_id").distinct()
    return docs.join(copies, "doc_id", "left_anti").select(docs.columns)


def drop_benchmark_text(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove documents that hold benchmark items."""
    leaks = decontamination.find_benchmark_text(docs, jobs.table(spark, sf_dir, "benchmark"))
    return docs.join(leaks.select("doc_id"), "doc_id", "left_anti").select(docs.columns)


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Repeat or leave out documents so that each source meets its share of the words."""
    copies = mixing.mix_sources(docs).groupBy(F.col("doc_id").alias("id__")).agg(F.max("copies").alias("copies__"))
    found = docs.join(copies.where("copies__ > 0"), F.col("doc_id").eqNullSafe(F.col("id__")))
    return found.withColumn("copy__", F.explode(F.sequence(F.lit(1), F.col("copies__")))).select(docs.columns)


def write_token_ids(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Encode the documents into token files and return what these hold."""
    path = scratch_path(spark, "corpus-tokens")
    token_store.write_tokens(docs, path, jobs.vocabulary(), jobs.END_ID)
    return token_store.read_tokens(spark, path)


STAGES = [
    ("toxicity", drop_toxic),
    ("near duplicates", drop_near_duplicates),
    ("benchmark text", drop_benchmark_text),
    ("source mix", mix),
    ("token ids", write_token_ids),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents of ``sf_dir``; each result is stored before the next stage reads it."""
    docs = jobs.table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = materialize(spark, stage(spark, docs, sf_dir), f"corpus-{name.replace(' ', '-')}")
    return docs
