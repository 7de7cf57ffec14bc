"""From raw documents to training tokens, one stored stage after another.

    python corpus_pipeline.py FOLDER_OF_TABLES

Each stage is a function of (spark, docs, folder of stored tables).  Its
result is written as Parquet and read back as the next stage's documents.
Further columns of the documents pass through all stages but the last, and an
empty table gives an empty result.
"""

from __future__ import annotations

import sys

from pyspark.sql import DataFrame, SparkSession

from trellis.config import build_session, table_path
from trellis.llm import mixing, near_duplicates, privacy, queries, toxicity
from trellis.sources.stages import checkpoint


def without_toxic(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that the toxicity model does not reject; those without text stay."""
    model = queries.toxicity_model(docs, spark.read.parquet(table_path(folder, "labels")))
    return toxicity.drop_toxic(docs, model, queries.TOXIC)


def without_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each group of near-duplicates; those without text, and rows repeated under one doc_id, stay."""
    return near_duplicates.drop_near_duplicates(docs)


def without_personal_data(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The same rows with personal data, and terms that disclose it, replaced; null and empty texts stay as they are."""
    return privacy.redact(docs)


def mixed(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents as often as the weights of their sources ask for; repeated rows count apart, a null source is a source."""
    return mixing.mix(docs, queries.MIX_WEIGHTS, queries.MOST_REPEATS)


def tokens(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The training tokens of every document of the mix, with their number and digests; a null or empty text has none."""
    return queries.training_tokens(docs)


STAGES = [
    ("toxicity", without_toxic),
    ("near_duplicates", without_copies),
    ("personal_data", without_personal_data),
    ("source_mix", mixed),
    ("tokens", tokens),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the stored documents."""
    docs = spark.read.parquet(table_path(folder, "documents"))
    for name, stage in STAGES:
        docs = checkpoint(stage(spark, docs, folder), f"stage-{name}")
    return docs


if __name__ == "__main__":
    run(build_session(), sys.argv[1]).show()
