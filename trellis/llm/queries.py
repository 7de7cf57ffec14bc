"""The corpus operators as functions of (spark, folder of stored tables)."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from trellis.config import table_path, work_dir
from trellis.llm import bpe, licences, mixing, near_duplicates, neighbours, privacy, quality, ranking, similarity_join, toxicity, url_filter, whitening
from trellis.llm.batches import stored
from trellis.sources.stages import checkpoint

#: Share of each source in turn, and how often a document may be repeated.
MIX_WEIGHTS, MOST_REPEATS = (5, 2, 1), 3.0
#: Which sites may be fetched, and the example hosts that are blocked where the caller names none.
URL_RULES = [("allow", "org/"), ("block", "example.org/es/"), ("block", "example.org/en/1"), ("allow", "com/fr/"), ("block", "com/de/")]
_SPAM = ("ads-track", "adult-x", "casino-win", "cheap-pills", "free-bets", "spam-farm")
BLOCKED_HOSTS = [f"{name}.example.{top}" for name in _SPAM for top in ("com", "net", "org")]
#: A document is called toxic from this score on.
TOXIC = 0.7
VOCABULARY = "word_bpe_49k.json"
CAPTURE_DATE = "2026-01-01T00:00:00Z"


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(folder, name))


def vocabulary_file() -> str:
    """The tokenizer's file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY)


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """How many words a mix of all sources by weight takes from each document."""
    plan = mixing.plan_mix(_table(spark, folder, "documents"), MIX_WEIGHTS, MOST_REPEATS)
    return plan.select("doc_id", "size", "source_size", "target", F.col("taken").cast("long").alias("taken"))


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The ten nearest vectors of every hundredth one."""
    vectors = _table(spark, folder, "embeddings")
    return neighbours.nearest_neighbours(vectors, vectors.where("vec_id % 100 = 0"), 10)


def url_verdicts(spark: SparkSession, folder: str, blocked_hosts: list[str] = BLOCKED_HOSTS) -> DataFrame:
    """Which pages the URL rules and the caller's list of blocked hosts let through."""
    return url_filter.judge_urls(_table(spark, folder, "pages"), URL_RULES, blocked_hosts)


def quality_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Rule counts of every document and whether it is good enough to keep."""
    return quality.judge_quality(_table(spark, folder, "documents"), _table(spark, folder, "labels"))


def held_out(doc_id: Column) -> Column:
    """A third of the documents, by a checksum of the id, whose labels no model sees."""
    return F.crc32(doc_id.cast("string")) % 3 == 1


def toxicity_model(docs: DataFrame, labels: DataFrame) -> toxicity.StringModel | None:
    return toxicity.fit(docs, labels.where(~held_out(F.col("doc_id"))))


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity score of every document, from a model trained on two thirds of the labels."""
    docs = _table(spark, folder, "documents")
    scores = toxicity.score_toxicity(docs, toxicity_model(docs, _table(spark, folder, "labels")))
    return scores.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), "score", (F.col("score") >= TOXIC).cast("int").alias("predicted"))


def training_tokens(docs: DataFrame, with_ids: bool = True) -> DataFrame:
    """Token ids of every text (little-endian unsigned 32-bit integers), their number, and digests of them and of what they decode to."""
    coded = bpe.encode_texts(docs, vocabulary_file())
    digests = [F.sha2("ids", 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256")]
    return stored(coded.select("doc_id", *["ids"] * with_ids, (F.octet_length("ids") / 4).cast("long").alias("n_tokens"), *digests), "tokens")


def token_digests(docs: DataFrame) -> DataFrame:
    """Number of tokens of every text and digests of its ids and of what they decode to."""
    return training_tokens(docs, with_ids=False)


def document_tokens(spark: SparkSession, folder: str) -> DataFrame:
    return token_digests(_table(spark, folder, "documents"))


def personal_data(spark: SparkSession, folder: str) -> DataFrame:
    """Counts and places of personal data in every document."""
    found = checkpoint(privacy.find_personal_data(_table(spark, folder, "documents")), "personal-data")

    def listed(spans: str | Column) -> Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"].cast("string"), s["end"].cast("string"))), ",")

    counts = [F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}") for kind in ("email", "ip", "card", "phone")]
    base = F.filter("spans", lambda s: s["kind"].isin(*privacy.KINDS))
    return found.select("doc_id", *counts, F.sha2(listed(base), 256).alias("base_sha256"), listed("spans").alias("spans"))


def duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of near-duplicate documents by two-word shingles."""
    return near_duplicates.near_duplicates(_table(spark, folder, "documents"), width=2, percent=80)


def licence_labels(spark: SparkSession, folder: str) -> DataFrame:
    """Licence phrases and notices found in every document."""
    found = licences.scan_licences(_table(spark, folder, "documents"))
    return found.select(
        "doc_id",
        "n_words",
        F.size("places").cast("long").alias("n_base"),
        F.array_min("places").cast("long").alias("first_word"),
        F.array_max("places").cast("long").alias("last_word"),
        F.array_join("phrase_labels", ",").alias("base_labels"),
        F.array_join("labels", ",").alias("labels"),
        "score",
    )


def whitened_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The sixteen strongest whitened components of every vector."""
    return whitening.whiten(_table(spark, folder, "embeddings"), 16)


def ranked_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The ten documents that fit each benchmark item best."""
    return ranking.rank_documents(_table(spark, folder, "documents"), _table(spark, folder, "benchmark"), 10)


def similar_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents that are joined by links of 0.9 or more, by three-word shingles."""
    return similarity_join.similarity_join(_table(spark, folder, "documents"), width=3, percent=90)
