"""From raw documents to a training mixture, in stages that each write their result.

A stage takes the session, the documents that the stage before it kept, and the data folder, and returns a
DataFrame. All stages but the last return the columns of ``documents``.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roadpulse.llm.decontamination import find_benchmark_text
from roadpulse.llm.mixing import sample_to_targets
from roadpulse.llm.near_duplicates import near_duplicate_components
from roadpulse.llm.quality import score_quality, train_quality
from roadpulse.llm.queries import GOOD_QUALITY, contaminated
from roadpulse.llm.secrets import find_secrets, labelled_strings, redacted, train_ratios
from roadpulse.session import checkpoint_dir, cut_lineage, output_root, written
from roadpulse.sources.tables import raw


def drop_poor_quality(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drops documents that the quality classifier, trained on all labels, rejects."""
    model = train_quality(docs, raw(spark, data_dir, "labels"))
    return score_quality(docs, model, docs.columns).where(F.col("score") >= GOOD_QUALITY).select(*docs.columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keeps one row of each group of near copies: one with the smallest id, or with a null id if no other has one.

    Rows are told apart by a key of their own, so ids may be null or repeat. Rows without words are all kept.
    """
    rows = written(docs.withColumn("row_key", F.monotonically_increasing_id()), "keyed-documents", compression="zstd")
    groups = near_duplicate_components(rows.select(F.col("row_key").alias("doc_id"), "text")).select(
        F.col("doc_id").alias("row_key"), "component_id")
    repeated = groups.groupBy("component_id").count().where("count > 1").select("component_id")
    members = cut_lineage(groups.join(repeated, "component_id"), "near-copies").join(rows.select("row_key", "doc_id"), "row_key")
    first = members.groupBy("component_id").agg(F.min(F.struct(F.col("doc_id").isNull(), "doc_id", "row_key")).alias("first"))
    kept = first.select(F.col("first.row_key").alias("row_key"))
    copies = members.select("row_key").join(kept, "row_key", "left_anti")
    return rows.join(copies, "row_key", "left_anti").select(*docs.columns)


def drop_contaminated(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drops documents of which benchmark items cover a twentieth or more."""
    found = find_benchmark_text(docs, raw(spark, data_dir, "benchmark"), docs.columns)
    return found.where(~contaminated()).select(*docs.columns)


def redact_secrets(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Replaces secrets in texts by a placeholder; all documents stay."""
    found = find_secrets(docs, train_ratios(labelled_strings(docs)), docs.columns)
    text = redacted(F.col("text"), F.col("secrets"))
    return found.withColumn("text", text).withColumn(
        "n_chars", F.when(F.size("secrets") > 0, F.length("text")).otherwise(F.col("n_chars"))).select(*docs.columns)


def mix_to_targets(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Samples half the tokens so that small sources, languages and topics weigh more."""
    return sample_to_targets(docs, docs.columns)


STAGES = [
    ("quality classifier", drop_poor_quality),
    ("near duplicates", drop_near_duplicates),
    ("benchmark decontamination", drop_contaminated),
    ("secrets", redact_secrets),
    ("mixing to target weights", mix_to_targets),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """All stages over ``documents`` of the folder; each result is written as Parquet and read by the next."""
    root = f"{checkpoint_dir(spark) or output_root(spark)}/corpus-{uuid.uuid4().hex}"
    docs = raw(spark, data_dir, "documents")
    for i, (_, stage) in enumerate(STAGES):
        stage(spark, docs, data_dir).write.parquet(f"{root}/stage-{i}")
        docs = spark.read.parquet(f"{root}/stage-{i}")
    return docs
