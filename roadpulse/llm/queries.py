"""One job per operator over the tables of a data folder.

Each function takes a session and the folder that holds ``documents.parquet`` and the other text tables.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from roadpulse.llm.alignment import align_tokenizers
from roadpulse.llm.decontamination import covered, find_benchmark_text
from roadpulse.llm.fertility import judge_fertility
from roadpulse.llm.html_text import extract_main_text
from roadpulse.llm.language_model import score_texts
from roadpulse.llm.mixing import sample_to_targets
from roadpulse.llm.near_duplicates import near_duplicate_components
from roadpulse.llm.passages import remove_repeated_passages
from roadpulse.llm.quality import score_quality, train_quality
from roadpulse.llm.secrets import RANDOM, find_secrets, labelled_strings, train_ratios
from roadpulse.llm.toxicity import score_toxicity, train_toxicity
from roadpulse.llm.url_filter import judge_urls
from roadpulse.sources.tables import raw

# A document is contaminated if benchmark windows cover a twentieth of its words.
CONTAMINATED_PART = 20
# Score from which on a document counts as good.
GOOD_QUALITY = 0.3
FOLDS = 5
# Score from which on a document counts as toxic, and folds of its held-out measurement.
TOXIC = 0.7
TOXICITY_FOLDS = 3
URL_RULES = [
    ("allow", "com", "/"),
    ("block", "example.com", "/en/"),
    ("allow", "www.example.com", "/en/"),
    ("block", "net", "/es/"),
    ("block", "net", "/fr/"),
]


def fold(doc_id: str, folds: int = FOLDS) -> Column:
    """A stable part of the documents, a fifth by default, for held-out measurements."""
    return F.crc32(F.col(doc_id).cast("string").cast("binary")) % folds


def contaminated() -> Column:
    words = covered(F.col("hit_spans"))
    return (words > 0) & (CONTAMINATED_PART * words >= F.col("n_words"))


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document: how many of its words benchmark items cover, which items, and whether that contaminates it."""
    found = find_benchmark_text(raw(spark, data_dir, "documents"), raw(spark, data_dir, "benchmark"), ["doc_id"])
    return found.select(
        "doc_id", "n_words", covered(F.col("hit_spans")).alias("n_hit"), F.size("item_ids").cast("long").alias("n_items"),
        F.sha2(F.array_join(F.array_sort("item_ids"), ",").cast("binary"), 256).alias("items_sha256"), contaminated().alias("contaminated"))


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document: how likely its text is good, by a classifier that never saw the held-out fifth."""
    docs, labels = raw(spark, data_dir, "documents"), raw(spark, data_dir, "labels")
    model = train_quality(docs, labels.where(fold("doc_id") != 0))
    return score_quality(docs, model, ["doc_id"]).select(
        "doc_id", F.coalesce(fold("doc_id") == 0, F.lit(False)).alias("held_out"), "score",
        (F.col("score") >= GOOD_QUALITY).cast("int").alias("predicted"))


def document_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document: where secrets stand in its text, by fixed patterns and by character models."""
    docs = raw(spark, data_dir, "documents")
    found = find_secrets(docs, train_ratios(labelled_strings(docs)), ["doc_id"])
    base = F.filter("secrets", lambda x: x["kind"] != RANDOM)
    count = lambda kind: F.size(F.filter("secrets", lambda x: x["kind"] == kind)).cast("long")
    listed = lambda spans: F.array_join(F.transform(spans, lambda x: F.concat_ws(":", x["kind"], x["start"], x["end"])), ",")
    return found.select("doc_id", *(count(kind).alias(f"n_{kind}") for kind in ("assign", "access", "hex")),
                        F.sha2(listed(base).cast("binary"), 256).alias("base_sha256"), listed(F.col("secrets")).alias("spans"))


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document: the group of near copies it belongs to, named by the smallest id."""
    return near_duplicate_components(raw(spark, data_dir, "documents"))


def target_mixture(spark: SparkSession, data_dir: str) -> DataFrame:
    """A sample of half the corpus's tokens that lifts small sources, languages and topics."""
    return sample_to_targets(raw(spark, data_dir, "documents"), ["doc_id", "source", "lang"])


def text_probability(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document: its log10 probability under a model of the corpus without the held-out fifth."""
    held_out = F.coalesce(fold("doc_id") == 1, F.lit(False))
    return score_texts(raw(spark, data_dir, "documents"), ~held_out).withColumn("held_out", held_out)


def tokenizer_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document: counts of words and repeats, how a public vocabulary cuts it up, and whether it is kept."""
    return judge_fertility(raw(spark, data_dir, "documents"), ["doc_id"])


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per page: whether its URL is allowed, and by which rule."""
    return judge_urls(raw(spark, data_dir, "pages"), URL_RULES, ["page_id"])


def page_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per page: the main text of its HTML."""
    return extract_main_text(raw(spark, data_dir, "pages"), ["page_id", "url"])


def unrepeated_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document: how many of its words repeat an earlier passage, and a digest of the others."""
    kept = remove_repeated_passages(raw(spark, data_dir, "documents"))
    return kept.select("doc_id", "n_words", "n_removed", F.sha2(F.col("kept").cast("binary"), 256).alias("kept_sha256"))


def tokenizer_alignment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document: how two public tokenizers cut up its text, where they agree, and how common its linked ids are."""
    folder = os.environ["TOKENIZER_DIR"]
    return align_tokenizers(raw(spark, data_dir, "documents"), ["doc_id"],
                            os.path.join(folder, "byte_bpe_50k.json"), os.path.join(folder, "piece_bpe_32k.model"))


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document: how likely its text is toxic, by a classifier that never saw the held-out third."""
    docs, labels = raw(spark, data_dir, "documents"), raw(spark, data_dir, "labels")
    part = fold("doc_id", TOXICITY_FOLDS)
    return score_toxicity(docs, train_toxicity(docs, labels.where(part != 1)), ["doc_id"]).select(
        "doc_id", F.coalesce(part == 1, F.lit(False)).alias("held_out"), "score", (F.col("score") >= TOXIC).cast("int").alias("predicted"))
