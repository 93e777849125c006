"""Corpus jobs over a folder of tables: one function of ``(spark, data_dir)`` each."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from mdspark.llm.columns import held_out
from mdspark.llm.fingerprints import fingerprint_changes
from mdspark.llm.jaccard_join import similar_documents
from mdspark.llm.language import identify_language, learn_profiles
from mdspark.llm.mixing import mix_sources
from mdspark.llm.packing import pack_documents
from mdspark.llm.quality import learn_quality, score_quality
from mdspark.llm.resampling import resample_to_target
from mdspark.llm.rules import judge_quality
from mdspark.llm.sanitise import KINDS, personal_data, written_spans
from mdspark.llm.secret_scan import KINDS as SECRETS
from mdspark.llm.secret_scan import scan_secrets
from mdspark.llm.token_output import token_rows
from mdspark.llm.toxicity import learn_toxicity, score_toxicity


def _documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/documents.parquet")


def _count_kind(spans: str, kind: str) -> Column:
    return F.size(F.filter(spans, lambda span: span["kind"] == kind)).cast("long").alias(f"n_{kind}")


def pack_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Place of every document piece in sequences of at most 2048 tokens."""
    return pack_documents(_documents(spark, data_dir), cached_words=600_000)


def mix_to_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words that a mix with sources weighted 1, 2, 3 in turn takes from each document."""
    return mix_sources(_documents(spark, data_dir)).select("doc_id", "size", "source_size", "target", "taken", "source", "times")


def predict_language(spark: SparkSession, data_dir: str) -> DataFrame:
    """Language of every document, learned from the four folds not held out."""
    docs = _documents(spark, data_dir)
    profiles = learn_profiles(docs.where(~held_out(F.col("doc_id"))))
    found = docs.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), identify_language(F.col("text"), profiles).alias("found"))
    return found.select("doc_id", "held_out", "found.lang_pred", "found.score")


def join_similar(spark: SparkSession, data_dir: str) -> DataFrame:
    """Class of near and exact copies of every document, and its number of links."""
    return similar_documents(_documents(spark, data_dir))


def find_personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Spans of personal data in every document, and of the words that reveal it."""
    found = personal_data(_documents(spark, data_dir).select("doc_id", "text"))
    counts = [_count_kind("entities", kind) for kind in KINDS]
    return found.select(
        "doc_id", *counts, F.sha2(written_spans(F.col("entities")), 256).alias("base_sha256"), written_spans(F.col("spans")).alias("spans"))


def judge_by_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts of every document, and whether learned quality rules keep it."""
    labels = spark.read.parquet(f"{data_dir}/labels.parquet")
    return judge_quality(_documents(spark, data_dir), labels).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept", "rule")


def fingerprint_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fingerprint of every document and of an edited copy, and how alike they are."""
    return fingerprint_changes(_documents(spark, data_dir))


def write_token_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents as packed rows of 2048 token ids."""
    return token_rows(_documents(spark, data_dir))


def classify_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality score of every document, learned from the four folds not held out."""
    docs = _documents(spark, data_dir)
    learn = ~held_out(F.col("doc_id"))
    model = learn_quality(docs.where(learn), spark.read.parquet(f"{data_dir}/labels.parquet").where(learn))
    scored = docs.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), score_quality(F.col("text"), model).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= 0.3).cast("int"))


def find_secret_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Spans of secrets in every document, by known form and by entropy."""
    found = scan_secrets(_documents(spark, data_dir))
    counts = [_count_kind("base", kind) for kind in SECRETS]
    return found.select(
        "doc_id", *counts, F.sha2(written_spans(F.col("base")), 256).alias("base_sha256"), written_spans(F.col("spans")).alias("spans"))


def draw_like_benchmark(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weight, score and rank of every document in a draw that resembles the benchmark."""
    benchmark = spark.read.parquet(f"{data_dir}/benchmark.parquet")
    return resample_to_target(_documents(spark, data_dir), benchmark).select("doc_id", "n_features", "weight", "score", "rank")


def classify_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity score of every document, learned from three of four folds."""
    docs = _documents(spark, data_dir)
    fold = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 4, F.lit(2))
    model = learn_toxicity(docs.where(fold != 2), spark.read.parquet(f"{data_dir}/labels.parquet").where(fold != 2))
    scored = docs.select("doc_id", (fold == 2).alias("held_out"), score_toxicity(F.col("text"), model).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= 0.3).cast("int"))
