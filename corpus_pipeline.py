"""Turn raw documents into packed training sequences, one stage after another.

Every stage takes the documents that the stage before it kept. Each result is
written to the cluster's shared folder and read again, so a lost executor
never costs more than the stage at hand.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mdspark.llm.columns import held_out
from mdspark.llm.jaccard_join import similar_documents
from mdspark.llm.language import UNKNOWN, identify_language, learn_profiles
from mdspark.llm.mixing import mix_sources
from mdspark.llm.packing import pack_documents
from mdspark.llm.sanitise import personal_data, redact
from mdspark.llm.storage import stored


def keep_known_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents whose text is in no known language: null, or without letters.

    Without labelled documents to learn from, every text with letters stays.
    """
    profiles = learn_profiles(docs.where(~held_out(F.col("doc_id"))))
    if not profiles.languages:
        return docs.where(F.col("text").rlike(r"\p{L}"))
    return docs.where(identify_language(F.col("text"), profiles)["lang_pred"] != UNKNOWN)


def _keyed(docs: DataFrame, *also: str) -> DataFrame:
    """Each row as one column ``row``, so that no name can clash, with a ``key``
    of its id, text and the columns in ``also``.

    Only rows that are equal in all of these share a key, whatever their ids.
    """
    return docs.select(F.struct("*").alias("row"), F.xxhash64("doc_id", "text", *also).alias("key"))


def keep_one_of_similar(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each class of near and exact copies: the one with the smallest id.

    Rows without an id count as well, and lose to rows with one. Rows that
    share an id but not their text are different documents.
    """
    rows = _keyed(docs)
    found = stored(similar_documents(rows.select(F.col("key").alias("doc_id"), "row.text")), "similar")
    copies = found.where("n_links > 0").groupBy("doc_id", "class_id").count().withColumnRenamed("doc_id", "key")
    copies = stored(copies.join(rows.select("key", F.col("row.doc_id").alias("id")).distinct(), "key"), "copies")
    best = copies.groupBy("class_id").agg(F.min(F.struct(F.col("id").isNull(), "id", "key")).alias("best")).select("best.key")
    dropped = copies.join(best, "key", "left_anti").select("key")
    repeated = stored(copies.join(best, "key", "left_semi").where("count > 1").select("key"), "repeated")
    kept = rows.join(stored(dropped, "dropped"), "key", "left_anti")
    once = kept.join(repeated, "key", "left_anti")
    return once.unionByName(kept.join(repeated, "key", "left_semi").dropDuplicates(["key"])).select("row.*")


def remove_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace personal data by its kind and remove the words that reveal it."""
    found = personal_data(docs.select(*docs.columns))
    text = F.when(F.col("text").isNotNull(), redact(F.col("text"), F.col("spans")))
    return found.withColumn("text", text).withColumn("n_chars", F.length("text").cast("long")).select(docs.columns)


def mix_to_target_weights(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Repeat or leave out documents so that sources reach their target weights.

    Rows equal in id, text and source share what they are taken together
    evenly; where that leaves a rest, each has the same chance of one more.
    """
    rows = _keyed(docs, "source")
    times = mix_sources(rows.select(F.col("key").alias("doc_id"), "row.text", "row.source"))
    times = stored(times.groupBy(F.col("doc_id").alias("key")).agg(F.avg("times").alias("times")).where("times > 0"), "times")
    mixed = rows.join(times, "key").withColumn("times", F.floor(F.col("times") + F.when(F.col("times") % 1 > 0, F.rand(7)).otherwise(0)))
    return mixed.where("times > 0").withColumn("copy", F.explode(F.sequence(F.lit(1), F.col("times").cast("int")))).select("row.*")


def pack_into_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Place of every document piece in training sequences of at most 2048 tokens."""
    return pack_documents(docs)


STAGES = [
    ("known languages", keep_known_languages),
    ("one of similar documents", keep_one_of_similar),
    ("no personal data", remove_personal_data),
    ("target weights", mix_to_target_weights),
    ("packed sequences", pack_into_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents in ``sf_dir``."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
