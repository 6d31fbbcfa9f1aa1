"""From raw documents to packed training sequences, stage by stage.

Every stage takes the documents its predecessor kept. Between stages they are written as
Parquet to the shared folder, so a lost executor costs at most the stage at work.
The first stage numbers the rows, and later ones decide by these numbers: ids of
documents may be missing or repeated.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rankforge.llm import decontaminate, language, packing, secret_scan, simhash
from rankforge.llm.tokens import tokenizer_path
from rankforge.session import scratch_path

#: A language must hold this share of the probability; even texts of a few words exceed it.
LEAST_LANGUAGE_SCORE = 0.4


#: Column with the unique number of each row.
ROW = "row_number"


def _without(docs: DataFrame, dropped: DataFrame) -> DataFrame:
    """The rows whose numbers are not listed. The list is written first: its size then decides the join."""
    path = scratch_path(docs.sparkSession, "dropped")
    dropped.select(ROW).distinct().write.parquet(path)
    return docs.join(docs.sparkSession.read.parquet(path), ROW, "left_anti").select(docs.columns)


def keep_known_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents without a letter and, if any document is tagged, those in none of the tagged languages.

    The others get their row numbers, which are fixed once the result is written.
    """
    model = language.fit_language_model(docs)
    if model is None:
        kept = docs.where(F.col("text").rlike(r"\p{L}"))
    else:
        # Whole rows pass through the prediction, as nothing yet tells them apart for a join.
        found = language.predict_language(docs.select(F.struct(*docs.columns).alias("row"), "text"), model, key="row")
        known = (F.col("lang_pred") != language.UNDETERMINED) & (F.col("score") >= LEAST_LANGUAGE_SCORE)
        kept = found.where(known).select("row.*")
    return kept.withColumn(ROW, F.monotonically_increasing_id())


def keep_one_of_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one row of each group of near duplicates, that with the smallest document id."""
    path = scratch_path(spark, "groups")
    groups = simhash.near_duplicates(docs, shingle_words=3, radius=2, key=ROW)
    groups.join(docs.select(ROW, "doc_id"), ROW).select(ROW, "doc_id", "component_id").write.parquet(path)
    members = spark.read.parquet(path)
    first = F.min(F.struct(F.col("doc_id").isNull(), "doc_id", ROW))[ROW]
    kept = members.groupBy("component_id").agg(first.alias(ROW))
    return _without(docs, members.join(kept, ROW, "left_anti"))


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that hold an item of the benchmark."""
    benchmark = spark.read.parquet(f"{sf_dir}/benchmark.parquet")
    return _without(docs, decontaminate.find_benchmark_items(docs, benchmark, key=ROW))


def mask_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace secrets in the texts; every document stays."""
    model = secret_scan.fit_secret_model(secret_scan.labelled_findings(docs))
    return secret_scan.redact(docs, model)


def pack_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Place the documents' tokens in sequences of at most 4,096."""
    return packing.pack(docs, tokenizer_path("word_bpe_49k.json"), 4096, end_id=1)


STAGES = [
    ("language", keep_known_languages),
    ("near_duplicates", keep_one_of_near_duplicates),
    ("benchmark_leaks", drop_benchmark_leaks),
    ("secrets", mask_secrets),
    ("packing", pack_documents),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the folder's documents and return the packed pieces."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        path = scratch_path(spark, f"stage-{name}")
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
