"""Typed readers and ingestion of impression logs.

A labelled log has one row per hotel shown in a search plus the outcome columns
(position, click, booking, revenue); an unlabelled log lacks those four. Both
carry ``row_id``, the line number that stands in for file order.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from rankforge.functions.columns import numeric_text

# Declared columns of an unlabelled impression log, in file order.
CONTEXT_FIELDS = [
    ("row_id", T.LongType()),
    ("srch_id", T.LongType()),
    ("date_time", T.TimestampNTZType()),
    ("site_id", T.IntegerType()),
    ("visitor_location_country_id", T.IntegerType()),
    ("visitor_hist_starrating", T.DoubleType()),
    ("visitor_hist_adr_usd", T.DoubleType()),
    ("prop_country_id", T.IntegerType()),
    ("prop_id", T.LongType()),
    ("prop_starrating", T.IntegerType()),
    ("prop_review_score", T.DoubleType()),
    ("prop_brand_bool", T.IntegerType()),
    ("prop_location_score1", T.DoubleType()),
    ("prop_location_score2", T.DoubleType()),
    ("prop_log_historical_price", T.DoubleType()),
    ("price_usd", T.DoubleType()),
    ("promotion_flag", T.IntegerType()),
    ("srch_destination_id", T.LongType()),
    ("srch_length_of_stay", T.IntegerType()),
    ("srch_booking_window", T.IntegerType()),
    ("srch_adults_count", T.IntegerType()),
    ("srch_children_count", T.IntegerType()),
    ("srch_room_count", T.IntegerType()),
    ("srch_saturday_night_bool", T.IntegerType()),
    ("srch_query_affinity_score", T.DoubleType()),
    ("orig_destination_distance", T.DoubleType()),
    ("random_bool", T.IntegerType()),
] + [(f"comp{i}_rate", T.IntegerType()) for i in range(1, 9)]

# Outcome columns that only the labelled log has; position arrives as text.
LABEL_FIELDS = [
    ("position", T.StringType()),
    ("click_bool", T.IntegerType()),
    ("booking_bool", T.IntegerType()),
    ("gross_bookings_usd", T.DoubleType()),
]

TEST_SCHEMA = T.StructType([T.StructField(n, t, True) for n, t in CONTEXT_FIELDS])
TRAIN_SCHEMA = T.StructType([T.StructField(n, t, True) for n, t in CONTEXT_FIELDS + LABEL_FIELDS])
SCORES_SCHEMA = T.StructType(
    [T.StructField("row_id", T.LongType(), True), T.StructField("score", T.DoubleType(), True)]
)

LABEL_COLUMNS = [n for n, _ in LABEL_FIELDS]
COMPETITOR_RATES = [f"comp{i}_rate" for i in range(1, 9)]


def table_path(base_dir: str, name: str) -> str:
    return os.path.join(base_dir, f"{name}.parquet")


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(base_dir, name))


def read_search_log(spark: SparkSession, base_dir: str) -> DataFrame:
    """The labelled log ``search_log`` of a folder of Parquet tables."""
    return read_table(spark, base_dir, "search_log")


def read_test_log(spark: SparkSession, base_dir: str) -> DataFrame:
    """The unlabelled log ``test_log`` of a folder of Parquet tables."""
    return read_table(spark, base_dir, "test_log")


def read_ranker_scores(spark: SparkSession, base_dir: str) -> DataFrame:
    """Scores of an earlier ranker, one per ``row_id``."""
    return read_table(spark, base_dir, "ranker_scores")


def _typed_text(field: T.StructField) -> Column:
    """A text column read as its declared type; a value of another type fails the query."""
    text = F.when(~F.col(field.name).isin("NULL", ""), F.col(field.name))
    if field.dataType == T.StringType():
        return text.alias(field.name)
    value = text.try_cast(field.dataType)
    if field.dataType == T.DoubleType():
        value = F.when(text.isin("NaN", "Infinity", "-Infinity"), value).otherwise(numeric_text(text))
    problem = F.concat(F.lit(f"{field.name} is not of type {field.dataType.simpleString()}: "), text)
    return F.when(text.isNotNull() & value.isNull(), F.raise_error(problem)).otherwise(value).alias(field.name)


#: A field of comma-separated text that ends on its own line, and a line of such fields.
_FIELD = r'(?:"[^"\r]*+(?:""[^"\r]*+)*+"|[^",\r]*+)'
_WHOLE_LINE = rf"^{_FIELD}(?:,{_FIELD})*+\r?\z"


def has_broken_values(spark: SparkSession, path: str) -> bool:
    """Whether a value of comma-separated text may hold a line break: some line is no record by itself."""
    lines = spark.read.text(path, lineSep="\n")
    marked = F.col("value").contains('"') | F.col("value").contains("\r")
    return bool(lines.agg(F.bool_or(marked & ~F.col("value").rlike(_WHOLE_LINE))).first()[0])


def read_log_csv(spark: SparkSession, path: str, labelled: bool = True) -> DataFrame:
    """An impression log from comma-separated text with declared types.

    Columns are found by the names in the header. ``NULL`` and empty fields are missing
    values; quoted values may hold commas, doubled quotes and line breaks. Files are
    read in parallel pieces, unless a value holds a line break: then one task reads each
    file, and a large log should come in many. ``position`` stays text, to be coerced
    later. A missing column raises at once, a value of the wrong type when the rows are read.
    """
    schema = TRAIN_SCHEMA if labelled else TEST_SCHEMA
    text = spark.read.csv(path, header=True, multiLine=has_broken_values(spark, path), escape='"', enforceSchema=False, mode="FAILFAST")
    check_columns(text, schema, "labelled log" if labelled else "unlabelled log")
    return text.select(*[_typed_text(f) for f in schema.fields])


def check_columns(df: DataFrame, declared: T.StructType, what: str) -> None:
    """Raise if a declared column is absent."""
    missing = [name for name in declared.names if name not in df.columns]
    if missing:
        raise ValueError(f"{what} lacks required columns: {', '.join(missing)}")


def check_schema(df: DataFrame, declared: T.StructType, what: str) -> None:
    """Raise if a declared column is absent or has another type."""
    check_columns(df, declared, what)
    actual = {f.name: f.dataType for f in df.schema.fields}
    wrong = [
        f"{f.name} is {actual[f.name].simpleString()}, expected {f.dataType.simpleString()}"
        for f in declared.fields
        if actual[f.name] != f.dataType
    ]
    if wrong:
        raise ValueError(f"{what} has columns of the wrong type: {'; '.join(wrong)}")


def typed_search_log(raw: DataFrame) -> DataFrame:
    """Declared columns of a labelled log with ``position`` read as a number."""
    check_schema(raw, TRAIN_SCHEMA, "labelled log")
    return raw.select(
        *[
            numeric_text("position").alias("position") if f.name == "position" else F.col(f.name)
            for f in TRAIN_SCHEMA.fields
        ]
    )


def typed_test_log(raw: DataFrame) -> DataFrame:
    check_schema(raw, TEST_SCHEMA, "unlabelled log")
    return raw.select(*[f.name for f in TEST_SCHEMA.fields])


def ingest_logs(train_raw: DataFrame, test_raw: DataFrame, out_dir: str) -> tuple[DataFrame, DataFrame]:
    """Check both raw logs, coerce position and write typed tables.

    Both inputs are validated before anything is written, so a missing label
    column or a type mismatch fails the job with no output. Returns the written
    tables read back.
    """
    spark = train_raw.sparkSession
    train = typed_search_log(train_raw)
    test = typed_test_log(test_raw)
    train_out = os.path.join(out_dir, "search_log_typed.parquet")
    test_out = os.path.join(out_dir, "test_log_typed.parquet")
    train.write.mode("errorifexists").parquet(train_out)
    test.write.mode("errorifexists").parquet(test_out)
    return spark.read.parquet(train_out), spark.read.parquet(test_out)


def check_values(log: DataFrame) -> None:
    """Read every value of a log once, so that one of the wrong type fails before anything is written."""
    log.agg(F.bit_xor(F.xxhash64(*log.columns))).collect()


def first_rows(log: DataFrame, n: int = 500_000, order_key: str = "row_id") -> DataFrame:
    """The ``n`` lines with the smallest ``row_id``: a trial-run slice of the log.

    Searches may be cut. Spark plans ``orderBy().limit()`` as a distributed
    top-k, so no task sorts the whole log.
    """
    return log.orderBy(F.col(order_key).asc()).limit(n)
