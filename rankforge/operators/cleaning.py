"""Projection, cleaning and set operations on impression logs."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from rankforge.functions.columns import SENTINEL, clip_upper, fill_sentinel, flag, relevance

NUMERIC_TYPES = (T.IntegerType, T.LongType, T.FloatType, T.DoubleType, T.ShortType, T.ByteType)

# Nullable numeric inputs the model needs filled with the sentinel.
SENTINEL_COLUMNS = [
    "visitor_hist_starrating",
    "visitor_hist_adr_usd",
    "prop_review_score",
    "prop_location_score2",
    "promotion_flag",
    "srch_query_affinity_score",
    "orig_destination_distance",
] + [f"comp{i}_rate" for i in range(1, 9)]


def add_relevance(df: DataFrame) -> DataFrame:
    """relevance = 5 booked, else 1 clicked, else 0."""
    return df.withColumn("relevance", relevance())


def downcast(df: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Every double to float and every bigint to int, to halve memory, but for the ``keep`` columns.

    Values outside the 32-bit integer range raise an error under ANSI mode
    rather than wrapping silently, so wide identifiers belong in ``keep``.
    """
    cols = []
    for f in df.schema.fields:
        if f.name in keep:
            cols.append(F.col(f.name))
        elif isinstance(f.dataType, T.DoubleType):
            cols.append(F.col(f.name).cast("float").alias(f.name))
        elif isinstance(f.dataType, T.LongType):
            cols.append(F.col(f.name).cast("int").alias(f.name))
        else:
            cols.append(F.col(f.name))
    return df.select(*cols)


def select_features(df: DataFrame, features: list[str], keep: list[str] = ()) -> DataFrame:
    """Project ``keep`` columns and the named features that are present, in order."""
    present = set(df.columns)
    return df.select(*[c for c in keep if c in present], *[c for c in features if c in present and c not in keep])


def numeric_columns(schema: T.StructType) -> list[str]:
    return [f.name for f in schema.fields if isinstance(f.dataType, NUMERIC_TYPES)]


def auto_select_features(train: DataFrame, test: DataFrame, deny: list[str]) -> list[str]:
    """Numeric columns of ``train`` that ``test`` also has, minus the deny list, in train order."""
    test_cols = set(test.columns)
    deny_set = set(deny)
    return [c for c in numeric_columns(train.schema) if c in test_cols and c not in deny_set]


def fill_missing_sentinel(df: DataFrame, columns: list[str] = SENTINEL_COLUMNS, value: int = SENTINEL) -> DataFrame:
    """Replace null, NaN and +-inf by the sentinel in the given columns, keeping types."""
    types = {f.name: f.dataType.simpleString() for f in df.schema.fields}
    return df.withColumns({c: fill_sentinel(c, types[c], value) for c in columns if c in types})


def cap_column(df: DataFrame, column: str, cap: float) -> DataFrame:
    """Clip ``column`` at ``cap`` and flag the rows that were above it; missing stays missing."""
    c = F.lit(float(cap))
    return df.withColumns(
        {
            f"{column}_was_capped": flag(F.col(column) > c),
            column: clip_upper(column, c),
        }
    )


def cap_price_at_quantile(
    train: DataFrame, others: dict[str, DataFrame], q: float = 0.99, column: str = "price_usd"
) -> tuple[float, dict[str, DataFrame], DataFrame]:
    """Clip prices of every log at the labelled log's q-quantile.

    Returns the cap, the capped logs (``train`` under key ``"train"``) and a
    small frame counting capped rows per log.
    """
    from rankforge.operators.quantiles import exact_quantiles

    cap = exact_quantiles(train, column, [q])[()][0]
    logs = {"train": train, **others}
    capped = {name: cap_column(df, column, cap) for name, df in logs.items()}
    counts = None
    for name, df in capped.items():
        part = df.agg(F.sum(f"{column}_was_capped").cast("long").alias("capped_rows")).select(
            F.lit(name).alias("source"), "capped_rows"
        )
        counts = part if counts is None else counts.unionByName(part)
    return cap, capped, counts


def tagged_union(train: DataFrame, test: DataFrame, flag_col: str = "is_train") -> DataFrame:
    """Bag union by column name with an origin flag; absent columns become null."""
    return train.withColumn(flag_col, F.lit(1)).unionByName(
        test.withColumn(flag_col, F.lit(0)), allowMissingColumns=True
    )


def repeated_lines(df: DataFrame, id_col: str = "row_id") -> DataFrame:
    """Lines equal to an earlier line in every column but ``id_col``.

    Nulls compare equal. Lines are compared by 128 bits of hashes, of their values and of
    which of them are null, so that only ids and hashes are shuffled: among ten billion
    different lines, two with equal hashes are less likely than one in 10^18. The first
    line of each group of copies comes from a map-side combined ``groupBy`` (safe when one
    group of copies is huge); lines then meet their group's first id through a join, which
    adaptive execution splits when a group is skewed.
    """
    cols = [F.col(c) for c in df.columns if c != id_col]
    cols += [c.isNull() for c in cols]  # hashes skip nulls
    marks = ["__h1", "__h2"]
    lines = df.select(id_col, F.xxhash64(*cols).alias("__h1"), F.xxhash64(F.lit(1), *cols).alias("__h2"))
    first = lines.groupBy(*marks).agg(F.min(id_col).alias("first_row_id"), F.count(F.lit(1)).alias("__n"))
    found = lines.join(first.where(F.col("__n") > 1), marks)
    return found.where(F.col(id_col) != F.col("first_row_id")).select(id_col, "first_row_id")
