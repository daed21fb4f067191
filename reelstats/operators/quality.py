"""Data-quality checks and table profiles.

Checks return DataFrames of violation counts; ``assert_clean`` turns them
into a failure when a run must stop on bad data.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelstats.functions import standardize_id
from reelstats.functions.text import NULL_TOKENS
from reelstats.sources.schemas import NULL_TOKEN_EXEMPT

BY = ("channel_id",)

# Export columns that must hold non-negative values.
NON_NEGATIVE_COLUMNS = {
    "video_exports": ("views", "likes", "comments"),
    "daily_exports": (
        "views",
        "estimatedMinutesWatched",
        "averageViewDuration",
        "subscribersGained",
        "subscribersLost",
    ),
    "country_exports": ("views",),
    "source_exports": ("views",),
}


def non_negative_violations(
    df: DataFrame, table: str, cols: Sequence[str], by: Sequence[str] = BY
) -> DataFrame:
    """Per group and column, values that are negative or null, counted in one pass."""
    counts = df.groupBy(*by).agg(
        *[F.count_if(~F.coalesce(F.col(c) >= 0, F.lit(False))).alias(c) for c in cols]
    )
    long = counts.unpivot(list(by), list(cols), "column_name", "violations")
    return long.select(
        *by,
        F.lit(table).alias("table_name"),
        "column_name",
        F.lit("non_negative").alias("check"),
        "violations",
    )


def unique_violations(
    df: DataFrame, table: str, key: str, by: Sequence[str] = BY
) -> DataFrame:
    """Per group, the number of distinct keys (trimmed) that occur in more than one row."""
    keyed = df.select(*by, standardize_id(key).alias("_k"))
    dup = (
        keyed.groupBy(*by, "_k")
        .agg(F.count("*").alias("_n"))
        .groupBy(*by)
        .agg(F.count_if(F.col("_n") > 1).alias("violations"))
    )
    return dup.select(
        *by,
        F.lit(table).alias("table_name"),
        F.lit(key).alias("column_name"),
        F.lit("unique").alias("check"),
        "violations",
    )


def data_quality_counts(exports: Mapping[str, DataFrame], by: Sequence[str] = BY) -> DataFrame:
    """Non-negativity and uniqueness violations per channel across the exports."""
    parts = [
        non_negative_violations(exports[t], t, cols, by)
        for t, cols in NON_NEGATIVE_COLUMNS.items()
        if t in exports
    ]
    if "video_exports" in exports:
        parts.append(unique_violations(exports["video_exports"], "video_exports", "video_id", by))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def assert_clean(violations: DataFrame) -> None:
    """Raise when any check found a violation, naming the worst and counting all."""
    failed = violations.where(F.col("violations") > 0)
    bad = failed.orderBy(F.desc("violations")).limit(20).collect()
    if bad:
        listed = ", ".join(
            f"{r['table_name']}.{r['column_name']} {r['check']}: {r['violations']}" for r in bad
        )
        raise ValueError(f"{failed.count()} data-quality checks failed, the worst: {listed}")


def normalize_column_name(name: str) -> str:
    """Trimmed, lower-cased, spaces turned into underscores."""
    return name.strip().lower().replace(" ", "_")


def normalize_columns(df: DataFrame) -> DataFrame:
    """Rename columns to their normalised names; refuses names that would collide."""
    names = [normalize_column_name(c) for c in df.columns]
    if len(set(names)) != len(names):
        raise ValueError(f"normalised column names collide: {names}")
    return df.toDF(*names)


def null_tokens_as_null(df: DataFrame, exempt=NULL_TOKEN_EXEMPT) -> DataFrame:
    """Text cells holding a missing-value token become null, except in exempt columns."""
    cols = []
    for f in df.schema.fields:
        c = F.col(f"`{f.name}`")
        if f.dataType.simpleString() == "string" and f.name not in exempt:
            c = F.when(~c.isin(*NULL_TOKENS), c)
        cols.append(c.alias(f.name))
    return df.select(*cols)


def profile_table(name: str, df: DataFrame) -> DataFrame:
    """Column count, raw rows and distinct rows of one table, with normalised names.

    Both counts come from one aggregation over the distinct rows
    (``count`` of rows per distinct row, then sum and count).
    """
    distinct = null_tokens_as_null(df).groupBy(*[F.col(f"`{c}`") for c in df.columns]).agg(
        F.count("*").alias("_n")
    )
    return distinct.agg(
        F.sum("_n").alias("rows_raw"), F.count("*").alias("rows_distinct")
    ).select(
        F.lit(name).alias("table_name"),
        F.lit(len(df.columns)).cast("int").alias("n_columns"),
        F.coalesce("rows_raw", F.lit(0)).cast("bigint").alias("rows_raw"),
        F.col("rows_distinct").cast("bigint").alias("rows_distinct"),
        F.lit(",".join(normalize_column_name(c) for c in df.columns)).alias("column_names"),
    )


def profile_tables(tables: Mapping[str, DataFrame]) -> DataFrame:
    """One profile row per table."""
    parts = [profile_table(n, df) for n, df in tables.items()]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def profile_columns(tables: Mapping[str, DataFrame]) -> DataFrame:
    """One row per table and column: type, missing and distinct values, and the range of numbers.

    Columns become rows of (column, value), counted per value first, so exact
    distinct counts of all columns and tables take one shuffle of values.
    Columns of empty tables are listed too.
    """
    columns, cells = [], []
    for table, df in tables.items():
        df = normalize_columns(df)
        values = []
        for name, kind in df.dtypes:
            c = F.col(f"`{name}`")
            # Adding zero turns -0.0 into 0.0, which is the same number.
            text = (c + F.lit(0.0) if kind == "double" else c).cast("string")
            number = F.lit(None) if kind == "string" else c
            values.append(
                F.struct(F.lit(name).alias("column_name"), text.alias("value"), number.cast("double").alias("number"))
            )
            columns.append((table, name, kind))
        cells.append(df.select(F.lit(table).alias("table_name"), F.inline(F.array(*values))))
    counted = (
        reduce(DataFrame.unionByName, cells)
        .groupBy("table_name", "column_name", "value")
        .agg(F.count("*").alias("n"), F.min("number").alias("number"))
        .groupBy("table_name", "column_name")
        .agg(
            F.sum(F.when(F.col("value").isNull(), F.col("n"))).alias("n_missing"),
            F.count("value").alias("n_distinct"),
            F.min("number").alias("min_value"),
            F.max("number").alias("max_value"),
        )
    )
    listed = counted.sparkSession.createDataFrame(columns, "table_name string, column_name string, data_type string")
    return listed.join(counted, ["table_name", "column_name"], "left").fillna(0, ["n_missing", "n_distinct"])
