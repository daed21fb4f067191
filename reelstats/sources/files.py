"""File readers and writers: landed JSON, exported CSV, output tables.

CSV holds free text with quotes, commas and newlines, so it is read with
``multiLine`` and a doubled-quote escape and written the same way with
outer spaces kept.  Multi-line files cannot be split by the scan; land many
files (or JSON Lines) and use Parquet between stages.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelstats.functions.text import NULL_TOKENS, null_tokens_to_null
from reelstats.session import configure
from reelstats.sources.schemas import EXPORT_SCHEMAS, LANDED_SCHEMAS, NULL_TOKEN_EXEMPT

CSV_OPTIONS = {
    "header": "true",
    "multiLine": "true",
    "quote": '"',
    "escape": '"',
    "encoding": "UTF-8",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}

# Written times keep their microseconds.
TIME_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"

# Text that is a whole number, and text that is any number.
WHOLE = r"^[+-]?\d+\z"
NUMBER = r"^[+-]?(?:(?:\d+\.?\d*|\.\d+)(?:[eE][+-]?\d+)?|Infinity)\z"


def read_landed_json(spark: SparkSession, path: str, table: str, multiline: bool = False) -> DataFrame:
    """Landed API responses as JSON, one response per line (or per file with ``multiline``).

    Malformed records become rows of nulls (PERMISSIVE) rather than failing
    the scan; their ``items`` is null, so they add nothing downstream.
    """
    configure(spark)
    return (
        spark.read.schema(LANDED_SCHEMAS[table])
        .option("mode", "PERMISSIVE")
        .option("multiLine", str(multiline).lower())
        .json(path)
    )


def read_export_csv(spark: SparkSession, path: str, table: str) -> DataFrame:
    """One analytics export CSV, typed by column name.

    Every column is read as text and converted with ``try_cast``, so a bad
    cell becomes null instead of failing the job.  The missing-value tokens
    (``NA``, ``N/A``, ``missing``, empty) are null except in ids, country
    codes and free text.  Columns the schema does not know pass through as
    text.
    """
    configure(spark)
    raw = spark.read.options(**CSV_OPTIONS).csv(path)
    known = dict(EXPORT_SCHEMAS[table])
    cols = []
    for name in raw.columns:
        c = F.col(f"`{name}`")
        if name not in NULL_TOKEN_EXEMPT:
            c = null_tokens_to_null(c)
        if name in known and known[name] != "string":
            c = c.try_cast(known[name])
        cols.append(c.alias(name))
    return raw.select(*cols)


def _typed(raw: DataFrame) -> DataFrame:
    """Text columns as bigint or double where all their values allow it.

    One aggregate looks at every value, so the types never depend on a sample.
    """
    free = [c for c in raw.columns if c not in NULL_TOKEN_EXEMPT]
    if not free:
        return raw
    checks = []
    for i, name in enumerate(free):
        c = F.col(f"`{name}`")
        whole = F.when(c.isNotNull(), c.rlike(WHOLE) & c.try_cast("bigint").isNotNull())
        checks.append(F.bool_and(whole).alias(f"whole_{i}"))
        checks.append(F.bool_and(c.rlike(NUMBER)).alias(f"number_{i}"))
    found = raw.agg(*checks).first()
    types = {
        name: "bigint" if found[f"whole_{i}"] else "double" if found[f"number_{i}"] else "string"
        for i, name in enumerate(free)
    }
    return raw.select(*[F.col(f"`{c}`").cast(types.get(c, "string")).alias(c) for c in raw.columns])


def read_folder(spark: SparkSession, folder: str, null_tokens=NULL_TOKENS) -> dict[str, DataFrame]:
    """Every ``{name}.csv`` in a folder, a file or a folder of part files, as its own table.

    Missing-value tokens become null before the columns are typed, so a
    column of numbers with some ``N/A`` is numeric.  ``NaN`` and empty text
    are missing everywhere, the other tokens not in ids, titles and country
    codes, which stay text.  Spark lists the folder, so any file system that
    it reads will do.
    """
    configure(spark)
    listing = spark.read.format("binaryFile").load(f"{folder.rstrip('/')}/*.csv").select("path")
    in_parts = F.element_at(F.split("path", "/"), -2).endswith(".csv")
    table = listing.select(
        F.when(in_parts, F.regexp_extract("path", "^(.*)/[^/]*$", 1)).otherwise(F.col("path")).alias("path")
    )
    tables = {}
    for row in table.distinct().orderBy("path").collect():
        raw = spark.read.options(**CSV_OPTIONS).csv(row.path)
        cells = [
            null_tokens_to_null(F.col(f"`{c}`"), ("", "NaN") if c in NULL_TOKEN_EXEMPT else (*null_tokens, "", "NaN")).alias(c)
            for c in raw.columns
        ]
        tables[row.path.rsplit("/", 1)[1].removesuffix(".csv")] = _typed(raw.select(*cells))
    return tables


def write_table(df: DataFrame, path: str, fmt: str = "parquet", skip_empty: bool = False) -> bool:
    """Write a result table to a new folder.

    ``fmt='csv'`` writes UTF-8 with a header, doubled-quote escaping and
    outer spaces kept.  With ``skip_empty`` an empty table writes nothing
    (returns False).
    """
    if skip_empty and df.isEmpty():
        return False
    writer = df.write.option("timestampFormat", TIME_FORMAT)
    if fmt == "csv":
        writer.options(**CSV_OPTIONS).csv(path)
    elif fmt == "json":
        writer.option("ignoreNullFields", "false").json(path)
    else:
        writer.parquet(path)
    return True


def archive_raw(df: DataFrame, path: str) -> None:
    """Keep the nested records as JSON Lines beside the flat tables."""
    df.write.option("ignoreNullFields", "false").option("timestampFormat", TIME_FORMAT).json(path)
