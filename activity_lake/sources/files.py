"""File formats beyond Parquet: CSV exports and JSON scans with a declared schema."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Options that make a CSV export read back equal to what was written: NULL is
# written as \N and empty strings as "" (the reader would turn an empty field
# into NULL if both used the empty text; a text that is itself \N gets one more
# backslash), quotes are doubled
# (RFC 4180), white space is kept, records may span lines, and timestamps keep
# microseconds.
CSV_ROUND_TRIP = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "nullValue": "\\N",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
    "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS",
    "encoding": "UTF-8",
}


def write_csv(df: DataFrame, path: str) -> None:
    """Header-row CSV files, one per partition (so a multi-line read stays parallel)."""
    marked = {f.name: F.when(F.col(f"`{f.name}`").rlike(r"^\\+N$"), F.concat(F.lit("\\"), F.col(f"`{f.name}`")))
              .otherwise(F.col(f"`{f.name}`")) for f in df.schema.fields if isinstance(f.dataType, T.StringType)}
    df.withColumns(marked).write.mode("overwrite").options(**CSV_ROUND_TRIP).csv(path)


def scan_csv(spark: SparkSession, path: str, schema: T.StructType | None = None) -> DataFrame:
    """Read header-row CSV with the caller's schema; without one, all columns are text."""
    reader = spark.read.options(**CSV_ROUND_TRIP).option("multiLine", "true").option("mode", "FAILFAST")
    if schema is not None:
        reader = reader.schema(schema)
    df = reader.csv(path)
    return df.withColumns({f.name: F.when(F.col(f"`{f.name}`").rlike(r"^\\+N$"), F.expr(f"substring(`{f.name}`, 2)"))
                           .otherwise(F.col(f"`{f.name}`")) for f in df.schema.fields if isinstance(f.dataType, T.StringType)})


def scan_json(spark: SparkSession, path: str, schema: T.StructType | None = None,
              mode: str = "FAILFAST", record_end: str | None = None) -> DataFrame:
    """Read JSON files (an array per line gives one row per element).

    With a schema there is no inference pass, missing keys are NULL and
    unknown keys are ignored. FAILFAST by default: a truncated file would
    otherwise turn into one all-NULL row that later filters drop silently.
    """
    reader = spark.read.option("mode", mode)
    if record_end is not None:
        reader = reader.option("lineSep", record_end)
    if schema is not None:
        reader = reader.schema(schema)
    return reader.json(path)
