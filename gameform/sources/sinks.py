"""Sinks and typed scans of written tables.

Stage outputs are written as Parquet, replacing what the folder held. CSV
exports carry one header line and are read back with the declared schema,
so types, nulls and full double precision survive the round trip.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from gameform.schemas import conform, struct_type

# Nulls are written as empty unquoted fields and empty strings as a quoted "".
CSV_NULL = ""
CSV_EMPTY = '""'
CSV_FILE_ROWS = 1_000_000
# On reading, the parser reports an unquoted empty field as this marker (a
# Unicode noncharacter never found in valid text), which then reads as null,
# while a quoted empty field stays an empty string.
CSV_READ_NULL = "\uffff"


def parquet_sink(df: DataFrame, path: str, columns: list[tuple[str, str]] | None = None, partition_by=None) -> None:
    """Write ``df`` (conformed to ``columns`` when given) as Parquet, overwriting."""
    out = conform(df, columns) if columns else df
    writer = out.write.mode("overwrite")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)


def csv_sink(df: DataFrame, path: str, columns: list[tuple[str, str]] | None = None) -> None:
    """Write headed, comma-separated UTF-8 text, overwriting.

    Nulls are written as empty fields and empty strings as a quoted empty
    field, so the two stay distinct when read back.
    """
    out = conform(df, columns) if columns else df
    (
        out.write.mode("overwrite")
        .option("header", True)
        .option("encoding", "UTF-8")
        .option("nullValue", CSV_NULL)
        .option("emptyValue", CSV_EMPTY)
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        # Text may hold line breaks, so a file is read by one task and must stay small.
        .option("maxRecordsPerFile", CSV_FILE_ROWS)
        .option("dateFormat", "yyyy-MM-dd")
        .option("timestampFormat", "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX")
        .csv(path)
    )


def csv_scan(spark: SparkSession, path: str, columns: list[tuple[str, str]]) -> DataFrame:
    """Read headed CSV written by :func:`csv_sink` with the declared schema."""
    return (
        spark.read.schema(struct_type(columns))
        .option("header", True)
        .option("encoding", "UTF-8")
        .option("mode", "FAILFAST")
        .option("multiLine", True)
        .option("nullValue", CSV_READ_NULL)
        .option("emptyValue", "")
        .option("dateFormat", "yyyy-MM-dd")
        .option("timestampFormat", "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX")
        .csv(path)
    )
