"""File readers and writers.

Every path is a Hadoop URI, so local folders, HDFS and object stores work the
same way. Typed reads use a declared schema; inference is opt-in because it
costs an extra pass over the files.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from strata import schemas

# CSV options that carry free text unchanged: quotes are escaped by doubling,
# surrounding spaces are kept, an empty string is written quoted ("") so that
# it stays apart from NULL (an empty field), and times keep microseconds.
TEXT_CSV_OPTIONS = {
    "header": "true",
    "escape": '"',
    "quote": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "nullValue": "",
    "emptyValue": '""',
    "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS",
    "dateFormat": "yyyy-MM-dd",
}


def read_table(spark: SparkSession, folder: str, name: str, schema: T.StructType | None = None) -> DataFrame:
    """Read the Parquet table ``name`` kept as ``{folder}/{name}.parquet``."""
    reader = spark.read if schema is None else spark.read.schema(schema)
    return reader.parquet(f"{folder}/{name}.parquet")


def read_csv_typed(spark: SparkSession, path: str, schema: T.StructType, **options) -> DataFrame:
    """Headed CSV bound by position to a declared schema; a bad field is NULL."""
    opts = {"header": "true", "mode": "PERMISSIVE", "enforceSchema": "true"}
    opts.update(options)
    return spark.read.schema(schema).options(**opts).csv(path)


def read_csv_inferred(
    spark: SparkSession,
    path: str,
    null_value: str = "NA",
    nan_value: str = "NaN",
    timestamp_format: str = "yyyy-MM-dd HH:mm:ss",
) -> DataFrame:
    """Headed CSV with column types inferred from the data.

    ``null_value`` reads as NULL and ``nan_value`` as not-a-number. Times
    carry no zone, so columns inferred as timestamps are read as zone-less
    timestamps: the inferred schema is kept with those columns switched, and
    the files are parsed with it (no time-zone shift, whatever the session's
    zone).
    """
    options = {
        "header": "true", "nullValue": null_value, "nanValue": nan_value,
        "timestampFormat": timestamp_format, "timestampNTZFormat": timestamp_format,
    }
    inferred = spark.read.options(**options).option("inferSchema", "true").csv(path).schema
    schema = T.StructType([
        T.StructField(f.name, T.TimestampNTZType()) if isinstance(f.dataType, T.TimestampType) else f
        for f in inferred.fields
    ])
    return spark.read.schema(schema).options(**options).csv(path)


def read_delimited(spark: SparkSession, path: str, schema: T.StructType, sep: str = ",") -> DataFrame:
    """Headerless delimited text (part-file globs allowed) bound by position.

    A field that does not fit its declared type reads as NULL; an empty field
    is NULL.
    """
    return (
        spark.read.schema(schema)
        .option("header", "false")
        .option("sep", sep)
        .option("mode", "PERMISSIVE")
        .csv(path)
    )


def raw_quote_schema() -> T.StructType:
    """The quote files' schema under their raw header names."""
    return T.StructType([
        T.StructField(raw, f.dataType) for raw, f in zip(schemas.QUOTE_RAW_NAMES, schemas.QUOTES.fields)
    ])


def read_quote_files(spark: SparkSession, path: str) -> DataFrame:
    """A folder of per-symbol quote CSV files with raw headers as one table.

    Columns are bound by position and renamed to snake case (``Prev Close`` to
    ``prev_close``, ``%Deliverble`` to ``pct_deliverable``). Header-only files
    add no rows.
    """
    df = read_csv_typed(spark, path, raw_quote_schema(), dateFormat="yyyy-MM-dd")
    return df.toDF(*schemas.QUOTES.fieldNames())


def write_csv_report(df: DataFrame, path: str, text: bool = False) -> None:
    """Replace ``path`` with a folder of headed CSV files.

    ``text=True`` uses options that carry free text (quotes, newlines, spaces)
    unchanged through a later :func:`read_csv_text`.
    """
    writer = df.write.mode("overwrite")
    writer = writer.options(**TEXT_CSV_OPTIONS) if text else writer.option("header", "true")
    writer.csv(path)


def read_csv_text(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Read CSV written by :func:`write_csv_report` with ``text=True``.

    Records may span lines, so each file is read whole by one task.
    """
    opts = dict(TEXT_CSV_OPTIONS)
    # An unquoted empty field is NULL and a quoted one ("") the empty string:
    # the parser yields its null marker for the former, so that marker must
    # differ from the empty string.
    opts["nullValue"] = "\u0000"
    opts["emptyValue"] = ""
    return spark.read.schema(schema).options(**opts).option("multiLine", "true").csv(path)


def read_csv_strings(spark: SparkSession, path: str) -> DataFrame:
    """CSV written by :func:`write_csv_report` with ``text=True``, every column as text.

    Columns are named by the header, which all files below ``path`` share. Fields hold
    no line feeds, so large files are split.
    """
    return spark.read.options(**TEXT_CSV_OPTIONS | {"nullValue": "\u0000", "emptyValue": ""}).csv(path)


def convert_format(df: DataFrame, path: str, fmt: str = "parquet", mode: str = "overwrite") -> None:
    """Write a table in a columnar format (``parquet`` or ``orc``)."""
    if fmt not in ("parquet", "orc", "avro"):
        raise ValueError(f"unsupported columnar format: {fmt}")
    df.write.mode(mode).format(fmt).save(path)


def run_stamp(run_ts) -> str:
    """A run time printed ``yyyyMMddHHmmss``, which sorts in time order."""
    return run_ts.strftime("%Y%m%d%H%M%S")


def write_snapshot(df: DataFrame, root: str, run_ts, fmt: str = "parquet") -> str:
    """Store ``df`` as the snapshot of one run below ``root``.

    Snapshots are partitions ``run_ts=yyyyMMddHHmmss``; a rerun with the same
    run time replaces only its own snapshot, also by an empty one. Returns the stamp.
    """
    stamp = run_stamp(run_ts)
    df.write.mode("overwrite").format(fmt).save(f"{root}/run_ts={stamp}")
    return stamp


def read_snapshots(spark: SparkSession, root: str, schema: T.StructType, fmt: str = "parquet") -> DataFrame:
    """The rows of all snapshots below ``root``, each with its ``run_ts``."""
    full = T.StructType(list(schema.fields) + [T.StructField("run_ts", T.StringType())])
    return spark.read.schema(full).format(fmt).load(root)


def read_snapshot(spark: SparkSession, root: str, stamp: str, schema: T.StructType, fmt: str = "parquet") -> DataFrame:
    """The rows of one snapshot written by :func:`write_snapshot`."""
    return read_snapshots(spark, root, schema, fmt).where(F.col("run_ts") == stamp).drop("run_ts")
