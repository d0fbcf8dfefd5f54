"""File sources and sinks: settlement CSV landing, logs, per-key CSV export,
idempotent partition overwrite and key-based merge of Parquet tables.

All readers declare their schema; nothing is inferred. Writers rely on
Spark's own overwrite semantics (dynamic partition overwrite, or static
overwrite of one partition folder), so a rerun over the same input leaves
the same table.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerlens.session import scratch_path

FILE_DATE_PATTERN = r"(\d{4}-\d{2}-\d{2})"


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` exists on its (possibly distributed) file system."""
    jvm = spark._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark._jsc.hadoopConfiguration()).exists(p)


def listed_files(spark: SparkSession, folder: str) -> DataFrame:
    """``path``, ``bytes`` and ``modified_ms`` of the files in ``folder``, empty ones included.

    Spark's own file sources leave empty files out.
    """
    place = spark._jvm.org.apache.hadoop.fs.Path(folder)
    found = place.getFileSystem(spark._jsc.hadoopConfiguration()).listStatus(place)
    rows = [(f.getPath().toString(), f.getLen(), f.getModificationTime()) for f in found if f.isFile()]
    return spark.createDataFrame(rows, "path string, bytes long, modified_ms long")


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` to the shared folder and read it back.

    What follows starts from the files: nothing is computed twice, and a lost
    executor costs one read.
    """
    path = scratch_path(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.parquet(path)


def file_date(pattern: str = FILE_DATE_PATTERN) -> F.Column:
    """The date embedded in the source file's name."""
    return F.to_date(F.regexp_extract(F.col("_metadata.file_name"), pattern, 1))


def count_csv_fields(line) -> F.Column:
    """Number of comma-separated fields of a raw line, ignoring commas inside quotes."""
    unquoted = F.regexp_replace(line, r'"([^"]|"")*"', "")
    return F.when(line.isNotNull(), F.size(F.split(unquoted, ",", -1)))


FIELD_COUNT = "_field_count"


def read_csv_text(spark: SparkSession, path: str, names: list[str], header: bool = True) -> DataFrame:
    """Read CSV files as text fields named ``names`` plus ``_field_count``,
    the number of fields that the line has, however many there are.

    Values keep their spaces, and quoting follows the CSV rules. The reader
    hands over the whole line where it has more or fewer fields than
    ``names``; those are counted there. Adds ``_source_file``.
    """
    schema = T.StructType([T.StructField(n, T.StringType()) for n in [*names, "_odd_line"]])
    return (spark.read.schema(schema).option("header", str(header).lower()).option("mode", "PERMISSIVE")
            .option("columnNameOfCorruptRecord", "_odd_line").option("columnPruning", "false")
            .option("ignoreLeadingWhiteSpace", "false").option("ignoreTrailingWhiteSpace", "false")
            .option("nullValue", "\u0000").option("emptyValue", "").csv(path)
            .withColumn(FIELD_COUNT, F.coalesce(count_csv_fields(F.col("_odd_line")), F.lit(len(names))))
            .drop("_odd_line").withColumn("_source_file", F.col("_metadata.file_name")))


def read_csv_strict(spark: SparkSession, path: str, schema: T.StructType,
                    null_tokens=("", "NULL")) -> DataFrame:
    """Read header-first CSV files with a declared schema.

    Lines with more fields than the schema are skipped (short lines are
    padded with NULL), the listed tokens become NULL, and values are
    converted with ``try_cast`` so a bad value becomes NULL rather than
    failing the job. Adds ``_source_file``.
    """
    raw = read_csv_text(spark, path, [f.name for f in schema.fields])
    kept = raw.where(F.col(FIELD_COUNT) <= len(schema.fields))
    cols = []
    for f in schema.fields:
        c = F.col(f.name)
        c = F.when(~c.isin(*null_tokens), c)
        if not isinstance(f.dataType, T.StringType):
            c = c.try_cast(f.dataType)
        cols.append(c.alias(f.name))
    return kept.select(*cols, "_source_file")


def write_csv_by_key(df: DataFrame, path: str, key: str, folder_column: str) -> None:
    """One CSV folder per value of ``key`` (with header), keeping ``key`` in the files.

    A copy of the key names the folders; values are written unchanged
    (spaces kept, NULL as an empty field). Overwrites the whole output.
    """
    (df.withColumn(folder_column, F.col(key)).hint("rebalance", folder_column)
     .write.mode("overwrite").partitionBy(folder_column)
     .option("header", "true").option("ignoreLeadingWhiteSpace", "false")
     .option("ignoreTrailingWhiteSpace", "false").csv(path))


def read_csv_by_key(spark: SparkSession, path: str, schema: T.StructType, folder_column: str) -> DataFrame:
    full = T.StructType(schema.fields + [T.StructField(folder_column, T.StringType())])
    return (spark.read.schema(full).option("header", "true")
            .option("ignoreLeadingWhiteSpace", "false").option("ignoreTrailingWhiteSpace", "false")
            .csv(path))


# How times are written to JSON: to the microsecond, without a zone.
JSON_TIMES = {"timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS", "dateFormat": "yyyy-MM-dd"}


def write_json_lines(df: DataFrame, path: str) -> None:
    """Write one JSON object per line and row, in place of what ``path`` held.

    Files are compressed with gzip, as every line repeats the field names.
    All columns are fields; NULL is written as ``null``. Decimals keep their
    digits as JSON numbers. Columns of type ``timestamp`` depend on the
    session's time zone and should be cast to ``timestamp_ntz`` first.
    """
    df.write.mode("overwrite").options(**JSON_TIMES, ignoreNullFields="false", compression="gzip").json(path)


def read_json_lines(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Read what :func:`write_json_lines` wrote. A line that does not fit the schema fails the job."""
    return spark.read.schema(schema).options(**JSON_TIMES, mode="FAILFAST").json(path)


def overwrite_partition(df: DataFrame, root: str, key: str, value) -> None:
    """Replace the single partition ``key=value`` under ``root`` with ``df``.

    A static overwrite of that partition's folder: an empty ``df`` leaves
    an empty partition rather than stale rows, and no other partition is
    touched.
    """
    df.drop(key).write.mode("overwrite").parquet(os.path.join(root, f"{key}={value}"))


def write_partitioned(df: DataFrame, path: str, key: str, sort: list[str] | None = None, gathered: bool = False) -> None:
    """Dynamic partition overwrite: replace the partitions present in ``df`` only.

    Rows are rebalanced by ``key`` (the ``rebalance`` hint): each key's rows
    go to few tasks, and adaptive execution splits a large key's rows into
    several file-sized tasks instead of one. With ``gathered``, the rows of a
    key already lie together, in few tasks, and are written where they are.
    """
    out = df if gathered else df.hint("rebalance", key)
    if sort:
        out = out.sortWithinPartitions(*sort)
    (out.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy(key).parquet(path))


def merge_partitions(spark: SparkSession, updates: DataFrame, path: str, staging: str,
                     keys: list[str], partition: str, sort: list[str] | None = None) -> None:
    """Merge ``updates`` into the Parquet table at ``path`` on ``keys``.

    Only the partitions touched by ``updates`` are read, merged (matches
    replaced, new keys inserted) and rewritten. ``updates`` are computed once
    and kept under ``staging``, as are the merged partitions, because a job
    cannot overwrite the files it reads. New columns in ``updates`` widen the table schema (other
    partitions read them as NULL). Assumes one writer at a time.
    """
    new, both = os.path.join(staging, "updates"), os.path.join(staging, "merged")
    updates.write.mode("overwrite").parquet(new)
    merged = updates = spark.read.parquet(new)
    if path_exists(spark, path):
        current = spark.read.option("mergeSchema", "true").parquet(path)
        touched = updates.select(partition).distinct()
        kept = (current.join(F.broadcast(touched), partition, "left_semi")
                .join(updates.select(*keys), keys, "left_anti"))
        merged = kept.unionByName(updates, allowMissingColumns=True)
    write_partitioned(merged, both, partition, sort)
    staged = spark.read.option("mergeSchema", "true").parquet(both)
    write_partitioned(staged, path, partition, sort)


# --------------------------------------------------------------------------
# Processing logs
# --------------------------------------------------------------------------

LOG_LINE = r"^(\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2})\s+([A-Z]+)\s+(.*)$"


def read_log(spark: SparkSession, path: str, level: str | None = None) -> DataFrame:
    """Parse ``yyyy-MM-dd HH:mm:ss LEVEL message`` lines; keep one level if given.

    The level is compared as a parsed column, never as a substring of the
    line. Lines that do not parse are kept with NULL fields.
    """
    lines = spark.read.text(path)
    v = F.col("value")
    out = lines.select(
        F.try_to_timestamp(F.regexp_extract(v, LOG_LINE, 1), F.lit("yyyy-MM-dd HH:mm:ss")).cast(
            "timestamp_ntz").alias("logged_at"),
        F.nullif(F.regexp_extract(v, LOG_LINE, 2), F.lit("")).alias("level"),
        F.nullif(F.regexp_extract(v, LOG_LINE, 3), F.lit("")).alias("message"))
    if level is not None:
        out = out.where(F.col("level") == level)
    return out


def level_summary(logs: DataFrame) -> DataFrame:
    """Lines per level, most frequent first."""
    return (logs.groupBy("level").agg(F.count(F.lit(1)).alias("lines"))
            .orderBy(F.desc("lines"), F.asc("level")))
