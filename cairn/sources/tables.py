"""Table scans and sinks.

Inputs are read with declared schemas so filters and column pruning reach the
Parquet scan. Snapshot stores are Parquet folders partitioned by their period
column: a step overwrites only its own partition (dynamic partition overwrite),
so re-running a period replaces it and a stopped backfill can resume from the
first period not yet stored.
"""

from __future__ import annotations

import hashlib
import json
import re
import uuid
from collections.abc import Callable, Iterable, Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from cairn.session import fresh_dir
from cairn.sources.schemas import SCHEMAS


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Scan ``<root>/<name>.parquet`` with the table's declared schema."""
    reader = spark.read
    if name in SCHEMAS:
        reader = reader.schema(SCHEMAS[name])
    return reader.parquet(table_path(root, name))


def stream_table(spark: SparkSession, root: str, name: str,
                 max_files_per_trigger: int | None = None) -> DataFrame:
    """Read a table as a stream of the Parquet files that make it up.

    The stream takes ``<name>.parquet``, which may be one file or a folder of
    part files, and any ``<name>-<part>.parquet`` beside it; files added later
    arrive as new micro-batches. The file stream source needs the declared schema.
    """
    reader = spark.readStream.schema(SCHEMAS[name])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(f"{root.rstrip('/')}/{name}{{,-*}}.parquet")


def read_csv(spark: SparkSession, path: str, schema: str | None = None,
             rename: dict[str, str] | None = None,
             columns: Sequence[str] | None = None) -> DataFrame:
    """Load a headered CSV file or folder.

    With ``schema`` the columns get declared types instead of all-string text;
    ``columns`` keeps a subset and ``rename`` maps old to new names.
    """
    reader = spark.read.option("header", "true")
    if schema:
        reader = reader.schema(schema).option("enforceSchema", "false")
    df = reader.csv(path)
    if columns:
        df = df.select(*columns)
    for old, new in (rename or {}).items():
        df = df.withColumnRenamed(old, new)
    return df


def write_partition(df: DataFrame, path: str, column: str) -> None:
    """Write ``df`` into the store at ``path``, replacing only the partitions
    (values of ``column``) it has rows for. Where a partition may have become
    empty, :func:`replace_partition` or :func:`rewrite_partitions` clears it."""
    (df.write.mode("overwrite")
       .option("partitionOverwriteMode", "dynamic")
       .partitionBy(column)
       .parquet(path))


def replace_partition(df: DataFrame, path: str, column: str, value) -> None:
    """Store ``df`` as the partition ``column=value``, in place of what is there.

    An empty result is stored too, as files without rows: it clears an earlier
    one and shows that the period is done.
    """
    df.drop(column).write.mode("overwrite").parquet(f"{path.rstrip('/')}/{column}={value}")


def replace_bucketed_partition(df: DataFrame, path: str, column: str, value, keys: Sequence[str], buckets: int) -> None:
    """As :func:`replace_partition`, with the rows hashed into ``buckets`` on ``keys``.

    Rows that a join or aggregation on the keys left together stay so; nothing is shuffled for the files.
    """
    spark = df.sparkSession
    # Only a table can be written in buckets. Its files stay when its name goes.
    table = f"cairn_{uuid.uuid4().hex}"
    (df.drop(column).write.format("parquet").mode("overwrite")
       .option("path", f"{path.rstrip('/')}/{column}={value}").bucketBy(buckets, *keys).saveAsTable(table))
    spark.sql(f"DROP TABLE {table}")


def read_bucketed_partitions(spark: SparkSession, path: str, column: str, schema: str,
                             keys: Sequence[str], buckets: int) -> DataFrame:
    """The store that :func:`replace_bucketed_partition` fills; joins on ``keys`` need no exchange of it.

    The store is registered anew under a name made from its path, as partitions may have come or gone.
    """
    folder = spark._jvm.org.apache.hadoop.fs.Path(path)
    if not folder.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(folder):
        return spark.createDataFrame([], schema)
    table = f"cairn_{hashlib.sha256(path.encode()).hexdigest()[:32]}"
    location = path.replace("\\", "\\\\").replace("'", "\\'")
    spark.sql(f"DROP TABLE IF EXISTS {table}")
    spark.sql(f"CREATE TABLE {table} ({schema}) USING parquet PARTITIONED BY ({column}) "
              f"CLUSTERED BY ({', '.join(keys)}) INTO {buckets} BUCKETS LOCATION '{location}'")
    spark.catalog.recoverPartitions(table)
    return spark.table(table)


def rewrite_partitions(df: DataFrame, path: str, column: str, values: Iterable) -> None:
    """Replace the partitions ``values`` with ``df``, which may read them.

    The new rows are first stored elsewhere and the intention is noted in the
    store. A run that stops half-way leaves either the old partitions or a note
    from which :func:`finish_rewrite` completes the work.
    """
    spark = df.sparkSession
    ready = fresh_dir(spark, "rewrite")
    df.write.partitionBy(column).parquet(ready)
    note = [(ready, json.dumps([str(v) for v in values]), df.schema.json())]
    _note(spark, path, note)
    finish_rewrite(spark, path, column)
    remove_own(spark, ready)


def finish_rewrite(spark: SparkSession, path: str, column: str) -> None:
    """Complete a rewrite of the store at ``path`` that was stopped; else do nothing."""
    try:
        notes = spark.read.schema(_NOTE).parquet(f"{path.rstrip('/')}/_rewrite").collect()
    except AnalysisException:
        return
    for note in notes:
        ready = spark.read.schema(StructType.fromJson(json.loads(note.schema))).parquet(note.ready)
        write_partition(ready, path, column)
        for value in set(json.loads(note.partitions)).difference(stored_partitions(spark, note.ready, column)):
            replace_partition(ready.limit(0), path, column, value)
        _note(spark, path, [])


_NOTE = "ready string, partitions string, schema string"


def _note(spark: SparkSession, path: str, rows: list[tuple]) -> None:
    # Readers of the store skip names that start with an underscore.
    spark.createDataFrame(rows, _NOTE).coalesce(1).write.mode("overwrite").parquet(f"{path.rstrip('/')}/_rewrite")


def remove_own(spark: SparkSession, folder: str, at_exit: bool = False) -> None:
    """Delete a folder that the caller got from ``fresh_dir`` in this run, now or when the JVM ends."""
    path = spark._jvm.org.apache.hadoop.fs.Path(folder)
    files = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    files.deleteOnExit(path) if at_exit else files.delete(path, True)


def staged(df: DataFrame, label: str) -> DataFrame:
    """Write ``df`` to a new folder below the shared folder and read it back.

    What reads the result starts from stored files, so losing an executor
    never repeats the work before. The folder goes when the session's JVM ends.
    """
    spark = df.sparkSession
    path = fresh_dir(spark, label)
    df.write.parquet(path)
    remove_own(spark, path, at_exit=True)
    return spark.read.schema(df.schema).parquet(path)


def stored_partitions(spark: SparkSession, path: str, column: str) -> list[str]:
    """Partition values already stored under ``path`` (empty if no store yet).

    Only the file listing is consulted; no data is read.
    """
    try:
        files = spark.read.parquet(path).inputFiles()
    except AnalysisException:
        return []
    pattern = re.compile(rf"/{re.escape(column)}=([^/]+)/")
    return sorted({m.group(1) for f in files if (m := pattern.search(f))})


def read_partition(spark: SparkSession, path: str, column: str, value,
                   schema: str | None = None) -> DataFrame | None:
    """Read one stored partition, or ``None`` when the store does not hold it.

    Only that partition's folder is listed; ``basePath`` keeps the partition
    column in the result.
    """
    reader = spark.read.option("basePath", path)
    if schema:
        reader = reader.schema(schema)
    try:
        return reader.parquet(f"{path.rstrip('/')}/{column}={value}")
    except AnalysisException:
        return None


def write_bucketed(df: DataFrame, table: str, keys: Sequence[str], buckets: int,
                   path: str, sort_by: Sequence[str] | None = None, parts: int = 4) -> None:
    """Replace catalog table ``table`` with ``df`` hashed into ``buckets``
    buckets on ``keys``, each file sorted on ``sort_by`` (default ``keys``).

    A bucket is written as up to ``parts`` files by as many tasks, also where
    one key fills it, rather than as one file per input partition. Joins and
    aggregations on the keys then read co-located buckets and need no exchange.
    """
    spark = df.sparkSession
    spark.sql(f"DROP TABLE IF EXISTS {table}")
    bucket = F.pmod(F.hash(*keys), F.lit(buckets))
    part = F.pmod(F.xxhash64(*df.columns), F.lit(parts))
    (df.repartition(buckets * parts, bucket, part)
       .write.format("parquet")
       .mode("overwrite")
       .option("path", path)
       .bucketBy(buckets, *keys)
       .sortBy(*(sort_by or keys))
       .saveAsTable(table))


def write_sorted(df: DataFrame, path: str, sort_by: Iterable[str | Column], table: str | None = None,
                 unfold: Callable[[DataFrame], DataFrame] | None = None) -> None:
    """Overwrite a Parquet folder with ``df``, rows sorted inside each file
    (no shuffle: each task sorts its own rows). With ``table`` the folder is
    also registered, replacing any catalog table of that name. ``unfold`` makes
    several rows of a sorted one, which are then never sorted themselves."""
    ordered = df.sortWithinPartitions(*sort_by)
    writer = (unfold(ordered) if unfold else ordered).write.mode("overwrite")
    if table is None:
        writer.parquet(path)
        return
    df.sparkSession.sql(f"DROP TABLE IF EXISTS {table}")
    writer.format("parquet").option("path", path).saveAsTable(table)


def data_files(spark: SparkSession, path: str) -> DataFrame:
    """One row per Parquet data file under ``path``: ``file_path``,
    ``file_size_in_bytes``. Markers and checksum files are not listed and the
    file contents are never read."""
    return (spark.read.format("binaryFile")
            .option("pathGlobFilter", "*.parquet")
            .option("recursiveFileLookup", "true")
            .load(path)
            .select(F.col("path").alias("file_path"),
                    F.col("length").alias("file_size_in_bytes")))
