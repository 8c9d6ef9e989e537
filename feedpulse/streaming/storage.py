"""Idempotent stream sinks on plain Parquet folders and catalog tables.

All are safe when a micro-batch runs again after a failure (Spark's ``foreachBatch`` is
at-least-once):

* append tables: micro-batch ``N`` owns the folder ``microbatch=N`` and overwrites it, so a
  replay replaces its own earlier output instead of adding to it. The log ``_complete`` lists the
  micro-batches that are written in full, and readers see only those. In a catalog table,
  ``microbatch`` is a partition that is replaced in the same way;
* versioned tables (running results): micro-batch ``N`` writes the complete table as ``version=N``,
  computed from the latest version before ``N``, and then records ``N`` in the commit log
  ``_commits``. Readers use the newest committed version; a replay recomputes ``version=N`` from
  the same inputs;
* keyed tables: like versioned ones, but each range of ids has versions of its own. A micro-batch
  reads and writes only the ranges that its rows fall into; the files of all others stay.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

Writer = Callable[[DataFrame, str, int], None]
"""Stores a micro-batch's rows in the table of a name, replacing what it stored there before."""


def _is_missing(error: AnalysisException) -> bool:
    """Whether a read failed because nothing was written yet. Any other error must be seen: a
    table taken for empty would be replaced by the next micro-batch alone."""
    return error.getCondition() == "PATH_NOT_FOUND"


def write_microbatch(df: DataFrame, path: str, batch_id: int) -> None:
    """Write or replace a micro-batch; until all of it is there, readers see none of it."""
    entry = df.sparkSession.createDataFrame([(batch_id,)], "microbatch int")
    log = f"{path}/_complete/batch={batch_id}"
    entry.limit(0).write.mode("overwrite").parquet(log)
    df.write.mode("overwrite").parquet(f"{path}/microbatch={batch_id}")
    entry.write.mode("overwrite").parquet(log)


def into_folders(out_dir: str) -> Writer:
    """A writer for append tables below a folder."""
    return lambda df, name, batch_id: write_microbatch(df, f"{out_dir}/{name}", batch_id)


def into_database(database: str) -> Writer:
    """A writer for the tables of a database, which are partitioned by ``microbatch``."""

    def write(df: DataFrame, name: str, batch_id: int) -> None:
        table = f"{database}.{name}"
        columns = [f"`{c}`" for c in df.sparkSession.table(table).columns if c != "microbatch"]
        df.sparkSession.sql(
            f"INSERT OVERWRITE TABLE {table} PARTITION (microbatch = {batch_id}) SELECT {', '.join(columns)} FROM {{rows}}", rows=df
        )

    return write


def complete_rows(path: str) -> str:
    """A SQL subquery for the rows of an append table as they are whenever a query runs."""
    return f"(SELECT * FROM parquet.`{path}` WHERE microbatch IN (SELECT microbatch FROM parquet.`{path}/_complete`))"


def read_appended(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """All complete micro-batches of an append table with ``schema`` (empty before the first one)."""
    try:
        table = spark.read.parquet(path)
        table = table.join(spark.read.parquet(f"{path}/_complete"), "microbatch", "left_semi")
    except AnalysisException as error:
        if not _is_missing(error):
            raise
        return spark.createDataFrame([], schema)
    return table.select(*schema.fieldNames())


def _commits(spark: SparkSession, path: str, before: int | None) -> DataFrame | None:
    try:
        log = spark.read.parquet(f"{path}/_commits")
    except AnalysisException as error:
        if not _is_missing(error):
            raise
        return None
    return log if before is None else log.filter(F.col("version") < before)


def committed_version(spark: SparkSession, path: str, before: int | None = None) -> int | None:
    """Newest committed version of a versioned table (optionally older than ``before``)."""
    log = _commits(spark, path, before)
    return None if log is None else log.agg(F.max("version")).first()[0]


def read_version(spark: SparkSession, path: str, version: int) -> DataFrame:
    return spark.read.parquet(f"{path}/version={version}")


def read_latest(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """The newest committed version of a versioned table (empty before the first one)."""
    v = committed_version(spark, path)
    if v is None:
        return spark.createDataFrame([], schema)
    return read_version(spark, path, v).select(*schema.fieldNames())


def write_version(df: DataFrame, path: str, batch_id: int) -> None:
    """Write ``df`` as version ``batch_id`` and then commit it."""
    spark = df.sparkSession
    df.write.mode("overwrite").parquet(f"{path}/version={batch_id}")
    spark.createDataFrame([(batch_id,)], "version bigint").write.mode("overwrite").parquet(
        f"{path}/_commits/batch={batch_id}"
    )


def previous_version(spark: SparkSession, path: str, batch_id: int) -> DataFrame | None:
    """The newest version committed before micro-batch ``batch_id``, if any."""
    v = committed_version(spark, path, before=batch_id)
    return None if v is None else read_version(spark, path, v)


RANGE_BITS = 44
"""An id range of a keyed table has 2 to the power of this many ids. Post ids hold their creation time
in milliseconds above 22 further bits, so a range spans 70 minutes, and new posts fall into the last
one or two."""


def id_range(column: str = "id") -> Column:
    """The number of the range that an id falls into."""
    return F.shiftright(column, RANGE_BITS).alias("id_range")


def read_ranges(
    spark: SparkSession, path: str, schema: T.StructType, ranges: Iterable[int] | None = None, before: int | None = None
) -> DataFrame:
    """The rows of a keyed table as committed (before version ``before``), or of some of its ranges.

    The commit log has one row per range and version; of it, the newest version of each range is
    gathered to list the folders to read."""
    log = _commits(spark, path, before)
    if log is not None and ranges is not None:
        log = log.where(F.col("id_range").isin(list(ranges)))
    newest = [] if log is None else log.groupBy("id_range").agg(F.max("version").alias("version")).collect()
    if not newest:
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(*[f"{path}/version={r.version}/id_range={r.id_range}" for r in newest])


def write_ranges(df: DataFrame, path: str, batch_id: int, ranges: Iterable[int]) -> None:
    """Replace whole ranges of a keyed table by the rows of ``df``, which fall into them, and then
    commit them all at once."""
    rows = df.withColumn("id_range", id_range()).hint("rebalance", "id_range")
    rows.write.mode("overwrite").partitionBy("id_range").parquet(f"{path}/version={batch_id}")
    entries = [(r, batch_id) for r in ranges]
    df.sparkSession.createDataFrame(entries, "id_range bigint, version bigint").coalesce(1).write.mode("overwrite").parquet(
        f"{path}/_commits/batch={batch_id}"
    )


def touched_ranges(df: DataFrame) -> list[int]:
    """The id ranges that the rows of a micro-batch fall into."""
    return [r.id_range for r in df.select(id_range()).distinct().collect()]
