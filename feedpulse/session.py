"""Session-level helpers: the shared work folder and session settings the jobs rely on."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

CHECKPOINT_CONF = "spark.checkpoint.dir"
BATCH_CONF = "spark.sql.execution.arrow.maxBytesPerBatch"
CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def work_root(spark: SparkSession) -> str:
    """Folder for stored tables, stream checkpoints and quarantines.

    The cluster names a shared folder in ``spark.checkpoint.dir`` or with ``setCheckpointDir``;
    every job writes below it. Only a local-mode session without either gets a private
    temporary folder, set as the session's checkpoint folder so that later jobs share it.
    """
    root = spark.conf.get(CHECKPOINT_CONF, None)
    context = _context(spark)
    if not root and context is not None:
        root = context.getCheckpointDir()
        if not root and context.master.startswith("local") and "cluster" not in context.master:
            context.setCheckpointDir(tempfile.mkdtemp(prefix="feedpulse-"))
            root = context.getCheckpointDir()
    if not root:
        raise RuntimeError(
            f"{CHECKPOINT_CONF} is not set; a cluster job needs a shared folder for its tables"
        )
    return root.rstrip("/")


def _context(spark: SparkSession):
    """The SparkContext of a classic session; None for a Spark Connect session, which has none."""
    try:
        return spark.sparkContext
    except Exception:
        return None


def bound_batches(spark: SparkSession) -> None:
    """Have rows go to Python in batches of about 4 MB, unless the session has a size of its own.

    Spark's default of 64 MB is held several times over for every task, by the executor and by its
    Python worker, and neither gives all of it back. Texts are worked on in smaller parts anyway.
    """
    if spark.conf.get(BATCH_CONF, None) is None:
        spark.conf.set(BATCH_CONF, "4m")


def new_run_dir(spark: SparkSession, job: str) -> str:
    """The path of a fresh folder for one run of one job, below the work root.

    Each run gets its own folder so that reruns never see or clobber another run's files.
    Spark's writers create it, so it may lie in any file system that Spark can reach.
    """
    return f"{work_root(spark)}/feedpulse/{job}/{uuid.uuid4().hex}"


def table_path(data_dir: str, name: str) -> str:
    """Location of an input table: ``<data_dir>/<name>.parquet``."""
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def materialize(df: DataFrame) -> DataFrame:
    """Write ``df`` to the shared checkpoint folder and continue from the written copy.

    Used before iterative work (model training) so that each pass reads stored rows instead of
    recomputing the whole plan, and so that a lost executor costs a re-read, not a recompute.
    """
    root = work_root(df.sparkSession)
    sc = _context(df.sparkSession)
    if sc is not None and not sc.getCheckpointDir():
        sc.setCheckpointDir(root)
    return df.checkpoint(eager=True)


def _write(df: DataFrame, path: str) -> None:
    """Write ``df`` as Parquet. Its shuffle files go as soon as it is written: later jobs read the table,
    and Spark would keep the files until the driver happens to collect its garbage."""
    conf = df.sparkSession.conf
    before = conf.get(CLEANUP_CONF, None)
    conf.set(CLEANUP_CONF, "true")
    try:
        df.write.parquet(path)
    finally:
        conf.unset(CLEANUP_CONF) if before is None else conf.set(CLEANUP_CONF, before)


def stored(df: DataFrame, job: str) -> DataFrame:
    """Write ``df`` as Parquet into a fresh run folder and continue from the written table.

    Compressed and columnar, so the better way to keep a large intermediate result that
    several later jobs read; a lost executor costs a re-read.
    """
    path = new_run_dir(df.sparkSession, job)
    _write(df, path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


class Scratch:
    """Intermediate tables of one job, stored like ``stored`` does, and deleted together at the end of
    a ``with`` block. What leaves the block must not read them: store the result first."""

    def __init__(self, spark: SparkSession, job: str) -> None:
        self.spark, self.job, self.paths = spark, job, []

    def store(self, df: DataFrame) -> DataFrame:
        path = new_run_dir(self.spark, self.job)
        self.paths.append(path)
        _write(df, path)
        return self.spark.read.schema(df.schema).parquet(path)

    def __enter__(self) -> Scratch:
        return self

    def __exit__(self, *error: object) -> None:
        context = _context(self.spark)
        if context is None:  # Spark Connect can't delete files
            return
        for path in self.paths:
            folder = context._jvm.org.apache.hadoop.fs.Path(path)
            folder.getFileSystem(context._jsc.hadoopConfiguration()).delete(folder, True)
