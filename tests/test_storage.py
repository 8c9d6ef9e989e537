from __future__ import annotations

import os
import time
from pathlib import Path

import pytest
from pyspark.errors import AnalysisException
from pyspark.sql import functions as F
from pyspark.sql import types as T

from feedpulse.functions.time import epoch_seconds_to_ntz, minute_of_ntz
from feedpulse.session import CLEANUP_CONF, Scratch, stored
from feedpulse.sources.tables import read_lexicon_file, rejected_lexicon_lines
from feedpulse.streaming import storage

SCHEMA = T.StructType([T.StructField("id", T.LongType())])


def test_only_a_missing_folder_is_an_empty_table(spark, tmp_path):
    path = str(tmp_path / "table")
    assert storage.read_appended(spark, path, SCHEMA).count() == 0
    assert storage.committed_version(spark, path) is None
    storage.write_microbatch(spark.range(3).withColumnRenamed("id", "other"), path, 0)
    with pytest.raises(AnalysisException):
        storage.read_appended(spark, path, SCHEMA).count()
    os.makedirs(f"{path}/_commits")
    with pytest.raises(AnalysisException):
        storage.committed_version(spark, path)


def test_times_round_within_their_years(spark):
    seconds = [("253402300799.9999999",), ("253402300799.999999",), ("61.5",), ("-1",)]
    df = spark.createDataFrame(seconds, "s string").select(epoch_seconds_to_ntz(F.col("s").cast("decimal(38,18)")).alias("t"))
    df = df.select(minute_of_ntz(F.col("t")).alias("m"))
    assert df.schema["m"].dataType == T.TimestampNTZType()
    assert [str(r.m) for r in df.collect()] == ["None", "9999-12-31 23:59:00", "1970-01-01 00:01:00", "None"]


def test_unreadable_lexicon_lines_are_returned(spark, tmp_path):
    path = tmp_path / "lexicon.txt"
    path.write_text("good\t1.5\t0.5\t[1, 2]\nbad\tmany\t0\t[]\nalone\n\t2.0\t0\t[]\n")
    rejected = {(r.line.split("\t")[0], r.reason) for r in rejected_lexicon_lines(spark, str(path)).collect()}
    assert rejected == {("bad", "valence"), ("alone", "valence"), ("", "token")}
    assert [r.token for r in read_lexicon_file(spark, str(path)).collect()] == ["good"]


def test_scratch_tables_are_gone_after_their_block(spark):
    with Scratch(spark, "test") as scratch:
        table = scratch.store(spark.range(5))
        kept = stored(table.where("id > 2"), "test")
        assert os.path.isdir(scratch.paths[0].removeprefix("file:")) and table.count() == 5
    assert not os.path.exists(scratch.paths[0].removeprefix("file:")) and kept.count() == 2


def test_stored_tables_leave_no_shuffle_files(spark):
    blocks = spark.sparkContext._jvm.org.apache.spark.SparkEnv.get().blockManager().diskBlockManager()
    files = lambda: {p for folder in blocks.localDirsString() for p in Path(folder).rglob("shuffle_*.data")}
    before, setting = files(), spark.conf.get(CLEANUP_CONF, None)
    table = stored(spark.range(20_000).groupBy((F.col("id") % 9_973).alias("rest")).count(), "leftovers")
    late = time.time() + 10
    while (left := files() - before) and time.time() < late:
        time.sleep(0.2)  # they go in the background
    assert not left
    assert table.count() == 9_973 and spark.conf.get(CLEANUP_CONF, None) == setting
