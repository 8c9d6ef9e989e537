"""Jobs that correct stored tables: repairs of rejected records, and the erasure of an author.

Both write new versions beside the old ones. Readers see a version once all of it is written, and a job
that fails midway can run again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedpulse.operators import decode, erasure, repair
from feedpulse.operators.rules import Rule
from feedpulse.plans.loads import sentiment_frame, team_rules, tweets_frame
from feedpulse.session import Scratch, materialize, new_run_dir
from feedpulse.sources import read_feed, read_post_labels
from feedpulse.streaming import storage


def _quarantine(spark: SparkSession, data_dir: str, *columns: str) -> DataFrame:
    """The distinct rejected records, with further columns of the feed."""
    rejected = decode.decode_feed(read_feed(spark, data_dir)).where("reason IS NOT NULL")
    return rejected.select(*decode.REJECT_COLUMNS, *columns).distinct()


def repair_quarantine(spark: SparkSession, path: str, rules: list[Rule]) -> DataFrame:
    """Try the records in the versioned table ``<path>/rejected_records`` again after simple repairs (see
    ``repair.try_repairs``). Those that are valid now are appended to ``<path>/tweets``, the others are the
    next version of the quarantine. Returns every record that was tried.

    A version of the quarantine and the micro-batch that it adds to the tweets have the same number, below
    zero for the tweets so that a running load's micro-batches stay apart. A run that ends between the two
    writes is replaced by the next one, and no record is added twice.
    """
    quarantine = f"{path}/rejected_records"
    version = storage.committed_version(spark, quarantine)
    if version is None:
        raise ValueError(f"there is no table at {quarantine}")
    session = spark.newSession()  # the settings below must not change what the caller's other jobs accept
    for name, value in (repair.LAST_KEY_COUNTS | {"spark.sql.session.timeZone": spark.conf.get("spark.sql.session.timeZone")}).items():
        session.conf.set(name, value)
    rejected = storage.read_version(session, quarantine, version)
    tried_path = new_run_dir(spark, "repaired_records")
    repair.try_repairs(rejected, rules).write.parquet(tried_path)
    tried = spark.read.parquet(tried_path)
    storage.write_microbatch(tried.where("repaired").select(*decode.TWEET_COLUMNS), f"{path}/tweets", -version - 1)
    storage.write_version(tried.where("NOT repaired").select(*rejected.columns), quarantine, version + 1)
    return tried.select(*decode.RECORD_KEY, "repaired", "id", "text", "team")


def repair_rejected_records(spark: SparkSession, data_dir: str, path: str | None = None) -> DataFrame:
    """Repair what the tweets load has rejected and load it (see ``repair_quarantine``). Without ``path``,
    the feed is first loaded into new tables."""
    rules = team_rules(spark, data_dir)
    if path is None:
        path = new_run_dir(spark, "repair_rejected_records")
        storage.write_microbatch(tweets_frame(spark, data_dir, rules=rules), f"{path}/tweets", 0)
        storage.write_version(_quarantine(spark, data_dir, "timestamp"), f"{path}/rejected_records", 0)
    return repair_quarantine(spark, path, rules)


def erase_from_tables(spark: SparkSession, path: str, author: int) -> DataFrame:
    """Erase an author from the versioned tables ``tweets``, ``tweet_sentiment``, ``post_labels`` and
    ``rejected_records`` below ``path``; returns how many rows of each were erased, changed and kept.

    All rows with the id of one of their posts go, and so do rejected records with the author as message
    key. Posts of others lose their quotes of the author; replies and mentions stay. The versions from
    before still hold the author, for readers that are at work: delete them to complete the erasure.

    The author's ids are gathered before any table changes, and tweets change last. So a run that
    failed midway finds the same ids again.
    """
    versions = {}
    for name in ("rejected_records", "post_labels", "tweet_sentiment", "tweets"):
        versions[name] = storage.committed_version(spark, f"{path}/{name}")
        if versions[name] is None:
            raise ValueError(f"there is no table at {path}/{name}")
    old = {name: storage.read_version(spark, f"{path}/{name}", version) for name, version in versions.items()}
    counts = []

    def replace(name: str, marked: DataFrame, changed: str = "false") -> None:
        kept = marked.where("NOT erased").select(old[name].columns)
        storage.write_version(kept, f"{path}/{name}", versions[name] + 1)
        counts.append(marked.agg(
            F.lit(name).alias("table_name"), F.count_if("erased").alias("erased"), F.count_if(F.expr(changed)).alias("changed"),
            F.count_if(F.expr(f"NOT erased AND NOT {changed}")).alias("kept"),
        ))

    with Scratch(spark, "erased_posts") as scratch:
        ids = scratch.store(erasure.posts_of(old["tweets"], author))
        own = ids.select(F.col("id").alias("own_id"))
        by_key = F.coalesce(F.col("key") == F.lit(str(author)).cast("binary"), F.lit(False))
        replace("rejected_records", old["rejected_records"].withColumn("erased", by_key))
        for name, column in (("post_labels", "post_id"), ("tweet_sentiment", "id")):
            marked = old[name].join(own, F.col(column) == F.col("own_id"), "left")
            replace(name, marked.withColumn("erased", F.col("own_id").isNotNull()))
        posts = erasure.mark_posts(old["tweets"], ids, author)
        tweet = F.when(F.col("changed"), erasure.without_key(F.col("doc"), "quoted_status")).otherwise(F.col("tweet"))
        replace("tweets", posts.withColumn("tweet", tweet), "changed")
        result = counts[0]
        for other in counts[1:]:
            result = result.unionByName(other)
        return materialize(result)


def erase_author(spark: SparkSession, data_dir: str, author: int = 7301245567, path: str | None = None) -> DataFrame:
    """Erase an author from all stored tables, as a deletion request demands (see ``erase_from_tables``).
    Without ``path``, the feed, scores and labels are first loaded into new tables."""
    if path is None:
        path = new_run_dir(spark, "erase_author")
        storage.write_version(tweets_frame(spark, data_dir), f"{path}/tweets", 0)
        storage.write_version(sentiment_frame(spark, data_dir), f"{path}/tweet_sentiment", 0)
        storage.write_version(read_post_labels(spark, data_dir), f"{path}/post_labels", 0)
        storage.write_version(_quarantine(spark, data_dir, "key"), f"{path}/rejected_records", 0)
    return erase_from_tables(spark, path, author)
