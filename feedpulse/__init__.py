"""feedpulse: keyword and sentiment analytics over a feed of social posts, on Spark.

Posts arrive on a message topic as ``id TAB json`` records. The library loads them into a
typed ``tweets`` table, loads an external scorer's output into ``tweet_sentiment``, scores
text with a lexicon job of its own, tags posts with ordered keyword rules, and reports
volumes per team, minute and sentiment bucket. Every job is a DataFrame transformation that
runs the same way on a laptop and on a cluster; streaming variants reuse the batch operators.

Subpackages:

* ``sources``   - explicit schemas and readers for the input tables, batch and streaming.
* ``functions`` - column expressions: parsing, time buckets, number formats, text cleanup.
* ``operators`` - DataFrame -> DataFrame building blocks (decode, tag, score, cross-tab ...).
* ``plans``     - the batch jobs, each a function of ``(spark, data_dir)``.
* ``streaming`` - Structured Streaming jobs with checkpoints and idempotent sinks.
"""

__all__ = ["operators", "sources", "functions", "plans", "streaming"]
