"""User code between the topic and a table.

A transform is either a ``DataFrame -> DataFrame`` function (preferred: it stays in Spark's
optimizer and generated code) or a Python function over Arrow record batches for logic that
Spark expressions cannot state. Both work the same on a batch read and on a stream.

A batch function runs inside ``mapInArrow``: Spark hands it the records of one partition in
Arrow batches and gathers what it yields; nothing passes through the driver.
"""

from __future__ import annotations

import json
import sys
from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

BatchFunction = Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]


def apply_transform(
    records: DataFrame,
    fn: Callable[[DataFrame], DataFrame] | BatchFunction,
    schema: T.StructType | str | None = None,
) -> DataFrame:
    """Apply a user transform: a DataFrame function when ``schema`` is None, else a function
    over Arrow batches whose output has ``schema``."""
    if schema is None:
        return records.transform(fn)
    ship_by_value(fn)
    return records.mapInArrow(fn, schema)


def ship_by_value(fn: Callable) -> None:
    """Send ``fn`` to the Python workers as code rather than as an import of its module, so it
    runs on executors where the module that defines it is not installed."""
    module = sys.modules.get(getattr(fn, "__module__", ""), None)
    if module is not None and module.__name__ != "__main__":
        cloudpickle.register_pickle_by_value(module)


def hide_mentions(posts: DataFrame) -> DataFrame:
    """Posts with every mention in their text replaced by ``@user``, so that the table doesn't say who
    is mentioned. A mention is an @ with ASCII letters, digits or underscores after it and none of them
    before it, which leaves mail addresses alone."""
    text = F.regexp_replace("text", "(?<![A-Za-z0-9_])@[A-Za-z0-9_]+", "@user")
    return posts.select("topic", "partition", "offset", "id", "ts", text.alias("text"))


PYTHON_TEXT_SCHEMA = "topic string, partition int, offset bigint, id bigint, text string"


def text_in_python(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The texts of posts as a plain-Python reader finds them in their JSON: an example of logic that
    comes as Python code over Arrow batches."""
    for batch in batches:
        texts = [json.loads(payload).get("text") for payload in batch.column("tweet").to_pylist()]
        texts = pa.array([text if isinstance(text, str) else None for text in texts], pa.string())
        keys = ["topic", "partition", "offset", "id"]
        yield pa.RecordBatch.from_arrays([*[batch.column(k) for k in keys], texts], [*keys, "text"])
