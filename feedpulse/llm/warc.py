"""Web archives: pages written as WARC records with an index, and read back by byte ranges.

Every task writes its own archives, each record as a gzip member of its own, and returns an index
row per record with the archive, offset, length, URL and digest. Readers start from the index:
they select records there, sort them by place, and fetch neighbouring ones in one read.
"""

from __future__ import annotations

import base64
import hashlib
import re
import uuid
import zlib
from collections.abc import Iterator
from urllib.parse import quote

import numpy as np
import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from feedpulse.session import new_run_dir, stored

ARCHIVE_BYTES = 1 << 28
"""A task begins another archive once one has this size."""

READ_BYTES, READ_GAP = 1 << 23, 1 << 16
"""Records no further apart than the gap are fetched together, up to this many bytes a read."""

IDENTICAL = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"


def write_archives(
    pages: DataFrame, id_column: str = "page_id", url_column: str = "url", payload_column: str = "html", least: int = 0
) -> DataFrame:
    """Write a record per row of ``pages`` below the shared work folder and return the index:
    ``id``, ``url``, ``refers_to``, ``archive``, ``offset``, ``length`` and ``digest``.

    The payload is text in UTF-8 or binary; null is empty. Of equal payloads of at least ``least``
    bytes, that with the smallest id is kept as a response and the others are revisits that refer
    to it. Rows that share an id and a payload are each written in full, as are those without an
    id. A null URL is left out. The index is stored, so archives of attempts that failed are never
    read.
    """
    folder = new_run_dir(pages.sparkSession, "archives")
    payload = F.coalesce(F.col(payload_column).cast("binary"), F.lit(b""))
    rows = pages.select(F.col(id_column).alias("id"), F.col(url_column).alias("url"), payload.alias("payload"))
    rows = rows.withColumn("sha1", F.unhex(F.sha1("payload")))
    first = rows.where(F.octet_length("payload") >= least).groupBy("sha1").agg(F.min("id").alias("refers_to"), F.count("*").alias("n"))
    rows = rows.join(first.where("n > 1").drop("n"), "sha1", "left")
    rows = rows.withColumn("refers_to", F.when((F.col("refers_to") != F.col("id")) & (F.octet_length("payload") >= least), F.col("refers_to")))
    schema = T.StructType(
        [rows.schema["id"], rows.schema["url"], T.StructField("refers_to", rows.schema["id"].dataType)]
        + T.DataType.fromDDL("archive string, offset long, length long, digest string").fields
    )

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        system, path = FileSystem.from_uri(folder)
        system.create_dir(path, recursive=True)
        out, name = None, ""
        for batch in batches:
            places = []
            for row in batch.to_pylist():
                if out is None or out.tell() >= ARCHIVE_BYTES:
                    if out:
                        out.close()
                    name = f"{uuid.uuid4().hex}.warc.gz"
                    out = system.open_output_stream(f"{path}/{name}", compression=None)
                digest = base64.b32encode(row["sha1"]).decode()
                record = _compressed(_record(row["id"], row["url"], row["payload"], digest, row["refers_to"]))
                places.append((f"{folder}/{name}", out.tell(), len(record), digest))
                out.write(record)
            own = [batch.column(c) for c in ("id", "url", "refers_to")]
            yield pa.RecordBatch.from_arrays([*own, *[pa.array(c) for c in zip(*places)]], schema.names)
        if out:
            out.close()

    return stored(rows.select("id", "url", "payload", "sha1", "refers_to").mapInArrow(write, schema), "archive_index")


def _compressed(record: bytes) -> bytes:
    gzip = zlib.compressobj(6, zlib.DEFLATED, 31)
    return gzip.compress(record) + gzip.flush()


def _record_id(page: object) -> str:
    return f"<{uuid.uuid5(uuid.NAMESPACE_URL, repr(page)).urn}>"


def _record(page: object, url: str | None, payload: bytes, digest: str, refers_to: object) -> bytes:
    """A response with its payload, or a revisit with the HTTP head alone."""
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    head = {
        "WARC-Type": "response" if refers_to is None else "revisit", "WARC-Record-ID": _record_id(page),
        "WARC-Date": "1970-01-01T00:00:00Z", "WARC-Payload-Digest": f"sha1:{digest}", "Content-Type": "application/http;msgtype=response",
    }
    if url is not None:
        head["WARC-Target-URI"] = quote(url, safe="!#$%&'()*+,/:;=?@[]~")
    if refers_to is not None:
        head |= {"WARC-Profile": IDENTICAL, "WARC-Refers-To": _record_id(refers_to)}
        payload = b""
    head["Content-Length"] = str(len(http) + len(payload))
    lines = "".join(f"{name}: {value}\r\n" for name, value in head.items())
    return f"WARC/1.1\r\n{lines}\r\n".encode() + http + payload + b"\r\n\r\n"


def _parsed(record: bytes) -> tuple[dict[str, str], int, bytes]:
    """The WARC fields of a record, the length of the payload it stands for, and what it holds of it."""
    head, _, block = record.partition(b"\r\n\r\n")
    fields = dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])
    http, _, payload = block[: int(fields["Content-Length"])].partition(b"\r\n\r\n")
    return fields, int(re.search(rb"Content-Length: (\d+)", http)[1]), payload


def read_records(index: DataFrame) -> DataFrame:
    """The records of the given rows of an index, with ``type``, ``payload_bytes`` (of the full
    payload), ``payload_digest`` and ``payload``, which is null for a revisit. A record that isn't
    the one the index names, or whose payload doesn't match its digest, raises an error."""
    schema = T.StructType(
        [index.schema[c] for c in ("id", "url", "refers_to")]
        + T.DataType.fromDDL("type string, payload_bytes long, payload_digest string, payload binary").fields
    )

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            archive = np.array(batch.column("archive").to_pylist(), dtype=object)
            starts = batch.column("offset").to_numpy()
            stops = starts + batch.column("length").to_numpy()
            pages, refers = batch.column("id").to_pylist(), batch.column("refers_to").to_pylist()
            first = 0
            while first < len(starts):
                last = first + 1
                while last < len(starts) and archive[last] == archive[first] and starts[last] - stops[last - 1] <= READ_GAP and stops[last] - starts[first] <= READ_BYTES:
                    last += 1
                system, path = FileSystem.from_uri(archive[first])
                with system.open_input_file(path) as file:
                    data = file.read_at(int(stops[last - 1] - starts[first]), int(starts[first]))
                records = []
                for i in range(first, last):
                    fields, size, payload = _parsed(zlib.decompress(data[starts[i] - starts[first] : stops[i] - starts[first]], 31))
                    digest, whole = fields["WARC-Payload-Digest"].removeprefix("sha1:"), fields["WARC-Type"] == "response"
                    refers_to = None if refers[i] is None else _record_id(refers[i])
                    if (fields["WARC-Record-ID"], fields.get("WARC-Refers-To")) != (_record_id(pages[i]), refers_to):
                        raise ValueError(f"{archive[i]} holds another record at {starts[i]}")
                    if whole and base64.b32encode(hashlib.sha1(payload).digest()).decode() != digest:
                        raise ValueError(f"the payload at {starts[i]} of {archive[i]} doesn't match its digest")
                    records.append((fields["WARC-Type"], size, digest, payload if whole else None))
                types = [pa.string(), pa.int64(), pa.string(), pa.binary()]
                own = [batch.column(c).slice(first, last - first) for c in ("id", "url", "refers_to")]
                yield pa.RecordBatch.from_arrays([*own, *[pa.array(c, t) for c, t in zip(zip(*records), types)]], schema.names)
                first = last

    return index.repartition("archive").sortWithinPartitions("archive", "offset").mapInArrow(read, schema)
