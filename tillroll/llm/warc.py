"""Web pages as WARC archives with an index of their records.

Each task writes one archive in which every record is compressed on its own,
and the index holds each record's file, offset, length, URL and digest. A
selection of records is then read by byte ranges: sorted by place, and
neighbours together in one read. A page with the payload of another is stored
as a revisit, which names that page instead of repeating the payload.

Archives lie in any store that Arrow's file systems reach under the same path
from every executor.
"""

from __future__ import annotations

import gzip
import hashlib
import uuid
from base64 import b32decode, b32encode
from collections.abc import Iterator
from datetime import datetime, timezone

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.llm.tables import written
from tillroll.operators.joins import broadcast_if_small

# Smaller payloads are repeated: a revisit would save little.
SMALLEST_REVISIT = 1000
# Ranges that lie closer together are read at once, up to the longer limit.
GAP_BYTES = 64 << 10
READ_BYTES = 8 << 20
# Bytes of archives that one task reads, about.
TASK_BYTES = 64 << 20

INDEX = "record_id string, url string, file string, offset long, length long, type string, digest string"
RECORDS = "record_id string, url string, type string, refers_to string, payload binary, payload_bytes long, digest string"


def _record(page: str, url: str | None, payload: bytes, first: str | None, date: str) -> bytes:
    """One WARC record; with ``first``, a revisit of that page's payload."""
    target = (url or f"urn:page:{page}").replace("\r", "%0D").replace("\n", "%0A")
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    block = http if first else http + payload
    fields = {
        "WARC-Type": "revisit" if first else "response",
        "WARC-Record-ID": f"<urn:page:{page}>",
        "WARC-Target-URI": target,
        "WARC-Date": date,
        "WARC-Payload-Digest": "sha1:" + b32encode(hashlib.sha1(payload).digest()).decode(),
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": len(block),
    }
    if first:
        fields["WARC-Profile"] = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
        fields["WARC-Refers-To"] = f"<urn:page:{first}>"
    head = "WARC/1.1\r\n" + "".join(f"{name}: {value}\r\n" for name, value in fields.items()) + "\r\n"
    return head.encode("utf-8") + block + b"\r\n\r\n"


def _parsed(record: bytes) -> tuple:
    """The columns of ``RECORDS`` from one record."""
    head, _, block = record.partition(b"\r\n\r\n")
    fields = dict(line.split(": ", 1) for line in head.decode("utf-8").split("\r\n")[1:])
    http, _, payload = block[: int(fields["Content-Length"])].partition(b"\r\n\r\n")
    size = int(dict(line.split(": ", 1) for line in http.decode("utf-8").split("\r\n")[1:])["Content-Length"])
    page = fields["WARC-Record-ID"][len("<urn:page:") : -1]
    first = fields.get("WARC-Refers-To", "")[len("<urn:page:") : -1] or None
    digest = b32decode(fields["WARC-Payload-Digest"].removeprefix("sha1:")).hex()
    if first is None and hashlib.sha1(payload).hexdigest() != digest:
        raise ValueError(f"the payload of page {page} does not match its digest")
    return page, fields["WARC-Target-URI"], fields["WARC-Type"], first, payload if first is None else None, size, digest


def write_archives(
    pages: DataFrame, folder: str, id_col: str = "page_id", url_col: str = "url", payload_col: str = "html"
) -> DataFrame:
    """Write every page into archives in ``folder`` and return their index.

    Of equal payloads of at least ``SMALLEST_REVISIT`` bytes, the page with the
    largest id is the response. A missing payload is empty, and a page without
    a URL is stored under its id. Pages without an id are always responses.
    Repeated rows become repeated records. Other columns are not read. A task
    that runs again writes a new file, and the index names only finished ones.
    """
    payload = F.encode(F.coalesce(F.col(payload_col), F.lit("")), "UTF-8")
    rows = pages.select(F.col(id_col).alias("id"), F.col(url_col).alias("url"), payload.alias("payload"))
    rows = rows.withColumn("sha1", F.sha1("payload"))
    large = rows.where((F.octet_length("payload") >= SMALLEST_REVISIT) & F.col("id").isNotNull())
    groups = large.groupBy("sha1").agg(F.max("id").alias("first"), F.min("id").alias("other")).where("first <> other")
    repeats = broadcast_if_small(written(groups.select(F.col("sha1").alias("repeated"), "first"), "page-repeats"))
    first = F.when(F.col("first") != F.col("id"), F.col("first")).cast("string")
    marked = rows.join(repeats, F.col("sha1") == F.col("repeated"), "left").select(F.col("id").cast("string"), "url", "payload", first)
    date = datetime.now(timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ")

    def archive(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        files, root = FileSystem.from_uri(folder)
        files.create_dir(root, recursive=True)
        name = f"{TaskContext.get().partitionId():06d}-{uuid.uuid4().hex}.warc.gz"
        with files.open_output_stream(f"{root}/{name}", compression=None) as out:
            for batch in batches:
                found = []
                for page, url, payload, first in zip(*(column for column in batch.columns)):
                    page, first = page.as_py() or "", first.as_py()
                    record = _record(page, url.as_py(), payload.as_py(), first, date)
                    packed = gzip.compress(record, compresslevel=3, mtime=0)
                    digest = hashlib.sha1(payload.as_py()).hexdigest()
                    found.append((page, url.as_py(), name, out.tell(), len(packed), "revisit" if first else "response", digest))
                    out.write(packed)
                yield _batch(found, INDEX)

    return written(marked.mapInArrow(archive, INDEX), "page-index")


def _batch(rows: list[tuple], schema: str) -> pa.RecordBatch:
    kinds = {"string": pa.string(), "long": pa.int64(), "binary": pa.binary()}
    names, types = zip(*(field.split() for field in schema.split(", ")))
    columns = list(zip(*rows)) or [()] * len(names)
    return pa.RecordBatch.from_arrays([pa.array(c, kinds[t]) for c, t in zip(columns, types)], list(names))


def _ranges(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[str, list[tuple[int, int]]]]:
    """Sorted places of records, gathered into ranges worth one read each."""
    name, places = None, []
    for batch in batches:
        for file, offset, length in zip(*(column.to_pylist() for column in batch.columns)):
            near = file == name and offset - sum(places[-1]) <= GAP_BYTES and offset + length - places[0][0] <= READ_BYTES
            if places and not near:
                yield name, places
                places = []
            name = file
            places.append((offset, length))
    if places:
        yield name, places


def read_records(selected: DataFrame, folder: str) -> DataFrame:
    """The records of the index rows ``selected``, read from ``folder``.

    ``refers_to`` and the missing ``payload`` tell a revisit; its size and
    digest are those of the full payload. A response's payload is checked
    against its digest.
    """

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        files, root = FileSystem.from_uri(folder)
        name = source = None
        for file, places in _ranges(batches):
            if file != name:
                name, source = file, files.open_input_file(f"{root}/{file}")
            begin = places[0][0]
            data = source.read_at(sum(places[-1]) - begin, begin)
            yield _batch([_parsed(gzip.decompress(data[o - begin : o - begin + n])) for o, n in places], RECORDS)

    places = selected.select("file", "offset", "length")
    # The index is small beside what it points to, so its own size says little.
    tasks = 1 + (places.agg(F.sum("length")).first()[0] or 0) // TASK_BYTES
    return places.repartitionByRange(tasks, "file", "offset").sortWithinPartitions("file", "offset").mapInArrow(read, RECORDS)
