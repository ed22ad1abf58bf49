"""WARC archives with an index, read back by coalesced byte ranges.

Every page becomes one gzip-compressed WARC 1.1 record. The index holds the
archive, offset, length, URL and payload digest of every record; a reader picks
rows of the index, sorts them by place, merges neighbours and reads only those
ranges.

Each task writes archives of its own and returns their index rows. Only the
index of a finished task is kept, so the half-written archive of a lost
executor is never read. Archives go to a folder that all executors share, by
any URI that ``pyarrow.fs`` opens.
"""

from __future__ import annotations

import base64
import hashlib
import math
import uuid
import zlib
from collections.abc import Iterator
from urllib.parse import quote

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from torque.llm.workspace import new_folder, stored

ARCHIVE_BYTES = 1 << 30
RANGE_BYTES = 8 << 20
TASK_BYTES = 64 << 20
GAP_BYTES = 64 << 10
_INDEX = (
    "archive string, offset long, length long, url string, payload_digest string, "
    "page_id long, record_type string"
)
_HTTP = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n\r\n"


def _record_id(page_id: int | None) -> str:
    """A URI that holds the page id; pages without one get a random URI."""
    return f"<urn:uuid:{uuid.UUID(int=page_id % (1 << 128)) if page_id is not None else uuid.uuid4()}>"


def _page_of(record_id: str) -> int:
    number = uuid.UUID(record_id[len("<urn:uuid:") : -1]).int
    return number - (1 << 128) if number >> 127 else number


def payload_digest(payload: bytes) -> str:
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def record(page_id: int | None, url: str | None, payload: bytes, refers_to: int | None, date: str) -> bytes:
    """One compressed record; a revisit holds the HTTP header without the payload."""
    block = _HTTP if refers_to is not None else _HTTP + payload
    fields = [
        "WARC/1.1",
        f"WARC-Type: {'response' if refers_to is None else 'revisit'}",
        f"WARC-Record-ID: {_record_id(page_id)}",
        f"WARC-Date: {date}",
        f"WARC-Target-URI: {quote(url or 'about:blank', safe=':/?#[]@!$&()*+,;=%~')}",
        f"WARC-Payload-Digest: sha1:{payload_digest(payload)}",
        f"WARC-Identified-Payload-Length: {len(payload)}",
    ]
    if refers_to is not None:
        fields += [
            "WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest",
            f"WARC-Refers-To: {_record_id(refers_to)}",
        ]
    fields += ["Content-Type: application/http; msgtype=response", f"Content-Length: {len(block)}"]
    packer = zlib.compressobj(3, zlib.DEFLATED, 31)
    return packer.compress("\r\n".join(fields).encode() + b"\r\n\r\n" + block + b"\r\n\r\n") + packer.flush()


def parse(data: bytes) -> tuple[dict[str, str], bytes]:
    """Header fields and payload of one compressed record."""
    head, _, rest = zlib.decompress(data, 31).partition(b"\r\n\r\n")
    fields = dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])
    return fields, rest[: int(fields["Content-Length"])].partition(b"\r\n\r\n")[2]


def _write(folder: str, date: str, archive_bytes: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        filesystem, root = fs.FileSystem.from_uri(folder)
        filesystem.create_dir(root, recursive=True)
        name = out = None
        at = 0
        for batch in batches:
            index = []
            for page in batch.to_pylist():
                if out is None or at >= archive_bytes:
                    if out is not None:
                        out.close()
                    name, at = f"{uuid.uuid4().hex}.warc.gz", 0
                    out = filesystem.open_output_stream(f"{root}/{name}", compression=None)
                payload = page["payload"] or b""
                data = record(page["page_id"], page["url"], payload, page["refers_to"], date)
                out.write(data)
                kind = "response" if page["refers_to"] is None else "revisit"
                index.append((name, at, len(data), page["url"], payload_digest(payload), page["page_id"], kind))
                at += len(data)
            columns = list(zip(*index)) or [()] * 7
            kinds = [pa.string(), pa.int64(), pa.int64(), pa.string(), pa.string(), pa.int64(), pa.string()]
            names = [c.split()[0] for c in _INDEX.split(", ")]
            yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds)], names)
        if out is not None:
            out.close()

    return run


def write_archives(pages: DataFrame, folder: str, date: str, archive_bytes: int = ARCHIVE_BYTES) -> DataFrame:
    """Archive ``pages`` (``page_id, url, html``) under ``folder`` and return the stored index.

    Of pages with equal payloads the smallest id is a response, the others
    revisit it. A null ``html`` is an empty payload; a page without an id is
    always a response. An id may stand for several payloads. Other columns are ignored.
    """
    payloads = pages.select(
        "page_id", "url", F.coalesce(F.col("html"), F.lit("")).cast("binary").alias("payload")
    ).withColumn("digest", F.sha1("payload"))
    digests = payloads.select("page_id", "digest").where("page_id is not null")
    repeated = digests.groupBy("digest").agg(F.min("page_id").alias("refers_to"), F.count("*").alias("n")).where("n > 1")
    revisits = digests.join(repeated, "digest").where("page_id <> refers_to").select("page_id", "digest", "refers_to")
    rows = payloads.join(revisits.dropDuplicates(["page_id", "digest"]), ["page_id", "digest"], "left").drop("digest")
    return stored(rows.mapInArrow(_write(folder, date, archive_bytes), _INDEX), "warc-index")


def _read(folder: str, gap: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        filesystem, root = fs.FileSystem.from_uri(folder)
        for batch in batches:
            for region in batch.to_pylist():
                found = []
                places = sorted((r["offset"], r["length"], r["page_id"]) for r in region["records"])
                with filesystem.open_input_file(f"{root}/{region['archive']}") as source:
                    first = 0
                    for i, (offset, length, _) in enumerate(places):
                        end = offset + length
                        if i + 1 < len(places) and places[i + 1][0] - end <= gap:
                            continue
                        begin = places[first][0]
                        data = source.read_at(end - begin, begin)
                        for at, size, page_id in places[first : i + 1]:
                            found.append((page_id, *parse(data[at - begin : at - begin + size])))
                        first = i + 1
                yield pa.RecordBatch.from_arrays(
                    [
                        pa.array([f[0] for f in found], pa.int64()),
                        pa.array([list(f[1].items()) for f in found], pa.map_(pa.string(), pa.string())),
                        pa.array([f[2] for f in found], pa.binary()),
                    ],
                    ["page_id", "fields", "payload"],
                )

    return run


def read_records(selected: DataFrame, folder: str, gap: int = GAP_BYTES) -> DataFrame:
    """``page_id, fields, payload`` of the selected index rows.

    Records are grouped by regions of 8 MiB of an archive; within a region,
    records less than ``gap`` bytes apart are fetched by one read. The number
    of tasks follows from the bytes to read, not from the size of the index.
    """
    place = F.struct("offset", "length", "page_id")
    placed = selected.withColumn("region", F.floor(F.col("offset") / RANGE_BYTES))
    size = placed.agg(F.coalesce(F.sum("length"), F.lit(0))).first()[0]
    tasks = max(math.ceil(size / TASK_BYTES), selected.sparkSession.sparkContext.defaultParallelism)
    regions = placed.repartition(tasks, "archive", "region").groupBy("archive", "region").agg(
        F.collect_list(place).alias("records")
    )
    return regions.mapInArrow(_read(folder, gap), "page_id long, fields map<string,string>, payload binary")


def _checked(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Digest columns of records; a response is digested anew from its payload."""
    for batch in batches:
        rows = []
        for page_id, fields, payload in zip(*(c.to_pylist() for c in batch.columns)):
            fields, refers_to = dict(fields), None
            size, digest = int(fields["WARC-Identified-Payload-Length"]), fields["WARC-Payload-Digest"][5:]
            if fields["WARC-Type"] == "revisit":
                refers_to = _page_of(fields["WARC-Refers-To"])
            elif (len(payload), payload_digest(payload)) != (size, digest):
                raise ValueError(f"the archived payload of page {page_id} does not match its digest")
            rows.append((page_id, size, digest, fields["WARC-Type"], refers_to))
        columns = list(zip(*rows)) or [()] * 5
        kinds = [pa.int64(), pa.int64(), pa.string(), pa.string(), pa.int64()]
        names = ["page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"]
        yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds)], names)


def archive_pages(spark: SparkSession, source_dir: str, date: str = "2025-01-01T00:00:00Z") -> DataFrame:
    """Archive all pages, read every record back and return its digest columns."""
    folder = new_folder(spark, "warc")
    if "://" not in folder:  # a plain path or Hadoop's short form file:/path
        folder = f"file://{folder.removeprefix('file:')}"
    index = write_archives(spark.read.parquet(f"{source_dir}/pages.parquet"), folder, date)
    schema = "page_id long, payload_bytes long, payload_digest string, record_type string, refers_to long"
    return read_records(index, folder).mapInArrow(_checked, schema)
