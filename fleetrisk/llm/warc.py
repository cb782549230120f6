"""WARC archives with an index: write once, then read selected records by byte range."""

from __future__ import annotations

import base64
import gzip
import hashlib
import uuid
from collections.abc import Iterator
from urllib.parse import quote

import pandas as pd
from pyarrow import fs
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetrisk.llm.common import saved

ARCHIVE_BYTES = 1 << 30
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
# Ids travel as text, since pandas would turn whole numbers beside a null into floats.
INDEX_SCHEMA = "archive string, offset long, length long, url string, digest string, page_id string"
RECORD_SCHEMA = (
    "page_id string, url string, record_type string, refers_to string, payload_bytes long, payload_digest string"
)


def _digest(payload: bytes) -> str:
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def _record_id(page_id: str | None) -> str:
    return f"<urn:page:{page_id}>" if isinstance(page_id, str) else ""


def _page_id(record_id: str | None) -> str | None:
    return record_id.rpartition(":")[2][:-1] if record_id else None


def _record(page_id, url, payload: bytes | None, size: int, digest: str, refers_to, date: str) -> bytes:
    """One gzip member. A revisit keeps the HTTP header, with the full length, and no payload."""
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {size}\r\n\r\n"
    block = http.encode() + (payload or b"")
    head = {
        "WARC-Type": "response" if payload is not None else "revisit",
        "WARC-Record-ID": _record_id(page_id),
        "WARC-Date": date,
        "WARC-Target-URI": quote(url or "", safe="%/:?#[]@!$&'()*+,;=~"),
        "WARC-Payload-Digest": f"sha1:{digest}",
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": len(block),
    }
    if payload is None:
        head |= {"WARC-Refers-To": _record_id(refers_to), "WARC-Profile": REVISIT_PROFILE, "WARC-Truncated": "length"}
    lines = "".join(f"{name}: {value}\r\n" for name, value in head.items() if value != "")
    return gzip.compress(f"WARC/1.1\r\n{lines}\r\n".encode() + block + b"\r\n\r\n", 6, mtime=0)


def _headers(lines: bytes) -> dict[str, str]:
    return dict(line.split(": ", 1) for line in lines.decode().split("\r\n")[1:] if ": " in line)


def write_archives(
    pages: DataFrame, folder: str, date: str = "1970-01-01T00:00:00Z", archive_bytes: int = ARCHIVE_BYTES
) -> DataFrame:
    """Writes a record per page to gzipped WARC files in ``folder`` and returns their index.

    ``pages`` has page_id, url and html. Of pages with equal payloads, that with the
    largest page_id is stored as a response and the smaller ones as revisits to it. A
    null html is an empty payload, a null url is left out, and repeated rows each get
    a record. An empty table gives an empty index.

    Each task writes files of its own under fresh names, and the index names only files
    of tasks that were completed, so a repeated task does no harm. ``folder`` is any
    location that pyarrow's file systems reach.
    """
    payload = F.coalesce(F.col("html"), F.lit(""))
    keyed = pages.select("page_id", "url", "html", F.sha1(payload).alias("sha1"))
    ids = saved(keyed.select("page_id", "sha1").distinct(), "warc-payloads")
    newest = ids.groupBy("sha1").agg(F.max("page_id").alias("newest"))
    roles = ids.join(newest, "sha1").select(F.col("page_id").alias("of"), F.col("sha1").alias("of_sha1"), "newest")
    planned = keyed.join(
        roles, F.col("page_id").eqNullSafe(F.col("of")) & (F.col("sha1") == F.col("of_sha1"))
    ).select(
        F.col("page_id").cast("string").alias("page_id"),
        "url",
        "sha1",
        F.octet_length(payload).cast("long").alias("size"),
        F.when(F.col("page_id") < F.col("newest"), F.col("newest")).cast("string").alias("refers_to"),
        F.when(F.col("page_id") < F.col("newest"), F.lit(None)).otherwise(payload).alias("payload"),
    )

    def write(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        store, root = fs.FileSystem.from_uri(folder)
        store.create_dir(root, recursive=True)
        out, name, offset = None, "", 0
        for batch in batches:
            index = []
            for row in batch.itertuples(index=False):
                if out is None or offset >= archive_bytes:
                    if out is not None:
                        out.close()
                    name, offset = f"{uuid.uuid4().hex}.warc.gz", 0
                    out = store.open_output_stream(f"{root}/{name}", compression=None)
                digest = base64.b32encode(bytes.fromhex(row.sha1)).decode()
                body = row.payload.encode() if isinstance(row.payload, str) else None
                url = row.url if isinstance(row.url, str) else None
                record = _record(row.page_id, url, body, row.size, digest, row.refers_to, date)
                out.write(record)
                index.append((name, offset, len(record), url, digest, row.page_id))
                offset += len(record)
            yield pd.DataFrame(index, columns=["archive", "offset", "length", "url", "digest", "page_id"])
        if out is not None:
            out.close()

    index = planned.mapInPandas(write, INDEX_SCHEMA)
    return saved(index.withColumn("page_id", F.col("page_id").cast("long")), "warc-index")


def read_records(
    index: DataFrame,
    folder: str,
    with_payload: bool = True,
    gap_bytes: int = 1 << 16,
    range_bytes: int = 1 << 23,
    task_bytes: int = 1 << 25,
) -> DataFrame:
    """The records that ``index`` selects, read from the archives in ``folder``.

    Rows are sorted by archive and offset. Neighbours up to ``gap_bytes`` apart are
    fetched with one read of up to ``range_bytes``. Each payload is checked against
    its digest. A revisit has the length and digest of the full payload, and a null
    payload: follow refers_to for its bytes.
    """
    total = index.agg(F.sum("length")).first()[0] or 0
    ranged = index.repartitionByRange(total // task_bytes + 1, "archive", "offset").sortWithinPartitions(
        "archive", "offset"
    )

    def parse(member: bytes) -> tuple:
        head, _, rest = gzip.decompress(member).partition(b"\r\n\r\n")
        warc = _headers(head)
        http, _, payload = rest[: int(warc["Content-Length"])].partition(b"\r\n\r\n")
        size, digest = int(_headers(http)["Content-Length"]), warc["WARC-Payload-Digest"].removeprefix("sha1:")
        response = warc["WARC-Type"] == "response"
        if response and (len(payload), _digest(payload)) != (size, digest):
            raise ValueError(f"record {warc.get('WARC-Record-ID')}: the payload does not match its digest")
        return (
            _page_id(warc.get("WARC-Record-ID")),
            warc.get("WARC-Target-URI"),
            warc["WARC-Type"],
            _page_id(warc.get("WARC-Refers-To")),
            size,
            digest,
            *([payload if response else None] if with_payload else []),
        )

    names = [c.split()[0] for c in RECORD_SCHEMA.split(", ")] + ["payload"] * with_payload

    def fetch(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        store, root = fs.FileSystem.from_uri(folder)

        def frame(span: list) -> pd.DataFrame:
            start, end = span[0][1], span[-1][1] + span[-1][2]
            with store.open_input_file(f"{root}/{span[0][0]}") as file:
                data = file.read_at(end - start, start)
            rows = [parse(data[offset - start : offset - start + length]) for _, offset, length in span]
            return pd.DataFrame(rows, columns=names)

        span: list = []
        for batch in batches:
            for place in zip(batch["archive"], batch["offset"], batch["length"], strict=True):
                if span and (
                    place[0] != span[-1][0]
                    or place[1] - span[-1][1] - span[-1][2] > gap_bytes
                    or place[1] + place[2] - span[0][1] > range_bytes
                ):
                    yield frame(span)
                    span = []
                span.append(place)
        if span:
            yield frame(span)

    found = ranged.mapInPandas(fetch, RECORD_SCHEMA + ", payload binary" * with_payload)
    return found.withColumns({c: F.col(c).cast("long") for c in ("page_id", "refers_to")})
