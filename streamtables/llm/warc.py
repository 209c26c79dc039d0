"""Web archives (WARC 1.1): writing pages, and reading records back whole.

Pages are written as HTTP responses in chunked transfer framing. A page whose payload an
earlier page already has becomes a revisit record. Records longer than a segment are split
into continuation records, which may end up in other files; the reader groups them by the
record they continue, orders them by segment number, checks the total length and removes the
framing.
"""

from __future__ import annotations

import gzip
import hashlib
import io
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

END = "\r\n"
#: Characters of a chunk and of a segment, and records a file. They bound the bytes that one
#: task holds while reading.
CHUNK_CHARS = 4096
SEGMENT_CHARS = 65_536
FILE_RECORDS = 1000
#: Smaller payloads are always stored in full.
LEAST_REVISIT_BYTES = 100

RECORD = "record_id string, type string, uri string, refers_to string, digest string, segment int, origin string, total_length bigint, block binary"


def chunked(text: str) -> str:
    """The text in chunked transfer framing."""
    parts = [text[i : i + CHUNK_CHARS] for i in range(0, len(text), CHUNK_CHARS)]
    return "".join(f"{len(p.encode()):x}{END}{p}{END}" for p in parts) + f"0{END}{END}"


def unchunked(body: bytes) -> bytes:
    """The payload of a chunked body; fails if the framing is broken."""
    out, at = [], 0
    while True:
        line = body.index(b"\r\n", at)
        size = int(body[at:line].split(b";")[0], 16)
        at = line + 2
        if body[at + size : at + size + 2] != b"\r\n":
            raise ValueError(f"a chunk of {size} bytes does not end where it should")
        if size == 0:
            return b"".join(out)
        out.append(body[at : at + size])
        at += size + 2


def record(fields: dict[str, object], block: str) -> str:
    """A WARC record without its closing blank lines, which the writer puts between records."""
    fields = {**fields, "Content-Length": len(block.encode())}
    return f"WARC/1.1{END}" + "".join(f"{k}: {v}{END}" for k, v in fields.items() if v is not None) + END + block


def page_records(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """The records of each page: one, or several if the response is longer than a segment."""
    for frame in frames:
        out = []
        for record_id, url, html, digest, original in frame.itertuples(index=False):
            size = len(html.encode())
            revisit = isinstance(original, str)
            head = f"HTTP/1.1 200 OK{END}Content-Type: text/html; charset=utf-8{END}"
            if revisit:
                block = f"{head}Content-Length: {size}{END}{END}"
            else:
                block = f"{head}Transfer-Encoding: chunked{END}{END}{chunked(html)}"
            fields = {
                "WARC-Type": "revisit" if revisit else "response",
                "WARC-Record-ID": f"<urn:page:{record_id}>",
                "WARC-Target-URI": " ".join(url.split()) if isinstance(url, str) else None,
                "WARC-Payload-Digest": f"sha256:{digest}",
                "WARC-Refers-To": f"<urn:page:{original}>" if revisit else None,
                "Content-Type": "application/http;msgtype=response",
            }
            segments = [block[i : i + SEGMENT_CHARS] for i in range(0, len(block), SEGMENT_CHARS)]
            if len(segments) > 1:
                fields["WARC-Segment-Number"] = 1
            out.append(record(fields, segments[0]))
            for n, segment in enumerate(segments[1:], 2):
                more = {
                    "WARC-Type": "continuation",
                    "WARC-Record-ID": f"<urn:page:{record_id}:segment:{n}>",
                    "WARC-Segment-Origin-ID": f"<urn:page:{record_id}>",
                    "WARC-Segment-Number": n,
                    "WARC-Segment-Total-Length": len(block.encode()) if n == len(segments) else None,
                }
                out.append(record(more, segment))
        yield pd.DataFrame({"value": out}, dtype="object")


def write_archives(pages: DataFrame, path: str) -> None:
    """Write a record for every row of ``pages`` (``page_id``, ``url``, ``html``) below ``path``.

    Of the pages with equal payloads of at least ``LEAST_REVISIT_BYTES``, those with the
    smallest id are stored and the others revisit it; a null id comes last. A null html is an
    empty payload. Repeated rows get records of their own, told apart by a running number.
    """
    html = F.coalesce("html", F.lit(""))
    named = pages.select(
        "page_id", F.coalesce(F.col("page_id").cast("string"), F.lit("")).alias("name"), "url", html.alias("html"), F.sha2(html, 256).alias("digest")
    )
    large = named.where(F.octet_length("html") >= LEAST_REVISIT_BYTES).select("page_id", "name", "digest")
    stored = large.groupBy("digest").agg(F.min("page_id").alias("original"), F.count("*").alias("n")).where("n > 1 and original is not null")
    revisits = (
        large.join(stored, "digest")
        .where("page_id is null or page_id > original")
        .select("name", "digest", F.col("original").cast("string").alias("original"))
        .distinct()
    )
    # One shuffle by page and payload serves the running number and the join.
    repeat = F.row_number().over(Window.partitionBy("name", "digest").orderBy("url"))
    identity = lambda page: F.concat_ws(":", page, F.substring("digest", 1, 16))
    rows = (
        named.withColumn("repeat", repeat)
        .join(revisits, ["name", "digest"], "left")
        .select(
            F.concat(identity(F.col("name")), F.when(F.col("repeat") > 1, F.concat(F.lit(":"), "repeat")).otherwise("")).alias("record_id"),
            "url",
            "html",
            "digest",
            F.when(F.col("original").isNotNull(), identity(F.col("original"))).alias("original"),
        )
    )
    writer = rows.mapInPandas(page_records, "value string").write
    writer.option("lineSep", END * 2).option("compression", "gzip").option("maxRecordsPerFile", FILE_RECORDS).text(path)


def parse_archives(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Every record of whole archive files, as it stands there."""
    for frame in frames:
        for content in frame["content"]:
            stream = io.BytesIO(content)
            if content[:2] == b"\x1f\x8b":
                stream = gzip.GzipFile(fileobj=stream)
            found = []
            while line := stream.readline():
                if line != b"WARC/1.1\r\n":
                    raise ValueError(f"a record was expected, not {line[:40]!r}")
                fields = {}
                while (line := stream.readline()) != b"\r\n":
                    k, _, v = line.decode().partition(":")
                    fields[k.lower()] = v.strip()
                length = int(fields["content-length"])
                block = stream.read(length)
                if len(block) != length or stream.read(4) != b"\r\n\r\n":
                    raise ValueError(f"record {fields.get('warc-record-id')} is cut short")
                total = fields.get("warc-segment-total-length")
                found.append(
                    (
                        fields["warc-record-id"], fields["warc-type"], fields.get("warc-target-uri"), fields.get("warc-refers-to"),
                        fields.get("warc-payload-digest"), int(fields.get("warc-segment-number", 0)),
                        fields.get("warc-segment-origin-id", fields["warc-record-id"]), int(total) if total else None, block,
                    )
                )
            names = ["record_id", "type", "uri", "refers_to", "digest", "segment", "origin", "total_length", "block"]
            yield pd.DataFrame(found, columns=names).astype({"total_length": "Int64"})


WHOLE = "record_id string, type string, uri string, refers_to string, digest string, payload binary, payload_bytes bigint"


def whole(head: tuple, block: bytes) -> tuple:
    """A record's identity with its payload, unframed and checked against its digest."""
    http, _, body = block.partition(b"\r\n\r\n")
    fields = {k.lower(): v.strip() for k, _, v in (line.partition(":") for line in http.decode().split("\r\n")[1:])}
    if head[1] == "revisit":
        return *head, None, int(fields["content-length"])
    payload = unchunked(body) if fields.get("transfer-encoding") == "chunked" else body
    if head[4] and head[4] != f"sha256:{hashlib.sha256(payload).hexdigest()}":
        raise ValueError(f"the payload of {head[0]} does not match its digest")
    return *head, payload, len(payload)


def single_records(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for f in frames:
        rows = f[["record_id", "type", "uri", "refers_to", "digest", "block"]].itertuples(index=False)
        yield pd.DataFrame([whole(tuple(r[:5]), r[5]) for r in rows], columns=WHOLE_NAMES)


def joined_segments(segments: pd.DataFrame) -> pd.DataFrame:
    """One record from all its segments; fails if one is missing or the length is wrong."""
    ordered = segments.sort_values("segment")
    first, block = ordered.iloc[0], b"".join(ordered["block"])
    if list(ordered["segment"]) != list(range(1, len(ordered) + 1)) or ordered["total_length"].iloc[-1] != len(block):
        raise ValueError(f"segments of {first['origin']} are missing or repeated")
    return pd.DataFrame([whole(tuple(first[["record_id", "type", "uri", "refers_to", "digest"]]), block)], columns=WHOLE_NAMES)


WHOLE_NAMES = [part.split()[0] for part in WHOLE.split(", ")]


def read_archives(spark: SparkSession, path: str) -> DataFrame:
    """Every response and revisit record below ``path`` with its whole payload.

    A revisit has a null ``payload`` and the ``payload_bytes`` that it declares. Only records
    that were split are shuffled.
    """
    files = spark.read.format("binaryFile").option("pathGlobFilter", "part-*").load(path).select("content")
    records = files.mapInPandas(parse_archives, RECORD)
    alone = records.where("segment = 0").mapInPandas(single_records, WHOLE)
    return alone.union(records.where("segment > 0").groupBy("origin").applyInPandas(joined_segments, WHOLE))
