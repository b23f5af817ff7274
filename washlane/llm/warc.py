"""Web archives: write pages as WARC records and read them back.

Archives are ordinary gzip-compressed WARC files. A record's block ends with two
line ends, which is what Spark's text writer puts after each row, so archives go
to any store that Spark writes to. Payloads travel in HTTP chunks; a block
longer than ``SEGMENT_CHARS`` is cut into continuation records, which the reader
groups by the record they continue, orders by number and checks for length.
Archives are read as a stream, so a task holds a few records at a time, however
large its file is.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

CRLF = "\r\n"
FIRST_LINE = "WARC/1.1" + CRLF
BETWEEN = CRLF * 2 + FIRST_LINE  # the end of a record and the start of the next
CHUNK_CHARS = 16_384
SEGMENT_CHARS = 65_536
RECORDS_PER_FILE = 20_000
LEAST_SHARED_BYTES = 100  # shorter payloads are always written out
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
HEAD = [("page_id", pa.int64()), ("record_type", pa.string()), ("refers_to", pa.int64()), ("stated_bytes", pa.int64()),
        ("stated_digest", pa.string())]
SEGMENT = pa.schema([*HEAD, ("origin", pa.string()), ("number", pa.int32()), ("total", pa.int64()), ("block", pa.binary())])
PAGE = pa.schema([*HEAD, ("copies", pa.int64()), ("payload", pa.binary())])


def _pieces(text: str, size: int) -> list[str]:
    return [text[k:k + size] for k in range(0, len(text), size)]


def record_id(page_id: int | None, number: int = 1) -> str:
    return f"<urn:page:{'' if page_id is None else page_id}{f':{number}' if number > 1 else ''}>"


def warc_records(page_id: int | None, url: str | None, payload: str, digest: str, n_bytes: int,
                 refers_to: int | None) -> list[str]:
    """The record of one page and its continuations, each without the two line ends that close it."""
    http = ["HTTP/1.1 200 OK", "Content-Type: text/html; charset=utf-8", "Transfer-Encoding: chunked", "", ""]
    block = CRLF.join(http)
    fields = {"WARC-Type": "response" if refers_to is None else "revisit", "WARC-Record-ID": record_id(page_id),
              "WARC-Date": "1970-01-01T00:00:00Z", "WARC-Payload-Digest": f"sha256:{digest}",
              "X-Payload-Length": str(n_bytes), "Content-Type": "application/http;msgtype=response"}
    if url is not None:
        fields["WARC-Target-URI"] = url.replace("\r", "%0D").replace("\n", "%0A")
    if refers_to is None:
        chunks = [f"{len(c.encode()):x}{CRLF}{c}{CRLF}" for c in _pieces(payload, CHUNK_CHARS)]
        block += "".join([*chunks, f"0{CRLF}{CRLF}"])
    else:
        fields |= {"WARC-Refers-To": record_id(refers_to), "WARC-Profile": REVISIT_PROFILE}
    segments, records = _pieces(block, SEGMENT_CHARS), []
    for number, segment in enumerate(segments, 1):
        own = dict(fields)
        if number > 1:
            own = {"WARC-Type": "continuation", "WARC-Record-ID": record_id(page_id, number),
                   "WARC-Date": fields["WARC-Date"], "WARC-Segment-Origin-ID": fields["WARC-Record-ID"],
                   "WARC-Payload-Digest": fields["WARC-Payload-Digest"]}
        if len(segments) > 1:
            own["WARC-Segment-Number"] = str(number)
            if number == len(segments):
                own["WARC-Segment-Total-Length"] = str(len(block.encode()))
        own["Content-Length"] = str(len(segment.encode()))
        records.append(CRLF.join(["WARC/1.1", *(f"{k}: {v}" for k, v in own.items()), "", segment]))
    return records


def write_archives(pages: DataFrame, folder: str) -> None:
    """Write (page_id, url, html) as archives in the new ``folder``.

    Of pages with equal payloads of at least ``LEAST_SHARED_BYTES`` bytes, that
    with the smallest page_id is a response and the others are revisits of it.
    A NULL html is an empty payload. A page without page_id is always a response.
    """
    html = F.coalesce(F.col("html"), F.lit(""))
    payload = pages.select("page_id", "url", html.alias("html"), F.sha2(F.encode(html, "UTF-8"), 256).alias("digest"),
                           F.octet_length(html).cast("long").alias("n_bytes"))
    held = payload.where((F.col("n_bytes") >= LEAST_SHARED_BYTES) & F.col("page_id").isNotNull()).select("page_id", "digest")
    first = (held.groupBy("digest").agg(F.min("page_id").alias("refers_to"), F.max("page_id").alias("_last"))
             .where("refers_to < _last").drop("_last"))
    revisits = (held.join(first, "digest").where("page_id > refers_to")
                .select(F.col("page_id").alias("_page"), F.col("digest").alias("_digest"), "refers_to").distinct())

    def records(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                yield pa.RecordBatch.from_pydict({"value": warc_records(*row.values())})

    rows = payload.join(revisits, (F.col("page_id") == F.col("_page")) & (F.col("digest") == F.col("_digest")), "left")
    (rows.select("page_id", "url", "html", "digest", "n_bytes", "refers_to").mapInArrow(records, "value string")
     .write.option("lineSep", CRLF * 2).option("compression", "gzip")
     .option("maxRecordsPerFile", RECORDS_PER_FILE).text(folder))


def _page_of(record: str | None) -> int | None:
    number = (record or "").removeprefix("<urn:page:").rstrip(">").split(":")[0]
    return int(number) if number else None


def _first_record(archive: bytearray) -> tuple[dict, int] | None:
    """The record that ``archive`` starts with and its size with the line ends that close it; None if it is not all there."""
    if not archive.startswith(FIRST_LINE.encode()):
        raise ValueError(f"expected a WARC record, found {bytes(archive[:40])!r}")
    start = archive.find(b"\r\n\r\n") + 4
    if start < 4:
        return None
    fields = dict(line.split(": ", 1) for line in archive[len(FIRST_LINE):start - 4].decode().split(CRLF))
    size = int(fields["Content-Length"])
    if len(archive) < start + size + 4:
        return None
    if archive[start + size:start + size + 4] != b"\r\n\r\n":
        raise ValueError(f"record {fields['WARC-Record-ID']} is longer than it says")
    number = int(fields.get("WARC-Segment-Number", 1))
    whole = "WARC-Segment-Number" not in fields
    return {"page_id": _page_of(fields["WARC-Record-ID"]),
            "record_type": fields["WARC-Type"] if number == 1 else None,
            "refers_to": _page_of(fields.get("WARC-Refers-To")),
            "stated_bytes": int(fields["X-Payload-Length"]) if number == 1 else None,
            "stated_digest": fields["WARC-Payload-Digest"].removeprefix("sha256:"),
            "origin": fields.get("WARC-Segment-Origin-ID", fields["WARC-Record-ID"]), "number": number,
            "total": size if whole else int(fields.get("WARC-Segment-Total-Length", 0)) or None,
            "block": bytes(archive[start:start + size])}, start + size + 4


def parse_archives(pieces: Iterable[tuple[str, bytes]]) -> Iterator[dict]:
    """The records of archives that come as (file, piece) in order, continuations as they stand.

    The pieces of a file are what stands between one ``BETWEEN`` and the next. A
    payload may have that text too, so only a record's stated length ends it.
    """
    file, held = None, bytearray()
    for name, piece in pieces:
        if name == file:
            held += BETWEEN.encode()
        elif held:
            raise ValueError(f"the last record of {file} is cut short")
        file = name
        held += piece
        while held and (found := _first_record(held)):
            yield found[0]
            del held[:found[1]]
    if held:
        raise ValueError(f"the last record of {file} is cut short")


def dechunked(block: bytes) -> bytes:
    """The payload of an HTTP message in chunked transfer framing; b"" if it has no body."""
    at = block.index(b"\r\n\r\n") + 4
    parts = []
    while at < len(block):
        end = block.index(b"\r\n", at)
        size = int(block[at:end].partition(b";")[0], 16)
        if not size:
            break
        parts.append(block[end + 2:end + 2 + size])
        at = end + 4 + size
    return b"".join(parts)


def read_archives(spark: SparkSession, folder: str) -> DataFrame:
    """(page_id, record_type, refers_to, payload, payload_bytes, payload_digest), one row per page written.

    Segments of a record meet by origin and digest; records in one piece are not
    shuffled. A record whose segments do not add up to its stated length, or whose
    payload does not have its stated digest, fails the job. Revisits have a NULL
    payload; their length and digest are those of the page they refer to. Rows
    written twice come back twice.
    """
    def reader(whole: bool) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
        """Reads the pages that are whole records, or the segments of all others."""
        schema = PAGE if whole else SEGMENT

        def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            pieces = ((file.as_py(), piece.as_py()) for batch in batches for file, piece in zip(*batch.columns, strict=True))
            rows, size = [], 0
            for record in parse_archives(pieces):
                if (record["number"] == 1 and record["total"] == len(record["block"])) != whole:
                    continue
                rows.append(record | {"copies": 1, "payload": dechunked(record["block"])} if whole else record)
                size += len(record["block"])
                if size > 4_000_000:
                    yield pa.RecordBatch.from_pylist(rows, schema)
                    rows, size = [], 0
            yield pa.RecordBatch.from_pylist(rows, schema)
        return read

    def payloads(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            bodies = []
            for total, parts in zip(batch.column("total").to_pylist(), batch.column("parts").to_pylist(), strict=True):
                block = b"".join({p["number"]: p["block"] for p in parts}.values())
                if len(block) != total:
                    raise ValueError(f"a record has {len(block)} of {total} bytes")
                bodies.append(dechunked(block))
            yield pa.RecordBatch.from_arrays([*batch.columns[:6], pa.array(bodies, pa.binary())],
                                             [*batch.schema.names[:6], "payload"])

    pieces = (spark.read.option("pathGlobFilter", "*.gz").option("lineSep", BETWEEN).text(folder)
              .select("_metadata.file_path", F.col("value").cast("binary").alias("piece")))
    records = (pieces.mapInArrow(reader(whole=False), from_arrow_schema(SEGMENT)).groupBy("origin", "stated_digest").agg(
        F.min("page_id").alias("page_id"), F.max("record_type").alias("record_type"),
        F.max("refers_to").alias("refers_to"), F.max("stated_bytes").alias("stated_bytes"),
        F.max("total").alias("total"), F.count_if(F.col("number") == 1).alias("copies"),
        F.array_sort(F.collect_list(F.struct("number", "block"))).alias("parts")))
    joined = records.select("page_id", "record_type", "refers_to", "stated_bytes", "stated_digest", "copies", "total",
                            "parts").mapInArrow(payloads, from_arrow_schema(PAGE))
    whole = pieces.mapInArrow(reader(whole=True), from_arrow_schema(PAGE)).unionByName(joined)
    digest = F.sha2("payload", 256)
    wrong = (F.col("record_type") == "response") & (digest != F.col("stated_digest"))
    return whole.select(
        "page_id", "record_type", "refers_to",
        F.when(F.col("record_type") == "response", F.col("payload")).alias("payload"),
        F.col("stated_bytes").alias("payload_bytes"),
        F.when(wrong, F.raise_error("a payload does not match its digest").cast("string"))
        .otherwise(F.col("stated_digest")).alias("payload_digest"),
        F.explode(F.sequence(F.lit(1), F.col("copies").cast("int"))).alias("_copy")).drop("_copy")
