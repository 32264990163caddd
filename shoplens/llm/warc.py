"""Write web pages as WARC archives and read archives back.

A record longer than one segment is split over continuation records, which readers
put together again: grouped by the first record's identifier, ordered by segment
number and checked against the total length. Response bodies use chunked transfer
framing. A payload that an archive already holds is written as a revisit record that
names the response.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
import re
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

#: A record ends with two line breaks; the text writer puts them after every row.
RECORD_END = "\r\n\r\n"
#: Records go to the writer in frames of about this many characters.
FRAME_CHARS = 4_000_000
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
RECORDS = "record string, type string, target string, origin string, segment int, total long, refers_to string, digest string, block binary"
PAGES = "record string, type string, url string, refers_to string, stated_digest string, payload_bytes long, payload_digest string, payload binary"


def base32_sha1(payload: bytes) -> str:
    return base64.b32encode(hashlib.sha1(payload).digest()).decode("ascii")


def chunked(body: str, chunk_chars: int) -> str:
    """Frame a body as chunks of at most ``chunk_chars`` characters each."""
    pieces = (body[i:i + chunk_chars] for i in range(0, len(body), chunk_chars))
    return "".join(f"{len(p.encode('utf-8')):x}\r\n{p}\r\n" for p in pieces) + "0\r\n\r\n"


def unchunked(framed: bytes) -> bytes:
    """The body of a chunked message; chunk extensions and trailers are skipped."""
    parts, at = [], 0
    while True:
        line_end = framed.index(b"\r\n", at)
        size = int(framed[at:line_end].split(b";")[0], 16)
        if not size:
            return b"".join(parts)
        at = line_end + 2
        if framed[at + size:at + size + 2] != b"\r\n":
            raise ValueError("a chunk is shorter than its stated size")
        parts.append(framed[at:at + size])
        at += size + 2


def _record(fields: dict[str, object], block: str) -> str:
    lines = [f"{name}: {value}" for name, value in fields.items() if value is not None]
    return "\r\n".join(["WARC/1.1", *lines, f"Content-Length: {len(block.encode('utf-8'))}", "", block])


def page_records(html: str, url: str | None, record: str, refers_to: str | None, segment_chars: int,
                 chunk_chars: int) -> Iterator[str]:
    """The records of one page, without the line breaks that end each record."""
    payload = html.encode("utf-8")
    fields = {
        "WARC-Type": "revisit" if refers_to else "response",
        "WARC-Record-ID": f"<{record}>",
        "WARC-Date": "1970-01-01T00:00:00Z",
        "WARC-Target-URI": re.sub(r"[\x00-\x20\x7f]", lambda m: f"%{ord(m[0]):02X}", url) if url else None,
        "WARC-Payload-Digest": f"sha1:{base32_sha1(payload)}",
    }
    http = "HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n"
    if refers_to:
        fields |= {"WARC-Refers-To": f"<{refers_to}>", "WARC-Profile": REVISIT_PROFILE,
                   "Content-Type": "application/http; msgtype=response"}
        yield _record(fields, f"{http}Content-Length: {len(payload)}\r\n\r\n")
        return
    fields["Content-Type"] = "application/http; msgtype=response"
    block = f"{http}Transfer-Encoding: chunked\r\n\r\n{chunked(html, chunk_chars)}"
    pieces = [block[i:i + segment_chars] for i in range(0, len(block), segment_chars)]
    if len(pieces) == 1:
        yield _record(fields, block)
        return
    yield _record(fields | {"WARC-Segment-Number": 1}, pieces[0])
    for number, piece in enumerate(pieces[1:], 2):
        last = len(block.encode("utf-8")) if number == len(pieces) else None
        yield _record({"WARC-Type": "continuation", "WARC-Record-ID": f"<{record}:{number}>", "WARC-Date": fields["WARC-Date"],
                       "WARC-Segment-Origin-ID": f"<{record}>", "WARC-Segment-Number": number,
                       "WARC-Segment-Total-Length": last}, piece)


def write_archives(pages: DataFrame, folder: str, min_revisit_bytes: int = 0, segment_chars: int = 1 << 16,
                   chunk_chars: int = 1 << 13, records_per_file: int = 2_000) -> None:
    """Write one response or revisit per row of ``pages`` (page_id, url, html) to ``folder``.

    Of the rows whose payloads are equal and have at least ``min_revisit_bytes`` bytes,
    the one with the largest page_id is the response and the others revisit it; rows
    that repeat that page_id are responses too. A null html is an empty payload; a null
    page_id is never referred to while another row has the payload. Files are compressed
    with gzip and hold at most ``records_per_file`` records, so a reader's memory has a
    bound.
    """
    rows = pages.select("page_id", "url", F.coalesce("html", F.lit("")).alias("html"))
    key = F.sha1(F.encode("html", "utf-8")).alias("key")
    rows = rows.withColumn("row", F.monotonically_increasing_id())
    first = (rows.filter(F.octet_length("html") >= min_revisit_bytes).groupBy(key)
             .agg(F.max(F.struct("page_id", "row")).alias("kept"), F.count("*").alias("n")).filter("n > 1").select("key", "kept"))
    other = F.col("kept.page_id").isNotNull() & ~F.col("kept.page_id").eqNullSafe(F.col("page_id"))
    refers_to = F.when(other, F.concat_ws(":", F.lit("urn:page"), "kept.page_id", "kept.row")).alias("refers_to")
    marked = rows.withColumn("key", key).join(first, "key", "left").select("page_id", "url", "html", "row", refers_to)

    def records(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        ready, size = [], 0
        for batch in batches:
            for page_id, url, html, row, refers_to in batch.astype({"page_id": "Int64"}).itertuples(index=False):
                name = f"urn:page:{'' if pd.isna(page_id) else page_id}:{row}"
                for record in page_records(html, url, name, refers_to, segment_chars, chunk_chars):
                    ready.append(record)
                    size += len(record)
                    if size > FRAME_CHARS:
                        yield pd.DataFrame({"value": ready})
                        ready, size = [], 0
        yield pd.DataFrame({"value": ready}, dtype=object)

    (marked.mapInPandas(records, "value string").write.option("lineSep", RECORD_END).option("compression", "gzip")
     .option("maxRecordsPerFile", records_per_file).text(folder))


def parse_records(archive: bytes) -> Iterator[tuple[dict[str, str], bytes]]:
    """Header fields (names in lower case) and block of each record of one archive.

    The archive may be plain or compressed with gzip, whole or record by record.
    """
    if archive.startswith(b"\x1f\x8b"):
        archive = gzip.decompress(archive)
    at = 0
    while at < len(archive):
        head_end = archive.index(b"\r\n\r\n", at)
        version, *lines = archive[at:head_end].decode("utf-8").split("\r\n")
        if not version.startswith("WARC/"):
            raise ValueError(f"no record starts at byte {at}")
        fields = {name.lower(): value.strip() for name, _, value in (line.partition(":") for line in lines)}
        begin = head_end + 4
        end = begin + int(fields["content-length"])
        if end > len(archive):
            raise ValueError("a record is shorter than its stated length")
        yield fields, archive[begin:end]
        at = end + 4


def _bare(identifier: str | None) -> str | None:
    return identifier.strip("<>") if identifier else None


def _decode(fields: pd.Series, block: bytes) -> tuple[int, str, bytes]:
    """Payload size, digest and payload of one whole HTTP response or revisit."""
    head, _, body = block.partition(b"\r\n\r\n")
    http = {n.strip().lower(): v.strip() for n, _, v in (line.partition(":") for line in head.decode("latin-1").split("\r\n")[1:])}
    if fields.type == "revisit":
        return int(http.get("content-length", 0)), fields.digest, b""
    payload = unchunked(body) if http.get("transfer-encoding", "").lower() == "chunked" else body
    digest = base32_sha1(payload)
    if fields.digest and fields.digest != digest:
        raise ValueError(f"the payload of {fields.record} does not match its digest")
    return len(payload), digest, payload


def read_archives(spark: SparkSession, folder: str) -> DataFrame:
    """Pages of all archives in ``folder``: one row per response or revisit record.

    Only records split into segments are shuffled. A record whose segments are missing
    or do not add up to the stated total length, or whose payload does not match its
    digest, stops the job. Other record types are passed over. For a revisit, size and
    digest are those that its record states for the full payload.
    """
    def parse(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for content in batch["content"]:
                rows = [(_bare(f["warc-record-id"]), f["warc-type"], f.get("warc-target-uri"),
                         _bare(f.get("warc-segment-origin-id")), int(f.get("warc-segment-number", 0)),
                         int(f["warc-segment-total-length"]) if "warc-segment-total-length" in f else None,
                         _bare(f.get("warc-refers-to")), f.get("warc-payload-digest", "").removeprefix("sha1:") or None, block)
                        for f, block in parse_records(content) if f["warc-type"] in ("response", "revisit", "continuation")]
                names = [field.split()[0] for field in RECORDS.split(", ")]
                yield pd.DataFrame(rows, columns=names).astype({"total": "Int64"})

    def decode(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        names = [field.split()[0] for field in PAGES.split(", ")]
        for batch in batches:
            rows = []
            for fields in batch.itertuples(index=False):
                size, digest, payload = _decode(fields, b"".join(fields.blocks))
                rows.append((fields.record, fields.type, fields.target, fields.refers_to, fields.digest, size, digest, payload))
            yield pd.DataFrame(rows, columns=names)

    records = spark.read.format("binaryFile").load(folder).select("content").mapInPandas(parse, RECORDS)
    single = records.filter("segment = 0").select("record", "type", "target", "refers_to", "digest", F.array("block").alias("blocks"))
    opening = lambda name: F.max(F.when(F.col("segment") == 1, F.col(name))).alias(name)
    parts = (records.filter("segment > 0").groupBy(F.coalesce("origin", "record").alias("record"))
             .agg(opening("type"), opening("target"), opening("refers_to"), opening("digest"), F.max("total").alias("total"),
                  F.count("*").alias("found"), F.max("segment").alias("last"),
                  F.sort_array(F.collect_list(F.struct("segment", "block"))).alias("parts")))
    length = F.aggregate("parts", F.lit(0).cast("long"), lambda n, p: n + F.octet_length(p["block"]))
    whole = (F.col("found") == F.col("last")) & F.coalesce(F.col("total") == length, F.lit(False))
    joined = parts.select("record", "type", "target", "refers_to", "digest",
                          F.when(whole, F.col("parts.block")).otherwise(
                              F.raise_error(F.concat(F.lit("segments are missing of "), "record"))).alias("blocks"))
    return single.unionByName(joined).mapInPandas(decode, PAGES)


def page_number(record: str) -> Column:
    """The page_id inside a record identifier; null if the page had none."""
    return F.nullif(F.split_part(record, F.lit(":"), F.lit(3)), F.lit("")).cast("long")
