"""Web archives (WARC 1.1) written and read with Spark, and a merged index of their captures.

Pages are written as response records; a page whose payload equals that of another becomes a revisit
record that refers to it and has no payload of its own.  Each archive file gives a run of index entries
sorted by URL key and time.  Runs are cut at common key bounds, and every range merges its pieces of all
runs with a loser tree, which gives one global order of captures.

An archive has at most ``ARCHIVE_RECORDS`` records and a range about ``RANGE_ENTRIES`` entries, so what a
task holds does not grow with the number of pages.
"""

from __future__ import annotations

import gzip
import io
from base64 import b32encode
from collections.abc import Iterator
from hashlib import sha1
from itertools import batched
from urllib.parse import urlsplit

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

ARCHIVE_RECORDS = 20_000
RANGE_ENTRIES = 200_000
_END = "\r\n\r\n"
_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_ENTRY = ("url_key string, captured_at string, page_id bigint, record_type string, refers_to bigint,"
          " payload_bytes bigint, payload_digest string, url string, archive string, offset bigint")
_COLUMNS = [field.split()[0] for field in _ENTRY.split(",")]


def payload_digest(payload: Column) -> Column:
    """Upper-case base-32 SHA-1: eight groups of 20 bits, each written with four digits."""
    groups = [F.lpad(F.conv(F.substring(F.sha1(payload), 5 * i + 1, 5), 16, 32), 4, "0") for i in range(8)]
    return F.translate(F.concat(*groups), "0123456789ABCDEFGHIJKLMNOPQRSTUV",
                       "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567")


def write_archives(pages: DataFrame, path: str, captured_at: str, least_bytes: int = 0) -> None:
    """Write ``pages (page_id, url, html)`` as gzipped WARC files into the new folder ``path``.

    Of pages with equal payloads of at least ``least_bytes`` bytes, the one with the largest page_id is
    the response and the others revisit it.  A null html is an empty payload, a null url leaves out the
    header.  A null page_id never becomes the page that others refer to.
    """
    payload = F.coalesce(F.col("html").cast("string"), F.lit(""))
    rows = pages.select(F.col("page_id").cast("bigint"), F.col("url").cast("string"), payload.alias("html"),
                        payload_digest(payload.cast("binary")).alias("digest"),
                        F.octet_length(payload).alias("bytes"))
    latest = (rows.where(F.col("bytes") >= least_bytes).groupBy("digest")
              .agg(F.max("page_id").alias("latest"), F.count(F.lit(1)).alias("n")).where("n > 1").drop("n"))
    rows = rows.join(latest, "digest", "left")
    revisit = F.coalesce(~F.col("page_id").eqNullSafe(F.col("latest")) & F.col("latest").isNotNull(),
                         F.lit(False))
    http = F.concat(F.lit("HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: "),
                    F.col("bytes").cast("string"), F.lit(_END))
    length = F.octet_length(http) + F.when(revisit, 0).otherwise(F.col("bytes"))
    head = F.concat_ws(
        "\r\n", F.lit("WARC/1.1"),
        F.concat(F.lit("WARC-Type: "), F.when(revisit, "revisit").otherwise("response")),
        F.concat(F.lit("WARC-Record-ID: <urn:page:"), F.coalesce(F.col("page_id").cast("string"), F.lit("")),
                 F.lit(">")),
        F.concat(F.lit("WARC-Target-URI: "), F.regexp_replace("url", r"[\r\n]", " ")),
        F.lit(f"WARC-Date: {captured_at}"), F.concat(F.lit("WARC-Payload-Digest: sha1:"), F.col("digest")),
        F.when(revisit, F.concat(F.lit(f"WARC-Profile: {_PROFILE}\r\nWARC-Refers-To: <urn:page:"),
                                 F.col("latest").cast("string"), F.lit(">"))),
        F.lit("Content-Type: application/http; msgtype=response"),
        F.concat(F.lit("Content-Length: "), length.cast("string")))
    record = F.concat(head, F.lit(_END), http, F.when(revisit, "").otherwise(F.col("html")))
    # Records end with two line breaks, which the text writer puts after each row.
    (rows.select(record.alias("value")).write.option("lineSep", _END)
     .option("maxRecordsPerFile", ARCHIVE_RECORDS).text(path, compression="gzip"))


def read_archives(spark: SparkSession, path: str) -> DataFrame:
    """One index entry for each record in the archives of a folder.

    Digest and size of a response are taken from the payload as read, those of a revisit from its
    headers.  ``offset`` counts bytes of the unpacked file.
    """
    def entries(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for name, content in zip(batch["path"], batch["content"]):
                found = sorted(_records(content), key=_order)
                yield pd.DataFrame([(*e, name.rpartition("/")[2], at) for *e, at in found],
                                   columns=_COLUMNS).astype({"page_id": "Int64", "refers_to": "Int64"})

    files = spark.read.format("binaryFile").option("pathGlobFilter", "*.gz").load(path)
    return files.select("path", "content").mapInPandas(entries, _ENTRY)


def _records(content: bytes) -> Iterator[tuple]:
    with gzip.GzipFile(fileobj=io.BytesIO(content)) as archive:
        while True:
            at = archive.tell()
            head = _headers(archive)
            if not head:
                return
            block = io.BytesIO(archive.read(int(head["content-length"])))
            archive.read(len(_END))
            size = int(_headers(block)["content-length"])
            digest, payload = head["warc-payload-digest"].removeprefix("sha1:"), block.read()
            if head["warc-type"] == "response":
                digest, size = b32encode(sha1(payload).digest()).decode(), len(payload)
            url = head.get("warc-target-uri")
            yield (url_key(url), head["warc-date"], _page(head["warc-record-id"]), head["warc-type"],
                   _page(head.get("warc-refers-to")), size, digest, url, at)


def _headers(stream) -> dict[str, str]:
    """Header fields up to the empty line, names in lower case; nothing at the end of the stream."""
    if not stream.readline():
        return {}
    fields = {}
    while line := stream.readline().decode("utf-8").rstrip("\r\n"):
        name, _, value = line.partition(": ")
        fields[name.lower()] = value
    return fields


def _page(record_id: str | None) -> int | None:
    number = (record_id or "").removeprefix("<urn:page:").rstrip(">")
    return int(number) if number else None


def url_key(url: str | None) -> str:
    """Sort key that keeps a site together: host labels reversed, then path and query, in lower case."""
    try:
        parts = urlsplit((url or "").strip().lower())
        host = (parts.hostname or "").removeprefix("www.")
    except ValueError:
        return (url or "").lower()
    return f"{','.join(reversed(host.split('.')))}){parts.path or '/'}" + f"?{parts.query}" * bool(parts.query)


def _order(entry: tuple) -> tuple:
    return entry[0], entry[1], entry[2] is not None, entry[2] or 0


def merge_captures(entries: DataFrame) -> DataFrame:
    """All index entries in one order of URL key, time and page: partition after partition.

    Ranges are cut by the whole order, so captures of one busy URL spread over several.  The shuffle may
    deliver the pieces of a run in any order; sorting puts them back together before the merge.  The
    entries are read several times, so store them first.
    """
    def merged(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        runs: dict[str, list] = {}
        for batch in batches:
            for row in batch.astype(object).where(batch.notna(), None).itertuples(index=False, name=None):
                runs.setdefault(row[8], []).append(row)
        for run in runs.values():
            run.sort(key=_order)
        for rows in batched(merge_runs(list(runs.values())), 10_000):
            yield pd.DataFrame(rows, columns=_COLUMNS).astype({"page_id": "Int64", "refers_to": "Int64"})

    ranges = max(entries.sparkSession.sparkContext.defaultParallelism, -(-entries.count() // RANGE_ENTRIES))
    return entries.repartitionByRange(ranges, "url_key", "captured_at", "page_id").mapInPandas(merged, _ENTRY)


def merge_runs(runs: list[list]) -> Iterator[tuple]:
    """Merge sorted runs with a loser tree: each step replays one path from a leaf to the root."""
    size = 1 << max(0, len(runs) - 1).bit_length()
    feeds = [iter(run) for run in runs]
    done = (True, ())

    def following(leaf: int) -> tuple:
        entry = next(feeds[leaf], None) if leaf < len(feeds) else None
        heads[leaf] = entry
        return done if entry is None else (False, _order(entry))

    heads: list = [None] * size
    keys = [following(leaf) for leaf in range(size)]
    losers, winners = [0] * size, [0] * size + list(range(size))
    for node in range(size - 1, 0, -1):
        a, b = winners[2 * node], winners[2 * node + 1]
        winners[node], losers[node] = (a, b) if keys[a] <= keys[b] else (b, a)
    best = winners[1]
    while keys[best] != done:
        yield heads[best]
        keys[best] = following(best)
        node = (best + size) // 2
        while node:
            if keys[losers[node]] < keys[best]:
                best, losers[node] = losers[node], best
            node //= 2
