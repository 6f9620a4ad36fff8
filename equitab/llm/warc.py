"""WARC archives of web pages: writing, and reading by verified record boundaries.

A payload may itself hold what looks like the start of a record. The reader
therefore takes every occurrence of the version line as a candidate, and keeps
those that a chain of record lengths reaches from the start of the file. Files
are read in splits: each task follows the chains inside its split, and pointer
jumping over the splits of a file tells where the true chain enters each one.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator
from datetime import UTC, datetime

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from equitab.llm.tables import if_small, stored

VERSION = "WARC/1.1\r\n"
#: What a record of either version that can be read (1.0 and 1.1) begins with, and what follows it.
MARK = "WARC/1."
_MINOR = (b"0\r\n", b"1\r\n")
#: The standard's name for revisits of pages whose payload was the same.
SAME_PAYLOAD = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
#: Smaller payloads are written in full each time.
LEAST_REVISIT_BYTES = 1000
_MARK = MARK.encode()
_LENGTH = re.compile(rb"\r\ncontent-length:[ \t]*(\d+)[ \t]*(?:\r\n|\Z)", re.I)
RECORD_SCHEMA = ("record_id string, record_type string, target_uri string, refers_to string, payload binary, "
                 "payload_bytes long, payload_digest string")


def write_archives(pages: DataFrame, path: str, date: datetime | None = None) -> None:
    """Write a record for each row of ``pages`` (page_id, url, html) to uncompressed archives in a new folder.

    Of pages with equal payloads of at least 1000 bytes, the one with the largest
    page_id is a response record and the others are revisit records that refer to
    it; of rows that repeat that page_id too, each is a response. A null html is an
    empty payload, a null url leaves the header out, and other columns are ignored.
    All records carry the same date, by default the present time.
    """
    pages = pages.select(F.col("page_id").cast("long"), F.col("url").cast("string"),
                         F.coalesce(F.col("html").cast("string"), F.lit("")).alias("html"))
    keyed = pages.withColumn("digest", F.sha1(F.encode("html", "UTF-8"))).withColumn("size", F.octet_length("html"))
    copies = (keyed.where(F.col("size") >= LEAST_REVISIT_BYTES).groupBy("digest")
              .agg(F.max("page_id").alias("kept_id"), F.count("*").alias("n")).where("n > 1").drop("n"))
    copies, _ = if_small(stored(copies, "warc-copies"))
    keyed = keyed.join(copies, "digest", "left")
    revisit = F.col("kept_id").isNotNull() & ~F.col("kept_id").eqNullSafe(F.col("page_id"))
    urn = lambda c: F.concat(F.lit("<urn:page:"), F.coalesce(F.col(c).cast("string"), F.lit("")), F.lit(">\r\n"))
    uri = F.regexp_replace(F.regexp_replace("url", "\r", "%0D"), "\n", "%0A")
    date = (date or datetime.now(UTC)).astimezone(UTC).strftime("%Y-%m-%dT%H:%M:%SZ")
    http = F.lit("HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n\r\n")
    block = F.when(revisit, http).otherwise(F.concat(http, "html"))
    record = F.concat(
        F.lit(f"{VERSION}WARC-Type: "), F.when(revisit, "revisit").otherwise("response"),
        F.lit(f"\r\nWARC-Date: {date}\r\nWARC-Record-ID: "), urn("page_id"),
        F.coalesce(F.concat(F.lit("WARC-Target-URI: "), uri, F.lit("\r\n")), F.lit("")),
        F.when(revisit, F.concat(F.lit(f"WARC-Profile: {SAME_PAYLOAD}\r\nWARC-Refers-To: "), urn("kept_id"))).otherwise(""),
        F.lit("WARC-Payload-Digest: sha1:"), F.col("digest"),
        F.lit("\r\nWARC-Payload-Length: "), F.col("size").cast("string"),
        F.lit("\r\nContent-Type: application/http;msgtype=response\r\nContent-Length: "), F.octet_length(block).cast("string"),
        F.lit("\r\n\r\n"), block, F.lit("\r\n\r"))
    keyed.select(record.alias("value")).write.option("lineSep", "\n").text(path)


class _Split:
    """The texts between version lines in one split, with their places counted from the split's first one."""

    def __init__(self, key: tuple):
        self.key, self.size = key, 0

    def place(self, text: bytes) -> int:
        at = self.size
        self.size += len(text) + len(_MARK)
        return at


def _following(text: bytes, at: int) -> int | None:
    """Where the text of the next record starts if a record's text starts here, else None."""
    head = text.find(b"\r\n\r\n") if text.startswith(_MINOR) else -1
    found = _LENGTH.search(text[:head]) if head >= 0 else None
    return at + head + 8 + int(found[1]) + len(_MARK) if found else None


def _chains(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Per split: its size, and each candidate with the first place outside the split that its chain comes to."""
    split, places, nexts = None, [], []

    def done() -> pa.RecordBatch:
        out = dict(zip(places, nexts))
        for at in reversed(places):
            out[at] = out.get(out[at], out[at])
        return pa.RecordBatch.from_arrays(
            [pa.array([x], t) for x, t in zip((*split.key, split.size, places, [out[at] for at in places]),
                                              (pa.string(), pa.int64(), pa.int64(), pa.list_(pa.int64()), pa.list_(pa.int64())))],
            ["file", "block", "size", "places", "exits"])

    for batch in batches:
        for *key, text in zip(*(c.to_pylist() for c in batch.columns)):
            if not split or split.key != tuple(key):
                if split:
                    yield done()
                split, places, nexts = _Split(tuple(key)), [], []
            at = split.place(text)
            if (following := _following(text, at)) is not None:
                places.append(at)
                nexts.append(following)
    if split:
        yield done()


def _entries(splits: DataFrame) -> DataFrame:
    """Per split: base (its first place in the file), entry (where the true chain enters it, or null) and beyond (where it goes on after the split's start at the latest)."""
    by_file = Window.partitionBy("file").orderBy("block")
    splits = stored(splits.withColumn("base", F.sum("size").over(by_file) - F.col("size")), "warc-splits")
    jumps = (splits.select("file", "base", F.explode(F.arrays_zip("places", "exits")).alias("c"))
             .select("file", (F.col("base") + F.col("c.places")).alias("at"), (F.col("base") + F.col("c.exits")).alias("to")))
    start = len(_MARK)
    reached = splits.select("file").distinct().withColumn("at", F.lit(start).cast("long"))
    most = splits.groupBy("file").count().agg(F.max("count")).first()[0] or 1
    if most > 1:  # only places that chains of other splits lead to can be entered
        entered = jumps.select("file", F.col("to").alias("at")).union(reached).distinct()
        jumps = stored(jumps.join(entered, ["file", "at"], "left_semi"), "warc-jumps")
    covered = 1
    while covered < most:
        reached = stored(reached.union(reached.join(jumps, ["file", "at"]).select("file", F.col("to").alias("at"))).distinct(), "warc-reached")
        covered *= 2
        if covered < most:
            on = jumps.select("file", F.col("at").alias("to"), F.col("to").alias("further"))
            jumps = stored(jumps.join(on, ["file", "to"], "left").select("file", "at", F.coalesce("further", "to").alias("to")), "warc-jumps")
    inside = (F.col("at") >= F.col("base")) & (F.col("at") < F.col("base") + F.col("size"))
    entries = (splits.select("file", "block", "base", "size").join(reached, "file", "left")
               .groupBy("file", "block", "base", "size").agg(F.min(F.when(inside, F.col("at"))).alias("entry")))
    later = by_file.rowsBetween(Window.currentRow, Window.unboundedFollowing)
    end = F.sum("size").over(Window.partitionBy("file"))
    return entries.select("file", "block", "base", "entry", F.coalesce(F.first("entry", ignorenulls=True).over(later), end).alias("beyond"))


def _records(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The texts of true records, put together again where a payload holds version lines; parts of records that lie in several splits are keyed by the record after them."""
    split, rows, size = None, [], 0

    def emit() -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), (pa.string(), pa.int64(), pa.int64(), pa.bool_(), pa.bool_(), pa.binary()))],
                                          ["file", "next", "at", "head", "whole", "text"])

    def close() -> None:
        if parts:
            rows.append((split.key[0], following, begun, head, head and begun + sum(map(len, parts)) + len(_MARK) * len(parts) >= following, _MARK.join(parts)))

    parts: list[bytes] = []
    for batch in batches:
        for *key, base, entry, beyond, text in zip(*(c.to_pylist() for c in batch.columns)):
            if not split or split.key != tuple(key):
                close()
                split, parts, following, begun, head = _Split(tuple(key)), [], beyond, base, False
                expected = entry
            at = base + split.place(text)
            if at == expected and (after := _following(text, at)) is not None:
                close()
                parts, following, begun, head, expected = [], after, at, True, after
            parts.append(text)
            size += len(text)
            if size > 4 << 20:
                if rows:
                    yield emit()
                rows, size = [], 0
    close()
    if rows:
        yield emit()


def _fields(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        rows = []
        for text in batch.column(0).to_pylist():
            head, _, block = text.partition(b"\r\n\r\n")
            fields = {k.strip().lower(): v.strip() for k, _, v in (line.partition(":") for line in head.decode(errors="replace").split("\r\n"))}
            block = block[: int(fields["content-length"])]
            payload = block.partition(b"\r\n\r\n")[2] if "application/http" in fields.get("content-type", "") else block
            if fields.get("warc-type") == "revisit":
                size, digest, payload = fields.get("warc-payload-length"), fields.get("warc-payload-digest", "").removeprefix("sha1:"), None
            else:
                size, digest = len(payload), hashlib.sha1(payload).hexdigest()
            rows.append((fields.get("warc-record-id"), fields.get("warc-type"), fields.get("warc-target-uri"), fields.get("warc-refers-to"),
                         payload, None if size is None else int(size), digest))
        if rows:
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), KINDS)], [c.split()[0] for c in RECORD_SCHEMA.split(", ")])


KINDS = [pa.string()] * 4 + [pa.binary(), pa.int64(), pa.string()]


def read_archives(spark: SparkSession, path: str) -> DataFrame:
    """The records of uncompressed archives (WARC 1.0 or 1.1), with their payloads; a revisit has the size and digest of the full payload, but no payload.

    Archives without a record give no rows.
    """
    texts = (spark.read.option("lineSep", MARK).text(path)
             .select(F.col("_metadata.file_path").alias("file"), F.col("_metadata.file_block_start").alias("block"), F.col("value").cast("binary").alias("text")))
    splits = texts.mapInArrow(_chains, "file string, block long, size long, places array<long>, exits array<long>")
    entries, small = if_small(stored(_entries(splits), "warc-entries"))
    placed = texts if small else texts.withColumn("row", F.monotonically_increasing_id())
    placed = placed.join(entries, ["file", "block"])
    if not small:
        placed = placed.repartition("file", "block").sortWithinPartitions("file", "block", "row")
    found = placed.select("file", "block", "base", "entry", "beyond", "text").mapInArrow(_records, "file string, next long, at long, head boolean, whole boolean, text binary")
    part = F.array_sort(F.collect_list(F.struct("at", "head", "text")))
    joined = F.expr(f"aggregate(slice(parts, 2, size(parts)), parts[0].text, (t, p) -> concat(t, x'{_MARK.hex()}', p.text))")
    cut = found.where("not whole").groupBy("file", "next").agg(part.alias("parts")).where("parts[0].head").select(joined.alias("text"))
    return found.where("whole").select("text").union(cut).mapInArrow(_fields, RECORD_SCHEMA)
