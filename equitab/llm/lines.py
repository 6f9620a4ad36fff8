"""Removes lines that many documents share, against an index of sorted runs.

The index grows batch by batch. Each batch is merge-joined with the runs
already there; keys that none of them has become a run of their own. Runs of one
level are merged into one of the next when there are several, so that a later
batch meets few runs, however many came before.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from equitab.llm.tables import if_small, stored

WHITE_SPACE = " \t\n\r\x0b\x0c"
#: Runs of a level that are merged into one of the next level.
FAN_IN = 3


def line_key(line: str, least: int) -> bytes | None:
    """A line's key without outer white space and with A to Z in lower case, hashed; None if it is shorter than ``least`` characters."""
    line = line.strip(WHITE_SPACE)
    return hashlib.blake2b(line.encode().lower(), digest_size=16).digest() if len(line) >= least else None


class LineRuns:
    """Keys and the document that keeps each, in sorted runs by level."""

    def __init__(self) -> None:
        self.levels: list[list[DataFrame]] = [[]]

    def add(self, batch: DataFrame) -> None:
        """Take in ``batch`` (key, doc_id): a key that no run has is kept by its largest doc_id in the batch."""
        new = batch.groupBy("key").agg(F.max("doc_id").alias("doc_id"))
        for run in self.runs():
            new = new.hint("merge").join(run, "key", "left_anti")
        self._put(new, 0)

    def _put(self, run: DataFrame, level: int) -> None:
        self.levels[level].append(stored(run.sortWithinPartitions("key"), f"line-runs-{level}"))
        if len(self.levels[level]) == FAN_IN:
            if level + 1 == len(self.levels):
                self.levels.append([])
            first, *others = self.levels[level]
            for other in others:
                first = first.union(other)
            self.levels[level] = []
            self._put(first.repartition("key"), level + 1)

    def runs(self) -> list[DataFrame]:
        return [run for level in self.levels for run in level]


def dedup_lines(docs: DataFrame, least_chars: int = 40, least_docs: int = 5, batches: int = 4) -> DataFrame:
    """``docs`` with repeated lines taken out of ``text``, and n_lines and n_dropped (lines before, and removed).

    A line of at least ``least_chars`` characters that at least ``least_docs`` rows
    hold, compared without outer white space and without regard to A-Z case, stays only in
    the row with the largest doc_id (in all that share that id; a null doc_id is below
    all others). Other lines and all other columns stay as they are, a null text stays
    null and counts as one empty line. The index takes the documents in ``batches``, latest ids first.
    """
    def keys(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in parts:
            ids, found = [], []
            for doc_id, text in zip(*(c.to_pylist() for c in part.columns)):
                own = {k for line in (text or "").split("\n") if (k := line_key(line, least_chars))}
                found += own
                ids += [doc_id] * len(own)
            yield pa.RecordBatch.from_arrays([pa.array(ids, pa.int64()), pa.array(found, pa.binary())], ["doc_id", "key"])

    number = F.coalesce(F.col("doc_id").cast("long"), F.lit(-(1 << 63)))
    text = F.col("text").cast("string")
    lines = docs.select(number.alias("doc_id"), text.alias("text")).mapInArrow(keys, "doc_id long, key binary")
    common = lines.groupBy("key").agg(F.count("*").alias("n")).where(F.col("n") >= least_docs).select("key")
    common, _ = if_small(stored(common, "common-lines"))
    repeats = stored(lines.join(common, "key"), "repeated-lines")

    edges = repeats.approxQuantile("doc_id", [i / batches for i in range(1, batches)], 0.01)
    edges = sorted({int(e) for e in edges})
    index = LineRuns()
    for low, high in reversed(list(zip([None, *edges], [*edges, None]))):
        inside = (F.lit(True) if low is None else F.col("doc_id") > low) & (F.lit(True) if high is None else F.col("doc_id") <= high)
        index.add(repeats.where(inside))
    kept, *others = index.runs()
    for run in others:
        kept = kept.union(run)
    dropped = (repeats.join(kept.withColumnRenamed("doc_id", "keeper"), "key").where("doc_id < keeper")
               .select("doc_id", "key").distinct().groupBy("doc_id").agg(F.collect_list("key").alias("_dropped_keys")))

    def without(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in parts:
            texts, totals, losses = [], [], []
            for text, gone in zip(part.column("_text").to_pylist(), part.column("_dropped_keys").to_pylist()):
                own = (text or "").split("\n")
                left = own
                if gone:
                    gone = set(gone)
                    left = [line for line in own if line_key(line, least_chars) not in gone]
                texts.append(text if len(left) == len(own) else "\n".join(left))
                totals.append(len(own))
                losses.append(len(own) - len(left))
            rest = [part.column(i) for i in range(len(names))]
            rest[names.index("text")] = pa.array(texts, pa.string())
            yield pa.RecordBatch.from_arrays([*rest, pa.array(totals, pa.int64()), pa.array(losses, pa.int64())], [*names, "n_lines", "n_dropped"])

    docs = docs.drop("n_lines", "n_dropped")
    names = docs.columns
    schema = docs.withColumn("text", text).withColumns({"n_lines": F.lit(0).cast("long"), "n_dropped": F.lit(0).cast("long")}).schema
    joined = docs.withColumn("_text", text).withColumn("_number", number).join(dropped.withColumnRenamed("doc_id", "_number"), "_number", "left")
    return joined.select(*names, "_text", "_dropped_keys").mapInArrow(without, schema)
