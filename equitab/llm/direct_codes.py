"""Token files with directly addressable codes.

An id is split into 8-bit chunks. Level 0 holds every id's lowest chunk;
a bitmap marks the ids that go on, and level 1 holds only their next chunks,
and so on. Counts of marks before each 512-bit block (the rank directory)
lead from an id's place on one level to its place on the next, so any id
can be read alone. Documents lie in ascending doc_id order.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from equitab.llm.tables import if_small, stored
from equitab.llm.tokens import encoder
from equitab.llm.words import pieces

BLOCK_BITS = 512
LEVEL = pa.struct([("chunks", pa.binary()), ("more", pa.binary()), ("ranks", pa.binary())])
FILE_FIELDS = {
    "part": pa.int32(), "start": pa.int64(), "n_tokens": pa.int64(),
    "doc_ids": pa.list_(pa.int64()), "ends": pa.list_(pa.int64()), "levels": pa.list_(LEVEL),
}
FILE_SCHEMA = ("part int, start long, n_tokens long, doc_ids array<long>, ends array<long>, "
               "levels array<struct<chunks: binary, more: binary, ranks: binary>>")


def encode_levels(ids: np.ndarray) -> list[dict[str, bytes]]:
    """The levels of a run of ids (at least one level, also for no ids)."""
    levels, rest = [], ids.astype(np.uint32)
    while True:
        more = rest > 255
        bits = np.packbits(more, bitorder="little")
        counts = np.add.reduceat(np.bitwise_count(bits), np.arange(0, len(bits), BLOCK_BITS // 8), dtype=np.uint32) if len(more) else np.zeros(0, np.uint32)
        ranks = np.concatenate([[0], np.cumsum(counts)[:-1]]).astype("<u4") if len(counts) else counts
        levels.append({"chunks": rest.astype(np.uint8).tobytes(), "more": bits.tobytes(), "ranks": ranks.tobytes()})
        rest = rest[more] >> np.uint32(8)
        if not len(rest):
            return levels


def token_at(levels: list[dict[str, bytes]], i: int) -> int:
    """The id at one place, read without decoding others."""
    out = 0
    for k, level in enumerate(levels):
        out |= level["chunks"][i] << (8 * k)
        if not level["more"][i >> 3] >> (i & 7) & 1:
            break
        block = i // BLOCK_BITS
        before = int.from_bytes(level["more"][block * BLOCK_BITS // 8 : i // 8 + 1], "little") & ((1 << (i - block * BLOCK_BITS)) - 1)
        i = int.from_bytes(level["ranks"][4 * block : 4 * block + 4], "little") + before.bit_count()
    return out


def decode_levels(levels: list[dict[str, bytes]]) -> np.ndarray:
    """All ids of the levels."""
    out = None
    for level in reversed(levels):
        ids = np.frombuffer(level["chunks"], np.uint8).astype("<u4")
        if out is not None:
            more = np.unpackbits(np.frombuffer(level["more"], np.uint8), count=len(ids), bitorder="little").astype(bool)
            ids[more] |= out << np.uint32(8)
        out = ids
    return out


def write_token_files(docs: DataFrame, path: str, end_id: int = 0, tokenizer: str | None = None) -> None:
    """Write the ids of ``docs`` (doc_id, text), each text followed by ``end_id``, to a new folder.

    A null or empty text is the end id alone; documents without an id come first,
    repeated rows stay, other columns are ignored. A file row holds up to a few
    MB of text; ``part`` orders the files and ``start`` counts the ids before the row in its file.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode, end = encoder(tokenizer), end_id.to_bytes(4, "little")
        part, start = TaskContext.get().partitionId(), 0
        for batch in batches:
            for table in pieces(batch, "text", 2 << 20):
                encoded = [ids + end for ids in encode(table.column("text").to_pylist())]
                ends = np.cumsum([len(ids) // 4 for ids in encoded])
                row = {
                    "part": part, "start": start, "n_tokens": int(ends[-1]), "doc_ids": table.column("doc_id").to_pylist(),
                    "ends": ends.tolist(), "levels": encode_levels(np.frombuffer(b"".join(encoded), "<u4")),
                }
                yield pa.RecordBatch.from_arrays([pa.array([row[k]], kind) for k, kind in FILE_FIELDS.items()], list(FILE_FIELDS))
                start += row["n_tokens"]

    rows = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    rows.repartitionByRange("doc_id").sortWithinPartitions("doc_id").mapInArrow(run, FILE_SCHEMA).write.parquet(path)


def _files(rows: DataFrame) -> DataFrame:
    """Per file: part, size, and base, the ids in all files before it."""
    sizes = rows.groupBy("part").agg(F.sum("n_tokens").alias("size"))  # a row a file
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    return sizes.select("part", "size", F.coalesce(F.sum("size").over(before), F.lit(0)).alias("base"))


def read_token(spark: SparkSession, path: str, place: int) -> int:
    """The id at one place of such a folder, counted from 0 over all documents; only the row that holds it is read.

    A place outside the folder's ids raises an IndexError.
    """
    rows = spark.read.schema(FILE_SCHEMA).parquet(path)
    file = _files(rows).where((F.col("base") <= place) & (F.col("base") + F.col("size") > place)).first()
    if file is None:
        raise IndexError(f"no token at place {place}")
    i = place - file.base
    row = rows.where((F.col("part") == file.part) & (F.col("start") <= i) & (F.col("start") + F.col("n_tokens") > i)).select("start", "levels").first()
    return token_at(row.levels, i - row.start)


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """Per document of such a folder: doc_id, start (ids of all documents before it), n_tokens and ids."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                ids, ends = decode_levels(row["levels"]).tobytes(), row["ends"]
                starts = [0, *ends[:-1]]
                yield pa.RecordBatch.from_arrays([
                    pa.array(row["doc_ids"], pa.int64()),
                    pa.array([row["base"] + row["start"] + a for a in starts], pa.int64()),
                    pa.array([b - a for a, b in zip(starts, ends)], pa.int64()),
                    pa.array([ids[4 * a : 4 * b] for a, b in zip(starts, ends)], pa.binary()),
                ], ["doc_id", "start", "n_tokens", "ids"])

    rows = spark.read.schema(FILE_SCHEMA).parquet(path)
    bases, _ = if_small(stored(_files(rows).select("part", "base"), "token-file-places"))
    return rows.join(bases, "part").mapInArrow(run, "doc_id long, start long, n_tokens long, ids binary")
