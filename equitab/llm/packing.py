"""Best-fit packing of tokenized documents into training sequences.

Pieces of equal length are interchangeable, so the packing is planned once on the
number of pieces of each length over all documents. Each piece then finds its place by
its rank among those of its length.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from equitab.llm.tables import if_small, stored
from equitab.llm.tokens import encoder
from equitab.llm.words import pieces

SCHEMA = "doc_id long, piece int, start long, length long, ids binary, sequence_id long, offset long"


def plan(counts: dict[int, int], capacity: int) -> dict[int, np.ndarray]:
    """Pack so many items of each 0 < length <= capacity into few bins.

    Items above a third of the capacity fit a bin at most twice: each, from the
    longest down, is matched with the longest free one that fits beside it.
    The shorter ones then go, longest first, where they leave the smallest gap.

    Gives rows (first rank, first bin, items a bin, offset) per length: items from that
    rank on fill consecutive bins, so many in each, from that offset on.
    """
    left = {n: c for n, c in counts.items() if c}
    placed: dict[int, list[tuple[int, int, int, int]]] = defaultdict(list)
    ranks: dict[int, int] = defaultdict(int)
    gaps: dict[int, list[tuple[int, int]]] = defaultdict(list)  # runs of bins (first, number) by the room that they have
    made = 0

    def put(n: int, first: int, bins: int, each: int, gap: int) -> None:
        """Place ``each`` items of length n in every bin of a run with this gap."""
        placed[n].append((ranks[n], first, each, capacity - gap))
        ranks[n] += bins * each
        left[n] -= bins * each
        gaps[gap - each * n].append((first, bins))

    large = sorted((n for n in left if 3 * n > capacity), reverse=True)
    for n in large:
        while left[n]:
            gap = capacity - n
            if n <= gap and left[n] > 1:
                bins = left[n] // 2
                put(n, made, bins, 2, capacity)
            else:
                partner = next((m for m in large if m < n and m <= gap and left[m]), None)
                bins = min(left[n], left[partner]) if partner else left[n]
                put(n, made, bins, 1, capacity)
                if partner:
                    gaps[gap].pop()
                    put(partner, made, bins, 1, gap)
            made += bins
    for n in sorted((n for n in left if 3 * n <= capacity), reverse=True):
        while left[n]:
            gap = min((g for g, runs in gaps.items() if g >= n and runs), default=capacity)
            each = min(gap // n, left[n])
            if gap < capacity:
                first, free = gaps[gap].pop()
            else:
                first, free = made, -(-left[n] // each)
            bins = min(free, left[n] // each)
            if gap == capacity:
                made += bins
            elif bins < free:
                gaps[gap].append((first + bins, free - bins))
            put(n, first, bins, each, gap)
    return {n: np.array(rows, np.int64) for n, rows in placed.items()}


def cut(doc_id: int | None, ids: bytes, capacity: int) -> list[tuple]:
    """A document's pieces: whole if it fits, else full pieces after a first one that takes the remainder."""
    n = len(ids) // 4
    first = (n - 1) % capacity + 1
    edges = [0, *range(first, n + 1, capacity)]
    return [(doc_id, k, a, b - a, ids[4 * a : 4 * b]) for k, (a, b) in enumerate(zip(edges, edges[1:]))]


def pack_documents(docs: DataFrame, capacity: int = 1024, end_id: int = 2, tokenizer: str | None = None) -> DataFrame:
    """Tokenize ``docs`` (doc_id, text) and place them in sequences of at most ``capacity`` tokens.

    Each document is its ids and then ``end_id``; a null or empty text is the end
    id alone. Repeated rows are documents of their own, and other columns are
    ignored. Gives a row per piece: its ids (little-endian unsigned 32-bit), its
    start within the document, and its sequence and offset there.

    The documents are tokenized once and stored; where they stand doesn't matter for the packing.
    """

    def tokenize(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Pieces, each with its rank among the task's pieces of that length."""
        encode, end, task = encoder(tokenizer), end_id.to_bytes(4, "little"), TaskContext.get().partitionId()
        seen: dict[int, int] = defaultdict(int)
        for batch in batches:
            for table in pieces(batch, "text"):
                rows = []
                for doc_id, ids in zip(table.column("doc_id").to_pylist(), encode(table.column("text").to_pylist())):
                    for piece in cut(doc_id, ids + end, capacity):
                        rows.append((*piece, task, seen[piece[3]]))
                        seen[piece[3]] += 1
                for a in range(0, len(rows), 4096):
                    yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows[a : a + 4096]), KINDS)], [*NAMES[:5], "task", "rank"])

    docs = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    cuts = stored(docs.mapInArrow(tokenize, SCHEMA.replace("sequence_id", "task").replace("offset", "rank")), "pieces")
    counts = stored(cuts.groupBy("task", "length").agg(F.count("*").alias("n")), "piece-counts")
    planned = plan({r.length: r.n for r in counts.groupBy("length").agg(F.sum("n").alias("n")).collect()}, capacity)
    before = F.sum("n").over(Window.partitionBy("length").orderBy("task")) - F.col("n")
    earlier, _ = if_small(stored(counts.select("task", "length", before.alias("before")), "earlier-pieces"))

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lengths, ranks = np.asarray(batch.column("length")), np.asarray(batch.column("rank"))
            sequence, offset = np.zeros((2, len(ranks)), np.int64)
            order = np.argsort(lengths, kind="stable")
            for at in np.split(order, np.flatnonzero(np.diff(lengths[order])) + 1):
                if len(at):
                    n = int(lengths[at[0]])
                    first_rank, first, each, start = planned[n][np.searchsorted(planned[n][:, 0], ranks[at], "right") - 1].T
                    sequence[at] = first + (ranks[at] - first_rank) // each
                    offset[at] = start + (ranks[at] - first_rank) % each * n
            yield pa.RecordBatch.from_arrays([*batch.columns[:5], pa.array(sequence), pa.array(offset)], NAMES)

    ranked = cuts.join(earlier, ["task", "length"]).select(*NAMES[:5], (F.col("before") + F.col("rank")).alias("rank"))
    return ranked.mapInArrow(place, SCHEMA)


NAMES = [c.split()[0] for c in SCHEMA.split(", ")]
KINDS = [pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.binary(), pa.int64(), pa.int64()]
