"""Near copies among embedding vectors, by sorted projection passes.

Each pass gives every vector a long random hash (the signs of its projections on
random directions), sorts by it, and compares each vector with its neighbours in
that order. Vectors at a small angle agree on most signs, so some pass puts them
close together. The more vectors a label has, the more signs must agree for that,
and the more passes are made. Links of all passes together make the components, within which
every pair is then compared, so that link counts are complete however large a
group is.
"""

from __future__ import annotations

import hashlib
import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from equitab.llm.components import block_pairs, components, spanning_links
from equitab.llm.tables import if_small, stored

#: Bits of a pass's hash.
BITS = 63
#: Vectors compared at once in a pass.
BLOCK = 1024
#: Share of the pairs right at the least cosine that all passes may miss, among evenly spread vectors.
MISSED = 0.001


def passes_needed(largest: int, least_cosine: float, window: int) -> int:
    """Passes for a label of so many vectors; a single one compares all of them if they fit the window.

    A pass brings two vectors together if they agree on the signs that cut the label down to a window.
    """
    if largest <= window + 1:
        return 1
    agree = 1 - math.acos(max(-1.0, min(1.0, least_cosine))) / math.pi
    together = agree ** math.log2(largest / window)
    return math.ceil(math.log(MISSED) / math.log1p(-together)) if together < 1 else 1


def directions(size: int, seed: int) -> np.ndarray:
    return np.random.default_rng([seed, size]).standard_normal((size, BITS))


def unit_rows(vectors: pa.Array) -> np.ndarray:
    """Equally long vectors as rows of length one, in double precision."""
    flat = vectors.flatten().to_numpy(zero_copy_only=False).astype(np.float64)
    rows = flat.reshape(len(vectors), -1)
    rows = rows / np.abs(rows).max(axis=1, keepdims=True)
    return rows / np.linalg.norm(rows, axis=1, keepdims=True)


def _digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Add a digest to each vector that has a direction."""
    for batch in batches:
        column = batch.column("embedding")
        found: list[bytes | None] = [None] * len(column)
        at = 0
        flat = column.flatten().to_numpy(zero_copy_only=False)
        for i, n in enumerate(column.value_lengths().to_pylist()):
            x = flat[at : at + (n or 0)]
            at += n or 0
            if len(x) and np.isfinite(x).all() and x.any():
                found[i] = hashlib.blake2b((x + 0.0).tobytes(), digest_size=16).digest()
        yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(found, pa.binary())], [*batch.schema.names, "digest"])


def near_vectors(vectors: DataFrame, least_cosine: float = 0.93, passes: int = 10, window: int = 512, seed: int = 7) -> DataFrame:
    """Per row of ``vectors`` (vec_id, embedding, label): vec_id, n_links and component_id.

    Two vectors link if their labels and lengths are equal and their cosine is at
    least ``least_cosine``. component_id is the least vec_id reachable by links.
    Vectors that are null or zero or have null or non-finite parts, and those without label or
    id, link with nothing. Equal vectors are compared once and count as
    often as they occur. Other columns are ignored.

    At least ``passes`` passes are made, and more as the largest label needs them. Labels
    of at most ``window`` + 1 distinct vectors are compared completely.
    """
    rows = vectors.select(F.col("vec_id").cast("long"), F.col("embedding").cast("array<double>"), F.col("label").cast("string"))
    rows = stored(rows.mapInArrow(_digests, "vec_id long, embedding array<double>, label string, digest binary"), "vectors")
    usable = rows.where("digest is not null and label is not null and vec_id is not null")
    each = stored(usable.groupBy("label", "digest").agg(F.min("vec_id").alias("id"), F.count("*").alias("copies"), F.first("embedding").alias("embedding"))
                  .withColumn("kind", F.xxhash64("label", F.size("embedding"))), "distinct-vectors")

    def hashes(k: int):
        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                sizes = np.asarray(batch.column("embedding").value_lengths())
                out = np.zeros(len(sizes), np.int64)
                for n in np.unique(sizes):
                    at = np.flatnonzero(sizes == n)
                    signs = unit_rows(batch.column("embedding").take(pa.array(at))) @ directions(int(n), seed + k) > 0
                    out[at] = signs @ (1 << np.arange(BITS - 1, -1, -1, dtype=np.int64))
                yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(out)], ["kind", "id", "embedding", "hash"])
        return run

    def neighbours(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Links of sorted vectors with those up to ``window`` places before: enough to connect what is linked there.

        Then the task's first and last vectors, whose neighbours other tasks may have, with their places among the task's vectors of that kind.
        """
        kind, kept, x, size = None, np.zeros(0, np.int64), None, 0
        first_kind, head, first_size = None, kept, 0
        for batch in batches:
            kinds, ids = np.asarray(batch.column("kind")), np.asarray(batch.column("id"))
            edges = [0, *(np.flatnonzero(np.diff(kinds)) + 1).tolist(), len(kinds)]
            for low, high in zip(edges, edges[1:]):
                for a in range(low, high, BLOCK):
                    b = min(a + BLOCK, high)
                    new = unit_rows(batch.column("embedding").slice(a, b - a))
                    if kind != kinds[a]:
                        kind, kept, x, size = kinds[a], np.zeros(0, np.int64), new[:0], 0
                        first_kind = kind if first_kind is None else first_kind
                    size += b - a
                    if kind == first_kind:
                        head, first_size = np.concatenate([head, ids[a : min(b, a + window - len(head))]]), size
                    old = len(kept)
                    x, kept = np.vstack([x, new]), np.concatenate([kept, ids[a:b]])
                    near = new @ x.T >= least_cosine
                    root, found = np.arange(len(kept)), []
                    for i in np.flatnonzero(near.sum(axis=1) > 1):
                        own = old + i
                        others = np.flatnonzero(near[i, max(0, own - window) : own]) + max(0, own - window)
                        for r, j in zip(*np.unique(root[others], return_index=True)):
                            if r != root[own]:
                                found.append((kept[own], kept[others[j]]))
                                root[root == root[own]] = r
                    if found:
                        yield rows_of(*zip(*found))
                    x, kept = x[-window:], kept[-window:]
        if size:
            yield rows_of(head, None, first_kind, np.arange(len(head)), first_size)
            places = np.arange(size - len(kept), size)
            new = places >= (len(head) if kind == first_kind else 0)
            yield rows_of(kept[new], None, kind, places[new], size)

    def rows_of(a, b, kind=None, place=None, size=None) -> pa.RecordBatch:
        same = lambda value: pa.array([value] * len(a), pa.int64())
        return pa.RecordBatch.from_arrays([pa.array(a, pa.int64()), same(None) if b is None else pa.array(b, pa.int64()), same(kind),
                                           same(None) if place is None else pa.array(place, pa.int64()), same(size), same(TaskContext.get().partitionId())],
                                          ["a", "b", "kind", "place", "size", "task"])

    def across(table: pa.Table) -> pa.Table:
        """Links among vectors that are neighbours over the edges of tasks."""
        x, ids = unit_rows(table.column("embedding").combine_chunks()), np.asarray(table.column("id"))
        found = np.array(spanning_links(x @ x.T >= least_cosine), np.int64).reshape(-1, 2)
        return pa.table({"a": ids[found[:, 0]], "b": ids[found[:, 1]]})

    largest = each.groupBy("kind").count().agg(F.max("count")).first()[0] or 0
    needed = passes_needed(largest, least_cosine, window)
    met = None
    for k in range(needed if needed == 1 else max(passes, needed)):
        hashed = each.select("kind", "id", "embedding").mapInArrow(hashes(k), "kind long, id long, embedding array<double>, hash long")
        found = (hashed.repartitionByRange("kind", "hash").sortWithinPartitions("kind", "hash")
                 .select("kind", "id", "embedding").mapInArrow(neighbours, "a long, b long, kind long, place long, size long, task long")
                 .withColumn("pass", F.lit(k)))
        met = found if met is None else met.union(found)
    met = stored(met, "vector-neighbours")
    edges = met.where("b is null").withColumnRenamed("a", "id")
    runs = edges.select("pass", "kind", "task", "size").distinct()
    of_kind = Window.partitionBy("pass", "kind")
    runs = (runs.withColumn("before", F.sum("size").over(of_kind.orderBy("task")) - F.col("size"))
            .withColumn("tasks", F.count("*").over(of_kind)).where("tasks > 1").drop("size", "tasks"))
    cell = F.floor((F.col("before") + F.col("place")) / window)
    near_edges, _ = if_small(stored(edges.join(runs, ["pass", "kind", "task"]).select("pass", "kind", "id", F.explode(F.array(cell, cell + 1)).alias("cell")), "edges"))
    links = (each.select("kind", "id", "embedding").join(near_edges, ["kind", "id"]).groupBy("pass", "kind", "cell").applyInArrow(across, "a long, b long")
             .union(met.where("b is not null").select("a", "b")))
    groups = stored(components(links), "vector-components")

    def compare(table: pa.Table) -> pa.Table:
        """Links between the two blocks of a component that meet here, counted for the vectors of both."""
        part = table.combine_chunks()
        left = np.asarray(part.column("left"))
        x, ids, copies = unit_rows(part.column("embedding").chunk(0)), np.asarray(part.column("id")), np.asarray(part.column("copies"))
        same = part.column("low")[0].as_py() == part.column("high")[0].as_py()
        a, b = (np.arange(len(ids)),) * 2 if same else (np.flatnonzero(left), np.flatnonzero(~left))
        counts = np.zeros(len(ids), np.int64)
        for i in range(0, len(a), BLOCK):
            near = x[a[i : i + BLOCK]] @ x[b].T >= least_cosine
            if same:
                near[np.arange(len(near)), np.arange(i, i + len(near))] = False
            counts[a[i : i + BLOCK]] += near @ copies[b]
            if not same:
                counts[b] += copies[a[i : i + BLOCK]] @ near
        return pa.table({"id": ids, "links": counts})

    members = each.select("id", "copies", "embedding").join(groups.withColumnRenamed("node", "id"), "id")
    met = block_pairs(members, "component", "id")
    counts = (met.groupBy("component", "low", "high").applyInArrow(compare, "id long, links long").groupBy("id").agg(F.sum("links").alias("links")))
    known = (each.drop("embedding").join(groups.withColumnRenamed("node", "id"), "id", "left").join(counts, "id", "left")
             .select("label", "digest", "copies", F.coalesce("component", "id").alias("component"), F.coalesce("links", F.lit(0)).alias("links")))
    joined = rows.drop("embedding").join(known, ["label", "digest"], "left")
    linked = F.col("component").isNotNull() & F.col("vec_id").isNotNull()
    return joined.select("vec_id", F.when(linked, F.col("links") + F.col("copies") - 1).otherwise(0).alias("n_links"),
                         F.when(linked, F.col("component")).otherwise(F.col("vec_id")).alias("component_id"))
