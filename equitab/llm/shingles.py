"""Exact Jaccard join of documents by their word shingles.

Sets of like size form a band. A band's universe of shingles is hashed into
segments, so few that two sets similar enough must agree on one: wholly, or but
for one shingle where the segment also indexes its one-deletion neighbours.
How many segments take neighbours is decided per band, by the cost expected from
the sizes of all sets. Documents that meet at an index entry are compared exactly.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from dataclasses import dataclass
from math import exp, lgamma, log1p

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from equitab.llm.components import block_pairs, components, spanning_links
from equitab.llm.tables import if_small, stored
from equitab.llm.words import WordHasher, mix, pieces, windows

#: A band's largest size over its smallest.
BAND_RATIO = 1.3
#: What two unrelated sets that meet cost, in index entries; high enough that such pairs stay rare and don't join groups.
MEETING_COST = 100
#: Least hashes of a set that are kept as a sample of it.
SAMPLE = 48
#: Bytes of index entries behind one owner.
OWNER_BYTES = 16 << 20
#: About the most sets, and bytes of sets, in a block; two blocks are compared at once.
BLOCK_SETS, BLOCK_BYTES = 1024, 8 << 20


def shingle_sets(texts: pa.Array, k: int, hasher: WordHasher) -> tuple[np.ndarray, np.ndarray]:
    """Each text's distinct shingles in ascending order of hash, and where each text's begin.

    A text of fewer than k words is one shingle as a whole; one without words has none.
    """
    words, _, _, first = hasher(texts)
    sizes = np.diff(first)
    counts = np.where(sizes >= k, sizes - k + 1, np.minimum(sizes, 1))
    starts = np.concatenate([[0], np.cumsum(counts)])
    all_windows, out = windows(words, k), np.empty(starts[-1], np.uint64)
    new = np.ones(len(out), bool)
    for a, n, at, c in zip(first.tolist(), sizes.tolist(), starts.tolist(), counts.tolist()):
        if n >= k:
            own = np.sort(all_windows[a : a + c])
            out[at : at + c] = own
            new[at + 1 : at + c] = own[1:] != own[:-1]
        elif n:
            out[at] = windows(words[a : a + n], n)[0] ^ np.uint64(n)
    return out[new], np.concatenate([[0], np.cumsum(new)])[starts]


@dataclass(frozen=True)
class Band:
    """Sets of low to high shingles.

    The first ``loose`` of its segments also index neighbours. With ``spare`` segments more
    than needed, as many of a set's empty segments, its last ones, aren't indexed: of the
    segments that two sets agree on, the first one stays in both.
    """

    low: int
    high: int
    segments: int
    loose: int
    spare: int


def _empty_meetings(size: int, segments: int, spare: int) -> float:
    """About how often two unrelated sets index the same empty segment, when ``spare`` empty ones of each are left out."""
    empty = spare + 1
    if empty >= segments:
        return 0.0
    ways = lgamma(segments + 1) - lgamma(empty + 1) - lgamma(segments - empty + 1)
    over = exp(min(0.0, ways + size * log1p(-empty / segments)))  # share of sets with more empty segments than are spared
    return over**2 * empty**2 / ((2 * empty - 1) * segments)  # the first of them is indexed, which is an early one


def make_bands(sizes: dict[int, int], percent: int) -> list[Band]:
    """Bands up to the largest size, each with its cheapest segments.

    Sets of at most ``high`` shingles that are similar enough differ in at most d
    of them. Segments that agree wholly account for one of d + 1 chances to
    differ, those that agree but for one shingle for two.
    """
    bands, low, largest = [], 1, max(sizes, default=0)
    while low <= largest:
        high = max(low, int(low * BAND_RATIO))
        differ = 2 * high * (100 - percent) // (100 + percent)
        n = sum(c for s, c in sizes.items() if low * percent // 100 <= s <= high)

        def cost(plan: tuple[int, int]) -> float:
            """Index entries, and pairs that meet only because a segment has nothing of either."""
            loose, spare = plan
            segments = differ + 1 - loose + spare
            inside = low / segments
            empty = np.exp(-inside)
            meet = _empty_meetings(low, segments, spare) if not loose else empty**2 * (segments - loose) + (1 + inside) ** 2 * empty**2 * loose
            return n * (segments + loose * inside) + MEETING_COST * n * n / 2 * meet

        plans = [(loose, 0) for loose in range((differ + 1) // 2 + 1)] + [(0, differ * share // 100 + 1) for share in (0, 2, 5, 10, 20)]
        loose, spare = min(plans, key=cost)
        bands.append(Band(low, high, differ + 1 - loose + spare if differ else 1, loose, spare if differ else 0))
        low = high + 1
    return bands


def index_keys(sets: np.ndarray, first: np.ndarray, bands: list[Band], percent: int) -> tuple[np.ndarray, np.ndarray]:
    """The index keys of each set, and the number of the set that each belongs to.

    A set is indexed in its own band, and in the next where sets of that band can be similar to it.
    """
    lows = np.array([b.low for b in bands])
    segments, loose, spare = (np.array([getattr(b, c) for b in bands]) for c in ("segments", "loose", "spare"))
    sizes = np.diff(first)
    own = np.searchsorted(lows, sizes, "right") - 1
    spread = mix(sets ^ np.uint64(0xA5A5A5A5))
    keys, owners = [], []
    for step in (0, 1):
        band = np.minimum(own + step, len(bands) - 1)
        used = (sizes > 0) & (segments[band] + loose[band] > 1)  # in other bands only equal sets are similar enough
        if step:
            used &= (own + 1 < len(bands)) & (100 * sizes >= percent * lows[band])
        which = np.flatnonzero(used)
        if not len(which):
            continue
        member = np.repeat(used, sizes)
        number = np.repeat(np.cumsum(used) - 1, sizes)[member]
        tokens, b = spread[member], band[which]
        at = np.concatenate([[0], np.cumsum(segments[b])])
        segment = (sets[member] % segments[b][number].astype(np.uint64)).astype(np.int64)
        cell = at[number] + segment
        total = np.zeros(at[-1], np.uint64)
        np.add.at(total, cell, tokens)
        place = np.arange(at[-1]) - np.repeat(at[:-1], segments[b])
        salt = mix((np.repeat(b, segments[b]).astype(np.uint64) << np.uint64(40)) + place.astype(np.uint64))
        empty = np.flatnonzero(np.bincount(cell, minlength=at[-1]) == 0)
        ends = np.searchsorted(empty, at[1:])
        of = np.searchsorted(at, empty, "right") - 1
        kept = np.ones(at[-1], bool)
        kept[empty[np.arange(len(empty)) >= ends[of] - spare[b][of]]] = False
        keys.append(mix(total ^ salt)[kept])
        owners.append(np.repeat(which, segments[b])[kept])
        near = segment < loose[b][number]
        keys.append(mix((total[cell[near]] - tokens[near]) ^ salt[cell[near]]))
        owners.append(which[number[near]])
    return (np.concatenate(keys), np.concatenate(owners)) if keys else (np.zeros(0, np.uint64), np.zeros(0, np.int64))


def stars(keys: np.ndarray, ids: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Distinct keys with their least id as (keys, least), and distinct pairs of ids that meet at a key.

    Each id meets the key's least one and, in an order of the key's own, the id after it,
    so that similar sets of a large group meet each other at one key or another.
    """
    order = np.lexsort((mix(ids.astype(np.uint64) ^ keys), keys))
    keys, ids = keys[order], ids[order]
    new = np.ones(len(keys), bool)
    new[1:] = keys[1:] != keys[:-1]
    starts = np.flatnonzero(new)
    least = np.minimum.reduceat(ids, starts) if len(ids) else ids
    pairs = np.concatenate([np.stack([np.repeat(least, np.diff(np.append(starts, len(keys)))), ids], axis=1),
                            np.stack([ids[:-1], ids[1:]], axis=1)[~new[1:]]])
    pairs = np.sort(pairs[pairs[:, 0] != pairs[:, 1]], axis=1)
    return keys[new], least, np.unique(pairs, axis=0) if len(pairs) else pairs


def _plausible(percent: int):
    """Keep pairs whose samples don't rule out that the sets are similar enough, by five standard deviations."""
    share = percent / 100
    least = share - 5 * (share * (1 - share) / SAMPLE) ** 0.5

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            kept = []
            for x, y in zip(batch.column("sample_a").to_pylist(), batch.column("sample_b").to_pylist()):
                x, y = set(memoryview(x).cast("I")), set(memoryview(y).cast("I"))
                both, either = x & y, x | y
                if len(either) > SAMPLE:  # the least hashes of the union are a sample of it
                    edge = sorted(either)[SAMPLE - 1]
                    kept.append(sum(h <= edge for h in both) >= least * SAMPLE)
                else:
                    kept.append(len(both) >= least * len(either))
            yield batch.select(["a", "b"]).filter(pa.array(kept, pa.bool_()))

    return run


def shared_counts(sets: list[np.ndarray]) -> np.ndarray:
    """How many shingles any two of the sets share; what a set has in common with itself isn't complete.

    Shingles of many sets are counted by a matrix product, those of few sets pair by pair.
    """
    n = len(sets)
    _, column, counts = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    row = np.repeat(np.arange(n), [len(s) for s in sets])
    order = np.argsort(column, kind="stable")
    row, column = row[order], column[order]
    often = counts > max(1, n // 16)
    common = np.zeros((n, n), np.float32)
    later = np.cumsum(counts)[column] - np.arange(len(column)) - 1  # entries of the same shingle that follow
    at, step = np.flatnonzero(~often[column] & (later > 0)), 1
    while len(at):
        np.add.at(common.reshape(-1), row[at] * n + row[at + step], np.float32(1))
        step += 1
        at = at[later[at] >= step]
    common += common.T
    kept = often[column]
    row, column = row[kept], (np.cumsum(often) - 1)[column[kept]]
    for low in range(0, int(often.sum()), 1024):
        a, b = np.searchsorted(column, [low, low + 1024])
        part = np.zeros((n, 1024), np.float32)
        part[row[a:b], column[a:b] - low] = 1
        common += part @ part.T
    return common


def _compare(percent: int):
    def run(group: pa.Table) -> pa.Table:
        """Links between the members of two blocks, as few as connect them."""
        sets = [np.frombuffer(s, np.uint64) for s in group.column("shingles").to_pylist()]
        sizes, common = np.array([len(s) for s in sets]), shared_counts(sets)
        near = np.zeros(common.shape, bool)
        for i, both in enumerate(common):
            both = both.astype(np.int64)
            near[i] = 100 * both >= percent * (sizes[i] + sizes - both)
        links = spanning_links(near)
        ids = group.column("id").to_pylist()
        return pa.table({"a": pa.array([ids[i] for i, _ in links], pa.int64()), "b": pa.array([ids[j] for _, j in links], pa.int64())})

    return run


def similar_documents(docs: DataFrame, k: int = 3, percent: int = 90, sift: bool = False) -> DataFrame:
    """Per row of ``docs`` (doc_id, text): doc_id, n_shingles and component_id.

    Texts are compared by their distinct runs of k words, with A to Z in lower case.
    Two documents link if they share at least ``percent`` % of the shingles that either has.
    component_id is the least doc_id reachable by links. Texts that are null or have no
    words link with nothing, nor do rows without a doc_id. Other columns are ignored.

    Equal sets are compared once. Every pair that can link agrees on an index entry. Documents
    that meet there join a group, and within a group all pairs are compared, in blocks.

    At low ``percent`` chance meetings can chain most documents into one group. ``sift`` then
    leaves out meetings of documents whose samples show them to be far apart. That can lose
    a link between two documents that met only through such a third one.
    """
    docs = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))

    def over_sets(use):
        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            hasher = WordHasher(fold_case=True)
            for batch in batches:
                for table in pieces(batch, "text"):
                    part = table.to_batches()[0]
                    yield from use(part, *shingle_sets(part.column("text"), k, hasher))
        return run

    def measure(part: pa.RecordBatch, sets: np.ndarray, first: np.ndarray) -> Iterator[pa.RecordBatch]:
        digests = [hashlib.blake2b(sets[a:b].tobytes(), digest_size=16).digest() if b > a else None for a, b in zip(first, first[1:])]
        samples = [(sets[a : min(b, a + SAMPLE)] >> np.uint64(32)).astype(np.uint32).tobytes() if sift else None for a, b in zip(first, first[1:])]
        yield pa.RecordBatch.from_arrays([part.column("doc_id"), pa.array(np.diff(first)), pa.array(digests, pa.binary()), pa.array(samples, pa.binary())],
                                         ["doc_id", "n_shingles", "digest", "sample"])

    measured = stored(docs.mapInArrow(over_sets(measure), "doc_id long, n_shingles long, digest binary, sample binary"), "shingle-sets")
    equal = measured.where("digest is not null and doc_id is not null").groupBy("digest").agg(F.min("doc_id").alias("first_id"))
    equal = stored(equal, "first-of-equal")  # so that Spark can split the join at a set that very many documents have
    sizes = {r.n_shingles: r["count"] for r in measured.where("n_shingles > 0").groupBy("n_shingles").count().collect()}
    bands = make_bands(sizes, percent)
    entries = sum(n * (b.segments + s * b.loose // b.segments) for s, n in sizes.items() for b in [bands[np.searchsorted([x.low for x in bands], s, "right") - 1]])
    owners = 16 * entries // OWNER_BYTES + 1

    def index(part: pa.RecordBatch, sets: np.ndarray, first: np.ndarray) -> Iterator[pa.RecordBatch]:
        ids = np.asarray(part.column("doc_id").fill_null(-1))
        keys, at = index_keys(sets, first, bands, percent)
        known = np.asarray(part.column("doc_id").is_valid())[at]
        keys, least, pairs = stars(keys[known], ids[at[known]])
        owner = (keys % np.uint64(owners)).astype(np.int64)
        order = np.argsort(owner, kind="stable")
        edges = np.searchsorted(owner[order], np.arange(owners + 1))
        rows = [(o, keys[order[a:b]].tobytes(), least[order[a:b]].tobytes()) for o, (a, b) in enumerate(zip(edges, edges[1:])) if b > a]
        if len(pairs):  # these have met already, and ride along with any owner
            rows = [(*r, p.tobytes()) for r, p in zip(rows, np.array_split(pairs, len(rows)))]
        yield pa.RecordBatch.from_arrays([pa.array([r[i] if i < len(r) else b"" for r in rows], t) for i, t in
                                          enumerate((pa.int32(), pa.binary(), pa.binary(), pa.binary()))], ["owner", "keys", "ids", "pairs"])

    def meet(entries: pa.Table) -> pa.Table:
        joined = [np.frombuffer(b"".join(entries.column(c).to_pylist()), t) for c, t in (("keys", np.uint64), ("ids", np.int64), ("pairs", np.int64))]
        pairs = np.unique(np.concatenate([stars(*joined[:2])[2], joined[2].reshape(-1, 2)]), axis=0)
        return pa.table({"a": pairs[:, 0], "b": pairs[:, 1]})

    met = docs.mapInArrow(over_sets(index), "owner int, keys binary, ids binary, pairs binary").groupBy("owner").applyInArrow(meet, "a long, b long")
    first_ids = stored(measured.join(equal, "digest").select("doc_id", "first_id"), "equal-sets")
    met = stored(met.distinct(), "met")
    for end in ("a", "b"):
        met = met.join(first_ids.select(F.col("doc_id").alias(end), F.col("first_id").alias(f"first_{end}")), end)
    met = met.where("first_a != first_b").select(F.col("first_a").alias("a"), F.col("first_b").alias("b")).distinct()
    if sift:
        samples = measured.where("n_shingles > 0").select("doc_id", "sample").dropDuplicates(["doc_id"])
        for end in ("a", "b"):
            met = met.join(samples.select(F.col("doc_id").alias(end), F.col("sample").alias(f"sample_{end}")), end)
        met = met.select("a", "b", "sample_a", "sample_b").mapInArrow(_plausible(percent), "a long, b long")
    groups = stored(components(met), "shingle-groups")

    def keep(part: pa.RecordBatch, sets: np.ndarray, first: np.ndarray) -> Iterator[pa.RecordBatch]:
        yield pa.RecordBatch.from_arrays([part.column("doc_id"), pa.array([sets[a:b].tobytes() for a, b in zip(first, first[1:])], pa.binary())], ["id", "shingles"])

    wanted, _ = if_small(groups.select(F.col("node").alias("doc_id")))
    members = docs.join(wanted, "doc_id").select("doc_id", "text").mapInArrow(over_sets(keep), "id long, shingles binary").where("length(shingles) > 0")
    members = stored(members.join(groups.withColumnRenamed("node", "id"), "id"), "group-members")
    blocks = F.ceil(F.greatest(F.count("*") / BLOCK_SETS, F.sum(F.length("shingles")) / BLOCK_BYTES))
    links = block_pairs(members, "component", "id", blocks).groupBy("component", "low", "high").applyInArrow(_compare(percent), "a long, b long")
    linked = components(links).select(F.col("node").alias("first_id"), "component")
    known = first_ids.distinct().join(linked, "first_id", "left").select("doc_id", F.coalesce("component", "first_id").alias("component_id"))
    return measured.join(known, "doc_id", "left").select("doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id"))
