"""Removes word passages that stand earlier in the corpus.

Of every document only short runs of words at certain places are hashed: those
whose place, modulo a period, is in a difference cover. For any two places
there is a shift within the period that brings both into the cover, so two equal
passages of full length share such an anchor. Only passages around an anchor
that occurs again are then compared in full.

Documents are dealt into blocks by doc_id. A block asks the owners of its hashes,
once for each distinct hash, what other blocks hold; so a passage that most
documents share costs its owner one entry a block.
"""

from __future__ import annotations

from itertools import compress

import numpy as np
import pyarrow as pa
from pyspark.ml.feature import Bucketizer
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from equitab.llm.tables import stored
from equitab.llm.words import WordHasher, room, windows

#: Perfect difference covers by period.
COVERS = {1: [0], 3: [0, 1], 7: [0, 1, 3], 13: [0, 1, 3, 9], 21: [0, 1, 4, 14, 16], 31: [0, 1, 3, 8, 12, 18]}
#: Words of the shortest anchor, where passages are long enough.
LEAST_ANCHOR = 8
#: Bytes of text in a block, and the text behind the hashes of one owner. Blocks grow once there are many.
BLOCK_BYTES, OWNER_BYTES, MANY_BLOCKS = 2 << 20, 24 << 20, 4096
KEY = np.dtype([("high", "<u8"), ("low", "<u4")])


class Passages:
    """The passages of n words in a block's texts, in order of doc_id."""

    def __init__(self, docs: pa.Table, n: int, owners: int):
        self.docs = docs.sort_by([("doc_id", "ascending"), ("text", "ascending")]).combine_chunks()
        self.n, self.owners = n, owners
        texts = self.docs.column("text")
        hasher = WordHasher()
        self.words, _, _, self.first = hasher(texts.chunk(0) if texts.num_chunks else pa.array([], pa.string()))
        self.room = room(self.first)
        self.place = np.arange(len(self.words)) - np.repeat(self.first[:-1], np.diff(self.first))

    def _by_owner(self, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Sorted distinct keys by owner: their order, and where each owner's begin."""
        owner = ((keys["high"] if keys.dtype == KEY else keys) % np.uint64(self.owners)).astype(np.int64)
        order = np.argsort(owner, kind="stable")
        return order, np.searchsorted(owner[order], np.arange(self.owners + 1))

    def questions(self, keys: np.ndarray) -> list[tuple[int, bytes]]:
        order, at = self._by_owner(keys)
        return [(o, keys[order[a:b]].tobytes()) for o, (a, b) in enumerate(zip(at, at[1:])) if b > a]

    def answers(self, keys: np.ndarray, replies: dict[int, bytes]) -> np.ndarray:
        """For each key, the bit that its owner sent."""
        order, at = self._by_owner(keys)
        out = np.zeros(len(keys), bool)
        for o, bits in replies.items():
            a, b = at[o], at[o + 1]
            out[order[a:b]] = np.unpackbits(np.frombuffer(bits, np.uint8), count=b - a)
        return out

    def anchors(self) -> tuple[np.ndarray, np.ndarray, np.ndarray, int]:
        """Distinct anchor hashes, each anchor's hash by number, the anchors' places, and the period."""
        period = max(p for p in COVERS if p == 1 or p + LEAST_ANCHOR - 1 <= self.n)
        size = self.n - period + 1
        hashes = windows(self.words, size)
        long_enough = self.room + self.place >= self.n
        covered = np.isin(self.place % period, COVERS[period])
        at = np.flatnonzero((covered & long_enough & (self.room >= size))[: len(hashes)])
        keys, number = np.unique(hashes[at], return_inverse=True)
        return keys, number, at, period

    def candidates(self, replies: dict[int, bytes]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Distinct keys of the passages around repeated anchors, each passage's key by number, and where they start."""
        keys, number, at, period = self.anchors()
        repeated = self.answers(keys, replies) | (np.bincount(number, minlength=len(keys)) > 1)
        at = at[repeated[number]]
        near = np.zeros(len(self.words), bool)
        for shift in range(period):
            near[(at - shift)[self.place[at] >= shift]] = True
        starts = np.flatnonzero(near & (self.room >= self.n))
        high, low = (windows(self.words, self.n, seed)[starts] for seed in (0, 1))
        order = np.lexsort((low, high))
        new = np.ones(len(order), bool)
        new[1:] = (np.diff(high[order]) != 0) | (np.diff(low[order]) != 0)
        out = np.empty(int(new.sum()), KEY)
        out["high"], out["low"] = high[order][new], low[order][new] >> np.uint64(32)
        number = np.empty(len(order), np.int64)
        number[order] = np.cumsum(new) - 1
        return out, number, starts

    def removed(self, anchor_replies: dict[int, bytes], replies: dict[int, bytes]) -> np.ndarray:
        """For each word, whether a passage that starts earlier elsewhere covers it."""
        keys, number, starts = self.candidates(anchor_replies)
        again = np.ones(len(starts), bool)
        again[np.unique(number, return_index=True)[1]] = False
        starts = starts[again | self.answers(keys, replies)[number]]
        edges = np.zeros(len(self.words) + 1, np.int64)
        np.add.at(edges, starts, 1)
        np.add.at(edges, starts + self.n, -1)
        return np.cumsum(edges[:-1]) > 0


def _replies(answers: pa.Table, step: int) -> dict[int, bytes]:
    return {o: bits for o, bits, s in zip(*(answers.column(c).to_pylist() for c in ("owner", "bits", "step"))) if s == step}


def _answer(questions: pa.Table, step: int) -> pa.Table:
    """For each block and each of its keys: does another block hold the key (step 1), or an earlier one (step 2)?"""
    kind = np.dtype("<u8") if step == 1 else KEY
    parts = [np.frombuffer(k, kind) for k in questions.column("keys").to_pylist()]
    blocks, keys = questions.column("block").to_pylist(), np.concatenate(parts)
    sizes = [len(p) for p in parts]
    if step == 1:
        order = np.argsort(keys, kind="stable")
        same = keys[order][1:] == keys[order][:-1]
    else:
        order = np.lexsort((np.repeat(blocks, sizes), keys["low"], keys["high"]))
        same = keys[order][1:] == keys[order][:-1]
    out = np.zeros(len(keys), bool)
    out[order[1:][same]] = True
    if step == 1:
        out[order[:-1][same]] = True
    ends = np.cumsum(sizes)
    return pa.table({"block": pa.array(blocks, pa.int32()), "owner": questions.column("owner"), "step": pa.array([step] * len(blocks), pa.int32()),
                     "bits": pa.array([np.packbits(out[b - n : b]).tobytes() for b, n in zip(ends, sizes)], pa.binary())})


def remove_repeated_passages(docs: DataFrame, n: int = 20) -> DataFrame:
    """Per row of ``docs`` (doc_id, text): doc_id, n_words, n_removed and kept_text.

    A word is removed if a run of ``n`` words around it also starts earlier: in a row
    with a smaller doc_id, or earlier in the same text. Rows that share a doc_id
    go by text; a null doc_id comes first. kept_text joins the other words by single spaces; it is
    empty for a text that is null or has no words. Other columns are ignored.
    """
    docs = docs.select(F.col("doc_id").cast("long"), F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text"))
    docs = docs.withColumn("_at", F.coalesce(F.col("doc_id").cast("double"), F.lit(-1e300)))
    size = docs.agg(F.sum(F.octet_length("text").cast("long"))).first()[0] or 0
    blocks = int(min(size // BLOCK_BYTES, MANY_BLOCKS + size // (32 * BLOCK_BYTES))) + 1
    owners = int(size // OWNER_BYTES) + 1
    edges = docs.approxQuantile("_at", [i / blocks for i in range(1, blocks)], 0.2 / blocks) if blocks > 1 else []
    splits = [-float("inf"), *(sorted(set(edges)) or [0.0]), float("inf")]  # it takes three at least
    dealt = Bucketizer(splits=splits, inputCol="_at", outputCol="_block").transform(docs)
    dealt = dealt.select("doc_id", "text", F.col("_block").cast("int").alias("block"))

    def rows(block: int, questions: list[tuple[int, bytes]]) -> pa.Table:
        return pa.table({"owner": pa.array([o for o, _ in questions], pa.int32()), "block": pa.array([block] * len(questions), pa.int32()),
                         "keys": pa.array([k for _, k in questions], pa.binary())})

    def ask_anchors(docs: pa.Table) -> pa.Table:
        passages = Passages(docs, n, owners)
        return rows(docs.column("block")[0].as_py(), passages.questions(passages.anchors()[0]))

    def ask_passages(docs: pa.Table, answers: pa.Table) -> pa.Table:
        passages = Passages(docs, n, owners)
        return rows(docs.column("block")[0].as_py(), passages.questions(passages.candidates(_replies(answers, 1))[0]))

    def cut(docs: pa.Table, answers: pa.Table) -> pa.Table:
        passages = Passages(docs, n, owners)
        keep, first = ~passages.removed(_replies(answers, 1), _replies(answers, 2)), passages.first
        texts = [b" ".join(compress(text.encode().split(), keep[a:b].tolist()) if not keep[a:b].all() else text.encode().split()).decode()
                 for text, a, b in zip(passages.docs.column("text").to_pylist(), first, first[1:])]
        sums = np.concatenate([[0], np.cumsum(~keep)])
        return pa.table({"doc_id": passages.docs.column("doc_id"), "n_words": np.diff(first).astype(np.int64),
                         "n_removed": (sums[first[1:]] - sums[first[:-1]]).astype(np.int64), "kept_text": pa.array(texts, pa.string())})

    question, answer = "owner int, block int, keys binary", "block int, owner int, step int, bits binary"
    told = dealt.groupBy("block").applyInArrow(ask_anchors, question).groupBy("owner").applyInArrow(lambda t: _answer(t, 1), answer)
    told = stored(told, "anchors")
    asked = dealt.groupBy("block").cogroup(told.groupBy("block")).applyInArrow(ask_passages, question)
    told = told.union(stored(asked.groupBy("owner").applyInArrow(lambda t: _answer(t, 2), answer), "passages"))
    return dealt.groupBy("block").cogroup(told.groupBy("block")).applyInArrow(cut, "doc_id long, n_words long, n_removed long, kept_text string")
