"""Operators on documents against brute-force versions, on rows made up for the tests."""

import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest

from equitab.llm import decontamination, lines, shingles, substrings

SCHEMA = "doc_id long, text string, key string, n_words string, block int"
CAPITALS = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def made_texts(seed):
    """Random texts with copies, shared passages and lines, and odd ones."""
    r = random.Random(seed)
    words = [f"w{i}" for i in range(60)] + ["É", "a,b", "Über", "x\x0by"]
    new = lambda n: " ".join(r.choice(words) for _ in range(n))
    passage, line = new(30), new(12)
    texts = [new(r.randrange(1, 120)) for _ in range(25)]
    texts += [f"{new(5)} {passage}\t{new(9)}" for _ in range(6)] + [f"{new(4)}\n {line.upper()} \n{new(3)}\n{line}" for _ in range(7)]
    base = new(100)
    texts += [base, base, base.upper(), base + " tail", base.replace("w1", "w2", 1), f"{base} {base}"]
    return texts + [None, "", "   ", "\n\n", "one", "one two", "one two", "x" * 50_000, passage]


@pytest.fixture(scope="module")
def docs(spark):
    texts = made_texts(3)
    return spark.createDataFrame([(3 * i + 1, t, "k", "n", 7) for i, t in enumerate(texts)], SCHEMA).repartition(5), {3 * i + 1: t or "" for i, t in enumerate(texts)}


def test_repeated_passages_are_removed(docs):
    frame, texts = docs
    got = {r.doc_id: (r.n_words, r.n_removed, r.kept_text) for r in substrings.remove_repeated_passages(frame, 20).collect()}
    seen, want = set(), {}
    for i, text in sorted(texts.items()):
        words = [w for w in re.split("[\x20\x09-\x0d]+", text) if w]
        gone = set()
        for j in range(len(words) - 19):
            run = tuple(words[j : j + 20])
            if run in seen:
                gone.update(range(j, j + 20))
            seen.add(run)
        want[i] = (len(words), len(gone), " ".join(w for j, w in enumerate(words) if j not in gone))
    assert got == want and any(n for _, n, _ in want.values())


@pytest.mark.parametrize("k, percent, sift", [(3, 90, False), (5, 80, False), (5, 80, True), (1, 50, False)])
def test_similar_documents(docs, k, percent, sift):
    frame, texts = docs
    got = {r.doc_id: (r.n_shingles, r.component_id) for r in shingles.similar_documents(frame, k, percent, sift).collect()}
    sets, root = {}, {i: i for i in texts}
    for i, text in texts.items():
        words = re.findall("[^\x20\x09-\x0d]+", text.translate(CAPITALS))
        sets[i] = {tuple(words[j : j + k]) for j in range(max(1, len(words) - k + 1))} if words else set()
    for a in sorted(sets):
        for b in sorted(sets):
            if a < b and sets[a] and sets[b] and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b]) and root[a] != root[b]:
                low, high = sorted((root[a], root[b]))
                root = {i: low if r == high else r for i, r in root.items()}
    assert got == {i: (len(sets[i]), root[i]) for i in texts} and len(set(root.values())) < len(root)


def test_unrelated_sets_rarely_meet():
    """Among a million texts of like size, few meet only because a segment has nothing of either."""
    rng = np.random.default_rng(3)
    for size in (60, 250, 1200):
        (band,) = [b for b in shingles.make_bands({size: 1_000_000}, 90) if b.low <= size <= b.high]
        held = np.zeros((40_000, band.segments), bool)
        for _ in range(size):
            held[np.arange(len(held)), rng.integers(0, band.segments, len(held))] = True
        assert np.mean((~held).sum(axis=1) > band.spare) < 0.003


def test_shared_counts():
    """Shingles that many sets hold and those that only few hold are all counted."""
    rng = np.random.default_rng(5)
    sets = [np.unique(np.concatenate([rng.choice(50, 30, False), rng.integers(50, 3000, 60)])).astype(np.uint64) for _ in range(100)]
    got = shingles.shared_counts(sets)
    assert all(got[i, j] == len(np.intersect1d(sets[i], sets[j])) for i in range(100) for j in range(100) if i != j)


def test_repeated_lines(docs):
    frame, texts = docs
    got = {r.doc_id: (r.n_lines, r.n_dropped, r.text or "", r.key, r.n_words) for r in lines.dedup_lines(frame, 30, 5).collect()}
    key = lambda line: line.strip(" \t\n\r\x0b\x0c").translate(CAPITALS)
    holders = defaultdict(set)
    for i, text in texts.items():
        for line in text.split("\n"):
            holders[key(line)].add(i)
    want = {}
    for i, text in texts.items():
        own = text.split("\n")
        left = [x for x in own if len(key(x)) < 30 or len(holders[key(x)]) < 5 or i == max(holders[key(x)])]
        want[i] = (len(own), len(own) - len(left), "\n".join(left), "k", "n")
    assert got == want and sum(n for _, n, *_ in want.values()) == 12


@pytest.mark.parametrize("short", [[], ["w1 w2"], ["W3"]])
def test_contamination(spark, docs, short):
    frame, texts = docs
    passages = [(1, texts[1]), (1, texts[1]), (2, texts[79][10:150]), (3, None), (4, " ,. "), (5, texts[82])] + [(9 + i, t) for i, t in enumerate(short)]
    items = spark.createDataFrame(passages, "item_id long, text string").selectExpr("*", "1 AS doc_id")
    got = {r.doc_id: (r.n_words, r.n_hit, set(r.item_ids)) for r in decontamination.find_contamination(frame, items).collect()}
    find = lambda t: re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (t or "").translate(CAPITALS))
    runs = defaultdict(set)
    for item, text in passages:
        words = find(text)
        n = min(13, len(words))
        for j in range(len(words) - n + 1) if words else ():
            runs[tuple(words[j : j + n])].add(str(item))
    want = {}
    for i, text in texts.items():
        words, hit, found = find(text), set(), set()
        for run, holders in runs.items():
            for j in range(len(words) - len(run) + 1):
                if tuple(words[j : j + len(run)]) == run:
                    hit.update(range(j, j + len(run)))
                    found |= holders
        want[i] = (len(words), len(hit), found)
    assert got == want and sum(n > 0 for _, n, _ in want.values()) > 2


def test_odd_rows_and_empty_tables(spark, docs):
    """Rows without ids, repeated rows and no rows at all."""
    text = " ".join(f"v{i}" for i in range(40))
    frame = spark.createDataFrame([(None, text, "", "", 0), (5, text, "", "", 0), (5, text, "", "", 0)], SCHEMA)
    removed = [(r.doc_id, r.n_removed) for r in substrings.remove_repeated_passages(frame).collect()]
    assert Counter(removed) == Counter([(None, 0), (5, 40), (5, 40)])
    assert Counter(r.component_id for r in shingles.similar_documents(frame).collect()) == {5: 2, None: 1}
    assert Counter((r.doc_id, r.n_dropped) for r in lines.dedup_lines(frame, 40, 3).collect()) == {(None, 1): 1, (5, 0): 2}
    none, items = frame.limit(0), spark.createDataFrame([(1, "a b")], "item_id long, text string")
    assert not decontamination.find_contamination(none, items).collect() and not substrings.remove_repeated_passages(none).collect()
    assert not shingles.similar_documents(none).collect() and not lines.dedup_lines(none).collect()
    assert [r.n_hit for r in decontamination.find_contamination(frame, items.limit(0)).collect()] == [0, 0, 0]
