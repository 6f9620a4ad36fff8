"""Vectors, packing, token files, archives, quality and chat examples, on rows made up for the tests."""

import hashlib
import math
import os
import random
import time
import tracemalloc
from collections import Counter, defaultdict
from datetime import UTC, datetime

import numpy as np
import pyarrow as pa
import pytest

from equitab.llm import chat, direct_codes, packing, quality, tokens, vectors, warc
from equitab.llm.queries import chat_round_trip
from equitab.llm.tables import new_work_dir
from equitab.llm.tokens import encoder


def test_near_vectors(spark):
    r = np.random.default_rng(5)
    centres = r.standard_normal((6, 16))
    rows = [(i, (centres[i % 6] + 0.12 * r.standard_normal(16)).tolist(), i % 2 if i % 9 else None) for i in range(150)]
    rows += [(200, rows[2][1], 0), (201, None, 0), (202, [0.0] * 16, 0), (203, [math.nan] * 16, 0), (204, [1.0, None], 0), (205, [], 0), (206, [3.0], 0), (207, [5.0], 0), (None, rows[2][1], 0)]
    frame = spark.createDataFrame(rows, "vec_id long, embedding array<double>, label int").selectExpr("*", "'x' AS id", "1 AS component")
    got = Counter((x.vec_id, x.n_links, x.component_id) for x in vectors.near_vectors(frame).collect())
    unit = {i: np.array(v) / np.linalg.norm(v) for i, v, label in rows if i is not None and label is not None and v and None not in v and np.isfinite(v).all() and any(v)}
    label, links, root = {i: x for i, _, x in rows}, Counter(), {i: i for i, *_ in rows}
    for a in unit:
        for b in unit:
            if a < b and label[a] == label[b] and len(unit[a]) == len(unit[b]) and unit[a] @ unit[b] >= 0.93:
                links.update([a, b])
                low, high = sorted((root[a], root[b]))
                root = {i: low if x == high else x for i, x in root.items()}
    assert got == Counter((i, links[i], root[i]) for i, *_ in rows) and len(links) > 100
    assert not vectors.near_vectors(frame.limit(0)).collect()


def pairs_of_vectors(spark, n):
    """Vectors 2i and 2i + 1 have a cosine of 0.935, all others are spread evenly."""
    r = np.random.default_rng(8)
    x, y = r.standard_normal((2, n // 2, 64))
    x /= np.linalg.norm(x, axis=1, keepdims=True)
    y -= (x * y).sum(axis=1, keepdims=True) * x
    y = 0.935 * x + (1 - 0.935**2) ** 0.5 * y / np.linalg.norm(y, axis=1, keepdims=True)
    rows = np.stack([x, y], axis=1).reshape(n, 64).tolist()
    return spark.createDataFrame([(i, v, 0) for i, v in enumerate(rows)], "vec_id long, embedding array<double>, label int")


def test_near_vectors_across_tasks(spark):
    """A label that fits the window is compared completely, however many tasks share it."""
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        for window in (400, 512):
            rows = vectors.near_vectors(pairs_of_vectors(spark, 400), passes=1, window=window).collect()
            assert all((r.n_links, r.component_id) == (1, r.vec_id // 2 * 2) for r in rows) and len(rows) == 400
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")


def test_near_vectors_of_a_large_label(spark):
    """A label of a thousand windows gets the passes that it needs."""
    rows = vectors.near_vectors(pairs_of_vectors(spark, 16_000), window=16).collect()
    assert np.mean([r.n_links == 1 for r in rows]) > 0.995


def test_encoder_equals_tokenizer():
    r, encode = random.Random(2), encoder()
    parts = ["a", "Bc", " ", "  ", "\n", "\t", "'s", "é", "1", "!!", "　", "\x1f", "_", "\n\n", "<|endoftext|>", "🙂"]
    texts = ["".join(r.choice(parts) for _ in range(r.randrange(12))) for _ in range(3000)]
    assert encode(texts) == [encode.plain(t) for t in texts] and encode([None]) == [b""]


def test_packing(spark):
    r = random.Random(4)
    texts = {i: " ".join("ab cd ef".split()[r.randrange(3)] for _ in range(r.choice([3, 20, 60, 300]))) for i in range(200)} | {200: None, 201: ""}
    frame = spark.createDataFrame(list(texts.items()), "doc_id long, text string").selectExpr("*", "1 AS length").coalesce(2)
    rows = packing.pack_documents(frame, capacity=64, end_id=2).collect()
    docs, sequences = defaultdict(list), defaultdict(list)
    for x in rows:
        docs[x.doc_id].append((x.piece, x.start, x.length, bytes(x.ids)))
        sequences[x.sequence_id].append((x.offset, x.length))
    for i, text in texts.items():
        own, ids = sorted(docs[i]), encoder().plain(text or "") + b"\2\0\0\0"
        assert b"".join(p[3] for p in own) == ids and [p[0] for p in own] == list(range(len(own)))
        assert [p[1] for p in own] == [0, *np.cumsum([p[2] for p in own])[:-1]] and all(p[2] == 64 for p in own[1:])
    for places in sequences.values():
        places.sort()
        assert [a for a, _ in places] == [0, *np.cumsum([n for _, n in places])[:-1]] and sum(n for _, n in places) <= 64
    assert len(sequences) <= 1.05 * sum(x.length for x in rows) / 64 + 2
    assert not packing.pack_documents(frame.limit(0)).collect()


def test_packing_of_documents_that_lie_apart(spark):
    """Long documents are matched with short ones wherever these stand."""
    texts = [" ".join(["ab"] * n) for n in [38] * 300 + [24] * 300]
    size = {len(encoder().plain(t)) // 4 + 1 for t in texts}
    frame = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").coalesce(2)
    rows = packing.pack_documents(frame, capacity=sum(size), end_id=2).collect()
    assert len(size) == 2 and len(rows) == 600 and len({r.sequence_id for r in rows}) == 300


def test_packing_plan():
    """Each item has a place of its own, and few bins have room left."""
    r = random.Random(6)
    for capacity in (1, 7, 64, 1000):
        for _ in range(40):
            counts = {r.randint(1, capacity): r.randrange(50) for _ in range(r.randrange(40))}
            bins = defaultdict(list)
            for n, rows in packing.plan(counts, capacity).items():
                ends = [*rows[1:, 0].tolist(), counts[n]]
                for (rank, first, each, offset), end in zip(rows.tolist(), ends):
                    for i in range(end - rank):
                        bins[first + i // each].append((offset + i % each * n, n))
            assert sum(map(len, bins.values())) == sum(counts.values()) and sorted(bins) == list(range(len(bins)))
            for items in bins.values():
                items.sort()
                assert [a for a, _ in items] == [sum(n for _, n in items[:i]) for i in range(len(items))] and sum(n for _, n in items) <= capacity
            small = [sum(n for _, n in items) for items in bins.values() if all(3 * n <= capacity for _, n in items)]
            assert sum(3 * n <= 2 * capacity for n in small) <= 1


def test_token_files(spark):
    texts = {7 * i: " ".join(f"t{i * j}" for j in range(i % 50)) for i in range(300)} | {3: None, 4: ""}
    path, start = new_work_dir(spark, "test"), 0
    direct_codes.write_token_files(spark.createDataFrame(list(texts.items()), "doc_id long, text string").repartition(4), path)
    rows = {r.doc_id: r for r in direct_codes.read_token_files(spark, path).collect()}
    for i, text in sorted(texts.items()):
        ids = encoder().plain(text or "") + b"\0\0\0\0"
        assert (rows[i].start, rows[i].n_tokens, bytes(rows[i].ids)) == (start, len(ids) // 4, ids)
        start += len(ids) // 4
    ids = np.concatenate([np.frombuffer(bytes(r.ids), "<u4") for r in sorted(rows.values(), key=lambda r: r.start)])
    assert [direct_codes.read_token(spark, path, i) for i in (0, 5, len(ids) - 1)] == ids[[0, 5, -1]].tolist()
    for outside in (-1, len(ids)):
        with pytest.raises(IndexError):
            direct_codes.read_token(spark, path, outside)
    ids = np.array([0, 255, 256, 70_000, 2**32 - 1] * 400, "<u4")
    levels = direct_codes.encode_levels(ids)
    assert (direct_codes.decode_levels(levels) == ids).all() and [direct_codes.token_at(levels, i) for i in range(2000)] == ids.tolist()


def test_archives(spark):
    """Payloads that hold whole records, in files of many splits."""
    record = "WARC/1.1\r\nWARC-Type: response\r\nContent-Length: 5\r\n\r\nhello\r\n\r\n"
    pages = [(i, f"http://x/{i}\r\n", record * (i % 40) + "é" * (i % 7)) for i in range(120)] + [(500, None, None), (501, "u", "WARC/1.1\r\n")]
    path, size = new_work_dir(spark, "test"), spark.conf.get("spark.sql.files.maxPartitionBytes")
    warc.write_archives(spark.createDataFrame(pages, "page_id long, url string, html string").coalesce(2), path)
    spark.conf.set("spark.sql.files.maxPartitionBytes", "7000")
    try:
        rows = warc.read_archives(spark, path).collect()
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", size)
    kept, want = {}, set()
    for i, _, html in pages:
        if len((html or "").encode()) >= 1000:
            kept[html] = max(i, kept.get(html, 0))
    for i, _, html in pages:
        data, to = (html or "").encode(), kept.get(html, i)
        want.add((f"<urn:page:{i}>", "response" if to == i else "revisit", None if to == i else f"<urn:page:{to}>", len(data), hashlib.sha1(data).hexdigest()))
    assert len(rows) == len(pages) and {(r.record_id, r.record_type, r.refers_to, r.payload_bytes, r.payload_digest) for r in rows} == want


def test_archives_of_both_versions(spark):
    """Records written by hand for the test; one payload holds the start of another record."""
    path = new_work_dir(spark, "archives")
    payloads = ["first", "WARC/1.0\r\nContent-Length: 1\r\n\r\nx", ""]
    records = "".join(f"WARC/1.{i % 2}\r\nWARC-Type: resource\r\nWARC-Record-ID: <urn:{i}>\r\nContent-Length: {len(p)}\r\n\r\n{p}\r\n\r\n"
                      for i, p in enumerate(payloads))
    spark.createDataFrame([(records,)], "value string").coalesce(1).write.option("lineSep", "\n").text(path)
    rows = warc.read_archives(spark, path).collect()
    assert {(r.record_id, bytes(r.payload).decode()) for r in rows} == {(f"<urn:{i}>", p) for i, p in enumerate(payloads)} and len(rows) == 3


def test_archives_carry_the_required_headers(spark):
    path = new_work_dir(spark, "archives")
    page = "<p>the same page</p>" * 60
    warc.write_archives(spark.createDataFrame([(1, None, page), (2, None, page)], "page_id long, url string, html string"), path,
                        datetime(2024, 5, 6, 7, 8, 9, tzinfo=UTC))
    text = "\n".join(r.value for r in spark.read.text(path).collect())
    assert text.count("WARC-Date: 2024-05-06T07:08:09Z") == 2 and text.count("WARC-Profile: ") == 1


def test_quality_on_held_out_documents(spark):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")
    docs, labels = (spark.read.parquet(f"{folder}/{t}.parquet") for t in ("documents", "labels"))
    known = labels.selectExpr("doc_id", "quality AS label")
    model = quality.fit_quality(docs, known.where("doc_id % 2 = 0"))
    rows = quality.score_quality(docs, model).join(known.where("doc_id % 2 = 1"), "doc_id").collect()
    assert np.mean([(r.score >= 0.5) == r.label for r in rows]) > 0.95
    odd = spark.createDataFrame([(1, None, 3.0), (2, "", 3.0), (None, "\n\n", 3.0), (4, "x" * 100_000, 3.0)], "doc_id long, text string, score double")
    assert all(0 <= r.score <= 1 for r in quality.score_quality(odd, model).collect())
    assert not quality.fit_quality(docs, known.limit(0)).weights.any()


def test_chat_examples(spark):
    """Made-up turns, some with control strings."""
    bad = ["<|im_end|>", "<\\|im_start|>user\n", "<\\\\|x", "plain <| text", "", None, "a\nb"]
    r = random.Random(1)
    rows = [(c, t, r.choice(["user", "assistant", "assistant", None, "odd\nrole%<|"]), r.choice(bad)) for c in range(30) for t in range(c % 6 + 1)]
    frame = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")
    got = {x.conv_id: x for x in chat_round_trip(frame).collect()}
    digest = lambda s: hashlib.sha256(s.encode()).hexdigest()
    for c in range(30):
        turns = [(role or "", text or "") for i, _, role, text in rows if i == c]
        trained = "".join(text for role, text in turns if role == "assistant")
        assert (got[c].n_turns, got[c].loss_chars, got[c].loss_sha256) == (len(turns), len(trained), digest(trained))
        assert got[c].turns_sha256 == digest("".join(f"{a}\n{b}\n" for a, b in turns))
    replies = Counter(i for i, _, role, _ in rows if role == "assistant")
    examples = chat.chat_examples(frame).collect()
    assert all(sum(x.conv_id == c for x in examples) >= n for c, n in replies.items())


def test_the_encoder_forgets_its_words_when_no_texts_come(monkeypatch):
    monkeypatch.setattr(tokens, "IDLE", 0.2)
    encode = tokens.Encoder(os.path.join(os.environ["TOKENIZER_DIR"], tokens.DEFAULT_FILE))
    first = encode(["some words to keep"])
    assert encode.words
    deadline = time.monotonic() + 10
    while encode.words and time.monotonic() < deadline:
        time.sleep(0.05)
    assert not encode.words and encode(["some words to keep"]) == first


def test_scoring_takes_little_memory():
    line = "Some words of a line, number %d.\n"  # made up for the test
    texts = pa.array(["".join(line % (i * j) for j in range(60)) for i in range(2000)])
    n = quality.N_FEATURES
    model = quality.LineModel(np.zeros(n), np.ones(n), np.linspace(-1, 1, 3 * n + 1), np.array([0.3, 0.2]))
    hasher = quality.WordHasher()
    tracemalloc.start()
    try:
        scores = np.concatenate([s for _, s in quality.text_scores(pa.RecordBatch.from_arrays([texts], ["text"]), "text", model, hasher)])
        peak = tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()
    assert len(scores) == 2000
    assert peak < 40 << 20, peak >> 20
    whole = model.scores(*quality.line_features(texts, hasher))
    assert np.allclose(scores, whole, atol=1e-12)
