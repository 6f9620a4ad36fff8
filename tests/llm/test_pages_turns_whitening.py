"""Main text of pages, repair of conversations and whitening, on rows made up for the tests."""

import heapq
import random

import numpy as np

from equitab.llm import main_text as main_text_module
from equitab.llm.main_text import PASSAGE, extract_main_text, host_templates, main_text, repeated
from equitab.llm.turn_repair import NEXT, Lattice, repair_conversations
from equitab.llm.whitening import count_above, leading_eigenvectors, whiten


def cheapest(turns):
    """Least cost and, among equals, least audit, by Dijkstra's search over (cost, audit)."""
    heap, done = [(0, "", 0, 0)], set()
    while heap:
        cost, audit, place, last = heapq.heappop(heap)
        if (place, last) in done:
            continue
        done.add((place, last))
        if place == len(turns) and last in (0, 3):
            return cost, audit
        need = NEXT[last][max(NEXT[last])]
        heapq.heappush(heap, (cost + 5, audit + "I", place, need))
        if place < len(turns):
            heapq.heappush(heap, (cost + 2, audit + "D", place + 1, last))
            turn, stay = turns[place], 5 * turns[place].isupper()
            if turn != "d":
                heapq.heappush(heap, (cost + stay + 1, audit + "R", place + 1, need))
                if turn.lower() in NEXT[last]:
                    heapq.heappush(heap, (cost + stay, audit + "K", place + 1, NEXT[last][turn.lower()]))


def test_cheapest_repairs_equal_dijkstra():
    r = random.Random(3)
    for _ in range(2000):
        turns = "".join(r.choices("uaUAsSxXd", (6, 6, 1, 1, 1, 1, 1, 1, 2), k=r.choice([0, 1, 2, 3, 7, 30, 60])))
        assert Lattice(turns).repair()[:2] == cheapest(turns), turns


def test_repaired_conversations(spark):
    # Chat turns made up for the test.
    rows = [(1, 0, "system", "Be kind."), (1, 1, "user", "Hi!"), (1, 2, "user", "Hi!"), (1, 5, "assistant", "Yes."),
            (2, 0, "assistant", "Well."), (2, 1, "user", "So?"),
            (3, None, "user", "Odd?"), (3, 1, None, "Reply."), (3, 1, "assistant", None), (3, 2, "user", "Cut off"), (3, 3, "assistant", "Fine.")]
    frame = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string").selectExpr("*", "1 AS seen", "'x' AS repair")
    got = {r.conv_id: r for r in repair_conversations(frame).collect()}
    facts = lambda r: (r.gaps, r.blank, r.duplicate, r.truncated, r.illegal, r.cost, r.audit)
    assert facts(got[1]) == (2, 0, 1, 0, 1, 2, "KKDK") and [t.role for t in got[1].repaired] == ["system", "user", "assistant"]
    assert facts(got[2]) == (0, 0, 0, 0, 0, 2, "RR") and [tuple(t) for t in got[2].repaired] == [("user", "Well."), ("assistant", "So?")]
    assert facts(got[3]) == (0, 1, 0, 1, 2, 6, "KDDDK") and [t.text for t in got[3].repaired] == ["Odd?", "Fine."]
    assert not repair_conversations(frame.limit(0)).collect()


def test_leading_eigenvectors():
    r = np.random.default_rng(4)
    for size, equal in ((1, 0), (7, 3), (30, 0), (30, 12), (24, 24)):
        q, _ = np.linalg.qr(r.standard_normal((size, size)))
        known = np.sort(np.r_[np.full(equal, 2.0), r.uniform(0.1, 9, size - equal)])[::-1]
        matrix = (q * known) @ q.T
        matrix = (matrix + matrix.T) / 2
        values, vectors = leading_eigenvectors(matrix, 16)
        assert np.allclose(values, known[:16], rtol=1e-11) and np.allclose(vectors @ matrix @ vectors.T, np.diag(values), atol=1e-10)
        assert all(count_above(matrix, s) == (known > s).sum() for s in (0.05, 1.0, 3.0, 10.0))
    assert not len(leading_eigenvectors(np.zeros((3, 3)), 16)[0])


def test_whitened_vectors(spark):
    r = np.random.default_rng(6)
    good = (r.standard_normal((60, 5)) @ r.standard_normal((5, 5))).astype(float)
    rows = [(i, v.tolist()) for i, v in enumerate(good)] + [(100, good[0].tolist()), (101, None), (102, [1.0, None, 0.0, 0.0, 0.0]),
                                                            (103, [float("nan")] * 5), (104, []), (105, [1.0]), (106, [1e300] * 5)]
    frame = spark.createDataFrame(rows, "vec_id long, embedding array<double>").selectExpr("*", "1 AS x", "2 AS n")
    got = {(g.vec_id, g.component): g for g in whiten(frame, most=16).collect()}
    assert {i for i, _ in got} == {*range(60), 100} and len(got) == 61 * 5
    x = np.floor(64 * good).astype(int) + 1_000_000
    centred = x - x.mean(axis=0)
    values, axes = np.linalg.eigh(centred.T @ centred / 60)
    for c in range(1, 6):
        want = centred @ axes[:, -c] / values[-c] ** 0.5
        found = np.array([got[i, c].whitened for i in range(60)])
        assert min(np.abs(found - want).max(), np.abs(found + want).max()) < 1e-8 and got[100, c].whitened == found[0]
        assert abs(got[0, c].explained - values[-c] / values.sum()) < 1e-9 and got[0, c].n == 60 and got[0, c].identity_error < 1e-9
    assert [got[i, 1].deviation for i in range(60)] == ((60 * x - x.sum(axis=0)) ** 2).sum(axis=1).tolist()
    assert not whiten(frame.limit(0)).collect() and not whiten(frame.where("vec_id IN (0, 100)")).collect()


def test_repeated_passages_of_pages():
    r = np.random.default_rng(7)
    words, pages = r.integers(0, 3, 3000).astype(np.uint16), np.sort(r.integers(0, 40, 3000))
    where = {}
    for i in range(len(words) - PASSAGE + 1):
        if pages[i] == pages[i + PASSAGE - 1]:
            where.setdefault(words[i:i + PASSAGE].tobytes(), []).append(i)
    want = np.zeros(len(words), dtype=bool)
    for places in where.values():
        if len({pages[i] for i in places}) > 1:
            for i in places:
                want[i:i + PASSAGE] = True
    assert (repeated(words, pages) == want).all() and 0 < want.sum() < len(words)


PROMO = "<div class='teaser'>Our best offers of the week wait for you in the shop now</div>"


def test_main_text(spark):
    page = """<html><head><title>T</title><style>p{}</style></head><body><header>Site</header><nav><a>Home</a></nav>
        <article class="post"><header><h1>A &lt;b&gt;&nbsp;title</h1></header><p>One<br>two <b>thr</b>ee.<p data-x="a>b">Four
        &amp; five<script>"</p><p>no"</script></p><div class="comments"><p>Me too</p></div></article><!-- <p>gone</p> --><footer>End"""
    assert main_text(page, frozenset()) == "A <b> title\n\nOne two three.\n\nFour & five"
    assert main_text("<div>5 < 6 <p>x</div></div>y", frozenset()) == "5 < 6\n\nx\n\ny"
    bare = lambda i: f"<body>{PROMO}<div class='story'><p>Page {' '.join(str(i * j) for j in range(9, 40))}</p></div></body>"
    rows = [(i, f"http://Example.org:80/{i}", bare(i + 1)) for i in range(6)] + [(6, "http://example.org/copy", bare(1)), (7, None, page), (8, "x", None), (9, "http://example.org", "")]
    frame = spark.createDataFrame(rows, "page_id long, url string, html string").selectExpr("*", "'h' AS host", "1 AS template")
    got = {r.page_id: r for r in extract_main_text(frame).collect()}
    assert len(got) == 10 and all(got[i].text.startswith("Page ") and "\n" not in got[i].text for i in range(7))
    assert got[7].n_chars == len(got[7].text) > 0 and (got[8].text, got[9].text, got[8].n_chars) == ("", "", 0)
    assert [tuple(r) for r in host_templates(frame.where("page_id < 7").selectExpr("page_id", "'h' AS host", "html")).collect()] == [("h", ["div.teaser"])]
    assert not extract_main_text(frame.limit(0)).collect()


def test_a_host_gives_the_same_template_however_many_lots_it_is_dealt_into(spark, monkeypatch):
    # Made-up pages: each notice stands on two pages only, which lots of few pages seldom hold both.
    notice = lambda i: " ".join(f"notice{i // 2}word{j}" for j in range(20))
    own = lambda i: " ".join(f"page{i}word{j}" for j in range(60))
    pages = [(i, "h", f"<div class='x'>{notice(i)}</div><div class='y'>{own(i)}</div>") for i in range(40)]
    frame = spark.createDataFrame(pages, "page_id long, host string, html string")
    whole = [tuple(r) for r in host_templates(frame).collect()]
    monkeypatch.setattr(main_text_module, "GROUP_CHARS", 3000)
    assert whole == [("h", ["div.x"])] == [tuple(r) for r in host_templates(frame).collect()]
