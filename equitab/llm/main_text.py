"""Extracts the main text of web pages, with the help of what the pages of a host repeat.

The words of a host's pages are laid end to end and the suffixes of this stream sorted by
their first words. Neighbours that agree and come from distinct pages show passages
that the pages repeat. Parts of the page template consist mostly of such passages, so a
container (like ``div.promo``) of which at least half is repeated across the host is dropped.
Articles repeat passages as well, and templates of small hosts repeat too rarely:
the passages therefore never cut an article's own text, and markup that tells
what a part is for decides too.
"""

from __future__ import annotations

import re
import zlib
from collections.abc import Iterator
from html import unescape

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from equitab.llm.tables import if_small, stored
from equitab.llm.words import mix

#: Words that a passage must have to count as repeated: twice as many as four 16-bit word codes fill.
PASSAGE = 8
#: Characters of html that one task holds; larger hosts are dealt into lots, which then compare their passages.
GROUP_CHARS = 16_000_000

#: Elements whose content is no text of the page.
UNSEEN = "script style noscript template iframe svg object textarea select title"
#: Elements within a line of text; all others start a new block.
INLINE = frozenset("""a abbr b bdi bdo big br cite code data del dfn em font i img ins kbd label mark q s samp small span
    strike strong sub sup time tt u var wbr""".split())
#: Elements that parts of a page are made of.
CONTAINERS = frozenset("""article aside body dialog div dl fieldset figure footer form header main menu nav ol section
    table ul""".split())
#: Parts that never hold main text; a header does inside an article.
FURNITURE = frozenset("aside dialog footer form menu nav".split())
#: Words in a part's class, id or role that say the same.
FURNITURE_NAMES = frozenset("""ad ads advert advertisement adverts banner breadcrumb breadcrumbs comment comments consent
    cookie cookies footer menu nav navbar navigation newsletter notice notices pagination popup promo related share sharing
    sidebar social sponsor sponsored subscribe""".split())

TAG = re.compile(rf"""<!--.*?(?:-->|\Z) | <({'|'.join(UNSEEN.split())})\b[^>]*>.*?(?:</\1\s*>|\Z) |
    <(/?)([a-z][^\s/>]*)((?>[^>"']+|"[^"]*"|'[^']*')*+)(?:>|\Z) | <[!?/][^>]*>""", re.S | re.I | re.X)
NAMES = re.compile(r"""\b(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s>]+))""", re.I)

FURNISHED, OPEN, MAIN = range(3)


def _part(tag: str, attributes: str, around: int) -> tuple[str, int]:
    """A container's name for comparison across pages, and what its text is."""
    names = [w for found in NAMES.findall(attributes) for w in re.split(r"[\s\d_-]+", "".join(found).lower()) if w]
    inside = around
    if around == FURNISHED or tag in FURNITURE or (tag == "header" and around != MAIN) or not FURNITURE_NAMES.isdisjoint(names):
        inside = FURNISHED
    elif tag in ("article", "main") or "main" in names:
        inside = MAIN
    return ".".join([tag, *names]), inside


def page_blocks(html: str) -> list[tuple[str, int, str]]:
    """The page's blocks of text in order: container, what its text is, text with plain spaces."""
    blocks, pieces = [], []
    parts = [("", "", OPEN)]

    def end_block() -> None:
        text = " ".join(unescape("".join(pieces)).split())
        if text:
            blocks.append((*parts[-1][1:], text))
        pieces.clear()

    at = 0
    for match in TAG.finditer(html):
        pieces.append(html[at:match.start()])
        at = match.end()
        tag = (match[3] or "").lower()
        if not tag or tag in INLINE:
            if tag == "br":
                pieces.append(" ")
            continue
        end_block()
        if tag not in CONTAINERS:
            continue
        if not match[2]:
            parts.append((tag, *_part(tag, match[4], parts[-1][2])))
        elif any(tag == open_tag for open_tag, *_ in parts):
            while parts.pop()[0] != tag:
                pass
    pieces.append(html[at:])
    end_block()
    return blocks


def main_text(html: str | None, templates: frozenset[str]) -> str:
    """The page's article, or without one all text outside the furniture; parts named in ``templates`` are left out."""
    blocks = page_blocks(html or "")
    wanted = max((kind for _, kind, _ in blocks), default=OPEN)
    return "\n\n".join(text for part, kind, text in blocks if kind == max(wanted, OPEN) and part not in templates)


class _Codes(dict):
    """16-bit codes of words, kept for words seen before."""

    def __missing__(self, word: str) -> int:
        if len(self) > 500_000:
            self.clear()
        code = self[word] = zlib.crc32(word.encode("utf-8", "replace")) & 0xFFFF
        return code


def _streams(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Each page's words as codes, with the containers that they stand in."""
    codes = _Codes()
    for batch in batches:
        rows = []
        for html in batch["html"]:
            parts, sizes, words = [], [], []
            for part, _, text in page_blocks(html or ""):
                found = text.split()
                words += found
                if parts and parts[-1] == part:
                    sizes[-1] += len(found)
                else:
                    parts.append(part)
                    sizes.append(len(found))
            rows.append((np.fromiter(map(codes.__getitem__, words), np.uint16, len(words)).tobytes(), parts, sizes))
        yield pd.DataFrame(rows, columns=["words", "parts", "sizes"]).assign(host=batch["host"].to_numpy(), deal=batch["deal"].to_numpy())


def passages(words: np.ndarray, pages: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """44-bit hashes of the runs of PASSAGE words that lie within a page, and where they start."""
    n = len(words) - PASSAGE + 1
    if n < 1:
        return np.zeros(0, np.uint64), np.zeros(0, np.int64)
    wide = words.astype(np.uint64)
    four = wide[:-3] | wide[1:-2] << np.uint64(16) | wide[2:-1] << np.uint64(32) | wide[3:] << np.uint64(48)
    starts = np.flatnonzero(pages[:n] == pages[PASSAGE - 1:])
    return mix(mix(four[starts]) + four[starts + 4]) >> np.uint64(20), starts


def repeated(words: np.ndarray, pages: np.ndarray, elsewhere: np.ndarray = np.zeros(0, np.uint64)) -> np.ndarray:
    """Which words stand in a passage that another page has as well: one of these pages, or one with the passages ``elsewhere``."""
    hashes, starts = passages(words, pages)
    if not len(starts):
        return np.zeros(len(words), dtype=bool)
    order = np.argsort(hashes, kind="stable")
    hashes, starts = hashes[order], starts[order]
    first = np.flatnonzero(np.append(True, hashes[1:] != hashes[:-1]))
    page = pages[starts]
    several = (np.minimum.reduceat(page, first) != np.maximum.reduceat(page, first)) | np.isin(hashes[first], elsewhere)
    found = starts[np.repeat(several, np.diff(np.append(first, len(starts))))]
    edges = np.zeros(len(words) + 1, dtype=np.int64)
    edges[found] += 1
    edges[found + PASSAGE] -= 1
    return np.cumsum(edges[:-1]) > 0


def _laid_out(group: pd.DataFrame) -> tuple[np.ndarray, np.ndarray]:
    """The words of some pages end to end, and the number of each word's page."""
    words = [np.frombuffer(w, dtype=np.uint16) for w in group["words"]]
    return np.concatenate(words), np.repeat(np.arange(len(words)), [len(w) for w in words])


def _coverage(group: pd.DataFrame, elsewhere: np.ndarray = np.zeros(0, np.uint64)) -> pd.DataFrame:
    """Words and repeated words of each container among some pages of a host."""
    hit = repeated(*_laid_out(group), elsewhere)
    sizes = np.concatenate(group["sizes"].to_numpy()).astype(np.int64)
    parts = np.concatenate(group["parts"].to_numpy())
    counts = np.add.reduceat(np.append(hit, False).astype(np.int64), np.cumsum(sizes) - sizes) if len(sizes) else sizes
    return pd.DataFrame({"host": group["host"].iloc[0], "part": parts, "n_words": sizes, "n_repeated": counts}).groupby(
        ["host", "part"], as_index=False).sum()


def _in_other_lots(streams: DataFrame, large: DataFrame) -> DataFrame:
    """For each lot (host, deal) of a large host, its passages that other lots of the host have as well."""
    def own(group: pd.DataFrame) -> pd.DataFrame:
        deals = np.uint64(group["deals"].iloc[0])
        hashes = np.unique(passages(*_laid_out(group))[0])
        rows = []
        for share in np.unique(hashes % deals):  # ascending quotients are close together: their steps mostly fit 4 bytes
            steps = np.diff(hashes[hashes % deals == share] // deals, prepend=np.uint64(0))
            wide = bool(steps.max() >> np.uint64(32))
            rows.append((group["host"].iloc[0], group["deal"].iloc[0], int(deals), int(share), wide, steps.astype(np.uint64 if wide else np.uint32).tobytes()))
        return pd.DataFrame(rows, columns=["host", "deal", "deals", "share", "wide", "steps"])

    def common(group: pd.DataFrame) -> pd.DataFrame:
        lots = [np.cumsum(np.frombuffer(s, np.uint64 if w else np.uint32), dtype=np.uint64) for s, w in zip(group["steps"], group["wide"])]
        quotients, lots_with = np.unique(np.concatenate(lots), return_counts=True)
        several, deals, share = quotients[lots_with > 1], np.uint64(group["deals"].iloc[0]), np.uint64(group["share"].iloc[0])
        return group[["host", "deal"]].assign(passages=[(lot[np.isin(lot, several)] * deals + share).tobytes() for lot in lots])

    shares = streams.join(large, "host").groupBy("host", "deal").applyInPandas(
        own, "host string, deal int, deals long, share long, wide boolean, steps binary")
    return shares.groupBy("host", "share").applyInPandas(common, "host string, deal int, passages binary")


def host_templates(pages: DataFrame) -> DataFrame:
    """For each host of ``pages`` (page_id, host, html) with a template: host, and the containers that belong to it."""
    sizes = pages.groupBy("host").agg(F.sum(F.coalesce(F.length("html"), F.lit(0))).alias("chars")).where(F.col("chars") > GROUP_CHARS)
    large, _ = if_small(stored(sizes.select("host", F.ceil(F.col("chars") / GROUP_CHARS).alias("deals")), "large-hosts"))
    dealt = pages.join(large, "host", "left").select(
        "host", "html", F.pmod(F.xxhash64("page_id"), F.coalesce("deals", F.lit(1))).cast("int").alias("deal"), F.col("deals").isNotNull().alias("large"))

    def counted(pages: DataFrame) -> DataFrame:
        return pages.mapInPandas(_streams, "words binary, parts array<string>, sizes array<int>, host string, deal int").where(F.length("words") > 0)

    def covered(group: pd.DataFrame, others: pd.DataFrame) -> pd.DataFrame:
        return _coverage(group, np.frombuffer(b"".join(others["passages"]), np.uint64))

    schema = "host string, part string, n_words long, n_repeated long"
    counts = counted(dealt.where("NOT large")).groupBy("host", "deal").applyInPandas(lambda group: _coverage(group), schema)
    if not large.isEmpty():
        streams = stored(counted(dealt.where("large")), "page-words")
        others = _in_other_lots(streams, large).groupBy("host", "deal")
        counts = counts.union(streams.groupBy("host", "deal").cogroup(others).applyInPandas(covered, schema))
    parts = counts.groupBy("host", "part").agg(F.sum("n_words").alias("n_words"), F.sum("n_repeated").alias("n_repeated"))
    template = (2 * F.col("n_repeated") >= F.col("n_words")) & ~F.col("part").rlike(r"^(article|main|body)?(\.|$)")
    # The container with the most text of its own holds the articles, even where many are copies.
    return parts.groupBy("host").agg(
        F.collect_list(F.when(template, F.col("part"))).alias("template"), F.max_by("part", F.col("n_words") - F.col("n_repeated")).alias("richest")
    ).select("host", F.array_remove("template", F.col("richest")).alias("template")).where(F.size("template") > 0)


def extract_main_text(pages: DataFrame) -> DataFrame:
    """The main text of each page of ``pages`` (page_id, url, html): page_id, url, text and n_chars, its code points.

    Menus, page headers, footers, sidebars, notices, adverts, forms, reader comments, scripts, styles
    and markup go. Character references are decoded, white space within a block becomes one space,
    and an empty line parts the blocks. A null html or a page without main text gives an empty
    text. Pages without a url count as one host. Repeated rows each give a row, and copies of an
    article keep it.
    """
    host = F.lower(F.regexp_extract(F.coalesce("url", F.lit("")), r"^[^:/?#]*://(?:[^/?#@]*@)?([^/?#:]*)", 1))
    rows = pages.select("page_id", "url", "html", host.alias("host"))
    templates, _ = if_small(stored(host_templates(rows.select("page_id", "host", "html")), "host-templates"))

    def texts(html: pd.Series, template: pd.Series) -> pd.Series:
        return pd.Series([main_text(h, frozenset(() if t is None else t)) for h, t in zip(html, template)], dtype=object)

    found = rows.join(templates, "host", "left").select("page_id", "url", F.pandas_udf(texts, "string")("html", "template").alias("text"))
    return found.withColumn("n_chars", F.length("text").cast("long"))
