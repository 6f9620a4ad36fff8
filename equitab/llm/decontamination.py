"""Finds benchmark passages in training documents, with DataFrame operations only.

Winnowing: of the hashed word k-grams of every stretch of words, the smallest is
kept as a fingerprint. Two texts that share a stretch as long as the shortest
passage looked for share its fingerprint. Documents that share one with an
item are then compared with it window by window.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from equitab.llm.tables import if_small, stored

#: Words are runs of a-z, 0-9 and characters beyond ASCII.
SEPARATORS = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"
#: Words in a fingerprinted k-gram, where the shortest item has as many.
GRAM = 5


def let(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)``, with the value computed once although ``use`` may name it in a loop."""
    return F.get(F.transform(F.array(value), use), F.lit(0))


def words(text: Column, fold: Callable[[Column], Column]) -> Column:
    """The words of a text; a null text has none."""
    return F.filter(F.split(fold(F.coalesce(text, F.lit(""))), SEPARATORS), lambda w: w != "")


def fold_ascii(text: Column) -> Column:
    """Lower-case A to Z."""
    capitals = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
    return F.when(F.length(text) == F.octet_length(text), F.lower(text)).otherwise(F.translate(text, capitals, capitals.lower()))


def fold_any(text: Column) -> Column:
    """Lower-case all letters, which is faster and keeps equal what is equal after ``fold_ascii``."""
    return F.lower(F.replace(text, F.lit("Σ"), F.lit("σ")))


def places(n: Column) -> Column:
    """0 to n - 1."""
    return F.when(n > 0, F.sequence(F.lit(0), n - 1)).otherwise(F.array().cast("array<int>"))


def grams(hashes: Column, k: int) -> Column:
    """The hash of every run of k hashes."""
    return let(hashes, lambda h: F.transform(places(F.size(h) - (k - 1)), lambda i: F.xxhash64(*[F.get(h, i + j) for j in range(k)])))


def fingerprints(text: Column, shortest: int) -> Column:
    """The distinct fingerprints of a text: every run of ``shortest`` words has one."""
    k = min(GRAM, shortest)
    width = shortest - k + 1
    hashes = F.transform(words(text, fold_any), lambda w: F.xxhash64(w))
    least = let(grams(hashes, k), lambda g: F.transform(places(F.size(g) - (width - 1)), lambda i: F.array_min(F.slice(g, i + 1, width))))
    return F.array_distinct(least)


def find_contamination(docs: DataFrame, items: DataFrame, window: int = 13) -> DataFrame:
    """Per row of ``docs`` (doc_id, text): n_words, n_hit and item_ids.

    A document's word is hit inside any run of ``window`` words that an item of
    ``items`` (item_id, text) holds too; a shorter item is one run as a whole. item_ids
    has the distinct ids of the items with such runs. Texts that are null or have
    no words hit nothing, repeated rows count each for itself (documents that share
    an id also share their candidate items), and other columns are ignored.
    """
    docs = docs.select(F.col("doc_id"), F.col("text").cast("string"))
    items = items.select(F.col("item_id"), F.col("text").cast("string"))
    folded = F.transform(words(F.col("text"), fold_ascii), lambda w: F.xxhash64(w))
    items = stored(items.select("item_id", "text", F.size(folded).alias("n"), folded.alias("hashes")).where("n > 0"), "items")
    lengths = sorted({min(r.n, window) for r in items.select(F.least("n", F.lit(window)).alias("n")).distinct().collect()})
    if not lengths:
        return docs.select("doc_id", F.size(words(F.col("text"), fold_ascii)).cast("long").alias("n_words"),
                           F.lit(0).cast("long").alias("n_hit"), F.array().cast("array<string>").alias("item_ids"))
    runs = F.coalesce(*[F.when(F.least("n", F.lit(window)) == k, grams(F.col("hashes"), k)) for k in lengths])
    runs = items.select("item_id", F.least("n", F.lit(window)).alias("length"), F.array_distinct(runs).alias("runs"))
    marks = items.select("item_id", F.explode(fingerprints(F.col("text"), lengths[0])).alias("mark")).distinct()

    marks, _ = if_small(stored(marks, "item-marks"))
    shared = docs.select("doc_id", F.explode(fingerprints(F.col("text"), lengths[0])).alias("mark")).join(marks, "mark")
    shared = shared.select("doc_id", "item_id").distinct().join(runs, "item_id")
    near = shared.groupBy(F.col("doc_id").alias("near_id")).agg(F.collect_list(F.struct("item_id", "length", "runs")).alias("near"))

    def hits(k: int) -> Column:
        """Places of the words inside runs of k words of nearby items."""
        wanted = F.flatten(F.transform(F.filter("near", lambda x: x.length == k), lambda x: x.runs))
        start = lambda own, found: F.filter(F.transform(own, lambda g, i: F.when(F.array_contains(found, g), i)), lambda i: i.isNotNull())
        return let(grams(F.col("hashes"), k), lambda own: let(F.array_intersect(own, wanted), lambda found: F.when(
            F.size(found) > 0, F.flatten(F.transform(start(own, found), lambda i: F.sequence(i, i + (k - 1))))).otherwise(none)))

    def holders(k: int) -> Column:
        """Nearby items that share such a run."""
        return let(grams(F.col("hashes"), k), lambda own: F.filter("near", lambda x: (x.length == k) & F.arrays_overlap(x.runs, own)))

    none = F.array().cast("array<int>")
    joined = docs.join(near, F.col("doc_id").eqNullSafe(F.col("near_id")), "left").select("doc_id", "near", folded.alias("hashes"))
    hit = F.flatten(F.array(*map(hits, lengths)))
    found = F.flatten(F.array(*map(holders, lengths)))
    return joined.select(
        "doc_id", F.size("hashes").cast("long").alias("n_words"),
        F.size(F.array_distinct(F.when(F.col("near").isNotNull(), hit).otherwise(none))).cast("long").alias("n_hit"),
        F.coalesce(F.when(F.col("near").isNotNull(), F.array_distinct(F.transform(found, lambda x: x.item_id.cast("string")))),
                   F.array().cast("array<string>")).alias("item_ids"))
