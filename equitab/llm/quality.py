"""Document quality from a linear-chain conditional random field over lines.

Every line is labelled good or bad from its own features and those of the
lines around it, together with the labels of its neighbours. The model learns
from documents: all lines of a labelled document carry its label. A document's
score is the mean of its lines' marginal probabilities of being good, weighted
by length.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from equitab.llm.words import WordHasher, pieces, text_bytes

#: Labelled documents that a fit uses at most, chosen by a hash of their ids.
MOST_TRAINING_DOCS = 6_000
#: Bytes of text scored at once; the work arrays take about 15 times as much.
SCORED_BYTES = 1 << 20
_KINDS = [b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", b"0123456789", b".,;:'\"()?-", b"!#$%&*+/<=>@[\\]^_`{|}~", bytes(range(128, 256))]
N_FEATURES = len(_KINDS) + 5


def line_features(texts: pa.Array, hasher: WordHasher) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """A row of features per line, the lines' lengths in bytes, and each text's first line (one entry more than texts).

    The features are the shares of capitals, digits, punctuation, symbols and characters
    beyond ASCII, of words equal to the one before or the one before that, and of
    distinct neighbouring words' lengths, with the length of the line and its words.
    """
    data, offsets = text_bytes(texts)
    breaks = np.flatnonzero(data == 10)
    starts = np.sort(np.concatenate([offsets[:-1], breaks + 1]), kind="stable")
    first = np.searchsorted(breaks, offsets) + np.arange(len(offsets))
    ends = np.append(starts[1:], offsets[-1])
    ends[np.searchsorted(starts, breaks, "right") - 1] = breaks
    lengths = ends - starts
    out = np.zeros((len(starts), N_FEATURES), np.float32)
    size = np.maximum(lengths, 1)
    for k, members in enumerate(_KINDS):
        table = np.zeros(256, bool)
        table[list(members)] = True
        sums = np.zeros(len(data) + 1, np.int32)
        np.cumsum(table[data], out=sums[1:], dtype=np.int32)
        out[:, k] = (sums[ends] - sums[starts]) / size
    hashes, at, _, _ = hasher(texts)
    n = np.zeros((3, len(hashes) + 1), np.int32)
    n[0, 1:] = 1
    n[1, 2:] = hashes[1:] == hashes[:-1]
    n[2, 3:] = hashes[2:] == hashes[:-2]
    n = np.cumsum(n, axis=1, dtype=np.int32)
    low, high = np.searchsorted(at, starts), np.searchsorted(at, ends)
    words = high - low
    out[:, -5:-3] = ((n[1:, high] - n[1:, np.minimum(low + 1, high)]) / np.maximum(words, 1)).T
    out[:, -3] = np.log1p(lengths) / 8
    out[:, -2] = np.minimum(lengths / np.maximum(words, 1), 40) / 10
    out[:, -1] = lengths == 0
    return out, lengths, first


def with_neighbours(x: np.ndarray, first: np.ndarray) -> np.ndarray:
    """Each line's features, those of the line before and after it (zero at a text's ends), and a constant."""
    before, after = np.zeros_like(x), np.zeros_like(x)
    before[1:], after[:-1] = x[:-1], x[1:]
    before[first[:-1]], after[first[1:] - 1] = 0, 0
    return np.hstack([x, before, after, np.ones((len(x), 1), np.float32)])


def forward_backward(logits: np.ndarray, stay: np.ndarray, first: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Marginals of each line being good, and per line the probabilities that it and the line before are both bad or both good.

    ``logits`` favour good lines; ``stay`` are the weights of two bad and of two good lines in a row.
    All texts advance together, line by line, from the longest down.
    """
    n = np.diff(first)
    order = np.argsort(-n, kind="stable")
    starts, n = first[:-1][order], n[order]
    alive = np.searchsorted(-n, -np.arange(n[0] if len(n) else 0), "left")
    emit = np.exp(np.clip(np.stack([-logits, logits], axis=1) / 2, -30, 30)).astype(np.float64)
    move = np.array([[np.exp(stay[0]), 1.0], [1.0, np.exp(stay[1])]])
    ahead, behind = np.empty_like(emit), np.ones_like(emit)
    for t, m in enumerate(alive):
        i = starts[:m] + t
        a = emit[i] * (ahead[i - 1] @ move if t else 1)
        ahead[i] = a / a.sum(axis=1, keepdims=True)
    for t in range(len(alive) - 1, 0, -1):
        i = starts[: alive[t]] + t
        b = (emit[i] * behind[i]) @ move.T
        behind[i - 1] = b / b.sum(axis=1, keepdims=True)
    good = ahead * behind
    good /= good.sum(axis=1, keepdims=True)
    pairs = np.zeros((len(emit), 2))
    inner = np.ones(len(emit), bool)
    inner[first[:-1]] = False
    i = np.flatnonzero(inner)
    joint = ahead[i - 1][:, :, None] * move[None] * (emit[i] * behind[i])[:, None, :]
    joint /= joint.sum(axis=(1, 2), keepdims=True)
    pairs[i] = joint[:, [0, 1], [0, 1]]
    return good[:, 1], pairs


@dataclass
class LineModel:
    """Weights of the line features and of staying with a label."""

    mean: np.ndarray
    scale: np.ndarray
    weights: np.ndarray
    stay: np.ndarray

    def scores(self, x: np.ndarray, lengths: np.ndarray, first: np.ndarray) -> np.ndarray:
        """Each text's length-weighted mean marginal."""
        z = with_neighbours((x - self.mean) / self.scale, first)
        good, _ = forward_backward(z @ self.weights, self.stay, first)
        weight = lengths + 1.0
        return np.add.reduceat(good * weight, first[:-1]) / np.add.reduceat(weight, first[:-1])


def fit_lines(x: np.ndarray, first: np.ndarray, labels: np.ndarray, steps: int = 300, rate: float = 0.1, ridge: float = 1e-3) -> LineModel:
    """Maximize the likelihood of the documents' labels on all their lines, by gradient steps with momentum (Adam)."""
    mean, scale = x.mean(axis=0), x.std(axis=0) + 1e-3
    z = with_neighbours((x - mean) / scale, first).astype(np.float64)
    sizes = np.diff(first)
    y = np.repeat(labels, sizes).astype(np.float64)
    share = np.repeat(1 / sizes, sizes) / len(sizes)
    inner = np.ones(len(x), bool)
    inner[first[:-1]] = False
    seen = np.stack([(y == 0) & inner, (y == 1) & inner], axis=1)
    theta = np.zeros(z.shape[1] + 2)
    m, v = np.zeros_like(theta), np.zeros_like(theta)
    for step in range(1, steps + 1):
        good, pairs = forward_backward(z @ theta[:-2], theta[-2:], first)
        slope = np.concatenate([z.T @ ((y - good) * share), ((seen - pairs) * share[:, None]).sum(axis=0)]) - ridge * theta
        m, v = 0.9 * m + 0.1 * slope, 0.999 * v + 0.001 * slope**2
        theta += rate * (m / (1 - 0.9**step)) / (np.sqrt(v / (1 - 0.999**step)) + 1e-8)
    return LineModel(mean, scale, theta[:-2], theta[-2:])


def _features(docs: DataFrame) -> DataFrame:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hasher = WordHasher()
        for batch in batches:
            for table in pieces(batch, "text"):
                part = table.to_batches()[0]
                x, _, first = line_features(part.column("text"), hasher)
                yield pa.RecordBatch.from_arrays(
                    [part.column("label"), pa.array([x[a:b].tobytes() for a, b in zip(first, first[1:])], pa.binary())], ["label", "x"])

    return docs.select("label", "text").mapInArrow(run, "label int, x binary")


def fit_quality(docs: DataFrame, labels: DataFrame, most: int = MOST_TRAINING_DOCS) -> LineModel:
    """Learn from the texts of at most ``most`` labelled documents; ``labels`` has doc_id and label (1 good, 0 bad; null is left out).

    Without any labelled text, every document scores one half.
    """
    chosen = labels.where("doc_id is not null and label is not null").orderBy(F.xxhash64("doc_id"), "doc_id").limit(most)
    chosen = chosen.select(F.col("doc_id"), F.col("label").cast("int"))  # bounded, so it is sent to all executors
    rows = _features(docs.select("doc_id", F.col("text").cast("string")).join(F.broadcast(chosen), "doc_id")).collect()
    if not rows:
        return LineModel(np.zeros(N_FEATURES), np.ones(N_FEATURES), np.zeros(3 * N_FEATURES + 1), np.zeros(2))
    rows.sort(key=lambda r: (r.x, r.label))
    x = np.frombuffer(b"".join(r.x for r in rows), np.float32).reshape(-1, N_FEATURES)
    first = np.concatenate([[0], np.cumsum([len(r.x) // (4 * N_FEATURES) for r in rows])])
    return fit_lines(x, first, np.array([r.label for r in rows]))


def text_scores(batch: pa.RecordBatch, column: str, model: LineModel, hasher: WordHasher) -> Iterator[tuple[pa.RecordBatch, np.ndarray]]:
    """The batch in parts of little text, each with its texts' scores."""
    for table in pieces(batch, column, SCORED_BYTES):
        part = table.to_batches()[0]
        yield part, model.scores(*line_features(part.column(column), hasher))


def score_quality(docs: DataFrame, model: LineModel) -> DataFrame:
    """``docs`` with ``score``, the probability from 0 to 1 that the text is good; a null text counts as an empty one."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hasher = WordHasher()
        for batch in batches:
            for part, scores in text_scores(batch, "_text", model, hasher):
                yield pa.RecordBatch.from_arrays([*part.columns[:-1], pa.array(scores, pa.float64())], [*names, "score"])

    docs = docs.drop("score")
    names = docs.columns
    return docs.withColumn("_text", F.col("text").cast("string")).mapInArrow(run, docs.withColumn("score", F.lit(0.0)).schema)
