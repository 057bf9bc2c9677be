"""Document quality by a generalised additive model with pairwise interactions.

A text becomes a few numbers that describe its shape; its language and source play
no part.  Training goes round the features: each turn fits a tree of a few leaves
to what is still unexplained and adds it to the lookup table of that feature.  The
most promising pairs of features then get two-dimensional tables in the same way.
A score is the sum of one table entry per feature and pair, so scoring is a few
additions of arrays, and each table can be read or plotted.

The model is fitted on at most ``max_rows`` labelled documents, picked by a hash of
their ids; measured accuracy no longer rises beyond that.  Everything else covers
all documents and whole texts.  Null and empty texts get a score like any other.
Without labels every score is 0.5.
"""

from collections import Counter
from itertools import combinations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DoubleType, StructField

from candela.llm.common import LOWER, with_computed

MAX_ROWS = 20_000
FEATURES = ["log_bytes", "word_length", "upper", "digit", "stop", "symbol", "non_ascii", "line_length", "distinct_words",
            "top_word", "repeated_lines", "short_words", "worded", "repeated_pairs"]
GROUPS = np.zeros((256, 6))
for _code in range(256):
    _char = chr(_code)
    GROUPS[_code] = (65 <= _code <= 90, 48 <= _code <= 57, _char in ".,;:?", 32 < _code < 127 and not _char.isalnum() and _char not in ".,;:?'-",
                     _code > 127, 97 <= _code <= 122)


def features(text: str | None) -> list[float]:
    """The numbers in ``FEATURES`` for one text, from all of it."""
    raw = (text or "").encode()
    upper, digit, stop, symbol, wide, _ = np.bincount(np.frombuffer(raw, np.uint8), minlength=256) @ GROUPS / max(1, len(raw))
    words = raw.translate(LOWER).split()
    lines = [line for line in raw.split(b"\n") if line]
    n, counts = max(1, len(words)), Counter(words)
    return [np.log1p(len(raw)), sum(map(len, words)) / n, upper, digit, stop, symbol, wide, np.log1p(len(raw) / max(1, len(lines))),
            len(counts) / n, max(counts.values(), default=0) / n, 1 - len(set(lines)) / max(1, len(lines)),
            sum(len(w) < 4 for w in words) / n, sum(w.isalpha() for w in words) / n, 1 - len(set(zip(words, words[1:]))) / n]


def leaves(gradient: np.ndarray, weight: np.ndarray, depth: int = 2, ridge: float = 1.0) -> np.ndarray:
    """A shallow tree over ordered bins: the value of its leaf for each bin."""
    g, h = gradient.cumsum(), weight.cumsum()
    if depth and len(g) > 1:
        gain = g[:-1] ** 2 / (h[:-1] + ridge) + (g[-1] - g[:-1]) ** 2 / (h[-1] - h[:-1] + ridge)
        cut = int(gain.argmax()) + 1
        if gain[cut - 1] > g[-1] ** 2 / (h[-1] + ridge) + 1e-9:
            return np.concatenate([leaves(gradient[part], weight[part], depth - 1, ridge) for part in (slice(cut), slice(cut, None))])
    return np.full(len(g), g[-1] / (h[-1] + ridge))


def pair_leaves(gradient: np.ndarray, weight: np.ndarray, ridge: float = 1.0) -> tuple[np.ndarray, float]:
    """The best tree that cuts the first feature once and the second once on either side, and its gain."""
    g, h = gradient.cumsum(0), weight.cumsum(0)
    best = None
    sides = [(g[:-1], h[:-1]), (g[-1] - g[:-1], h[-1] - h[:-1])]
    gains, cuts = 0, []
    for g1, h1 in sides:
        gc, hc = g1.cumsum(1), h1.cumsum(1)
        gain = gc[:, :-1] ** 2 / (hc[:, :-1] + ridge) + (gc[:, -1:] - gc[:, :-1]) ** 2 / (hc[:, -1:] - hc[:, :-1] + ridge)
        cuts.append(gain.argmax(1))
        gains = gains + gain.max(1)
    row = int(gains.argmax())
    best = np.empty_like(gradient)
    for part, cut in zip((slice(row + 1), slice(row + 1, None)), cuts):
        for side in (slice(cut[row] + 1), slice(cut[row] + 1, None)):
            best[part, side] = gradient[part, side].sum() / (weight[part, side].sum() + ridge)
    return best, float(gains[row])


class AdditiveModel:
    """Lookup tables per feature and per pair of features, fitted by cyclic boosting of the logistic loss."""

    def __init__(self, rows: np.ndarray, labels: np.ndarray, bins: int = 32, pair_bins: int = 8, pairs: int = 6, turns: int = 150, rate: float = 0.1):
        n = rows.shape[1]
        share = (labels.sum() + 1) / (len(labels) + 2)
        self.base = float(np.log(share / (1 - share)))
        quantiles = lambda k: [np.unique(np.quantile(x, np.linspace(0, 1, k + 1)[1:-1])) if len(x) else x for x in rows.T]
        self.edges, self.pair_edges = quantiles(bins), quantiles(pair_bins)
        self.tables = [np.zeros(len(edges) + 1) for edges in self.edges]
        self.pairs: dict[tuple[int, int], np.ndarray] = {}
        if not 0 < labels.sum() < len(labels):
            return
        fine, coarse = self.binned(rows, self.edges), self.binned(rows, self.pair_edges)
        total = np.full(len(labels), self.base)

        def left(index, size):
            p = 1 / (1 + np.exp(-total))
            return np.bincount(index, labels - p, size), np.bincount(index, p * (1 - p), size)

        for _ in range(turns):
            for f in range(n):
                step = rate * leaves(*left(fine[f], len(self.tables[f])))
                self.tables[f] += step
                total += step[fine[f]]
        flat = {(a, b): coarse[a] * pair_bins + coarse[b] for a, b in combinations(range(n), 2)}
        grid = lambda pair: pair_leaves(*(x.reshape(pair_bins, pair_bins) for x in left(flat[pair], pair_bins**2)))
        self.pairs = {pair: np.zeros((pair_bins, pair_bins)) for pair in sorted(flat, key=lambda pair: -grid(pair)[1])[:pairs]}
        for _ in range(turns // 3):
            for pair, table in self.pairs.items():
                step = rate * grid(pair)[0]
                table += step
                total += step.ravel()[flat[pair]]

    @staticmethod
    def binned(rows: np.ndarray, edges: list[np.ndarray]) -> list[np.ndarray]:
        return [np.searchsorted(edge, column, "right") for edge, column in zip(edges, rows.T)]

    def __call__(self, rows: np.ndarray) -> np.ndarray:
        """The probability of label 1 for each row of features."""
        fine, coarse = self.binned(rows, self.edges), self.binned(rows, self.pair_edges)
        total = self.base + sum(table[at] for table, at in zip(self.tables, fine))
        total = total + sum(table[coarse[a], coarse[b]] for (a, b), table in self.pairs.items())
        return 1 / (1 + np.exp(-total))


def fit(docs: DataFrame, labels: DataFrame, label: str = "quality", key: str = "doc_id", text: str = "text",
        max_rows: int = MAX_ROWS) -> AdditiveModel:
    """Fit on the labelled documents, or on ``max_rows`` of them in the order of a hash of their ids."""
    chosen = (labels.where(F.col(label).isNotNull() & F.col(key).isNotNull()).select(key, F.col(label).cast("double").alias("_label"))
              .orderBy(F.xxhash64(key), key, "_label").limit(max_rows))
    sample = docs.select(key, text).join(F.broadcast(chosen), key).select("_label", text)
    numbers = with_computed(sample, text, [StructField("_features", ArrayType(DoubleType()))], lambda: lambda texts: [[features(x) for x in texts]])
    rows = numbers.select("_label", "_features").toPandas()
    return AdditiveModel(np.array(rows["_features"].tolist(), float).reshape(-1, len(FEATURES)), rows["_label"].to_numpy(float))


def score(docs: DataFrame, model: AdditiveModel, text: str = "text", name: str = "score") -> DataFrame:
    """``docs`` plus the model's probability of label 1, in a column called ``name``."""
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def start():
        return lambda texts: [shared.value(np.array([features(x) for x in texts]).reshape(-1, len(FEATURES))).tolist()]

    return with_computed(docs, text, [StructField(name, DoubleType())], start)


def keep_good(docs: DataFrame, labels: DataFrame, threshold: float = 0.5) -> DataFrame:
    """The documents with a score of at least ``threshold``, with their own columns."""
    return score(docs, fit(docs, labels), name="_quality").where(F.col("_quality") >= threshold).drop("_quality")
