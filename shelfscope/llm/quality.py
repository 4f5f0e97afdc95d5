"""Quality scores from a sparse ensemble of rules over text statistics.

Small decision trees are grown on labelled documents; every path from a root
becomes a rule, a conjunction of bounds on statistics. Logistic regression with an
L1 penalty weighs the rules and drops most of them. What remains is compiled into
one Spark column expression over the statistics.
"""

from __future__ import annotations

import math
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfscope.llm import arrays

STATISTICS = ("words", "word_length", "capitals", "digits", "symbols", "stops", "lines", "distinct", "commonest")
_CLASSES = {
    "capitals": b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", "digits": b"0123456789",
    "symbols": b"!\"#$%&()*+/:;<=>?@[\\]^_`{|}~", "stops": b".,", "lines": b"\n",
}


def _statistics(text: pa.Array) -> pa.Array:
    data, offsets = arrays.text_bytes(text)
    out = {name: np.zeros(len(text)) for name in STATISTICS}
    for a, b in arrays.slices(offsets):
        own, at = data[offsets[a]:offsets[b]], offsets[a:b + 1] - offsets[a]
        start, end, first = arrays.find_words(own, at)
        words, size = np.diff(first), np.maximum(np.diff(at), 1)
        some = np.maximum(words, 1)
        for name, members in _CLASSES.items():
            table = np.zeros(256, dtype=np.uint8)
            table[list(members)] = 1
            total = np.concatenate(([0], np.cumsum(table[own], dtype=np.int64)))
            out[name][a:b] = np.diff(total[at]) / size
        total = np.concatenate(([0], np.cumsum(end - start)))
        out["words"][a:b] = np.log1p(words)
        out["word_length"][a:b] = np.diff(total[first]) / some
        owner = np.repeat(np.arange(b - a), words)
        hashes = arrays.word_hashes(own, start, end, fold_case=True)
        order = np.lexsort((hashes, owner))
        h, d = hashes[order], owner[order]
        new = np.ones(len(h), dtype=bool)
        new[1:] = (h[1:] != h[:-1]) | (d[1:] != d[:-1])
        runs = np.flatnonzero(new)
        most = np.zeros(b - a)
        np.maximum.at(most, d[runs], np.diff(np.append(runs, len(h))))
        out["distinct"][a:b] = np.bincount(d[runs], minlength=b - a) / some
        out["commonest"][a:b] = most / some
    return pa.StructArray.from_arrays([pa.array(out[n]) for n in STATISTICS], names=list(STATISTICS))


def statistics(text: Column) -> Column:
    """A struct of statistics of the whole text; all are 0 for an empty or NULL one."""
    return F.arrow_udf(_statistics, ", ".join(f"{n} double" for n in STATISTICS))(text)


@dataclass
class Rules:
    """Weighted rules: each a tuple of (statistic, is above, bound)."""

    intercept: float
    weights: dict[tuple, float] = field(default_factory=dict)

    def column(self, stats: str) -> Column:
        """The score, from 0 to 1, as an expression over a struct column of statistics."""
        total = F.lit(self.intercept)
        for rule, weight in self.weights.items():
            fits = F.lit(True)
            for name, above, bound in rule:
                value = F.col(f"{stats}.{name}")
                fits = fits & (value > bound if above else value <= bound)
            total = total + F.when(fits, F.lit(weight)).otherwise(F.lit(0.0))
        return 1 / (1 + F.exp(-total))


def _grow(x: np.ndarray, y: np.ndarray, rng: np.random.Generator, depth: int, path: tuple, rules: set) -> None:
    """Split where it separates the labels best, and note the path to each new node."""
    if depth == 0 or len(y) < 20 or y.min() == y.max():
        return
    best = (0.0, None, None)
    for j in rng.choice(x.shape[1], max(2, x.shape[1] // 2), replace=False):
        for bound in np.unique(np.quantile(x[:, j], np.linspace(.02, .98, 25))):
            left = x[:, j] <= bound
            n = int(left.sum())
            if 10 <= n <= len(y) - 10:
                p, q = y[left].mean(), y[~left].mean()
                gain = (p - q) ** 2 * n * (len(y) - n)
                if gain > best[0]:
                    best = (gain, int(j), float(bound))
    if best[1] is None:
        return
    left = x[:, best[1]] <= best[2]
    for above, rows in ((False, left), (True, ~left)):
        rule = (*path, (STATISTICS[best[1]], above, best[2]))
        rules.add(rule)
        _grow(x[rows], y[rows], rng, depth - 1, rule, rules)


def fit(x: np.ndarray, y: np.ndarray, trees: int = 30, depth: int = 3, penalty: float = 1e-3,
        seed: int = 0, per_tree: int = 4000) -> Rules:
    """Rules for statistics ``x`` (columns as in STATISTICS) and labels ``y`` (0 or 1).

    Each tree that proposes rules is grown on a resample of at most ``per_tree``
    labels; the weights of the rules are fitted on all of them.
    """
    if not len(y) or y.min() == y.max():
        return Rules(math.log((y.sum() + .5) / (len(y) - y.sum() + .5)) if len(y) else 0.0)
    rng, found = np.random.default_rng(seed), set()
    for _ in range(trees):
        rows = rng.choice(len(y), min(len(y), per_tree))
        _grow(x[rows], y[rows], rng, depth, (), found)
    rules = sorted(found)
    at = {n: j for j, n in enumerate(STATISTICS)}
    fits = np.ones((len(y), len(rules)), dtype=np.float32)
    for k, rule in enumerate(rules):
        for name, above, bound in rule:
            fits[:, k] *= (x[:, at[name]] > bound) == above
    mean = fits.mean(axis=0)
    fits -= mean
    step = 4 * len(y) / max(np.linalg.norm(fits, 2) ** 2, 1e-9)
    w, v, t = np.zeros(len(rules)), np.zeros(len(rules)), 1.0
    bias = math.log(y.mean() / (1 - y.mean()))
    for _ in range(400):  # accelerated proximal gradient steps
        error = 1 / (1 + np.exp(-(fits @ v + bias))) - y
        new = v - step * (fits.T @ error) / len(y)
        new = np.sign(new) * np.maximum(np.abs(new) - step * penalty, 0)
        t, old = (1 + math.sqrt(1 + 4 * t * t)) / 2, t
        w, v = new, new + (old - 1) / t * (new - w)
        bias -= 4 * error.mean()
    used = np.flatnonzero(np.abs(w) > 1e-6)
    return Rules(float(bias - w @ mean), {rules[k]: float(w[k]) for k in used})


def train(docs: DataFrame, labels: DataFrame, label: str = "quality", key: str = "doc_id", text: str = "text",
          at_most: int = 20_000) -> Rules:
    """Rules learned from at most ``at_most`` labels, those whose key has the lowest hash.

    Labels other than 0 and 1 and keys that are NULL or unknown are ignored.
    Without labels every score is 0.5.
    """
    chosen = labels.filter(F.col(f"`{label}`").isin(0, 1) & F.col(f"`{key}`").isNotNull()) \
        .select(F.col(f"`{key}`").alias("key"), F.col(f"`{label}`").cast("double").alias("label")) \
        .orderBy(F.xxhash64("key"), "key", "label").limit(at_most)
    rows = docs.select(F.col(f"`{key}`").alias("key"), F.col(f"`{text}`").alias("text")) \
        .join(F.broadcast(chosen), "key").select("key", "label", statistics(F.col("text")).alias("s")) \
        .select("key", "label", "s.*").orderBy("key", "label", *STATISTICS).toArrow()
    x = np.stack([rows.column(n).to_numpy() for n in STATISTICS], axis=1)
    return fit(x, rows.column("label").to_numpy())


def score(docs: DataFrame, rules: Rules, text: str = "text") -> DataFrame:
    """``docs`` with ``score`` (0 to 1, higher: label 1 is likelier); an input column of that name is replaced.

    NULL and empty texts are scored by their statistics, which are all 0.
    """
    stats = "_statistics"
    while stats in docs.columns:
        stats += "_"
    return docs.withColumn(stats, statistics(F.col(f"`{text}`"))) \
        .withColumn("score", rules.column(stats)).drop(stats)
