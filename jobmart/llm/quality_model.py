"""A generalised additive model with pairwise interactions for document quality.

The score is a sum of lookup tables: one per feature and one per chosen pair of
features, indexed by the bin a value falls into. Boosting visits the features
in turn and adds a small tree with few leaves to each table, so every table
can be read and plotted on its own.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from jobmart.llm.measures import text_measures

FEATURES = ("log_words", "word_length", "symbols", "dup_lines", "repeats", "echoes", "distinct", "capitals",
            "digits", "exclamations", "stops")
MAX_TRAINING_ROWS = 20_000
THRESHOLD = 0.3


def features_of(measures: pa.StructArray) -> np.ndarray:
    """Feature matrix of measured texts: ratios that do not depend on length, and the length itself."""
    m = {field.name: measures.field(i).to_numpy(zero_copy_only=False).astype(float)
         for i, field in enumerate(measures.type)}
    words, chars, lines = (np.maximum(m[k], 1) for k in ("n_words", "word_chars", "n_lines"))
    return np.column_stack([
        np.log1p(m["n_words"]), m["word_chars"] / words, m["n_symbols"] / words, m["n_dup_lines"] / lines,
        m["n_repeat_words"] / words, m["n_echo_words"] / words, m["n_distinct_words"] / np.sqrt(words),
        m["n_capitals"] / chars, m["n_digits"] / chars, m["n_exclamations"] / words, m["n_stops"] / words,
    ])


@dataclass
class AdditiveModel:
    """Bin edges per feature, a table per feature, and coarse edges and a table per feature pair."""

    intercept: float
    edges: list[np.ndarray]
    tables: list[np.ndarray]
    pair_edges: list[np.ndarray]
    pairs: dict[tuple[int, int], np.ndarray]

    def score(self, x: np.ndarray) -> np.ndarray:
        """Probability of label 1 for each row: bins looked up and added for all rows at once."""
        total = np.full(len(x), self.intercept)
        for j, table in enumerate(self.tables):
            total += table[np.searchsorted(self.edges[j], x[:, j])]
        for (i, j), table in self.pairs.items():
            total += table[np.searchsorted(self.pair_edges[i], x[:, i]), np.searchsorted(self.pair_edges[j], x[:, j])]
        return 1 / (1 + np.exp(-total))


def _edges(x: np.ndarray, bins: int) -> list[np.ndarray]:
    """Distinct quantiles of each column; a skewed column gets fewer bins."""
    cuts = np.quantile(x, np.linspace(0, 1, bins + 1)[1:-1], axis=0) if len(x) else np.zeros((0, x.shape[1]))
    return [np.unique(c) for c in cuts.T]


def _leaves(gradient: np.ndarray, weight: np.ndarray, depth: int, ridge: float = 1.0) -> np.ndarray:
    """Values per bin of a tree of the given depth over ordered bins, fitted by Newton steps."""
    if depth and len(gradient) > 1:
        g, h = np.cumsum(gradient)[:-1], np.cumsum(weight)[:-1]
        gain = g**2 / (h + ridge) + (gradient.sum() - g) ** 2 / (weight.sum() - h + ridge)
        cut = int(np.argmax(gain)) + 1
        return np.concatenate([_leaves(gradient[:cut], weight[:cut], depth - 1, ridge),
                               _leaves(gradient[cut:], weight[cut:], depth - 1, ridge)])
    return np.full(len(gradient), gradient.sum() / (weight.sum() + ridge))


def _pair_leaves(gradient: np.ndarray, weight: np.ndarray) -> np.ndarray:
    """Values per cell of a tree that cuts the first feature once and each side once by the second."""
    best, chosen = -np.inf, np.zeros_like(gradient)
    for cut in range(1, len(gradient)):
        grid = np.empty_like(gradient)
        for side in (slice(0, cut), slice(cut, None)):
            grid[side] = _leaves(gradient[side].sum(axis=0), weight[side].sum(axis=0), 1)
        gain = float((grid * gradient).sum())
        if gain > best:
            best, chosen = gain, grid
    return chosen


def fit(x: np.ndarray, y: np.ndarray, bins: int = 32, pair_bins: int = 8, n_pairs: int = 5, rounds: int = 200,
        rate: float = 0.1) -> AdditiveModel:
    """Boost the per-feature tables in turn, then tables for the pairs that explain most of the rest.

    Without rows the model scores every text 0.5.
    """
    share = (y.sum() + 0.5) / (len(y) + 1.0)
    model = AdditiveModel(float(np.log(share / (1 - share))), _edges(x, bins), [], _edges(x, pair_bins), {})
    binned = [np.searchsorted(e, x[:, j]) for j, e in enumerate(model.edges)]
    model.tables = [np.zeros(len(e) + 1) for e in model.edges]
    total = np.full(len(x), model.intercept)

    def slopes() -> tuple[np.ndarray, np.ndarray]:
        p = 1 / (1 + np.exp(-total))
        return y - p, p * (1 - p)

    for _ in range(rounds if len(x) else 0):
        for j, table in enumerate(model.tables):
            g, h = slopes()
            step = rate * _leaves(np.bincount(binned[j], g, len(table)), np.bincount(binned[j], h, len(table)), 2)
            table += step
            total += step[binned[j]]

    coarse = [np.searchsorted(e, x[:, j]) for j, e in enumerate(model.pair_edges)]

    def cells(i: int, j: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        shape = len(model.pair_edges[i]) + 1, len(model.pair_edges[j]) + 1
        at = coarse[i] * shape[1] + coarse[j]
        g, h = slopes()
        return at, *(np.bincount(at, v, shape[0] * shape[1]).reshape(shape) for v in (g, h))

    def promise(pair: tuple[int, int]) -> float:
        _, g, h = cells(*pair)
        return float((g**2 / (h + 1)).sum())

    ranked = sorted(combinations(range(x.shape[1]), 2), key=promise, reverse=True) if len(x) else []
    for pair in ranked[:n_pairs]:
        model.pairs[pair] = np.zeros([len(model.pair_edges[k]) + 1 for k in pair])
    for _ in range(rounds // 4):
        for pair, table in model.pairs.items():
            at, g, h = cells(*pair)
            step = rate * _pair_leaves(g, h)
            table += step
            total += step.ravel()[at]
    return model


def is_held_out(id_col: str) -> Column:
    """Every fifth document by the checksum of its id: never used for fitting."""
    return F.crc32(F.col(id_col).cast("string").cast("binary")) % 5 == 0


def train(docs: DataFrame, labels: DataFrame, label_col: str = "quality", id_col: str = "doc_id",
          text_col: str = "text", max_rows: int = MAX_TRAINING_ROWS) -> AdditiveModel:
    """Fit the model on at most ``max_rows`` labelled documents outside the held-out fold.

    The sample is the documents whose ids hash lowest, so it is the same on
    every run. Documents without a label, or with contradicting ones, take no
    part.
    """
    known = labels.filter(~is_held_out(id_col)).groupBy(id_col).agg(
        F.min(label_col).alias("__label"), F.max(label_col).alias("__other")
    ).filter("__label = __other").select(F.col(id_col).alias("__id"), "__label")
    sample = known.orderBy(F.xxhash64("__id"), "__id").limit(max_rows)
    rows = docs.select(id_col, text_col).join(F.broadcast(sample), F.col(id_col) == F.col("__id")).select(
        F.col("__id").alias("id"), text_measures(text_col).alias("measures"), F.col("__label").cast("double").alias("y"))
    table = rows.toArrow().sort_by("id")
    x = features_of(table.column("measures").combine_chunks())
    return fit(x, table.column("y").to_numpy())


def scorer(model: AdditiveModel) -> Callable[[Column | str], Column]:
    """Column function giving the model's score of a text."""

    @F.arrow_udf("double")
    def score(measures: pa.Array) -> pa.Array:
        return pa.array(model.score(features_of(measures)))

    return lambda text: score(text_measures(text))


def score_documents(docs: DataFrame, labels: DataFrame, label_col: str = "quality", id_col: str = "doc_id",
                    text_col: str = "text", threshold: float = THRESHOLD, **options: int) -> DataFrame:
    """``docs`` with ``held_out``, ``score`` (0 to 1) and ``predicted`` (1 if the score reaches ``threshold``).

    These replace columns of the same names. Only the text is scored: equal
    texts get equal scores, and null texts count as empty ones. Repeated rows
    are scored each.
    """
    model = train(docs, labels, label_col, id_col, text_col, **options)
    return (docs.withColumn("held_out", F.coalesce(is_held_out(id_col), F.lit(False)))
            .withColumn("score", scorer(model)(text_col))
            .withColumn("predicted", (F.col("score") >= threshold).cast("int")))
