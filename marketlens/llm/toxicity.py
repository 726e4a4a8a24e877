"""Toxicity scores from a factorization machine over hashed terms.

A text is the set of its hashed words. Besides a weight, each known word has a
short vector, and the product of two words' vectors weighs the pair, so words
that are toxic only together are learned as such, which a sum of single
weights can't express.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from marketlens.llm.text import id_fold, output

STEM = 5
WORD = re.compile(r"[^\W\d_]+")


@dataclass(frozen=True)
class FactorizationMachine:
    """``terms``: known word hashes in order; ``weights`` and ``factors``: one
    entry and one row per term."""

    terms: np.ndarray
    bias: float
    weights: np.ndarray
    factors: np.ndarray

    def margin(self, hashes: np.ndarray) -> float:
        """Log-odds of a text given its distinct word hashes."""
        at = np.minimum(np.searchsorted(self.terms, hashes), len(self.terms) - 1)
        known = at[self.terms[at] == hashes]
        rows = self.factors[known]
        pairs = np.square(rows.sum(axis=0)).sum() - np.square(rows).sum()
        return float(self.bias + self.weights[known].sum() + pairs / 2)


def term_hashes(text: str | None) -> np.ndarray:
    """Hashes of the distinct lower-case words of a text, and of the beginnings
    of its longer words, which inflected forms share."""
    words = set(WORD.findall((text or "").lower()))
    words |= {w[:STEM] + "-" for w in words if len(w) > STEM}
    return np.fromiter(map(xxh64_intdigest, words), np.uint64, len(words))


def telling_terms(texts: list[np.ndarray], toxic: np.ndarray, common: float, chi_square: float) -> np.ndarray:
    """Words in at least the part ``common`` of the texts, whose weights are well
    founded, and rarer ones that stand in toxic texts clearly more or less often
    than chance has it."""
    every = np.concatenate([*texts, np.zeros(0, np.uint64)])
    terms, place = np.unique(every, return_inverse=True)
    held = np.bincount(place, minlength=len(terms))
    hits = np.bincount(place, np.repeat(toxic, [len(t) for t in texts]), len(terms))
    share = np.clip(toxic.mean() if len(toxic) else 0.5, 1e-3, 1 - 1e-3)
    surprise = (hits - held * share) ** 2 / (held * share * (1 - share))
    return terms[(held >= max(2, common * len(texts))) | (held >= 3) & (surprise >= chi_square)]


def column_sums(rows: np.ndarray, group: np.ndarray, groups: int) -> np.ndarray:
    return np.stack([np.bincount(group, column, groups) for column in rows.T], axis=1)


def train(texts: list[np.ndarray], toxic: np.ndarray, rank: int = 4, common: float = 0.02, chi_square: float = 15.0,
          epochs: int = 15, rate: float = 0.1, decay: float = 1e-3, seed: int = 3) -> FactorizationMachine:
    """Fit by AdaGrad on the logistic loss, in batches of whole texts, over the
    words that :func:`telling_terms` picks."""
    rng = np.random.default_rng(seed)
    terms = telling_terms(texts, toxic, common, chi_square)
    share = float(np.clip(toxic.mean() if len(toxic) else 0.5, 1e-3, 1 - 1e-3))
    bias = np.log(share / (1 - share))
    if not len(terms):
        return FactorizationMachine(np.zeros(1, np.uint64), bias, np.zeros(1), np.zeros((1, rank)))
    found = [np.searchsorted(terms, t[np.isin(t, terms)]) for t in texts]
    weights, factors = np.zeros(len(terms)), rng.normal(0, 0.01, (len(terms), rank))
    seen_w, seen_f = np.full(len(terms), 1e-2), np.full((len(terms), rank), 1e-2)
    for _ in range(epochs):
        order = rng.permutation(len(texts))
        for start in range(0, len(order), 64):
            batch = [found[i] for i in order[start:start + 64]]
            index = np.concatenate(batch)
            owner = np.repeat(np.arange(len(batch)), [len(b) for b in batch])
            rows = factors[index]
            sums = column_sums(rows, owner, len(batch))
            own = np.bincount(owner, np.square(rows).sum(axis=1), len(batch))
            margin = bias + np.bincount(owner, weights[index], len(batch)) + (np.square(sums).sum(axis=1) - own) / 2
            error = 1 / (1 + np.exp(-np.clip(margin, -30, 30))) - toxic[order[start:start + 64]]
            used, place = np.unique(index, return_inverse=True)
            slope_w = np.bincount(place, error[owner], len(used)) + decay * weights[used]
            slope_f = column_sums(error[owner, None] * (sums[owner] - rows), place, len(used)) + decay * factors[used]
            seen_w[used] += slope_w ** 2
            seen_f[used] += slope_f ** 2
            weights[used] -= rate * slope_w / np.sqrt(seen_w[used])
            factors[used] -= rate / 4 * slope_f / np.sqrt(seen_f[used])
            bias -= rate / 10 * error.mean()
    return FactorizationMachine(terms, float(bias), weights, factors)


def fit(docs: DataFrame, labels: DataFrame, max_rows: int = 16_000) -> FactorizationMachine:
    """Learn from the ``text`` of ``docs`` and the ``toxic`` of ``labels`` with the
    same ``doc_id``. About ``max_rows`` labelled documents at most, chosen by a
    hash of the id and half of them toxic if there are enough, are used. Rows
    without a label or id are left out."""
    known = labels.filter(F.col("toxic").isin(0, 1) & F.col("doc_id").isNotNull()).select("doc_id", "toxic").distinct()
    count = {r["toxic"]: r["count"] for r in known.groupBy("toxic").count().collect()}
    room = F.lit(0.0)
    for toxic, n in count.items():
        room = F.when(F.col("toxic") == toxic, min(1.0, max_rows / 2 / n)).otherwise(room)
    draw = F.pmod(F.xxhash64(F.lit("fit"), "doc_id"), F.lit(1 << 30)) / float(1 << 30)
    sample = known.filter(draw < room).limit(2 * max_rows)

    def terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        schema = pa.schema([("toxic", pa.int32()), ("terms", pa.binary())])
        for batch in batches:
            yield output({"toxic": batch["toxic"].cast(pa.int32()),
                          "terms": [term_hashes(t.as_py()).tobytes() for t in batch["text"]]}, schema)

    rows = (docs.select("doc_id", "text").join(F.broadcast(sample), "doc_id").select("toxic", "text")
            .mapInArrow(terms, "toxic int, terms binary").toArrow())
    return train([np.frombuffer(t.as_py(), np.uint64) for t in rows["terms"]], rows["toxic"].to_numpy().astype(float))


def score_toxicity(docs: DataFrame, model: FactorizationMachine) -> DataFrame:
    """Add ``score``, the probability that a text is toxic, and ``predicted``, 1
    from a score of one half on.

    Uses nothing but ``text``; other columns pass through, and one that has the
    name of an added column is replaced. Null and empty texts get the score of a
    text without known words, repeated rows equal scores.
    """
    own = docs.drop(*[c for c in docs.columns if c.lower() in ("score", "predicted")])
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def judge(series: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in series:
            margins = np.array([shared.value.margin(term_hashes(t.as_py())) for t in texts])
            yield pa.array(1 / (1 + np.exp(-np.clip(margins, -30, 30))), pa.float64())

    scored = own.withColumn("score", F.arrow_udf(judge, "double")(F.col("text")))
    return scored.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))


def document_toxicity(docs: DataFrame, labels: DataFrame, folds: int = 5, held_out: int = 0) -> DataFrame:
    """Score every document with a model learned outside fold ``held_out`` of
    ``folds``: doc_id, held_out, score, predicted."""
    fold = id_fold("doc_id", folds)
    model = fit(docs.filter(fold != held_out), labels.filter(fold != held_out))
    return score_toxicity(docs.select("doc_id", "text", (fold == held_out).alias("held_out")), model).drop("text")
