"""Language identification by nearest centroids.

Each text becomes a normalised TF-IDF vector of hashed character trigrams.
Every language is represented by several centroids, found by spherical
k-means, and a text takes the language of the centroid with the highest
cosine. Texts without a letter are rejected, and so are texts further from
every centroid than nearly all labelled texts of their length are from those of
their own language.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketlens.llm.text import id_fold, output, slices

DIMENSIONS = 4096
UNDETERMINED = "und"
#: Lengths in characters for which the least similarity is learned, and the part
#: of the labelled texts that may lie under it.
LENGTHS = (8, 16, 32, 64, 128, 256, 512, 1024)
UNLIKE = 0.01
LETTER = re.compile(r"[^\W\d_]")

#: ASCII letters stay, other ASCII bytes become spaces; bytes of other
#: scripts and of accented letters stay as they are.
_FOLD = bytes(b if b >= 128 or chr(b).isalpha() else 32 for b in range(256))


@dataclass(frozen=True)
class LanguageModel:
    """``centroids``: one unit row per centroid; ``labels``: its language;
    ``idf``: weight of each hashed trigram; ``limits``: least cosine of a known
    language for texts of each of ``LENGTHS``."""

    centroids: np.ndarray
    labels: list[str]
    idf: np.ndarray
    limits: np.ndarray

    def least(self, counts: np.ndarray) -> np.ndarray:
        """The least cosine for each row of trigram counts, by its length."""
        return np.interp(np.log(np.maximum(counts.sum(axis=1), 1)), np.log([1, *LENGTHS]), [0, *self.limits])


def trigram_counts(text: str | None) -> np.ndarray:
    """Counts of the hashed byte trigrams of the lower-cased letters."""
    folded = b" ".join((text or "").lower().encode("utf-8", "replace").translate(_FOLD).split())
    codes = np.frombuffer(b" " + folded + b" ", np.uint8).astype(np.uint32)
    if len(codes) < 3:
        return np.zeros(DIMENSIONS, np.float32)
    mixed = (codes[:-2] * 65599 + codes[1:-1]) * 65599 + codes[2:]
    return np.bincount((mixed * np.uint32(2654435769)) >> np.uint32(20), minlength=DIMENSIONS).astype(np.float32)


def weighted(counts: np.ndarray, idf: np.ndarray) -> np.ndarray:
    """Unit rows of damped counts times ``idf``; a row without trigrams stays zero."""
    rows = np.log1p(counts) * idf
    return rows / np.maximum(np.linalg.norm(rows, axis=1, keepdims=True), 1e-12)


def cluster(rows: np.ndarray, k: int, rounds: int = 12, seed: int = 7) -> np.ndarray:
    """Spherical k-means: unit centroids of unit ``rows``."""
    k = min(k, len(rows))
    centres = rows[np.random.default_rng(seed).choice(len(rows), k, replace=False)]
    for _ in range(rounds):
        nearest = (rows @ centres.T).argmax(axis=1)
        sums = np.stack([rows[nearest == c].sum(axis=0) if (nearest == c).any() else centres[c] for c in range(k)])
        centres = sums / np.maximum(np.linalg.norm(sums, axis=1, keepdims=True), 1e-12)
    return centres


def language_centroids(vectors: np.ndarray, langs: np.ndarray, idf: np.ndarray, k: int) -> tuple[np.ndarray, list[str]]:
    """Up to ``k`` centroids of each language, and their languages."""
    centres, labels = [], []
    for lang in sorted(set(langs.tolist())):
        found = cluster(weighted(vectors[langs == lang].astype(np.float32), idf), k)
        centres.append(found)
        labels += [lang] * len(found)
    return np.concatenate(centres).astype(np.float32), labels


def learn_limits(starts: list[str], vectors: np.ndarray, langs: np.ndarray, idf: np.ndarray, k: int) -> np.ndarray:
    """The cosine to their own language that all but ``UNLIKE`` of the texts
    reach when cut to each of ``LENGTHS``. Every second text of a language is
    judged by centroids of the others, as texts resemble centroids they are part of."""
    judged = np.zeros(len(langs), bool)
    for lang in set(langs.tolist()):
        judged[np.flatnonzero(langs == lang)[1::2]] = True
    limits = np.zeros(len(LENGTHS))
    centres, labels = language_centroids(vectors[~judged], langs[~judged], idf, k)
    for i, length in enumerate(LENGTHS):
        rows = [r for r in np.flatnonzero(judged) if len(starts[r]) >= length and LETTER.search(starts[r][:length])]
        own = [(weighted(trigram_counts(starts[r][:length])[None], idf) @ centres.T)[0, np.array(labels) == langs[r]].max()
               for r in rows]
        limits[i] = np.quantile(own, UNLIKE, method="lower") if own else limits[i - 1] if i else 0
    return limits


def fit(labelled: DataFrame, max_rows: int = 6000, centroids: int = 4) -> LanguageModel:
    """Learn centroids from the columns ``doc_id``, ``text`` and ``lang``.

    At most about ``max_rows`` documents, spread evenly over the languages and
    chosen by a hash of the id, are used; rows without a language are left
    out. With no labelled row the model rejects every text.
    """
    known = labelled.filter(F.col("lang").isNotNull()).select("doc_id", "text", "lang")
    counts = {r["lang"]: r["count"] for r in known.groupBy("lang").count().collect()}
    if not counts:
        return LanguageModel(np.zeros((0, DIMENSIONS), np.float32), [], np.ones(DIMENSIONS, np.float32),
                             np.zeros(len(LENGTHS)))
    share = F.lit(0.0)
    for lang, count in counts.items():
        share = F.when(F.col("lang") == lang, min(1.0, max_rows / len(counts) / count)).otherwise(share)
    draw = F.pmod(F.xxhash64(F.lit("fit"), "doc_id"), F.lit(1 << 30)) / float(1 << 30)
    schema = pa.schema([("lang", pa.string()), ("start", pa.string()), ("counts", pa.binary())])

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches, 512):
            vectors = [np.minimum(trigram_counts(t.as_py()), 65504).astype(np.float16).tobytes() for t in part["text"]]
            starts = [(t.as_py() or "")[:LENGTHS[-1]] for t in part["text"]]
            yield output({"lang": part["lang"], "start": starts, "counts": vectors}, schema)

    rows = (known.filter(draw < share).select("text", "lang").limit(2 * max_rows)
            .mapInArrow(count, "lang string, start string, counts binary").toArrow())
    vectors = np.frombuffer(b"".join(rows["counts"].to_pylist()), np.float16).reshape(-1, DIMENSIONS)
    langs = np.array(rows["lang"].to_pylist())
    idf = np.log((1 + len(vectors)) / (1 + np.count_nonzero(vectors, axis=0))).astype(np.float32) + 1
    limits = learn_limits(rows["start"].to_pylist(), vectors, langs, idf, centroids)
    return LanguageModel(*language_centroids(vectors, langs, idf, centroids), idf, limits)


def identify(docs: DataFrame, model: LanguageModel, min_similarity: float = 0.05) -> DataFrame:
    """Add ``lang_pred``, ``score`` (cosine to the nearest centroid, 0 to 1) and
    ``rejected`` to ``docs``.

    A null text and a text without a letter get ``und`` and a score of 0, and
    are rejected; so are texts whose best cosine is under ``min_similarity`` or
    under the model's limit for their length, which keep their nearest language. All other columns pass through; where
    one has the name of an added column, it is replaced. Repeated rows get
    equal results, ties go to the language first in order.
    """
    added = ("lang_pred", "score", "rejected")
    passed = docs.drop(*[c for c in docs.columns if c.lower() in added])
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def nearest(series: Iterator[pa.Array]) -> Iterator[pa.Array]:
        known = shared.value
        for texts in series:
            out = []
            for start in range(0, len(texts), 512):
                part = [t.as_py() for t in texts[start:start + 512]]
                counts = np.stack([trigram_counts(t) for t in part])
                rows, least = weighted(counts, known.idf), known.least(counts)
                cosines = rows @ known.centroids.T if known.labels else np.zeros((len(part), 1), np.float32)
                for text, best, cosine, limit in zip(part, cosines.argmax(axis=1), cosines.max(axis=1), least):
                    if not text or not known.labels or not LETTER.search(text):
                        out.append({"lang": UNDETERMINED, "score": 0.0, "unlike": True})
                    else:
                        out.append({"lang": known.labels[best], "score": float(min(1.0, max(0.0, cosine))),
                                    "unlike": bool(cosine < limit)})
            yield pa.array(out, pa.struct([("lang", pa.string()), ("score", pa.float64()), ("unlike", pa.bool_())]))

    predict = F.arrow_udf(nearest, "lang string, score double, unlike boolean")
    found = passed.withColumn("_found", predict(F.col("text")))
    return found.select(*passed.columns, F.col("_found.lang").alias("lang_pred"), F.col("_found.score").alias("score"),
                        (F.col("_found.unlike") | (F.col("_found.score") < min_similarity))
                        .alias("rejected"))


def drop_unknown_languages(docs: DataFrame, model: LanguageModel, **options) -> DataFrame:
    """The rows of ``docs`` that :func:`identify` doesn't reject, with all columns
    as they are, whatever their names."""
    whole = docs.select(F.struct(*docs.columns).alias("document"), "text")
    return identify(whole, model, **options).filter("NOT rejected").select("document.*")


def document_languages(docs: DataFrame, folds: int = 5, held_out: int = 0) -> DataFrame:
    """The language of every document, learned from the labels outside fold
    ``held_out`` of ``folds``: doc_id, held_out, lang_pred, score, rejected."""
    fold = id_fold("doc_id", folds)
    model = fit(docs.filter(fold != held_out))
    return identify(docs.select("doc_id", "text", (fold == held_out).alias("held_out")), model).drop("text")
