"""Collocations against a count of every phrase of the texts."""

from __future__ import annotations

import random
import re
from collections import Counter
from types import SimpleNamespace

import numpy as np
import pyarrow as pa
import pytest

from marketlens.llm import collocations

COLUMNS = "doc_id long, text string, lang string, n int, phrase string, state int"


def expected(rows, least, covered, top):
    counts, totals = {}, Counter()
    for _, text, lang, *_ in rows:
        lower = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")
        found = counts.setdefault(lang or "und", Counter())
        for piece in re.split("[.,;:!?\x0a-\x0d]", lower):
            words = re.findall("[^\x20\x09]+", piece)
            totals[lang or "und"] += len(words)
            found.update(tuple(words[i:i + k]) for k in range(1, 5) for i in range(len(words) - k + 1))
    result = set()
    for lang, found in counts.items():
        kept = []
        for phrase, a in found.items():
            if len(phrase) < 2 or a < least:
                continue
            if any(100 * n >= covered * a for other, n in found.items() if n >= least and len(phrase) < len(other)
                   and any(other[i:i + len(phrase)] == phrase for i in range(len(other)))):
                continue
            score, cut = min((2_000_000 * a // (found[phrase[:k]] + found[phrase[k:]]), k) for k in range(1, len(phrase)))
            kept.append((-score, -a, " ".join(phrase).encode(), found[phrase[:cut]], found[phrase[cut:]]))
        result |= {(lang, rank, phrase.decode(), -a, left, right, totals[lang], -score)
                   for rank, (score, a, phrase, left, right) in enumerate(sorted(kept)[:top], 1)}
    return result


@pytest.fixture(scope="module")
def rows():
    draw = random.Random(5)
    made = []
    for i in range(300):
        words = draw.choices(["New", "york", "city", "hall", "ist", "ÉTÉ", "a", "b c", "x-y", "\x00"], range(10, 0, -1), k=draw.randint(0, 30))
        text = "".join(w + draw.choice([" ", " ", " ", "  ", "\t", ", ", "\n", "."]) for w in words)
        made.append((i, text, draw.choice(["en", "en", "de", None]), 0, "x", 1))
    return [*made, (1, None, "en", 0, "x", 1), (None, "", "fr", 0, "x", 1), (3, " .\n", None, 0, "x", 1), *made[:20]]


@pytest.mark.parametrize("known", [1_000_000, 12, 5, 0])
def test_equals_a_count_of_all_phrases(spark, rows, known):
    docs = spark.createDataFrame(rows, COLUMNS)
    got = collocations.collocations(docs, least=6, covered=50, top=40, known=known)
    assert {tuple(r) for r in got.collect()} == expected(rows, 6, 50, 40)


def test_no_documents(spark):
    assert collocations.collocations(spark.createDataFrame([], COLUMNS)).count() == 0


def test_trie_reaches_exactly_its_phrases():
    draw = np.random.default_rng(3)
    trie = collocations.Trie(502)
    pairs = np.unique(draw.integers(2, 502, (4000, 2)) // [1, draw.integers(1, 9)] + [0, 2], axis=0).astype(np.int32)
    pairs = pairs[pairs[:, 1] < 502]
    states = trie.extend(pairs[:, 0], pairs[:, 1])
    assert len(set(states.tolist())) == len(pairs) and states.min() >= 502
    every = np.array([(a, b) for a in range(502) for b in range(502)], np.int32)
    reached = trie.step(trie.step(np.zeros(len(every), np.int32), every[:, 0]), every[:, 1])
    known = dict(zip(map(tuple, pairs.tolist()), states.tolist()))
    assert reached.tolist() == [known.get((a, b), collocations.OTHER) for a, b in every.tolist()]


def test_spells_only_phrases_of_frequent_words(spark):
    common = collocations.Marks.of_words(spark.createDataFrame([("new",), ("york",)], "phrase string"), 2)
    numbers = collocations.Numbers(["en"], ["new"])
    count = collocations._count_others(SimpleNamespace(value=numbers), SimpleNamespace(value=common), 2)
    text = pa.RecordBatch.from_pydict({"lang": ["en"], "text": [b"a new york zebra york new new york"]})
    assert [(r["phrase"], r["n"]) for b in count(iter([text])) for r in b.to_pylist()] == [("new york", 2), ("york new", 1)]


def test_marks_hold_their_phrases_and_few_others(spark):
    draw = np.random.default_rng(4)
    words = draw.integers(2, 1 << 31, 20_003).astype(np.int32)
    first, second = collocations._pack(words, np.arange(0, 20_000, 2), 3)
    packed = spark.createDataFrame(list(zip(first.tolist(), second.tolist())), "first long, second long")
    found = collocations.Marks.of_phrases(packed, 10_000).holds(words[:20_002], 3)
    assert found[::2].all() and found[1::2].mean() < 0.1
