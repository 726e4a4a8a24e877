"""Ranked search against scoring every document for every item."""

from __future__ import annotations

import math
import random
import re
from collections import Counter

import pytest

from marketlens.llm import search

COLUMNS = "doc_id long, text string, item int, key string, score string, rank int"


def terms(text):
    lower = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")
    return re.findall("[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", lower)


def expected(docs, items, top):
    counts = [(doc_id, Counter(terms(text))) for doc_id, text, *_ in docs]
    filled = sum(bool(c) for _, c in counts)
    total = sum(c.total() for _, c in counts)
    found = set()
    for item_id, text in set(items):
        scores = []
        for doc_id, held in counts:
            score = 0
            for term in set(terms(text)) & set(held):
                df = sum(term in c for _, c in counts)
                m = 10 + 90 * held.total() * filled // total
                score += math.floor(1000 * math.log((2 * filled + 2) / (2 * df + 1))) * (
                    10 ** 9 * held[term] // (1000 * held[term] + 8 * m))
            if score:
                scores.append((-score, doc_id is None, doc_id))
        found |= {(item_id, rank, doc_id, -score) for rank, (score, _, doc_id) in enumerate(sorted(scores)[:top], 1)}
    return found


@pytest.fixture(scope="module")
def docs():
    draw = random.Random(9)
    names = ["".join(draw.choices("abcdeéÉXYZ09", k=draw.randint(1, 4))) for _ in range(300)]
    made = [(i, draw.choice([" ", "-", "\n"]).join(draw.choices(names, range(300, 0, -1), k=int(draw.paretovariate(0.8)) % 3000)))
            for i in range(400)]
    made += [(500, None), (501, ""), (502, "!?"), (503, names[0] * 5000), (504, f"{names[1]} " * 3000), (None, made[7][1]), *made[:9]]
    return [(*m, 1, "x", "y", 2) for m in made]


@pytest.mark.parametrize("block_items", [1000, 9])
def test_equals_scoring_everything(spark, docs, block_items):
    draw = random.Random(4)
    items = [(i, " ".join(draw.choices((docs[draw.randrange(400)][1] or "x").split(), k=12))) for i in range(30) if docs[i][1]]
    items += [(90, None), (91, "absent-word"), (92, docs[504 - 101][1]), items[0]]
    got = search.search(spark.createDataFrame(docs, COLUMNS), spark.createDataFrame(items, "item_id long, text string"),
                        top=7, block_items=block_items)
    assert {tuple(r) for r in got.collect()} == expected(docs, items, 7)


def test_empty_tables(spark, docs):
    items = spark.createDataFrame([(1, "a b")], "item_id long, text string")
    full, none = spark.createDataFrame(docs, COLUMNS), spark.createDataFrame([], COLUMNS)
    assert search.search(none, items).count() == 0
    assert search.search(full, items.limit(0)).count() == 0
