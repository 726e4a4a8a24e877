"""The similarity join against a comparison of all pairs."""

from __future__ import annotations

import random
import re

import pytest

from marketlens.llm import similar_sets

COLUMNS = "doc_id long, text string, size int, node string, _row int, key string"


def expected(docs, length, percent):
    sets = []
    for _, text, *_ in docs:
        words = re.findall("[^\x20\x09-\x0D]+", "".join(c.lower() if "A" <= c <= "Z" else c for c in text or ""))
        sets.append({tuple(words[i:i + length]) for i in range(max(1, len(words) - length + 1))} if words else set())
    root = list(range(len(docs)))

    def find(i):
        while root[i] != i:
            i = root[i]
        return i

    for i, a in enumerate(sets):
        for j in range(i):
            shared = len(a & sets[j])
            if shared and 100 * shared >= percent * len(a | sets[j]):
                root[find(i)] = find(j)
    least = {}
    for i, row in enumerate(docs):
        least.setdefault(find(i), []).append(row[0])
    names = [min((d for d in least[find(i)] if d is not None), default=None) for i in range(len(docs))]
    return sorted(((row[0], len(s), name) for row, s, name in zip(docs, sets, names)), key=repr)


@pytest.fixture(scope="module")
def docs():
    draw = random.Random(8)
    names = ["".join(draw.choices("abcdefgé", k=4)) for _ in range(500)]
    made = []
    for _ in range(25):
        base = draw.choices(names, k=draw.choice([1, 2, 3, 12, 40, 90, 300]))
        for _ in range(draw.choice([1, 3, 20])):
            copy = list(base)
            for _ in range(draw.choice([0, 0, 1, 1, 2, 3, 5])):
                copy[draw.randrange(len(copy))] = draw.choice(names)
            made.append(" ".join(copy[:len(copy) - draw.choice([0, 0, 0, 1, 4]) or 1]))
    draw.shuffle(made)
    rows = list(enumerate([*made, None, "", " \n", None, made[0].upper(), " ".join(names * 30), " ".join([*names * 30, "more"])]))
    return [(*r, 1, "x", 5, "k") for r in [*rows, (None, made[1]), (None, "alone in this"), rows[3], rows[3]]]


@pytest.mark.parametrize("length, percent, cell_rows", [(3, 90, 4096), (3, 90, 5), (2, 70, 4096), (5, 80, 16), (1, 100, 4096)])
def test_equals_comparing_all_pairs(spark, docs, length, percent, cell_rows):
    got = similar_sets.similar_documents(spark.createDataFrame(docs, COLUMNS), length, percent, cell_rows)
    assert sorted(map(tuple, got.collect()), key=repr) == expected(docs, length, percent)


def test_no_documents(spark):
    assert similar_sets.similar_documents(spark.createDataFrame([], COLUMNS)).count() == 0
