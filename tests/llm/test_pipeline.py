"""Every stage of the corpus pipeline on made-up documents with odd rows and
with columns named like those that the operators use inside."""

from __future__ import annotations

import random

import pytest

import corpus_pipeline

COLUMNS = "doc_id long, text string, lang string, source string, score string, rejected int, _sha256 string, _row int, document string"
ENGLISH = "the people of town said that it was good day for all them and we will go home with our friends today".split()
GERMAN = "die leute in der stadt sagten dass es ein guter tag für alle war und wir gehen heute mit unseren freunden".split()
ITEM = "which of these seventeen planets has rings made of nothing but frozen tea leaves"


def prose(seed: int, words: list[str], count: int = 80) -> str:
    return " ".join(random.Random(seed).choices(words, k=count))


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(i, prose(i, ENGLISH if i % 2 else GERMAN), "en" if i % 2 else "de", "ab"[i % 3 > 0]) for i in range(60)]
    one = rows[10][1]
    rows += [(100, one.replace(" ", "  "), "de", "a"), (101, f"{one} ende", "de", "a"), (102, None, "en", "a"), (103, "", None, None),
             (104, f"{prose(104, ENGLISH)} {ITEM} {prose(105, ENGLISH)}", "en", None),
             (105, f"{prose(106, ENGLISH)} new york {prose(107, ENGLISH)}", "en", "b"), (None, prose(108, GERMAN), "de", "b"),
             (106, "123 456 !!", "en", "a"), rows[20]]
    return spark.createDataFrame([(*r, f"mine {r[0]}", 7, "own", 8, "kept") for r in rows], COLUMNS)


@pytest.fixture(scope="module")
def folder(spark, scratch_dir):
    items = spark.createDataFrame([(1, ITEM), (2, "new york"), (3, None)], "item_id long, text string")
    items.write.parquet(f"{scratch_dir}/pipeline/benchmark.parquet")
    return f"{scratch_dir}/pipeline"


def test_stages_drop_what_they_should_and_change_nothing_else(spark, docs, folder):
    dropped = {"language": {102, 103, 106}, "exact copies": {100}, "near copies": {101}, "benchmark": {104}}
    left = docs
    for name, stage in corpus_pipeline.STAGES:
        before = left.collect()
        left = stage(spark, left, folder)
        after = left.collect()
        assert left.columns == docs.columns and set(after) <= set(before), name
        if name in dropped:
            assert {r["doc_id"] for r in before} - {r["doc_id"] for r in after} == dropped[name], name
            assert len(after) == len(before) - len(dropped[name]) - (name == "exact copies"), name
        left = spark.createDataFrame(after, docs.schema)
    assert left.count() > 66


@pytest.mark.parametrize("name, stage", corpus_pipeline.STAGES)
def test_stages_take_an_empty_table(spark, docs, folder, name, stage):
    got = stage(spark, spark.createDataFrame([], docs.schema), folder)
    assert got.columns == docs.columns and got.count() == 0
