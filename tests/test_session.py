"""Intermediate tables: stored once, never reused by a later run, deletable."""

from __future__ import annotations

from pathlib import Path

from marketlens.session import checkpoint_dir, discard, materialize, release_materialized


def stored_folders(spark) -> set[str]:
    return {p.name for p in Path(checkpoint_dir(spark).removeprefix("file:")).glob("marketlens-*")}


def test_stored_rows_survive_a_changed_source(spark, scratch_dir):
    path = f"{scratch_dir}/changing"
    spark.range(10).write.mode("overwrite").parquet(path)
    before = materialize(spark.read.parquet(path))
    spark.range(3).write.mode("overwrite").parquet(path)
    assert before.count() == 10
    assert materialize(spark.read.parquet(path)).count() == 3


def test_release_deletes_the_folders(spark):
    release_materialized(spark)
    known = stored_folders(spark)
    materialize(spark.range(5))
    assert len(stored_folders(spark) - known) == 1
    assert release_materialized(spark) == 1
    assert stored_folders(spark) == known


def test_discard_deletes_one_table(spark):
    first, second = materialize(spark.range(5)), materialize(spark.range(7))
    known = stored_folders(spark)
    discard(first)
    assert len(known - stored_folders(spark)) == 1
    assert second.count() == 7
