"""Tests for atomic multi-table commits."""

import shutil

import pytest
from pyspark.sql import functions as F

from lowtide.sources import store as store_module
from lowtide.sources.store import Store, publish
from tests.comparing import to_sorted_rows


def test_writes_are_invisible_until_commit(spark, output):
    publish(spark, output, first=spark.range(1))
    store = Store(spark, output)
    store.overwrite("first", spark.range(2))
    store.append("second", spark.range(3))
    store.marks["day"] = "2025-06-20"

    before = Store(spark, output)
    assert (before.read("first").count(), "second" in before, before.marks) == (
        1,
        False,
        {},
    )
    store.commit()
    after = Store(spark, output)
    assert (after.read("first").count(), after.read("second").count(), after.marks) == (
        2,
        3,
        {"day": "2025-06-20"},
    )
    assert before.read("first").count() == 1


def test_stale_writer_fails_on_commit_conflict(spark, output):
    stale_writer = Store(spark, output)
    stale_writer.overwrite("numbers", spark.range(1))
    publish(spark, output, numbers=spark.range(2))
    with pytest.raises(FileExistsError):
        stale_writer.commit()
    assert Store(spark, output).read("numbers").count() == 2


def test_failed_table_write_aborts_entire_publish(spark, output):
    failing_df = spark.range(1).filter(F.raise_error("broken on purpose").isNull())
    with pytest.raises(Exception, match="broken on purpose"):
        publish(spark, output, good=spark.range(1), bad=failing_df)
    assert "good" not in Store(spark, output)


def test_old_versions_are_retained_and_listed_and_store_is_relocatable(
    spark, output, tmp_path
):
    old_folders = publish(spark, output, numbers=spark.range(1)).folders("numbers")
    assert (
        publish(spark, output, numbers=spark.range(2)).unused_folders("numbers")
        == old_folders
    )
    copied_df = Store(spark, str(shutil.copytree(output, tmp_path / "copy"))).read(
        "numbers"
    )
    assert copied_df.count() == 2 and all(
        "/copy/" in path for path in copied_df.inputFiles()
    )


@pytest.mark.parametrize(
    ("first_load", "keeps_first_folder"), [(20_000, True), (1, False)]
)
def test_small_writes_are_compacted_without_data_loss(
    spark, output, monkeypatch, first_load, keeps_first_folder
):
    monkeypatch.setattr(store_module, "MAX_FOLDERS", 3)
    store = Store(spark, output)
    written_rows = []
    first_folders = set()
    for step, (start, end) in enumerate(
        [(0, first_load), (0, 6), (4, 12), (0, 0), (5, 7), (1, 3)]
    ):
        batch_df = spark.range(start, end).select(F.lit(step).alias("step"), "id")
        store.upsert("newest", batch_df, ["id"])
        store.append("all", batch_df)
        written_rows += [(row_id, step) for row_id in range(start, end)]
        first_folders.add(store.folders("newest")[0])
        assert max(len(store.folders("newest")), len(store.folders("all"))) <= 3
    assert store.read("newest").columns == ["step", "id"]
    assert sorted(to_sorted_rows(store.read("newest"), "id", "step")) == sorted(
        dict(written_rows).items()
    )
    assert sorted(to_sorted_rows(store.read("all"), "id", "step")) == sorted(
        written_rows
    )
    assert (len(first_folders) == 1) == keeps_first_folder
