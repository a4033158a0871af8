"""Test the Merkle manifest against a pure-Python reference implementation."""

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from lowtide.llm import jobs
from lowtide.llm.manifest import (
    build_manifest,
    build_inclusion_proofs,
    verify_documents,
)
from tests.comparing import to_sorted_rows
from tests.llm.corpus import run_in_parallel_sessions
from tests.llm.plain_manifest import (
    build_document_table,
    compute_root_from_proof,
    leaf_of,
    compute_reference_proofs,
)

# The sizes fall on and around fan-out boundaries. The last two sources would sort in reverse order in UTF-16.
SOURCE_SIZES = {
    None: 2,
    "": 1,
    "a": 16,
    "B": 17,
    "hot": 300,
    "é": 256,
    "\uff5e": 257,
    "\U0001f642": 3,
}
EDGE_CASE_ROWS = [
    (None, "a", None, None, None),
    (None, "a", "", 0, ""),
    (-5, "B", "en", 1, "-"),
    (-5, "B", "en", 1, "tied"),
    *[(10**15, "hot", "en", 2, "repeated")] * 40,
    (-7, "long", "en", 3, "é🙂" * 500_000),
]
ROWS = [
    (row_index * 10 + source_index, source, "en", row_index, f"Text {row_index}")
    for source_index, (source, size) in enumerate(SOURCE_SIZES.items())
    for row_index in range(size)
]
CASES = {
    "usual": (ROWS, 16),
    "odd": (ROWS + EDGE_CASE_ROWS, 16),
    "binary": (ROWS[:40] + EDGE_CASE_ROWS[:6], 2),
    "one source": (ROWS[3:19], 3),
    "one row": (ROWS[:1], 16),
}
CONFLICTING_COLUMN_NAMES = [
    "tree",
    "hash",
    "leaf",
    "index",
    "run_no",
    "slot",
    "members",
    "proof",
    "root",
    "copy_no",
    "present",
]


def given(spark, rows):
    docs_df = spark.createDataFrame(build_document_table(rows)).repartition(5, "text")
    return docs_df.withColumns(dict.fromkeys(CONFLICTING_COLUMN_NAMES, F.lit("mine")))


@pytest.fixture(scope="module")
def proofs(spark):
    def make_task(rows, fan_out):
        def build_proofs(session):
            session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
            return build_inclusion_proofs(
                build_manifest(given(session, rows), fan_out=fan_out)
            ).toArrow()

        return build_proofs

    return run_in_parallel_sessions(
        spark,
        {
            name: make_task(*case)
            for name, case in (CASES | {"empty": ([], 16)}).items()
        },
    )


@pytest.mark.parametrize("name", CASES)
def test_leaves_roots_and_proofs_match_reference(proofs, name):
    assert sorted(to_sorted_rows(proofs[name].result()), key=repr) == sorted(
        compute_reference_proofs(*CASES[name]), key=repr
    )


def test_empty_table_has_no_proofs(proofs):
    assert proofs["empty"].result().shape == (0, 5)


def test_only_changed_and_unknown_rows_fail_verification(spark):
    rows = ROWS[:60] + EDGE_CASE_ROWS
    (first_id, *first_fields), (second_id, source, *second_fields) = rows[:2]
    # Cases: changed text, changed source, a character shifted across a field boundary, an unknown ID and a null ID.
    tampered_rows = [
        (first_id, *first_fields[:-1], "text 0"),
        (second_id, "a", *second_fields),
        (-5, "Be", "n", 1, "tied"),
        (999_999, "a", "en", 1, "new"),
        (None, "a", "en", 1, "new"),
    ]
    manifest = build_manifest(given(spark, rows))
    results = (
        verify_documents(given(spark, rows[2:] + tampered_rows), manifest)
        .toArrow()
        .to_pylist()
    )

    assert sorted(row["leaf"] for row in results if row["verified"]) == sorted(
        map(leaf_of, set(rows[2:]))
    )
    failed_by_id = {row["doc_id"]: row for row in results if not row["verified"]}
    assert len(results) == len(set(rows[2:])) + len(failed_by_id) and set(
        failed_by_id
    ) == {row[0] for row in tampered_rows}
    assert failed_by_id[first_id]["leaf"] == leaf_of(rows[0])
    assert failed_by_id[first_id]["folded_root"] == compute_root_from_proof(
        leaf_of(tampered_rows[0]), failed_by_id[first_id]["proof"]
    )
    assert failed_by_id[999_999]["root"] is failed_by_id[None]["folded_root"] is None
    assert verify_documents(given(spark, []), manifest).isEmpty()


def test_manifest_diff_reports_added_changed_and_removed_rows(spark, tmp_path, output):
    rows = ROWS[:30]
    path = tmp_path / "documents.parquet"
    pq.write_table(build_document_table(rows), path)
    roots_df = jobs.dataset_manifest(spark, str(tmp_path), output)
    assert set(to_sorted_rows(roots_df, "subroot", "root")) == {
        row[2:4] for row in compute_reference_proofs(rows)
    }

    pq.write_table(
        build_document_table(
            [(*rows[1][:-1], "other"), *rows[2:], (-1, "a", "en", 1, "new")]
        ),
        path,
    )
    diff_df = jobs.manifest_differences(spark, str(tmp_path), manifest=output)
    assert dict(to_sorted_rows(diff_df)) == {
        rows[0][0]: "removed",
        rows[1][0]: "changed",
        -1: "added",
    }
