"""Test the jobs against their reference SQL, and the pipeline end to end."""

import random
import runpy
from functools import partial

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from tokenizers import Tokenizer

import corpus_pipeline
from lowtide.llm import jobs
from lowtide.llm.tables import Workspace
from lowtide.sources import files
from lowtide.sources.store import Store
from tests.comparing import assert_matches_reference_sql, to_sorted_rows
from tests.llm.corpus import (
    build_conversation_table,
    generate_words,
    run_in_parallel_sessions,
)

JOBS_WITH_REFERENCE_SQL = {
    "benchmark_contamination": jobs.benchmark_contamination,
    "repeated_passages": jobs.repeated_passages,
    "near_duplicate_groups": jobs.near_duplicate_groups,
    "named_licenses": lambda spark, data_dir: jobs.document_licenses(
        spark, data_dir
    ).drop("labels", "score"),
}


@pytest.fixture(scope="module")
def results(spark, sample_dir):
    def make_task(job):
        return lambda session: job(session, sample_dir("sf0.01")).toArrow()

    return run_in_parallel_sessions(
        spark, {name: make_task(job) for name, job in JOBS_WITH_REFERENCE_SQL.items()}
    )


@pytest.mark.parametrize("name", JOBS_WITH_REFERENCE_SQL)
def test_job_matches_reference_sql(results, sample_dir, name):
    assert_matches_reference_sql(results[name].result(), sample_dir("sf0.01"), name)


def test_pipeline_applies_every_stage(spark, tmp_path, output, tokenizer_file):
    rng = random.Random(9)
    article, other_article, question = (
        " ".join(generate_words(rng, 200)) for _ in range(3)
    )
    rewrapped = "\n".join(
        " ".join(article.split()[start : start + 50]) for start in range(0, 200, 50)
    )
    texts = {
        1: article,
        2: "12 34 56",  # No detectable language.
        3: article,  # Exact duplicate with no unique lines.
        4: rewrapped,  # Unique lines, but duplicate shingles.
        5: f"Here is the test: {question}",
        6: f"{other_article}\n{article}",  # Only the second line is removed.
        7: f"{article}\nw1 w22 w333",  # Line dedup leaves only a short fragment of this near duplicate.
    }
    rows = [
        dict(
            zip(corpus_pipeline.DOCUMENT_COLUMNS, (*row, "en", "made up", len(row[1])))
        )
        for row in texts.items()
    ]
    pq.write_table(pa.Table.from_pylist(rows), tmp_path / "documents.parquet")
    pq.write_table(
        pa.table({"item_id": [1], "text": [question]}), tmp_path / "benchmark.parquet"
    )

    expected_df = jobs.build_packing_manifest(
        spark.createDataFrame(
            [(1, article), (6, other_article)], "doc_id long, text string"
        )
    )
    runs = {
        output_dir: partial(
            corpus_pipeline.run, sf_dir=str(tmp_path), output=output_dir
        )
        for output_dir in (None, output)
    }
    assert [
        to_sorted_rows(run.result())
        for run in run_in_parallel_sessions(spark, runs).values()
    ] == [to_sorted_rows(expected_df)] * 2

    store = Store(spark, output)
    tokenizer = Tokenizer.from_file(tokenizer_file)
    cleaned_texts = dict(to_sorted_rows(store.read("documents"), "doc_id", "text"))
    [(sequence,)] = to_sorted_rows(store.read("sequences"), "input_ids")
    assert cleaned_texts == {1: article, 6: other_article}
    for doc_id, offset, length in to_sorted_rows(
        store.read("pieces"), "doc_id", "offset", "length"
    ):
        assert sequence[offset:][:length] == [
            *tokenizer.encode(cleaned_texts[doc_id], add_special_tokens=False).ids,
            1,
        ]


def test_repaired_conversations_can_be_formatted(spark, tmp_path, output):
    # These chat turns are synthetic test data.
    turns = [
        (1, 0, "user", "Hi!"),
        (1, 1, "user", "Hi!"),
        (1, 5, "user", "Hello."),
        (2, 0, "user", " "),
    ]
    pq.write_table(build_conversation_table(turns), tmp_path / "conversations.parquet")
    jobs.repaired_conversations(spark, str(tmp_path), output).write.parquet(
        f"{output}/conversations.parquet"
    )
    assert to_sorted_rows(Store(spark, output).read("edits"), "conv_id", "edit") == [
        (1, "D"),
        (1, "K"),
        (1, "R"),
        (2, "D"),
    ]
    formatted_df = jobs.formatted_conversations(spark, output)
    assert to_sorted_rows(formatted_df, "conv_id", "text") == [
        (1, "[INST]Hi![/INST][ANSWER]Hello.</s>")
    ]


def test_workspace_deletes_temp_tables_but_keeps_result(spark):
    with Workspace(spark) as workspace:
        temp_df = workspace.table(spark.range(3))
        result_df = workspace.result(temp_df)
        paths = temp_df.inputFiles()
    assert (
        result_df.count() == 3
        and paths
        and not any(files.exists(spark, path) for path in paths)
    )


def test_cli_runs_job(spark, sample_dir, output, monkeypatch):
    monkeypatch.setattr("lowtide.cli.build_session", lambda name: spark)
    options = [
        "--data-dir",
        sample_dir("sf0.001"),
        "--output",
        output,
        "--samples",
        "16",
    ]
    monkeypatch.setattr("sys.argv", ["lowtide.llm", "document_fingerprints", *options])
    runpy.run_module("lowtide.llm", run_name="__main__")
    assert {
        len(fingerprint)
        for _, fingerprint in to_sorted_rows(
            Store(spark, output).read("document_fingerprints")
        )
    } == {64}
