"""Remove long passages duplicated from earlier documents, using suffix automata built on reference shards.

Matching every document against every shard would be quadratic, so passages are first routed by anchor. A window's
anchor is the minimum hash of the shorter word n-grams it contains. Identical windows have identical anchors, so a
window can only be a duplicate if another document shares its anchor, and all its copies are routed to the shard of the
first document with that anchor. Hot anchors, such as those in boilerplate, are replaced by a hash of the whole window.

Anchors only generate candidates. Each shard's passages are compiled into an automaton, passages from later documents
are streamed through it, and matching statistics on the actual words determine what is removed.
"""

import math
import re
from collections.abc import Iterator
from functools import partial
from itertools import compress

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lowtide.llm import tasks
from lowtide.llm.suffix_automaton import SuffixAutomaton
from lowtide.llm.tables import (
    DOCUMENT_KEY,
    Workspace,
    hint_shuffle_hash,
    document_key_columns,
    join_group_stats,
    select_keyed_texts,
    total,
    join_findings,
)
from lowtide.llm.words import (
    EncodedWords,
    counts_to_group_ids,
    concat_ranges,
    run_start_mask,
)

ANCHOR_WORDS = 20
# Anchors with more occurrences than this are treated as hot keys.
MAX_ANCHOR_PLACES = 64
# Approximate number of words per automaton, and per slice that a task streams through it.
SHARD_WORDS = 50_000
SLICE_WORDS = 100_000
# Broadcast the automata up to this total size. Above it, each is shuffled only to the slices that need it.
MAX_BROADCAST_BYTES = 32 << 20

# Long documents are routed in segments of this many windows.
_SEGMENT_SIZE = 4096
_PASSAGE_KEY = [*DOCUMENT_KEY, "start"]
_WORD_AND_SPACE = re.compile(r"[^\x20\x09-\x0D]+[\x20\x09-\x0D]*")


def remove_repeated_spans(docs: DataFrame, min_words: int = 50) -> DataFrame:
    """Remove every span of at least ``min_words`` words that also occurs in a document with a smaller ``doc_id``.

    Words are split on ASCII whitespace and compared without normalization. Matching uses the original input rather
    than the deduplicated text, and repeats within one document are kept. Replaces ``text`` with the remaining text;
    each word is removed with its trailing whitespace. Adds ``n_words`` (the count before removal), ``n_removed`` and
    ``removed_spans`` (the zero-based ``start`` and the ``length`` of each maximal span, in words).

    Null or empty texts are unchanged and have zero words. Texts of any length are searched in full. Rows with the same
    id, identical or not, are not deduplicated against each other. Rows with a null id are excluded from matching and
    left unchanged. Input columns with the same names as the new columns are overwritten.
    """
    if min_words < 1:
        raise ValueError("min_words must be at least 1")
    with Workspace(docs.sparkSession) as workspace:
        full_texts = select_keyed_texts(docs).withColumn("start", F.lit(0))
        routed = _assign_passage_shards(
            full_texts, min_words, min(ANCHOR_WORDS, min_words), workspace
        )
        rerouted = _assign_passage_shards(
            routed.filter("home is null").select(*_PASSAGE_KEY, "text"),
            min_words,
            min_words,
            workspace,
        )
        matches = _find_repeated_spans(
            routed.filter("home is not null").union(rerouted), min_words, workspace
        )
        by_document = matches.groupBy(*DOCUMENT_KEY)
        spans = workspace.result(
            by_document.agg(F.collect_set(F.array("start", "end")).alias("spans"))
        )
    schema = "text string, n_words long, n_removed long, removed_spans array<struct<start: long, length: long>>"
    remove_spans = partial(
        tasks.per_text, _remove_spans, schema, F.col("text").cast("string")
    )
    return join_findings(
        docs,
        spans,
        document_key_columns(),
        lambda finding: remove_spans(finding["spans"]),
    )


def _assign_passage_shards(
    sources: DataFrame, min_words: int, anchor_words: int, workspace: Workspace
) -> DataFrame:
    """Return passages whose anchors occur in other documents, with a ``home`` shard key that is null for hot anchors.

    ``is_reference`` marks passages a later document may repeat; ``is_probe`` marks those that may repeat an earlier one.
    """
    find_runs = partial(
        _find_anchor_runs, min_words=min_words, anchor_words=anchor_words
    )
    key_schema = "doc_id long, checksum int, start int"
    runs = workspace.table(
        tasks.map_texts(
            sources, find_runs, f"{key_schema}, first int, last int, anchor long"
        )
    )
    anchor_stats = runs.groupBy("anchor").agg(
        F.min("doc_id").alias("earliest"),
        F.max("doc_id").alias("latest"),
        F.min(F.expr(f"(start + first) div {_SEGMENT_SIZE}")).alias("stretch"),
        F.count("*").alias("n_rows"),
    )
    shared_runs = join_group_stats(
        runs, workspace.table(anchor_stats.filter("earliest < latest")), ["anchor"]
    )

    shard_key = F.xxhash64("earliest", "stretch")
    is_reference = F.col("doc_id") == F.col("earliest")
    if anchor_words < min_words:
        shard_key = F.when(F.col("n_rows") <= MAX_ANCHOR_PLACES, shard_key)
        is_reference = F.col("doc_id") < F.col("latest")
    role_flags = is_reference.alias("is_reference"), (
        F.col("doc_id") > F.col("earliest")
    ).alias("is_probe")
    run = F.struct("first", "last", shard_key.alias("home"), *role_flags)
    routes = workspace.table(
        shared_runs.groupBy(*_PASSAGE_KEY).agg(
            F.sort_array(F.collect_set(run)).alias("runs")
        )
    )
    schema = f"{key_schema}, text string, n_words int, home long, is_reference boolean, is_probe boolean"
    build_passages = partial(_build_passages, min_words=min_words)
    return workspace.table(
        tasks.map_texts(
            sources.join(hint_shuffle_hash(routes), _PASSAGE_KEY),
            build_passages,
            schema,
        )
    )


def _find_anchor_runs(
    chunks: Iterator[pa.RecordBatch], min_words: int, anchor_words: int
) -> Iterator[tasks.Columns]:
    """Yield the ``first`` and ``last`` window index of each run of consecutive windows with the same ``anchor``."""
    for chunk in chunks:
        words = EncodedWords.of(chunk["text"])
        n_windows = np.maximum(words.counts - min_words + 1, 0)
        if not n_windows.any():
            continue
        min_hashes = words.run_hashes(
            np.arange(len(words.codes) - anchor_words + 1), anchor_words
        )
        covered, width = 1, min_words - anchor_words + 1
        while step := min(covered, width - covered):
            min_hashes = np.minimum(min_hashes[:-step], min_hashes[step:])
            covered = covered + step
        rows, windows = counts_to_group_ids(n_windows), concat_ranges(0, n_windows)
        anchors = min_hashes[words.bounds[rows] + windows]
        run_starts = np.flatnonzero(
            run_start_mask(anchors, rows, windows // _SEGMENT_SIZE)
        )
        run_ends = np.append(run_starts[1:], len(anchors)) - 1
        keys = {key: chunk[key].take(rows[run_starts]) for key in _PASSAGE_KEY}
        yield keys | {
            "first": windows[run_starts],
            "last": windows[run_ends],
            "anchor": anchors[run_starts],
        }


def _build_passages(
    chunks: Iterator[pa.RecordBatch], min_words: int
) -> Iterator[tasks.Columns]:
    """Merge adjacent runs with the same routing, so a duplicated document is shuffled as a single passage."""
    for chunk in chunks:
        runs, rows = chunk["runs"].flatten(), counts_to_group_ids(
            chunk["runs"].value_lengths().to_numpy()
        )
        first, last = runs.field("first").to_numpy(), runs.field("last").to_numpy()
        routing_cols = {
            name: runs.field(name) for name in ("home", "is_reference", "is_probe")
        }
        routing_codes = (
            col.cast(pa.int64()).fill_null(0).to_numpy()
            for col in routing_cols.values()
        )
        is_start = run_start_mask(rows, first // _SEGMENT_SIZE, *routing_codes)
        is_start[1:] |= first[1:] != last[:-1] + 1
        rows, first, end = (
            rows[is_start],
            first[is_start],
            last[np.roll(is_start, -1)] + min_words,
        )
        words = [text.split() for text in chunk["text"].cast(pa.binary()).to_pylist()]
        yield {
            **{key: chunk[key].take(rows) for key in DOCUMENT_KEY},
            **{name: col.filter(is_start) for name, col in routing_cols.items()},
            "start": chunk["start"].to_numpy()[rows] + first,
            "text": [
                b" ".join(words[row][start:stop])
                for row, start, stop in zip(rows, first, end)
            ],
            "n_words": end - first,
        }


def _find_repeated_spans(
    passages: DataFrame, min_words: int, workspace: Workspace
) -> DataFrame:
    """Return the ``start`` and ``end`` of the repeated spans that each shard's automaton finds in each document."""

    def build_automaton(references: pa.Table) -> tasks.Columns:
        words = (text.split(" ") for text in references["text"].to_pylist())
        automaton = SuffixAutomaton(
            zip(references["doc_id"].to_pylist(), words)
        ).to_bytes()
        return {
            "shard": references["shard"][:1],
            "automaton": [automaton],
            "n_bytes": [len(automaton)],
        }

    def match_probes(automaton: bytes, probes: list[dict]) -> Iterator[tuple]:
        matcher = SuffixAutomaton.from_bytes(automaton)
        for doc_id, checksum, offset, text in map(dict.values, probes):
            for start, end in matcher.maximal_spans(text.split(" "), doc_id, min_words):
                yield doc_id, checksum, offset + start, offset + end

    n_shards = max(
        1, math.ceil(total(passages.filter("is_reference"), "n_words") / SHARD_WORDS)
    )
    passages = passages.withColumn("shard", F.pmod("home", n_shards))
    references = (
        passages.filter("is_reference")
        .groupBy("shard", "text")
        .agg(F.min("doc_id").alias("doc_id"))
    )
    schema = "shard long, automaton binary, n_bytes long"
    automata = workspace.table(
        tasks.map_groups(references, "shard", build_automaton, schema)
    )

    probes = passages.filter("is_probe")
    n_slices = F.ceil(F.sum("n_words") / SLICE_WORDS).alias("n_slices")
    shard_stats = workspace.table(
        probes.groupBy("shard").agg(F.count("*").alias("n_rows"), n_slices)
    )
    sliced = join_group_stats(probes, shard_stats, ["shard"]).withColumn(
        "slice", F.pmod(F.xxhash64(*_PASSAGE_KEY), "n_slices")
    )
    slices = sliced.groupBy("shard", "slice").agg(
        F.collect_set(F.struct(*_PASSAGE_KEY, "text")).alias("probes")
    )
    if total(automata, "n_bytes") <= MAX_BROADCAST_BYTES:
        joined = slices.join(F.broadcast(automata), "shard")
    else:
        slice_ids = F.explode(
            F.sequence(F.lit(0).cast("long"), F.col("n_slices") - 1)
        ).alias("slice")
        joined = slices.join(
            automata.join(shard_stats, "shard").select("shard", "automaton", slice_ids),
            ["shard", "slice"],
        )
    return tasks.map_rows(
        joined.select("automaton", "probes"),
        match_probes,
        "doc_id long, checksum int, start int, end int",
    )


def _remove_spans(texts: pa.Array, spans: pa.Array) -> tasks.Columns:
    results = []
    for text, doc_spans in zip(texts.to_pylist(), spans.to_pylist()):
        if not doc_spans:
            results.append((text, len((text or "").encode().split()), 0, []))
            continue
        words = _WORD_AND_SPACE.findall(text)
        keep_mask = np.ones(len(words), bool)
        for start, end in doc_spans:
            keep_mask[start:end] = False
        boundaries = np.flatnonzero(
            np.diff(keep_mask, prepend=True, append=True)
        ).tolist()
        merged_spans = [
            (start, end - start)
            for start, end in zip(boundaries[::2], boundaries[1::2])
        ]
        deduped_text = text[: text.index(words[0])] + "".join(
            compress(words, keep_mask.tolist())
        )
        results.append(
            (
                deduped_text,
                len(words),
                sum(length for _, length in merged_spans),
                merged_spans,
            )
        )
    return dict(zip(("text", "n_words", "n_removed", "removed_spans"), zip(*results)))
