"""Pseudonymize PII with surrogate values that are consistent across the whole corpus."""

from collections.abc import Iterator
from functools import partial
from itertools import count

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lowtide.llm import tasks
from lowtide.llm.entities import Mention, find_mentions
from lowtide.llm.known_names import find_additional_name_mentions
from lowtide.llm.surrogates import generate_surrogate, apply_original_format
from lowtide.llm.tables import Workspace, join_group_stats, text_or_empty, join_findings

_ENTITY_KEY = ["kind", "value"]
_ROW_KEY = ["row_hash", "checksum"]


def replace_personal_data(docs: DataFrame, key: bytes) -> DataFrame:
    """Replace names, email and IP addresses, phone, card, account and ID numbers, and secrets in ``text``.

    Surrogates preserve the kind, format and script of the original, plus the gender for Latin, Cyrillic and Greek
    names. An entity gets the same surrogate regardless of location or formatting, distinct entities get distinct
    surrogates, and no surrogate collides with a value detected anywhere in the corpus. The result is deterministic for
    a given ``key`` and corpus. Adds ``entities``: the ``kind``, ``start`` (0-based) and ``length`` in characters of
    each surrogate in the output text.

    Names are detected from a common given name, an honorific or a context cue. Their parts are then replaced in every
    document, unless they occur more often in the corpus as ordinary lowercase words. A name with no such cue anywhere
    in the corpus is missed. If a text does not indicate a given name's gender, its most frequent gender in the corpus
    is used, with ties resolved to male.

    Null texts stay null, texts without entities are unchanged, and texts are scanned in full, regardless of length.
    Every row is processed, including duplicate rows and rows with null or shared ids. An existing ``entities`` column
    is overwritten.
    """
    if not key:
        raise ValueError("The key for the surrogates must not be empty")
    row_key = dict(
        zip(_ROW_KEY, [F.xxhash64("doc_id", text_or_empty()), F.hash(text_or_empty())])
    )
    texts = docs.select(
        *(value.alias(name) for name, value in row_key.items()),
        text_or_empty().alias("text"),
    )
    with Workspace(docs.sparkSession) as workspace:
        mention_schema = (
            "row_hash long, checksum int, start int, end int, kind string, value string"
        )
        mentions = workspace.table(
            tasks.map_texts(texts, _detect_mentions, mention_schema)
        )
        mentions = mentions.unionByName(
            find_additional_name_mentions(texts, mentions, _ROW_KEY, workspace)
        )
        entities = workspace.table(
            _with_referents(
                mentions.groupBy(*_ENTITY_KEY).agg(F.count("*").alias("n_rows"))
            )
        )
        assigned = assign_surrogates(
            entities.filter("kind = referent").drop("referent"), key, workspace
        )
        by_referent = assigned.select(
            F.col("kind").alias("referent"), "value", "surrogate"
        )
        surrogates = workspace.table(
            entities.join(by_referent, ["referent", "value"]).drop("referent")
        )
        replacements = join_group_stats(mentions, surrogates, _ENTITY_KEY)
        edits = F.sort_array(
            F.collect_set(F.struct("start", "end", "kind", "surrogate"))
        ).alias("edits")
        edits_by_row = workspace.result(replacements.groupBy(*_ROW_KEY).agg(edits))
    schema = (
        "text string, entities array<struct<kind: string, start: long, length: long>>"
    )
    apply_edits = partial(
        tasks.per_text, _apply_replacements, schema, F.col("text").cast("string")
    )
    return join_findings(
        docs, edits_by_row, row_key, lambda result: apply_edits(result["edits"])
    )


def assign_surrogates(
    entities: DataFrame, key: bytes, workspace: Workspace
) -> DataFrame:
    """Add a unique ``surrogate`` to a materialized table of distinct ``kind`` and ``value`` pairs with ``n_rows``.

    Each round generates a candidate for every pending entity. A candidate is rejected if it collides with a real value
    or an assigned surrogate. If several entities generate the same candidate, it goes to the one that sorts first.
    Entities left unassigned retry in the next round.
    """

    def generate_candidate(
        kind: str, value: str, n_rows: int, attempt: int
    ) -> Iterator[tuple]:
        yield generate_surrogate(key, kind, value, attempt), (kind, value, n_rows)

    schema = (
        "surrogate string, entity struct<kind: string, value: string, n_rows: long>"
    )
    pending = entities
    assigned = entities.withColumn("surrogate", F.col("value")).limit(0)
    for attempt in count():
        if pending.isEmpty():
            return assigned
        candidates = tasks.map_rows(
            pending, partial(generate_candidate, attempt=attempt), schema
        )
        unique_candidates = candidates.groupBy("surrogate").agg(
            F.min("entity").alias("entity")
        )
        reserved_values = assigned.select("surrogate").union(entities.select("value"))
        accepted = workspace.table(
            unique_candidates.join(reserved_values, "surrogate", "left_anti").select(
                "entity.*", "surrogate"
            )
        )
        pending = workspace.table(pending.join(accepted, _ENTITY_KEY, "left_anti"))
        assigned = assigned.unionByName(accepted)


def _with_referents(entities: DataFrame) -> DataFrame:
    """Add ``referent``, the kind used to look up an entity's surrogate, so Dr. Alex and Ms. Alex get the same one."""
    gendered_count = F.when(
        F.col("kind").isin("female_name", "male_name"), F.struct("n_rows", "kind")
    )
    most_frequent_kind = F.max(gendered_count).over(Window.partitionBy("value"))["kind"]
    return entities.withColumn(
        "referent",
        F.coalesce(F.when(F.col("kind") == "given_name", most_frequent_kind), "kind"),
    )


def _detect_mentions(chunks: Iterator[pa.RecordBatch]) -> Iterator[tasks.Columns]:
    for chunk in chunks:
        if matches := list(find_mentions(chunk["text"])):
            rows, mentions = zip(*matches)
            yield {name: chunk[name].take(list(rows)) for name in _ROW_KEY} | dict(
                zip(Mention._fields, zip(*mentions))
            )


def _apply_replacements(texts: pa.Array, edits: pa.Array) -> tasks.Columns:
    output_texts = texts.to_pylist()
    entities = [[] for _ in range(len(texts))]
    for row, row_edits in enumerate(edits.to_pylist()):
        if not row_edits:
            continue
        text = output_texts[row]
        pieces = []
        cursor = 0
        shift = 0
        for start, end, kind, surrogate in map(dict.values, row_edits):
            replacement = apply_original_format(text[start:end], kind, surrogate)
            pieces += text[cursor:start], replacement
            entities[row].append((kind, start + shift, len(replacement)))
            cursor = end
            shift = shift + len(replacement) - (end - start)
        output_texts[row] = "".join([*pieces, text[cursor:]])
    return {"text": output_texts, "entities": entities}
