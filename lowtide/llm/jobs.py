"""Jobs that run each operator on a directory of Parquet tables: documents, pages, benchmark and conversations."""

import os
from typing import Literal

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lowtide.llm import packing
from lowtide.llm.chat import TEMPLATES, format_conversations
from lowtide.llm.decontamination import find_contamination
from lowtide.llm.expressions import WHITE_SPACE, split_words
from lowtide.llm.extraction import extract_text
from lowtide.llm.fingerprints import NUM_SAMPLES, fingerprint_documents
from lowtide.llm.language import LanguageModel, identify_languages, train_language_model
from lowtide.llm.licenses import scan_licenses
from lowtide.llm.lines import remove_similar_lines
from lowtide.llm.manifest import FAN_OUT, Manifest, build_manifest, verify_documents
from lowtide.llm.minhash import find_near_duplicates
from lowtide.llm.pii import replace_personal_data
from lowtide.llm.repair import repair_conversations
from lowtide.llm.substrings import remove_repeated_spans
from lowtide.llm.tables import text_or_empty
from lowtide.sources.store import Store, publish

TOKENIZER_NAME = "word_bpe_49k.json"
PIECE_COLUMNS = (
    "doc_id",
    "start",
    "length",
    "ids_crc32",
    "doc_tokens",
    "sequence_id",
    "offset",
)
# Spark redacts config values from its logs when the key contains "secret".
SURROGATE_KEY_SETTING = "spark.lowtide.surrogate.secret"


def read_corpus_table(
    spark: SparkSession, folder: str, name: str = "documents"
) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract plain text from each web page, preserving blocks, lists and table columns."""
    pages_df = extract_text(read_corpus_table(spark, data_dir, "pages"))
    return pages_df.select(
        "page_id",
        "url",
        "title",
        "text",
        F.length("text").cast("long").alias("n_chars"),
    )


def packed_documents(
    spark: SparkSession, data_dir: str, tokenizer_file: str | None = None
) -> DataFrame:
    """Pack documents into 2,048-token sequences and return each piece's position and token ID checksum."""
    return build_packing_manifest(read_corpus_table(spark, data_dir), tokenizer_file)


def packed_conversations(
    spark: SparkSession,
    data_dir: str,
    tokenizer_file: str | None = None,
    max_tokens: int = 2048,
    max_segments: int = 16,
    max_loss_tokens: int = 1536,
) -> DataFrame:
    """Pack conversations into padded sequences with segment IDs and a loss mask covering only assistant turns."""
    limits = packing.SequenceLimits(max_tokens, max_segments, max_loss_tokens)
    turns_df = read_corpus_table(spark, data_dir, "conversations")
    pieces_df = packing.split_conversations_into_pieces(
        turns_df, tokenizer_file or default_tokenizer_file(), limits
    )
    return packing.assemble_sequences(
        packing.pack_examples(pieces_df, packing.CONVERSATION_PIECE_KEY, limits), limits
    )


def build_packing_manifest(
    docs_df: DataFrame, tokenizer_file: str | None = None
) -> DataFrame:
    """Return each piece's packed position. Token IDs are replaced by a checksum first to avoid shuffling them."""
    pieces_df = packing.split_documents_into_pieces(
        docs_df, tokenizer_file or default_tokenizer_file()
    )
    checksums_df = pieces_df.withColumn("ids_crc32", F.crc32("ids")).drop(
        "ids", "loss_mask"
    )
    packed_df = packing.pack_examples(checksums_df, packing.DOCUMENT_PIECE_KEY)
    return packed_df.select(*PIECE_COLUMNS)


def default_tokenizer_file() -> str:
    if "TOKENIZER_DIR" not in os.environ:
        raise ValueError(
            f"Name a tokenizer file, or set TOKENIZER_DIR to the folder that holds {TOKENIZER_NAME}"
        )
    return os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_NAME)


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's words covered by benchmark 13-grams, flagging it as contaminated at 5% or more."""
    flagged_df = find_contamination(
        read_corpus_table(spark, data_dir),
        read_corpus_table(spark, data_dir, "benchmark"),
    )
    return flagged_df.select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("item_ids").cast("long").alias("n_items"),
        F.sha2(F.array_join("item_ids", ","), 256).alias("items_sha256"),
        "contaminated",
    )


def repeated_passages(
    spark: SparkSession, data_dir: str, min_words: int = 50
) -> DataFrame:
    """Count each document's words in passages duplicated from an earlier document, and hash the remaining words."""
    deduped_df = remove_repeated_spans(
        read_corpus_table(spark, data_dir).select("doc_id", "text"), min_words
    )
    remaining_text = F.array_join(split_words(text_or_empty(), WHITE_SPACE), " ")
    return deduped_df.select(
        "doc_id",
        "n_words",
        "n_removed",
        F.sha2(remaining_text, 256).alias("kept_sha256"),
    )


def pseudonymised_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replace PII and secrets in all documents with consistent surrogates.

    The key is read from the Spark config ``spark.lowtide.surrogate.secret``. If unset, it defaults to a digest of all
    the original texts, which cannot be derived without the full corpus. In that case, surrogates change whenever the
    corpus changes.
    """
    docs_df = read_corpus_table(spark, data_dir).select("doc_id", "text")
    secret_key = spark.conf.get(SURROGATE_KEY_SETTING, None) or _compute_corpus_digest(
        docs_df
    )
    return replace_personal_data(docs_df, secret_key.encode()).select(
        "doc_id",
        "text",
        F.size("entities").cast("long").alias("n_entities"),
        F.array_join(F.sort_array(F.array_distinct("entities.kind")), ",").alias(
            "kinds"
        ),
    )


def _compute_corpus_digest(docs_df: DataFrame) -> str:
    """Compute a digest that is independent of row order by summing three 60-bit slices of each text's SHA-256."""
    hash_parts = (
        F.conv(F.substring("digest", start, 15), 16, 10).cast("decimal(19, 0)")
        for start in (1, 16, 31)
    )
    return str(
        list(
            docs_df.select(F.sha2("text", 256).alias("digest"))
            .agg(*map(F.sum, hash_parts))
            .first()
        )
    )


def deduplicated_lines(
    spark: SparkSession, data_dir: str, threshold: float = 0.8
) -> DataFrame:
    """Remove lines that are near-duplicates of an earlier line in the corpus."""
    deduped_df = remove_similar_lines(
        read_corpus_table(spark, data_dir).select("doc_id", "text"), threshold
    )
    return deduped_df.select(
        "doc_id",
        "text",
        "n_lines",
        F.size("removed_lines").cast("long").alias("n_removed"),
    )


def document_fingerprints(
    spark: SparkSession, data_dir: str, samples: int = NUM_SAMPLES
) -> DataFrame:
    """Compute a fingerprint per document for estimating pairwise weighted similarity."""
    return fingerprint_documents(read_corpus_table(spark, data_dir), samples=samples)


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a language identifier on 75% of the documents and predict on all of them, flagging the held-out 25%."""
    docs_df = read_corpus_table(spark, data_dir)
    predictions_df = identify_languages(
        docs_df.select("doc_id", "text"), train_on_training_split(docs_df)
    )
    n_languages = F.size("languages").cast("long").alias("n_languages")
    return predictions_df.select(
        "doc_id", _is_held_out().alias("held_out"), "lang_pred", "score", n_languages
    )


def train_on_training_split(docs_df: DataFrame) -> LanguageModel:
    """Train a language identification model on the documents that are not held out."""
    return train_language_model(docs_df.filter(~_is_held_out()))


def _is_held_out() -> Column:
    return (F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4).eqNullSafe(2)


def document_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise each document's licenses: name-only (base) matches, and all labels including notices and terms."""
    scanned_df = scan_licenses(
        read_corpus_table(spark, data_dir).select("doc_id", "text")
    )
    name_matches = F.filter("license_matches", lambda match: match["kind"] == "name")
    return scanned_df.select(
        "doc_id",
        "n_words",
        F.size(name_matches).cast("long").alias("n_base"),
        F.array_min(name_matches["start"]).alias("first_word"),
        F.array_max(name_matches["start"]).alias("last_word"),
        F.array_join(F.sort_array(F.array_distinct(name_matches["label"])), ",").alias(
            "base_labels"
        ),
        F.array_join("labels", ",").alias("labels"),
        "score",
    )


def near_duplicate_groups(
    spark: SparkSession, data_dir: str, threshold: float = 0.75
) -> DataFrame:
    """Cluster near-duplicate documents by five-word shingle similarity, marking the first of each cluster as kept."""
    clusters_df = find_near_duplicates(
        read_corpus_table(spark, data_dir).select("doc_id", "text"), threshold
    )
    return clusters_df.select("doc_id", "n_shingles", "component_id", "kept")


def formatted_conversations(
    spark: SparkSession,
    data_dir: str,
    template: Literal["instruct", "chatml"] = "instruct",
    closers_bear_loss: bool = False,
) -> DataFrame:
    """Render conversations with an injection-safe chat template, including the loss spans of assistant turns."""
    turns_df = read_corpus_table(spark, data_dir, "conversations")
    return format_conversations(
        turns_df, TEMPLATES[template], closers_bear_loss=closers_bear_loss
    )


def repaired_conversations(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Apply minimum-cost edits so that user and assistant turns alternate in every conversation.

    Publishes two tables: ``edits``, with all edits, and the repaired ``conversations``, with the input columns.
    """
    store = Store(spark, output)
    edits_df = store.overwrite(
        "edits",
        repair_conversations(read_corpus_table(spark, data_dir, "conversations")),
    )
    turns_df = edits_df.filter(F.col("edit") != "D").select(
        "conv_id", F.col("step").alias("turn"), "role", "text"
    )
    repaired_df = store.overwrite("conversations", turns_df)
    store.commit()
    return repaired_df


def dataset_manifest(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    fan_out: int = FAN_OUT,
) -> DataFrame:
    """Publish the documents' Merkle manifest as ``leaves`` and ``runs``; return each source's subroot and the root.

    Store the root hash separately: anyone who can modify the documents may also be able to modify the manifest.
    """
    store = publish(
        spark,
        output,
        **build_manifest(read_corpus_table(spark, data_dir), fan_out=fan_out)._asdict(),
    )
    return (
        store.read("runs")
        .filter(F.col("run_no") == 0)
        .select("tree.source", "subroot", "root")
    )


def manifest_differences(
    spark: SparkSession, data_dir: str, manifest: str | None = None
) -> DataFrame:
    """List the documents that were changed, added or removed since ``dataset_manifest`` published to ``manifest``."""
    if manifest is None or "runs" not in (store := Store(spark, manifest)):
        raise ValueError("Name the location to which dataset_manifest has published")
    docs_df = read_corpus_table(spark, data_dir)
    stored_manifest = Manifest(*map(store.read, Manifest._fields))
    change_type = (
        F.when(F.isnull("leaf"), "added").otherwise("changed").alias("difference")
    )
    unverified_df = (
        verify_documents(docs_df, stored_manifest)
        .filter(~F.col("verified"))
        .select("doc_id", change_type)
    )
    doc_ids_df = docs_df.select(F.col("doc_id").alias("present_id")).distinct()
    removed_df = stored_manifest.leaves.join(
        doc_ids_df, F.col("doc_id").eqNullSafe(F.col("present_id")), "left_anti"
    )
    return unverified_df.union(removed_df.select("doc_id", F.lit("removed")))
