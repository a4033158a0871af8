"""Turn raw documents into packed training sequences with five ``lowtide.llm`` stages.

Each stage takes the session, the previous stage's output and the input table directory. All but the last return only
the columns of ``documents``. Duplicate rows are kept or dropped together, nulls in columns other than the text are
passed through, texts are never truncated, and empty input produces empty output.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lowtide.llm import packing
from lowtide.llm.decontamination import find_contamination
from lowtide.llm.jobs import (
    PIECE_COLUMNS,
    default_tokenizer_file,
    train_on_training_split,
    build_packing_manifest,
    read_corpus_table,
)
from lowtide.llm.language import identify_languages
from lowtide.llm.lines import remove_similar_lines
from lowtide.llm.minhash import find_near_duplicates
from lowtide.llm.tables import Workspace, hint_shuffle_hash
from lowtide.sources.store import publish

DOCUMENT_COLUMNS = ["doc_id", "text", "lang", "source", "n_chars"]
MIN_LANGUAGE_SCORE = 0.5


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that are not mainly in one of the corpus languages, including those with no letters."""
    model = train_on_training_split(read_corpus_table(spark, sf_dir))
    predictions = identify_languages(docs.select(*DOCUMENT_COLUMNS), model)
    return predictions.filter(F.col("score") >= MIN_LANGUAGE_SCORE).select(
        *DOCUMENT_COLUMNS
    )


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove near-duplicates of earlier lines, and drop documents that become blank as a result.

    Documents with no removed lines, including null or blank ones, are unchanged; ``n_chars`` is updated for the rest.
    """
    cleaned = remove_similar_lines(docs.select(*DOCUMENT_COLUMNS))
    is_unchanged = F.size("removed_lines") == 0
    n_chars = F.when(is_unchanged, F.col("n_chars")).otherwise(F.length("text"))
    filtered = cleaned.filter(is_unchanged | F.col("text").rlike(r"\S"))
    return filtered.withColumn("n_chars", n_chars).select(*DOCUMENT_COLUMNS)


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the lowest-id document in each near-duplicate cluster. Documents with no words or no id are always kept.

    Line dedup removes exactly the content a near-duplicate shares with its original, so the remainder no longer
    matches. Documents are therefore compared on both their original text in ``documents`` and their current text.
    The two passes run sequentially to limit disk usage.
    """
    docs = docs.select(*DOCUMENT_COLUMNS)
    with Workspace(spark) as workspace:
        originals = workspace.table(
            _get_untruncated_texts(docs, read_corpus_table(spark, sf_dir))
        )
        dup_ids = workspace.result(
            find_near_duplicates(originals)
            .filter(~F.col("kept"))
            .select("doc_id")
            .distinct()
        )
    deduplicated = find_near_duplicates(docs).filter("kept").select(*DOCUMENT_COLUMNS)
    return deduplicated.join(hint_shuffle_hash(dup_ids), "doc_id", "left_anti")


def _get_untruncated_texts(docs: DataFrame, originals: DataFrame) -> DataFrame:
    """Return ``doc_id`` and ``text`` for each original that contains every line of the document with the same id."""
    line_hashes = F.transform(F.split("text", "\n"), lambda line: F.hash(line))
    remaining = (
        docs.filter(F.col("text").rlike(r"\S"))
        .groupBy("doc_id")
        .agg(F.min(line_hashes).alias("left"))
    )
    joined = originals.select("doc_id", "text").join(
        hint_shuffle_hash(remaining), "doc_id"
    )
    return joined.filter(F.size(F.array_except("left", line_hashes)) == 0).select(
        "doc_id", "text"
    )


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents in which at least 5% of the words overlap the benchmark. Documents with no words are kept."""
    flagged = find_contamination(
        docs.select(*DOCUMENT_COLUMNS), read_corpus_table(spark, sf_dir, "benchmark")
    )
    return flagged.filter(~F.col("contaminated")).select(*DOCUMENT_COLUMNS)


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return the position of each document piece in the 2,048-token sequences. Null text is treated as empty."""
    return build_packing_manifest(docs)


STAGES = [
    ("language_id", keep_known_languages),
    ("line_dedup", drop_repeated_lines),
    ("near_dedup", drop_near_duplicates),
    ("decontamination", drop_contaminated),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str, output: str | None = None) -> DataFrame:
    """Run all stages on ``documents``, materializing each result as Parquet in the shared directory.

    Returns the packing manifest. If ``output`` is set, the manifest is published as ``pieces``, together with the
    cleaned ``documents`` and the ``sequences`` of token ids.
    """
    docs = read_corpus_table(spark, sf_dir)
    *filter_stages, (_, last_stage) = STAGES
    with Workspace(spark) as workspace:
        for _, stage in filter_stages:
            docs = workspace.table(stage(spark, docs, sf_dir))
        if output is None:
            return workspace.result(last_stage(spark, docs, sf_dir))
        pieces = packing.split_documents_into_pieces(docs, default_tokenizer_file())
        packed = workspace.table(
            packing.pack_examples(pieces, packing.DOCUMENT_PIECE_KEY)
        )
        manifest = packed.withColumn("ids_crc32", F.crc32("ids")).select(*PIECE_COLUMNS)
        tables = {
            "documents": docs,
            "pieces": manifest,
            "sequences": packing.assemble_sequences(packed),
        }
        return publish(spark, output, **tables).read("pieces")
