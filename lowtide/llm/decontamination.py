"""Benchmark decontamination with a prefix-filtered set similarity join, using only DataFrame functions.

Each benchmark item is split into sliding windows, each represented as a set of word shingles with their offsets. A
document span of the same length matches a window if it contains enough of those shingles. If up to ``k`` shingles may
be missing, a match must contain at least one of any ``k + 1``, so only the ``k + 1`` rarest in the corpus are joined.

The first pass over the documents computes the frequency of each benchmark shingle. The second joins each occurrence of
a prefix shingle to its windows, along with the context words needed for verification. Each candidate is a separate
row, so even a document that contains an entire benchmark needs no more memory than its result.
"""

from fractions import Fraction
from functools import partial

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lowtide.llm.expressions import NON_ALPHANUMERIC, ascii_lower, split_words
from lowtide.llm.tables import Workspace, temp_column_name, text_or_empty, join_findings
from lowtide.operators import skew
from lowtide.operators.skew import salted_join

# Maximum size of the broadcast Bloom filter in 64-bit words, regardless of benchmark size.
FILTER_WORDS = 1 << 22


def find_contamination(
    docs: DataFrame,
    items: DataFrame,
    window_words: int = 13,
    shingle_words: int = 3,
    min_containment: float = 1.0,
    min_hit_share: float = 0.05,
) -> DataFrame:
    """Find document spans that overlap benchmark ``items`` (``item_id``, ``text``).

    Words are runs of ASCII letters, digits and non-ASCII characters, with A to Z lowercased. A window is
    ``window_words`` consecutive words of an item, or the whole item if it is shorter. A ``min_containment`` of 1
    requires an exact match; lower values require only that fraction of the shingles, allowing word substitutions.

    Adds ``n_words``; ``hit_spans``, the zero-based ``start`` and ``length`` in words of each match; ``n_hit``, the
    number of words covered by any match; ``item_ids``, as sorted distinct strings; and ``contaminated``, true when
    ``n_hit`` is positive and at least ``min_hit_share`` of ``n_words``.

    Each row is evaluated on its own full text, so null or duplicate ids do not affect the result. Null or empty text
    has no words and is not contaminated. Items with no words never match, duplicate items count once, and items with a
    null id produce hits but are omitted from ``item_ids``. Input columns with the names above are overwritten.
    """
    if not 0 < min_containment <= 1:
        raise ValueError("min_containment must be above 0 and at most 1")
    row_key = F.xxhash64("doc_id", text_or_empty())
    key_col = temp_column_name()
    count_col = temp_column_name()
    with Workspace(docs.sparkSession) as workspace:
        item_windows = workspace.table(_extract_item_windows(items, window_words))
        windows = workspace.table(
            _build_distinct_windows(item_windows, shingle_words, min_containment)
        )
        shingles = _hash_window_shingles(windows)
        widths = [width for (width,) in windows.select("width").distinct().collect()]
        positions = _hash_text_shingles(
            docs.select(row_key.alias("row_key"), _tokenize_words(text_or_empty())),
            widths,
        )
        frequencies = (
            _apply_bloom_filter(positions, shingles)
            .groupBy("shingle")
            .agg(F.count("*").alias("frequency"))
        )
        prefixes = workspace.table(_select_prefix_shingles(shingles, frequencies))
        hits = workspace.table(
            _verify_candidate_spans(
                _apply_bloom_filter(positions, prefixes), prefixes, window_words
            )
        )
        findings = workspace.result(
            _aggregate_hits_by_document(hits, _build_item_sets(item_windows, windows))
        )

    # Count words before the join to avoid shuffling the text when the caller does not select it.
    n_words = F.size(split_words(text_or_empty(), NON_ALPHANUMERIC)).cast("long")
    keyed_docs = docs.withColumns({key_col: row_key, count_col: n_words})
    classify = partial(
        _classify_contamination, n_words=F.col(count_col), min_hit_share=min_hit_share
    )
    return join_findings(
        keyed_docs, findings, {"row_key": F.col(key_col)}, classify
    ).drop(key_col, count_col)


def _tokenize_words(text: Column) -> Column:
    return split_words(ascii_lower(text), NON_ALPHANUMERIC).alias("words")


def _extract_item_windows(items: DataFrame, window_words: int) -> DataFrame:
    """Return the distinct sliding windows of each item."""
    tokenized = items.select(
        F.col("item_id").cast("string"), _tokenize_words(text_or_empty())
    ).filter(F.size("words") > 0)
    starts = F.explode(
        F.sequence(F.lit(1), F.greatest(F.size("words") - window_words + 1, F.lit(1)))
    )
    window = F.slice("words", F.col("start"), window_words).alias("window")
    return tokenized.withColumn("start", starts).select("item_id", window).distinct()


def _build_distinct_windows(
    item_windows: DataFrame, shingle_words: int, min_containment: float
) -> DataFrame:
    """Deduplicate windows and add the shingle ``width``, the number of shingles ``needed`` to match, and ``item_set``.

    ``item_set`` is a 128-bit digest of the window's item ids, identical for all windows of a passage that many items
    share.
    """
    threshold = Fraction(str(min_containment))
    digest_parts = (F.bit_xor(F.xxhash64(F.lit(seed), "item_id")) for seed in range(2))
    return (
        item_windows.groupBy("window")
        .agg(F.struct(*digest_parts).alias("item_set"))
        .withColumn("width", F.least(F.size("window"), F.lit(shingle_words)))
        .withColumn("n_shingles", F.size("window") - F.col("width") + 1)
        .withColumn(
            "needed",
            F.ceil(
                F.col("n_shingles").cast("double")
                * threshold.numerator
                / threshold.denominator
            ),
        )
    )


def _build_item_sets(item_windows: DataFrame, windows: DataFrame) -> DataFrame:
    representatives = windows.groupBy("item_set").agg(F.min("window").alias("window"))
    return salted_join(item_windows, representatives, ["window"], "item_id").select(
        "item_set", "item_id"
    )


def _hash_window_shingles(windows: DataFrame) -> DataFrame:
    exploded = windows.withColumn(
        "place", F.explode(F.sequence(F.lit(0), F.col("n_shingles") - 1))
    )
    return exploded.withColumn(
        "shingle", F.xxhash64(F.slice("window", F.col("place") + 1, F.col("width")))
    )


def _hash_text_shingles(texts: DataFrame, widths: list[int]) -> DataFrame:
    """Hash the shingle of each width at every ``position``. Hashing separate values equals hashing them as an array."""

    def hash_shingle(width: int) -> Column:
        return F.xxhash64(
            *(F.get("words", F.col("position") + offset) for offset in range(width))
        )

    positions = texts.select(
        "row_key", "words", F.posexplode_outer("words").alias("position", "word")
    )
    return positions.withColumn(
        "shingle", F.explode(F.array(*map(hash_shingle, widths or [1])))
    ).drop("word")


def _apply_bloom_filter(positions: DataFrame, target_shingles: DataFrame) -> DataFrame:
    """Keep positions whose shingle is in ``target_shingles``, plus a few false positives that hash to the same bit."""
    bucket = F.pmod(F.shiftright("shingle", 6), FILTER_WORDS).alias("cell")
    mask = F.call_function(
        "shiftleft", F.lit(1).cast("long"), F.pmod("shingle", 64).cast("int")
    )
    bloom = target_shingles.groupBy(bucket).agg(F.bit_or(mask).alias("bits"))
    return positions.join(
        F.broadcast(bloom),
        (bucket == bloom["cell"]) & (bloom["bits"].bitwiseAND(mask) != 0),
        "left_semi",
    )


def _select_prefix_shingles(shingles: DataFrame, frequencies: DataFrame) -> DataFrame:
    """Select the rarest shingles of each window, then drop those that never occur in the corpus."""
    by_frequency = Window.partitionBy("window").orderBy(
        F.asc_nulls_first("frequency"), "shingle", "place"
    )
    ranked = shingles.join(frequencies, "shingle", "left").withColumn(
        "rank", F.row_number().over(by_frequency)
    )
    return ranked.filter(
        (F.col("rank") <= F.col("n_shingles") - F.col("needed") + 1)
        & F.isnotnull("frequency")
    )


def _verify_candidate_spans(
    positions: DataFrame, prefixes: DataFrame, window_words: int
) -> DataFrame:
    """Join spans to windows on prefix shingles, keeping those that are in bounds and meet the containment threshold."""
    context_start = F.greatest(F.col("position") - window_words + 1, F.lit(0))
    context = F.slice("words", context_start + 1, 2 * window_words - 1).alias("around")
    occurrences = positions.select(
        "row_key", "shingle", "position", F.size("words").alias("n_words"), context
    )
    n_salts = F.least(
        F.ceil(F.max("frequency") / skew.ROWS_PER_SLICE), F.lit(skew.MAX_SLICES)
    ).cast("int")
    skewed_keys = (
        prefixes.groupBy("shingle")
        .agg(n_salts.alias("slices"))
        .filter(F.col("slices") > 1)
    )
    hot_keys = skewed_keys.orderBy(F.desc("slices"), "shingle").limit(skew.MAX_HOT_KEYS)

    def shingle_matches(i: Column) -> Column:
        """Compare the actual words rather than their hashes."""
        return F.slice("around", start - context_start + i, F.col("width")) == F.slice(
            "window", i, F.col("width")
        )

    start = F.col("position") - F.col("place")
    length = F.size("window")
    is_within_bounds = (F.col("n_words") >= length) & start.between(
        0, F.col("n_words") - length
    )
    n_shared = F.when(
        is_within_bounds,
        F.size(F.filter(F.sequence(F.lit(1), "n_shingles"), shingle_matches)),
    )
    span = F.struct(
        start.cast("long").alias("start"), length.cast("long").alias("length")
    ).alias("span")
    candidates = salted_join(
        occurrences, prefixes, ["shingle"], "row_key", hot=hot_keys
    )
    return candidates.filter(n_shared >= F.col("needed")).select(
        "row_key", span, "item_set"
    )


def _aggregate_hits_by_document(hits: DataFrame, item_sets: DataFrame) -> DataFrame:
    """Collect each document's ``spans`` (bounded by its length) and ``item_ids`` (bounded by the benchmark size)."""
    items = salted_join(
        hits.select("row_key", "item_set").distinct(),
        item_sets,
        ["item_set"],
        "row_key",
    )
    combined = hits.select("row_key", "span").unionByName(
        items.drop("item_set"), allowMissingColumns=True
    )
    aggregations = (
        F.sort_array(F.collect_set(name)).alias(f"{name}s")
        for name in ("span", "item_id")
    )
    return combined.groupBy("row_key").agg(*aggregations)


def _classify_contamination(
    found: Column, n_words: Column, min_hit_share: float
) -> Column:
    def coverage_struct(count: Column, end: Column) -> Column:
        return F.struct(count.alias("count"), end.alias("end"))

    def merge_span(acc: Column, span: Column) -> Column:
        end = F.greatest(acc["end"], span["start"] + span["length"])
        return coverage_struct(
            acc["count"] + end - F.greatest(acc["end"], span["start"]), end
        )

    def build_result(coverage: Column) -> Column:
        n_hit = coverage["count"]
        return F.struct(
            n_words.alias("n_words"),
            spans.alias("hit_spans"),
            n_hit.alias("n_hit"),
            F.coalesce(found["item_ids"], F.array()).alias("item_ids"),
            (
                (n_hit > 0)
                & (n_hit * threshold.denominator >= n_words * threshold.numerator)
            ).alias("contaminated"),
        )

    threshold = Fraction(str(min_hit_share))
    spans = F.coalesce(found["spans"], F.array())
    zero = F.lit(0).cast("long")
    return F.aggregate(spans, coverage_struct(zero, zero), merge_span, build_result)
