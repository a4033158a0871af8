from collections.abc import Iterator

import pytest

from lowtide.llm import (
    decontamination,
    line_prefixes,
    lines,
    minhash,
    packing,
    stars,
    substrings,
    tables,
)
from lowtide.llm.jobs import default_tokenizer_file


@pytest.fixture
def tiny_blocks(spark, monkeypatch: pytest.MonkeyPatch) -> Iterator[None]:
    """Lower size thresholds so that small corpora exercise the code paths for large and skewed data."""
    for module, name, value in (
        (tables, "MIN_HOT_ROWS", 5),
        (stars, "BLOCK_MEMBERS", 6),
        (minhash, "LINKS_PER_GROUP", 40),
        (minhash, "SHINGLES_PER_GROUP", 2000),
        (lines, "ENTRIES_PER_BUCKET", 500),
        (line_prefixes, "MAX_POSTINGS", 60),
        (line_prefixes, "MAX_PARTNERS", 1),
        (substrings, "MAX_ANCHOR_PLACES", 4),
        (substrings, "SHARD_WORDS", 500),
        (substrings, "SLICE_WORDS", 400),
        (substrings, "MAX_BROADCAST_BYTES", 0),
        (decontamination, "FILTER_WORDS", 1),
        (packing, "SHARD_EXAMPLES", 100),
        (packing, "SHARD_SEQUENCES", 10),
        (packing, "PART_BYTES_PER_TOKEN", 20),
    ):
        monkeypatch.setattr(module, name, value)
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    yield
    spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")


@pytest.fixture(scope="session")
def tokenizer_file() -> str:
    return default_tokenizer_file()
