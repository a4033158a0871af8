"""Test language identification on held-out data and on language mixtures with known proportions."""

import random
import zlib

import numpy as np
import pytest
from pyspark.sql import functions as F

from lowtide.llm import language
from lowtide.llm.jobs import document_languages, read_corpus_table
from lowtide.llm.language import identify_languages, train_language_model
from tests.llm.corpus import documents, collect_by_doc_id

# Partially overlapping syllable sets for three synthetic languages.
SYLLABLES = {
    "aa": "ka ri to mu shi na en",
    "bb": "der ung sch ein keit en ri",
    "cc": "ção lho ões nha que en to",
}


def said(rng, **n_words):
    languages = [lang for lang, count in n_words.items() for _ in range(count)]
    return " ".join(
        "".join(rng.choices(SYLLABLES[lang].split(), k=rng.randint(1, 4)))
        for lang in languages
    )


@pytest.fixture(scope="module")
def model(spark):
    rng = random.Random(1)
    labels = [*SYLLABLES, "bb"] * 10
    docs_df = documents(spark, [said(rng, **{lang: 100}) for lang in labels])
    return train_language_model(
        docs_df.withColumn("lang", F.lit(labels)[F.col("doc_id")])
    )


def test_detects_languages_and_proportions_in_mixed_text(spark, model):
    rng = random.Random(2)
    mixtures = [
        {"aa": 12},
        {"cc": 20_000},
        {"bb": 210, "aa": 90},
        {"cc": 250, "aa": 150, "bb": 100},
    ]
    texts = [said(rng, **mixture) for mixture in mixtures] + [said(rng, aa=300, cc=1)]
    *predictions, loanword_prediction = collect_by_doc_id(
        identify_languages(documents(spark, texts), model), "languages", "score"
    )
    for mixture, (languages, score) in zip(mixtures, predictions):
        shares = [count / sum(mixture.values()) for count in mixture.values()]
        assert [entry["lang"] for entry in languages] == list(mixture)
        assert [score, *(entry["share"] for entry in languages)] == pytest.approx(
            [shares[0], *shares], abs=0.04
        )
    assert loanword_prediction[0] == [{"lang": "aa", "share": 1.0}]


def test_handles_text_without_letters_or_with_little_evidence(spark, model):
    texts = [
        None,
        "",
        "12 + 34 …",
        "\N{COMBINING ACUTE ACCENT}",
        "日本語",
        "en",
        "SCHUNGKEIT!!",
    ]
    *no_letters, unseen_script, ambiguous, uppercase = collect_by_doc_id(
        identify_languages(documents(spark, texts), model), "lang_pred", "score"
    )
    assert no_letters == [("und", 0.0)] * 4 and unseen_script == ("bb", 0.0)
    assert ambiguous[1] < 0.7 and uppercase == ("bb", pytest.approx(1, abs=0.01))


def test_empty_model_predicts_undetermined(spark):
    docs_df = documents(spark, ["words", "123"]).withColumn(
        "lang", F.when(F.col("doc_id") == 1, "xx")
    )
    assert collect_by_doc_id(
        identify_languages(docs_df, train_language_model(docs_df)), "lang_pred"
    ) == ["und", "und"]


def test_rejects_too_many_labels(spark, monkeypatch):
    monkeypatch.setattr(language, "MAX_LANGUAGES", 2)
    with pytest.raises(ValueError, match="more than 2"):
        train_language_model(documents(spark, "abc").withColumn("lang", F.col("text")))


def test_held_out_accuracy_without_label_leakage(spark, sample_dir, tmp_path):
    docs_df = read_corpus_table(spark, sample_dir("sf0.01"))
    labels = dict(docs_df.select("doc_id", "lang").collect())
    held_out_ids = [
        doc_id for doc_id in labels if zlib.crc32(str(doc_id).encode()) % 4 == 2
    ]
    corrupted_label = F.when(F.col("doc_id").isin(held_out_ids), "wrong").otherwise(
        F.col("lang")
    )
    docs_df.withColumn("lang", corrupted_label).write.parquet(
        f"{tmp_path}/documents.parquet"
    )
    predictions = dict(
        document_languages(spark, str(tmp_path))
        .filter("held_out")
        .select("doc_id", "lang_pred")
        .collect()
    )
    assert sorted(predictions) == sorted(held_out_ids)
    assert sum(
        predictions[doc_id] == labels[doc_id] for doc_id in held_out_ids
    ) >= 0.97 * len(held_out_ids)


def test_text_without_spaces_is_weighted_by_length(spark):
    rng = random.Random(3)

    def generate_unspaced_text(alphabet, length):
        return "".join(rng.choices(alphabet, k=length))

    chinese = "的一是不了人我在有他这中大来上国"
    thai = "กขคงจฉชซดตถทนบปผ"
    training_df = documents(
        spark,
        [
            generate_unspaced_text(chinese, 2000),
            generate_unspaced_text(thai, 2000),
            said(rng, bb=500),
        ],
    )
    model = train_language_model(
        training_df.withColumn("lang", F.lit(["zh", "th", "bb"])[F.col("doc_id")])
    )
    texts = [
        f"{generate_unspaced_text(chinese, 5000)} {said(rng, bb=3)}",
        said(rng, bb=100) + generate_unspaced_text(thai, 1500),
        said(rng, bb=2000).replace(" ", "") + generate_unspaced_text(chinese, 6),
    ]
    predictions = collect_by_doc_id(
        identify_languages(documents(spark, texts), model), "lang_pred", "score"
    )
    assert predictions == [
        (lang, pytest.approx(share, abs=0.02))
        for lang, share in (("zh", 1), ("th", 0.75), ("bb", 1))
    ]


def test_em_proportions_match_maximum_likelihood_grid_search():
    rng = np.random.default_rng(4)
    counts = np.array([1, 30, 400])
    likelihoods = np.exp(-4 * rng.random((2, counts.sum()), np.float32))
    shares, _ = language._expectation_maximisation(
        likelihoods, counts, np.full((2, 3), 0.5)
    )
    grid = np.linspace(0, 1, 1001)[:, None]
    for share, (first, second) in zip(
        shares[0], np.split(likelihoods, counts.cumsum()[:-1], axis=1)
    ):
        log_likelihoods = np.log(grid * first + (1 - grid) * second).sum(axis=1)
        assert share == pytest.approx(grid[log_likelihoods.argmax(), 0], abs=0.01)
