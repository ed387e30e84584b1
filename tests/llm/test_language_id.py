"""Tests for language identification on three synthetic languages, their mixtures and held-out sample data."""

import zlib

import pytest

from rigwatch.llm.language_id import (
    fit_language_model,
    identify_languages,
    language_predictions,
)
from tests.comparison import assert_rows_equal, collect_rows
from tests.llm.corpora import corpus, random_vocabulary_text, read_sample_table

ALPHABETS = {"north": "aeioustrnlk", "south": "aeiouémnbdl", "east": "аеиоустрнлк"}


def make_language_text(lang, num_words, seed="new"):
    return random_vocabulary_text(lang, seed, num_words, ALPHABETS[lang])


@pytest.fixture(scope="module")
def model(spark):
    doc_counts = {"north": 60, "south": 10, "east": 5}
    rows = [
        {"lang": lang, "text": make_language_text(lang, 200, seed)}
        for lang, count in doc_counts.items()
        for seed in range(count)
    ]
    return fit_language_model(
        corpus(
            spark,
            [
                *rows,
                {"lang": None, "text": "unlabelled"},
                {"lang": "mute", "text": None},
            ],
        )
    )


def test_identifies_languages_and_shares_in_mixed_texts(spark, model):
    texts = [
        make_language_text("south", 300),
        make_language_text("east", 3).upper(),
        f"{make_language_text('north', 210)} {make_language_text('south', 90)}",
        f"{make_language_text('north', 150)} {make_language_text('south', 4)} {make_language_text('north', 150)}",
        f"{make_language_text('north', 5000)} {make_language_text('south', 20_000)} {make_language_text('east', 1000)}",
    ]
    predictions = collect_rows(
        identify_languages(corpus(spark, texts), model).orderBy("doc_id"),
        "lang_pred",
        "mixture",
    )
    shares = [
        {component["lang"]: component["share"] for component in mixture}
        for _, mixture in predictions
    ]
    assert model.languages == ["east", "north", "south"]
    assert [lang for lang, _ in predictions] == [
        "south",
        "east",
        "north",
        "north",
        "south",
    ]
    assert shares[0] == {"south": 1.0} and shares[3] == {"north": 1.0}
    assert shares[2] == pytest.approx({"north": 0.7, "south": 0.3}, abs=0.06)
    assert list(shares[4]) == ["south", "north", "east"]


def test_predictions_are_independent_of_partitioning(spark, model):
    docs = corpus(
        spark,
        [
            "a",
            "el",
            "",
            "ou",
            make_language_text("east", 2),
            "n",
            make_language_text("south", 9),
        ],
    )
    assert_rows_equal(
        *(
            identify_languages(docs.repartition(num_partitions), model).drop("mixture")
            for num_partitions in (1, 7)
        )
    )


def test_texts_without_letters_are_undetermined(spark, model, awkward, empty):
    predictions = identify_languages(
        awkward.unionByName(corpus(spark, ["12 + 3 … ½"]), allowMissingColumns=True),
        model,
    )
    assert_rows_equal(
        predictions.where("lang_pred = 'und'").drop("lang_pred"),
        [(doc_id, 0.0, []) for doc_id in (0, 0, 1, 2, 4, None)],
    )
    assert (
        predictions.where("lang_pred != 'und' AND score > 0 AND score <= 1").count()
        == 6
    )
    assert fit_language_model(awkward).languages == ["xx"]
    assert set(
        collect_rows(
            identify_languages(awkward, fit_language_model(empty)), "lang_pred", "score"
        )
    ) == {("und", 0.0)}
    assert identify_languages(empty, model).isEmpty()


def test_breaks_ties_alphabetically_and_rejects_oversized_model(spark):
    identical_docs = corpus(
        spark, [{"lang": lang, "text": "same words"} for lang in ("b", "a", "c")]
    )
    assert set(
        collect_rows(
            identify_languages(identical_docs, fit_language_model(identical_docs)),
            "lang_pred",
        )
    ) == {("a",)}
    with pytest.raises(ValueError, match="over 2 languages"):
        fit_language_model(identical_docs, hash_bits=23)


def test_held_out_accuracy_on_sample(spark, sample_dir):
    labels = {
        doc["doc_id"]: doc["lang"] for doc in read_sample_table(sample_dir, "documents")
    }
    predictions = collect_rows(
        language_predictions(spark, sample_dir), "doc_id", "held_out", "lang_pred"
    )
    assert [held_out for _, held_out, _ in predictions] == [
        zlib.crc32(b"%d" % doc_id) % 4 == 2 for doc_id, _, _ in predictions
    ]
    is_correct = [
        labels[doc_id] == lang for doc_id, held_out, lang in predictions if held_out
    ]
    assert len(predictions) == len(labels) and sum(is_correct) >= 0.99 * len(is_correct)
