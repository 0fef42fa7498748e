import zlib

import pytest

from tests.llm.corpora import SYLLABLES, documents, edge_case_rows, random_text
from tillsight.llm.language_id import (
    fit_dictionaries,
    identify_languages,
    query_language_predictions,
)
from tillsight.llm.tables import read_documents


@pytest.fixture(scope="module")
def dictionaries(spark):
    rows = [
        (i, random_text(i, 60, lang), lang) for lang in SYLLABLES for i in range(60)
    ]
    return fit_dictionaries(
        documents(spark, [*rows, (1, "123", "digits"), (2, "unlabelled", None)]),
        sample_docs=50,
    )


def predict_languages(spark, dictionaries, texts):
    result = identify_languages(
        documents(spark, list(enumerate(texts))), dictionaries
    ).orderBy("doc_id")
    return [(row.lang_pred, row.score, row.rejected) for row in result.collect()]


def test_dictionaries_are_bounded_and_require_labels_and_letters(dictionaries):
    assert sorted(dictionaries) == sorted(SYLLABLES)
    assert all(len(content.decode()) <= 50 * 193 for content in dictionaries.values())


def test_prediction_uses_full_text_and_is_case_insensitive(spark, dictionaries):
    texts = [
        random_text(900, 30, "bb").upper(),
        random_text(901, 1000, "aa") + " " + random_text(902, 20_000, "cc"),
        random_text(903, 8),
    ]
    predictions = predict_languages(spark, dictionaries, texts)
    assert [(lang, rejected) for lang, _, rejected in predictions] == [
        ("bb", False),
        ("cc", False),
        ("aa", False),
    ]


def test_texts_without_letters_are_undetermined_and_unknown_scripts_are_rejected(
    spark, dictionaries
):
    predictions = predict_languages(
        spark, dictionaries, [None, "", " 12 + 3! 😀", "ελληνικά γράμματα μόνο"]
    )
    assert predictions == [("und", 0.0, True)] * 3 + [("aa", 0.0, True)]


def test_handles_one_or_zero_known_languages(spark, dictionaries):
    texts = [random_text(900, 50), "ελληνικά γράμματα μόνο"]
    predictions = predict_languages(spark, {"aa": dictionaries["aa"]}, texts)
    assert [(lang, rejected) for lang, _, rejected in predictions] == [
        ("aa", False),
        ("aa", True),
    ]
    assert predict_languages(spark, {}, texts) == [("und", 0.0, True)] * 2


def test_every_edge_case_row_gets_a_prediction(spark, dictionaries):
    result = identify_languages(
        documents(spark, edge_case_rows()), dictionaries
    ).collect()
    assert len(result) == len(edge_case_rows()) and all(
        0 <= row.score <= 1 and row.key == "extra" for row in result
    )


def test_held_out_accuracy(spark, medium_dir):
    rows = (
        query_language_predictions(spark, medium_dir)
        .join(read_documents(spark, medium_dir), "doc_id")
        .collect()
    )
    assert all(
        row.held_out == (zlib.crc32(str(row.doc_id).encode()) % 4 == 2) for row in rows
    )
    held_out = [row for row in rows if row.held_out]
    assert sum(row.lang_pred == row.lang for row in held_out) >= 0.97 * len(held_out)
    assert sum(row.rejected for row in held_out) <= 0.02 * len(held_out)
