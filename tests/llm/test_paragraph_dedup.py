import re

import pytest
from pyspark.sql import DataFrameWriter

from tests.comparison import assert_same_rows, collect_rows
from tests.llm.brute_force import find_component, find_neighbours
from tests.llm.corpora import (
    CONFLICTING_COLUMN_NAMES,
    documents,
    replace_words,
    edge_case_rows,
    random_text,
    random_words,
)
from tillsight.llm.paragraph_dedup import LshSettings, remove_duplicate_paragraphs


def wrap_text(text: str, width: int) -> str:
    words = text.split()
    return "\n".join(
        " ".join(words[i : i + width]) for i in range(0, len(words), width)
    )


SHARED = random_text(1, 80, "cc")
HOT = random_text(2, 100)
PASSAGES = [random_text(500 + i, 50, "bb") for i in range(25)]
OVERLAPPING_PASSAGES = [
    " ".join(random_words(3, 300)[start : start + 100]) for start in range(0, 200, 8)
]
ORIGINALS = [random_text(600 + i, 60, "bb") for i in range(30)]
# Synthetic edits: one word is replaced, deleted, or replaced by two words.
REVISIONS = [
    replace_words(text, i).replace(f"x{i}", ("x", "", "x y")[i % 3])
    for i, text in enumerate(ORIGINALS, 15)
]
SHORTEST = random_words(21, 28, "cc")
REFRAIN = random_text(22, 7, "cc")
ROWS = [
    (1, f"Title\n{SHARED}\n{random_text(10, 40)}"),
    (2, f"Title\n{random_text(11, 40)}\n{SHARED.upper()}\nThe end"),
    (3, f"{replace_words(SHARED, 40)}\n{random_text(12, 40)}"),
    (
        4,
        f"{random_text(13, 30)}\n\n{random_text(13, 30)}\n{random_text(14, 27)}\n{random_text(14, 27)}",
    ),
    *(
        (
            doc_id,
            f"{random_text(15, 90)} {random_text(16, 50, 'bb')} {random_text(17, 90)}",
        )
        for doc_id in (5, 6)
    ),
    (7, f"{random_text(18, 90)} {random_text(16, 50, 'bb')}"),
    *(
        (10 + i, wrap_text(random_text(20, 60), width))
        for i, width in enumerate((10, 10, 1, 7, 30, 60))
    ),
    *((100 + i, replace_words(HOT, i)) for i in range(100)),
    *((200 + i, text) for i, text in enumerate(OVERLAPPING_PASSAGES)),
    *(
        (
            300 + i,
            f"{random_text(300 + i, 90)} {PASSAGES[i % 25]} {random_text(400 + i, 90)}",
        )
        for i in range(75)
    ),
    *(
        (
            400 + i,
            f"{random_text(700 + i, 90)} a{i} {text} z{i} {random_text(800 + i, 90)}",
        )
        for i, text in enumerate(ORIGINALS + REVISIONS)
    ),
    *(
        (20 + i, f"a{i} {' '.join(words)} z{i} {random_text(30 + i, 40)}")
        for i, words in enumerate([SHORTEST[:-1], SHORTEST[1:], SHORTEST, SHORTEST])
    ),
    (30, f"{REFRAIN}\n" * 21),
    (
        31,
        f"{random_text(40, 90)} {replace_words(ORIGINALS[0], 21, 41)} {random_text(41, 90)}",
    ),
    (40, random_text(42, 300)),
    *(
        (41 + i, " ".join(random_words(42, 300)[8 * i : 8 * i + 100]))
        for i in range(25)
    ),
    (70, f"once {random_text(43, 60)} {random_text(43, 60)}"),
    *edge_case_rows(),
]


@pytest.fixture(scope="module")
def cleaned(spark):
    return remove_duplicate_paragraphs(
        documents(spark, ROWS), LshSettings(recall=0.9999, block_rows=16)
    ).collect()


@pytest.fixture(scope="module")
def texts(cleaned):
    return {row.doc_id: row.text for row in cleaned}


@pytest.mark.parametrize(
    "threshold, recall", [(0.8, 0.99), (0.5, 0.9), (0.9, 0.9999), (1.0, 0.99)]
)
def test_lsh_tuning_meets_recall_within_hash_budget(threshold, recall):
    bands, rows_per_band = LshSettings(threshold, recall).tune()
    assert (
        bands * rows_per_band <= 48
        and 1 - (1 - threshold**rows_per_band) ** bands >= recall
    )


def test_removes_exact_and_near_duplicate_lines_but_keeps_short_lines(texts):
    assert texts[1] == ROWS[0][1]
    assert texts[2] == f"Title\n{random_text(11, 40)}\nThe end"
    assert texts[3] == random_text(12, 40)
    assert (
        texts[4]
        == f"{random_text(13, 30)}\n\n{random_text(14, 27)}\n{random_text(14, 27)}"
    )


def test_keeps_only_first_document_per_connected_component(texts):
    rows = [row for row in ROWS if row[0] in range(100, 300)]
    neighbours = find_neighbours([text for _, text in rows])
    expected = {
        doc_id: text
        for i, (doc_id, text) in enumerate(rows)
        if i == min(find_component(i, neighbours))
    }
    assert sorted(expected) == [100, 200]
    assert {doc_id: texts[doc_id] for doc_id, _ in rows if texts[doc_id]} == expected


def test_detects_inline_fifty_word_duplicate_and_preserves_surrounding_text(texts):
    for i in range(75):
        prefix = random_text(300 + i, 90)
        suffix = random_text(400 + i, 90)
        text = texts[300 + i]
        assert text.startswith(prefix) and text.endswith(suffix)
        remaining_words = text[len(prefix) : -len(suffix)].split()
        assert (
            remaining_words == PASSAGES[i].split()
            if i < 25
            else len(remaining_words) <= 50 - 28
        )


def test_detects_duplicate_passage_when_source_line_is_also_duplicated(texts):
    assert (len(texts[5].split()), texts[6]) == (230, "")
    assert (
        texts[7].startswith(random_text(18, 90)) and len(texts[7].split()) <= 140 - 28
    )


def test_detects_duplicate_passage_regardless_of_line_wrapping(texts):
    assert texts[10] == wrap_text(random_text(20, 60), 10)
    assert [texts[doc_id] for doc_id in range(11, 16)] == [""] * 5


def test_removes_entire_inline_duplicate_passage(texts):
    for i in range(25, 75):
        assert (
            texts[300 + i] == f"{random_text(300 + i, 90)}  {random_text(400 + i, 90)}"
        )


def test_removes_entire_inline_near_duplicate_and_keeps_original(texts):
    for i, expected_passage in enumerate(ORIGINALS + [""] * len(REVISIONS)):
        assert (
            texts[400 + i]
            == f"{random_text(700 + i, 90)} a{i} {expected_passage} z{i} {random_text(800 + i, 90)}"
        )


def test_keeps_passage_below_similarity_threshold(texts):
    assert (
        texts[31]
        == f"{random_text(40, 90)} {replace_words(ORIGINALS[0], 21, 41)} {random_text(41, 90)}"
    )


def test_detects_minimum_length_duplicate_despite_earlier_partial_matches(texts):
    assert [len(texts[20 + i].split()) - 42 for i in range(4)] == [27, 27, 28, 0]


def test_deduplicates_repeated_short_line_to_one_paragraph(texts):
    assert texts[30].split() == REFRAIN.split() * 4


def test_removes_duplicate_passage_within_same_line(texts):
    assert texts[70] == f"once {random_text(43, 60)} "


def test_keeps_original_and_removes_overlapping_excerpts(texts):
    assert [texts[40 + i] for i in range(26)] == [random_text(42, 300)] + [""] * 25


def test_preserves_text_and_columns_of_edge_case_rows(cleaned):
    assert len(cleaned) == len(ROWS) and all(
        row[name] == "extra" for row in cleaned for name in CONFLICTING_COLUMN_NAMES
    )
    actual = {
        (row.doc_id, row.text) for row in cleaned if row.doc_id not in range(1000)
    }
    # The only duplicate among these rows has a null ID, so it sorts last.
    assert actual == {row[:2] for row in edge_case_rows()} - {
        (None, random_text(9007, 70))
    } | {(None, "")}


def test_identical_rows_count_as_one_document_and_are_all_returned(spark):
    unchanged_rows = [(1, SHARED), (2, HOT), (3, None), (3, ""), (None, None)]
    cleaned_df = remove_duplicate_paragraphs(
        documents(spark, [*unchanged_rows, (2, SHARED), (None, HOT)] * 2)
    )
    assert_same_rows(
        collect_rows(cleaned_df.select("doc_id", "text")),
        [*unchanged_rows, (2, ""), (None, "")] * 2,
    )


def test_empty_input_returns_no_rows(spark):
    assert remove_duplicate_paragraphs(documents(spark, [])).isEmpty()


@pytest.mark.parametrize(
    "partitions", ["3", "500"], ids=["one per bucket", "more than buckets"]
)
def test_duplicate_search_does_not_reshuffle_text(
    spark, configure, monkeypatch, capsys, partitions
):
    configure(
        {
            "spark.sql.shuffle.partitions": partitions,
            "spark.sql.adaptive.coalescePartitions.enabled": "true",
        }
    )
    original_write = DataFrameWriter.parquet

    def explain_and_write(writer, path):
        writer._df.explain("formatted")
        original_write(writer, path)

    monkeypatch.setattr(DataFrameWriter, "parquet", explain_and_write)
    remove_duplicate_paragraphs(documents(spark, ROWS[:3]))
    shuffle_inputs = re.findall(r"\) Exchange\nInput (.*)", capsys.readouterr().out)
    assert shuffle_inputs and not [
        columns for columns in shuffle_inputs if "text#" in columns
    ]
    # A text's candidate paragraphs are shuffled as arrays, not as one row per paragraph.
    assert not [
        columns
        for columns in shuffle_inputs
        if re.search(r"^\[5\]: \[node#\w+, key#.*copies#", columns)
    ]
