import pytest
from pyspark.sql.functions import length

import corpus_pipeline
from tests.llm.corpora import (
    DOCUMENTS_SCHEMA,
    documents,
    replace_words,
    edge_case_rows,
    random_text,
    table,
)
from tillsight.llm.__main__ import main
from tillsight.llm.frames import stored
from tillsight.queries import discover_queries

QUERIES = discover_queries(["tillsight.llm"])


@pytest.fixture(scope="module")
def empty_tables(spark, tmp_path_factory):
    data_dir = tmp_path_factory.mktemp("no_texts")
    table(spark, DOCUMENTS_SCHEMA, []).write.parquet(
        str(data_dir / "documents.parquet")
    )
    table(spark, "page_id long, url string, html string", []).write.parquet(
        str(data_dir / "pages.parquet")
    )
    return str(data_dir)


def test_each_stage_processes_previous_stage_output(spark):
    clean_rows = [
        (i, random_text(i, 150, lang), lang, f"source{i % 4}")
        for i, lang in enumerate(["aa", "bb", "cc"] * 20)
    ]
    dirty_rows = [
        (100, *clean_rows[0][1:]),
        (101, replace_words(clean_rows[1][1], 70), *clean_rows[1][2:]),
        (102, "1 2 3", "aa", "web"),
    ]
    docs = documents(spark, clean_rows + dirty_rows + edge_case_rows()).withColumn(
        "n_chars", length("text").cast("long")
    )
    expected_dtypes, results = docs.dtypes, {}
    for name, stage in corpus_pipeline.STAGES:
        assert docs.dtypes == expected_dtypes
        docs = stored(stage(spark, docs, "unused"))
        results[name] = docs.collect()

    def get_doc_ids(stage_name):
        return sorted(
            row.doc_id
            for row in results[stage_name]
            if row.doc_id in range(1000) or row.doc_id == 9006
        )

    assert get_doc_ids("language_id") == [*range(60), 100, 101, 9006, 9006]
    assert get_doc_ids("exact_dedup") == [*range(1, 60), 100, 101, 9006]
    assert get_doc_ids("jaccard_join") == [*range(1, 60), 100, 9006]
    words_before, words_after = (
        sum(len(row.text.split()) for row in results[name])
        for name in ("jaccard_join", "source_mix")
    )
    assert words_after == pytest.approx(1.5 * words_before, rel=0.03) and set(
        get_doc_ids("source_mix")
    ) <= set(get_doc_ids("jaccard_join"))
    assert all(
        row.n_chars == len(row.text) and row.key == "extra"
        for row in results["source_mix"]
    )
    assert get_doc_ids("byte_bpe") == get_doc_ids("source_mix") and all(
        row.decodes_to_text for row in results["byte_bpe"]
    )


def test_pipeline_handles_empty_table(spark, empty_tables):
    assert corpus_pipeline.run(spark, empty_tables).isEmpty()


@pytest.mark.parametrize(
    "name",
    ["archived_pages", "paragraph_removals", "quality_verdicts", "repeat_removals"],
)
def test_standalone_operators_handle_empty_tables(spark, empty_tables, name):
    assert QUERIES[name](spark, empty_tables).collect() == []


@pytest.mark.parametrize(
    "name",
    ["near_duplicate_classes", "paragraph_removals", "repeat_removals", "source_mix"],
)
def test_queries_handle_table_with_only_null_or_empty_text(spark, tmp_path, name):
    table(spark, DOCUMENTS_SCHEMA, [(1, None), (2, ""), (None, None)]).write.parquet(
        str(tmp_path / "documents.parquet")
    )
    assert len(QUERIES[name](spark, str(tmp_path)).collect()) == 3


def test_cli_writes_query_result(spark, small_dir, tmp_path):
    main(["token_round_trip", "--data", small_dir, "--output", str(tmp_path / "out")])
    assert spark.read.parquet(str(tmp_path / "out")).filter("n_tokens > 0").count() > 0
