import pytest

from tests.comparison import assert_same_rows, collect_rows
from tests.llm.corpora import documents
from tillsight.llm.frames import (
    bucketed_texts,
    select_keyed_texts,
    select_documents,
    stored,
    distinct_keyed_texts,
)
from tillsight.sources.files import Folder


def test_select_documents_keeps_one_row_per_key_and_shuffles_each_side_once(spark):
    docs = documents(
        spark,
        [
            (1, "a", "y"),
            (1, "a", "x"),
            (1, "b", "z"),
            (None, None, "x"),
            (2, "left out", "x"),
        ],
    )
    keys = stored(
        select_keyed_texts(docs).filter("text != 'left out'").select("key").distinct()
    )
    for result in (
        select_documents(docs, keys),
        keys.join(distinct_keyed_texts(docs), "key"),
    ):
        assert (
            result._jdf.queryExecution()
            .executedPlan()
            .toString()
            .count("Exchange hashpartitioning")
            == 2
        )
    selected = select_documents(docs, keys)
    assert selected.dtypes == docs.dtypes
    assert_same_rows(
        [row[:3] for row in collect_rows(selected)],
        [(1, "a", "x"), (1, "b", "z"), (None, None, "x")],
    )


def test_buckets_scale_with_data_size_and_are_cleaned_up_on_failure(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.shuffle.partitions", "2")
    session.conf.set("spark.sql.files.maxPartitionBytes", "10000")
    original_conf = session.conf.getAll
    original_tables = session.catalog.listTables()
    docs = documents(session, [(i, "x" * 500) for i in range(100)])
    with pytest.raises(OSError, match="stopped"), bucketed_texts(docs) as texts:
        files = texts.inputFiles()
        assert len(files) == 5
        assert_same_rows(
            collect_rows(texts.select("key.id", "text")),
            collect_rows(docs.select("doc_id", "text")),
        )
        raise OSError("stopped")
    assert not Folder(session, files[0].rpartition("/")[0]).files()
    assert (session.conf.getAll, session.catalog.listTables()) == (
        original_conf,
        original_tables,
    )


def test_small_corpus_uses_few_buckets_regardless_of_shuffle_partitions(
    spark, configure
):
    configure({"spark.sql.shuffle.partitions": "2000"})
    with bucketed_texts(documents(spark, [(i, "x") for i in range(2000)])) as texts:
        assert len(texts.inputFiles()) == spark.sparkContext.defaultParallelism
