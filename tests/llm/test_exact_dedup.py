import numpy as np
import pytest
from pyspark.sql.functions import substring

from tests.comparison import assert_matches_sql, assert_same_rows, collect_rows
from tests.llm.corpora import documents, edge_case_rows, random_text
from tillsight.definitions import read_sql_definition
from tillsight.llm.exact_dedup import (
    History,
    find_duplicates,
    query_exact_repeats,
    sha256,
)
from tillsight.llm.perfect_hash import PerfectHash

COLUMNS = ["doc_id", "keep_id", "group_size", "kept"]


@pytest.mark.parametrize("count", [1, 2, 7, 20_000])
def test_hash_function_is_minimal_and_perfect(count):
    digests = np.random.default_rng(count).integers(
        2**64, size=(count + 100, 4), dtype=np.uint64
    )
    perfect_hash = PerfectHash.build(digests[:count])
    assert sorted(perfect_hash.slots(digests[:count])) == list(range(count))
    assert set(perfect_hash.slots(digests[count:])) <= set(range(count))
    assert 8 * len(perfect_hash.bits) < 4 * count + 64


def test_hash_collisions_are_resolved_by_comparing_bytes(spark):
    rows = [
        *((i, random_text(i % 40, 3)) for i in range(100)),
        (100, "Case"),
        (101, "case"),
        *edge_case_rows(),
    ]
    docs = documents(spark, rows)
    history = History.build(
        docs.filter("doc_id > 70"), 4, digest=lambda text: sha256(substring(text, 1, 1))
    )

    ids_by_text = {}
    for doc_id, text, *_ in sorted(
        rows, key=lambda row: (row[0] is not None, row[0]), reverse=True
    ):
        ids_by_text.setdefault(text or "", []).append(doc_id)
    expected = [
        (doc_id, ids[0], len(ids), rank == 0)
        for ids in ids_by_text.values()
        for rank, doc_id in enumerate(ids)
    ]
    assert_same_rows(
        collect_rows(find_duplicates(docs, history).select(*COLUMNS)), expected
    )


def test_persisted_history_takes_precedence_over_new_batch(spark, tmp_path):
    existing_docs = documents(
        spark, [(1, "old"), (2, "old"), (3, "resent"), (4, "unseen")]
    )
    History.build(existing_docs).index.write.parquet(str(tmp_path / "index"))
    history = History(existing_docs, spark.read.parquet(str(tmp_path / "index")))
    incoming_docs = documents(
        spark, [(10, "old"), (3, "resent"), (11, "new"), (12, "new"), (13, "old ")]
    )
    assert_same_rows(
        collect_rows(
            find_duplicates(incoming_docs, history).select(*COLUMNS, "in_history")
        ),
        [
            (10, 2, 1, False, True),
            (3, 3, 1, True, True),
            (11, 12, 2, False, False),
            (12, 12, 2, True, False),
            (13, 13, 1, True, False),
        ],
    )


def test_query_matches_sql_definition(spark, medium_dir):
    assert_matches_sql(
        query_exact_repeats(spark, medium_dir),
        read_sql_definition("exact_repeats"),
        medium_dir,
    )
