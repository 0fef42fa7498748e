import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.comparison import assert_matches_sql, assert_same_rows, collect_rows
from tests.llm.brute_force import find_component, find_neighbours, shingle_set
from tests.llm.corpora import (
    documents,
    replace_words,
    edge_case_rows,
    random_text,
    table,
    random_words,
)
from tillsight.definitions import read_sql_definition
from tillsight.llm.chosen_path import ChosenPathSettings, find_candidate_edges
from tillsight.llm.frames import stored
from tillsight.llm.jaccard_join import (
    near_duplicate_classes,
    query_near_duplicate_classes,
)
from tillsight.llm.shingles import Shingles


def expected_classes(rows):
    adjacency = find_neighbours([row[1] for row in rows])
    for i, row in enumerate(rows):
        members = find_component(i, adjacency)
        ids = [rows[member][0] for member in members if rows[member][0] is not None]
        yield row[0], min(ids, default=None), len(members), len(adjacency[i])


@settings(deadline=None)
@given(
    st.lists(
        st.lists(
            st.sampled_from(["a", "A", "É", "é\x00", "longer-than-8", " ", "\n", "\t "])
        ).map("".join)
    )
)
def test_hashing_shingles_preserves_intersection_sizes(texts):
    hashed = [
        set(np.frombuffer(buffer, np.uint64))
        for buffer in Shingles.of(pa.array(texts, pa.string()), 3).sets()
    ]
    unhashed = [shingle_set(text, 3) for text in texts]
    assert [[len(a & b) for b in hashed] for a in hashed] == [
        [len(a & b) for b in unhashed] for a in unhashed
    ]


def test_signature_agreement_estimates_jaccard_similarity():
    pairs = [
        (random_text(seed, 104), " ".join(random_words(seed, 84)))
        for seed in range(300)
    ]
    left, right = (
        Shingles.of(pa.array(side)).signatures(128, seed=0) for side in zip(*pairs)
    )
    agreement = (left == right).mean(axis=1)
    assert agreement.mean() == pytest.approx(0.8, abs=0.01)
    assert agreement.std() == pytest.approx((0.8 * 0.2 / 128) ** 0.5, rel=0.2)


def test_run_count_increases_with_recall_and_depth():
    assert (
        ChosenPathSettings(recall=0.9).runs
        < ChosenPathSettings().runs
        < ChosenPathSettings(max_depth=16).runs
    )
    assert ChosenPathSettings(threshold=1.0).runs == 1
    with pytest.raises(ValueError):
        ChosenPathSettings(recall=1.0)


def test_clusters_and_link_counts_match_brute_force_with_skewed_buckets_and_many_tiles(
    spark,
):
    hot_text = random_text(1, 120)
    chain_words = random_words(2, 400)
    passage = random_text(3, 60)
    texts = [
        *(
            replace_words(hot_text, pos, pos * 7 % 120, mark=f"m{pos}")
            for pos in range(0, 120, 2)
        ),
        *(f"{hot_text} stamp{i}" for i in range(40)),
        *[hot_text] * 30,
        hot_text.upper().replace(" ", " \n"),
        *(" ".join(chain_words[start : start + 150]) for start in range(0, 240, 12)),
        *(f"{passage} {random_text(100 + i, 30)}" for i in range(50)),
        # The first pair has a Jaccard similarity of exactly 0.8; the second pair falls just below it.
        *(
            random_text(4, 104),
            random_text(4, 84),
            random_text(5, 104),
            random_text(5, 83),
        ),
    ]
    rows = [*enumerate(texts), *edge_case_rows()]
    search_settings = ChosenPathSettings(
        recall=0.9999, max_depth=3, small_bucket=4, task_bucket=40
    )
    result = near_duplicate_classes(
        documents(spark, rows), search_settings, block_rows=32
    ).drop("class_key")
    assert_same_rows(collect_rows(result), list(expected_classes(rows)))


def test_query_matches_sql_definition(spark, small_dir):
    result = query_near_duplicate_classes(spark, small_dir)
    assert_matches_sql(result, read_sql_definition("near_duplicate_classes"), small_dir)


def test_search_meets_target_recall_for_pairs_at_threshold(spark):
    # A shared passage keeps the buckets large, forcing multiple rounds of splitting.
    texts = [
        f"{random_text(0, 44)} {random_text(1 + node // 2, (60, 40)[node % 2])}"
        for node in range(1000)
    ]
    search_settings = ChosenPathSettings(small_bucket=8)
    signatures = Shingles.of(pa.array(texts)).signatures(
        search_settings.signature_size, search_settings.seed
    )
    rows = [(node, signature.tobytes()) for node, signature in enumerate(signatures)]
    nodes = stored(table(spark, "node long, signature binary", rows))
    edges = set(collect_rows(find_candidate_edges(nodes, search_settings)))
    assert (
        sum((node, node + 1) in edges for node in range(0, 1000, 2))
        >= search_settings.recall * 500
    )
    assert len(edges) <= 505
