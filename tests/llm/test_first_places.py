import random
from itertools import groupby

import numpy as np
import pytest
from pyspark.sql import DataFrameWriter

from tests.comparison import assert_same_rows, collect_rows
from tests.llm.corpora import documents, random_text
from tillsight.llm.alignment import AlignmentSettings
from tillsight.llm.first_places import find_matching_runs
from tillsight.llm.frames import select_keyed_texts
from tillsight.llm.paragraphs import find_inner_paragraphs


def brute_force_runs(texts):
    """Yield the expected matching runs, treating each value as a span of length one with seed ``value // 2``."""
    first_occurrences = {}
    for text_id, values in enumerate(texts):
        alignments = []
        for pos, value in enumerate(values):
            source_id, source_pos = first_occurrences.setdefault(value, (text_id, pos))
            is_candidate = (source_id, source_pos) != (text_id, pos) or any(
                value ^ 1 in other for other in texts
            )
            alignments.append((source_id, pos - source_pos) if is_candidate else None)
        for alignment, run in groupby(range(len(values)), alignments.__getitem__):
            if alignment:
                positions = list(run)
                yield text_id, *alignment, positions[0], positions[-1] + 1


@pytest.mark.parametrize(
    "lot_places", [1, 10_000], ids=["a lot per batch", "a lot per task"]
)
def test_runs_match_brute_force_regardless_of_chunk_size(spark, lot_places):
    def extract_spans(batch):
        values = batch["values"].flatten().to_numpy()
        row_indices = batch["values"].value_parent_indices().to_numpy()
        starts = np.arange(len(row_indices)) - np.searchsorted(row_indices, row_indices)
        spans = {
            "number": batch["number"].to_numpy()[row_indices],
            "start": starts,
            "stop": starts + 1,
        }
        return spans | {"seed": values // 2, "content": values}

    rng = random.Random(1)
    passages = [
        [rng.randrange(600) for _ in range(rng.randint(1, 6))] for _ in range(80)
    ]
    texts = [
        sum(rng.choices(passages, k=i % 4), []) + [7] * (i % 3) for i in range(150)
    ]
    rows = [(str(i), i, values) for i, values in enumerate(texts)]
    df = spark.createDataFrame(
        rows, "key string, number long, values array<long>"
    ).repartition("key")
    assert_same_rows(
        collect_rows(find_matching_runs(df, extract_spans, 0, lot_places)),
        list(brute_force_runs(texts)),
    )


def test_search_materializes_rows_per_passage_not_per_seed_or_window(
    spark, monkeypatch
):
    row_counts = []
    original_write = DataFrameWriter.parquet

    def write_and_count(writer, path):
        original_write(writer, path)
        row_counts.append(spark.read.parquet(path).count())

    monkeypatch.setattr(DataFrameWriter, "parquet", write_and_count)
    texts = select_keyed_texts(
        documents(spark, [(i, f"a{i} {random_text(1, 2000)} z{i}") for i in range(4)])
    )
    result = find_inner_paragraphs(texts, AlignmentSettings(28, 5, 0.8)).selectExpr(
        "key.id", "inline(spans)"
    )
    assert_same_rows(collect_rows(result), [(i, 1, 2001, i > 0) for i in range(4)])
    assert max(row_counts) < 50
