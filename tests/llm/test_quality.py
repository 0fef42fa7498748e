import random
import re
from collections import Counter

import numpy as np
import pytest

from tests.comparison import assert_same_rows, collect_rows
from tests.llm.brute_force import split_words
from tests.llm.corpora import (
    documents,
    edge_case_rows,
    random_text,
    table,
    random_words,
)
from tillsight.llm import quantile_sketch
from tillsight.llm.quality import (
    COUNT_COLUMNS,
    filter_by_quality,
    add_quality_counts,
    query_quality_verdicts,
)


def expected_counts(text):
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    ngrams = [tuple(words[i : i + 5]) for i in range(len(words) - 4)]
    ngram_counts = Counter(ngrams)
    num_repeated_words = len(
        {
            i + offset
            for i, ngram in enumerate(ngrams)
            if ngram_counts[ngram] > 1
            for offset in range(5)
        }
    )
    num_symbols, base_failed = len(re.findall("[#*$%&|<>]", text or "")), len(
        words
    ) < 10 or 100 * num_repeated_words > 20 * len(words)
    return (
        len(words),
        sum(map(len, words)),
        num_symbols,
        len(lines) - len(set(lines)),
        num_repeated_words,
        base_failed,
    )


def test_quality_counts_match_reference_without_python_udfs(spark):
    rng = random.Random(1)
    texts = [
        "".join(
            rng.choices(
                ["a ", "b ", "a\n", "\n", " ", "#😀 ", "\r"], k=rng.randrange(60)
            )
        )
        for _ in range(200)
    ]
    repeated_ngram = f"{random_text(1, 5)} {random_text(1, 5)}"
    rows = [
        *enumerate(
            [
                *texts,
                "a a a a a",
                "a a a a a a",
                f"{repeated_ngram} {random_text(2, 40)}",
                f"{repeated_ngram} {random_text(2, 39)}",
            ]
        )
    ]
    rows += edge_case_rows()
    result_df = add_quality_counts(documents(spark, rows)).select(
        "doc_id", *COUNT_COLUMNS[:5], "base_failed"
    )
    assert_same_rows(
        collect_rows(result_df), [(row[0], *expected_counts(row[1])) for row in rows]
    )
    assert "Python" not in result_df._jdf.queryExecution().executedPlan().toString()


def test_merged_sketch_quantiles_are_within_error_bound(spark):
    values = np.append(np.random.default_rng(1).lognormal(0, 3, 900), np.zeros(100))
    rows = [("all", i % 7, float(value)) for i, value in enumerate(values)] + [
        ("all", 0, None)
    ]
    sketches_df = quantile_sketch.sketch(
        table(spark, "name string, part int, x double", rows), ["name", "part"], "x"
    )
    probabilities = {"low": 0.05, "middle": 0.5, "high": 0.99}
    actual = quantile_sketch.quantiles(
        quantile_sketch.merge(sketches_df, ["name"]), ["name"], probabilities
    ).first()
    expected = np.quantile(values, list(probabilities.values()), method="inverted_cdf")
    assert actual["count"] == 1000 and [
        actual[name] for name in probabilities
    ] == pytest.approx(expected, rel=0.0101)


def test_thresholds_are_computed_per_language_and_source(spark):
    def make_symbol_heavy_text(seed):
        return " ".join(
            f"#{word}" if i % 3 == 0 else word
            for i, word in enumerate(random_words(seed, 60))
        )

    def make_long_word_text(seed):
        return " ".join(word * 3 for word in random_words(seed, 60))

    typical_rows = [
        *((i, random_text(i, 60), "aa", "news") for i in range(200)),
        *((200 + i, make_symbol_heavy_text(i), "aa", "code") for i in range(40)),
        *((300 + i, make_long_word_text(i), "bb", None) for i in range(40)),
        (400, make_long_word_text(400), "bb", "tiny"),
        (401, random_text(401, 60), None, None),
    ]
    outlier_rows = [
        (500, make_symbol_heavy_text(500), "aa", "news"),
        (501, make_long_word_text(501), "aa", "news"),
        (502, random_text(502, 60), "bb", None),
        (503, random_text(503, 60).upper(), "aa", "code"),
        (504, make_symbol_heavy_text(504), "aa", "tiny"),
        (505, make_symbol_heavy_text(505), "rare", "tiny"),
        (506, random_text(506, 9), "aa", "news"),
        (507, None, "silent", "silent"),
    ]
    accepted_rows = filter_by_quality(
        documents(spark, typical_rows + outlier_rows)
    ).collect()
    assert sorted(row.doc_id for row in accepted_rows) == [
        row[0] for row in typical_rows
    ]
    assert all(row.key == "extra" for row in accepted_rows)


def test_quality_verdicts_agree_with_labels(spark, medium_dir):
    labels_df = spark.read.parquet(f"{medium_dir}/labels.parquet")
    rows = query_quality_verdicts(spark, medium_dir).join(labels_df, "doc_id").collect()
    assert not any(row.kept for row in rows if row.base_failed)
    assert (
        np.mean([row.kept for row in rows if row.quality and not row.base_failed])
        >= 0.97
    )
    assert np.mean([row.kept for row in rows if not row.quality]) <= 0.2
