from collections import Counter

import pytest
from pyspark.sql.functions import lit

from tests.llm.brute_force import find_neighbours
from tests.llm.corpora import replace_words, random_text, table
from tillsight.llm import exact_links

TEMPLATE = random_text(1, 120)


@pytest.mark.parametrize(
    "strays",
    [
        [],
        [
            replace_words(TEMPLATE, 30, 60),
            replace_words(TEMPLATE, 30, 60, 90),
            random_text(2, 120),
        ],
    ],
)
def test_counts_links_between_close_variants_without_pairwise_comparison(
    spark, monkeypatch, strays
):
    texts = [*strays, *(f"{TEMPLATE} stamp{i}" for i in range(200))]
    nodes = table(spark, "node long, text string", list(enumerate(texts))).withColumn(
        "copies", lit(2)
    )
    members = nodes.select(
        "node", lit(7).cast("long").alias("group"), lit(26).alias("blocks")
    )
    captured_dfs = []
    original_map_groups = exact_links.map_groups
    monkeypatch.setattr(
        exact_links,
        "map_groups",
        lambda df, *args: captured_dfs.append(df) or original_map_groups(df, *args),
    )

    link_counts = Counter()
    for row in exact_links.count_exact_links(
        members, exact_links.build_shingle_sets(nodes, 5), 0.8, block_rows=8
    ).collect():
        link_counts[row.node] += row.links
    assert link_counts == Counter(
        {
            node: 2 * len(neighbours)
            for node, neighbours in enumerate(find_neighbours(texts))
        }
    )
    # Each variant is compared with the single outlier block, and each outlier with all 26 blocks.
    assert captured_dfs[-1].count() == (200 + 26 * len(strays) if strays else 0)
