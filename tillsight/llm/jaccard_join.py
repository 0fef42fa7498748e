"""Near-duplicate detection using an n-gram Jaccard self-join of the corpus.

1. Documents with the same words are deduplicated into one *variant*, so exact duplicates add no further cost.
2. A chosen-path search on the variants' signatures connects candidates into groups.
3. Within each group, the shingle sets are compared exactly, so there are no false positives.
4. The connected components of the verified links are the near-duplicate classes.
"""

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    first,
    min_by,
    monotonically_increasing_id,
    zeroifnull,
)

from tillsight.llm.batches import (
    Columns,
    matrix_to_binary,
    map_batches,
    get_column_type,
)
from tillsight.llm.chosen_path import ChosenPathSettings, find_candidate_edges
from tillsight.llm.exact_links import (
    BLOCK_ROWS,
    required_block_count,
    count_exact_links,
    build_shingle_sets,
)
from tillsight.llm.frames import (
    id_sort_key,
    select_keyed_texts,
    select_documents,
    stored,
    distinct_keyed_texts,
)
from tillsight.llm.shingles import SHINGLE_WORDS, Shingles
from tillsight.llm.tables import read_documents
from tillsight.operators.components import connected_components


def near_duplicate_classes(
    docs: DataFrame,
    search: ChosenPathSettings = ChosenPathSettings(),
    shingle_words: int = SHINGLE_WORDS,
    block_rows: int = BLOCK_ROWS,
) -> DataFrame:
    """Link documents whose word shingle sets have a Jaccard similarity of at least ``search.threshold``.

    For every row, returns ``doc_id``, ``class_id`` (the smallest id in its connected component, nulls last),
    ``class_size``, ``n_links`` (the number of other rows directly linked to it, including exact duplicates) and
    ``class_key`` (the key of the class representative). Case and whitespace are ignored. A text shorter than a shingle
    is linked only to texts with the same words, so all texts without words form one class.
    """
    doc_signatures = stored(_compute_signatures(docs, search, shingle_words))
    variants = doc_signatures.groupBy("digest").agg(
        min_by("key", id_sort_key(col("key"))).alias("key"),
        count("*").alias("copies"),
        first("size").alias("size"),
        first("signature").alias("signature"),
    )
    variants = stored(variants.withColumn("node", monotonically_increasing_id()))

    groups = connected_components(
        find_candidate_edges(variants, search)
    ).withColumnRenamed("component", "group")
    candidates = stored(
        variants.select("node", "key", "copies", "size").join(groups, "node")
    )
    block_counts = stored(
        candidates.groupBy("group").agg(
            required_block_count(block_rows).alias("blocks")
        )
    )
    members = candidates.select("group", "node").join(block_counts, "group")
    shingle_sets = build_shingle_sets(
        candidates.join(distinct_keyed_texts(docs), "key"), shingle_words
    )
    links = count_exact_links(members, shingle_sets, search.threshold, block_rows)

    doc_classes = doc_signatures.select("key", "digest").join(
        stored(_describe_classes(variants, links)), "digest"
    )
    return doc_classes.select(
        col("key.id").alias("doc_id"),
        col("class_key.id").alias("class_id"),
        "class_size",
        "n_links",
        "class_key",
    )


def drop_near_duplicates(
    docs: DataFrame, search: ChosenPathSettings = ChosenPathSettings()
) -> DataFrame:
    """Keep the row with the smallest id in each near-duplicate class, with all its columns."""
    representative_keys = (
        near_duplicate_classes(docs, search)
        .select(col("class_key").alias("key"))
        .distinct()
    )
    return select_documents(docs, representative_keys)


def _compute_signatures(
    docs: DataFrame, search: ChosenPathSettings, shingle_words: int
) -> DataFrame:
    def compute_batch_signatures(batch: pa.RecordBatch) -> Columns:
        shingles = Shingles.of(batch["text"], shingle_words)
        signatures = matrix_to_binary(
            shingles.signatures(search.signature_size, search.seed)
        )
        return {
            "key": batch["key"],
            "digest": shingles.digests(),
            "size": shingles.counts(),
            "signature": signatures,
        }

    texts = select_keyed_texts(docs)
    return map_batches(
        texts,
        compute_batch_signatures,
        f"key {get_column_type(texts, 'key')}, digest binary, size long, signature binary",
    )


def _describe_classes(variants: DataFrame, links: DataFrame) -> DataFrame:
    components = connected_components(links.select("root", "node").toDF("a", "b"))
    link_counts = (
        links.groupBy("node")
        .agg(F.sum("links").alias("links"))
        .join(components, "node")
    )
    members = variants.join(link_counts, "node", "left").select(
        "digest",
        "key",
        "copies",
        coalesce("component", "node").alias("component"),
        (zeroifnull("links") + col("copies") - 1).alias("n_links"),
    )
    members = stored(members)
    classes = members.groupBy("component").agg(
        min_by("key", id_sort_key(col("key"))).alias("class_key"),
        F.sum("copies").alias("class_size"),
    )
    return members.join(stored(classes), "component").select(
        "digest", "class_key", "class_size", "n_links"
    )


def query_near_duplicate_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document a near-duplicate class and count the documents with at least 80% Jaccard similarity to it."""
    return near_duplicate_classes(read_documents(spark, data_dir)).drop("class_key")
