"""Mix sources to target weights using Sainte-Laguë apportionment of fixed-size word blocks.

1. Each source gets a target word count based on its weight, capped at ``max_passes`` times its size.
2. Its documents are concatenated in a seeded order and split into blocks.
3. Each block position in the mix is an apportionment seat. A source's quotient for its k-th seat is
   ``votes / (2k + 1)``, and seats are allocated in descending quotient order. Shards are consecutive ranges of seats,
   so each shard, and each prefix of the shards, has integer quotas that approximate the weights.
4. Each source fills its seats with blocks in a seeded order and starts a new epoch once all blocks are used.

Planning shuffles sizes rather than text, and even a large source is distributed across many tasks. The only table
processed in a single partition has one row per source.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from math import isqrt

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    asc_nulls_last,
    ceil,
    col,
    collect_list,
    count,
    desc,
    explode,
    flatten,
    floor,
    greatest,
    least,
    lit,
    monotonically_increasing_id,
    pmod,
    regexp_count,
    regexp_extract_all,
    row_number,
    sequence,
    sort_array,
    sqrt,
    struct,
    transform,
    try_divide,
    when,
    xxhash64,
    zeroifnull,
)

from tillsight.llm.frames import (
    WHITESPACE_PATTERN,
    WORD_PATTERN,
    document_key,
    let,
    join_one_row_per_key,
    stored,
    text_or_empty,
)
from tillsight.llm.tables import read_documents
from tillsight.operators.joins import broadcast_if_small, join_null_safe
from tillsight.operators.summaries import collect_scalar

DEFAULT_WEIGHTS = (5, 2, 1)

# A prime larger than any block count, so striding by it visits each block of a source exactly once.
_STRIDE = 2**61 - 1
_BIDS_PER_ROW = 16_384


@dataclass(frozen=True)
class MixSettings:
    """Mix configuration. ``volume`` is a multiple of the corpus size. Only a source's last block may be partial."""

    volume: float = 1.5
    max_passes: int = 2
    block_words: int = 256
    shard_blocks: int = 4096
    seed: int = 0

    def __post_init__(self):
        if (
            self.volume < 0
            or min(self.max_passes, self.block_words, self.shard_blocks) < 1
        ):
            raise ValueError(
                f"the volume can't be negative, and passes and sizes must be positive: {self}"
            )


@dataclass(frozen=True)
class MixPlan:
    """A sampling plan, deterministic for given documents, weights and settings regardless of partitioning.

    - ``documents``: each row's ``key`` and ``size``, with its ``source``, ``source_size`` and source ``target``.
    - ``quotas``: the number of blocks (``quota``) that each ``shard`` samples from each ``source``.
    - ``spans``: the word range from ``start`` to ``stop`` that a ``shard`` samples from a document in an ``epoch``.
    """

    documents: DataFrame
    quotas: DataFrame
    spans: DataFrame

    def taken(self) -> DataFrame:
        """Return each input row's id, sizes, target, source and sampled word count (``taken``), including repeats."""
        totals = self.spans.groupBy("row").agg(
            F.sum(col("stop") - col("start")).alias("taken")
        )
        joined = self.documents.join(totals, "row", "left").withColumn(
            "taken", zeroifnull("taken")
        )
        return joined.select(
            col("key.id").alias("doc_id"),
            "size",
            "source_size",
            "target",
            "taken",
            "source",
        )

    def apply(self, docs: DataFrame) -> DataFrame:
        """Return the sampled ``docs`` with their original columns, one row per document and epoch that samples it.

        Fully sampled documents are unchanged. Otherwise the text is reduced to the sampled spans with their original
        whitespace, and ``n_chars`` is updated if that column exists.
        """
        sorted_spans = sort_array(collect_list(struct("start", "stop")))
        is_partial = F.sum(col("stop") - col("start")) < F.max("size")
        passes = self.spans.groupBy("key", "row", "epoch").agg(
            when(is_partial, sorted_spans).alias("part")
        )
        passes_by_key = passes.groupBy("key").agg(
            collect_list(struct("part")).alias("passes")
        )
        df, lookup_col = join_one_row_per_key(
            docs, document_key("source"), passes_by_key
        )
        df = df.withColumn(lookup_col, explode(col(lookup_col)["passes"]))
        spans = col(lookup_col)["part"]
        df = df.withColumn(
            "text", when(spans.isNull(), col("text")).otherwise(_extract_excerpt(spans))
        )
        if "n_chars" in docs.columns:
            length = F.length("text").cast(docs.schema["n_chars"].dataType)
            df = df.withColumn(
                "n_chars", when(spans.isNull(), col("n_chars")).otherwise(length)
            )
        return df.drop(lookup_col)


def assign_cyclic_weights(
    docs: DataFrame, pattern: Sequence[float] = DEFAULT_WEIGHTS
) -> DataFrame:
    """Assign each ``source`` a ``weight`` by cycling through ``pattern``, in code point order with nulls last."""
    source_index = row_number().over(Window.orderBy(asc_nulls_last("source"))) - 1
    weight = lit([float(weight) for weight in pattern])[source_index % len(pattern)]
    return docs.select("source").distinct().withColumn("weight", weight)


def plan_mix(
    docs: DataFrame, weights: DataFrame, settings: MixSettings = MixSettings()
) -> MixPlan:
    """Build a sampling plan for ``docs`` from ``weights``, which has one ``weight`` per ``source``.

    Null is treated as a regular source. Sources without a positive weight and documents without words are never
    sampled. The mix is smaller than requested if the sources can't fill the volume within ``max_passes``, and empty if
    there are no documents. Duplicate rows are counted and sampled separately. Only id, text and source are used.
    """
    word_count = regexp_count(text_or_empty(), lit(WORD_PATTERN)).cast("long")
    doc_sizes = docs.select(
        document_key("source").alias("key"), "source", word_count.alias("size")
    )
    doc_sizes = stored(doc_sizes.withColumn("row", monotonically_increasing_id()))
    sources = stored(_compute_source_targets(doc_sizes, weights, settings))
    documents = join_null_safe(doc_sizes, broadcast_if_small(sources), ["source"])
    quotas = stored(apportion(sources, settings.shard_blocks)).join(
        broadcast_if_small(sources), "place"
    )
    # Force a sort-merge join: seats and bids scale with the corpus but are exploded from tiny tables, so Spark would
    # underestimate their size and broadcast them.
    selected_blocks = _select_blocks(quotas, settings).hint("merge")
    spans = _map_blocks_to_documents(documents, settings).join(
        selected_blocks, ["place", "block"]
    )
    return MixPlan(documents, quotas.select("shard", "source", "quota"), spans)


def apportion(parties: DataFrame, shard_seats: int) -> DataFrame:
    """Allocate seats among ``parties``, keyed by ``place``. The seat count is the rounded sum of ``votes``.

    Each party is capped at its ``capacity``, and ties go to the lower ``place``. Returns each party's ``quota`` in
    each ``shard`` of ``shard_seats`` seats, and ``first_seat``, the number of its seats in earlier shards.
    """
    n_seats = (
        int(
            (collect_scalar(parties, F.sum(col("votes").cast("decimal(28,6)"))) or 0)
            * 2
            + 1
        )
        // 2
    )
    # Explode in two stages to avoid skew, so that a large party's bids are distributed across tasks.
    chunks = parties.filter((col("votes") > 0) & (col("capacity") > 0)).select(
        "place",
        "votes",
        "capacity",
        explode(sequence(lit(0), col("capacity") - 1, lit(_BIDS_PER_ROW))),
    )
    seats = sequence("col", least(col("col") + _BIDS_PER_ROW, "capacity") - 1)
    bids = chunks.repartition("place", "col").select(
        "place", "votes", explode(seats).alias("seat")
    )
    bids = bids.withColumn("quotient", col("votes") / (2 * col("seat") + 1))
    # The reciprocals of the winning quotients are uniform between 0 and 2, so the ``lane`` partitions are balanced.
    bids = bids.withColumn(
        "lane", floor((isqrt(n_seats) + 1) / col("quotient"))
    ).withColumn("size", lit(1))
    allocated = _with_offsets(bids, [], [desc("quotient"), col("place")]).filter(
        col("offset") < n_seats
    )
    return allocated.groupBy(
        floor(col("offset") / shard_seats).alias("shard"), "place"
    ).agg(count("*").alias("quota"), F.min("seat").alias("first_seat"))


def _compute_source_targets(
    doc_sizes: DataFrame, weights: DataFrame, settings: MixSettings
) -> DataFrame:
    sources = doc_sizes.groupBy("source").agg(
        F.sum("size").alias("source_size"), count("*").alias("source_docs")
    )
    sources = join_null_safe(
        sources, weights.select("source", "weight"), ["source"], "left"
    )
    size = col("source_size")
    weight = greatest(col("weight").cast("double"), lit(0.0))
    limit = size * settings.max_passes

    # Water-filling: order sources by when they reach their limit. For each one, assume all earlier sources are capped
    # and divide the remaining volume by the remaining weight. The maximum is the true share per unit of weight.
    global_window = Window.partitionBy()
    fill_window = Window.orderBy(try_divide(limit, weight), "source")
    used_volume = F.sum(when(weight > 0, limit)).over(
        fill_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    remaining_weight = (
        F.sum(weight).over(global_window) - F.sum(weight).over(fill_window) + weight
    )
    remaining_volume = F.sum(size).over(global_window) * settings.volume - zeroifnull(
        used_volume
    )
    sources = sources.withColumn(
        "share", when(weight > 0, try_divide(remaining_volume, remaining_weight))
    )
    sources = sources.withColumn(
        "target", least(limit, zeroifnull(F.max("share").over(global_window)) * weight)
    )

    n_blocks = ceil(size / settings.block_words)
    full_passes = floor(try_divide("target", size))
    return sources.select(
        "source",
        "source_size",
        "source_docs",
        "target",
        row_number().over(Window.orderBy(asc_nulls_last("source"))).alias("place"),
        n_blocks.alias("blocks"),
        (n_blocks * ceil(try_divide("target", size))).alias("capacity"),
        (
            full_passes * n_blocks
            + (col("target") - full_passes * size) / settings.block_words
        ).alias("votes"),
    )


def _select_blocks(quotas: DataFrame, settings: MixSettings) -> DataFrame:
    """Select the ``block`` for each seat. A partial final block comes last in every epoch."""
    seat = explode(sequence("first_seat", col("first_seat") + col("quota") - 1))
    seats = quotas.repartition("shard", "place").withColumn("seat", seat)
    epoch = floor(col("seat") / col("blocks"))
    position = col("seat") % col("blocks")
    n_full_blocks = floor(col("source_size") / settings.block_words)
    start = xxhash64(lit(settings.seed), "source", epoch)
    permuted_block = pmod(
        start + position.cast("decimal(18,0)") * _STRIDE, n_full_blocks
    )
    block = when(position < n_full_blocks, permuted_block.cast("long")).otherwise(
        position
    )
    return seats.select("place", block.alias("block"), "shard", epoch.alias("epoch"))


def _map_blocks_to_documents(documents: DataFrame, settings: MixSettings) -> DataFrame:
    """Map each ``block`` of a source to the document word ranges it covers."""
    doc_hash = xxhash64(lit(settings.seed), "key")
    bucket = pmod(doc_hash, ceil(sqrt("source_docs")))
    non_empty_docs = documents.filter(col("size") > 0).select(
        "place", bucket.alias("lane"), "key", "row", "size"
    )
    doc_offsets = _with_offsets(
        non_empty_docs, ["place"], [doc_hash, col("key"), col("row")]
    )
    offset = col("offset")
    size = col("size")
    block_size = settings.block_words
    blocks = sequence(
        floor(offset / block_size), floor((offset + size - 1) / block_size)
    )
    start = col("block") * block_size - offset
    bounds = [
        greatest(start, lit(0)).alias("start"),
        least(start + block_size, size).alias("stop"),
    ]
    return doc_offsets.withColumn("block", explode(blocks)).select(
        "place", "block", "key", "row", "size", *bounds
    )


def _with_offsets(
    df: DataFrame, group_cols: Sequence[str], order_cols: Sequence[Column]
) -> DataFrame:
    """Add ``offset``, the exclusive running total of ``size`` per group, ordered by ``lane`` then ``order_cols``."""
    bucket_sizes = df.groupBy(*group_cols, "lane").agg(F.sum("size").alias("size"))
    base_offset = F.sum("size").over(
        Window.partitionBy(*group_cols).orderBy("lane")
    ) - col("size")
    bucket_offsets = stored(
        bucket_sizes.select(*group_cols, "lane", base_offset.alias("base"))
    )
    window = (
        Window.partitionBy(*group_cols, "lane")
        .orderBy(*order_cols)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    offset = col("base") + F.sum("size").over(window) - col("size")
    return df.join(bucket_offsets.hint("merge"), [*group_cols, "lane"]).withColumn(
        "offset", offset
    )


def _extract_excerpt(spans: Column) -> Column:
    def select_words(words: Column) -> Column:
        indices = flatten(
            transform(spans, lambda span: sequence(span["start"], span["stop"] - 1))
        )
        return array_join(transform(indices, lambda index: words[index]), "")

    return let(
        regexp_extract_all("text", lit(f"{WORD_PATTERN}{WHITESPACE_PATTERN}*"), 0),
        select_words,
    )


def query_source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the words sampled per document for a mix of 150% of the corpus, with source weights cycling 5, 2, 1."""
    docs = read_documents(spark, data_dir)
    return plan_mix(docs, assign_cyclic_weights(docs)).taken()
