"""Quality filters with adaptive thresholds per language and source, using only built-in Spark functions.

Typical values vary by group: German words are long, and programming forums are full of symbols. Each signal is
therefore sketched per language and source, and a document fails if it lies far outside its group's quartiles (Tukey's
fences). Unlike a percentile cutoff, this removes nothing from a group without outliers.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_distinct,
    array_join,
    coalesce,
    col,
    collect_list,
    concat_ws,
    flatten,
    get,
    greatest,
    inline,
    length,
    lit,
    map_from_entries,
    regexp_count,
    regexp_extract_all,
    sequence,
    size,
    sort_array,
    split,
    struct,
    transform,
    try_divide,
    when,
)

from tillsight.functions import prevent_inlining
from tillsight.llm import quantile_sketch
from tillsight.llm.frames import (
    WORD_PATTERN,
    attach,
    let,
    stored,
    text_or_empty,
    with_struct_fields,
)
from tillsight.llm.tables import read_documents
from tillsight.operators.joins import broadcast_if_small, join_null_safe

SYMBOL_PATTERN = r"[#*$%&|<>]"
MIN_WORDS = 10
MAX_REPEAT_PERCENT = 20
WINDOW_WORDS = 5

COUNT_COLUMNS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "n_lines",
    "n_capitals",
)


@dataclass(frozen=True)
class Signal:
    """A ratio of two count columns. ``min_spread`` is the minimum interquartile range (IQR) used for the fences."""

    name: str
    part: str
    whole: str
    min_spread: float
    two_sided: bool = False

    def value(self) -> Column:
        """Return the ratio, or null if the denominator is zero."""
        return try_divide(self.part, self.whole)


SIGNALS = (
    Signal("word_length", "word_chars", "n_words", 0.75, two_sided=True),
    Signal("symbols", "n_symbols", "n_words", 0.03),
    Signal("duplicate_lines", "n_dup_lines", "n_lines", 0.1),
    Signal("repeated_words", "n_repeat_words", "n_words", 0.05),
    Signal("capitals", "n_capitals", "word_chars", 0.1),
)


def add_quality_counts(docs: DataFrame) -> DataFrame:
    """Add ``base_failed`` and the ``COUNT_COLUMNS``, computed over the full text. Null texts get zero counts.

    ``n_lines`` counts lines containing a word, and ``n_dup_lines`` those that duplicate an earlier line.
    ``n_repeat_words`` counts the words covered by repeated 5-grams. ``base_failed`` flags documents that fail the fixed
    rules for all sources: fewer than ten words, or more than 20% repeated words. All rows and columns are preserved,
    except that existing columns with these names are replaced.
    """
    text = text_or_empty()
    non_blank_lines = F.filter(split(text, "\n"), lambda line: line.rlike(WORD_PATTERN))

    def build_counts(words: Column, lines: Column) -> Column:
        counts = {
            "n_words": size(words),
            "word_chars": length(array_join(words, "")),
            "n_symbols": regexp_count(text, lit(SYMBOL_PATTERN)),
            "n_dup_lines": size(lines) - size(array_distinct(lines)),
            "n_repeat_words": when(
                size(words) > WINDOW_WORDS,
                let(_word_ngrams(words), _count_repeated_words),
            ).otherwise(0),
            "n_lines": size(lines),
            "n_capitals": regexp_count(text, lit(r"\p{Lu}")),
        }
        return struct(
            *(counts[name].cast("long").alias(name) for name in COUNT_COLUMNS)
        )

    all_words = regexp_extract_all(text, lit(WORD_PATTERN), 0)
    all_counts = let(
        all_words,
        lambda words: let(non_blank_lines, lambda lines: build_counts(words, lines)),
    )
    counts_df = with_struct_fields(docs, prevent_inlining(all_counts))
    too_repetitive = 100 * col("n_repeat_words") > MAX_REPEAT_PERCENT * col("n_words")
    return counts_df.withColumn(
        "base_failed", (col("n_words") < MIN_WORDS) | too_repetitive
    )


def sketch_signals(
    counts_df: DataFrame, signals: Sequence[Signal] = SIGNALS
) -> DataFrame:
    """Build a quantile sketch per ``lang``, ``source`` and ``signal``. Sketches of separate batches can be unioned."""
    values = [
        struct(lit(signal.name).alias("signal"), signal.value().alias("value"))
        for signal in signals
    ]
    unpivoted = counts_df.select("lang", "source", inline(array(*values)))
    return quantile_sketch.sketch(unpivoted, ["lang", "source", "signal"], "value")


def compute_group_quartiles(sketches: DataFrame, min_docs: int = 30) -> DataFrame:
    """Return a map of ``quartiles`` by signal for each ``lang`` and ``source``. Null is a regular value for both keys.

    A group with fewer than ``min_docs`` documents falls back to the merged sketches of its language, or to those of
    the whole corpus if the language also has too few.
    """
    sketches = stored(sketches)

    def compute_level(name: str, keys: list[str], min_count: int) -> DataFrame:
        quartiles = quantile_sketch.quantiles(
            quantile_sketch.merge(sketches, keys), keys, {"lower": 0.25, "upper": 0.75}
        )
        return quartiles.select(
            *keys, when(col("count") >= min_count, struct("lower", "upper")).alias(name)
        )

    levels = compute_level("own", ["lang", "source", "signal"], min_docs)
    levels = join_null_safe(
        levels,
        compute_level("language", ["lang", "signal"], min_docs),
        ["lang", "signal"],
    )
    levels = levels.join(compute_level("corpus", ["signal"], 0), "signal")
    entries = collect_list(struct("signal", coalesce("own", "language", "corpus")))
    return levels.groupBy("lang", "source").agg(
        map_from_entries(entries).alias("quartiles")
    )


def flag_outliers(
    counts_df: DataFrame,
    quartiles: DataFrame,
    signals: Sequence[Signal] = SIGNALS,
    iqr_multiplier: float = 3.0,
) -> DataFrame:
    """Add ``kept`` and ``failed_signals``, the signals more than ``iqr_multiplier`` IQRs outside the group's quartiles.

    A document is kept unless it fails a signal or ``base_failed`` is set. A signal passes if its group has no quartiles
    or its value lies exactly on a fence. Duplicate rows count toward the quartiles and get the same result.
    """

    def check_signal(signal: Signal, bounds: Column) -> Column:
        margin = iqr_multiplier * greatest(
            bounds["upper"] - bounds["lower"], lit(signal.min_spread)
        )
        too_low = lit(signal.two_sided) & (signal.value() < bounds["lower"] - margin)
        return when(too_low | (signal.value() > bounds["upper"] + margin), signal.name)

    def build_output_columns(group: Column) -> dict[str, Column]:
        failed = array_compact(
            array(
                *(
                    check_signal(signal, group["quartiles"][signal.name])
                    for signal in signals
                )
            )
        )
        return {
            "failed_signals": failed,
            "kept": ~col("base_failed") & (size(failed) == 0),
        }

    join_key = struct("lang", "source")
    return attach(
        counts_df,
        join_key,
        broadcast_if_small(quartiles.select(join_key.alias("key"), "quartiles")),
        build_output_columns,
    )


def filter_by_quality(docs: DataFrame) -> DataFrame:
    """Return the documents that pass thresholds derived from ``docs``, with their counts. Text is never shuffled."""
    counts_df = add_quality_counts(docs)
    flagged_df = flag_outliers(
        counts_df, compute_group_quartiles(sketch_signals(counts_df))
    )
    return flagged_df.filter("kept").drop("base_failed", "failed_signals", "kept")


def _word_ngrams(words: Column) -> Column:
    starts = sequence(lit(0), size(words) - WINDOW_WORDS)
    return transform(
        starts,
        lambda start: concat_ws(" ", *(words[start + i] for i in range(WINDOW_WORDS))),
    )


def _count_repeated_words(windows: Column) -> Column:
    """Count the words covered by repeated n-grams, which are found by sorting so that duplicates are adjacent."""

    def count_covered_words(sorted_windows: Column) -> Column:
        def is_duplicate(entry: Column, index: Column) -> Column:
            return entry["window"].isin(
                get(sorted_windows, index - 1)["window"],
                get(sorted_windows, index + 1)["window"],
            )

        starts = F.filter(sorted_windows, is_duplicate)["start"]
        positions = transform(
            starts, lambda start: sequence(start, start + WINDOW_WORDS - 1)
        )
        return size(array_distinct(flatten(positions)))

    indexed_windows = transform(
        windows,
        lambda window, start: struct(window.alias("window"), start.alias("start")),
    )
    all_distinct = size(array_distinct(windows)) == size(windows)
    return when(all_distinct, 0).otherwise(
        let(sort_array(indexed_windows), count_covered_words)
    )


def query_quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality counts, whether it is kept, and its failed signals."""
    docs = read_documents(spark, data_dir)
    counts_df = stored(
        add_quality_counts(docs).select(
            "doc_id", "lang", "source", *COUNT_COLUMNS, "base_failed"
        )
    )
    flagged_df = flag_outliers(
        counts_df, compute_group_quartiles(sketch_signals(counts_df))
    )
    return flagged_df.select(
        "doc_id", *COUNT_COLUMNS[:5], "base_failed", "kept", "failed_signals"
    )
