"""A fixed-size Bloom filter for filtering or pre-aggregating rows before a shuffle."""

import uuid
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    call_function,
    col,
    lit,
    pmod,
    shiftright,
    xxhash64,
)

from tillsight.functions import ColumnOrName
from tillsight.sources.scratch import materialize

# At most 16 MB. The false positive rate is below 1% for up to five million keys and rises gradually beyond that.
FILTER_WORDS = 2**20
_BITS_PER_KEY = 4


class BloomFilter:
    """Approximate membership test for the rows of ``keys``. May return false positives, but never false negatives."""

    def __init__(self, keys: DataFrame, num_words: int = FILTER_WORDS):
        self._words = num_words
        word_index, mask = self._place(keys.columns)
        self._table = materialize(
            keys.groupBy(word_index.alias("word")).agg(bit_or(mask).alias("bits"))
        )

    def mark(
        self, df: DataFrame, key_cols: Sequence[ColumnOrName], output_col: str
    ) -> DataFrame:
        """Flag possible matches in ``output_col``. ``key_cols`` must have the same types as the filter's keys."""
        word_index, mask = self._place(key_cols)
        word_col = f"_word_{uuid.uuid4().hex}"
        joined = df.join(
            broadcast(self._table.toDF(word_col, output_col)),
            word_index == col(word_col),
            "left",
        ).drop(word_col)
        return joined.withColumn(
            output_col, col(output_col).bitwiseAND(mask).eqNullSafe(mask)
        )

    def narrow(self, df: DataFrame, key_cols: Sequence[ColumnOrName]) -> DataFrame:
        """Return the rows whose key may be in the filter."""
        return (
            self.mark(df, key_cols, "_possible").filter("_possible").drop("_possible")
        )

    def _place(self, key_cols: Sequence[ColumnOrName]) -> tuple[Column, Column]:
        """Hash a key to a single word index and bitmask. Shifts use only the low six bits of the shift amount."""
        key_hash = xxhash64(*key_cols)
        mask = lit(0).cast("bigint")
        for i in range(_BITS_PER_KEY):
            shift = shiftright(key_hash, 58 - 6 * i).cast("int")
            mask = mask.bitwiseOR(
                call_function("shiftleft", lit(1).cast("bigint"), shift)
            )
        return pmod(key_hash, self._words), mask
