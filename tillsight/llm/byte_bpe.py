"""Byte-level BPE encoding and decoding, using tiktoken and a local rank file.

Both operations are row-wise and need no shuffle. Only the fixed-size vocabulary is broadcast.
"""

import base64
import os
from collections.abc import Iterator
from itertools import pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import regex
import tiktoken
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array_join,
    arrow_udf,
    col,
    make_valid_utf8,
    sha2,
    size,
)

from tillsight.llm.batches import limit_arrow_batch_size, counts_to_offsets
from tillsight.llm.frames import text_or_empty
from tillsight.llm.tables import read_documents

RANK_FILE = "byte_bpe_multi_50k.tiktoken"
# Pre-tokenization pattern the rank files were trained with. Merges never cross match boundaries.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
CHUNK_CHARS = 32_768

# Positions where a SPLIT_PATTERN match ends regardless of what follows: at the start of whitespace and, for text
# without whitespace, between a Latin, kana or Han letter and punctuation.
_SAFE_BOUNDARY = r"(?<=\S)(?=[ \t\r\n])|(?<=[A-Za-zぁ-ゖ一-龥])(?=\p{P})"


class Tokenizer:
    """A BPE tokenizer for use in Spark tasks. Each Python worker loads the broadcast vocabulary once."""

    def __init__(
        self,
        spark: SparkSession,
        rank_file: str | None = None,
        chunk_chars: int = CHUNK_CHARS,
    ):
        """Load ``rank_file`` from local disk, defaulting to the multilingual file in ``TOKENIZER_DIR``."""
        ranks = read_ranks(
            rank_file or os.path.join(os.environ["TOKENIZER_DIR"], RANK_FILE)
        )
        self._shared = spark.sparkContext.broadcast(
            (_load_encoding(ranks, SPLIT_PATTERN), ranks)
        )
        self._chunk_chars = chunk_chars

    def encode(self, text: str) -> np.ndarray:
        """Encode text of any length to token ids. Special token strings are treated as ordinary text."""
        return np.concatenate(
            [
                np.array(self._encode_chunk(chunk), np.int32)
                for chunk in self._chunks(text)
            ]
        )

    def decode(self, ids: list[int]) -> bytes | None:
        """Decode token ids to bytes, which may contain partial characters. Return None if any id is unknown."""
        encoding, _ = self._shared.value
        try:
            return encoding.decode_bytes(ids)
        except (KeyError, OverflowError):
            return None

    def _chunks(self, text: str) -> Iterator[str]:
        start = 0
        while len(text) - start > self._chunk_chars:
            boundary = regex.search(_SAFE_BOUNDARY, text, pos=start + self._chunk_chars)
            if boundary is None:
                break
            yield text[start : boundary.start()]
            start = boundary.start()
        yield text[start:]

    def _encode_chunk(self, chunk: str) -> list[int]:
        encoding, ranks = self._shared.value
        if len(chunk) <= 8 * CHUNK_CHARS:
            return encoding.encode_ordinary(chunk)
        # tiktoken's regex engine overflows its stack on very long whitespace runs, so pass it one match at a time.
        unsplit = _load_encoding(ranks, r"(?s).+")
        return [
            token
            for match in regex.finditer(SPLIT_PATTERN, chunk)
            for token in unsplit.encode_ordinary(match[0])
        ]


def read_ranks(path: str) -> dict[bytes, int]:
    """Read a rank file with one Base64-encoded token and its id per line."""
    entries = (
        line.split() for line in Path(path).read_bytes().splitlines() if line.strip()
    )
    return {base64.b64decode(token): int(rank) for token, rank in entries}


def encode(docs: DataFrame, tokenizer: Tokenizer) -> DataFrame:
    """Tokenize ``text`` into ``token_ids`` without truncation. Null or empty text gives an empty array.

    Invalid UTF-8 is treated as U+FFFD. All rows and columns are preserved, but an existing ``token_ids`` is replaced.
    """

    @arrow_udf("array<int>")
    def encode_batch(texts: pa.Array) -> pa.Array:
        ids = [tokenizer.encode(text) for text in texts.to_pylist()]
        return pa.ListArray.from_arrays(
            counts_to_offsets([len(row) for row in ids]).astype(np.int32),
            np.concatenate(ids),
        )

    limit_arrow_batch_size(docs.sparkSession)
    # Marked nondeterministic only to stop Spark from re-evaluating the UDF for each expression that reads the ids.
    return docs.withColumn(
        "token_ids", encode_batch.asNondeterministic()(make_valid_utf8(text_or_empty()))
    )


def decode(encoded: DataFrame, tokenizer: Tokenizer) -> DataFrame:
    """Decode ``token_ids`` into a binary ``decoded`` column. A null array, null id or unknown id gives null."""

    @arrow_udf("binary")
    def decode_batch(id_lists: pa.Array) -> pa.Array:
        ids = id_lists.values.fill_null(-1).to_numpy()
        bounds = pairwise(id_lists.offsets.to_pylist())
        texts = [tokenizer.decode(ids[start:stop].tolist()) for start, stop in bounds]
        return pa.array(texts, pa.binary(), mask=id_lists.is_null())

    limit_arrow_batch_size(encoded.sparkSession)
    return encoded.withColumn("decoded", decode_batch("token_ids"))


def _load_encoding(ranks: dict[bytes, int], pattern: str) -> tiktoken.Encoding:
    return tiktoken.Encoding(
        "local", pat_str=pattern, mergeable_ranks=ranks, special_tokens={}
    )


def query_token_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's token count, plus digests of its ids and decoded bytes to verify the round trip."""
    tokenizer = Tokenizer(spark)
    return decode(encode(read_documents(spark, data_dir), tokenizer), tokenizer).select(
        "doc_id",
        size("token_ids").cast("long").alias("n_tokens"),
        sha2(array_join(col("token_ids").cast("array<string>"), ","), 256).alias(
            "ids_sha256"
        ),
        sha2("decoded", 256).alias("decoded_sha256"),
    )
