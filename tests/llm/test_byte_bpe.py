import os

import pytest
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.comparison import assert_same_rows, collect_rows
from tests.llm.brute_force import sha256
from tests.llm.corpora import documents, edge_case_rows, table
from tillsight.llm.byte_bpe import (
    RANK_FILE,
    SPLIT_PATTERN,
    Tokenizer,
    decode,
    query_token_round_trip,
    read_ranks,
)

FRAGMENTS = [
    *" \n\t\r\x1c\x85  '’.。-_1٣é漢の😀",
    "  ",
    "s",
    "ll",
    "the",
    "'re",
    "<|endoftext|>",
]


@pytest.fixture(scope="module")
def library():
    ranks = read_ranks(os.path.join(os.environ["TOKENIZER_DIR"], RANK_FILE))
    return tiktoken.Encoding(
        "whole texts", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )


@pytest.fixture(scope="module")
def eager_splitter(spark):
    return Tokenizer(spark, chunk_chars=1)


@settings(deadline=None, max_examples=500)
@given(text=st.lists(st.sampled_from(FRAGMENTS)).map("".join))
def test_chunking_at_every_safe_boundary_preserves_token_ids(
    library, eager_splitter, text
):
    assert eager_splitter.encode(text).tolist() == library.encode_ordinary(text)


def test_encodes_long_text_without_safe_boundaries(library, tokenizer):
    text = "я1" * 150_000 + " end"
    assert tokenizer.encode(text).tolist() == library.encode_ordinary(text)
    padded_text = " " * 1_100_000 + "x"
    assert (
        tokenizer.decode(tokenizer.encode(padded_text).tolist()) == padded_text.encode()
    )


def test_query_matches_tiktoken_and_encodes_once(spark, library, tmp_path):
    rows = [(1, "it's <|endoftext|>  \n\n 12"), *edge_case_rows()]
    documents(spark, rows).write.parquet(str(tmp_path / "documents.parquet"))
    ids_per_doc = [
        list(map(str, library.encode_ordinary(row[1] or ""))) for row in rows
    ]
    expected = [
        (row[0], len(ids), sha256(",".join(ids)), sha256(row[1] or ""))
        for row, ids in zip(rows, ids_per_doc)
    ]
    result = query_token_round_trip(spark, str(tmp_path))
    assert_same_rows(collect_rows(result), expected)
    plan = result._jdf.queryExecution().executedPlan().toString()
    assert plan.count("token_ids(") == 1 and "Exchange" not in plan


def test_decode_returns_raw_bytes_and_null_for_unknown_ids(spark, library, tokenizer):
    partial_utf8_id = library.encode_single_token(b"\xf0")
    encoded = table(
        spark,
        "id int, token_ids array<int>",
        [(1, [partial_utf8_id]), (2, []), (3, None), (4, [10**6]), (5, [None])],
    )
    expected = [(1, b"\xf0"), (2, b""), (3, None), (4, None), (5, None)]
    assert_same_rows(
        collect_rows(decode(encoded, tokenizer).select("id", "decoded")), expected
    )
