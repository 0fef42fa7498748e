import os
import random
import re
from collections import Counter

import numpy as np
import pytest
from hypothesis import example, given, settings
from hypothesis import strategies as st

from tests.comparison import assert_same_rows, collect_rows
from tests.llm.brute_force import sha256
from tests.llm.corpora import documents, replace_words, edge_case_rows, random_text
from tillsight.llm.batches import counts_to_offsets
from tillsight.llm.pieces import split_into_pieces
from tillsight.llm.suffix_array import compute_permuted_lcp, build_suffix_array
from tillsight.llm.suffix_dedup import query_repeat_removals, remove_duplicate_spans
from tillsight.llm.tables import read_documents


def brute_force_dedup(texts, min_bytes):
    """Yield the removed duplicate spans and the remaining bytes for each text."""
    encoded_texts = [(text or "").encode() for text in texts]
    window_counts = Counter(
        encoded[i : i + min_bytes]
        for encoded in encoded_texts
        for i in range(len(encoded) - min_bytes + 1)
    )
    for encoded in encoded_texts:
        duplicate_mask = bytearray(len(encoded))
        for i in range(len(encoded) - min_bytes + 1):
            if window_counts[encoded[i : i + min_bytes]] > 1:
                duplicate_mask[i : i + min_bytes] = b"\1" * min_bytes
        kept_bytes = bytes(
            byte
            for byte, is_duplicate in zip(encoded, duplicate_mask)
            if not is_duplicate
        )
        yield [
            match.span() for match in re.finditer(b"\1+", duplicate_mask)
        ], kept_bytes


@settings(deadline=None, max_examples=300)
@given(st.lists(st.integers(1, 3), max_size=40), st.integers(1, 6))
@example([1], 500)
@example([2, 1, 1, 2, 1, 2, 1, 1], 40)
def test_suffix_array_and_lcp_match_brute_force(symbols, repeats):
    text = symbols * repeats + [0]
    suffix_array = build_suffix_array(np.array(text))
    assert suffix_array.tolist() == sorted(range(len(text)), key=lambda i: text[i:])
    predecessors, plcp = compute_permuted_lcp(np.array(text), suffix_array)
    for previous, current in zip(suffix_array, suffix_array[1:]):
        assert (predecessors[current], plcp[current]) == (
            previous,
            len(os.path.commonprefix([text[previous:], text[current:]])),
        )


@settings(deadline=None)
@given(
    st.lists(st.text("ab", max_size=60), min_size=1),
    st.integers(1, 12),
    st.integers(0, 11),
)
def test_pieces_cover_each_window_once_and_equal_windows_share_anchor(
    texts, window_size, slack
):
    buffer = "".join(texts).encode()
    offsets = counts_to_offsets([len(text) for text in texts])
    pieces = split_into_pieces(
        np.frombuffer(buffer, np.uint8),
        offsets,
        window_size,
        max(window_size - slack, 1),
    )
    actual = []
    for row, start, stop, anchor, occurrences in zip(*pieces):
        window_starts = range(start, stop - window_size + 1)
        actual += [(row, i, anchor) for i in window_starts]
        assert occurrences > 1 or len(
            {buffer[i : i + window_size] for i in window_starts}
        ) == len(window_starts)
    expected = [
        (row, i)
        for row in range(len(texts))
        for i in range(offsets[row], offsets[row + 1] - window_size + 1)
    ]
    assert [entry[:2] for entry in actual] == expected
    window_anchor_pairs = {
        (buffer[i : i + window_size], anchor) for _, i, anchor in actual
    }
    assert len(window_anchor_pairs) == len(dict(window_anchor_pairs))


@pytest.mark.parametrize(
    "shard_bytes, batch_rows",
    [(2**19, 10_000), (600, 17)],
    ids=["packed shards", "crowded"],
)
def test_removed_spans_match_brute_force(spark, configure, shard_bytes, batch_rows):
    configure({"spark.sql.execution.arrow.maxRecordsPerBatch": str(batch_rows)})
    base_text = random_text(1, 90, "cc")
    passage = random_text(2, 9)
    digits = "".join(map(str, range(100, 160)))
    texts = [
        *(replace_words(base_text, i) for i in range(0, 90, 9)),
        *[base_text] * 20,
        *(
            f"{random_text(100 + i, 12)} {passage} {random_text(200 + i, 12)}"
            for i in range(60)
        ),
        # With this small vocabulary, most anchors are shared but few windows are, and each text spans many shards.
        *(
            " ".join(random.Random(seed).choices(["one", "two", "six", "ten"], k=60))
            for seed in range(30)
        ),
        # Edge cases: exactly min_bytes, one byte short, self-overlapping, and duplicated only across a document boundary.
        *(
            f"<{digits[:40]}>",
            f"({digits[:40]})",
            f"<{digits[50:89]}>",
            f"({digits[50:89]})",
            "z" * 41,
            "y" * 40,
        ),
        *(digits[100:140], digits[100:120], digits[120:140], "xy" * 3000),
        *(f"ä{random_text(3, 10)}ä", f"Ĥ{random_text(3, 10)}ö"),
    ]
    rows = [*enumerate(texts), *edge_case_rows()]
    result = remove_duplicate_spans(
        documents(spark, rows), min_bytes=40, shard_bytes=shard_bytes
    ).collect()
    actual = [
        (row.doc_id, [tuple(span) for span in row.removed_spans], bytes(row.kept_bytes))
        for row in result
    ]
    assert_same_rows(
        actual,
        [
            (row[0], *expected)
            for row, expected in zip(
                rows, brute_force_dedup([row[1] for row in rows], 40)
            )
        ],
    )
    assert all(
        row.kept_text == row.kept_bytes.decode(errors="replace") and row.key == "extra"
        for row in result
    )


def test_query_matches_brute_force(spark, small_dir):
    doc_ids, texts = zip(
        *collect_rows(read_documents(spark, small_dir).select("doc_id", "text"))
    )
    expected = [
        (
            doc_id,
            len(text.encode()),
            len(text.encode()) - len(kept_bytes),
            len(spans),
            sha256(kept_bytes),
        )
        for doc_id, text, (spans, kept_bytes) in zip(
            doc_ids, texts, brute_force_dedup(texts, 400)
        )
    ]
    assert any(row[2] for row in expected)
    assert_same_rows(collect_rows(query_repeat_removals(spark, small_dir)), expected)
