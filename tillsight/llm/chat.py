"""Format conversations as training text, with loss masks, attachment lists and token counts.

Turns are formatted before the shuffle, then concatenated into *segments*. A typical conversation fits in one segment.
A very long one is split across segments and tasks, which keeps row and task sizes bounded.
"""

import hashlib
from collections.abc import Iterable, Iterator
from itertools import groupby, islice
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    asc_nulls_last,
    coalesce,
    col,
    collect_list,
    count,
    every,
    flatten,
    floor,
    length,
    lit,
    sort_array,
    struct,
    transform,
)

from tillsight.functions import prevent_inlining
from tillsight.llm.batches import Columns, map_batches, map_partitions, get_column_type
from tillsight.llm.byte_bpe import Tokenizer
from tillsight.llm.chat_template import TokenCosts, format_turn, parse_turns, unescape
from tillsight.llm.content_parts import parse_part

BLOCK_TURNS = 4096
SEGMENT_CHARS = 2**20

_CONTENT_TYPES = {"text": "string", "parts": "array<struct"}
_FORMATTED_FIELDS = {
    "text": "string",
    "loss_spans": "array<struct<start:long,stop:long>>",
    "attachments": "array<struct<kind:string,uri:string,start:long,n_tokens:long>>",
    "n_tokens": "long",
}
_AUDIT_FIELDS = {
    "n_turns": "long",
    "turns_sha256": "string",
    "loss_chars": "long",
    "loss_sha256": "string",
    "formatted_chars": "long",
    "n_tokens": "long",
    "n_attachments": "long",
}
_AUDITS_PER_BATCH = 4096


def format_conversations(
    turns: DataFrame,
    tokenizer: Tokenizer,
    costs: TokenCosts = TokenCosts(),
    block_turns: int = BLOCK_TURNS,
    segment_chars: int = SEGMENT_CHARS,
) -> DataFrame:
    """Format rows of ``conv_id``, ``turn``, ``role``, and ``text`` or typed ``parts``. With both, the text comes first.

    A null text, role or parts list is treated as empty, and a null ``conv_id`` is a valid grouping key. Turns are
    sorted by ``turn`` (nulls last), then by role and content. Duplicate rows are kept as separate turns. Other columns
    are ignored, and empty input returns no rows.

    Returns one row per segment, ordered within its ``conv_id`` by ``block`` and ``segment``. Each has the ``text`` of
    complete turns, sorted ``loss_spans`` and ``attachments`` with code point offsets into that text, and ``n_tokens``
    including attachment tokens. A block covers ``block_turns`` turn numbers and is split roughly every
    ``segment_chars`` characters. ``is_whole`` flags single-segment conversations with a non-null id and turn numbers.
    """
    block = floor(col("turn") / block_turns)
    block_window = Window.partitionBy("conv_id", "block")
    formatted = _format_turns(turns, tokenizer, costs).withColumn("block", block)
    turn_window = block_window.orderBy(asc_nulls_last("turn"), "role", "text")
    offset = F.sum(length("text")).over(
        turn_window.rowsBetween(Window.unboundedPreceding, 0)
    ) - length("text")
    segmented = formatted.withColumn("before", offset).withColumn(
        "segment", floor(col("before") / segment_chars)
    )
    aggregated = segmented.groupBy("conv_id", "block", "segment").agg(
        sort_array(
            collect_list(struct("before", "text", "loss_spans", "attachments"))
        ).alias("turns"),
        F.min("before").alias("origin"),
        F.sum("n_tokens").alias("n_tokens"),
    )
    text = array_join(col("turns.text"), "").alias("text")
    offset_cols = [
        _concat_with_offsets("loss_spans", ["start", "stop"]),
        _concat_with_offsets("attachments", ["start"]),
    ]
    with_counts = aggregated.withColumn("n_segments", count("*").over(block_window))
    flagged = with_counts.join(
        _find_single_block_conversations(turns, block), ["conv_id", "block"], "left"
    )
    # Prevent filter pushdown on this column so that whole and split conversations can reuse the same shuffle.
    is_whole = prevent_inlining(
        col("is_sole").isNotNull() & (col("n_segments") == 1)
    ).alias("is_whole")
    return flagged.select(
        "conv_id", "block", "segment", text, *offset_cols, "n_tokens", is_whole
    )


def audit_conversations(segments: DataFrame) -> DataFrame:
    """Parse formatted conversations and compute digests for reconciliation with the source data.

    Returns, per ``conv_id``: ``n_turns``; ``turns_sha256``, over each turn's newline-terminated role and content;
    ``loss_chars`` and ``loss_sha256``, over the unescaped text in the loss spans; ``formatted_chars``, ``n_tokens``
    and ``n_attachments``. Rows flagged ``is_whole`` need no shuffle. SHA-256 digests can't be merged, so the other
    segments are repartitioned by conversation and hashed in order.
    """

    def audit_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        rows = (row for batch in batches for row in batch.to_pylist())
        audits = (
            {"conv_id": conv_id, **_audit_conversation(group)}
            for conv_id, group in groupby(rows, itemgetter("conv_id"))
        )
        while chunk := list(islice(audits, _AUDITS_PER_BATCH)):
            yield {name: [audit[name] for audit in chunk] for name in chunk[0]}

    whole = segments.filter("is_whole")
    split = segments.filter(~col("is_whole"))
    ordered = split.repartition("conv_id").sortWithinPartitions(
        "conv_id", asc_nulls_last("block"), "segment"
    )
    schema = _schema({"conv_id": get_column_type(segments, "conv_id"), **_AUDIT_FIELDS})
    return map_partitions(whole, audit_partition, schema).union(
        map_partitions(ordered, audit_partition, schema)
    )


def _find_single_block_conversations(turns: DataFrame, block: Column) -> DataFrame:
    """Return the ``conv_id`` and ``block`` of single-block conversations, without scanning their text."""
    is_single_block = every(block.isNotNull()) & (F.min(block) == F.max(block))
    return (
        turns.groupBy("conv_id")
        .agg(F.min(block).alias("block"), is_single_block.alias("is_sole"))
        .filter("is_sole")
    )


def _format_turns(
    turns: DataFrame, tokenizer: Tokenizer, costs: TokenCosts
) -> DataFrame:
    def count_tokens(text: str) -> int:
        return len(tokenizer.encode(text))

    def format_batch(batch: pa.RecordBatch) -> Columns:
        formatted = []
        for row in batch.drop_columns(["conv_id", "turn"]).to_pylist():
            parts = map(
                parse_part, [{"text": row.get("text")}, *(row.get("parts") or [])]
            )
            formatted.append(format_turn(row["role"], parts, count_tokens, costs))
        columns = {
            name: [getattr(turn, name) for turn in formatted]
            for name in _FORMATTED_FIELDS
        }
        return {
            "conv_id": batch["conv_id"],
            "turn": batch["turn"],
            "role": batch["role"],
            **columns,
        }

    dtypes = dict(turns.dtypes)
    content_cols = [
        name
        for name, prefix in _CONTENT_TYPES.items()
        if dtypes.get(name, "").startswith(prefix)
    ]
    if not content_cols:
        raise ValueError("turns need a text column, or an array of structs named parts")
    projected = turns.select(
        "conv_id", "turn", coalesce("role", lit("")).alias("role"), *content_cols
    )
    key_fields = {
        "conv_id": dtypes["conv_id"],
        "turn": dtypes["turn"],
        "role": "string",
    }
    return map_batches(projected, format_batch, _schema(key_fields | _FORMATTED_FIELDS))


def _concat_with_offsets(name: str, offset_fields: list[str]) -> Column:
    """Concatenate the ``name`` arrays of all turns, making ``offset_fields`` relative to the segment start."""

    def shift_offsets(turn: Column, entry: Column) -> Column:
        shifted = entry
        for field in offset_fields:
            shifted = shifted.withField(
                field, entry[field] + turn["before"] - col("origin")
            )
        return shifted

    arrays = transform(
        "turns",
        lambda turn: transform(turn[name], lambda entry: shift_offsets(turn, entry)),
    )
    return flatten(arrays).alias(name)


def _audit_conversation(segments: Iterable[dict]) -> dict:
    turns_hash = hashlib.sha256()
    loss_hash = hashlib.sha256()
    totals = dict.fromkeys(_AUDIT_FIELDS, 0)
    for segment in segments:
        for role, content in parse_turns(segment["text"]):
            turns_hash.update(f"{role}\n{content}\n".encode())
            totals["n_turns"] += 1
        for span in segment["loss_spans"]:
            loss_text = unescape(segment["text"][span["start"] : span["stop"]])
            loss_hash.update(loss_text.encode())
            totals["loss_chars"] += len(loss_text)
        totals["formatted_chars"] += len(segment["text"])
        totals["n_tokens"] += segment["n_tokens"]
        totals["n_attachments"] += len(segment["attachments"])
    return totals | {
        "turns_sha256": turns_hash.hexdigest(),
        "loss_sha256": loss_hash.hexdigest(),
    }


def _schema(dtypes: dict[str, str]) -> str:
    return ", ".join(f"{name} {dtype}" for name, dtype in dtypes.items())
