"""Compute digests of formatted conversations to reconcile them with the source data."""

import hashlib
from collections.abc import Iterator
from itertools import groupby, islice
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from touchline.llm import chat
from touchline.llm.batches import split_text_batches

_DIGEST_SCHEMA = pa.schema(
    {
        "conv_id": pa.int64(),
        "n_turns": pa.int64(),
        "turns_sha256": pa.string(),
        "loss_chars": pa.int64(),
        "loss_sha256": pa.string(),
        "formatted_chars": pa.int64(),
    }
)


def audit_round_trip(
    turns_df: DataFrame, template: chat.ChatTemplate = chat.ChatTemplate(), **options
) -> DataFrame:
    """Format the turns, then summarise each conversation using only its output text and loss mask.

    `turns_sha256` hashes the role, a newline, the text and a newline for each of the `n_turns`
    turns; a null role is treated as empty. `loss_chars` and `loss_sha256` cover the unescaped text
    in the loss spans. `options` are passed to `chat.format_conversations`.

    Formatting and parsing use native Spark expressions. Spark's `sha2` would need an arbitrarily
    long conversation in a single value, so the parts are hashed incrementally instead. This is the
    only step that colocates a conversation's text in one task.
    """
    formatted_df = chat.format_conversations(turns_df, template, **options)
    parsed_df = formatted_df.withColumn(
        "turns", chat.parse_turns(F.col("text"), template)
    )
    turn_strings = F.transform(
        "turns",
        lambda turn: F.concat_ws("", turn.role, F.lit("\n"), turn.text, F.lit("\n")),
    )
    parts_df = parsed_df.select(
        F.col("conv_id").cast("long"),
        "part",
        chat.parse_continuation(F.col("text"), template).alias("continued"),
        F.try_element_at("turns", F.lit(-1)).role.alias("last_role"),
        F.size("turns").alias("n_turns"),
        F.array_join(turn_strings, "").alias("said"),
        chat.extract_loss_text(F.col("text"), F.col("loss_spans")).alias("learnt"),
        F.length("text").alias("formatted_chars"),
    )
    sorted_df = parts_df.repartition("conv_id").sortWithinPartitions("conv_id", "part")
    return sorted_df.mapInArrow(_digest_batches, from_arrow_schema(_DIGEST_SCHEMA))


def _digest_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    parts = (
        part
        for batch in split_text_batches(batches, "said")
        for part in batch.to_pylist()
    )
    rows = (
        _digest_conversation(*group) for group in groupby(parts, itemgetter("conv_id"))
    )
    while batch_rows := list(islice(rows, 1000)):
        yield pa.RecordBatch.from_pylist(batch_rows, _DIGEST_SCHEMA)


def _digest_conversation(conv_id: int | None, parts: Iterator[dict]) -> dict:
    turns_hash = hashlib.sha256()
    loss_hash = hashlib.sha256()
    row = {"conv_id": conv_id, "n_turns": 0, "loss_chars": 0, "formatted_chars": 0}
    last_role = ""
    for part in parts:
        for text in part["continued"]:
            turns_hash.update(f"{last_role}\n{text}\n".encode())
        if part["n_turns"]:
            last_role = part["last_role"] or ""
        turns_hash.update(part["said"].encode())
        loss_hash.update(part["learnt"].encode())
        row["n_turns"] += len(part["continued"]) + part["n_turns"]
        row["loss_chars"] += len(part["learnt"])
        row["formatted_chars"] += part["formatted_chars"]
    return row | {
        "turns_sha256": turns_hash.hexdigest(),
        "loss_sha256": loss_hash.hexdigest(),
    }
