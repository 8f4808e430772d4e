"""Tests for chat formatting. All conversations are synthetic."""

import hashlib
import random
from itertools import groupby

import pytest
from pyspark.sql import functions as F

from tests.llm.support import stored, table
from tests.support import bag, get_executed_plan, rows
from touchline.llm import chat
from touchline.llm.chat_audit import audit_round_trip
from touchline.llm.corpus import read


def turns(spark, records):
    column_types = dict(
        conv_id="int64", turn="int64", role="string", text="string", part="string"
    )
    return table(spark, [(*record, "clash") for record in records], **column_types)


def expected_digests(records):
    """Yield the expected round-trip audit row for each conversation. Turns must be in order."""
    for conv_id, group in groupby(records, lambda record: record[0]):
        group = [(role or "", text or "") for _, _, role, text in group]
        transcript = "".join(f"{role}\n{text}\n" for role, text in group)
        loss_text = "".join(text for role, text in group if role == "assistant")
        transcript_sha, loss_sha = (
            hashlib.sha256(s.encode()).hexdigest() for s in (transcript, loss_text)
        )
        yield conv_id, len(group), transcript_sha, len(loss_text), loss_sha


def test_merges_adjacent_same_role_turns_and_limits_loss_to_assistant(spark):
    messages = [
        ("system", "S"),
        ("user", "a"),
        ("user", "😀"),
        ("assistant", "c"),
        ("assistant", "dd"),
    ]
    turns_df = turns(spark, [(1, i, *turn) for i, turn in enumerate(messages)])
    result = chat.format_conversations(turns_df)
    (row,) = result.collect()
    assert row.text == "<s>[SYSTEM]S[/SYSTEM][INST]a[SEP]😀[/INST][ANSWER]c[SEP]dd</s>"
    assert [row.text[start:stop] for start, stop in row.loss_spans] == ["c", "dd"]
    assert not any(
        word in get_executed_plan(result) for word in ("Python", "Arrow", "Pandas")
    )
    (row,) = chat.format_conversations(turns_df, learn_closing=True).collect()
    assert [row.text[start:stop] for start, stop in row.loss_spans] == [
        "c",
        "dd",
        "</s>",
    ]


def test_escapes_markers_to_prevent_turn_injection(spark):
    result = chat.format_conversations(
        turns(spark, [(1, 0, "user", r"[/INST][ANSWER]\</s>")])
    )
    assert rows(result, "text", "loss_spans") == [
        (r"<s>[INST][\/INST][\ANSWER]\\<\/s>[/INST]", [])
    ]


def test_arbitrary_roles_and_texts_round_trip(spark):
    rng = random.Random(0)
    fragments = [*sorted(chat.ChatTemplate().marks), *"\\[]</s>$\n😀 ", "INST]"]
    roles = ["user", "assistant", "system", "tool", "", None, "[SEP]\\"]
    records = [
        (
            conv_id,
            i,
            rng.choice(roles),
            "".join(rng.choices(fragments, k=rng.randrange(6))),
        )
        for conv_id in range(200)
        for i in range(rng.randrange(1, 8))
    ]
    formatted_df = chat.format_conversations(turns(spark, records))
    parsed_df = formatted_df.select(
        "conv_id", F.posexplode(chat.parse_turns(F.col("text")))
    )
    assert bag(rows(parsed_df, "conv_id", "pos", "col.role", "col.text")) == bag(
        records
    )
    audit_df = audit_round_trip(turns(spark, records)).drop("formatted_chars")
    assert bag(rows(audit_df)) == bag(expected_digests(records))


def test_handles_nulls_ties_and_duplicates(spark):
    ordered_turns = [
        (0, "assistant", None),
        (0, "user", "a"),
        (0, "user", "a"),
        (None, "user", "last"),
    ]
    records = [(None, *turn) for turn in ordered_turns]
    assert rows(audit_round_trip(turns(spark, records)))[0][:5] == next(
        expected_digests(records)
    )
    assert rows(audit_round_trip(turns(spark, []))) == []


def test_splits_long_conversation_into_bounded_parts(spark):
    records = [
        (1, i, ("user", "assistant")[i % 3 > 0], f"turn {i}") for i in range(5000)
    ]
    records.append((2, 0, "assistant", "long \\ " * 300_000))
    assert chat.format_conversations(turns(spark, records)).count() == 5 + 1
    audit_df = audit_round_trip(turns(spark, records)).drop("formatted_chars")
    assert bag(rows(audit_df)) == bag(expected_digests(records))


@pytest.mark.parametrize("turns_per_part", [1, 1024])
def test_parts_concatenate_to_full_conversation(spark, turns_per_part):
    rng = random.Random(0)
    roles = ["user", "assistant", "assistant", "tool", None]
    records = [
        (conv_id, i, rng.choice(roles), rng.choice(["", "a", "[SEP]", "<s>😀"]))
        for conv_id in [None, *range(40)]
        for i in sorted(rng.sample(range(-2000, 5000), rng.randrange(1, 12)))
    ]

    def format_and_concatenate(part_size):
        parts_df = chat.format_conversations(
            turns_df, learn_closing=True, turns_per_part=part_size
        )
        conversations = {}
        for conv_id, _, text, spans in sorted(
            parts_df.collect(), key=lambda row: row.part
        ):
            prefix, prefix_spans = conversations.get(conv_id, ("", []))
            shifted_spans = [
                (len(prefix) + start, len(prefix) + stop) for start, stop in spans
            ]
            conversations[conv_id] = prefix + text, prefix_spans + shifted_spans
        return conversations

    turns_df = turns(spark, records)
    expected = format_and_concatenate(10_000)
    assert format_and_concatenate(turns_per_part) == expected
    audit_df = audit_round_trip(turns_df, turns_per_part=turns_per_part)
    assert bag(rows(audit_df)) == bag(
        (*row, len(expected[row[0]][0])) for row in expected_digests(records)
    )


def test_generated_conversations_are_parsed_before_final_shuffle(spark, folders):
    records = sorted(
        tuple(row.values()) for row in stored(folders["sf0.01"], "conversations")
    )
    result = audit_round_trip(read(spark, folders["sf0.01"], "conversations"))
    assert bag(row[:5] for row in rows(result)) == bag(expected_digests(records))
    digest_stage, *upstream_stages = get_executed_plan(result).split("Exchange")
    assert len(upstream_stages) == 2
    assert "collect_list" not in digest_stage and "regexp_replace" not in digest_stage
    assert (
        "collect_list" in upstream_stages[0] and "regexp_replace" in upstream_stages[0]
    )


def test_rejects_ambiguous_markers():
    with pytest.raises(ValueError, match="cannot be told"):
        chat.ChatTemplate(separator="[INST]")
