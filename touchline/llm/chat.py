"""Format conversations as training text with a loss mask, using only native Spark expressions.

    <s>[SYSTEM]Be brief.[/SYSTEM][INST]Hello.[SEP]Anyone?[/INST][ANSWER]Yes.</s>

Consecutive turns with the same role are merged into one message, joined by a separator. Template
markers in the input text are backslash-escaped, so the text cannot end its turn or impersonate
another role, and `parse_turns` recovers the original turns exactly.
"""

import re
from collections.abc import Iterable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from touchline.llm.spans import SPANS_TYPE


@dataclass(frozen=True)
class ChatTemplate:
    """The control markers that define a chat format.

    `roles` holds (role, opening, closing) tuples. An unlisted role is written as its name, the
    separator and its texts, wrapped in the `other` markers. A null role uses the `nameless` markers.
    """

    begin: str = "<s>"
    separator: str = "[SEP]"
    roles: tuple[tuple[str, str, str], ...] = (
        ("system", "[SYSTEM]", "[/SYSTEM]"),
        ("user", "[INST]", "[/INST]"),
        ("assistant", "[ANSWER]", "</s>"),
    )
    other: tuple[str, str] = ("[ROLE]", "[/ROLE]")
    nameless: tuple[str, str] = ("[TEXT]", "[/TEXT]")

    def __post_init__(self):
        openings = [opening for _, opening, _ in self.frames] + [self.other[0]]
        markers = [self.begin, self.separator, *openings, *self.closings]
        reserved = {marker[:1] for marker in markers} | {"\\"}
        for marker in markers:
            is_prefix = sum(other.startswith(marker) for other in markers) > 1
            if (
                len(marker) < 2
                or marker[0] == "\\"
                or reserved.intersection(marker[1:])
                or is_prefix
            ):
                raise ValueError(
                    f"the mark {marker!r} cannot be told from text or from another mark"
                )

    @property
    def frames(self) -> list[tuple[str | None, str, str]]:
        """(role, opening, closing) for each role with dedicated markers, including the null role."""
        return [*self.roles, (None, *self.nameless)]

    @property
    def closings(self) -> set[str]:
        """The markers that end a message."""
        return {closing for _, _, closing in self.frames} | {self.other[1]}

    @property
    def marks(self) -> set[str]:
        """All control markers."""
        openings = {opening for _, opening, _ in self.frames}
        return {self.begin, self.separator, self.other[0]} | openings | self.closings

    def escape(self, text: Column) -> Column:
        """Insert a backslash after every backslash and after each marker's first character."""
        return F.regexp_replace(
            text, rf"(?s)\\|(?={_build_alternation(self.marks)}).", r"$0\\"
        )


def unescape(text: Column) -> Column:
    """Reverse `ChatTemplate.escape`."""
    return F.regexp_replace(text, r"(?s)\\(.)", "$1")


def _build_alternation(markers: Iterable[str]) -> str:
    return "|".join(map(re.escape, sorted(markers)))


def format_conversations(
    turns_df: DataFrame,
    template: ChatTemplate = ChatTemplate(),
    loss_role: str = "assistant",
    learn_closing: bool = False,
    turns_per_part: int = 1024,
) -> DataFrame:
    """Format `conv_id`, `turn`, `role`, `text` rows as `conv_id`, `part`, `text`, `loss_spans`.

    `loss_spans` are the half-open code point ranges covering the texts of `loss_role`, plus its
    closing markers if `learn_closing` is set. Turn numbers are bucketed into parts of size
    `turns_per_part`, so a very long conversation is never aggregated into one row. Concatenating
    the texts in `part` order gives the same conversation for any `turns_per_part`. Span offsets
    are relative to the start of their part.

    Turns are sorted by turn number (nulls last), then by role and text. Duplicate rows are kept,
    and null text is treated as empty. Rows with a null `conv_id` form a single conversation.
    """
    max_long = (1 << 63) - 1
    part = F.coalesce(F.expr(f"turn div {int(turns_per_part)}"), F.lit(max_long)).alias(
        "part"
    )
    turn = F.struct("turn", "role", F.coalesce("text", F.lit("")).alias("text"))
    keyed_df = turns_df.select(
        F.struct("conv_id", part).alias("key"), "turn", "role", "text"
    )
    grouped_df = keyed_df.groupBy("key").agg(
        F.sort_array(F.collect_list(turn)).alias("turns")
    )
    parts_df = grouped_df.join(
        _get_adjacent_turns(keyed_df).hint("shuffle_hash"), "key", "left"
    )
    parts_df = parts_df.withColumn("messages", _merge_consecutive_turns(F.col("turns")))

    def render_message(message: Column, index: Column) -> Column:
        def has_same_role(adjacent_turn: Column) -> Column:
            return adjacent_turn.isNotNull() & adjacent_turn.role.eqNullSafe(
                message.role
            )

        role_header = F.concat(template.escape(message.role), F.lit(template.separator))
        opening, closing = F.concat(F.lit(template.other[0]), role_header), F.lit(
            template.other[1]
        )
        for role, role_opening, role_closing in template.frames:
            opening = F.when(message.role.eqNullSafe(role), role_opening).otherwise(
                opening
            )
            closing = F.when(message.role.eqNullSafe(role), role_closing).otherwise(
                closing
            )
        is_continuation = (index == 0) & has_same_role(F.col("previous"))
        omit_closing = (index == F.size("messages") - 1) & has_same_role(
            F.col("following")
        )
        opening = F.when(is_continuation, template.separator).otherwise(opening)
        in_loss = message.role.eqNullSafe(loss_role)
        body = F.transform(
            message.texts,
            lambda text, i: F.array(
                _piece(
                    F.when(i == 0, opening).otherwise(template.separator), F.lit(False)
                ),
                _piece(template.escape(text), in_loss),
            ),
        )
        suffix = _piece(closing, in_loss & F.lit(learn_closing))
        return F.concat(
            F.flatten(body), F.when(omit_closing, F.array()).otherwise(F.array(suffix))
        )

    pieces = F.flatten(F.transform("messages", render_message))
    bos = F.when(F.col("previous").isNull(), template.begin).otherwise("")
    return parts_df.select("key.*", bos.alias("begin"), pieces.alias("pieces")).select(
        "conv_id",
        "part",
        F.concat("begin", F.array_join("pieces.text", "")).alias("text"),
        _compute_loss_spans(F.col("pieces"), F.length("begin")).alias("loss_spans"),
    )


def _get_adjacent_turns(keyed_df: DataFrame) -> DataFrame:
    """Return the `previous` and `following` turn, without text, for each part that has either."""
    turn = F.struct("turn", "role")
    bounds_df = keyed_df.groupBy("key").agg(
        F.min(turn).alias("first"), F.max(turn).alias("last")
    )
    window = Window.partitionBy("key.conv_id").orderBy("key.part")
    return bounds_df.select(
        "key",
        F.lag("last").over(window).alias("previous"),
        F.lead("first").over(window).alias("following"),
    ).filter(F.col("previous").isNotNull() | F.col("following").isNotNull())


def _piece(text: Column, in_loss: Column) -> Column:
    return F.struct(text.alias("text"), in_loss.alias("learnt"))


def _merge_consecutive_turns(turns: Column) -> Column:
    """Merge consecutive same-role turns of a sorted array into messages of `role` and `texts`."""

    def append_turn(messages: Column, turn: Column) -> Column:
        def build_message(texts: Column) -> Column:
            return F.array(F.struct(turn.role.alias("role"), texts.alias("texts")))

        last_message = F.try_element_at(messages, F.lit(-1))
        merged_message = build_message(F.array_append(last_message.texts, turn.text))
        return F.when(
            last_message.isNotNull() & last_message.role.eqNullSafe(turn.role),
            F.concat(F.slice(messages, 1, F.size(messages) - 1), merged_message),
        ).otherwise(F.concat(messages, build_message(F.array(turn.text))))

    initial = F.array().cast("array<struct<role: string, texts: array<string>>>")
    return F.aggregate(turns, initial, append_turn)


def _compute_loss_spans(pieces: Column, start: Column) -> Column:
    def accumulate_spans(acc: Column, piece: Column) -> Column:
        stop = acc.at + F.length(piece.text)
        span = F.array(F.struct(acc.at.alias("start"), stop.alias("stop")))
        spans = F.when(piece.learnt, F.concat(acc.spans, span)).otherwise(acc.spans)
        return F.struct(stop.alias("at"), spans.alias("spans"))

    initial = F.struct(start.alias("at"), F.array().cast(SPANS_TYPE).alias("spans"))
    return F.aggregate(pieces, initial, accumulate_spans, lambda acc: acc.spans)


def parse_turns(text: Column, template: ChatTemplate = ChatTemplate()) -> Column:
    """Parse formatted text back into its turns, as an array of `role` and `text` structs.

    A part may start mid-message, without a role marker. Use `parse_continuation` for those turns.
    """

    def parse_message(message: Column) -> Column:
        def split_fields(opening: str) -> Column:
            body = F.substr(message, F.lit(len(opening) + 1))
            return F.transform(F.split(body, re.escape(template.separator)), unescape)

        parsed = split_fields(template.other[0])
        for role, opening, _ in template.frames:
            fields_with_role = F.array_prepend(
                split_fields(opening), F.lit(role).cast("string")
            )
            parsed = F.when(message.startswith(opening), fields_with_role).otherwise(
                parsed
            )
        return parsed

    def build_turns(fields: Column) -> Column:
        role = fields[0].alias("role")
        texts = F.slice(fields, 2, F.size(fields))
        return F.transform(texts, lambda text: F.struct(role, text.alias("text")))

    messages = F.array_remove(
        F.split(text, _build_alternation({template.begin, *template.closings})), ""
    )
    new_messages = F.filter(
        messages, lambda message: ~message.startswith(template.separator)
    )
    return F.flatten(F.transform(F.transform(new_messages, parse_message), build_turns))


def parse_continuation(text: Column, template: ChatTemplate = ChatTemplate()) -> Column:
    """Return the leading turn texts that continue the previous part's last message."""
    message = F.split(text, _build_alternation(template.closings), 2)[0]
    body = F.substr(message, F.lit(len(template.separator) + 1))
    texts = F.transform(F.split(body, re.escape(template.separator)), unescape)
    return F.when(text.startswith(template.separator), texts).otherwise(F.array())


def extract_loss_text(text: Column, loss_spans: Column) -> Column:
    """Unescape and concatenate the text covered by `loss_spans`."""
    span_texts = F.transform(
        loss_spans,
        lambda span: unescape(
            F.substring(text, span.start + 1, span.stop - span.start)
        ),
    )
    return F.array_join(span_texts, "")
