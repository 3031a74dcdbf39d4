"""Format conversations for training with round-trip validation, using only built-in functions.

Each turn is rendered, parsed back and compared with its source. A mismatch means that its content
conflicts with the template, so it is rendered again with stricter escaping. Text that needs no
escaping is left unchanged, and no text can inject or terminate a turn. The concatenated turns are
validated with one more round trip.
"""

from __future__ import annotations

import re
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stayline.llm.arrays import let, prefix_scan
from stayline.llm.corpus import text_or_empty
from stayline.operators.joins import lookup_join

TURNS_PER_SEGMENT = 128

_NULL_TURN_SENTINEL = 2**63 - 1


def _to_character_entity(character: str) -> str:
    return f"&#{ord(character)};"


def _build_alternation_regex(strings: list[str]) -> str:
    return "|".join(map(re.escape, strings))


@dataclass(frozen=True)
class ChatTemplate:
    """A chat template with the grammar ``(turn_start role role_end text turn_end)*``.

    A rendered role or text must not contain a control string: a marker, or one of the ``reserved``
    special tokens of the tokenizer. Characters are escaped as numeric entities, such as ``&#60;``.
    """

    turn_start: str = "<s>"
    role_end: str = "[TEXT]"
    turn_end: str = "</s>"
    reserved: tuple[str, ...] = ("[INST]", "[/INST]", "<<SYS>>", "<</SYS>>", "<unk>")
    trained_role: str = "assistant"

    def __post_init__(self) -> None:
        if not all(
            re.fullmatch(r"[^&#;0-9][^&]*", control) for control in self.controls
        ):
            raise ValueError(
                "A control string must not be empty, hold & or start with #, ; or 0-9"
            )

    @property
    def controls(self) -> list[str]:
        """All control strings: the three markers, followed by the reserved tokens."""
        return [self.turn_start, self.role_end, self.turn_end, *self.reserved]

    @property
    def _initials(self) -> list[str]:
        return sorted({control[0] for control in self.controls})

    @property
    def _turn_pattern(self) -> str:
        """Regex for the next contiguous turn. It never backtracks, so any input length is safe."""
        plain_pattern = f"[^{re.escape(''.join(self._initials))}]++"
        content_pattern = (
            f"((?:{plain_pattern}|(?!{_build_alternation_regex(self.controls)}).)*+)"
        )
        turn_start, role_end, turn_end = map(re.escape, self.controls[:3])
        return (
            rf"(?s)\G{turn_start}{content_pattern}{role_end}{content_pattern}{turn_end}"
        )

    def _escape_clashes(self, content: Column) -> Column:
        """Escape the first character of each control string, and of what looks like an escape."""
        entities = [
            _to_character_entity(character) for character in ["&", *self._initials]
        ]
        for character in ["&", *self._initials]:
            suffixes = [
                text[1:] for text in entities + self.controls if text[0] == character
            ]
            conflict_pattern = (
                f"{re.escape(character)}(?={_build_alternation_regex(suffixes)})"
            )
            content = F.regexp_replace(
                content, conflict_pattern, _to_character_entity(character)
            )
        return content

    def _escape_initials(self, content: Column) -> Column:
        """Escape all that could start a control string, even together with a following marker."""
        for character in ["&", *self._initials]:
            content = F.replace(
                content, F.lit(character), F.lit(_to_character_entity(character))
            )
        return content

    def unescape(self, content: Column) -> Column:
        """Restore the original role or text from any level of escaping."""
        for character in [*self._initials, "&"]:
            content = F.replace(
                content, F.lit(_to_character_entity(character)), F.lit(character)
            )
        return content

    def parse(self, formatted: Column) -> Column:
        """Parse formatted text into turns (``role``, ``text``); return null if it is malformed."""
        pattern = F.lit(self._turn_pattern)
        markers_length = sum(map(len, self.controls[:3]))

        def add_length(total: Column, turn: Column) -> Column:
            return total + markers_length + F.length(turn.role) + F.length(turn.text)

        def validate_and_unescape(turns: Column) -> Column:
            parsed_length = F.aggregate(turns, F.lit(0), add_length)
            unescaped = F.transform(
                turns,
                lambda turn: _build_turn_struct(*map(self.unescape, _parts(turn))),
            )
            return F.when(parsed_length == F.length(formatted), unescaped)

        roles, texts = (
            F.regexp_extract_all(formatted, pattern, group) for group in (1, 2)
        )
        return let(F.zip_with(roles, texts, _build_turn_struct), validate_and_unescape)

    def render(self, turn: Column) -> Column:
        """Render a turn whose ``role`` and ``text`` are already escaped."""
        turn_start, role_end, turn_end = map(F.lit, self.controls[:3])
        return F.concat(turn_start, turn.role, role_end, turn.text, turn_end)

    def escaped(self, turn: Column) -> Column:
        """Return the turn with the minimum escaping needed to survive a render/parse round trip."""

        def keep_if_round_trips(candidate: Column) -> Column:
            return F.when(
                self.parse(self.render(candidate)) == F.array(turn), candidate
            )

        escape_fns = (self._escape_clashes, self._escape_initials)
        candidates = [
            turn,
            *(_build_turn_struct(*map(escape, _parts(turn))) for escape in escape_fns),
        ]
        error = F.raise_error("No escaping makes a turn fit this chat template")
        return F.coalesce(
            *(let(candidate, keep_if_round_trips) for candidate in candidates), error
        )

    def loss_spans(self, turns: Column) -> Column:
        """Return the spans of the trained role's text once escaped turns are rendered in order."""
        end_offsets = prefix_scan(
            F.transform(turns, lambda turn: F.length(self.render(turn)))
        )

        def build_span(turn: Column, end_offset: Column) -> Column:
            end = end_offset - len(self.turn_end)
            bounds = F.struct(
                (end - F.length(turn.text)).alias("start"), end.alias("end")
            )
            return F.when(self.unescape(turn.role) == self.trained_role, bounds)

        return F.array_compact(F.zip_with(turns, end_offsets, build_span))


def _build_turn_struct(role: Column, text: Column) -> Column:
    return F.struct(role.alias("role"), text.alias("text"))


def _parts(turn: Column) -> tuple[Column, Column]:
    return turn.role, turn.text


def _assign_segments(turns: DataFrame, turns_per_segment: int) -> DataFrame:
    """Add each turn's ``segment`` and its conversation's ``is_whole`` and ``is_crowded`` flags."""

    def segment_id(width: Column | int) -> Column:
        index = F.call_function("div", F.col("turn"), F.lit(width))
        return F.coalesce(index, F.lit(_NULL_TURN_SENTINEL)).alias("segment")

    turns = turns.withColumn("conversation", F.struct("conv_id"))
    split_conversations = (
        turns.groupBy("conversation", segment_id(turns_per_segment))
        .count()
        .groupBy("conversation")
        .agg(
            (F.max("count") > turns_per_segment).alias("crowded"),
            F.count("*").alias("segments"),
        )
        .filter("crowded OR segments > 1")
    )
    return lookup_join(turns, split_conversations, ["conversation"], "left").select(
        *turns.columns,
        segment_id(F.when(F.col("crowded"), 1).otherwise(turns_per_segment)),
        F.expr("segments IS NULL AS is_whole"),
        F.expr("crowded IS TRUE AS is_crowded"),
    )


def format_conversations(
    df: DataFrame,
    template: ChatTemplate = ChatTemplate(),
    turns_per_segment: int = TURNS_PER_SEGMENT,
) -> DataFrame:
    """Apply a chat template to rows of ``conv_id``, ``turn``, ``role`` and ``text``.

    Returns ``conv_id``, ``segment``, ``is_whole``, ``formatted`` and ``loss_spans`` (``start`` and
    ``end`` in code points). A conversation's text is its segments concatenated in order; most have
    a single segment, flagged ``is_whole``. Each segment covers ``turns_per_segment`` turn numbers,
    so a very long conversation is spread over many tasks. If duplicate turn numbers put more rows
    than that in a range, each row of the conversation becomes its own segment, numbered by turn.

    A null role or text is treated as empty. Null turns sort last, ties are broken by role and text,
    and duplicate rows are kept as separate turns. Rows with a null ``conv_id`` form one conversation.
    """
    source = _build_turn_struct(
        *(F.make_valid_utf8(text_or_empty(name)) for name in ("role", "text"))
    )
    turns = df.select("conv_id", F.col("turn").cast("long"), source.alias("source"))
    turns = _assign_segments(turns, turns_per_segment).withColumn(
        "numbered", F.struct("turn", template.escaped(F.col("source")).alias("escaped"))
    )

    def with_source(numbered_turn: Column) -> Column:
        unescaped = _build_turn_struct(
            *map(template.unescape, _parts(numbered_turn.escaped))
        )
        return F.struct(
            numbered_turn.turn,
            unescaped.alias("source"),
            numbered_turn.escaped.alias("escaped"),
        )

    def validate_round_trip(formatted: Column) -> Column:
        error = F.raise_error("Turns of this chat template run into each other")
        matches_source = template.parse(formatted) == F.col("turns.source")
        return F.when(matches_source, formatted).otherwise(error)

    keys = ["conv_id", "segment", "is_whole"]
    grouped_turns = turns.filter("NOT is_crowded").groupBy(*keys)
    single_turn_segments = turns.filter("is_crowded").select(
        *keys, F.array(with_source(F.col("numbered")))
    )
    sorted_turns = F.sort_array(F.transform(F.collect_list("numbered"), with_source))
    rendered = F.array_join(F.transform("turns.escaped", template.render), "")
    return (
        grouped_turns.agg(sorted_turns.alias("turns"))
        .union(single_turn_segments)
        .select(
            *keys,
            let(rendered, validate_round_trip).alias("formatted"),
            template.loss_spans(F.col("turns.escaped")).alias("loss_spans"),
        )
    )


def audit_formatting(
    segments: DataFrame, template: ChatTemplate = ChatTemplate()
) -> DataFrame:
    """Parse formatted segments and compute sizes and SHA-256 digests for each conversation.

    ``turns_sha256`` hashes each turn's role and text, each followed by a newline; ``loss_sha256``
    hashes the unescaped text within the loss spans. Partial digests cannot be merged, so unlike in
    formatting, each conversation must fit in a single row.
    """

    def extract_span_text(span: Column) -> Column:
        return template.unescape(
            F.substr("formatted", span.start + 1, span.end - span.start)
        )

    def to_lines(turn: Column) -> Column:
        return F.concat(turn.role, F.lit("\n"), turn.text, F.lit("\n"))

    segment_struct = F.struct(
        "segment",
        F.when(F.size("turns") == 1, F.col("turns")).alias("tie_break"),
        F.array_join(F.transform("turns", to_lines), "").alias("transcript"),
        F.array_join(F.transform("loss_spans", extract_span_text), "").alias("trained"),
    )
    parsed = segments.withColumn(
        "turns", template.parse(F.col("formatted"))
    ).withColumns(
        {"n_turns": F.size("turns"), "formatted_chars": F.length("formatted")}
    )
    sum_columns = ["n_turns", "formatted_chars"]
    conversations = (
        parsed.filter("NOT is_whole")
        .groupBy("conv_id")
        .agg(
            *(F.sum(name).alias(name) for name in sum_columns),
            F.sort_array(F.collect_list(segment_struct)).alias("parts"),
        )
        .union(
            parsed.filter("is_whole").select(
                "conv_id", *sum_columns, F.array(segment_struct)
            )
        )
    )
    return conversations.selectExpr(
        "conv_id",
        "n_turns",
        "sha2(array_join(parts.transcript, ''), 256) AS turns_sha256",
        "bigint(length(array_join(parts.trained, ''))) AS loss_chars",
        "sha2(array_join(parts.trained, ''), 256) AS loss_sha256",
        "formatted_chars",
    )
