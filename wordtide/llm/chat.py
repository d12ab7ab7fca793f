"""Chat templating for multimodal training conversations, using only native column expressions.

Each turn is rendered as ``<s>role<|content|>parts</s>``. Text parts are escaped, attachments become placeholders such
as ``<|image|>``, and ``<|part|>`` separates adjacent text parts so they cannot combine into a control token. Escaping
inserts a backslash after the first character of a control token, even an already escaped one; other text is unchanged.

Messages have a ``conv_id``, a ``turn``, a ``role`` and ``parts`` of type ``PARTS_TYPE``. They are ordered by turn
(nulls last), then by role and content; duplicates are kept. Null roles, texts and part lists are treated as empty,
parts of unknown type are treated as text, and all messages with a null ``conv_id`` form one conversation.
"""

import re
from abc import ABC, abstractmethod
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wordtide.functions.common import bind
from wordtide.llm.corpus import sanitize_text
from wordtide.operators.joins import Lookup
from wordtide.operators.ordered import OrderedGroups, sum_of

PARTS_TYPE = "array<struct<type: string, text: string, uri: string, width: int, height: int, seconds: double, pages: int>>"

TURN_START = "<s>"
CONTENT_START = "<|content|>"
TURN_END = "</s>"
PART_BREAK = "<|part|>"

# Control token suffix patterns by first character. Covers this template and other templates' instruction tags.
_CONTROL_TOKEN_SUFFIXES = {"<": r"\||/?s>", "[": r"/?INST\]"}


def escape(text: Column) -> Column:
    return F.regexp_replace(text, _control_prefix_pattern(""), r"$0\\")


def unescape(text: Column) -> Column:
    return F.regexp_replace(text, _control_prefix_pattern(r"\\"), "$1$2")


def _control_prefix_pattern(escape_pattern: str) -> str:
    return "|".join(
        rf"({re.escape(prefix)}){escape_pattern}(?=\\*+(?:{suffixes}))"
        for prefix, suffixes in _CONTROL_TOKEN_SUFFIXES.items()
    )


def text_parts(text: Column) -> Column:
    """Wrap plain text in a single-element parts array."""
    return F.array(
        F.struct(F.lit("text"), text.cast("string"), *[F.lit(None)] * 5)
    ).cast(PARTS_TYPE)


class PartVisitor(ABC):
    """Builds a column expression that dispatches on the type of a content part."""

    def visit(self, part: Column) -> Column:
        return (
            F.when(part["type"] == "image", self.visit_image(part))
            .when(part["type"] == "audio", self.visit_audio(part))
            .when(part["type"] == "document", self.visit_document(part))
            .otherwise(self.visit_text(part))
        )

    @abstractmethod
    def visit_text(self, part: Column) -> Column: ...

    @abstractmethod
    def visit_image(self, part: Column) -> Column: ...

    @abstractmethod
    def visit_audio(self, part: Column) -> Column: ...

    @abstractmethod
    def visit_document(self, part: Column) -> Column: ...


@dataclass(frozen=True)
class PartFlattener(PartVisitor):
    """Converts a part to an output segment and computes the model's token count for attachments.

    A null, non-positive or NaN size defaults to one patch, token or page.
    """

    patch_pixels: int = 28
    tokens_per_second: int = 25
    tokens_per_page: int = 256

    def visit_text(self, part: Column) -> Column:
        return _segment("text", escape(sanitize_text(part["text"])))

    def visit_image(self, part: Column) -> Column:
        patch_cols, patch_rows = (
            _ceil_or_one(part[dim] / self.patch_pixels) for dim in ("width", "height")
        )
        return _attachment("image", part, patch_cols * patch_rows)

    def visit_audio(self, part: Column) -> Column:
        return _attachment(
            "audio", part, _ceil_or_one(part["seconds"] * self.tokens_per_second)
        )

    def visit_document(self, part: Column) -> Column:
        return _attachment(
            "document", part, _ceil_or_one(part["pages"]) * self.tokens_per_page
        )


@dataclass(frozen=True)
class ChatFormatter:
    """Formats chats into rows of at most ``chunk_turns`` turns, with a loss mask over the text of ``trained_roles``."""

    visitor: PartVisitor = field(default_factory=PartFlattener)
    trained_roles: tuple[str, ...] = ("assistant",)
    chunk_turns: int = 512

    def format(self, messages: DataFrame) -> DataFrame:
        """Return one row per conversation, or per zero-indexed ``chunk`` of a long conversation.

        Each row contains the ``formatted`` text, the ``loss_spans`` as ``start`` and ``end`` code point offsets, the
        ordered ``attachments`` with their ``type``, ``uri``, ``tokens`` and placeholder ``start`` offset,
        and their total token count as ``attachment_tokens``.
        """
        role = sanitize_text("role")
        turn = F.struct(
            F.isnull("turn"),
            "turn",
            role.alias("role"),
            self._segments(role).alias("segments"),
        )
        # Wrap the id in a struct to make it a null-safe key.
        turns = messages.select(
            F.struct("conv_id").alias("conversation"), turn.alias("turn")
        )
        segments = F.flatten(F.sort_array(F.collect_list("turn"))["segments"])
        chunks = (
            self._chunked(turns)
            .groupBy("conversation", "chunk")
            .agg(bind(segments, _placed).alias("segments"))
        )

        loss_segments = F.filter("segments", lambda segment: segment["trained"])
        attachments = F.filter(
            "segments", lambda segment: ~segment["type"].isin("text", "marker")
        )
        return chunks.select(
            "conversation.conv_id",
            "chunk",
            F.array_join(F.col("segments.text"), "").alias("formatted"),
            _select_fields(loss_segments, "start", "end").alias("loss_spans"),
            _select_fields(attachments, "type", "uri", "tokens", "start").alias(
                "attachments"
            ),
            F.aggregate("segments.tokens", F.lit(0).cast("long"), F.try_add).alias(
                "attachment_tokens"
            ),
        )

    def _segments(self, role: Column) -> Column:
        """Build the array of segments for one turn."""

        def add_separators(segments: Column) -> Column:
            def with_separator(segment: Column, idx: Column) -> Column:
                is_text = segment["type"] == "text"
                segment = segment.withField(
                    "trained", is_text & role.isin(*self.trained_roles)
                )
                follows_text = is_text & (F.get(segments, idx - 1)["type"] == "text")
                return F.when(
                    follows_text, F.array(_marker(F.lit(PART_BREAK)), segment)
                ).otherwise(F.array(segment))

            return F.flatten(F.transform(segments, with_separator))

        parts = F.coalesce(F.col("parts"), F.array())
        header = F.concat(F.lit(TURN_START), escape(role), F.lit(CONTENT_START))
        content = bind(
            F.transform(parts, lambda part: self.visitor.visit(part)), add_separators
        )
        return F.concat(
            F.array(_marker(header)), content, F.array(_marker(F.lit(TURN_END)))
        )

    def _chunked(self, turns: DataFrame) -> DataFrame:
        """Add the ``chunk`` column. Long conversations are indexed in sorted blocks to spread them across tasks."""
        keys = ["conversation"]
        first_chunk = F.lit(0).cast("long")
        long_convs = Lookup(
            turns.groupBy(*keys)
            .count()
            .filter(F.col("count") > self.chunk_turns)
            .select(*keys)
        )
        if not long_convs.row_count:
            return turns.withColumn("chunk", first_chunk)
        # Use the input partition id as a tiebreaker so duplicate rows can be spread across blocks.
        long_df = long_convs.join(turns, keys, "left_semi").withColumn(
            "origin", F.spark_partition_id()
        )
        indexed_df = (
            OrderedGroups.cut(long_df, keys, ["turn", "origin"])
            .with_preceding(place=sum_of(F.lit(1)))
            .rows
        )
        chunked_df = indexed_df.select(
            *turns.columns, F.floor(F.col("place") / self.chunk_turns).alias("chunk")
        )
        return (
            long_convs.join(turns, keys, "left_anti")
            .withColumn("chunk", first_chunk)
            .unionByName(chunked_df)
        )


def parse_turns(formatted: Column) -> Column:
    """Parse formatted text into each turn's unescaped ``role`` and ``text``, keeping attachment placeholders."""

    def parse_turn(turn: Column) -> Column:
        role = F.substring_index(
            F.substring_index(turn, CONTENT_START, 1), TURN_START, -1
        )
        texts = F.split(
            F.substring_index(turn, CONTENT_START, -1), re.escape(PART_BREAK)
        )
        return F.struct(
            unescape(role).alias("role"),
            F.array_join(F.transform(texts, unescape), "").alias("text"),
        )

    return F.transform(
        F.filter(F.split(formatted, re.escape(TURN_END)), lambda turn: turn != ""),
        parse_turn,
    )


def extract_trained_text(formatted: Column, loss_spans: Column) -> Column:
    """Concatenate the unescaped text of all loss spans, in order and without a separator."""

    def extract_span(span: Column) -> Column:
        return unescape(
            F.substring(formatted, span["start"] + 1, span["end"] - span["start"])
        )

    return F.array_join(F.transform(loss_spans, extract_span), "")


def _segment(
    segment_type: str, text: Column, uri: Column | None = None, tokens: Column | int = 0
) -> Column:
    return F.struct(
        F.lit(segment_type).alias("type"),
        text.alias("text"),
        F.lit(uri).cast("string").alias("uri"),
        F.lit(tokens).cast("long").alias("tokens"),
        F.lit(False).alias("trained"),
    )


def _marker(text: Column) -> Column:
    return _segment("marker", text)


def _attachment(part_type: str, part: Column, tokens: Column) -> Column:
    return _segment(part_type, F.lit(f"<|{part_type}|>"), part["uri"], tokens)


def _ceil_or_one(value: Column) -> Column:
    return F.when((value > 0) & (value < float("inf")), F.ceil(value)).otherwise(1)


def _placed(segments: Column) -> Column:
    """Add each segment's ``start`` and ``end`` offsets in the concatenated text."""

    def append_offset(offsets: Column, segment: Column) -> Column:
        return F.concat(
            offsets, F.array(F.element_at(offsets, -1) + F.length(segment["text"]))
        )

    def with_offsets(offsets: Column) -> Column:
        return F.transform(
            segments,
            lambda segment, idx: segment.withField("start", offsets[idx]).withField(
                "end", offsets[idx + 1]
            ),
        )

    return bind(F.aggregate(segments, F.array(F.lit(0)), append_offset), with_offsets)


def _select_fields(structs: Column, *names: str) -> Column:
    return F.transform(
        structs, lambda struct: F.struct(*(struct[name].alias(name) for name in names))
    )
