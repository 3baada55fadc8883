"""Chat template that formats multimodal conversations as training text.

A message has a ``conv_id``, a ``turn`` number, a ``role`` and an array of ``parts``, each of type
``PART``. Visitors flatten the parts: text is escaped, and each image, audio clip or document
becomes a numbered placeholder, with its URI and expanded token count recorded as metadata::

    <s>user<|body|>What is <|image:1|> about?</s><s>assistant<|body|>A cat.</s>

Only column expressions are used, so all processing stays in the JVM.
"""

import re
from abc import ABC, abstractmethod
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from feedmart.llm.frames import text_or_empty

PART_FIELDS = {
    "kind": "string",
    "text": "string",
    "uri": "string",
    "width": "int",
    "height": "int",
    "seconds": "double",
    "pages": "int",
}
PART = f"struct<{', '.join(f'{name}: {dtype}' for name, dtype in PART_FIELDS.items())}>"
ATTACHMENT_KINDS = ("image", "audio", "document")
SEGMENT_TURNS = 256

TURN_START = "<s>"
BODY_START = "<|body|>"
TURN_END = "</s>"

# Text must not contain literal template markers, instruction markers or escape sequences, so their
# first character is replaced by its entity. The ampersand is escaped first and unescaped last.
_ENTITIES = {"&": "&amp;", "<": "&lt;", "[": "&lsqb;"}
CONTROL_STRINGS = (TURN_START, TURN_END, "<|", "[INST]", "[/INST]")


def escape(text: Column) -> Column:
    """Escape control strings, including a trailing prefix that the next part could complete."""
    for char, entity in _ENTITIES.items():
        suffixes = [
            marker[1:]
            for marker in (*CONTROL_STRINGS, *_ENTITIES.values())
            if marker[0] == char
        ]
        partials = sorted(
            {suffix[:length] for suffix in suffixes for length in range(len(suffix))}
        )
        lookaheads = [
            *map(re.escape, suffixes),
            *(rf"{re.escape(partial)}\z" for partial in partials),
        ]
        text = F.regexp_replace(
            text, f"{re.escape(char)}(?={'|'.join(lookaheads)})", entity
        )
    return text


def unescape(text: Column) -> Column:
    """Restore escaped characters; the inverse of ``escape``."""
    for char, entity in reversed(_ENTITIES.items()):
        text = F.replace(text, F.lit(entity), F.lit(char))
    return text


class PartVisitor(ABC):
    """Builds a column expression by dispatching on part kind. Unknown kinds are treated as text."""

    def visit(self, part: Column) -> Column:
        """Dispatch to the method for the part's kind."""
        return (
            F.when(part["kind"] == "image", self.image(part))
            .when(part["kind"] == "audio", self.audio(part))
            .when(part["kind"] == "document", self.document(part))
            .otherwise(self.text(part))
        )

    @abstractmethod
    def text(self, part: Column) -> Column:
        """Visit a part that has a ``text``."""

    @abstractmethod
    def image(self, part: Column) -> Column:
        """Visit a part that has a ``uri``, a ``width`` and a ``height``."""

    @abstractmethod
    def audio(self, part: Column) -> Column:
        """Visit a part that has a ``uri`` and ``seconds``."""

    @abstractmethod
    def document(self, part: Column) -> Column:
        """Visit a part that has a ``uri`` and ``pages``."""


@dataclass(frozen=True)
class TokenCounter(PartVisitor):
    """Counts the tokens a part expands to. Text is estimated at one token per word or symbol.

    A missing or invalid attachment size defaults to one patch, second or page.
    """

    patch_pixels: int = 28
    tokens_per_second: int = 25
    tokens_per_page: int = 256

    def text(self, part: Column) -> Column:
        return F.regexp_count(
            text_or_empty(part["text"]), F.lit(r"[\p{L}\p{M}\p{N}]+|\S")
        )

    def image(self, part: Column) -> Column:
        patches_per_row = F.ceil(_size(part["width"]) / self.patch_pixels)
        return patches_per_row * F.ceil(_size(part["height"]) / self.patch_pixels)

    def audio(self, part: Column) -> Column:
        return F.ceil(_size(part["seconds"]) * self.tokens_per_second)

    def document(self, part: Column) -> Column:
        return _size(part["pages"]).cast("bigint") * self.tokens_per_page


@dataclass(frozen=True)
class _PartRenderer(PartVisitor):
    """Renders a part as escaped text or as an attachment placeholder with the given number."""

    number: Column

    def text(self, part: Column) -> Column:
        return escape(text_or_empty(part["text"]))

    def image(self, part: Column) -> Column:
        return F.format_string("<|image:%d|>", self.number)

    def audio(self, part: Column) -> Column:
        return F.format_string("<|audio:%d|>", self.number)

    def document(self, part: Column) -> Column:
        return F.format_string("<|document:%d|>", self.number)


def text_parts(text: Column) -> Column:
    """Build the ``parts`` array for a plain-text message."""
    values = {"kind": F.lit("text"), "text": text}
    fields = (values.get(name, F.lit(None)).alias(name) for name in PART_FIELDS)
    return F.array(F.struct(*fields).cast(PART))


def format_chats(
    messages_df: DataFrame,
    counter: TokenCounter = TokenCounter(),
    target_role: str = "assistant",
    segment_turns: int = SEGMENT_TURNS,
) -> DataFrame:
    """Format conversations, one row per ``conv_id`` and ``segment`` of ``segment_turns`` turns.

    Segments split very long conversations across rows and tasks; concatenating them in order gives
    the full text. The other columns are ``formatted``, ``n_turns``, ``n_tokens`` (with attachments
    expanded), ``loss_spans`` (``start``, ``length``) covering the ``target_role`` message bodies,
    and ``attachments`` (``kind``, ``uri``, ``tokens``, ``start``). Offsets are zero-based and
    measured in code points.

    Null roles, texts and parts are treated as empty, and null turn numbers sort last. Rows sharing
    a turn number, including duplicates, are all kept and ordered by role and content. Rows with a
    null ``conv_id`` form one conversation. Extra columns are ignored, and empty input returns an
    empty result.
    """
    turn = F.coalesce(F.col("turn").cast("bigint"), F.lit(2**63 - 1))
    role = text_or_empty("role")
    turns_df = messages_df.select(
        "conv_id",
        F.call_function("div", turn, F.lit(segment_turns)).alias("segment"),
        turn.alias("turn"),
        role.alias("role"),
        F.concat(F.lit(TURN_START), escape(role), F.lit(BODY_START)).alias("header"),
        _flatten_parts(F.col("parts"), counter).alias("content"),
    )

    turn_window = Window.partitionBy("conv_id", "segment").orderBy(
        "turn", "role", "content"
    )
    preceding_window = turn_window.rowsBetween(Window.unboundedPreceding, -1)
    body = F.col("content.body")
    turn_offset = F.sum(F.length("header") + F.length(body) + len(TURN_END)).over(
        preceding_window
    )
    positioned_df = turns_df.withColumns(
        {
            "place": F.row_number().over(turn_window),
            "start": F.zeroifnull(turn_offset) + F.length("header"),
        }
    )

    span = F.struct("start", F.length(body).alias("length"))
    attachments = F.transform(
        "content.attachments",
        lambda item: item.withField("start", item["start"] + F.col("start")),
    )
    return positioned_df.groupBy("conv_id", "segment").agg(
        F.array_join(
            _collect_in_turn_order(F.concat("header", body, F.lit(TURN_END))), ""
        ).alias("formatted"),
        F.count("*").alias("n_turns"),
        F.sum("content.tokens").alias("n_tokens"),
        F.array_compact(
            _collect_in_turn_order(F.when(F.col("role") == target_role, span))
        ).alias("loss_spans"),
        F.flatten(_collect_in_turn_order(attachments)).alias("attachments"),
    )


def parse_turns(formatted: Column) -> Column:
    """Parse formatted text into the ``role`` and ``text`` of each turn, keeping placeholders."""

    def parse_turn(turn: Column) -> Column:
        header = F.substring_index(turn, BODY_START, 1)
        return F.struct(
            unescape(F.substr(header, F.lit(len(TURN_START) + 1))).alias("role"),
            unescape(F.substring_index(turn, BODY_START, -1)).alias("text"),
        )

    return F.transform(
        F.array_remove(F.split(formatted, re.escape(TURN_END)), ""), parse_turn
    )


def extract_loss_texts(formatted: Column, loss_spans: Column) -> Column:
    """Extract the unescaped text of each span in the loss mask."""
    return F.transform(
        loss_spans,
        lambda span: unescape(F.substr(formatted, span["start"] + 1, span["length"])),
    )


def _flatten_parts(parts: Column, counter: TokenCounter) -> Column:
    """Flatten a message's parts into a struct of ``body``, ``tokens`` and ``attachments``."""

    def append_part(acc: Column, part: Column) -> Column:
        token_count = counter.visit(part).cast("bigint")
        rendered = _PartRenderer(F.size(acc["attachments"]) + 1).visit(part)
        attachment = F.struct(
            part["kind"].alias("kind"),
            part["uri"].alias("uri"),
            token_count.alias("tokens"),
            F.length(acc["body"]).cast("bigint").alias("start"),
        )
        attachments = F.when(
            part["kind"].isin(*ATTACHMENT_KINDS),
            F.array_append(acc["attachments"], attachment),
        ).otherwise(acc["attachments"])
        return F.struct(
            F.concat(acc["body"], rendered).alias("body"),
            (acc["tokens"] + token_count).alias("tokens"),
            attachments.alias("attachments"),
        )

    attachments_type = (
        "array<struct<kind: string, uri: string, tokens: bigint, start: bigint>>"
    )
    initial_value = F.struct(
        F.lit("").alias("body"),
        F.lit(0).cast("bigint").alias("tokens"),
        F.array().cast(attachments_type).alias("attachments"),
    )
    return F.coalesce(F.aggregate(parts, initial_value, append_part), initial_value)


def _size(value: Column) -> Column:
    return F.when((value > 0) & (value < 2**31), value).otherwise(1)


def _collect_in_turn_order(value: Column) -> Column:
    """Collect a segment's values into an array, ordered by turn."""
    return F.sort_array(F.collect_list(F.struct("place", value.alias("value"))))[
        "value"
    ]
