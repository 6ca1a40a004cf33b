"""Formats conversations for training by rendering typed content parts as templated text, loss spans and attachments."""

from __future__ import annotations

import functools
import itertools
import math
import re
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    asc_nulls_last,
    coalesce,
    col,
    expr,
    floor,
    greatest,
    lit,
    make_valid_utf8,
    struct,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import ArrayType, StructType

from pixloom.llm.tasks import BATCH_BYTES, prepare_session, iter_rows
from pixloom.operators.joins import lookup_join
from pixloom.storage import materialize

SECTION_TURNS = 4096

_PIECE_SCHEMA = """
    section BIGINT, piece BIGINT, text STRING, n_turns BIGINT, loss_spans ARRAY<STRUCT<start BIGINT, end BIGINT>>,
    attachments ARRAY<STRUCT<type STRING, uri STRING, position BIGINT, n_tokens BIGINT>>, attachment_tokens BIGINT"""
_MAX_ATTACHMENT_SIZE = 1 << 24


@dataclass(frozen=True)
class ChatTemplate:
    """The control strings of a chat format and the token cost of each attachment placeholder.

    All control strings must start with the same character, which may not appear anywhere else in them. A control
    string in the input text is escaped by inserting a backslash after that character, or one more backslash if it
    is already escaped. This prevents control string injection, leaves other text unchanged and is fully reversible.
    """

    turn_start: str = "<turn>"
    role_end: str = "<says>"
    turn_end: str = "</turn>"
    image: str = "<image/>"
    audio: str = "<audio/>"
    document: str = "<document/>"
    patch_pixels: int = 28
    tokens_per_second: float = 25.0
    tokens_per_page: int = 256

    def __post_init__(self):
        prefix = self.turn_start[:1]
        for control in self._controls:
            if (
                len(control) < 2
                or control[0] != prefix
                or prefix in control[1:]
                or "\\" in control
            ):
                raise ValueError(
                    f"{control!r} must begin with {prefix!r} and hold neither that again nor a backslash"
                )
        if any(a.startswith(b) for a, b in itertools.permutations(self._controls, 2)):
            raise ValueError("no control string may begin with another")

    def escape(self, text: str) -> str:
        return self._lookalikes.sub(r"\1\\\2", text)

    def unescape(self, text: str) -> str:
        return self._lookalikes.sub(
            lambda match: match[1] + match[2].removeprefix("\\"), text
        )

    def read_turns(self, formatted: str) -> Iterator[tuple[str, str]]:
        """Parse a formatted conversation into (role, text) pairs. Placeholders remain in the text."""
        for turn in formatted.split(self.turn_start)[1:]:
            role, _, rest = turn.partition(self.role_end)
            yield self.unescape(role), self.unescape(rest.rpartition(self.turn_end)[0])

    @property
    def _controls(self) -> tuple[str, ...]:
        return (
            self.turn_start,
            self.role_end,
            self.turn_end,
            self.image,
            self.audio,
            self.document,
        )

    @functools.cached_property
    def _lookalikes(self) -> re.Pattern:
        suffixes = "|".join(re.escape(control[1:]) for control in self._controls)
        return re.compile(rf"({re.escape(self.turn_start[0])})(\\*(?:{suffixes}))")


class _TurnFormatter:
    """A visitor that renders turns and their content parts into a single formatted text."""

    def __init__(self, template: ChatTemplate):
        self.template = template
        self.length = 0
        self.n_turns = 0
        self._strings = []
        self._loss_spans = []
        self._attachments = []
        self._unwritten, self._learned = [], False

    def visit_turn(
        self, role: str, parts: Iterable[dict | None], include_in_loss: bool
    ) -> None:
        self._learned = include_in_loss
        self._write(
            self.template.turn_start
            + self.template.escape(role)
            + self.template.role_end
        )
        for part in filter(None, parts):
            fallback = (
                _TurnFormatter.visit_document
                if part.get("uri")
                else _TurnFormatter.visit_text
            )
            self._VISITS.get(part.get("type"), fallback)(self, part)
        self._write_text()
        self._write(self.template.turn_end + "\n")
        self.n_turns += 1

    def visit_text(self, part: dict) -> None:
        # Buffer adjacent text parts and escape them together, since a control string may span several parts.
        self._unwritten.append(part.get("text") or "")

    def visit_image(self, part: dict) -> None:
        rows, columns = (
            math.ceil(_get_attachment_size(part, dim) / self.template.patch_pixels)
            for dim in ("height", "width")
        )
        self._attach("image", self.template.image, part, rows * columns)

    def visit_audio(self, part: dict) -> None:
        self._attach(
            "audio",
            self.template.audio,
            part,
            _get_attachment_size(part, "seconds") * self.template.tokens_per_second,
        )

    def visit_document(self, part: dict) -> None:
        self._attach(
            "document",
            self.template.document,
            part,
            _get_attachment_size(part, "pages") * self.template.tokens_per_page,
        )

    _VISITS = {
        "text": visit_text,
        "image": visit_image,
        "audio": visit_audio,
        "document": visit_document,
    }

    def result(self) -> dict:
        return {
            "text": "".join(self._strings),
            "n_turns": self.n_turns,
            "loss_spans": self._loss_spans,
            "attachments": self._attachments,
            "attachment_tokens": sum(n_tokens for *_, n_tokens in self._attachments),
        }

    def _attach(
        self, attachment_type: str, placeholder: str, part: dict, n_tokens: float
    ) -> None:
        self._write_text()
        self._attachments.append(
            (attachment_type, part.get("uri"), self.length, max(math.ceil(n_tokens), 1))
        )
        self._write(placeholder)

    def _write_text(self) -> None:
        text, self._unwritten = self.template.escape("".join(self._unwritten)), []
        if text and self._learned:
            self._loss_spans.append((self.length, self.length + len(text)))
        self._write(text)

    def _write(self, text: str) -> None:
        self._strings.append(text)
        self.length += len(text)


def format_conversations(
    turns: DataFrame,
    template: ChatTemplate = ChatTemplate(),
    content_col: str = "text",
    loss_roles: Sequence[str] = ("assistant",),
    section_turns: int = SECTION_TURNS,
    piece_chars: int = 1 << 22,
) -> DataFrame:
    """Format rows of ``conv_id``, ``turn``, ``role`` and ``content_col`` into one row per conversation.

    The content is a string or an array of parts. Each part has a ``type`` and optional fields: ``text`` for text, or
    a ``uri`` with ``width`` and ``height`` for an image, ``seconds`` for audio or ``pages`` for a document. The
    output contains ``text``, ``n_turns``, the ``loss_spans`` covering text from ``loss_roles``, the ordered
    ``attachments`` and their total token count, ``attachment_tokens``. Offsets are in code points.

    Very long conversations are split into multiple rows, ordered by ``section`` and ``piece``. Sections of
    ``section_turns`` turn numbers are distributed across tasks, and a piece ends after the turn that reaches
    ``piece_chars`` characters. The pieces of a section are consecutive within a single partition.

    Duplicate rows are kept as separate turns. Ties on turn number are broken by role, then content, and null turn
    numbers sort last. A null role or content is treated as empty, null parts are skipped, and null ids form one
    conversation. A part of unknown type is treated as a document if it has a uri, and as text otherwise. An
    attachment of unknown size counts as one token.
    """
    parts = col(content_col)
    if not isinstance(turns.select(content_col).schema[0].dataType, ArrayType):
        parts = array(struct(make_valid_utf8(parts.cast("string")).alias("text")))
    turn = col("turn").cast("long")
    section = floor(greatest(turn, lit(0)) / section_turns)
    role = coalesce(make_valid_utf8("role"), lit(""))
    rows = turns.select(
        "conv_id",
        section.alias("section"),
        turn,
        role.alias("role"),
        parts.alias("parts"),
    )
    rows = _assign_null_turns_to_last_section(rows)
    schema = StructType(
        [rows.schema["conv_id"], *StructType.fromDDL(_PIECE_SCHEMA)]
    ).toNullable()
    arrow_schema = to_arrow_schema(schema)

    def iter_pieces(sorted_rows: Iterator[dict]) -> Iterator[dict]:
        for (conv_id, section_id), group in itertools.groupby(
            sorted_rows, lambda row: (row["conv_id"], row["section"])
        ):
            for piece_id, first_row in enumerate(group):
                formatter = _TurnFormatter(template)
                for row in itertools.chain([first_row], group):
                    formatter.visit_turn(
                        row["role"], row["parts"] or (), row["role"] in loss_roles
                    )
                    if formatter.length >= piece_chars:
                        break
                yield {
                    "conv_id": conv_id,
                    "section": section_id,
                    "piece": piece_id,
                    **formatter.result(),
                }

    def format_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        buffer, size = [], 0
        for piece in iter_pieces(iter_rows(batches)):
            buffer.append(piece)
            if (size := size + len(piece["text"])) >= BATCH_BYTES:
                yield pa.RecordBatch.from_pylist(buffer, arrow_schema)
                buffer, size = [], 0
        yield pa.RecordBatch.from_pylist(buffer, arrow_schema)

    prepare_session(turns.sparkSession)
    sort_keys = "conv_id", "section", asc_nulls_last("turn"), "role", "parts"
    return (
        rows.repartition("conv_id", "section")
        .sortWithinPartitions(*sort_keys)
        .mapInArrow(format_partition, schema)
    )


def split_by_length(
    turns: DataFrame, section_turns: int = SECTION_TURNS
) -> tuple[DataFrame, DataFrame]:
    """Split turns into (short, long) conversations, where short ones end within the first section."""
    # Wrap the join key in a struct to make the join null-safe.
    rows = turns.select(
        struct("conv_id").alias("key"),
        col("turn").cast("long"),
        struct("*").alias("row"),
    )
    long_keys = (
        rows.filter(col("turn") >= section_turns)
        .select("key", lit(True).alias("is_long"))
        .distinct()
    )
    long_keys = materialize(long_keys, "long")
    short_rows = lookup_join(rows, long_keys, ["key"], ["turn"]).filter(
        "is_long IS NULL"
    )
    return short_rows.select("row.*"), lookup_join(
        rows, long_keys, ["key"], ["turn"], "inner"
    ).select("row.*")


def _assign_null_turns_to_last_section(rows: DataFrame) -> DataFrame:
    """Assign rows with a null turn number to the last section of their conversation."""
    last_sections = (
        rows.filter("section > 0")
        .groupBy(col("conv_id").alias("long_id"))
        .agg(F.max("section").alias("last"))
    )
    null_turns = rows.filter("turn IS NULL").join(
        last_sections, expr("conv_id <=> long_id"), "left"
    )
    null_turns = null_turns.withColumn("section", coalesce("last", "section")).drop(
        "long_id", "last"
    )
    return rows.filter("turn IS NOT NULL").unionByName(null_turns)


def _get_attachment_size(part: dict, field_name: str) -> float:
    """Return a size field of an attachment, or 0 if it is missing or out of range."""
    value = float(part.get(field_name) or 0)
    return value if 0 < value <= _MAX_ATTACHMENT_SIZE else 0
