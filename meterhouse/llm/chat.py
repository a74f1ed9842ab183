"""Render conversations as training text that parses back to the original turns.

Each turn is first rendered verbatim and then reparsed. If the round trip fails because the text
collides with a template marker, progressively more escaping is applied until the parsed turn
matches the original. Ordinary text, including backslashes and hash signs, stays verbatim.
"""

import hashlib
import re
from collections.abc import Iterable, Iterator, Mapping, Sequence
from dataclasses import dataclass, field
from functools import cached_property
from itertools import chain, groupby, pairwise
from operator import itemgetter
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, floor, greatest, lit, when
from pyspark.sql.types import StructType

from meterhouse.llm.columns import named, sanitize_text
from meterhouse.llm.kernels import map_rows, with_kernel_columns

ROLE_LABELS = {
    "system": "System",
    "user": "User",
    "assistant": "Assistant",
    "tool": "Tool",
}

_PART_FIELDS = """part struct<section: bigint, piece: int>, is_whole boolean, formatted string,
    loss_spans array<struct<start: int, end: int>>, n_turns bigint, n_escaped bigint"""
_DIGEST_FIELDS = """n_turns bigint, turns_sha256 string, loss_chars bigint, loss_sha256 string,
    formatted_chars bigint"""


class ParsedTurn(NamedTuple):
    """A parsed turn, with the offsets of its text in the formatted string."""

    role: str
    text: str
    start: int
    end: int


class _FieldGrammar:
    """Grammar for a text field terminated by the first unescaped marker.

    The escape character is special only before itself, the first character of a marker, or a
    character in ``extra``. Anywhere else it is a literal.
    """

    def __init__(
        self, escape: str, markers: Sequence[str], extra: Iterable[str] = ()
    ) -> None:
        escape_re = re.escape(escape)
        marker_re = "|".join(map(re.escape, markers))
        special = re.escape("".join(sorted({escape, *(m[0] for m in markers), *extra})))
        self.pattern = (
            f"(?:[^{special}]++|{escape_re}[{special}]|(?!{marker_re})[{special}])*+"
        )
        self._escape = escape
        self._escaped = re.compile(f"{escape_re}([{special}])")
        self._conflicts = re.compile(rf"(?={marker_re}|{escape_re}(?:[{special}]|\Z))")
        self._specials = re.compile(f"(?=[{special}])")

    def spellings(self, text: str) -> Iterator[str]:
        """Yield the text verbatim, then with conflicting sequences escaped, then fully escaped."""
        yield text
        yield self._conflicts.sub(lambda _: self._escape, text)
        yield self._specials.sub(lambda _: self._escape, text)

    def unescape(self, escaped_text: str) -> str:
        return self._escaped.sub(r"\1", escaped_text)


@dataclass(frozen=True)
class ChatTemplate:
    """Formats a turn as ``opening``, a label, ``separator``, the text, ``closing`` and a newline.

    A role missing from ``labels`` uses its name as the label. The default template produces
    ``### User: Hello</turn>``.
    """

    opening: str = "### "
    separator: str = ": "
    closing: str = "</turn>"
    escape: str = "\\"
    labels: Mapping[str, str] = field(default_factory=ROLE_LABELS.copy)

    def __post_init__(self) -> None:
        markers = (self.opening, self.separator, self.closing, *self.labels.values())
        if (
            len(self.escape) != 1
            or not all(markers)
            or any(self.escape in m for m in markers)
        ):
            raise ValueError(
                "markers and labels must be filled and free of the escape character"
            )
        if len(set(self.labels.values())) < len(self.labels):
            raise ValueError("two roles have the same label")

    @cached_property
    def _label(self) -> _FieldGrammar:
        initials = (label[0] for label in self.labels.values())
        return _FieldGrammar(
            self.escape, [self.opening, self.closing, self.separator], initials
        )

    @cached_property
    def _body(self) -> _FieldGrammar:
        return _FieldGrammar(self.escape, [self.opening, self.closing])

    @cached_property
    def _turn(self) -> re.Pattern:
        opening, separator, closing = map(
            re.escape, (self.opening, self.separator, self.closing)
        )
        label = self._label.pattern
        body = self._body.pattern
        return re.compile(f"{opening}({label}){separator}({body}){closing}\n")

    @cached_property
    def _roles(self) -> dict[str, str]:
        return {label: role for role, label in self.labels.items()}

    def masked(self, formatted: str, spans: Iterable[Mapping[str, int]] | None) -> str:
        """Extract, unescape and concatenate the given spans of a formatted string."""
        return "".join(
            self._body.unescape(formatted[s["start"] : s["end"]]) for s in spans or ()
        )

    def parse(self, formatted: str) -> list[ParsedTurn] | None:
        """Parse turns left to right without backtracking. Return None if the input is malformed."""
        turns, pos = [], 0
        while match := self._turn.match(formatted, pos):
            role = self._roles.get(match[1], self._label.unescape(match[1]))
            turns.append(
                ParsedTurn(role, self._body.unescape(match[2]), *match.span(2))
            )
            pos = match.end()
        return turns if pos == len(formatted) else None

    def render(self, role: str, text: str) -> str:
        """Render a turn with the least escaping needed to round-trip through `parse`."""
        for label in self._label.spellings(self.labels.get(role, role)):
            for body in self._body.spellings(text):
                formatted = (
                    f"{self.opening}{label}{self.separator}{body}{self.closing}\n"
                )
                if [turn[:2] for turn in self.parse(formatted) or ()] == [(role, text)]:
                    return formatted
        raise ValueError(f"the template can't represent a turn of role {role!r}")


def _chunk_turns(
    turns: Iterable[tuple[str, str]], max_chars: int
) -> Iterator[list[tuple[str, str]]]:
    """Yield chunks of whole turns up to ``max_chars``. An oversized turn gets its own chunk."""
    chunk, chunk_size = [], 0
    for role, text in turns:
        turn_size = len(role) + len(text) + 1
        if chunk and chunk_size + turn_size > max_chars:
            yield chunk
            chunk, chunk_size = [], 0
        chunk.append((role, text))
        chunk_size += turn_size
    if chunk:
        yield chunk


def format_conversations(
    turns_df: DataFrame,
    template: ChatTemplate = ChatTemplate(),
    loss_roles: Sequence[str] = ("assistant",),
    turns_per_section: int = 1024,
    max_part_chars: int = 1 << 20,
    id_col: str = "conv_id",
    turn_col: str = "turn",
    role_col: str = "role",
    text_col: str = "text",
) -> DataFrame:
    """Render each conversation and verify that it parses back to the original turns.

    Returns ``id_col``, ``part``, ``is_whole``, ``formatted``, ``loss_spans`` (the ``start`` and
    ``end`` offsets in ``formatted`` of each text whose role is in ``loss_roles``), ``n_turns`` and
    ``n_escaped`` (the number of turns whose text needed escaping). Other columns are dropped.

    A conversation produces one row with ``is_whole`` set, unless it is too large for a single task.
    It is then split at turn boundaries, and concatenating ``formatted`` in ``part`` order gives the
    full text. Each section of ``turns_per_section`` turn numbers may go to a different task, and is
    split further where it would exceed ``max_part_chars``. Turns are never truncated or dropped.

    Turns are ordered by number (nulls last), then role, then text. Duplicate rows are all rendered.
    A null role or text is treated as empty. Rows with a null id form one conversation, and empty
    input produces empty output.
    """
    turn_num = named(turn_col).cast("long")
    section = when(
        turn_num.isNotNull(), greatest(floor(turn_num / turns_per_section), lit(0))
    )
    df = turns_df.select(
        named(id_col).alias("conversation"),
        coalesce(section, lit(2**63 - 1)).alias("section"),
        sanitize_text(role_col).alias("role"),
        sanitize_text(text_col).alias("text"),
        turn_num.alias("number"),
    )
    # A sentinel row with null text sorts first in section 0 and signals that more sections follow.
    sentinels_df = (
        df.filter("section > 0")
        .select("conversation", lit(0).alias("section"))
        .distinct()
    )
    sorted_df = (
        df.unionByName(sentinels_df, allowMissingColumns=True)
        .repartition("conversation", "section")
        .sortWithinPartitions("conversation", "section", "number", "role", "text")
    )

    def render_chunk(chunk: list[tuple[str, str]]) -> tuple:
        formatted = "".join(template.render(*turn) for turn in chunk)
        parsed = template.parse(formatted) or []
        if [turn[:2] for turn in parsed] != chunk:
            raise ValueError("the template's markers run together between turns")
        spans = [(turn.start, turn.end) for turn in parsed if turn.role in loss_roles]
        n_escaped = sum(turn.end - turn.start > len(turn.text) for turn in parsed)
        return formatted, spans, len(parsed), n_escaped

    def format_partition(rows: Iterator[tuple]) -> Iterator[tuple]:
        for (conv_id, section_id), group in groupby(rows, itemgetter(0, 1)):
            turns = map(itemgetter(2, 3), group)
            first = next(turns)
            has_sentinel = first == (None, None)
            chunks = _chunk_turns(
                turns if has_sentinel else chain([first], turns), max_part_chars
            )
            for index, (chunk, next_chunk) in enumerate(
                pairwise(chain(chunks, [None]))
            ):
                is_whole = not (section_id or index or next_chunk or has_sentinel)
                yield conv_id, (section_id, index), is_whole, *render_chunk(chunk)

    schema = StructType([df.schema["conversation"], *StructType.fromDDL(_PART_FIELDS)])
    return map_rows(sorted_df, schema, format_partition).withColumnRenamed(
        "conversation", id_col
    )


def parse_conversations(
    parts_df: DataFrame, template: ChatTemplate = ChatTemplate()
) -> DataFrame:
    """Parse the output of `format_conversations` back into turns.

    Adds ``turns``, the ``role`` and ``text`` of each turn in ``formatted`` (null if it is
    malformed), and ``loss_text``, the unescaped and concatenated text covered by ``loss_spans``.
    """

    def parse_batch(formatted_texts: pa.Array, loss_spans: pa.Array) -> list:
        turns, loss_texts = [], []
        for formatted, spans in zip(
            formatted_texts.to_pylist(), loss_spans.to_pylist()
        ):
            parsed = template.parse(formatted)
            turns.append(parsed and [turn[:2] for turn in parsed])
            loss_texts.append(template.masked(formatted, spans))
        return [turns, loss_texts]

    schema = "turns array<struct<role: string, text: string>>, loss_text string"
    return with_kernel_columns(
        parts_df, [sanitize_text("formatted"), col("loss_spans")], schema, parse_batch
    )


def compute_conversation_digests(
    parts_df: DataFrame,
    template: ChatTemplate = ChatTemplate(),
    id_col: str = "conv_id",
) -> DataFrame:
    """Compute counts and checksums of each parsed conversation, for auditing against the source.

    Returns ``id_col``, ``n_turns``, ``turns_sha256`` (over every role and text, each followed by a
    newline), ``loss_chars`` and ``loss_sha256`` (over the unescaped text under the loss mask), and
    ``formatted_chars``. Whole conversations are hashed before the shuffle. The parts of a larger
    one are shuffled to one partition to be hashed in order, and are streamed one at a time.
    """

    def compute_digest(parts: Iterable[Sequence]) -> tuple:
        turns_hash = hashlib.sha256()
        loss_hash = hashlib.sha256()
        n_turns = loss_chars = formatted_chars = 0
        for formatted, spans in parts:
            parsed, loss_text = template.parse(formatted) or [], template.masked(
                formatted, spans
            )
            turns_hash.update(
                "".join(f"{turn.role}\n{turn.text}\n" for turn in parsed).encode()
            )
            loss_hash.update(loss_text.encode())
            n_turns += len(parsed)
            loss_chars += len(loss_text)
            formatted_chars += len(formatted)
        return (
            n_turns,
            turns_hash.hexdigest(),
            loss_chars,
            loss_hash.hexdigest(),
            formatted_chars,
        )

    def digest_whole_conversations(rows: Iterator[tuple]) -> Iterator[tuple]:
        for conv_id, part, is_whole, *content in rows:
            payload = (
                (None, None, compute_digest([content]))
                if is_whole
                else (*content, None)
            )
            yield conv_id, part, is_whole, *payload

    def finalize_digests(rows: Iterator[tuple]) -> Iterator[tuple]:
        for (conv_id, is_whole), group in groupby(rows, itemgetter(0, 2)):
            digest = (
                next(group)[-1].values()
                if is_whole
                else compute_digest(map(itemgetter(3, 4), group))
            )
            yield conv_id, *digest

    df = parts_df.select(
        named(id_col).alias("id"), "part", "is_whole", "formatted", "loss_spans"
    )
    digest_schema = StructType.fromDDL(_DIGEST_FIELDS)
    partial_df = map_rows(
        df,
        StructType([*df.schema]).add("digest", digest_schema),
        digest_whole_conversations,
    )
    sorted_df = partial_df.repartition("id").sortWithinPartitions("id", "part")
    digests_df = map_rows(
        sorted_df, StructType([df.schema["id"], *digest_schema]), finalize_digests
    )
    return digests_df.withColumnRenamed("id", id_col)
