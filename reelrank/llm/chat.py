"""Format conversations for supervised training, with round-trip validation of the output.

The grammar is::

    conversation = turn*
    turn         = "<|im_start|>" role "\\n" text "<|im_end|>\\n"

Neither field may contain a control token ``<|...|>``, and the role may not contain a newline. In both fields,
the parser decodes ``&#124;``, ``&#10;`` and ``&#38;`` as ``|``, a newline and ``&``. Each turn is first rendered
unescaped, and the escape level is raised until the parser recovers the original turn exactly. This leaves
ordinary text unchanged and prevents any text from injecting a turn.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator
from hashlib import sha256
from itertools import chain, groupby
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import asc_nulls_last, call_function, coalesce, col, lit
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from reelrank.llm.frames import text_or_empty
from reelrank.llm.words import slice_text_batches

TURN_START = "<|im_start|>"
TURN_END = "<|im_end|>\n"
LOSS_ROLE = "assistant"
PART_CHARS = 1 << 20
SECTION_TURNS = 1_000

_CONTROL_TOKEN_PATTERN = re.compile(r"<\|(?=\w++\|>)")
_CHAR_REFERENCE_PATTERN = re.compile(r"&#(124|10|38);")
_BATCH_CHARS = 4 << 20

_SPANS_TYPE = "array<struct<start: int, end: int>>"
_PARTS_SCHEMA = f"conv_id long, section long, part int, n_turns int, formatted string, loss_spans {_SPANS_TYPE}"
_DIGESTS_SCHEMA = "conv_id long, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, formatted_chars long"


def unescape(field: str) -> str:
    return _CHAR_REFERENCE_PATTERN.sub(lambda match: chr(int(match[1])), field)


def parse_turns(formatted: str) -> list[tuple[str, str]] | None:
    """Return the role and text of each turn, or None if the string does not match the grammar."""
    *bodies, remainder = formatted.split(TURN_END)
    turns = []
    for body in bodies:
        role, newline, text = body.removeprefix(TURN_START).partition("\n")
        if (
            not body.startswith(TURN_START)
            or not newline
            or _CONTROL_TOKEN_PATTERN.search(body, len(TURN_START))
        ):
            return None
        turns.append((unescape(role), unescape(text)))
    return None if remainder else turns


def render_turn(role: str, text: str) -> str:
    """Render a turn at the lowest escape level that round-trips through the parser."""
    for level in range(3):
        escaped_role = _escape(role, level).replace("\n", "&#10;") if level else role
        rendered = f"{TURN_START}{escaped_role}\n{_escape(text, level)}{TURN_END}"
        if parse_turns(rendered) == [(role, text)]:
            return rendered
    raise ValueError(f"no rendering of a turn by {role!r} survives parsing")


def _escape(field: str, level: int) -> str:
    """Escape control tokens at level 1. At level 2, also escape character references the parser would decode."""
    if level > 1:
        field = _CHAR_REFERENCE_PATTERN.sub(r"&#38;#\1;", field)
    return _CONTROL_TOKEN_PATTERN.sub("<&#124;", field) if level else field


def turn_section_id() -> Column:
    """Bucket turn numbers into zero-based sections of ``SECTION_TURNS``. Nulls go in the last section."""
    return coalesce(
        call_function("div", col("turn").cast("long"), lit(SECTION_TURNS)),
        lit(2**63 - 1),
    )


def format_conversations(
    turns_df: DataFrame, part_chars: int = PART_CHARS
) -> DataFrame:
    """Render rows of ``conv_id``, ``turn``, ``role`` and ``text`` as ``formatted`` strings with their ``loss_spans``.

    Each span is the code point range of one assistant message. A typical conversation produces one row. Very
    large ones are partitioned across tasks by the ``section`` of their turn numbers, and a section that exceeds
    ``part_chars`` continues in the next ``part``. Each row contains ``n_turns`` complete turns. Concatenating
    the rows in ``section``, ``part`` order reconstructs the conversation.

    A null role or text is treated as empty. Null turn numbers sort last, ties are broken by the rendered text,
    and duplicate rows are kept. Rows with a null ID are grouped into one conversation. Other columns are
    ignored, and empty input produces empty output.
    """
    text_cols = (text_or_empty(name).alias(name) for name in ("role", "text"))
    normalized_df = turns_df.select(
        *(col(name).cast("long").alias(name) for name in ("conv_id", "turn")),
        *text_cols,
    )
    rendered_df = normalized_df.mapInArrow(
        _render_turns, "conv_id long, turn long, text string"
    ).withColumn("section", turn_section_id())
    partition_cols = ("conv_id", "section")
    sorted_df = rendered_df.repartition(*partition_cols).sortWithinPartitions(
        *partition_cols, asc_nulls_last("turn"), "text"
    )
    schema = to_arrow_schema(StructType.fromDDL(_PARTS_SCHEMA))

    def assemble_parts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sections = groupby(
            _iter_rows(slice_text_batches(batches)),
            lambda row: {name: row[name] for name in partition_cols},
        )
        return _iter_batches(
            (
                section_key | part
                for section_key, turns in sections
                for part in _split_into_parts(turns, part_chars)
            ),
            schema,
        )

    return sorted_df.mapInArrow(assemble_parts, _PARTS_SCHEMA)


def compute_conversation_digests(
    parts_df: DataFrame, in_order: bool = False
) -> DataFrame:
    """Compute counts and checksums of formatted conversations for validation against the source data.

    Returns one row per conversation with ``n_turns``; ``turns_sha256`` over the newline-terminated role and text of
    each parsed turn; ``loss_chars`` and ``loss_sha256`` of the unescaped loss span text; and ``formatted_chars``.
    Set ``in_order`` to skip the shuffle for single-section conversations taken directly from :func:`format_conversations`.
    SHA-256 cannot be parallelized, so each conversation is streamed through a single task, one part at a time.
    """
    parts_df = parts_df.select("conv_id", "section", "part", "formatted", "loss_spans")
    if not in_order:
        parts_df = parts_df.repartition("conv_id").sortWithinPartitions(
            "conv_id", "section", "part"
        )
    schema = to_arrow_schema(StructType.fromDDL(_DIGESTS_SCHEMA))

    def compute_partition_digests(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        conversations = groupby(
            _iter_rows(slice_text_batches(batches, "formatted")), itemgetter("conv_id")
        )
        return _iter_batches(
            (_compute_digest(conv_id, parts) for conv_id, parts in conversations),
            schema,
        )

    return parts_df.mapInArrow(compute_partition_digests, _DIGESTS_SCHEMA)


def _render_turns(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in slice_text_batches(batches):
        texts = list(
            map(render_turn, batch["role"].to_pylist(), batch["text"].to_pylist())
        )
        yield pa.record_batch(
            {"conv_id": batch["conv_id"], "turn": batch["turn"], "text": texts}
        )


def _split_into_parts(turns: Iterable[dict], part_chars: int) -> Iterator[dict]:
    loss_header = f"{TURN_START}{LOSS_ROLE}\n"
    part, texts, spans, size = 0, [], [], 0
    for text in chain(map(itemgetter("text"), turns), [None]):
        if texts and (text is None or size + len(text) > part_chars):
            formatted = "".join(texts)
            if parse_turns(formatted) != [
                turn for rendered in texts for turn in parse_turns(rendered)
            ]:
                raise ValueError(
                    f"the turns that begin with {texts[0][:80]!r} do not parse back when joined"
                )
            yield {
                "part": part,
                "n_turns": len(texts),
                "formatted": formatted,
                "loss_spans": spans,
            }
            part, texts, spans, size = part + 1, [], [], 0
        if text is not None:
            if text.startswith(loss_header):
                spans.append(
                    {
                        "start": size + len(loss_header),
                        "end": size + len(text) - len(TURN_END),
                    }
                )
            texts.append(text)
            size += len(text)


def _compute_digest(conv_id: int | None, parts: Iterable[dict]) -> dict:
    counts = {"n_turns": 0, "loss_chars": 0, "formatted_chars": 0}
    turns_hash, loss_hash = sha256(), sha256()
    for part in parts:
        if (parsed := parse_turns(part["formatted"])) is None:
            raise ValueError(f"conversation {conv_id} breaks the grammar")
        loss_text = "".join(
            unescape(part["formatted"][span["start"] : span["end"]])
            for span in part["loss_spans"]
        )
        turns_hash.update(
            "".join(f"{role}\n{text}\n" for role, text in parsed).encode()
        )
        loss_hash.update(loss_text.encode())
        counts["n_turns"] += len(parsed)
        counts["loss_chars"] += len(loss_text)
        counts["formatted_chars"] += len(part["formatted"])
    return {
        "conv_id": conv_id,
        "turns_sha256": turns_hash.hexdigest(),
        "loss_sha256": loss_hash.hexdigest(),
        **counts,
    }


def _iter_rows(batches: Iterable[pa.RecordBatch]) -> Iterator[dict]:
    return chain.from_iterable(batch.to_pylist() for batch in batches)


def _iter_batches(rows: Iterable[dict], schema: pa.Schema) -> Iterator[pa.RecordBatch]:
    buffer, size = [], 0
    for row in rows:
        buffer.append(row)
        size += sum(len(value) for value in row.values() if isinstance(value, str))
        if size >= _BATCH_CHARS:
            yield pa.RecordBatch.from_pylist(buffer, schema)
            buffer, size = [], 0
    yield pa.RecordBatch.from_pylist(buffer, schema)
