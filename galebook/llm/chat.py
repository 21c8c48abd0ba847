"""Format conversations with any chat template and locate each turn in the rendered output.

The template is treated as a black box. A turn's span is the text added by rendering the conversation
with that turn appended. If the earlier rendering is not a prefix of the later one, the template rewrites
history, and a loss mask built from the stale spans would cover the wrong text.
"""

from __future__ import annotations

import hashlib
from bisect import bisect_left
from collections.abc import Callable, Collection, Iterable, Iterator, Sequence
from functools import partial
from itertools import groupby, islice
from operator import itemgetter
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from galebook.llm.chat_template import Turn, parse_turns, render, unescape
from galebook.llm.corpus import null_to_empty
from galebook.operators.joins import Lookup
from galebook.operators.series import ChunkedSeries

Template = Callable[[Sequence[Turn]], str]

TURNS_PER_PART = 64
CONTEXT_TURNS = 2

_PROBES = ("A", "Z")
_ROWS_PER_BATCH = 500
_FORMATTED_SCHEMA = (
    "text string, rewrites_history boolean,"
    " spans array<struct<role: string, start: long, end: long, text_start: long, text_end: long, loss: boolean>>"
)
_AUDIT_SCHEMA = (
    "n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, formatted_chars long,"
    " rewrites_history boolean"
)


class TurnSpan(NamedTuple):
    """Offsets of a turn including its markers, and of its text alone. Unknown offsets are ``None``."""

    start: int | None = None
    end: int | None = None
    text_start: int | None = None
    text_end: int | None = None


class Rendering(NamedTuple):
    """A template's output, one span per turn, and whether a later turn changed earlier output."""

    text: str
    spans: list[TurnSpan]
    rewrites_history: bool


def render_incrementally(
    template: Template, turns: Sequence[Turn], context: int = 0
) -> Rendering:
    """Render every prefix of ``turns`` and compare each output with the previous one.

    The first ``context`` turns are passed to the template but excluded from the result. A turn's span is
    cleared if a later turn moves or changes its text.
    """
    output = template(turns[:context]) if context else ""
    context_len, spans, rewrites_history = len(output), [], False
    for count in range(context + 1, len(turns) + 1):
        previous, output = output, template(turns[:count])
        prefix_len = _common_prefix_length(previous, output)
        if prefix_len < len(previous):
            context_len, spans, rewrites_history = (
                min(context_len, prefix_len),
                [_truncate_span(span, prefix_len) for span in spans],
                True,
            )
        spans.append(
            TurnSpan(
                prefix_len,
                len(output),
                *_locate_last_turn_text(template, turns[:count], output, prefix_len),
            )
        )
    shifted_spans = [
        TurnSpan(*(pos if pos is None else pos - context_len for pos in span))
        for span in spans
    ]
    return Rendering(output[context_len:], shifted_spans, rewrites_history)


def _common_prefix_length(left: str, right: str) -> int:
    if right.startswith(left):
        return len(left)
    return bisect_left(
        range(len(left)),
        True,
        key=lambda index: not right.startswith(left[: index + 1]),
    )


def _truncate_span(span: TurnSpan, prefix_len: int) -> TurnSpan:
    if span.end is None or span.end <= prefix_len:
        return span
    return (
        span._replace(end=prefix_len)
        if span.text_end is not None and span.text_end <= prefix_len
        else TurnSpan()
    )


def _locate_last_turn_text(
    template: Template, turns: Sequence[Turn], output: str, start: int
) -> tuple[int, ...]:
    """Find the last turn's text offsets by diffing two probe renderings; return ``()`` on a mismatch with ``output``."""
    left, right = (
        template([*turns[:-1], Turn(turns[-1].role, probe)]) for probe in _PROBES
    )
    prefix_len = _common_prefix_length(left, right)
    suffix_len = _common_prefix_length(
        left[prefix_len:][::-1], right[prefix_len:][::-1]
    )
    affixes_match = output.startswith(left[:prefix_len]) and output.endswith(
        left[len(left) - suffix_len :]
    )
    if (
        left == right
        or not affixes_match
        or not start <= prefix_len <= len(output) - suffix_len
    ):
        return ()
    return prefix_len, len(output) - suffix_len


def format_conversations(
    turns: DataFrame,
    template: Template = render,
    *,
    trained_roles: Collection[str] = ("assistant",),
    turns_per_part: int = TURNS_PER_PART,
    context_turns: int = CONTEXT_TURNS,
) -> DataFrame:
    """Render each conversation from its ``(conv_id, turn, role, text)`` rows, ordered by ``turn``.

    Conversations are split into ``parts`` of ``turns_per_part`` turns, each rendered independently with
    the preceding ``context_turns`` as context. Each part yields a row with ``conv_id``, a zero-based ``part``,
    ``text``, ``rewrites_history`` and one ``spans`` entry per turn (code point offsets, end exclusive). The
    ``loss`` mask covers the text of ``trained_roles``. Concatenating the parts gives the full rendering as
    long as the template looks back no further than the context.

    Null roles and texts are treated as empty. Rows with a null ``conv_id`` form one conversation. Null turns
    sort last, ties are broken by role and text, and duplicate rows count as separate turns. Other columns
    are ignored, text is never truncated, and empty input yields empty output.
    """
    if not 0 <= context_turns <= turns_per_part or turns_per_part < 1:
        raise ValueError("A part has at least one turn, and no fewer than its context")
    df = turns.select(
        "conv_id",
        "turn",
        null_to_empty("role").alias("role"),
        null_to_empty("text").alias("text"),
    )
    parts = _split_into_parts(
        df.withColumn("unnumbered", F.col("turn").isNull()),
        turns_per_part,
        context_turns,
    )

    def format_part(part_index: int, turn_list: pa.ListScalar) -> dict:
        part_turns = [Turn(turn["role"], turn["text"]) for turn in turn_list.as_py()]
        context = context_turns if part_index else 0
        text, spans, rewrites_history = render_incrementally(
            template, part_turns, context
        )
        span_records = [
            {
                "role": role,
                **span._asdict(),
                "loss": role in trained_roles and span.text_start is not None,
            }
            for (role, _), span in zip(part_turns[context:], spans)
        ]
        return {
            "text": text,
            "rewrites_history": rewrites_history,
            "spans": span_records,
        }

    result_type = pa.struct(to_arrow_schema(StructType.fromDDL(_FORMATTED_SCHEMA)))

    @F.arrow_udf(_FORMATTED_SCHEMA)
    def format_parts(part_indices: pa.Array, turn_lists: pa.Array) -> pa.Array:
        return pa.array(
            map(format_part, part_indices.to_pylist(), turn_lists), result_type
        )

    formatted = parts.withColumn("formatted", format_parts("part", "turns"))
    return formatted.select("conv_id", "part", "parts", "formatted.*")


def _split_into_parts(df: DataFrame, size: int, context: int) -> DataFrame:
    """Collect each part's sorted ``turns``, preceded by its context. Only multi-part conversations are ranked."""
    sort_cols = ["unnumbered", "turn", "role", "text"]
    part_counts = df.groupBy("conv_id").agg(F.ceil(F.count("*") / size).alias("parts"))
    multipart_lookup = Lookup(part_counts.where("parts > 1"), ["conv_id"])
    assigned = multipart_lookup.join(df, "left_anti").selectExpr(
        "*", "1L AS parts", "0L AS part"
    )
    if not multipart_lookup.is_empty:
        ranked = ChunkedSeries.by_rank(
            multipart_lookup.join(df), ["conv_id"], sort_cols
        ).scan()
        parts_expr = f"sequence((position - 1) div {size}, least((position - 1 + {context}) div {size}, parts - 1))"
        assigned = assigned.unionByName(
            ranked.withColumn("part", F.explode(F.expr(parts_expr))).drop("position")
        )
    return assigned.groupBy("conv_id", "part", "parts").agg(
        F.sort_array(F.collect_list(F.struct(*sort_cols))).alias("turns")
    )


def audit_formatting(formatted: DataFrame) -> DataFrame:
    """Parse conversations rendered with the default template, and hash their turns and the text in the loss mask.

    The digests match those of the input if and only if formatting dropped, added and mislabelled nothing.
    Hashing is sequential, so the parts of a long conversation are streamed through a single task in order.
    """
    sorted_parts = (
        formatted.where("parts > 1")
        .repartition("conv_id")
        .sortWithinPartitions("conv_id", "part")
    )
    schema = StructType(
        [formatted.schema["conv_id"], *StructType.fromDDL(_AUDIT_SCHEMA)]
    ).toNullable()
    audit = partial(_audit_batches, layout=to_arrow_schema(schema))
    return (
        formatted.where("parts = 1")
        .mapInArrow(audit, schema)
        .unionByName(sorted_parts.mapInArrow(audit, schema))
    )


def _audit_batches(
    batches: Iterator[pa.RecordBatch], layout: pa.Schema
) -> Iterator[pa.RecordBatch]:
    chunks = (
        chunk
        for batch in batches
        for chunk in pa.table(batch).to_batches(_ROWS_PER_BATCH)
    )
    audits = _audit_conversations(
        part for chunk in chunks for part in chunk.to_pylist()
    )
    while rows := list(islice(audits, _ROWS_PER_BATCH)):
        yield pa.RecordBatch.from_pylist(rows, layout)


def _audit_conversations(records: Iterable[dict]) -> Iterator[dict]:
    for conv_id, parts in groupby(records, itemgetter("conv_id")):
        audit = {
            "conv_id": conv_id,
            "n_turns": 0,
            "loss_chars": 0,
            "formatted_chars": 0,
            "rewrites_history": False,
        }
        turns_hash = hashlib.sha256()
        loss_hash = hashlib.sha256()
        for part in parts:
            turns = parse_turns(part["text"])
            loss_segments = (
                part["text"][span["text_start"] : span["text_end"]]
                for span in part["spans"]
                if span["loss"]
            )
            loss_text = "".join(map(unescape, loss_segments))
            turns_hash.update(
                "".join(f"{role}\n{text}\n" for role, text in turns).encode()
            )
            loss_hash.update(loss_text.encode())
            audit["n_turns"] += len(turns)
            audit["loss_chars"] += len(loss_text)
            audit["formatted_chars"] += len(part["text"])
            audit["rewrites_history"] |= part["rewrites_history"]
        yield audit | {
            "turns_sha256": turns_hash.hexdigest(),
            "loss_sha256": loss_hash.hexdigest(),
        }
