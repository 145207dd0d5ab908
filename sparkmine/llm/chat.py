"""Conversations as single training texts, with the span of every turn.

The template is a function from turns to text and is treated as a black box.  It is
called on one turn, two turns and so on: what each call adds to the last output is
the new turn.  Rendering a turn again with two one-letter texts shows where inside
it the text begins and ends.  A template whose longer output does not begin with the
shorter one rewrites earlier turns; such conversations are marked, and have no spans
since no position would hold for training.
"""

from __future__ import annotations

import os
import re
from collections.abc import Callable, Iterator
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sparkmine.runtime import ship_by_value

ship_by_value(__name__)

# Strings that steer a model in common chat formats: <|...|>, <s>, </s>, [INST], [/INST].
# Backslashes after the first character mark an escaped one.
CONTROL = re.compile(r"([<\[])(\\*)(?=\||/?s>|/?INST\])")
ESCAPED = re.compile(r"([<\[])\\(\\*)(?=\||/?s>|/?INST\])")
TURN = re.compile(r"<\|im_start\|>(.*?)\n(.*?)<\|im_end\|>\n", re.DOTALL)
LOSS_ROLES = ("assistant",)

Turn = tuple[str, str]
Template = Callable[[list[Turn]], str]


def escape(text: str) -> str:
    """``text`` with every control string broken by one backslash; :func:`unescape` undoes it."""
    return CONTROL.sub(r"\1\\\2", text)


def unescape(text: str) -> str:
    return ESCAPED.sub(r"\1\2", text)


def marked_turns(turns: list[Turn]) -> str:
    """The default template: ``<|im_start|>role``, a new line, the text, ``<|im_end|>`` and a new line per turn."""
    return "".join(
        f"<|im_start|>{escape(role).replace(chr(10), '<|nl|>')}\n{escape(text)}<|im_end|>\n" for role, text in turns
    )


def read_turns(formatted: str) -> list[Turn]:
    """The turns that :func:`marked_turns` wrote."""
    return [(unescape(role.replace("<|nl|>", "\n")), unescape(text)) for role, text in TURN.findall(formatted)]


class Rendered(NamedTuple):
    text: str
    spans: list[tuple[int, int]] | None  # where each turn's own text lies; None if the template rewrites turns


def render_turns(turns: list[Turn], template: Template) -> Rendered:
    """Render ever longer beginnings of ``turns`` and locate each turn's text in the output."""
    text, spans = template([]), []
    for i, (role, _) in enumerate(turns):
        before, text = text, template(turns[: i + 1])
        probes = [template([*turns[:i], (role, letter)]) for letter in "xy"]
        if not all(out.startswith(before) for out in (text, *probes)):
            return Rendered(template(turns), None)
        mark = len(before) + len(os.path.commonprefix([p[len(before) :] for p in probes]))
        spans.append((mark, len(text) - (len(probes[0]) - mark - 1)))
    return Rendered(text, spans)


def format_conversations(turns: DataFrame, template: Template = marked_turns) -> DataFrame:
    """Render each conversation of ``turns`` (``conv_id, turn, role, text``) as one text.

    Returns ``conv_id, n_turns, formatted, rewrites_history, spans``; ``spans`` lists
    ``role, start, end, in_loss`` per turn in characters of ``formatted``, where the
    turn's text lies; texts of ``LOSS_ROLES`` are trained on.  Turns are ordered by
    ``turn``, then role and text; null texts and roles are empty; repeated rows are
    turns of their own; rows with a null ``conv_id`` form one conversation.  A
    conversation is one output text, so one task holds all of it.
    """

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            done = []
            for listed in batch["turns"].to_pylist():
                own = [(t["role"], t["text"]) for t in listed]
                text, spans = render_turns(own, template)
                done.append({
                    "formatted": text,
                    "rewrites_history": spans is None,
                    "spans": spans and [
                        {"role": role, "start": a, "end": b, "in_loss": role in LOSS_ROLES}
                        for (role, _), (a, b) in zip(own, spans)
                    ],
                })
            span = pa.struct([("role", pa.string()), ("start", pa.int32()), ("end", pa.int32()), ("in_loss", pa.bool_())])
            yield pa.RecordBatch.from_arrays(
                [
                    batch["conv_id"], batch["n_turns"],
                    pa.array([d["formatted"] for d in done], pa.string()),
                    pa.array([d["rewrites_history"] for d in done], pa.bool_()),
                    pa.array([d["spans"] for d in done], pa.list_(span)),
                ],
                ["conv_id", "n_turns", "formatted", "rewrites_history", "spans"],
            )

    turn = F.struct("turn", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"))
    grouped = turns.groupBy("conv_id").agg(F.array_sort(F.collect_list(turn)).alias("turns")).select(
        "conv_id", F.size("turns").cast("long").alias("n_turns"), "turns"
    )
    kind = turns.schema["conv_id"].dataType.simpleString()
    return grouped.mapInArrow(
        rows,
        f"conv_id {kind}, n_turns long, formatted string, rewrites_history boolean, "
        "spans array<struct<role:string,start:int,end:int,in_loss:boolean>>",
    )


def read_back(formatted: DataFrame) -> DataFrame:
    """Add what the formatted text says to :func:`format_conversations` rows of the default template.

    ``turns`` are the roles and texts parsed from it, ``loss_text`` all text under the loss mask, unescaped.
    """
    turn = "array<struct<role:string,text:string>>"

    @F.udf(turn, useArrow=True)
    def parsed(text):
        return read_turns(text)

    @F.udf("string", useArrow=True)
    def trained(text, spans):
        return "".join(unescape(text[s["start"] : s["end"]]) for s in spans or [] if s["in_loss"])

    return formatted.withColumns({"turns": parsed("formatted"), "loss_text": trained("formatted", "spans")})
