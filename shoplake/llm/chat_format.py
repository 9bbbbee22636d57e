"""Conversations as training texts with a loss mask.

A declarative template names the control strings that mark a turn, the roles
whose texts are trained on, and which role may follow which.  The last is a
finite-state machine whose state is the previous role; it tells whether a
conversation's turns are in a valid order.

Each conversation becomes a list of segments, every one a piece of text with a
loss flag; joined, they are the formatted text.  Control strings inside texts
and roles get a backslash after their first character, so they cannot be
mistaken for marks, and the change can be undone exactly.

Results for odd rows: NULL texts and roles count as empty; turns are ordered
by ``turn``, NULL first, and repeated turns by role and text; a conversation
in an invalid order is formatted too and marked; rows with a NULL ``conv_id``
form one conversation; an empty table gives an empty result.
"""

from __future__ import annotations

import re
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shoplake.operators.scratch import materialize


@dataclass(frozen=True)
class Template:
    """How turns are marked.  A turn is ``open``, its role, ``middle``, its text, ``close``."""

    open: str = "<|turn|>"
    middle: str = "<|text|>"
    close: str = "<|end|>"
    # Control strings of common model formats, which must not come through either.
    reserved: Sequence[str] = ("<s>", "</s>", "[INST]", "[/INST]", "<<SYS>>", "<</SYS>>")
    trained: Sequence[str] = ("assistant",)
    # The roles that may follow a role; "" stands for the start.
    follows: Mapping[str, Sequence[str]] = field(
        default_factory=lambda: {"": ("system", "user"), "system": ("user",), "user": ("assistant",), "assistant": ("user",)}
    )
    last: Sequence[str] = ("assistant",)


def _control(t: Template) -> tuple[str, str]:
    """Patterns of the first characters of the control strings and of their rests."""
    strings = [t.open, t.middle, t.close, *t.reserved]
    firsts = "".join(sorted({re.escape(s[0]) for s in strings}))
    return f"([{firsts}])", f"(?={'|'.join(sorted({re.escape(s[1:]) for s in strings}))})"


def escaped(text: Column, t: Template) -> Column:
    first, rest = _control(t)
    return F.regexp_replace(text, first + r"(\\*)" + rest, r"$1\\$2")


def unescaped(text: Column, t: Template) -> Column:
    first, rest = _control(t)
    return F.regexp_replace(text, first + r"\\(\\*)" + rest, "$1$2")


def valid_order(roles: Column, t: Template) -> Column:
    """Run the template's machine over an array of roles; it stops in state "!" at a wrong turn."""

    def step(state: Column, role: Column) -> Column:
        moves = [(state == before) & role.isin(*after) for before, after in t.follows.items()]
        allowed = F.lit(False)
        for m in moves:
            allowed = allowed | m
        return F.when(allowed, role).otherwise("!")

    return F.aggregate(roles, F.lit(""), step).isin(*t.last)


def formatted(turns: DataFrame, t: Template | None = None) -> DataFrame:
    """One row per conversation: ``conv_id``, ``segments`` (``text``, ``loss``) and ``valid``."""
    t = t or Template()
    rows = turns.select("conv_id", F.struct(
        "turn", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text")).alias("t"))
    ordered = rows.groupBy("conv_id").agg(F.sort_array(F.collect_list("t")).alias("turns"))

    def segments(x: Column) -> Column:
        part = lambda text, loss: F.struct(text.alias("text"), loss.alias("loss"))
        head = F.concat(F.lit(t.open), escaped(x["role"], t), F.lit(t.middle))
        return F.array(
            part(head, F.lit(False)), part(escaped(x["text"], t), x["role"].isin(*t.trained)), part(F.lit(t.close), F.lit(False))
        )

    return ordered.select(
        "conv_id", F.flatten(F.transform("turns", segments)).alias("segments"),
        valid_order(F.transform("turns", lambda x: x["role"]), t).alias("valid"),
    )


def read_turns(text: Column, t: Template | None = None) -> Column:
    """The turns (``role``, ``text``) of a formatted text."""
    t = t or Template()
    marks = F.split(text, re.escape(t.close))
    return F.transform(F.slice(marks, 1, F.size(marks) - 1), lambda x: F.struct(
        unescaped(F.substring(F.substring_index(x, t.middle, 1), len(t.open) + 1, 2**31 - 1), t).alias("role"),
        unescaped(F.get(F.split(x, re.escape(t.middle), 2), F.lit(1)), t).alias("text"),
    ))


def conversation_digests(turns: DataFrame) -> DataFrame:
    """Format conversations, store them, and describe what the stored texts say.

    The turns and the trained text are read back from the stored segments.
    """
    t = Template()
    stored = materialize(formatted(turns, t), "chat-texts")
    texts = stored.select(
        "conv_id",
        F.array_join(F.transform("segments", lambda s: s["text"]), "").alias("text"),
        F.array_join(F.transform(F.filter("segments", lambda s: s["loss"]), lambda s: unescaped(s["text"], t)), "").alias("loss"),
    )
    turns_ = texts.select("*", read_turns(F.col("text"), t).alias("turns"))
    said = F.array_join(F.transform("turns", lambda x: F.concat(x["role"], F.lit("\n"), x["text"], F.lit("\n"))), "")
    return turns_.select(
        "conv_id",
        F.size("turns").cast("long").alias("n_turns"),
        F.sha2(said, 256).alias("turns_sha256"),
        F.char_length("loss").cast("long").alias("loss_chars"),
        F.sha2("loss", 256).alias("loss_sha256"),
        F.char_length("text").cast("long").alias("formatted_chars"),
    )
