"""Conversations from differently laid out records, as marked training text.

Chat data sets write the same turns as message lists, prompt and response
pairs or instructions.  The names of a record's nested fields tell which: their
hash, the record's fingerprint, selects one of a few declared layouts, which
says where the turns are.  A conversation may be spread over many records.

Everything here is built-in Spark SQL, so rows never leave the JVM.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

TURN, TEXT, END = "<|turn|>", "<|text|>", "<|end|>"

# Strings that steer this or other common chat models, as patterns: an opening
# character and the rest.  Inside texts the two are kept apart by a backslash.
_OPENING = r"([<\[])"
_REST = r"(?=\\*(?:\|(?:turn|text|end)\|>|/?s>|/?INST\]))"

# Role names of some data sets, and the names used here.
ROLES = {"human": "user", "gpt": "assistant", "bot": "assistant"}

TURNS = "array<struct<position: bigint, role: string, text: string>>"


class Layout(NamedTuple):
    """Where records like ``example`` keep their turns.

    ``turns`` pairs a role with the path of its text, in order.  ``messages``
    is the path of a list instead, whose items name ``role_field`` and
    ``text_field``.  A role that starts with ``$`` is itself a path.
    """

    example: str
    turns: tuple[tuple[str, str], ...] = ()
    messages: str | None = None
    role_field: str = "role"
    text_field: str = "content"


_ID = '"conversation": 0'
LAYOUTS = (
    Layout('{%s, "messages": [{"role": "", "content": ""}]}' % _ID, messages="$.messages"),
    Layout('{%s, "conversations": [{"from": "", "value": ""}]}' % _ID, messages="$.conversations",
           role_field="from", text_field="value"),
    Layout('{%s, "prompt": "", "response": ""}' % _ID, (("user", "$.prompt"), ("assistant", "$.response"))),
    Layout('{%s, "instruction": "", "output": ""}' % _ID, (("user", "$.instruction"), ("assistant", "$.output"))),
    # One turn a record.
    Layout('{%s, "turn": 0, "message": {"role": "", "content": ""}}' % _ID, (("$.message.role", "$.message.content"),)),
    Layout('{%s, "turn": 0, "from": "", "value": ""}' % _ID, (("$.from", "$.value"),)),
    Layout('{%s, "turn": 0, "prompt": ""}' % _ID, (("user", "$.prompt"),)),
    Layout('{%s, "turn": 0, "response": ""}' % _ID, (("assistant", "$.response"),)),
    Layout('{%s, "turn": 0, "instruction": ""}' % _ID, (("system", "$.instruction"),)),
)


def fingerprint(record: Column) -> Column:
    """Hash of a parsed record's nested field names; their order and values don't count."""
    return F.xxhash64(F.regexp_replace(F.schema_of_variant(record), r": (?!ARRAY|OBJECT)[A-Z]+(\([0-9,]+\))?", ""))


def _turns(record: Column, layout: Layout) -> Column:
    """The turns of a parsed record in one layout."""

    def named(role: Column) -> Column:
        known = F.create_map(*[F.lit(x) for pair in ROLES.items() for x in pair])
        return F.coalesce(known[role], role)

    def turn(position: Column, role: Column, text: Column) -> Column:
        return F.struct(position.cast("long").alias("position"), named(role).alias("role"), text.alias("text"))

    if layout.messages:
        kind = f"array<struct<`{layout.role_field}`: string, `{layout.text_field}`: string>>"
        return F.transform(F.variant_get(record, layout.messages, kind),
                           lambda m, i: turn(i, m[layout.role_field], m[layout.text_field]))
    first = F.variant_get(record, "$.turn", "bigint")
    several = len(layout.turns) > 1
    return F.array(*[
        turn(F.lit(i) if several else first,
             F.variant_get(record, role, "string") if role.startswith("$") else F.lit(role),
             F.variant_get(record, text, "string"))
        for i, (role, text) in enumerate(layout.turns)
    ])


def canonical_turns(records: DataFrame, column: str = "record") -> DataFrame:
    """One row per turn: ``conversation``, ``position``, ``role``, ``text``.

    ``column`` holds JSON objects in any of ``LAYOUTS``.  Records in no known
    layout, and those that are no JSON, give one row whose ``layout`` is null
    and whose turn is null; others name their layout by its place in the list.
    """
    parsed = records.select(F.try_parse_json(F.col(column)).alias("record"))
    marked = parsed.select("record", fingerprint(F.col("record")).alias("print"))
    layout, turns = F.lit(None).cast("int"), F.lit(None).cast(TURNS)
    for i, known in reversed(list(enumerate(LAYOUTS))):
        same = F.col("print") == fingerprint(F.parse_json(F.lit(known.example)))
        layout = F.when(same, i).otherwise(layout)
        turns = F.when(same, _turns(F.col("record"), known)).otherwise(turns)
    return marked.select(
        F.try_variant_get("record", "$.conversation", "bigint").alias("conversation"),
        layout.alias("layout"), F.explode_outer(turns).alias("turn"),
    ).select("conversation", "layout", "turn.*")


def escape(text: Column) -> Column:
    """Put one more backslash into every control string of a text."""
    return F.regexp_replace(text, _OPENING + _REST, r"$1\\")


def unescape(text: Column) -> Column:
    """Undo ``escape``."""
    return F.regexp_replace(text, _OPENING + r"\\" + _REST, "$1")


def format_conversations(turns: DataFrame) -> DataFrame:
    """One row per conversation: its training text and what to learn from it.

    ``segments`` are the consecutive parts of ``formatted``; ``loss`` is true
    for those that a model learns to write, the assistant's texts.  Turns are
    ordered by position, then role and text, so repeated turns are all kept in
    a fixed order.  Null roles and texts count as empty.
    """
    turn = F.struct("position", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"))
    gathered = turns.where(F.col("layout").isNotNull()).groupBy("conversation").agg(F.sort_array(F.collect_list(turn)).alias("turns"))

    def segment(text: Column, loss: Column) -> Column:
        return F.struct(text.alias("text"), loss.alias("loss"))

    segments = F.flatten(F.transform("turns", lambda t: F.array(
        segment(F.concat(F.lit(TURN), escape(t["role"]), F.lit(TEXT)), F.lit(False)),
        segment(escape(t["text"]), t["role"] == "assistant"),
        segment(F.lit(END), F.lit(False)),
    )))
    formatted = gathered.select("conversation", segments.alias("segments"))
    return formatted.select("conversation", F.array_join("segments.text", "").alias("formatted"), "segments")


def read_turns(formatted: Column) -> Column:
    """The turns of a training text, as an array of ``role`` and ``text``."""
    return F.transform(
        F.filter(F.split(formatted, r"<\|turn\|>"), lambda part: part != ""),
        lambda part: F.struct(
            unescape(F.substring_index(part, TEXT, 1)).alias("role"),
            unescape(F.substring_index(F.substring_index(part, TEXT, -1), END, 1)).alias("text"),
        ),
    )


def conversation_digests(records: DataFrame) -> DataFrame:
    """Format the conversations of ``records`` and read them back.

    ``turns_sha256`` is the SHA-256 of every turn's role and text, a line break
    after each, and ``loss_sha256`` that of the assistant's texts alone, both
    as read from the training text.
    """
    formatted = format_conversations(canonical_turns(records))
    learnt = F.array_join(F.transform(F.filter("segments", lambda s: s["loss"]), lambda s: unescape(s["text"])), "")
    read = formatted.select("conversation", "formatted", read_turns(F.col("formatted")).alias("turns"), learnt.alias("learnt"))
    told = F.array_join(F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    return read.select(
        F.col("conversation").alias("conv_id"),
        F.size("turns").cast("long").alias("n_turns"),
        F.sha2(told.cast("binary"), 256).alias("turns_sha256"),
        F.length("learnt").cast("long").alias("loss_chars"),
        F.sha2(F.col("learnt").cast("binary"), 256).alias("loss_sha256"),
        F.length("formatted").cast("long").alias("formatted_chars"),
    )
