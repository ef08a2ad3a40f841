"""Chats from records of many layouts, as one template with a loss mask.

Records differ in how they nest prompts, instructions and messages.  The names
of a record's nested fields, without their values and types, make its schema
fingerprint, and each known layout is a declarative mapping from such a
fingerprint to turns.  A new layout needs one more :class:`Layout`, no code.

The template marks turns with control strings.  Control strings that occur
inside texts are escaped by one more ``~`` after their ``<``, which the reader
takes away again, so no text can open or close a turn.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

START, END, LINE = "<|im_start|>", "<|im_end|>", "<|line|>"
_TURNS = "array<struct<role string, text string>>"


@dataclass(frozen=True)
class Layout:
    """How records shaped like ``example`` (JSON) hold their turns.

    ``turns`` lists roles and the paths of their texts; a role that starts
    with ``$`` is itself a path.  With ``each``, the paths are those of the
    fields in every element of that array.  ``names`` translates roles that
    the layout calls otherwise; all other roles stay as they are.
    """

    name: str
    example: str
    turns: tuple[tuple[str, str], ...]
    each: str | None = None
    names: tuple[tuple[str, str], ...] = ()


#: What layouts with ``from`` and ``value`` call the roles.
SPEAKERS = (("human", "user"), ("gpt", "assistant"), ("bot", "assistant"), ("model", "assistant"))
#: Made-up examples; only their field names count.
LAYOUTS = (
    Layout("turn", '{"role": "", "text": ""}', (("$.role", "$.text"),)),
    Layout("messages", '{"messages": [{"role": "", "content": ""}]}', (("role", "content"),), "$.messages"),
    Layout("conversations", '{"conversations": [{"from": "", "value": ""}]}', (("from", "value"),), "$.conversations", SPEAKERS),
    Layout("prompt", '{"prompt": "", "completion": ""}', (("user", "$.prompt"), ("assistant", "$.completion"))),
    Layout("response", '{"prompt": "", "response": ""}', (("user", "$.prompt"), ("assistant", "$.response"))),
    Layout("instruction", '{"instruction": "", "output": ""}', (("user", "$.instruction"), ("assistant", "$.output"))),
    Layout(
        "instruction_input",
        '{"instruction": "", "input": "", "output": ""}',
        (("system", "$.instruction"), ("user", "$.input"), ("assistant", "$.output")),
    ),
    Layout(
        "system_prompt",
        '{"system": "", "prompt": "", "response": ""}',
        (("system", "$.system"), ("user", "$.prompt"), ("assistant", "$.response")),
    ),
)


def fingerprint(record: Column) -> Column:
    """Hash of the nested field names of a variant value; types, nulls and values don't matter."""
    paths = F.schema_of_variant(record)
    return F.xxhash64(F.regexp_replace(paths, r"\b(?!OBJECT<|ARRAY<)[A-Z]+(\(\d+,\s*\d+\))?(?=[,>]|$)", "-"))


def _turns(record: Column, layout: Layout) -> Column:
    if layout.each:
        (role, text), = layout.turns
        kind = f"array<struct<`{role}` string, `{text}` string>>"
        found = F.transform(F.try_variant_get(record, layout.each, kind), lambda x: F.struct(x[role].alias("role"), x[text].alias("text")))
    else:

        def pick(path: str) -> Column:
            return F.try_variant_get(record, path, "string") if path.startswith("$") else F.lit(path)

        found = F.array(*(F.struct(pick(role).alias("role"), pick(text).alias("text")) for role, text in layout.turns))

    def named(role: Column) -> Column:
        if not layout.names:
            return role
        return F.coalesce(F.try_element_at(F.create_map(*(F.lit(x) for pair in layout.names for x in pair)), role), role)

    return F.transform(
        found,
        lambda x: F.struct(
            F.coalesce(named(x["role"]), F.lit("")).alias("role"),
            F.coalesce(x["text"], F.lit("")).alias("text"),
        ),
    )


def canonical_turns(record: Column, layouts: Sequence[Layout] = LAYOUTS) -> Column:
    """Turns (array of ``role`` and ``text``) of a variant value, null if no layout has its fingerprint."""
    shape = fingerprint(record)
    found = F.lit(None).cast(_TURNS)
    for layout in layouts:
        found = F.when(shape == fingerprint(F.parse_json(F.lit(layout.example))), _turns(record, layout)).otherwise(found)
    return found


def escape(text: Column) -> Column:
    return F.regexp_replace(text, r"<(~*)\|", r"<~$1|")


def unescape(text: str) -> str:
    return re.sub(r"<~(~*)\|", r"<\1|", text)


def format_turn(role: Column, text: Column) -> Column:
    """One turn as text (``formatted``), with start and length (``loss_start``, ``loss_chars``) of what to learn.

    Only what the assistant says is learned.
    """
    head = F.concat(F.lit(START), F.replace(escape(role), F.lit("\n"), F.lit(LINE)), F.lit("\n"))
    body = escape(text)
    return F.struct(
        F.concat(head, body, F.lit(END + "\n")).alias("formatted"),
        F.length(head).alias("loss_start"),
        F.when(role == "assistant", F.length(body)).otherwise(0).alias("loss_chars"),
    )


def format_conversations(rows: DataFrame, layouts: Sequence[Layout] = LAYOUTS) -> DataFrame:
    """Format rows that hold one turn each: ``conv_id``, ``turn``, ``role``, ``text``.

    Returns one row for each turn: ``conv_id``, ``turn`` and what
    :func:`format_turn` gives.  A conversation is its rows joined by ``turn``;
    it is never put together in one place, so it may be of any length.
    Null roles and texts are empty.
    """
    record = F.to_variant_object(F.struct(*(F.coalesce(F.col(c).cast("string"), F.lit("")).alias(c) for c in ("role", "text"))))
    turns = rows.select("conv_id", "turn", F.explode(canonical_turns(record, layouts)).alias("said"))
    return turns.select("conv_id", "turn", format_turn(F.col("said.role"), F.col("said.text")).alias("made")).select("conv_id", "turn", "made.*")


def read_back(formatted: DataFrame) -> DataFrame:
    """Read formatted conversations again and digest what they say.

    Returns for each ``conv_id`` the number of turns, a digest of roles and
    texts, characters and digest of all text under the loss mask, and the
    formatted length.  Turns with equal numbers are read in the order of their text.
    """

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = ["conv_id", "n_turns", "turns_sha256", "loss_chars", "loss_sha256", "formatted_chars"]
        current, state, done = None, None, []

        def finished() -> list:
            turns, said, learned, learned_chars, chars = state
            return [current, turns, said.hexdigest(), learned_chars, learned.hexdigest(), chars]

        for batch in batches:
            columns = (batch.column(k).to_pylist() for k in ("conv_id", "formatted", "loss_start", "loss_chars"))
            for conv_id, text, loss_start, loss_chars in zip(*columns, strict=True):
                if state is None or conv_id != current:
                    if state:
                        done.append(finished())
                    current, state = conv_id, [0, hashlib.sha256(), hashlib.sha256(), 0, 0]
                role, body = text.removeprefix(START).removesuffix(END + "\n").split("\n", 1)
                said = f"{unescape(role.replace(LINE, chr(10)))}\n{unescape(body)}\n"
                learned = unescape(text[loss_start : loss_start + loss_chars])
                state[0] += 1
                state[1].update(said.encode())
                state[2].update(learned.encode())
                state[3] += len(learned)
                state[4] += len(text)
            if done:
                yield pa.RecordBatch.from_arrays([pa.array(x) for x in zip(*done, strict=True)], names=names)
                done = []
        if state:
            yield pa.RecordBatch.from_arrays([pa.array([x]) if x is not None else pa.array([None], pa.int64()) for x in finished()], names=names)

    rows = formatted.select(F.col("conv_id").cast("long").alias("conv_id"), "turn", "formatted", "loss_start", "loss_chars")
    together = rows.repartition("conv_id").sortWithinPartitions("conv_id", "turn", "formatted")
    return together.mapInArrow(
        read, "conv_id long, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, formatted_chars long"
    )
