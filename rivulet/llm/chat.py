"""Chat formatting: records of many layouts become turns, and turns become training text.

The field paths of a record, nested ones included, are hashed to its fingerprint.  Each
known fingerprint has a declarative mapping that says where the turns are; the mappings
are compiled into one expression, so sources that lay out prompts, instructions or
messages differently go through the same projection.

A template marks turns with control strings.  Where a text holds a control string of this
or another common template, a backslash after its first character disarms it; reading the
output back takes that backslash away again, so every text comes back as it was.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

OPEN, AFTER_ROLE, CLOSE = "<|im_start|>", "<|im_sep|>", "<|im_end|>"
CONTROL = (OPEN, AFTER_ROLE, CLOSE, "<|endoftext|>", "<s>", "</s>", "[INST]", "[/INST]", "<<SYS>>", "<</SYS>>")


@dataclass(frozen=True)
class Turn:
    """One turn of a layout: a fixed role, or the path of the role, and the text's path.

    ``names`` pairs roles as the layout calls them with canonical ones.
    """

    text: str
    role: str | None = None
    role_path: str | None = None
    names: tuple[tuple[str, str], ...] = ()


@dataclass(frozen=True)
class Layout:
    """Where records with exactly these field paths hold their turns.

    With ``each``, the path of an array, the turn's paths start at its elements.
    """

    paths: tuple[str, ...]
    turns: tuple[Turn, ...]
    each: str | None = None


LAYOUTS = (
    Layout(("role", "text"), (Turn("text", role_path="role"),)),
    Layout(("role", "content"), (Turn("content", role_path="role"),)),
    Layout(("prompt", "response"), (Turn("prompt", "user"), Turn("response", "assistant"))),
    Layout(("prompt", "completion"), (Turn("prompt", "user"), Turn("completion", "assistant"))),
    Layout(("instruction", "output"), (Turn("instruction", "user"), Turn("output", "assistant"))),
    Layout(("system", "instruction", "output"),
           (Turn("system", "system"), Turn("instruction", "user"), Turn("output", "assistant"))),
    Layout(("messages", "messages.role", "messages.content"),
           (Turn("content", role_path="role"),), each="messages"),
    Layout(("conversations", "conversations.from", "conversations.value"),
           (Turn("value", role_path="from", names=(("human", "user"), ("gpt", "assistant"))),),
           each="conversations"),
)


def _shape(paths: tuple[str, ...]) -> str:
    """The canonical text of a set of field paths, as :func:`fingerprint` derives it."""
    def inner(prefix: str) -> str:
        names = sorted({p[len(prefix):].split(".")[0] for p in paths if p.startswith(prefix)})
        return ",".join(f"{name}:{inner(f'{prefix}{name}.')}" for name in names)
    return inner("")


def fingerprint(record: Column) -> Column:
    """A hash of a variant's nested field paths, whatever the types and values there."""
    schema = F.schema_of_variant(record)
    paths = F.regexp_replace(schema, r"(?<=: |^|<)[A-Z_]+(\([0-9,]*\))?(?=[,>]|$)", "")
    paths = F.regexp_replace(paths, r"(?<=: |^|<)(ARRAY|OBJECT)(?=<)|[<> ]", "")
    return F.sha2(paths, 256)


def canonical_turns(records: DataFrame, layouts: tuple[Layout, ...] = LAYOUTS) -> DataFrame:
    """The turns of each record: its other columns, then fingerprint, part, role and text.

    ``records`` has a variant column ``record``.  ``part`` numbers the turns of a record.
    Missing and null roles and texts are empty.  A record of an unknown layout gives one
    row whose part, role and text are null, so that it can be found by its fingerprint; so
    does a record without turns.
    """
    def string(value: Column, path: str) -> Column:
        return F.coalesce(F.try_variant_get(value, f"$.{path}", "string"), F.lit(""))

    def turn(value: Column, one: Turn) -> Column:
        role = F.lit(one.role) if one.role_path is None else string(value, one.role_path)
        for name, canonical in one.names:
            role = F.when(role == name, canonical).otherwise(role)
        return F.struct(role.alias("role"), string(value, one.text).alias("text"))

    def each_turn(one: Turn) -> Callable[[Column], Column]:
        return lambda value: turn(value, one)

    turns = F.lit(None)
    for layout in layouts:
        if layout.each:
            elements = F.try_variant_get("record", f"$.{layout.each}", "array<variant>")
            found = F.transform(elements, each_turn(layout.turns[0]))
        else:
            found = F.array(*[turn(F.col("record"), one) for one in layout.turns])
        shape = hashlib.sha256(_shape(layout.paths).encode()).hexdigest()
        turns = F.when(F.col("fingerprint") == shape, found).otherwise(turns)
    others = [name for name in records.columns if name != "record"]
    marked = records.withColumn("fingerprint", fingerprint(F.col("record")))
    return marked.select(*others, "fingerprint", F.posexplode_outer(turns).alias("part", "_turn")).select(
        *others, "fingerprint", "part", "_turn.role", "_turn.text")


def _pattern(found: str) -> str:
    """Finds ``found``, where {0} is how control strings begin, if the rest of one follows.

    A search stops only where a text has the first character of ``found``.
    """
    rests: dict[str, list[str]] = {}
    for control in CONTROL:
        rests.setdefault(re.escape(control[0]), []).append(re.escape(control[1:]))
    return "|".join(rf"{found.format(first)}(?=\\*(?:{'|'.join(rest)}))" for first, rest in rests.items())


def escaped(text: Column) -> Column:
    """The text with a backslash in each control string, one more where some are there."""
    return F.regexp_replace(text, _pattern("{0}"), r"$0\\")


def unescape(text: str) -> str:
    return _DISARMED.sub("", text)


def _until(mark: str) -> str:
    """Takes all text before the next ``mark``, in whole stretches without its first character."""
    first, rest = re.escape(mark[0]), re.escape(mark[1:])
    return rf"([^{first}]*(?:{first}(?!{rest})[^{first}]*)*){first}{rest}"


_DISARMED = re.compile(_pattern(r"\\(?<={0}\\)"))
_TURN = re.compile(re.escape(OPEN) + _until(AFTER_ROLE) + _until(CLOSE))


def format_turns(turns: DataFrame) -> DataFrame:
    """Adds ``formatted`` and ``loss_spans`` to rows with ``role`` and ``text``.

    A conversation's training text is its rows' ``formatted`` in order; it is kept in rows
    so that a conversation of any length needs no single value for all of it.
    ``loss_spans`` holds the range (code points, end exclusive) of an assistant's text, on
    which the loss is taken; other turns have none.  A null role or text is empty.  Where
    both are null there is no turn, as in a record of an unknown layout: ``formatted`` and
    ``loss_spans`` are null.
    """
    is_turn = F.col("role").isNotNull() | F.col("text").isNotNull()
    role, text = (escaped(F.coalesce(F.col(name), F.lit(""))) for name in ("role", "text"))
    marked = turns.withColumn("formatted", F.when(
        is_turn, F.concat(F.lit(OPEN), role, F.lit(AFTER_ROLE), text, F.lit(CLOSE))))
    # Only an assistant's span is used, so the length before it is known.
    start = len(f"{OPEN}assistant{AFTER_ROLE}")
    span = F.struct(F.lit(start).alias("start"), (F.length("formatted") - len(CLOSE)).alias("end"))
    return marked.withColumn("loss_spans", F.when(is_turn, F.when(F.col("role") == "assistant", F.array(span)).otherwise(
        F.slice(F.array(span), 1, 0))))


def read_back(formatted: DataFrame) -> DataFrame:
    """Digests of each conversation, parsed from its formatted text and loss spans.

    ``formatted`` has conv_id, turn, part, role, text, formatted and loss_spans; only the
    last two are parsed, the others before them give the order of the rows (equal turns by
    role and text).  Rows that hold no turn are left out.  Rows are sorted by conversation and read as a stream: a conversation
    of any length needs the memory of one batch.
    """
    def digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = ["conv_id", "n_turns", "turns_sha256", "loss_chars", "loss_sha256", "formatted_chars"]
        current, state = None, None

        def result() -> list:
            return [current[0], state[0], state[1].hexdigest(), state[2], state[3].hexdigest(), state[4]]

        for batch in batches:
            done = []
            for conv_id, text, spans in zip(*(batch.column(k).to_pylist() for k in range(3))):
                if current != (conv_id,):
                    if current:
                        done.append(result())
                    current, state = (conv_id,), [0, hashlib.sha256(), 0, hashlib.sha256(), 0]
                for role, said in _TURN.findall(text):
                    state[0] += 1
                    state[1].update(f"{unescape(role)}\n{unescape(said)}\n".encode())
                for span in spans:
                    learned = unescape(text[span["start"]:span["end"]])
                    state[2] += len(learned)
                    state[3].update(learned.encode())
                state[4] += len(text)
            if done:
                yield pa.RecordBatch.from_arrays(list(map(pa.array, zip(*done))), schema=schema(names))
        if current:
            yield pa.RecordBatch.from_arrays([pa.array([x]) for x in result()], schema=schema(names))

    def schema(names: list[str]) -> pa.Schema:
        kinds = (pa.int64(), pa.int64(), pa.string(), pa.int64(), pa.string(), pa.int64())
        return pa.schema(list(zip(names, kinds)))

    # Asked of role and text, since a filter on the formatted text would format every turn once more.
    turns = formatted.where("role is not null or text is not null")
    ordered = turns.repartition("conv_id").sortWithinPartitions("conv_id", "turn", "part", "role", "text")
    return ordered.select("conv_id", "formatted", "loss_spans").mapInArrow(
        digests, "conv_id long, n_turns long, turns_sha256 string, loss_chars long, "
                 "loss_sha256 string, formatted_chars long")
