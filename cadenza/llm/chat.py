"""Conversations as training text, by a small template language.

A template is text with ``{{ value }}`` and ``{% ... %}`` parts.  Values are
quoted strings and the fields ``turn.role`` and ``turn.text``, each optionally
with a filter, ``| text`` or ``| name``.  Blocks are ``for turn in turns``,
``if value == value`` with ``else``, and ``generation``, which marks what a
model learns to write.  There is nothing else, so a template can neither reach
Python nor run for ever.

It is parsed into a tree, constant parts are folded together, and the rest
becomes Python closures, made once per task.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

TEMPLATE = (
    "{% for turn in turns %}<|im_start|>{{ turn.role | name }}\n"
    "{% if turn.role == 'assistant' %}{% generation %}{{ turn.text | text }}{% endgeneration %}"
    "{% else %}{{ turn.text | text }}{% endif %}<|im_end|>\n{% endfor %}"
)
TURN = re.compile(r"<\|im_start\|>(.*?)\n(.*?)<\|im_end\|>\n", re.S)


def escape_text(text: str) -> str:
    """``text`` without ``<|``: one backslash more between the two characters."""
    return re.sub(r"<(\\*)\|", r"<\\\1|", text)


def unescape_text(text: str) -> str:
    return re.sub(r"<\\(\\*)\|", r"<\1|", text)


def escape_name(text: str) -> str:
    """``text`` on one line and without ``<|``."""
    return escape_text(text.replace("\\", "\\\\").replace("\n", "\\n"))


def unescape_name(text: str) -> str:
    return re.sub(r"\\(.)", lambda m: "\n" if m[1] == "n" else m[1], unescape_text(text))


FILTERS: dict[str, Callable[[str], str]] = {"text": escape_text, "name": escape_name}
VALUE = re.compile(r"(?:'([^']*)'|turn\.(role|text))(?:\s*\|\s*(\w+))?")
Write = Callable[[dict, list, list], None]


def parse(template: str) -> list:
    """The template's tree: lists of text, ("value", field, filter) and (block, argument, body, else body)."""
    parts = re.split(r"(\{\{.*?\}\}|\{%.*?%\})", template, flags=re.S)
    stack: list[list] = [["", None, [], None]]

    def body() -> list:
        return stack[-1][2] if stack[-1][3] is None else stack[-1][3]

    for part in parts:
        if part.startswith("{{"):
            body().append(_value(part[2:-2].strip()))
        elif part.startswith("{%"):
            word, _, rest = part[2:-2].strip().partition(" ")
            if word == "for" and rest.split() == ["turn", "in", "turns"] or word == "generation" and not rest:
                stack.append([word, None, [], None])
            elif word == "if" and rest.count("==") == 1:
                stack.append([word, [_value(side.strip()) for side in rest.split("==")], [], None])
            elif word == "else" and stack[-1][0] == "if" and stack[-1][3] is None:
                stack[-1][3] = []
            elif word == f"end{stack[-1][0]}" and len(stack) > 1:
                done = tuple(stack.pop())
                body().append(done)
            else:
                raise ValueError(f"unexpected {part!r} in the template")
        elif part:
            body().append(part)
    if len(stack) > 1:
        raise ValueError(f"{stack[-1][0]} is not closed in the template")
    return stack[0][2]


def _value(code: str):
    match = VALUE.fullmatch(code)
    if not match or match[3] and match[3] not in FILTERS:
        raise ValueError(f"{code!r} is no value of the template language")
    constant, name, via = match.groups()
    apply = FILTERS.get(via, str)
    return apply(constant) if name is None else ("value", name, apply)


def fold(nodes: list) -> list:
    """The tree with neighbouring texts joined and comparisons of constants decided."""
    out: list = []
    for node in nodes:
        if isinstance(node, tuple) and node[0] != "value":
            kind, test, body, other = node
            if kind == "if" and all(isinstance(side, str) for side in test):
                inner = fold(body if test[0] == test[1] else other or [])
            else:
                inner = [(kind, test, fold(body), fold(other or []))]
        else:
            inner = [node]
        for x in inner:
            if isinstance(x, str) and out and isinstance(out[-1], str):
                out[-1] += x
            else:
                out.append(x)
    return out


def _closure(nodes: list) -> Write:
    steps = [_step(node) for node in nodes]

    def write(scope: dict, out: list, marks: list) -> None:
        for step in steps:
            step(scope, out, marks)

    return write


def _step(node) -> Write:
    if isinstance(node, str):
        return lambda scope, out, marks: out.append(node)
    kind, first, second, *rest = node
    if kind == "value":
        return lambda scope, out, marks: out.append(second(scope["turn"][first]))
    body = _closure(second)
    if kind == "for":
        def write(scope: dict, out: list, marks: list) -> None:
            for turn in scope["turns"]:
                body({"turns": scope["turns"], "turn": turn}, out, marks)
    elif kind == "generation":
        def write(scope: dict, out: list, marks: list) -> None:
            start = len(out)
            body(scope, out, marks)
            marks.append((start, len(out)))
    else:
        other = _closure(rest[0])
        left, right = (side if isinstance(side, str) else side[1:] for side in first)
        value = lambda side, scope: side if isinstance(side, str) else side[1](scope["turn"][side[0]])

        def write(scope: dict, out: list, marks: list) -> None:
            (body if value(left, scope) == value(right, scope) else other)(scope, out, marks)
    return write


def compile_template(template: str) -> Callable[[list[dict]], tuple[str, list[tuple[int, int]]]]:
    """A function from turns (``role`` and ``text``) to the text and the code point ranges a model learns to write."""
    write = _closure(fold(parse(template)))

    def render(turns: list[dict]) -> tuple[str, list[tuple[int, int]]]:
        out: list[str] = []
        marks: list[tuple[int, int]] = []
        write({"turns": turns}, out, marks)
        ends = [0]
        for piece in out:
            ends.append(ends[-1] + len(piece))
        return "".join(out), [(ends[a], ends[b]) for a, b in marks]

    return render


def format_conversations(conversations: DataFrame, template: str = TEMPLATE) -> DataFrame:
    """``conv_id``, ``formatted`` and ``learned`` (arrays of start and end) of every conversation.

    ``conversations`` has a row per turn with ``conv_id``, ``turn``, ``role``
    and ``text``.  Turns are taken in order of ``turn``, equal ones by role
    and text, repeated rows as often as they occur; a null role or text is
    empty.  Rows without a conv_id form one conversation.
    """
    compile_template(template)  # a faulty template fails here, not in a task
    kind = conversations.schema["conv_id"].dataType.simpleString()
    rows = (conversations.select("conv_id", "turn", "role", "text").repartition("conv_id")
            .sortWithinPartitions("conv_id", "turn", "role", "text").select("conv_id", "role", "text"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        render = compile_template(template)
        current, turns, done = None, [], []

        def flush() -> pa.RecordBatch:
            ids, texts, marks = zip(*done)
            pairs = [[{"start": a, "end": b} for a, b in m] for m in marks]
            of = pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))
            return pa.RecordBatch.from_arrays([pa.array(ids, id_type), pa.array(texts), pa.array(pairs, of)],
                                              ["conv_id", "formatted", "learned"])

        for batch in batches:
            id_type = batch.schema.field(0).type
            for conv, role, text in zip(*(c.to_pylist() for c in batch.columns)):
                if turns and conv != current:
                    done.append((current, *render(turns)))
                    turns = []
                current = conv
                turns.append({"role": role or "", "text": text or ""})
            if len(done) > 500:
                yield flush()
                done = []
        if turns:
            done.append((current, *render(turns)))
        if done:
            yield flush()

    return rows.mapInArrow(run, f"conv_id {kind}, formatted string, learned array<struct<start:long,end:long>>")


def read_turns(formatted: str) -> list[tuple[str, str]]:
    """Roles and texts of a conversation that the standard template has written."""
    return [(unescape_name(role), unescape_text(text)) for role, text in TURN.findall(formatted)]


def describe_formatted(formatted: DataFrame) -> DataFrame:
    """Sizes and checksums of formatted conversations, read back from their text."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        digest = lambda s: hashlib.sha256(s.encode("utf-8", "surrogatepass")).hexdigest()
        for batch in batches:
            rows = []
            for text, marks in zip(*(c.to_pylist() for c in batch.columns[1:])):
                turns = read_turns(text)
                learned = "".join(unescape_text(text[m["start"]:m["end"]]) for m in marks)
                rows.append((len(turns), digest("".join(f"{r}\n{t}\n" for r, t in turns)), len(learned), digest(learned), len(text)))
            columns = list(zip(*rows)) or [[]] * 5
            kinds = (pa.int64(), pa.string(), pa.int64(), pa.string(), pa.int64())
            yield pa.RecordBatch.from_arrays([batch.column(0), *map(pa.array, columns, kinds)], names)

    names = ["conv_id", "n_turns", "turns_sha256", "loss_chars", "loss_sha256", "formatted_chars"]
    kind = formatted.schema["conv_id"].dataType.simpleString()
    return formatted.select("conv_id", "formatted", "learned").mapInArrow(
        run, f"conv_id {kind}, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, formatted_chars long")
