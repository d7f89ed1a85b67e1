"""Chat formatting with typed content parts.

A message is a role and a list of parts: text, images, audio and documents. A
visitor writes them in order, text as it is and other parts as placeholders,
and notes each attachment with the tokens it will expand to. Control strings
inside texts are escaped, so a text can't open or close a turn, and reading
gives back exactly what was written.
"""

from __future__ import annotations

import hashlib
import math
import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

TURN_START, TURN_END = "<|im_start|>", "<|im_end|>"
#: Control strings open with ``<|``. A text that has ``<``, backslashes and ``|`` gets one backslash more.
OPENING, ESCAPED = re.compile(r"<(\\*)\|"), re.compile(r"<\\(\\*)\|")
TURN = re.compile(r"<\|im_start\|>([^\n]*)\n(.*?)<\|im_end\|>\n", re.DOTALL)
LEARNED_ROLE = "assistant"

PARTS = "array<struct<kind: string, text: string, ref: string, width: int, height: int, seconds: double, pages: int>>"
FORMATTED = ("formatted string, learned array<struct<start: int, end: int>>, "
             "attachments array<struct<kind: string, ref: string, at: int, tokens: long>>")


def escape(text: str) -> str:
    return OPENING.sub(r"<\\\1|", text)


def unescape(text: str) -> str:
    return ESCAPED.sub(r"<\1|", text)


def escape_role(role: str) -> str:
    """A role stands on one line."""
    return escape(role.replace("\\", "\\\\").replace("\n", "\\n"))


def unescape_role(role: str) -> str:
    return re.sub(r"\\(.)", lambda m: "\n" if m[1] == "n" else m[1], unescape(role))


class MessageWriter:
    """Visits the parts of one message in order."""

    patch, audio_tokens_per_second, tokens_per_page = 28, 25, 800

    def __init__(self, role: str):
        self.role = role
        self.written = f"{TURN_START}{escape_role(role)}\n"
        self.learned: list[dict] = []
        self.attachments: list[dict] = []

    def visit(self, part: dict) -> None:
        getattr(self, f"visit_{part['kind']}", self.visit_unknown)(part)

    def visit_text(self, part: dict) -> None:
        start = len(self.written)
        # Neighbouring parts are escaped as one text: an opening may lie across them.
        self.written += escape(part["text"] or "")
        if self.role == LEARNED_ROLE and len(self.written) > start:
            self.learned.append({"start": start, "end": len(self.written)})

    def visit_image(self, part: dict) -> None:
        across, down = (max(1, math.ceil((part[side] or 0) / self.patch)) for side in ("width", "height"))
        self.attach(part, across * down)

    def visit_audio(self, part: dict) -> None:
        self.attach(part, max(1, math.ceil((part["seconds"] or 0) * self.audio_tokens_per_second)))

    def visit_document(self, part: dict) -> None:
        self.attach(part, max(1, part["pages"] or 0) * self.tokens_per_page)

    def visit_unknown(self, part: dict) -> None:
        raise ValueError(f"there is no way to write a part of kind {part['kind']!r}")

    def attach(self, part: dict, tokens: int) -> None:
        self.attachments.append({"kind": part["kind"], "ref": part["ref"], "at": len(self.written), "tokens": tokens})
        self.written += f"<|{part['kind']}|>"

    def finish(self) -> dict:
        return {"formatted": f"{self.written}{TURN_END}\n", "learned": self.learned, "attachments": self.attachments}


def joined_texts(parts: list[dict]) -> Iterator[dict]:
    """The parts with neighbouring texts made one."""
    waiting = None
    for part in parts:
        if part["kind"] == "text":
            waiting = part | {"text": (waiting["text"] if waiting else "") + (part["text"] or "")}
            continue
        if waiting:
            yield waiting
        waiting = None
        yield part
    if waiting:
        yield waiting


def text_parts(text: Column) -> Column:
    """A message's content when it is plain text; null counts as empty."""
    return F.array(F.named_struct(F.lit("kind"), F.lit("text"), F.lit("text"), F.coalesce(text, F.lit("")))).cast(
        "array<struct<kind: string, text: string>>")


def format_messages(messages: DataFrame) -> DataFrame:
    """One formatted row for each row of ``messages(conv_id, turn, role,
    parts)``, where ``parts`` has the fields of ``PARTS`` or some of them.

    A conversation is its rows' ``formatted`` strings in the order of ``turn``.
    ``learned`` has the character spans that a model is trained on (the
    assistant's texts), ``attachments`` what each placeholder stands for. A
    null role is written as an empty one, null parts as none. Each message is
    formatted by itself, so a very long conversation needs no more memory.
    """
    fields = ("text", "ref", "width", "height", "seconds", "pages")

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for role, parts in zip(batch.column("role").to_pylist(), batch.column("parts").to_pylist()):
                writer = MessageWriter(role or "")
                for part in joined_texts(parts or []):
                    writer.visit(dict.fromkeys(fields) | part)
                rows.append(writer.finish())
            made = pa.Table.from_pylist(rows, schema=schema).combine_chunks()
            yield pa.record_batch([batch.column("conv_id"), batch.column("turn"), *(
                c.combine_chunks() if isinstance(c, pa.ChunkedArray) else c for c in made.columns)],
                names=["conv_id", "turn", *schema.names])

    span = pa.struct([("start", pa.int32()), ("end", pa.int32())])
    attachment = pa.struct([("kind", pa.string()), ("ref", pa.string()), ("at", pa.int32()), ("tokens", pa.int64())])
    schema = pa.schema([("formatted", pa.string()), ("learned", pa.list_(span)), ("attachments", pa.list_(attachment))])
    return messages.select("conv_id", "turn", "role", "parts").mapInArrow(write, f"conv_id long, turn long, {FORMATTED}")


def read_turns(formatted: str) -> list[tuple[str, str]]:
    """Role and text of each turn of a formatted conversation or part of one."""
    return [(unescape_role(role), unescape(text)) for role, text in TURN.findall(formatted)]


class ConversationDigest:
    """What a formatted conversation holds, added up turn by turn."""

    def __init__(self, conv_id: int | None):
        self.conv_id, self.n_turns, self.loss_chars, self.formatted_chars = conv_id, 0, 0, 0
        self.turns, self.loss = hashlib.sha256(), hashlib.sha256()

    def add(self, formatted: str, learned: list[dict]) -> None:
        for role, text in read_turns(formatted):
            self.n_turns += 1
            self.turns.update(f"{role}\n{text}\n".encode())
        for span in learned:
            text = unescape(formatted[span["start"]:span["end"]])
            self.loss_chars += len(text)
            self.loss.update(text.encode())
        self.formatted_chars += len(formatted)

    def row(self) -> dict:
        return {"conv_id": self.conv_id, "n_turns": self.n_turns, "turns_sha256": self.turns.hexdigest(), "loss_chars": self.loss_chars,
                "loss_sha256": self.loss.hexdigest(), "formatted_chars": self.formatted_chars}


def conversation_digests(formatted: DataFrame) -> DataFrame:
    """Turns, checksums and lengths of each conversation of
    :func:`format_messages`, read back from the formatted strings. Turns with
    equal numbers are ordered by their formatted strings. A checksum needs its
    conversation in order, so rows stream by and none are gathered."""
    kinds = pa.schema([("conv_id", pa.int64()), ("n_turns", pa.int64()), ("turns_sha256", pa.string()), ("loss_chars", pa.int64()),
                       ("loss_sha256", pa.string()), ("formatted_chars", pa.int64())])

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current = None
        for batch in batches:
            done = []
            for row in batch.to_pylist():
                if current is None or row["conv_id"] != current.conv_id:
                    done += [current.row()] if current else []
                    current = ConversationDigest(row["conv_id"])
                current.add(row["formatted"], row["learned"])
            yield pa.RecordBatch.from_pylist(done, schema=kinds)
        if current:
            yield pa.RecordBatch.from_pylist([current.row()], schema=kinds)

    ordered = formatted.select("conv_id", "turn", "formatted", "learned").repartition("conv_id").sortWithinPartitions(
        "conv_id", "turn", "formatted")
    return ordered.mapInArrow(digest, "conv_id long, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, formatted_chars long")
