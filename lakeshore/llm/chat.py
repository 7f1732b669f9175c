"""Format conversations as training windows of a bounded number of tokens.

A window holds whole turns.  It starts with the conversation's system turn and as much of the turns
before as the history budget allows, then goes on with new turns while they fit.  Assistant turns
are marked for the loss once, in the window where they are new.

A system turn that takes more than its share of the budget, or leaves no room for the next turn, isn't
repeated.  With history and system turn within half of the budget, all windows together hold at most
three times the tokens of the conversation.

A turn is written as ``<s>role``, a line break, the text and ``</s>``.  Control strings inside roles
and texts get a backslash after their first character, so no text can open or close a turn, and
:func:`unescape` gives back exactly what was there.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator
from itertools import accumulate, groupby
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakeshore.llm.common import record_batches
from lakeshore.session import ship_package

#: Tokens in a window, and how many of them may repeat earlier turns besides the system turn.
BUDGET, HISTORY = 1024, 256

#: Share of a window that a repeated system turn may take.
SYSTEM_SHARE = 1 / 4

#: What counts as a token: a word, or a sign on its own.
TOKEN = re.compile(r"\w+|[^\w\s]")

#: Control strings of the template and of others in common use.
_CONTROL = r"(?:/?s>|/?INST\]|<SYS>>|</SYS>>|\|\w+\|>)"
_PLAIN, _ESCAPED = re.compile(rf"([<\[])(\\*)(?={_CONTROL})"), re.compile(rf"([<\[])\\(\\*)(?={_CONTROL})")
_TURN = re.compile(r"<s>([^\n]*)\n(.*?)</s>", re.S)

DIGESTS = "conv_id long, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, formatted_chars long"
WINDOWS = "conv_id long, window int, text string, repeated int, loss array<struct<start:int,end:int>>"


def escape(text: str) -> str:
    return _PLAIN.sub(r"\1\2\\", text)


def unescape(text: str) -> str:
    return _ESCAPED.sub(r"\1\2", text)


class Turn(NamedTuple):
    role: str
    text: str
    tokens: int

    @classmethod
    def of(cls, role: str | None, text: str | None) -> Turn:
        head = escape((role or "").replace("\\", "\\\\").replace("\n", "\\n"))
        body = escape(text or "")
        return cls(head, body, len(TOKEN.findall(head)) + len(TOKEN.findall(body)) + 2)  # 2: the turn's marks


def _history(turns: list[Turn], most: int) -> list[Turn]:
    """The last turns that fit into ``most`` tokens; prefix sums of tokens give the place to start."""
    sums = [0, *accumulate(t.tokens for t in turns)]
    start = next(i for i, before in enumerate(sums) if sums[-1] - before <= max(most, 0))
    return turns[start:]


def windows(turns: Iterator[Turn], budget: int = BUDGET, history: int = HISTORY) -> Iterator[tuple[list[Turn], int]]:
    """(turns, how many of them are repeated) of each window; a turn beyond the budget has one for itself."""
    system: list[Turn] = []
    now: list[Turn] = []
    repeated = used = 0
    for turn in turns:
        if used + turn.tokens > budget and len(now) > repeated:
            yield now, repeated
            lasting = [t for t in system if t.tokens <= min(budget * SYSTEM_SHARE, budget - turn.tokens)]
            room = budget - turn.tokens - sum(t.tokens for t in lasting)
            now = lasting + _history([t for t in now if t not in system], min(history, room))
            repeated, used = len(now), sum(t.tokens for t in now)
        if turn.role == "system" and not system:
            system = [turn]
        now.append(turn)
        used += turn.tokens
    if now:
        yield now, repeated


def _written(turns: list[Turn], repeated: int) -> tuple[str, list[dict[str, int]]]:
    """A window's text, and the places in it that count for the loss."""
    parts, loss, at = [], [], 0
    for i, turn in enumerate(turns):
        head = f"<s>{turn.role}\n"
        if turn.role == "assistant" and i >= repeated:
            loss.append({"start": at + len(head), "end": at + len(head) + len(turn.text)})
        parts.append(f"{head}{turn.text}</s>")
        at += len(parts[-1])
    return "".join(parts), loss


def _by_conversation(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[int | None, Iterator[dict]]]:
    """Runs of rows with one ``conv_id``, read as they come."""
    return groupby((row for batch in batches for row in batch.to_pylist()), key=lambda row: row["conv_id"])


def format_conversations(turns: DataFrame, budget: int = BUDGET, history: int = HISTORY) -> DataFrame:
    """Training windows of all conversations.

    ``turns`` has ``conv_id``, ``turn`` (their order; null first), ``role`` and ``text``.  Null roles
    and texts count as empty, and rows without ``conv_id`` make one conversation.  Rows that share a
    place stand by role, then by text.

    Returns ``conv_id``; ``window`` (from 0); ``text``; ``repeated``, the number of turns at its start
    that earlier windows hold too; ``loss``, the places in the text, in code points, that are targets.
    """
    ship_package(turns.sparkSession)

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
        for conv_id, rows in _by_conversation(batches):
            for i, (held, repeated) in enumerate(windows((Turn.of(r["role"], r["text"]) for r in rows), budget, history)):
                text, loss = _written(held, repeated)
                yield {"conv_id": conv_id, "window": i, "text": text, "repeated": repeated, "loss": loss}

    ordered = turns.select("conv_id", "turn", "role", "text").repartition("conv_id").sortWithinPartitions("conv_id", "turn", "role", "text")
    return ordered.mapInArrow(lambda batches: record_batches(write(batches), _WINDOW_SCHEMA), WINDOWS)


_DIGEST_SCHEMA = pa.schema([(name, pa.string() if kind == "string" else pa.int64()) for name, kind in map(str.split, DIGESTS.split(", "))])
_PLACES = pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32())]))
_WINDOW_SCHEMA = pa.schema([("conv_id", pa.int64()), ("window", pa.int32()), ("text", pa.string()), ("repeated", pa.int32()), ("loss", _PLACES)])


def read_windows(text: str, repeated: int) -> list[tuple[str, str]]:
    """The new turns of a window, as (role, text) before escaping."""
    found = [(unescape(role), unescape(body)) for role, body in _TURN.findall(text)]
    return [(re.sub(r"\\(.)", lambda m: "\n" if m[1] == "n" else m[1], role), body) for role, body in found[repeated:]]


def conversation_digests(formatted: DataFrame) -> DataFrame:
    """What the windows of each conversation say, read back from them.

    Returns ``conv_id``; ``n_turns``; ``turns_sha256``, over role, line break, text and line break of
    every turn; ``loss_chars`` and ``loss_sha256``, over all text that counts for the loss, unescaped;
    ``formatted_chars``, the length of all windows.
    """
    ship_package(formatted.sparkSession)

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
        for conv_id, rows in _by_conversation(batches):
            turns, loss, n_turns, loss_chars, chars = hashlib.sha256(), hashlib.sha256(), 0, 0, 0
            for row in rows:
                for role, text in read_windows(row["text"], row["repeated"]):
                    turns.update(f"{role}\n{text}\n".encode())
                    n_turns += 1
                for place in row["loss"]:
                    text = unescape(row["text"][place["start"]:place["end"]])
                    loss.update(text.encode())
                    loss_chars += len(text)
                chars += len(row["text"])
            yield {"conv_id": conv_id, "n_turns": n_turns, "turns_sha256": turns.hexdigest(),
                   "loss_chars": loss_chars, "loss_sha256": loss.hexdigest(), "formatted_chars": chars}

    ordered = formatted.repartition("conv_id").sortWithinPartitions("conv_id", F.col("window"))
    return ordered.mapInArrow(lambda batches: record_batches(read(batches), _DIGEST_SCHEMA), DIGESTS)
