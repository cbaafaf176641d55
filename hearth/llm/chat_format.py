"""Chats as training text: windows of whole turns under a token budget, with a mask of what to learn.

Prefix sums of the turns' token counts tell where each window ends.  A window opens with the conversation's system turn,
repeats a limited part of what came before, and goes on with new turns.  Only the new
assistant texts are under the loss mask, so each is learned once however often it is repeated.

A conversation of any length is worked on in sections of consecutive turns, each by a task of its own; a section
is handed the conversation's system turn and the last turns of the section before.
"""

from __future__ import annotations

import os
import re
from collections.abc import Iterator
from hashlib import sha256
from itertools import groupby

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from hearth.llm.bpe_codec import shared_codec

#: Tokens in a window, and how many of them may repeat earlier turns.
BUDGET, HISTORY = 2048, 512

#: Turns in a section, and how many of the last ones the next section is handed too.
SECTION_TURNS, HANDED_TURNS = 2048, 64

LEARNED_ROLE, RETAINED_ROLE = "assistant", "system"

#: Turns that a section is handed as the conversation's system turn and as earlier ones, and its own.
_LEAD, _EARLIER, _OWN = 0, 1, 2

_TURN = re.compile(r"<turn ((?:[^>\\]|\\.)*)>\n((?:[^<\\]|\\.|<(?!/turn>))*+)</turn>\n", re.DOTALL)


def escape(text: str) -> str:
    """The text with a backslash before every backslash and every mark of the template."""
    return text.replace("\\", "\\\\").replace("<turn ", "\\<turn ").replace("</turn>", "\\</turn>")


def unescape(text: str) -> str:
    return re.sub(r"\\(.)", r"\1", text, flags=re.DOTALL)


def _head(role: str) -> str:
    return f"<turn {escape(role).replace('>', '\\>')}>\n"


class _Chat:
    """Turns of one section of a conversation as they come, and the windows that are complete."""

    def __init__(self, budget: int, history: int):
        self.budget, self.history = budget, history
        self.lead: list[tuple[str, str, int]] = []  # the system turn that every window opens with
        self.turns: list[tuple[str, str, int]] = []
        self.new = self.window = 0  # turns before ``new`` have been in a window
        self.goes_on = False  # earlier sections have had the system turn

    def add(self, turn: tuple[str, str, int], kind: int) -> None:
        if kind == _LEAD:
            self.goes_on, self.lead = True, [turn]
        elif kind == _OWN and turn[0] == RETAINED_ROLE and not (self.goes_on or self.window or self.turns or self.lead):
            self.lead = [turn]
        elif kind == _OWN or self.turns or turn not in self.lead:
            self.turns.append(turn)
            self.new += kind == _EARLIER

    def windows(self, ended: bool) -> Iterator[dict]:
        total = np.concatenate([[0], np.cumsum([t[2] for t in self.turns], dtype=np.int64)])
        count, room = len(self.turns), max(self.budget - sum(t[2] for t in self.lead), self.budget // 2)
        while self.new < count or (ended and self.lead and not self.window and not self.goes_on):
            back = int(np.searchsorted(total, total[self.new] - min(self.history, room)))
            if total[min(self.new + 1, count)] - total[back] > room:
                back = self.new
            end = min(count, max(self.new + 1, int(np.searchsorted(total, total[back] + room, "right")) - 1))
            if end == count and not ended:
                break
            old, new = self.turns[back:self.new], self.turns[self.new:end]
            yield self._write(self.lead + old, new) if self.window or self.goes_on else self._write([], self.lead + new)
            self.new, self.window = end, self.window + 1
        gone = int(np.searchsorted(total, total[self.new] - self.history))
        self.turns, self.new = self.turns[gone:], self.new - gone

    def _write(self, repeated: list, new: list) -> dict:
        parts, mask, size = [], [], 0
        for i, (role, text, _) in enumerate(repeated + new):
            head, body = _head(role), escape(text)
            if i >= len(repeated) and role == LEARNED_ROLE:
                mask.append({"start": size + len(head), "end": size + len(head) + len(body)})
            parts += [head, body, "</turn>\n"]
            size += len(head) + len(body) + 8
        return {"window": self.window, "text": "".join(parts), "repeated": len(repeated), "turns": len(new),
                "tokens": sum(t[2] for t in repeated + new), "loss_mask": mask}


def _in_sections(turns: DataFrame, section_turns: int) -> DataFrame:
    """``(id, section, kind, turn, role, text)``: all turns, and copies of those that later sections are handed."""
    # Turns are counted by ranges of their numbers; a section takes ranges until it has enough turns, whatever gaps the numbers have.
    ranged = turns.withColumn("range", F.coalesce(F.floor(F.col("turn") / section_turns), F.lit(-(1 << 62))))  # turns without a number come first
    of = Window.partitionBy("of")
    ranges = ranged.groupBy(F.col("id").alias("of"), F.col("range").alias("within")).agg(F.count("*").alias("n")).withColumn("ranges", F.count("*").over(of)).where("ranges > 1")
    full = ranges.withColumn("full", F.floor((F.sum("n").over(of.orderBy("within")) - F.col("n")) / section_turns))
    placed = full.withColumn("section", (F.dense_rank().over(of.orderBy("full")) - 1).cast("long")).withColumn(
        "next", F.when(F.col("section") < F.max("section").over(of), F.col("section") + 1))
    rows = ranged.join(placed, F.col("id").eqNullSafe(F.col("of")) & (F.col("range") == F.col("within")), "left").select(
        *turns.columns, F.coalesce("section", F.lit(0).cast("long")).alias("section"), "next")
    spans = rows.groupBy("id").agg(F.min("section").alias("first"), F.max("section").alias("last"), F.min(F.struct("turn", "role")).alias("start"))
    long = spans.where((F.col("last") > F.col("first")) & (F.col("start.role") == RETAINED_ROLE)).select(F.col("id").alias("of"), "first", "start.turn")
    same = F.col("id").eqNullSafe(F.col("of"))
    lead = rows.where(F.col("role") == RETAINED_ROLE).join(long.withColumnRenamed("turn", "at"), same & F.col("turn").eqNullSafe(F.col("at"))).groupBy(
        "of", "first").agg(F.min(F.struct("turn", "role", "text")).alias("lead"))
    led = rows.select("id", "section").distinct().join(lead, same & (F.col("section") > F.col("first"))).select(
        "id", "section", F.lit(_LEAD).alias("kind"), "lead.*")
    latest = F.row_number().over(Window.partitionBy("id", "section").orderBy(F.desc("turn"), F.desc("role"), F.desc("text")))
    handed = rows.where("next is not null").withColumn("back", latest).where(F.col("back") <= HANDED_TURNS)
    return rows.select("id", "section", F.lit(_OWN).alias("kind"), "turn", "role", "text").union(
        handed.select("id", "next", F.lit(_EARLIER), "turn", "role", "text")).union(led)


def format_chats(turns: DataFrame, vocabulary_path: str | None = None, budget: int = BUDGET, history: int = HISTORY, id_col: str = "conv_id",
                 turn_col: str = "turn", role_col: str = "role", text_col: str = "text", section_turns: int = SECTION_TURNS) -> DataFrame:
    """``(id_col, section, window, text, repeated, turns, tokens, loss_mask)``, one row per window, in this order.

    A window repeats ``repeated`` turns, goes on with ``turns`` new ones, and holds ``budget`` tokens at most unless a single turn
    is longer.  A turn is never cut.  The system turn that opens a conversation opens every window; one over half of the budget still leaves the other half to
    other turns, and the window is longer by as much.  ``loss_mask`` has the
    characters ``(start, end)`` of new assistant texts.  Null roles and texts count as empty; turns with equal numbers are ordered by role and text and
    all kept, repeated rows too; null turn numbers come first.  Other columns are left out, so their names cannot clash.
    A task works on about ``section_turns`` turns of a conversation and holds no more than a window of them.
    """
    path = vocabulary_path or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    mask = pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))
    id_type = turns.schema[id_col].dataType.simpleString()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec, chat, current = shared_codec(path), None, None
        id_arrow = None
        for batch in batches:
            id_arrow = batch.column(0).type
            rows = zip(*(column.to_pylist() for column in batch.columns), strict=True)
            out = []
            for place, own in groupby(rows, key=lambda r: r[:2]):
                if chat is None or place != current:
                    if chat is not None:
                        out += [(current, w) for w in chat.windows(ended=True)]
                    chat, current = _Chat(budget, history), place
                for _, _, kind, role, text in own:
                    role, text = role or "", text or ""
                    chat.add((role, text, len(codec.plain(f"{_head(role)}{escape(text)}</turn>\n"))), kind)
                out += [(place, w) for w in chat.windows(ended=False)]
            yield table(out, id_arrow)
        if chat is not None:
            yield table([(current, w) for w in chat.windows(ended=True)], id_arrow)

    def table(out: list[tuple], id_arrow: pa.DataType) -> pa.RecordBatch:
        column = lambda name, kind: pa.array([w[name] for _, w in out], kind)
        return pa.RecordBatch.from_arrays(
            [pa.array([p[0] for p, _ in out], id_arrow), pa.array([p[1] for p, _ in out], pa.int64()), column("window", pa.int64()), column("text", pa.string()),
             column("repeated", pa.int32()), column("turns", pa.int32()), column("tokens", pa.int64()), column("loss_mask", mask)],
            [id_col, "section", "window", "text", "repeated", "turns", "tokens", "loss_mask"])

    named = turns.select(F.col(id_col).alias("id"), F.col(turn_col).alias("turn"), F.col(role_col).alias("role"), F.col(text_col).alias("text"))
    return _in_sections(named, section_turns).repartition("id", "section").sortWithinPartitions("id", "section", "kind", "turn", "role", "text").select(
        "id", "section", "kind", "role", "text").mapInArrow(
        run, f"`{id_col}` {id_type}, section long, window long, text string, repeated int, turns int, tokens long, loss_mask array<struct<start:bigint,end:bigint>>")


def read_window(text: str) -> list[tuple[str, str]]:
    """Role and text of every turn in a window, as they were before formatting."""
    return [(unescape(role), unescape(body)) for role, body in _TURN.findall(text)]


def digest_chats(windows: DataFrame, id_col: str = "conv_id") -> DataFrame:
    """What can be read back from the windows of each conversation, new turns only.

    ``(id_col, n_turns, turns_sha256, loss_chars, loss_sha256, formatted_chars)``: the digests are of role, line break, text and line
    break of every turn, and of all text under the loss mask; ``formatted_chars`` counts the windows' characters.
    """
    names = ["n_turns", "turns_sha256", "loss_chars", "loss_sha256", "formatted_chars"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current, state, id_arrow = None, None, None

        def closed(rows: list) -> pa.RecordBatch:
            ids, n, turns, chars, loss, size = zip(*rows, strict=True) if rows else ((),) * 6
            return pa.RecordBatch.from_arrays([pa.array(ids, id_arrow), pa.array(n, pa.int64()), pa.array([h.hexdigest() for h in turns], pa.string()), pa.array(
                chars, pa.int64()), pa.array([h.hexdigest() for h in loss], pa.string()), pa.array(size, pa.int64())], [id_col, *names])

        for batch in batches:
            id_arrow, done = batch.column(0).type, []
            for conv, text, repeated, mask in zip(*(batch.column(i).to_pylist() for i in range(4)), strict=True):
                if state is None or conv != current:
                    if state is not None:
                        done.append(state)
                    current, state = conv, [conv, 0, sha256(), 0, sha256(), 0]
                for role, body in read_window(text)[repeated:]:
                    state[1] += 1
                    state[2].update(f"{role}\n{body}\n".encode())
                for span in mask:
                    learned = unescape(text[span["start"]:span["end"]])
                    state[3] += len(learned)
                    state[4].update(learned.encode())
                state[5] += len(text)
            yield closed(done)
        if state is not None:
            yield closed([state])

    kept = windows.select(id_col, "text", "repeated", "loss_mask", "section", "window").repartition(id_col).sortWithinPartitions(id_col, "section", "window")
    return kept.mapInArrow(run, f"`{id_col}` {windows.schema[id_col].dataType.simpleString()}, n_turns long, turns_sha256 string, "
                                "loss_chars long, loss_sha256 string, formatted_chars long")
