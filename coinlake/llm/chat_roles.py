"""Recover the turns of plain chat transcripts and render them in one format.

A hidden Markov model reads a transcript line by line. Its states are the
roles, each starting a turn or going on with it; what it sees of a line is its
speaker marker (``User:``, ``[bot]``, ``> ``, ...) and a few features of its
text. The most likely path gives every line a role, also where markers are
missing, unknown or misleading.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

ROLES = ("system", "user", "assistant")
MAX_MARKERS = 1000  # different markers that the model knows; the others are "?"
SPEAKER = 0.001  # a speaker's marker starts at least this share of a role's turns

# A short label that ends in a colon or stands in brackets, or a quote sign.
_MARKER = re.compile(r"\s*(?:([*_#\[<(]{0,3}[^\W\d_][\w ]{0,18}[*_\])]{0,3}\s?:[*_]{0,2}|[\[<(][^\W\d_][\w ]{0,18}[\])>]|>+)(?:\s+|$))")


def marker(line: str) -> tuple[str, str]:
    """A line's speaker marker ("" without one) in plain lower case, and the rest."""
    m = _MARKER.match(line)
    if not m:
        return "", line
    return re.sub(r"[^\w> ]+", "", m[1]).strip().lower() or m[1], line[m.end() :]


def look(rest: str, after_blank: bool) -> int:
    """Features of a line's text as one number below 24: length, a question
    mark at the end, a blank line before it."""
    words = len(rest.split())
    length = sum(words > k for k in (0, 8, 25, 60, 120))
    return 4 * length + 2 * rest.rstrip().endswith("?") + after_blank


def observed(text: str | None) -> list[tuple[str, int, str, str]]:
    """Marker, features and the whole of each line that isn't blank, and the
    blank lines before it."""
    out, blank = [], ""
    for line in (text or "").split("\n"):
        if not line.strip():
            blank += line + "\n"
            continue
        name, rest = marker(line)
        out.append((name, look(rest, bool(blank)), line, blank))
        blank = ""
    return out


@dataclass
class RoleModel:
    """Log probabilities; state 2 * r starts a turn of role r, 2 * r + 1 goes on."""

    start: np.ndarray
    move: np.ndarray
    markers: dict[str, np.ndarray]
    unknown: np.ndarray
    looks: np.ndarray

    def path(self, lines: list[tuple[str, int, str, str]]) -> list[int]:
        """The most likely states (Viterbi)."""
        if not lines:
            return []
        seen = np.array([self.markers.get(m, self.unknown) + self.looks[k] for m, k, *_ in lines])
        best, back = self.start + seen[0], []
        for s in seen[1:]:
            each = best[:, None] + self.move
            back.append(each.argmax(0))
            best = each.max(0) + s
        states = [int(best.argmax())]
        for b in reversed(back):
            states.append(int(b[states[-1]]))
        return states[::-1]

    def speaks(self, name: str, state: int) -> bool:
        """Whether a marker names the speaker where ``state`` starts a turn, and
        isn't a label within the text, which lines that go on have as often."""
        seen = self.markers.get(name) if name else None
        return seen is not None and seen[state] >= max(np.log(SPEAKER), seen[1::2].max())

    def turns(self, text: str | None) -> list[dict[str, str]]:
        """The roles and texts of a transcript's turns. Only the speaker's marker
        at the start of a turn, and blank lines between turns, are left out."""
        out: list[dict[str, str]] = []
        lines = observed(text)
        for (name, _, line, blank), state in zip(lines, self.path(lines)):
            if state % 2 == 0 or not out:
                said = marker(line)[1] if state % 2 == 0 and self.speaks(name, state) else line
                out.append({"role": ROLES[state // 2], "text": said})
            else:
                out[-1]["text"] += "\n" + blank + line
        return out


def fit(transcripts: DataFrame) -> RoleModel:
    """Count the model's tables from transcripts with known turns.

    ``transcripts`` has ``text`` and ``starts``: for each line that isn't
    blank, the role that starts a turn there, or "" where one goes on. Rows
    whose numbers of lines differ, or with other roles, are passed over.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from collections import Counter

        counts: Counter = Counter()
        for batch in batches:
            for text, starts in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                lines = observed(text)
                if not lines or len(lines) != len(starts or []) or starts[0] not in ROLES or not set(starts) <= {*ROLES, ""}:
                    continue
                before, role = "start", 0
                for (name, features, *_), start in zip(lines, starts):
                    role = ROLES.index(start) if start else role
                    state = 2 * role + (not start)
                    counts.update([("move", str(before), state), ("marker", name, state), ("look", str(features), state)])
                    before = state
        rows = [(*k, n) for k, n in counts.items()]
        columns = list(zip(*rows)) if rows else [[]] * 4
        yield pa.RecordBatch.from_arrays([pa.array(columns[0], pa.string()), pa.array(columns[1], pa.string()), pa.array(columns[2], pa.int32()), pa.array(columns[3], pa.int64())], ["kind", "name", "state", "n"])

    counts = transcripts.select("text", "starts").mapInArrow(count, "kind string, name string, state int, n long").groupBy("kind", "name", "state").agg(F.sum("n").alias("n"))
    often = counts.where("kind = 'marker'").groupBy("name").agg(F.sum("n").alias("total")).where("total > 1").orderBy(F.desc("total"), "name").limit(MAX_MARKERS)
    size = 2 * len(ROLES)
    markers = {r["name"]: np.full(size, 0.1) for r in often.collect()}
    unknown, looks = np.full(size, 1.0), np.full((24, size), 1.0)
    start, move = np.full(size, 0.1), np.full((size, size), 0.1)
    start[1::2] = 1e-9  # a transcript can't begin in the middle of a turn
    kept = counts.where("kind <> 'marker'").union(counts.where("kind = 'marker'").join(F.broadcast(often.select("name")), "name").select("kind", "name", "state", "n"))
    for r in kept.collect():  # bounded by states, features and MAX_MARKERS
        table = {"marker": markers.get(r["name"]), "look": looks[int(r["name"])] if r["kind"] == "look" else None}.get(r["kind"])
        if r["kind"] == "move":
            table = start if r["name"] == "start" else move[int(r["name"])]
        table[r["state"]] += r["n"]
    for role in range(len(ROLES)):  # a turn can't go on as another role's
        move[:, 2 * role + 1] *= [1.0 if s // 2 == role else 1e-9 for s in range(size)]
    all_markers = sum(markers.values(), unknown.copy())
    return RoleModel(
        np.log(start / start.sum()), np.log(move / move.sum(1, keepdims=True)), {m: np.log(n / all_markers) for m, n in markers.items()},
        np.log(unknown / all_markers), np.log(looks / looks.sum(0)),
    )


def render(turns: list[dict[str, str]]) -> str:
    """Turns in one format, each between its role's marks.

    No text can pass for a mark: in texts, a backslash is added before the bar
    of ``<|``, and one more where there are some already, so taking one away
    there gives the text back."""
    plain = lambda text: re.sub(r"<(\\*)\|", r"<\1\\|", text.strip("\n"))
    return "".join(f"<|{t['role']}|>\n{plain(t['text'])}\n<|end|>\n" for t in turns)


def parsed_transcripts(transcripts: DataFrame, model: RoleModel) -> DataFrame:
    """``conv_id, turns, rendered`` for every row of ``transcripts`` (``conv_id,
    text``). Texts that are null, empty or blank have no turns."""

    def parse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kind = pa.list_(pa.struct([("role", pa.string()), ("text", pa.string())]))
        for batch in batches:
            turns = [model.turns(t.as_py()) for t in batch.column(1)]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(turns, kind), pa.array(map(render, turns), pa.string())], ["conv_id", "turns", "rendered"])

    rows = transcripts.selectExpr("cast(conv_id as bigint) conv_id", "text")
    return rows.mapInArrow(parse, "conv_id long, turns array<struct<role: string, text: string>>, rendered string")
