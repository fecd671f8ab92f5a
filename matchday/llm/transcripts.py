"""Recovering who said what in plain-text transcripts, and writing it in one chat format.

A hidden Markov model reads a transcript line by line.  Its states are the
roles, each either starting a turn or continuing one; what it sees of a line is
the speaker marker in front, if any, and a few features of the text.  The most
likely sequence of states (Viterbi) gives the turns, also where markers are
missing or unusual.  All probabilities come from counts over labelled
transcripts.
"""

from __future__ import annotations

import math
import re
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from matchday.llm.text import utf8

#: "other" stands for everyone else, such as tools.
ROLES = ("system", "user", "assistant", "other")
#: A state is a role and whether the line starts a turn: "user+" starts, "user" continues.
STATES = tuple(role + start for role in ROLES for start in ("+", ""))

#: Speaker names found in transcripts, by role.
SPEAKERS = {
    "system": ("system", "instructions", "context"),
    "user": ("user", "human", "customer", "question", "q", "me"),
    "assistant": ("assistant", "ai", "bot", "agent", "answer", "a", "model"),
    "other": ("tool", "function"),
}
_ROLE_OF = {name: role for role, names in SPEAKERS.items() for name in names}
_MARKER = re.compile(r"\s*[*\[<#]*\s*([^\W\d_]+)\s*[*\]>]*\s*:[*\s]*")

TURNS = "array<struct<role: string, content: string, n_lines: int>>"


def observe(line: str, after_blank: bool) -> tuple[str, str]:
    """What the model sees of a line, and the line without its speaker marker."""
    found = _MARKER.match(line)
    speaker = _ROLE_OF.get(found[1].lower(), "unknown") if found else "none"
    text = line[found.end():] if found and speaker != "unknown" else line
    size = "short" if len(text) < 80 else "medium" if len(text) < 400 else "long"
    asks = "?" if text.rstrip().endswith("?") else "."
    return f"{speaker} {size} {asks} {'gap' if after_blank else 'next'}", text


def observations(transcript: str) -> tuple[list[str], list[tuple[str, str, str]]]:
    """What the model sees of the lines that are not blank, and their texts.

    A text is the blank lines before the line, the line, and the line without
    its speaker marker.
    """
    seen, texts, blank = [], [], ""
    for line in transcript.split("\n"):
        if line.strip():
            seen_line, text = observe(line, bool(blank))
            seen.append(seen_line)
            texts.append((blank, line, text))
            blank = ""
        else:
            blank += line + "\n"
    return seen, texts


@dataclass(frozen=True)
class RoleModel:
    """Counts turned into log probabilities; states and observations never seen get a small share."""

    first: dict
    moves: dict
    shows: dict

    def viterbi(self, seen: list[str]) -> list[str]:
        if not seen:
            return []
        moves = np.array([[self._log(self.moves, a, b, len(STATES)) for b in STATES] for a in STATES])
        score = np.array([self._log(self.first, "", s, len(STATES)) for s in STATES])
        score = score + self._shown(seen[0])
        back = []
        for observation in seen[1:]:
            reached = score[:, None] + moves
            back.append(reached.argmax(axis=0))
            score = reached.max(axis=0) + self._shown(observation)
        path = [int(score.argmax())]
        for step in reversed(back):
            path.append(int(step[path[-1]]))
        return [STATES[s] for s in reversed(path)]

    def _shown(self, observation: str) -> np.ndarray:
        return np.array([self._log(self.shows, state, observation, 100) for state in STATES])

    @staticmethod
    def _log(counts: dict, given: str, value: str, kinds: int) -> float:
        row = counts.get(given, {})
        return math.log((row.get(value, 0) + 0.1) / (row.get("", 0) + 0.1 * kinds))


def _observed(text: Column) -> Column:
    @F.arrow_udf("array<string>")
    def observed(texts: pa.Array) -> pa.Array:
        return pa.array([observations(t.decode())[0] for t in utf8(texts)], pa.list_(pa.string()))

    return observed(text)


def train_roles(labelled: DataFrame) -> RoleModel:
    """Count moves and observations over all labelled transcripts.

    ``labelled`` has ``transcript`` and ``states``, the state of each line
    that is not blank.  Only the counts, whose number is fixed by the states
    and features, reach the driver.
    """
    lines = labelled.select("states", F.posexplode(F.arrays_zip(F.col("states").alias("state"),
                                                                _observed(F.col("transcript")).alias("seen"))))
    previous = F.when(F.col("pos") > 0, F.element_at("states", F.greatest(F.col("pos"), F.lit(1)))).otherwise("")
    counted = (lines.select(previous.alias("before"), F.col("col.state").alias("state"), F.col("col.seen").alias("seen"))
               .where("state is not null and seen is not null")
               .groupBy("before", "state", "seen").count().collect())
    first, moves, shows = {}, {}, {}
    for before, state, seen, n in counted:
        for table, given, value in ((moves if before else first, before, state), (shows, state, seen)):
            row = table.setdefault(given, {})
            row[value] = row.get(value, 0) + n
            row[""] = row.get("", 0) + n
    return RoleModel(first, moves, shows)


def parse_transcript(transcript: str, model: RoleModel) -> list[dict]:
    """The turns of a transcript, without the speaker markers that start them.

    Inside a turn every line stays as it is, blank ones too; those between turns go.
    """
    return [{"role": turn["role"], "content": turn["content"]} for turn in _counted_turns(transcript, model)]


def _counted_turns(transcript: str, model: RoleModel) -> list[dict]:
    seen, texts = observations(transcript)
    turns: list[dict] = []
    for state, (blank, line, text) in zip(model.viterbi(seen), texts):
        role = state.rstrip("+")
        if state.endswith("+") or not turns or turns[-1]["role"] != role:
            turns.append({"role": role, "content": text, "n_lines": 1})
        else:
            turns[-1]["content"] += "\n" + blank + line
            turns[-1]["n_lines"] += 1
    return turns


def turns(transcript: Column, model: RoleModel) -> Column:
    """Recovered turns as an array of (role, content, n_lines); empty for null and blank transcripts.

    ``n_lines`` leaves out blank lines.
    """
    kind = pa.list_(pa.struct([("role", pa.string()), ("content", pa.string()), ("n_lines", pa.int32())]))

    @F.arrow_udf(TURNS)
    def parsed(texts: pa.Array) -> pa.Array:
        return pa.array([_counted_turns(t.decode(), model) for t in utf8(texts)], kind)

    return parsed.asNondeterministic()(transcript)


def render(turns: Column) -> Column:
    """One chat text: each turn as ``<|role|>``, its content and ``<|end|>`` on lines of their own.

    ``<|`` inside a content becomes ``<\\|``, so that a content can't end its turn.
    """
    lines = F.transform(turns, lambda turn: F.concat(
        F.lit("<|"), turn["role"], F.lit("|>\n"), F.replace(turn["content"], F.lit("<|"), F.lit("<\\|")), F.lit("\n<|end|>")))
    return F.array_join(lines, "\n")
