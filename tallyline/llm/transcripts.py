"""Chat formatting: raw transcripts become turns with canonical roles.

A transcript is plain text in which speakers are marked in some way, or not
at all.  A hidden Markov model reads it line by line.  Its states say which
role speaks and whether the line opens a turn; it sees the marker at the
start of a line, the line's length and how it ends.  The most likely states
(Viterbi) give the turns, which are rendered in one fixed format.  The model
is counted from transcripts whose roles are known.
"""

import math
import re
from collections import Counter
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyline.llm.tables import carried

ROLES = ("system", "user", "assistant")
STATES = [(role, opens) for role in ROLES for opens in (True, False)]
# A word or two at the start of a line, in marks or followed by some: "User:", "[assistant]", "### Reply:", "> You:", "Q>".
MARKER = re.compile(r"\s*+[*#<>\[(|]*+\s*+([^\W\d_]++(?: [^\W\d_]++)?)\s*+[:>\])|*]++\s*+|\s*+#++\s*+([^\W\d_]++)\s*+$")
# A word marks a role if it opens at least this share of the role's turns, and if it mostly opens all turns of the role
# in a transcript where it opens one.  "Note:" opens one now and then.
MARKER_SHARE, FAITHFUL = 0.01, 0.8
TURNS = "array<struct<role: string, text: string>>"


def marker_of(line: str) -> tuple[str, int]:
    """The marker word of a line in lower case, and where the rest starts; no word and 0 without a marker."""
    found = MARKER.match(line)
    return ((found[1] or found[2]).lower(), found.end()) if found else ("", 0)


def line_features(line: str) -> tuple[str, ...]:
    return f"marker {marker_of(line)[0]}", f"length {len(line).bit_length() // 2}", f"end {line.rstrip()[-1:] if not line.rstrip()[-1:].isalnum() else 'a'}"


def known_states(roles: list[str], turns: list[str]) -> Iterator[tuple[tuple[str, bool], str]]:
    """State and line for each line of a transcript with known turns."""
    for role, turn in zip(roles, turns, strict=True):
        for i, line in enumerate((turn or "").split("\n")):
            yield (role, i == 0), line


def faithful_markers(roles: list[str], turns: list[str]) -> Iterator[tuple[str, str]]:
    """For roles with several turns: which words open ``some`` of them, and which ``all``."""
    for role in set(roles):
        words = [marker_of((turn or "").split("\n")[0])[0] for r, turn in zip(roles, turns, strict=True) if r == role]
        state = str(STATES.index((role, True)))
        if len(words) > 1:
            yield from ((state, f"some {word}") for word in set(words))
            if len(set(words)) == 1:
                yield state, f"all {words[0]}"


def count_lines(examples: DataFrame) -> dict[tuple[str, str], int]:
    """How often states follow each other and show each feature, over all of ``roles, turns``.

    Both columns are lists; a turn is its raw text, with its marker.
    Transcripts with a role outside :data:`ROLES` are left out.
    """

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            found: Counter = Counter()
            for roles, turns in zip(batch["roles"], batch["turns"], strict=True):
                if roles is None or not set(roles) <= set(ROLES):
                    continue
                before = "start"
                for state, line in known_states(list(roles), list(turns)):
                    name = str(STATES.index(state))
                    found.update([(before, f"then {name}"), *((name, f) for f in line_features(line))])
                    before = name
                found.update(faithful_markers(list(roles), list(turns)))
            yield pd.DataFrame([(*k, n) for k, n in found.items()], columns=["state", "seen", "times"])

    counted = examples.select("roles", "turns").mapInPandas(count, "state string, seen string, times long")
    totals = counted.groupBy("state", "seen").agg(F.sum("times").alias("times"))
    # Only words that may mark a role are kept: a few hundred at most, whatever the number of examples.
    parts = totals.select("*", F.split("seen", " ", 2)[0].alias("kind"), F.split("seen", " ", 2)[1].alias("word"))
    openings = parts.where((F.col("kind") == "marker") & F.col("state").isin([str(i) for i, (_, opens) in enumerate(STATES) if opens]))
    turns = openings.groupBy("state").agg(F.sum("times").alias("turns"))
    words = openings.join(F.broadcast(turns), "state").where(F.col("times") >= MARKER_SHARE * F.col("turns")).select("word").distinct()
    about_words = F.col("kind").isin("marker", "some", "all")
    kept = parts.where(~about_words).unionByName(parts.where(about_words).join(F.broadcast(words), "word", "left_semi"))
    return {(r["state"], r["seen"]): r["times"] for r in kept.collect()}


class RoleModel:
    """Log-probabilities of the hidden Markov model, from counts."""

    def __init__(self, counts: dict[tuple[str, str], int]):
        self.counts = counts
        self.totals: Counter = Counter()
        for (state, seen), times in counts.items():
            self.totals[state, seen.split(" ")[0]] += times

    def marks(self, state: str, word: str) -> bool:
        often = self.counts.get((state, f"marker {word}"), 0) >= max(1, MARKER_SHARE * self.totals[state, "marker"])
        return often and self.counts.get((state, f"all {word}"), 0) >= FAITHFUL * self.counts.get((state, f"some {word}"), 0)

    def log_share(self, state: str, seen: str) -> float:
        kind = seen.split(" ")[0]
        return math.log((self.counts.get((state, seen), 0) + 0.1) / (self.totals[state, kind] + 10))

    def states(self, lines: list[str]) -> list[int]:
        """The most likely state of each line.  The first line always opens a turn."""
        steps = {a: [self.log_share(a, f"then {b}") for b in range(len(STATES))] for a in ("start", *map(str, range(len(STATES))))}
        memory: dict[tuple[str, ...], list[float]] = {}
        best, back = [s if STATES[b][1] else -math.inf for b, s in enumerate(steps["start"])], []
        for i, line in enumerate(lines):
            seen = line_features(line)
            if seen not in memory:
                memory[seen] = [sum(self.log_share(str(b), f) for f in seen) for b in range(len(STATES))]
            if i:
                # Only the role that opened a turn can go on with it.
                options = [[a for a in range(len(STATES)) if opens or STATES[a][0] == role] for role, opens in STATES]
                came = [max(options[b], key=lambda a: best[a] + steps[str(a)][b]) for b in range(len(STATES))]
                best = [best[a] + steps[str(a)][b] for b, a in enumerate(came)]
                back.append(came)
            best = [x + y for x, y in zip(best, memory[seen], strict=True)]
        path = [max(range(len(STATES)), key=best.__getitem__)]
        for came in reversed(back):
            path.append(came[path[-1]])
        return path[::-1]

    def turns(self, text: str | None) -> list[dict[str, str]]:
        """Roles and texts of a transcript, without markers; none for a null or blank one."""
        if not (text or "").strip():
            return []
        lines, turns = text.split("\n"), []
        for line, state in zip(lines, self.states(lines), strict=True):
            role, opens = STATES[state]
            if opens:
                word, rest = marker_of(line)
                turns.append((role, [line[rest:] if word and self.marks(str(state), word) else line]))
            else:
                turns[-1][1].append(line)
        return [{"role": role, "text": "\n".join(part).strip()} for role, part in turns]


def render(turns: list[dict[str, str]]) -> str:
    """Turns in the canonical format: a role tag, the text, and an end tag for each."""
    return "".join(f"<|{t['role']}|>\n{t['text']}\n<|end|>\n" for t in turns)


def format_transcripts(transcripts: DataFrame, examples: DataFrame, text_col: str = "text") -> DataFrame:
    """``transcripts`` with ``turns`` (role and text of each) and ``rendered``.

    ``examples`` (``roles, turns``) train the model.  A null or blank
    transcript has no turns and renders as an empty text.  Rows stand alone;
    input columns called like the new ones are replaced.
    """
    counts = transcripts.sparkSession.sparkContext.broadcast(count_lines(examples))

    @F.pandas_udf(f"turns {TURNS}, rendered string")
    def parsed(texts: pd.Series) -> pd.DataFrame:
        model = RoleModel(counts.value)
        turns = [model.turns(text) for text in texts]
        return pd.DataFrame({"turns": turns, "rendered": [render(t) for t in turns]})

    return transcripts.withColumn("_parsed", parsed(F.col(text_col).cast("string"))).select(*carried(transcripts, "turns", "rendered"), "_parsed.*")
