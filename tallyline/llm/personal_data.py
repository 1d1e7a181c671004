"""Personal data in texts: exact patterns, and a semi-Markov model for what they miss.

The patterns find e-mail addresses, IP addresses, payment cards and phone
numbers.  They fail where two numbers stand side by side or a format is
unusual.  There a semi-Markov conditional random field looks at whole
candidate spans (shape, number of digits, check digits, the word before) and
a dynamic program picks boundaries and kinds together.  It also finds
credentials.  The model is trained in a second or two on lines that
:func:`training_lines` makes up.
"""

import math
import random
import re
from bisect import bisect_left
from collections import defaultdict
from collections.abc import Iterable, Iterator
from functools import lru_cache

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyline.llm.tables import carried, read

KINDS = ("email", "ip", "card", "phone")
ADDED_KINDS = (*KINDS, "secret")
LONGEST = 5  # atoms of an entity

LOCAL_PART = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
DOMAIN = re.compile(r"@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
IP = re.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}")
CARD = re.compile(r"(?<![0-9])[0-9](?:[ -]?[0-9])++")
PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
TRIGGER = re.compile(r"[0-9@]")
ATOM_END = re.compile(r"[\s=\"'<>]")

Span = tuple[int, int, str]


def passes_luhn(digits: str) -> bool:
    doubled = sum(int(d) * 2 - 9 * (d > "4") for d in digits[-2::-2])
    return (doubled + sum(map(int, digits[-1::-2]))) % 10 == 0


def digits_of(text: str) -> str:
    return re.sub("[^0-9]", "", text)


def emails(text: str) -> Iterator[Span]:
    floor, at = 0, text.find("@")
    while at >= 0:
        start = at
        while start > floor and text[start - 1] in LOCAL_PART:
            start -= 1
        found = DOMAIN.match(text, at) if start < at else None
        if found:
            yield start, found.end(), "email"
        floor = found.end() if found else at + 1
        at = text.find("@", floor)


def pattern_spans(text: str) -> list[Span]:
    """All spans that the patterns find, by start and then kind; kinds may overlap each other."""
    found = list(emails(text))
    if TRIGGER.search(text):
        found += [(*m.span(), "ip") for m in IP.finditer(text) if all(len(x.lstrip("0")) <= 3 and int(x[-3:]) <= 255 for x in m[0].split("."))]
        found += [(*m.span(), "card") for m in CARD.finditer(text) if 12 <= len(d := digits_of(m[0])) <= 19 and passes_luhn(d)]
        found += [(*m.span(), "phone") for m in PHONE.finditer(text) if 9 <= len(digits_of(m[0])) <= 15]
    return sorted(found, key=lambda s: (s[0], KINDS.index(s[2])))


def atom_runs(text: str) -> Iterator[tuple[str, list[tuple[int, int]]]]:
    """Runs of neighbouring atoms with a digit or an @, each with the word before it."""
    run: list[tuple[int, int]] = []
    before, place = "", 0
    while found := TRIGGER.search(text, place):
        start = found.start()
        while start > place and not ATOM_END.match(text, start - 1):
            start -= 1
        stop = ATOM_END.search(text, found.end())
        place = stop.start() if stop else len(text)
        if run and text[run[-1][1] : start].strip(" .,;:\t"):
            yield before, run
            run = []
        if not run:
            words = re.findall(r"[^\W\d_]+", text[max(0, start - 24) : start])
            before = words[-1].lower() if words else ""
        run.append((start, start + max(1, len(text[start:place].rstrip(".,;:!?")))))
    if run:
        yield before, run


def features(span: str, atoms: int, before: str) -> list[str]:
    """What a whole candidate span looks like."""
    digits = digits_of(span)
    shape = re.sub(r"[^\W\d_]+", "a", re.sub(r"[0-9]+", "9", span[:80]))
    found = ["any", f"atoms {atoms}", f"digits {min(len(digits), 20)}", f"shape {shape[:16]}", f"before {before}"]
    if "@" in span:
        found.append(f"address {bool(re.fullmatch(r'[^@ ]+@[^@ ]+[.][^@ .]+', span))}")
    elif "a" not in shape:
        found.append(f"luhn {12 <= len(digits) <= 19 and passes_luhn(digits)}")
        found.append(f"octets {shape == '9.9.9.9' and all(int(x[-4:]) <= 255 for x in span.split('.'))}")
        found.append(f"opens {span[0] if not span[0].isdigit() else '9'} {9 <= len(digits) <= 15}")
    elif atoms == 1 and span.isalnum():
        found.append(f"code {min(len(span) // 8, 4)} {span.isupper()} {len(digits) > 1}")
    return found


def segments(text: str, before: str, run: list[tuple[int, int]]) -> dict[tuple[int, int], list[str]]:
    """The features of every candidate span of a run, by first atom and the one after its last."""
    return {
        (i, j): features(text[run[i][0] : run[j - 1][1]], j - i, before if i == 0 else "")
        for j in range(1, len(run) + 1)
        for i in range(max(0, j - LONGEST), j)
    }


class SpanModel:
    """Weights of span features by kind.  An atom outside all spans scores nothing."""

    def __init__(self) -> None:
        self.weights: dict[str, dict[str, float]] = {kind: defaultdict(float) for kind in ADDED_KINDS}

    def score(self, kind: str, found: list[str]) -> float:
        weights = self.weights[kind]
        return sum(weights.get(f, 0.0) for f in found)

    def learn(self, text: str, gold: set[Span], rate: float) -> None:
        """One step up the log-likelihood of the true spans of a line."""
        for before, run in atom_runs(text):
            spans, n = segments(text, before, run), len(run)
            scores = {(i, j, k): self.score(k, f) for (i, j), f in spans.items() for k in ADDED_KINDS}
            scores |= {(i, i + 1, ""): 0.0 for i in range(n)}
            ahead, behind = [0.0] + [-math.inf] * n, [-math.inf] * n + [0.0]
            for i, j, k in sorted(scores, key=lambda s: s[1]):
                ahead[j] = log_add(ahead[j], ahead[i] + scores[i, j, k])
            for i, j, k in sorted(scores, key=lambda s: -s[0]):
                behind[i] = log_add(behind[i], behind[j] + scores[i, j, k])
            for (i, j), found in spans.items():
                for k in ADDED_KINDS:
                    true = (run[i][0], run[j - 1][1], k) in gold
                    step = rate * (true - math.exp(ahead[i] + scores[i, j, k] + behind[j] - ahead[n]))
                    if abs(step) > 1e-4:
                        for f in found:
                            self.weights[k][f] += step

    def spans(self, text: str, fixed: Iterable[Span] = ()) -> Iterator[Span]:
        """The best spans of a text that overlap none of the fixed ones."""
        starts, ends = apart(fixed)
        for before, run in atom_runs(text):
            # The last fixed stretch that starts before an atom's end is the only one that can reach into it.
            taken = [(i := bisect_left(starts, end)) > 0 and ends[i - 1] > start for start, end in run]
            if all(taken):
                continue
            best: list[tuple[float, int, str]] = [(0.0, 0, "")]
            for j in range(1, len(run) + 1):
                options = [(best[j - 1][0], j - 1, "")]
                for i in range(j - 1, max(-1, j - 1 - LONGEST), -1):
                    if taken[i]:
                        break
                    found = features(text[run[i][0] : run[j - 1][1]], j - i, before if i == 0 else "")
                    options += [(best[i][0] + self.score(k, found), i, k) for k in ADDED_KINDS]
                best.append(max(options, key=lambda o: o[0]))
            j, chosen = len(run), []
            while j:
                _, i, kind = best[j]
                if kind:
                    chosen.append((run[i][0], run[j - 1][1], kind))
                j = i
            yield from reversed(chosen)


def apart(spans: Iterable[Span]) -> tuple[list[int], list[int]]:
    """Starts and ends of the stretches that spans cover, none of which overlap."""
    starts: list[int] = []
    ends: list[int] = []
    for start, end, _ in sorted(spans):
        if ends and start < ends[-1]:
            ends[-1] = max(ends[-1], end)
        else:
            starts.append(start)
            ends.append(end)
    return starts, ends


def log_add(a: float, b: float) -> float:
    high, low = max(a, b), min(a, b)
    return high if low == -math.inf else high + math.log1p(math.exp(low - high))


def training_lines(count: int, seed: int = 7) -> Iterator[tuple[str, set[Span]]]:
    """Made-up lines with their true spans: random words, invented personal data and harmless numbers."""
    rng = random.Random(seed)

    def number(n: int) -> str:
        return "".join(rng.choices("0123456789", k=n))

    def word() -> str:
        return "".join(rng.choices("aeinorstlu", k=rng.randint(2, 9)))

    def card() -> str:
        body = rng.choice("3456") + number(14)
        full = body + next(d for d in "0123456789" if passes_luhn(body + d))
        return rng.choice([full, full, " ".join(full[i : i + 4] for i in range(0, 16, 4)), "-".join(full[i : i + 4] for i in range(0, 16, 4))])

    def phone() -> str:
        a, b, c = number(3), number(3), number(4)
        return rng.choice([f"+{rng.randint(1, 99)} ({a}) {b}-{c}", f"({a}) {b}-{c}", f"+{rng.randint(1, 99)} {a} {b} {c}", f"{a}-{b}-{c}"])

    def secret() -> tuple[str, str]:
        code = rng.choice([rng.choice("ABCDEFGHIJ") + "".join(rng.choices("ABCDEFGHIJKLMNOPQRSTUVWXYZ234567", k=19)), "%040x" % rng.getrandbits(160), "%018x" % rng.getrandbits(72)])
        return code, rng.choice(["", "", f'{rng.choice(["token", "key", "secret"])} = "', "password="])

    def harmless() -> str:
        return rng.choice(["{}.0", "{}", "{}%", "19{}{}", "{}.{}.{}", "20{}{}-0{}-1{}", "{}:{}0", "1{},{}00", "no.{}", "{}{}{}{}{}{}{}{}", "v{}.{}", "a{}", "{}{}"]).format(*number(8))

    for _ in range(count):
        text, gold = word(), set()
        for _ in range(rng.randint(1, 5)):
            kind = rng.choice([*ADDED_KINDS, "", "", "words"])
            opening = ""
            if kind == "words":
                piece = " ".join(word() for _ in range(rng.randint(1, 3)))
            elif kind == "email":
                piece = f"{word()}.{number(2)}@{word()}{rng.choice(['', number(1)])}.{word()}.{rng.choice(['com', 'org'])}"
            elif kind == "ip":
                piece = ".".join(str(rng.randint(0, 255)) for _ in range(4))
            elif kind == "secret":
                piece, opening = secret()
            else:
                piece = {"card": card, "phone": phone, "": harmless}[kind]()
            text += " " + opening
            if kind in ADDED_KINDS and any(c.isdigit() for c in piece):
                gold.add((len(text), len(text) + len(piece), kind))
            text += piece + ('"' if opening.endswith('"') else "") + rng.choice(["", "", ",", "."])
            text += f" {word()}" if rng.random() < 0.5 else ""
        yield text, gold


@lru_cache(maxsize=1)
def trained_model(lines: int = 600, rounds: int = 6) -> SpanModel:
    """The model after ``rounds`` passes over ``lines`` made-up lines."""
    model = SpanModel()
    for turn in range(rounds):
        for text, gold in training_lines(lines):
            model.learn(text, gold, 0.2 / (1 + turn))
    return model


def joined(spans: Iterable[Span]) -> str:
    order = {kind: i for i, kind in enumerate(ADDED_KINDS)}
    return ",".join(f"{kind}:{start}:{end}" for start, end, kind in sorted(spans, key=lambda s: (s[0], order[s[2]], s[1])))


def find_personal_data(documents: DataFrame, text_col: str = "text") -> DataFrame:
    """``documents`` with ``pattern_spans`` and ``spans``: text lists of kind:start:end, in code points, end exclusive.

    ``spans`` holds all pattern spans and those that the model adds.  A null
    or empty text has none.  Each row stands alone, so repeated rows and null
    ids need no care; input columns called like the two new ones are replaced.
    """
    weights = documents.sparkSession.sparkContext.broadcast({k: dict(w) for k, w in trained_model().weights.items()})

    @F.pandas_udf("pattern_spans string, spans string")
    def find(texts: pd.Series) -> pd.DataFrame:
        model, rows = SpanModel(), []
        model.weights = weights.value
        for text in texts:
            fixed = pattern_spans(text or "")
            rows.append((joined(fixed), joined([*fixed, *model.spans(text or "", fixed)])))
        return pd.DataFrame(rows, columns=["pattern_spans", "spans"])

    return documents.withColumn("_found", find(F.col(text_col).cast("string"))).select(*carried(documents, "pattern_spans", "spans"), "_found.*")


def redact(documents: DataFrame, text_col: str = "text") -> DataFrame:
    """``documents`` with every span of personal data replaced by its kind in angle brackets.

    Overlapping spans are replaced as one, named by the first.
    """

    @F.pandas_udf("string")
    def replaced(texts: pd.Series, spans: pd.Series) -> pd.Series:
        return pd.Series([without_spans(*x) for x in zip(texts, spans, strict=True)], dtype=object)

    found = find_personal_data(documents, text_col)
    return found.withColumn(text_col, replaced(text_col, "spans")).select(*carried(documents))


def without_spans(text: str | None, spans: str) -> str | None:
    if not spans:
        return text
    parts, place = [], 0
    for kind, start, end in (x.split(":") for x in spans.split(",")):
        if int(start) >= place:
            parts += [text[place : int(start)], f"<{kind}>"]
        place = max(place, int(end))
    return "".join([*parts, text[place:]])


def personal_data_from(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per document the number of pattern matches of each kind, their hash, and all spans of personal data."""
    found = find_personal_data(read(spark, tables_dir, "documents").select("doc_id", "text"))
    counts = [F.expr(f"cast(regexp_count(pattern_spans, '{kind}:') as long)").alias(f"n_{kind}") for kind in KINDS]
    return found.select("doc_id", *counts, F.sha2("pattern_spans", 256).alias("base_sha256"), "spans")
