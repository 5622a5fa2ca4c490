"""Personal data: e-mail addresses, IP addresses, card and phone numbers.

Fixed patterns find what is written in the usual way.  A semi-Markov
conditional random field then looks at the stretches around digits and at-signs
and scores whole candidate spans: their digits, groups, marks, checksum and the
words before them.  A dynamic program over spans of at most ``MOST_TOKENS``
tokens chooses boundaries and kinds together.  What it finds beside the fixed
matches is added to them.
"""

from __future__ import annotations

import random
import re
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wattwise.llm.buffers import text_slices
from wattwise.llm.frames import read_table

KINDS = ("email", "ip", "card", "phone")
MOST_TOKENS = 11
MARGIN = 2.0  # how much likelier than plain text a span must be, as a difference of scores

_LOCAL = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
_DOMAIN = re.compile(r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
_IP = re.compile(r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")


def luhn(digits: str) -> bool:
    """Whether the last digit is the right check digit."""
    doubled = [int(d) * 2 for d in digits[-2::-2]]
    return (sum(map(int, digits[-1::-2])) + sum(d - 9 if d > 9 else d for d in doubled)) % 10 == 0


def _digits(text: str) -> str:
    return "".join(c for c in text if "0" <= c <= "9")


def fixed_spans(text: str) -> list[tuple[int, int, int]]:
    """Matches (kind number, start, end) of the fixed patterns, by kind and start."""
    found, free = [], 0
    at = text.find("@")
    while at >= 0:
        start = at
        while start > free and text[start - 1] in _LOCAL:
            start -= 1
        if start < at and (m := _DOMAIN.match(text, at + 1)):
            found.append((0, start, free := m.end()))
        at = text.find("@", max(at + 1, free))
    found += [(1, *m.span()) for m in _IP.finditer(text) if all(len(p.lstrip("0")) < 4 and int(p) < 256 for p in m[0].split("."))]
    for m in _CARD.finditer(text):
        if m.end() - m.start() >= 16 and 16 <= len(d := _digits(m[0])) <= 19 and luhn(d):
            found.append((2, *m.span()))
    if "+" in text:
        found += [(3, *m.span()) for m in _PHONE.finditer(text) if 8 <= len(_digits(m[0])) <= 15]
    return found


# The random field.

_TOKEN = re.compile(r"[0-9]+|[^\W\d_]+|\S")
#: Stretches worth a look: seven digits or more with marks between them, or an at-sign, also a written one.
_TRIGGER = re.compile(r"[0-9](?:[ ().-]{0,2}[0-9]){6,}|@|[(\[]\s?at\s?[)\]]", re.I)
_AT = re.compile(r"[\w.%+-]+\s?(?:@|[(\[]\s?at\s?[)\]])\s?[\w-]+(?:(?:\.|\s?[(\[]\s?dot\s?[)\]]\s?)[\w-]+)+", re.I)
_CUES = ({"mail", "email", "write", "contact"}, {"ip", "host", "address", "server"}, {"card", "visa", "mastercard", "credit", "paid"},
         {"phone", "call", "tel", "telephone", "mobile", "fax"})
_SIZES = (0, 7, 10, 12, 16, 20)
N_FEATURES = 1 + len(_SIZES) + 12 + len(_CUES)


def span_features(text: str, start: int, end: int) -> np.ndarray:
    """What a whole span looks like, as zeros and ones."""
    span, digits = text[start:end], _digits(text[start:end])
    groups = [len(g) for g in re.findall(r"[0-9]+", span)]
    before, after = text[max(0, start - 1) : start], text[end : end + 1]
    cues = {w.lower() for w in re.findall(r"[^\W\d_]+", text[max(0, start - 24) : start])[-2:]}
    letters = any(c.isalpha() for c in span)
    size = sum(len(digits) >= s for s in _SIZES) - 1
    return np.array([
        1, *(k == size for k in range(len(_SIZES))),
        bool(letters and _AT.fullmatch(span)), letters, len(digits) >= 13 and luhn(digits),
        len(groups) == 4 and span.count(".") == 3 and all(g < 4 for g in groups),
        groups in ([3, 3, 4], [1, 3, 3, 4]), bool(groups) and set(groups) == {4}, span[0] in "+(", len(groups) == 1,
        before.isalnum() or before in tuple("-._%+@/"), after.isalnum() or after in tuple("-_%+@/"),
        not span[-1].isalnum(), span[0] in ".-)" or any(c in span for c in ",;:/\"'$#*"),
        *(bool(cues & c) for c in _CUES)], np.float64)


def _candidates(text: str) -> tuple[list[tuple[int, int]], list[tuple[int, int]], np.ndarray]:
    """Tokens, candidate spans as (first token, token after the last), and their features."""
    tokens = [m.span() for m in _TOKEN.finditer(text)]
    spans = [(i, j) for i in range(len(tokens)) for j in range(i + 1, min(len(tokens), i + MOST_TOKENS) + 1)
             if sum("0" <= c <= "9" for c in text[tokens[i][0] : tokens[j - 1][1]]) >= 7 or _AT.fullmatch(text, tokens[i][0], tokens[j - 1][1])]
    rows = [span_features(text, tokens[i][0], tokens[j - 1][1]) for i, j in spans]
    return tokens, spans, np.array(rows).reshape(-1, N_FEATURES)


def _expected(n: int, spans: list[tuple[int, int]], scores: np.ndarray) -> np.ndarray:
    """Chance of each candidate span and kind among all ways to cut n tokens."""
    ends, starts = [[] for _ in range(n + 1)], [[] for _ in range(n + 1)]
    for k, (i, j) in enumerate(spans):
        ends[j].append(k), starts[i].append(k)
    each = np.logaddexp.reduce(scores, 1) if len(spans) else np.zeros(0)
    ahead, behind = np.zeros(n + 1), np.zeros(n + 1)
    for j in range(1, n + 1):
        ahead[j] = np.logaddexp.reduce([ahead[j - 1], *(ahead[spans[k][0]] + each[k] for k in ends[j])])
    for i in range(n - 1, -1, -1):
        behind[i] = np.logaddexp.reduce([behind[i + 1], *(behind[spans[k][1]] + each[k] for k in starts[i])])
    around = np.array([ahead[i] + behind[j] - ahead[n] for i, j in spans]).reshape(-1, 1)
    return np.exp(scores + around)


def train(examples: list[tuple[str, list[tuple[int, int, int]]]], rounds: int = 40, rate: float = 0.3) -> np.ndarray:
    """Weights (features x kinds) that make the marked spans (kind, start, end)
    of the examples likely, by gradient steps on the field's log-likelihood."""
    cut = []
    for text, marked in examples:
        tokens, spans, rows = _candidates(text)
        gold = np.zeros((len(spans), len(KINDS)))
        for k, (i, j) in enumerate(spans):
            for kind, start, end in marked:
                gold[k, kind] += (start, end) == (tokens[i][0], tokens[j - 1][1])
        if len(spans):
            cut.append((len(tokens), spans, rows, gold))
    weights, squares = np.zeros((N_FEATURES, len(KINDS))), np.full((N_FEATURES, len(KINDS)), 1e-6)
    for _ in range(rounds):
        for n, spans, rows, gold in cut:
            step = rows.T @ (gold - _expected(n, spans, rows @ weights)) - 1e-4 * weights
            squares += step**2
            weights += rate * step / np.sqrt(squares)
    return weights


def made_examples(n: int, seed: int = 0) -> list[tuple[str, list[tuple[int, int, int]]]]:
    """Made-up sentences with marked spans, and with numbers that are none:
    dates, amounts, versions, order numbers and numbers with a wrong check digit."""
    pick = random.Random(seed)
    number = lambda k: "".join(pick.choice("0123456789") for _ in range(k))
    word = lambda: "".join(pick.choice("abcdefghilmnoprstu") for _ in range(pick.randrange(2, 9)))

    def card(right: bool) -> str:
        body = "4" + number(14)
        check = next(str(d) for d in range(10) if luhn(body + str(d)) == right)
        mark = pick.choice(["", "", " ", "-"])
        return mark.join((body + check)[i : i + 4] for i in range(0, 16, 4))

    at, dot = (" (at) ", " (dot) "), (" [at] ", ".")
    makers = [
        (0, lambda: f"{word()}{pick.choice(['@', at[0], dot[0]])}{word()}{pick.choice(['.', at[1]])}{pick.choice(['com', 'org', 'net'])}"),
        (1, lambda: ".".join(str(pick.randrange(10, 256)) for _ in range(4))), (2, lambda: card(True)),
        (3, lambda: pick.choice(["({}) {}-{}", "{}-{}-{}", "+1 ({}) {}-{}"]).format(number(3), number(3), number(4))),
        (None, lambda: card(False)), (None, lambda: f"20{number(2)}-0{pick.randrange(1, 9)}-{pick.randrange(10, 29)}"),
        (None, lambda: number(pick.randrange(7, 24))), (None, lambda: f"{number(3)},{number(3)},{number(3)}.{number(2)}"),
        (None, lambda: f"{number(4)}-{number(4)}"), (None, lambda: f"{word()}{number(9)}{word()}"), (None, lambda: f"@{word()}"),
        (None, lambda: " ".join(number(pick.randrange(1, 4)) for _ in range(6))),
    ]
    out = []
    for _ in range(n):
        kind, make = pick.choice(makers)
        cue = pick.choice(sorted(_CUES[kind])) + " " if kind is not None and pick.random() < 0.5 else ""
        head = " ".join(word() for _ in range(pick.randrange(3))) + " " + cue
        text = head + (span := make()) + pick.choice([" ", ". ", ", "]) + word()
        out.append((text, [] if kind is None else [(kind, len(head), len(head) + len(span))]))
    return out


@lru_cache(maxsize=1)
def default_weights() -> np.ndarray:
    """Weights from 600 made-up sentences."""
    return train(made_examples(600))


def field_spans(text: str, weights: np.ndarray) -> list[tuple[int, int, int]]:
    """Spans (kind, start, end) of the best cut of each stretch worth a look."""
    stretches: list[list[int]] = []
    for m in _TRIGGER.finditer(text):
        a, b = max(0, m.start() - 40), min(len(text), m.end() + 40)
        if stretches and a <= stretches[-1][1]:
            stretches[-1][1] = b
        else:
            stretches.append([a, b])
    found = []
    for a, b in stretches:
        tokens, spans, rows = _candidates(text[a:b])
        if not spans:
            continue
        scores = rows @ weights - MARGIN
        kinds, gains = scores.argmax(1), scores.max(1)
        ends: dict[int, list[int]] = {}
        for k in np.flatnonzero(gains > 0):
            ends.setdefault(spans[k][1], []).append(k)
        best, via = [0.0] * (len(tokens) + 1), [None] * (len(tokens) + 1)
        for j in range(1, len(tokens) + 1):
            best[j] = best[j - 1]
            for k in ends.get(j, ()):
                if best[spans[k][0]] + gains[k] > best[j]:
                    best[j], via[j] = best[spans[k][0]] + gains[k], k
        j = len(tokens)
        while j:
            if via[j] is None:
                j -= 1
            else:
                i, j_end = spans[via[j]]
                found.append((int(kinds[via[j]]), a + tokens[i][0], a + tokens[j_end - 1][1]))
                j = i
    return found


def find_spans(text: str, weights: np.ndarray) -> tuple[list[tuple[int, int, int]], list[tuple[int, int, int]]]:
    """Fixed matches, and what the field adds without touching them."""
    fixed = fixed_spans(text)
    more = [s for s in field_spans(text, weights) if all(s[2] <= a or s[1] >= b for _, a, b in fixed)]
    return fixed, sorted(more)


def masked(text: str, spans: list[tuple[int, int, int]]) -> str:
    """The text with each span, or run of overlapping ones, replaced by its kind in brackets."""
    out, at = [], 0
    for start, end, kind in sorted((s, e, k) for k, s, e in spans):
        if start >= at:
            out += [text[at:start], f"[{KINDS[kind].upper()}]"]
        at = max(at, end)
    return "".join([*out, text[at:]])


def _scan(weights: np.ndarray):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches):
            fixed, more, clean = [], [], []
            for text in batch.column("text").to_pylist():
                a, b = find_spans(text or "", weights)
                fixed.append([{"kind": KINDS[k], "start": s, "end": e} for k, s, e in a])
                more.append([{"kind": KINDS[k], "start": s, "end": e} for k, s, e in b])
                clean.append(text if text is None or not a and not b else masked(text, a + b))
            kind = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64())]))
            yield pa.RecordBatch.from_arrays([batch.column("row"), pa.array(fixed, kind), pa.array(more, kind), pa.array(clean, pa.string())],
                                             ["row", "fixed", "added", "masked_text"])

    return run


def find_personal_data(docs: DataFrame, text_column: str = "text", weights: np.ndarray | None = None) -> DataFrame:
    """Every row of ``docs`` as the struct ``row`` (without its text), its spans
    ``fixed`` and ``added`` (kind, start, end in characters), and ``masked_text``.

    Null and empty texts have no spans; a null text stays null.
    """
    row = F.struct(*[F.col(f"`{c}`") for c in docs.columns if c != text_column])
    kept = docs.select(row.alias("row"), F.col(text_column).alias("text"))
    spans = "array<struct<kind:string,start:bigint,end:bigint>>"
    return kept.mapInArrow(_scan(default_weights() if weights is None else weights),
                           f"row {kept.schema['row'].dataType.simpleString()}, fixed {spans}, added {spans}, masked_text string")


def run_personal_data(spark: SparkSession, root: str) -> DataFrame:
    """Counts and places of personal data in every document."""
    found = find_personal_data(read_table(spark, root, "documents").select("doc_id", "text"))
    order = F.array(*map(F.lit, KINDS))
    listed = lambda spans: F.array_join(F.transform(
        F.array_sort(F.transform(spans, lambda s: F.struct(F.array_position(order, s["kind"]), s["start"], s["end"], s["kind"].alias("kind")))),
        lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
    count = lambda kind: F.size(F.filter("fixed", lambda s: s["kind"] == kind)).cast("long")
    return found.select(
        "row.doc_id", *[count(k).alias(f"n_{k}") for k in KINDS], F.sha2(listed("fixed"), 256).alias("base_sha256"),
        listed(F.concat("fixed", "added")).alias("spans"), F.size("added").alias("n_added"))
