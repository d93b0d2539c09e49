"""Find personal data in whole texts by patterns and a conditional random field.

Patterns with checks find the usual forms of e-mail and network addresses, card
and phone numbers.  A linear-chain conditional random field over the shapes of
words finds further forms from their context: phone numbers without a country
code, spelt-out e-mail addresses, national ids and bank accounts.  It is
trained from a small labelled table and decoded by Viterbi, many sequences at
a time.

Every kind holds a digit or an at sign, plain or spelt out, so the sequences
are the stretches of text around those; all other text has no labels.
"""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import lru_cache
from importlib import resources

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

#: Kinds of personal data, in the order in which spans are listed.
KINDS = ("email", "ip", "card", "phone", "id")

EMAIL_LOCAL = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
EMAIL_DOMAIN = re.compile(r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
IP = re.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}")
CARD = re.compile(r"[0-9](?:[ -]?[0-9])+")
PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")

Span = tuple[str, int, int]  # kind, start, end (exclusive), in characters


def luhn(digits: str) -> bool:
    """Whether the check digit of a card number is right."""
    double = [2 * int(d) for d in digits[-2::-2]]
    return (sum(map(int, digits[-1::-2])) + sum(d - 9 * (d > 9) for d in double)) % 10 == 0


def _digits(text: str) -> str:
    return re.sub(r"[^0-9]", "", text)


def patterns(text: str) -> list[Span]:
    """Spans found by the patterns: leftmost and not overlapping within a kind, by kind and start."""
    found: list[Span] = []
    done = 0
    at = text.find("@")
    while at >= 0:
        start = at
        while start > done and text[start - 1] in EMAIL_LOCAL:
            start -= 1
        domain = EMAIL_DOMAIN.match(text, at + 1) if start < at else None
        if domain:
            done = domain.end()
            found.append(("email", start, done))
        at = text.find("@", at + 1)
    found += [("ip", *m.span()) for m in IP.finditer(text) if all(len(p.lstrip("0")) <= 3 and int(p) <= 255 for p in m[0].split("."))]
    for m in CARD.finditer(text):
        digits = _digits(m[0])
        if 16 <= len(digits) <= 19 and luhn(digits):
            found.append(("card", *m.span()))
    found += [("phone", *m.span()) for m in PHONE.finditer(text) if 8 <= len(_digits(m[0])) <= 15]
    return found


# The random field

TOKEN = re.compile(r"[0-9]+|[^\W\d_]+|[^\s]")
SEED = re.compile(r"[0-9@]|[(\[{<] ?at ?[)\]}>]|\bat [A-Za-z0-9-]+ dot\b", re.I)
#: Characters around a digit or at sign that belong to its sequence.
REACH = 48


@dataclass(frozen=True)
class Field:
    """A trained field: feature index, weights by feature and label, and label transitions."""

    features: dict[str, int]
    labels: tuple[str, ...]
    weights: np.ndarray  # the last row is for no feature
    moves: np.ndarray  # from label, to label


def _tokens(text: str) -> list[tuple[str, int, int]]:
    return [(m[0], *m.span()) for m in TOKEN.finditer(text)]


def _shape(token: str) -> str:
    if token[0].isdigit():
        return f"d{min(len(token), 9)}"
    if not token[0].isalpha():
        return token
    return "X" * (1 + (len(token) > 1)) if token.isupper() else "x" if token.islower() else "Xx"


def _features(tokens: list[tuple[str, int, int]]) -> list[list[str]]:
    """The shapes of each token and its neighbours, with a mark where white space stands before."""
    edge = ["|", "|"]
    shapes = edge + [("_" if i == 0 or tokens[i - 1][2] < start else "") + _shape(t) for i, (t, start, _) in enumerate(tokens)] + edge
    words = edge + [t.lower() if t.isalpha() else "" for t, *_ in tokens] + edge
    out = []
    for i in range(2, len(tokens) + 2):
        a, b, c, d, e = shapes[i - 2 : i + 3]
        out.append([f"0{c}", f"-{b}", f"+{d}", f"-0{b} {c}", f"0+{c} {d}", f"-0+{b} {c} {d}", f"--{a} {b} {c}", f"++{c} {d} {e}", f"w{words[i]}", f"w-{words[i - 1]}", f"w--{words[i - 2]}", f"w+{words[i + 1]}"])
    return out


def _log_sum(x: np.ndarray, axis: int) -> np.ndarray:
    top = x.max(axis, keepdims=True)
    return (top + np.log(np.exp(x - top).sum(axis, keepdims=True))).squeeze(axis)


def parse_example(line: str) -> tuple[str, list[Span]]:
    """Text and spans of a labelled line, in which ``[kind text]`` marks a span (brackets inside are kept)."""
    text, spans, at = "", [], 0
    for m in re.finditer(r"\[(email|ip|card|phone|id) ((?:[^\[\]]|\[[^\]]*\])*)\]", line):
        text += line[at : m.start()]
        spans.append((m[1], len(text), len(text) + len(m[2])))
        text += m[2]
        at = m.end()
    return text + line[at:], spans


def labelled_examples() -> list[tuple[str, list[Span]]]:
    """The labelled table that comes with the library; its people, numbers and addresses are made up."""
    lines = resources.files(__package__).joinpath("personal_examples.txt").read_text(encoding="utf-8").splitlines()
    return [parse_example(line) for line in lines if line]


def train(examples: Iterable[tuple[str, list[Span]]], rounds: int = 150, rate: float = 0.1, penalty: float = 0.02) -> Field:
    """Fit the field to labelled texts by gradient steps on the penalised log-likelihood."""
    labels = ("O", *(f"{p}-{k}" for k in KINDS for p in "BI"))
    index: dict[str, int] = defaultdict(lambda: len(index))
    rows, truth = [], []
    for text, spans in examples:
        tokens = _tokens(text)
        rows.append([[index[f] for f in fs] for fs in _features(tokens)])
        kind = [next(((k, s == start) for k, s, e in spans if s <= start < e), None) for _, start, _ in tokens]
        truth.append([labels.index(f"{'B' if k[1] else 'I'}-{k[0]}") if k else 0 for k in kind])
    n, steps, s = len(rows), max(map(len, rows)), len(labels)
    active = np.array([[t < len(r) for t in range(steps)] for r in rows])
    wide = len(rows[0][0])
    feats = np.array([r + [[len(index)] * wide] * (steps - len(r)) for r in rows])
    gold = np.array([y + [0] * (steps - len(y)) for y in truth])
    weights, moves = np.zeros((len(index) + 1, s)), np.zeros((s, s))
    state = [np.zeros_like(x) for x in (weights, weights, moves, moves)]
    for r in range(1, rounds + 1):
        scores = weights[feats].sum(2)
        ahead = np.empty((n, steps, s))
        ahead[:, 0] = scores[:, 0]
        for t in range(1, steps):
            step = _log_sum(ahead[:, t - 1, :, None] + moves, 1) + scores[:, t]
            ahead[:, t] = np.where(active[:, t, None], step, ahead[:, t - 1])
        total = _log_sum(ahead[:, -1], 1)
        behind = np.zeros((n, s))
        d_scores, d_moves = np.zeros_like(scores), np.zeros_like(moves)
        for t in range(steps - 1, -1, -1):
            d_scores[:, t] = -np.exp(ahead[:, t] + behind - total[:, None]) * active[:, t, None]
            if t:
                both = ahead[:, t - 1, :, None] + moves + (scores[:, t] + behind)[:, None, :]
                d_moves -= (np.exp(both - total[:, None, None]) * active[:, t, None, None]).sum(0)
                behind = np.where(active[:, t, None], _log_sum(moves + (scores[:, t] + behind)[:, None, :], 2), behind)
        np.add.at(d_scores, (*np.nonzero(active), gold[active]), 1)
        pairs = active[:, 1:]
        np.add.at(d_moves, (gold[:, :-1][pairs], gold[:, 1:][pairs]), 1)
        d_weights = np.zeros_like(weights)
        np.add.at(d_weights, feats[active], d_scores[active][:, None, :])
        for x, d, k in ((weights, d_weights, 0), (moves, d_moves, 2)):  # Adam steps
            d = d - penalty * x
            state[k] = 0.9 * state[k] + 0.1 * d
            state[k + 1] = 0.99 * state[k + 1] + 0.01 * d * d
            x += rate * state[k] / (1 - 0.9**r) / (np.sqrt(state[k + 1] / (1 - 0.99**r)) + 1e-8)
    weights[-1] = 0
    return Field(dict(index), labels, weights, moves)


def viterbi(scores: list[np.ndarray], moves: np.ndarray) -> list[np.ndarray]:
    """The best labels of each sequence; ``scores`` holds one row a token."""
    order = sorted(range(len(scores)), key=lambda i: -len(scores[i]))
    out: list[np.ndarray] = [np.empty(0, np.int64)] * len(scores)
    for at in range(0, len(order), 512):  # sequences of like length, longest first
        part = [scores[i] for i in order[at : at + 512]]
        lengths = np.array([len(x) for x in part])
        steps, s = int(lengths[0]), moves.shape[0]
        came = np.zeros((steps, len(part), s), np.int8)
        best = np.array([x[0] for x in part])
        for t in range(1, steps):
            on = int((lengths > t).sum())
            ways = best[:on, :, None] + moves
            came[t, :on] = ways.argmax(1)
            best[:on] = ways.max(1) + np.array([x[t] for x in part[:on]])
        label = best.argmax(1)
        path = np.zeros((steps, len(part)), np.int64)
        for t in range(steps - 1, -1, -1):
            on = int((lengths > t).sum())
            path[t, :on] = label[:on]
            if t:
                label[:on] = came[t, np.arange(on), label[:on]]
        for k, i in enumerate(order[at : at + 512]):
            out[i] = path[: lengths[k], k]
    return out


def _stretches(text: str) -> Iterator[tuple[int, int]]:
    """The parts of a text near digits and at signs, cut at white space and at line ends."""
    start = end = -1
    for m in SEED.finditer(text):
        if m.start() < end - REACH:  # well inside the present part
            continue
        line = text.rfind("\n", max(0, m.start() - REACH), m.start()) + 1
        a = line or max(0, m.start() - REACH)
        while not line and 0 < a < m.start() and not text[a - 1].isspace():
            a += 1
        stop = text.find("\n", m.end(), m.end() + REACH)
        b = stop if stop >= 0 else min(len(text), m.end() + REACH)
        if a <= end:
            end = max(end, b)
            continue
        if end > start:
            yield start, end
        start, end = a, b
    if end > start:
        yield start, end


def _holds(kind: str, text: str) -> bool:
    """The checks that a labelled span must pass."""
    digits = _digits(text)
    if kind == "email":
        return bool(re.search(r"@|\bat\b", text, re.I)) and bool(re.search(r"\.|\bdot\b", text, re.I))
    if kind == "ip":
        return bool(IP.fullmatch(text)) and all(int(p) <= 255 for p in text.split("."))
    if kind == "card":
        return 16 <= len(digits) <= 19 and luhn(digits)
    return 7 <= len(digits) <= 15 if kind == "phone" else 9 <= len(digits) <= 30


def labelled(texts: list[str], field: Field) -> list[list[Span]]:
    """Spans that the field finds in each text."""
    none, find = len(field.weights) - 1, field.features.get
    parts, scores = [], []
    for k, text in enumerate(texts):
        for a, b in _stretches(text):
            tokens = _tokens(text[a:b])
            if tokens:
                index = np.array([[find(f, none) for f in fs] for fs in _features(tokens)])
                parts.append((k, a, tokens))
                scores.append(field.weights[index].sum(1))
    out: list[list[Span]] = [[] for _ in texts]
    for (k, a, tokens), path in zip(parts, viterbi(scores, field.moves)):
        if not path.any():
            continue
        kind, start, end = "", 0, 0
        for (_, s, e), label in [*zip(tokens, path.tolist()), (("", 0, 0), 0)]:
            name = field.labels[label]
            if kind and name != f"I-{kind}":
                if _holds(kind, texts[k][a + start : a + end]):
                    out[k].append((kind, a + start, a + end))
                kind = ""
            if name != "O":
                start, kind = (start, kind) if kind else (s, name[2:])
                end = e
    return out


@lru_cache(maxsize=1)
def default_field() -> Field:
    return train(labelled_examples())


def find_personal_data(documents: DataFrame, field: Field | None = None) -> DataFrame:
    """``(doc_id, spans)`` of every row; a span has ``kind``, ``start``, ``end`` and ``pattern``.

    ``start`` and ``end`` (exclusive) count characters; ``pattern`` is true for
    spans that the patterns found, false for those of the field, which never
    overlap the former.  Spans are ordered by kind and start.  A null or empty
    text has none.  Repeated rows get the same result, and other columns are
    ignored.
    """
    field = field or default_field()
    kind = pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64()), ("pattern", pa.bool_())])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            spans = []
            for at in range(0, batch.num_rows, 256):
                texts = [t or "" for t in batch.column(1).slice(at, 256).to_pylist()]
                for text, more in zip(texts, labelled(texts, field)):
                    sure = patterns(text) if more or SEED.search(text) else []
                    free = [x for x in more if not any(x[1] < e and s < x[2] for _, s, e in sure)]
                    all_ = [(*x, True) for x in sure] + [(*x, False) for x in free]
                    spans.append([dict(zip(("kind", "start", "end", "pattern"), x)) for x in sorted(all_, key=lambda x: (KINDS.index(x[0]), x[1]))])
            yield pa.RecordBatch.from_arrays([batch.column(0).cast(pa.int64()), pa.array(spans, pa.list_(kind))], names=["doc_id", "spans"])

    return documents.select("doc_id", "text").mapInArrow(run, "doc_id long, spans array<struct<kind: string, start: long, end: long, pattern: boolean>>")
