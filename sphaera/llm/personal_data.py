"""Personal data in texts: fixed patterns, extended by a skip-chain conditional random field.

Patterns find e-mail addresses, IP addresses, payment cards and phone numbers
that pass their checks. The random field then labels every token that holds a
digit or an at sign. Neighbouring tokens share a potential, and so do distant
tokens that repeat or resemble each other, so a value found once is found
throughout its document. Loopy message passing gives each token's label.

Tokens that have a pattern's form but fail its check are unlabelled when the
field is trained, neither positive nor negative, so it judges them by form,
context and repetition.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

KINDS = ("email", "ip", "card", "phone")
#: Most digits of a value made of several tokens; addresses are always one token.
LONGEST = (0, 0, 19, 15)
#: Documents that the random field is trained on at most: those with the smallest hashed ids.
FIT_DOCUMENTS = 20_000
_ANY = re.compile(r"[0-9@]")
_DOMAIN = re.compile(r"[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)+")
_LOCAL = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
_DOTTED = re.compile(r"[0-9]++(?:\.[0-9]++)*+")
_PART = re.compile(r"[0-9]+")
_CARD = re.compile(r"[0-9](?:[\x20-]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")
_TOKEN = re.compile(r"[^\x20\x09-\x0D]*[0-9@][^\x20\x09-\x0D]*")
_EDGE = "\"'.,;:!?*#$%&|<>[]{}"
_DIGIT = re.compile(r"[0-9]")
Span = tuple[int, int, int]


def passes_luhn(digits: str) -> bool:
    total = sum(int(d) for d in digits[-1::-2])
    return (total + sum(sum(divmod(2 * int(d), 10)) for d in digits[-2::-2])) % 10 == 0


def _emails(text: str) -> Iterator[tuple[int, int]]:
    end, at = 0, text.find("@")
    while at >= 0:
        start = at
        while start > end and text[start - 1] in _LOCAL:
            start -= 1
        domain = _DOMAIN.match(text, at + 1) if start < at else None
        if domain:
            end = domain.end()
            yield start, end
        at = text.find("@", max(at + 1, end))


def pattern_spans(text: str) -> tuple[list[Span], list[Span]]:
    """(kind, start, end) of the matches that pass their checks, and of those that fail.

    Matches are leftmost and non-overlapping for each kind, in code points:
    addresses with a dotted domain; four dotted numbers of at most 255; 13 to 19
    digits, singly spaced or hyphenated, with a right Luhn digit; a plus sign and
    9 to 15 digits. Time is linear in the text, whatever it holds.
    """
    found: list[Span] = [(0, a, b) for a, b in _emails(text)]
    failed: list[Span] = []
    for run in _DOTTED.finditer(text):
        if run[0].count(".") >= 3:
            parts = [(m.start(), m.end()) for m in _PART.finditer(text, run.start(), run.end())]
            for i in range(0, len(parts) - 3, 4):
                sound = all(b - a < 4 or text[a:b].lstrip("0") == "" or len(text[a:b].lstrip("0")) < 4 for a, b in parts[i : i + 4])
                sound = sound and all(int(text[a:b].lstrip("0") or 0) <= 255 for a, b in parts[i : i + 4])
                (found if sound else failed).append((1, parts[i][0], parts[i + 3][1]))
    for m in _CARD.finditer(text):
        digits = m[0].replace(" ", "").replace("-", "")
        if 13 <= len(digits) <= 19:
            (found if passes_luhn(digits) else failed).append((2, m.start(), m.end()))
    for m in _PHONE.finditer(text):
        n = len(_DIGIT.findall(m[0]))
        (found if 9 <= n <= 15 else failed).append((3, m.start(), m.end()))
    return sorted(found), failed


def written(spans: list[Span]) -> str:
    """Spans as ``kind:start:end``, comma-joined."""
    return ",".join(f"{KINDS[k]}:{a}:{b}" for k, a, b in spans)


@dataclass
class Tokens:
    """Tokens of several texts as a graph: features, spans, and weighted edges between tokens."""

    text: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    digits: np.ndarray
    features: np.ndarray
    chain: np.ndarray
    skip: np.ndarray


def _features(token: str) -> list[float]:
    n = len(_DIGIT.findall(token))
    dots, dashes = token.count("."), token.count("-")
    letters = any(c.isalpha() for c in token)
    at = token.find("@")
    return [
        1.0, at > 0, at > 0 and "." in token[at:], letters and at < 0, dots == 3 and n >= 4, dots > 0 and dots != 3, token[:1] == "+",
        token[:1] == "(", dashes > 0, n <= 2, 3 <= n <= 4, 5 <= n <= 8, 9 <= n <= 12, 13 <= n <= 19, n > 19,
    ]


def read_tokens(texts: list[str]) -> Tokens:
    """Tokens with a digit or at sign. A token is chained to the next when one space lies between, and
    linked by skip edges to the last earlier token of its text with the same digits and letters, and with the same form."""
    rows, features, chain, skip = [], [], [], []
    for t, text in enumerate(texts):
        last: dict[str, int] = {}
        for m in _TOKEN.finditer(text) if _ANY.search(text) else ():
            token = m[0].strip(_EDGE)
            if not token:
                continue
            i = len(rows)
            start = m.start() + m[0].index(token)
            if rows and rows[-1][0] == t and start - rows[-1][2] == 1:
                chain.append((i - 1, i))
            same = "".join(c for c in token if c.isalnum()).lower()
            form = "~" + re.sub(r"[^\W\d_]+", "a", re.sub(r"[0-9]", "9", token))
            for key in (same, form):
                if key in last:
                    skip.append((last[key], i))
                last[key] = i
            rows.append((t, start, start + len(token), len(_DIGIT.findall(token))))
            features.append(_features(token))
    table = np.array(rows, dtype=np.int64).reshape(-1, 4)
    edges = lambda e: np.array(e, dtype=np.int64).reshape(-1, 2)
    return Tokens(*table.T, np.array(features, dtype=float).reshape(len(rows), len(_features(""))), edges(chain), edges(skip))


@dataclass(frozen=True)
class Field:
    """Potentials of the random field over the labels none, then ``KINDS``."""

    unary: np.ndarray
    chain: np.ndarray
    skip: np.ndarray

    def marginals(self, tokens: Tokens, rounds: int = 12) -> np.ndarray:
        """Label probabilities of every token by loopy message passing."""
        own = tokens.features @ self.unary
        edges = np.concatenate((tokens.chain, tokens.skip))
        if not len(edges):
            return _softmax(own)
        n = len(edges)
        pair = np.concatenate((np.repeat(self.chain[None], len(tokens.chain), 0), np.repeat(self.skip[None], len(tokens.skip), 0)))
        pair = np.concatenate((pair, pair.transpose(0, 2, 1)))
        source, target = np.concatenate((edges, edges[:, ::-1])).T
        back = np.concatenate((np.arange(n, 2 * n), np.arange(n)))
        messages = np.zeros((2 * n, own.shape[1]))
        for _ in range(rounds):
            belief = own.copy()
            np.add.at(belief, target, messages)
            sent = (belief[source] - messages[back])[:, :, None] + pair
            top = sent.max(axis=1, keepdims=True)
            sent = (top + np.log(np.exp(sent - top).sum(axis=1, keepdims=True)))[:, 0]
            messages = 0.5 * messages + 0.5 * (sent - sent.max(axis=1, keepdims=True))
        belief = own.copy()
        np.add.at(belief, target, messages)
        return _softmax(belief)


def _softmax(x: np.ndarray) -> np.ndarray:
    x = np.exp(x - x.max(axis=1, keepdims=True)) if len(x) else x
    return x / x.sum(axis=1, keepdims=True)


def token_labels(tokens: Tokens, spans: list[tuple[list[Span], list[Span]]]) -> np.ndarray:
    """0 for none, 1 + kind inside a match, -1 where only a failed match covers the token."""
    labels = np.zeros(len(tokens.text), dtype=np.int64)
    by_text: dict[int, list[int]] = {}
    for i, t in enumerate(tokens.text.tolist()):
        by_text.setdefault(t, []).append(i)
    for t, rows in by_text.items():
        starts = tokens.starts[rows]
        for failed, group in ((True, spans[t][1]), (False, spans[t][0])):
            for k, a, b in group:
                for j in range(np.searchsorted(starts, a), np.searchsorted(starts, b)):
                    labels[rows[j]] = -1 if failed else k + 1
    return labels


def train_field(tokens: Tokens, labels: np.ndarray, steps: int = 400, rate: float = 0.5, decay: float = 1e-3) -> Field:
    """Potentials of highest pseudo-likelihood: each token's label given those of the tokens it is linked with."""
    n = len(KINDS) + 1
    known = labels >= 0
    one_hot = np.zeros((len(labels), n))
    one_hot[known, labels[known]] = 1
    unary, chain, skip = np.zeros((tokens.features.shape[1], n)), np.zeros((n, n)), np.zeros((n, n))
    velocity = [0.0, 0.0, 0.0]
    for _ in range(steps if known.any() else 0):
        scores = tokens.features @ unary
        for edges, pair in ((tokens.chain, chain), (tokens.skip, skip)):
            np.add.at(scores, edges[:, 1], one_hot[edges[:, 0]] @ pair)
            np.add.at(scores, edges[:, 0], one_hot[edges[:, 1]] @ pair.T)
        error = np.where(known[:, None], one_hot - _softmax(scores), 0.0) / known.sum()
        slopes = [tokens.features.T @ error]
        for edges in (tokens.chain, tokens.skip):
            slopes.append(one_hot[edges[:, 0]].T @ error[edges[:, 1]] + error[edges[:, 0]].T @ one_hot[edges[:, 1]])
        for i, w in enumerate((unary, chain, skip)):
            velocity[i] = 0.9 * velocity[i] + slopes[i] - decay * w
            w += rate * velocity[i]
    return Field(unary, chain, (skip + skip.T) / 2)


def added_spans(field: Field, tokens: Tokens, spans: list[tuple[list[Span], list[Span]]], certainty: float) -> list[list[Span]]:
    """Spans that the field finds outside the pattern matches of each text; touching tokens of a phone or card join."""
    out: list[list[Span]] = [[] for _ in spans]
    if not len(tokens.text):
        return out
    probability = field.marginals(tokens)
    label = probability.argmax(axis=1)
    sure = (label > 0) & (probability.max(axis=1) >= certainty)
    covered = token_labels(tokens, [(found, []) for found, _ in spans]) > 0
    joined = set(map(tuple, tokens.chain.tolist()))
    last, length = -2, 0
    for i in np.flatnonzero(sure & ~covered).tolist():
        found, kind = out[tokens.text[i]], int(label[i]) - 1
        digits = int(tokens.digits[i])
        if last == i - 1 and (last, i) in joined and found[-1][0] == kind and length + digits <= LONGEST[kind]:
            found[-1] = (kind, found[-1][1], int(tokens.ends[i]))
            length += digits
        else:
            found.append((kind, int(tokens.starts[i]), int(tokens.ends[i])))
            length = digits
        last = i
    return out


def fit_field(docs: DataFrame, fit_documents: int = FIT_DOCUMENTS) -> Field:
    """A field trained, in one task, on the pattern matches of at most ``fit_documents`` documents."""
    order = F.xxhash64("doc_id")
    last = docs.select(order.alias("h")).orderBy("h").limit(fit_documents).agg(F.max("h")).first()[0]
    sample = docs.where(order <= F.lit(last)).limit(fit_documents).where(F.col("text").rlike("[0-9@]")).select("text")

    def train(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        texts = [t for frame in frames for t in frame["text"]]
        tokens = read_tokens(texts)
        field = train_field(tokens, token_labels(tokens, [pattern_spans(t) for t in texts]))
        yield pd.DataFrame({"unary": [field.unary.ravel()], "chain": [field.chain.ravel()], "skip": [field.skip.ravel()]})

    row = sample.repartition(1).mapInPandas(train, "unary array<double>, chain array<double>, skip array<double>").first()
    n = len(KINDS) + 1
    if row is None:
        return Field(np.zeros((len(_features("0")), n)), np.zeros((n, n)), np.zeros((n, n)))
    return Field(*(np.array(row[name]).reshape(-1, n) for name in ("unary", "chain", "skip")))


def find_personal_data(docs: DataFrame, certainty: float = 0.8, fit_documents: int = FIT_DOCUMENTS) -> DataFrame:
    """Personal data in every whole text.

    ``docs`` has ``doc_id`` and ``text``; other columns are ignored. Returns one
    row per input row: ``doc_id``, the number of pattern matches of each kind
    (``n_email``, ``n_ip``, ``n_card``, ``n_phone``), ``base_sha256`` (hex digest of
    these matches written as kind:start:end) and ``spans`` (the matches and those
    that the random field adds with at least ``certainty``, written alike). Spans
    are in code points, ends exclusive, ordered by kind, then start. Null texts
    count as empty; repeated rows get equal results.
    """
    field = fit_field(docs, fit_documents)

    def run(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            texts = [t or "" for t in frame["text"]]
            spans = [pattern_spans(t) if _ANY.search(t) else ([], []) for t in texts]
            added = added_spans(field, read_tokens(texts), spans, certainty)
            base = [found for found, _ in spans]
            yield pd.DataFrame(
                {"doc_id": frame["doc_id"]}
                | {f"n_{kind}": [sum(s[0] == k for s in found) for found in base] for k, kind in enumerate(KINDS)}
                | {
                    "base_sha256": [hashlib.sha256(written(found).encode()).hexdigest() for found in base],
                    "spans": [written(sorted(found + more)) for found, more in zip(base, added)],
                }
            )

    counts = ", ".join(f"n_{kind} long" for kind in KINDS)
    id_type = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInPandas(run, f"doc_id {id_type}, {counts}, base_sha256 string, spans string")
