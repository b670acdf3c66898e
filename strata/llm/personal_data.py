"""Personal data in texts: patterns, and a skip-chain conditional random field on top.

Patterns find clear e-mail addresses, IP addresses, card and phone numbers.
They miss numbers that run into each other, are written in another form, or
account names that come back without their host.  Such doubtful mentions join
the clear ones as nodes of a small random field per document: neighbours are
linked in a chain, and mentions that repeat or resemble each other, however
far apart, are linked by skip edges that favour equal labels.  Loopy message
passing then decides on the doubtful ones; the clear ones stay as they are.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from strata.llm.batches import packed

KINDS = ["email", "ip", "card", "phone"]
LABELS = ["none", *KINDS]
SAMPLE = 20_000  # different texts with digits or @ that the field is fitted on, at most

HOST = re.compile(r"@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
LOCAL = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
IP = re.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}")
CARD = re.compile(r"[0-9](?:[ -]?[0-9])++")
PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
# numbers in the usual groups of a phone or a card, whatever stands beside them
DOUBTFUL = re.compile(r"(?<![0-9+.])(?:\+?[0-9]{1,3}[ .-])?(?:\([0-9]{3}\)[ .-]?|[0-9]{3}[ .-])[0-9]{3}[ .-][0-9]{4}(?![0-9])"
                      r"|\+[0-9]{1,3}[ .-](?:\([0-9]{3}\)[ .-]?|[0-9]{3}[ .-])[0-9]{3}[ .-][0-9]{4}(?![0-9])"
                      r"|(?<![0-9.])[0-9]{4}(?:[ -]?[0-9]{4}){3}[0-9]{0,3}(?![0-9])"
                      r"|(?<![0-9])[0-9]{1,3}(?:\.[0-9]{1,3}){3}(?![0-9])")
JOINT = re.compile(r"[ ().-]{1,2}")  # may stand between the digits of one number

Span = tuple[int, int, int]  # start, end, label


def luhn(digits: str) -> bool:
    doubled = (int(d) * 2 for d in digits[-2::-2])
    return (sum(map(int, digits[-1::-2])) + sum(d - 9 * (d > 9) for d in doubled)) % 10 == 0


def only_digits(text: str) -> str:
    return "".join(c for c in text if "0" <= c <= "9")


def emails(text: str) -> Iterator[tuple[int, int]]:
    """Found from each @, so that long words without one cost nothing."""
    end, at = 0, text.find("@")
    while at >= 0:
        start = at
        while start > end and text[start - 1] in LOCAL:
            start -= 1
        host = HOST.match(text, at) if start < at else None
        if host:
            end = host.end()
            yield start, end
        at = text.find("@", max(end, at + 1))


def clear_spans(text: str) -> list[Span]:
    """What the patterns accept, by kind and place."""
    found = [(a, b, 1) for a, b in emails(text)]
    small = lambda part: len(part.lstrip("0")) <= 3 and int(part.lstrip("0") or 0) <= 255
    found += [(m.start(), m.end(), 2) for m in IP.finditer(text) if all(map(small, m.group().split(".")))]
    for m in CARD.finditer(text):
        if m.end() - m.start() >= 16 and 16 <= len(d := only_digits(m.group())) <= 19 and luhn(d):
            found.append((m.start(), m.end(), 3))
    found += [(m.start(), m.end(), 4) for m in PHONE.finditer(text) if 8 <= len(only_digits(m.group())) <= 15] if "+" in text else []
    return found


def repeats(text: str, numbers: set[str]) -> Iterator[tuple[int, int]]:
    """Where numbers with one of these likenesses stand, however their digits are grouped."""
    groups = [m.span() for m in re.finditer(r"[0-9]+", text)] if numbers else []
    for i, (start, end) in enumerate(groups):
        digits = ""
        for a, b in groups[i:i + 8]:
            if b - a > 19 or len(digits) > 19 or (digits and not JOINT.fullmatch(text, end, a)):
                break
            digits, end = digits + text[a:b], b
            if len(digits) >= 8 and digits[-10:] in numbers:
                yield start, end
                break


def doubtful_spans(text: str, clear: list[Span]) -> list[tuple[int, int]]:
    """Mentions outside the clear spans that may be personal data too."""
    found = [m.span() for m in DOUBTFUL.finditer(text)]
    found += repeats(text, {likeness(text[a:b]) for a, b, kind in clear if kind > 2})
    for name in {text[a:b].partition("@")[0] for a, b, kind in clear if kind == 1}:
        if len(name) >= 5 and not name.isalpha():
            found += [m.span() for m in re.finditer(rf"(?<![\w.@]){re.escape(name)}(?![\w@])", text)]
    taken = sorted((a, b) for a, b, _ in clear)
    free, end, k = [], 0, 0
    for a, b in sorted(set(found), key=lambda s: (s[0], -s[1])):
        while k < len(taken) and taken[k][1] <= a:
            k += 1
        if a >= end and (k == len(taken) or taken[k][0] >= b):
            free.append((a, b))
            end = b
    return free


def describe(mention: str) -> np.ndarray:
    """Features of a mention by itself."""
    digits = only_digits(mention)
    n = len(digits)
    return np.array([1, "@" in mention, any(c.isalpha() for c in mention), mention.count(".") == 3 and n <= 12, n >= 16 and luhn(digits),
                     n >= 16 and not luhn(digits), 8 <= n <= 15, "(" in mention or mention.count("-") + mention.count(" ") > 1], float)


def likeness(mention: str) -> str:
    """Mentions with an equal likeness are linked: the last ten digits of a number, or the account name."""
    digits = only_digits(mention)
    return digits[-10:] if len(digits) >= 8 else mention.partition("@")[0].lower()


@dataclass
class Field:
    """Weights of the random field: features by label, neighbours, and repeated mentions."""

    unary: np.ndarray
    chain: np.ndarray
    skip: float = 8.0  # outweighs what two neighbours and the form of a mention say

    def labels(self, mentions: list[str], known: list[int]) -> np.ndarray:
        """The label of each mention; ``known`` has those that are clear, 0 for the doubtful ones."""
        n = len(mentions)
        local = np.array([describe(m) for m in mentions]) @ self.unary
        for i, label in enumerate(known):
            if label:
                local[i] = -50
                local[i, label] = 50
        last: dict[str, int] = {}
        edges = [(i, i + 1, False) for i in range(n - 1)]
        for i, like in enumerate(map(likeness, mentions)):
            if like in last:
                edges.append((last[like], i, True))
            last[like] = i
        return propagate(local, edges, self.chain, self.skip * np.eye(len(LABELS))).argmax(1)


def propagate(local: np.ndarray, edges: list[tuple[int, int, bool]], chain: np.ndarray, skip: np.ndarray, passes: int = 12) -> np.ndarray:
    """Loopy sum-product in log space; the marginal scores of each node."""
    if not edges:
        return local
    ends, kinds = np.array([(a, b) for a, b, _ in edges]), np.array([s for _, _, s in edges])
    pair = np.where(kinds[:, None, None], skip, chain)
    source, target = np.concatenate([ends[:, 0], ends[:, 1]]), np.concatenate([ends[:, 1], ends[:, 0]])
    pair = np.concatenate([pair, pair.transpose(0, 2, 1)])
    back = np.roll(np.arange(len(source)), len(ends))
    sent = np.zeros((len(source), local.shape[1]))
    for _ in range(passes):
        belief = local.copy()
        np.add.at(belief, target, sent)
        fresh = np.logaddexp.reduce((belief[source] - sent[back])[:, :, None] + pair, axis=1)
        fresh -= fresh.max(1, keepdims=True)
        moved, sent = np.abs(fresh - sent).max(), (sent + fresh) / 2
        if moved < 1e-3:
            break
    belief = local.copy()
    np.add.at(belief, target, sent)
    return belief


def fit(docs: DataFrame) -> Field:
    """Learn the field from clear spans, and as counter-examples from other numbers, of a bounded sample."""
    # hashes are drawn first, so that only texts of the sample are moved, each once however often it is repeated
    known = docs.where(F.col("text").rlike("[0-9@]")).select("text", F.xxhash64("text").alias("h"))
    last = known.select("h").distinct().orderBy("h").limit(SAMPLE).agg(F.max("h")).first()[0]
    rows = known.where(F.col("h") <= F.lit(last).cast("long")).dropDuplicates(["h"]).select("text")
    schema = pa.schema([("label", pa.int32()), ("before", pa.int32()), ("features", pa.list_(pa.float64()))])

    def examples(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def found():
            for batch in batches:
                for text in batch["text"].to_pylist():
                    clear = clear_spans(text)
                    own = sorted([*clear, *((*m.span(), 0) for m in re.finditer(r"(?<![\w.+(-])[0-9]+(?![\w.-])", text)
                                            if not any(a < m.end() and m.start() < b for a, b, _ in clear)
                                            and not luhn(m.group()[:20]))][:1000])
                    before = 0
                    for a, b, label in own:
                        yield label, before, describe(text[a:b])
                        before = label
        yield from packed(found(), schema)

    counts = (rows.repartition(8).mapInArrow(examples, "label int, before int, features array<double>")
              .groupBy("label", "before", "features").count().collect())
    k = len(LABELS)
    follows = np.ones((k, k))
    x = np.array([r["features"] for r in counts] or np.zeros((0, len(describe("0")))))
    y, n = np.array([r["label"] for r in counts], int), np.array([r["count"] for r in counts], float)
    for r in counts:
        follows[r["before"], r["label"]] += r["count"]
    chain = np.log(follows / follows.sum(0) / (follows.sum(1, keepdims=True) / follows.sum()))
    return Field(_softmax_regression(x, y, n), np.clip(chain, -1, 1))


def _softmax_regression(x: np.ndarray, y: np.ndarray, n: np.ndarray, steps: int = 3000) -> np.ndarray:
    weights = np.zeros((x.shape[1], len(LABELS)))
    if not len(x):
        weights[0, 0] = 1.0
        return weights
    n = np.sqrt(n)  # frequent shapes shall not drown rare ones
    truth = np.eye(len(LABELS))[y]
    for _ in range(steps):
        score = x @ weights
        p = np.exp(score - score.max(1, keepdims=True))
        p /= p.sum(1, keepdims=True)
        weights += 0.5 * ((x.T @ ((truth - p) * n[:, None])) / n.sum() - 1e-4 * weights)
    return weights


def find_personal_data(docs: DataFrame) -> DataFrame:
    """(doc_id, base, spans) of every document: lists of (kind, start, end) in code points, end exclusive.

    ``base`` has the patterns' spans, ``spans`` these and what the field adds,
    both by kind in the order e-mail, IP, card, phone, then by start.  Null
    and empty texts have none.  Repeated rows are searched each by itself.
    """
    shared = docs.sparkSession.sparkContext.broadcast(fit(docs))
    kind = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64())]))
    schema = pa.schema([("doc_id", pa.int64()), ("base", kind), ("spans", kind)])
    told = lambda spans: [{"kind": LABELS[k], "start": a, "end": b} for k, a, b in sorted((k, a, b) for a, b, k in spans)]

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = shared.value

        def rows():
            for batch in batches:
                for doc_id, text in zip(batch["doc_id"].to_pylist(), batch["text"].to_pylist()):
                    clear = clear_spans(text or "")
                    doubtful = doubtful_spans(text or "", clear)
                    added = []
                    if doubtful:
                        nodes = sorted([*clear, *((a, b, 0) for a, b in doubtful)])
                        labels = own.labels([text[a:b] for a, b, _ in nodes], [k for _, _, k in nodes])
                        added = [(a, b, int(label)) for (a, b, k), label in zip(nodes, labels) if not k and label]
                    yield doc_id, told(clear), told([*clear, *added])
        yield from packed(rows(), schema)

    spans = "array<struct<kind:string,start:long,end:long>>"
    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(search, f"doc_id long, base {spans}, spans {spans}")
