"""Find e-mail addresses, IP addresses, card numbers and phone numbers in texts.

Fixed patterns find the plain forms. A linear-chain conditional random field over word shapes
adds forms they miss, such as phone numbers without a country code or spelled-out addresses. It is
trained in numpy from a small labelled table and decoded by Viterbi, many passages at a time. Only
passages around a digit, an "@" or a spelled-out address are decoded: every label but "outside" is
ruled out elsewhere, so decoding the whole text would give the same spans.
"""

from __future__ import annotations

import random
import re
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

KINDS = ("email", "ip", "card", "phone")
LABELS = ("O", *(f"{edge}-{kind}" for kind in KINDS for edge in "BI"))
LOCAL_PART = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
DOMAIN = re.compile(r"@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+")
# A match never starts inside a row of digits: what follows the row is the same from every start.
IP = re.compile(r"(?<![0-9])[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)")
CARD = re.compile(r"[0-9]([\x20-]?[0-9])+")
PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")
CARRIER = re.compile(r"[0-9@]|[\[(]at[\])]|(?<=\w\s)at\s+[\w-]+\s+dot\s+\w", re.I)
TOKEN = re.compile(r"[^\W\d_]+|[0-9]+|\s+|.", re.S)
CUES = frozenset("at dot com org net tel phone call fax mobile card visa ip host server version page isbn order id".split())
REACH = 40  # characters decoded on either side of a carrier
PASSAGES_AT_ONCE = 2_000
MOST_TOKENS = 500  # decoded as one piece; longer passages are decoded in overlapping windows
OVERLAP = 100
BLURRED = 8  # tokens at a window's cut edge whose labels lack context

Span = tuple[int, int, str]


def luhn(digits: str) -> bool:
    """The check-digit rule of card numbers."""
    values = [int(d) for d in reversed(digits)]
    return (sum(values[::2]) + sum(sum(divmod(2 * v, 10)) for v in values[1::2])) % 10 == 0


def only_digits(text: str) -> str:
    return "".join(c for c in text if "0" <= c <= "9")


def emails(text: str) -> list[Span]:
    """Leftmost addresses; each "@" is looked at once, so long runs of letters cost nothing more."""
    found, done, at = [], 0, text.find("@")
    while at >= 0:
        begin = at
        while begin > done and text[begin - 1] in LOCAL_PART:
            begin -= 1
        rest = DOMAIN.match(text, at) if begin < at else None
        if rest:
            found.append((begin, rest.end(), "email"))
            done = rest.end()
        at = text.find("@", max(at + 1, done))
    return found


def is_address(text: str) -> bool:
    """Whether no number of a dotted address is above 255, however many zeros it begins with."""
    numbers = [part.lstrip("0") for part in text.split(".")]
    return all(len(n) < 4 and int(n or 0) <= 255 for n in numbers)


def pattern_spans(text: str) -> list[Span]:
    """Spans of the fixed patterns by start, then kind; matches that fail their check are dropped."""
    found = emails(text)
    found += [(*m.span(), "ip") for m in IP.finditer(text) if is_address(m.group())]
    for m in CARD.finditer(text):
        digits = only_digits(m.group())
        if 12 <= len(digits) <= 19 and luhn(digits):
            found.append((*m.span(), "card"))
    found += [(*m.span(), "phone") for m in PHONE.finditer(text) if 9 <= len(only_digits(m.group())) <= 15]
    return sorted(found, key=lambda s: (s[0], KINDS.index(s[2])))


def shape(token: str) -> str:
    """What the model sees of a token: cue words as they are, else kind and length."""
    low = token.lower()
    if low in CUES:
        return low
    if token.isspace():
        return "_" if "\n" not in token else "/"
    if token[0].isdigit() and token.isascii():
        return f"9{min(len(token), 20)}" + "b" * (len(token) <= 3 and int(token) <= 255)
    return f"x{min(len(token), 3)}" if token.isalpha() else token if token.isascii() else "?"


def token_features(shapes: list[str]) -> list[list[str]]:
    """Feature names of each token: its shape and those of the four tokens on either side."""
    padded = ["^"] * 4 + shapes + ["$"] * 4
    out = []
    for i in range(4, len(padded) - 4):
        own = [f"{k}{padded[i + k]}" for k in range(-4, 5)]
        out.append([*own, f"a{padded[i - 1]} {padded[i]} {padded[i + 1]}", f"b{padded[i]} {padded[i + 1]} {padded[i + 2]}", f"c{padded[i - 2]} {padded[i - 1]} {padded[i]}"])
    return out


class Tagger:
    """A linear-chain conditional random field over token shapes."""

    def __init__(self, names: dict[str, int], emit: np.ndarray, move: np.ndarray):
        self.names, self.emit, self.move = names, emit, move

    def scores(self, passages: list[list[str]]) -> tuple[np.ndarray, np.ndarray]:
        """Emission scores (passage, token, label), padded, and the length of each passage."""
        ids = [[[self.names.get(f, -1) for f in fs] for fs in token_features(p)] for p in passages]
        lengths = np.array([len(p) for p in ids])
        table = np.full((len(ids), lengths.max(), 12), -1)
        for i, p in enumerate(ids):
            table[i, : len(p)] = p
        return self.emit[table].sum(axis=2), lengths  # the last row of emit is zero

    def decode(self, passages: list[list[str]]) -> list[np.ndarray]:
        """Best label numbers of each passage, by Viterbi over all passages side by side."""
        scores, lengths = self.scores(passages)
        best, back = scores[:, 0] + self.move[-1], np.zeros(scores.shape, np.int8)
        for t in range(1, scores.shape[1]):
            ways = best[:, :, None] + self.move[:-1]
            back[:, t] = ways.argmax(axis=1)
            best = np.where((t < lengths)[:, None], ways.max(axis=1) + scores[:, t], best)
        labels = np.zeros(scores.shape[:2], np.int64)
        labels[np.arange(len(lengths)), lengths - 1] = best.argmax(axis=1)
        for t in range(scores.shape[1] - 1, 0, -1):
            inside = np.flatnonzero(t < lengths)
            labels[inside, t - 1] = back[inside, t, labels[inside, t]]
        return [row[:n] for row, n in zip(labels, lengths)]


def log_sum(x: np.ndarray, axis: int) -> np.ndarray:
    top = x.max(axis=axis, keepdims=True)
    return np.log(np.exp(x - top).sum(axis=axis)) + top.squeeze(axis)


def train_tagger(rows: list[tuple[str, list[Span]]], steps: int = 60, rate: float = 0.15, ridge: float = 1e-3) -> Tagger:
    """Fit the field to labelled texts by gradient steps on the conditional likelihood."""
    texts, gold = [], []
    for text, spans in rows:
        tokens = [m.span() for m in TOKEN.finditer(text)]
        labels = [0] * len(tokens)
        for begin, end, kind in spans:
            inside = [i for i, (a, b) in enumerate(tokens) if a >= begin and b <= end]
            for k, i in enumerate(inside):
                labels[i] = LABELS.index(f"{'I' if k else 'B'}-{kind}")
        texts.append([shape(text[a:b]) for a, b in tokens])
        gold.append(labels)
    names: dict[str, int] = {}
    for shapes in texts:
        for fs in token_features(shapes):
            for f in fs:
                names.setdefault(f, len(names))
    n, size = len(LABELS), max(map(len, texts))
    tagger = Tagger(names, np.zeros((len(names) + 1, n)), np.zeros((n + 1, n)))
    table = np.full((len(texts), size, 12), len(names))
    truth, mask = np.zeros((len(texts), size), np.int64), np.zeros((len(texts), size), bool)
    for i, (shapes, labels) in enumerate(zip(texts, gold)):
        table[i, : len(shapes)] = [[names[f] for f in fs] for fs in token_features(shapes)]
        truth[i, : len(shapes)], mask[i, : len(shapes)] = labels, True
    onehot = np.eye(n)[truth] * mask[..., None]
    paths = np.einsum("btx,bty->xy", onehot[:, :-1], onehot[:, 1:])
    moments = [[np.zeros_like(p), np.zeros_like(p)] for p in (tagger.emit, tagger.move)]
    flat = table[mask]
    for step in range(1, steps + 1):
        scores, move = tagger.emit[table].sum(axis=2), tagger.move
        ahead, behind = np.zeros_like(scores), np.zeros_like(scores)
        ahead[:, 0] = scores[:, 0] + move[-1]
        for t in range(1, size):
            grown = log_sum(ahead[:, t - 1, :, None] + move[:-1], 1) + scores[:, t]
            ahead[:, t] = np.where(mask[:, t, None], grown, ahead[:, t - 1])
        for t in range(size - 2, -1, -1):
            grown = log_sum(move[:-1] + (scores[:, t + 1] + behind[:, t + 1])[:, None, :], 2)
            behind[:, t] = np.where(mask[:, t + 1, None], grown, 0)
        whole = log_sum(ahead[:, -1], 1)
        chance = np.exp(ahead + behind - whole[:, None, None]) * mask[..., None]
        pairs = ahead[:, :-1, :, None] + move[:-1] + (scores + behind)[:, 1:, None, :] - whole[:, None, None, None]
        expected = (np.exp(np.minimum(pairs, 0)) * mask[:, 1:, None, None]).sum(axis=(0, 1))
        wrong = (onehot - chance)[mask]
        up = np.stack([np.bincount(flat.ravel(), np.repeat(wrong[:, k], 12), len(names) + 1) for k in range(n)], axis=1)
        turn = np.vstack([paths - expected, (onehot[:, 0] - chance[:, 0]).sum(axis=0)])
        for p, g, (m, v) in zip((tagger.emit, tagger.move), (up, turn), moments):
            g = g / len(texts) - ridge * p
            m += 0.1 * (g - m)
            v += 0.02 * (g * g - v)
            p += rate * (m / (1 - 0.9**step)) / (np.sqrt(v / (1 - 0.98**step)) + 1e-8)
        tagger.emit[-1] = 0
    return tagger


def example_rows(n: int = 500, seed: int = 5) -> list[tuple[str, list[Span]]]:
    """A small labelled table of made-up sentences with personal data and with harmless numbers."""
    r = random.Random(seed)
    d = lambda k: "".join(r.choice("0123456789") for _ in range(k))
    w = lambda: "".join(r.choice("aeioubdlmnrst") for _ in range(r.randint(2, 9)))
    byte = lambda: str(r.randint(0, 255))
    private = {
        "email": [lambda: f"{w()}.{d(2)}@{w()}.{w()}.com", lambda: f"{w()}@{w()}.org", lambda: f"{w()} [at] {w()} [dot] com", lambda: f"{w()}(at){w()}(dot)org", lambda: f"{w()} @ {w()} . com", lambda: f"{w()}{d(2)} at {w()} dot com", lambda: f"{w()} at {w()} dot {r.choice(['com', 'org', 'net'])}"],
        "ip": [lambda: ".".join(byte() for _ in range(4))],
        "card": [lambda: d(16), lambda: " ".join(d(4) for _ in range(4)), lambda: "-".join(d(4) for _ in range(4)), lambda: f"{d(4)} {d(6)} {d(5)}"],
        "phone": [lambda: f"({d(3)}) {d(3)}-{d(4)}", lambda: f"{d(3)}-{d(3)}-{d(4)}", lambda: f"+{d(1)} ({d(3)}) {d(3)}-{d(4)}", lambda: f"+{d(2)} {d(2)} {d(4)} {d(4)}", lambda: f"{d(3)}.{d(3)}.{d(4)}", lambda: f"1-{d(3)}-{d(3)}-{d(4)}"],
    }
    harmless = [
        lambda: str(r.randint(1200, 2100)), lambda: f"version {d(1)}.{d(1)}", lambda: f"{d(1)}.{d(2)}.{d(1)}", lambda: f"{r.randint(1900, 2050)}-{d(2)}-{d(2)}",
        lambda: f"{d(2)}/{d(2)}/{d(4)}", lambda: f"${d(1)},{d(3)}.{d(2)}", lambda: f"{d(2)}:{d(2)}", lambda: f"{d(2)}:{d(2)}:{d(2)}", lambda: f"978-{d(1)}-{d(2)}-{d(6)}-{d(1)}",
        lambda: "0x" + "".join(r.choice("0123456789abcdef") for _ in range(r.randint(4, 20))), lambda: f'"{"".join(r.choice("0123456789abcdef") for _ in range(40))}"',
        lambda: f"#{d(5)}", lambda: d(r.randint(1, 14)), lambda: f"3.{d(6)}", lambda: f"{d(3)}-{d(3)}", lambda: f"{d(1)}-{d(1)}", lambda: f"{d(4)}-{d(4)}", lambda: f"{d(3)} {d(3)} {d(3)}",
        lambda: f"{d(1)},{d(3)},{d(3)}", lambda: f"@{w()}", lambda: f"{d(2)}%", lambda: f"{w()}{d(2)}", lambda: f"{d(1)}. {w()}", lambda: f"pp. {d(3)}-{d(3)}", lambda: d(r.randint(20, 30)), lambda: f"{d(2)} at {w()}", lambda: f"{w()} at {w()}",
    ]
    rows = []
    for _ in range(n):
        text, spans = "", []
        for _ in range(r.randint(1, 3)):
            text += " ".join(w() for _ in range(r.randint(0, 4))) + r.choice([" ", " ", ", ", ". ", ": ", " | ", "\n"])
            if r.random() < 0.5:
                kind = r.choice(KINDS)
                value = r.choice(private[kind])()
                spans.append((len(text), len(text) + len(value), kind))
            else:
                value = r.choice(harmless)()
            text += value + r.choice(["", "", ".", ",", ";", "!!", "###", ")"]) + r.choice([" ", " ", "\n"])
        rows.append((text + w() if r.random() < 0.8 else text.rstrip(), spans))
    return rows


@lru_cache(1)
def default_tagger() -> Tagger:
    return train_tagger(example_rows())


def plausible(kind: str, text: str) -> bool:
    """Whether a decoded span has the digits or the parts that its kind needs."""
    n = len(only_digits(text))
    if kind == "ip":
        return bool(IP.fullmatch(text)) and is_address(text)
    if kind == "email":
        return "@" in text or "at" in text.lower()
    return 15 <= n <= 16 if kind == "card" else 10 <= n <= 15


def passages(text: str) -> list[tuple[int, int]]:
    """Stretches of text around digits and "@", cut at the edges of words."""
    out: list[tuple[int, int]] = []
    m = CARRIER.search(text)
    while m:
        begin, end = max(m.start() - REACH, 0), m.end() + REACH
        while (following := CARRIER.search(text, m.end())) and following.start() < end:
            m, end = following, following.end() + REACH
        for _ in range(REACH):  # not into the middle of a word, unless it is very long
            if begin > 0 and text[begin - 1].isalnum():
                begin -= 1
            if end < len(text) and text[end].isalnum():
                end += 1
        out.append((begin, min(end, len(text))))
        m = following
    return out


def decoded_spans(texts: list[str], tagger: Tagger) -> list[list[Span]]:
    """Spans that the field finds in each text."""
    found: list[list[tuple[int, int, str, float]]] = [[] for _ in texts]
    work = []
    for i, text in enumerate(texts):
        for begin, end in passages(text):
            tokens = [m.span() for m in TOKEN.finditer(text, begin, end)]
            for k in range(0, max(1, len(tokens) - OVERLAP), MOST_TOKENS - OVERLAP):
                work.append((i, tokens[k : k + MOST_TOKENS], k > 0, k + MOST_TOKENS < len(tokens)))
    work.sort(key=lambda x: len(x[1]))
    for k in range(0, len(work), PASSAGES_AT_ONCE):
        part = work[k : k + PASSAGES_AT_ONCE]
        shapes = [[shape(texts[i][a:b]) for a, b in tokens] for i, tokens, _, _ in part]
        for (i, tokens, cut_before, cut_after), row, labels in zip(part, shapes, tagger.decode(shapes)):
            t = 0
            while t < len(tokens):
                name = LABELS[labels[t]]
                first = t
                t += 1
                if name == "O" or row[first] == "/":
                    continue
                while t < len(tokens) and LABELS[labels[t]] == f"I-{name[2:]}" and row[t] != "/":  # no span goes over a line break
                    t += 1
                begin, end = tokens[first][0], tokens[t - 1][1]
                inside = min(first if cut_before else np.inf, len(tokens) - t if cut_after else np.inf)
                if inside >= BLURRED and plausible(name[2:], texts[i][begin:end]):
                    found[i].append((begin, end, name[2:], inside))
    return [deepest(spans) for spans in found]


def deepest(spans: list[tuple[int, int, str, float]]) -> list[Span]:
    """Of overlapping spans from two windows, the one farther from its window's cut edges."""
    out: list[tuple[int, int, str, float]] = []
    for span in sorted(spans):
        if not out or span[0] >= out[-1][1]:
            out.append(span)
        elif span[3] > out[-1][3]:
            out[-1] = span
    return [s[:3] for s in out]


def personal_spans(text: Column | str, tagger: Tagger | None = None) -> Column:
    """Spans of personal data: array of (kind, begin, end, base), by begin and then kind.

    Positions count characters, ``end`` is exclusive. ``base`` is true for spans of the fixed
    patterns; the others come from the field and never overlap those. Null and empty texts give
    an empty array.
    """
    field = tagger or default_tagger()

    @F.arrow_udf("array<struct<kind:string,begin:int,end:int,base:boolean>>")
    def spans(texts: pa.Array) -> pa.Array:
        values = [t.as_py() or "" for t in texts]
        marked = [i for i, v in enumerate(values) if CARRIER.search(v)]
        out: list[list[dict]] = [[] for _ in values]
        for i, more in zip(marked, decoded_spans([values[i] for i in marked], field)):
            base = pattern_spans(values[i])
            ends = np.array([(a, b) for a, b, _ in base]).reshape(-1, 2)
            own = [s for s in more if not ((ends[:, 0] < s[1]) & (ends[:, 1] > s[0])).any()]
            every = [(*s, True) for s in base] + [(*s, False) for s in own]
            every.sort(key=lambda s: (s[0], KINDS.index(s[2])))
            out[i] = [{"kind": k, "begin": a, "end": b, "base": fixed} for a, b, k, fixed in every]
        kind = pa.struct([("kind", pa.string()), ("begin", pa.int32()), ("end", pa.int32()), ("base", pa.bool_())])
        return pa.array(out, pa.list_(kind))

    return spans(text)


def find_personal_data(docs: DataFrame, text: str = "text", tagger: Tagger | None = None) -> DataFrame:
    """Add ``personal_data``, the spans found in each text; rows and other columns stay."""
    return docs.withColumn("personal_data", personal_spans(F.col(text), tagger))
