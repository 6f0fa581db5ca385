"""Count the tokens of texts with finite-state transducers compiled from a byte-level BPE file.

Two deterministic transducers run in cascade. The first reads characters and marks where the
pre-tokeniser starts a new piece. It has eight states, so the effect of a chunk of text is a
small map from entry state to exit state; the maps of all chunks are composed by a parallel
prefix scan, which gives every chunk its entry state without reading the text in order. The
second reads the bytes of a piece; each transition carries the change in the number of tokens
that byte-pair encoding makes of the piece so far. Its states are determinised as texts need
them and kept in a table that is started afresh when it is full, so memory stays bounded and
counts stay exact.
"""

from __future__ import annotations

import json
import unicodedata
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

MAX_STATES = 200_000
CHUNK_CHARS = 256
CHUNK_BYTES = 512
SLICE_BYTES = 4_000_000

# Character symbols of the first transducer. A space or other white space is "last" when a
# visible character follows it; APOSTROPHE_2 and _3 begin a contraction of that length.
LETTER, NUMBER, OTHER, APOSTROPHE_2, APOSTROPHE_3, SPACE_LAST, BLANK_LAST, BLANK = range(8)
# Its states, named for what precedes the next character.
START, IN_LETTERS, IN_NUMBERS, IN_OTHERS, AFTER_SPACE, IN_BLANKS, TWO_LEFT, ONE_LEFT = range(8)
WHITE_SPACE = [*range(9, 14), 32, 0x85, 0xA0, 0x1680, *range(0x2000, 0x200B), 0x2028, 0x2029, 0x202F, 0x205F, 0x3000]


def splitter_table() -> np.ndarray:
    """Transitions of the first transducer: ``state + 8 * starts_piece`` by symbol and state.

    Symbols 8 to 15 repeat the eight symbols for the first character of a text.
    """
    fresh = {
        LETTER: IN_LETTERS, NUMBER: IN_NUMBERS, OTHER: IN_OTHERS, APOSTROPHE_2: ONE_LEFT,
        APOSTROPHE_3: TWO_LEFT, SPACE_LAST: AFTER_SPACE, BLANK_LAST: START, BLANK: IN_BLANKS,
    }
    table = np.empty((16, 8), np.uint8)
    for symbol, after in fresh.items():
        table[symbol] = table[symbol + 8] = after + 8
    table[LETTER, [IN_LETTERS, AFTER_SPACE]] = IN_LETTERS
    table[NUMBER, [IN_NUMBERS, AFTER_SPACE]] = IN_NUMBERS
    for symbol in (OTHER, APOSTROPHE_2, APOSTROPHE_3):
        table[symbol, [IN_OTHERS, AFTER_SPACE]] = IN_OTHERS
    table[BLANK, IN_BLANKS] = IN_BLANKS
    table[:8, TWO_LEFT] = ONE_LEFT
    table[:8, ONE_LEFT] = START
    return table


SPLITTER = splitter_table()


@lru_cache(1)
def character_classes() -> np.ndarray:
    """LETTER, NUMBER, OTHER or BLANK for every code point."""
    kinds = {"L": LETTER, "N": NUMBER}
    classes = np.array([kinds.get(unicodedata.category(chr(i))[0], OTHER) for i in range(0x110000)], np.uint8)
    classes[WHITE_SPACE] = BLANK
    return classes


def character_symbols(points: np.ndarray, first: np.ndarray) -> np.ndarray:
    """The symbol of each code point; ``first`` marks the first character of every text."""
    n = len(points)
    kinds = character_classes()[points]
    following = np.append(kinds[1:], BLANK)
    following[:-1][first[1:]] = BLANK
    blank, seen = kinds == BLANK, following != BLANK
    kinds[blank & seen] = BLANK_LAST
    kinds[blank & seen & (points == 32)] = SPACE_LAST
    at = np.flatnonzero(points == 39)
    if len(at):
        room = np.append(points, [0, 0])
        breaks = np.append(first, [True, True])
        one = np.where(breaks[at + 1], 0, room[at + 1])
        two = np.where(breaks[at + 1] | breaks[np.minimum(at + 2, n + 1)], 0, room[at + 2])
        kinds[at[np.isin(one, [ord(c) for c in "stmd"])]] = APOSTROPHE_2
        for a, b in ("re", "ve", "ll"):
            kinds[at[(one == ord(a)) & (two == ord(b))]] = APOSTROPHE_3
    kinds[first] += 8
    return kinds


def compose_scan(maps: np.ndarray) -> np.ndarray:
    """Inclusive prefix composition of state maps: row k sends a state through maps 0 to k."""
    out, step = maps.copy(), 1
    while step < len(out):
        out[step:] = np.take_along_axis(out[step:], out[:-step], axis=1)
        step *= 2
    return out


def piece_starts(symbols: np.ndarray, chunk: int = CHUNK_CHARS) -> np.ndarray:
    """True where a character starts a new piece of the pre-tokeniser."""
    n = len(symbols)
    rows = -(-n // chunk)
    padded = np.zeros(rows * chunk, np.uint8)
    padded[:n] = symbols
    columns = np.ascontiguousarray(padded.reshape(rows, chunk).T)
    flat = SPLITTER.ravel()
    maps = np.tile(np.arange(8, dtype=np.uint8), (rows, 1))
    for column in columns:
        maps = flat[(column[:, None] << 3) + maps] & 7
    state = np.zeros(rows, np.uint8)
    state[1:] = compose_scan(maps)[:-1, START]
    starts = np.empty_like(columns)
    for i, column in enumerate(columns):
        step = flat[(column << 3) + state]
        starts[i] = step >> 3
        state = step & 7
    return starts.T.ravel()[:n].astype(bool)


class MergeRules:
    """The merges of a byte-level BPE vocabulary, and which tokens may stand side by side.

    Tokens are numbered 0 to 255 for the bytes and 256 upwards in merge order, so a token's
    number also says when its merge happens.
    """

    def __init__(self, merges: list[tuple[bytes, bytes]]):
        number = {bytes([i]): i for i in range(256)}
        self.parts: list[tuple[int, int]] = [(-1, -1)] * 256
        for left, right in merges:
            if left + right in number:
                raise ValueError("two merges make the same token; its count would be ambiguous")
            number[left + right] = len(self.parts)
            self.parts.append((number[left], number[right]))
        self.merged = {pair: i for i, pair in enumerate(self.parts) if i > 255}
        self.children: list[dict[int, int]] = [{}]  # trie over token bytes
        self.token_at: list[int] = [-1]
        self.apart: dict[tuple[int, int], bool] = {}
        for text, token in number.items():
            if token < 256 or self.stays_apart(*self.parts[token], before=token):
                node = 0
                for byte in text:
                    if byte not in self.children[node]:
                        self.children[node][byte] = len(self.children)
                        self.children.append({})
                        self.token_at.append(-1)
                    node = self.children[node][byte]
                self.token_at[node] = token

    def spine(self, token: int, side: int) -> list[int]:
        """The token and its parts down to the byte on one edge (0 left, 1 right), smallest first."""
        out = [token]
        while out[-1] > 255:
            out.append(self.parts[out[-1]][side])
        return out[::-1]

    def stays_apart(self, left: int, right: int, before: int = 1 << 40) -> bool:
        """Whether encoding the two tokens' joined bytes merges nothing across their border.

        Merges happen in order of their number, so the pieces at the border grow along the two
        spines; a border pair merges when its own merge comes before both pieces' next ones.
        ``before`` ignores merges from that number on.
        """
        xs, ys = self.spine(left, 1), self.spine(right, 0)
        i = j = 0
        while True:
            cross = self.merged.get((xs[i], ys[j]), before)
            grow_x = xs[i + 1] if i + 1 < len(xs) else before
            grow_y = ys[j + 1] if j + 1 < len(ys) else before
            if cross < grow_x and cross <= grow_y and cross < before:
                return False
            if grow_x >= before and grow_y >= before:
                return True
            if grow_x <= grow_y:
                i += 1
            else:
                j += 1

    def may_follow(self, left: int, right: int) -> bool:
        key = (left, right)
        if key not in self.apart:
            if len(self.apart) > 1_000_000:
                self.apart.clear()
            self.apart[key] = left < 0 or self.stays_apart(left, right)
        return self.apart[key]


class PieceTransducer:
    """Counts the tokens of pieces; transitions are added when a text first takes them.

    A state holds every unfinished token that may still grow: its trie node, the token before
    it, and the number of tokens up to its start, relative to the count so far. The encoding of
    a prefix ends in the one token that may stand after its predecessor.
    """

    def __init__(self, rules: MergeRules, max_states: int = MAX_STATES):
        self.rules, self.max_states = rules, max_states
        self.columns = np.full(256, -1, np.int64)
        self.next = np.empty((0, 96), np.int32)  # state * 512 + change + 256
        self.states = [((0, -1, 0),)]
        self.reset(np.zeros(1, np.int64))

    def reset(self, used: np.ndarray) -> np.ndarray:
        """Forget all states but the first and those in use; return the new numbers of the latter."""
        places, order = np.unique(used, return_inverse=True)
        kept = [self.states[i] for i in places]
        self.states = list(dict.fromkeys([self.states[0], *kept]))
        self.numbers = {state: i for i, state in enumerate(self.states)}
        self.next = np.full((max(1024, 2 * len(self.states)), self.next.shape[1]), -1, np.int32)
        return np.array([self.numbers[state] for state in kept], np.int64)[order]

    def add(self, state: int, byte: int) -> None:
        grown, best = [], None
        for node, before, count in self.states[state]:
            node = self.rules.children[node].get(byte)
            if node is None:
                continue
            token = self.rules.token_at[node]
            if token >= 0 and best is None and self.rules.may_follow(before, token):
                best = (token, count + 1)
            if self.rules.children[node]:
                grown.append((node, before, count))
        token, change = best
        after = (*((node, before, count - change) for node, before, count in grown), (0, token, 0))
        number = self.numbers.setdefault(after, len(self.states))
        if number == len(self.states):
            self.states.append(after)
            if number == len(self.next):
                self.next = np.vstack([self.next, np.full_like(self.next, -1)])
        self.next[state, self.columns[byte]] = number * 512 + change + 256

    def column(self, data: np.ndarray) -> None:
        """Give every byte value of ``data`` a column of the table."""
        for byte in np.flatnonzero(np.bincount(data, minlength=256)):
            if self.columns[byte] < 0:
                used = int(self.columns.max()) + 1
                if used == self.next.shape[1]:
                    self.next = np.hstack([self.next, np.full((len(self.next), 32), -1, np.int32)])
                self.columns[byte] = used

    def counts(self, data: np.ndarray, starts: np.ndarray, chunk: int = CHUNK_BYTES) -> np.ndarray:
        """Change of the token count at every byte; ``starts`` marks the first byte of each piece.

        Chunks begin at piece starts, where the entry state is known, and advance side by side.
        """
        self.column(data)
        borders = np.flatnonzero(starts)
        begin = np.unique(borders[np.searchsorted(borders, np.arange(0, borders[-1] + 1, chunk))])
        length = np.diff(np.append(begin, len(data)))
        order = np.argsort(-length, kind="stable")
        begin, length = begin[order], length[order]
        active = np.searchsorted(-length, -np.arange(length[0]), side="left")
        columns, out = self.columns[data], np.empty(len(data), np.int16)
        state = np.zeros(len(begin), np.int64)
        for i in range(length[0]):
            at = begin[: active[i]] + i
            state = state[: active[i]]
            state[starts[at]] = 0
            step = self.next[state, columns[at]]
            if (missing := np.flatnonzero(step < 0)).size:
                for s, byte in {*zip(state[missing].tolist(), data[at[missing]].tolist())}:
                    self.add(s, byte)
                step[missing] = self.next[state[missing], columns[at[missing]]]
            out[at] = (step & 511) - 256
            state = (step >> 9).astype(np.int64)
            if len(self.states) > self.max_states:
                state = self.reset(state)
        return out


def byte_alphabet() -> dict[str, int]:
    """The printable character that stands for each byte in byte-level vocabulary files."""
    shown = [*range(33, 127), *range(161, 173), *range(174, 256)]
    hidden = [b for b in range(256) if b not in shown]
    return {chr(b): b for b in shown} | {chr(256 + i): b for i, b in enumerate(hidden)}


def read_tokenizer(content: str) -> tuple[list[tuple[bytes, bytes]], list[str]]:
    """Merges and special strings of a tokenizer JSON file; ValueError for unsupported kinds."""
    spec = json.loads(content)
    before, model = spec["pre_tokenizer"] or {}, spec["model"]
    plain = before.get("type") == "ByteLevel" and before.get("use_regex", True) and not before.get("add_prefix_space")
    if not plain or spec["normalizer"] or model["type"] != "BPE" or model.get("ignore_merges"):
        raise ValueError("only byte-level BPE files without a normaliser or prefix space are supported")
    if any(t["single_word"] or t["lstrip"] or t["rstrip"] or t["normalized"] for t in spec["added_tokens"]):
        raise ValueError("added tokens that match more than their own text are not supported")
    alphabet = byte_alphabet()
    pairs = (m.split(" ") if isinstance(m, str) else m for m in model["merges"])
    merges = [tuple(bytes(alphabet[c] for c in part) for part in pair) for pair in pairs]
    return merges, [t["content"] for t in spec["added_tokens"]]


@lru_cache(2)
def compiled(content: str) -> tuple[PieceTransducer, list[str]]:
    merges, special = read_tokenizer(content)
    return PieceTransducer(MergeRules(merges)), special


def count_tokens(texts: list[bytes], content: str) -> np.ndarray:
    """Number of tokens of each UTF-8 text under the tokenizer file with this content."""
    transducer, special = compiled(content)
    pieces, owner = list(texts), np.arange(len(texts))
    total = np.zeros(len(texts), np.int64)
    for mark in map(str.encode, special):
        if not any(mark in p for p in pieces):
            continue
        split = [p.split(mark) for p in pieces]
        sizes = np.array([len(s) for s in split])
        np.add.at(total, owner, sizes - 1)
        pieces, owner = [p for s in split for p in s], np.repeat(owner, sizes)
    sizes = np.array([len(p) for p in pieces], np.int64)
    owner, ends = owner[sizes > 0], np.cumsum(sizes[sizes > 0])
    if not len(owner):
        return total
    joined = b"".join(pieces)
    data = np.frombuffer(joined, np.uint8)
    points = np.frombuffer(joined.decode("utf-8", "surrogatepass").encode("utf-32-le", "surrogatepass"), np.uint32)
    begins = np.append(0, ends[:-1])
    heads = np.flatnonzero((data & 0xC0) != 0x80)
    first = np.zeros(len(points), bool)
    first[np.searchsorted(heads, begins)] = True
    starts = np.zeros(len(data), bool)
    starts[heads[piece_starts(character_symbols(points, first))]] = True
    changes = transducer.counts(data, starts)
    np.add.at(total, owner, np.add.reduceat(changes, begins, dtype=np.int64))
    return total


def n_tokens(text: Column | str, spark: SparkSession, tokenizer_file: str) -> Column:
    """Token count of a text column; a null or empty text has 0 tokens.

    ``tokenizer_file`` is a tokenizer JSON file that the Spark driver can read. Counts equal those
    of the ``tokenizers`` library without added begin or end tokens: a special string inside a
    text is one token. The file travels as a broadcast of about a megabyte.
    """
    with open(tokenizer_file, encoding="utf-8") as f:
        content = spark.sparkContext.broadcast(f.read())

    @F.arrow_udf("long")
    def count(texts: pa.Array) -> pa.Array:
        out = np.zeros(len(texts), np.int64)
        batch, size, begin = [], 0, 0
        for i, value in enumerate(texts.cast(pa.large_binary())):
            batch.append(value.as_py() or b"")
            size += len(batch[-1])
            if size >= SLICE_BYTES or i + 1 == len(texts):
                out[begin : i + 1] = count_tokens(batch, content.value)
                batch, size, begin = [], 0, i + 1
        return pa.array(out)

    return count(text)


def count_document_tokens(docs: DataFrame, tokenizer_file: str, limit: int = 1024, text: str = "text") -> DataFrame:
    """Add ``n_bytes`` (UTF-8), ``n_tokens`` and ``over_limit`` (more than ``limit`` tokens).

    All other columns stay as they are; columns that already have one of these names are
    replaced. Rows are never dropped, so an empty table gives an empty result.
    """
    counted = docs.withColumn("n_tokens", n_tokens(F.col(text), docs.sparkSession, tokenizer_file))
    size = F.coalesce(F.octet_length(text), F.lit(0)).cast("long")
    return counted.withColumns({"n_bytes": size, "over_limit": F.col("n_tokens") > limit})
