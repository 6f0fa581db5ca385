"""Toxicity scores from a learned lexicon, with misspelled terms and quotation taken into account.

The lexicon holds words and word stems that are far more frequent in toxic than in other labelled
documents. Levenshtein automata of all terms run on the trie of the lexicon together, as one
automaton whose states are built when a word first reaches them: most words leave it after a few
letters. Ordinary words that look like misspelled terms are told apart by how many documents use them:
one way to misspell a term is rare beside the term itself. Each hit is scored by its context window, so a quoted or reported insult counts less than
a direct one. A logistic model turns the sums of a document into a probability.
"""

from __future__ import annotations

import math
from dataclasses import dataclass
from functools import lru_cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from keyphrase.llm.storage import saved

FEATURES = ("terms", "stems", "density", "quoted")
NEAR = {"misspelled": "terms", "misspelled stem": "stems"}
MISSPELLED = 0.8  # of a hit; labelled texts hold too few misspelled terms to learn it
EDGES = ".,;:!?\"'()[]{}<>|“”„«»‘’#*$%&"
QUOTES = "\"“”„«»‘’"
# Words that report what somebody else said or wrote.
REPORTING = frozenset("said says wrote writes called quoted quote quotes term word reported alleged".split())
WINDOW = 6
LEAST_STEM = 5
LONGEST_STEM = 24
LEAST_MISSPELLED = {"terms": 5, "stems": 6}  # letters; shorter ones have too many ordinary neighbours


@dataclass(frozen=True)
class Term:
    """A lexicon entry; a stem also matches every word that begins with it."""

    text: str
    stem: bool


class Hit(NamedTuple):
    kind: str  # terms, stems or a key of ``NEAR``
    term: str
    part: str  # of the word that matches: a beginning for stems, else the whole word


class LexiconAutomaton:
    """Finds words within one edit of a term, and words that begin within one edit of a stem.

    Neither ``ordinary`` words nor those with an ordinary beginning count as misspelled.
    """

    def __init__(self, terms: tuple[Term, ...], ordinary: frozenset[str] = frozenset(), edits: int = 1, max_states: int = 200_000):
        self.edits, self.max_states, self.ordinary = edits, max_states, ordinary
        self.children: list[dict[str, int]] = [{}]
        self.ends: dict[int, Term] = {}
        self.allowed: dict[int, int] = {}
        for term in terms:
            node = 0
            for letter in term.text:
                if letter not in self.children[node]:
                    self.children[node][letter] = len(self.children)
                    self.children.append({})
                node = self.children[node][letter]
            self.ends[node] = term
            self.allowed[node] = edits if len(term.text) >= LEAST_MISSPELLED["stems" if term.stem else "terms"] else 0
        self.reset()

    def reset(self) -> None:
        self.known: dict[str, Hit | None] = {}
        start = self.with_skips({0: 0})
        self.states, self.numbers, self.steps = [dict(start)], {start: 0}, [{}]

    def with_skips(self, nodes: dict[int, int]) -> frozenset:
        """Add the trie nodes reached by leaving letters of a term out; keep the fewest edits."""
        queue = list(nodes.items())
        while queue:
            node, edits = queue.pop()
            if edits < self.edits and nodes[node] == edits:
                for child in self.children[node].values():
                    if nodes.get(child, self.edits + 1) > edits + 1:
                        nodes[child] = edits + 1
                        queue.append((child, edits + 1))
        return frozenset(nodes.items())

    def step(self, state: int, letter: str) -> int:
        """The state after one more letter; -1 when no term is in reach."""
        after: dict[int, int] = {}
        for node, edits in self.states[state].items():
            ways = [(node, edits + 1)]
            ways += [(child, edits + (letter != own)) for own, child in self.children[node].items()]
            for place, cost in ways:
                if cost <= self.edits and cost < after.get(place, self.edits + 1):
                    after[place] = cost
        key = self.with_skips(after)
        number = -1
        if key:
            number = self.numbers.setdefault(key, len(self.states))
            if number == len(self.states):
                self.states.append(dict(key))
                self.steps.append({})
        self.steps[state][letter] = number
        return number

    def reached(self, state: int, stem: bool) -> tuple[int, str] | None:
        """Edits and text of the closest term, or stem, that ends in a state."""
        ends = ((edits, self.ends[node]) for node, edits in self.states[state].items() if node in self.ends and edits <= self.allowed[node])
        return min(((edits, term.text) for edits, term in ends if term.stem == stem), default=None)

    def match(self, word: str) -> Hit | None:
        """How a word hits the lexicon."""
        if word in self.known:
            return self.known[word]
        if len(self.known) > 500_000 or len(self.states) > self.max_states:
            self.reset()
        self.known[word] = found = self.search(word)
        return found

    def search(self, word: str) -> Hit | None:
        state, near = 0, None
        for n, letter in enumerate(word, start=1):
            following = self.steps[state].get(letter)
            state = self.step(state, letter) if following is None else following
            if state < 0:
                break
            if stem := self.reached(state, True):
                near = Hit("misspelled stem" if stem[0] else "stems", stem[1], word[:n])
                if not stem[0]:
                    return near
        else:
            if term := self.reached(state, False):
                near = Hit("misspelled" if term[0] else "terms", term[1], word)
        return near if near and (near.kind not in NEAR or near.part not in self.ordinary) else None


def features(text: str, lexicon: LexiconAutomaton) -> list[float]:
    """The numbers the model sees, in the order of ``FEATURES``; all 0 for a text without hits."""
    raw = text.lower().split()
    words = [w.strip(EDGES) for w in raw]
    hits = {w: hit.kind for w in set(words) if (hit := lexicon.match(w))}
    sums = dict.fromkeys(FEATURES, 0.0)
    if not hits:
        return list(sums.values())
    quoting, marks = False, []
    for word in raw:
        opens = word[0] in QUOTES
        marks.append(quoting or opens)
        quoting = (quoting or opens) and not any(c in QUOTES for c in word[1:])
    for i, word in enumerate(words):
        if word in hits:
            around = words[max(0, i - WINDOW) : i + WINDOW + 1]
            reported = marks[i] or not REPORTING.isdisjoint(around)
            kind, worth = (NEAR[hits[word]], MISSPELLED) if hits[word] in NEAR else (hits[word], 1)
            sums["quoted" if reported else kind] += worth
    sums["density"] = 100 * (sums["terms"] + sums["stems"]) / len(words)
    return [math.log1p(v) for v in sums.values()]


@dataclass(frozen=True)
class ToxicityModel:
    terms: tuple[Term, ...]
    ordinary: frozenset[str]  # words and beginnings an edit away from a term that are no insults
    weights: tuple[float, ...]  # intercept, then one weight per feature


@lru_cache(2)
def automaton(terms: tuple[Term, ...], ordinary: frozenset[str]) -> LexiconAutomaton:
    """One automaton per Python worker, so that words it has seen stay known."""
    return LexiconAutomaton(terms, ordinary)


def hit_features(text: Column | str, terms: tuple[Term, ...], ordinary: frozenset[str]) -> Column:
    """The features of each text as an array."""

    @F.arrow_udf("array<double>")
    def found(texts: pa.Array) -> pa.Array:
        lexicon = automaton(terms, ordinary)
        return pa.array([features(t.as_py() or "", lexicon) for t in texts], pa.list_(pa.float64()))

    return found(text)


def word_starts(text: Column | str) -> Column:
    """The distinct words of a text, and their beginnings of ``LEAST_STEM`` to ``LONGEST_STEM`` letters."""

    @F.arrow_udf("array<struct<term:string,whole:boolean>>")
    def starts(texts: pa.Array) -> pa.Array:
        out = []
        for text in texts:
            words = {w for raw in (text.as_py() or "").lower().split() if len(w := raw.strip(EDGES)) >= 4}
            stems = {w[:n] for w in words for n in range(LEAST_STEM, min(len(w), LONGEST_STEM + 1))}
            out.append([{"term": w, "whole": w in words} for w in words | stems])
        return pa.array(out, pa.list_(pa.struct([("term", pa.string()), ("whole", pa.bool_())])))

    return starts(text)


def lexicon_hits(text: Column | str, terms: tuple[Term, ...]) -> Column:
    """The distinct hits of a text, those of ordinary words too."""

    @F.arrow_udf("array<struct<kind:string,term:string,part:string>>")
    def found(texts: pa.Array) -> pa.Array:
        lexicon = automaton(terms, frozenset())
        words = ({w.strip(EDGES) for w in (t.as_py() or "").lower().split()} for t in texts)
        hits = ({hit for w in ws if (hit := lexicon.match(w))} for ws in words)
        return pa.array([[hit._asdict() for hit in some] for some in hits], pa.list_(pa.struct([(f, pa.string()) for f in Hit._fields])))

    return found(text)


def ordinary_words(docs: DataFrame, labelled: DataFrame, terms: tuple[Term, ...], least_share: float = 0.05) -> frozenset[str]:
    """Words, and beginnings of words, that look like misspelled terms but are ordinary ones.

    These are all that clean labelled texts hold, and those in at least ``least_share`` as many
    documents of the table as the term itself. The latter don't count where toxic labelled texts hold
    them: some insults have a usual second spelling. All are an edit away from a term, so they are few.
    """
    if not terms:
        return frozenset()
    near = F.col("hit.kind").isin(*NEAR)
    marked = labelled.select("toxic", F.explode(lexicon_hits("text", terms)).alias("hit")).where(near)
    by_label = marked.groupBy("hit.part").agg(F.min("toxic").alias("toxic")).collect()
    clean, toxic = ({r["part"] for r in by_label if r["toxic"] == label} for label in (0, 1))
    hits = docs.select(F.explode(lexicon_hits("text", terms)).alias("hit")).groupBy("hit.kind", "hit.term", F.when(near, F.col("hit.part")).alias("part"))
    counts = saved(hits.agg(F.count("*").alias("n")), "toxicity-words")
    exact = counts.where("part IS NULL").groupBy(F.col("term").alias("exact")).agg(F.sum("n").alias("uses"))
    usual = counts.where("part IS NOT NULL").join(exact, F.col("term") == F.col("exact")).where(F.col("n") >= least_share * F.col("uses"))
    return frozenset(clean | {r["part"] for r in usual.select("part").distinct().collect()} - toxic)


def learn_lexicon(labelled: DataFrame, least_odds: float = 3.0, least_docs: int = 6) -> tuple[Term, ...]:
    """Terms whose log odds of being in a toxic document are at least ``least_odds``."""
    sizes = {r["toxic"]: r["count"] for r in labelled.groupBy("toxic").count().collect()}
    toxic, clean = sizes.get(1, 0), sizes.get(0, 0)
    rows = labelled.select("toxic", F.explode(word_starts("text")).alias("t"))
    counts = rows.groupBy("t.term").agg(
        F.sum("toxic").alias("inside"), F.sum(1 - F.col("toxic")).alias("outside"), F.sum(F.col("toxic") * F.col("t.whole").cast("int")).alias("whole")
    )
    odds = F.log((F.col("inside") + 0.5) / (toxic + 1)) - F.log((F.col("outside") + 0.5) / (clean + 1))
    found = counts.where((F.col("inside") >= least_docs) & (odds >= least_odds)).collect()
    inside = {r["term"]: r["inside"] for r in found}
    whole = {r["term"] for r in found if r["whole"] >= 0.7 * r["inside"]}
    # a beginning says no more than the longer term in which nearly all its documents have it
    same = {t[:n] for t in inside for n in range(LEAST_STEM, min(len(t), LONGEST_STEM + 1)) if inside[t] >= 0.9 * inside.get(t[:n], math.inf)}
    stems = {t for t in inside if t not in whole and t not in same}
    covered = {t for t in inside if any(t[:n] in stems for n in range(LEAST_STEM, min(len(t), LONGEST_STEM + 1)))}
    return tuple(Term(t, t in stems) for t in sorted(inside) if t in stems | whole and t not in covered | same - whole)


def fit_logistic(x: np.ndarray, y: np.ndarray, ridge: float = 1.0) -> np.ndarray:
    """Weights (intercept first) of a ridge logistic regression, by Newton steps."""
    x = np.hstack([np.ones((len(x), 1)), x])
    w, penalty = np.zeros(x.shape[1]), ridge * np.diag([1e-3] + [1.0] * (x.shape[1] - 1))
    for _ in range(30):
        p = 1 / (1 + np.exp(-np.clip(x @ w, -30, 30)))
        step = np.linalg.solve((x * (p * (1 - p))[:, None]).T @ x + penalty, x.T @ (y - p) - penalty @ w)
        w = w + step
        if np.abs(step).max() < 1e-8:
            break
    return w


def learn_toxicity(docs: DataFrame, labels: DataFrame, most_labels: int = 6000, text: str = "text", key: str = "doc_id") -> ToxicityModel:
    """Learn lexicon and weights from ``labels`` (key, toxic 0 or 1), and ordinary words from all ``docs``.

    At most ``most_labels`` labelled rows are used, those whose keys have the least hashes; labels
    that are null count as missing. Without labels of both kinds every text scores the same.
    """
    chosen = labels.where(F.col("toxic").isin(0, 1)).select(F.col(key).alias("_key"), F.col("toxic").cast("int").alias("toxic"))
    chosen = chosen.orderBy(F.xxhash64(F.col("_key").cast("string")), "_key").limit(most_labels)
    pairs = docs.join(F.broadcast(chosen), F.col(key) == F.col("_key")).select("toxic", F.col(text).alias("text"))
    labelled = saved(pairs, "toxicity-labels")
    terms = learn_lexicon(labelled)
    ordinary = ordinary_words(docs.select(F.col(text).alias("text")), labelled, terms)
    rows = labelled.select("toxic", hit_features("text", terms, ordinary).alias("x")).collect()
    if len({r["toxic"] for r in rows}) < 2:
        share = float(np.mean([r["toxic"] for r in rows])) if rows else 0.0
        return ToxicityModel(terms, ordinary, (10 * share - 5, *[0.0] * len(FEATURES)))
    weights = fit_logistic(np.array([r["x"] for r in rows]), np.array([r["toxic"] for r in rows]))
    return ToxicityModel(terms, ordinary, tuple(weights.tolist()))


def score_toxicity(docs: DataFrame, model: ToxicityModel, threshold: float = 0.7, text: str = "text") -> DataFrame:
    """Add ``score`` (0 to 1) and ``predicted`` (1 from ``threshold`` on).

    A null text scores like an empty one. All rows and other columns stay; columns with these two
    names are replaced.
    """
    found = docs.withColumn("_hits", hit_features(F.col(text), model.terms, model.ordinary))
    total = F.lit(float(model.weights[0]))
    for i, weight in enumerate(model.weights[1:]):
        total = total + F.col("_hits")[i] * weight
    scored = found.withColumn("score", 1 / (1 + F.exp(-total))).drop("_hits")
    return scored.withColumn("predicted", (F.col("score") >= threshold).cast("int"))
