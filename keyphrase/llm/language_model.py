"""Score texts with a log-bilinear neural language model.

The two words before a word predict a vector, which is compared with the vectors of the words that
may follow. Frequent words have vectors of their own; the more text, the more words. All others share
those of their class, which follows from the spelling, and divide its probability by their counts.
A probability is normalised in two steps, over the classes and over the words of the class, by
batched matrix products.

Training is noise-contrastive estimation in numpy. Vectors of classes are learned first, from counts
of all class sequences. Words start with the vectors of their class. Every task then trains them on
its own texts, and what the tasks learned about a word is averaged by its uses there.

Word counts have no size limit. The most frequent words travel to every task as a table of fixed
greatest size; the counts of all others are joined by shuffle.
"""

from __future__ import annotations

import math
import zlib
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from keyphrase.llm.storage import saved
from keyphrase.llm.words import Words, slices

SHORT_CLASSES, LONG_CLASSES = 88, 39
CLASSES = SHORT_CLASSES + LONG_CLASSES + 1
END = CLASSES - 1  # class of the end token, which also stands before the first word
SHORT_WORD = 4
FREQUENT_WORDS = 1 << 20
COUNTED_AT_ONCE = 500_000
WIDTH = 15  # of the vectors; one more column holds the bias
BATCH = 1024
ROWS_AT_ONCE = 1 << 10
RIVALS_AT_ONCE = 1 << 7


def word_class(word: bytes) -> int:
    """Short words are spread over classes of their own; long ones are classed by their ending."""
    if len(word) <= SHORT_WORD:
        return zlib.crc32(word) % SHORT_CLASSES
    return SHORT_CLASSES + zlib.crc32(word[-2:]) % LONG_CLASSES


def with_ends(numbers: np.ndarray, sizes: np.ndarray, end: int) -> tuple[np.ndarray, np.ndarray]:
    """Tokens with two ``end`` before and one after each text, and the places to predict."""
    out = np.full(int((sizes + 3).sum()), end, np.int64)
    out[np.arange(len(numbers)) + np.repeat(3 * np.arange(len(sizes)) + 2, sizes)] = numbers
    return out, np.arange(int((sizes + 1).sum())) + np.repeat(2 * np.arange(len(sizes)) + 2, sizes + 1)


def count_corpus(texts: DataFrame) -> DataFrame:
    """Counts of words and of class sequences: columns context, id, n.

    Words have context -1, their class as ``class`` and their hash as ``id``; class sequences have
    their number as ``id``. Each task adds up its own counts first.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def table(kind: int, ids: np.ndarray, classes: np.ndarray, n: np.ndarray) -> pa.RecordBatch:
            columns = [pa.array(np.full(len(ids), kind, np.int8)), pa.array(ids), pa.array(classes.astype(np.int32)), pa.array(n)]
            return pa.RecordBatch.from_arrays(columns, ["kind", "id", "class", "n"])

        counts = np.zeros(0, np.int64)  # by word number
        n_texts = 0
        series = np.zeros(CLASSES**3, np.int64)
        words = Words(word_class, 2 * COUNTED_AT_ONCE)  # emptied here, with its counts
        for texts in slices(b.column(0) for b in batches):
            if len(counts) > COUNTED_AT_ONCE:
                yield table(0, words.hashes, words.classes, counts)
                words.clear()
                counts = counts[:0]
            numbers, sizes = words.read(texts)
            more = np.bincount(numbers, minlength=len(words.hashes))
            more[: len(counts)] += counts
            counts, n_texts = more, n_texts + len(texts)
            tokens, at = with_ends(words.classes[numbers], sizes, END)
            keys = (tokens[at - 2] * CLASSES + tokens[at - 1]) * CLASSES + tokens[at]
            series += np.bincount(keys, minlength=CLASSES**3)
        if n_texts:
            yield table(0, np.append(words.hashes, 0), np.append(words.classes, END), np.append(counts, n_texts))
        if (seen := np.flatnonzero(series)).size:
            yield table(1, seen, np.zeros(len(seen)), series[seen])

    rows = texts.mapInArrow(count, "kind tinyint, id long, class int, n long")
    return rows.groupBy("kind", "id", "class").agg(F.sum("n").alias("n"))


def chance(scores: np.ndarray) -> np.ndarray:
    with np.errstate(over="ignore"):
        return 1 / (1 + np.exp(-scores))


def contrast(parts: np.ndarray, squares: np.ndarray, far: np.ndarray, near: np.ndarray, targets: list[np.ndarray], noise: np.ndarray, usual: np.ndarray, rate: float) -> None:
    """One step of noise-contrastive estimation for a batch of tokens, in place.

    ``parts`` holds three vectors for each row: what it predicts two places on, what it predicts one
    place on, and itself as a target. ``usual`` is the log of how often a row is expected in ``noise``.
    """
    guess, rivals = parts[0].take(far, 0) + parts[1].take(near, 0), parts[2, noise]
    wrong = -chance(guess @ rivals.T - usual[noise])
    to_guess, rows, changes = wrong @ rivals, [noise], [wrong.T @ guess]
    for target in targets:
        own = parts[2].take(target, 0)
        missing = 1 - chance(np.einsum("bd,bd->b", guess, own) - usual[target])[:, None]
        to_guess += missing * own
        rows.append(target)
        changes.append(missing * guess)
    to_guess[:, -1] = 0  # this column is one in every guess, so that targets have a bias
    for part, square, row, change in zip(parts, squares, (far, near, np.concatenate(rows)), (to_guess, to_guess, np.concatenate(changes))):
        order = np.argsort(row.astype(np.uint16), kind="stable")  # there are fewer rows; short numbers sort faster
        row = row[order]
        begins = np.flatnonzero(np.append(True, row[1:] != row[:-1]))
        row, change = row[begins], np.add.reduceat(change.take(order, 0), begins)
        seen = square.take(row, 0) + change * change
        square[row] = seen
        part[row] += rate * change / np.sqrt(seen)


def drawn(upto: np.ndarray, n: int, rng: np.random.Generator, evenly: bool = False) -> np.ndarray:
    """``n`` places drawn by the shares whose running total is ``upto``.

    Places drawn ``evenly`` come as often on average, but each draw is closer to the shares.
    """
    at = (np.arange(n) + rng.random()) / n if evenly else rng.random(n)
    return np.minimum(np.searchsorted(upto, at * upto[-1]), len(upto) - 1)


def train_classes(series: np.ndarray, n: np.ndarray, steps: int = 2500, noise: int = 32, seed: int = 3) -> np.ndarray:
    """Vectors of the classes, shape (3, classes, width and bias), see ``contrast``.

    ``series`` numbers the class sequences (two of context, one to predict) and ``n`` counts them.
    """
    rng = np.random.default_rng(seed)
    context, target = np.divmod(series, CLASSES)
    far, near = np.divmod(context, CLASSES)
    share = np.bincount(target, n, CLASSES) + 0.5
    share /= share.sum()
    parts = rng.normal(0, 0.1, (3, CLASSES, WIDTH + 1)).astype(np.float32)
    parts[:, :, -1] = np.stack([np.zeros(CLASSES), np.ones(CLASSES), np.log(share)])
    squares, average = np.ones_like(parts), np.zeros_like(parts)
    usual, upto, noise_upto = np.log(noise * share).astype(np.float32), np.cumsum(n), np.cumsum(share)
    for step in range(steps):
        row = drawn(upto, BATCH, rng)
        contrast(parts, squares, far[row], near[row], [target[row]], drawn(noise_upto, noise, rng), usual, 0.3 * (1 - step / steps) + 0.01)
        if step >= steps // 2:
            average += parts / (steps - steps // 2)
    return average


@dataclass
class WordVectors:
    """Vectors of words and classes.

    Words are numbered class by class. The first number of a class stands for all its words without
    vectors of their own. The classes themselves, as targets, come after all words.
    """

    parts: np.ndarray
    first: np.ndarray  # number at which each class begins, and the number of all words
    hashes: np.ndarray  # of words with vectors of their own, ascending
    numbers: np.ndarray

    def of(self, hashes: np.ndarray, classes: np.ndarray) -> np.ndarray:
        """The numbers of words given by hash and class."""
        if not len(self.hashes):
            return self.first[classes]
        at = np.minimum(np.searchsorted(self.hashes, hashes), len(self.hashes) - 1)
        return np.where(self.hashes[at] == hashes, self.numbers[at], self.first[classes])

    def log_chances(self, tokens: np.ndarray, at: np.ndarray) -> np.ndarray:
        """Log10 probabilities of the tokens at some places, given the two before each."""
        far, near, chosen = tokens[at - 2], tokens[at - 1], tokens[at]
        n_words, targets = self.first[-1], self.parts[2]
        kind = (np.searchsorted(self.first, np.arange(n_words), side="right") - 1)[chosen]
        # what may follow two words is summed up once for each class of words that does
        cases, case = np.unique((kind * n_words + far) * n_words + near, return_inverse=True)
        sums, upto = np.empty(len(cases)), np.searchsorted(cases, np.arange(CLASSES + 1) * n_words**2)
        for c in np.flatnonzero(np.diff(upto)):
            before = np.divmod(cases[upto[c] : upto[c + 1]] % n_words**2, n_words)
            sums[upto[c] : upto[c + 1]] = sum(self.log_sums(*before, r) for r in (targets[n_words:], targets[self.first[c] : self.first[c + 1]]))
        out = np.empty(len(at))
        for begin in range(0, len(at), ROWS_AT_ONCE):
            some = slice(begin, begin + ROWS_AT_ONCE)
            both = targets.take(chosen[some], 0) + targets.take(n_words + kind[some], 0)
            out[some] = np.einsum("td,td->t", self.guess(far[some], near[some]), both)
        return (out - sums[case]) / math.log(10)

    def guess(self, far: np.ndarray, near: np.ndarray) -> np.ndarray:
        """The vectors that two words before a place predict for it."""
        return self.parts[0].take(far, 0) + self.parts[1].take(near, 0)

    def log_sums(self, far: np.ndarray, near: np.ndarray, rivals: np.ndarray) -> np.ndarray:
        """Log of the summed exponentials of all rivals' scores, after each pair of words.

        A score is the sum of what either word gives, so the exponentials of these are taken once a
        word and multiplied. Where they leave the range of floats, whole scores are used.
        """
        (fars, far_at), (nears, near_at) = (np.unique(w, return_inverse=True) for w in (far, near))
        total, most = np.zeros(len(far), np.float32), 0.0
        with np.errstate(over="ignore", invalid="ignore"):
            for begin in range(0, len(rivals), RIVALS_AT_ONCE):
                some = rivals[begin : begin + RIVALS_AT_ONCE].T
                by_far, by_near = np.exp(self.parts[0].take(fars, 0) @ some), np.exp(self.parts[1].take(nears, 0) @ some)
                most = max(most, by_far.max(), by_near.max())
                for row in range(0, len(far), ROWS_AT_ONCE):
                    rows = slice(row, row + ROWS_AT_ONCE)
                    total[rows] += np.einsum("rw,rw->r", by_far.take(far_at[rows], 0), by_near.take(near_at[rows], 0))
        safe = np.isfinite(total) & (total > 1e-30 * most)
        out = np.log(np.where(safe, total, 1))
        for rows in np.array_split(np.flatnonzero(~safe), (~safe).sum() // ROWS_AT_ONCE + 1):
            scores = self.guess(far[rows], near[rows]) @ rivals.T
            top = scores.max(axis=1, keepdims=True)
            out[rows] = top[:, 0] + np.log(np.exp(scores - top).sum(axis=1))
        return out


def first_vectors(classes: np.ndarray, hashes: np.ndarray, word_classes: np.ndarray, counts: np.ndarray, totals: np.ndarray) -> tuple[WordVectors, np.ndarray]:
    """Give frequent words the vectors of their class; also return the share of every word and class.

    ``totals`` counts all words of each class. The model then equals that of the classes alone.
    """
    kind = np.concatenate([np.arange(CLASSES), word_classes])
    others = totals - np.bincount(word_classes, counts, CLASSES)
    order = np.argsort(kind, kind="stable")
    kind, uses = kind[order], np.concatenate([others, counts])[order] + 0.5
    number = np.empty(len(order), np.int64)
    number[order] = np.arange(len(order))
    inside = uses / np.bincount(kind, uses, CLASSES)[kind]
    parts = np.concatenate([classes[:, kind], classes], axis=1)
    parts[2, : len(kind), -1] += np.log(inside)
    by_hash = np.argsort(hashes)
    vectors = WordVectors(parts, np.searchsorted(kind, np.arange(CLASSES + 1)), hashes[by_hash], number[CLASSES:][by_hash])
    return vectors, np.concatenate([uses / uses.sum(), (totals + 0.5) / (totals + 0.5).sum()])


def trained_on(texts: Iterator[list[bytes]], start: WordVectors, share: np.ndarray, rate: float, noise: int) -> tuple[np.ndarray, np.ndarray]:
    """The vectors after training on some texts, and how often these use each row."""
    parts, squares, words, rng = start.parts.copy(), np.ones_like(start.parts), Words(word_class, 200_000), np.random.default_rng(5)
    n_words, uses = start.first[-1], np.zeros(len(share), np.int64)
    upto = [np.cumsum(share[:n_words], dtype=np.float64), np.cumsum(share[n_words:], dtype=np.float64)]
    usual = np.log(noise * share)
    kind = n_words + np.searchsorted(start.first, np.arange(n_words), side="right") - 1
    for some_texts in texts:
        numbers, sizes = words.read(some_texts)
        tokens, at = with_ends(start.of(words.hashes, words.classes)[numbers], sizes, n_words - 1)
        rng.shuffle(at)
        seen = np.bincount(tokens[at], minlength=len(share))
        uses += seen + np.bincount(kind, seen[:n_words], len(share)).astype(np.int64)
        for some in np.array_split(at, -(-len(at) // BATCH)):
            rivals = np.concatenate([drawn(upto[0], noise, rng, evenly=True), n_words + drawn(upto[1], noise, rng, evenly=True)])
            contrast(parts, squares, tokens[some - 2], tokens[some - 1], [tokens[some], kind[tokens[some]]], rivals, usual, rate)
    return parts, uses


def train_words(texts: DataFrame, start: WordVectors, share: np.ndarray, tasks: int = 2048, rate: float = 0.05, noise: int = 32) -> WordVectors:
    """Train the vectors on all texts, each task on its own, and average what they learned.

    A task weighs as much as it has uses of a word. At most ``tasks`` tasks train, so that their
    results stay few.
    """
    shared = texts.sparkSession.sparkContext.broadcast((start, share.astype(np.float32)))

    def train(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        begin, share = shared.value
        parts, uses = trained_on(slices(b.column(0) for b in batches), begin, share, rate, noise)
        used = np.flatnonzero(uses)
        if not len(used):  # a task without texts
            return
        change = (parts - begin.parts)[:, used].transpose(1, 0, 2).reshape(len(used), -1)
        lists = pa.FixedSizeListArray.from_arrays(pa.array(change.ravel()), change.shape[1]).cast(pa.list_(pa.float32()))
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(uses[used].astype(np.float64)), lists], ["row", "uses", "change"])

    learned = texts.coalesce(tasks).mapInArrow(train, "row long, uses double, change array<float>")
    moves = [F.sum(F.col("uses") * F.col("change")[i]).alias(f"move{i}") for i in range(3 * (WIDTH + 1))]
    total = learned.groupBy("row").agg(F.sum("uses").alias("uses"), *moves).toArrow()
    parts = start.parts.copy()
    if total.num_rows:
        row, uses, *moves = (c.to_numpy() for c in total.columns)
        parts[:, row] += (np.stack(moves, axis=1) / uses[:, None]).reshape(len(row), 3, -1).transpose(1, 0, 2)
    return WordVectors(parts, start.first, start.hashes, start.numbers)


@dataclass
class LanguageModel:
    """Vectors, shares of words without vectors of their own, and the counts of all words."""

    vectors: WordVectors
    known: np.ndarray  # log10 share of the class's other words that goes to each use of one in training
    unseen: np.ndarray  # log10 share of them that an unseen word gets
    total: int
    vocabulary: int
    hashes: np.ndarray  # of the frequent words, ascending
    counts: np.ndarray
    others: DataFrame = field(repr=False)  # id, n of all other words


def most_frequent(words: DataFrame, most: int, least_uses: int = 1) -> int:
    """The least count from which on at most ``most`` words are as frequent."""
    sizes = words.where(F.col("n") >= least_uses).groupBy("n").agg(F.count("*").alias("words")).orderBy(F.desc("n")).limit(most).toArrow()
    fits = np.cumsum(sizes["words"].to_numpy()) <= most
    return int(sizes["n"].to_numpy()[fits].min()) if fits.any() else 1 << 62


def learn_language_model(texts: DataFrame, least_uses: int = 400, most_vectors: int = 1 << 15) -> LanguageModel:
    """Learn from a one-column table of texts; every text counts, null as an empty one.

    Words used ``least_uses`` times or more get vectors of their own, at most ``most_vectors`` words.
    An unseen word gets the share that words seen once have among the others of its class. Without any
    text all classes are about equally likely.
    """
    counted = saved(count_corpus(texts), "language-model")
    words = counted.where("kind = 0")
    border = most_frequent(words, FREQUENT_WORDS)
    frequent = words.where(F.col("n") >= border).select("id", "class", "n").toArrow().sort_by("id")
    ids, classes, counts = (frequent[c].to_numpy() for c in ("id", "class", "n"))
    own = (counts >= most_frequent(words, most_vectors, least_uses)) & (classes != END)
    facts = words.groupBy("class").agg(F.sum("n").alias("n"), F.count("*").alias("types"), F.sum((F.col("n") == 1).cast("long")).alias("once")).collect()
    total, once = np.zeros(CLASSES), np.zeros(CLASSES)
    for row in facts:
        total[row["class"]], once[row["class"]] = row["n"], row["once"]
    others = total - np.bincount(classes[own], counts[own], CLASSES)
    rare = np.clip((once + 0.5) / (others + 1), 1e-9, 0.5)
    rare[END] = 1e-12
    series = counted.where("kind = 1").select("id", "n").toArrow()  # at most CLASSES ** 3 rows
    by_class = np.zeros((3, CLASSES, WIDTH + 1), np.float32)
    by_class[1, :, -1] = 1
    if series.num_rows:
        order = np.argsort(series["id"].to_numpy())
        by_class = train_classes(series["id"].to_numpy()[order], series["n"].to_numpy()[order])
    start, share = first_vectors(by_class, ids[own], classes[own], counts[own], total)
    return LanguageModel(
        train_words(texts, start, share), np.log10((1 - rare) / np.maximum(others, 1)), np.log10(rare), int(total.sum()), sum(r["types"] for r in facts),
        ids, counts, words.where(F.col("n") < border).select("id", F.col("n").alias("count")),
    )


def score_texts(docs: DataFrame, model: LanguageModel, text: str = "text", key: str = "doc_id") -> DataFrame:
    """Score every text: key, n_tokens, n_known, base_score and score (both log10 probabilities).

    A text is its words between ASCII white space, with A to Z as lower case, and one end token; a
    null text has the end token alone. ``base_score`` is the unigram model with one added to every
    count. Rows with the same key are scored one by one and all returned.
    """
    spark = docs.sparkSession
    shared = spark.sparkContext.broadcast((model.vectors, model.known, model.hashes, model.counts))
    floor = math.log10(model.total + model.vocabulary + 1)
    words = Words(word_class)

    @F.arrow_udf("struct<n:long,found:long,base:double,score:double,rest:array<struct<id:long,class:int,times:int>>>")
    def score(texts: pa.Array) -> pa.Array:
        vectors, known, hashes, counts = shared.value
        out = []
        for part in slices([texts]):
            numbers, sizes = words.read(part)
            at = np.searchsorted(hashes, words.hashes)
            at[at == len(hashes)] = 0
            count = np.where(hashes[at] == words.hashes, counts[at], 0) if len(hashes) else np.zeros(len(at), np.int64)
            classes = words.classes[numbers]
            units = vectors.of(words.hashes, words.classes)[numbers]
            tokens, at = with_ends(units, sizes, vectors.first[-1] - 1)
            heads = np.cumsum(sizes + 1) - (sizes + 1)
            place, ends = np.arange(len(numbers)) + np.repeat(np.arange(len(sizes)), sizes), heads + sizes
            own, base, found = np.zeros(len(at)), np.zeros(len(at)), np.zeros(len(at), np.int64)
            n = count[numbers]
            shared_out = (n > 0) & (units == vectors.first[classes])
            own[place] = np.where(shared_out, known[classes] + np.log10(np.maximum(n, 1)), 0)
            base[place], found[place] = np.log10(n + 1), n > 0
            end_count = counts[np.searchsorted(hashes, 0)] if len(hashes) and hashes[min(np.searchsorted(hashes, 0), len(hashes) - 1)] == 0 else 0
            base[ends], found[ends] = math.log10(end_count + 1), end_count > 0
            sums = [np.add.reduceat(v, heads) for v in (found, base, vectors.log_chances(tokens, at) + own)]
            text_of = np.repeat(np.arange(len(sizes)), sizes)
            pairs, times = np.unique(text_of[n == 0] * len(words.hashes) + numbers[n == 0], return_counts=True)
            texts_of, rest = np.divmod(pairs, max(1, len(words.hashes)))
            items = [pa.array(words.hashes[rest]), pa.array(words.classes[rest].astype(np.int32)), pa.array(times.astype(np.int32))]
            begins = np.searchsorted(texts_of, np.arange(len(sizes) + 1)).astype(np.int32)
            lists = pa.ListArray.from_arrays(pa.array(begins), pa.StructArray.from_arrays(items, ["id", "class", "times"]))
            out.append(pa.StructArray.from_arrays([*map(pa.array, (sizes + 1, *sums)), lists], ["n", "found", "base", "score", "rest"]))
        return pa.concat_arrays(out)

    scored = docs.select(F.col(key).alias("key"), score(F.col(text)).alias("s")).withColumn("row", F.monotonically_increasing_id())
    scored = saved(scored.select("key", "row", "s.*"), "language-model")
    # counts of words that are not among the frequent ones
    shares = spark.createDataFrame([(i, float(a), float(b)) for i, (a, b) in enumerate(zip(model.known, model.unseen))], "class int, known double, unseen double")
    rare = scored.select("row", F.explode("rest").alias("w")).select("row", "w.*").join(F.broadcast(shares), "class")
    rare = rare.join(model.others, "id", "left")
    seen = F.col("count").isNotNull()
    more = rare.groupBy("row").agg(
        F.sum(F.when(seen, F.col("times")).otherwise(0)).alias("more_found"),
        F.sum(F.when(seen, F.log10(F.col("count") + 1) * F.col("times")).otherwise(0.0)).alias("more_base"),
        F.sum(F.when(seen, F.log10("count") + F.col("known")).otherwise(F.col("unseen")) * F.col("times")).alias("more_score"),
    )
    joined = scored.drop("rest").join(more, "row", "left")
    plus = lambda a, b: F.col(a) + F.coalesce(F.col(b), F.lit(0))
    return joined.select(
        F.col("key").alias(key),
        F.col("n").alias("n_tokens"),
        plus("found", "more_found").cast("long").alias("n_known"),
        (plus("base", "more_base") - F.col("n") * floor).alias("base_score"),
        plus("score", "more_score").alias("score"),
    )
