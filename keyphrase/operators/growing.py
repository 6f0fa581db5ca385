"""Phrases of any length, grown by joining neighbouring tokens that belong together.

In every round the pairs of neighbouring tokens are scored over all texts. A pair qualifies when it
is frequent enough and its tokens meet far more often than chance predicts. Its occurrences become
single tokens, and the next round sees these as words. The work ends when no pair qualifies.

All texts are counted once. After each round only the segments in which tokens were joined are
counted again, as they were and as they are, and the differences are added to the counts.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from keyphrase.functions.words import has_stop_word, segment_words, text_segments
from keyphrase.plans.common import materialise


def _pairs(segments: DataFrame) -> DataFrame:
    pairs = F.arrays_zip(F.col("tokens").alias("a"), F.slice("tokens", 2, F.size("tokens")).alias("b"))
    return segments.filter(F.size("tokens") > 1).select("segment", F.posexplode(pairs).alias("at", "pair")).select(
        "segment", "at", "pair.a", "pair.b"
    ).filter("b is not null")


def count_uses(segments: DataFrame) -> DataFrame:
    """``a, b, n``: uses of every token (``b`` is null) and of every pair of neighbours.

    Uses among the ``tokens`` count up and those among the tokens ``before`` count down.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            words = pa.concat_arrays([c.flatten() for c in batch.columns]).dictionary_encode()
            sizes = np.concatenate([pc.fill_null(c.value_lengths(), 0).to_numpy(zero_copy_only=False) for c in batch.columns])
            segment, code = np.repeat(np.arange(len(sizes)), sizes), words.indices.to_numpy().astype(np.int64)
            change = np.where(segment < batch.num_rows, 1, -1)
            inside = np.flatnonzero(segment[1:] == segment[:-1])
            # a pair has the number of its first token and one more than that of its second; single tokens have 0
            ids = np.concatenate([code, code[inside]]) * (len(words.dictionary) + 1)
            ids[len(code) :] += code[inside + 1] + 1
            found, place = np.unique(ids, return_inverse=True)
            n = np.bincount(place, np.concatenate([change, change[inside]]), len(found)).astype(np.int64)
            first, second = np.divmod(found[n != 0], len(words.dictionary) + 1)
            second = words.dictionary.take(pa.array(second - 1, mask=second == 0))
            yield pa.RecordBatch.from_arrays([words.dictionary.take(pa.array(first)), second, pa.array(n[n != 0])], ["a", "b", "n"])

    return segments.select("tokens", "before").mapInArrow(count, "a string, b string, n long").groupBy("a", "b").agg(F.sum("n").alias("n"))


def needed_uses(uses: DataFrame, min_count: int) -> DataFrame:
    """The counts of single tokens, and of the pairs that can qualify now or later.

    Joining tokens makes no new neighbours of two single words, so such a pair never gains uses. Pairs
    that hold a stop word stay apart.
    """
    can_gain = F.col("a").contains(" ") | F.col("b").contains(" ")
    usable = ((F.col("n") >= min_count) | can_gain) & ~has_stop_word(F.concat_ws(" ", "a", "b"))
    return uses.filter((F.col("n") > 0) & (F.col("b").isNull() | usable))


def qualifying_pairs(uses: DataFrame, min_count: int, min_lift: float) -> DataFrame:
    """``a, b, n, lift`` of the counted pairs to join; lift = ln(n(ab) * N / (n(a) * n(b))).

    One occurrence is taken off the pair's count for every ``min_count`` it needs, as rare pairs
    of rare words would otherwise rank highest.
    """
    tokens = uses.filter("b is null")
    total = tokens.agg(F.coalesce(F.sum("n"), F.lit(0))).first()[0]
    firsts, seconds = tokens.select("a", F.col("n").alias("n_a")), tokens.select(F.col("a").alias("b"), F.col("n").alias("n_b"))
    lift = F.ln((F.col("n") - min_count + 1) * F.lit(float(total)) / (F.col("n_a").cast("double") * F.col("n_b")))
    found = uses.filter(F.col("b").isNotNull() & (F.col("n") >= min_count)).join(firsts, "a").join(seconds, "b")
    return found.select("a", "b", "n", lift.alias("lift")).filter(F.col("lift") >= min_lift)


def join_pairs(segments: DataFrame, pairs: DataFrame) -> DataFrame:
    """Turn occurrences of ``pairs`` into single tokens; of overlapping ones the best lift wins.

    ``before`` holds the former tokens of the segments that changed and is null for all others.
    """
    along = Window.partitionBy("segment").orderBy("at")
    hits = _pairs(segments).join(pairs.select("a", "b", "lift"), ["a", "b"]).select("segment", "at", "lift")
    before_at, before = F.lag("at").over(along), F.lag("lift").over(along)
    after_at, after = F.lead("at").over(along), F.lead("lift").over(along)
    beaten = ((before_at == F.col("at") - 1) & (before >= F.col("lift"))) | ((after_at == F.col("at") + 1) & (after > F.col("lift")))
    chosen = hits.withColumn("beaten", F.coalesce(beaten, F.lit(False))).filter(~F.col("beaten"))
    # stored first: when few segments change, their places are sent to the others, which then stay where they are
    places = materialise(chosen.groupBy("segment").agg(F.collect_list("at").alias("places")), "phrase_places")
    joined = F.transform(
        "tokens",
        lambda t, i: F.when(F.array_contains("places", i), F.concat_ws(" ", t, F.get("tokens", i + 1))).when(
            ~F.array_contains("places", i - 1), t
        ),
    )
    changed = F.col("places").isNotNull()
    tokens = F.when(changed, F.array_compact(joined)).otherwise(F.col("tokens"))
    return segments.join(places, "segment", "left").select("segment", tokens.alias("tokens"), F.when(changed, F.col("tokens")).alias("before"))


def grow_phrases(texts: DataFrame, key: str, min_count: int = 5, min_lift: float = 4.0) -> DataFrame:
    """``phrase, words, n, lift`` of the phrases longer than two words.

    ``n`` counts the places where the phrase stands as one token at the end, at least
    ``min_count``; places inside a longer phrase count for that one. ``lift`` is the best with which
    its last two parts were joined. NULL and empty texts add nothing; phrases never
    cross punctuation.
    """
    pieces = texts.select(key, F.posexplode(F.transform(text_segments("text"), segment_words)).alias("piece", "tokens"))
    before = F.lit(None).cast("array<string>").alias("before")
    segments = pieces.filter(F.size("tokens") > 0).select(F.struct(key, "piece").alias("segment"), "tokens", before)
    segments = materialise(segments, "phrase_segments")
    uses = materialise(needed_uses(count_uses(segments), min_count), "token_uses")
    joined = []
    while True:
        pairs = materialise(qualifying_pairs(uses, min_count, min_lift), "phrase_pairs")
        joined.append(pairs.select(F.concat_ws(" ", "a", "b").alias("phrase"), "lift"))
        if pairs.isEmpty():
            break
        segments = materialise(join_pairs(segments.select("segment", "tokens"), pairs), "phrase_segments")
        changes = count_uses(segments.filter("before is not null"))
        uses = uses.unionByName(changes).groupBy("a", "b").agg(F.sum("n").alias("n"))
        uses = materialise(needed_uses(uses, min_count), "token_uses")
    lifts = joined[0]
    for more in joined[1:]:
        lifts = lifts.unionByName(more)
    lifts = lifts.groupBy("phrase").agg(F.max("lift").alias("lift"))
    words = F.size(F.split("phrase", " "))
    final = segments.select(F.explode("tokens").alias("phrase")).filter(words > 2)
    counted = final.groupBy("phrase").agg(F.count(F.lit(1)).alias("n")).filter(F.col("n") >= min_count)
    return counted.join(lifts, "phrase").select("phrase", words.alias("words"), "n", "lift")
