"""Quality rules whose limits follow the data of each language and source.

Everything here is DataFrame functions. Each document is measured once; a quantile sketch of every
measure is kept per language and source. The sketch counts values in buckets whose widths grow by
a fixed factor, so sketches merge by adding counts, in any order, with the same result. A document
is rejected when a measure lies far outside what is usual for its group.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from keyphrase.llm.storage import saved

BLANKS = r"[\x20\x09-\x0D]+"
SYMBOLS = r"[#*$%&|<>]"
GROWTH = 1.02  # width factor of the sketch's buckets: quantiles are right within 2%
BROADCAST_GROUPS = 20_000
# Measure: least width of the usual range. A group in which nearly all documents have the same
# value would otherwise reject the slightest departure from it.
TOLERANCE = {"symbol_share": 0.02, "repeat_share": 0.15, "dup_line_share": 0.10, "word_length": 1.5}


def measure(docs: DataFrame, text: str = "text") -> DataFrame:
    """Add n_words, word_chars, n_symbols, n_dup_lines and n_repeat_words (all long).

    A null text counts as empty and has zeros throughout. Existing columns with these names are
    replaced, all others stay. Windows of three words are compared by 64-bit hashes.
    """
    body = F.coalesce(F.col(text), F.lit(""))
    lines = F.filter(F.split(body, "\n", -1), lambda line: line.rlike(r"[^\x20\x09-\x0D]"))
    bare = F.regexp_replace(body, SYMBOLS, "")
    found = docs.withColumns(
        {
            "_words": F.array_remove(F.split(body, BLANKS, -1), ""),
            "_lines": lines,
            "n_symbols": (F.octet_length(body) - F.octet_length(bare)).cast("long"),
        }
    )
    words = F.col("_words")
    window = F.transform(
        F.sequence(F.lit(0), F.size(words) - 3), lambda i: F.xxhash64(F.get(words, i), F.get(words, i + 1), F.get(words, i + 2))
    )
    found = found.withColumns(
        {
            "n_words": F.size(words).cast("long"),
            "word_chars": F.length(F.array_join(words, "")).cast("long"),
            "n_dup_lines": (F.size("_lines") - F.size(F.array_distinct("_lines"))).cast("long"),
            "_windows": F.when(F.size(words) > 3, window),
        }
    ).drop("_words", "_lines")
    windows = F.col("_windows")
    placed = F.sort_array(F.transform(windows, lambda h, i: F.struct(h.alias("hash"), i.alias("place"))))
    repeats = F.size(F.array_distinct(windows)) < F.size(windows)
    found = found.withColumn("_placed", F.when(repeats, placed)).drop("_windows")
    placed = F.col("_placed")
    twice = F.filter(
        placed,
        lambda w, i: F.coalesce(F.get(placed, i - 1)["hash"] == w["hash"], F.lit(False))
        | F.coalesce(F.get(placed, i + 1)["hash"] == w["hash"], F.lit(False)),
    )
    found = found.withColumn("_places", F.sort_array(F.transform(twice, lambda w: w["place"]))).drop("_placed")
    places = F.col("_places")
    # a window covers three words, or those up to the next repeated window
    covered = F.transform(places, lambda p, i: F.least(F.lit(3), F.coalesce(F.get(places, i + 1) - p, F.lit(3))))
    total = F.aggregate(covered, F.lit(0), lambda a, b: a + b)
    return found.withColumn("n_repeat_words", F.coalesce(total, F.lit(0)).cast("long")).drop("_places")


def base_failed(least_words: int = 50, most_repeated: int = 50) -> Column:
    """True for fewer than ``least_words`` words or over ``most_repeated`` percent repeated ones."""
    return (F.col("n_words") < least_words) | (100 * F.col("n_repeat_words") > most_repeated * F.col("n_words"))


def shares() -> dict[str, Column]:
    """The measures that get adaptive limits, each independent of the text's length."""
    words, chars = F.greatest("n_words", F.lit(1)), F.greatest("word_chars", F.lit(1))
    return {
        "symbol_share": F.col("n_symbols") / chars,
        "repeat_share": F.col("n_repeat_words") / words,
        "dup_line_share": F.col("n_dup_lines") / words,
        "word_length": F.col("word_chars") / words,
    }


def sketch(measured: DataFrame, groups: list[str]) -> DataFrame:
    """Counts by group, measure and bucket: one mergeable quantile sketch per group and measure."""
    pairs = F.explode(F.array(*(F.struct(F.lit(name).alias("measure"), value.alias("value")) for name, value in shares().items())))
    rows = measured.select(*groups, pairs.alias("pair")).select(*groups, "pair.*")
    bucket = F.when(F.col("value") > 1e-4, F.ceil(F.log(GROWTH, "value"))).otherwise(F.lit(-1000))
    return rows.groupBy(*groups, "measure", bucket.cast("int").alias("bucket")).agg(F.count("*").alias("n"))


def quantiles(sketches: DataFrame, groups: list[str], wanted: dict[str, float]) -> DataFrame:
    """One row per group and measure with ``n`` and a column for each wanted quantile."""
    within = Window.partitionBy(*groups, "measure")
    running = sketches.withColumns(
        {"upto": F.sum("n").over(within.orderBy("bucket")), "all": F.sum("n").over(within)}
    )
    value = F.when(F.col("bucket") > -1000, F.pow(F.lit(GROWTH), F.col("bucket"))).otherwise(F.lit(0.0))
    found = [F.min(F.when(F.col("upto") >= q * F.col("all"), value)).alias(name) for name, q in wanted.items()]
    return running.groupBy(*groups, "measure").agg(F.max("all").alias("n"), *found)


def adaptive_limits(measured: DataFrame, groups: list[str], least_docs: int, reach: float) -> DataFrame:
    """Upper and lower limit of each measure for every group, one row per group.

    The usual range is the middle half of the group's values, at least as wide as the measure's
    tolerance; the limits lie ``reach`` ranges from the median. Groups of fewer than
    ``least_docs`` documents use the merged sketch of their language, the first of ``groups``; a
    language with fewer has no limits, as those of other languages would reject its usual texts.
    Where the language is null, symbols alone are held to what is usual in all languages.
    """
    own = saved(sketch(measured, groups), "quality-sketch")
    wanted = {"low": 0.25, "middle": 0.5, "high": 0.75}
    language = F.col(groups[0])
    merged = own.groupBy(language.alias("_lang"), F.col("measure").alias("_measure"), "bucket").agg(F.sum("n").alias("n"))
    merged = quantiles(merged.withColumnRenamed("_measure", "measure"), ["_lang"], wanted)
    merged = merged.select("_lang", F.col("measure").alias("_measure"), *(F.col(c).alias(f"lang_{c}") for c in ("n", *wanted)))
    symbols = own.where("measure = 'symbol_share'").groupBy("measure", "bucket").agg(F.sum("n").alias("n"))
    overall = quantiles(symbols, [], wanted).select("measure", *(F.col(c).alias(f"all_{c}") for c in wanted))
    rows = quantiles(own, groups, wanted).join(F.broadcast(overall), "measure", "left")
    rows = rows.join(merged, language.eqNullSafe(F.col("_lang")) & (F.col("measure") == F.col("_measure")))
    low, middle, high = (
        F.when(F.col("n") >= least_docs, F.col(c)).when(F.col("lang_n") >= least_docs, F.col(f"lang_{c}")).when(language.isNull(), F.col(f"all_{c}"))
        for c in wanted
    )
    tolerance = F.element_at(F.create_map(*(F.lit(x) for pair in TOLERANCE.items() for x in pair)), F.col("measure"))
    spread = F.greatest(high - low, tolerance)
    limits = F.struct((middle - reach * spread).alias("least"), (middle + reach * spread).alias("most"))
    by_measure = [F.max(F.when(F.col("measure") == name, limits)).alias(f"{name}_limits") for name in TOLERANCE]
    return rows.groupBy(*groups).agg(*by_measure)


def judge(
    measured: DataFrame,
    groups: tuple[str, ...] = ("lang", "source"),
    least_docs: int = 100,
    reach: float = 3.0,
    broadcast_groups: int = BROADCAST_GROUPS,
) -> DataFrame:
    """Add ``base_failed`` and ``kept`` to measured documents.

    ``kept`` is false where the base rules fail or a measure lies outside the limits of the
    document's language and source; a null language or source is a group like any other. Pass a
    stored table: it is read twice. The limits are broadcast up to ``broadcast_groups`` groups
    and joined by shuffle beyond.
    """
    keys = list(groups)
    limits = saved(adaptive_limits(measured.where(~base_failed()), keys, least_docs, reach), "quality-limits")
    limits = limits.withColumnsRenamed({k: f"limit_{k}" for k in keys})
    small = limits.limit(broadcast_groups + 1).count() <= broadcast_groups
    same = [measured[k].eqNullSafe(limits[f"limit_{k}"]) for k in keys]
    joined = measured.join(F.broadcast(limits) if small else limits, same, "left")
    usual = F.lit(True)
    for name, value in shares().items():
        fits = value.between(F.col(f"{name}_limits.least"), F.col(f"{name}_limits.most"))
        usual = usual & F.coalesce(fits, F.lit(True))
    out = joined.withColumn("base_failed", base_failed()).withColumn("kept", ~F.col("base_failed") & usual)
    return out.select(*measured.drop("base_failed", "kept").columns, "base_failed", "kept")
