"""Key phrases of single texts, and phrases of any length."""

import random

from pyspark.sql import functions as F

from keyphrase.functions.words import is_bigram
from keyphrase.operators.counts import drop_stop_phrases
from keyphrase.operators.features import bigram_features
from keyphrase.operators.foregrounds import score_foregrounds, top_foreground_phrases
from keyphrase.operators.growing import count_uses, grow_phrases
from keyphrase.operators.ngrams import count_ngrams
from keyphrase.operators.scoring import top_k_per_group
from keyphrase.operators.tagging import score_used_phrases, tag_texts
from keyphrase.session import spread_scan

TEXTS = [
    (1, "1960", "The space race, the space race! New york in space."),
    (2, "1960", "New york new york"),
    (3, "1970", "disco music in new york and disco music"),
    (4, None, "space race"),
    (5, "1970", None),
    (6, "1970", ""),
    (7, "1980", "new york new york new york"),
]


def test_used_phrases_score_as_in_a_full_run(spark):
    texts = spark.createDataFrame(TEXTS, "id bigint, period string, text string")
    counts = count_ngrams(texts)
    periods = ["1960", "1970", "1980"]
    full = {(r.foreground, r.phrase): r.score for r in score_foregrounds(counts, periods).collect()}
    kept = drop_stop_phrases(counts)
    used = {(r.period, r.phrase): r.score for r in score_used_phrases(kept).collect()}
    assert set(used) == {(r.period, r.phrase) for r in kept.filter(is_bigram("phrase")).collect()}
    assert all(abs(full[key] - score) < 1e-12 for key, score in used.items())


def test_best_phrases_of_each_text(spark):
    texts = spark.createDataFrame(TEXTS, "id bigint, period string, text string")
    scores = score_used_phrases(drop_stop_phrases(count_ngrams(texts)))
    values = {(r.period, r.phrase): r.score for r in scores.collect()}
    own = {1: {"space race": 2, "new york": 1}, 2: {"new york": 2, "york new": 1},
           3: {"disco music": 2, "new york": 1}, 7: {"new york": 3, "york new": 2}}
    expected = set()
    for key, found in own.items():
        period = next(p for i, p, _ in TEXTS if i == key)
        best = sorted(found, key=lambda phrase: (-round(values[period, phrase], 12), phrase))[:1]
        expected |= {(key, 1, phrase, found[phrase], values[period, phrase]) for phrase in best}
    assert {tuple(r) for r in tag_texts(texts, scores, "id", k=1).collect()} == expected


def test_fixed_expression_of_four_words_is_found(spark):
    rng = random.Random(5)
    words = [f"w{chr(97 + i // 26)}{chr(97 + i % 26)}" for i in range(300)]
    rows = [(i, " ".join(rng.choices(words, k=20) + ["blue", "moon", "over", "prague"] + rng.choices(words, k=5))) for i in range(60)]
    rows += [(100, None), (101, ""), (102, "ha " * 40)]
    found = grow_phrases(spark.createDataFrame(rows, "id bigint, text string"), "id", min_count=10, min_lift=2.5)
    assert [(r.phrase, r.words, r.n) for r in found.filter(F.col("phrase").contains("moon")).collect()] == [("blue moon over prague", 4, 60)]


def test_bigrams_are_not_sorted_to_look_up_their_words(spark):
    rows = [("new york", True, 2, 3), ("new moon", True, 1, 0), ("new", False, 5, 4), ("york", False, 2, 3)]
    columns = "phrase string, is_bigram boolean, bg_count bigint, fg_count bigint"
    features = bigram_features(spark.createDataFrame(rows, columns))
    plan = features._jdf.queryExecution().sparkPlan().toString()
    assert plan.count("ShuffledHashJoin") == 2 and "SortMergeJoin" not in plan
    assert {tuple(r) for r in features.collect()} == {("new york", 5, 4, 2, 3, 2, 3), ("new moon", 5, 4, 1, 0, 0, 0)}


def test_only_what_joining_changed_is_counted_again(spark):
    rows = [(["new york", "is", "new"], ["new", "york", "is", "new"]), (["a", "b", "a", "b"], None)]
    found = count_uses(spark.createDataFrame(rows, "tokens array<string>, before array<string>").coalesce(1)).filter("n <> 0")
    assert {(r.a, r.b): r.n for r in found.collect()} == {
        ("new york", None): 1, ("new", None): -1, ("york", None): -1, ("new york", "is"): 1, ("new", "york"): -1, ("york", "is"): -1,
        ("a", None): 2, ("b", None): 2, ("a", "b"): 2, ("b", "a"): 1,
    }


def test_best_phrases_of_each_foreground_are_those_of_a_full_ranking(spark):
    rng = random.Random(3)
    words = [f"w{chr(97 + i // 26)}{chr(97 + i % 26)}" for i in range(120)]
    rows = [(" ".join(rng.choices(words, k=2)), rng.choice("ab"), rng.randint(1, 3)) for _ in range(3000)]
    rows += [(word, rng.choice("ab"), 5) for word in words] + [("new york", "c", 1), ("york", "c", 1)]
    counts = spark.createDataFrame(rows, "phrase string, period string, n bigint")
    for labels in (["a", "b", "c"], ["a", "none"]):
        full = top_k_per_group(score_foregrounds(counts, labels), "foreground", 4)
        found = top_foreground_phrases(counts, labels, 4)
        assert found.columns == full.columns
        assert sorted(map(tuple, found.collect())) == sorted(map(tuple, full.collect()))


def test_rows_of_one_row_group_are_dealt_to_all_tasks(spark, tmp_path):
    path = str(tmp_path / "texts")
    spark.range(4000).selectExpr("id", "sha2(string(id), 512) text").coalesce(1).write.parquet(path)
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "16384")  # more splits than cores, all but one empty
    try:
        dealt = spread_scan(spark.read.parquet(path))
        sizes = [r["count"] for r in dealt.groupBy(F.spark_partition_id()).count().collect()]
        assert dealt.columns == ["id", "text"] and sum(sizes) == 4000
        assert max(sizes) < 2000
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", before)
