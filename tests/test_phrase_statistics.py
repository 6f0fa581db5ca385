"""Change points, significance and the pair model against plain Python and reference SQL."""

import datetime
import itertools
import math
import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest

from keyphrase.functions.words import DEFAULT_STOP_WORDS
from keyphrase.operators import bursts, change_points, significance
from keyphrase.operators.foregrounds import decade_labels
from keyphrase.operators.pair_model import PAIR_MODEL_SQL, pair_model
from keyphrase.plans import count_jobs, passage_jobs
from keyphrase.streaming import jobs as streams
from tests.conftest import sf_dir
from tests.oracle import assert_same_rows, duckdb_result


def passages(spark, tables):
    """Label and different bigrams without stop words of every passage with a text."""
    for row in passage_jobs.all_passages(spark, tables).collect():
        segments = [re.findall(r"[^\W\d_]+", s) for s in re.split(r"[^ \w]|[\d_]", row.text.lower())]
        pairs = {f"{a} {b}" for s in segments for a, b in zip(s, s[1:]) if not {a, b} & set(DEFAULT_STOP_WORDS)}
        yield row.text, row.decade, pairs


def xlogy(x, y):
    return x * math.log(y) if x else 0.0


def divisions(holding, texts):
    """Every division into runs, best first."""
    size, price = len(texts), math.log(sum(texts))
    for n in range(size):
        for cuts in itertools.combinations(range(1, size), n):
            runs = list(zip((0, *cuts), (*cuts, size)))
            sums = [(sum(holding[a:b]), sum(texts[a:b])) for a, b in runs]
            fit = sum(xlogy(r, r / d) + xlogy(d - r, 1 - r / d) for r, d in sums if d)
            yield round(price * n - fit, 9), n, cuts


def test_changes_are_the_best_division_of_all():
    r = random.Random(2)
    for _ in range(60):
        texts = [r.choice([0, 3, 20, 50]) for _ in range(8)] + [9]
        share = r.choice([0.05, 0.5, 0.9])
        counts = [sum(r.random() < (share if i < 4 else 1 - share) for _ in range(d)) for i, d in enumerate(texts)]
        found = change_points.find_changes(np.array([counts]), np.array(texts), math.log(sum(texts)))[0]
        assert tuple(c["period"] for c in found) == min(divisions(counts, texts))[2]


def test_change_points_of_passages(spark):
    tables = sf_dir("sf0.001")
    labels, texts, holding = decade_labels(), Counter(), defaultdict(Counter)
    for _, decade, pairs in passages(spark, tables):
        if decade in labels:
            texts[decade] += 1
            for phrase in pairs:
                holding[phrase][decade] += 1
    shown = np.array([texts[d] for d in labels])
    expected = set()
    for phrase, counts in holding.items():
        for c in change_points.find_changes(np.array([[counts[d] for d in labels]]), shown, math.log(shown.sum()))[0]:
            expected.add((phrase, labels[c["period"]], c["before"], c["after"]))
    assert expected and {tuple(r) for r in passage_jobs.phrase_change_points(spark, tables).collect()} == expected


def test_significant_phrases_equal_a_sorted_step_up(spark):
    tables = sf_dir("sf0.01")
    sides = {(text, decade == "1960"): pairs for text, decade, pairs in passages(spark, tables) if decade is not None}
    size = Counter(side for _, side in sides)
    counts = {side: Counter(p for (_, s), pairs in sides.items() if s == side for p in pairs) for side in (True, False)}
    tests = []
    for phrase in counts[True] | counts[False]:
        fg, bg = counts[True][phrase], counts[False][phrase]
        cells = [(fg, size[True], fg + bg), (bg, size[False], fg + bg)]
        cells += [(size[True] - fg, size[True], len(sides) - fg - bg), (size[False] - bg, size[False], len(sides) - fg - bg)]
        g2 = max(2 * sum(xlogy(n, n * len(sides) / (side * row)) if n else 0 for n, side, row in cells), 0)
        tests.append((math.erfc(math.sqrt(g2 / 2)), phrase, fg, bg, g2))
    tests.sort()
    last = max((k for k, t in enumerate(tests, 1) if t[0] <= 0.05 * k / len(tests)), default=0)
    expected = {t[1]: t[2:] for t in tests if last and t[0] <= tests[last - 1][0] * (1 + 1e-9)}
    got = {r.phrase: (r.fg_texts, r.bg_texts, r.g2) for r in passage_jobs.significant_phrases(spark, tables).collect()}
    assert expected and set(got) == set(expected)
    assert all(got[p] == pytest.approx(expected[p]) for p in got)


def test_nothing_is_significant_without_tests(spark):
    none = spark.createDataFrame([], "text string, is_foreground boolean")
    assert significance.significant_phrases(none, passage_jobs.different_bigrams()).count() == 0


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_pair_model_equals_reference_sql(spark, scale):
    model = count_jobs.build_language_model(spark, sf_dir(scale))
    assert_same_rows(model, duckdb_result(sf_dir(scale), PAIR_MODEL_SQL), ("prob", "backoff"))


def test_pair_probabilities_sum_to_one(spark):
    rows = [("new york", 3), ("new york", 2), ("new race", 1), ("space race", 1), ("old race", 2), ("york new", 0), ("one", 4), ("a  b", 2), (" x", 1)]
    model = {(r.context, r.word): r for r in pair_model(spark.createDataFrame(rows, "phrase string, n long")).collect()}
    words = [word for context, word in model if not context]
    assert sorted(words) == ["new", "old", "race", "space", "york"]
    for first in words:
        after = lambda w: model[first, w].prob if (first, w) in model else model["", first].backoff * model["", w].prob
        assert sum(map(after, words)) == pytest.approx(1)
    assert pair_model(spark.createDataFrame([], "phrase string, n long")).count() == 0


def test_bursts_are_the_best_days_of_all():
    r = random.Random(7)
    for _ in range(80):
        size = r.randint(1, 9)
        texts = np.array([r.choice([0, 4, 20]) for _ in range(size)]) + (np.arange(size) == 0)
        holding = np.array([min(int(d), r.choice([0, 0, 1, 6])) for d in texts])
        share = holding.sum() / texts.sum()
        if share >= 0.5:
            continue
        gain = holding * math.log(2) + (texts - holding) * math.log((1 - 2 * share) / (1 - share))

        def badness(days):
            runs = sum(d and not before for d, before in zip(days, (0, *days)))
            return round(runs * math.log(size) - sum(g for g, d in zip(gain, days) if d), 9), sum(days), [-d for d in days]

        best = min(itertools.product((0, 1), repeat=size), key=badness)
        found = bursts.burst_days(gain[None, :], math.log(size))[0]
        assert tuple(found.astype(int)) == best


def test_bursts_of_arriving_passages(spark, tmp_dir):
    """Passages made up for the test: a phrase is in the news for three days, one of them arriving late."""
    rows = [(i, datetime.datetime(2024, 2, 1 + i % 20, 12), f"word{i} other{i}. usual story") for i in range(0, 400, 2)]
    news = [(1000 + i, datetime.datetime(2024, 2, 7 + i % 3, 9), "great flood") for i in range(30)]
    write = lambda name, part: spark.createDataFrame(
        [(i, None, None, at, at, text) for i, at, text in part],
        "passage_id long, decade string, source string, published_on timestamp, received_at timestamp, text string",
    ).coalesce(1).write.parquet(f"{tmp_dir}/{name}.parquet")
    write("passages", rows + [r for r in news if r[1].day != 8] + news[:3])
    run = lambda: [(r.phrase, r.first_day.day, r.last_day.day, r.passages) for r in streams.stream_phrase_bursts(spark, tmp_dir, f"{tmp_dir}/state").collect()]
    assert run() == [("great flood", 7, 9, 21)]
    write("passages-late", [r for r in news if r[1].day == 8] + news[:3])
    assert run() == [("great flood", 7, 9, 30)]


def test_dates_of_passages(spark):
    tables = sf_dir("sf0.001")
    texts = []
    for row in passage_jobs.all_passages(spark, tables).collect():
        segments = [re.findall(r"[^\W\d_]+", s) for s in re.split(r"[^ \w]|[\d_]", row.text.lower())]
        pairs = Counter(f"{a} {b}" for s in segments for a, b in zip(s, s[1:]) if not {a, b} & set(DEFAULT_STOP_WORDS))
        texts.append(((row.collection, row.passage_id), row.decade, pairs))
    counts, holders = defaultdict(Counter), Counter()
    for _, decade, pairs in texts:
        if decade is not None and pairs:
            counts[decade].update(pairs)
            holders.update(pairs.keys())
    expected = {}
    for key, decade, pairs in texts:
        used = {p: k for p, k in pairs.items() if holders[p] > (decade is not None)}
        logs = {}
        for label, n in counts.items() if used else ():
            mine = pairs if label == decade else Counter()
            total = n.total() - mine.total() + len(holders)
            logs[label] = sum(k * math.log((n[p] - mine[p] + 1) / total) for p, k in used.items())
        if used:
            guess = min(logs, key=lambda label: (-round(logs[label], 6), label))
            expected[key] = (decade, guess, pytest.approx(logs[guess]))
    got = {(r.collection, r.passage_id): (r.decade, r.guess, r.log_prob) for r in passage_jobs.date_passages(spark, tables).collect()}
    assert got == expected and len(got) > 20
