"""Recurring phrases against a count of all runs. All texts are made up for the tests."""

import random
import re
from collections import defaultdict

import pyarrow as pa
import pytest

from keyphrase.operators.repeats import few_words, repeated_phrases
from keyphrase.plans import passage_jobs
from tests.conftest import sf_dir


def every_repeat(texts):
    """Places and texts of every run of three or more words, less those that a longer run stands for."""
    places, holders = defaultdict(int), defaultdict(set)
    for i, text in enumerate(set(texts) - {None}):
        for segment in re.split(r"[^ \w]|[\d_]", text.lower()):
            words = tuple(segment.split())
            for a in range(len(words)):
                for b in range(a + 3, len(words) + 1):
                    places[words[a:b]] += 1
                    holders[words[a:b]].add(i)
    longer = {(run[cut], places[run]) for run in places for cut in (slice(1, None), slice(None, -1))}
    return {(" ".join(run), len(run), n, len(holders[run])) for run, n in places.items() if n > 1 and (run, n) not in longer}


@pytest.fixture(scope="module")
def texts():
    r = random.Random(4)
    passage = " ".join(f"w{c}" for c in "abcdefghijklmnopqrstuvwxyz") + " " + " ".join("xy" + c for c in "abcdefghijklmnopqrstuvwxyz")
    made = [" ".join(r.choices(["new", "york", "is", "big,", "the", "a.", "old"], k=r.randint(0, 40))) for _ in range(60)]
    made += [f"{made[0]} {passage}", f"once {passage} then {passage}", passage[5:], "so so so so so so", "a b c", "A b c", "a b c"]
    return made + [None, "", " ", "one two", "\n"]


def test_repeats_equal_a_count_of_all_runs(spark, texts):
    df = spark.createDataFrame([(t, "x") for t in texts], "text string, words string").repartition(5)
    expected = every_repeat(texts)
    assert {tuple(r) for r in repeated_phrases(df).collect()} == expected
    assert max(n for _, n, _, _ in expected) > 48
    assert {tuple(r) for r in repeated_phrases(df.unionByName(df.limit(9))).collect()} == expected


def test_no_texts_have_no_repeats(spark):
    assert repeated_phrases(spark.createDataFrame([(None,)], "text string")).count() == 0


def test_repeats_of_passages(spark, monkeypatch):
    tables = sf_dir("sf0.001")
    short = passage_jobs.all_passages(spark, tables).filter("length(text) < 3000")
    monkeypatch.setattr(passage_jobs, "all_passages", lambda *_: short)
    rows = passage_jobs.repeated_phrases(spark, tables).collect()
    assert rows and {tuple(r) for r in rows} == every_repeat([r.text for r in short.collect()])


def test_few_words_are_keyed_at_once():
    sizes = [300, 0, 70, 90, 5, 5, 1000, 1, 99]
    rows = {"text_id": list(range(len(sizes))), "word_values": [list(range(n)) for n in sizes]}
    batch = pa.RecordBatch.from_pydict(rows)
    parts = list(few_words(batch, 100))
    assert pa.Table.from_batches(parts).to_pydict() == rows
    assert all(sum(map(len, part["word_values"].to_pylist()[:-1])) < 100 for part in parts)
    assert list(few_words(batch.slice(0, 0), 100)) == []
