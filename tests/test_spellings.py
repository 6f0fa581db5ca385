"""Spellings against a comparison of all pairs."""

import re
import unicodedata

from pyspark.sql import functions as F

from keyphrase.operators.spellings import match_spellings
from keyphrase.plans import count_jobs
from tests.conftest import sf_dir


def plain(phrase):
    kept = "".join(c for c in unicodedata.normalize("NFC", phrase.lower()) if c == " " or unicodedata.category(c)[0] in "LMN")
    return re.sub(" +", " ", kept).strip(" ")


def near(a, b):
    """One letter more, less or other, or two neighbouring letters exchanged."""
    if a == b:
        return True
    if min(len(a), len(b)) < 10 or abs(len(a) - len(b)) > 1:
        return False
    i = next((i for i, (x, y) in enumerate(zip(a, b)) if x != y), min(len(a), len(b)))
    if len(a) != len(b):
        long, short = max(a, b, key=len), min(a, b, key=len)
        return any(long[:j] + long[j + 1 :] == short and long[j].isalpha() for j in (i,))
    if a[i + 1 :] == b[i + 1 :]:
        return a[i].isalpha() and b[i].isalpha()
    return a[i : i + 2] == b[i : i + 2][::-1] and a[i + 2 :] == b[i + 2 :] and a[i : i + 2].isalpha()


def expected(counts):
    forms = {p: plain(p) for p in counts}
    out = set()
    for phrase, form in forms.items():
        main = min((p for p, other in forms.items() if form and other and near(form, other)), key=lambda p: (-counts[p], p.encode()), default=phrase)
        if main != phrase:
            out.add((phrase, main, counts[phrase], counts[main]))
    return out


def test_made_up_spellings(spark):
    counts = {
        "Golden Gate": 50, "golden gate": 90, "golden  gate": 3, "golden, gate": 2, "goldne gate": 1, "golden gat": 4, "golden gaté": 2,
        "golden gaté": 5, "goldengate": 7, "golden gates": 95, "old gate": 9, "old gates": 2, "route 1966 a": 5, "route 1965 a": 9,
        "! ?": 4, " ": 2, "aabbccddee f": 3, "aabbcddee f": 3, "𐐀bcdefghi jk": 2, "𐐀bcdefghi jj": 4, "𐐨bcdefghi kj": 9, "the ten chars": 1,
    }
    df = spark.createDataFrame(list(counts.items()), "phrase string, n long")
    assert {tuple(r) for r in match_spellings(df).collect()} == expected(counts)
    assert match_spellings(df.limit(0)).count() == 0


def test_spellings_of_the_count_files(spark):
    tables = sf_dir("sf0.001")
    bigrams = count_jobs.phrase_counts(spark, tables).filter("is_bigram")
    counts = {r.phrase: r.n for r in bigrams.select("phrase", (F.col("bg_count") + F.col("fg_count")).alias("n")).collect()}
    found = {tuple(r) for r in count_jobs.match_phrase_spellings(spark, tables).collect()}
    assert found and found == expected(counts)


def test_spellings_broadcast_no_table(spark, no_broadcast):
    df = spark.createDataFrame([("golden gate", 9), ("golden gates", 2), ("Golden Gate", 3)], "phrase string, n long")
    assert {r.phrase: r.main_phrase for r in match_spellings(df).collect()} == {"golden gates": "golden gate", "Golden Gate": "golden gate"}
