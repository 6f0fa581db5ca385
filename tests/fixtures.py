"""A small hand-made corpus with known counts, totals, features and scores.

Rows are made up for the tests; expected values follow from the scoring formulas.
"""

UNIGRAM_LINES = """new\t1960\t30
new\t1960\t10
new\t1970\t50
york\t1960\t20
york\t1980\t25
space\t1960\t25
space\t1970\t5
race\t1960\t15
race\t1990\t10
very\t1960\t8
very\t1970\t12
disco\t1970\t9
the\t1960\t500
The\t1960\t7""".split("\n")

BIGRAM_LINES = """new york\t1960\t18
new york\t1970\t20
new york\t1980\t22
space race\t1960\t12
very very\t1960\t2
very very\t1970\t3
disco music\t1970\t6
the race\t1960\t40
race to\t1960\t9
The race\t1960\t3
new race\t1961\t4""".split("\n")

EXPECTED_STATS = {
    "total_bg_bigrams": 55,
    "total_fg_bigrams": 35,
    "total_fg_unigrams": 115,
    "unique_bg_bigrams": 6,
    "unique_fg_bigrams": 6,
    "unique_fg_unigrams": 7,
}

# phrase: (bg_x, fg_x, bg_xy, fg_xy, bg_y, fg_y)
EXPECTED_FEATURES = {
    "The race": (0, 7, 0, 3, 10, 15),
    "disco music": (9, 0, 6, 0, 0, 0),
    "new race": (50, 40, 4, 0, 10, 15),
    "new york": (50, 40, 42, 18, 25, 20),
    "space race": (5, 25, 0, 12, 10, 15),
    "very very": (12, 8, 3, 2, 12, 8),
}

# phrase: (score, phraseness, informativeness)
EXPECTED_SCORES = {
    "The race": (0.410959051566, 0.236949670240, 0.174009381326),
    "disco music": (0.105996626126, 0.143767561531, -0.037770935405),
    "new race": (-0.043995777589, -0.014431482102, -0.029564295487),
    "new york": (0.769896292937, 0.964279889086, -0.194383596149),
    "space race": (1.709336794478, 0.770086428281, 0.939250366197),
    "very very": (0.198164845008, 0.190143889519, 0.008020955489),
}


def count_line_rows(unigram_lines=UNIGRAM_LINES, bigram_lines=BIGRAM_LINES, written_at=None):
    """Rows of (source, shard, line_no, written_at, line) for the two count tables."""
    import datetime

    ts = written_at or datetime.datetime(2024, 2, 1, tzinfo=datetime.timezone.utc)
    rows = []
    for source, lines in (("unigram_lines", unigram_lines), ("bigram_lines", bigram_lines)):
        for i, line in enumerate(lines, start=1):
            rows.append((source, f"{source}/part-0", i, ts, line))
    return rows


LINE_SCHEMA = "source string, shard string, line_no bigint, written_at timestamp, line string"
