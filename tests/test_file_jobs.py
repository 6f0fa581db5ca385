"""Runs from text files to text files."""

import os

import pytest

from keyphrase.plans.file_jobs import rescore_run_files, score_count_files
from keyphrase.sources.text_files import number_lines, read_text_lines
from tests.fixtures import BIGRAM_LINES, EXPECTED_FEATURES, EXPECTED_SCORES, EXPECTED_STATS, UNIGRAM_LINES


def write_lines(path, lines):
    os.makedirs(os.path.dirname(path), exist_ok=True)
    with open(path, "w", encoding="utf-8", newline="") as out:
        out.write("".join(line + "\n" for line in lines))
    return path


def scores_by(rows, *keys):
    return {tuple(r[k] for k in keys): (r.score, r.phraseness, r.informativeness) for r in rows}


def test_count_files_to_score_files(spark, tmp_dir):
    unigrams = write_lines(f"{tmp_dir}/unigrams.tsv", UNIGRAM_LINES)
    write_lines(f"{tmp_dir}/bigrams/one/part-0", BIGRAM_LINES[:4] + ["broken line"])
    write_lines(f"{tmp_dir}/bigrams/two/part-0", BIGRAM_LINES[4:])
    rows = score_count_files(spark, unigrams, f"{tmp_dir}/bigrams", f"{tmp_dir}/out", run_dir=f"{tmp_dir}/run").collect()
    got = scores_by(rows, "phrase")
    assert set(got) == {(p,) for p in EXPECTED_SCORES}
    for phrase, expected in EXPECTED_SCORES.items():
        assert got[(phrase,)] == pytest.approx(expected, abs=1e-11)
    bad = spark.read.parquet(f"{tmp_dir}/run/quarantine").collect()
    assert [(r.shard.endswith("bigrams/one/part-0"), r.line_no, r.line, r.reason) for r in bad] == [(True, 5, "broken line", "too_few_fields")]


def test_strict_and_resumed_runs_with_other_stop_words(spark, tmp_dir):
    unigrams = write_lines(f"{tmp_dir}/unigrams.tsv", UNIGRAM_LINES)
    bigrams = write_lines(f"{tmp_dir}/bigrams.tsv", [*BIGRAM_LINES, "broken line", "new york\t1960\t-1"])
    run = dict(out=f"{tmp_dir}/out", run_dir=f"{tmp_dir}/run", stop_words=["york"])
    with pytest.raises(ValueError, match=f"bigrams.tsv line {len(BIGRAM_LINES) + 1} too_few_fields"):
        score_count_files(spark, unigrams, bigrams, strict=True, **run)
    assert not os.path.exists(f"{tmp_dir}/out")
    expected = scores_by(score_count_files(spark, unigrams, bigrams, **run).collect(), "phrase")
    assert ("the race",) in expected and ("new york",) not in expected
    # the counts are complete, so the files are not needed any more
    os.rename(bigrams, f"{bigrams}.gone")
    assert scores_by(score_count_files(spark, unigrams, bigrams, resume=True, **run).collect(), "phrase") == expected
    with pytest.raises(ValueError, match="run_dir"):
        score_count_files(spark, unigrams, bigrams, f"{tmp_dir}/out", resume=True)


def test_line_numbers_across_pieces_of_a_file(spark, tmp_dir):
    lines = [f"{i}\r{'x' * (i % 50)}" for i in range(1, 3001)]
    write_lines(f"{tmp_dir}/in/a", lines)
    write_lines(f"{tmp_dir}/in/b", lines[:700])
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "5000")
    try:
        read = read_text_lines(spark, f"{tmp_dir}/in")
        assert read.select("shard", "block").distinct().count() > 10
        rows = number_lines(read.filter("line like '%7%'"), read).collect()
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", before)
    assert len(rows) == sum("7" in line for line in lines) + sum("7" in line for line in lines[:700])
    assert all(int(r.line.split("\r")[0]) == r.line_no for r in rows)


def test_saved_run_files_are_rescored(spark, tmp_dir):
    def feature_line(phrase):
        bx, cx, bxy, cxy, by, cy = EXPECTED_FEATURES[phrase]
        return f"{phrase}\tBx={bx},Cx={cx} Bxy={bxy},Cxy={cxy} By={by},Cy={cy}"

    names = {"".join([c.split("_")[0], *[part.title() for part in c.split("_")[1:]]]): v for c, v in EXPECTED_STATS.items()}
    totals = [f"{name}\t{value}" for name, value in sorted(names.items(), reverse=True)]
    write_lines(f"{tmp_dir}/features/run_id=7/a", [feature_line(p) for p in EXPECTED_FEATURES] + ["new york\tBx=1", "odd one\t"])
    write_lines(f"{tmp_dir}/features/run_id=8/a", [feature_line("new york")])
    write_lines(f"{tmp_dir}/totals/run_id=7/totals", totals)
    out, invalid = f"{tmp_dir}/out", f"{tmp_dir}/invalid"
    got = scores_by(rescore_run_files(spark, f"{tmp_dir}/features", f"{tmp_dir}/totals", out, invalid).collect(), "run_id", "phrase")
    none = (None, None, None)
    assert got.pop((7, "odd one")) == none and got.pop((8, "new york")) == none
    assert {p for _, p in got} == set(EXPECTED_SCORES)
    for phrase, expected in EXPECTED_SCORES.items():
        assert got[(7, phrase)] == pytest.approx(expected, abs=1e-11)
    bad = {(r.run_id, r.line_no, r.line) for r in spark.read.parquet(invalid).collect()}
    assert bad == {(7, 7, "new york\tBx=1"), (7, 8, "odd one\t")}
    files = [f"{out}/run_id=7/{name}" for name in os.listdir(f"{out}/run_id=7") if name.startswith("part-")]
    phrases = [[line.split("\t")[0] for line in open(name, encoding="utf-8")] for name in files]
    assert sorted(sum(phrases, [])) == sorted([*EXPECTED_SCORES, "odd one"]) and all(p == sorted(p) for p in phrases)
