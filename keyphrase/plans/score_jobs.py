"""Key-phrase scoring jobs over the raw count tables.

Each function takes ``(spark, tables_dir)`` and returns a DataFrame. Runs keep their stage
tables in a fresh folder under the checkpoint root.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from keyphrase.operators import judgments as J
from keyphrase.operators.bootstrap import bootstrap_scores
from keyphrase.operators.counts import DEFAULT_FOREGROUND, drop_stop_phrases
from keyphrase.operators.foregrounds import decade_labels, score_foregrounds, top_foreground_phrases
from keyphrase.operators.ordering import rank_rows
from keyphrase.operators.scoring import top_k
from keyphrase.plans.common import count_lines, parsed_rows
from keyphrase.plans.pipeline import StageLayout, run_pipeline, run_stages, sift_count_lines
from keyphrase.session import new_scratch_dir
from keyphrase.sources import read_table, stages
from keyphrase.sources import count_lines as CL
from keyphrase.sources.sinks import write_phrase_scores


def _score(spark: SparkSession, rows: DataFrame, label: str, **kwargs) -> DataFrame:
    return run_pipeline(spark, rows, StageLayout(new_scratch_dir(spark, label)), **kwargs).scores


def find_phrases(spark: SparkSession, tables_dir: str, run_dir: str | None = None) -> DataFrame:
    """Score every bigram for phraseness and informativeness of decade 1960 against the rest.

    Malformed lines are quarantined with file, line number and reason; phrase_counts,
    corpus_stats, bigram_features and the scores are kept as stage tables; the scores are
    also written as headerless TSV files, each in phrase byte order, under ``run_dir/tsv``.
    The raw lines are scanned once.
    """
    run_dir = run_dir or new_scratch_dir(spark, "find_phrases")

    def counted() -> DataFrame:
        counts, malformed = sift_count_lines(count_lines(spark, tables_dir), f"{run_dir}/sifted")
        stages.save(malformed, f"{run_dir}/quarantine")
        return counts

    scores = run_stages(spark, counted, StageLayout(run_dir)).scores
    write_phrase_scores(scores, f"{run_dir}/tsv")
    return scores


def scored_phrases(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ``find_phrases`` scores alone (stage tables kept), as input of the derived reports."""
    return _score(spark, parsed_rows(spark, tables_dir), "scores")


def find_phrases_strict(spark: SparkSession, tables_dir: str) -> DataFrame:
    """As ``find_phrases``, but a malformed line stops the job before anything is counted.

    The error names the first such line by source, file and line number. Lines that the stop
    filter would drop are checked too.
    """
    lines = count_lines(spark, tables_dir)
    bad = CL.malformed_count_lines(lines).orderBy("source", "shard", "line_no", "written_at").first()
    if bad:
        raise ValueError(f"malformed count line: {bad.source} {bad.shard} line {bad.line_no} {bad.reason}")
    return _score(spark, CL.parse_count_lines(lines), "find_phrases_strict")


def top_phrases(spark: SparkSession, tables_dir: str, k: int = 20) -> DataFrame:
    """The 20 best key phrases of decade 1960."""
    return top_k(scored_phrases(spark, tables_dir), k)


def top_collocations(spark: SparkSession, tables_dir: str, k: int = 20) -> DataFrame:
    """The 20 bigrams whose words stick together most in the foreground (phraseness alone)."""
    return top_k(scored_phrases(spark, tables_dir), k, by="phraseness")


def score_file_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The scores as legacy headerless TSV lines, written as text files sorted by phrase."""
    out = new_scratch_dir(spark, "score_files")
    write_phrase_scores(scored_phrases(spark, tables_dir), out)
    return spark.read.option("lineSep", "\n").text(out).select(F.col("value").alias("line"))


def resume_phrase_scoring(spark: SparkSession, tables_dir: str, stage_dir: str | None = None) -> DataFrame:
    """Finish a stopped run from its stage tables, rebuilding only what is missing.

    With the stage folder of an earlier, stopped attempt, complete stage tables are reused
    (when phrase_counts is complete, nothing is recounted) and incomplete ones rebuilt.
    """
    layout = StageLayout(stage_dir or new_scratch_dir(spark, "resume"))
    rows = parsed_rows(spark, tables_dir)
    run_pipeline(spark, rows, layout, resume=True)
    return run_pipeline(spark, rows, layout, resume=True).scores


def new_phrases_in_foreground(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Bigrams used in the 1960 foreground but never in another period, with their score."""
    result = run_pipeline(spark, parsed_rows(spark, tables_dir), StageLayout(new_scratch_dir(spark, "new_phrases")))
    fresh = result.bigram_features.filter((F.col("bg_xy") == 0) & (F.col("fg_xy") > 0)).select("phrase", "fg_xy")
    return fresh.join(result.scores.select("phrase", "score"), "phrase", "left")


def find_phrases_decade_set(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Bigrams typical of the 1960s and 1970s together against all other periods."""
    return _score(spark, parsed_rows(spark, tables_dir), "decade_set", foreground=["1960", "1970"])


def find_phrases_against_one_decade(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Bigrams of the 1960s against the 1950s alone; other periods are removed first."""
    rows = parsed_rows(spark, tables_dir).filter(F.col("period").isin("1960", "1950"))
    return _score(spark, rows, "one_decade", foreground="1960")


def find_phrases_custom_stop_list(spark: SparkSession, tables_dir: str, list_name: str = "hand_typed") -> DataFrame:
    """The 1960 key phrases with a stop list read from the stop lists table."""
    terms = read_table(spark, tables_dir, "stop_terms").filter(F.col("list_name") == list_name)
    return _score(spark, parsed_rows(spark, tables_dir), "custom_stop", stop_terms=terms)


def find_phrases_case_folded(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 1960 key phrases with case ignored: every phrase is lower-cased before counting."""
    rows = parsed_rows(spark, tables_dir).withColumn("phrase", F.lower("phrase"))
    return _score(spark, rows, "case_folded")


def score_every_decade(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every bigram scored with each decade 1800..2000 in turn as the foreground."""
    rows = parsed_rows(spark, tables_dir)
    return score_foregrounds(rows, decade_labels(), stage_path=new_scratch_dir(spark, "every_decade"))


def top_phrases_per_decade(spark: SparkSession, tables_dir: str, k: int = 10) -> DataFrame:
    """The ten best key phrases of each decade, each scored against all other periods."""
    return top_foreground_phrases(parsed_rows(spark, tables_dir), decade_labels(), k)


def phrase_rank_shift(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each bigram's rank as a 1960 key phrase against its rank as a 1970 key phrase."""
    rows = parsed_rows(spark, tables_dir)
    scored = score_foregrounds(rows, ["1960", "1970"], stage_path=new_scratch_dir(spark, "rank_shift")).filter(
        F.col("score").isNotNull()
    )
    ranked = rank_rows(scored, [F.col("foreground").asc(), F.col("score").desc(), F.col("phrase").asc()], "global_rank")
    first = ranked.groupBy("foreground").agg(F.min("global_rank").alias("first"))
    ranked = ranked.join(F.broadcast(first), "foreground").withColumn("rank", F.col("global_rank") - F.col("first") + 1)
    r60 = ranked.filter(F.col("foreground") == "1960").select("phrase", F.col("rank").alias("rank_1960"))
    r70 = ranked.filter(F.col("foreground") == "1970").select("phrase", F.col("rank").alias("rank_1970"))
    return r60.join(r70, "phrase").select("phrase", "rank_1960", "rank_1970", (F.col("rank_1970") - F.col("rank_1960")).alias("shift"))


def top_phrase_histories(spark: SparkSession, tables_dir: str, k: int = 20) -> DataFrame:
    """How often each of the 20 best 1960 key phrases was used in every decade, and its share."""
    decades = decade_labels()
    top = top_k(scored_phrases(spark, tables_dir), k).select("phrase")
    kept = drop_stop_phrases(parsed_rows(spark, tables_dir)).filter(F.col("period").isin(decades))
    grid = top.select("phrase", F.explode(F.array(*[F.lit(d) for d in decades])).alias("period"))
    used = kept.join(F.broadcast(top), "phrase", "left_semi").groupBy("phrase", "period").agg(F.sum("n").alias("n"))
    bigram_tokens = kept.filter(F.col("phrase").contains(" ")).groupBy("period").agg(F.sum("n").alias("period_tokens"))
    out = grid.join(used, ["phrase", "period"], "left").join(bigram_tokens, "period", "left")
    n = F.coalesce(F.col("n"), F.lit(0)).cast("bigint")
    share = F.when(F.col("period_tokens") > 0, n / F.col("period_tokens"))
    return out.select("phrase", "period", n.alias("n"), share.cast("double").alias("share"))


def judged_precision_at_k(spark: SparkSession, tables_dir: str, ks: Sequence[int] = (10, 20, 50, 100)) -> DataFrame:
    """How many of the top 1960 key phrases the human judges accept, at several cut-offs."""
    labels = J.phrase_labels(read_table(spark, tables_dir, "phrase_judgments"), DEFAULT_FOREGROUND)
    ranked = top_k(scored_phrases(spark, tables_dir), max(ks))
    return J.precision_at_k(ranked, labels, ks)


def judgment_agreement(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per phrase and foreground: judgments, judges and acceptances."""
    return J.judgment_agreement(read_table(spark, tables_dir, "phrase_judgments"))


def tune_score_threshold(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 1960 score cut-off that best separates accepted from rejected phrases (best F1)."""
    labels = J.phrase_labels(read_table(spark, tables_dir, "phrase_judgments"), DEFAULT_FOREGROUND)
    return J.best_threshold(scored_phrases(spark, tables_dir), labels)


def bootstrap_score_intervals(spark: SparkSession, tables_dir: str, replicates: int = 100) -> DataFrame:
    """Each 1960 phrase score with a 95% interval from a Poisson bootstrap of the count files."""
    return bootstrap_scores(parsed_rows(spark, tables_dir), replicates=replicates)
