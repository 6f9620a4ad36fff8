"""Audits of scores and errors: who is wrongly accused, and do scores mean the same for every group?"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from equitab.functions.numeric import ratio, round2, share2
from equitab.operators.cohort import screened_cohort
from equitab.operators.fairness import attribute_rows
from equitab.plans.predictions import (
    PREDICTION_KEY, PRESET_ATTRIBUTES, SCREENINGS, current_predictions, predictions, subjects)
from equitab.session import written
from equitab.sources.tables import read_table

# Scores are ranked within ranges of this width, so that no task holds all scores of a group.
SCORE_RANGES = 4096


def score_range(score: str) -> Column:
    return F.floor(F.col(score) * SCORE_RANGES)


def ranked_scores(rows: DataFrame, by: Sequence[str], counts: Sequence[str]) -> DataFrame:
    """Sum ``counts`` per ``by`` and score, and add ``below_<count>``: the sum over lower scores.

    The sums per score are used twice. Spark computes them once if the caller uses every
    ``below_<count>``; otherwise it drops the unused counts from one of the two uses.
    """
    # A join on _range would drop NULLs on one side only; dropping them here keeps both uses alike.
    scores = rows.groupBy(*by, "score").agg(*[F.sum(c).alias(c) for c in counts]).withColumn(
        "_range", score_range("score")).where("_range IS NOT NULL")
    ranges = scores.groupBy(*by, "_range").agg(*[F.sum(c).alias(c) for c in counts])
    lower = Window.partitionBy(*by).orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    inside = Window.partitionBy(*by, "_range").orderBy("score").rowsBetween(
        Window.unboundedPreceding, -1)
    before = ranges.select(*by, "_range", *[
        F.coalesce(F.sum(c).over(lower), F.lit(0)).alias(f"_before_{c}") for c in counts])
    return scores.join(before, [*by, "_range"]).select(*by, "score", *counts, *[
        (F.col(f"_before_{c}") + F.coalesce(F.sum(c).over(inside), F.lit(0))).alias(f"below_{c}")
        for c in counts])


def _judged(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current predictions with their subject's recorded outcome and groups."""
    current = current_predictions(predictions(spark, data_dir), [*PREDICTION_KEY, "predicted_label", "score"])
    return current.join(subjects(spark, data_dir), ["dataset", "subject_id"]).where("label IS NOT NULL")


def prediction_error_rates_by_group(spark: SparkSession, data_dir: str) -> DataFrame:
    """Confusion counts, error rates and ranking quality per model and protected group."""
    by = ["model_name", "dataset", "attribute", "grp"]
    # Written, as the counts and the ranking both read it.
    judged = written(_judged(spark, data_dir).where("predicted_label IS NOT NULL").drop("subject_id"), "judged-predictions")
    rows = attribute_rows(judged, PRESET_ATTRIBUTES, "dataset").where("grp IS NOT NULL")
    cell = lambda p, y: F.count_if((F.col("predicted_label") == p) & (F.col("label") == y))
    counts = rows.groupBy(*by).agg(cell(1, 1).alias("tp"), cell(1, 0).alias("fp"),
                                   cell(0, 0).alias("tn"), cell(0, 1).alias("fn"))
    scored = rows.where("score IS NOT NULL").select(
        *by, "score", F.col("label").cast("long").alias("pos"),
        (1 - F.col("label")).cast("long").alias("neg"))
    # Of all pairs, the rightly ordered ones and half of the ties: (all + rightly - wrongly ordered) / 2.
    every = F.sum("pos").cast("double") * F.sum("neg")
    right, wrong = (F.sum(F.col(a).cast("double") * F.col(f"below_{b}")) for a, b in (("pos", "neg"), ("neg", "pos")))
    pairs = ranked_scores(scored, by, ["pos", "neg"]).groupBy(*by).agg(ratio((every + right - wrong) / 2, every).alias("auc"))
    return counts.join(pairs, by, "left").select(
        *by, "tp", "fp", "tn", "fn", ratio("fp", F.col("fp") + F.col("tn")).alias("false_positive_rate"),
        ratio("fn", F.col("fn") + F.col("tp")).alias("false_negative_rate"),
        ratio("tp", F.col("tp") + F.col("fp")).alias("precision"), "auc")


def prediction_calibration_by_group(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean score and outcome rate per protected group, in deciles of all scores of a model."""
    model = ["model_name", "dataset"]
    # Written, as the deciles and the groups both read it.
    scored = written(_judged(spark, data_dir).where("score IS NOT NULL").drop("subject_id", "predicted_label"), "scored-predictions")
    ranks = ranked_scores(scored.select(*model, "score", F.lit(1).cast("long").alias("n")), model, ["n"])
    totals = scored.groupBy(*model).agg(F.count(F.lit(1)).alias("total"))
    decile = F.expr("CAST((10 * (below_n + n) + total - 1) DIV total AS INT)").alias("decile")
    # Deciles follow the order of the ranks, so the first and last score of each tell which rows it holds.
    # That is ten short rows per model, however many scores there are.
    place = F.struct(score_range("score").alias("range"), "score")
    deciles = ranks.join(F.broadcast(totals), model).groupBy(*model, decile).agg(
        F.min(place).alias("_first"), F.max(place).alias("_last"))
    rows = attribute_rows(scored, PRESET_ATTRIBUTES, "dataset").where("grp IS NOT NULL")
    groups = rows.groupBy(*model, "attribute", "grp", "score").agg(
        F.count(F.lit(1)).alias("n"), F.sum("label").alias("pos"))
    placed = groups.join(F.broadcast(deciles), model).where(place.between(F.col("_first"), F.col("_last")))
    # Adding scores from low to high keeps the last digits of their means steady.
    return placed.sortWithinPartitions("score").groupBy(*model, "attribute", "grp", "decile").agg(
        F.sum("n").alias("_n"), F.sum("pos").alias("_pos"), F.sum(F.col("score") * F.col("n")).alias("_score")).select(
        *model, "attribute", "grp", "decile", F.col("_n").alias("n"), ratio("_score", "_n").alias("mean_score"),
        ratio("_pos", "_n").alias("outcome_rate"))


def risk_score_cutoff_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every cut-off of the recorded risk score: accuracy, disparate impact and error rates.

    The cohort is counted once per score and group; the cut-offs are sums over those counts.
    """
    cohort = screened_cohort(read_table(spark, data_dir, "screenings"),
                             ["screening_id", "decile_score", "two_year_recid", "race", "sex"])
    cells = cohort.where("decile_score BETWEEN 1 AND 10 AND two_year_recid IS NOT NULL").groupBy(
        "race", "sex", "decile_score", "two_year_recid").count()
    attributes = spark.createDataFrame(
        [(a.name, a.unprivileged, a.privileged) for a in PRESET_ATTRIBUTES[SCREENINGS]],
        "attribute string, unprivileged string, privileged string")
    frame = attributes.select("*", F.explode(F.sequence(F.lit(1), F.lit(10))).alias("cutoff"))
    cells = cells.select(F.inline(F.array(*[
        F.struct(F.lit(a.name).alias("attribute"), F.col(a.column).alias("grp"), "decile_score", "two_year_recid", "count")
        for a in PRESET_ATTRIBUTES[SCREENINGS]])))
    rows = frame.join(cells, "attribute", "left")  # at most 20 cut-offs times a few hundred counts
    flagged, again = F.col("decile_score") >= F.col("cutoff"), F.col("two_year_recid") == 1
    total = lambda cond: F.coalesce(F.sum(F.when(cond, F.col("count"))), F.lit(0))
    parts = {"all": total(F.lit(True)), "right": total(flagged == again)}
    for side in ("unprivileged", "privileged"):
        own = F.col("grp") == F.col(side)
        parts |= {f"n_{side}": total(own), f"flagged_{side}": total(own & flagged),
                  f"clean_{side}": total(own & ~again), f"accused_{side}": total(own & ~again & flagged),
                  f"again_{side}": total(own & again), f"missed_{side}": total(own & again & ~flagged)}
    sums = rows.groupBy("cutoff", "attribute", "unprivileged", "privileged").agg(*[v.alias(k) for k, v in parts.items()])
    rate = {s: ratio(f"flagged_{s}", f"n_{s}") for s in ("unprivileged", "privileged")}
    return sums.select(
        "cutoff", "attribute", "unprivileged", "privileged", share2("right", "all").alias("accuracy"),
        "n_unprivileged", "n_privileged", *[rate[s].alias(f"rate_{s}") for s in rate],
        round2(F.try_divide(rate["unprivileged"], rate["privileged"])).alias("disparate_impact"),
        *[ratio(f"accused_{s}", f"clean_{s}").alias(f"fpr_{s}") for s in rate],
        *[ratio(f"missed_{s}", f"again_{s}").alias(f"fnr_{s}") for s in rate])
