"""Additive baseline: the mean score plus subreddit, hour and year effects.

The three factors are confounded, since subreddit activity varies by hour and year. Backfitting
separates them by refitting each effect in turn on the residuals of the other two.
"""

from itertools import chain

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyword.functions.hashing import is_train
from tallyword.operators.lookup import left_lookup_join
from tallyword.sources.scratch import materialize

Effects = dict[int, float]


def predict_additive(
    comments: DataFrame, n_iterations: int = 10, shrinkage: float = 10.0
) -> DataFrame:
    """Fit the effects on the training comments and predict each test comment.

    The input is scanned once and aggregated to one row per subreddit with totals by hour and year.
    Subreddit effects stay distributed; each iteration collects only one row per (hour, year).

    Args:
        shrinkage: Pseudocount added to each level, which shrinks rare levels' effects towards zero.
    """
    time_cols = F.hour("date").alias("hour"), F.year("date").alias("year")
    examples = materialize(
        comments.select("id", "split", "score", "subreddit", *time_cols)
    )
    train = examples.where(is_train())
    global_mean = F.lit(train.agg(F.avg("score")).first()[0]).cast("double")
    subreddit_stats = materialize(
        train.groupBy("subreddit", "hour", "year")
        .agg(
            F.count("*").alias("n"),
            (F.sum("score") - F.count("*") * global_mean).alias("excess"),
        )
        .groupBy("subreddit")
        .agg(F.collect_list(F.struct("hour", "year", "n", "excess")).alias("cells"))
    )

    hour_effects: Effects = {}
    year_effects: Effects = {}
    fitted = subreddit_stats.withColumn("effect", F.lit(0.0))
    for _ in range(n_iterations):
        fitted = subreddit_stats.withColumn(
            "effect", _subreddit_effect(hour_effects, year_effects, shrinkage)
        )
        residuals = _collect_residuals_by_hour_and_year(fitted)
        hour_effects = _refit_effects(
            residuals, "hour", residuals["year"].map(year_effects), shrinkage
        )
        year_effects = _refit_effects(
            residuals, "year", residuals["hour"].map(hour_effects), shrinkage
        )

    test = left_lookup_join(
        examples.where(~is_train()), fitted.select("subreddit", "effect"), "subreddit"
    )
    time_effect = _lookup_effect(hour_effects, F.col("hour")) + _lookup_effect(
        year_effects, F.col("year")
    )
    return test.select(
        "id",
        F.col("score").cast("double").alias("label"),
        (global_mean + F.zeroifnull("effect") + time_effect).alias("prediction"),
    )


def _lookup_effect(effects: Effects, level: Column) -> Column:
    if not effects:
        return F.lit(0.0)
    effect_map = F.create_map(*map(F.lit, chain.from_iterable(effects.items())))
    return F.zeroifnull(F.try_element_at(effect_map, level))


def _subreddit_effect(
    hour_effects: Effects, year_effects: Effects, shrinkage: float
) -> Column:
    def add_residual(acc: Column, cell: Column) -> Column:
        explained = cell["n"] * (
            _lookup_effect(hour_effects, cell["hour"])
            + _lookup_effect(year_effects, cell["year"])
        )
        return acc + cell["excess"] - explained

    residual_sum = F.aggregate("cells", F.lit(0.0), add_residual)
    return residual_sum / F.aggregate(
        "cells.n", F.lit(float(shrinkage)), lambda acc, x: acc + x
    )


def _collect_residuals_by_hour_and_year(subreddit_stats: DataFrame) -> pd.DataFrame:
    residual = F.col("excess") - F.col("n") * F.col("effect")
    totals = (
        subreddit_stats.select("effect", F.inline("cells"))
        .groupBy("hour", "year")
        .agg(F.sum("n").alias("n"), F.sum(residual).alias("excess"))
    )
    return pd.DataFrame(totals.collect(), columns=totals.columns)


def _refit_effects(
    residuals: pd.DataFrame, factor: str, other_effect: pd.Series, shrinkage: float
) -> Effects:
    partial_residuals = residuals["excess"] - residuals["n"] * other_effect.fillna(0.0)
    totals = (
        residuals.assign(unexplained=partial_residuals)
        .groupby(factor)[["unexplained", "n"]]
        .sum()
    )
    return (totals["unexplained"] / (totals["n"] + shrinkage)).to_dict()
