"""Attribute forest predictions to features, and to individual words for the two text features.

Each split on a decision path changes the mean score of the remaining rows. Attributing that change
to the split feature (the Saabas method) gives contributions that, together with the forest's base
value, sum exactly to the prediction.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyword.models.leaves import LeafPaths
from tallyword.models.trees import Forest
from tallyword.operators.features import FEATURE_GROUPS, FEATURES
from tallyword.sources.scratch import materialize

BASE = "(base)"


def feature_contributions(forest: Forest, examples: DataFrame) -> DataFrame:
    """Return each example's features, `prediction`, `base` and `from_<feature>` contributions."""
    paths = LeafPaths.of(examples.sparkSession, forest)
    contributions = {
        f"from_{name}": paths.contributions(index)
        for index, name in enumerate(FEATURES)
    }
    return paths.average(
        examples,
        {"base": paths.means[:, 0], **contributions},
        ["prediction", *FEATURES],
    )


def explain_predictions(
    forest: Forest, examples: DataFrame, weighted_terms: DataFrame
) -> DataFrame:
    """Return (id, prediction, level, feature, token, value, contribution) rows for each example.

    The forest must have been fitted on the eight standard features.

    At level 'feature', the contributions, including '(base)', sum to the prediction.

    At level 'word', the values sum to their text feature and the contributions sum to that
    feature's contribution. Each word is allocated a share proportional to its term frequency, plus
    an adjustment: the amount by which its value exceeds that share of the feature, multiplied by
    the regression slope of the feature's contribution on its value. Unlike allocating in
    proportion to the values, this does not blow up when the values cancel out.
    """
    contributions = materialize(feature_contributions(forest, examples))
    feature_structs = [_contribution_struct(BASE, F.lit(None), F.col("base"))]
    feature_structs += [
        _contribution_struct(name, F.col(name), F.col(f"from_{name}"))
        for name in FEATURES
    ]

    slopes = contributions.agg(
        *(
            F.regr_slope(f"from_{name}", name).alias(name)
            for name in FEATURE_GROUPS["text"]
        )
    ).first()
    word_values = {
        "tfidf_sum": F.zeroifnull("tfidf"),
        "score_feature": F.zeroifnull(F.try_divide("token_score", "token_count")),
    }
    word_structs = []
    for name, value in word_values.items():
        residual = value - F.col("tf") * F.col(name)
        contribution = (
            F.col("tf") * F.col(f"from_{name}") + (slopes[name] or 0.0) * residual
        )
        word_structs.append(_contribution_struct(name, value, contribution))

    feature_rows = contributions.select(
        "id",
        "prediction",
        F.lit("feature").alias("level"),
        F.inline(F.array(*feature_structs)),
    )
    word_rows = weighted_terms.join(contributions, "id").select(
        "id",
        "prediction",
        F.lit("word").alias("level"),
        "token",
        F.inline(F.array(*word_structs)),
    )
    return feature_rows.unionByName(word_rows, allowMissingColumns=True).select(
        "id", "prediction", "level", "feature", "token", "value", "contribution"
    )


def _contribution_struct(feature: str, value: Column, contribution: Column) -> Column:
    return F.struct(
        F.lit(feature).alias("feature"),
        value.cast("double").alias("value"),
        contribution.alias("contribution"),
    )
