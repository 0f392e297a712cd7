"""Approximate queries for job sizing and exploratory data analysis."""

from pyspark.sql import DataFrame, SparkSession

from tallyword.functions.hashing import is_train
from tallyword.operators import sketches
from tallyword.operators.features import FEATURE_GROUPS
from tallyword.plans.data_folder import DataFolder
from tallyword.settings import ForestSettings


def approx_vocabulary_size(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the archive's distinct word count overall, per year and per subreddit."""
    return sketches.vocabulary_sizes(DataFolder(spark, data_dir).raw_archive())


def approx_frequent_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate counts for words that make up at least 0.1% of the archive's word occurrences."""
    return sketches.frequent_words(DataFolder(spark, data_dir).raw_archive())


def approx_score_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each subreddit's mean and max score, and approximate median and upper percentiles."""
    return sketches.score_quantiles(DataFolder(spark, data_dir).raw_archive())


def approx_feature_bins(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate edges of 32 quantile bins per continuous feature to show the forest's resolution."""
    train = DataFolder(spark, data_dir).examples().filter(is_train())
    continuous_features = FEATURE_GROUPS["text"] + FEATURE_GROUPS["metadata"]
    return sketches.feature_bins(train, continuous_features, ForestSettings().max_bins)
