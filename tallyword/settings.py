"""Feature, random forest and job settings, with the standard and literal presets."""

import math
from dataclasses import dataclass

SEED = 435
TRAIN_FRACTION = 0.8
NUM_FOLDS = 5


@dataclass(frozen=True)
class FeatureSettings:
    """Settings for extracting features from comments.

    Attributes:
        tokenizer: A key of `tallyword.functions.text.TOKENIZERS`.
        idf_by_occurrence: Compute IDF from a word's occurrence count, not its document frequency.
        idf_log_base: Base of the logarithm in the inverse document frequency.
        weight_by_tfidf: Multiply each word's mean score by its TF-IDF weight before summing.
        leak_free: Fit word statistics on the training set only, and use out-of-fold statistics for
            training comments. If false, each comment's own score leaks into its features.
        with_category: Add the subreddit's frequency rank as a ninth feature.
        time_zone: Time zone used for calendar features. Posting times are in UTC.
    """

    tokenizer: str = "words"
    idf_by_occurrence: bool = False
    idf_log_base: float = math.e
    weight_by_tfidf: bool = True
    leak_free: bool = True
    with_category: bool = False
    time_zone: str = "UTC"


@dataclass(frozen=True, order=True)
class ForestSettings:
    """Random forest hyperparameters. Instances sort from cheapest to most expensive to train."""

    num_trees: int = 100
    max_depth: int = 10
    max_bins: int = 32
    seed: int = SEED


@dataclass(frozen=True)
class JobSettings:
    """Settings for the train-and-evaluate job.

    Attributes:
        random_split: Use a random train/test split instead of the deterministic split.
        baseline_on_all_rows: Fit and evaluate the mean baseline on all comments, instead of fitting
            it on the training set and evaluating it on the test set.
        use_second_corpus: Learn word scores from the second corpus if one is given.
    """

    features: FeatureSettings = FeatureSettings()
    forest: ForestSettings = ForestSettings()
    random_split: bool = False
    baseline_on_all_rows: bool = False
    use_second_corpus: bool = True


STANDARD_PRESET = JobSettings()

# Treats each comment as one token and fits all statistics on the full dataset. The label leaks into
# the score feature, so this preset's error is a poor estimate of performance on unseen comments.
LITERAL_PRESET = JobSettings(
    features=FeatureSettings(
        tokenizer="whole_text",
        idf_by_occurrence=True,
        weight_by_tfidf=False,
        leak_free=False,
    ),
    random_split=True,
    baseline_on_all_rows=True,
    use_second_corpus=False,
)

PRESETS = {"standard": STANDARD_PRESET, "literal": LITERAL_PRESET}
