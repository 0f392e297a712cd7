"""Tests that features match hand-computed values and are free of label leakage."""

import math
from dataclasses import replace

import pytest

from tallyword.models.score_model import build_examples
from tallyword.operators.features import FEATURES, Featurizer
from tallyword.operators.lexicon import fit_lexicon
from tallyword.settings import LITERAL_PRESET, FeatureSettings, JobSettings
from tests import made_up
from tests.comparing import collect_by_key
from tests.made_up import make_comment, create_df, in_training

# Synthetic comments whose expected features are computed by hand below.
FIVE_COMMENTS = [
    make_comment("a", "good cat good", 10, token_count=3),
    make_comment("b", "bad cat!", -2, token_count=2),
    make_comment("c", "bad, cat", 4, token_count=4, subreddit="news"),
    make_comment("d", "!!!", 5, token_count=0, subreddit="news"),
    make_comment("e", None, 3, token_count=1, subreddit="misc"),
]
LEAKY_SETTINGS = FeatureSettings(leak_free=False)


def build_examples_by_id(spark, rows, feature_settings=FeatureSettings()):
    return collect_by_key(
        build_examples(create_df(spark, rows), JobSettings(feature_settings)).examples,
        "id",
    )


def column(examples, name):
    return [examples[id][name] for id in sorted(examples)]


def vectors(examples):
    return {id: row.features for id, row in examples.items()}


@pytest.fixture(scope="module")
def comments():
    return made_up.generate_valid_comments(120) + [make_comment("wordless", None)]


@pytest.fixture(scope="module")
def examples(spark, comments):
    return build_examples_by_id(spark, comments)


def test_literal_preset_features_match_expected_values(spark):
    examples = build_examples_by_id(spark, FIVE_COMMENTS, LITERAL_PRESET.features)
    unique_idf = math.log(5)
    shared_idf = math.log(5 / 2)
    assert column(examples, "tfidf_sum") == pytest.approx(
        [unique_idf, shared_idf, shared_idf, unique_idf, unique_idf]
    )
    assert column(examples, "score_feature") == pytest.approx([10 / 3, 0.5, 0.25, 0, 3])


def test_word_and_category_features_match_expected_values(spark):
    examples = build_examples_by_id(
        spark, FIVE_COMMENTS, replace(LEAKY_SETTINGS, with_category=True)
    )
    tfidf_sums = [1.243234, 0.713558, 0.713558, 0, 0]
    scores = [3.803562, 0.739898, 0.369949, 0, 0]
    assert column(examples, "tfidf_sum") == pytest.approx(tfidf_sums, abs=1e-6)
    assert column(examples, "score_feature") == pytest.approx(scores, abs=1e-6)
    assert [vector[8] for vector in column(examples, "features")] == [1, 1, 0, 0, 2]


def test_settings_control_idf_weighting_and_time_zone(spark):
    settings = replace(
        LEAKY_SETTINGS, idf_by_occurrence=True, idf_log_base=10, weight_by_tfidf=False
    )
    settings = replace(settings, time_zone="America/New_York")
    examples = build_examples_by_id(
        spark, [make_comment("a", "x x x", 8), make_comment("b", "y")], settings
    )
    assert (examples["a"].month, examples["a"].day, examples["a"].hour) == (6, 30, 20)
    assert examples["a"].tfidf_sum == pytest.approx(math.log10(2 / 3))
    assert examples["a"].score_feature == 8 / 2


def test_vector_contains_all_features_unscaled(examples):
    for row in examples.values():
        assert row.features.toArray().tolist() == [row[name] for name in FEATURES]


def test_held_out_scores_do_not_leak_into_features(spark, comments, examples):
    rescored = [
        row if in_training(row["id"]) else {**row, "score": 10_000} for row in comments
    ]
    assert vectors(build_examples_by_id(spark, rescored)) == vectors(examples)


def test_training_scores_do_not_leak_into_their_own_fold(spark, comments, examples):
    ids_in_fold = {
        id for id in examples if in_training(id) and made_up.expected_fold(id) == 2
    }
    rescored = [
        {**row, "score": 10_000} if row["id"] in ids_in_fold else row
        for row in comments
    ]
    before = vectors(examples)
    after = vectors(build_examples_by_id(spark, rescored))
    changed_ids = {id for id in before if before[id] != after[id]}
    assert ids_in_fold and changed_ids and not ids_in_fold & changed_ids


def test_features_are_bit_identical_after_reordering_and_repartitioning(
    spark, comments, examples, tight_budget
):
    shuffled = create_df(spark, comments[::-1]).repartition(7)
    assert vectors(collect_by_key(build_examples(shuffled).examples, "id")) == vectors(
        examples
    )


def test_reloaded_featurizer_transforms_new_comments_like_test_split(
    spark, comments, tmp_path
):
    settings = JobSettings(FeatureSettings(with_category=True))
    fitted = build_examples(create_df(spark, comments), settings)
    fitted.featurizer.save(str(tmp_path / "features"))
    test_rows = [row for row in comments if not in_training(row["id"])]
    unseen_comment = make_comment("stranger", "never seen", subreddit="unheard of")

    featurizer = Featurizer.load(spark, str(tmp_path / "features"))
    actual = vectors(
        collect_by_key(
            featurizer.transform(create_df(spark, [*test_rows, unseen_comment])), "id"
        )
    )

    n_subreddits = len({row["subreddit"] for row in comments if in_training(row["id"])})
    assert actual.pop("stranger").toArray().tolist() == [
        2024,
        7,
        1,
        0,
        0,
        0,
        0.5,
        2,
        n_subreddits,
    ]
    assert actual == vectors(
        collect_by_key(fitted.examples.filter("split = 'test'"), "id")
    )


def test_lexicon_only_word_contributes_to_score_feature(spark):
    lexicon = fit_lexicon(create_df(spark, [make_comment(None, "dog", 6)]))
    settings = JobSettings(replace(LEAKY_SETTINGS, weight_by_tfidf=False))
    featurizer = build_examples(
        create_df(spark, FIVE_COMMENTS), settings, lexicon
    ).featurizer
    actual = featurizer.transform(
        create_df(spark, [make_comment("new", "dog")])
    ).first()
    assert (actual.tfidf_sum, actual.score_feature) == (0, 6 / 2)
