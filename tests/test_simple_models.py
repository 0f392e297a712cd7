"""Compare baselines, linear models and the bootstrap with brute-force implementations."""

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from tallyword.errors import InputError
from tallyword.models import bootstrap
from tallyword.models.additive import predict_additive
from tallyword.models.word_weights import INTERCEPT, fit_word_weights
from tallyword.operators.documents import stage_documents, with_split
from tallyword.operators.features import FEATURES
from tallyword.plans import baselines
from tallyword.plans.comments import VALID_COMMENTS_SQL, random_split
from tallyword.plans.features import FEATURE_TABLE_SQL
from tests import made_up
from tests.comparing import collect_by_key, root_mean_square, run_sql
from tests.made_up import make_comment, create_df


def load_train_test_comments(data_dir):
    comments = run_sql(VALID_COMMENTS_SQL, data_dir).to_pandas()
    comments = comments.assign(hour=comments.date.dt.hour, year=comments.date.dt.year)
    is_train = comments.id.map(made_up.in_training)
    return comments[is_train], comments[~is_train]


def test_random_split_is_complete_deterministic_and_balanced_by_year(spark, medium_dir):
    assignments = collect_by_key(random_split(spark, medium_dir), "id")
    assert assignments == collect_by_key(random_split(spark, medium_dir), "id")
    comments = pd.concat(load_train_test_comments(medium_dir))
    assert set(assignments) == set(comments.id)
    for ids in [comments.id, *(ids for _, ids in comments.groupby("year").id)]:
        n_test = sum(assignments[id].split == "test" for id in ids)
        assert abs(n_test - 0.2 * len(ids)) <= 2 * np.sqrt(len(ids))


def test_additive_baseline_matches_row_level_backfitting(spark, odd_dir, tight_budget):
    train, test = load_train_test_comments(odd_dir)
    mean = train.score.mean()
    effects = {"subreddit": {}, "hour": {}, "year": {}}

    def predict(df, skip=None):
        return mean + sum(
            df[k].map(effects[k]).fillna(0.0) for k in effects if k != skip
        )

    for _ in range(10):
        for factor in effects:
            residuals = (train.score - predict(train, skip=factor)).groupby(
                train[factor]
            )
            effects[factor] = (residuals.sum() / (residuals.size() + 10)).to_dict()

    result = collect_by_key(baselines.additive_baseline(spark, odd_dir), "id")
    assert {id: row.label for id, row in result.items()} == dict(
        zip(test.id, test.score)
    )
    assert [result[id].prediction for id in test.id] == pytest.approx(
        list(predict(test)), rel=1e-9
    )


def test_additive_baseline_predicts_null_without_training_comments(spark):
    test_df = with_split(create_df(spark, [make_comment("a")])).withColumn(
        "split", F.lit("test")
    )
    assert [tuple(row) for row in predict_additive(test_df).collect()] == [
        ("a", 1, None)
    ]


@pytest.mark.parametrize("constant_features", [False, True])
def test_linear_model_matches_least_squares_solution(
    spark, odd_dir, tmp_path, constant_features
):
    data_dir = odd_dir
    if constant_features:
        constants = {"date": made_up.JULY_START, "language_score": 0.1}
        rows = [row | constants for row in made_up.generate_valid_comments(60)]
        data_dir = made_up.write_data_folder(tmp_path, archive=rows)
    examples = run_sql(FEATURE_TABLE_SQL, data_dir).to_pandas()
    x = examples[list(FEATURES)]
    y = examples.label
    is_train = examples.split == "train"
    std = x[is_train].std(ddof=0).where(x[is_train].nunique() > 1, np.inf)
    z = (x - x[is_train].mean()) / std
    penalty_rows = np.sqrt(0.01 * is_train.sum()) * np.eye(8)
    weights = np.linalg.lstsq(
        np.vstack([z[is_train], penalty_rows]),
        np.append(y[is_train] - y[is_train].mean(), np.zeros(8)),
    )[0]

    result = collect_by_key(baselines.linear_score_model(spark, data_dir), "term")
    assert [result[name].weight for name in FEATURES] == pytest.approx(
        weights, abs=1e-9
    )
    assert result["intercept"].weight == pytest.approx(y[is_train].mean())
    rmse = root_mean_square(y[is_train].mean() + z[~is_train] @ weights - y[~is_train])
    assert [row.test_rmse for row in result.values()] == pytest.approx([rmse] * 9)


def test_models_without_training_comments(spark, empty_dir):
    assert baselines.linear_score_model(spark, empty_dir).collect() == []
    interval = baselines.rmse_bootstrap_interval(spark, empty_dir)
    assert [tuple(row) for row in interval.collect()] == [(0, None, None, None)]
    with pytest.raises(InputError, match="no valid training comments"):
        baselines.word_weight_regression(spark, empty_dir)


def test_word_weights_minimize_ridge_objective(spark, odd_dir, tight_budget):
    train, _ = load_train_test_comments(odd_dir)
    tf = pd.DataFrame(
        pd.Series(made_up.split_words(text), dtype=object)
        .value_counts(normalize=True)
        .to_dict()
        for text in train.text
    )
    doc_freq = tf.count()[lambda counts: counts >= 5]
    x = (tf[doc_freq.index].fillna(0) * np.log(len(train) / doc_freq)).to_numpy()
    y = train.score.to_numpy()
    centred = x - x.mean(axis=0)
    optimal_weights = np.linalg.solve(
        centred.T @ centred + 0.001 * len(y) * np.eye(x.shape[1]), centred.T @ y
    )

    def objective(intercept, weights):
        return np.mean((intercept + x @ weights - y) ** 2) + 0.001 * weights @ weights

    result = collect_by_key(baselines.word_weight_regression(spark, odd_dir), "token")
    assert {t: row.doc_freq for t, row in result.items()} == {
        **doc_freq,
        INTERCEPT: len(train),
    }
    fitted_weights = np.array([result[token].weight for token in doc_freq.index])
    min_loss = objective(y.mean() - x.mean(axis=0) @ optimal_weights, optimal_weights)
    assert objective(result[INTERCEPT].weight, fitted_weights) <= 1.0001 * min_loss


def test_word_weights_are_zero_for_constant_score(spark):
    rows = [{**row, "score": 7} for row in made_up.generate_valid_comments(30)]
    result = collect_by_key(
        fit_word_weights(stage_documents(create_df(spark, rows))), "token"
    )
    assert result.pop(INTERCEPT).weight == 7
    assert {row.weight for row in result.values()} == {0}


@pytest.mark.parametrize("n_rows", [150, 12_000])
def test_interval_matches_classic_bootstrap(spark, n_rows):
    rng = np.random.default_rng(0)
    label = rng.lognormal(size=n_rows)
    pdf = pd.DataFrame(
        {"id": np.arange(n_rows).astype(str), "label": label, "flat": 1.6}
    )
    pdf["informed"] = 1 + 0.3 * label + rng.normal(size=n_rows)
    losses = ((pdf[["flat", "informed"]].to_numpy() - label[:, None]) ** 2).T

    def rmse_gain(indices):
        baseline_rmse, model_rmse = np.sqrt(losses[:, indices].mean(axis=1))
        return baseline_rmse - model_rmse

    gains = [rmse_gain(rng.integers(n_rows, size=n_rows)) for _ in range(4_000)]
    df = create_df(
        spark, pdf.to_dict("records"), {**dict.fromkeys(pdf, "double"), "id": "string"}
    )
    result = bootstrap.bootstrap_rmse_gain(df, "flat", "informed").first()
    assert (result.n_test, result.gain) == (
        n_rows,
        pytest.approx(rmse_gain(slice(None))),
    )
    assert np.percentile(gains, 0.5) <= result.low <= np.percentile(gains, 6)
    assert np.percentile(gains, 94) <= result.high <= np.percentile(gains, 99.5)


def test_interval_contains_word_baseline_gain_over_global_mean(spark, odd_dir):
    errors = (
        run_sql(baselines.BASELINE_ERRORS_SQL, odd_dir)
        .to_pandas()
        .set_index("predictor")
    )
    result = baselines.rmse_bootstrap_interval(spark, odd_dir).first()
    assert result.n_test == errors.n_test["words"]
    assert result.gain == pytest.approx(errors.rmse["global"] - errors.rmse["words"])
    assert result.low < result.gain < result.high
