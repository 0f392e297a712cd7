"""Tests for the large-input code paths, from raw file ingestion to scoring with a saved model."""

import pytest

from tallyword.jobs.ingest import load_comments
from tallyword.models import trees
from tallyword.models.score_model import ScoreModel, train_score_model
from tallyword.operators.lookup import BROADCAST_LIMIT_SETTING
from tallyword.operators.validation import get_valid_comments
from tallyword.session import default_setting
from tallyword.settings import ForestSettings, JobSettings
from tallyword.sources.readers import read_table
from tallyword.sources.schemas import COMMENTS_SCHEMA
from tests import made_up
from tests.comparing import collect_by_key, physical_plan, count_shuffled_rows
from tests.made_up import make_comment

ROWS_PER_FILE = 50


@pytest.fixture(scope="module")
def raw_path(spark, tmp_path_factory):
    """Write one synthetic file per core, each with duplicate, conflicting and incomplete rows."""
    folder = tmp_path_factory.mktemp("raw")
    for k in range(max(2, spark.sparkContext.defaultParallelism)):
        duplicates = [
            make_comment("copied", None),
            make_comment("conflicting", "" if k else None),
        ]
        incomplete = [make_comment(None), make_comment(f"file{k}-0", score=None)]
        rows = (
            made_up.generate_valid_comments(ROWS_PER_FILE, k, f"file{k}-")
            + duplicates
            + incomplete
        )
        made_up.write(folder / f"{k}.parquet", rows)
    return str(folder)


def test_text_is_shuffled_only_for_duplicate_ids(spark, raw_path):
    expected = get_valid_comments(
        read_table(spark, raw_path, COMMENTS_SCHEMA)
    ).collect()
    comments = load_comments(spark, raw_path, drop_invalid=True)
    assert sorted(comments.collect()) == sorted(expected)
    assert count_shuffled_rows(comments) <= 2 * len(expected) // ROWS_PER_FILE


def test_duplicate_ids_over_size_limit_are_not_broadcast(spark, raw_path):
    expected = get_valid_comments(
        read_table(spark, raw_path, COMMENTS_SCHEMA)
    ).collect()
    with default_setting(spark, BROADCAST_LIMIT_SETTING, "1"):
        comments = load_comments(spark, raw_path, drop_invalid=True)
    assert "Broadcast" not in physical_plan(comments)
    assert sorted(comments.collect()) == sorted(expected)


def test_loaded_model_vectorized_predictions_match_mllib(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(trees, "MAX_ROWS_FOR_MLLIB", 0)
    comments = made_up.create_df(spark, made_up.generate_valid_comments(300))
    model, _ = train_score_model(
        comments, JobSettings(forest=ForestSettings(num_trees=4))
    )
    model.save(f"{tmp_path}/model")
    loaded = ScoreModel.load(spark, f"{tmp_path}/model")
    mllib_forest = trees.Forest.read_from(spark, f"{tmp_path}/model/forest")
    features = loaded.featurizer.transform(comments)
    actual, expected = (
        forest.transform(features) for forest in (loaded.forest, mllib_forest)
    )
    assert "ArrowEvalPython" in physical_plan(actual)
    assert collect_by_key(actual, "id") == collect_by_key(expected, "id")
