"""Tests for scans and shuffles in query plans, including steps before staging or writing."""

import re

import pytest

from tallyword.jobs import ingest
from tallyword.jobs.stores import CommentTable
from tallyword.operators.feed import filter_valid_fetches
from tallyword.plans import baselines, features, text, word_scores
from tallyword.plans.data_folder import DataFolder
from tallyword.sources.schemas import FEED_SCHEMA
from tests import made_up
from tests.comparing import (
    physical_plan,
    iter_plan_nodes,
    recorded_steps,
    count_scanned_files,
)
from tests.made_up import make_fetch


def count_text_scans(steps, table="scored_comments"):
    plan_lines = (line for step in steps for line in physical_plan(step).splitlines())
    return sum(
        "FileScan" in line and table in line and "text#" in line for line in plan_lines
    )


def count_shuffled_string_columns(df):
    (exchange,) = (
        node for node, _ in iter_plan_nodes(df) if node.nodeName() == "Exchange"
    )
    return exchange.schema().catalogString().count("string")


def test_validation_shuffles_text_once_and_prunes_unused_columns(spark, odd_dir):
    valid_df = DataFolder(spark, odd_dir).comments()
    assert count_shuffled_string_columns(valid_df) == len(["id", "text", "subreddit"])
    assert count_shuffled_string_columns(valid_df.select("id", "score")) == len(["id"])


def test_clean_input_is_not_shuffled(spark, tmp_path):
    raw_path = made_up.write(tmp_path / "raw", made_up.generate_valid_comments(9))
    assert "Exchange" not in physical_plan(ingest.load_comments(spark, raw_path))


def test_ingest_scans_text_twice_and_shuffles_comments_once(spark, small_dir, tmp_path):
    with recorded_steps() as steps:
        raw_path = DataFolder(spark, small_dir).archive_path
        ingest.ingest_comments(
            spark, raw_path, f"{tmp_path}/table", f"{tmp_path}/rejected"
        )
    assert count_text_scans(steps) == 2
    assert physical_plan(steps[-1]).count("Exchange") == 1


@pytest.mark.parametrize(
    "query", [text.term_frequency, word_scores.extreme_score_words, text.idf]
)
def test_text_is_tokenized_once(spark, odd_dir, query):
    with recorded_steps() as steps:
        steps.append(query(spark, odd_dir))
    assert sum(physical_plan(step).count("regexp_replace") for step in steps) == 1


def test_baseline_scans_archive_once(spark, small_dir):
    with recorded_steps() as steps:
        steps.append(baselines.baseline_predictions(spark, small_dir))
    assert count_text_scans(steps) == 1


def test_feature_table_shuffles_once_by_comment(spark, odd_dir):
    plan = physical_plan(features.feature_table(spark, odd_dir))
    assert re.findall(r"Exchange hashpartitioning\((\w+)", plan) == ["comment"]


@pytest.fixture
def table(spark, tmp_path):
    comment_table = CommentTable(spark, f"{tmp_path}/a table")
    comment_table.load_archive(
        made_up.create_df(spark, made_up.generate_valid_comments(400))
    )
    return comment_table


def make_fetches_df(spark, ids, hours=1):
    rows = [
        make_fetch(1000 * hours + k, hours, id, f"new {hours}")
        for k, id in enumerate(ids)
    ]
    return filter_valid_fetches(made_up.create_df(spark, rows, FEED_SCHEMA))


def test_large_upserts_and_reads_do_not_shuffle_snapshot(spark, table, tight_budget):
    with recorded_steps() as steps:
        for hours in (1, 2):
            table.upsert(
                make_fetches_df(
                    spark, [f"c{k + 100 * hours}" for k in range(250)], hours
                )
            )
        steps.append(table.read())
    scan_ancestors = [
        ancestors
        for step in steps
        for node, ancestors in iter_plan_nodes(step)
        if _is_snapshot_scan(node)
    ]
    assert len(scan_ancestors) == 5
    for ancestors in scan_ancestors:
        join_or_exchange = next(
            name for name in ancestors if "Join" in name or "Exchange" in name
        )
        assert join_or_exchange == "SortMergeJoin"
    texts = dict(table.read().select("id", "text").collect())
    assert len(texts) == 450 and [texts[id] for id in ("c100", "c300")] == [
        "new 1",
        "new 2",
    ]


def _is_snapshot_scan(node):
    return (
        node.nodeName().startswith("Scan parquet")
        and node.relation().bucketSpec().isDefined()
    )


def test_small_upsert_prunes_snapshot_files(spark, table):
    assert len(table.read().inputFiles()) == 8
    with recorded_steps() as steps:
        table.upsert(make_fetches_df(spark, ["c7"]))
    assert [count_scanned_files(step, "snapshot-") for step in steps] == [0, 1, 1]
    with recorded_steps() as steps:
        table.upsert(make_fetches_df(spark, ["unseen"]))
    assert [count_scanned_files(step, "snapshot-") for step in steps] == [0, 1, 0]
