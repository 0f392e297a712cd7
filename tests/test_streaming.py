"""Check that streams match batch results regardless of batching, arrival order or crashes."""

from datetime import datetime, timedelta
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException

from tallyword.jobs.scoring import score_comments
from tallyword.jobs.training import train_and_evaluate
from tallyword.jobs.word_scores import store_word_weights
from tallyword.plans import streams
from tallyword.plans.data_folder import DataFolder
from tallyword.settings import ForestSettings, JobSettings
from tallyword.sources import files
from tallyword.sources.schemas import FEED_SCHEMA, NEW_COMMENTS_SCHEMA
from tallyword.streaming.error_monitor import ErrorMonitor
from tallyword.streaming.feed import FeedIngestion, StreamingLexicon
from tallyword.streaming.model_refresh import ModelRefresh
from tallyword.streaming.new_comments import (
    StreamingFeatures,
    StreamingIdf,
    StreamingScoring,
)
from tests import made_up
from tests.comparing import (
    assert_same_rows,
    collect_by_key,
    recorded_steps,
    run_sql,
    count_scanned_files,
    list_scratch_entries,
)
from tests.made_up import JULY_START, make_comment, make_fetch, in_training


class StreamInputFolder:
    """A streaming source directory where each batch of rows is written atomically as one file."""

    def __init__(self, folder: Path, schema, rows=()):
        folder.mkdir()
        self.folder = folder
        self.path = str(folder)
        self.schema = schema
        self.thirds = [list(rows[start::3]) for start in range(3)]

    def deliver(self, *batches):
        for rows in batches:
            name = f"{len(list(self.folder.iterdir()))}.parquet"
            made_up.write(self.folder / f"_{name}", rows, self.schema)
            (self.folder / f"_{name}").rename(self.folder / name)


@pytest.fixture
def data(spark, odd_dir):
    return DataFolder(spark, odd_dir)


@pytest.fixture
def feed(tmp_path):
    return StreamInputFolder(
        tmp_path / "feed", FEED_SCHEMA, made_up.make_edge_case_tables()["feed"]
    )


@pytest.fixture
def new(tmp_path):
    return StreamInputFolder(
        tmp_path / "new", NEW_COMMENTS_SCHEMA, made_up.make_edge_case_tables()["new"]
    )


def crash_before_commit(commit_suffix: str, job) -> None:
    """Run the job and fail it after the given commit is written but before it is published."""
    original_publish = files.publish_once

    def publish_or_crash(spark, path, write):
        def write_then_maybe_crash(staging_path):
            write(staging_path)
            if path.endswith(commit_suffix):
                raise RuntimeError("simulated crash")

        original_publish(spark, path, write_then_maybe_crash)

    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(files, "publish_once", publish_or_crash)
        with pytest.raises(StreamingQueryException, match="simulated crash"):
            job.catch_up(files_per_batch=1)


def run_with_crash_recovery(make_job, commit_suffix, *sources):
    """Run the job once, crash a second run in its first batch, then rerun it to completion.

    Assert that no run leaves scratch data behind, and return the final result.
    """
    spark = make_job().spark
    scratch_before = list_scratch_entries(spark)
    for source in sources:
        source.deliver(source.thirds[0])
    make_job().catch_up()
    for source in sources:
        source.deliver(source.thirds[1], source.thirds[2] + source.thirds[0][:9])
    crash_before_commit(commit_suffix, make_job())
    result = make_job().catch_up(files_per_batch=1)
    assert list_scratch_entries(spark) <= scratch_before
    return result


def test_feed_ingestion(spark, odd_dir, feed, tmp_path):
    def make_job():
        return FeedIngestion(spark, feed.path, f"{tmp_path}/out")

    result = run_with_crash_recovery(make_job, "quarantine/batch-000002", feed)
    expected = run_sql(streams.DELIVERY_OUTCOMES_SQL, odd_dir)
    assert_same_rows(result.select(*expected.column_names), expected)
    assert_same_rows(
        result.select(*FEED_SCHEMA),
        run_sql("SELECT DISTINCT * FROM comment_feed", odd_dir),
    )
    assert {row.outcome for row in make_job().accepted.read().collect()} == {"accepted"}


def test_streaming_lexicon(spark, odd_dir, feed, tmp_path):
    result = run_with_crash_recovery(
        lambda: StreamingLexicon(spark, feed.path, f"{tmp_path}/out"),
        "word_counts/batch-000002",
        feed,
    )
    assert_same_rows(result, run_sql(streams.FEED_LEXICON_SQL, odd_dir))


def test_streaming_idf(spark, odd_dir, new, tmp_path):
    def make_job():
        return StreamingIdf(spark, new.path, f"{tmp_path}/out")

    expected = run_sql(streams.NEW_COMMENT_IDF_SQL, odd_dir)
    assert_same_rows(
        run_with_crash_recovery(make_job, "word_counts/batch-000002", new), expected
    )
    make_job().counts.compact(min_batches=1)
    assert_same_rows(make_job().result(), expected)


def test_bulk_duplicates_are_dropped_before_shuffle(spark, new, tmp_path):
    new.deliver(
        [make_comment("flood", "cat")] * 50_000 + [make_comment("other", "cat")]
    )
    job = StreamingIdf(spark, new.path, f"{tmp_path}/out")
    query = job.start()
    query.awaitTermination()
    assert [tuple(row) for row in job.result().collect()] == [("cat", 2, 2, 0)]
    (state,) = query.recentProgress[0].stateOperators
    assert state.customMetrics["numDroppedDuplicateRows"] < 10


def test_running_stream_picks_up_new_files(spark, new, tmp_path):
    job = StreamingIdf(spark, new.path, f"{tmp_path}/out")
    query = job.start(every="100 milliseconds")
    try:
        for n_docs, id in ((1, "a"), (1, "a"), (2, "b")):
            new.deliver([make_comment(id, "cat")])
            # The first call may return after a trigger that listed files before this one arrived.
            query.processAllAvailable()
            query.processAllAvailable()
            assert [tuple(row) for row in job.result().collect()] == [
                ("cat", n_docs, n_docs, 0)
            ]
    finally:
        query.stop()


def test_streaming_features(spark, data, new, tmp_path):
    weights_path = f"{tmp_path}/weights"
    store_word_weights(
        spark, data.archive_path, data.corpus_path, weights_path, drop_invalid=True
    )
    result = run_with_crash_recovery(
        lambda: StreamingFeatures(spark, new.path, weights_path, f"{tmp_path}/out"),
        "batch-000002",
        new,
    )
    assert_same_rows(result, run_sql(streams.NEW_COMMENT_FEATURES_SQL, data.path))


def test_streaming_scoring_pins_model_and_matches_batch(spark, data, new, tmp_path):
    model_path = f"{tmp_path}/model"

    def train(seed):
        settings = JobSettings(
            forest=ForestSettings(num_trees=4, max_depth=3, seed=seed)
        )
        train_and_evaluate(
            spark,
            data.archive_path,
            settings=settings,
            drop_invalid=True,
            model_path=model_path,
        )

    train(seed=1)
    batch_df = score_comments(
        spark, data.new_comments_path, model_path, f"{tmp_path}/batch"
    ).read()
    new.deliver(*new.thirds)
    crash_before_commit(
        "batch-000002", StreamingScoring(spark, new.path, model_path, f"{tmp_path}/out")
    )
    train(seed=2)
    result = StreamingScoring(spark, new.path, model_path, f"{tmp_path}/out").catch_up()
    assert collect_by_key(result, "id") == collect_by_key(batch_df, "id")


def test_error_monitor(spark, data, new, feed, tmp_path):
    paths = data.archive_path, new.path, feed.path, f"{tmp_path}/out"
    result = run_with_crash_recovery(
        lambda: ErrorMonitor(spark, *paths, drop_invalid=True),
        "snapshot-000002",
        new,
        feed,
    )
    assert_same_rows(result, run_sql(streams.DAILY_ERRORS_SQL, data.path))


def test_error_monitor_joins_early_scores_and_preserves_other_days(
    spark, new, feed, tmp_path
):
    archive = made_up.write(tmp_path / "archive", [make_comment("old", score=5)])
    job = ErrorMonitor(spark, archive, new.path, feed.path, f"{tmp_path}/out")
    september = JULY_START + timedelta(days=70)
    new.deliver([make_comment("later", date=september)])
    feed.deliver([make_fetch(1, 168, "a", "text", 2)])
    job.catch_up()
    new.deliver([make_comment("a")])
    expected = [
        (JULY_START.date(), 1, 1, 3.0, 3.0),
        (september.date(), 1, 0, None, None),
    ]
    assert sorted(map(tuple, job.catch_up().collect())) == expected


def test_error_monitor_scans_only_days_affected_by_batch(spark, new, feed, tmp_path):
    archive = made_up.write(tmp_path / "archive", [make_comment("old", score=5)])
    job = ErrorMonitor(spark, archive, new.path, feed.path, f"{tmp_path}/out")
    new.deliver(
        [
            make_comment(f"n{k}", date=JULY_START - timedelta(days=k))
            for k in range(1, 31)
        ]
    )
    job.catch_up()
    new.deliver(
        [make_comment("lost date", date=datetime(1970, 1, 1)), make_comment("current")]
    )
    with recorded_steps() as steps:
        result = job.catch_up()
    assert sum(count_scanned_files(step, "/events/") for step in steps) == 2
    assert [row.n_comments for row in result.collect()] == [1] * 32


def test_single_updated_comment_triggers_candidate_training(spark, feed, tmp_path):
    archive = made_up.write(tmp_path / "archive", made_up.generate_valid_comments(150))
    feed.deliver([make_fetch(1, 1, "c0", "edited", 3)])
    job = ModelRefresh(
        spark, archive, feed.path, f"{tmp_path}/out", forest=ForestSettings(2, 2)
    )
    assert sorted(row.version for row in job.catch_up().collect()) == [0, 1]


def test_candidate_is_promoted_only_when_rmse_improves(spark, feed, tmp_path):
    def make_example(index):
        return ("good", 50) if index % 2 else ("bad", 0)

    archive = [make_comment(f"a{k}", "unrelated", 25) for k in range(20)]
    informative_rows = [make_fetch(k, 1, f"f{k}", *make_example(k)) for k in range(80)]
    mislabeled_rows = [
        make_fetch(100 + k, 2, f"f{k}", make_example(k)[0], make_example(k + 1)[1])
        for k in range(80)
        if in_training(f"f{k}")
    ]
    paths = made_up.write(tmp_path / "archive", archive), feed.path, f"{tmp_path}/out"

    def make_job():
        return ModelRefresh(
            spark, *paths, forest=ForestSettings(num_trees=8, max_depth=2)
        )

    feed.deliver(informative_rows)
    crash_before_commit("decisions/batch-000001", make_job())
    feed.deliver(mislabeled_rows, mislabeled_rows)
    decisions = collect_by_key(make_job().catch_up(files_per_batch=1), "version")

    replaced = {version: row.replaced for version, row in decisions.items()}
    assert replaced == {0: True, 1: True, 2: False}
    assert decisions[1].candidate_rmse < decisions[1].current_rmse
    assert decisions[2].current_rmse == pytest.approx(decisions[1].candidate_rmse)
    assert make_job().models.latest().number == 1
