"""Test scan counts and edge-case handling in the word score text export."""

import math

import pytest

from tallyword.jobs.word_scores import export_word_scores, read_word_score_export
from tallyword.plans.word_scores import feature_export
from tests import made_up
from tests.comparing import (
    collect_by_key,
    physical_plan,
    recorded_probes,
    recorded_steps,
)
from tests.made_up import make_comment


def test_word_scores_are_written_once_and_each_directory_is_scanned_once(
    spark, odd_dir
):
    with recorded_steps() as steps:
        steps.append(feature_export(spark, odd_dir))
    assert not [step for step in steps if "token_score" in step.columns]
    assert sum(physical_plan(step).count("FileScan text") for step in steps) == 2


def test_export_avoids_count_only_scans_of_scratch_tables(spark, odd_dir):
    with recorded_probes() as probes:
        feature_export(spark, odd_dir)
    assert all(odd_dir in path for probe in probes for path in probe.inputFiles())


def test_export_is_empty_when_all_comments_are_invalid(spark, tmp_path):
    # Synthetic test data.
    rows = [
        make_comment(None),
        make_comment("disputed", "cat"),
        make_comment("disputed", None),
    ]
    assert (
        feature_export(spark, made_up.write_data_folder(tmp_path, rows)).collect() == []
    )


def test_stored_totals_match_exported_lines_for_edge_cases(spark, tmp_path):
    # Synthetic test data.
    ids = [*made_up.EDGE_CASE_IDS, "a,1.5)", "para\u2028graph"]
    rows = [make_comment(id, "cat dog dog", 3) for id in ids] * 2
    rows += [
        make_comment("no text", None),
        make_comment("no words", "?!"),
        make_comment(None, "cat"),
    ]
    rows += [make_comment("disputed", text) for text in ("cat", "dog")]
    raw_path = made_up.write(tmp_path / "raw", rows)
    export_path = f"{tmp_path}/export"
    totals_path = f"{tmp_path}/totals"
    export_word_scores(
        spark, raw_path, export_path, drop_invalid=True, totals_path=totals_path
    )

    actual = collect_by_key(
        read_word_score_export(spark, export_path, totals_path), "id"
    )
    assert actual == collect_by_key(read_word_score_export(spark, export_path), "id")
    expected_total = pytest.approx(3 * math.log((len(ids) + 2) / len(ids)), rel=1e-12)
    assert {id: row[1:] for id, row in actual.items()} == {
        **{id: (2, expected_total) for id in ids if "\n" not in id and "\r" not in id},
        "no text": (0, 0),
        "no words": (0, 0),
    }
