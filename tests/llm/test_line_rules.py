"""Tests for line rules on handwritten examples and for document metrics against Python and SQL."""

import random
from collections import Counter

import pyarrow as pa
import pytest

from tallyword.llm import queries
from tallyword.llm.line_rules import (
    LineRules,
    clean_documents,
    find_rule_failures,
    with_quality_metrics,
)
from tests.comparing import assert_same_rows, physical_plan, run_sql
from tests.llm.made_up import make_document, create_df, generate_prose, split_words

METRIC_COLUMNS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "base_failed",
)


def reference_metrics(text):
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    ngrams = [tuple(words[i : i + 5]) for i in range(len(words) - 4)]
    counts = Counter(ngrams)
    repeated_indices = {
        i + offset
        for i, ngram in enumerate(ngrams)
        if counts[ngram] > 1
        for offset in range(5)
    }
    n_symbols = sum(character in "#*$%&|<>" for character in text or "")
    failed = len(words) < 10 or 100 * len(repeated_indices) > 20 * len(words)
    n_dup_lines = len(lines) - len(set(lines))
    return (
        len(words),
        sum(map(len, words)),
        n_symbols,
        n_dup_lines,
        len(repeated_indices),
        failed,
    )


# All of these lines are synthetic.
@pytest.mark.parametrize(
    ("line", "rules"),
    [
        ("An ordinary sentence.", []),
        ('She asked: "Why?"  ', []),
        ("これは文です。", []),
        ("A whole sentence with a short tail. tail", []),
        ("It costs $5 & is 10% off, which is a good price for it!", []),
        ("", []),
        ("Read more", ["punctuation"]),
        ("BUY!! NOW!! CHEAP!!", ["punctuation"]),
        ("win$$$ big*** today###.", ["punctuation"]),
        ("Home page | Our products | Contact us.", ["navigation"]),
        ("Home » News » Sport", ["punctuation", "navigation"]),
        ("This site USES COOKIES.", ["boilerplate"]),
        ("The privacy policy was changed" + ", and then changed again" * 9 + ".", []),
    ],
)
def test_line_fails_expected_rules(line, rules):
    failures = find_rule_failures(pa.array([line]), LineRules())
    assert [rule for rule, mask in failures.items() if mask[0]] == rules


def test_removes_lines_then_filters_documents_by_removed_fraction(spark):
    prose = generate_prose(random.Random(0), 40)
    menu = "Home | About | Shop"
    max_removed_chars = len(prose.replace("\n", ""))
    texts = [
        f"{menu}\n{prose}\n\n© Nobody.",
        f"{prose}\n{'x' * max_removed_chars}",
        f"{prose}\n{'x' * (max_removed_chars + 1)}",
    ]
    rows = [
        make_document(i, text)
        for i, text in enumerate([*texts, "Too short.", prose * 2])
    ]
    cleaned_df = clean_documents(create_df(spark, rows))
    assert dict(cleaned_df.select("doc_id", "text").collect()) == {
        0: f"{prose}\n",
        1: prose,
    }
    assert (
        physical_plan(clean_documents(create_df(spark, rows))).count("ArrowEvalPython")
        == 1
    )


def test_metrics_match_python_reference_on_edge_cases(odd_docs, odd_rows, no_docs):
    actual = (
        with_quality_metrics(odd_docs)
        .select("doc_id", *METRIC_COLUMNS, "kept")
        .collect()
    )
    expected = [(row["doc_id"], *reference_metrics(row["text"])) for row in odd_rows]
    assert Counter(row[:-1] for row in actual) == Counter(expected)
    assert all(row.kept != row.base_failed for row in actual)
    assert clean_documents(odd_docs).columns == odd_docs.columns
    assert clean_documents(odd_docs).count() == sum(row.kept for row in actual)
    assert with_quality_metrics(no_docs).collect() == []


def test_sample_results_match_sql_and_quality_labels(spark, medium_dir):
    result = queries.line_quality(spark, medium_dir).toArrow()
    expected = run_sql(queries.TEXT_METRICS_SQL, medium_dir)
    assert_same_rows(result.select(["doc_id", *METRIC_COLUMNS]), expected)
    labels = queries.read_corpus_table(spark, medium_dir, "labels").toArrow()
    labelled = (
        result.join(labels, "doc_id", join_type="inner")
        .to_pandas()
        .query("not base_failed")
    )
    retention_rates = labelled.groupby("quality").kept.mean()
    assert retention_rates[1] >= 0.99 and retention_rates[0] <= 0.1
