"""Compare query results on synthetic tables with Python references independent of the SQL."""

import hashlib
import math
from collections import Counter, defaultdict
from statistics import StatisticsError, correlation, fmean, median, pstdev

import pytest

from tallyword.operators.features import FEATURES
from tallyword.plans import baselines, comments, features, text, word_scores
from tests import made_up
from tests.comparing import root_mean_square
from tests.made_up import make_comment, expected_fold, in_training, split_words

TABLES = made_up.make_edge_case_tables()


def group_rows(rows, key):
    groups = defaultdict(list)
    for row in rows:
        groups[key(row)].append(row)
    return groups


def with_word_counts(rows):
    return [{**row, "words": Counter(split_words(row["text"]))} for row in rows]


def filter_valid_rows(rows):
    def is_complete(row):
        has_required = all(
            value is not None for name, value in row.items() if name != "text"
        )
        return has_required and math.isfinite(row["language_score"])

    by_id = group_rows(filter(is_complete, rows), lambda row: row["id"]).values()
    return with_word_counts(
        group[0] for group in by_id if all(row == group[0] for row in group)
    )


def word_totals(rows):
    """Return each word's occurrence count and occurrence-weighted score sum."""
    counts, score_sums = Counter(), Counter()
    for row in rows:
        counts.update(row["words"])
        score_sums.update({word: n * row["score"] for word, n in row["words"].items()})
    return counts, score_sums


def word_means(rows):
    counts, score_sums = word_totals(rows)
    return {word: score_sums[word] / n for word, n in counts.items()}


def tfidf(rows):
    """Return the TF-IDF weight of each word in each comment, keyed by comment ID."""
    doc_freq = Counter(word for row in rows for word in row["words"])
    return {
        row["id"]: {
            word: n / row["words"].total() * math.log(len(rows) / doc_freq[word])
            for word, n in row["words"].items()
        }
        for row in rows
    }


def rank_top_terms(weights, limit):
    ranked = sorted(weights, key=lambda word: (-round(weights[word], 9), word))
    return enumerate(ranked[:limit], start=1)


def correlation_or_none(x, y):
    try:
        return correlation(x, y)
    except StatisticsError:
        return None


def assert_rows(result, expected, key_length):
    actual = sorted(map(tuple, result.collect()), key=lambda row: row[:key_length])
    expected = sorted(expected, key=lambda row: row[:key_length])
    assert len(actual) == len(expected) > 0
    for row, expected_row in zip(actual, expected):
        approx = (
            pytest.approx(x, abs=1e-9) if isinstance(x, float) else x
            for x in expected_row
        )
        assert row == tuple(approx)


ARCHIVE = filter_valid_rows(TABLES["archive"])
TRAIN = [row for row in ARCHIVE if in_training(row["id"])]
CORPUS = with_word_counts(row for row in TABLES["corpus"] if row["score"] is not None)


def test_inverted_index(spark, odd_dir, many_partitions):
    postings = defaultdict(list)
    for row in sorted(ARCHIVE, key=lambda row: row["id"]):
        for word in row["words"].elements():
            postings[word].append(row["id"])
    assert postings["w0"][999] == postings["w0"][2000]
    expected = [
        (word, start // 1000, ids[start : start + 1000], len(ids))
        for word, ids in postings.items()
        for start in range(0, len(ids), 1000)
    ]
    assert_rows(text.inverted_index(spark, odd_dir), expected, 2)


def test_hashed_tfidf_merges_colliding_words(spark, tmp_path):
    def hash_bucket(word):
        return int(hashlib.md5(word.encode()).hexdigest()[:8], 16) % 2**18

    buckets = group_rows((f"w{k}" for k in range(3_000)), hash_bucket)
    first, second = next(words for words in buckets.values() if len(words) == 2)
    rows = [
        make_comment("a", f"{first} {second} cat"),
        make_comment("b", second),
        make_comment("c", None),
    ]
    expected = [
        ("a", hash_bucket(first), 2 / 3 * math.log(3 / 2)),
        ("a", hash_bucket("cat"), 1 / 3 * math.log(3)),
        ("b", hash_bucket(first), math.log(3 / 2)),
    ]
    assert_rows(
        text.hashed_tfidf(spark, made_up.write_data_folder(tmp_path, rows)), expected, 2
    )


def test_top_terms_per_comment(spark, odd_dir):
    expected = [
        (id, rank, word, weights[word])
        for id, weights in tfidf(ARCHIVE).items()
        for rank, word in rank_top_terms(weights, 5)
    ]
    assert_rows(text.top_terms_per_comment(spark, odd_dir), expected, 2)


def test_top_terms_per_category(spark, odd_dir):
    weights, expected = tfidf(ARCHIVE), []
    for name, rows in group_rows(ARCHIVE, lambda row: row["subreddit"]).items():
        doc_freq = Counter(word for row in rows for word in row["words"])
        means = {
            word: fmean(weights[row["id"]].get(word, 0) for row in rows)
            for word in doc_freq
        }
        expected += [
            (name, k, word, doc_freq[word], means[word])
            for k, word in rank_top_terms(means, 10)
        ]
    assert_rows(text.top_terms_per_category(spark, odd_dir), expected, 2)


def test_extreme_words_break_ties_lexicographically(spark, tmp_path):
    corpus = [make_comment(None, f"w{k} w{k}", k // 4) for k in range(70)] * 10
    corpus += [make_comment(None, "rare", 99)] * 9 + [
        make_comment(None, "rare w0", None)
    ]
    expected = [
        (side, rank, word, 10, float(int(word[1:]) // 4))
        for side, sign in (("best", 1), ("worst", -1))
        for rank, word in rank_top_terms(
            {f"w{k}": sign * (k // 4) for k in range(70)}, 50
        )
    ]
    data_dir = made_up.write_data_folder(tmp_path, corpus=corpus)
    assert_rows(word_scores.extreme_score_words(spark, data_dir), expected, 2)


def test_out_of_fold_lexicon(spark, odd_dir):
    expected = []
    for fold, rows in group_rows(TRAIN, lambda row: expected_fold(row["id"])).items():
        out_of_fold = [row for row in TRAIN if expected_fold(row["id"]) != fold]
        (counts, score_sums), means = word_totals(out_of_fold), word_means(out_of_fold)
        expected += [
            (fold, w, counts[w], score_sums[w], means.get(w))
            for w in word_totals(rows)[0]
        ]
    assert_rows(word_scores.out_of_fold_lexicon(spark, odd_dir), expected, 2)


def test_point_in_time_scores_exclude_same_day_comments(spark, odd_dir):
    expected = []
    for day, rows in group_rows(ARCHIVE, lambda row: row["date"].date()).items():
        prior_means = word_means(row for row in ARCHIVE if row["date"].date() < day)
        for row in rows:
            scores = [prior_means[word] for word in row["words"] if word in prior_means]
            per_token = (
                math.fsum(scores) / row["token_count"] if row["token_count"] else 0.0
            )
            expected.append((row["id"], len(scores), math.fsum(scores), per_token))
    assert_rows(word_scores.point_in_time_word_score(spark, odd_dir), expected, 1)


def test_lexicon_coverage(spark, odd_dir):
    vocabulary, expected = set(word_means(CORPUS)), []
    for name, rows in group_rows(ARCHIVE, lambda row: row["subreddit"]).items():
        counts = word_totals(rows)[0]
        known = vocabulary.intersection(counts)
        n_uncovered = sum(vocabulary.isdisjoint(row["words"]) for row in rows)
        coverage = sum(counts[word] for word in known) / counts.total()
        expected.append(
            (
                name,
                len(rows),
                n_uncovered,
                counts.total(),
                len(counts),
                len(known),
                coverage,
            )
        )
    assert_rows(word_scores.lexicon_coverage(spark, odd_dir), expected, 1)


def test_new_comment_drift(spark, odd_dir):
    vocabulary = word_totals(ARCHIVE)[0]
    subreddits = {None, *(row["subreddit"] for row in ARCHIVE)}
    new_rows = with_word_counts(
        {row["id"]: row for row in TABLES["new"] if row["date"]}.values()
    )
    expected = []
    for day, rows in group_rows(new_rows, lambda row: row["date"].date()).items():
        counts = word_totals(rows)[0]
        oov_counts = [n for word, n in counts.items() if word not in vocabulary]
        n_unseen_subreddit_rows = sum(
            row["subreddit"] not in subreddits for row in rows
        )
        oov_rate = sum(oov_counts) / counts.total() if counts else None
        word_stats = counts.total(), sum(oov_counts), len(oov_counts), oov_rate
        expected.append((day, len(rows), n_unseen_subreddit_rows, *word_stats))
    assert_rows(comments.new_comment_drift(spark, odd_dir), expected, 1)


def test_score_by_calendar(spark, odd_dir):
    expected = []
    for part in ("year", "month", "day", "hour"):
        for level in {getattr(row["date"], part) for row in ARCHIVE}:
            scores = [
                row["score"] for row in ARCHIVE if getattr(row["date"], part) == level
            ]
            stats = fmean(scores), pstdev(scores), median(scores)
            expected.append((part, level, len(scores), *stats))
    assert_rows(comments.score_by_calendar(spark, odd_dir), expected, 2)


def test_feature_summary(spark, odd_dir):
    expected = []
    feature_rows = features.feature_table(spark, odd_dir).collect()
    for split, rows in group_rows(feature_rows, lambda row: row.split).items():
        for name in FEATURES:
            x = [row[name] for row in rows]
            label_corr = correlation_or_none(x, [row.label for row in rows])
            expected.append(
                (split, name, len(x), fmean(x), pstdev(x), min(x), max(x), label_corr)
            )
    assert_rows(features.feature_summary(spark, odd_dir), expected, 2)


def test_label_leakage_audit(spark, odd_dir):
    variants = {
        "literal": features.feature_table_literal,
        "out_of_fold": features.feature_table,
        "second_corpus": features.feature_table_two_corpora,
    }
    expected = []
    for variant, query in variants.items():
        feature_rows = query(spark, odd_dir).collect()
        for is_train, rows in group_rows(
            feature_rows, lambda row: in_training(row.id)
        ).items():
            pairs = [(row.score_feature * row.token_count, row.label) for row in rows]
            n_leaked = sum(label != 0 and abs(x - label) <= 1e-6 for x, label in pairs)
            stats = len(rows), n_leaked, correlation_or_none(*zip(*pairs))
            expected.append((variant, "train" if is_train else "test", *stats))
    assert_rows(features.label_leakage_audit(spark, odd_dir), expected, 2)


def test_baseline_comparison(spark, odd_dir):
    global_mean = fmean(row["score"] for row in TRAIN)
    means = word_means(TRAIN)
    score_lookups = {
        "global": lambda row: [],
        "subreddit": lambda row: [
            r["score"] for r in TRAIN if r["subreddit"] == row["subreddit"]
        ],
        "hour": lambda row: [
            r["score"] for r in TRAIN if r["date"].hour == row["date"].hour
        ],
        "words": lambda row: [means[word] for word in row["words"] if word in means],
    }
    test_rows = [row for row in ARCHIVE if not in_training(row["id"])]
    expected = []
    for name, get_scores in score_lookups.items():
        errors = [
            fmean(get_scores(row) or [global_mean]) - row["score"] for row in test_rows
        ]
        expected.append(
            (name, len(test_rows), root_mean_square(errors), fmean(map(abs, errors)))
        )
    assert_rows(baselines.baseline_comparison(spark, odd_dir), expected, 1)
