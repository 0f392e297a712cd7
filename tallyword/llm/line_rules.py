"""Line-level cleaning: drop lines that fail a rule, then filter documents by the fraction lost."""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyword.llm.tasks import Columns, lengths_to_offsets, to_bytes, with_text_columns
from tallyword.llm.words import (
    WORD_PATTERN,
    in_repeated_window,
    split_words,
    sum_by_group,
)

SYMBOLS = "#*$%&|<>"
REPEAT_WINDOW = 5

# Punctuation that ends a sentence or clause in Latin, Greek, Arabic, Indic and CJK scripts.
_TERMINAL_PUNCTUATION = ".!?:;…؟۔।。！？"
# Separators between menu or breadcrumb entries.
_SEPARATOR_PATTERN = r"\||\s[»›>•·/]\s"
# Common boilerplate phrases in English, German, French and Spanish.
_BOILERPLATE_PATTERN = (
    "all rights reserved|copyright (©|\\(c\\)|[0-9]{4})|^\\s*©|licensed under"
    "|spdx-license-identifier|privacy policy|cookie policy|terms of (use|service)"
    "|uses? (of )?cookies|enable javascript|javascript is (disabled|required)|lorem ipsum"
    "|subscribe to our newsletter|skip to (main )?content"
    "|alle rechte vorbehalten|datenschutzerklärung"
    "|tous droits réservés|politique de confidentialité"
    "|todos los derechos reservados|política de privacidad"
)

_METRICS_SCHEMA = (
    "n_words bigint, word_chars bigint, n_symbols bigint, n_dup_lines bigint,"
    " n_repeat_words bigint, base_failed boolean, kept boolean, n_punctuation_lines bigint,"
    " n_navigation_lines bigint, n_boilerplate_lines bigint, lost_share double, clean_text string"
)


@dataclass(frozen=True)
class LineRules:
    """Thresholds for the line-level and document-level quality rules."""

    # Punctuation: maximum fraction of a line after its last terminal punctuation mark.
    max_unclosed_share: float = 0.5
    # Punctuation: maximum fraction of symbols and exclamation marks, excluding the first two.
    max_symbol_share: float = 0.1
    # Navigation: a line with two or more separators fails if its mean entry length is at most this.
    max_entry_chars: int = 30
    # Boilerplate: only lines up to this length are checked. Longer matches are treated as prose.
    max_notice_chars: int = 200
    max_lost_share: float = 0.5
    min_words: int = 10
    max_repeat_percent: int = 20


def with_quality_metrics(docs: DataFrame, rules: LineRules = LineRules()) -> DataFrame:
    """Add `clean_text`, a `kept` flag and the underlying quality metrics to each document.

    `n_words`, `word_chars`, `n_symbols`, `n_dup_lines` (lines that contain a word and duplicate an
    earlier line) and `n_repeat_words` (words in repeated five-word windows) describe the original
    text. `base_failed` flags documents with too few words or too much repetition. Failing lines are
    counted per rule, and `lost_share` is their fraction of all line characters. No shuffle occurs.

    Null or empty texts get all-zero metrics and `kept` is false. Blank lines are preserved and long
    texts are not truncated. All rows are returned regardless of id, including duplicates, and empty
    input produces empty output. A metric exactly at its threshold passes. Existing columns with the
    same names as the new ones are overwritten.
    """
    return with_text_columns(
        docs, lambda texts: _compute_quality_metrics(texts, rules), _METRICS_SCHEMA
    )


def clean_documents(docs: DataFrame, rules: LineRules = LineRules()) -> DataFrame:
    """Return documents kept by `with_quality_metrics`, with their input columns and clean text."""
    with_metrics = with_quality_metrics(
        docs.select(F.struct("*").alias("row"), "text"), rules
    )
    cleaned_row = F.col("row").withField("text", F.col("clean_text"))
    return with_metrics.filter("kept").select(cleaned_row.alias("row")).select("row.*")


def find_rule_failures(lines: pa.Array, rules: LineRules) -> dict[str, np.ndarray]:
    """Return a boolean mask of failing lines for each rule."""
    lines = pc.utf8_trim_whitespace(lines)
    line_lengths = pc.utf8_length(lines).to_numpy()
    tails = pc.extract_regex(
        pc.utf8_reverse(lines), f"^(?P<tail>[^{_TERMINAL_PUNCTUATION}]*)"
    )
    is_unterminated = (
        pc.utf8_length(tails.field("tail")).to_numpy()
        > rules.max_unclosed_share * line_lengths
    )
    has_excess_symbols = (
        _count_characters(lines, SYMBOLS + "!") - 2
        > rules.max_symbol_share * line_lengths
    )
    n_entries = pc.count_substring_regex(lines, _SEPARATOR_PATTERN).to_numpy() + 1
    is_boilerplate = line_lengths <= rules.max_notice_chars
    is_boilerplate[is_boilerplate] = pc.match_substring_regex(
        lines.filter(is_boilerplate), _BOILERPLATE_PATTERN, ignore_case=True
    )
    return {
        "punctuation": is_unterminated | has_excess_symbols,
        "navigation": (n_entries > 2)
        & (line_lengths <= rules.max_entry_chars * n_entries),
        "boilerplate": is_boilerplate,
    }


def _compute_quality_metrics(texts: pa.Array, rules: LineRules) -> Columns:
    lines_by_text = pc.split_pattern(texts, "\n")
    lines = lines_by_text.flatten()
    text_indices = pc.list_parent_indices(lines_by_text).to_numpy()

    def sum_per_text(values: np.ndarray) -> np.ndarray:
        return sum_by_group(text_indices, values, len(texts))

    failures = find_rule_failures(lines, rules)
    failed = np.logical_or.reduce(list(failures.values()))
    line_lengths = pc.utf8_length(lines).to_numpy()
    lost_share = sum_per_text(line_lengths * failed) / np.maximum(
        sum_per_text(line_lengths), 1
    )
    clean_lines = pa.LargeListArray.from_arrays(
        lengths_to_offsets(sum_per_text(~failed)), lines.filter(~failed)
    )

    words = split_words(texts)
    word_lengths = pc.utf8_length(words.vocabulary).to_numpy()[words.entries]
    n_repeat_words = sum_by_group(
        words.owners, in_repeated_window(words, REPEAT_WINDOW), len(texts)
    )
    is_repetitive = 100 * n_repeat_words > rules.max_repeat_percent * words.per_text
    base_failed = (words.per_text < rules.min_words) | is_repetitive
    return {
        "n_words": words.per_text,
        "word_chars": sum_by_group(words.owners, word_lengths, len(texts)),
        "n_symbols": _count_characters(texts, SYMBOLS),
        "n_dup_lines": sum_per_text(_flag_duplicate_lines(lines, text_indices)),
        "n_repeat_words": n_repeat_words,
        "base_failed": base_failed,
        "kept": ~base_failed & (lost_share <= rules.max_lost_share),
        **{f"n_{rule}_lines": sum_per_text(mask) for rule, mask in failures.items()},
        "lost_share": lost_share,
        "clean_text": pc.binary_join(clean_lines, pa.scalar("\n", lines.type)),
    }


def _flag_duplicate_lines(lines: pa.Array, text_indices: np.ndarray) -> np.ndarray:
    is_duplicate = np.array(pc.match_substring_regex(lines, WORD_PATTERN))
    keys = text_indices * len(lines) + lines.dictionary_encode().indices.to_numpy()
    is_duplicate[np.unique(keys, return_index=True)[1]] = False
    return is_duplicate


def _count_characters(texts: pa.Array, ascii_characters: str) -> np.ndarray:
    data, offsets = to_bytes(texts)
    is_target_byte = np.isin(np.arange(256), list(ascii_characters.encode("ascii")))
    return np.diff(np.searchsorted(np.flatnonzero(is_target_byte[data]), offsets))
