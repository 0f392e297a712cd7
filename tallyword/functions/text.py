"""Column expressions for text cleaning, tokenization and term counting."""

from collections.abc import Callable
from string import ascii_letters, digits, whitespace

from pyspark.sql import Column
from pyspark.sql import functions as F

from tallyword.functions.hashing import sha256_digest, md5_bucket

Tokenizer = Callable[[Column], Column]

# Characters removed during cleaning. The ASCII classes enumerate every allowed character so that
# Java uses a bitset lookup, which is about seven times faster than testing ranges like a-z.
NOT_ALPHANUMERIC = f"[^{ascii_letters}{digits}]"
NOT_ALPHANUMERIC_OR_SPACE = f"[^{ascii_letters}{digits}{whitespace}]"
NOT_UNICODE_WORD_OR_SPACE = r"[^\p{L}\p{M}\p{Nd}\p{IsWhite_Space}]"

NUM_HASH_BUCKETS = 2**18


def keep_alphanumeric(text: Column) -> Column:
    """Keep ASCII letters and digits only. Null text becomes the string 'null'."""
    return F.regexp_replace(F.coalesce(text, F.lit("null")), NOT_ALPHANUMERIC, "")


def keep_alphanumeric_and_whitespace(text: Column) -> Column:
    """Keep ASCII letters, digits and whitespace. Null text becomes an empty string."""
    return F.regexp_replace(F.coalesce(text, F.lit("")), NOT_ALPHANUMERIC_OR_SPACE, "")


def words(text: Column) -> Column:
    """Tokenize into ASCII words, preserving order and case: "Don't re-read" gives Dont, reread."""
    return split_spaced(keep_alphanumeric_and_whitespace(text))


def split_spaced(text: Column) -> Column:
    """Split text on ASCII whitespace, dropping empty tokens."""
    return F.array_remove(F.split(text, r"\s"), "")


def unicode_words(text: Column) -> Column:
    """Tokenize text in any script into lowercase words, without Unicode normalization."""
    # The UNICODE collation lowercases using the root locale, regardless of the executor's locale.
    lowered = F.lower(F.collate(F.coalesce(text, F.lit("")), "UNICODE"))
    cleaned = F.regexp_replace(
        F.collate(lowered, "UTF8_BINARY"), NOT_UNICODE_WORD_OR_SPACE, ""
    )
    return F.regexp_extract_all(cleaned, F.lit(r"\P{IsWhite_Space}+"), 0)


def whole_text(text: Column) -> Column:
    """Return the entire cleaned text as a single token, which may be empty."""
    return F.array(keep_alphanumeric(text))


def whole_text_digest(text: Column) -> Column:
    """Return a compact digest of the `whole_text` token, since features only test equality."""
    return F.array(sha256_digest(keep_alphanumeric(text)))


def word_slots(text: Column) -> Column:
    """Tokenize text and hash each word into one of `NUM_HASH_BUCKETS` buckets."""
    return F.transform(words(text), lambda word: md5_bucket(word, NUM_HASH_BUCKETS))


# Tokenizers available for feature extraction.
TOKENIZERS: dict[str, Tokenizer] = {
    "words": words,
    "unicode_words": unicode_words,
    "whole_text": whole_text_digest,
}


def tokenize_to_string(text: Column, tokenizer: Tokenizer) -> Column:
    """Apply one of `TOKENIZERS` and return the tokens as a whitespace-delimited string."""
    return (
        keep_alphanumeric_and_whitespace(text)
        if tokenizer is words
        else F.array_join(tokenizer(text), " ")
    )


def count_terms(tokens: Column) -> Column:
    """Return an array of (token, term_count) structs, one per distinct element of `tokens`.

    Run-length encoding the sorted array keeps the computation within each row, avoiding a shuffle
    and a hash table that grows with the partition.
    """

    def run_length_encode(sorted_tokens: Column) -> Column:
        def is_run_end(end: Column) -> Column:
            return ~F.get(sorted_tokens, end - 1).eqNullSafe(F.get(sorted_tokens, end))

        def to_term_counts(run_ends: Column) -> Column:
            return F.transform(
                run_ends,
                lambda end, run_index: F.struct(
                    F.get(sorted_tokens, end - 1).alias("token"),
                    (end - F.coalesce(F.get(run_ends, run_index - 1), F.lit(0))).alias(
                        "term_count"
                    ),
                ),
            )

        return _bind(
            F.filter(F.sequence(F.lit(1), F.size(sorted_tokens)), is_run_end),
            to_term_counts,
        )

    return _bind(F.sort_array(tokens), run_length_encode)


def _bind(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return `func(value)`, evaluating `value` once per row instead of once per array element."""
    return F.transform(F.array(value), func)[0]
