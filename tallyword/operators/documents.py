"""Tokenization of comments into documents and terms.

A *document* is a comment whose text has been replaced by `doc_length` and `terms`, its distinct
tokens with their counts. A *term row* is one element of that array exploded into its own row.
"""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyword.functions.hashing import stable_fold, stable_split
from tallyword.functions.text import (
    Tokenizer,
    count_terms,
    tokenize_to_string,
    split_spaced,
    words,
)
from tallyword.sources.scratch import stage

# The columns that replace `text` in a document.
TERM_COLUMNS = ("doc_length", "terms")
# The column in which `stage_documents` stores a document's space-delimited tokens.
SPACED_TOKENS = "spaced_tokens"


def with_split(
    comments: DataFrame, split_fn: Callable[[Column], Column] = stable_split
) -> DataFrame:
    """Add each comment's `split` and `fold`."""
    return comments.withColumns(
        {"split": split_fn(F.col("id")), "fold": stable_fold(F.col("id"))}
    )


def explode_tokens(
    comments: DataFrame, *keep_cols: str, tokenizer: Tokenizer = words
) -> DataFrame:
    """Return one row per token occurrence: `keep_cols`, its `pos` in the comment and `token`."""
    return comments.select(
        *keep_cols, F.posexplode(tokenizer(F.col("text"))).alias("pos", "token")
    )


def to_documents(comments: DataFrame, tokenizer: Tokenizer = words) -> DataFrame:
    """Replace each comment's text with its length and term counts, without a shuffle."""
    tokens = F.col("tokens")
    return (
        comments.withColumn("tokens", tokenizer(F.col("text")))
        .withColumns(
            {"doc_length": F.size(tokens).cast("bigint"), "terms": count_terms(tokens)}
        )
        .drop("text", "tokens")
    )


def stage_documents(comments: DataFrame, tokenizer: Tokenizer = words) -> DataFrame:
    """Stage documents for feature extraction, so that validation and cleaning run only once.

    The tokens are stored as one string, which is far cheaper to write and read than an array.
    `doc_length` and `terms` are derived from it lazily by the passes that use them.
    """
    tokenized = comments.withColumn(
        SPACED_TOKENS, tokenize_to_string(F.col("text"), tokenizer)
    )
    staged = stage(tokenized.drop("text"))
    return to_documents(staged.withColumn("text", F.col(SPACED_TOKENS)), split_spaced)


def stage_terms(comments: DataFrame, tokenizer: Tokenizer = words) -> DataFrame:
    """Stage documents with their term counts, so that multiple passes don't recompute them."""
    return stage(to_documents(comments, tokenizer))


def explode_terms(
    documents: DataFrame, *keep_cols: str | Column, wordless: bool = False
) -> DataFrame:
    """Return one row per document and distinct token, with `term_count`, `doc_length` and `tf`.

    If `wordless` is set, a document without tokens yields one row with a null token, so that it
    still appears in per-document aggregations.
    """
    # With a plain `inline`, Catalyst infers a filter that re-evaluates the whole tokenizer.
    terms = documents.select(*keep_cols, F.inline_outer("terms"), "doc_length")
    term_count = F.col("term_count").cast("bigint")
    return (
        terms if wordless else terms.filter(F.col("token").isNotNull())
    ).withColumns(
        {"term_count": term_count, "tf": F.try_divide(term_count, "doc_length")}
    )


def explode_terms_with_doc_marker(documents: DataFrame, *keep_cols: str) -> DataFrame:
    """Return rows of `token` and `term_count`, plus one null-token marker row per document.

    Aggregating by token then counts documents and words in the same pass.
    """
    return documents.select(*keep_cols, F.inline(terms_with_doc_marker()))


def terms_with_doc_marker() -> Column:
    """Return `terms` with a null-token marker appended to represent the document itself."""
    marker = F.struct(
        F.lit(None).cast("string").alias("token"), F.lit(0).alias("term_count")
    )
    return F.concat("terms", F.array(marker))


def document_lengths(comments: DataFrame) -> DataFrame:
    """Compare each comment's computed word counts with the source's `token_count`."""
    doc_length = F.size("tokens").cast("bigint")
    return comments.withColumn("tokens", words(F.col("text"))).select(
        "id",
        doc_length.alias("doc_length"),
        F.size(F.array_distinct("tokens")).cast("bigint").alias("distinct_words"),
        "token_count",
        (F.col("token_count") - doc_length).alias("length_gap"),
    )
