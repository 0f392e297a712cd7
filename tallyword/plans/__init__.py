"""Predefined queries over a data directory, each a function of `(spark, data_dir)`.

The directory holds `scored_comments.parquet`, `lexicon_corpus.parquet`, `new_comments.parquet` and
`comment_feed.parquet`. Queries that materialize tables use the session's shared scratch directory.

Where a query can be expressed in SQL, a constant next to it holds the equivalent DuckDB SQL, and
the tests compare the two results.
"""
