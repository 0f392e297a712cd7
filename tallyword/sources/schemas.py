"""Schemas for the four input datasets."""

Schema = dict[str, str]

COMMENTS_SCHEMA: Schema = {
    "id": "string",
    "text": "string",
    "date": "timestamp_ntz",
    "subreddit": "string",
    "score": "bigint",
    "language_score": "double",
    "token_count": "bigint",
}

NEW_COMMENTS_SCHEMA: Schema = {
    name: dtype for name, dtype in COMMENTS_SCHEMA.items() if name != "score"
}

LEXICON_CORPUS_SCHEMA: Schema = {"text": "string", "score": "bigint"}

# One row per crawler fetch of a comment. The posting time arrives as a string.
FEED_SCHEMA: Schema = {
    "delivery_id": "bigint",
    "fetched_at": "timestamp_ntz",
    **COMMENTS_SCHEMA,
    "date": "string",
}


def to_ddl(schema: Schema) -> str:
    """Convert the schema to a DDL string for Spark's readers."""
    return ", ".join(f"{name} {dtype}" for name, dtype in schema.items())
