"""Test data builders. All comments, names and scores are synthetic, including the malformed ones."""

import hashlib
import math
import random
import re
from datetime import datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from tallyword.sources.schemas import (
    COMMENTS_SCHEMA,
    FEED_SCHEMA,
    LEXICON_CORPUS_SCHEMA,
    NEW_COMMENTS_SCHEMA,
    Schema,
    to_ddl,
)

ARROW_TYPES = {
    "string": pa.string(),
    "bigint": pa.int64(),
    "double": pa.float64(),
    "timestamp_ntz": pa.timestamp("us"),
}
JULY_START = datetime(2024, 7, 1)

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n",
    "!!!",
    "null",
    "[deleted]",
    "[deleted]",
    "日本語",
    "Привет МИР мир",
    "Don't  stop\ncafé",
    "cafe\u0301 no\u00a0break zero\u200bwidth",
    "a\x0bb\x0cc\rd\x1ce",
    "w0 " * 2500,
    "x" * 3000,
    "👍🏽 w1,w2 (w3)",
    "w0\u2028w1\x85w2",
]
EDGE_CASE_IDS = [
    "",
    " ",
    "a b",
    "a,b)",
    "(c",
    "line\nbreak",
    "return\r",
    "é",
    "\U0001f600",
    "\uffff",
]
EDGE_CASE_DATES = [
    None,
    "",
    "unknown",
    "1720000000",
    "03/07/2024 18:20",
    " 2024-07-03",
    "2024-07-03\n",
    "2024-07-03",
    "2024-07-03Z",
    "2024-7-3",
    "2023-02-29",
    "2024-02-29",
    "0000-01-01",
    "2024-07-03T24:00:00",
    "2024-07-03T18:60:00",
    "2024-07-03T18:20:60",
    "2024-07-03T18:20",
    "2024-01-01T23:30:00-05:00",
    "2024-01-01 00:10:00+00:30",
    "2024-01-01T00:10:00-00:30",
    "2024-07-03T18:20:05+18:00",
    "2024-07-03T18:20:05+18:01",
    "2024-07-03T18:20:05+05:60",
    "2024-07-03T18:20:05.123456Z",
    "2024-07-03T18:20:05.1234567Z",
    "2024-03-10 02:30:00",
]


def make_comment(
    id: str | None, text: str | None = "some text", score: int | None = 1, **overrides
) -> dict:
    """Build a comment row with valid defaults for any unspecified fields."""
    defaults = {
        "date": JULY_START,
        "subreddit": "pets",
        "language_score": 0.5,
        "token_count": 2,
    }
    return {"id": id, "text": text, "score": score, **defaults, **overrides}


def make_fetch(
    delivery_id: int, hours: float, id: str | None, *comment_args, **overrides
) -> dict:
    """Build a feed delivery row fetched the given number of hours after JULY_START."""
    delivery = {
        "delivery_id": delivery_id,
        "fetched_at": JULY_START + timedelta(hours=hours),
    }
    return {
        **make_comment(id, *comment_args),
        "date": "2024-07-01",
        **delivery,
        **overrides,
    }


def create_arrow_table(rows: list[dict], schema: Schema) -> pa.Table:
    fields = [(name, ARROW_TYPES[dtype]) for name, dtype in schema.items()]
    return pa.Table.from_pylist(rows, pa.schema(fields))


def create_df(
    spark: SparkSession, rows: list[dict], schema: Schema = COMMENTS_SCHEMA
) -> DataFrame:
    return spark.createDataFrame(create_arrow_table(rows, schema), to_ddl(schema))


def write(path: Path, rows: list[dict], schema: Schema = COMMENTS_SCHEMA) -> str:
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(create_arrow_table(rows, schema), path)
    return str(path)


def write_data_folder(folder: Path, archive=(), corpus=(), new=(), feed=()) -> str:
    write(folder / "scored_comments.parquet", list(archive))
    write(folder / "lexicon_corpus.parquet", list(corpus), LEXICON_CORPUS_SCHEMA)
    write(folder / "new_comments.parquet", list(new), NEW_COMMENTS_SCHEMA)
    write(folder / "comment_feed.parquet", list(feed), FEED_SCHEMA)
    return str(folder)


def generate_valid_comments(count: int, seed: int = 0, prefix: str = "c") -> list[dict]:
    """Generate valid comments with skewed word and subreddit frequencies and word-dependent scores."""
    rng = random.Random(seed)
    vocabulary = [f"w{rank}" for rank in range(120)]
    rows = []
    for index in range(count):
        words = rng.choices(
            vocabulary, [1 / (r + 1) for r in range(120)], k=rng.randint(1, 14)
        )
        rows.append(
            make_comment(
                f"{prefix}{index}",
                " ".join(words),
                12 * ("w2" in words) - 6 * ("w3" in words) + int(rng.expovariate(0.3)),
                date=datetime(2021, 1, 1, index % 7)
                + timedelta(days=rng.randrange(40) * 31),
                subreddit=rng.choice(
                    ["pets"] * 20 + ["Pets", ""] + [f"s{k}" for k in range(38)]
                ),
                language_score=rng.random(),
                token_count=len(words) + rng.randint(-1, 3),
            )
        )
    return rows


def make_edge_case_tables() -> dict[str, list[dict]]:
    """Build the four input tables, each with a mix of typical and edge-case rows."""
    rng = random.Random(1)
    archive = generate_valid_comments(240)
    archive += [
        make_comment(f"t{k}", text, k - 3) for k, text in enumerate(EDGE_CASE_TEXTS)
    ]
    archive += [make_comment(id, "w0 w1 w1", 4) for id in EDGE_CASE_IDS]
    archive += [{**make_comment(f"no {name}"), name: None} for name in COMMENTS_SCHEMA]
    archive += [
        make_comment(f"{value}", language_score=value)
        for value in (math.nan, math.inf, -math.inf)
    ]
    archive += [
        make_comment("zero", "w2", token_count=0),
        make_comment("minus", "w2", token_count=-2),
    ]
    archive += [make_comment("old", "w1 rare", date=datetime(1970, 1, 1))]
    archive += [make_comment("clock change", "w1", date=datetime(2024, 3, 10, 2, 30))]
    archive += [make_comment("copied", None)] * 130
    archive += [make_comment("disputed", text) for text in (None, "", "", "w0")]
    archive += [
        make_comment("half valid", "w5", 7),
        make_comment("half valid", "w6", None),
    ]
    rng.shuffle(archive)

    corpus = (
        generate_valid_comments(150, seed=2)
        + [make_comment(None, text, -2) for text in EDGE_CASE_TEXTS] * 2
    )
    corpus += [make_comment(None, "unscored w0", None)] + [
        make_comment(None, "huge", 2_000_000_000)
    ] * 2

    new_comments = [
        {
            **row,
            "date": JULY_START + timedelta(hours=7 * k),
            "text": f"{row['text']} new{k % 3}",
        }
        for k, row in enumerate(generate_valid_comments(50, seed=3, prefix="n"))
    ]
    new_comments += [
        make_comment(f"u{k}", text, subreddit="unseen")
        for k, text in enumerate(EDGE_CASE_TEXTS)
    ]
    new_comments += [
        {**make_comment(f"no {name}"), name: None}
        for name in list(NEW_COMMENTS_SCHEMA)[1:]
    ]
    new_comments += [
        make_comment("nan", language_score=math.nan),
        make_comment("c1", "w2 w2"),
    ]
    new_comments += [
        make_comment("silent", "?", date=JULY_START + timedelta(days=40)),
        *new_comments[:5] * 6,
    ]
    rng.shuffle(new_comments)

    ids = (
        ["n0"] * 30
        + [f"{prefix}{k}" for prefix in "ncf" for k in range(20)]
        + ["disputed"]
    )
    feed = [
        make_fetch(
            k, rng.randrange(16) * 24, rng.choice(ids), row["text"], row["score"]
        )
        for k, row in enumerate(generate_valid_comments(150, seed=4))
    ]
    feed += [
        make_fetch(200 + k, 1, f"d{k}", date=date)
        for k, date in enumerate(EDGE_CASE_DATES)
    ]
    feed += [
        {**make_fetch(300 + k, 999, f"c{30 + k}"), name: None}
        for k, name in enumerate(COMMENTS_SCHEMA)
    ]
    feed += [
        make_fetch(400, 5, "old", None, 3),
        make_fetch(401, 5, "inf", language_score=math.inf),
    ]
    feed += [
        make_fetch(410 + k, hours, "u0", "w9", k)
        for k, hours in enumerate((-1, 0, 168, 168.01))
    ]
    feed += feed[:10] * 3
    rng.shuffle(feed)
    return {"archive": archive, "corpus": corpus, "new": new_comments, "feed": feed}


def split_words(text: str | None) -> list[str]:
    """Split text into words in pure Python, as a reference for the Spark implementation."""
    return re.sub(r"[^a-zA-Z0-9\t-\r ]", "", text or "").split()


def _md5_int(text: str) -> int:
    return int(hashlib.md5(text.encode()).hexdigest()[:8], 16)


def in_training(id: str) -> bool:
    return _md5_int(f"435:{id}") % 10_000 < 8_000


def expected_fold(id: str) -> int:
    return _md5_int(f"fold:435:{id}") % 5
