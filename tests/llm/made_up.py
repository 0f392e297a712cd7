"""Test document generators. All content is synthetic, including the junk and malformed text."""

import random
import re

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

SYLLABLES = {
    "en": "th er on an re he in ed nd ing ly wh".split(),
    "de": "sch ung keit ein ber ü ä tz pf lich ge ß".split(),
    "ru": "ст но ов ен ра ко ль пр ы ж ще ю".split(),
}

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n",
    "\n\n\n",
    "one",
    "One two  THREE",
    "12 345 !!!",
    "日本語のテキスト。",
    "a\x0bb\x0cc\rd\x1ce\x00f",
    "no\u00a0break\u3000wide\u2028line\x85next",
    "É é e\u0301 👍🏽",
    "it's they'RE we'll 'd ''s",
    "end <|endoftext|>  <|endoftext|>\n\n",
    "same line\n" * 7,
    "again and " * 40,
    "x" * 5_000,
]

# Names of the operators' output and intermediate columns.
CONFLICTING_COLUMN_NAMES = (
    "size score kept row position key node group length start source_size draw n_words fingerprint"
    " n_tokens ids text_2 _partition a.b"
).split()


def generate_prose(rng: random.Random, n_words: int, lang: str = "en") -> str:
    """Generate sentences of random pseudo-words, averaging about three sentences per line."""
    words = [
        "".join(rng.choices(SYLLABLES[lang], k=rng.randint(1, 4)))
        for _ in range(n_words)
    ]
    sentences = [
        " ".join(words[i : i + 9]).capitalize() + "." for i in range(0, n_words, 9)
    ]
    return "".join(sentence + rng.choice("  \n") for sentence in sentences).strip()


def replace_random_words(rng: random.Random, text: str, n_edits: int) -> str:
    """Replace `n_edits` randomly chosen words with generated ones."""
    words = text.split(" ")
    for index in rng.sample(range(len(words)), n_edits):
        words[index] = f"edit{rng.randrange(10**9)}"
    return " ".join(words)


def make_document(
    doc_id: int | None, text: str | None, lang="en", source="web"
) -> dict:
    n_chars = None if text is None else len(text)
    return {
        "doc_id": doc_id,
        "text": text,
        "lang": lang,
        "source": source,
        "n_chars": n_chars,
    }


def make_edge_case_documents() -> list[dict]:
    """Build prose, edge-case texts, a multi-slice text, nulls, and duplicate ids and rows."""
    rng = random.Random(0)
    rows = [
        make_document(100 + 7 * i, generate_prose(rng, rng.randint(20, 150)))
        for i in range(20)
    ]
    rows += [make_document(i, text) for i, text in enumerate(EDGE_CASE_TEXTS)]
    rows += [make_document(50, generate_prose(rng, 190_000))]
    rows += [
        make_document(doc_id, generate_prose(rng, 30))
        for doc_id in (None, None, -5, 2**62, 60, 60)
    ]
    rows += [make_document(61, generate_prose(rng, 30), None, None)] * 3
    rows += [make_document(None, None, None, None), make_document(62, rows[0]["text"])]
    rng.shuffle(rows)
    return rows


def create_df(spark: SparkSession, rows: list[dict], partitions: int = 3) -> DataFrame:
    int_cols = ("doc_id", "n_chars")
    schema = {
        name: pa.int64() if name in int_cols else pa.string()
        for name in make_document(0, "")
    }
    table = pa.Table.from_pylist(rows, pa.schema(schema))
    return spark.createDataFrame(table).repartition(partitions)


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.withColumns(
        {name: F.create_map(F.lit(1), F.lit("x")) for name in CONFLICTING_COLUMN_NAMES}
    )


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")
