"""Predefined queries over a directory of `documents`, `labels` and `pages` Parquet tables.

Where a SQL constant follows a query, it is the DuckDB reference for that query's result, or for
the part that can be expressed in SQL.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyword.llm.curriculum import Curriculum, plan_mix, linear_schedule
from tallyword.llm.html_extraction import extract_main_text
from tallyword.llm.language import train_language_model, with_language
from tallyword.llm.line_rules import with_quality_metrics
from tallyword.llm.minhash import MinHash
from tallyword.llm.near_duplicates import find_near_duplicate_groups
from tallyword.llm.packing import pack_documents
from tallyword.llm.quality_classifier import train_quality_model, with_quality_scores
from tallyword.llm.token_counts import with_token_counts
from tallyword.llm.token_files import read_token_files, write_token_files
from tallyword.sources.scratch import new_scratch_path

SEQUENCE_TOKENS = 2048
# Source weights average 5, 2 and 1, and move closer together over the schedule.
LEVELLING_CURRICULUM = Curriculum(
    rotation=(
        linear_schedule(6, 4),
        linear_schedule(1.5, 2.5),
        linear_schedule(0.5, 1.5),
    )
)


def read_corpus_table(
    spark: SparkSession, data_dir: str, name: str = "documents"
) -> DataFrame:
    """Read the named Parquet table from `data_dir`."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def _in_fold(fold: int, n_folds: int) -> Column:
    return (F.crc32(F.col("doc_id").cast("string")) % n_folds).eqNullSafe(fold)


def token_file_checksums(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write token files, then read back each document's location, length and checksum."""
    path = new_scratch_path(spark, "tokens")
    write_token_files(read_corpus_table(spark, data_dir), path, end_id=2)
    return (
        read_token_files(spark, path)
        .withColumn("ids_crc32", F.crc32("ids"))
        .drop("ids")
    )


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group near-duplicate documents by Jaccard similarity >= 0.85 on five-word shingles."""
    return find_near_duplicate_groups(
        read_corpus_table(spark, data_dir), MinHash(threshold=0.85)
    )


NEAR_DUPLICATE_GROUPS_SQL = r"""
WITH RECURSIVE worded AS (
  SELECT doc_id, regexp_extract_all(
    translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
    '[^\x20\x09-\x0D]+') AS words
  FROM documents
), sets AS (
  SELECT doc_id, list_distinct([array_to_string(words[i:i + 4], ' ')
                                FOR i IN range(1, greatest(len(words) - 3, sign(len(words)) + 1))
                               ]) AS shingles
  FROM worded
), members AS MATERIALIZED (
  SELECT doc_id, len(shingles) AS size, unnest(shingles) AS shingle FROM sets
), links AS MATERIALIZED (
  SELECT a.doc_id, b.doc_id AS other
  FROM members a JOIN members b USING (shingle)
  GROUP BY a.doc_id, b.doc_id, a.size, b.size
  HAVING 100 * count(*) >= 85 * (a.size + b.size - count(*))
), reachable AS (
  SELECT doc_id, doc_id AS other FROM documents
  UNION
  SELECT reachable.doc_id, links.other FROM reachable JOIN links ON links.doc_id = reachable.other
)
SELECT doc_id, len(shingles) AS n_shingles, component_id, doc_id = component_id AS kept
FROM sets JOIN (SELECT doc_id, min(other) AS component_id FROM reachable GROUP BY 1) USING (doc_id)
"""


def line_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality metrics and filter result, applying line-level rules first."""
    docs = read_corpus_table(spark, data_dir).select("doc_id", "text")
    return with_quality_metrics(docs).drop("text", "clean_text")


TEXT_METRICS_SQL = r"""
WITH texts AS (
  SELECT row_number() OVER () AS row, doc_id, coalesce(text, '') AS text,
         regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+') AS words
  FROM documents
), windows AS (
  SELECT row, unnest(range(1, len(words) - 3)) AS start,
         unnest([array_to_string(words[i:i + 4], ' ') FOR i IN range(1, len(words) - 3)]) AS phrase
  FROM texts
), repeats AS (
  SELECT row, count(DISTINCT start + step) AS n
  FROM (FROM windows QUALIFY count(*) OVER (PARTITION BY row, phrase) > 1), range(5) steps(step)
  GROUP BY row
), lines AS (
  SELECT row, count(*) - count(DISTINCT line) AS n
  FROM (SELECT row, unnest(string_split(text, chr(10))) AS line FROM texts)
  WHERE regexp_matches(line, '[^\x20\x09-\x0D]')
  GROUP BY row
)
SELECT doc_id, len(words) AS n_words,
       length(regexp_replace(text, '[\x20\x09-\x0D]', '', 'g')) AS word_chars,
       len(regexp_extract_all(text, '[#*$%&|<>]')) AS n_symbols,
       coalesce(lines.n, 0) AS n_dup_lines, coalesce(repeats.n, 0) AS n_repeat_words,
       n_words < 10 OR 100 * n_repeat_words > 20 * n_words AS base_failed
FROM texts LEFT JOIN repeats USING (row) LEFT JOIN lines USING (row)
"""


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of every page."""
    return extract_main_text(read_corpus_table(spark, data_dir, "pages"))


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack all documents into sequences and return each piece's position and checksum."""
    pieces = pack_documents(
        read_corpus_table(spark, data_dir), SEQUENCE_TOKENS, end_id=0
    )
    checksum = F.crc32("ids").alias("ids_crc32")
    return pieces.select(
        "doc_id", "piece", "start", "length", checksum, "sequence_id", "offset"
    )


def token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's bytes and tokens, and flag those over a 1,024-token context limit."""
    counts = with_token_counts(
        read_corpus_table(spark, data_dir).select("doc_id", "text")
    )
    return counts.drop("text").withColumn("over_limit", F.col("n_tokens") > 1024)


def curriculum_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return how much of each document `LEVELLING_CURRICULUM` samples, and its first position."""
    plan = plan_mix(read_corpus_table(spark, data_dir), LEVELLING_CURRICULUM)
    return plan.withColumn("first_position", F.get("positions", 0)).drop("positions")


SOURCE_TARGETS_SQL = r"""
WITH sized AS (
  SELECT doc_id, source, len(regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+')) AS size
  FROM documents
), sources AS (
  SELECT source, sum(size)::BIGINT AS source_size,
         [5, 2, 1][(row_number() OVER (ORDER BY source NULLS LAST) - 1) % 3 + 1] AS weight
  FROM sized GROUP BY source
), rates AS (
  SELECT (sum(source_size) OVER () - 3 * (sum(source_size) OVER earlier - source_size))
         / (sum(weight) OVER () - (sum(weight) OVER earlier - weight)) AS rate
  FROM sources
  WINDOW earlier AS (ORDER BY source_size / weight, source ROWS UNBOUNDED PRECEDING)
)
SELECT doc_id, size, source_size,
       least(weight * (SELECT max(rate) FROM rates), 3 * source_size)::DOUBLE AS target
FROM sized JOIN sources ON sized.source IS NOT DISTINCT FROM sources.source
"""


def language_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language, excluding the 25% marked `held_out` from training."""
    docs = read_corpus_table(spark, data_dir)
    held_out = _in_fold(2, 4)
    model = train_language_model(docs.filter(~held_out))
    unlabelled = docs.select("doc_id", held_out.alias("held_out"), "text")
    return with_language(unlabelled, model).drop("text")


def quality_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's quality, excluding the 20% marked `held_out` from training."""
    docs = read_corpus_table(spark, data_dir)
    held_out = _in_fold(0, 5)
    model = train_quality_model(
        docs, read_corpus_table(spark, data_dir, "labels").filter(~held_out)
    )
    predicted = (F.col("score") >= 0.3).cast("int").alias("predicted")
    scored = with_quality_scores(docs.select("doc_id", "text"), model)
    return scored.select("doc_id", held_out.alias("held_out"), "score", predicted)
