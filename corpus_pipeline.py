"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage takes the Spark session, the previous stage's output and the data directory. All stages
except the last preserve the input columns, including extra columns with any name. Every stage
processes long texts without truncation and returns an empty DataFrame for empty input.
"""

import argparse

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyword.llm.curriculum import mix_documents
from tallyword.llm.language import filter_by_language_score, train_language_model
from tallyword.llm.line_rules import clean_documents
from tallyword.llm.minhash import MinHash
from tallyword.llm.near_duplicates import drop_near_duplicates
from tallyword.llm.packing import pack_documents
from tallyword.llm.queries import (
    LEVELLING_CURRICULUM,
    SEQUENCE_TOKENS,
    read_corpus_table,
)
from tallyword.llm.tasks import temp_column_name
from tallyword.session import start_session
from tallyword.sources import files
from tallyword.sources.scratch import new_scratch_path, scratch_scope


def identify_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Train a language classifier on the `lang` labels and drop low-confidence documents.

    A row is dropped if its text is null, contains no letters, or no language reaches a probability
    of 0.5. Rows with a null `lang` are excluded from training but still classified. If there is no
    usable training data, all rows are kept. Ids are ignored, so duplicate rows are preserved.
    """
    return filter_by_language_score(docs, train_language_model(docs))


def apply_quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove lines and documents that fail the quality rules, and recompute `n_chars`.

    Null and empty texts are dropped, and thresholds are inclusive. The rules depend only on the
    text, so nulls in other columns have no effect and duplicate rows are preserved.
    """
    return clean_documents(docs).withColumn("n_chars", F.length("text").cast("bigint"))


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep one document per cluster, linking pairs that share 80% of their five-word shingles.

    The smallest id is kept, with nulls last and ties broken by a hash of the text. Duplicate rows
    are collapsed into one. A null, empty or blank text forms its own cluster.
    """
    return drop_near_duplicates(docs, MinHash(threshold=0.8))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Upsample or downsample each source to its target and return documents in training order.

    A null source is treated as a separate source, and texts without words are dropped. Duplicate
    rows and null ids are ordered like any other row, with ties broken by a hash of id and text.
    """
    position_col = temp_column_name()
    return mix_documents(docs, LEVELLING_CURRICULUM, position_col).drop(position_col)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize every document, including repeats, and pack the resulting chunks into sequences.

    Sequences follow the mix order in up to eight phases, each covering consecutive input files.
    A null or empty text yields a chunk containing only the end token. Rows with null ids are also
    packed, equal-length chunks are placed in read order, and other columns are ignored.
    """
    chunks = pack_documents(
        docs, SEQUENCE_TOKENS, end_id=0, progress=_progress_from_file_index(docs)
    )
    return chunks.withColumn("ids_crc32", F.crc32("ids"))


def _progress_from_file_index(docs: DataFrame) -> Column:
    """Return a row's relative position in a sorted table by part-file index, or null if none."""
    file_index = F.regexp_extract(
        F.input_file_name(), r"/part-(\d+)[^/]*$", 1
    ).try_cast("int")
    max_file_index = (
        docs.select(file_index.alias("part")).agg(F.max("part")).first()[0] or 0
    )
    return file_index / (max_file_index + 1)


STAGES = [
    ("language_id", identify_language),
    ("quality_rules", apply_quality_rules),
    ("near_dedup", remove_near_duplicates),
    ("source_mix", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str, output_path: str | None = None) -> DataFrame:
    """Run all stages on the `documents` table in `sf_dir` and return the packed chunks.

    Each stage is checkpointed as Parquet in shared storage, so losing an executor recomputes only
    part of one stage. Intermediate outputs are deleted at the end. The final output is kept, and
    is written to `output_path` if given, which must not already exist.
    """
    output_path = output_path or new_scratch_path(spark, "pieces")
    files.require_path_absent(spark, output_path)
    docs = read_corpus_table(spark, sf_dir)
    with scratch_scope(spark):
        paths = [
            *(new_scratch_path(spark, name) for name, _ in STAGES[:-1]),
            output_path,
        ]
        for (_, apply_stage), path in zip(STAGES, paths, strict=True):
            with scratch_scope(spark):
                apply_stage(spark, docs, sf_dir).write.parquet(path)
            docs = spark.read.parquet(path)
    return docs


def main() -> None:
    """Run the pipeline from the command line or `spark-submit`."""
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument("data_dir", help="the folder that holds documents.parquet")
    parser.add_argument("output", help="a new folder for the packed pieces")
    args = parser.parse_args()
    run(start_session("corpus_pipeline"), args.data_dir, args.output)


if __name__ == "__main__":
    main()
