"""Jobs that persist word-level score statistics: the lexicon, word weights and text exports."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyword.functions.numeric import stable_sum
from tallyword.jobs.ingest import load_comments
from tallyword.models.score_model import build_examples
from tallyword.operators.documents import stage_terms
from tallyword.operators.lexicon import fit_lexicon, token_scores
from tallyword.settings import FeatureSettings, JobSettings
from tallyword.sources import files
from tallyword.sources.readers import read_table
from tallyword.sources.schemas import LEXICON_CORPUS_SCHEMA
from tallyword.sources.scratch import scratch_scope, store_with_metrics
from tallyword.sources.tables import SNAPSHOT, CommitFolder, StoredTable
from tallyword.sources.text_lines import SCORE_SUM_FORMAT, TOKEN_SCORE_FORMAT

LEXICON_SCHEMA = {
    "token": "string",
    "occurrences": "bigint",
    "score_total": "bigint",
    "mean_score": "double",
}
LINE_TOTALS_SCHEMA = "id string, n_lines bigint, score_sum double"


def build_lexicon(
    spark: SparkSession, corpus_path: str, lexicon_path: str
) -> StoredTable:
    """Store the mean score of each word in a corpus, overwriting any existing lexicon."""
    lexicon = StoredTable(spark, lexicon_path, LEXICON_SCHEMA)
    lexicon.replace(fit_lexicon(read_table(spark, corpus_path, LEXICON_CORPUS_SCHEMA)))
    return lexicon


def store_word_weights(
    spark: SparkSession,
    comments_path: str,
    corpus_path: str,
    weights_path: str,
    drop_invalid: bool = False,
) -> None:
    """Save the streaming featurizer: IDF from all comments and mean scores from the corpus."""
    with scratch_scope(spark):
        comments = load_comments(spark, comments_path, drop_invalid)
        lexicon = fit_lexicon(read_table(spark, corpus_path, LEXICON_CORPUS_SCHEMA))
        features = build_examples(
            comments, JobSettings(FeatureSettings(leak_free=False)), lexicon
        )
        CommitFolder(spark, weights_path).commit(SNAPSHOT, features.featurizer.save)


def export_word_scores(
    spark: SparkSession,
    comments_path: str,
    export_path: str,
    drop_invalid: bool = False,
    totals_path: str | None = None,
) -> None:
    """Export '(word id,value)' lines to `token_scores` and '(id,sum)' lines to `score_sums`.

    Comments whose id contains a line break count towards the word statistics but are not exported,
    as the format is line-delimited. `export_path` must not exist, and is published only once both
    directories are complete.

    Token scores are serialized losslessly and read back to compute the sums. If `totals_path` is
    given, it must not exist, and each comment's `n_lines` and `score_sum` from that pass are
    written there as Parquet.
    """
    files.require_path_absent(spark, export_path)
    has_single_line_id = ~F.col("id").contains("\n") & ~F.col("id").contains("\r")

    def write_export(staging_path: str) -> None:
        comments = load_comments(spark, comments_path, drop_invalid)
        documents, metrics = store_with_metrics(
            stage_terms, comments.select("id", "text", "score"), n_docs=F.count("*")
        )
        exportable_scores = token_scores(documents, metrics.n_docs).filter(
            has_single_line_id
        )
        TOKEN_SCORE_FORMAT.write(exportable_scores, f"{staging_path}/token_scores")
        scores = TOKEN_SCORE_FORMAT.read(spark, f"{staging_path}/token_scores")
        empty_docs = documents.filter(
            has_single_line_id & (F.col("doc_length") == 0)
        ).select("id")
        by_comment = scores.unionByName(empty_docs, allowMissingColumns=True).groupBy(
            "id"
        )
        totals = by_comment.agg(
            F.count("token_score").alias("n_lines"),
            stable_sum(F.col("token_score")).alias("score_sum"),
        )
        if totals_path:
            totals.write.parquet(totals_path)
            totals = spark.read.schema(LINE_TOTALS_SCHEMA).parquet(totals_path)
        SCORE_SUM_FORMAT.write(totals, f"{staging_path}/score_sums")

    with scratch_scope(spark):
        files.publish_once(spark, export_path, write_export)


def read_word_score_export(
    spark: SparkSession, export_path: str, totals_path: str | None = None
) -> DataFrame:
    """Read an export and return each comment's token score line count and score sum.

    Pass the export's `totals_path` to reuse its line counts and avoid reparsing the token scores.
    """
    if totals_path:
        line_counts = (
            spark.read.schema(LINE_TOTALS_SCHEMA).parquet(totals_path).drop("score_sum")
        )
    else:
        scores = TOKEN_SCORE_FORMAT.read(spark, f"{export_path}/token_scores")
        line_counts = scores.groupBy("id").agg(F.count("*").alias("n_lines"))
    score_sums = SCORE_SUM_FORMAT.read(spark, f"{export_path}/score_sums")
    return score_sums.join(line_counts, "id", "left").select(
        "id", F.zeroifnull("n_lines").alias("n_lines"), "score_sum"
    )
