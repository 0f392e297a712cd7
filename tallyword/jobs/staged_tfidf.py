"""Compute each comment's total TF-IDF weight in three checkpointed, restartable stages."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyword.errors import InputError
from tallyword.functions.numeric import stable_sum
from tallyword.jobs.ingest import load_comments
from tallyword.operators.documents import explode_terms, to_documents
from tallyword.operators.lookup import hot_key_rule, hybrid_skew_join
from tallyword.operators.tfidf import idf_table
from tallyword.sources import files

STAGES = ("term_frequency", "idf", "sums")


class StagedTfidf:
    """TF-IDF job that persists each stage under `output_path` and skips completed stages."""

    def __init__(
        self,
        spark: SparkSession,
        comments_path: str,
        output_path: str,
        drop_invalid: bool = False,
    ):
        self.spark = spark
        self.comments_path = comments_path
        self.output_path = output_path
        self.drop_invalid = drop_invalid

    def run(self, stages: tuple[str, ...] = STAGES) -> DataFrame:
        """Run the given stages in order and return the last stage's output."""
        builders: dict[str, Callable[[], DataFrame]] = dict(
            zip(STAGES, (self._term_frequency, self._idf, self._sums))
        )
        source_path = files.read_or_init_json(
            self.spark, f"{self.output_path}/source.json", self.comments_path
        )
        if source_path != self.comments_path:
            raise InputError(
                f"{self.output_path} holds the stages of another input, {source_path}."
            )
        for stage in stages:
            files.publish_once(
                self.spark,
                f"{self.output_path}/{stage}",
                lambda temp_path, build=builders[stage]: build().write.parquet(
                    temp_path
                ),
            )
        return self.read(stages[-1])

    def read(self, stage: str) -> DataFrame:
        """Read the output of a completed stage."""
        path = f"{self.output_path}/{stage}"
        if not files.exists(self.spark, path):
            raise InputError(
                f"The stage {stage} has not finished in {self.output_path}."
            )
        return self.spark.read.parquet(path)

    def _term_frequency(self) -> DataFrame:
        """Build term rows covering every comment, so later stages never reread the input.

        A comment without tokens gets one null-token row, and `is_first` flags one row per comment.
        """
        documents = to_documents(
            load_comments(self.spark, self.comments_path, self.drop_invalid)
        )
        with_first_token = documents.withColumn(
            "first_token", F.get("terms", 0)["token"]
        )
        terms = explode_terms(with_first_token, "id", "first_token", wordless=True)
        is_first = F.col("token").eqNullSafe(F.col("first_token"))
        return terms.withColumn("is_first", is_first).drop("first_token")

    def _idf(self) -> DataFrame:
        terms = self.read("term_frequency")
        return idf_table(terms.dropna(subset="token"), terms.filter("is_first").count())

    def _sums(self) -> DataFrame:
        terms = self.read("term_frequency")
        idf_df = self.read("idf").select(
            "token", "doc_freq", "idf", "idf_by_occurrence"
        )
        has_token = F.col("token").isNotNull()
        terms_with_idf = hybrid_skew_join(
            terms.filter(has_token), idf_df, ["token"], hot_key_rule(idf_df, "doc_freq")
        ).unionByName(terms.filter(~has_token), allowMissingColumns=True)
        return terms_with_idf.groupBy("id").agg(
            F.count("token").alias("n_terms"),
            stable_sum(F.col("tf") * F.col("idf")).alias("tfidf_sum"),
            stable_sum(F.col("tf") * F.col("idf_by_occurrence")).alias(
                "tfidf_sum_by_occurrence"
            ),
        )
