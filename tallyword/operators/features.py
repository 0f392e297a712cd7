"""Model features: four calendar features, two text features and two from source metadata.

`tfidf_sum` sums tf * idf over a comment's distinct words. `score_feature` sums
tf * idf * mean score and divides by the source's `token_count`. A word's mean score is derived
from labels, so to avoid target leakage, training comments use out-of-fold means or a second corpus.
"""

import math
from collections.abc import Sequence
from dataclasses import asdict, dataclass

from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyword.functions.dates import CALENDAR_PARTS, calendar_parts
from tallyword.functions.hashing import is_train
from tallyword.functions.numeric import from_fixed_point, to_fixed_point, ratio_or_zero
from tallyword.functions.text import TOKENIZERS
from tallyword.operators.categories import CategoryIndex
from tallyword.operators.documents import (
    SPACED_TOKENS,
    TERM_COLUMNS,
    stage_documents,
    explode_terms,
)
from tallyword.operators.lookup import (
    broadcast_if_small,
    hot_key_rule,
    hybrid_skew_join,
    widest_hot_key_rule,
)
from tallyword.operators.term_batches import sum_known_terms, totals_by_fold
from tallyword.operators.tfidf import inverse_frequency
from tallyword.settings import NUM_FOLDS, FeatureSettings
from tallyword.sources import files
from tallyword.sources.scratch import materialize, stage

FEATURE_GROUPS = {
    "calendar": CALENDAR_PARTS,
    "text": ("tfidf_sum", "score_feature"),
    "metadata": ("language_score", "token_count"),
}
# Feature names, in feature vector order.
FEATURES = tuple(name for group in FEATURE_GROUPS.values() for name in group)
# Maps each per-term contribution column to the column that holds its per-comment sum.
_SUM_COLUMNS = {"tfidf": "tfidf_sum", "token_score": "score_sum"}


def assemble_features(
    examples: DataFrame, names: Sequence[str] = FEATURES
) -> DataFrame:
    """Assemble the named columns, unscaled, into the vector column `features`."""
    assembler = VectorAssembler(inputCols=list(names), outputCol="features")
    return assembler.transform(examples.drop("features"))


def unpack(
    examples: DataFrame, *keep_cols: str, names: Sequence[str] = FEATURES
) -> DataFrame:
    """Select `keep_cols` and expand the feature vector into one column per feature."""
    df = examples.select(*keep_cols, vector_to_array("features").alias("slots"))
    return df.select(
        *keep_cols, *(df.slots[i].alias(name) for i, name in enumerate(names))
    )


@dataclass(frozen=True)
class Featurizer:
    """Computes features for new comments from statistics fitted on a corpus.

    Attributes:
        word_weights: A table of (token, idf, mean_score).
        categories: The subreddit index, if the settings enable this optional ninth feature.
    """

    settings: FeatureSettings
    word_weights: DataFrame
    categories: CategoryIndex | None = None

    @property
    def feature_names(self) -> tuple[str, ...]:
        """The names of the output features, in vector order."""
        return (*FEATURES, "subreddit_index") if self.categories else FEATURES

    def transform(self, comments: DataFrame) -> DataFrame:
        """Replace each comment's text with features. Comments must be complete, with unique ids."""
        documents = stage_documents(comments, TOKENIZERS[self.settings.tokenizer])
        null_cols = dict.fromkeys(("score", "fold"), F.lit(None).cast("bigint"))
        key_counts = materialize(
            totals_by_fold(documents.withColumns(null_cols)).select("token", "demand")
        )
        # Broadcast a small batch's tokens to avoid shuffling the entire stored vocabulary.
        weights = materialize(
            self.word_weights.join(broadcast_if_small(key_counts), "token")
        )
        return self.summarize(self.pack(documents), weights, ["mean_score"], F.lit(0))

    def pack(self, documents: DataFrame) -> DataFrame:
        """Nest non-token columns in a `comment` struct to avoid a join after aggregating terms."""
        if self.categories:
            documents = self.categories.apply(documents).drop("is_known")
        token_cols = (SPACED_TOKENS, *TERM_COLUMNS)
        comment = F.struct(
            *(name for name in documents.columns if name not in token_cols)
        )
        return documents.select(comment.alias("comment"), *token_cols)

    def weigh(self, terms: DataFrame, mean_score: Column) -> DataFrame:
        """Add the per-term contributions `tfidf` and `token_score`; null for unknown tokens."""
        tfidf = F.col("tf") * F.col("idf")
        token_score = (
            tfidf * mean_score if self.settings.weight_by_tfidf else mean_score
        )
        return terms.withColumns({"tfidf": tfidf, "token_score": token_score})

    def summarize(
        self,
        packed: DataFrame,
        weights: DataFrame,
        mean_cols: Sequence[str],
        mean_index: Column,
    ) -> DataFrame:
        """Return one row per comment, with a double column per feature and the feature vector.

        Args:
            weights: A materialized table of `token`, `demand`, `idf` and the `mean_cols` columns.
            mean_index: The index into `mean_cols` of the column used to score a comment's words.
        """
        sums = self._sums(packed, weights, mean_cols, mean_index)
        local_time = F.convert_timezone(
            F.lit("UTC"), F.lit(self.settings.time_zone), "date"
        )
        features = {
            **calendar_parts(local_time),
            "score_feature": ratio_or_zero(F.col("score_sum"), F.col("token_count")),
            "token_count": F.col("token_count"),
        }
        features_df = sums.select("comment.*", "tfidf_sum", "score_sum").withColumns(
            {name: value.cast("double") for name, value in features.items()}
        )
        return assemble_features(
            features_df.drop("date", "score_sum"), self.feature_names
        )

    def _sums(
        self,
        packed: DataFrame,
        weights: DataFrame,
        mean_cols: Sequence[str],
        mean_index: Column,
    ) -> DataFrame:
        """Sum term contributions per comment, exploding and joining only the cold tokens.

        Hot tokens are summed within each document, so documents with no cold tokens skip the join.
        """
        is_hot = widest_hot_key_rule(weights, "demand")
        hot_weights = weights if is_hot is None else weights.filter(is_hot)
        documents = sum_known_terms(
            packed.select("comment", SPACED_TOKENS, mean_index.alias("mean")),
            hot_weights.select("token", "idf", *mean_cols),
            self.settings.weight_by_tfidf,
        )
        if is_hot is None:
            return _sum_terms_per_comment(
                documents.withColumns(dict.fromkeys(_SUM_COLUMNS, F.lit(0.0)))
            )

        documents = stage(documents)
        hot_sums = (
            from_fixed_point(
                F.col(f"known.{name}_coarse"), F.col(f"known.{name}_fine")
            ).alias(sum_col)
            for name, sum_col in _SUM_COLUMNS.items()
        )
        hot_only = documents.filter(F.size("terms") == 0).select("comment", *hot_sums)
        terms = explode_terms(documents, "comment", "known").join(
            weights.filter(~is_hot).hint("merge"), "token", "left"
        )
        return hot_only.unionByName(
            _sum_terms_per_comment(
                self.weigh(terms, _column_at_index(mean_cols, mean_index))
            )
        )

    def save(self, path: str) -> None:
        """Write the settings and the fitted tables to a new directory."""
        spark = self.word_weights.sparkSession
        files.write_json(spark, f"{path}/settings.json", asdict(self.settings))
        self.word_weights.write.parquet(f"{path}/word_weights")
        if self.categories:
            self.categories.save(f"{path}/categories")

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "Featurizer":
        """Load a featurizer written by `save`."""
        settings = FeatureSettings(**files.read_json(spark, f"{path}/settings.json"))
        reader = spark.read.schema("token string, idf double, mean_score double")
        word_weights = reader.parquet(f"{path}/word_weights")
        if not settings.with_category:
            return cls(settings, word_weights)
        return cls(
            settings, word_weights, CategoryIndex.load(spark, f"{path}/categories")
        )


@dataclass(frozen=True)
class FittedFeatures:
    """The result of `fit_features`.

    Attributes:
        featurizer: Computes features for new comments in the same way as for test comments.
        weighted_terms: Term rows with `id`, `split` and the columns added by `Featurizer.weigh`.
        examples: One row per document with `id`, `split`, `subreddit`, `label` and the features.
    """

    featurizer: Featurizer
    weighted_terms: DataFrame
    examples: DataFrame


def fit_features(
    documents: DataFrame,
    settings: FeatureSettings = FeatureSettings(),
    lexicon: DataFrame | None = None,
) -> FittedFeatures:
    """Fit the word statistics and convert every document into a labelled example.

    Args:
        documents: Staged documents with `split` and `fold`, tokenized according to `settings`.
        lexicon: Mean scores from a second corpus, to use instead of the documents' own.
    """
    fit_filter = is_train() if settings.leak_free else F.lit(True)
    out_of_fold = settings.leak_free and lexicon is None
    weights = _fit_word_weights(documents, fit_filter, settings, out_of_fold)
    if lexicon is not None:
        mean_scores = lexicon.select("token", "mean_score")
        weights = weights.drop("mean_score").join(mean_scores, "token", "full")
    weights = materialize(weights)

    categories = (
        CategoryIndex.fit(documents.filter(fit_filter))
        if settings.with_category
        else None
    )
    featurizer = Featurizer(
        settings, weights.select("token", "idf", "mean_score"), categories
    )

    used_weights = weights.filter(F.col("demand") > 0)
    labelled = _mask_unfitted_folds(documents, fit_filter).withColumn(
        "label", F.col("score").cast("double")
    )
    packed = featurizer.pack(labelled.drop("score"))
    mean_scores, mean_index = ["mean_score"], F.lit(0)
    if out_of_fold:
        mean_scores += [f"mean_without_{k}" for k in range(NUM_FOLDS)]
        mean_index = F.zeroifnull(F.col("comment.fold") + 1)
    examples = featurizer.summarize(packed, used_weights, mean_scores, mean_index).drop(
        "fold"
    )

    terms = explode_terms(packed, "comment")
    terms = hybrid_skew_join(
        terms, used_weights, ["token"], hot_key_rule(used_weights, "demand")
    )
    weighted = featurizer.weigh(terms, _column_at_index(mean_scores, mean_index))
    return FittedFeatures(
        featurizer,
        weighted.select("comment.id", "comment.split", "*").drop("comment"),
        examples,
    )


def _mask_unfitted_folds(documents: DataFrame, fit_filter: Column) -> DataFrame:
    """Set `fold` to null for documents that are not used to fit the statistics."""
    return documents.withColumn("fold", F.when(fit_filter, F.col("fold")))


def _fit_word_weights(
    documents: DataFrame,
    fit_filter: Column,
    settings: FeatureSettings,
    out_of_fold: bool,
) -> DataFrame:
    """Compute `demand`, `idf`, `mean_score` and any out-of-fold means per token in one shuffle."""

    def sum_folds(name: str, exclude_fold: int | None = None) -> Column:
        return sum(F.col(f"{name}_{k}") for k in range(NUM_FOLDS) if k != exclude_fold)

    def compute_mean(exclude_fold: int | None = None) -> Column:
        return F.try_divide(
            sum_folds("total", exclude_fold), sum_folds("uses", exclude_fold)
        )

    frequency = sum_folds("uses") if settings.idf_by_occurrence else F.col("doc_freq")
    idf = inverse_frequency(documents.filter(fit_filter).count(), frequency)
    return totals_by_fold(_mask_unfitted_folds(documents, fit_filter)).select(
        "token",
        "demand",
        (idf / math.log(settings.idf_log_base)).alias("idf"),
        compute_mean().alias("mean_score"),
        *(
            compute_mean(k).alias(f"mean_without_{k}")
            for k in range(NUM_FOLDS)
            if out_of_fold
        ),
    )


def _sum_terms_per_comment(terms: DataFrame) -> DataFrame:
    """Sum the weighted terms per comment and add the partial sums in `known`."""

    def sum_terms(name: str) -> Column:
        coarse, fine = (
            F.zeroifnull(F.sum(part)) for part in to_fixed_point(F.col(name))
        )
        return from_fixed_point(
            coarse + F.first(f"known.{name}_coarse"),
            fine + F.first(f"known.{name}_fine"),
        )

    return terms.groupBy("comment").agg(
        *(sum_terms(name).alias(sum_col) for name, sum_col in _SUM_COLUMNS.items())
    )


def _column_at_index(columns: Sequence[str], index: Column) -> Column:
    return F.coalesce(
        *(F.when(index == k, F.col(name)) for k, name in enumerate(columns))
    )
