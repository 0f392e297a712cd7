"""Ridge regression of the score on the full TF-IDF matrix, with one weight per word.

The weights are kept in a distributed table, so the vocabulary never has to fit on one machine.
The normal equations are solved with the preconditioned conjugate gradient method. Each iteration
makes two passes over the matrix and collects only scalars to the driver.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyword.errors import InputError
from tallyword.operators.documents import explode_terms
from tallyword.operators.lookup import hot_key_rule, hybrid_skew_join
from tallyword.operators.tfidf import inverse_frequency
from tallyword.session import create_small_df
from tallyword.sources.scratch import RollingStage, cached

INTERCEPT = "(intercept)"
MAX_STEPS = 500
DOCUMENTS_PER_PARTITION = 100_000


def fit_word_weights(
    documents: DataFrame,
    penalty: float = 0.001,
    min_doc_freq: int = 5,
    tolerance: float = 1e-4,
) -> DataFrame:
    """Return (token, doc_freq, weight) for the intercept and each word meeting `min_doc_freq`.

    The objective is the mean squared error plus `penalty` times the sum of the squared weights.
    The optimality gap is at most |residual|^2 / penalty, and the solver stops once this bound
    guarantees that the objective is within a relative `tolerance` of the minimum.
    """
    spark = documents.sparkSession
    n_docs, mean_score, objective = documents.agg(
        F.count("*"), F.avg("score"), F.var_pop("score")
    ).first()
    if not n_docs:
        raise InputError("There are no valid training comments to learn from.")

    # A checkpoint would retain the join's size estimate, which is squared on every iteration.
    staging = RollingStage(spark)
    state = staging.advance(
        _initial_state, documents, n_docs, mean_score, penalty, min_doc_freq
    )
    is_hot = hot_key_rule(_step_per_tf(state), "doc_freq")
    weight = F.col("weight")
    residual = F.col("residual")
    direction = F.col("direction")
    column_mean = F.col("column_mean")
    diagonal = F.col("diagonal")
    squared_residual, rho = _sums(state, residual**2, residual**2 / diagonal)

    # Cache the matrix partitioned by id, so joining it to the per-document sums needs no shuffle.
    n_partitions = max(
        spark.sparkContext.defaultParallelism, n_docs // DOCUMENTS_PER_PARTITION
    )
    partitioned_docs = documents.repartition(n_partitions, "id")
    with cached(
        explode_terms(partitioned_docs, "id").select("id", "token", "tf")
    ) as matrix:
        for _ in range(MAX_STEPS):
            gap_bound = squared_residual / penalty
            if gap_bound <= tolerance * (objective - gap_bound):
                break
            projection = _apply_gram_matrix(matrix, _step_per_tf(state), is_hot)
            state = staging.advance(state.join, projection, "token")
            uncentred = (
                F.col("idf") * F.col("projection") / n_docs + penalty * direction
            )
            mean_shift, curvature = _sums(
                state, column_mean * direction, uncentred * direction
            )
            step_size = rho / (curvature - mean_shift**2)
            objective -= step_size * rho
            state = state.withColumns(
                {
                    "weight": weight + step_size * direction,
                    "residual": residual
                    - step_size * (uncentred - column_mean * mean_shift),
                }
            ).drop("projection")
            previous_rho = rho
            squared_residual, rho = _sums(state, residual**2, residual**2 / diagonal)
            state = state.withColumn(
                "direction", residual / diagonal + rho / previous_rho * direction
            )
        else:
            raise RuntimeError(
                f"The word weights did not converge in {MAX_STEPS} steps."
            )

    (mean_prediction,) = _sums(state, column_mean * weight)
    intercept = create_small_df(
        spark,
        [(INTERCEPT, n_docs, mean_score - mean_prediction)],
        "token string, doc_freq bigint, weight double",
    )
    return state.select(*intercept.columns).unionByName(intercept)


def _initial_state(
    documents: DataFrame,
    n_docs: int,
    mean_score: float,
    penalty: float,
    min_doc_freq: int,
) -> DataFrame:
    """Build the solver state for zero weights. Columns are centred implicitly to stay sparse."""
    tf = F.col("tf")
    idf = inverse_frequency(n_docs, F.count("*"))
    column_mean = idf * F.sum(tf) / n_docs
    return (
        explode_terms(documents, "score")
        .groupBy("token")
        .agg(
            F.count("*").alias("doc_freq"),
            idf.alias("idf"),
            column_mean.alias("column_mean"),
            (idf**2 * F.sum(tf * tf) / n_docs - column_mean**2 + penalty).alias(
                "diagonal"
            ),
            (idf * F.sum(tf * (F.col("score") - mean_score)) / n_docs).alias(
                "residual"
            ),
        )
        .filter(F.col("doc_freq") >= min_doc_freq)
        .withColumns(
            {"weight": F.lit(0.0), "direction": F.col("residual") / F.col("diagonal")}
        )
    )


def _step_per_tf(state: DataFrame) -> DataFrame:
    return state.select(
        "token", "doc_freq", (F.col("idf") * F.col("direction")).alias("step")
    )


def _apply_gram_matrix(
    matrix: DataFrame, steps: DataFrame, is_hot: Column | None
) -> DataFrame:
    """Compute X^T (X * steps) for the TF matrix X, aggregating by document and then by token."""
    prediction_deltas = (
        hybrid_skew_join(matrix, steps, ["token"], is_hot)
        .groupBy("id")
        .agg(F.sum(F.col("tf") * F.col("step")).alias("change"))
    )
    return (
        matrix.join(prediction_deltas.hint("shuffle_hash"), "id")
        .groupBy("token")
        .agg(F.sum(F.col("tf") * F.col("change")).alias("projection"))
    )


def _sums(df: DataFrame, *exprs: Column) -> list[float]:
    return [total or 0.0 for total in df.agg(*map(F.sum, exprs)).first()]
