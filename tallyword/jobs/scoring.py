"""Batch scoring of new comments with a saved model."""

from pyspark.sql import SparkSession

from tallyword.models.score_model import ModelStore
from tallyword.operators.validation import is_complete, filter_scorable_comments
from tallyword.sources.readers import read_table
from tallyword.sources.schemas import NEW_COMMENTS_SCHEMA
from tallyword.sources.scratch import scratch_scope
from tallyword.sources.tables import StoredTable

PREDICTION_SCHEMA = {
    "id": "string",
    "tfidf_sum": "double",
    "score_feature": "double",
    "prediction": "double",
}


def score_comments(
    spark: SparkSession, comments_path: str, model_path: str, predictions_path: str
) -> StoredTable:
    """Write a prediction for each scorable new comment and print the incomplete row count."""
    comments = read_table(spark, comments_path, NEW_COMMENTS_SCHEMA)
    model = ModelStore(spark, model_path).load()
    predictions = StoredTable(spark, predictions_path, PREDICTION_SCHEMA)
    with scratch_scope(spark):
        predictions.replace(model.predict(filter_scorable_comments(comments)))
    print(f"Unusable rows: {comments.filter(~is_complete(comments)).count()}")
    return predictions
