"""Queries that evaluate each fraud model's scores against the actual outcomes."""

from pyspark.sql import DataFrame, SparkSession

from tallywatch.operators import metrics
from tallywatch.plans.inputs import CATCH_UP_SCHEDULE, stream_table
from tallywatch.sources.datasets import read_table
from tallywatch.sources.scratch import new_workspace
from tallywatch.streaming.runner import await_queries
from tallywatch.streaming.totals import read_totals, start_score_quality

_MODEL_KEY = ["model_name"]


def score_confusion_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each model's payments by actual and predicted class."""
    return metrics.confusion_matrix(_read_outcomes(spark, data_dir), _MODEL_KEY)


def score_classification_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each model's precision, recall, F1 and support per class, with their averages."""
    return metrics.classification_report(_read_outcomes(spark, data_dir), _MODEL_KEY)


def score_roc_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each model's exact area under the ROC curve."""
    return metrics.roc_auc(_read_outcomes(spark, data_dir), _MODEL_KEY)


def score_precision_recall_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each model's precision and recall at every distinct score."""
    return metrics.precision_recall_curve(_read_outcomes(spark, data_dir), _MODEL_KEY)


def score_curve_for_plot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sample each model's precision-recall curve at 100 evenly spaced alert rates."""
    return metrics.curve_for_plot(_read_outcomes(spark, data_dir), _MODEL_KEY)


def score_threshold_choice(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the threshold that maximises each model's F1, with the resulting alert volume."""
    return metrics.best_thresholds(_read_outcomes(spark, data_dir), _MODEL_KEY)


def score_quality_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream all outcomes and return each model's daily quality metrics."""
    root = new_workspace(spark, "score-quality")
    await_queries(
        start_score_quality(
            stream_table(spark, data_dir, "score_outcomes"), root, CATCH_UP_SCHEDULE
        )
    )
    return read_totals(spark, root)


def _read_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "score_outcomes")
