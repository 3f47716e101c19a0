"""Score a stream of JSON requests with the fraud model."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, when
from pyspark.sql.streaming import StreamingQuery

from tallywatch.ml.model import FraudModel
from tallywatch.ml.requests import score_requests
from tallywatch.schemas import SCORE_RESPONSES
from tallywatch.settings import Schedule
from tallywatch.streaming.runner import start_writer


def start_scoring(
    requests: DataFrame,
    model_path: str,
    root: str,
    schedule: Schedule = Schedule(interval_seconds=1),
) -> StreamingQuery:
    """Append the result of each delivered request to ``<root>/answers`` exactly once.

    The output is partitioned by status: ``status=ok`` contains the JSON responses, and the other
    partitions contain the rejected requests with their payloads.
    """
    results = score_requests(
        requests, FraudModel.load(requests.sparkSession, model_path)
    )
    writer = (
        results.withColumn("payload", when(col("status") != "ok", col("payload")))
        .drop("inputs")
        .writeStream.format("parquet")
        .partitionBy("status")
        .option("path", f"{root}/answers")
    )
    return start_writer(writer, f"{root}/checkpoint", schedule)


def read_scoring_results(spark: SparkSession, root: str) -> DataFrame:
    """Read the responses and rejected requests from all completed batches."""
    schema = f"{SCORE_RESPONSES}, payload string, status string"
    return spark.read.schema(schema).parquet(f"{root}/answers")
