"""Parse and score requests, whose payloads are JSON objects with one number per feature."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    col,
    count_if,
    inline,
    lit,
    struct,
    to_json,
    when,
)

from tallywatch.functions.conditions import all_not_null
from tallywatch.functions.payloads import (
    is_json_object,
    parse_json_fields,
    parse_json_number,
)
from tallywatch.ml.features import Scaling, moments
from tallywatch.ml.model import FraudModel
from tallywatch.schemas import CARD_FEATURES


def deduplicate_requests(requests: DataFrame) -> DataFrame:
    """Deduplicate an at-least-once request log by ``request_id``."""
    return requests.dropDuplicates(["request_id"])


def parse_requests(
    requests: DataFrame, features: Sequence[str] = CARD_FEATURES
) -> DataFrame:
    """Add a ``status`` and one column per feature, which is null unless the status is 'ok'.

    The status is 'malformed' if the payload is not a single JSON object, and 'bad_feature' if any
    feature is not a top-level key with a finite numeric value.
    """
    status = (
        when(~is_json_object(col("payload")), "malformed")
        .when(all_not_null(*features), "ok")
        .otherwise("bad_feature")
    )
    return (
        requests.withColumn("_members", parse_json_fields(col("payload"), features))
        .withColumns(
            {name: parse_json_number(col("_members")[name]) for name in features}
        )
        .withColumn("status", status)
        .select(
            *requests.columns,
            "status",
            *(when(_is_ok(), col(name)).alias(name) for name in features),
        )
    )


def build_feature_vectors(
    requests: DataFrame, scaling: Scaling, features: Sequence[str] = CARD_FEATURES
) -> DataFrame:
    """Return each request's status and, if it is 'ok', its scaled ``features`` in model order."""
    return parse_requests(requests, features).select(
        "request_id",
        "status",
        when(_is_ok(), scaling.vector(features)).alias("features"),
    )


def score_requests(requests: DataFrame, model: FraudModel) -> DataFrame:
    """Add the ``status`` and, if it is 'ok', the ``prediction`` and the JSON ``response``.

    ``inputs`` holds the scaled feature values passed to the random forest.
    """
    response = when(_is_ok(), to_json(struct("prediction"))).alias("response")
    inputs = struct(
        *(model.scaling.column(name).alias(name) for name in model.features)
    )
    return model.score(parse_requests(requests, model.features)).select(
        *requests.columns, "status", "prediction", response, inputs.alias("inputs")
    )


def compute_feature_drift(
    requests: DataFrame, payments: DataFrame, features: Sequence[str] = CARD_FEATURES
) -> DataFrame:
    """Compute each feature's mean shift in valid requests, in training standard deviations."""

    def compute_stats(df: DataFrame, stats_col: str, *extra_aggs: Column) -> DataFrame:
        entries = [
            struct(lit(name).alias("feature"), moments(col(name)).alias(stats_col))
            for name in features
        ]
        stats = df.agg(array(*entries).alias("entries"), *extra_aggs)
        return stats.select(inline("entries"), *stats.columns[1:])

    request_stats = compute_stats(
        parse_requests(requests, features),
        "request",
        count_if(_is_ok()).alias("requests"),
    )
    scale = when(col("train.deviation") == 0, 1.0).otherwise(col("train.deviation"))
    return (
        compute_stats(payments, "train")
        .join(request_stats, "feature")
        .select(
            "feature",
            col("train.mean").alias("train_mean"),
            col("train.deviation").alias("train_deviation"),
            "requests",
            col("request.mean").alias("request_mean"),
            col("request.deviation").alias("request_deviation"),
            ((col("request.mean") - col("train.mean")) / scale).alias("shift"),
        )
    )


def _is_ok() -> Column:
    return col("status") == "ok"
