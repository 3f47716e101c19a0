"""Build and render Suspicious Activity Reports (SARs)."""

from collections.abc import Mapping, Sequence
from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_set,
    concat,
    concat_ws,
    count,
    count_if,
    lit,
    posexplode,
    sort_array,
    struct,
    when,
)

from tallywatch.functions.conditions import null_as_false, all_not_null
from tallywatch.functions.numbers import AMOUNT_SUM_TYPE, sum_or_zero
from tallywatch.functions.templates import render_template
from tallywatch.functions.times import format_timestamp, timestamp_literal
from tallywatch.operators.crypto_rules import HIGH_RISK
from tallywatch.operators.joins import lookup
from tallywatch.operators.ordered import compute_rolling_totals
from tallywatch.sources.scratch import materialize

REQUIRED_FIELDS = ("transaction_id", "alert_id", "alert_type")
TRANSACTION_FIELDS = ("transaction_date", "account_id", "amount")

# Static report text: the comment and the six labelled fields.
REPORT_COMMENTS = "Automatically generated SAR for suspicious activity."
FIELD_TEMPLATES = {
    "Transaction ID": "{{ transaction_id }}",
    "Date": "{{ transaction_date }}",
    "Account ID": "{{ account_id }}",
    "Amount": "${{ amount }}",
    "Alert Type": "{{ alert_type }}",
    "Description": "{{ description }}",
}

BODY_TEMPLATE = "\n".join(
    f"<p><strong>{label}:</strong> {value}</p>"
    for label, value in FIELD_TEMPLATES.items()
)
HTML_TEMPLATE = (
    "<!doctype html>\n"
    '<meta charset="utf-8">\n'
    "<title>Suspicious Activity Report {{ report_id }}</title>\n"
    "<h1>Suspicious Activity Report {{ report_id }}</h1>\n"
    "<dl>\n"
    "<dt>Prepared</dt><dd>{{ report_date }}</dd>\n"
    "<dt>Subject</dt><dd>{{ subject_name }}</dd>\n"
    "<dt>Account number</dt><dd>{{ account_number }}</dd>\n"
    "</dl>\n"
    f"<main>\n{BODY_TEMPLATE}\n</main>\n"
)
TEXT_TEMPLATE = (
    "Suspicious Activity Report {{ report_id }}\n\n"
    "Prepared: {{ report_date }}\n"
    "Subject: {{ subject_name }}\n"
    "Account number: {{ account_number }}\n\n"
) + "\n".join(f"{label}: {value}" for label, value in FIELD_TEMPLATES.items())


def get_valid_alerts(alerts_df: DataFrame) -> DataFrame:
    """Return the alerts whose required fields are all non-null. Empty strings are allowed."""
    return alerts_df.filter(all_not_null(*REQUIRED_FIELDS))


def get_rejected_alerts(alerts_df: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Return the alerts with null required fields, which are listed in ``missing_fields``."""
    missing_fields = concat_ws(
        ", ", *(when(~all_not_null(name), name) for name in REQUIRED_FIELDS)
    )
    return alerts_df.filter(~all_not_null(*REQUIRED_FIELDS)).select(
        "alert_id", *keep, missing_fields.alias("missing_fields")
    )


def get_transaction_history(
    live_df: DataFrame, archive_df: DataFrame, ids_df: DataFrame | None = None
) -> DataFrame:
    """Deduplicate live and archived transactions by id, filtered to ``ids_df`` if given.

    The live row takes precedence. Otherwise the archived row with the greatest date, then amount,
    then account is used. ``found_in`` identifies the source table.
    """
    versions_df = live_df.withColumn("is_live", lit(True)).unionByName(
        archive_df.withColumn("is_live", lit(False))
    )
    if ids_df is not None:
        distinct_ids_df = ids_df.select("transaction_id").distinct()
        versions_df = lookup(
            versions_df, distinct_ids_df, ["transaction_id"], "left_semi"
        )
    version_struct = struct("is_live", "transaction_date", "amount", "account_id")
    return (
        versions_df.groupBy("transaction_id")
        .agg(F.max(version_struct).alias("row"))
        .select(
            "transaction_id",
            when(col("row.is_live"), "live").otherwise("archive").alias("found_in"),
            *(f"row.{name}" for name in TRANSACTION_FIELDS),
        )
    )


def enrich_alerts(
    alerts_df: DataFrame, live_df: DataFrame, archive_df: DataFrame
) -> DataFrame:
    """Add each alert's transaction date, account and amount; ``found_in`` is 'none' if unmatched."""
    history_df = get_transaction_history(
        live_df, archive_df, alerts_df.filter(all_not_null("transaction_id"))
    )
    return lookup(alerts_df, history_df, ["transaction_id"]).fillna(
        {"found_in": "none"}
    )


def build_report_records(
    alerts_df: DataFrame, live_df: DataFrame, archive_df: DataFrame, as_of: datetime
) -> DataFrame:
    """Build one report record per valid alert, enriched with its transaction details."""
    return build_alert_records(
        enrich_alerts(get_valid_alerts(alerts_df), live_df, archive_df), as_of
    )


def build_alert_records(
    alerts_df: DataFrame,
    as_of: datetime,
    defaults: Mapping[str, str | None] | None = None,
) -> DataFrame:
    """Build one report record per valid alert, using only the alert columns.

    Args:
        defaults: values for columns missing from the alerts schema. Missing columns without a
            default are null, and nulls in existing columns are preserved, so no value is imputed
            implicitly.
    """

    def get_column_or_default(name: str) -> Column:
        return (
            col(name) if name in alerts_df.columns else lit((defaults or {}).get(name))
        )

    return get_valid_alerts(alerts_df).select(
        col("alert_id").alias("report_id"),
        _report_date(as_of),
        *(
            get_column_or_default(name).cast("string").alias(name)
            for name in ("subject_name", "account_number")
        ),
        "transaction_id",
        *(get_column_or_default(name).alias(name) for name in TRANSACTION_FIELDS),
        col("alert_type").alias("activity_description"),
        lit(REPORT_COMMENTS).alias("comments"),
    )


def render_documents(
    records_df: DataFrame,
    template: str = HTML_TEMPLATE,
    extension: str = "html",
    escape: bool = True,
) -> DataFrame:
    """Add each record's ``file_name`` and its ``document``, rendered from the template.

    A template may reference any record column, plus the aliases ``alert_type``, ``description``
    and ``date`` for the activity description, the comments and the report date.
    """
    template_fields = {name: col(name) for name in records_df.columns} | {
        "transaction_date": format_timestamp(col("transaction_date")),
        "alert_type": col("activity_description"),
        "description": col("comments"),
        "date": col("report_date"),
    }
    return records_df.withColumns(
        {
            "file_name": concat(lit("SAR_"), "report_id", lit(f".{extension}")),
            "document": render_template(template, template_fields, escape),
        }
    )


def build_account_cases(
    alerts_df: DataFrame, live_df: DataFrame, archive_df: DataFrame
) -> DataFrame:
    """Aggregate valid alerts into one case record per account."""
    subject_struct = when(
        all_not_null("subject_name"), struct("alert_id", "subject_name")
    )
    per_transaction_df = (
        get_valid_alerts(alerts_df)
        .groupBy("transaction_id")
        .agg(
            count("*").alias("alerts"),
            collect_set("alert_type").alias("alert_types"),
            F.max(subject_struct).alias("named_by"),
        )
    )
    history_df = get_transaction_history(
        live_df, archive_df, get_valid_alerts(alerts_df)
    )
    # One row per transaction and distinct alert type. Totals use only each transaction's first
    # row to avoid double counting.
    per_type_df = per_transaction_df.join(
        history_df.filter(all_not_null("account_id")), "transaction_id"
    ).select("*", posexplode("alert_types").alias("type_number", "alert_type"))
    is_first_type = col("type_number") == 0
    return per_type_df.groupBy("account_id").agg(
        F.max("named_by")["subject_name"].alias("subject_name"),
        F.sum(when(is_first_type, col("alerts"))).alias("alerts"),
        sort_array(collect_set("alert_type")).alias("alert_types"),
        count_if(is_first_type).alias("alerted_transactions"),
        sum_or_zero(when(is_first_type, col("amount"))).alias("amount_sum"),
        F.min("transaction_date").alias("first_at"),
        F.max("transaction_date").alias("last_at"),
    )


def compute_activity_context(
    alerts_df: DataFrame,
    live_df: DataFrame,
    archive_df: DataFrame,
    look_back: timedelta = timedelta(days=30),
) -> DataFrame:
    """Aggregate account activity over the ``look_back`` window before each alerted transaction."""
    alerted_ids_df = get_valid_alerts(alerts_df).select("transaction_id").distinct()
    history_df = (
        get_transaction_history(live_df, archive_df)
        .filter(all_not_null("account_id", "transaction_date"))
        .join(
            alerted_ids_df.withColumn("is_alerted", lit(True)), "transaction_id", "left"
        )
    )
    accounts_df = (
        get_transaction_history(live_df, archive_df, alerted_ids_df)
        .select("account_id")
        .distinct()
    )
    return compute_rolling_totals(
        materialize(
            lookup(
                history_df.drop("found_in"), accounts_df, ["account_id"], "left_semi"
            )
        ),
        key="account_id",
        length=look_back,
        wanted=col("is_alerted"),
        include_present=False,
        sums={"prior_count": lit(1), "prior_sum": col("amount")},
        maxima={"prior_largest": col("amount")},
    ).withColumn("prior_sum", col("prior_sum").cast(AMOUNT_SUM_TYPE))


def build_crypto_report_records(
    alerts_df: DataFrame, transfers_df: DataFrame, as_of: datetime
) -> DataFrame:
    """Build one report record per transfer that has a High Risk alert."""
    return (
        alerts_df.filter(
            all_not_null("transaction_id") & (col("alert_type") == HIGH_RISK)
        )
        .groupBy("transaction_id")
        .agg(
            F.min("alert_id").alias("report_id"),
            count("*").alias("alerts"),
            F.max("risk_score").alias("risk_score"),
        )
        .join(transfers_df.withColumn("is_found", lit(True)), "transaction_id", "left")
        .select(
            "report_id",
            _report_date(as_of),
            "transaction_id",
            "alerts",
            "risk_score",
            null_as_false(col("is_found")).alias("is_found"),
            "from_address",
            "to_address",
            "value_usd",
            "transaction_date",
            "blockchain",
        )
    )


def _report_date(as_of: datetime) -> Column:
    return format_timestamp(timestamp_literal(as_of)).alias("report_date")
