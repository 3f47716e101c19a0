"""Table schemas as DDL strings.

Timestamps have no time zone, so a day is the calendar date as recorded. Decimal types are wide
enough for the largest transfers; a narrower type would overflow to null and bypass the rules.
"""

from collections.abc import Sequence

BANK_TRANSACTIONS = (
    "transaction_id bigint, account_id bigint, amount decimal(18,2), "
    "transaction_date timestamp_ntz, country string, transaction_type string, payee_id bigint, "
    "processed boolean"
)
BANK_ALERTS = (
    "alert_id bigint, transaction_id bigint, alert_type string, alert_date timestamp_ntz, "
    "subject_name string, account_number string"
)
BANK_ISSUES = "transaction_id bigint, issue string, amount decimal(18,2)"
BANK_ARRIVALS = "transaction_id bigint, arrived_at timestamp_ntz"
BANK_LOADS = "line_id bigint, load_id bigint, " + BANK_TRANSACTIONS.rpartition(",")[0]
LOADED_TRANSACTIONS = f"{BANK_TRANSACTIONS}, load_id bigint"
LOAD_REJECTIONS = "load_id bigint, transaction_id bigint, reason string"

BRANCH_FEED = (
    "line_id bigint, transaction_id bigint, account_id bigint, amount double, "
    "transaction_date string, country string, transaction_type string, payee_id bigint, "
    "memo string"
)
FEED_QUARANTINE = f"{BRANCH_FEED}, reason string"
COMPLIANCE_TRANSACTIONS = (
    "origin string, origin_id bigint, transaction_id bigint, account_id bigint, "
    "amount decimal(18,2), transaction_date timestamp_ntz, country string, "
    "transaction_type string, payee_id bigint, processed boolean, memo string"
)

CRYPTO_TRANSACTIONS = (
    "transaction_id string, from_address string, to_address string, value_usd decimal(28,8), "
    "transaction_fee decimal(28,8), transaction_date timestamp_ntz, blockchain string, "
    "processed boolean"
)
CRYPTO_ALERTS = (
    "alert_id bigint, transaction_id string, alert_type string, alert_date timestamp_ntz, "
    "risk_score decimal(5,2)"
)
CRYPTO_ISSUES = "transaction_id string, issue string, value_usd decimal(28,8)"
CRYPTO_FINDINGS = (
    "transaction_id string, batch_id bigint, blockchain string, is_large boolean, "
    "is_listed boolean, is_rapid boolean, is_clustered boolean, risk_score decimal(5,2), "
    "alert_type string"
)
CRYPTO_FEED = "line_id bigint, file_name string, raw_line string"
CRYPTO_QUARANTINE = f"{CRYPTO_FEED}, reason string"
ADDRESS_WATCHLIST = "address string, list_name string, listed_at timestamp_ntz"
ADDRESS_LABELS = "address string, component_id string"

CARD_FEATURES = ("time_sec", *(f"v{number}" for number in range(1, 11)), "amount")
SCALED_FEATURES = ("time_sec", "amount")
# Maps common column names in card payment files to this project's names.
CARD_COLUMN_NAMES = {"Time": "time_sec", "Amount": "amount", "Class": "fraud_class"}

SCORE_REQUESTS = "request_id bigint, received_at timestamp_ntz, payload string"
SCORE_RESPONSES = (
    "request_id bigint, received_at timestamp_ntz, prediction int, response string"
)
SCORE_REJECTS = f"{SCORE_REQUESTS}, status string"
SCORE_OUTCOMES = "outcome_id bigint, model_name string, scored_at timestamp_ntz, score double, fraud_class int"


def card_schema(features: Sequence[str] = CARD_FEATURES) -> str:
    """Return the DDL schema for labelled card payments with the given feature columns."""
    columns = ", ".join(f"`{name}` double" for name in features)
    return f"row_id bigint, {columns}, fraud_class int"
