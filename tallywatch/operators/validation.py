"""Report-only data quality checks. Invalid transactions are still evaluated by every rule."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import array, col, explode, when

from tallywatch.functions.conditions import all_not_null


def find_bank_issues(transactions: DataFrame) -> DataFrame:
    """Return a row per transaction issue: non-positive amount, or null date, amount or account."""
    return _find_issues(transactions, "amount", "invalid_amount", ["account_id"])


def find_crypto_issues(transfers: DataFrame) -> DataFrame:
    """Return a row per transfer issue: non-positive value, or null date, value or address."""
    return _find_issues(
        transfers, "value_usd", "invalid_value", ["from_address", "to_address"]
    )


def _find_issues(
    df: DataFrame, amount_column: str, invalid_label: str, party_columns: list[str]
) -> DataFrame:
    is_invalid = col(amount_column) <= 0
    is_incomplete = ~all_not_null("transaction_date", amount_column, *party_columns)
    issues = array(when(is_invalid, invalid_label), when(is_incomplete, "missing_data"))
    return (
        df.filter(is_invalid | is_incomplete)
        .select("transaction_id", explode(issues).alias("issue"), amount_column)
        .filter(all_not_null("issue"))
    )
