"""Standard input tables, stored in a single directory as ``<name>.parquet``."""

from pyspark.sql import DataFrame, SparkSession

from tallywatch import schemas

TABLE_SCHEMAS = {
    "address_watchlist": schemas.ADDRESS_WATCHLIST,
    "bank_alerts": schemas.BANK_ALERTS,
    "bank_archive": schemas.BANK_TRANSACTIONS,
    "bank_arrivals": schemas.BANK_ARRIVALS,
    "bank_loads": schemas.BANK_LOADS,
    "bank_transactions": schemas.BANK_TRANSACTIONS,
    "branch_feed": schemas.BRANCH_FEED,
    "card_transactions": schemas.card_schema(),
    "crypto_alerts": schemas.CRYPTO_ALERTS,
    "crypto_feed": schemas.CRYPTO_FEED,
    "crypto_transactions": schemas.CRYPTO_TRANSACTIONS,
    "score_outcomes": schemas.SCORE_OUTCOMES,
    "score_requests": schemas.SCORE_REQUESTS,
}


def get_table_path(data_dir: str, table_name: str) -> str:
    """Return the path of an input table, which may be a Parquet file or a directory."""
    return f"{str(data_dir).rstrip('/')}/{table_name}.parquet"


def read_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read an input table using its declared schema."""
    return spark.read.schema(TABLE_SCHEMAS[table_name]).parquet(
        get_table_path(data_dir, table_name)
    )
