"""Look up the history relevant to a micro-batch without a full table scan or shuffle."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_xor,
    col,
    explode,
    explode_outer,
    floor,
    lit,
    make_dt_interval,
    sequence,
)

from tallywatch.functions.conditions import all_not_null
from tallywatch.functions.times import to_whole_seconds
from tallywatch.operators.joins import union_all
from tallywatch.sources.tables import MAX_APPENDS, Table

PAIR_KEY = ("account_id", "payee_id")

_PAIR_COUNTS_SCHEMA = "account_id bigint, payee_id bigint, payments bigint, ids bigint"
_LIVE_VERSION_MARKER = "live_version"


def explode_nearby_days(gap_seconds: int) -> Column:
    """Explode to one row per day within ``gap_seconds`` of a transaction (null if undated)."""
    event_time = col("transaction_date")
    gap = make_dt_interval(secs=lit(gap_seconds))
    days = sequence((event_time - gap).cast("date"), (event_time + gap).cast("date"))
    return explode_outer(days).alias("activity_day")


def read_nearby_days(table: Table, batch_df: DataFrame, gap_seconds: int) -> DataFrame:
    """Read the day partitions within ``gap_seconds`` of a batch row, pruning all others."""
    # The collect is bounded to one value per calendar day, regardless of batch size.
    days_df = batch_df.select(explode_nearby_days(gap_seconds)).distinct()
    days = {day for (day,) in days_df.selectExpr("string(activity_day)").collect()}
    return table.read(days=lambda day: day in days)


def get_period_index(timestamp_col: str, gap_seconds: int) -> Column:
    """Bucket a timestamp into periods of ``gap_seconds`` and return the period index.

    Rows within the gap of each other fall in the same or adjacent periods.
    """
    return floor(to_whole_seconds(col(timestamp_col)) / gap_seconds)


def get_nearby_periods(
    batch_df: DataFrame, key_col: str, gap_seconds: int
) -> DataFrame:
    """Pair each batch row's ``key_col`` with every ``period`` within ``gap_seconds`` of the row."""
    period = get_period_index("transaction_date", gap_seconds)
    return batch_df.filter(all_not_null(key_col, "transaction_date")).select(
        key_col, explode(sequence(period - 1, period + 1)).alias("period")
    )


class PairCounts:
    """Live payment counts per account and payee, stored alongside the live bank table.

    Rows are additive deltas, so an incremental refresh reads only the changed files, regardless of
    which job changed them. ``ids`` is the XOR of the transaction IDs, which equals the transaction
    ID when a pair has exactly one payment.
    """

    def __init__(self, live: Table) -> None:
        self._live = live
        self._counts = Table(
            live.spark, (live.location / "pair_counts").path, _PAIR_COUNTS_SCHEMA
        )

    def only_payments(self, pairs: DataFrame, batch_df: DataFrame) -> DataFrame:
        """Return the transaction ID of each pair with one payment across live and batch rows."""
        self._follow_live_table()
        totals = _sum_count_deltas(
            [self._counts.read(matching=pairs), _to_count_deltas(batch_df, 1)]
        )
        return totals.filter("payments = 1").select(col("ids").alias("transaction_id"))

    def _follow_live_table(self) -> None:
        live, counts = self._live, self._counts
        synced_version = counts.marks.get(_LIVE_VERSION_MARKER, 0)
        markers = {_LIVE_VERSION_MARKER: live.version}
        removed = live.removed_since(synced_version)
        if removed is None:
            counts.replace(
                _sum_count_deltas([_to_count_deltas(live.read(), 1)]), markers
            )
            return
        deltas = [
            _to_count_deltas(live.added_since(synced_version), 1),
            _to_count_deltas(removed, -1),
        ]
        if len(counts.parts) < MAX_APPENDS:
            counts.append(_sum_count_deltas(deltas), markers)
        else:
            counts.replace(_sum_count_deltas([counts.read(), *deltas]), markers)


def _to_count_deltas(transactions: DataFrame, sign: int) -> DataFrame:
    return transactions.filter(all_not_null(*PAIR_KEY)).select(
        *PAIR_KEY, lit(sign).alias("payments"), col("transaction_id").alias("ids")
    )


def _sum_count_deltas(deltas: list[DataFrame]) -> DataFrame:
    agg_exprs = F.sum("payments").alias("payments"), bit_xor("ids").alias("ids")
    return (
        union_all(deltas)
        .groupBy(*PAIR_KEY)
        .agg(*agg_exprs)
        .filter("payments != 0 OR ids != 0")
    )
