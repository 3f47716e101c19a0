"""Maintenance jobs for the live tables, the alert log and the stored address components."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from tallywatch.functions.conditions import null_as_false, all_not_null
from tallywatch.jobs.monitoring import LAST_ALERT_ID_KEY, get_last_alert_id
from tallywatch.operators.alert_log import (
    BANK_ALERT_KEY,
    deduplicate_log_entries,
    mark_processed,
)
from tallywatch.operators.clusters import (
    compute_component_sizes,
    expand_component_members,
    merge_components,
    filter_relabelled_nodes,
)
from tallywatch.operators.feeds import (
    get_feed_changes,
    parse_crypto_lines,
    get_rejected_feed_rows,
)
from tallywatch.operators.joins import lookup
from tallywatch.operators.loads import find_key_violations, with_generated_ids
from tallywatch.sources.keyed_tables import KeyedTable
from tallywatch.sources.scratch import materialize
from tallywatch.sources.tables import (
    CommitMarkers,
    Table,
    conform_to_schema,
    repartition_by_day,
)

_LAST_LOAD_ID_KEY = "last_load_id"


def insert_transactions(live: Table, transactions: DataFrame) -> None:
    """Insert bank or crypto transactions into a live table, as pending if ``processed`` is absent.

    Raises:
        ValueError: if a column is unknown, or an id is null, duplicated or already in the table.
            No rows are inserted in that case.
    """
    transactions = transactions.toDF(*map(str.lower, transactions.columns))
    if unknown_cols := sorted(set(transactions.columns) - set(live.schema.names)):
        raise ValueError(f"the live table has no columns {unknown_cols}")
    if "processed" not in transactions.columns:
        transactions = transactions.withColumn("processed", lit(False))
    id_counts_df = (
        conform_to_schema(transactions, live.schema).groupBy("transaction_id").count()
    )
    violations_df = id_counts_df.filter(
        ~all_not_null("transaction_id") | (col("count") > 1)
    ).unionByName(id_counts_df.join(live.read(), "transaction_id", "left_semi"))
    if violation := violations_df.first():
        raise ValueError(
            f"transaction id {violation.transaction_id!r} violates the primary key"
        )
    live.append(transactions)


def insert_loads(loads_df: DataFrame, live: Table, rejections: Table) -> None:
    """Insert each load atomically as pending rows, in ``load_id`` order.

    A load that violates the primary key is recorded in ``rejections`` with its offending ids and
    does not block other loads. All accepted loads are written in a single commit that records the
    last processed ``load_id`` as a high-water mark, so reruns skip them.
    """
    if _LAST_LOAD_ID_KEY in live.marks:
        loads_df = loads_df.filter(col("load_id") > live.marks[_LAST_LOAD_ID_KEY])
    last_load_id, max_input_id = loads_df.agg(
        F.max("load_id"), F.max("transaction_id")
    ).first()
    if last_load_id is None:
        return
    max_live_id = live.read().agg(F.max("transaction_id")).first()[0]
    first_id = max({max_input_id, max_live_id} - {None}, default=0) + 1
    violations_df = materialize(find_key_violations(loads_df, live.read()))
    marks = {_LAST_LOAD_ID_KEY: last_load_id}
    last_reported_load_id = rejections.marks.get(_LAST_LOAD_ID_KEY)
    rejections.append(
        violations_df.filter(
            ~null_as_false(col("load_id") <= lit(last_reported_load_id))
        ),
        marks,
    )
    accepted_df = lookup(
        loads_df, violations_df.select("load_id").distinct(), ["load_id"], "left_anti"
    )
    live.append(
        with_generated_ids(accepted_df, first_id).withColumn("processed", lit(False)),
        marks,
    )


def set_processed(live: Table, ids_df: DataFrame) -> DataFrame:
    """Set ``processed`` to true for the transactions listed in ``ids_df``.

    Returns:
        The ids of the transactions whose flag changed.
    """
    unprocessed_ids_df = (
        live.read().filter(~null_as_false(col("processed"))).select("transaction_id")
    )
    requested_ids_df = ids_df.select("transaction_id").distinct()
    changed_ids_df = materialize(
        unprocessed_ids_df.join(requested_ids_df, "transaction_id", "left_semi")
    )
    live.rewrite(
        affected=lambda df: df.join(changed_ids_df, "transaction_id", "left_semi"),
        change=lambda df: mark_processed(df, changed_ids_df),
    )
    return changed_ids_df


def merge_feed(live: Table, feed_df: DataFrame, quarantine: Table) -> DataFrame:
    """Upsert the feed into the live table by id, marking inserted and updated rows as pending.

    ``quarantine`` is overwritten with the feed rows that have a missing id or an unparseable date.

    Returns:
        The inserted and updated rows, with the change type in ``outcome``.
    """
    quarantine.replace(get_rejected_feed_rows(feed_df, require_id=True))
    changes_df = materialize(get_feed_changes(feed_df, live.read()))
    put_transactions(live, changes_df)
    return changes_df


def ingest_crypto_lines(
    lines_df: DataFrame, transfers: Table, quarantine: Table
) -> DataFrame:
    """Overwrite ``transfers`` with valid lines parsed as pending rows; quarantine invalid lines.

    Returns:
        All input lines with their parse status and typed fields.
    """
    parsed_df = materialize(parse_crypto_lines(lines_df))
    transfers.replace(
        parsed_df.filter("status = 'ok'").withColumn("processed", lit(False))
    )
    invalid_df = parsed_df.filter(~col("status").isin("ok", "header"))
    quarantine.replace(invalid_df.withColumnRenamed("status", "reason"))
    return parsed_df


def put_transactions(
    live: Table, transactions: DataFrame, marks: CommitMarkers | None = None
) -> None:
    """Upsert transactions into the live table by id. Input ids must be unique."""
    ids_df = transactions.select("transaction_id")
    upserts_df = repartition_by_day(
        transactions.select(*live.schema.names), "transaction_date"
    )
    live.rewrite(
        affected=lambda df: df.join(ids_df, "transaction_id", "left_semi"),
        change=lambda df: df.join(ids_df, "transaction_id", "left_anti").unionByName(
            upserts_df
        ),
        marks=marks,
    )


def compact_alert_log(alert_log: Table, quarantine: Table) -> DataFrame:
    """Deduplicate the alert log, keeping the first entry per transaction id and alert type.

    Entries with a null in either key column are moved to ``quarantine``. Removed alert ids are
    never reused.

    Returns:
        The deduplicated entries, with ``last_logged_at`` and the original count in ``entries``.
    """
    entries_df = alert_log.read()
    incomplete_df = entries_df.filter(~all_not_null(*BANK_ALERT_KEY)).exceptAll(
        quarantine.read()
    )
    quarantine.append(incomplete_df)
    deduplicated_df = materialize(deduplicate_log_entries(entries_df))
    alert_log.set_marks({LAST_ALERT_ID_KEY: get_last_alert_id(alert_log)})
    alert_log.replace(deduplicated_df)
    return deduplicated_df


def update_address_components(labels: KeyedTable, transfers_df: DataFrame) -> DataFrame:
    """Idempotently merge transfers into a table of connected-component labels keyed by address.

    Returns:
        The addresses with a new or changed label, with their previous label and component size.
    """
    existing_labels_df = labels.read()
    nodes_df = merge_components(
        existing_labels_df, compute_component_sizes(existing_labels_df), transfers_df
    )
    changes_df = materialize(
        expand_component_members(filter_relabelled_nodes(nodes_df), existing_labels_df)
    )
    labels.upsert(changes_df)
    return changes_df
