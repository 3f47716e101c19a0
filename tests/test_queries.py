"""Compare each predefined query with its reference SQL implementation."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from tallywatch.plans import (
    bank,
    bank_sql,
    crypto,
    crypto_sql,
    feeds,
    feeds_sql,
    reports,
    reports_sql,
    scores,
    scores_sql,
)
from tests.support import assert_matches_sql, require_sample_data

SQL_BY_QUERY = {
    bank.bank_rule_alerts: bank_sql.RULE_ALERTS,
    bank.bank_monitor_stream: bank_sql.RULE_ALERTS,
    bank.bank_alert_audit: bank_sql.LOG_AUDIT,
    bank.bank_monitor_replay: bank_sql.MONITOR_REPLAY,
    bank.bank_monitor_expiry_stream: bank_sql.ALERTS_WITH_EXPIRY,
    bank.bank_table_load: bank_sql.TABLE_AFTER_LOADS,
    bank.bank_rule_overlap: bank_sql.RULE_OVERLAP,
    bank.bank_top_accounts: bank_sql.TOP_ACCOUNTS,
    bank.bank_threshold_sweep: bank_sql.THRESHOLD_SWEEP,
    bank.bank_validation_issues: bank_sql.VALIDATION_ISSUES,
    bank.bank_large_amount: bank_sql.LARGE_AMOUNTS,
    bank.bank_round_amounts: bank_sql.ROUND_AMOUNTS,
    bank.bank_rapid_succession: bank_sql.RAPID_SUCCESSION,
    bank.bank_payee_counts: bank_sql.PAYEE_COUNTS,
    bank.bank_country_exposure: bank_sql.COUNTRY_EXPOSURE,
    bank.bank_first_payments: bank_sql.FIRST_PAYMENTS,
    bank.bank_rolling_frequency: bank_sql.ROLLING_FREQUENCY,
    bank.bank_split_amounts: bank_sql.SPLIT_AMOUNTS,
    bank.bank_shared_payee_groups: bank_sql.SHARED_PAYEE_GROUPS,
    bank.bank_high_frequency_stream: bank_sql.BUSY_ACCOUNT_DAYS,
    bank.bank_burst_stream: bank_sql.BURSTS,
    bank.bank_retention: bank_sql.TABLES_AFTER_RETENTION,
    bank.bank_mark_processed: bank_sql.MARKED_TRANSACTIONS,
    bank.alert_log_compact: bank_sql.COMPACTED_ALERT_LOG,
    crypto.crypto_risk_scores: crypto_sql.RISK_SCORES,
    crypto.crypto_rescore_stream: crypto_sql.CURRENT_ALERTS,
    crypto.crypto_detection_counts: crypto_sql.DETECTION_COUNTS,
    crypto.crypto_validation_issues: crypto_sql.VALIDATION_ISSUES,
    crypto.crypto_rapid_transfers: crypto_sql.RAPID_TRANSFERS,
    crypto.crypto_heavy_senders: crypto_sql.HEAVY_SENDERS,
    crypto.crypto_watchlist_rescreen: crypto_sql.UNALERTED_WATCHLIST_HITS,
    crypto.crypto_watchlist_stream: crypto_sql.WATCHLIST_DAILY_TOTALS,
    crypto.crypto_address_edges: crypto_sql.ADDRESS_EDGES,
    crypto.crypto_address_components: crypto_sql.ADDRESS_COMPONENTS,
    crypto.crypto_threshold_sweep: crypto_sql.THRESHOLD_SWEEP,
    crypto.crypto_cluster_transfers: crypto_sql.CLUSTER_TRANSFERS,
    crypto.crypto_cluster_summary: crypto_sql.CLUSTER_SUMMARY,
    crypto.crypto_daily_clusters: crypto_sql.DAILY_CLUSTERS,
    crypto.crypto_clusters_without_hubs: crypto_sql.CLUSTERS_WITHOUT_HUBS,
    crypto.crypto_components_update: crypto_sql.CHANGED_LABELS,
    crypto.crypto_address_profile: crypto_sql.ADDRESS_PROFILES,
    crypto.crypto_pass_through: crypto_sql.PASS_THROUGH,
    crypto.crypto_layering_chains: crypto_sql.LAYERING_CHAINS,
    crypto.crypto_scatter_gather: crypto_sql.SCATTER_GATHER,
    crypto.crypto_round_trips: crypto_sql.ROUND_TRIPS,
    crypto.crypto_watchlist_hops: crypto_sql.WATCHLIST_HOPS,
    crypto.crypto_fund_tracing: crypto_sql.TRACED_FUNDS,
    crypto.crypto_risk_spread: crypto_sql.SPREAD_RISK,
    crypto.crypto_retention: crypto_sql.TABLES_AFTER_RETENTION,
    feeds.feed_conform: feeds_sql.CONFORMED_FEED,
    feeds.feed_csv_round_trip: feeds_sql.FEED_THROUGH_CSV,
    feeds.feed_duplicate_keys: feeds_sql.DUPLICATE_KEYS,
    feeds.bank_feed_upsert: feeds_sql.MERGED_LIVE_TABLE,
    feeds.compliance_extract: feeds_sql.STAGED_SOURCES,
    feeds.compliance_reportable_load: feeds_sql.REPORTABLE_TRANSACTIONS,
    feeds.compliance_reconciliation: feeds_sql.SOURCE_OUTCOMES,
    feeds.compliance_summary_stream: feeds_sql.DAILY_SUMMARY,
    feeds.compliance_double_counting: feeds_sql.DOUBLE_COUNTING,
    feeds.crypto_feed_parse: feeds_sql.PARSED_CRYPTO_LINES,
    feeds.crypto_ingest_stream: feeds_sql.INGESTED_TRANSFERS,
    reports.sar_rejected_alerts: reports_sql.REJECTED_ALERTS,
    reports.sar_enrich_alerts: reports_sql.ENRICHED_ALERTS,
    reports.sar_render_html: reports_sql.REPORT_BODIES,
    reports.sar_outside_alerts: reports_sql.EXTERNAL_REPORTS,
    reports.sar_stream: reports_sql.ALERT_OUTCOMES,
    reports.sar_account_cases: reports_sql.ACCOUNT_CASES,
    reports.sar_activity_context: reports_sql.ACTIVITY_CONTEXT,
    reports.crypto_sar_records: reports_sql.CRYPTO_REPORT_RECORDS,
    scores.score_confusion_matrix: scores_sql.CONFUSION_MATRIX,
    scores.score_classification_report: scores_sql.CLASSIFICATION_REPORT,
    scores.score_roc_auc: scores_sql.ROC_AUC,
    scores.score_precision_recall_curve: scores_sql.PRECISION_RECALL_CURVE,
    scores.score_curve_for_plot: scores_sql.CURVE_FOR_PLOT,
    scores.score_threshold_choice: scores_sql.BEST_THRESHOLDS,
    scores.score_quality_stream: scores_sql.DAILY_QUALITY,
}

HEADLINE_QUERIES = [
    bank.bank_rule_alerts,
    crypto.crypto_risk_scores,
    feeds.compliance_reportable_load,
    reports.sar_render_html,
    scores.score_roc_auc,
]


@pytest.fixture(scope="module")
def compared(request, spark, awkward_dir, empty_dir):
    """Run the selected comparisons concurrently, since one small query leaves most cores idle."""
    data_dirs = {"awkward": awkward_dir, "empty": empty_dir}

    def compare_with_sql(query, dataset):
        data_dir = data_dirs.get(dataset) or require_sample_data("sf0.01")
        return assert_matches_sql(query(spark, data_dir), SQL_BY_QUERY[query], data_dir)

    items = [item for item in request.session.items if item.module is request.module]
    cases = [
        (item.callspec.params["query"], item.callspec.params["tables"])
        for item in items
    ]
    pool = ThreadPoolExecutor(6)
    yield {case: pool.submit(compare_with_sql, *case) for case in cases}
    pool.shutdown(cancel_futures=True)


def parametrize_queries(queries, dataset):
    cases = [pytest.param(query, dataset, id=query.__name__) for query in queries]
    return pytest.mark.parametrize(("query", "tables"), cases)


@parametrize_queries(SQL_BY_QUERY, "awkward")
def test_matches_sql_on_edge_case_tables(compared, query, tables):
    assert compared[query, tables].result() > 0


@parametrize_queries(SQL_BY_QUERY, "empty")
def test_matches_sql_on_empty_tables(compared, query, tables):
    compared[query, tables].result()


@parametrize_queries(HEADLINE_QUERIES, "sample")
def test_matches_sql_on_sample_tables(compared, query, tables):
    assert compared[query, tables].result() > 0
