"""Command-line interface with one subcommand per job."""

import argparse
import logging
import tomllib
from collections.abc import Callable, Sequence
from dataclasses import replace
from datetime import datetime
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import desc

from tallywatch import schemas
from tallywatch.jobs import compliance, fraud, maintenance, reports
from tallywatch.jobs.monitoring import (
    BankTables,
    CryptoTables,
    run_bank_cycle,
    run_crypto_cycle,
)
from tallywatch.jobs.retention import apply_retention
from tallywatch.ml.features import feature_columns
from tallywatch.ml.selection import DEFAULT_GRID
from tallywatch.plans import get_named_queries
from tallywatch.session import build_session
from tallywatch.settings import (
    BATCH_MEGABYTES,
    HIGH_RISK_ADDRESSES,
    REPORTING_THRESHOLD,
    RETENTION_DAYS,
    BankRules,
    CryptoRules,
    Schedule,
    SplitSettings,
)
from tallywatch.sources.csv_files import read_csv, write_csv
from tallywatch.sources.databases import DatabaseTable
from tallywatch.sources.keyed_tables import open_table
from tallywatch.sources.tables import Table
from tallywatch.streaming import totals
from tallywatch.streaming.bursts import start_bursts
from tallywatch.streaming.ingest import start_ingest
from tallywatch.streaming.monitors import run_bank_monitor, run_crypto_monitor
from tallywatch.streaming.reports import start_reports
from tallywatch.streaming.rescoring import RescoringTables, start_rescoring
from tallywatch.streaming.runner import read_file_stream, await_queries
from tallywatch.streaming.scoring import start_scoring

Arguments = argparse.Namespace
Command = Callable[[SparkSession, Arguments], None]

_CONFIG_SECTIONS = {"bank", "crypto", "split", "grid"}
_MONITOR_TABLES = {"bank": BankTables, "crypto": CryptoTables}
_TRACKED_SCHEMAS = {
    "account-days": schemas.BANK_TRANSACTIONS,
    "bursts": schemas.BANK_TRANSACTIONS,
    "compliance": schemas.BRANCH_FEED,
    "crypto-risk": schemas.CRYPTO_TRANSACTIONS,
    "score-quality": schemas.SCORE_OUTCOMES,
    "watchlist": schemas.CRYPTO_TRANSACTIONS,
}


def _load_settings(path: str) -> dict:
    settings = tomllib.loads(Path(path).read_text(encoding="utf-8"))
    if unknown_sections := sorted(set(settings) - _CONFIG_SECTIONS):
        raise argparse.ArgumentTypeError(f"unknown sections {unknown_sections}")
    return settings


_OPTIONS = {
    "name": {
        "choices": sorted(get_named_queries()),
        "metavar": "NAME",
        "help": "one of: %(choices)s",
    },
    "monitor": {"choices": sorted(_MONITOR_TABLES), "help": "whose tables these are"},
    "subject": {"choices": sorted(_TRACKED_SCHEMAS), "help": "what to keep current"},
    "target_table": {"help": "table to replace"},
    "--tables": {
        "required": True,
        "help": "folder of a monitor's tables, created if missing",
    },
    "--table": {"required": True, "help": "folder of one table"},
    "--data": {"required": True, "help": "folder of the standard input tables"},
    "--input": {"required": True, "help": "file or folder to read"},
    "--output": {"required": True, "help": "folder to write to"},
    "--save": {
        "help": "write the result to this new Parquet folder instead of showing it"
    },
    "--format": {
        "choices": ["parquet", "csv"],
        "default": "parquet",
        "help": "format of --input",
    },
    "--settings": {
        "type": _load_settings,
        "default": {},
        "help": "TOML file of settings",
    },
    "--as-of": {"type": datetime.fromisoformat, "help": "run time; now by default"},
    "--watchlist": {
        "help": "Parquet with an address column; a built-in list by default"
    },
    "--days": {
        "type": int,
        "default": RETENTION_DAYS,
        "help": "days that a row stays live",
    },
    "--interval": {"type": int, "default": 300, "help": "seconds between batches"},
    "--batch-megabytes": {
        "type": float,
        "default": BATCH_MEGABYTES,
        "help": "bound on a batch",
    },
    "--catch-up": {
        "action": "store_true",
        "help": "stop once all present files are processed",
    },
    "--source": {
        "required": True,
        "help": "JDBC address, or folder of the bank tables",
    },
    "--source-table": {
        "default": "transactions",
        "help": "table to read from a database",
    },
    "--target": {
        "required": True,
        "help": "JDBC address, or folder, to hold the target table",
    },
    "--target-table": {
        "default": compliance.REPORTING_TABLE,
        "help": "table to replace",
    },
    "--floor": {
        "type": int,
        "default": REPORTING_THRESHOLD,
        "help": "report amounts above this",
    },
    "--strict": {"action": "store_true", "help": "fail on an unreadable date"},
    "--feed-schema": {
        "default": schemas.BRANCH_FEED,
        "help": "the feed's columns, as DDL",
    },
    "--splittable": {
        "action": "store_true",
        "help": "no field of the feed holds a line break",
    },
    "--features-from-header": {
        "action": "store_true",
        "help": "accept any feature columns",
    },
    "--scaled-by": {"help": "for preprocessed input, the folder of its saved scaling"},
    "--preprocessed": {
        "action": "store_true",
        "help": "the input is standardised already",
    },
    "--subject-name": {
        "help": "subject of the reports if the alerts have no such column"
    },
    "--account-number": {
        "help": "account of the reports if the alerts have no such column"
    },
    "--model": {"required": True, "help": "folder of the saved model"},
    "--scaling": {"required": True, "help": "folder to save the scaling in"},
    "--candidates": {"type": int, "default": 50, "help": "forest settings to try"},
    "--template": {"type": Path, "help": "file with {{ field }} placeholders"},
    "--pdf": {"action": "store_true", "help": "write PDF rather than HTML"},
}
_COMMANDS: dict[str, tuple[Command, Sequence[str]]] = {}
_STREAM_OPTIONS = (
    "--input",
    "--format",
    "--interval",
    "--batch-megabytes",
    "--catch-up",
)


def _register_command(name: str, *options: str) -> Callable[[Command], Command]:
    def decorator(handler: Command) -> Command:
        _COMMANDS[name] = handler, options
        return handler

    return decorator


@_register_command("query", "name", "--data", "--save")
def _run_query(spark: SparkSession, args: Arguments) -> None:
    """Run a named query on a directory of input tables."""
    result_df = get_named_queries()[args.name](spark, args.data)
    if args.save:
        result_df.write.parquet(args.save)
    else:
        result_df.show(truncate=40)


@_register_command("load", "monitor", "--tables", "--input", "--format")
def _load_transactions(spark: SparkSession, args: Arguments) -> None:
    """Insert transactions into a monitor's live table."""
    transactions_df = _read_input_infer_schema(spark, args)
    maintenance.insert_transactions(
        _MONITOR_TABLES[args.monitor].open(spark, args.tables).live, transactions_df
    )


@_register_command("insert-loads", "--tables", "--input", "--format")
def _insert_loads(spark: SparkSession, args: Arguments) -> None:
    """Insert numbered loads into the live bank table, rejecting any that violate its primary key."""
    rejections = Table(spark, f"{args.tables}/rejected_loads", schemas.LOAD_REJECTIONS)
    loads_df = _read_input(spark, args, schemas.BANK_LOADS)
    start_version = rejections.version
    maintenance.insert_loads(
        loads_df, BankTables.open(spark, args.tables).live, rejections
    )
    rejections.added_since(start_version).show()


@_register_command("merge-feed", "--tables", "--input", "--format")
def _merge_feed(spark: SparkSession, args: Arguments) -> None:
    """Upsert a branch feed into the live bank table by transaction id."""
    quarantine = Table(spark, f"{args.tables}/quarantine", schemas.FEED_QUARANTINE)
    feed_df = _read_input(spark, args, schemas.BRANCH_FEED)
    changes_df = maintenance.merge_feed(
        BankTables.open(spark, args.tables).live, feed_df, quarantine
    )
    changes_df.groupBy("outcome").count().show()


@_register_command("bank-cycle", "--tables", "--settings", "--as-of")
def _run_bank_cycle(spark: SparkSession, args: Arguments) -> None:
    """Run one monitoring cycle on pending bank transactions."""
    new_alerts_df = run_bank_cycle(
        BankTables.open(spark, args.tables),
        _resolve_as_of(args),
        _build_bank_rules(args),
    )
    new_alerts_df.groupBy("alert_type").count().show()


@_register_command("crypto-cycle", "--tables", "--watchlist", "--settings", "--as-of")
def _run_crypto_cycle(spark: SparkSession, args: Arguments) -> None:
    """Run one monitoring cycle on pending crypto transfers."""
    tables = CryptoTables.open(spark, args.tables)
    new_alerts_df = run_crypto_cycle(
        tables,
        _load_watchlist(spark, args),
        _resolve_as_of(args),
        _build_crypto_rules(args),
    )
    new_alerts_df.groupBy("alert_type").count().show()


@_register_command(
    "bank-monitor", "--tables", *_STREAM_OPTIONS, "--days", "--settings", "--as-of"
)
def _run_bank_monitor(spark: SparkSession, args: Arguments) -> None:
    """Screen bank transactions from a file stream."""
    run_bank_monitor(
        _read_input_stream(spark, args, schemas.BANK_TRANSACTIONS),
        BankTables.open(spark, args.tables),
        f"{args.tables}/checkpoint",
        _build_bank_rules(args),
        _build_schedule(args),
        args.days,
        lambda: _resolve_as_of(args),
    )


@_register_command(
    "crypto-monitor",
    "--tables",
    *_STREAM_OPTIONS,
    "--watchlist",
    "--days",
    "--settings",
    "--as-of",
)
def _run_crypto_monitor(spark: SparkSession, args: Arguments) -> None:
    """Screen crypto transfers from a file stream."""
    run_crypto_monitor(
        _read_input_stream(spark, args, schemas.CRYPTO_TRANSACTIONS),
        CryptoTables.open(spark, args.tables),
        _load_watchlist(spark, args),
        f"{args.tables}/checkpoint",
        _build_crypto_rules(args),
        _build_schedule(args),
        args.days,
        lambda: _resolve_as_of(args),
    )


@_register_command(
    "track",
    "subject",
    *_STREAM_OPTIONS,
    "--output",
    "--watchlist",
    "--floor",
    "--settings",
)
def _track_aggregates(spark: SparkSession, args: Arguments) -> None:
    """Incrementally update running totals, bursts or crypto risk scores from a file stream."""
    stream_df = _read_input_stream(spark, args, _TRACKED_SCHEMAS[args.subject])
    output_dir = args.output
    schedule = _build_schedule(args)
    match args.subject:
        case "account-days":
            await_queries(
                totals.start_account_days(
                    stream_df, output_dir, _build_bank_rules(args), schedule
                )
            )
        case "bursts":
            await_queries(
                start_bursts(stream_df, output_dir, _build_bank_rules(args), schedule)
            )
        case "compliance":
            await_queries(
                *totals.start_compliance_summary(
                    stream_df, output_dir, args.floor, schedule
                )
            )
        case "score-quality":
            await_queries(totals.start_score_quality(stream_df, output_dir, schedule))
        case "watchlist":
            await_queries(
                totals.start_watchlist_totals(
                    stream_df, _load_watchlist(spark, args), output_dir, schedule
                )
            )
        case "crypto-risk":
            tables = RescoringTables.open(spark, output_dir)
            watchlist_df = _load_watchlist(spark, args)
            checkpoint_dir = f"{output_dir}/checkpoint"
            rules = _build_crypto_rules(args)
            await_queries(
                start_rescoring(
                    stream_df, tables, watchlist_df, checkpoint_dir, rules, schedule
                )
            )


@_register_command("crypto-ingest", "--tables", *_STREAM_OPTIONS)
def _ingest_crypto(spark: SparkSession, args: Arguments) -> None:
    """Ingest raw crypto feed lines from a file stream into the live table."""
    lines_df = _read_input_stream(spark, args, schemas.CRYPTO_FEED)
    live = CryptoTables.open(spark, args.tables).live
    await_queries(
        start_ingest(lines_df, live, f"{args.tables}/ingest", _build_schedule(args))
    )


@_register_command("compact-alerts", "--tables")
def _compact_alerts(spark: SparkSession, args: Arguments) -> None:
    """Deduplicate the bank alert log by transaction id and alert type."""
    quarantine = Table(spark, f"{args.tables}/incomplete_alerts", schemas.BANK_ALERTS)
    maintenance.compact_alert_log(Table(spark, f"{args.tables}/alerts"), quarantine)


@_register_command("retention", "monitor", "--tables", "--days", "--as-of")
def _apply_retention(spark: SparkSession, args: Arguments) -> None:
    """Move expired transactions to the archive."""
    tables = _MONITOR_TABLES[args.monitor].open(spark, args.tables)
    apply_retention(tables.live, tables.archive, _resolve_as_of(args), args.days)


@_register_command(
    "compliance",
    *("--input", "--source", "--source-table", "--target", "--target-table"),
    *("--output", "--floor", "--strict", "--feed-schema", "--splittable"),
)
def _run_compliance_etl(spark: SparkSession, args: Arguments) -> None:
    """Load and summarise reportable transactions from a CSV feed and the bank table."""
    compliance.run_daily_report(
        args.input,
        _get_source_table(spark, args),
        _get_target_table(spark, args, schemas.COMPLIANCE_TRANSACTIONS),
        Table(spark, f"{args.output}/quarantine", schemas.FEED_QUARANTINE),
        f"{args.output}/summary_report",
        args.floor,
        args.strict,
        args.feed_schema,
        args.splittable,
    ).show()


@_register_command(
    "copy-pending", "--source", "--source-table", "--target", "target_table"
)
def _copy_pending(spark: SparkSession, args: Arguments) -> None:
    """Overwrite the target table with the pending bank transactions."""
    compliance.copy_pending(
        _get_source_table(spark, args),
        _get_target_table(spark, args, schemas.BANK_TRANSACTIONS),
    )


@_register_command("reports", "--tables", "--output", "--template", "--pdf", "--as-of")
def _generate_reports(spark: SparkSession, args: Arguments) -> None:
    """Write a Suspicious Activity Report for each valid bank alert."""
    table_names = ("alerts", "live", "archive")
    input_dfs = [Table(spark, f"{args.tables}/{name}").read() for name in table_names]
    output = reports.ReportOutput.open(spark, args.output)
    manifest_df = reports.generate_reports(
        *input_dfs, output, _resolve_as_of(args), _resolve_document_format(args)
    )
    manifest_df.groupBy(reports.document_status()).count().show()


@_register_command(
    "outside-reports",
    *("--input", "--format", "--source-table", "--subject-name", "--account-number"),
    *("--output", "--template", "--pdf", "--as-of"),
)
def _generate_external_reports(spark: SparkSession, args: Arguments) -> None:
    """Write reports for an external system's alerts, read from files or a JDBC URL."""
    if args.input.startswith("jdbc:"):
        alerts_df = DatabaseTable(
            spark, args.input, args.source_table, split_column="alert_id"
        ).read()
    else:
        alerts_df = _read_input_infer_schema(spark, args)
    results_df = reports.generate_external_reports(
        alerts_df.toDF(*map(str.lower, alerts_df.columns)),
        reports.ReportOutput.open(spark, args.output),
        _resolve_as_of(args),
        {"subject_name": args.subject_name, "account_number": args.account_number},
        _resolve_document_format(args),
    )
    results_df.filter("missing_fields IS NULL").groupBy(
        reports.document_status()
    ).count().show()


@_register_command(
    "reports-stream", "--tables", *_STREAM_OPTIONS, "--output", "--template", "--pdf"
)
def _stream_reports(spark: SparkSession, args: Arguments) -> None:
    """Write a Suspicious Activity Report for each bank alert in a file stream."""
    query = start_reports(
        _read_input_stream(spark, args, schemas.BANK_ALERTS),
        BankTables.open(spark, args.tables),
        reports.ReportOutput.open(spark, args.output),
        f"{args.output}/checkpoint",
        _resolve_document_format(args),
        _build_schedule(args),
    )
    await_queries(query)


@_register_command("import-payments", "--input", "--output", "--features-from-header")
def _import_payments(spark: SparkSession, args: Arguments) -> None:
    """Convert CSV files of labelled card payments to Parquet with row ids."""
    fraud.import_payments(
        spark, args.input, args.output, _resolve_feature_columns(args)
    )


@_register_command(
    "preprocess", "--input", "--output", "--scaling", "--features-from-header"
)
def _preprocess(spark: SparkSession, args: Arguments) -> None:
    """Standardise the amount and time of card payments in CSV files."""
    fraud.preprocess(
        spark, args.input, args.output, args.scaling, _resolve_feature_columns(args)
    )


@_register_command(
    "train", "--input", "--model", "--candidates", "--settings", "--scaled-by"
)
def _train(spark: SparkSession, args: Arguments) -> None:
    """Tune, fit and save the fraud model, inferring the feature columns from the input."""
    payments_df = spark.read.parquet(args.input)
    results_df = fraud.tune_and_train(
        payments_df,
        args.model,
        args.settings.get("grid", DEFAULT_GRID),
        args.candidates,
        SplitSettings(**args.settings.get("split", {})),
        feature_columns(payments_df),
        args.scaled_by,
    )
    results_df.orderBy(desc("mean_auc"), "candidate").show(truncate=False)


@_register_command("evaluate", "--input", "--model", "--output", "--preprocessed")
def _evaluate(spark: SparkSession, args: Arguments) -> None:
    """Evaluate a saved fraud model on its holdout set."""
    payments_df = spark.read.parquet(args.input)
    fraud.evaluate(payments_df, args.model, args.output, args.preprocessed).show(
        vertical=True
    )


@_register_command("score", "--input", "--format", "--model", "--output")
def _score(spark: SparkSession, args: Arguments) -> None:
    """Score a batch of logged JSON requests."""
    output = fraud.ScoringOutput.open(spark, args.output)
    fraud.score_requests(
        _read_input(spark, args, schemas.SCORE_REQUESTS), args.model, output
    )
    output.read().groupBy("status", "prediction").count().show()


@_register_command("score-stream", *_STREAM_OPTIONS, "--model", "--output")
def _score_stream(spark: SparkSession, args: Arguments) -> None:
    """Score JSON requests from a file stream."""
    requests_df = _read_input_stream(spark, args, schemas.SCORE_REQUESTS)
    await_queries(
        start_scoring(requests_df, args.model, args.output, _build_schedule(args))
    )


@_register_command("export", "--table", "--output")
def _export(spark: SparkSession, args: Arguments) -> None:
    """Export a stored table to CSV."""
    write_csv(open_table(spark, args.table).read(), args.output)


@_register_command("compact", "--table")
def _compact_table(spark: SparkSession, args: Arguments) -> None:
    """Compact a stored table into fewer, larger files."""
    open_table(spark, args.table).compact()


@_register_command("superseded", "--table")
def _list_superseded_dirs(spark: SparkSession, args: Arguments) -> None:
    """List the directories that a stored table no longer references."""
    print(*Table(spark, args.table).superseded_parts(), sep="\n")


def _resolve_as_of(args: Arguments) -> datetime:
    return args.as_of or datetime.now()


def _build_schedule(args: Arguments) -> Schedule:
    return Schedule(args.interval, args.catch_up)


def _build_bank_rules(args: Arguments) -> BankRules:
    return BankRules(**args.settings.get("bank", {}))


def _build_crypto_rules(args: Arguments) -> CryptoRules:
    return CryptoRules(**args.settings.get("crypto", {}))


def _resolve_document_format(args: Arguments) -> reports.DocumentFormat:
    document_format = reports.PDF if args.pdf else reports.HTML
    if args.template:
        return replace(
            document_format, template=args.template.read_text(encoding="utf-8")
        )
    return document_format


def _read_input_stream(spark: SparkSession, args: Arguments, schema: str) -> DataFrame:
    return read_file_stream(
        spark, args.input, schema, args.format, args.batch_megabytes
    )


def _resolve_feature_columns(args: Arguments) -> Sequence[str] | None:
    return None if args.features_from_header else schemas.CARD_FEATURES


def _read_input(spark: SparkSession, args: Arguments, schema: str) -> DataFrame:
    if args.format == "csv":
        return read_csv(spark, args.input, schema)
    return spark.read.schema(schema).parquet(args.input)


def _read_input_infer_schema(spark: SparkSession, args: Arguments) -> DataFrame:
    if args.format == "csv":
        return read_csv(spark, args.input, schema=None, inferSchema="false")
    return spark.read.parquet(args.input)


def _load_watchlist(spark: SparkSession, args: Arguments) -> DataFrame:
    if args.watchlist:
        return spark.read.parquet(args.watchlist)
    return spark.createDataFrame(
        [(address,) for address in HIGH_RISK_ADDRESSES], "address string"
    )


def _get_source_table(spark: SparkSession, args: Arguments) -> compliance.AnyTable:
    if args.source.startswith("jdbc:"):
        return DatabaseTable(
            spark,
            args.source,
            args.source_table,
            schemas.BANK_TRANSACTIONS,
            "transaction_id",
        )
    return Table(spark, f"{args.source}/live")


def _get_target_table(
    spark: SparkSession, args: Arguments, schema: str
) -> compliance.AnyTable:
    if args.target.startswith("jdbc:"):
        return DatabaseTable(
            spark, args.target, args.target_table, split_column="transaction_id"
        )
    return Table(spark, f"{args.target}/{args.target_table}", schema)


def main(argv: Sequence[str] | None = None) -> None:
    """Parse the command-line arguments and run the selected subcommand."""
    parser = argparse.ArgumentParser(prog="tallywatch")
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")
    for name, (handler, options) in _COMMANDS.items():
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(run=handler)
        for option in options:
            subparser.add_argument(option, **_OPTIONS[option])
    args = parser.parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("tallywatch").setLevel(logging.INFO)
    args.run(build_session(), args)
