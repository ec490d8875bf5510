"""Command that runs a report on catalog tables and writes the result to a directory."""

import inspect
from argparse import Namespace, RawDescriptionHelpFormatter
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from loadwright.cli.options import Commands
from loadwright.maintenance.mart import source_differences
from loadwright.maintenance.reconciliation import reconcile
from loadwright.publish.profiles import build_profiles
from loadwright.reports import clients, estimates, log, snapshots, subscriptions, topics
from loadwright.reports.bundles import frequent_bundles
from loadwright.reports.schema_drift import field_census

REPORTS: dict[str, Callable[..., DataFrame]] = {
    "compacted-topics": topics.compacted,
    "offset-gaps": topics.missing_offsets,
    "lateness": topics.lateness_by_day,
    "reader-backlogs": topics.reader_backlogs,
    "batch-sizes": topics.batch_sizes,
    "field-census": field_census,
    "dominant-keys": estimates.dominant_keys,
    "load-delays": estimates.load_delay_quantiles,
    "distinct-payloads": log.distinct_payloads,
    "volume": log.volume_rollup,
    "load-calendar": log.load_calendar,
    "column-profile": log.column_profile,
    "top-offers": log.top_offers,
    "reconciliation": reconcile,
    "client-profiles": build_profiles,
    "mart-coverage": log.mart_coverage,
    "mart-differences": source_differences,
    "snapshot-quality": snapshots.quality_by_period,
    "doubtful-winners": snapshots.doubtful_winners,
    "client-history": clients.history_intervals,
    "log-with-client-state": clients.with_client_state,
    "active-spells": clients.active_spells,
    "monthly-changes": clients.monthly_changes,
    "retention": clients.retention_by_cohort,
    "linked-groups": clients.linked_groups,
    "subscription-spans": subscriptions.continuous_spans,
    "daily-subscribers": subscriptions.subscribers_by_day,
    "renewals": subscriptions.renewals_by_month,
    "offer-switches": subscriptions.offer_switches,
    "offer-bundles": frequent_bundles,
}


def report(spark: SparkSession, options: Namespace) -> None:
    """Write a report as Parquet. The output directory must not already exist."""
    expected_tables = _get_report_inputs(options.name)
    if len(options.tables) != len(expected_tables):
        raise ValueError(
            f"{options.name} takes these tables: {' '.join(expected_tables)}"
        )
    REPORTS[options.name](*map(spark.table, options.tables)).write.parquet(
        options.output_path
    )


def add_commands(commands: Commands) -> None:
    parser = commands.add(report, "--output-path")
    parser.add_argument("name", choices=REPORTS, metavar="REPORT")
    parser.add_argument("tables", nargs="+", metavar="TABLE")
    parser.formatter_class = RawDescriptionHelpFormatter
    usage_lines = (f"  {name} {' '.join(_get_report_inputs(name))}" for name in REPORTS)
    parser.epilog = "\n".join(["reports:", *usage_lines])


def _get_report_inputs(name: str) -> list[str]:
    parameters = inspect.signature(REPORTS[name]).parameters.values()
    return [
        parameter.name.upper()
        for parameter in parameters
        if parameter.annotation is DataFrame
    ]
