"""Data quality reports over a directory of landing tables."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from orderlake.config import Check
from orderlake.operators.joins import union_by_name
from orderlake.plans.cleaning import nullify_missing_values
from orderlake.plans.star import LandingStar
from orderlake.quality import audits, integrity, monitors
from orderlake.quality.checks import SOURCE_CHECKS, run_checks
from orderlake.schemas import DIMENSIONS
from orderlake.session import map_concurrently, new_workspace
from orderlake.sources.dated_table import DatePartitionedTable
from orderlake.sources.landing import Landing
from orderlake.sources.order_files import parse_stored_headers


def dq_source_checks(
    spark: SparkSession, sf_dir: str, checks: Sequence[Check] = SOURCE_CHECKS
) -> DataFrame:
    """Run checks on the raw batches to measure source data quality before cleaning masks any issues."""
    raw_tables = Landing(spark, sf_dir).raw_tables(*{check.table for check in checks})
    tables = {
        table: nullify_missing_values(raw_df, table)
        for table, raw_df in raw_tables.items()
    }
    return run_checks(tables, checks).drop("check_no")


def dq_not_null(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count missing values per source column and batch."""
    return dq_source_checks(spark, sf_dir, _get_source_checks("not_null"))


def dq_unique(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count duplicate rows per batch, excluding the first occurrence of each ID."""
    return dq_source_checks(spark, sf_dir, _get_source_checks("unique"))


def dq_positive(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count zero or negative quantities and prices per batch."""
    return dq_source_checks(spark, sf_dir, _get_source_checks("positive"))


def row_count_audit(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count the raw rows kept, and those dropped by each cleaning rule, per table and batch date."""
    raw_tables = Landing(spark, sf_dir).raw_tables()
    return union_by_name(
        audits.audit_row_counts(raw_df, table) for table, raw_df in raw_tables.items()
    )


def dedupe_keep_first(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the customer and product rows each candidate deduplication key drops, and the row kept instead."""
    landing = Landing(spark, sf_dir)
    return audits.audit_dropped_duplicates(
        landing.raw_tables(*DIMENSIONS), landing.rule_sets()
    )


def rule_set_impact(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Preview each candidate rule set's impact on order counts and amounts before running a backfill."""
    landing = Landing(spark, sf_dir)
    return audits.compare_rule_sets(landing.raw("orders"), landing.rule_sets())


def order_quarantine(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Write rejected order rows and their rejection reasons to a quarantine table for later repair.

    ``kept_row_seq`` identifies the row retained for the same order and batch date, if any.
    """
    orders_table = Landing(spark, sf_dir).tables["orders"]
    rejected_df = audits.quarantine_orders(orders_table.rows)
    quarantine_table = DatePartitionedTable(
        spark, new_workspace(spark, "order-quarantine")
    )
    quarantine_table.replace(rejected_df, orders_table.dates())
    return quarantine_table.read_as(rejected_df.schema)


def duplicate_conflicts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return IDs with conflicting duplicates within a file, where keeping the first row loses information."""
    raw_tables = Landing(spark, sf_dir).raw_tables()
    conflict_dfs = map_concurrently(
        spark,
        lambda table: audits.find_conflicting_duplicates(raw_tables[table], table),
        raw_tables,
    )
    return union_by_name(conflict_dfs)


def cross_batch_resends(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return orders that appear in multiple batches, and the revenue these duplicates add to the marts.

    ``counted_revenue`` is the revenue the marts count across all deliveries; ``current_revenue`` is the revenue
    from the latest delivery only.
    """
    return integrity.find_resent_orders(LandingStar(spark, sf_dir).orders())


def orphan_keys(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return customer and product IDs referenced by orders but missing from the same day's snapshot.

    ``known_elsewhere`` is true if the ID appears in another day's snapshot, and false if it appears in none.
    """
    star = LandingStar(spark, sf_dir)
    return integrity.find_orphan_ids(star.orders(), star.raw_tables(*DIMENSIONS))


def mart_reconciliation(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Reconcile each mart's revenue with the fact table, breaking down the difference by cause.

    A mart excludes a sale either because no dimension row matches it, or because the matching row has a null
    attribute.
    """
    star = LandingStar(spark, sf_dir)
    return integrity.reconcile_marts(
        star.sales(), {name: star.dimension(name) for name in DIMENSIONS}
    )


def column_profile(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Profile the completeness, cardinality, lengths, padding and most frequent value of every raw column."""
    return monitors.profile_columns(Landing(spark, sf_dir).raw_tables())


def schema_drift_report(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Report columns added, removed or moved between consecutive trade desk batches."""
    return monitors.detect_schema_drift(
        parse_stored_headers(Landing(spark, sf_dir).order_file_lines())
    )


def batch_volume_monitor(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Flag batches that are missing, unusually small or unusually large.

    The baseline is the median row count of the previous seven days' batches. A batch is flagged as low below half
    the baseline, and as high above twice the baseline.
    """
    landing = Landing(spark, sf_dir)
    return monitors.detect_volume_anomalies(landing.raw_tables(), landing.calendar())


def order_mix_drift(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Measure how far each day's status, category and city distributions drift from those of all earlier days.

    ``distance`` ranges from 0 (identical distributions) to 1 (no values in common).
    """
    return monitors.compute_distribution_drift(
        LandingStar(spark, sf_dir).facts(*DIMENSIONS)
    )


def _get_source_checks(kind: str) -> list[Check]:
    return [check for check in SOURCE_CHECKS if check.kind == kind]
