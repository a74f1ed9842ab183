"""Query entry points that run the audits on a data directory."""

from pyspark.sql import DataFrame, SparkSession

from meterhouse.audits import amounts, copies, profiles, rejections
from meterhouse.plans import status
from meterhouse.plans.layers import Layers
from meterhouse.sources import waiting
from meterhouse.sources.dataset import read_table


def rejection_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count rejected rows per period and reason."""
    return rejections.rejection_summary(Layers.of_folder(spark, data_dir))


def valid_vs_rejected(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count valid and rejected rows per period."""
    return rejections.valid_vs_rejected(Layers.of_folder(spark, data_dir))


def vendor_quality_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count rejected rows and remaining data quality issues per period and vendor."""
    return rejections.vendor_quality_profile(Layers.of_folder(spark, data_dir))


def rule_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count rows per combination of failed validation rules."""
    return rejections.rule_overlap(Layers.of_folder(spark, data_dir))


def limit_sensitivity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute valid trip counts and revenue for twenty pairs of duration and distance limits."""
    return rejections.limit_sensitivity(Layers.of_folder(spark, data_dir))


def identify_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each trip's id, its row count and the source of the row retained by deduplication."""
    return copies.identify_trips(Layers.of_folder(spark, data_dir))


def stage_month_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count outcomes and recovered trips as if each period were staged separately."""
    return copies.stage_month_by_month(Layers.of_folder(spark, data_dir))


def out_of_period_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count out-of-period rows and the affected trips left without a valid row."""
    return copies.out_of_period_rows(Layers.of_folder(spark, data_dir))


def unreliable_fare_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize trips with negative fares by month, vendor and payment type."""
    return amounts.unreliable_fare_trend(Layers.of_folder(spark, data_dir))


def reversal_matching(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match reversals to the charges they cancel."""
    return amounts.reversal_matching(Layers.of_folder(spark, data_dir))


def total_vs_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile billed totals against the sum of their charges."""
    return amounts.total_vs_components(Layers.of_folder(spark, data_dir))


def route_fare_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return trips whose fare is an outlier for their route."""
    return amounts.route_fare_outliers(Layers.of_folder(spark, data_dir))


def column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute statistics for every business column per period."""
    return profiles.column_profile(Layers.of_folder(spark, data_dir))


def approx_measure_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distance, duration and amount percentiles before validation."""
    return profiles.approx_measure_percentiles(Layers.of_folder(spark, data_dir))


def monthly_code_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure month-over-month distribution drift in codes, zones and request sources."""
    return profiles.monthly_code_drift(Layers.of_folder(spark, data_dir))


def stratified_audit_sample(
    spark: SparkSession, data_dir: str, seed: int = 0
) -> DataFrame:
    """Randomly sample 25 staged rows per period and outcome."""
    return profiles.stratified_audit_sample(
        Layers.of_folder(spark, data_dir), seed=seed
    )


def load_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the row count and latest load time of each landed file."""
    return status.load_audit(Layers.of_folder(spark, data_dir))


def republished_file_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Diff each pending file against the landing table without loading it."""
    pending, files = waiting.filter_loadable_files(
        waiting.read_pending_tables(spark, data_dir)
    )
    return copies.republished_file_diff(
        read_table(spark, data_dir, "raw_trips"), pending, files
    )
