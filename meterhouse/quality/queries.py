"""Query entry points that run data quality checks against a data directory."""

from pyspark.sql import DataFrame, SparkSession

from meterhouse.plans.build import run_audit, read_run_results
from meterhouse.plans.layers import Layers
from meterhouse.plans.queries import create_temp_warehouse
from meterhouse.quality import incoming
from meterhouse.quality.checks import results_to_df, run_checks
from meterhouse.quality.suite import LAYER_CHECKS
from meterhouse.sources.scratch import materialize


def _materialize_staged_layers(spark: SparkSession, data_dir: str) -> Layers:
    """Return layers with ``stage_trips`` materialized, since a check suite reads it repeatedly."""
    layers = Layers.of_folder(spark, data_dir)
    return layers.using(stage_trips=materialize(layers["stage_trips"]))


def check_bronze_layer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the 17 checks on the raw rows, the bronze relations and the catalogs."""
    layers = Layers.of_folder(spark, data_dir)
    return results_to_df(spark, run_checks(layers, LAYER_CHECKS["bronze"]))


def check_silver_layer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the 30 silver checks with and without quarantine."""
    return incoming.quarantine_effect(
        _materialize_staged_layers(spark, data_dir), LAYER_CHECKS["silver"]
    )


def check_gold_layer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the 42 gold checks with and without quarantine."""
    return incoming.quarantine_effect(
        _materialize_staged_layers(spark, data_dir), LAYER_CHECKS["gold"]
    )


def run_all_checks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run all 91 checks and return the stored results."""
    warehouse = create_temp_warehouse(spark)
    report = run_audit(warehouse, _materialize_staged_layers(spark, data_dir))
    return read_run_results(warehouse, "check_results", report.run_id)


def check_not_null(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return incoming rows with nulls in columns that the silver and gold layers require."""
    return incoming.find_missing_values(Layers.of_folder(spark, data_dir))


def check_unique(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return duplicate natural keys in the incoming trips."""
    return incoming.find_duplicate_natural_keys(Layers.of_folder(spark, data_dir))


def check_relationships(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return incoming codes and dates with no match in their catalog or the calendar."""
    return incoming.find_orphan_values(Layers.of_folder(spark, data_dir))


def check_accepted_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return flags and rejection reasons that are not among the accepted values."""
    return incoming.find_invalid_flags_and_reasons(Layers.of_folder(spark, data_dir))


def check_expressions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return staged rows that violate a row-level condition of the silver or gold layer."""
    return incoming.find_condition_violations(Layers.of_folder(spark, data_dir))
