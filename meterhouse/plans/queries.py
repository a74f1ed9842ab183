"""The warehouse relations, exposed as queries over a data directory.

Queries that write a table use their own temporary warehouse in scratch space, and return the table
as read back from storage.
"""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, lit

from meterhouse.operators.frames import summarize, union_all
from meterhouse.plans import catalog_changes, gold, silver, star, status
from meterhouse.plans.build import build, read_run_results
from meterhouse.plans.layers import Layers
from meterhouse.plans.warehouse import Warehouse
from meterhouse.schemas import CATALOG_COLUMNS, PERIOD
from meterhouse.session import run_concurrently
from meterhouse.settings import Limits, Settings
from meterhouse.sources import scratch
from meterhouse.sources.dataset import read_table


def create_temp_warehouse(spark: SparkSession) -> Warehouse:
    """Create an empty warehouse that lasts until the application ends."""
    return Warehouse(spark, scratch.create_temp_dir(spark, "warehouse"))


def _publish_and_read(layers: Layers, name: str) -> DataFrame:
    layers[name].createOrReplaceTempView(name)
    return layers.spark.table(name)


def bronze_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the landed rows unchanged, with the period parsed from the file name."""
    return Layers.of_folder(spark, data_dir)["bronze_trips"]


def standardize_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the landed rows with standard column names, exact types and normalized text."""
    return silver.standardize(bronze_trips(spark, data_dir))


def conform_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return standardized rows with trip ID, conformed codes, filled charges, flags and duration."""
    return Layers.of_folder(spark, data_dir).conformed_trips()


def mark_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return standardized rows with ``is_duplicate``, whether or not they fail another rule."""
    return silver.mark_copies(bronze_trips(spark, data_dir)).drop(*silver.TRIP_KEY)


def stage_trips(
    spark: SparkSession, data_dir: str, settings: Settings = Settings()
) -> DataFrame:
    """Build the staging table: every landed row and its rejection reason, partitioned by period."""
    layers = Layers.of_folder(spark, data_dir, settings)
    return create_temp_warehouse(spark).store("stage_trips", layers)


def valid_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the valid, deduplicated trips, registered as the temp view ``valid_trips``."""
    return _publish_and_read(Layers.of_folder(spark, data_dir), "valid_trips")


def rejected_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the quarantined rows, registered as the temp view ``rejected_trips``."""
    return _publish_and_read(Layers.of_folder(spark, data_dir), "rejected_trips")


def fct_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the trip fact table, partitioned by period."""
    staged = Layers.of_folder(spark, data_dir).stage(cluster_by=silver.MONTH_OF_PICKUP)
    fact_df = gold.fct_trips(silver.valid_trips(staged))
    return create_temp_warehouse(spark).tables["fct_trips"].replace_all(fact_df)


def dim_date(
    spark: SparkSession, data_dir: str, settings: Settings = Settings()
) -> DataFrame:
    """Build the date dimension table, including holidays."""
    return create_temp_warehouse(spark).store(
        "dim_date", Layers.of_folder(spark, data_dir, settings)
    )


def dim_location(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the location dimension table via the bronze view and the silver zones table."""
    warehouse = create_temp_warehouse(spark)
    layers = Layers.of_folder(spark, data_dir)
    layers = layers.using(bronze_zones=_publish_and_read(layers, "bronze_zones"))
    layers = layers.using(silver_zones=warehouse.store("silver_zones", layers))
    return warehouse.store("dim_location", layers)


def dim_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the vendor, rate code and payment type dimension tables and return their union."""
    warehouse = create_temp_warehouse(spark)
    layers = Layers.of_folder(spark, data_dir)
    names = ("dim_vendor", "dim_rate_code", "dim_payment_type")
    dimensions = run_concurrently(
        spark, [partial(warehouse.store, name, layers) for name in names]
    )
    return union_all(
        dimension.toDF("code_key", "code_name").selectExpr(
            f"'{name}' AS dimension", "*"
        )
        for name, dimension in zip(names, dimensions, strict=True)
    )


def star_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each trip to its dimension attributes across all nine dimension roles."""
    return star.star_join(Layers.of_folder(spark, data_dir))


def build_warehouse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build and validate all layers from the landed rows; return one status row per relation."""
    warehouse = create_temp_warehouse(spark)
    sources = Layers.of_folder(spark, data_dir)
    catalogs = {name: sources[name] for name in CATALOG_COLUMNS}
    report = build(warehouse, sources["raw_trips"], catalogs)
    return read_run_results(warehouse, "build_results", report.run_id)


def full_refresh(
    spark: SparkSession, data_dir: str, new_limits: Limits = Limits(180, 100)
) -> DataFrame:
    """Apply new limits to a warehouse and return the fact row counts per period after each step.

    The steps are an initial build with the default limits, an incremental update with the new ones
    (a no-op, because no load is newer), and a full refresh, which applies them to every period.
    """
    warehouse = create_temp_warehouse(spark)
    default_layers = Layers.of_folder(spark, data_dir)
    new_layers = Layers.of_folder(spark, data_dir, Settings(new_limits))
    steps = {
        "trips_first": (default_layers, False),
        "trips_after_update": (new_layers, False),
        "trips_after_refresh": (new_layers, True),
    }
    counts = []
    for step, (layers, is_full_refresh) in steps.items():
        warehouse.update_trips(layers, is_full_refresh)
        trip_counts = summarize(
            warehouse.tables["fct_trips"].read(), [PERIOD], n="count(*)"
        )
        counts.append(
            scratch.materialize(trip_counts.selectExpr("*", f"'{step}' AS counted"))
        )
    staged = warehouse.tables["stage_trips"].read()
    counts.append(
        summarize(staged, [PERIOD, "rejection_reason AS counted"], n="count(*)")
    )
    pivot_columns = {
        **{step: step for step in steps},
        "over_duration": "duration_over_limit",
        "over_distance": "distance_over_limit",
    }
    return summarize(
        union_all(counts),
        [PERIOD],
        **{
            column: f"sum(if(counted = '{metric}', n, 0))"
            for column, metric in pivot_columns.items()
        },
    )


def _proposed_catalogs(
    layers: Layers, edits: DataFrame, proposal_id: int
) -> dict[str, DataFrame]:
    catalogs = {name: layers[name] for name in CATALOG_COLUMNS}
    return catalog_changes.apply_edits(
        catalogs, edits.filter(col("proposal_id") == proposal_id)
    )


def catalog_change_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize by period the staged rows that each proposal in ``catalog_edits`` would change."""
    layers = Layers.of_folder(spark, data_dir)
    edits = read_table(spark, data_dir, "catalog_edits")
    ids = [
        row.proposal_id
        for row in edits.select("proposal_id").dropna().distinct().collect()
    ]
    proposals = {
        proposal_id: _proposed_catalogs(layers, edits, proposal_id)
        for proposal_id in ids
    }
    return catalog_changes.catalog_change_impact(layers, proposals)


def elt_catalog_update(
    spark: SparkSession, data_dir: str, proposal_id: int = 1
) -> DataFrame:
    """Build a warehouse, apply a proposal from ``catalog_edits``, and summarize each period."""
    warehouse = create_temp_warehouse(spark)
    layers = Layers.of_folder(spark, data_dir)
    initial_build_tasks = [
        partial(warehouse.landing.append, layers["raw_trips"]),
        partial(
            warehouse.store_catalogs, {name: layers[name] for name in CATALOG_COLUMNS}
        ),
        partial(warehouse.update_trips, layers),
    ]
    run_concurrently(spark, initial_build_tasks)
    catalogs = _proposed_catalogs(
        layers, read_table(spark, data_dir, "catalog_edits"), proposal_id
    )
    changed_periods = catalog_changes.update_catalogs(warehouse, catalogs).altered
    is_changed = coalesce(PERIOD, lit("")).isin(
        [period or "" for period in changed_periods]
    )
    summary = (
        status.summarize_layers_by_period(warehouse.layers())
        .filter("landed_rows > 0")
        .drop("landed_rows")
    )
    return summary.select(PERIOD, is_changed.alias("changed"), *summary.columns[1:])
