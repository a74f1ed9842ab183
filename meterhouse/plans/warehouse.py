"""Warehouse tables stored under a single root directory, and the views over them.

::

    <root>/raw/raw_trips          partitioned by _source_file
    <root>/raw/<catalog>          the five catalogs
    <root>/silver/stage_trips     partitioned by _source_period
    <root>/silver/silver_zones
    <root>/gold/fct_trips         partitioned by _source_period
    <root>/gold/dim_*             the six dimensions
    <root>/gold/daily_summary     optional, partitioned by _source_period
    <root>/audit/*                results of every build, partitioned by run_id
"""

from collections.abc import Collection, Mapping
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from meterhouse.plans import gold, incremental, silver
from meterhouse.plans.incremental import ALL_PERIODS, Periods, incremental_slice
from meterhouse.plans.layers import RELATIONS, Layers, Materialization
from meterhouse.schemas import CATALOG_COLUMNS, PERIOD
from meterhouse.session import run_concurrently
from meterhouse.settings import Settings
from meterhouse.sources.landing import landing_table
from meterhouse.sources.scratch import materialize
from meterhouse.sources.tables import PartitionedTable, Table


class Warehouse:
    """Stateless interface to the tables under ``root``."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self.tables: dict[str, Table | PartitionedTable] = {
            "raw_trips": landing_table(spark, f"{self.root}/raw/raw_trips")
        }
        for name in CATALOG_COLUMNS:
            self.tables[name] = Table(spark, f"{self.root}/raw/{name}")
        for name, relation in RELATIONS.items():
            path = f"{self.root}/{relation.layer}/{name}"
            if relation.storage is Materialization.TABLE:
                self.tables[name] = Table(spark, path)
            elif relation.storage is Materialization.BY_PERIOD:
                self.tables[name] = PartitionedTable(spark, path, PERIOD)
        self.tables["daily_summary"] = PartitionedTable(
            spark, f"{self.root}/gold/daily_summary", PERIOD
        )
        for name in ("check_results", "build_results", "period_figures"):
            self.tables[name] = PartitionedTable(
                spark, f"{self.root}/audit/{name}", "run_id"
            )

    @property
    def landing(self) -> PartitionedTable:
        """The landing table."""
        return self.tables["raw_trips"]

    def layers(self, settings: Settings = Settings()) -> Layers:
        """Return the relations as currently stored. Call again after a write.

        A relation with a period partially written by an interrupted job can't be read until a
        build repairs it.
        """
        return Layers(
            self.spark,
            lambda name: self.tables[name].read() if name in self.tables else None,
            settings,
        )

    def store_catalogs(self, catalogs: Mapping[str, DataFrame]) -> dict[str, DataFrame]:
        """Overwrite the catalogs and read them back. An input may read the table it replaces."""

        def write_catalog(name: str) -> DataFrame:
            df = catalogs[name]
            reads_from_target = any(f"/raw/{name}/" in path for path in df.inputFiles())
            return self.tables[name].replace_all(
                materialize(df) if reads_from_target else df
            )

        stored_dfs = run_concurrently(
            self.spark, [partial(write_catalog, name) for name in catalogs]
        )
        return dict(zip(catalogs, stored_dfs, strict=True))

    def store(self, name: str, inputs: Layers) -> DataFrame:
        """Refresh a materialized relation from its inputs and read it back."""
        if RELATIONS[name].storage is Materialization.TABLE:
            return self.tables[name].replace_all(inputs.derive(name))
        if name == "stage_trips":
            self.update_staged(inputs)
        else:
            self.update_fact()
        return self.tables[name].read()

    def update_staged(
        self, inputs: Layers, from_landing: bool = False, restage: Collection[str] = ()
    ) -> Periods:
        """Stage new or reloaded periods as one isolated batch and return those periods.

        Args:
            inputs: The catalogs, settings and raw trips.
            from_landing: Read raw trips from this warehouse's landing table instead, using its
                file versions to skip unchanged periods.
            restage: Additional periods to stage. If non-empty, deduplication considers all landed
                rows rather than just the batch.
        """
        table = self.tables["stage_trips"]
        file_versions = None
        if from_landing:
            file_versions = self.landing.editions()
            inputs = inputs.using(raw_trips=self.landing.read())
        bronze_df = inputs["bronze_trips"]
        periods = incremental.find_periods_to_refresh(table, bronze_df, file_versions)
        if periods is not ALL_PERIODS and restage:
            periods = sorted({*periods, *restage})
            batch = inputs.using(
                bronze_trips=silver.select_with_duplicate_candidates(bronze_df, periods)
            )
            staged_df = incremental_slice(batch.stage_for_write(), periods)
        else:
            batch = inputs.using(bronze_trips=incremental_slice(bronze_df, periods))
            staged_df = (
                batch.stage(find_hot_trips=False)
                if periods == []
                else batch.stage_for_write()
            )
        incremental.replace_periods(table, staged_df, periods)
        if file_versions is not None:
            table.note_source(incremental.versions_by_period(file_versions))
        return periods

    def update_fact(self) -> Periods:
        """Load periods staged since the fact table last processed them and return those periods."""
        return incremental.update_periods(
            self.tables["fct_trips"],
            self.tables["stage_trips"],
            lambda staged_df: gold.fct_trips(silver.valid_trips(staged_df)),
        )

    def update_trips(
        self, sources: Layers, full_refresh: bool = False, from_landing: bool = False
    ) -> None:
        """Update the staging table and then the fact table, skipping dimensions and checks."""
        if full_refresh:
            self.request_full_refresh()
        self.update_staged(sources, from_landing)
        self.update_fact()

    def request_full_refresh(self) -> None:
        """Mark every period-partitioned table for a full rebuild on its next update.

        Load times don't reflect rule changes, so the request is persisted with each table and
        survives an interrupted run.
        """
        for name in ("stage_trips", "fct_trips", "daily_summary"):
            self.tables[name].request_rebuild()

    def has(self, name: str) -> bool:
        """Return whether a table exists or, for a view, whether all of its inputs exist."""
        if name in self.tables:
            return self.tables[name].exists()
        return all(map(self.has, RELATIONS[name].inputs))

    def publish_views(self) -> None:
        """Register every available relation as a temporary view for ``spark.sql``."""
        layers = self.layers()
        for name in filter(self.has, {*self.tables, *RELATIONS}):
            layers[name].createOrReplaceTempView(name)
