"""The thirteen warehouse relations and their dependencies."""

from collections.abc import Callable
from dataclasses import dataclass
from enum import Enum
from functools import cache

from pyspark.sql import DataFrame, SparkSession

from meterhouse.functions.keys import split_surrogate_key
from meterhouse.operators.frames import to_select_exprs
from meterhouse.plans import bronze, gold, silver
from meterhouse.settings import Limits, Settings
from meterhouse.sources.dataset import SOURCE_COLUMNS, read_table
from meterhouse.sources.scratch import materialize


class Materialization(Enum):
    """How a relation is materialized in the warehouse."""

    VIEW = "view"
    TABLE = "table"
    BY_PERIOD = "table replaced period by period"


@dataclass(frozen=True)
class Relation:
    """A relation's layer, materialization and upstream dependencies."""

    layer: str
    storage: Materialization
    inputs: tuple[str, ...]


SOURCES = tuple(SOURCE_COLUMNS)
STAGING_CATALOGS = ("zone_lookup", "meter_vendors", "rate_codes", "payment_types")
TRIP_RELATIONS = (
    *("raw_trips", "bronze_trips"),
    *("stage_trips", "valid_trips", "rejected_trips"),
    "fct_trips",
)

# In topological order: each relation comes after its inputs.
RELATIONS = {
    "bronze_trips": Relation("bronze", Materialization.VIEW, ("raw_trips",)),
    "bronze_zones": Relation("bronze", Materialization.VIEW, ("zone_lookup",)),
    "stage_trips": Relation(
        "silver", Materialization.BY_PERIOD, ("bronze_trips", *STAGING_CATALOGS)
    ),
    "silver_zones": Relation("silver", Materialization.TABLE, ("bronze_zones",)),
    "valid_trips": Relation("silver", Materialization.VIEW, ("stage_trips",)),
    "rejected_trips": Relation("silver", Materialization.VIEW, ("stage_trips",)),
    "fct_trips": Relation("gold", Materialization.BY_PERIOD, ("valid_trips",)),
    "dim_date": Relation("gold", Materialization.TABLE, ("holidays",)),
    "dim_time": Relation("gold", Materialization.TABLE, ()),
    "dim_location": Relation("gold", Materialization.TABLE, ("silver_zones",)),
    "dim_vendor": Relation("gold", Materialization.TABLE, ("meter_vendors",)),
    "dim_rate_code": Relation("gold", Materialization.TABLE, ("rate_codes",)),
    "dim_payment_type": Relation("gold", Materialization.TABLE, ("payment_types",)),
}


class Layers:
    """Resolves sources and relations by name, such as ``layers["fct_trips"]``.

    A relation that ``loader`` doesn't provide is derived from its inputs on first access, so the
    same report can run on a stored warehouse or directly on landed rows without storing anything.
    """

    def __init__(
        self,
        spark: SparkSession,
        loader: Callable[[str], DataFrame | None],
        settings: Settings = Settings(),
    ):
        self.spark = spark
        self.settings = settings
        self._given = cache(loader)
        self._frames: dict[str, DataFrame] = {}

    @classmethod
    def of_folder(
        cls, spark: SparkSession, data_dir: str, settings: Settings = Settings()
    ) -> "Layers":
        """Create layers from a data directory containing ``raw_trips`` and the catalogs."""

        def read_source(name: str) -> DataFrame | None:
            return read_table(spark, data_dir, name) if name in SOURCES else None

        return cls(spark, read_source, settings)

    def using(self, **overrides: DataFrame) -> "Layers":
        """Return new layers with the named DataFrames overridden, including as upstream inputs."""
        return Layers(
            self.spark,
            lambda name: overrides[name] if name in overrides else self._given(name),
            self.settings,
        )

    def __getitem__(self, name: str) -> DataFrame:
        if name not in self._frames:
            df = self._given(name)
            self._frames[name] = self.derive(name) if df is None else df
        return self._frames[name]

    def derive(self, name: str) -> DataFrame:
        """Compute a relation from its inputs, even if it is already materialized."""
        settings = self.settings
        match name:
            case "bronze_trips":
                return bronze.bronze_trips(self["raw_trips"])
            case "bronze_zones":
                return bronze.bronze_zones(self["zone_lookup"])
            case "silver_zones":
                return silver.silver_zones(self["bronze_zones"])
            case "stage_trips":
                return self.stage()
            case "valid_trips" if self._given("stage_trips") is None:
                return silver.valid_trips(
                    silver.stage_deduplicated(*self._staging_inputs())
                )
            case "valid_trips":
                return silver.valid_trips(self["stage_trips"])
            case "rejected_trips":
                return silver.rejected_trips(self["stage_trips"])
            case "fct_trips":
                return gold.fct_trips(self["valid_trips"])
            case "dim_date":
                return gold.dim_date(
                    self["holidays"], settings.first_day, settings.last_day
                )
            case "dim_time":
                return gold.dim_time(self.spark)
            case "dim_location":
                return gold.dim_location(self["silver_zones"])
            case "dim_vendor" | "dim_rate_code" | "dim_payment_type":
                return gold.build_code_dimension(self[RELATIONS[name].inputs[0]])
        raise KeyError(f"{name} is neither given nor a relation of the warehouse")

    def staging_catalogs(self) -> silver.Catalogs:
        """Return the catalogs (lookup tables) used to conform trips."""
        return {name: self[name] for name in STAGING_CATALOGS}

    def conformed_trips(self) -> DataFrame:
        """Return all landed rows, conformed but not yet validated. Requires no shuffle."""
        keyed = silver.with_trip_key(self["bronze_trips"])
        return silver.conform(keyed, self.staging_catalogs())

    def stage(
        self, cluster_by: str | None = None, find_hot_trips: bool = True
    ) -> DataFrame:
        """Return the staged rows. See `silver.stage` for the options."""
        return silver.stage(*self._staging_inputs(), cluster_by, find_hot_trips)

    def stage_for_write(self) -> DataFrame:
        """Return the staged rows, distributed for a write partitioned by period."""
        return silver.stage_for_write(*self._staging_inputs())

    def staged_with_key(self) -> DataFrame:
        """Return stored or derived staged rows with the key columns of `silver.stage_with_key`."""
        if (stored := self._given("stage_trips")) is None:
            return silver.stage_with_key(*self._staging_inputs())
        return stored.selectExpr(
            "*",
            *to_select_exprs(
                dict(zip(silver.RANKED_BY, split_surrogate_key("trip_id")))
            ),
        )

    def reusable(self, fact_df: DataFrame) -> DataFrame:
        """Prepare a DataFrame derived from the fact table to be read multiple times.

        A stored fact table is simply read again. Otherwise the rows are materialized in scratch
        space, so that the trips are cleaned and deduplicated only once.
        """
        return materialize(fact_df) if self._given("fct_trips") is None else fact_df

    def _staging_inputs(
        self,
    ) -> tuple[DataFrame, silver.Catalogs, Limits, tuple[str, ...]]:
        settings = self.settings
        return (
            self["bronze_trips"],
            self.staging_catalogs(),
            settings.limits,
            settings.rank_within,
        )
