"""Report charges as cancelled when their reversals arrive."""

from pyspark.sql import DataFrame, SparkSession

from meterhouse.audits.amounts import REVERSAL_KEY, charges_and_reversals
from meterhouse.operators.frames import summarize, union_all
from meterhouse.operators.lookups import semi_join
from meterhouse.plans import bronze, silver
from meterhouse.streaming.job import (
    PICKUP_PARTITION_COLUMNS,
    PickupPartitionedTable,
    StreamJob,
    held,
)


class ReversalMatcher(StreamJob):
    """Appends a charge to the ``matches`` table once both it and a reversal have been ingested.

    They can arrive in either order and any time apart, so both are retained in the ``seen`` table.
    Each match is reported once, regardless of later duplicates. A batch re-aggregates only the rows
    that share its keys.
    """

    def __init__(self, spark: SparkSession, folder: str, by_day: bool = True):
        super().__init__(spark, folder)
        self.seen = PickupPartitionedTable(spark, f"{folder}/seen", by_day)
        self.matches = PickupPartitionedTable(spark, f"{folder}/matches", by_day)

    def prepare(self, stream: DataFrame) -> DataFrame:
        transactions_df = charges_and_reversals(
            silver.standardize(bronze.bronze_trips(stream))
        )
        return self.seen.with_place(transactions_df)

    def apply(self, batch: DataFrame, batch_id: int) -> None:
        with held(batch) as incoming_df:
            self._match(incoming_df)

    def _match(self, incoming_df: DataFrame) -> None:
        key_columns = [*REVERSAL_KEY, *PICKUP_PARTITION_COLUMNS]
        days = self.seen.days_of(incoming_df)
        # A replay appends duplicate rows, which is safe because matching only checks existence.
        self.seen.add(incoming_df)
        self.matches.create(incoming_df.select(key_columns).schema)
        history_dfs = [
            self.seen.read_days(days),
            self.matches.read_days(days).selectExpr(
                "*", "boolean(NULL) AS is_reversal"
            ),
        ]
        status_df = summarize(
            semi_join(union_all(history_dfs), incoming_df, REVERSAL_KEY),
            key_columns,
            is_matched="bool_or(is_reversal) AND bool_or(NOT is_reversal)",
            is_reported="bool_or(is_reversal IS NULL)",
        )
        self.matches.add(
            status_df.filter("is_matched AND NOT is_reported").select(key_columns)
        )

    def read(self) -> DataFrame:
        """Return the cancelled charges."""
        return self.matches.read().select(*REVERSAL_KEY)
