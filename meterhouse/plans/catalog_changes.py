"""Analyze the impact of catalog changes on staged trips, and apply the changes.

Staged rows depend only on which codes a catalog contains, not on their names. Deduplication
ranking is unaffected too, because a trip's ID is computed before its codes are conformed.
"""

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr

from meterhouse.operators.frames import summarize, union_all
from meterhouse.plans import silver
from meterhouse.plans.build import BuildReport, build
from meterhouse.plans.layers import STAGING_CATALOGS, Layers
from meterhouse.plans.silver import CODES, Catalogs
from meterhouse.plans.warehouse import Warehouse
from meterhouse.schemas import CATALOG_COLUMNS, PERIOD, catalog_key
from meterhouse.settings import Settings

_ENDS = ("pickup", "dropoff")
_ZONE_COLUMNS = (
    *(f"{end}_location_id" for end in _ENDS),
    *(f"is_known_{end}_location" for end in _ENDS),
)


def apply_edits(catalogs: Catalogs, edits_df: DataFrame) -> dict[str, DataFrame]:
    """Return the catalogs with upserts and deletes applied.

    Each edit has an ``edit_id``, a ``catalog``, a ``code`` and an ``action``: ``put`` upserts the
    code with ``new_name``, and ``drop`` deletes it. Only the edit with the highest ID is applied
    for each code. Edits with a null code or an unsupported action or catalog are ignored.
    """
    valid_edits_df = edits_df.filter("code IS NOT NULL AND action IN ('put', 'drop')")
    latest_edit_expr = "max(struct(edit_id, action, new_name))"
    updated_catalogs = dict(catalogs)
    for catalog in STAGING_CATALOGS:
        key = catalog_key(catalog)
        (name_col,) = (
            column for column in CATALOG_COLUMNS[catalog] if column.endswith("_name")
        )
        catalog_edits_df = valid_edits_df.filter(col("catalog") == catalog)
        latest_edits_df = summarize(
            catalog_edits_df, [f"code AS {key}"], edit=latest_edit_expr
        )
        updated_catalogs[catalog] = (
            catalogs[catalog]
            .join(latest_edits_df, key, "full")
            .filter("NOT edit.action <=> 'drop'")
            .withColumn(name_col, expr(f"if(edit IS NULL, {name_col}, edit.new_name)"))
            .drop("edit")
        )
    return updated_catalogs


def _find_changed_codes(
    catalogs: Catalogs, proposals: Mapping[int, Catalogs]
) -> DataFrame:
    """Return one row listing each ``proposal_id`` with its added or removed codes per catalog."""
    ids = f"cast(array({', '.join(f'{proposal_id}L' for proposal_id in proposals)}) AS array<bigint>)"

    def select_codes(
        dfs: Catalogs, proposal_id_expr: str, is_new: bool
    ) -> list[DataFrame]:
        labels = f"{proposal_id_expr} AS proposal_id", f"{is_new} AS is_new"
        return [
            dfs[name].selectExpr(
                *labels, f"'{name}' AS catalog", f"{catalog_key(name)} AS code"
            )
            for name in STAGING_CATALOGS
        ]

    code_dfs = select_codes(catalogs, f"explode({ids})", False)
    for proposal_id, proposed_catalogs in proposals.items():
        code_dfs += select_codes(proposed_catalogs, f"{proposal_id}L", True)
    keys = ["proposal_id", "catalog", "code"]
    diff_df = summarize(
        union_all(code_dfs), keys, is_switched="min(is_new) = max(is_new)"
    )
    code_arrays = ", ".join(
        f"filter(switches, s -> s.proposal_id = id AND s.catalog = '{name}').code AS {name}"
        for name in STAGING_CATALOGS
    )
    return summarize(
        diff_df.filter("is_switched"),
        [],
        switches=f"collect_list(struct({', '.join(keys)}))",
    ).selectExpr(f"transform({ids}, id -> struct(id AS proposal_id, {code_arrays}))")


def catalog_change_impact(
    layers: Layers, proposals: Mapping[int, Catalogs]
) -> DataFrame:
    """Count the staged rows that each proposed set of catalogs would change, per period.

    ``newly_valid`` and ``newly_rejected`` count rows whose validation result would also change.
    Trips are staged once for all proposals and aggregated to counts per combination of codes.
    No stored data is modified.
    """
    settings = layers.settings
    catalogs = layers.staging_catalogs()
    flagged_df = silver.mark_copies(layers["bronze_trips"], settings.rank_within)
    raw_codes = {f"sent_{code}": col(code) for code, _, _ in CODES}
    rules = silver.build_validation_rules(settings.limits) | {
        "duplicate": "is_duplicate"
    }
    del rules["unknown_location"]
    staged_df = silver.with_rejection_reason(
        silver.conform(flagged_df.withColumns(raw_codes), catalogs), rules
    )
    keys = [
        PERIOD,
        *raw_codes,
        *_ZONE_COLUMNS,
        "rejection_reason IS NULL AS is_otherwise_valid",
    ]
    counts_df = summarize(staged_df, keys, n="count(*)").withColumn(
        "proposals", _find_changed_codes(catalogs, proposals).scalar()
    )

    def is_changed(column: str, catalog: str) -> str:
        return f"(array_contains({catalog}, {column}) IS TRUE)"

    zone_changed = {
        end: is_changed(f"{end}_location_id", "zone_lookup") for end in _ENDS
    }
    code_changed = [
        is_changed(f"nullif(sent_{code}, {unknown})", catalog)
        for code, catalog, unknown in CODES
    ]
    was_known = " AND ".join(f"is_known_{end}_location" for end in _ENDS)
    is_known = " AND ".join(
        f"is_known_{end}_location != {zone_changed[end]}" for end in _ENDS
    )
    impact_df = summarize(
        counts_df.selectExpr("*", "inline(proposals)"),
        ["proposal_id", PERIOD],
        altered_rows=f"sum(if({' OR '.join([*zone_changed.values(), *code_changed])}, n, 0))",
        newly_valid=f"sum(if(is_otherwise_valid AND {is_known} AND NOT ({was_known}), n, 0))",
        newly_rejected=f"sum(if(is_otherwise_valid AND {was_known} AND NOT ({is_known}), n, 0))",
    )
    return impact_df.selectExpr("*", "altered_rows > 0 AS needs_rebuild")


def find_affected_periods(layers: Layers, catalogs: Catalogs) -> set[str | None]:
    """Return the landed periods whose stored rows would change if restaged with these catalogs.

    Adding or removing a code used in a period changes that code's row count, so comparing counts
    is exact, regardless of which catalogs the rows were staged with. Only unknown zones need to be
    grouped by ID, which keeps the cardinality low however many routes there are.
    """
    columns = [PERIOD, *(code for code, _, _ in CODES)]
    for end in _ENDS:
        is_known = f"is_known_{end}_location"
        columns += [
            is_known,
            f"if({is_known}, NULL, {end}_location_id) AS unknown_{end}_zone",
        ]
    new_df = (
        layers.using(**catalogs).conformed_trips().selectExpr(*columns, "1 AS side")
    )
    old_df = layers["stage_trips"].selectExpr(*columns, "-1 AS side")
    keys = new_df.columns[:-1]
    diff_df = summarize(
        new_df.union(old_df), keys, surplus="sum(side)", is_landed="any(side = 1)"
    )
    periods_df = summarize(
        diff_df, [PERIOD], is_altered="any(surplus != 0) AND any(is_landed)"
    )
    return {row[PERIOD] for row in periods_df.filter("is_altered").collect()}


@dataclass(frozen=True)
class CatalogUpdateReport:
    """Periods affected by a catalog update, and the resulting build report."""

    altered: set[str | None]
    build: BuildReport


def update_catalogs(
    warehouse: Warehouse, catalogs: Catalogs, settings: Settings = Settings()
) -> CatalogUpdateReport:
    """Run a build with five new catalogs, restaging only the affected periods.

    Affected periods match the result of a full refresh, and the others are untouched. As in any
    build, a catalog that fails its checks isn't stored and its downstream relations are skipped.
    Rerunning, even after an interruption, performs only the remaining work.
    """
    staging_table = warehouse.tables["stage_trips"]
    affected = set()
    if staging_table.exists():
        stored_layers = warehouse.layers(settings).using(
            stage_trips=staging_table.read_as_is()
        )
        affected = find_affected_periods(stored_layers, catalogs)
    return CatalogUpdateReport(
        affected, build(warehouse, None, catalogs, settings, restage=affected - {None})
    )
