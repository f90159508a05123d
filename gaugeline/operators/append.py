"""Append-only inserts. A *unit* is one delivery's rows for one series, and is inserted or rejected atomically."""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gaugeline.operators.components import connected_components, build_star_edges
from gaugeline.operators.frames import map_rows, union_all
from gaugeline.operators.joins import lookup_join
from gaugeline.operators.merge import Changes, with_store_match
from gaugeline.schemas import MEASUREMENT_COLUMNS, OBSERVATION_COLUMNS, SERIES_KEY
from gaugeline.workspace import materialize

UNIT_KEY = [*SERIES_KEY, "delivery_id"]
_SLOT_KEY = [*SERIES_KEY, "slot"]

# A series with more conflicting claims than this is treated as skewed and is not resolved in a single task.
CLAIMS_PER_TASK = 1_000_000


@dataclass(frozen=True)
class AppendResult:
    """The `changes` of an append, and all `units` with their `unit_rows` and `status`."""

    changes: Changes
    units: DataFrame


def _find_conflicting_claims(df: DataFrame) -> DataFrame:
    """Return (series, delivery_id, slot, last_claimant) for the timestamps (slots) claimed by multiple units.

    Timestamps claimed by the same set of units count as one conflict and only the earliest is kept, so two long
    overlapping deliveries produce just two rows. A set of units is identified by its size and a 128-bit checksum.
    """
    claims = df.selectExpr(*UNIT_KEY, "unix_micros(obs_time) AS slot")
    conflicts = (
        claims.groupBy(*_SLOT_KEY)
        .agg(
            F.count("*").alias("claimants"),
            F.max("delivery_id").alias("last_claimant"),
            F.expr("bit_xor(xxhash64(delivery_id, 1)) AS low_checksum"),
            F.expr("bit_xor(xxhash64(2, delivery_id)) AS high_checksum"),
        )
        .filter("claimants > 1")
        .groupBy(
            *SERIES_KEY, "claimants", "last_claimant", "low_checksum", "high_checksum"
        )
        .agg(F.min("slot").alias("slot"))
    )
    return materialize(
        claims.join(
            materialize(conflicts.select(*_SLOT_KEY, "last_claimant")), _SLOT_KEY
        )
    )


def _resolve_earliest_claims(claims: DataFrame) -> DataFrame:
    """Return the units that can be resolved without a sequential scan, with an `is_beaten` flag.

    A unit that is the earliest in all its slots is accepted, and the units that conflict with it are rejected.
    """
    earliest = claims.groupBy(*_SLOT_KEY).agg(
        F.min("delivery_id").alias("first_claimant")
    )
    units = (
        lookup_join(claims, earliest, _SLOT_KEY)
        .groupBy(*UNIT_KEY)
        .agg(F.min("first_claimant").alias("first_claimant"))
    )
    accepted = lookup_join(
        claims, units.filter("delivery_id = first_claimant"), UNIT_KEY
    ).drop("delivery_id")
    resolved = lookup_join(claims, accepted, _SLOT_KEY).selectExpr(
        *UNIT_KEY, "delivery_id != first_claimant AS is_beaten"
    )
    return materialize(resolved.distinct())


def with_conflict_groups(claims: DataFrame) -> DataFrame:
    """Add a `group_id` shared by units that conflict directly or transitively. Groups are independent."""
    claims = claims.withColumn("node", F.xxhash64(*UNIT_KEY))
    groups = connected_components(
        build_star_edges(claims, _SLOT_KEY, "node")
    ).selectExpr("node", "component AS group_id")
    return claims.join(groups, "node").drop("node")


def _resolve_conflicts_in_order(units):
    """Yield the units that claim an already occupied slot. The input must be sorted by group and delivery.

    A slot is evicted after its last claimant, so a long chain of overlaps uses no more memory than a short one.
    """
    current_group, occupied_slots = None, set()
    for *series, group_id, delivery_id, slots, expiring_slots in units:
        if current_group != (series, group_id):
            current_group = (series, group_id)
            occupied_slots = set()
        if occupied_slots.isdisjoint(slots):
            occupied_slots.update(slots)
        else:
            yield *series, delivery_id
        occupied_slots.difference_update(expiring_slots)


def _find_losing_units(df: DataFrame) -> DataFrame:
    """Return the units that share a timestamp with an earlier accepted unit.

    Each outcome can depend on the previous one, e.g. when every delivery overlaps its predecessor, so a single join
    is not enough. Non-skewed series are processed in parallel, each in delivery order. Skewed series are first
    reduced with joins for as long as each pass halves the claims. The remainder is split into independent groups,
    which are also processed in parallel.
    """
    claims = _find_conflicting_claims(df)
    skewed_series = materialize(
        claims.groupBy(*SERIES_KEY).count().filter(f"count > {CLAIMS_PER_TASK}")
    )
    grouped = claims.join(skewed_series, SERIES_KEY, "left_anti").withColumn(
        "group_id", F.lit(0)
    )
    rejected_dfs = []
    if pending_count := skewed_series.agg(F.sum("count")).first()[0]:
        skewed_claims = claims.join(skewed_series, SERIES_KEY, "left_semi")
        previous_count = 2 * pending_count
        while CLAIMS_PER_TASK < pending_count <= previous_count // 2:
            resolved = _resolve_earliest_claims(skewed_claims)
            rejected_dfs.append(resolved.filter("is_beaten").select(*UNIT_KEY))
            skewed_claims = materialize(
                skewed_claims.join(resolved, UNIT_KEY, "left_anti")
            )
            previous_count = pending_count
            pending_count = skewed_claims.count()
        grouped = grouped.unionByName(with_conflict_groups(skewed_claims))
    group_key = [*SERIES_KEY, "group_id"]
    units = grouped.groupBy(*group_key, "delivery_id").agg(
        F.expr("collect_list(slot) AS slots"),
        F.expr("collect_list(IF(delivery_id = last_claimant, slot, NULL)) AS closing"),
    )
    sorted_units = units.repartition(*group_key).sortWithinPartitions(
        *group_key, "delivery_id"
    )
    return union_all(
        [
            *rejected_dfs,
            map_rows(
                sorted_units,
                _resolve_conflicts_in_order,
                ", ".join(f"{name} bigint" for name in UNIT_KEY),
            ),
        ]
    )


def plan_append(incoming: DataFrame, stored: DataFrame) -> AppendResult:
    """Determine which units to insert, in delivery order. `incoming` holds clean rows with resolved keys.

    `status` is `repeats_itself`, `hits_store`, `hits_earlier` or `appended`. A rejected unit inserts nothing,
    so it never blocks another unit.
    """
    deduplicated = materialize(
        incoming.groupBy(*UNIT_KEY, "obs_time").agg(
            F.count_distinct("row_no").alias("versions"),
            *(F.max(name).alias(name) for name in MEASUREMENT_COLUMNS),
        )
    )
    rejection_reason = F.expr(
        """
        CASE WHEN max(versions) > 1 THEN 'repeats_itself'
             WHEN bool_or(store_match != 'absent') THEN 'hits_store' END AS own_fault"""
    )
    validated = materialize(
        with_store_match(deduplicated, stored)
        .groupBy(*UNIT_KEY)
        .agg(F.sum("versions").alias("unit_rows"), rejection_reason)
    )
    rejected = _find_losing_units(
        deduplicated.join(validated.filter("own_fault IS NULL"), UNIT_KEY, "left_semi")
    )
    units = materialize(
        validated.join(
            rejected.withColumn("defeat", F.lit("hits_earlier")), UNIT_KEY, "left"
        ).selectExpr(
            "delivery_id",
            *SERIES_KEY,
            "unit_rows",
            "coalesce(own_fault, defeat, 'appended') AS status",
        )
    )
    appended = deduplicated.join(
        units.filter("status = 'appended'"), UNIT_KEY, "left_semi"
    )
    return AppendResult(
        Changes(rows=appended.select(*OBSERVATION_COLUMNS), overwrites=False), units
    )
