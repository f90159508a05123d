"""A copy-on-write store of Parquet tables.

The observations table is partitioned, and a job rewrites only the partitions it changes. Each job writes its
partitions and other tables to its own folder, then commits a manifest (`pointer`) with their current locations.
Readers resolve paths through the manifest, so a job's writes become visible atomically.

    <store>/<table>.parquet                                              initial tables, before the first job
    <store>/revisions/job-<random>/<table>.parquet                       a table written by a job
    <store>/revisions/job-<random>/observations-<n>/partition=<number>   a partition written by a job
    <store>/revisions/manifests/<latest version>.json                    the current manifest

Concurrency control is optimistic: a job fails if another job has committed since it read its snapshot.
"""

import logging
import time
from collections import deque
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from copy import deepcopy
from dataclasses import asdict, dataclass, replace
from datetime import timedelta
from functools import partial
from itertools import count

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from gaugeline.filesystem import UniqueFolder, list_child_names
from gaugeline.functions.times import MICROS_PER_DAY
from gaugeline.operators.constraints import require_no_nulls
from gaugeline.operators.frames import empty_table, union_all
from gaugeline.operators.merge import Changes, apply_changes_range_partitioned
from gaugeline.operators.sites import get_max_key
from gaugeline.operators.sizes import estimated_bytes, coalesce_if_small
from gaugeline.schemas import (
    OBSERVATION_COLUMNS,
    OBSERVATION_KEY,
    SCOPE_KEY,
    STORE_SCHEMAS,
)
from gaugeline.sources.manifests import Manifests
from gaugeline.sources.store import Revision, Snapshot, Store
from gaugeline.sources.tables import (
    read_with_schema,
    table_path,
    table_writer,
    write_table,
)
from gaugeline.workspace import materialize, run_concurrently, scratch_scope

PARTITION_BYTES = 128 << 20

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class Layout:
    """A scheme that partitions observations by time period and by hash bucket of (site, type)."""

    buckets: int
    period_days: int

    @classmethod
    def for_size(cls, table_bytes: int) -> "Layout":
        """Target about `PARTITION_BYTES` per partition of a multi-year table: yearly periods, or monthly if large."""
        num_partitions = table_bytes // PARTITION_BYTES
        return (
            cls(1 + num_partitions // 8, 366)
            if num_partitions < 512
            else cls(num_partitions // 64, 32)
        )

    def bucket(self) -> Column:
        return F.expr(
            f"pmod(xxhash64(bigint(site_pk), bigint(type_pk)), {self.buckets})"
        )

    def partition(self) -> Column:
        period = F.expr(
            f"unix_micros(obs_time) div {self.period_days * MICROS_PER_DAY}"
        )
        return period * self.buckets + self.bucket()


class ParquetStore(Store):
    """A Parquet store at `path`. Revisions can be stored elsewhere to keep `path` read-only.

    The first job that modifies the observations partitions them using `layout`, or by table size if none is given.
    Data both written and superseded by this instance is deleted after `keep_replaced`, so active readers can finish.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        revisions_path: str | None = None,
        layout: Layout | None = None,
        keep_replaced: timedelta = timedelta(hours=6),
    ):
        self.spark = spark
        self.path = path
        self.revisions_path = revisions_path or f"{path}/revisions"
        self.layout = layout
        self.keep_replaced = keep_replaced
        self._pointers = Manifests(spark, self.revisions_path)
        self._own: dict[str, UniqueFolder] = {}
        self._replaced: deque[tuple[float, Callable[[], None]]] = deque()

    @classmethod
    def create(
        cls, spark: SparkSession, path: str, **tables: DataFrame
    ) -> "ParquetStore":
        """Create a store from the given tables, which must not contain nulls. Omitted tables start empty."""
        if unknown := tables.keys() - STORE_SCHEMAS.keys():
            raise ValueError(f"A store has no tables named {sorted(unknown)}.")
        empty = {
            name: empty_table(spark, schema) for name, schema in STORE_SCHEMAS.items()
        }
        conformed = {
            name: table.select(*empty[name].columns).to(empty[name].schema)
            for name, table in tables.items()
        }
        require_no_nulls(conformed)
        writes = (
            partial(write_table, table, table_path(path, name))
            for name, table in (empty | conformed).items()
        )
        run_concurrently(spark, *writes)
        return cls(spark, path)

    def snapshot(self) -> "ParquetSnapshot":
        version = self._pointers.count()
        manifest = (
            self._pointers.read(version)
            if version
            else {"tables": {}, "partitions": {}}
        )
        return ParquetSnapshot(self, version, manifest)

    @contextmanager
    def revise(self) -> Iterator[Revision]:
        revision = ParquetRevision(self)
        try:
            with scratch_scope(self.spark):
                yield revision
        except Exception:
            revision.folder.discard()
            raise
        self._pointers.publish(
            revision.after.number, revision.after.pointer, revision.folder
        )
        log.info(
            "Published revision %d of %s from %s",
            revision.after.number,
            self.path,
            revision.folder.name,
        )
        self._note_replaced(revision)
        self.clear_replaced(self.keep_replaced)

    def _note_replaced(self, revision: "ParquetRevision") -> None:
        self._own[revision.folder.name] = revision.folder
        now = time.monotonic()
        for location in (
            revision.before.folders_in_use() - revision.after.folders_in_use()
        ):
            job, _, subpath = location.partition("/")
            if job in self._own:
                self._replaced.append((now, partial(self._own[job].discard, subpath)))
        for job in self._own.keys() - {
            location.partition("/")[0] for location in revision.after.folders_in_use()
        }:
            self._replaced.append((now, self._own.pop(job).discard))

    def clear_replaced(self, older_than: timedelta = timedelta(0)) -> None:
        """Delete tables and partitions that this instance wrote and then superseded at least `older_than` ago."""
        while (
            self._replaced
            and time.monotonic() - self._replaced[0][0] >= older_than.total_seconds()
        ):
            self._replaced.popleft()[1]()


class ParquetSnapshot(Snapshot):
    """The tables as of `version`, isolated from later commits until the superseded files are deleted."""

    def __init__(self, store: ParquetStore, version: int, manifest: dict):
        self.spark = store.spark
        self.number = version
        self.pointer = manifest
        self._store = store

    @property
    def layout(self) -> Layout | None:
        return Layout(**self.pointer["layout"]) if "layout" in self.pointer else None

    def _partition_folders(
        self, predicate: Callable[[int], bool] = lambda _: True
    ) -> list[str]:
        entries = self.pointer["partitions"].items()
        return [
            f"{folder}/partition={partition_id}"
            for folder, ids in entries
            for partition_id in filter(predicate, ids)
        ]

    def partitions(self, predicate: Callable[[int], bool]) -> DataFrame:
        """Read the observation partitions matching `predicate`. The rest are pruned before file listing."""
        paths = [
            f"{self._store.revisions_path}/{folder}"
            for folder in self._partition_folders(predicate)
        ]
        schema = STORE_SCHEMAS["observations"]
        return (
            self.spark.read.schema(schema).parquet(*paths)
            if paths
            else empty_table(self.spark, schema)
        )

    def table(self, name: str) -> DataFrame:
        if name == "observations" and self.layout:
            return self.partitions(lambda _: True)
        location = self.pointer["tables"].get(name)
        path = (
            f"{self._store.revisions_path}/{location}"
            if location
            else table_path(self._store.path, name)
        )
        return read_with_schema(self.spark, path, name)

    def report(self, name: str) -> DataFrame:
        """Read the latest report saved under `name`."""
        return self.spark.read.parquet(
            f"{self._store.revisions_path}/{self.pointer['tables'][name]}"
        )

    def folders_in_use(self) -> set[str]:
        """Return the referenced tables and partitions under `revisions_path`. The store's owner may delete the rest."""
        return {*self.pointer["tables"].values(), *self._partition_folders()}


class ParquetRevision(Revision):
    def __init__(self, store: ParquetStore):
        self.before = store.snapshot()
        self.after = ParquetSnapshot(
            store, self.before.number + 1, deepcopy(self.before.pointer)
        )
        self.folder = UniqueFolder(store.spark, store.revisions_path, "job")
        self._store = store
        self._writes = count(1)

    def _replace_partitions(
        self, is_replaced: Callable[[int], bool], rows: DataFrame, layout: Layout
    ) -> None:
        """Replace matching partitions with `rows`, which must already be distributed by their `partition` column."""
        location = f"{self.folder.name}/observations-{next(self._writes)}"
        path = f"{self._store.revisions_path}/{location}"
        ordered = rows.sortWithinPartitions("partition", *OBSERVATION_KEY)
        table_writer(ordered, compact=True).partitionBy("partition").parquet(path)
        parsed_names = (
            name.partition("=") for name in list_child_names(self._store.spark, path)
        )
        partitions_by_folder = {
            folder: [
                partition_id for partition_id in ids if not is_replaced(partition_id)
            ]
            for folder, ids in self.after.pointer["partitions"].items()
        }
        partitions_by_folder[location] = sorted(
            int(value) for column, _, value in parsed_names if column == "partition"
        )
        self.after.pointer["partitions"] = {
            folder: ids for folder, ids in partitions_by_folder.items() if ids
        }
        self.after.pointer["layout"] = asdict(layout)

    def _new_layout(self, added_bytes: int = 0) -> Layout:
        return self._store.layout or Layout.for_size(
            estimated_bytes(self.before.observations) + added_bytes
        )

    def write(self, name: str, table: DataFrame) -> DataFrame:
        if name == "observations":
            layout = self._new_layout()
            rows = table.select(*OBSERVATION_COLUMNS).withColumn(
                "partition", layout.partition()
            )
            # Rebalancing splits a high-volume site's skewed partition across as many tasks, and thus files, as needed.
            self._replace_partitions(
                lambda _: True, rows.hint("rebalance", "partition"), layout
            )
            return self.after.table(name)
        written = write_table(table, table_path(self.folder.path, name))
        self.after.pointer["tables"][name] = table_path(self.folder.name, name)
        return written

    def change_observations(self, changes: Changes) -> None:
        """Read and rewrite only the partitions that receive rows or contain a deleted scope."""
        layout = self.after.layout

        def materialize_and_locate(
            table: DataFrame | None,
            columns: list[str],
            id_expr: Callable[[Layout], Column],
        ):
            if table is None:
                return None, set()
            table = materialize(table.select(*columns))
            id_rows = (
                coalesce_if_small(table).select(id_expr(layout)).distinct().collect()
                if layout
                else []
            )
            return table, {affected_id for (affected_id,) in id_rows}

        (rows, affected_partitions), (deleted_scopes, affected_buckets) = (
            run_concurrently(
                self._store.spark,
                partial(
                    materialize_and_locate,
                    changes.rows,
                    OBSERVATION_COLUMNS,
                    Layout.partition,
                ),
                partial(
                    materialize_and_locate, changes.cleared, SCOPE_KEY, Layout.bucket
                ),
            )
        )
        changes = replace(changes, rows=rows, cleared=deleted_scopes)
        if layout is None:
            layout = self._new_layout(0 if rows is None else estimated_bytes(rows))
            merged = apply_changes_range_partitioned(
                self.before.observations, changes, layout.partition()
            )
            self._replace_partitions(lambda _: True, merged, layout)
            return

        def is_affected(partition_id: int) -> bool:
            return (
                partition_id in affected_partitions
                or partition_id % layout.buckets in affected_buckets
            )

        merged = apply_changes_range_partitioned(
            self.after.partitions(is_affected), changes, layout.partition()
        )
        self._replace_partitions(is_affected, merged, layout)

    def first_free_site_key(self, with_observations: bool) -> int:
        """Return the next site key. Observations are scanned at most once per store, as jobs write no orphan rows."""
        manifest = self.after.pointer
        if with_observations and "highest_site_key" not in manifest:
            keys = union_all(
                table.select("site_pk")
                for table in (self.before.sites, self.before.observations)
            )
            manifest["highest_site_key"] = get_max_key(keys, "site_pk")
            return manifest["highest_site_key"] + 1
        return (
            max(
                get_max_key(self.before.sites, "site_pk"),
                manifest.get("highest_site_key", 0),
            )
            + 1
        )
