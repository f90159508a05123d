import random
from datetime import timedelta
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import PySparkException

from gaugeline.operators import merge
from gaugeline.operators.merge import Changes
from gaugeline.plans import maintenance
from gaugeline.queries.data_folder import staged_rows, open_scratch_store
from gaugeline.schemas import SERIES_KEY, STORE_SCHEMAS
from gaugeline.sources.parquet_store import Layout, ParquetStore
from gaugeline.workspace import materialize
from tests.support.deliveries import day, build_site_row
from tests.support.tables import (
    assert_rows,
    create_dataframe,
    rows_of,
    write_data_folder,
)


def generate_random_rows(rng, count):
    randint = rng.randint
    keys = {
        (randint(1, 3), randint(1, 2), randint(1, 2), 1, day(randint(1, 9)))
        for _ in range(count)
    }
    return [(*key, rng.random(), 1.0) for key in sorted(keys)]


@pytest.mark.parametrize("layout", [None, Layout(buckets=3, period_days=2)])
def test_changes_are_applied_in_order_for_any_layout(spark, new_store, layout):
    store, rng, expected = (
        ParquetStore(spark, new_store.path, layout=layout),
        random.Random(0),
        {},
    )
    for deleted_scopes, count in [
        ([], 60),
        ([(1, 1), (2, 2)], 9),
        ([], 20),
        ([(2, 2), (3, 1)], 0),
        ([], 9),
        ([(1, 1)], 5),
    ]:
        rows = generate_random_rows(rng, count)
        expected = {
            key: row for key, row in expected.items() if key[:2] not in deleted_scopes
        }
        expected |= {row[:5]: row for row in rows}
        scopes_df = (
            create_dataframe(spark, deleted_scopes, "site_pk bigint, type_pk bigint")
            if deleted_scopes
            else None
        )
        with store.revise() as revision:
            revision.change_observations(
                Changes(
                    create_dataframe(spark, rows, "observations") if rows else None,
                    scopes_df,
                )
            )
    assert_rows(store.snapshot().observations, expected.values())

    maintenance.repartition(new_store)
    assert store.snapshot().layout == Layout.for_size(0)
    assert_rows(store.snapshot().observations, expected.values())


def test_small_upserts_do_not_read_or_rewrite_other_partitions(spark, new_store):
    store = ParquetStore(
        spark,
        new_store.path,
        layout=Layout(buckets=4, period_days=30),
        keep_replaced=timedelta(0),
    )
    rows = {
        (site, 1, 1, 1, day(1 - 30 * month)): (0.0, 1.0)
        for site in range(12)
        for month in range(4)
    }

    def upsert(keys):
        with store.revise() as revision:
            revision.change_observations(
                Changes(
                    create_dataframe(
                        spark, [key + rows[key] for key in keys], "observations"
                    )
                )
            )

    def list_data_files():
        return set(Path(store.revisions_path).glob("*/observations-*/*/*.parquet"))

    upsert(rows)
    initial_files = list_data_files()
    updated_key = (0, 1, 1, 1, day(1))
    upsert([updated_key])
    unchanged_files = {
        path: path.read_bytes() for path in initial_files & list_data_files()
    }
    assert len(unchanged_files) == len(initial_files) - 1 >= 11
    for path in unchanged_files:
        path.write_bytes(b"spoilt on purpose, so that opening it would fail")
    for value in range(20):
        rows[updated_key] = (float(value), 1.0)
        upsert([updated_key])
    assert unchanged_files.keys() < list_data_files() and len(list_data_files()) == len(
        initial_files
    )
    for path, content in unchanged_files.items():
        path.write_bytes(content)
    assert_rows(
        store.snapshot().observations, [key + values for key, values in rows.items()]
    )


def test_skewed_site_partition_is_split_into_multiple_files(spark, new_store, settings):
    settings({"spark.sql.adaptive.advisoryPartitionSizeInBytes": "200k"})
    reading_exprs = [
        "timestamp_seconds(id) AS obs_time",
        "rand(0) AS obs_value",
        "1D AS obs_error",
    ]
    skewed_df = spark.range(0, 100_000, 1, 8).selectExpr(
        *(f"1L AS {name}" for name in SERIES_KEY), *reading_exprs
    )
    with new_store.revise() as revision:
        revision.write("observations", skewed_df)
    assert len(new_store.snapshot().folders_in_use()) == 1
    assert len(new_store.snapshot().observations.inputFiles()) > 3


def test_replaced_tables_stay_readable_and_cleanup_skips_other_runs(spark, new_store):
    second_run_store = ParquetStore(spark, new_store.path)
    snapshots = []
    for store in (new_store, second_run_store, second_run_store):
        with store.revise() as revision:
            revision.write("obs_types", revision.before.table("obs_types"))
        snapshots.append(store.snapshot())
    assert snapshots[1].table("obs_types").count() == 3
    second_run_store.clear_replaced()
    folders = [
        Path(new_store.revisions_path, *snapshot.folders_in_use())
        for snapshot in snapshots
    ]
    assert [folder.exists() for folder in folders] == [True, False, True]


@pytest.mark.parametrize(
    "broadcast_rows", [100, 12, 0], ids=["keys", "spans", "shuffle"]
)
def test_key_matching_is_consistent_across_join_strategies(
    spark, monkeypatch, broadcast_rows
):
    monkeypatch.setattr(merge, "MAX_BROADCAST_ROWS", broadcast_rows)
    rng = random.Random(1)
    stored_rows = generate_random_rows(rng, 150)
    incoming_rows = generate_random_rows(rng, 25)
    stored_df, incoming_df = (
        materialize(create_dataframe(spark, rows, "observations"))
        for rows in (stored_rows, incoming_rows)
    )
    keys = {row[:5] for row in incoming_rows}
    assert_rows(
        merge.delete_keys(stored_df, incoming_df),
        [row for row in stored_rows if row[:5] not in keys],
    )
    assert_rows(
        merge.filter_by_keys(stored_df, incoming_df),
        [row for row in stored_rows if row[:5] in keys],
    )


def test_second_concurrent_commit_fails(new_store):
    with pytest.raises(FileExistsError), new_store.revise() as slow_revision:
        slow_revision.write(
            "obs_types", slow_revision.before.table("obs_types").limit(1)
        )
        with new_store.revise() as fast_revision:
            fast_revision.write(
                "obs_types", fast_revision.before.table("obs_types").limit(2)
            )
    assert new_store.snapshot().table("obs_types").count() == 2


def test_create_initializes_tables_and_fails_if_store_exists(spark, tmp_path):
    store = ParquetStore.create(
        spark,
        str(tmp_path),
        type_methods=create_dataframe(spark, [(2, 1)], "method_pk int, type_pk int"),
    )
    for name in STORE_SCHEMAS:
        assert_rows(
            store.snapshot().table(name), [(1, 2)] if name == "type_methods" else []
        )
    with pytest.raises(PySparkException, match="PATH_ALREADY_EXISTS"):
        ParquetStore.create(spark, store.path)


def test_orphan_rows_are_written_with_violated_foreign_key(
    spark, awkward_dir, tmp_path
):
    snapshot = open_scratch_store(spark, awkward_dir).snapshot()
    tables = {name: snapshot.table(name) for name in STORE_SCHEMAS}
    tables["staged_observations"] = staged_rows(spark, awkward_dir)
    summary_df = maintenance.audit_foreign_keys(tables, str(tmp_path / "orphans"))
    orphans_df = spark.read.parquet(str(tmp_path / "orphans"))
    orphan_counts_df = summary_df.filter("orphan_rows > 0").select(
        "child_table", "child_column", "orphan_rows"
    )
    assert_rows(
        orphans_df.groupBy("child_table", "child_column").count(),
        rows_of(orphan_counts_df),
    )
    assert_rows(
        orphans_df.filter("child_table = 'visual_observations'").select(
            "site_pk", "notes"
        ),
        [(8, "two\nlines")],
    )


def test_unique_key_audit_counts_duplicates(spark, awkward_dir):
    audit_df = maintenance.audit_unique_keys(
        open_scratch_store(spark, awkward_dir).snapshot()
    )
    assert audit_df.count() == 12
    assert_rows(
        audit_df.filter("repeated_keys > 0"),
        [("type_methods", "type_pk, method_pk", 6, 1, 1)],
    )


def test_folders_in_use_excludes_replaced_folders(new_store):
    revision_names = []
    for table in ("sites", "obs_types", "sites"):
        with new_store.revise() as revision:
            revision.write(table, revision.before.table(table))
        revision_names.append(revision.folder.name)
    assert new_store.snapshot().folders_in_use() == {
        f"{revision_names[1]}/obs_types.parquet",
        f"{revision_names[2]}/sites.parquet",
    }


def test_nulls_are_counted_and_block_store_creation(spark, tmp_path):
    sites = [
        build_site_row(1, "", latitude=None),
        (2, " ", None, None, float("inf"), float("nan")),
    ]
    audit_df = maintenance.audit_nulls(
        ParquetStore(spark, write_data_folder(tmp_path, {"sites": sites})).snapshot()
    )
    expected = {
        "site_id": (0, 1, 0),
        "site_point.latitude": (2, 0, 0),
        "height": (0, 0, 1),
        "ground_relationship": (0, 0, 1),
    }
    expected |= dict.fromkeys(
        ["site_name", "site_point", "site_point.longitude", "site_point.srid"],
        (1, 0, 0),
    )
    assert audit_df.count() == 39
    assert {row[1]: row[3:] for row in rows_of(audit_df) if any(row[3:])} == expected
    with pytest.raises(ValueError, match="sites.site_name"):
        ParquetStore.create(
            spark, str(tmp_path / "new"), sites=create_dataframe(spark, sites, "sites")
        )
    assert not (tmp_path / "new").exists()


def test_merge_sites_quarantines_conflicting_rows_and_is_idempotent(spark, tmp_path):
    site_days = [(1, 1), (3, 1), (3, 2), (4, 2), (4, 3), (99, 1)]
    tables = {
        "sites": [
            build_site_row(*args)
            for args in [
                (1, "Aé"),
                (3, "aé "),
                (4, " Aé"),
                (5, "AÉ"),
                (6, "Aé\t"),
                (7, "aé", 0.0),
            ]
        ],
        "observations": [
            (site, 1, 1, 1, day(day_no), float(site), 1.0) for site, day_no in site_days
        ],
        "visual_observations": [
            (site, day(day_no), str(site), "") for site, day_no in site_days
        ],
    }
    store = ParquetStore(spark, write_data_folder(tmp_path, tables))
    expected_rows = [(1, day(1), 1), (1, day(2), 3), (1, day(3), 4), (99, day(1), 99)]
    for expected_merges, expected_quarantined in [
        ([(3, 1), (4, 1)], [(3, day(1)), (4, day(2))]),
        ([], []),
    ]:
        report_df = maintenance.merge_sites(
            store, maintenance.find_duplicate_sites(store.snapshot().sites)
        )
        snapshot = store.snapshot()
        assert_rows(report_df.select("site_pk", "survivor_pk"), expected_merges)
        assert_rows(snapshot.sites.select("site_pk"), [(1,), (5,), (6,), (7,)])
        assert_rows(
            snapshot.observations.select("site_pk", "obs_time", "obs_value"),
            expected_rows,
        )
        assert_rows(
            snapshot.table("visual_observations").selectExpr(
                "site_pk", "obs_time", "int(image_url)"
            ),
            expected_rows,
        )
        for name in ("observations_set_aside", "pictures_set_aside"):
            assert_rows(
                snapshot.report(name).select("former_site_pk", "obs_time"),
                expected_quarantined,
            )
