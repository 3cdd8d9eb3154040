"""Test table storage: idempotent reruns and recovery from interrupted writes."""

import shutil
from pathlib import Path
from unittest.mock import Mock

import pytest
from pyspark.sql import DataFrameReader, SparkSession

from footfall.plans.comments import dataset
from footfall.session import overridden
from footfall.sources.comments import COMMENT_SCHEMA
from footfall.sources.partitioned import PartitionedTable
from footfall.sources.scratch import Scratch, validate_shared_folder, shared_folder
from footfall.sources.storage import Location, ManagedFolder
from footfall.sources.warehouse import Warehouse
from tests.builders import comment, epoch, write_files
from tests.support import collect_sorted_rows


def comments(spark, year_by_id: dict[str, int], **overrides):
    timestamps = {id: epoch(f"{year}-03-03") for id, year in year_by_id.items()}
    rows = [
        comment(id, created_utc=timestamp, **overrides)
        for id, timestamp in timestamps.items()
    ]
    return spark.createDataFrame(rows, COMMENT_SCHEMA)


def make_delivery_df(spark, year_by_id: dict[str, int]):
    return comments(spark, year_by_id, retrieved_on=1_600_000_000).selectExpr(
        "*", "1 AS line_id"
    )


def collect_id_year_rows(table: PartitionedTable) -> list[tuple]:
    return collect_sorted_rows(table.read().select("id", "year"))


def get_file_mtimes(folder: Path) -> dict[str, int]:
    return {path.name: path.stat().st_mtime_ns for path in folder.iterdir()}


@pytest.fixture
def stored(spark, tmp_path) -> PartitionedTable:
    df = comments(spark, {"a": 2012, "b": 2013, "c": 2014})
    return dataset.write_by_year(df, str(tmp_path / "comments"))


def test_write_by_year_overwrites_all_partitions(spark, stored):
    with overridden(spark, {"spark.sql.sources.partitionOverwriteMode": "dynamic"}):
        dataset.write_by_year(comments(spark, {"z": 2014}), stored.root)
    assert collect_id_year_rows(stored) == [("z", 2014)]


@pytest.mark.parametrize("delivered", [{}, {"x": 2014}])
def test_backfill_overwrites_only_target_partition(spark, stored, delivered):
    mtimes_before = get_file_mtimes(Path(stored.root, "year=2013"))
    for _ in range(2):
        dataset.backfill_year(
            stored, make_delivery_df(spark, delivered | {"ignored": 2013}), 2014
        )
        assert collect_id_year_rows(stored) == [
            ("a", 2012),
            ("b", 2013),
            *delivered.items(),
        ]
    assert get_file_mtimes(Path(stored.root, "year=2013")) == mtimes_before


def test_upsert_is_idempotent_and_rewrites_only_changed_partitions(spark, stored):
    mtimes_before = get_file_mtimes(Path(stored.root, "year=2012"))
    updates_df = make_delivery_df(spark, {"b": 2014, "d": 2015})
    assert collect_sorted_rows(dataset.upsert(stored, updates_df)) == [
        ("b", "updated"),
        ("d", "inserted"),
    ]
    assert collect_sorted_rows(dataset.upsert(stored, updates_df)) == []
    assert collect_id_year_rows(stored) == [
        ("a", 2012),
        ("b", 2014),
        ("c", 2014),
        ("d", 2015),
    ]
    assert get_file_mtimes(Path(stored.root, "year=2012")) == mtimes_before


def test_rewrite_writes_once_and_deletes_only_its_own_folders(
    spark, stored, monkeypatch
):
    reopened = dataset.open_dataset(spark, stored.root)
    journal = Path(stored.root, "_journal")
    mtimes_before = get_file_mtimes(Path(stored.root, "year=2014"))
    staged_mtimes = []
    original_publish = PartitionedTable._publish

    def spy_publish(table, entry):
        staged_mtimes.append(
            get_file_mtimes(Path(table.root, entry.staged, "year=2014"))
        )
        original_publish(table, entry)

    monkeypatch.setattr(PartitionedTable, "_publish", spy_publish)
    for id in "xy":
        dataset.backfill_year(reopened, make_delivery_df(spark, {id: 2014}), 2014)
    assert get_file_mtimes(Path(stored.root, "year=2014")) == staged_mtimes[-1]
    assert [get_file_mtimes(folder) for folder in journal.glob("**/year=*")] == [
        mtimes_before
    ]


def test_upsert_compares_against_latest_stored_version(spark, tmp_path):
    old_df = comments(spark, {"stale": 2012, "fresh": 2012}).union(
        comments(spark, {"stale": 2013})
    )
    latest_df = comments(spark, {"fresh": 2013}, retrieved_on=1_700_000_000)
    stored = dataset.write_by_year(old_df.union(latest_df), str(tmp_path))
    changes_df = dataset.upsert(
        stored, make_delivery_df(spark, {"stale": 2014, "fresh": 2014})
    )
    assert collect_sorted_rows(changes_df) == [("stale", "updated")]
    assert collect_id_year_rows(stored) == [
        ("fresh", 2012),
        ("fresh", 2013),
        ("stale", 2014),
    ]


def test_upsert_recovers_from_failure_during_publish(spark, stored, monkeypatch):
    def fail_during_publish(table, entry):
        empty_df = comments(spark, {})
        empty_df.write.parquet(f"{table.root}/year=2014", mode="overwrite")
        raise InterruptedError

    updates_df = make_delivery_df(spark, {"d": 2014})
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(PartitionedTable, "_publish", fail_during_publish)
        dataset.upsert(stored, updates_df)
    assert ("c", 2014) not in collect_id_year_rows(stored)
    dataset.upsert(stored, updates_df)
    assert collect_id_year_rows(stored) == [
        ("a", 2012),
        ("b", 2013),
        ("c", 2014),
        ("d", 2014),
    ]


@pytest.mark.parametrize("moves", [1, 2, 3, 5])
def test_upsert_recovers_from_failure_between_partition_moves(
    spark, stored, monkeypatch, moves
):
    original_move = Location.move_to
    completed_moves = []

    def fail_after_n_moves(source, target):
        completed_moves.append(original_move(source, target))
        if len(completed_moves) == moves:
            raise InterruptedError

    updates_df = make_delivery_df(spark, {"a": 2010, "c": 2014, "d": 2011})
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(Location, "move_to", fail_after_n_moves)
        dataset.upsert(stored, updates_df)
    dataset.upsert(stored, updates_df)
    assert collect_id_year_rows(stored) == [
        ("a", 2010),
        ("b", 2013),
        ("c", 2014),
        ("d", 2011),
    ]


def test_recover_completes_partial_partition_move(spark, stored, monkeypatch):
    def simulate_partial_object_store_move(source, target):
        source_dir, target_dir = (
            Path(loc.uri.removeprefix("file:")) for loc in (source, target)
        )
        moved_file, copied_file, *_ = source_dir.glob("*.parquet")
        target_dir.mkdir()
        shutil.move(moved_file, target_dir)
        shutil.copy(copied_file, target_dir)
        raise InterruptedError

    rows_before = collect_id_year_rows(stored)
    added = dict.fromkeys("uvwxyz", 2015)
    df = dataset.with_year(comments(spark, added)).repartitionByRange(3, "id")
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(Location, "move_to", simulate_partial_object_store_move)
        stored.rewrite([], df)
    stored.recover()
    assert collect_id_year_rows(stored) == [*rows_before, *added.items()]


def test_compaction_rewrites_only_fragmented_partitions(spark, tmp_path):
    df = comments(spark, {"alone": 2013} | dict.fromkeys("abcdefgh", 2014)).repartition(
        4
    )
    stored = dataset.write_by_year(df, str(tmp_path))
    rows_before = collect_id_year_rows(stored)
    mtimes_before = get_file_mtimes(tmp_path / "year=2013")
    assert [stored.compact(), stored.compact()] == [{"2014"}, set()]
    assert len(list(tmp_path.glob("year=2014/*.parquet"))) == 1
    assert (collect_id_year_rows(stored), get_file_mtimes(tmp_path / "year=2013")) == (
        rows_before,
        mtimes_before,
    )


def test_upsert_preserves_extra_columns(spark, tmp_path):
    gilded_df = comments(spark, {"a": 2014}).selectExpr("*", "7 AS gilded")
    dataset.write_by_year(gilded_df, str(tmp_path))
    reopened = dataset.open_dataset(spark, str(tmp_path))
    dataset.upsert(reopened, make_delivery_df(spark, {"b": 2014}))
    assert collect_sorted_rows(reopened.read().select("id", "gilded")) == [
        ("a", 7),
        ("b", None),
    ]


def test_replayed_merge_step_is_skipped(spark, stored):
    df = dataset.with_year(comments(spark, {"c": 2014}))
    for step_id in ("one", "one", "two"):
        stored.fold_in(
            df, lambda existing_df, new_df: existing_df.union(new_df), step_id
        )
    assert collect_id_year_rows(stored).count(("c", 2014)) == 3


def test_missing_year_partition_returns_no_rows(spark, stored):
    dataset.register_year_views(stored)
    assert dataset.select_year(spark, 1999).collect() == []


def test_create_if_absent_preserves_data_even_without_catalog_entry(spark, tmp_path):
    warehouse = Warehouse(spark, str(tmp_path))
    assert warehouse.create_if_absent("numbers", spark.range(1)).count() == 1
    assert warehouse.create_if_absent("numbers", spark.range(2)).count() == 1
    spark.sql(f"DROP TABLE {warehouse.full_name('numbers')}")
    assert warehouse.create_if_absent("numbers", spark.range(3)).count() == 1
    assert warehouse.replace("numbers", spark.range(4)).count() == 4


def test_csv_export_overwrites_and_round_trips_arbitrary_text(spark, tmp_path):
    rows = list(
        enumerate(["plain", "", None, ' a,"b" ', "two\nlines", "#x", "back\\slash"])
    )
    warehouse = Warehouse(spark, str(tmp_path))
    for _ in range(2):
        df = spark.createDataFrame(rows, "n long, text string")
        assert (
            collect_sorted_rows(
                warehouse.export_csv("export", df, "n int, text string")
            )
            == rows
        )
    assert "n,text" not in "".join(
        path.read_text() for path in tmp_path.glob("export/*.csv")
    )


def test_scratch_is_created_in_checkpoint_folder_and_deleted_on_exit(spark):
    with Scratch(spark, "test") as scratch:
        assert scratch.path.startswith(shared_folder(spark))
        assert scratch.table(spark.range(3)).count() == 3
    assert not Path(scratch.path.removeprefix("file:")).exists()


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_shared_folder_requires_checkpoint_dir_on_cluster(master):
    session = Mock()
    session.conf.get.return_value = (
        session.sparkContext.getCheckpointDir.return_value
    ) = None
    session.sparkContext.master = master
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        shared_folder(session)


def test_rejects_folder_inaccessible_to_executors(spark, tmp_path, monkeypatch):
    validate_shared_folder(spark, str(tmp_path / "shared"))
    read_text = DataFrameReader.text

    # Simulate a driver-local disk: the driver can list the file, but tasks cannot read it.
    def read_and_unmount(reader, path):
        lines_df = read_text(reader, path)
        (tmp_path / "own").rename(tmp_path / "unmounted")
        return lines_df

    monkeypatch.setattr(DataFrameReader, "text", read_and_unmount)
    with pytest.raises(RuntimeError, match="not shared"):
        validate_shared_folder(spark, str(tmp_path / "own"))
    assert SparkSession.active() is spark


def test_managed_folder_rejects_existing_path(spark, tmp_path):
    with pytest.raises(FileExistsError):
        ManagedFolder(spark, str(tmp_path))


def test_write_by_year_does_not_overwrite_unrelated_files(spark, tmp_path):
    folder = write_files(tmp_path, {"delivery.json": "{}"})
    with pytest.raises(FileExistsError, match="delivery.json"):
        dataset.write_by_year(comments(spark, {"a": 2014}), folder)
    assert (tmp_path / "delivery.json").read_text() == "{}"
