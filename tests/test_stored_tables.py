"""Tests for table merges and refreshes, including out-of-order, repeated and interrupted runs."""

from contextlib import contextmanager
from datetime import date

import pytest
from pyspark.sql.functions import expr, lit
from kilotrace.errors import InputError
from kilotrace.jobs import queries
from kilotrace.jobs.daily_table import DailyTable
from kilotrace.jobs.diary_store import DiaryStore
from kilotrace.plans.uploads import rejected_uploads, uploaded_points
from kilotrace.quality.queries import gps_reject_reasons
from kilotrace.sources import stored_table
from kilotrace.sources.files import Journal
from kilotrace.sources.stored_table import (
    KeyedTable,
    Partitioning,
    VersionedTable,
    by_hash,
)
from tests.awkward_study import DAY
from tests.support import (
    assert_same_rows,
    at,
    make_fix,
    make_person,
    get_duckdb_rows,
    make_trip,
)


@contextmanager
def stopping_before_publishing():
    """Simulate a job being killed after writing its data files but before committing them to the journal."""

    def raise_interrupt(journal, entry):
        raise KeyboardInterrupt

    with pytest.MonkeyPatch.context() as patch, pytest.raises(KeyboardInterrupt):
        patch.setattr(Journal, "append", raise_interrupt)
        yield


def test_changes_rewrite_only_affected_partitions(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(stored_table, "_MAX_FOLDERS_PER_PARTITION", 2)
    partitioning = Partitioning("tens", expr("id div 10"))
    table, concurrent_writer = (
        VersionedTable(spark, str(tmp_path), "id bigint", partitioning)
        for _ in range(2)
    )
    for start, end in [(0, 12), (11, 14), (13, 16)]:
        table.add_new(spark.range(start, end))

    assert sorted(table.read().collect()) == [(n,) for n in range(16)]
    assert len(table.read().inputFiles()) == 2
    assert [folder.rsplit("/", 1)[1] for folder in table.unused_folders()] == [
        "part=1"
    ] * 3
    with pytest.raises(FileExistsError):
        concurrent_writer.commit(spark.range(1))
    with pytest.raises(InputError, match="partitioned by tens"):
        VersionedTable(spark, str(tmp_path), "id bigint", by_hash(["id"]))


def test_compaction_preserves_changes_and_drops_superseded_files(
    spark, tmp_path, monkeypatch
):
    def make_df(ids: range, value: int):
        return spark.range(ids.start, ids.stop).withColumn("value", lit(value))

    monkeypatch.setattr(stored_table, "_MAX_FOLDERS_PER_PARTITION", 2)
    table = KeyedTable(
        spark, str(tmp_path), "id bigint, value int", ["id"], by_hash(["id"], 1)
    )
    table.upsert(make_df(range(3000), 0))
    (base_file,) = table.read().inputFiles()
    for value in (1, 2, 3):
        table.upsert(
            make_df(range(value, 4), value),
            removing=make_df(range(10 + value, 11 + value), 0),
        )

    assert base_file in table.read().inputFiles()
    assert sorted(table.read().filter("value > 0").collect()) == [
        (1, 1),
        (2, 2),
        (3, 3),
    ]

    table.upsert(make_df(range(13, 9000), 4))

    assert len(table.read().inputFiles()) == 1
    assert sorted(table.read().groupBy("value").count().collect()) == [
        (0, 8),
        (1, 1),
        (2, 1),
        (3, 1),
        (4, 8987),
    ]
    assert len(table.unused_folders()) == 3


def test_merge_counts_applied_corrections_and_ignores_stale_ones(
    spark, make_study, tmp_path
):
    def make_correction(change_id, edited_at_s, kind, tripkey, mode="BUS"):
        return {
            **make_trip("p", tripkey, 0, 60, mode),
            "change_id": change_id,
            "edited_at": at(edited_at_s),
            "change_kind": kind,
        }

    study = make_study(
        trips=[
            make_trip("p", key, 0, 60)
            for key in ("kept", "kept", "edited", "edited", "dropped", None)
        ],
        trip_corrections=[
            make_correction(1, 50, "upsert", "edited"),
            make_correction(2, 50, "delete", "dropped"),
            make_correction(3, 50, "upsert", "new"),
            make_correction(4, 50, "delete", "unknown"),
            *(
                make_correction(5 + n, 10, "upsert", key, "PLANE")
                for n, key in enumerate(["edited", "dropped", "unknown"])
            ),
        ],
    )
    corrections = study.table("trip_corrections")
    DiaryStore(spark, str(tmp_path)).initialize(study.table("trips"))
    with stopping_before_publishing():
        DiaryStore(spark, str(tmp_path)).merge(corrections)

    store = DiaryStore(spark, str(tmp_path))
    assert store.merge(corrections.filter("change_id < 5")) == {
        "inserted": 1,
        "updated": 1,
        "deleted": 1,
    }
    assert store.merge(corrections.filter("change_id > 2")) == {
        "inserted": 0,
        "updated": 0,
        "deleted": 0,
    }
    assert store.read().select("tripkey", "main_mode").orderBy("tripkey").collect() == [
        (None, "TAXI"),
        ("edited", "BUS"),
        ("kept", "TAXI"),
        ("kept", "TAXI"),
        ("new", "BUS"),
    ]


def test_rebuild_overwrites_only_requested_date_range(spark, make_study, tmp_path):
    def make_daily_trip_study(days, mode):
        return make_study(
            individuals=[make_person("p")],
            trips=[
                make_trip("p", f"t{day}", day * DAY, day * DAY + 60, mode)
                for day in days
            ],
            gps_points=[
                make_fix("p", day * DAY + 60 * step, 0.0, float(step))
                for day in days
                for step in (0, 1)
            ],
        )

    table = DailyTable(spark, str(tmp_path))
    table.rebuild(make_daily_trip_study([0, 1, 2, 3], "TAXI"))
    table.rebuild(
        make_daily_trip_study([0, 2, 3], "TRAIN"),
        first=date(2025, 3, 25),
        last=date(2025, 3, 26),
    )

    actual = table.read().selectExpr(
        "day(travel_date)",
        "rint(co2_g / distance_km)",
        "rint(co2_g_7_days / distance_km)",
    )
    assert sorted(actual.collect()) == [
        (24, 194, 194),
        (26, 61, 122),
        (27, 194, 4 * 194),
    ]


def test_malformed_uploads_are_quarantined_with_reason(make_study):
    # Synthetic logger files, deliberately malformed.
    lines = [
        "LOCAL DATETIME,LATITUDE,LONGITUDE,SPEED",
        f"{at(0)},1,2,3",
        "",
        f"{at(0)},1,5,2,3",
        f"{at(0)},91,2,3",
    ]
    files = [
        ("a.csv", "\r\n".join(lines)),
        ("a.tmp", "\n".join(lines)),
        ("a.csv", None),
        ("a.csv", "LATITUDE\n1"),
    ]
    uploads = [
        {"upload_id": n, "file_name": name, "csv_text": text}
        for n, (name, text) in enumerate(files)
    ]

    rejected = rejected_uploads(make_study(gps_uploads=uploads).table("gps_uploads"))

    assert sorted(
        rejected.select("upload_id", "reason", "line_no", "line").collect()
    ) == [
        (0, "field_count", 4, lines[3]),
        (0, "latitude", 5, lines[4]),
        (1, "file_name", None, None),
        (2, "empty_file", None, None),
        (3, "missing_column", None, None),
    ]


def test_rejected_gps_rows_are_quarantined_unchanged(spark, awkward_dir, tmp_path):
    gps_reject_reasons(spark, awkward_dir, str(tmp_path))

    quarantined = spark.read.parquet(
        str(tmp_path / "rejected_points.parquet")
    ).withColumnRenamed("reason", "outcome")
    rejected_rows = [
        row
        for row in get_duckdb_rows("checked_points", awkward_dir)
        if row["outcome"] != "ok"
    ]
    assert_same_rows(
        quarantined,
        [{name: row[name] for name in quarantined.columns} for row in rejected_rows],
    )
