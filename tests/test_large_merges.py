"""Merging a batch that is too large to broadcast must not shuffle the unaffected rows in the store."""

from kilotrace.jobs.point_store import PointStore
from kilotrace.operators import joins
from tests.support import make_fix, rows_moved

NUM_POINTS = 4000


def test_stored_points_are_shuffled_once_across_initialize_and_merge(
    spark, configure, make_study, monkeypatch, tmp_path
):
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    monkeypatch.setattr(joins, "BROADCAST_LIMIT_BYTES", 0)
    points_df = make_study(
        gps_points=[make_fix(str(n % 200), n, 1.0, 2.0) for n in range(NUM_POINTS)]
    ).points
    store = PointStore(spark, str(tmp_path / "store"))

    with rows_moved(spark, tmp_path / "log") as metrics:
        store.initialize(points_df)
        store.merge(
            points_df.filter("id = '0'").selectExpr(
                "*", "1L AS upload_id", "local_ts AS received_at"
            )
        )
        stored_rows = store.read().collect()

    assert len(stored_rows) == NUM_POINTS
    assert all(row.upload_id == (1 if row.id == "0" else None) for row in stored_rows)
    assert metrics["shuffled"] < 1.2 * NUM_POINTS


def test_semi_join_keeps_all_matches_when_filter_is_saturated(spark, monkeypatch):
    monkeypatch.setattr(joins, "BROADCAST_LIMIT_BYTES", 0)
    monkeypatch.setattr(joins, "_FILTER_WORDS", 2)
    df = spark.range(500).selectExpr("nullif(id, 0) AS key", "id")

    for key_expr in ("key", "int(key) AS key"):
        matched_df = joins.adaptive_semi_join(
            df, df.filter("id % 5 = 0").selectExpr(key_expr), ["key"]
        )
        assert sorted(row.id for row in matched_df.collect()) == list(range(0, 500, 5))
