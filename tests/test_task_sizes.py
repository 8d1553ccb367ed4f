"""Tests that the number of rows sorted per task stays bounded as the number of points grows."""

from pyspark.sql.functions import expr, spark_partition_id

from kilotrace.functions.clock import add_seconds
from kilotrace.operators import slices
from kilotrace.operators.crowds import rebalance_skewed_slices
from kilotrace.operators.intervals import join_intervals
from kilotrace.quality.diary_checks import trip_gps_coverage
from tests.support import at


def test_partition_count_scales_with_input_size(spark, configure, monkeypatch):
    configure({"spark.sql.shuffle.partitions": "2"})
    monkeypatch.setattr(slices, "ROWS_PER_TASK", 20_000, raising=False)
    num_steps = 40_000 * max(spark.sparkContext.defaultParallelism, 8)
    timestamp = add_seconds(expr(f"TIMESTAMP_NTZ '{at(0)}'"), expr("30 * id"))
    fixes = rebalance_skewed_slices(
        spark.range(num_steps + 1).select(
            expr("IF(id < 0, NULL, 'p') AS id"), timestamp.alias("local_ts")
        )
    )
    diary = spark.createDataFrame(
        [("p", "t", at(0), at(30 * num_steps))],
        "id string, tripkey string, start_ts timestamp_ntz, end_ts timestamp_ntz",
    )

    partition_sizes = join_intervals(fixes, diary).groupBy(spark_partition_id()).count()

    assert max(row_count for _, row_count in partition_sizes.collect()) < 40_000
    assert trip_gps_coverage(diary, fixes).collect() == [
        ("p", "t", 30 * num_steps, num_steps + 1, 30, 100.0)
    ]
