"""Shared training utilities: a per-person holdout split and deterministic partitioning of the training set."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kilotrace.plans.trips import TRIP_KEY_COLUMNS
from kilotrace.sources.scratch import checkpoint

_ROWS_PER_TASK = 100_000
_MIN_TASKS = 8


def is_holdout() -> Column:
    """Return a predicate that holds out about 20% of people, with all of their trips, for evaluation."""
    return F.expr("right(id, 1) IN ('0', '5')")


def feature_columns(features: dict[str, str]) -> list[Column]:
    """Cast features to double, filling nulls with -1 and rounding to float precision to remove summation-order noise."""
    return [
        F.expr(f"coalesce(double(float({expr})), -1) AS {name}")
        for name, expr in features.items()
    ]


def build_training_set(df: DataFrame) -> DataFrame | None:
    """Return the rows outside the holdout set, or ``None`` if there are none.

    Random forest sampling depends on partitioning and row order. Both are derived from the training
    trips alone, so the model is reproducible and holdout rows cannot influence it.
    """
    train_df = df.filter(~is_holdout())
    row_count = train_df.count()
    if row_count == 0:
        return None
    num_partitions = max(_MIN_TASKS, row_count // _ROWS_PER_TASK)
    return checkpoint(
        train_df.repartition(num_partitions, *TRIP_KEY_COLUMNS).sortWithinPartitions(
            *TRIP_KEY_COLUMNS
        )
    )
