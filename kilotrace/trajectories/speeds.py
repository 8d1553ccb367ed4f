"""Statistics on the travel speeds reported by GPS loggers."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import count, get, hour, percentile_approx

PERCENTILES = (50, 85, 95)


def speed_quantiles(matched_points: DataFrame, accuracy: int = 1000) -> DataFrame:
    """Compute approximate percentiles of positive speeds within trips, per mode category and hour of day.

    Each estimate is a reported speed with a relative rank error of at most 1 / ``accuracy``. Tasks shuffle
    mergeable quantile sketches instead of raw speeds, so this scales to groups of any size.
    """
    approx_percentiles = percentile_approx(
        "speed", [percentile / 100 for percentile in PERCENTILES], accuracy
    )
    return (
        matched_points.filter("tripkey IS NOT NULL AND speed > 0")
        .groupBy("main_mode_std", hour("local_ts").alias("hour_of_day"))
        .agg(count("*").alias("point_count"), approx_percentiles.alias("speeds"))
        .withColumns(
            {
                f"speed_p{percentile}": get("speeds", i)
                for i, percentile in enumerate(PERCENTILES)
            }
        )
        .drop("speeds")
    )
