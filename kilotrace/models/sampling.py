"""Deterministic sampling and resampling. Results do not depend on input row order."""

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql.functions import count, expr, lit, pmod, xxhash64

from kilotrace.operators.joins import lookup_join
from kilotrace.operators.kernels import partial_bootstrap_sums
from kilotrace.operators.ranking import top_n_per_key, split_into_ntiles, value_ranks
from kilotrace.plans.trips import TRIP_KEY_COLUMNS
from kilotrace.reports.people import mean_emissions_by
from kilotrace.sources.scratch import checkpoint

MIN_BOOTSTRAP_ROWS = 10


def stratified_trip_sample(
    facts: DataFrame, size: int = 100, seed: int = 0
) -> DataFrame:
    """Sample ``size`` measured trips uniformly from each mode category and add their sampling weights.

    The trips with the lowest hashes are selected. Each task emits only its local top ``size`` per category.
    """
    measured = checkpoint(
        facts.where("distance_km IS NOT NULL").select(
            *TRIP_KEY_COLUMNS, "main_mode_std", "start_ts", "distance_km", "co2_g"
        )
    )
    sampled = top_n_per_key(
        measured,
        ["main_mode_std"],
        [xxhash64(lit(seed), *TRIP_KEY_COLUMNS), *TRIP_KEY_COLUMNS],
        size,
    )
    strata = measured.groupBy("main_mode_std").agg(count("*").alias("stratum_size"))
    weight = expr(f"stratum_size / least(stratum_size, {size})")
    return lookup_join(sampled, strata, ["main_mode_std"]).withColumn(
        "sample_weight", weight
    )


def bootstrap_mean_emissions(
    profiles: DataFrame,
    group: str = "nb_car",
    replicates: int = 2000,
    seed: int = 0,
    part_rows: int = 5000,
) -> DataFrame:
    """Compute mean weekly CO2 per non-null ``group``, with its bootstrap standard error and 95% confidence interval.

    Uses the classic bootstrap of exactly n draws from n rows, which small groups require. Each group is
    ranked and split into independently resampled parts of at most ``part_rows`` rows, so group size is
    not limited. Groups with fewer than ``MIN_BOOTSTRAP_ROWS`` rows get no interval.
    """
    emissions = checkpoint(profiles.select(group, "co2_kg_per_week"))
    ranks = value_ranks(emissions, [group], "co2_kg_per_week").where(
        f"total >= {MIN_BOOTSTRAP_ROWS}"
    )

    def resample(pdf: pd.DataFrame) -> pd.DataFrame:
        pdf = pdf.sort_values("before")
        values = np.repeat(pdf["co2_kg_per_week"].to_numpy(), pdf["copies"].to_numpy())
        total, part, num_parts, group_seed = (
            int(pdf[name].iloc[0]) for name in ("total", "part", "parts", "stream")
        )
        contributions = (
            partial_bootstrap_sums(
                values, total, part, num_parts, replicates, group_seed
            )
            / total
        )
        return pd.DataFrame(
            {
                group: pdf[group].iloc[0],
                "replicate": np.arange(replicates),
                "share": contributions,
            }
        )

    bootstrap_stats = (
        split_into_ntiles(ranks, expr(f"ceil(total / {part_rows})"))
        .withColumn("stream", pmod(xxhash64(lit(seed), group), lit(2**32)))
        .groupBy(group, "part")
        .applyInPandas(
            resample,
            f"{group} {dict(emissions.dtypes)[group]}, replicate bigint, share double",
        )
        .groupBy(group, "replicate")
        .agg(expr("sum(share) AS mean"))
        .groupBy(group)
        .agg(
            expr("stddev(mean) AS std_error"),
            expr("percentile(mean, 0.025) AS ci_low"),
            expr("percentile(mean, 0.975) AS ci_high"),
        )
    )
    means = mean_emissions_by(emissions, group).select(
        group, "person_count", "avg_co2_kg_week"
    )
    return means.join(bootstrap_stats, group, "left")
