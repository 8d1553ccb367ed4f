"""Grid-based proximity joins and clustering that avoid a cross join."""

from collections.abc import Callable, Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    coalesce,
    col,
    collect_set,
    concat_ws,
    count,
    expr,
    floor,
    struct,
)

from kilotrace.operators.components import connected_components
from kilotrace.operators.joins import lookup_join
from kilotrace.sources.scratch import checkpoint

# Cell width as a multiple of the distance limit. Wider cells mean fewer probes per row but more candidates.
_CELL_SIZE_FACTOR = 5
# Margin that keeps floating-point rounding from affecting pairs that lie exactly at the limit.
_SAFETY_FACTOR = 1.0001


class DistanceThreshold(NamedTuple):
    """A maximum Euclidean distance ``limit`` between two rows, measured over the columns ``axes``."""

    axes: Sequence[str]
    limit: float


def find_candidate_pairs(
    df: DataFrame, thresholds: Sequence[DistanceThreshold], keys: Sequence[str] = ()
) -> DataFrame:
    """Return row pairs with equal ``keys`` that are within the limit on every axis, as structs ``a`` and ``b``.

    Each row is assigned to one cell of a grid over all axes and probes every cell within its limits, so
    each ordered pair, including self-pairs, is returned exactly once. The caller must apply the exact
    predicate. Adaptive query execution splits skewed cells.
    """
    limits = _axis_limits(thresholds)
    gridded_df = _with_grid_cells(
        df.selectExpr("struct(*) AS b", *keys, *limits), limits
    ).drop(*limits)
    probe_df = _explode_probe_cells(df.withColumn("a", struct("*")), limits)
    within_limits = " AND ".join(
        f"abs(a.{axis} - b.{axis}) <= {limit}D" for axis, limit in limits.items()
    )
    cell_cols = [f"_cell_{axis}" for axis in limits]
    return (
        probe_df.join(gridded_df.hint("merge"), [*cell_cols, *keys])
        .filter(within_limits)
        .select("a", "b")
    )


def proximity_anti_join(
    df: DataFrame,
    other_df: DataFrame,
    thresholds: Sequence[DistanceThreshold],
    is_near: Column,
    keys: Sequence[str] = (),
    clique_key: Column | None = None,
) -> DataFrame:
    """Return the rows of ``df`` that have no nearby match in ``other_df``.

    A match has equal ``keys``, is within ``thresholds`` and satisfies ``is_near``, which can reference the
    row's columns and the struct ``other``. The search stops at a row's first match. Rows that share a
    ``clique_key`` (see :func:`clique_cell_key`) with a row of ``other_df`` are dropped without a search.
    Both steps share one shuffle of ``df``.
    """
    limits = _axis_limits(thresholds)
    join_keys = [*keys, *(f"_cell_{axis}" for axis in limits)]
    keys_match = expr(" AND ".join(f"{name} = other.{name}" for name in join_keys))
    unmatched_df = _with_grid_cells(df, limits)
    probe_df = _explode_probe_cells(other_df, limits)
    anti_joins = [(probe_df, is_near)]
    if clique_key is not None:
        clique_keys_df = probe_df.groupBy(*join_keys).agg(
            collect_set(clique_key).alias("spots")
        )
        anti_joins.insert(
            0, (clique_keys_df, array_contains("other.spots", clique_key))
        )
    for right_df, condition in anti_joins:
        unmatched_df = unmatched_df.join(
            right_df.select(struct("*").alias("other")).hint("merge"),
            keys_match & condition,
            "left_anti",
        )
    return unmatched_df.select(*df.columns)


def _axis_limits(thresholds: Sequence[DistanceThreshold]) -> dict[str, float]:
    return {
        axis: threshold.limit * _SAFETY_FACTOR
        for threshold in thresholds
        for axis in threshold.axes
    }


def _cell(axis: str, limit: float, offset: float = 0.0) -> str:
    return f"floor(({axis} + {offset}D) / {limit * _CELL_SIZE_FACTOR}D)"


def _with_grid_cells(df: DataFrame, limits: Mapping[str, float]) -> DataFrame:
    return df.withColumns(
        {f"_cell_{axis}": expr(_cell(axis, limit)) for axis, limit in limits.items()}
    )


def _explode_probe_cells(df: DataFrame, limits: Mapping[str, float]) -> DataFrame:
    for axis, limit in limits.items():
        probe_cell = expr(
            f"explode(sequence({_cell(axis, limit, -limit)}, {_cell(axis, limit, limit)}))"
        )
        df = df.withColumn(f"_cell_{axis}", probe_cell)
    return df


def clique_cell_key(
    thresholds: Sequence[DistanceThreshold],
    get_coordinate: Callable[[str], Column] = col,
) -> Column:
    """Return the key of a grid cell small enough that any two rows in it are within all ``thresholds``.

    ``get_coordinate`` returns a row's value on an axis and defaults to the column of that name.
    """
    widths = {
        axis: limit / _SAFETY_FACTOR / len(axes) ** 0.5
        for axes, limit in thresholds
        for axis in axes
    }
    return concat_ws(
        ",", *(floor(get_coordinate(axis) / width) for axis, width in widths.items())
    )


def single_linkage_clusters(
    df: DataFrame,
    thresholds: Sequence[DistanceThreshold],
    compare_cols: Sequence[str],
    is_linked: Callable[[str, str], Column],
    keys: Sequence[str] = (),
) -> DataFrame:
    """Add ``cluster``, a label shared by all transitively linked rows.

    ``is_linked(a, b)`` is the exact predicate on two structs of ``compare_cols``; linked rows must
    have equal ``keys`` and be within all ``thresholds``. The string column ``clique`` identifies groups
    of rows that are already known to be connected and that share a :func:`clique_cell_key`.

    The graph is built on cliques, so a thousand rows at one location become one node rather than half a
    million pairs. Clique pairs are first pruned by bounding box or linked by one sample row from each.
    Only unresolved pairs are searched, using a semi join that stops at the first link. ``df`` is read
    several times and should be checkpointed.
    """
    axes = [axis for threshold in thresholds for axis in threshold.axes]
    members = df.select("clique", *keys, *axes, struct(*compare_cols).alias("member"))
    cliques = members.groupBy("clique", *keys).agg(
        count("*").alias("size"),
        F.min("member").alias("sample"),
        *(
            expr(f"{bound}({axis}) AS {bound}_{axis}")
            for axis in axes
            for bound in ("min", "max")
        ),
    )

    def get_bbox(side: str) -> dict[str, tuple[str, str]]:
        return {axis: (f"{side}.min_{axis}", f"{side}.max_{axis}") for axis in axes}

    corner_thresholds = [
        DistanceThreshold(
            [f"min_{axis}" for axis in threshold.axes], 2 * threshold.limit
        )
        for threshold in thresholds
    ]
    clique_pairs = checkpoint(
        find_candidate_pairs(cliques, corner_thresholds, keys)
        .filter(
            f"a.clique < b.clique AND {_boxes_within(get_bbox('a'), get_bbox('b'), thresholds)}"
        )
        .withColumn("settled", is_linked("a.sample", "b.sample"))
        .filter("settled OR a.size > 1 OR b.size > 1")
        .selectExpr("a.clique AS clique", "b", "settled")
    )
    point_bbox = {axis: (axis, axis) for axis in axes}
    source_members = members.join(clique_pairs.filter("NOT settled"), "clique").filter(
        _boxes_within(point_bbox, get_bbox("b"), thresholds)
    )
    target_members = members.selectExpr(
        "clique AS partner_clique", "member AS partner"
    ).distinct()
    linked_members = source_members.join(
        target_members,
        expr("b.clique = partner_clique") & is_linked("member", "partner"),
        "left_semi",
    )

    edge_exprs = ("clique AS source", "b.clique AS target")
    edges = (
        clique_pairs.filter("settled")
        .selectExpr(*edge_exprs)
        .union(linked_members.selectExpr(*edge_exprs))
    )
    components = connected_components(edges).withColumnRenamed("node", "clique")
    labelled_df = lookup_join(df, components, ["clique"], "left")
    return labelled_df.withColumn("cluster", coalesce("component", "clique")).drop(
        "component"
    )


def _boxes_within(
    left: Mapping[str, tuple[str, str]],
    right: Mapping[str, tuple[str, str]],
    thresholds: Sequence[DistanceThreshold],
) -> str:
    """Build a SQL predicate for whether two bounding boxes, given as (min, max) per axis, are within ``thresholds``."""
    conditions = []
    for axes, limit in thresholds:
        gaps = [
            f"greatest({left[axis][0]} - {right[axis][1]}, {right[axis][0]} - {left[axis][1]}, 0)"
            for axis in axes
        ]
        conditions.append(
            " + ".join(f"pow({gap}, 2)" for gap in gaps)
            + f" <= {(limit * _SAFETY_FACTOR) ** 2}D"
        )
    return " AND ".join(conditions)
