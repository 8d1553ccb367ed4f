"""Sequential algorithms that cannot be written as SQL expressions.

Each runs inside a task, on a bounded chunk of data that Spark has partitioned and sorted. The module
imports nothing else from this package and is pickled by value, so executors need not install it.
"""

import sys
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])

_LOOK_AHEAD = 64


def anchored_runs(
    batches: Iterator[pa.RecordBatch], radius_rad: float, min_duration_s: int
) -> Iterator[pa.RecordBatch]:
    """Split sorted blocks of fixes into runs that stay within ``radius_rad`` of their first fix.

    Input rows are (id, block, stretch, anchor_s, lat, lon, last_s, point_count), and each stretch starts
    a new run. The output drops ``stretch`` and adds ``lat_sum``, ``lon_sum`` and ``seeded``.

    An input row with a ``point_count`` of 0 is a *seed*: a placeholder for a run that is still open. Seeds
    carry state across batches here, and across blocks in the caller, which merges the partial runs.
    Runs known to be shorter than ``min_duration_s`` are dropped.
    """
    seed = []
    for batch in _drop_consecutive_duplicates(batches):
        rows = pa.concat_batches([*seed, batch])
        anchor_s, lat, lon, last_s, weight = (
            column.to_numpy() for column in rows.columns[3:]
        )
        is_block_start = _differs_from_previous(rows.select(["id", "block"]))
        starts = _find_run_starts(
            lat,
            lon,
            is_block_start | _differs_from_previous(rows.select(["stretch"])),
            radius_rad,
        )
        ends = np.append(starts[1:], len(rows))
        anchors = rows.take(starts).drop_columns(["last_s", "point_count"])
        run_stats = {
            "last_s": last_s[ends - 1],
            "point_count": np.add.reduceat(weight, starts),
            "lat_sum": np.add.reduceat(lat * weight, starts),
            "lon_sum": np.add.reduceat(lon * weight, starts),
            "seeded": weight[starts] == 0,
        }
        runs = pa.record_batch(
            {**dict(zip(anchors.column_names, anchors.columns)), **run_stats}
        )
        seed = [
            pa.RecordBatch.from_pylist(
                [{**runs[-1:].to_pylist()[0], "point_count": 0}], rows.schema
            )
        ]
        is_partial = run_stats["seeded"] | np.append(is_block_start, True)[ends]
        yield runs.filter(
            is_partial | (run_stats["last_s"] - anchor_s[starts] >= min_duration_s)
        ).drop_columns("stretch")


def _differs_from_previous(rows: pa.RecordBatch) -> np.ndarray:
    changes = [
        pc.not_equal(column[1:], column[:-1]).to_numpy(zero_copy_only=False)
        for column in rows.columns
    ]
    return np.append(True, np.logical_or.reduce(changes))


def _drop_consecutive_duplicates(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    prev_row = []
    for batch in filter(len, batches):
        yield batch.filter(
            _differs_from_previous(pa.concat_batches([*prev_row, batch]))[
                len(prev_row) :
            ]
        )
        prev_row = [batch[-1:]]


def _find_run_starts(
    lat: np.ndarray, lon: np.ndarray, is_forced_start: np.ndarray, radius_rad: float
) -> np.ndarray:
    """Find run starts by pointer doubling, where each fix points to the end of the run it would anchor.

    Runs longer than ``_LOOK_AHEAD`` fixes are scanned individually, and only once their start is confirmed.
    """
    lat, lon, num_fixes = np.radians(lat), np.radians(lon), len(lat)
    # A fourth coordinate separates the stretches and a trailing sentinel point, which terminates any open run.
    stretch_coord = 4.0 * np.cumsum(is_forced_start)
    points = np.pad(
        [
            np.cos(lat) * np.cos(lon),
            np.cos(lat) * np.sin(lon),
            np.sin(lat),
            stretch_coord,
        ],
        ((0, 0), (0, 1)),
    )

    def is_outside_radius(anchors: np.ndarray, candidates: np.ndarray) -> np.ndarray:
        delta = points.take(anchors, axis=1) - points.take(candidates, axis=1)
        return np.einsum("ij,ij->j", delta, delta) > (2 * np.sin(radius_rad / 2)) ** 2

    next_start = np.arange(num_fixes + 1)
    unresolved = np.arange(num_fixes)
    for offset in range(1, _LOOK_AHEAD + 1):
        outside = is_outside_radius(unresolved, unresolved + offset)
        next_start[unresolved[outside]] += offset
        unresolved = unresolved[~outside]

    is_start = np.append(is_forced_start, False)
    while True:
        jump = next_start
        for _ in range(num_fixes.bit_length()):
            is_start[jump[is_start]] = True
            jump = jump[jump]
        long_runs = unresolved[is_start[unresolved]]
        unresolved = unresolved[~is_start[unresolved]]
        if not len(long_runs):
            return np.flatnonzero(is_start[:-1])
        for anchor in long_runs:
            next_start[anchor] += is_outside_radius(
                np.array([anchor]), np.arange(anchor, num_fixes + 1)
            ).argmax()


def simplify_lines(
    batches: Iterator[pa.RecordBatch], tolerance: float
) -> Iterator[pa.RecordBatch]:
    """Simplify consecutive polylines (``x``, ``y``) with Douglas-Peucker. ``closes`` marks each line's last point."""
    buffered = []
    for batch in batches:
        rows = pa.Table.from_batches([*buffered, batch])
        ends = np.flatnonzero(rows["closes"].to_numpy())
        num_complete_rows = ends[-1] + 1 if len(ends) else 0
        buffered = rows.slice(num_complete_rows).to_batches()
        if num_complete_rows:
            points = rows["x"].to_numpy() + 1j * rows["y"].to_numpy()
            starts = np.append(0, ends[:-1] + 1)
            yield from rows.filter(
                _douglas_peucker(points, starts, ends, tolerance)
            ).to_batches()


def _douglas_peucker(
    points: np.ndarray, starts: np.ndarray, ends: np.ndarray, tolerance: float
) -> np.ndarray:
    """Return a mask of the ``points`` (complex numbers) to keep. All spans at each recursion depth are split at once."""
    keep = np.zeros(len(points), dtype=bool)
    while True:
        keep[starts] = keep[ends] = True
        has_interior = ends - starts > 1
        starts = starts[has_interior]
        ends = ends[has_interior]
        if not len(starts):
            return keep
        sizes = ends - starts - 1
        offsets = np.cumsum(sizes) - sizes
        span = np.repeat(np.arange(len(sizes)), sizes)
        interior = np.arange(len(span)) + (starts + 1 - offsets)[span]
        chord = (points[ends] - points[starts])[span]
        delta = points[interior] - points[starts][span]
        projection = np.divide(
            delta, chord, out=np.zeros_like(delta), where=chord != 0
        ).real.clip(0, 1)
        distance = np.abs(delta - projection * chord)
        max_distance = np.maximum.reduceat(distance, offsets)
        farthest = np.minimum.reduceat(
            np.where(distance == max_distance[span], interior, len(points)), offsets
        )
        split = max_distance > tolerance
        starts = np.append(starts[split], farthest[split])
        ends = np.append(farthest[split], ends[split])


def _build_leg_lattice(
    scores: np.ndarray, skip_penalty: float
) -> tuple[np.ndarray, np.ndarray]:
    """Build two dynamic programming arrays, indexed by [entry, step, leg], from a block's ``scores[step, leg]``.

    The *entry* state is the number of legs started before the block. The first array holds the score for
    starting a leg at a step; the second holds the best cumulative score with that step assigned to that leg.
    """
    num_steps, num_legs = scores.shape
    prefix_sums = np.vstack([np.zeros(num_legs), scores.cumsum(axis=0)])
    start_scores, best_scores = np.empty((2, num_legs + 1, num_steps, num_legs))
    incoming_scores = np.full((num_legs + 1, num_steps), -np.inf)
    for leg in range(num_legs):
        incoming_scores[leg : leg + 2, 0] = 0
        start_scores[..., leg] = incoming_scores - prefix_sums[:-1, leg]
        best_scores[..., leg] = (
            np.maximum.accumulate(start_scores[..., leg], axis=1) + prefix_sums[1:, leg]
        )
        incoming_scores -= skip_penalty
        incoming_scores[:, 1:] = np.maximum(
            incoming_scores[:, 1:], best_scores[:, :-1, leg]
        )
    return start_scores, best_scores


def build_leg_score_table(scores: np.ndarray, skip_penalty: float) -> np.ndarray:
    """Return a block's best total score for each entry state and final leg.

    Leg assignments are non-decreasing, and each skipped leg costs ``skip_penalty``.
    """
    return _build_leg_lattice(scores, skip_penalty)[1][:, -1]


def find_block_leg_boundaries(tables: np.ndarray, skip_penalty: float) -> list[int]:
    """Return the number of legs started before each block and at the end, on the best path through a track's score tables."""
    best_scores = np.append(0, np.full(tables.shape[2], -np.inf))
    backpointers = []
    for table in tables:
        candidates = best_scores[:, None] + table
        backpointers.append(candidates.argmax(axis=0))
        best_scores = np.append(-np.inf, candidates.max(axis=0))
    boundaries = [
        int(np.argmax(best_scores + skip_penalty * np.arange(len(best_scores))))
    ]
    for best_entry in reversed(backpointers):
        boundaries.append(int(best_entry[boundaries[-1] - 1]))
    return boundaries[::-1]


def align_to_legs(
    scores: np.ndarray, skip_penalty: float, entry_state: int, exit_state: int
) -> np.ndarray:
    """Assign each step of a block to its best leg, within the boundaries from :func:`find_block_leg_boundaries`."""
    start_scores, best_scores = (
        array[entry_state] for array in _build_leg_lattice(scores, skip_penalty)
    )
    assignments = np.empty(len(scores), np.int32)
    end = len(scores)
    leg = exit_state - 1
    while True:
        start = start_scores[:end, leg].argmax()
        assignments[start:end] = leg
        if start == 0:
            return assignments
        end = start
        leg = np.argmax(best_scores[start - 1, :leg] + skip_penalty * np.arange(leg))


def partial_bootstrap_sums(
    values: np.ndarray,
    total: int,
    part: int,
    num_parts: int,
    replicates: int,
    seed: int,
) -> np.ndarray:
    """Return one part's contribution to each bootstrap sum of ``total`` draws from the whole group.

    Part ``p`` (1-based) holds the rows from ``(p - 1) * total // num_parts`` up to ``p * total // num_parts``.
    Draws are allocated by a binary tree of seeded binomial splits. Each part traverses its own branch and
    computes identical splits at shared nodes, so the draw counts sum to ``total`` without coordination.
    """
    draws = np.full(replicates, total)
    low, high = 0, num_parts
    while high - low > 1:
        middle = (low + high) // 2
        start, split, stop = (
            bound * total // num_parts for bound in (low, middle, high)
        )
        left_draws = np.random.default_rng([seed, low, high]).binomial(
            draws, (split - start) / (stop - start)
        )
        draws, low, high = (
            (left_draws, low, middle)
            if part <= middle
            else (draws - left_draws, middle, high)
        )
    rng = np.random.default_rng([seed, low, high])
    return np.array(
        [values[rng.integers(len(values), size=count)].sum() for count in draws]
    )
