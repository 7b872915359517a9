"""K-means on scaled customer features.

MLlib runs one initialisation at a time and does not accept initial centres. Here a single pass over
the customers updates every initialisation and every k at once, so restarts cost no extra scans.
"""

from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass
from typing import NamedTuple, Self

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, array_min, array_position, col

from riskloom.functions.names import column
from riskloom.models.seeding import seed_centres
from riskloom.operators.matrix import DistributedMatrix
from riskloom.sources.tables import from_records

CLUSTER_FEATURES = ("recency", "frequency", "total_value", "avg_value")
STARTS = 10
MAX_ITERATIONS = 300
SEED = 42
# A run has converged once the sum of squared centre shifts is at most this value.
TOLERANCE = 1e-4
# A converged run resumes if reassigning one point reduces its cost by this fraction.
MIN_COST_REDUCTION = 1e-3


@dataclass(frozen=True)
class Centres:
    """Cluster centres over the features named by ``axes``, indexed from 0."""

    points: tuple[tuple[float, ...], ...]
    axes: tuple[str, ...] = CLUSTER_FEATURES

    @classmethod
    def of(
        cls, points: Iterable[Iterable[float]], axes: Iterable[str] = CLUSTER_FEATURES
    ) -> Self:
        return cls(tuple(tuple(map(float, point)) for point in points), tuple(axes))

    def renumbered(self, numbers: Iterable[int]) -> Self:
        """Return the centres at the given indices, in that order."""
        return self.of([self.points[i] for i in numbers], self.axes)

    def least_engaged_first(self) -> Self:
        """Return the centres sorted by recency descending, then by frequency and value ascending."""
        return self.of(
            sorted(self.points, key=lambda point: (-point[0], *point[1:])), self.axes
        )

    def assign(
        self,
        customers: DataFrame,
        name: str,
        features: Mapping[str, Column] | None = None,
    ) -> DataFrame:
        """Add the nearest centre's index as column ``name``, and the ``squared_distance`` to it.

        Ties go to the lowest index. ``features`` defaults to the input columns named by ``axes``.
        """
        features = features or {axis: column(axis) for axis in self.axes}
        axis_cols = {f"_axis_{i}": features[axis] for i, axis in enumerate(self.axes)}

        def squared_distance(point: Sequence[float]) -> Column:
            diffs = [
                col(axis) - coordinate for axis, coordinate in zip(axis_cols, point)
            ]
            return sum(diff * diff for diff in diffs)

        distances = array(*map(squared_distance, self.points))
        min_distance = array_min("_distances")
        nearest = array_position("_distances", min_distance).cast("int") - 1
        return (
            customers.withColumns(axis_cols)
            .withColumn("_distances", distances.cast("array<double>"))
            .withColumns({name: nearest, "squared_distance": min_distance})
            .drop("_distances", *axis_cols)
        )


class _ClusterStats(NamedTuple):
    """Per-cluster point count, sum of squared distances and sum of coordinates."""

    sizes: np.ndarray
    costs: np.ndarray
    sums: np.ndarray


class _FitResult(NamedTuple):
    centres: np.ndarray
    last_clusters: _ClusterStats
    iterations: int


def refine_centres(
    customers: DataFrame, initial_centres: Centres, max_iterations: int = MAX_ITERATIONS
) -> tuple[Centres, int]:
    """Run Lloyd's algorithm from the given centres; return the final centres and iteration count.

    Centres keep their indices, and the centre of an empty cluster does not move.
    """
    with _to_point_matrix(customers, initial_centres.axes) as points:
        (result,) = _run_lloyd(
            points, [np.array(initial_centres.points)], max_iterations
        )
    return Centres.of(result.centres, initial_centres.axes), result.iterations


def fit_centres(
    customers: DataFrame,
    ks: Sequence[int],
    num_starts: int = STARTS,
    max_iterations: int = MAX_ITERATIONS,
    seed: int = SEED,
    axes: Sequence[str] = CLUSTER_FEATURES,
) -> dict[int, Centres]:
    """Return the centres of the lowest-cost run for each k, least engaged first.

    If k exceeds the number of distinct points, each point gets one centre. Initialisation depends
    only on the seed and the points, not on row order or partitioning.
    """
    with _to_point_matrix(customers, axes) as points:
        seeds = seed_centres(points, max(ks), num_starts, seed)
        effective_ks = {k: min(k, seeds.shape[1]) for k in ks}
        initial_centres = [
            centres[:size]
            for size in sorted(set(effective_ks.values()) - {0})
            for centres in seeds
        ]
        results = _run_lloyd_hartigan(points, initial_centres, max_iterations)
    best = {0: Centres.of((), axes)}
    for result in sorted(results, key=lambda result: result.last_clusters.costs.sum()):
        best.setdefault(len(result.centres), Centres.of(result.centres, axes))
    return {k: best[size].least_engaged_first() for k, size in effective_ks.items()}


def cost_by_k(customers: DataFrame, ks: Sequence[int]) -> DataFrame:
    """Return every segment's centre, size and cost for each k up to the distinct point count."""
    centres_by_k = {
        k: np.array(centres.points)
        for k, centres in fit_centres(customers, ks).items()
        if len(centres.points) == k
    }
    cluster_stats = (
        _compute_cluster_stats(_to_point_matrix(customers), list(centres_by_k.values()))
        if centres_by_k
        else []
    )
    centre_cols = [f"centre_{name}" for name in CLUSTER_FEATURES]
    segments = (
        {
            "k": k,
            "segment": segment,
            **dict(zip(centre_cols, centres_by_k[k][segment])),
            "customer_count": int(stats.sizes[segment]),
            "segment_cost": stats.costs[segment],
        }
        for k, stats in zip(centres_by_k, cluster_stats)
        for segment in range(k)
    )
    centre_fields = "".join(f"{name} double, " for name in centre_cols)
    schema = (
        f"k int, segment int, {centre_fields}customer_count bigint, segment_cost double"
    )
    return from_records(customers.sparkSession, segments, schema)


def _to_point_matrix(
    customers: DataFrame, axes: Sequence[str] = CLUSTER_FEATURES
) -> DistributedMatrix:
    return DistributedMatrix(customers, list(map(column, axes)))


def _compute_cluster_stats(
    points: DistributedMatrix, centre_sets: list[np.ndarray]
) -> list[_ClusterStats]:
    """Compute cluster statistics for every set of centres in a single pass over the points."""

    def compute_block_totals(block: np.ndarray) -> np.ndarray:
        totals = []
        for centres in centre_sets:
            distances = np.array(
                [np.square(block - centre).sum(axis=1) for centre in centres]
            )
            membership = distances.argmin(axis=0) == np.arange(len(centres))[:, None]
            summands = np.column_stack(
                [np.ones(len(block)), distances.min(axis=0), block]
            )
            totals.append(membership @ summands)
        return np.vstack(totals)

    end_offsets = np.cumsum([len(centres) for centres in centre_sets])
    parts = np.split(points.sum_blocks(compute_block_totals), end_offsets[:-1])
    return [_ClusterStats(part[:, 0], part[:, 1], part[:, 2:]) for part in parts]


def _run_lloyd(
    points: DistributedMatrix,
    initial_centres: Sequence[np.ndarray],
    max_iterations: int,
) -> list[_FitResult]:
    """Run Lloyd's algorithm for all initialisations in shared passes, stopping each on convergence."""
    active_runs = dict(enumerate(initial_centres))
    results = {}
    for iteration in range(1, max_iterations + 1):
        if not active_runs:
            break
        for run_id, stats in zip(
            list(active_runs),
            _compute_cluster_stats(points, list(active_runs.values())),
        ):
            centres = active_runs.pop(run_id)
            sizes = stats.sizes[:, None]
            new_centres = np.divide(
                stats.sums, sizes, out=centres.copy(), where=sizes > 0
            )
            results[run_id] = _FitResult(new_centres, stats, iteration)
            if np.square(new_centres - centres).sum() > TOLERANCE:
                active_runs[run_id] = new_centres
    return [results[run_id] for run_id in range(len(initial_centres))]


def _run_lloyd_hartigan(
    points: DistributedMatrix,
    initial_centres: Sequence[np.ndarray],
    max_iterations: int,
) -> list[_FitResult]:
    """Run Lloyd's algorithm, resuming any run where reassigning one point lowers the cost enough.

    These Hartigan moves fill empty clusters and escape poor local optima on small datasets.
    """
    finished = []
    while initial_centres:
        results, initial_centres = (
            _run_lloyd(points, initial_centres, max_iterations),
            [],
        )
        max_iterations -= max(result.iterations for result in results)
        for result, (cost_delta, source, target, *point) in zip(
            results, _find_best_moves(points, results)
        ):
            sizes, costs, _ = result.last_clusters
            if (
                not max_iterations
                or cost_delta >= -MIN_COST_REDUCTION * costs.sum() * sizes.all()
            ):
                finished.append(result)
                continue
            centres = result.centres.copy()
            source = int(source)
            target = int(target)
            centres[source] += (centres[source] - point) / (sizes[source] - 1)
            centres[target] += (point - centres[target]) / (sizes[target] + 1)
            initial_centres.append(centres)
    return finished


def _find_best_moves(
    points: DistributedMatrix, results: Sequence[_FitResult]
) -> np.ndarray:
    """Return each run's best single-point move: cost delta, source and target clusters, and point."""
    clusterings = [(result.centres, result.last_clusters.sizes) for result in results]

    def find_block_moves(block: np.ndarray) -> np.ndarray:
        moves = np.full((len(clusterings), 3 + block.shape[1]), np.inf)
        rows = np.arange(len(block))
        for move, (centres, sizes) in zip(moves, clusterings if len(block) else ()):
            distances = np.array(
                [np.square(block - centre).sum(axis=1) for centre in centres]
            )
            labels = distances.argmin(axis=0)
            removal_gains = (
                distances[labels, rows]
                * ((sizes > 1) * sizes / np.maximum(sizes - 1, 1))[labels]
            )
            cost_deltas = distances * (sizes / (sizes + 1))[:, None] - removal_gains
            cost_deltas[labels, rows] = np.inf
            target, row = np.unravel_index(cost_deltas.argmin(), cost_deltas.shape)
            move[:] = cost_deltas[target, row], labels[row], target, *block[row]
        return moves

    return points.least_of_blocks(find_block_moves)
