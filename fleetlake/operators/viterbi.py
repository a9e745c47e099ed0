"""Find the minimum-cost path through each device's road candidates, for trips of any length.

The Viterbi recurrence is vectorized in NumPy over thousands of bounded-length chunks at a time.
Adjacent chunks of a trip share a boundary point. Each chunk is first reduced to a matrix of minimum
costs between the candidates at its endpoints. Per-device min-plus products of those matrices then
give each chunk its exact prefix and suffix costs, so chunking does not affect the result.
"""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetlake.functions.arrays import filter_array_items, flatten_arrays, concat_ranges
from fleetlake.workspace import materialize

# Penalties are in kilometres, on the same scale as the distance from a point to its road.
TURN_PENALTY_KM = 0.03
JUMP_PENALTY_KM = 0.3

POINTS_PER_CHUNK = 512

# Multiples of this value sum exactly in floating point, so summation order cannot affect ties.
_COST_RESOLUTION_KM = 2.0**-20


class Candidates(NamedTuple):
    """Road candidates for consecutive points, stored as parallel arrays with one entry per candidate."""

    cost: np.ndarray
    road: np.ndarray
    from_end: np.ndarray
    to_end: np.ndarray

    def move_cost(self, src: np.ndarray, dst: np.ndarray) -> np.ndarray:
        """Return the transition cost from each candidate index in ``src`` to its counterpart in ``dst``."""
        endpoints = (self.from_end, self.to_end)
        is_connected = np.any(
            [left[src] == right[dst] for left in endpoints for right in endpoints],
            axis=0,
        )
        return np.select(
            [self.road[src] == self.road[dst], is_connected],
            [0.0, _quantize(TURN_PENALTY_KM)],
            _quantize(JUMP_PENALTY_KM),
        )

    def arrival_costs(self, sizes: np.ndarray, follows: np.ndarray) -> np.ndarray:
        """Return the minimum cost of reaching each candidate, excluding its own cost.

        ``sizes`` holds each point's candidate count, and ``follows`` is false where a new sequence starts.
        If ``cost`` has multiple rows, each produces its own row of results.
        """
        points = np.arange(len(sizes))
        offsets = np.cumsum(sizes) - sizes
        point_index = np.repeat(points, sizes)
        step = (points - np.maximum.accumulate(np.where(follows, 0, points)))[
            point_index
        ]
        min_costs = np.zeros_like(self.cost)
        for dst in np.split(np.argsort(step), np.cumsum(np.bincount(step)))[1:-1]:
            previous_points = point_index[dst] - 1
            src, group_offsets = concat_ranges(
                offsets[previous_points], sizes[previous_points]
            )
            path_costs = (
                min_costs[..., src]
                + self.cost[..., src]
                + self.move_cost(src, np.repeat(dst, sizes[previous_points]))
            )
            min_costs[..., dst] = np.minimum.reduceat(
                path_costs, group_offsets, axis=-1
            )
        return min_costs


_FIELDS = ("position", "follows", *Candidates._fields)


def _quantize(cost_km: np.ndarray | float) -> np.ndarray:
    return np.rint(cost_km / _COST_RESOLUTION_KM) * _COST_RESOLUTION_KM


class _CandidateChunks:
    """Candidates for multiple chunks, flattened into arrays with chunk offsets given by ``bounds``."""

    def __init__(
        self,
        bounds: np.ndarray,
        position: np.ndarray,
        follows: np.ndarray,
        *fields: np.ndarray
    ):
        is_chunk_start = np.zeros(len(position), dtype=bool)
        is_chunk_start[bounds[:-1]] = True
        is_point_start = is_chunk_start | (position != np.roll(position, 1))
        self.point = np.cumsum(is_point_start) - 1
        self.firsts = np.flatnonzero(is_point_start)
        self.sizes, self._linked = (
            np.diff(self.firsts, append=len(position)),
            (follows & ~is_chunk_start)[self.firsts],
        )
        self.cost = _quantize(fields[0])
        self._roads = fields[1:]

    def before(self, cost: np.ndarray) -> np.ndarray:
        """Run the forward pass, returning each candidate's minimum prefix cost within its sequence."""
        return Candidates(cost, *self._roads).arrival_costs(self.sizes, self._linked)

    def after(self, cost: np.ndarray) -> np.ndarray:
        """Run the backward pass, returning each candidate's minimum suffix cost within its sequence."""
        reversed_candidates = Candidates(
            *(field[..., ::-1] for field in (cost, *self._roads))
        )
        return reversed_candidates.arrival_costs(
            self.sizes[::-1], np.roll(self._linked, -1)[::-1]
        )[..., ::-1]


def cheapest_way(bounds: np.ndarray, *fields: np.ndarray) -> np.ndarray:
    """Return the index of each point's candidate on the minimum-cost path through its chunk."""
    chunks = _CandidateChunks(bounds, *fields)
    path_costs = chunks.before(chunks.cost) + chunks.cost + chunks.after(chunks.cost)
    return np.lexsort([path_costs, chunks.point])[chunks.firsts]


def _compute_chunk_cost_matrices(*arrays: pa.Array) -> pa.Array:
    """Compute forward and backward cost matrices between the candidates of each chunk's first and last points."""
    bounds, *fields = flatten_arrays(arrays)
    chunks = _CandidateChunks(bounds, *fields)
    index_in_point = np.arange(bounds[-1]) - chunks.firsts[chunks.point]
    first_points = chunks.point[bounds[:-1]]
    last_points = chunks.point[bounds[1:] - 1]
    matrices = []
    for run_pass, starts, ends in [
        (chunks.before, first_points, last_points),
        (chunks.after, last_points, first_points),
    ]:
        is_masked = np.isin(chunks.point, starts) & (
            index_in_point != np.arange(chunks.sizes[starts].max())[:, None]
        )
        costs = run_pass(np.where(is_masked, np.inf, chunks.cost))
        spans = zip(chunks.sizes[starts], chunks.firsts[ends], chunks.sizes[ends])
        matrices.append(
            [
                costs[:num_rows, offset : offset + num_cols].tolist()
                for num_rows, offset, num_cols in spans
            ]
        )
    return pa.array(zip(*matrices), pa.list_(pa.list_(pa.list_(pa.float64()))))


def _propagate_chunk_costs(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Propagate cumulative costs across chunk boundaries. Rows must be in traversal order per device and direction."""
    next_key, costs = None, None
    for batch in batches:
        output_rows = []
        for device_id, direction, chunk_id, matrix in zip(
            *(column.to_pylist() for column in batch.columns)
        ):
            incoming_costs = (
                costs[:, None] if next_key == (device_id, direction, chunk_id) else 0
            )
            next_key = (device_id, direction, chunk_id + direction)
            costs = (incoming_costs + np.array(matrix)).min(axis=0)
            costs -= costs.min()
            output_rows.append((*next_key, costs))
        yield pa.record_batch(
            list(map(list, zip(*output_rows))), ["deviceId", "step", "piece", "costs"]
        )


def select_viterbi_path(
    candidates_df: DataFrame, chunk_size: int = POINTS_PER_CHUNK
) -> DataFrame:
    """Select the candidate on the minimum-cost path for each ``deviceId`` and ``position``.

    Rows must include the ``Candidates`` fields and a ``follows`` flag linking the point to the previous one.
    """
    chunk_id = F.floor(F.col("position") / chunk_size)
    candidates = F.col("options")
    is_boundary = F.col("follows") & (F.col("position") % chunk_size == 0)
    chunks_df = materialize(
        candidates_df.withColumn(
            "piece", F.explode(F.sequence(chunk_id - is_boundary.cast("int"), chunk_id))
        )
        .groupBy("deviceId", "piece")
        .agg(
            F.sort_array(
                F.collect_list(F.struct(*candidates_df.drop("deviceId").columns))
            ).alias("options")
        )
    )

    def is_overlap(candidate: Column) -> Column:
        return candidate.position >= (F.col("piece") + 1) * chunk_size

    has_next = is_overlap(F.element_at(candidates, -1))
    has_previous = candidates[0].follows
    matrices = F.arrow_udf(_compute_chunk_cost_matrices, "ARRAY<ARRAY<ARRAY<DOUBLE>>>")(
        *(candidates[name] for name in _FIELDS)
    )
    direction, costs = F.col("step"), F.col("costs")
    boundary_costs_df = (
        chunks_df.filter(has_next | has_previous)
        .select(
            "deviceId",
            "piece",
            F.array(has_next, has_previous).alias("crosses"),
            F.posexplode(matrices),
        )
        .filter(F.col("crosses")[F.col("pos")])
        .select(
            "deviceId",
            (1 - 2 * F.col("pos")).cast("long").alias("step"),
            "piece",
            "col",
        )
        .repartition("deviceId", direction)
        .sortWithinPartitions("deviceId", direction, F.col("piece") * direction)
        .mapInArrow(
            _propagate_chunk_costs,
            "deviceId STRING, step LONG, piece LONG, costs ARRAY<DOUBLE>",
        )
        .groupBy("deviceId", "piece")
        .agg(
            F.max(F.when(direction > 0, costs)).alias("before"),
            F.max(F.when(direction < 0, F.reverse(costs))).alias("after"),
        )
    )

    def add_boundary_costs(candidate: Column, index: Column) -> Column:
        boundary_costs = F.get("before", index), F.get(
            "after", F.size(candidates) - 1 - index
        )
        return candidate.withField(
            "cost",
            candidate.cost
            + sum(F.coalesce(cost, F.lit(0.0)) for cost in boundary_costs),
        )

    return (
        chunks_df.join(boundary_costs_df, ["deviceId", "piece"], "left")
        .withColumn("options", F.transform(candidates, add_boundary_costs))
        .withColumn(
            "chosen", F.explode(filter_array_items(candidates, _FIELDS, cheapest_way))
        )
        .filter(~is_overlap(F.col("chosen")))
        .select("deviceId", "chosen.*")
    )
