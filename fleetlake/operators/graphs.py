"""Connected components and shortest paths over edge tables.

Both algorithms iterate to convergence and materialize each iteration to shared storage to survive
executor loss. To minimise iterations, both do as much as possible within tasks, on bounded chunks.
"""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetlake.functions.batches import coalesce_batches
from fleetlake.functions.columns import create_literal_df
from fleetlake.functions.geo import CELL
from fleetlake.operators.joins import lookup_join
from fleetlake.tuning import EDGES_PER_CHUNK
from fleetlake.workspace import materialize, materialize_and_count

# Side length, in cells, of the square tile in which one task computes shortest paths.
TILE_CELLS = 64

_COST_SCHEMA = "cell_y INT, cell_x INT, cost DOUBLE"


def min_component_labels(
    node_count: int, src: np.ndarray, dst: np.ndarray
) -> np.ndarray:
    """Label each node from 0 to ``node_count - 1`` with the minimum node ID in its connected component."""
    labels = np.arange(node_count)
    while (labels[src] != labels[dst]).any():
        np.minimum.at(
            labels,
            np.maximum(labels[src], labels[dst]),
            np.minimum(labels[src], labels[dst]),
        )
        while (labels[labels] != labels).any():
            labels = labels[labels]
    return labels


def _to_star_edges(edges_df: DataFrame, seed: int) -> DataFrame:
    """Replace each chunk of edges with star graphs that preserve its connectivity.

    A star has an edge from each node to its centre, which is its lowest-ranked node.
    """
    chunk_size = EDGES_PER_CHUNK.of(edges_df)

    def build_stars(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in coalesce_batches(batches, chunk_size):
            nodes = pa.concat_arrays([chunk["src"], chunk["dst"]]).dictionary_encode()
            endpoint_indices = nodes.indices.to_numpy()
            ranks = np.empty(len(nodes.dictionary), dtype=np.int64)
            ranks[endpoint_indices] = np.concatenate(
                [chunk["src_rank"], chunk["dst_rank"]]
            )
            rank_order = np.argsort(ranks)
            centres = min_component_labels(
                len(ranks), *np.split(np.argsort(rank_order)[endpoint_indices], 2)
            )
            node_ids = nodes.dictionary.take(rank_order)
            yield pa.record_batch({"src": node_ids, "dst": node_ids.take(centres)})

    return edges_df.select(
        "src", "dst", _rank("src", seed), _rank("dst", seed)
    ).mapInArrow(build_stars, edges_df.schema)


def _rank(node_column: str, seed: int) -> Column:
    return F.xxhash64(node_column, F.lit(seed)).alias(f"{node_column}_rank")


class _NodeMapping(NamedTuple):
    """A lookup ``table`` that maps each of ``size`` nodes to the node it is merged ``into``."""

    table: DataFrame
    size: int

    def applied(self, df: DataFrame, column: str) -> DataFrame:
        """Remap the node IDs in ``column``, leaving IDs that are not in the table unchanged."""
        joined_df = lookup_join(
            df, self.table.toDF(column, "merged"), [column], self.size
        )
        return joined_df.withColumn(column, F.coalesce("merged", column)).select(
            df.columns
        )


def _contract_edges(edges_df: DataFrame, seed: int) -> tuple[_NodeMapping, DataFrame]:
    """Run one contraction iteration and return its node mapping and the remaining edges."""
    stars_df = _to_star_edges(edges_df, seed)
    both_directions = F.array(
        F.struct("src", "dst"),
        F.struct(stars_df.dst.alias("src"), stars_df.src.alias("dst")),
    )
    stars_df = materialize(stars_df.select(F.inline(both_directions)))
    min_neighbours_df = stars_df.groupBy("src").agg(
        F.min_by("dst", _rank("dst", seed)).alias("into")
    )
    mapping = _NodeMapping(*materialize_and_count(min_neighbours_df))
    contracted_df = mapping.applied(mapping.applied(stars_df, "src"), "dst")
    return mapping, contracted_df.filter(F.col("src") < F.col("dst")).distinct()


def with_connected_components(
    df: DataFrame, node_column: str, edges_df: DataFrame
) -> DataFrame:
    """Add the connected ``component`` of each node in ``node_column``, given undirected ``src``/``dst`` edges.

    A component is identified by one of its node IDs, and an isolated node is its own component.
    Uses randomised contraction (Bögeholz, Brand and Todor, 2020): every node merges into its
    lowest-ranked neighbour, with ranks rehashed in each iteration. The graph shrinks by a constant
    factor per iteration, even if it is one long chain, until the remaining edges fit in a single chunk.
    """
    mappings = []
    edges_df, edge_count = materialize_and_count(edges_df.select("src", "dst"))
    while edge_count > EDGES_PER_CHUNK.of(edges_df):
        mapping, edges_df = _contract_edges(edges_df, seed=len(mappings))
        mappings.append(mapping)
        edges_df, edge_count = materialize_and_count(edges_df)

    combined_mapping = _NodeMapping(
        *materialize_and_count(_to_star_edges(edges_df.coalesce(1), seed=len(mappings)))
    )
    for previous_mapping in reversed(mappings):
        combined_mapping = _NodeMapping(
            materialize(combined_mapping.applied(previous_mapping.table, "into")),
            previous_mapping.size,
        )
    return combined_mapping.applied(
        df.withColumn("component", F.col(node_column)), "component"
    )


def _relax_tile_costs(links: pa.Table) -> pa.Table:
    """Compute minimum costs from one tile's cells by edge relaxation, given the known costs at link destinations."""
    cells = np.concatenate(
        [
            np.column_stack([links["cell_y"], links["cell_x"]]),
            np.column_stack([links["to_y"], links["to_x"]]),
        ]
    )
    cells, endpoint_indices = np.unique(cells, axis=0, return_inverse=True)
    src, dst = np.split(endpoint_indices.ravel(), 2)
    link_costs = links["cost"].to_numpy()
    min_costs = np.full(len(cells), np.inf)
    min_costs[dst] = links["onward"].fill_null(np.inf).to_numpy()
    while (min_costs[dst] + link_costs < min_costs[src]).any():
        np.minimum.at(min_costs, src, min_costs[dst] + link_costs)
    reachable = np.unique(src[np.isfinite(min_costs[src])])
    return pa.table(
        {
            "cell_y": cells[reachable, 0],
            "cell_x": cells[reachable, 1],
            "cost": min_costs[reachable],
        }
    )


def shortest_path_costs_to(
    links: DataFrame, target: tuple[int, int], tile_cells: int = TILE_CELLS
) -> DataFrame:
    """Return the minimum total ``cost`` to the ``target`` cell from every grid cell that can reach it.

    ``links`` are directed edges from ``cell_y, cell_x`` to a nearby cell ``to_y, to_x`` with a
    non-negative ``cost``. Each iteration resolves all paths within each map tile, so the number of
    iterations depends on how many tiles a path crosses, not on how many links it has.
    """
    links = materialize(links.select(*CELL, "to_y", "to_x", "cost"))
    costs_df = create_literal_df(links.sparkSession, [(*target, 0.0)], _COST_SCHEMA)
    tile_keys = [F.floor(F.col(axis) / tile_cells) for axis in CELL]
    while True:
        candidate_costs_df = (
            links.join(
                costs_df.toDF("to_y", "to_x", "onward"), ["to_y", "to_x"], "left"
            )
            .groupBy(*tile_keys)
            .applyInArrow(_relax_tile_costs, _COST_SCHEMA)
        )
        comparison_df = candidate_costs_df.join(
            costs_df.toDF(*CELL, "old_cost"), list(CELL), "left"
        )
        updates_df, update_count = materialize_and_count(
            comparison_df.filter(
                F.isnull("old_cost") | (F.col("cost") < F.col("old_cost"))
            ).drop("old_cost")
        )
        if not update_count:
            return costs_df
        costs_df = materialize(
            costs_df.unionByName(updates_df)
            .groupBy(*CELL)
            .agg(F.min("cost").alias("cost"))
        )
