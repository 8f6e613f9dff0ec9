"""Cluster similar members within groups of any size, without materializing all pairs.

Members are compared in *tiles* of bounded size. Each tile skips pairs that are already connected
and emits fewer edges than it has members. A small group fits in one tile. A large one takes two
passes:

1. The group is split into blocks, and each block shares a tile with the next. This takes linear
   time and connects nearly all members of a group of duplicates.
2. The *unmatched* members, those still outside the group's largest component, are compared with
   every other member.

No connection is missed, and only members that are not duplicates of the rest need more than linear
work.
"""

from collections.abc import Callable, Iterator
from typing import Protocol

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    coalesce,
    col,
    collect_list,
    explode,
    greatest,
    isnull,
    least,
    lit,
    pmod,
    sequence,
    struct,
    transform,
    when,
    xxhash64,
)

from tableferry.operators.graphs import connected_components
from tableferry.operators.lookup import Lookup
from tableferry.sources.workspace import materialize


class TileComparator(Protocol):
    """Compares the members of one tile, identified by their index in the tile."""

    def candidates(self, index: int, other_indices: np.ndarray) -> np.ndarray:
        """Return the subset of ``other_indices`` that passes a cheap similarity prefilter."""

    def confirms(self, index: int, other_index: int) -> bool:
        """Return whether the two members of a candidate pair are similar."""


# Factory that builds a tile's comparator from its payloads.
Matcher = Callable[[pa.StructArray], TileComparator]


def connect_similar(
    members: DataFrame, matcher: Matcher, block_weight: int
) -> DataFrame:
    """Return ``node, component`` for every node that is similar to another in one of its groups.

    ``members`` has ``group``, ``node``, a ``weight`` of at least 1 representing its memory cost, and
    a ``payload`` struct for the matcher. A tile's weight is at most about twice ``block_weight``.
    """
    members = materialize(members)
    n_blocks = ceil(F.sum("weight") / block_weight).alias("blocks")
    large_groups = Lookup(
        members.groupBy("group").agg(n_blocks).filter("blocks > 2"), "group"
    )
    block_id = _block_id("blocks")
    tile_ids = when(isnull("blocks"), array(lit(0))).otherwise(
        array(block_id, (block_id + 1) % col("blocks"))
    )
    edges = _link_within_tiles(
        large_groups.join(members, "left").withColumn("component", col("node")),
        tile_ids,
        matcher,
    )
    if large_groups.is_empty():
        return connected_components(edges)

    initial_components = Lookup(connected_components(edges), "node")
    labelled = initial_components.join(
        large_groups.join(members, "left_semi"), "left"
    ).withColumn("component", coalesce("component", "node"))
    extra_edges = _link_unmatched_members(labelled, matcher, block_weight)
    return connected_components(extra_edges.union(initial_components.table))


def _block_id(n_blocks_col: str) -> Column:
    return pmod(xxhash64("group", "node"), col(n_blocks_col))


def _link_unmatched_members(
    labelled: DataFrame, matcher: Matcher, block_weight: int
) -> DataFrame:
    """Find edges for members outside their group's largest component.

    Blocks of unmatched members are numbered first, and each shares a tile with every block.
    """
    largest_component = F.max(struct("weight", "component"))
    unresolved_groups = (
        labelled.groupBy("group", "component")
        .agg(F.sum("weight").alias("weight"))
        .groupBy("group")
        .agg(
            largest_component["component"].alias("main"),
            ceil(largest_component["weight"] / block_weight).alias("main_blocks"),
            ceil((F.sum("weight") - largest_component["weight"]) / block_weight).alias(
                "stray_blocks"
            ),
        )
        .filter("stray_blocks > 0")
    )
    is_unmatched = col("component") != col("main")
    n_unmatched_blocks = col("stray_blocks")
    block_id = when(is_unmatched, _block_id("stray_blocks")).otherwise(
        n_unmatched_blocks + _block_id("main_blocks")
    )
    n_paired_blocks = when(
        is_unmatched, n_unmatched_blocks + col("main_blocks")
    ).otherwise(n_unmatched_blocks)
    tile_ids = transform(
        sequence(lit(0), n_paired_blocks - 1),
        lambda other_id: greatest(block_id, other_id) * n_unmatched_blocks
        + least(block_id, other_id),
    )
    return _link_within_tiles(
        Lookup(unresolved_groups, "group").join(labelled), tile_ids, matcher
    )


def _link_within_tiles(
    members: DataFrame, tile_ids: Column, matcher: Matcher
) -> DataFrame:
    """Return edges ``a, b`` between the components found to be connected within each tile."""

    def find_edges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            edges = [
                edge
                for tile in batch["members"]
                for edge in _spanning_forest(tile.values, matcher)
            ]
            a, b = np.array(edges, np.int64).reshape(-1, 2).T
            yield pa.record_batch({"a": a, "b": b})

    return (
        members.withColumn("tile", explode(tile_ids))
        .groupBy("group", "tile")
        .agg(collect_list(struct("component", "payload")).alias("members"))
        .select("members")
        .mapInArrow(find_edges, "a bigint, b bigint")
        .distinct()
    )


def _spanning_forest(
    tile: pa.StructArray, matcher: Matcher
) -> Iterator[tuple[int, int]]:
    components = tile.field("component").to_numpy().copy()
    comparator = matcher(tile.field("payload"))
    for i in range(len(tile) - 1):
        unconnected = i + 1 + np.flatnonzero(components[i + 1 :] != components[i])
        if not len(unconnected):
            return
        for j in comparator.candidates(i, unconnected).tolist():
            lower, higher = sorted((components[i], components[j]))
            if lower != higher and comparator.confirms(i, j):
                components[components == higher] = lower
                yield lower, higher
