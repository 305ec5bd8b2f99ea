"""Find connected components of matching pairs within groups, without materializing the pairs.

Each task compares the group members that are not yet connected and emits one edge per member.
A group too large for one task is split into blocks, and a small sample of members is replicated to
every block, which connects a large cluster of near-duplicates in linear time. Members still outside
the group's largest component are then compared with all others in tiles (pairs of blocks), so no
match is missed.
"""

from collections.abc import Callable, Iterator
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    coalesce,
    col,
    explode,
    greatest,
    least,
    lit,
    pmod,
    sequence,
    struct,
    when,
    xxhash64,
)

from tallyhouse.llm.arrays import numbers
from tallyhouse.llm.batches import Batches, Columns, group_offsets, map_groups
from tallyhouse.llm.corpus import WRITE_SETTINGS, stored
from tallyhouse.operators.components import connected_components
from tallyhouse.operators.joins import lookup_join
from tallyhouse.session import overridden

# The sample replicated to every block of a group takes about 1 / SCOUT_PARTS of a block's weight.
SCOUT_PARTS = 16

# Takes a batch and returns a function that tests which candidate rows match a given row.
Matcher = Callable[[pa.RecordBatch], Callable[[int, np.ndarray], np.ndarray]]


def link_groups(
    members: DataFrame, features: DataFrame, matcher: Matcher, block_weight: int
) -> DataFrame:
    """Return ``doc_id, component`` (the component's minimum id) for each document with a match.

    :param members: materialized rows of ``group, doc_id, weight``. Groups may overlap.
    :param features: materialized rows of ``doc_id`` and the columns that the matcher reads.
    """

    def find_edges(cells: DataFrame) -> DataFrame:
        rows = cells.select("cell", "side", "doc_id", "component").join(
            features, "doc_id"
        )
        kernel = partial(_link_cells, matcher=matcher)
        return map_groups(rows, ["cell"], kernel, "doc_id long, component long")

    def find_components(edges: DataFrame) -> DataFrame:
        with overridden(members.sparkSession, WRITE_SETTINGS):
            return connected_components(edges).withColumnRenamed("node", "doc_id")

    block_counts = members.groupBy("group").agg(
        ceil(F.sum("weight") / block_weight).alias("blocks")
    )
    large_groups = stored(block_counts.where("blocks > 1"))
    components = find_components(
        find_edges(
            _assign_blocks(lookup_join(members, large_groups, ["group"], "left"))
        )
    )
    if large_groups.isEmpty():
        return components
    labelled = lookup_join(members, large_groups, ["group"], "left_semi").join(
        components, "doc_id", "left"
    )
    labelled = labelled.withColumn("component", coalesce("component", "doc_id"))
    return find_components(
        components.union(find_edges(_assign_tiles(labelled, block_weight)))
    )


def _assign_blocks(members: DataFrame) -> DataFrame:
    n_blocks = coalesce("blocks", lit(1))
    is_replicated = pmod(F.hash("doc_id"), SCOUT_PARTS * n_blocks) == 0
    hashed_block = array(pmod(xxhash64("doc_id"), n_blocks))
    block_ids = when(is_replicated, sequence(lit(0), n_blocks - 1)).otherwise(
        hashed_block
    )
    return members.withColumn("block", explode(block_ids)).withColumns(
        {
            "cell": xxhash64("group", "block"),
            "side": lit(False),
            "component": col("doc_id"),
        }
    )


def _assign_tiles(members: DataFrame, block_weight: int) -> DataFrame:
    """Pair each block outside a group's largest component (core) with every block of the group."""
    component_weights = members.groupBy("group", "component").agg(
        F.sum("weight").alias("weight")
    )
    layout = component_weights.groupBy("group").agg(
        F.max(struct("weight", "component"))["component"].alias("core"),
        ceil(F.max("weight") / block_weight).alias("inner"),
        ceil((F.sum("weight") - F.max("weight")) / block_weight).alias("outer"),
    )
    n_inner = col("inner")
    n_outer = col("outer")
    doc_hash = xxhash64("doc_id")
    is_core = col("component") == col("core")
    block_id = when(is_core, n_outer + pmod(doc_hash, n_inner)).otherwise(
        pmod(doc_hash, n_outer)
    )
    partners = sequence(lit(0), when(is_core, n_outer).otherwise(n_outer + n_inner) - 1)
    tile_id = xxhash64(
        "group", least(block_id, "partner"), greatest(block_id, "partner")
    )
    return (
        lookup_join(members, stored(layout.where(n_outer > 0)), ["group"])
        .withColumn("partner", explode(partners))
        .withColumns({"cell": tile_id, "side": block_id > col("partner")})
    )


def _link_cells(batches: Batches, matcher: Matcher) -> Iterator[Columns]:
    for batch in batches:
        match_fn = matcher(batch)
        sides = numbers(batch["side"])
        old_labels = numbers(batch["component"])
        labels = old_labels.copy()
        for start, end in pairwise(group_offsets(batch, ["cell"])):
            _merge_labels(labels[start:end], sides[start:end], match_fn, start)
        yield {
            "doc_id": old_labels[old_labels != labels],
            "component": labels[old_labels != labels],
        }


def _merge_labels(
    labels: np.ndarray, is_right: np.ndarray, match_fn: Callable, offset: int
) -> None:
    """Merge matching rows' labels in place, across a cell's two sides or within its only side."""
    is_candidate = is_right.copy() if is_right.any() else ~is_right
    for row in np.flatnonzero(~is_right):
        is_candidate[row] = False
        is_disconnected = labels != labels[row]
        if not is_disconnected.any():
            return
        candidates = np.flatnonzero(is_disconnected & is_candidate)
        if (
            len(candidates)
            and (is_match := match_fn(offset + row, offset + candidates)).any()
        ):
            to_merge = ~is_disconnected | np.isin(
                labels, labels[candidates[is_match]], kind="sort"
            )
            labels[to_merge] = labels[to_merge].min()
