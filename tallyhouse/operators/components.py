"""Connected components using alternating large-star and small-star steps.

See Kiveris et al., "Connected Components in MapReduce and Beyond" (2014). The number of iterations
is logarithmic in path length, the edge count never increases, and each step is an aggregation and a
join. A large component converges to a star around one node, so the joins salt the edges of such
high-degree nodes (*hubs*) to avoid collecting all of their neighbours in one task.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    coalesce,
    col,
    count,
    count_if,
    explode,
    greatest,
    least,
    lit,
    pmod,
    sequence,
    when,
    xxhash64,
)

from tallyhouse.functions.columns import all_not_null
from tallyhouse.operators.combine import union_by_name
from tallyhouse.session import shuffle_partitions
from tallyhouse.sources.scratch import materialize

# Keep salt buckets smaller than a partition, since several will hash to the same partition.
SALTS_PER_PARTITION = 8
MIN_EDGES_PER_SALT = 100


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each ``node`` with its ``component``, identified by the smallest node ID in it.

    Only nodes with an edge to another node are returned.

    :param edges: two columns of node IDs; edge direction is ignored.
    """
    endpoints = edges.columns
    total_salts = SALTS_PER_PARTITION * shuffle_partitions(edges.sparkSession)
    edges = edges.select(
        greatest(*endpoints).alias("high"), least(*endpoints).alias("low")
    )
    edges = edges.where(col("high") != col("low"))
    # The graph has converged to stars once every node with a smaller neighbour has degree 1.
    is_unconverged = all_not_null("least") & (col("degree") > 1)
    while True:
        edges = materialize(edges.distinct())
        nodes = materialize(_compute_node_stats(edges))
        n_unconverged, total_degree = nodes.agg(
            count_if(is_unconverged), F.sum("degree")
        ).first()
        if not n_unconverged:
            return nodes.select("node", coalesce("least", "node").alias("component"))
        # At most ``total_salts`` nodes need salting at any graph size, so the broadcast is safe.
        n_salts = ceil(
            col("degree") / max(MIN_EDGES_PER_SALT, total_degree / total_salts)
        )
        hubs = broadcast(
            nodes.select("node", n_salts.alias("lanes")).where("lanes > 1")
        )
        hashed_edges = edges.withColumn("draw", xxhash64("high", "low"))
        edges = _small_star(_large_star(hashed_edges, nodes, hubs), hubs)


def _compute_node_stats(edges: DataFrame) -> DataFrame:
    """Return each node's ``degree`` and minimum neighbour (``least``), if smaller than the node."""
    endpoints = union_by_name(
        edges.toDF("node", "least"), edges.select(col("low").alias("node"))
    )
    return endpoints.groupBy("node").agg(
        F.min("least").alias("least"), count("*").alias("degree")
    )


def _large_star(edges: DataFrame, nodes: DataFrame, hubs: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum of the node and its neighbours."""
    joined = _with_min_neighbour(edges, "low", nodes.where(all_not_null("least")), hubs)
    return joined.select("high", coalesce("least", "low").alias("low"), "draw")


def _small_star(edges: DataFrame, hubs: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to its minimum neighbour."""
    nodes = edges.groupBy(col("high").alias("node")).agg(F.min("low").alias("least"))
    new_high = when(col("low") == col("least"), col("high")).otherwise(col("low"))
    joined = _with_min_neighbour(edges, "high", nodes, hubs)
    return joined.select(new_high.alias("high"), col("least").alias("low"))


def _with_min_neighbour(
    edges: DataFrame, endpoint: str, nodes: DataFrame, hubs: DataFrame
) -> DataFrame:
    """Add the minimum neighbour (``least``) of each edge's ``endpoint`` using a salted join.

    Each hub's row in ``nodes`` is replicated once per salt.
    """
    n_salts = coalesce("lanes", lit(1))
    keyed_edges = edges.withColumn("node", col(endpoint)).join(hubs, "node", "left")
    replicated = nodes.join(hubs, "node", "left").select(
        "node", "least", explode(sequence(lit(0), n_salts - 1)).alias("lane")
    )
    return keyed_edges.withColumn("lane", pmod("draw", n_salts)).join(
        replicated, ["node", "lane"], "left"
    )
