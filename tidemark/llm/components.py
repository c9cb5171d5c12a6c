"""Connected components using the alternating large-star/small-star algorithm (Kiveris et al., 2014).

The edge count never grows, and the number of iterations is logarithmic in component size.
No component or adjacency list is ever collected in one place.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, count_if, when

from tidemark.distributed.joins import join_lookup_table
from tidemark.distributed.sizing import get_task_count
from tidemark.distributed.staging import materialize, materialize_with_metrics
from tidemark.functions.frames import explode_variants


def connected_components(edges: DataFrame) -> DataFrame:
    """Return every ``node`` in ``edges`` with its ``root``, the smallest node in its component.

    ``edges`` must have two integer columns, ``high`` and ``low``, with ``high > low``.
    """
    high, low = col("high"), col("low")
    edges, edge_count = materialize_with_metrics(edges.select(high, low).distinct())
    while True:
        num_tasks = get_task_count(edges.sparkSession, 2 * edge_count)
        endpoints = edges.coalesce(num_tasks).select(
            explode_variants({"node": high, "lower": low}, {"node": low})
        )
        nodes = endpoints.groupBy("node").agg(
            coalesce(F.min("lower"), "node").alias("root"),
            ((count("lower") > 0) & (count("*") > 1)).alias("unsettled"),
        )
        nodes, node_count, unconverged_count = materialize_with_metrics(
            nodes.coalesce(num_tasks), count_if("unsettled")
        )
        if not unconverged_count:
            return nodes.select("node", "root")

        # Large-star: connect each node's larger neighbours to the minimum of its neighbourhood.
        min_neighbours = nodes.select(col("node").alias("low"), "root")
        joined = join_lookup_table(
            edges, min_neighbours, "low", spread_by=["high"], table_count=node_count
        )
        edges = materialize(
            joined.select(high, col("root").alias("low")).distinct().coalesce(num_tasks)
        )

        # Small-star: connect each node and its smaller neighbours to its minimum neighbour.
        min_neighbours = (
            edges.groupBy(high).agg(F.min(low).alias("root")).coalesce(num_tasks)
        )
        joined = join_lookup_table(
            edges, min_neighbours, "high", spread_by=["low"], table_count=node_count
        )
        new_high = when(low == col("root"), high).otherwise(low)
        edges = joined.select(new_high.alias("high"), col("root").alias("low"))
        edges, edge_count = materialize_with_metrics(
            edges.distinct().coalesce(num_tasks)
        )
