"""Connected components by alternating large-star and small-star steps (Kiveris et al., 2014)."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, count, greatest, least, lit

from pixloom.operators.joins import lookup_join
from pixloom.storage import materialize


def connected_components(edge_list: DataFrame) -> DataFrame:
    """Map each ``node`` in a two-column edge list to its ``root``, the smallest node in its component.

    Roots have no row of their own. The number of iterations is logarithmic in the component size, and the edge
    count never grows. Neighbours only pass through aggregations and salted joins, so node degree is unrestricted.
    Each step is materialized, so losing an executor only recomputes part of one step.
    """
    node_cols = edge_list.columns
    edges = edge_list.select(
        greatest(*node_cols).alias("node"), least(*node_cols).alias("root")
    ).filter("node <> root")
    while True:
        edges = materialize(edges.distinct(), "edges")
        neighbours = edges.union(edges.select("root", lit(None)))
        nodes = neighbours.groupBy("node").agg(
            F.min("root").alias("least"), count("*").alias("degree")
        )
        # At convergence, any node with a smaller neighbour has degree 1.
        unconverged = materialize(
            nodes.filter("least IS NOT NULL AND degree > 1").drop("degree"), "unsettled"
        )
        if unconverged.isEmpty():
            return edges

        # Large-star: connect each node's larger neighbours to its smallest neighbour.
        edges_with_min = lookup_join(
            edges, unconverged.withColumnRenamed("node", "root"), ["root"], ["node"]
        )
        edges = edges_with_min.select("node", coalesce("least", "root").alias("root"))
        # Small-star: connect each node and its smaller neighbours to the smallest of them.
        min_roots = materialize(
            edges.groupBy("node").agg(F.min("root").alias("least")), "least"
        )
        edges = (
            lookup_join(edges, min_roots, ["node"], ["root"], "inner")
            .filter("root <> least")
            .select("root", "least")
        )
        edges = edges.union(min_roots).toDF("node", "root")
