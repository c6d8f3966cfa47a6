"""Connected components of an undirected graph given as an edge DataFrame.

Labels start as the smallest id among a vertex and its neighbours. Every round takes
the smallest label among the neighbours and then the label's own label, which halves
long chains. Each step is a join and a grouped minimum, so vertices of high degree are
combined map-side. The edges are written to the checkpoint folder once and the labels
once a round: nothing is computed twice, and a lost executor takes no state with it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cartflow.session import ensure_shared_checkpoints


def connected_components(edges: DataFrame, src: str = "src", dst: str = "dst") -> DataFrame:
    """``(vertex, component)``: component is the smallest vertex id in the vertex's component.

    Only vertices with at least one edge appear. Edges with a NULL end are ignored.
    Rounds go on until no label changes, however long that takes.
    """
    ensure_shared_checkpoints(edges.sparkSession)
    one_way = edges.select(F.col(src).alias("vertex"), F.col(dst).alias("neighbour")).dropna()
    both = one_way.unionByName(one_way.select(F.col("neighbour").alias("vertex"), F.col("vertex").alias("neighbour")))
    both = both.distinct().checkpoint()
    labels = both.groupBy("vertex").agg(F.min("neighbour").alias("smallest"))
    labels = labels.select("vertex", F.least("vertex", "smallest").alias("label")).checkpoint()
    while True:
        offered = (
            both.join(labels, "vertex").groupBy(F.col("neighbour").alias("vertex")).agg(F.min("label").alias("offer"))
        )
        stepped = labels.join(offered, "vertex").select(
            "vertex", F.col("label").alias("old"), F.least("label", "offer").alias("label")
        )
        next_hop = labels.select(F.col("vertex").alias("label"), F.col("label").alias("hop"))
        stepped = stepped.join(next_hop, "label").select("vertex", "old", F.least("label", "hop").alias("label")).checkpoint()
        labels = stepped.select("vertex", "label")
        if stepped.where("label < old").isEmpty():
            return labels.withColumnRenamed("label", "component")
