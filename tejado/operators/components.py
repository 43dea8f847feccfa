"""Connected components of a table of links, by turning each component into a star.

Each step joins every node's neighbours to the smallest of them, first the larger neighbours, then
the smaller ones. Links never multiply, the number of steps grows with the logarithm of the number of
nodes, and each step is a table on shared storage, so a lost executor costs one step.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tejado import session
from tejado.plans.output import save_table


def _smaller_last(a, b) -> list:
    return [F.greatest(a, b).alias("node"), F.least(a, b).alias("root")]


def components(links: DataFrame, a: str, b: str) -> DataFrame:
    """(node, root): the smallest node of its component for every node that isn't itself the smallest.

    ``links`` holds pairs of nodes in columns ``a`` and ``b``, in any direction and repeated at will.
    """
    folder = session.run_dir(links.sparkSession, "components")
    edges = links.where(F.col(a) != F.col(b)).select(*_smaller_last(F.col(a), F.col(b))).distinct()
    step = 0
    while True:
        edges = save_table(edges, f"{folder}/edges-{step}")
        both = edges.select("node", F.col("root").alias("near")).unionByName(edges.select(F.col("root").alias("node"), F.col("node").alias("near")))
        nearest = both.groupBy("node").agg(F.min("near").alias("nearest"), F.count(F.lit(1)).alias("n"))
        nearest = save_table(nearest, f"{folder}/nearest-{step}")
        # In a star, a node with a smaller neighbour has no other one.
        if nearest.where("nearest < node AND n > 1").isEmpty():
            return edges
        centre = F.least("node", "nearest")
        larger = both.where("near > node").join(nearest, "node").select(F.col("near").alias("node"), centre.alias("root")).distinct()
        larger = save_table(larger, f"{folder}/larger-{step}")
        smallest = larger.groupBy("node").agg(F.min("root").alias("smallest"))
        moved = larger.join(smallest, "node").where("root <> smallest").select(F.col("root").alias("node"), F.col("smallest").alias("root"))
        edges = moved.unionByName(smallest.withColumnRenamed("smallest", "root")).distinct()
        step += 1
