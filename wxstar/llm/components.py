"""Connected components of a graph of whole-number nodes, by star contraction."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wxstar.session import fresh_dir


def _stored(edges: DataFrame) -> tuple[DataFrame, tuple]:
    """The edges as a table of their own, and a digest of them."""
    spark = edges.sparkSession
    folder = fresh_dir(spark, "components")
    edges.write.parquet(folder)
    edges = spark.read.schema("node long, root long").parquet(folder)
    return edges, tuple(edges.agg(F.count("*"), F.sum(F.xxhash64("node", "root").cast("decimal(38,0)"))).first())


def connect(links: DataFrame) -> DataFrame:
    """``node`` and ``root`` of every node that is linked to a smaller one.

    ``links`` has two columns of nodes, in any order. The root is the smallest
    node that can be reached. Each round points the neighbours of a node at
    the smallest of them, until nothing changes; the number of rounds grows
    with the logarithm of the largest component. Roots have no row.
    """
    one, other = links.columns
    larger, smaller = F.greatest(one, other), F.least(one, other)
    edges, state = _stored(links.where(F.col(one) != F.col(other)).select(larger.alias("node"), smaller.alias("root")).distinct())
    while state[0]:
        # Larger neighbours of a node are pointed at its smallest neighbour, or at itself.
        both = edges.select("node", F.col("root").alias("next")).union(edges.select("root", "node"))
        least = both.groupBy("node").agg(F.min("next").alias("least")).select("node", F.least("node", "least").alias("root"))
        large = both.where("next > node").join(least, "node").select(F.col("next").alias("node"), "root").distinct()
        # Then a node and its smaller neighbours are pointed at the smallest of these.
        least = large.groupBy("node").agg(F.min("root").alias("least"))
        small = large.join(least, "node").where("root > least").select(F.col("root").alias("node"), F.col("least").alias("root"))
        edges, new = _stored(least.select("node", F.col("least").alias("root")).union(small).distinct())
        if new == state:
            break
        state = new
    return edges
