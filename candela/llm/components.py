"""Connected components of a graph given as a table of links, by alternating large-star and small-star.

A large-star step links the larger neighbours of every node to its smallest
neighbour; a small-star step does so with the node and its smaller neighbours.  The
links of a component soon form one star around its smallest node.  No step gathers
the neighbours of a node in one place: their minimum is aggregated on the way, and
joined back with tables that Spark can split where one node has most of the links.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from candela.llm.common import stored


def large_star(links: DataFrame) -> DataFrame:
    both = links.unionByName(links.select(F.col("low").alias("high"), F.col("high").alias("low")))
    least = stored(both.groupBy("high").agg(F.least(F.min("low"), "high").alias("least")))
    return both.where("low > high").join(least, "high").select(F.col("low").alias("high"), F.col("least").alias("low")).distinct()


def small_star(links: DataFrame) -> DataFrame:
    least = stored(links.groupBy("high").agg(F.min("low").alias("least")))
    moved = links.join(least, "high").where("low > least").select(F.col("low").alias("high"), F.col("least").alias("low"))
    return moved.unionByName(least.withColumnRenamed("least", "low")).distinct()


def all_stars(links: DataFrame) -> bool:
    """Whether every node is either the centre of a star or linked to one centre only."""
    ends = (links.select(F.col("high").alias("node"), F.lit(1).alias("up"))
            .unionByName(links.select(F.col("low").alias("node"), F.lit(0).alias("up"))))
    nodes = ends.groupBy("node").agg(F.sum("up").alias("ups"), F.min("up").alias("least"))
    return not nodes.where("ups > 1 or ups = 1 and least = 0").agg(F.count("*")).first()[0]


def components(links: DataFrame) -> DataFrame:
    """From pairs ``low`` < ``high`` to one row (``high``, ``low``) for each node but the smallest: the node and the smallest of its component."""
    links = stored(links.select("high", "low").distinct())
    while not all_stars(links):
        links = stored(small_star(stored(large_star(links))))
    return links
