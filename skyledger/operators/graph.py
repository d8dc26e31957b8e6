"""The route network as a graph: connected components and fewest-hop reachability.

Both are iterative DataFrame joins over the distinct city links (bounded by
the number of city pairs, not the number of trips). Each round is a few joins and
grouped minima; lineage is cut with ``checkpoint()`` so long iterations keep a
short plan. Iteration stops as soon as a round changes nothing.
"""

from __future__ import annotations

import itertools

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skyledger.sources.storage import ensure_checkpoint_dir


def city_links(trips: DataFrame) -> DataFrame:
    """Distinct directed (src, dst) links of trips with both cities present."""
    return (trips.where(F.col("origin_city").isNotNull() & F.col("destination_city").isNotNull())
            .select(F.col("origin_city").alias("src"), F.col("destination_city").alias("dst")).distinct())


def component_labels(links: DataFrame) -> DataFrame:
    """Smallest node of each node's component, for the nodes of ``links`` (``a``, ``b``).

    Alternates two steps until nothing changes: each node's larger neighbours are linked to
    its smallest neighbour, then its smaller ones. The links become stars around the smallest
    nodes after about as many rounds as the logarithm of the longest path. Neighbours are
    only reduced to their minimum and joined, never gathered. Each round is checkpointed.

    Returns ``node`` and ``component``. Links from a node to itself and repeats are allowed.
    """
    ensure_checkpoint_dir(links.sparkSession)
    nodes = links.select(F.explode(F.array("a", "b")).alias("node")).distinct()
    downward = links.where("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
    stars = downward.distinct().checkpoint()
    state = None
    while True:
        both = stars.union(stars.select("b", "a"))
        least = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("least"))
        larger = both.where("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("least").alias("b")).distinct()
        smaller = larger.join(larger.groupBy("a").agg(F.min("b").alias("least")), "a")
        stars = smaller.select(F.explode(F.array("a", "b")).alias("a"), F.col("least").alias("b"))
        stars = stars.where("a != b").distinct().checkpoint()
        before, state = state, stars.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == before:
            break
    labels = stars.select(F.col("a").alias("node"), "b")
    return nodes.join(labels, "node", "left").select("node", F.coalesce("b", "node").alias("component"))


def connected_components(trips: DataFrame) -> DataFrame:
    """Each city with the smallest city name of its undirected connected part, and the part's size."""
    labels = component_labels(city_links(trips).toDF("a", "b")).withColumnRenamed("node", "city")
    sizes = labels.groupBy("component").agg(F.count("*").alias("component_size"))
    return labels.join(sizes, "component").select("city", "component", F.col("component_size").cast("bigint"))


def reachability_hops(trips: DataFrame, origin: str) -> DataFrame:
    """Fewest directed legs from ``origin`` to each reachable city (breadth-first, one join per level)."""
    ensure_checkpoint_dir(trips.sparkSession)
    links = city_links(trips).where(F.col("src") != F.col("dst")).checkpoint(eager=True)
    spark = trips.sparkSession
    visited = spark.createDataFrame([(origin, 0)], "city string, hops int")
    frontier = visited
    for level in itertools.count(1):
        reached = (frontier.join(links, frontier.city == links.src).select(F.col("dst").alias("city")).distinct()
                   .join(visited, "city", "left_anti").withColumn("hops", F.lit(level)))
        reached = reached.checkpoint(eager=True)
        if reached.limit(1).count() == 0:
            break
        visited = visited.unionByName(reached).checkpoint(eager=True)
        frontier = reached
    return visited
