"""Connected components of a link table, by alternating star contractions."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paystream.session import shared_dir


def _nearest(links: DataFrame) -> DataFrame:
    """Each link (a, b) with `least`, the smallest of a and everything a links to."""
    least = links.groupBy("a").agg(F.least(F.col("a"), F.min("b")).alias("least"))
    return links.join(least, "a")


def connected_components(links: DataFrame) -> DataFrame:
    """Links (a long, b long) to (node, component): the smallest node that each node reaches.

    Every step moves nodes to the smallest neighbour known on either side, so
    a chain of n nodes takes about log n steps. Minima are combined before a
    shuffle and hot nodes are split by the join, so no node's links are held
    together. Only nodes with a link to another node are returned.
    """
    shared_dir(links.sparkSession)
    links = links.select("a", "b").filter("a <> b").checkpoint()
    before = None
    while True:
        both = links.union(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        larger = _nearest(both).filter("b > a").select(F.col("b").alias("a"), F.col("least").alias("b"))
        falling = larger.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).filter("a <> b").distinct()
        smaller = _nearest(falling)
        links = (
            smaller.select(F.col("b").alias("a"), F.col("least").alias("b"))
            .union(smaller.select("a", F.col("least").alias("b")))
            .filter("a <> b")
            .distinct()
            .checkpoint()
        )
        now = links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == before:
            break
        before = now
    roots = links.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct()
    return links.select(F.col("a").alias("node"), F.col("b").alias("component")).union(roots)
