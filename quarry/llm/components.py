"""Connected components of a link table by alternating star rounds, entirely distributed.

Every round rewires links towards smaller ids (a large-star step, then a small-star step) until
each component is a star around its smallest id. The number of rounds grows with the logarithm
of the component size. Each round is cut from its lineage with ``checkpoint()``, so a lost
executor costs at most one round.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quarry.session import shared_root


def _signature(links: DataFrame) -> tuple:
    row = links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
    return tuple(row)


def connected_components(links: DataFrame) -> DataFrame:
    """``links`` (a, b) of non-null long ids -> (id, component), component being the smallest id reachable.

    Ids without a link to another id are left out. Repeated and reversed links are harmless; an
    empty table gives an empty table.
    """
    shared_root(links.sparkSession)
    links = links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).where("a <> b").distinct().checkpoint()
    before = None
    while (now := _signature(links)) != before:
        before = now
        both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.least("a", F.min("b")).alias("m"))
        # Large star: every larger neighbour moves to the smallest id around this one.
        links = (both.where("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("m").alias("b")).distinct())
        # Small star: smaller neighbours and the id itself move to the smallest of them.
        least = links.groupBy("a").agg(F.min("b").alias("m"))
        moved = links.join(least, "a").select(F.col("b").alias("a"), F.col("m").alias("b")).where("a <> b")
        links = moved.unionByName(least.select("a", F.col("m").alias("b"))).distinct().checkpoint()
    return links.select(F.col("a").alias("id"), F.col("b").alias("component"))
