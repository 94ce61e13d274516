"""Connected components of a link table, by star contraction."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rillet.llm.tables import stored


def _lowest(links: DataFrame) -> DataFrame:
    """Each ``a`` with the least id among itself and its neighbours."""
    return links.groupBy("a").agg(F.least(F.min("b"), F.first("a")).alias("low"))


def connected_components(links: DataFrame) -> DataFrame:
    """(id, component): every id that ``links`` (a, b) names, with the least id it is linked to.

    Each round hangs larger neighbours, then smaller ones, under the least
    neighbour, until every component is a star.  The number of rounds grows
    with the logarithm of the number of ids, and a round never has more links
    than the one before plus one per id.  Links of an id to itself keep it in
    the result; no links give no rows.
    """
    links = stored(links.select("a", "b").distinct(), "links")
    own = links.select(F.col("a").alias("id")).union(links.select("b")).distinct()
    links = links.where("a != b")
    before = None
    while True:
        both = links.union(links.select("b", "a"))
        large = both.join(_lowest(both), "a").where("b > a").select(F.col("b").alias("a"), F.col("low").alias("b")).distinct()
        low = _lowest(large)
        small = large.join(low, "a").where("b != low").select(F.col("b").alias("a"), F.col("low").alias("b"))
        links = stored(small.union(low.select("a", "low")).distinct(), "links")
        state = links.agg(F.count("*"), F.bit_xor(F.xxhash64("a", "b"))).first()
        if state == before:
            break
        before = state
    joined = own.join(links.withColumnRenamed("a", "id"), "id", "left")
    return joined.select("id", F.coalesce("b", "id").alias("component"))
