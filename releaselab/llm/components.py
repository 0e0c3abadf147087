"""Connected components of a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from releaselab.llm.salting import salted_join
from releaselab.llm.storage import checkpointed


def _hung(links: DataFrame, to_smaller: bool) -> DataFrame:
    """Hang neighbours onto the least node around: of each node, the smaller neighbours or the larger ones.

    Minima per node start before the shuffle, and nodes with very many links are spread over tasks.
    """
    both = links if to_smaller else links.union(links.select("b", "a"))
    least = both.groupBy("a").agg(F.min("b").alias("m")).select("a", F.least("a", "m").alias("m"))
    joined = salted_join(both, least, "a")
    if to_smaller:
        out = joined.select(F.col("b").alias("a"), F.col("m").alias("b")).union(least)
    else:
        out = joined.where("b > a").select(F.col("b").alias("a"), F.col("m").alias("b"))
    return out.where("a > b").distinct()


def connected_components(links: DataFrame) -> DataFrame:
    """The smallest node that each node of ``links`` (a, b) reaches: node, component.

    Each round hangs larger neighbours, then smaller ones, onto the least node
    around, until every node hangs on its component's smallest one. A path of n
    links takes about log n rounds. Null ends and links of a node to itself are
    ignored.
    """
    links = checkpointed(links.where("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct())
    before = (links.count(),)
    while True:
        links = checkpointed(_hung(_hung(links, False), True), before[0])
        state = links.agg(F.count("*"), F.bit_xor(F.xxhash64("a", "b")), F.sum(F.pmod(F.xxhash64("b", "a"), F.lit(1 << 31)))).first()
        if state == before:
            return links.select(F.col("a").alias("node"), F.col("b").alias("component")).union(
                links.select("b", "b").distinct())
        before = state
