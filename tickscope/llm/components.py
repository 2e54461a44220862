"""Connected components of a graph given as a table of edges."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def qualified(spark: SparkSession, path: str) -> str:
    """The path with the store that Spark finds it in, for tasks that open files themselves."""
    place = spark._jvm.org.apache.hadoop.fs.Path(path)
    return place.getFileSystem(spark._jsc.hadoopConfiguration()).makeQualified(place).toString()


class Workspace:
    """A new folder that all executors reach; steps are written there and read again.

    Reading a written table cuts the lineage, so a lost executor costs one step
    at most, and leaves joins whose oversized partitions Spark can split.
    """

    def __init__(self, folder: str) -> None:
        self.folder = folder

    def keep(self, df: DataFrame, name: str) -> DataFrame:
        path = f"{self.folder}/{name}-{uuid.uuid4().hex[:8]}"
        df.write.parquet(path)
        return df.sparkSession.read.schema(df.schema).parquet(path)


def connected_components(edges: DataFrame, work: Workspace) -> DataFrame:
    """The smallest node reachable from each node that has an edge: node, root.

    ``edges`` has long columns a and b. Each pass links every node's larger
    neighbours, then its smaller ones, to the smallest neighbour, until only
    stars are left; the number of passes grows with the logarithm of the
    longest chain. Null nodes and edges from a node to itself are ignored.
    """
    proper = edges.where("a IS NOT NULL AND b IS NOT NULL AND a <> b")
    links = work.keep(proper.select(F.greatest("a", "b").alias("v"), F.least("a", "b").alias("u")).distinct(), "links")
    state = None
    while True:
        now = links.agg(F.count("*"), F.sum(F.xxhash64("v", "u").cast("decimal(38,0)"))).head()
        if now == state or not now[0]:
            return links.select(F.col("v").alias("node"), F.col("u").alias("root")).union(
                links.select(F.col("u").alias("node"), F.col("u").alias("root")).distinct()
            )
        state = now
        near = links.union(links.select(F.col("u").alias("v"), "u"))
        lowest = work.keep(near.groupBy("v").agg(F.min("u").alias("low")), "lowest")
        links = work.keep(
            links.join(lowest.withColumnRenamed("v", "u"), "u").select("v", F.col("low").alias("u")).where("v <> u").distinct(), "links"
        )
        lowest = work.keep(links.groupBy("v").agg(F.min("u").alias("low")), "lowest")
        joined = links.join(lowest, "v")
        links = work.keep(
            joined.select(F.explode(F.array(F.struct("v", F.col("low").alias("u")), F.struct(F.col("u").alias("v"), F.col("low").alias("u")))).alias("l"))
            .select("l.v", "l.u").where("v <> u").distinct(),
            "links",
        )
