"""Landing topic records from a consumer group's committed positions.

Every run first writes down which offsets it is going to land, then lands exactly
these, then commits. A run that dies at any point leaves a plan without its
commit; the next run finishes that plan before it makes its own. Landed objects
carry the plan's number in their folder's name and are written once, so records
are neither lost nor repeated.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickscope.sources.tables import SCHEMAS
from tickscope.sources.versions import child_names
from tickscope.streaming import jobs

PLANS_DIR = "_landing_plans"
POSITION_COLUMNS = ("group_id", "topic", "partition", "committed_offset", "committed_at")
PLAN_SCHEMA = "partition int, from_offset bigint, to_offset bigint"


def committed_positions(offsets: DataFrame, group: str, topic: str) -> DataFrame:
    """Each partition's position: the offset of the group's latest commit."""
    latest = F.max_by("committed_offset", F.struct("committed_at", "committed_offset"))
    return (
        offsets.where((F.col("group_id") == group) & (F.col("topic") == topic))
        .groupBy("partition")
        .agg(latest.alias("position"))
    )


def planned_ranges(records: DataFrame, positions: DataFrame) -> DataFrame:
    """The offsets to land per partition: partition, from_offset, to_offset (exclusive).

    A partition the group never committed starts at the latest offset: its range
    is empty, and committing it lets the next run land what has come since.
    """
    ends = records.groupBy("partition").agg((F.max("offset") + 1).alias("end"))
    start = F.coalesce("position", "end")
    return ends.join(positions, "partition", "left").select(
        "partition", start.alias("from_offset"), F.greatest(start, "end").alias("to_offset"))


def _finish_plan(spark: SparkSession, records: DataFrame, name: str, plan: str, raw_prefix: str,
                 commits_path: str, group: str, topic: str) -> None:
    """Land a plan's records and commit its ends, leaving out what an earlier attempt has finished."""
    ranges = spark.read.schema(PLAN_SCHEMA).parquet(plan)
    wanted = (F.col("offset") >= F.col("from_offset")) & (F.col("offset") < F.col("to_offset"))
    jobs.land_batch(records.join(ranges, "partition").where(wanted), raw_prefix, name)
    commits = ranges.select(
        F.lit(group).alias("group_id"), F.lit(topic).alias("topic"), "partition", F.col("to_offset").alias("committed_offset"),
        F.current_timestamp().alias("committed_at"), F.lit("tickscope").alias("metadata"))
    jobs.write_batch_once(commits, f"{commits_path.rstrip('/')}/plan={name}", lambda w, path: w.parquet(path))


def run_landing_from_commits(spark: SparkSession, records: DataFrame, offsets: DataFrame,
                             raw_prefix: str, commits_path: str, group: str = "raw-landing",
                             topic: str = "ticker-trades") -> DataFrame:
    """Land records from the group's committed positions and return what this run landed.

    ``offsets`` is the history of commits by other means; the commits of these
    runs are kept under ``commits_path``. If an earlier run died, its plan is
    finished first and its records are among the result.
    """
    records = records.where(F.col("topic") == topic)
    plans = f"{raw_prefix.rstrip('/')}/{PLANS_DIR}/{group}"
    made = child_names(spark, plans)
    committed = {name.partition("=")[2] for name in child_names(spark, commits_path)}
    names = [name for name in made if name not in committed]
    for name in names:
        _finish_plan(spark, records, name, f"{plans}/{name}", raw_prefix, commits_path, group, topic)
    commits = offsets.select(*POSITION_COLUMNS)
    if names or committed:
        own = spark.read.schema(SCHEMAS["consumer_offsets"]).parquet(commits_path)
        commits = commits.union(own.select(*POSITION_COLUMNS))
    positions = committed_positions(commits, group, topic)
    name = f"{group}-{len(made):012d}"
    jobs.write_batch_once(planned_ranges(records, positions), f"{plans}/{name}", lambda w, path: w.parquet(path))
    _finish_plan(spark, records, name, f"{plans}/{name}", raw_prefix, commits_path, group, topic)
    landed = [jobs.read_landing_index(spark, raw_prefix, name) for name in [*names, name]]
    return landed[0] if len(landed) == 1 else landed[0].union(landed[1])
