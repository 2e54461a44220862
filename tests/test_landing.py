"""Landing from committed positions, with runs that die on the way."""

from collections import Counter

import pytest
from pyspark.sql import functions as F

from tickscope.plans import landing_job
from tickscope.streaming import jobs

OFFSETS = "group_id string, topic string, partition int, committed_offset bigint, committed_at timestamp, metadata string"


def _records(spark, first, last):
    # Made-up records: two partitions, of which the group has committed only the first.
    rows = spark.range(first, last).select(F.explode(F.array(F.lit(0), F.lit(1))).alias("partition"), F.col("id").alias("offset"))
    return rows.select("*", F.concat_ws("-", "partition", "offset").cast("binary").alias("value"), F.lit("t").alias("topic"))


class Killed(Exception):
    """Stands for a lost driver."""


@pytest.mark.parametrize("dies_at", [1, 2, 3, 4])
def test_a_run_that_dies_and_is_repeated_lands_each_record_once(spark, scratch, monkeypatch, dies_at):
    raw, commits = f"{scratch}/raw", f"{scratch}/commits"
    offsets = spark.sql("SELECT 'g' AS group_id, 't' AS topic, 0 AS partition, 3L AS committed_offset, TIMESTAMP '2026-03-02' AS committed_at, '' AS metadata")

    def run(last):
        return landing_job.run_landing_from_commits(spark, _records(spark, 0, last), offsets, raw, commits, "g", "t")

    write, written = jobs.write_batch_once, []

    def write_or_die(df, folder, how):
        written.append(folder)  # the plan, the lines, their index, the commit
        if len(written) == dies_at:
            raise Killed(folder)
        write(df, folder, how)

    monkeypatch.setattr(jobs, "write_batch_once", write_or_die)
    with pytest.raises(Killed):
        run(10)
    again = run(12).count()  # more records have come meanwhile
    assert run(12).count() == 0
    lines = Counter(r.value for r in spark.read.text(raw).select("value").collect())
    # Partition 1 starts where it ended when the group first looked at it.
    seen_first = 12 if dies_at == 1 else 10
    assert lines == Counter([f"0-{n}" for n in range(3, 12)] + [f"1-{n}" for n in range(seen_first, 12)])
    assert again == len(lines)
    landed = jobs.read_landing_index(spark, raw)
    assert landed.count() == landed.distinct().count() == len(lines)
    run(15)
    assert spark.read.text(raw).count() == len(lines) + 6
