"""Recovery of a lost runs table from an old backup and the event log."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.operators import tables as T
from quarry.operators.history import RUN_END_TYPES, epoch_seconds
from quarry.session import cut_lineage

#: The status that each event gives its run.
STATUS_OF_EVENT = {"RUN_ENQUEUED": "QUEUED", "RUN_STARTING": "STARTING", "RUN_START": "STARTED",
                   "RUN_SUCCESS": "SUCCESS", "RUN_FAILURE": "FAILURE", "RUN_CANCELED": "CANCELED"}

#: Columns that runs also carry as tags, which are named like them behind this prefix.
TAGGED, TAG_PREFIX = ("partition", "partition_set", "parent_run_id", "root_run_id"), "sys/"


def recovered_runs(backup: DataFrame, events: DataFrame, tags: DataFrame) -> DataFrame:
    """One row per run of ``backup`` or with a status event in ``events``, as of the last event.

    The status event with the greatest id decides the status, the start and the end, each by itself; what no event
    tells is the backup's. A run that is being canceled stays so until an event ends it. Runs that the backup lacks get
    their partition and parents from ``tags`` (the smallest value), and no job name. ``from_backup`` tells the two apart.
    Rows without a run id are left out, and copies of an event change nothing.
    """
    kind = F.col("event_type")
    latest = lambda value, chosen: F.max_by(value, F.when(chosen, F.col("id")))
    status = F.create_map(*[F.lit(x) for pair in STATUS_OF_EVENT.items() for x in pair])[kind]
    ends = kind.isin(*RUN_END_TYPES)
    told = events.where(kind.isin(*STATUS_OF_EVENT) & F.col("run_id").isNotNull()).groupBy("run_id").agg(
        latest(status, F.lit(True)).alias("_status"), F.bool_or(ends).alias("_ended"),
        latest(epoch_seconds("timestamp"), kind == "RUN_START").alias("_start"), latest(epoch_seconds("timestamp"), ends).alias("_end"))
    tagged = tags.where(F.col("key").isin(*[TAG_PREFIX + c for c in TAGGED])).groupBy("run_id").agg(
        *[F.min(F.when(F.col("key") == TAG_PREFIX + c, F.col("value"))).alias(f"_{c}") for c in TAGGED])
    known = backup.where("run_id is not null").select(
        "run_id", "job_name", "status", "start_time", "end_time", *TAGGED, F.lit(True).alias("_known"))
    canceling = (F.col("status") == "CANCELING") & ~F.coalesce("_ended", F.lit(False))
    here = F.col("_known").isNotNull()
    column = {"status": F.when(canceling, F.col("status")).otherwise(F.coalesce("_status", "status")),
              "start_time": F.coalesce("_start", "start_time"), "end_time": F.coalesce("_end", "end_time"),
              **{c: F.when(here, F.col(c)).otherwise(F.col(f"_{c}")) for c in TAGGED}, "from_backup": here}
    order = ["status", "partition", "partition_set", "start_time", "end_time", "parent_run_id", "root_run_id", "from_backup"]
    return known.join(told, "run_id", "full").join(tagged, "run_id", "left").select(
        "run_id", "job_name", *[column[c].alias(c) for c in order])


def recover_runs(spark: SparkSession, table: str, backup: DataFrame, events: DataFrame, tags: DataFrame) -> int:
    """Write ``recovered_runs`` as ``table`` and return how many of its rows are new or changed.

    If the table holds these very rows already, it is not written again, so a recovery that was stopped can be repeated.
    """
    rows = cut_lineage(recovered_runs(backup, events, tags))
    T.create_table_like(spark, table, rows)
    stored = spark.table(table)
    changed = rows.subtract(stored).count()
    if changed or stored.count() != rows.count():
        T.swap_contents(spark, table, rows)
    return changed
