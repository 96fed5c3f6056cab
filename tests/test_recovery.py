"""Recovery of the runs table, on made-up runs."""

from datetime import datetime

from quarry.plans.maintenance import scratch_schema
from quarry.plans.recovery import recover_runs


def test_events_bring_an_old_backup_up_to_date_once(spark):
    at = lambda second: datetime(1970, 1, 1, 0, 0, second)
    backup = [("done", "job", "STARTED", 1.0, None, "p", None), ("stopping", "job", "CANCELING", 2.0, None, None, None),
              ("stopped", "job", "CANCELING", 2.0, None, None, None), ("quiet", "job", "QUEUED", None, None, None, "set"),
              (None, "job", "QUEUED", None, None, None, None)]
    events = [(1, "done", "RUN_START", at(5)), (1, "done", "RUN_START", at(5)), (3, "done", "RUN_SUCCESS", at(9)),
              (2, "done", "RUN_FAILURE", at(8)), (4, "stopping", "RUN_START", None), (5, "stopped", "RUN_CANCELED", at(7)),
              (6, "new", "RUN_ENQUEUED", at(3)), (7, "new", "STEP_START", at(4)), (8, None, "RUN_START", at(4))]
    tags = [("new", "sys/partition", "q"), ("new", "sys/partition", "o"), ("new", "sys/root_run_id", "done"),
            ("done", "sys/partition_set", "other"), ("unknown", "sys/partition", "z")]
    tables = (spark.createDataFrame([(*b, None, None) for b in backup], "run_id string, job_name string, status string, start_time double, "
                                    "end_time double, partition string, partition_set string, parent_run_id string, root_run_id string"),
              spark.createDataFrame(events, "id long, run_id string, event_type string, timestamp timestamp_ntz"),
              spark.createDataFrame(tags, "run_id string, key string, value string"))
    table = f"{scratch_schema(spark, 'recovery')}.runs"
    assert recover_runs(spark, table, *tables) == 5
    want = {("done", "job", "SUCCESS", "p", None, 5.0, 9.0, None, None, True),
            ("stopping", "job", "CANCELING", None, None, 2.0, None, None, None, True),
            ("stopped", "job", "CANCELED", None, None, 2.0, 7.0, None, None, True),
            ("quiet", "job", "QUEUED", None, "set", None, None, None, None, True),
            ("new", None, "QUEUED", "o", None, None, None, None, "done", False)}
    assert {tuple(r) for r in spark.table(table).collect()} == want
    assert recover_runs(spark, table, *tables) == 0
    assert {tuple(r) for r in spark.table(table).collect()} == want
