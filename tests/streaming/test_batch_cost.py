"""Test that the number of rows read by a small batch stays roughly constant as history grows."""

import json
from datetime import datetime, timedelta
from decimal import Decimal

import pytest
from skyledger.streaming import queries
from tests.builders import add_input, timestamp_at, epoch_at, make_line_rows

ROWS_PER_FILE = 20


def budget_alerts(spark, folder, numbers):
    timestamps = (datetime(2023, 1, 1) + timedelta(hours=4 * n) for n in numbers)
    add_input(
        folder, "service_usage", [("S", 1, ts, None, Decimal(3)) for ts in timestamps]
    )
    add_input(folder, "warehouse_metering", [])
    return queries.stream_budget_alerts(spark, str(folder), f"{folder}/job")


def emergency_episodes(spark, folder, numbers):
    emergency_records = [
        {"hexid": "A", "clock": epoch_at(14_400 * n), "squawk": 7700} for n in numbers
    ]
    add_input(folder, "flat_feed_lines", make_line_rows(emergency_records))
    add_input(folder, "nested_feed_lines", [])
    return queries.stream_emergency_episodes(spark, str(folder), f"{folder}/job")


def records_read_by_stage(spark):
    jvm_context = spark.sparkContext._jsc.sc()
    jvm_context.listenerBus().waitUntilEmpty()
    last_job_id = jvm_context.statusStore().jobsList(None).head().jobId()
    jobs = map(
        spark.sparkContext.statusTracker().getJobInfo,
        range(max(last_job_id - 150, 0), last_job_id + 1),
    )
    stage_ids = {stage_id for job in jobs if job for stage_id in job.stageIds}
    tracked_stage_ids = filter(
        spark.sparkContext.statusTracker().getStageInfo, stage_ids
    )
    return {
        stage_id: jvm_context.statusStore().lastStageAttempt(stage_id).inputRecords()
        for stage_id in tracked_stage_ids
    }


@pytest.mark.parametrize("job", [budget_alerts, emergency_episodes])
def test_rows_read_per_batch_stay_bounded_with_10x_history(
    spark, tmp_path, set_conf, job
):
    set_conf("spark.sql.files.maxRecordsPerFile", ROWS_PER_FILE)

    def measure_rows_read(history_size):
        job(spark, tmp_path / str(history_size), range(history_size)).catch_up()
        metrics_before = records_read_by_stage(spark)
        job(
            spark, tmp_path / str(history_size), range(history_size, history_size + 5)
        ).catch_up()
        return sum(
            n
            for stage_id, n in records_read_by_stage(spark).items()
            if stage_id > max(metrics_before)
        )

    short_history_reads = measure_rows_read(60)
    long_history_reads = measure_rows_read(600)
    assert 0 < long_history_reads <= short_history_reads + 2 * ROWS_PER_FILE
