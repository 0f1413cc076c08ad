"""Collect Spark's input, output and shuffle task metrics for the jobs run in a block of code."""

from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import SparkSession


@dataclass
class JobMetrics:
    """Row counts, populated when the ``measuring`` block exits. ``rows_read`` includes checkpoint reads."""

    rows_read: int = 0
    rows_written: int = 0
    rows_shuffled: int = 0
    most_rows_shuffled_to_a_task: int = 0


@contextmanager
def measuring(spark: SparkSession) -> Iterator[JobMetrics]:
    jvm_context = spark.sparkContext._jsc.sc()
    to_java_list = spark._jvm.scala.jdk.javaapi.CollectionConverters.asJava
    first_job_id = jvm_context.dagScheduler().numTotalJobs()
    metrics = JobMetrics()
    yield metrics
    jvm_context.listenerBus().waitUntilEmpty()
    status_store = jvm_context.statusStore()
    tracker = spark.sparkContext.statusTracker()
    job_ids = range(first_job_id, jvm_context.dagScheduler().numTotalJobs())
    for stage_id in {
        stage_id
        for job_id in job_ids
        for stage_id in tracker.getJobInfo(job_id).stageIds
    }:
        # Long-running sessions evict skipped stages first. They ran no tasks, so they are safe to ignore.
        if tracker.getStageInfo(stage_id) is None:
            continue
        stage = status_store.lastStageAttempt(stage_id)
        metrics.rows_read += stage.inputRecords()
        metrics.rows_written += stage.outputRecords()
        metrics.rows_shuffled += stage.shuffleWriteRecords()
        if stage.shuffleReadRecords() > metrics.most_rows_shuffled_to_a_task:
            tasks = to_java_list(
                status_store.taskList(stage_id, stage.attemptId(), stage.numTasks())
            )
            shuffle_read_counts = (
                task.taskMetrics().get().shuffleReadMetrics().recordsRead()
                for task in tasks
            )
            metrics.most_rows_shuffled_to_a_task = max(
                metrics.most_rows_shuffled_to_a_task, *shuffle_read_counts
            )
