"""Fault injection that simulates executor loss in a local Spark session."""

from collections.abc import Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from threading import Event

from pyspark.sql import SparkSession


@contextmanager
def losing_executors(spark: SparkSession, every: int = 3) -> Iterator[None]:
    """Discard all shuffle output and cached blocks mid-job, once per ``every`` jobs.

    This forces Spark to recompute those stages after some tasks have already finished. Each job gets at
    most one injected failure, to stay within Spark's retry limit.
    """
    jsc = spark.sparkContext._jsc
    status_tracker = spark.sparkContext.statusTracker()
    host = jsc.sc().env().blockManager().blockManagerId().host()
    stop_event = Event()

    def inject_failures() -> int:
        failure_count, next_job_id = 0, 0
        while not stop_event.wait(0.02):
            if (
                active_job_id := max(status_tracker.getActiveJobsIds(), default=-1)
            ) >= next_job_id:
                jsc.sc().dagScheduler().workerRemoved(
                    "local", host, "removed by a test"
                )
                for rdd_id in jsc.getPersistentRDDs():
                    jsc.sc().env().blockManager().master().removeRdd(rdd_id, True)
                failure_count = failure_count + 1
                next_job_id = active_job_id + every
        return failure_count

    with ThreadPoolExecutor(1) as pool:
        future = pool.submit(inject_failures)
        try:
            yield
        finally:
            stop_event.set()
    assert future.result() > 0, "No job ran long enough to be disturbed"
