"""Tests for sizing and reading order line buckets."""

import pytest
from pyspark import SparkContext

from ordermill.warehouse.buckets import estimate_bucket_count
from tests.support import get_final_plan


@pytest.mark.parametrize(
    ("lines", "cores", "buckets"),
    [
        (1_000, 12, 8),
        (21_000_000, 12, 12),
        (130_000_000, 12, 36),
        (21_000_000, 1_000, 84),
    ],
)
def test_bucket_count_balances_parallelism_and_bucket_size(
    spark, monkeypatch, lines, cores, buckets
):
    monkeypatch.setattr(SparkContext, "defaultParallelism", cores)
    assert estimate_bucket_count(spark.range(lines, numPartitions=2)) == buckets


def test_read_skips_file_name_filter_when_all_lines_are_bucketed(warehouse):
    assert "RLIKE" not in get_final_plan(warehouse.read("order_line"))
