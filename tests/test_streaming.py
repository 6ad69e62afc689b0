"""Test that streaming jobs produce the expected results with out-of-order rows, multiple batches and restarts."""

import random
from concurrent.futures import ThreadPoolExecutor
from datetime import datetime

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from tallyhouse.schemas import ORDER_CHANGES, ORDERS
from tallyhouse.sources.store import TableStore
from tallyhouse.streaming import io
from tallyhouse.streaming.jobs import start_job
from tests.support import arrow_table, change, executed_plan, order, values

# Maps each job to its reference query and streaming source tables.
CASES = {
    "clean_lines": ("stream_clean_lines", ["erp_orders"]),
    "monthly_trend": ("stream_monthly_trend", ["erp_orders"]),
    "fulfillment_matches": (
        "stream_match_fulfillment",
        ["erp_orders", "erp_fulfillment"],
    ),
    "order_state": ("stream_order_state", ["erp_order_changes"]),
    "hourly_intake": ("stream_hourly_intake", ["erp_order_changes"]),
    "daily_bookings": ("stream_daily_bookings", ["erp_order_changes"]),
}
DELIVERY_COUNT = 3


def run_with_restarts(spark, job, source, folder):
    input_dir = folder / "data"
    output_dir = str(folder / "output")
    stream_tables = {}
    for path in source.glob("*.parquet"):
        rows = pq.read_table(path)
        (input_dir / path.name).mkdir(parents=True)
        if path.stem in CASES[job][1]:
            stream_tables[path.name] = rows.take(
                random.Random(path.stem).sample(range(len(rows)), len(rows))
            )
        else:
            pq.write_table(rows, input_dir / path.name / "all.parquet")
    for batch_id in range(DELIVERY_COUNT):
        for name, rows in stream_tables.items():
            pq.write_table(
                rows[batch_id::DELIVERY_COUNT], input_dir / name / f"{batch_id}.parquet"
            )
        start_job(spark, job, str(input_dir), output_dir).awaitTermination()
        if batch_id == 1:
            # Simulate a crash after publishing this batch but before committing it to the checkpoint.
            for commit_file in folder.glob("output/checkpoint/commits/*1*"):
                commit_file.unlink()
    assert len(list(folder.glob("output/checkpoint/commits/[0-9]*"))) == DELIVERY_COUNT
    return io.read_result(spark, output_dir).toArrow()


@pytest.fixture(scope="module")
def results(spark, odd_data, tmp_path_factory):
    with ThreadPoolExecutor(3) as pool:
        folders = {job: tmp_path_factory.mktemp(job) for job in CASES}
        return {
            job: pool.submit(run_with_restarts, spark, job, odd_data, folders[job])
            for job in CASES
        }


def test_order_micro_batches_use_adaptive_execution(spark, odd_data, tmp_path):
    plans = []

    def capture_plan(_store, batch_df):
        plans.append(executed_plan(batch_df.groupBy("material_id").count()))

    orders_df = io.read_stream(spark, str(odd_data / "erp_orders.parquet"), ORDERS)
    io.start_foreach_batch(orders_df, str(tmp_path), capture_plan).awaitTermination()
    assert "AdaptiveSparkPlan" in plans[-1]


def test_replaying_published_but_uncommitted_batch_is_idempotent(
    spark, tmp_path, monkeypatch
):
    input_dir = tmp_path / "erp_order_changes.parquet"
    output_dir = str(tmp_path / "job")
    input_dir.mkdir()
    start_job(spark, "hourly_intake", str(tmp_path), output_dir).awaitTermination()
    assert (
        io.read_result(spark, output_dir).select("hour_start", "revenue").collect()
        == []
    )

    for file_id in range(1, 4):
        inserts = [
            change(change_id, "2025-01-01 09:30", order(change_id), "I")
            for change_id in (0, file_id)
        ]
        pq.write_table(
            arrow_table(inserts, ORDER_CHANGES), input_dir / f"{file_id}.parquet"
        )
    original_publish = TableStore.publish

    def fail_after_second_batch(store):
        original_publish(store)
        if store.release == 3:
            raise RuntimeError("a stop made up for the test")

    with monkeypatch.context() as patched, pytest.raises(
        StreamingQueryException, match="made up"
    ):
        patched.setattr(TableStore, "publish", fail_after_second_batch)
        start_job(
            spark, "hourly_intake", str(tmp_path), output_dir, bytes_per_batch=1
        ).awaitTermination()
    assert values(io.read_result(spark, output_dir), "line_count") == {3: 1}
    start_job(
        spark, "hourly_intake", str(tmp_path), output_dir, bytes_per_batch=1
    ).awaitTermination()
    assert values(io.read_result(spark, output_dir)) == {
        (datetime(2025, 1, 1, 9), "Web", 4, 800): 1
    }
