"""Tests that Python workers release memory when a task completes."""

import pyarrow as pa

from hirelake.llm import batches


def test_releases_memory_after_task_completes(spark, monkeypatch):
    df, events = spark.range(1), []
    monkeypatch.setattr(type(df), "mapInArrow", lambda self, func, schema: func)
    monkeypatch.setattr(batches, "release_memory", lambda: events.append("released"))
    task = batches.map_batches(df, lambda x: x, "id long")
    for batch in task(iter([pa.record_batch({"id": [1, 2]})] * 2)):
        events.append(batch.num_rows)
    assert events == [2, 2, "released"]
