"""Physical-plan checks: native expressions only, one split per line, pushdown and pruning."""

import os

import pytest

from edgemeter.plans import batch


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.fixture(scope="module")
def folder(data_dir):
    return os.path.join(data_dir, "sf0.001")


@pytest.mark.parametrize(
    "job",
    [batch.node_traffic_5min, batch.parse_access_logs, batch.bandwidth_totals, batch.duplicate_deliveries, batch.offset_gaps],
)
def test_no_python_in_plans(spark, folder, job):
    text = plan_text(job(spark, folder))
    for marker in ("BatchEvalPython", "ArrowEvalPython", "MapInPandas", "FlatMapGroupsInPandas", "PythonUDF"):
        assert marker not in text


def test_flagship_splits_each_line_once_and_prunes_columns(spark, folder):
    df = batch.node_traffic_5min(spark, folder)
    text = plan_text(df)
    assert text.count("split(") == 1
    formatted = df._jdf.queryExecution().explainString(
        df.sparkSession._jvm.org.apache.spark.sql.execution.ExplainMode.fromString("formatted")
    )
    assert "PushedFilters: [IsNotNull(topic), EqualTo(topic,edge_access)" in formatted
    log_scan = [line for line in formatted.splitlines() if line.startswith("ReadSchema") and "value" in line]
    assert log_scan and "msg_key" not in log_scan[0] and "msg_ts" not in log_scan[0]


def test_offsets_are_broadcast(spark, folder):
    assert "BroadcastHashJoin" in plan_text(batch.node_traffic_5min(spark, folder))


def test_dedup_and_grouping_are_hash_aggregates(spark, folder):
    for job in (batch.node_traffic_5min, batch.parse_access_logs, batch.duplicate_deliveries):
        text = plan_text(job(spark, folder))
        assert "SortAggregate" not in text


def test_flagship_shuffles_narrow_rows(spark, folder):
    df = batch.node_traffic_5min(spark, folder)
    df.write.format("noop").mode("overwrite").save()
    text = plan_text(df)
    hashed = [line for line in text.splitlines() if "Exchange hashpartitioning" in line]
    assert hashed, text
    for line in hashed:
        assert "value#" not in line and "record_time#" not in line and "msec#" not in line
