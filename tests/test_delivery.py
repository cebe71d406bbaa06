"""Hourly log delivery on made-up lines."""

from pathlib import Path

from pyspark.sql import functions as F

from edgemeter.session import run_folder
from edgemeter.sinks.delivery import deliver, delivered
from lines import line, messages

HOUR = "2024-01-01 00:00:00"


def test_channels_that_look_alike_get_their_own_sets(spark):
    names = ["", "-", "Ch.example", "ch.example", "ch.example ", "é/=:"]
    target = run_folder(spark, "delivery-test")
    rows = deliver(messages(spark, [line(sp_channel=n) for n in names] + ["no line"]), target).collect()
    size = {n: len(line(sp_channel=n).encode()) for n in names}
    assert {(r.sp_channel, r.hour, r.n_lines, r.n_bytes) for r in rows} == {(n, HOUR, 1, size[n]) for n in names}
    assert delivered(spark, target).select("channel").distinct().count() == len(names)


def test_a_busy_channel_is_in_order_over_several_files(spark):
    target = run_folder(spark, "delivery-test")
    values = [line(msec=str(1704067200 + i * 7919 % 3600)) for i in range(400)]
    first = messages(spark, values[:300] + values[:1]).unionByName(messages(spark, values[:5]))
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        assert [r.n_lines for r in deliver(first, target).collect()] == [301]
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    files = {}
    for r in delivered(spark, target).select("msec", "msg_offset", F.col("_metadata.file_name").alias("file")).collect():
        files.setdefault(r.file, []).append((r.msec, r.msg_offset))
    ordered = [row for name in sorted(files) for row in files[name]]
    assert len(files) > 1 and ordered == sorted(ordered)

    assert [r.n_lines for r in deliver(messages(spark, values), target).collect()] == [400]
    assert [r.n_lines for r in deliver(first, target).collect()] == [400]


def test_many_small_sets_in_a_mounted_folder_are_written_without_hadoop(spark):
    """Hadoop starts several processes per local file, and leaves a checksum file beside each."""
    target = run_folder(spark, "delivery-test")
    values = [line(sp_channel=f"ch{i % 20}", msec=str(1704067200 + 3600 * (i % 3))) for i in range(120)]
    assert sorted(r.n_lines for r in deliver(messages(spark, values), target).collect()) == [2] * 60
    names = [p.name for p in Path(target.removeprefix("file:"), "sets").rglob("*") if p.is_file()]
    assert len(names) >= 60 and not [n for n in names if not n.startswith("part-") or not n.endswith(".parquet")]


def test_sets_that_came_through_another_store_are_added_to(spark):
    target = run_folder(spark, "delivery-test")
    spark.conf.set("fs.viewfs.mounttable.delivery.link./out", f"file://{target.removeprefix('file://')}")
    values = [line(sp_channel=f"ch{i % 3}", http_referer="é" * (i % 5)) for i in range(30)]
    try:
        first = deliver(messages(spark, values[:20]), "viewfs://delivery/out").collect()
    finally:
        spark.conf.unset("fs.viewfs.mounttable.delivery.link./out")
    assert sorted(r.n_lines for r in first) == [6, 7, 7]
    both = deliver(messages(spark, values), target).collect()
    assert {r.sp_channel: r.n_lines for r in both} == {"ch0": 10, "ch1": 10, "ch2": 10}
    assert sum(r.n_bytes for r in both) == sum(len(v.encode()) for v in values)
    assert sorted(r.value for r in delivered(spark, target).collect()) == sorted(values)


def test_nothing_to_deliver_gives_an_empty_manifest(spark):
    target = run_folder(spark, "delivery-test")
    for _ in range(2):
        assert deliver(messages(spark, ["no line"]), target).collect() == []
        assert delivered(spark, target).collect() == []
