"""Joins that shuffle only the rows that may have a partner."""

from edgemeter.llm import common
from edgemeter.llm.common import among, without


def test_rows_are_parted_exactly_even_if_marks_collide(spark, monkeypatch):
    monkeypatch.setattr(common, "MARKS", 7)
    rows = spark.createDataFrame([(i if i % 10 else None, f"t{i}") for i in range(60)], "id long, text string")
    keys = spark.createDataFrame([(3,), (3,), (17,), (99,), (None,)], "id long")
    inside = sorted(r.text for r in among(rows, keys, "id").collect())
    outside = sorted(r.text for r in without(rows, keys, "id").collect())
    assert inside == ["t17", "t3"]
    assert sorted(inside + outside) == sorted(f"t{i}" for i in range(60))


def test_few_rows_without_a_partner_are_shuffled(spark):
    rows = spark.range(5000).selectExpr("id", "repeat(cast(id as string), 50) as text")
    plan = lambda df: df._jdf.queryExecution().optimizedPlan().toString()
    for join in (among, without):
        assert "strategy=broadcast" in plan(join(rows, spark.range(3), "id"))
    assert common._marked(rows, spark.range(3), "id", "left_semi").count() < 50
