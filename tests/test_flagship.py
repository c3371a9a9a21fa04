from pyspark.sql import functions as F

from strata.plans import accidents, sql


def test_severity_is_sorted_by_rate(spark, sf001):
    rows = accidents.severity_by_weather(spark, sf001).collect()
    rates = [r.pct_tues for r in rows]
    assert rates == sorted(rates, reverse=True)


def test_flagship_plan_has_no_python_node(spark, sf001):
    plan = accidents.severity_by_weather(spark, sf001)._jdf.queryExecution().executedPlan().toString()
    assert "Python" not in plan
    assert F is not None
