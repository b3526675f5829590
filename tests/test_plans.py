"""Physical plans of every batch job: no row-at-a-time Python UDF, and no
window without partitioning except over bounded input (a top-N result or the
per-range sizes of a global ranking)."""

from __future__ import annotations

import inspect

import pytest

SLOW = {"run_tune_als"}
BOUNDED = {"TakeOrderedAndProject", "GlobalLimit", "CollectLimit"}


def _children(node):
    kids = node.children()
    out = [kids.apply(i) for i in range(kids.size())]
    if node.nodeName() == "AdaptiveSparkPlan":
        out.append(node.inputPlan())
    return out


def _walk(node):
    yield node
    for child in _children(node):
        yield from _walk(child)


def _bounded(window) -> bool:
    if "_bucket" in window.orderSpec().toString():
        return True
    return any(n.nodeName() in BOUNDED for n in _walk(window))


def test_checks_catch_bad_plans(spark):
    from pyspark.sql import Window
    from pyspark.sql import functions as F

    rows = spark.range(100)
    numbered = rows.withColumn("n", F.row_number().over(Window.orderBy("id")))
    windows = [n for n in _walk(numbered._jdf.queryExecution().executedPlan())
               if n.nodeName() == "Window"]
    assert windows and windows[0].partitionSpec().isEmpty() and not _bounded(windows[0])
    slow = rows.withColumn("x", F.udf(lambda v: v + 1, "long")("id"))
    assert "BatchEvalPython" in {n.nodeName()
                                 for n in _walk(slow._jdf.queryExecution().executedPlan())}
