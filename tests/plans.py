"""Helpers for inspecting the physical plans that a job executes, including intermediate ones."""

import re
from collections.abc import Callable

from pyspark.sql import DataFrame


def plan_of(rows: DataFrame) -> str:
    return rows._jdf.queryExecution().executedPlan().toString()


def shuffled_columns(rows: DataFrame) -> list[set[str]]:
    """Return the input column names of each shuffle exchange in the plan."""
    explain = rows.sparkSession._jvm.PythonSQLUtils.explainString
    plan = explain(rows._jdf.queryExecution(), "formatted")
    exchange_inputs = re.findall(r"\(\d+\) Exchange\nInput \[\d+\]: (.*)", plan)
    return [set(re.findall(r"(\w+)#\d+", columns)) for columns in exchange_inputs]


def spy_on_method(monkeypatch, cls: type, method_name: str, capture: Callable) -> list:
    """Patch a method of `cls` and return a list that records `capture(self)` on each call."""
    captured, original = [], getattr(cls, method_name)

    def wrapper(self, *args, **kwargs):
        captured.append(capture(self))
        return original(self, *args, **kwargs)

    monkeypatch.setattr(cls, method_name, wrapper)
    return captured
