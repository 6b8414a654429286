"""Helpers for capturing the physical plans of the queries that a job executes."""

import re
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession

from galecast.session import setting


def _get_sql_executions(spark: SparkSession) -> dict:
    spark.sparkContext._jsc.sc().listenerBus().waitUntilEmpty()
    executions = spark._jsparkSession.sharedState().statusStore().executionsList()
    return {
        execution.executionId(): execution
        for execution in map(executions.apply, range(executions.size()))
    }


@contextmanager
def executed_plans(spark: SparkSession) -> Iterator[list[str]]:
    """Yield a list that is populated on exit with the physical plan of every query executed in the `with` block."""
    plans = []
    prior_executions = _get_sql_executions(spark)
    with setting(spark, "spark.sql.maxMetadataStringLength", 1000):
        yield plans
    plans += [
        execution.physicalPlanDescription()
        for execution_id, execution in _get_sql_executions(spark).items()
        if execution_id not in prior_executions
    ]


def filter_write_plans(table: str, plans: list[str]) -> list[str]:
    """Return the plans that write to the given store table."""
    return [
        plan for plan in plans if re.search(rf"Arguments: file:\S*/load={table}-", plan)
    ]
