"""Helpers for inspecting physical plans and temporarily overriding Spark configuration."""

import re
import uuid
from contextlib import contextmanager, redirect_stdout
from io import StringIO
from unittest.mock import patch

from pyspark.sql import DataFrame, SparkSession

from sylvamix.sources.output import Output


def physical_plan(df: DataFrame) -> str:
    with redirect_stdout(StringIO()) as stdout:
        df.explain()
    return stdout.getvalue()


def get_shuffle_columns(df: DataFrame) -> list[set[str]]:
    """Return the input column names of each shuffle in the plan of `df`."""
    with redirect_stdout(StringIO()) as stdout:
        df.explain("formatted")
    inputs = re.findall(r"\) Exchange\nInput \[\d+\]: \[(.*)\]", stdout.getvalue())
    return [set(re.findall(r"(\w+)#", columns)) for columns in inputs]


def measure_shuffle_bytes(df: DataFrame) -> int:
    """Execute `df` and return the total size in bytes of its shuffled rows."""

    def sum_bytes(node) -> int:
        if node.nodeName() == "AdaptiveSparkPlan":
            return sum_bytes(node.executedPlan())
        if node.nodeName().endswith("QueryStage"):
            return sum_bytes(node.plan())
        node_bytes = (
            node.metrics().apply("dataSize").value()
            if node.nodeName() == "Exchange"
            else 0
        )
        return node_bytes + sum(
            sum_bytes(node.children().apply(n)) for n in range(node.children().size())
        )

    df.collect()
    return sum_bytes(df._jdf.queryExecution().executedPlan())


def count_join_output_rows(df: DataFrame) -> int:
    """Execute `df` and return the total number of rows output by its joins."""

    def count_rows(node) -> int:
        if node.nodeName() == "AdaptiveSparkPlan":
            return count_rows(node.executedPlan())
        if node.nodeName().endswith("QueryStage"):
            return count_rows(node.plan())
        node_rows = (
            node.metrics().apply("numOutputRows").value()
            if "Join" in node.nodeName()
            else 0
        )
        return node_rows + sum(
            count_rows(node.children().apply(n)) for n in range(node.children().size())
        )

    df.collect()
    return count_rows(df._jdf.queryExecution().executedPlan())


@contextmanager
def stored_frames(spark: SparkSession):
    """Yield a list that captures every DataFrame checkpointed or written as a table in the block."""
    captured_dfs = []

    def spy_on(cls, name):
        original_method = getattr(cls, name)

        def wrapper(*args, **kwargs):
            captured_dfs.append(original_method(*args, **kwargs))
            return captured_dfs[-1]

        return patch.object(cls, name, wrapper)

    with spy_on(type(spark.range(0)), "checkpoint"), spy_on(Output, "table"):
        yield captured_dfs


@contextmanager
def no_jobs(spark: SparkSession):
    """Assert that the block triggers no Spark jobs."""
    sc = spark.sparkContext
    job_group = uuid.uuid4().hex
    sc.setLocalProperty("spark.jobGroup.id", job_group)
    try:
        yield
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    assert not sc.statusTracker().getJobIdsForGroup(job_group)


@contextmanager
def setting(spark: SparkSession, name: str, value: str):
    original_value = spark.conf.get(name)
    spark.conf.set(name, value)
    try:
        yield
    finally:
        spark.conf.set(name, original_value)
