"""Scan and shuffle metrics from executed Spark plans, for tests that assert on an operator's cost."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from typing import NamedTuple
from unittest import mock

from pyspark.sql import DataFrame, DataFrameWriter


class PlanNode(NamedTuple):
    """A node of an executed plan, with its output row count and, for shuffles, the uncompressed data size."""

    name: str
    columns: list[str]
    rows: int
    size: int


def _seq_to_list(scala_seq) -> list:
    return [scala_seq.apply(i) for i in range(scala_seq.size())]


def _walk_plan(plan) -> Iterator[PlanNode]:
    name = plan.nodeName().strip()
    metrics = plan.metrics()

    def get_metric(key: str) -> int:
        return metrics.apply(key).value() if metrics.contains(key) else 0

    if name == "Exchange" or "Scan" in name:
        columns = [column.name() for column in _seq_to_list(plan.output())]
        yield PlanNode(
            name,
            columns,
            get_metric("shuffleRecordsWritten") + get_metric("numOutputRows"),
            get_metric("dataSize"),
        )
    if name == "AdaptiveSparkPlan":
        children = [plan.executedPlan()]
    else:
        children = (
            [plan.plan()]
            if name.endswith("QueryStage")
            else _seq_to_list(plan.children())
        )
    for child in children:
        yield from _walk_plan(child)


def collect_scans_and_shuffles(build_df: Callable[[], DataFrame]) -> list[PlanNode]:
    """Execute the result of `build_df` and any intermediate Parquet writes, and return their scans and shuffles."""
    nodes = []
    original_write = DataFrameWriter.parquet

    def execute_and_record(df: DataFrame) -> None:
        execution = df._jdf.queryExecution()
        execution.toRdd().count()
        nodes.extend(_walk_plan(execution.executedPlan()))

    def record_and_write(writer: DataFrameWriter, *args, **options) -> None:
        execute_and_record(writer._df)
        original_write(writer, *args, **options)

    with mock.patch.object(DataFrameWriter, "parquet", record_and_write):
        execute_and_record(build_df())
    return nodes


def find_shuffles_with_column(
    column: str, build_df: Callable[[], DataFrame]
) -> list[PlanNode]:
    """Return the shuffle nodes whose output includes `column`."""
    return [
        node
        for node in collect_scans_and_shuffles(build_df)
        if node.name == "Exchange" and column in node.columns
    ]
