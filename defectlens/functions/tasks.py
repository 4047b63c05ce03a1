"""How many tasks share the rows of a large grouping."""

from __future__ import annotations

from pyspark.sql import DataFrame

#: Rows that a task takes on.
ROWS_A_TASK = 400_000


def _tasks(rows: DataFrame, copies: int) -> int:
    return max(-(-rows.count() * copies // ROWS_A_TASK), rows.sparkSession.sparkContext.defaultParallelism)


def dealt(rows: DataFrame, *keys: str, copies: int = 1) -> DataFrame:
    """``rows`` dealt by ``keys`` into more tasks the more rows there are, so that a task's memory doesn't grow with the table.

    Groupings whose keys include all of these need no further shuffle. ``copies`` is how often later steps repeat a row.
    """
    return rows.repartition(_tasks(rows, copies), *keys)


def dealt_in_order(rows: DataFrame, *keys: str, copies: int = 1) -> DataFrame:
    """Like ``dealt``, but neighbours in the order of ``keys`` share a task.

    A group of the first keys is then spread over few tasks, so sums of such groups stay small however many tasks there are.
    """
    return rows.repartitionByRange(_tasks(rows, copies), *keys)
