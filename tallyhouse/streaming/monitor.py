"""Per-batch figures of a streaming query, as a small DataFrame.

Every micro-batch reports how many rows it read, how many late groups its
watermark dropped, and how many rows the stateful operator still holds. Rows
are aggregated within each task before the watermark is applied, so the second
figure counts groups of a task, not the rows in them. Watching the last two shows that late data is
being discarded and that state stays bounded. The progress list is kept by
Spark on the driver and holds one entry per recent batch, so it is small.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

PROGRESS_SCHEMA = (
    "batch_id long, input_rows long, dropped_late_groups long, state_rows long, state_bytes long"
)


def progress_rows(query: StreamingQuery) -> list[tuple[int, int, int, int, int]]:
    """(batch_id, input_rows, dropped_late_groups, state_rows, state_bytes) per recent batch."""
    rows = []
    for progress in query.recentProgress:
        operators = progress["stateOperators"] or [{}]
        rows.append(
            (
                int(progress["batchId"]),
                int(progress["numInputRows"]),
                sum(int(op.get("numRowsDroppedByWatermark", 0)) for op in operators),
                sum(int(op.get("numRowsTotal", 0)) for op in operators),
                sum(int(op.get("memoryUsedBytes", 0)) for op in operators),
            )
        )
    return rows


def progress_frame(spark: SparkSession, query: StreamingQuery) -> DataFrame:
    """The query's recent per-batch figures as a DataFrame."""
    return spark.createDataFrame(progress_rows(query), PROGRESS_SCHEMA)
