from __future__ import annotations

from collections import Counter

import pyarrow as pa
import pytest
from pyspark import TaskContext

from spinledger.llm.tables import BUCKETS_PER_TASK, group_by_bucket


@pytest.mark.parametrize(
    ("buckets", "per_task"), [(3, 1), (8, 2), (10 * BUCKETS_PER_TASK, BUCKETS_PER_TASK)]
)
def test_group_by_bucket_scales_and_balances_tasks_in_one_shuffle(
    spark, buckets, per_task
):
    def get_task_stats(table):
        return pa.table(
            {"task": [TaskContext.get().partitionId()], "n_rows": [len(table)]}
        )

    bucketed_df = spark.range(5 * buckets).selectExpr(
        f"CAST(id % {buckets} AS INT) AS bucket"
    )
    stats_df = group_by_bucket(bucketed_df, buckets).applyInArrow(
        get_task_stats, "task BIGINT, n_rows BIGINT"
    )
    assert (
        stats_df._jdf.queryExecution().executedPlan().toString().count("Exchange") == 1
    )
    rows = stats_df.collect()
    assert [row.n_rows for row in rows] == [5] * buckets
    assert set(Counter(row.task for row in rows).values()) == {per_task}
