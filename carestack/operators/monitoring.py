"""Health of models and tests over all transformation runs."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SUCCEEDED = ["success", "pass"]
FAILED = ["error", "fail"]


def model_health(runs: DataFrame) -> DataFrame:
    """Per model or test: runs, success rate, run times, latest status and
    last success. Skipped models have no run time."""
    results = runs.select("run_id", "generated_at", F.posexplode("results").alias("position", "r")).select(
        "run_id", "generated_at", "position", "r.unique_id", "r.status", "r.execution_time"
    )
    ran = F.coalesce(F.col("status") != "skipped", F.lit(True)) & ~F.isnan("execution_time")
    succeeded, failed = F.col("status").isin(SUCCEEDED), F.col("status").isin(FAILED)
    health = results.where("unique_id IS NOT NULL").groupBy("unique_id").agg(
        F.count(F.lit(1)).alias("runs"),
        F.count_if(succeeded).alias("succeeded"),
        F.count_if(failed).alias("failed"),
        F.avg(F.when(ran, F.col("execution_time"))).alias("mean_seconds"),
        F.max(F.when(ran, F.col("execution_time"))).alias("max_seconds"),
        F.max_by("status", F.struct("generated_at", "run_id", "position")).alias("latest_status"),
        F.max(F.when(succeeded, F.col("generated_at"))).alias("last_success_at"),
    )
    rate = F.try_divide(F.lit(100.0) * F.col("succeeded"), F.col("succeeded") + F.col("failed"))
    return health.select(
        "unique_id", "runs", "succeeded", "failed", rate.alias("success_rate_pct"),
        "mean_seconds", "max_seconds", "latest_status", "last_success_at",
    )


MODEL_HEALTH_SQL = """
WITH results AS (
    SELECT run_id, generated_at, unnest(range(len(results))) AS position, unnest(results) AS r
    FROM transform_runs
), typed AS (
    SELECT run_id, generated_at, position, r.unique_id AS unique_id, r.status AS status,
           CASE WHEN r.status IS DISTINCT FROM 'skipped' AND NOT isnan(r.execution_time) THEN r.execution_time END AS seconds
    FROM results
    WHERE r.unique_id IS NOT NULL
)
SELECT unique_id,
       count(*) AS runs,
       count(*) FILTER (status IN ('success', 'pass')) AS succeeded,
       count(*) FILTER (status IN ('error', 'fail')) AS failed,
       100.0 * count(*) FILTER (status IN ('success', 'pass'))
           / nullif(count(*) FILTER (status IN ('success', 'pass', 'error', 'fail')), 0) AS success_rate_pct,
       avg(seconds) AS mean_seconds,
       max(seconds) AS max_seconds,
       last(status ORDER BY generated_at, run_id, position) AS latest_status,
       max(generated_at) FILTER (status IN ('success', 'pass')) AS last_success_at
FROM typed
GROUP BY unique_id
"""
