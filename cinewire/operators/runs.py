"""Scheduler run history: newest runs, the same-day gate and missed days."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cinewire.functions.text import utc_date

RUN_COLUMNS = ["dag_id", "run_id", "logical_ts", "state", "start_ts", "end_ts"]


def latest_dag_run(runs: DataFrame) -> DataFrame:
    """Per dag_id, the run with the greatest (logical_ts, start_ts, run_id).

    ``max_by`` over a struct key orders nulls lowest and aggregates
    map-side, so a pipeline with a long history is not one task's work.
    """
    key = F.struct("logical_ts", "start_ts", "run_id")
    value = F.struct(*RUN_COLUMNS[1:])
    newest = runs.groupBy("dag_id").agg(F.max_by(value, key).alias("r"))
    return newest.select("dag_id", *[F.col("r")[c].alias(c) for c in RUN_COLUMNS[1:]])


def same_day_success(runs: DataFrame, gated_dag: str = "ratings_dag",
                     upstream_dag: str = "news_dag", success_state: str = "success") -> DataFrame:
    """For each UTC date with a ``gated_dag`` run, whether ``upstream_dag``
    succeeded on the same logical date, and how many such runs there were."""
    gated = (runs.filter(F.col("dag_id") == gated_dag)
             .select(utc_date("logical_ts").alias("run_date")).distinct())
    upstream = (runs.filter((F.col("dag_id") == upstream_dag) & (F.col("state") == success_state))
                .groupBy(utc_date("logical_ts").alias("run_date"))
                .agg(F.count(F.lit(1)).alias("news_success_runs")))
    joined = gated.join(upstream, "run_date", "left")
    runs_that_day = F.coalesce("news_success_runs", F.lit(0)).cast("long")
    return joined.select("run_date", (runs_that_day > 0).alias("allowed"),
                         runs_that_day.alias("news_success_runs"))


def missed_runs(runs: DataFrame, success_state: str = "success") -> DataFrame:
    """Weekdays without a successful run, for each pipeline.

    Looks at every Monday to Friday (UTC) between a pipeline's first and last
    run.  ``attempts`` counts that day's runs and ``last_state`` is the state
    of the latest, null if there were none.
    """
    dated = runs.withColumn("run_date", utc_date("logical_ts"))
    span = dated.groupBy("dag_id").agg(F.min("run_date").alias("_from"), F.max("run_date").alias("_to"))
    due = (span.select("dag_id", F.explode(F.sequence("_from", "_to")).alias("run_date"))
           .filter(F.weekday("run_date") < 5))
    tried = dated.groupBy("dag_id", "run_date").agg(
        F.count(F.lit(1)).alias("_attempts"), F.count_if(F.col("state") == success_state).alias("_good"),
        F.max_by("state", F.struct("logical_ts", "start_ts", "run_id")).alias("last_state"))
    return (due.join(tried, ["dag_id", "run_date"], "left").filter(F.coalesce("_good", F.lit(0)) == 0)
            .select("dag_id", "run_date", F.coalesce("_attempts", F.lit(0)).alias("attempts"), "last_state"))
