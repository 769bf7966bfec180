"""Impute missing wage amounts in job records.

A wage is modelled as a monthly baseline times a job-specific factor. The factor comes from the most
specific group with known wages, shrunk towards the estimates of the broader groups.
"""

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, coalesce, count, expr, first, lit

from cotejo.catalog import PERSON
from cotejo.functions.values import as_integer, as_period, finite, nan_to_null
from cotejo.models.training import held_out
from cotejo.operators.joins import expanded_join
from cotejo.sinks.scratch import materialize
from cotejo.sources.delivery import StoredDelivery

# Ordered from least to most specific.
_GROUPING_KEYS = (
    ("source", "sector"),
    ("cuit_empleador",),
    (PERSON,),
    (PERSON, "cuit_empleador"),
)

# Prior weight: the estimate from the broader groups counts as this many records of the next group.
_PRIOR_RECORDS = 0.1

# Clip wages to within this factor of the monthly baseline to limit outliers' effect on their groups.
_MAX_FACTOR = 20


def _explode_groups(jobs: DataFrame, *select_exprs: str) -> DataFrame:
    """Explode each job into one row per group, identified by ``depth`` and the key ``members``."""
    keys_sql = ", ".join(
        " || '|' || ".join(f"string({column})" for column in columns)
        for columns in _GROUPING_KEYS
    )
    return jobs.selectExpr(
        *select_exprs, f"posexplode(array({keys_sql})) AS (depth, members)"
    )


def estimate_wages(jobs: DataFrame, holdout_modulus: int = 10) -> DataFrame:
    """Compute ``predicted_monto`` for jobs with a missing amount and for held-out jobs."""
    is_target = nan_to_null("monto").isNull() | held_out("line_no", holdout_modulus)
    jobs = jobs.withColumns({"period": as_period(), "source": as_integer("base")})
    train_df = jobs.where(~is_target & (finite("monto") > 0))

    # At most 120,001 rows: one per month of a four-digit year, plus one for all other periods.
    monthly_baselines = materialize(
        train_df.groupBy("period").agg(
            expr("avg(ln(monto)) AS level"), count("*").alias("n")
        )
    )
    global_baseline = monthly_baselines.selectExpr("sum(level * n) / sum(n)").first()[0]

    def with_baseline(df: DataFrame) -> DataFrame:
        joined = df.join(broadcast(monthly_baselines.drop("n")), "period", "left")
        return joined.withColumn("level", coalesce("level", lit(global_baseline)))

    max_residual = math.log(_MAX_FACTOR)
    residual_sql = f"greatest(-{max_residual}D, least({max_residual}D, ln(monto) - level)) AS residual"
    group_stats = (
        _explode_groups(with_baseline(train_df), residual_sql)
        .groupBy("depth", "members")
        .agg(F.sum("residual").alias("total"), count("*").alias("n"))
    )
    log_factor_sql = "0D"
    for depth in range(len(_GROUPING_KEYS)):
        total, n = (
            f"sum(if(depth = {depth}, coalesce({x}, 0), 0))" for x in ("total", "n")
        )
        log_factor_sql = f"({total} + {_PRIOR_RECORDS}D * {log_factor_sql}) / ({n} + {_PRIOR_RECORDS}D)"
    # Clamp the estimate so it is at least one cent and cannot overflow a double.
    amount_sql = (
        f"round(exp(greatest(ln(0.01), least(700, level + {log_factor_sql}))), 2)"
    )
    targets = _explode_groups(
        with_baseline(jobs.where(is_target)), "line_no", "monto", "level"
    )
    return (
        expanded_join(targets, group_stats, ["depth", "members"], "left")
        .groupBy("line_no", "level")
        .agg(
            first("monto").alias("monto"),
            expr(f"if(level IS NULL, NULL, {amount_sql}) AS predicted_monto"),
        )
        .drop("level")
    )


def wage_imputation_model(spark: SparkSession, folder: str) -> DataFrame:
    """Impute missing job amounts, which screening treats as below the limit."""
    return estimate_wages(StoredDelivery(spark, folder).jobs)
