"""Salaried employment reports: first job records, employment spells and top employers."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql.functions import bool_or, col, count, count_if, desc, row_number

from cotejo.catalog import PERSON
from cotejo.functions.values import (
    as_period,
    period_to_month_index,
    format_period,
    nan_to_null,
)
from cotejo.operators.groups import keep_first
from cotejo.operators.joins import skew_join, drop_null_keys
from cotejo.plans.coverage import get_member_provinces
from cotejo.rules import CURRENT_LIMITS, Limits
from cotejo.sources.delivery import StoredDelivery

EMPLOYER = "cuit_empleador"


def build_employment_spells(
    jobs: DataFrame, limits: Limits = CURRENT_LIMITS
) -> DataFrame:
    """Group job records into spells of consecutive months per person and employer."""
    # Gaps and islands: the window input has one row per month, so month index minus row number
    # is constant within a spell.
    period_window = Window.partitionBy(PERSON, EMPLOYER).orderBy("period")
    return (
        drop_null_keys(
            jobs.withColumn("period", as_period()), PERSON, EMPLOYER, "period"
        )
        .groupBy(PERSON, EMPLOYER, "period")
        .agg(bool_or(limits.is_over_income()).alias("over_limit"))
        .withColumn(
            "run", period_to_month_index("period") - row_number().over(period_window)
        )
        .groupBy(PERSON, EMPLOYER, "run")
        .agg(
            format_period("min(period)").alias("first_period"),
            format_period("max(period)").alias("last_period"),
            count("*").alias("n_months"),
            count_if("over_limit").alias("n_months_over_limit"),
        )
        .drop("run")
    )


def resolve_employer_names(jobs: DataFrame) -> DataFrame:
    """Return each employer's most frequent name, breaking ties by lexicographic order."""
    name_counts = (
        drop_null_keys(jobs, EMPLOYER, "deno_empleador")
        .groupBy(EMPLOYER, "deno_empleador")
        .agg(count("*").alias("n"))
    )
    return keep_first(name_counts, [EMPLOYER], "struct(-n, deno_empleador)").drop("n")


def get_top_employers(
    delivery: StoredDelivery, top_n: int = 5, limits: Limits = CURRENT_LIMITS
) -> DataFrame:
    """Return the ``top_n`` employers in each province by number of members employed."""
    payroll = (
        drop_null_keys(delivery.jobs, PERSON, EMPLOYER)
        .groupBy(PERSON, EMPLOYER)
        .agg(bool_or(limits.is_over_income()).alias("over_limit"))
    )
    # Spark applies the rank limit in every task before it shuffles by province.
    rank_window = Window.partitionBy("provincia").orderBy(desc("n_members"), EMPLOYER)
    top_employers = (
        skew_join(payroll, get_member_provinces(delivery), [PERSON])
        .groupBy("provincia", EMPLOYER)
        .agg(
            count("*").alias("n_members"), count_if("over_limit").alias("n_over_limit")
        )
        .withColumn("employer_rank", row_number().over(rank_window))
        .where(col("employer_rank") <= top_n)
    )
    return top_employers.join(
        resolve_employer_names(delivery.jobs), EMPLOYER, "left"
    ).select(
        "provincia",
        "employer_rank",
        EMPLOYER,
        "deno_empleador",
        "n_members",
        "n_over_limit",
    )


def first_job_record(spark: SparkSession, folder: str) -> DataFrame:
    """Return each person's first job record in file order."""
    return keep_first(StoredDelivery(spark, folder).jobs, [PERSON], "line_no")


def employment_spells(spark: SparkSession, folder: str) -> DataFrame:
    """Collapse monthly job records into continuous spells per person and employer."""
    return build_employment_spells(StoredDelivery(spark, folder).jobs)


def top_employers_by_province(spark: SparkSession, folder: str) -> DataFrame:
    """Return the top five employers in each province by member count."""
    return get_top_employers(StoredDelivery(spark, folder))


def job_rule_counts_by_month(spark: SparkSession, folder: str) -> DataFrame:
    """Count, by month, the job records that trigger each job rule and those missing an amount."""
    return (
        StoredDelivery(spark, folder)
        .jobs.withColumn("period", as_period())
        .groupBy(format_period("period").alias("periodo"))
        .agg(
            count("*").alias("n_records"),
            count_if(CURRENT_LIMITS.is_domestic_service()).alias("n_domestic_service"),
            count_if(CURRENT_LIMITS.is_over_income()).alias("n_over_limit"),
            count_if(nan_to_null("monto").isNull()).alias("n_without_amount"),
        )
    )
