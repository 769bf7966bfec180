"""Reports on wages and benefits over time."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    kll_merge_agg_double,
    kll_sketch_agg_double,
    lit,
    max_by,
    when,
)

from cotejo.catalog import CODE_LIST_BY_COLUMN, EMPLOYMENT_TABLE, PENSIONS_TABLE, PERSON
from cotejo.functions.values import (
    as_date,
    as_number,
    as_period,
    finite,
    date_to_period,
    format_period,
)
from cotejo.operators.groups import sketch_merge_salt, union_by_name, sums
from cotejo.operators.joins import skew_join, drop_null_keys
from cotejo.rules import CURRENT_LIMITS, Limits
from cotejo.sources.delivery import StoredDelivery


def payments(delivery: StoredDelivery) -> DataFrame:
    """Union job and benefit records into one schema; an invalid ``period`` or ``monto`` is null.

    ``payer`` is the employer for a job and the source database for a benefit.
    """
    common_cols = ("line_no", PERSON, "periodo_base", "monto")
    records = union_by_name(
        delivery.jobs.selectExpr(
            f"'{EMPLOYMENT_TABLE}' AS registry", "cuit_empleador AS payer", *common_cols
        ),
        delivery.benefits.selectExpr(
            "tabla AS registry", "base AS payer", *common_cols
        ),
    )
    return records.withColumns({"period": as_period(), "monto": finite("monto")})


def death_dates(deaths: DataFrame) -> DataFrame:
    """Return each person's earliest parseable date of death."""
    parsed_dates = deaths.select(PERSON, as_date("ffall").alias("death_date")).dropna()
    return parsed_dates.groupBy(PERSON).agg(F.min("death_date").alias("death_date"))


def filter_after_death(records: DataFrame, dates_of_death: DataFrame) -> DataFrame:
    """Keep records whose ``period`` is later than the month of the person's ``death_date``."""
    return skew_join(records, dates_of_death, [PERSON]).where(
        col("period") > date_to_period("death_date")
    )


def find_posthumous_payments(delivery: StoredDelivery) -> DataFrame:
    """Summarize the distinct records reported for months after death, per person and registry."""
    dates_of_death = death_dates(delivery.deaths)

    def get_posthumous_records(table: str) -> DataFrame:
        records = (
            delivery.stored(table).drop("line_no").withColumn("period", as_period())
        )
        return filter_after_death(records, dates_of_death).distinct()

    common_cols = (PERSON, "death_date", "period")
    records = union_by_name(
        get_posthumous_records("empleo_dependiente").select(
            *common_cols, lit(EMPLOYMENT_TABLE).alias("registry"), "monto"
        ),
        get_posthumous_records("beneficios").select(
            *common_cols,
            col("tabla").alias("registry"),
            as_number("monto").alias("monto"),
        ),
    )
    return records.groupBy(PERSON, "registry", "death_date").agg(
        count("*").alias("n_records"),
        count_distinct("period").alias("n_months"),
        format_period("max(period)").alias("last_period"),
        coalesce(F.sum(finite("monto")), lit(0.0)).alias("total_monto"),
    )


def months_over_limit(
    delivery: StoredDelivery, limits: Limits = CURRENT_LIMITS
) -> DataFrame:
    """Return the months in which a member's total income across payers exceeds the limit.

    A payer's last record for a month, in file order, supersedes its earlier ones.
    """
    return (
        drop_null_keys(payments(delivery), PERSON, "period")
        .groupBy(PERSON, "period", "registry", "payer")
        .agg(max_by("monto", "line_no").alias("monto"))
        .groupBy(PERSON, format_period("period").alias("periodo"))
        .agg(
            F.round(F.sum("monto"), 2).alias("total_monto"),
            count("monto").alias("n_sources"),
            (F.max("monto") <= limits.income).alias("only_combined"),
        )
        .where(col("total_monto") > limits.income)
        .join(delivery.members, PERSON)
    )


def find_job_benefit_overlaps(
    delivery: StoredDelivery, registry: str = "PNC"
) -> DataFrame:
    """Summarize the months in which each person has both a job and a benefit from ``registry``."""
    is_job = col("registry") == EMPLOYMENT_TABLE
    return (
        drop_null_keys(payments(delivery), PERSON, "period")
        .where(col("registry").isin(EMPLOYMENT_TABLE, registry))
        .groupBy(PERSON, "period")
        .agg(
            (bool_or(is_job) & bool_or(~is_job)).alias("has_both"),
            F.max(when(is_job, col("monto"))).alias("wage"),
        )
        .where("has_both")
        .groupBy(PERSON)
        .agg(
            count("*").alias("n_months"),
            format_period("min(period)").alias("first_period"),
            format_period("max(period)").alias("last_period"),
            F.max("wage").alias("max_job_monto"),
        )
    )


def describe(
    rows: DataFrame, code_lists: DataFrame, column: str, label: str
) -> DataFrame:
    """Add a coded column's description, using the lexicographically first if a code has several."""
    label_lookup = (
        code_lists.where(col("tabla") == CODE_LIST_BY_COLUMN[column])
        .groupBy(col("codigo").alias(column))
        .agg(F.min("descripcion").alias(label))
    )
    return skew_join(rows, label_lookup, [column], "left")


def compute_benefit_totals(delivery: StoredDelivery) -> DataFrame:
    """Aggregate records, people and amounts by benefit registry, source and type, with labels."""
    group_cols = ("tabla", "base", "tipo_prestacion")
    return (
        delivery.benefits.groupBy(*group_cols)
        .agg(
            count("*").alias("n_records"),
            count_distinct(PERSON).alias("n_people"),
            F.sum("monto").alias("total_monto"),
        )
        .transform(describe, delivery.code_lists, "base", "base_label")
        .transform(describe, delivery.code_lists, "tipo_prestacion", "prestacion_label")
        .select(
            *group_cols,
            "base_label",
            "prestacion_label",
            "n_records",
            "n_people",
            "total_monto",
        )
    )


def estimate_monthly_quantiles(
    delivery: StoredDelivery, limits: Limits = CURRENT_LIMITS, sketch_size: int = 2000
) -> DataFrame:
    """Estimate monthly wage and pension percentiles, with rank error of about ``3 / sketch_size``.

    Per-task KLL sketches are merged in a salted two-stage aggregation, so no task merges them all.
    """
    quantile_exprs = (
        f"kll_sketch_get_quantile_double(sketch, {percentile / 100}D) AS p{percentile}"
        for percentile in (50, 90, 99)
    )
    return (
        drop_null_keys(payments(delivery), "period", "monto")
        .where(col("registry").isin(EMPLOYMENT_TABLE, PENSIONS_TABLE))
        .withColumn("lane", sketch_merge_salt())
        .groupBy("registry", "period", "lane")
        .agg(
            count("*").alias("n_records"),
            count_if(limits.is_over_income()).alias("n_over_limit"),
            kll_sketch_agg_double("monto", sketch_size).alias("sketch"),
        )
        .groupBy("registry", format_period("period").alias("periodo"))
        .agg(
            *sums(["n_records", "n_over_limit"]),
            kll_merge_agg_double("sketch", sketch_size).alias("sketch"),
        )
        .selectExpr("* EXCEPT (sketch)", *quantile_exprs)
    )


def payments_after_death(spark: SparkSession, folder: str) -> DataFrame:
    """Summarize wages and benefits reported for months after a person's death."""
    return find_posthumous_payments(StoredDelivery(spark, folder))


def monthly_income_over_limit(spark: SparkSession, folder: str) -> DataFrame:
    """Return the months in which a member's combined wages and benefits exceed the income limit."""
    return months_over_limit(StoredDelivery(spark, folder))


def pension_and_job_overlap(spark: SparkSession, folder: str) -> DataFrame:
    """Find people who receive a non-contributory pension while holding a salaried job."""
    return find_job_benefit_overlaps(StoredDelivery(spark, folder))


def benefit_totals_decoded(spark: SparkSession, folder: str) -> DataFrame:
    """Return benefit totals by registry, source and type, labelled from the code lists."""
    return compute_benefit_totals(StoredDelivery(spark, folder))


def approx_income_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate monthly wage and pension percentiles for comparison with the income limit."""
    return estimate_monthly_quantiles(StoredDelivery(spark, folder))


def payment_ledger(spark: SparkSession, folder: str) -> DataFrame:
    """Return all job and benefit records in one table, each tagged with its registry."""
    return payments(StoredDelivery(spark, folder)).select(
        "registry",
        "line_no",
        PERSON,
        "payer",
        format_period("period").alias("periodo"),
        "monto",
    )
