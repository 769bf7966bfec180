"""Data skew tests: a hot person ID with a third of all rows must be split across tasks."""

from datetime import date, timedelta
from unittest.mock import patch

import pytest
from pyspark.sql.functions import expr, spark_partition_id

from cotejo.operators import components
from cotejo.plans import (
    coverage,
    holdings,
    identity,
    income,
    networks,
    screening,
    worklists,
)
from cotejo.sources.packages import read_packages
from tests.checks import assert_same_rows, executed_plan
from tests.inputs import make_archive, make_table_file, write_tables

NUM_ROWS = 30_000


@pytest.fixture(scope="module")
def skewed(tmp_path_factory):
    person_ids = [0 if i % 3 == 0 else i // 6 for i in range(NUM_ROWS)]
    duplicates = [
        {"id_persona": person, "dominio": "AB1", "monto": 1e6} for person in person_ids
    ]
    distinct_rows = [
        {"id_persona": person, "cuit": i, "localidad": "A", "prov_actividad": str(i)}
        for i, person in enumerate(person_ids)
    ]
    return write_tables(
        tmp_path_factory.mktemp("skewed"),
        row_group_size=1000,
        b00=distinct_rows,
        datos=distinct_rows,
        padron_automotores=duplicates,
        inmuebles=duplicates,
        empleo_dependiente=[
            row | {"periodo_base": "202201", "cuit_empleador": str(i)}
            for i, row in enumerate(duplicates)
        ],
        fallecidos=[
            {"id_persona": person, "ffall": "2021-01-01"} for person in set(person_ids)
        ],
        cuits=[{"cuit": i} for i in range(NUM_ROWS)],
    )


@pytest.fixture(autouse=True)
def small_cluster(settings):
    """Disable auto-broadcast and lower Spark's size thresholds to simulate large tables."""
    settings(
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.shuffle.partitions": "32",
            "spark.sql.files.maxPartitionBytes": "8k",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "8k",
            "spark.sql.adaptive.coalescePartitions.minPartitionSize": "1k",
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "8k",
        }
    )


@pytest.mark.parametrize(
    "report",
    [
        holdings.multi_vehicle_owners,
        holdings.multi_property_owners,
        screening.eligibility_screen,
        screening.eligibility_screen_first_record,
        coverage.coverage_by_area,
        coverage.active_coverage,
        income.payments_after_death,
    ],
)
def test_skewed_join_partition_is_split(spark, skewed, report):
    plan = executed_plan(report(spark, skewed))
    assert "skew=true" in plan
    assert "Broadcast" not in plan


def test_id_with_many_death_dates_uses_skew_joins(spark, tmp_path):
    people = [{"id_persona": i} for i in range(NUM_ROWS // 10)]
    deaths = [{"id_persona": 0, "ffall": str(i)} for i in range(NUM_ROWS // 3)]
    folder = write_tables(
        tmp_path, row_group_size=1000, datos=people, fallecidos=people + deaths
    )
    joins = [
        line
        for line in executed_plan(
            screening.eligibility_screen(spark, folder)
        ).splitlines()
        if "Join" in line
    ]
    assert len(joins) == 2 and all("skew=true" in join for join in joins)


def test_screening_scans_employment_once(spark, skewed, settings):
    settings({"spark.sql.maxMetadataStringLength": "1000"})
    plan = executed_plan(screening.eligibility_screen(spark, skewed))
    assert plan.count("empleo_dependiente.parquet") == 1


@pytest.mark.parametrize(
    "report",
    [
        networks.identity_clusters,
        networks.company_networks,
        networks.co_ownership_groups,
    ],
)
def test_graph_edges_for_hot_key_use_skew_join(spark, tmp_path, report):
    join_keys = [10**10 + (0 if i % 3 == 0 else i // 4) for i in range(NUM_ROWS // 2)]
    rows = [
        {"id_persona": i, "cuit": key, "cuit_soc": str(key), "partida": str(key)}
        | {"provincia": "01"}
        for i, key in enumerate(join_keys)
    ]
    tables = dict.fromkeys(["datos", "personas_juridicas", "inmuebles"], rows)
    with patch.object(
        components, "connected_components", side_effect=InterruptedError
    ) as mock:
        with pytest.raises(InterruptedError):
            report(spark, write_tables(tmp_path, row_group_size=1000, **tables))
    assert "skew=true" in executed_plan(mock.call_args.args[0])


def test_hot_key_dates_and_documents_skip_tiled_comparison(spark, tmp_path, settings):
    settings({"spark.sql.shuffle.partitions": "4"})
    days = [date(1950, 1, 1) + timedelta(days=offset) for offset in range(6000)]
    folder = write_tables(
        tmp_path,
        b00=[
            {"id_persona": 0, "fnac_orig": day, "ndoc_orig": f"{day:%j%Y}"}
            for day in days[::2]
        ],
        datos=[
            {"id_persona": 0, "fnac": day, "ndoc": int(f"{day:%j%Y}")}
            for day in days[1::2]
        ],
    )
    with patch.object(
        identity, "closest_distance", wraps=identity.closest_distance
    ) as spy:
        assert_same_rows(
            identity.declared_identity_check(spark, folder), [(0, None, False, False)]
        )
    assert [call.args[-1] for call in spy.call_args_list] == ["name"]


@pytest.mark.parametrize(
    ("report", "predicate"),
    [
        (screening.screen_as_of_date, "StringContains(periodo_base,202206)"),
        (worklists.domestic_service_jobs, "StringContains(base,105)"),
        (worklists.records_over_income_limit, "GreaterThan(monto,70981.0)"),
    ],
)
def test_scans_employment_once_with_predicate_pushdown(
    spark, skewed, settings, report, predicate
):
    settings({"spark.sql.maxMetadataStringLength": "2000"})
    plan = report(spark, skewed)._jdf.queryExecution().sparkPlan().toString()
    (scan,) = [
        line for line in plan.splitlines() if "empleo_dependiente.parquet" in line
    ]
    assert predicate in scan.partition("PushedFilters")[2]


def test_sort_splits_duplicate_rows_across_partitions(spark, skewed):
    report_df = holdings.multi_property_owners(spark, skewed)
    rows = report_df.select("id_persona", spark_partition_id().alias("part")).collect()
    assert [row.id_persona for row in rows] == sorted(row.id_persona for row in rows)
    assert len({row.part for row in rows if row.id_persona == 0}) > 4


def test_coverage_scans_employment_once_and_reads_only_join_key(
    spark, skewed, settings
):
    settings({"spark.sql.maxMetadataStringLength": "1000"})
    plan = executed_plan(coverage.coverage_by_area(spark, skewed))
    (scan,) = [
        line for line in plan.splitlines() if "empleo_dependiente.parquet" in line
    ]
    assert scan.endswith("ReadSchema: struct<id_persona:bigint>")
    assert "Expand" not in plan


def test_large_archive_is_parsed_by_multiple_tasks(spark, tmp_path):
    content = make_table_file("PNC", *({"id_persona": i} for i in range(200_000)))
    (tmp_path / "large.tar.gz").write_bytes(make_archive({"PNC.txt": content}))
    df = read_packages(spark, str(tmp_path)).staged().table("PNC")
    counts_df = df.groupBy(spark_partition_id()).agg(
        expr("count_if(line_no = id_persona + 2)")
    )
    partition_sizes = [size for _, size in counts_df.collect()]
    assert sum(partition_sizes) == 200_000
    assert max(partition_sizes) < 60_000
