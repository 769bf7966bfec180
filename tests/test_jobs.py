"""Tests for batch job output, recovery from interruptions and reruns."""

from pathlib import Path
from unittest.mock import patch

import pyarrow.parquet as pq
import pytest

from cotejo.catalog import DATA_TABLES
from cotejo.cli import main
from cotejo.jobs import deliveries, loading, upload
from cotejo.sinks.store import Store
from cotejo.sources.delivery import read_table
from cotejo.statements import get_report_sql
from tests.checks import assert_same_rows, load_duckdb, stopping_before_commit
from tests.inputs import make_archive, make_arrow_table, make_package, make_table_file


def delivery(*person_ids, wage=80000):
    return make_archive(
        {
            "DATOS.txt": make_table_file(
                "DATOS",
                *({"id_persona": person_id, "cuit": wage} for person_id in person_ids),
            ),
            "EMPLEO_DEPENDIENTE.txt": make_table_file(
                "EMPLEO_DEPENDIENTE",
                *({"id_persona": person_id, "monto": wage} for person_id in person_ids),
            ),
        }
    )


def list_part_files(store, name):
    return sorted(Path(store.paths(name)[0].removeprefix("file:")).rglob("part-*"))


def fail_on_second_call(target, method_name):
    original, calls = getattr(target, method_name), []

    def wrapper(*args):
        if calls:
            raise InterruptedError
        calls.append(original(*args))

    return patch.object(target, method_name, wrapper)


@pytest.fixture
def archives(spark):
    return lambda *rows: spark.createDataFrame(make_arrow_table("paquetes", rows))


def assert_load_report(store, archives):
    expected_counts = []
    for archive in archives:
        for table in filter(archive.lines, DATA_TABLES):
            n_rows = len(archive.rows(table))
            expected_counts.append(
                (archive.id, table, n_rows, len(archive.lines(table)) - n_rows)
            )
    assert_same_rows(
        store.read("load_counts").drop("n_unreadable_values"), expected_counts
    )
    assert store.read("manifest").where("status <> 'unreadable'").count() == 33 * len(
        archives
    )


def test_reads_legacy_schemas_with_custom_code_page(spark, tmp_path):
    files = {
        "DATOS": "DENO\tID_PERSONA\nPeña\t1\n",
        "PADRON_AUTOMOTORES": "ID_PERSONA\tMODELO\tDOMINIO\n" + "1\t1999\tAB1\n" * 3,
        "PNC": "ID_PERSONA\tTBENE\tSUB_TBENE\n1\ta\tb\n",
    }
    archive_path = tmp_path / "id1--a"
    output_dir = str(tmp_path / "out")
    archive_path.write_bytes(
        make_archive({name: text.encode("cp850") for name, text in files.items()})
    )
    main(["by-header", str(archive_path), output_dir, "--code-page", "cp850"])
    store = Store(spark, output_dir)
    assert_same_rows(store.read("reasons"), [(1, 1, "muebles", 3, 1)])
    assert_same_rows(
        store.read("eligibility_screen").select("deno", "muebles"), [("Peña", "Si")]
    )


def test_summarize_reports_active_list_coverage(spark, tmp_path):
    forms = [
        {"id_persona": person_id, "cuit": person_id, "prov_actividad": "A"}
        for person_id in (1, 2)
    ]
    archive_path, active_list_path, output_dir = (
        tmp_path / name for name in ("id1--a", "cuits.txt", "out")
    )
    archive_path.write_bytes(make_archive({"B00": make_table_file("B00", *forms)}))
    active_list_path.write_text("cuit\n2\n3\n")
    main(
        [
            "summarize",
            str(archive_path),
            str(output_dir),
            "--active-lists",
            str(active_list_path),
        ]
    )
    counts = Store(spark, str(output_dir)).read("active_coverage").collect()
    assert_same_rows([row[:4] for row in counts], [(1, "A", 2, 1), (1, "TOTAL", 2, 1)])


def test_load_counts_report_malformed_lines_and_invalid_values(store, tmp_path):
    jobs_file = make_table_file(
        "EMPLEO_DEPENDIENTE", {"id_persona": "x", "monto": "1,5"}, {"monto": "NA"}
    )
    (tmp_path / "id1--a").write_bytes(
        make_archive({"EMPLEO_DEPENDIENTE": jobs_file + b"\r\nragged\r\n"})
    )
    deliveries.dump_tables(str(tmp_path / "id1--a"), store)
    assert_same_rows(store.read("load_counts"), [(1, "EMPLEO_DEPENDIENTE", 2, 1, 2)])
    for table, schema in DATA_TABLES.items():
        actual_columns = pq.read_schema(list_part_files(store, table.lower())[0]).names
        assert actual_columns == [
            "paquete_id",
            "line_no",
            *(field.name for field in schema),
        ]


def test_rerun_overwrites_only_reprocessed_deliveries(spark, tmp_path, caplog):
    input_dir = tmp_path / "in"
    output_dir = str(tmp_path / "out")
    input_dir.mkdir()
    for name, content in {
        "id1--a": delivery(1),
        "id2--b": delivery(2),
        "id3--c": b"",
    }.items():
        (input_dir / name).write_bytes(content)
    main(["evaluate", str(input_dir), output_dir])
    assert "1 archives could not be read" in caplog.text
    main(["evaluate", str(input_dir / "id2--b"), output_dir, "--income", "90000"])
    store = Store(spark, output_dir)
    assert_same_rows(
        store.read("eligibility_screen").select("paquete_id", "id_persona"), [(1, 1)]
    )
    assert store.read("manifest").count() == 3 * 33


def test_bundle_is_published_atomically(spark, messy, tmp_path, capsys):
    output_dir = str(tmp_path)
    with stopping_before_commit(), pytest.raises(InterruptedError):
        main(["bundle", messy, output_dir])
    assert Store(spark, output_dir).datasets == []
    main(["bundle", messy, output_dir, "--properties", "1000"])
    store = Store(spark, output_dir)
    index = {row.report: row.n_rows for row in store.read("index").collect()}
    assert index == {name: store.read(name).count() for name in index}
    assert index["multi_property_owners"] == 0
    assert store.read("coverage_tsv").count() == index["coverage_by_area"]
    last_file = list_part_files(store, "coverage_tsv")[-1]
    assert last_file.read_bytes().splitlines()[-1].startswith(b"TOTAL\t\t\t")
    main(["show", output_dir, "index"])
    assert "|multi_property_owners|0" in capsys.readouterr().out


def test_cli_lists_and_publishes_named_report(spark, messy, tmp_path, capsys):
    main(["list"])
    assert "registry_overlap\tThe members that" in capsys.readouterr().out
    for _ in range(2):
        main(["report", "registry_overlap", messy, str(tmp_path), "--tsv"])
    assert Store(spark, str(tmp_path)).read("registry_overlap").count() == 21


def test_load_resumes_and_deduplicates_to_lowest_package_id(spark, store, archives):
    first_batch = [
        make_package(5, delivery(1)),
        make_package(6, delivery(1)),
        make_package(7, b""),
    ]
    second_batch = [make_package(2, delivery(1)), make_package(8, delivery(1, 2))]
    loading.load_archives(archives(*first_batch), store)
    with stopping_before_commit(), pytest.raises(InterruptedError):
        loading.load_archives(archives(*first_batch, *second_batch), store)
    for _ in range(2):
        store = Store(spark, store.folder.uri)
        loading.load_archives(archives(*first_batch, *second_batch), store)
    assert len(store.paths("datos")) == 2
    assert_same_rows(
        loading.ledger(store),
        [
            (2, "loaded", None, 2),
            (5, "duplicate", 2, 0),
            (6, "duplicate", 2, 0),
            (7, "unreadable", None, 0),
            (8, "loaded", None, 4),
        ],
    )


def test_interrupted_load_keeps_committed_groups(spark, store, archives):
    backlog_df = archives(
        *(make_package(package_id, delivery(package_id % 2)) for package_id in range(3))
    )
    with fail_on_second_call(Store, "commit"), pytest.raises(InterruptedError):
        loading.load_archives(backlog_df, store, group_size=2)
    store = Store(spark, store.folder.uri)
    committed_rows = [(n, "loaded", None, 2) for n in (0, 1)]
    assert_same_rows(loading.ledger(store), committed_rows)
    loading.load_archives(backlog_df, store, group_size=2)
    assert_same_rows(loading.ledger(store), [*committed_rows, (2, "duplicate", 0, 0)])


def test_only_offices_with_a_newer_delivery_are_rewritten(spark, store, archives):
    initial_packages = [
        make_package(n, delivery(n), office, month=2)
        for n, office in enumerate("ABCDE")
    ]
    loading.refresh_offices(archives(*initial_packages), store)
    incoming_df = archives(
        make_package(10, delivery(10), "A", month=2),
        make_package(11, delivery(11), "B", month=1),
        make_package(12, b"", "C", month=3),
        make_package(13, make_archive({}), "D", month=3),
        initial_packages[4],
    )
    with patch.object(
        loading, "open_packages", wraps=loading.open_packages
    ) as open_packages_spy:
        loading.refresh_offices(incoming_df, store)
    assert_same_rows(
        open_packages_spy.call_args.args[0].select("paquete_id"), [(10,), (12,), (13,)]
    )
    people_df = store.read("datos").select("oficina", "id_persona")
    assert_same_rows(people_df, [("A", 10), ("B", 1), ("C", 2), ("E", 4)])
    assert_same_rows(
        spark.read.parquet(store.paths("datos")[0]).select("oficina"), [("A",)]
    )


def test_interrupted_or_late_merge_preserves_newer_identities(spark, store, archives):
    def read_identities():
        return (
            Store(spark, store.folder.uri)
            .read("identities")
            .select("id_persona", "cuit")
        )

    late_batch_df = archives(make_package(9, delivery(1, 2, wage=111), month=1))
    loading.merge_identities(
        archives(make_package(1, delivery(1, wage=222), month=2)), store
    )
    with stopping_before_commit(), pytest.raises(InterruptedError):
        loading.merge_identities(late_batch_df, store)
    assert_same_rows(read_identities(), [(1, 222)])
    for _ in range(2):
        loading.merge_identities(late_batch_df, store)
        assert_same_rows(read_identities(), [(1, 222), (2, 111)])


def test_job_corrections_upsert_is_independent_of_batching(spark, messy, store):
    jobs_df = read_table(spark, messy, "empleo_dependiente")
    late_filter = "line_no % 2 = 1 AND periodo_base <=> '202201'"
    for batch_filter in (
        f"line_no < 300 AND NOT ({late_filter})",
        f"NOT ({late_filter})",
        "true",
        late_filter,
    ):
        loading.merge_job_records(jobs_df.where(batch_filter), store)
    expected = (
        load_duckdb(messy)
        .execute(get_report_sql(loading.job_corrections_upsert))
        .fetchall()
    )
    assert_same_rows(loading.read_merged_job_months(store), expected)
    assert store.read("quarantine").count() == jobs_df.count() - sum(
        row[-1] for row in expected
    )

    last_written_df = spark.read.parquet(store.paths("job_months")[0])
    updated_keys_df = (
        jobs_df.where(late_filter).select(*loading.JOB_MONTH_KEY).dropna().distinct()
    )
    assert_same_rows(last_written_df.select(*loading.JOB_MONTH_KEY), updated_keys_df)


def test_merge_applies_new_records_with_reused_line_numbers(spark, store, monkeypatch):
    monkeypatch.setattr(loading, "_MAX_VERSIONS", 1)
    job = {"cuit_empleador": "9", "periodo_base": "202201"}
    for person_id in (1, 2, 1):
        batch = make_arrow_table(
            "empleo_dependiente", [job | {"id_persona": person_id}]
        )
        loading.merge_job_records(spark.createDataFrame(batch), store)
    versions_df = loading.read_merged_job_months(store).select(
        "id_persona", "line_no", "n_versions"
    )
    assert_same_rows(versions_df, [(1, 1, 1), (2, 1, 1)])
