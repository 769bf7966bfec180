"""Tests for reading archives from a directory. The corrupt archives are synthetic."""

import gzip
import tarfile
from unittest.mock import patch

import pytest
from pyspark.sql import DataFrameWriter
from pyspark.sql.functions import spark_partition_id

from cotejo.catalog import DATA_TABLES
from cotejo.functions.text import get_code_page_characters
from cotejo.plans import coverage, screening
from cotejo.sources import archives
from cotejo.sources.files import land_files, read_files
from cotejo.sources.packages import open_packages, read_packages
from tests.checks import assert_same_rows, make_df
from tests.inputs import make_archive, make_table_file, make_tar

FILES = {
    "DATOS.txt": make_table_file("DATOS", {"id_persona": "007", "deno": "Peña €“x”"}),
    "PNC.txt": make_table_file("PNC", *[{"id_persona": 7}] * 200),
}


def test_only_complete_archives_are_read(spark, tmp_path):
    tar = make_tar(FILES)
    valid_archive = make_archive(FILES)
    second_header = 2 * tarfile.BLOCKSIZE
    oversized_member = tarfile.TarInfo("DATOS.txt")
    oversized_member.size = 2**80
    corrupt_files = {
        "absurd size": gzip.compress(oversized_member.tobuf(tarfile.GNU_FORMAT) + tar),
        "empty": b"",
        "not compressed": tar,
        "not a tar": gzip.compress(b"hello"),
        "gzip cut short": valid_archive[:-4],
        "wrong checksum": valid_archive[:-8] + bytes(4) + valid_archive[-4:],
        "cut between files": gzip.compress(tar[:second_header]),
        "cut in a header": gzip.compress(tar[: second_header + 100]),
        "cut in a file": gzip.compress(tar[: second_header + 700]),
        "spoilt header": gzip.compress(
            tar[:second_header] + b"?" + tar[second_header + 1 :]
        ),
    }
    valid_files = {
        "good": valid_archive,
        "two gzip parts": gzip.compress(tar[:700]) + gzip.compress(tar[700:]),
    }
    for name, content in (corrupt_files | valid_files).items():
        (tmp_path / name).write_bytes(content)
    packages = read_packages(spark, str(tmp_path)).staged()
    assert {row.nombre for row in packages.unreadable().collect()} == set(corrupt_files)
    assert_same_rows(
        packages.identities.select("id_persona", "deno"), [(7, "Peña €“x”")] * 2
    )


def test_missing_table_returns_empty_df_with_schema(spark, tmp_path):
    (tmp_path / "one.tar.gz").write_bytes(make_archive(FILES))
    jobs_df = read_packages(spark, str(tmp_path / "one.tar.gz")).jobs
    assert jobs_df.isEmpty()
    assert dict(jobs_df.dtypes)["monto"] == "double"


@pytest.mark.parametrize("max_inline_bytes", [10, 10**6])
def test_large_files_are_streamed_from_their_path(spark, tmp_path, max_inline_bytes):
    (tmp_path / "id42--50% más #1.tar.gz").write_bytes(make_archive(FILES))
    files_df = read_files(spark, str(tmp_path), "paquete_id", max_inline_bytes)
    assert (files_df.first().contenido is None) == (max_inline_bytes == 10)
    assert_same_rows(
        open_packages(files_df).table("PNC").groupBy("paquete_id").count(), [(42, 200)]
    )


def read_archives_tagged_by_task(spark, input_dir):
    """Parse a directory of archives, naming each after the partition that decompressed it."""
    files_df = read_files(spark, str(input_dir), "paquete_id")
    return open_packages(
        files_df.withColumn("nombre", spark_partition_id().cast("string"))
    ).parsed()


def test_archives_are_partitioned_by_size(spark, tmp_path, settings):
    settings(
        {
            "spark.sql.files.maxPartitionBytes": "4m",
            "spark.sql.files.minPartitionNum": "1",
        }
    )
    small_archive = make_archive(
        {"DATOS.txt": make_table_file("DATOS", {"id_persona": 7}, {"deno": "no key"})}
    )
    contents = [*[small_archive] * 30, small_archive[:-4], b"", *[bytes(3 * 2**20)] * 3]
    for package_id, content in enumerate(contents):
        (tmp_path / f"id{package_id}--archive").write_bytes(content)
    packages = read_archives_tagged_by_task(spark, tmp_path)
    partition_ids = [
        row.nombre for row in packages.archives().orderBy("paquete_id").collect()
    ]
    assert len(set(partition_ids[:30])) <= 2
    assert len(set(partition_ids[-3:])) == 3
    assert_same_rows(
        packages.unreadable().select("paquete_id"), [(n,) for n in range(30, 35)]
    )
    assert_same_rows(
        packages.identities.select("paquete_id", "id_persona"),
        [
            (package_id, person_id)
            for package_id in range(30)
            for person_id in (7, None)
        ],
    )


def test_parsing_preserves_session_config(spark, tmp_path, settings):
    settings({"spark.sql.files.openCostInBytes": "1g"})
    for package_id in range(3):
        (tmp_path / f"id{package_id}--archive").write_bytes(make_archive(FILES))
    original_config = spark.conf.getAll
    assert (
        read_archives_tagged_by_task(spark, tmp_path)
        .archives()
        .select("nombre")
        .distinct()
        .count()
        == 3
    )
    assert spark.conf.getAll == original_config


def test_parsing_enables_concurrent_writers_to_avoid_sort(spark, tmp_path, settings):
    config_key = "spark.sql.maxConcurrentOutputFileWriters"
    original_parquet = DataFrameWriter.parquet
    writer_limits = []

    def parquet_spy(*args, **kwargs):
        writer_limits.append(int(spark.conf.get(config_key)))
        original_parquet(*args, **kwargs)

    settings({config_key: "0"})
    spark.conf.unset(config_key)
    rows = [{"id_persona": 7}, {"id_persona": 7}, {"id_persona": "?"}]
    files = {name: make_table_file(name, *rows) for name in DATA_TABLES}
    for package_id in range(2):
        (tmp_path / f"id{package_id}--archive").write_bytes(make_archive(files))
    with patch.object(DataFrameWriter, "parquet", parquet_spy):
        packages = read_packages(spark, str(tmp_path)).parsed()
    assert min(writer_limits) > len([*DATA_TABLES, archives.SUMMARY])
    assert_same_rows(
        packages.load_counts(),
        [(n, name, 3, 0, 1) for n in range(2) for name in DATA_TABLES],
    )


def test_archive_is_decompressed_in_single_pass():
    large_file = make_table_file(
        "PNC", *({"id_persona": person_id} for person_id in range(50_000))
    )
    content = make_archive(
        {"a PNC and RUBPS": large_file, "PNC again": large_file, **FILES}
    )
    archive = {"paquete_id": 1, "nombre": "a", "contenido": content}
    with patch.object(gzip._GzipReader, "_rewind", side_effect=AssertionError):
        *blocks, summary = archives._unpack_archive(
            archive, ["PNC", "RUBPS"], get_code_page_characters("cp1252"), False
        )
    assert sum(block["text"].count("\n") + 1 for block in blocks) == 2 * 50_000
    assert dict(summary["members"])["PNC"] == ("a PNC and RUBPS", len(large_file), 3)


def test_discards_all_rows_from_truncated_large_archive(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(archives, "_HELD_BLOCKS", 1)
    large_archive = make_archive(FILES | {"padding": bytes(1_000_000)})
    (tmp_path / "id1--whole").write_bytes(large_archive)
    (tmp_path / "id2--cut").write_bytes(large_archive[:-4])
    packages = read_packages(spark, str(tmp_path))
    for variant in (packages, packages.staged(), packages.parsed()):
        assert variant.has_strays
        assert_same_rows(variant.table("PNC").groupBy("paquete_id").count(), [(1, 200)])


def test_reports_on_parsed_archives_do_not_reparse_lines(spark, tmp_path):
    (tmp_path / "one.tar.gz").write_bytes(make_archive(FILES))
    packages = read_packages(spark, str(tmp_path)).parsed()
    for report_df in (
        screening.screen(packages),
        coverage.compute_coverage_by_area(packages),
    ):
        assert (
            "split(" not in report_df._jdf.queryExecution().optimizedPlan().toString()
        )


def test_landing_preserves_arbitrary_file_names(spark, tmp_path):
    ids_and_names = list(
        enumerate(["plain.tgz", "Año: ../100% más+ " * 40, "~tilde", ""])
    )
    files_df = make_df(
        spark,
        "paquete_id bigint, nombre string, contenido binary",
        [
            (package_id, name, b"" if package_id % 2 else make_archive(FILES))
            for package_id, name in ids_and_names
        ],
    )
    packages = read_packages(spark, land_files(files_df, "paquete_id", str(tmp_path)))
    assert_same_rows(packages.archives().select("paquete_id", "nombre"), ids_and_names)


def test_id_filter_prunes_files(spark, tmp_path):
    for name in ("id1--a+b 50%", "id2--b"):
        (tmp_path / name).write_bytes(b"x")
    filtered_df = read_files(spark, str(tmp_path), "paquete_id").where(
        "paquete_id IN (1, 3)"
    )
    (tmp_path / "id2--b").unlink()
    assert_same_rows(filtered_df.select("nombre", "contenido"), [("a+b 50%", b"x")])
