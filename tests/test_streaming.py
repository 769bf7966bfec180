"""Test that streams process records exactly once, regardless of where they are interrupted."""

from datetime import date
from functools import partial
from unittest.mock import patch

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from cotejo.cli import main
from cotejo.sinks.store import Batch, Store
from cotejo.sources.delivery import StoredDelivery
from cotejo.statements import get_report_sql
from cotejo.streaming import records as streams
from cotejo.streaming.archives import watch_archives
from cotejo.streaming.runner import StreamConfig
from tests.checks import (
    assert_same_rows,
    load_duckdb,
    read_rows,
    stopping_before_commit,
)
from tests.inputs import make_archive, make_arrow_table, records, make_table_file


@pytest.fixture
def landing(tmp_path):
    (tmp_path / "landing").mkdir()
    return tmp_path / "landing"


def write_landing_file(landing_dir, table, rows):
    folder = landing_dir / table
    folder.mkdir(exist_ok=True)
    pq.write_table(
        make_arrow_table(table, rows), folder / f"{len(list(folder.iterdir()))}.parquet"
    )


def stopping_after_commit():
    """Fail a micro-batch after the store commits it but before Spark marks it complete."""
    original_commit = Store.commit

    def commit_then_fail(*args):
        original_commit(*args)
        raise InterruptedError

    return patch.object(Store, "commit", commit_then_fail)


@pytest.mark.parametrize(
    ("watch", "table", "dataset", "report"),
    [
        (streams.watch_jobs, "empleo_dependiente", "alerts", streams.stream_job_alerts),
        (
            streams.watch_vehicles,
            "padron_automotores",
            "owners",
            streams.stream_vehicle_limit,
        ),
        (
            streams.watch_benefits,
            "beneficios",
            "coverage",
            streams.stream_benefit_coverage,
        ),
    ],
)
def test_state_recovers_from_failures_before_and_after_commit(
    spark, messy, store, landing, watch, table, dataset, report
):
    def run_stream():
        reopened = Store(spark, store.folder.uri)
        watch(str(landing), reopened, StoredDelivery(spark, messy)).awaitTermination()

    rows = read_rows(messy, table)
    write_landing_file(landing, table, rows[::2])
    for inject_failure in (stopping_before_commit, stopping_after_commit):
        with inject_failure(), pytest.raises(
            StreamingQueryException, match="InterruptedError"
        ):
            run_stream()
    write_landing_file(landing, table, rows[1::2])
    run_stream()
    expected = load_duckdb(messy).execute(get_report_sql(report)).fetchall()
    assert_same_rows(Store(spark, store.folder.uri).read(dataset), expected)
    assert spark.conf.get("spark.sql.streaming.stateStore.providerClass", None) is None


def test_late_and_corrected_death_notices_match_prior_payments(
    spark, store, landing, monkeypatch
):
    monkeypatch.setattr("cotejo.streaming.runner._MAX_VERSIONS", 1)

    def write_payments(*payments):
        rows = records("line_no periodo_base", *payments)
        write_landing_file(
            landing,
            "beneficios",
            [row | {"id_persona": 1, "tabla": "PNC"} for row in rows],
        )

    def write_death_notices(*days):
        write_landing_file(
            landing, "fallecidos", [{"id_persona": 1, "ffall": day} for day in days]
        )

    def run_and_read_matches():
        main(["watch-deaths", str(landing), store.folder.uri])
        return (
            Store(spark, store.folder.uri)
            .read("matches")
            .select("line_no", "death_date")
        )

    write_payments((1, "202102"), (2, "202104"))
    assert_same_rows(run_and_read_matches(), [])
    write_death_notices("2021-03-31", "2021-03-31", "bad")
    assert_same_rows(run_and_read_matches(), [(2, date(2021, 3, 31))])
    write_payments((3, "202101"), (4, "202105"))
    write_death_notices("2021-01-01", "2021-12-01")
    assert_same_rows(
        run_and_read_matches(), [(line, date(2021, 1, 1)) for line in (1, 2, 4)]
    )

    write_payments((5, "202106"))
    write_death_notices("2021-02-01")
    with patch.object(Store, "read", autospec=True, side_effect=Store.read) as read_spy:
        assert run_and_read_matches().count() == 4
    assert "payments" not in {call.args[1] for call in read_spy.call_args_list}
    assert spark.read.parquet(f"{store.folder.uri}/*/payments").count() == 5


def test_each_archive_is_screened_or_marked_unreadable_exactly_once(store, landing):
    person = {"id_persona": 1}
    archive = make_archive(
        {table: make_table_file(table, person) for table in ("DATOS", "FALLECIDOS")}
    )
    start_stream = partial(watch_archives, str(landing), store)
    for name, content in {"id1--a": archive, "id2--b": archive[:50]}.items():
        (landing / name).write_bytes(content)
    start_stream(pace=StreamConfig(max_batch_bytes=1)).awaitTermination()
    assert store.has_applied(Batch("stream", 1))
    (landing / "id3--c").write_bytes(b"")
    with stopping_after_commit(), pytest.raises(StreamingQueryException):
        start_stream().awaitTermination()
    (landing / "id4--d").write_bytes(archive)
    start_stream().awaitTermination()
    assert_same_rows(store.read("flagged"), [(1, 1, "fallecido"), (4, 1, "fallecido")])
    assert_same_rows(store.read("unreadable").select("paquete_id"), [(2,), (3,)])
