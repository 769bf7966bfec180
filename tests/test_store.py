import csv
from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.errors import PySparkException
from pyspark.sql.functions import raise_error

from cotejo.sinks.scratch import create_scratch_folder
from cotejo.sinks.store import Store, append, replace, replace_listed, upsert
from cotejo.sinks.tsv import read_written_records, write_tsv
from tests.checks import assert_same_rows, make_df


@pytest.fixture
def rows(spark):
    return lambda *values: make_df(spark, "k bigint, v string", values)


def test_replace_append_and_upsert_persist_after_reopen_and_compaction(
    spark, store, rows
):
    for batch in (rows((1, "a"), (None, "b"), (2, "c")), rows((1, None), (None, "d"))):
        store.commit(
            {
                "last": replace(batch),
                "all": append(batch),
                "keyed": upsert(batch, ["k"]),
            }
        )
    for n_folders in (2, 1):
        reopened = Store(spark, store.folder.uri)
        assert_same_rows(reopened.read("last"), [(1, None), (None, "d")])
        assert_same_rows(reopened.read("keyed"), [(1, None), (None, "d"), (2, "c")])
        assert_same_rows(reopened.read("keyed", keys=rows((None, "?"))), [(None, "d")])
        assert (reopened.read("all").count(), len(reopened.paths("all"))) == (
            5,
            n_folders,
        )
        reopened.compact()


@pytest.mark.parametrize("as_tsv", [False, True])
def test_replace_listed_overwrites_or_deletes_indexed_keys(store, rows, as_tsv):
    def commit(keys, *values):
        index = upsert(rows(*((key, "") for key in keys)), ["k"])
        data = replace_listed(rows(*values), ["k"], "index", as_tsv=as_tsv)
        store.commit({"index": index, "data": data})

    commit([1, 2, 3], (1, "a"), (1, "a"), (2, "b"), (3, "c"))
    commit([2, 3], (2, "new"))
    assert_same_rows(store.read("data"), [(1, "a"), (1, "a"), (2, "new")])
    store.compact()
    commit([1])
    assert_same_rows(store.read("data"), [(2, "new")])


def test_datasets_that_share_an_index_are_replaced_independently(store, rows):
    for name, value in [
        ("reports", "first"),
        ("findings", "other"),
        ("findings", "newer"),
    ]:
        data = replace_listed(rows((1, value)), ["k"], "index")
        store.commit({"index": upsert(rows((1, "")), ["k"]), name: data})
    assert_same_rows(store.read("reports"), [(1, "first")])
    assert_same_rows(store.read("findings"), [(1, "newer")])


def test_failed_commit_is_atomic_and_preserves_existing_files(spark, store, rows):
    store.commit({"a": replace(rows((1, "old")))})
    root = Path(store.folder.uri.removeprefix("file:"))
    (root / "notes.txt").write_text("not ours")
    existing_paths = set(root.rglob("*"))
    failing_df = spark.range(1).select(raise_error("stopped").cast("string").alias("v"))
    with pytest.raises(PySparkException, match="stopped"):
        store.commit({"a": replace(rows((1, "half"))), "b": replace(failing_df)})
    reopened = Store(spark, store.folder.uri)
    assert reopened.datasets == ["a"]
    assert_same_rows(reopened.read("a"), [(1, "old")])
    reopened.commit({"a": replace(rows((1, "new")))})
    assert_same_rows(reopened.read("a"), [(1, "new")])
    assert existing_paths <= set(root.rglob("*"))


def test_concurrent_writer_cannot_overwrite_commit(spark, store, rows):
    stale_store = Store(spark, store.folder.uri)
    store.commit({"a": replace(rows((1, "first")))})
    with pytest.raises(FileExistsError):
        stale_store.commit({"a": replace(rows((1, "second")))})
    assert_same_rows(Store(spark, store.folder.uri).read("a"), [(1, "first")])


def test_dataset_rejects_conflicting_write_mode(store, rows):
    store.commit({"a": replace(rows((1, "x")))})
    with pytest.raises(ValueError, match="different job"):
        store.commit({"a": upsert(rows((1, "y")), ["k"])})


def test_tsv_output_round_trips_through_csv_reader(spark, rows, tmp_path):
    values = [
        " a ",
        "#b",
        "ñ€",
        "t\tab",
        'q"uote',
        "n\nl",
        "c\rr",
        "back\\",
        "NA",
        "",
        None,
    ]
    write_tsv(
        rows(*enumerate(values)).select("v", "k").repartition(2), str(tmp_path / "out")
    )
    records = []
    for part_file in (tmp_path / "out").glob("part-*"):
        with part_file.open(newline="", encoding="utf-8") as file:
            header, *data_rows = csv.reader(file, delimiter="\t")
        assert header == ["v", "k"]
        records += data_rows
    assert_same_rows(records, [(value or "", str(i)) for i, value in enumerate(values)])
    assert read_written_records(spark, str(tmp_path / "out")).count() == len(values)


def test_scratch_folder_is_isolated_under_checkpoint_dir(spark, tmp_path):
    session = SimpleNamespace(
        conf={"spark.checkpoint.dir": str(tmp_path)}, sparkContext=spark.sparkContext
    )
    (tmp_path / "theirs").touch()
    with create_scratch_folder(session) as scratch:
        assert scratch.uri.startswith(f"file:{tmp_path}/")
        scratch.write_text("ours", "x")
    assert [path.name for path in tmp_path.iterdir()] == ["theirs"]


def test_scratch_folder_requires_checkpoint_dir_on_cluster():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        create_scratch_folder(SimpleNamespace(conf={}, sparkContext=context))
