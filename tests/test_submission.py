"""Test the fixed-width submission export with synthetic forms."""

import re
from pathlib import Path

import pytest

from cotejo.jobs.submission import (
    export_forms,
    submission_export,
    read_submission_lines,
)
from tests.checks import assert_same_rows, make_df


def test_export_encodes_with_code_page_and_reports_altered_values(spark, store):
    values = ["€Ñ", "a\n\x81😀", "longer", "long\t", "ï»¿", None]
    forms = make_df(
        spark, "name string, amount string", [(value, "7") for value in values * 2]
    )
    widths = {"name": 4, "amount": 2}
    export_forms(forms, store, widths, ["amount"])
    part_files = Path(store.paths("submission")[0].removeprefix("file:")).glob("part-*")
    assert sorted(
        line for file in part_files for line in file.read_bytes().splitlines()
    ) == [
        b"     7",
        b"a  ? 7",
        b"long 7",
        b"long 7",
        b"\x80\xd1   7",
        b"\xef\xbb\xbf  7",
    ]
    assert_same_rows(
        store.read("altered_values").drop("line_text"),
        [
            ("name", values[1], False, True),
            *(("name", value, True, False) for value in values[2:4]),
        ],
    )

    export_forms(forms.where("name = 'ï»¿'"), store, widths)
    assert_same_rows(read_submission_lines(store, widths), [("ï»¿ 7 ",)])
    export_forms(forms.where("name = '€Ñ'"), store, widths, code_page="cp850")
    assert_same_rows(read_submission_lines(store, widths, "cp850"), [("?Ñ  7 ",)])
