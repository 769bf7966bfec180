"""Compare the standalone file readers with pure-Python reference implementations."""

from collections import Counter
from datetime import date
from itertools import accumulate, pairwise

import pytest

from cotejo.catalog import DATA_TABLES, FORM_WIDTHS, fields, names
from cotejo.plans import loose_files
from cotejo.plans.reconciliation import submission_reconciliation
from tests.by_hand import fields_of, parse_header, read_numbered_lines, read_value
from tests.checks import assert_same_rows, read_rows

ROSTER = DATA_TABLES["B00"]

on_all_inputs = pytest.mark.parametrize(
    "folder", ["messy", "sample", "empty"], indirect=True
)


def read_loose_file_lines(folder, file_type, encoding="utf-8"):
    return [
        (file, line_no, line)
        for file in read_rows(folder, "archivos")
        if file["tipo"] == file_type
        for line_no, line in read_numbered_lines(file["contenido"], encoding)
    ]


def parse_roster_records(lines):
    return [
        (
            file["archivo_id"],
            line_no,
            *map(read_value, fields_of(line), (f.kind for f in ROSTER)),
        )
        for file, line_no, line in lines
        if len(fields_of(line)) == len(ROSTER)
    ]


@on_all_inputs
def test_fixed_width_scan(result, folder):
    spans = list(pairwise(accumulate(FORM_WIDTHS, initial=0)))

    def parse_fixed_width(line):
        return [
            read_value(line[start:end].strip(" \t"), "string") for start, end in spans
        ]

    expected = [
        (file["archivo_id"], line_no, *parse_fixed_width(line))
        for file, line_no, line in read_loose_file_lines(folder, "envio", "cp1252")
    ]
    assert_same_rows(result(loose_files.fixed_width_scan), expected)

    def parse_birth_date(row):
        birth_date = row[6] and read_value(
            f"{row[6][:4]}-{row[6][4:6]}-{row[6][6:]}", "date"
        )
        return (*row[:6], birth_date, *row[7:])

    assert_same_rows(
        result(loose_files.submitted_forms), map(parse_birth_date, expected)
    )


@on_all_inputs
def test_submission_characters(result, folder):
    file_ids_by_char = {}
    for file, _, line in read_loose_file_lines(folder, "envio", "cp1252"):
        for character in line:
            file_ids_by_char.setdefault(character, []).append(file["archivo_id"])
    expected = [
        (char, len(ids), len(set(ids)))
        for char, ids in file_ids_by_char.items()
        if not char.isascii()
    ]
    assert_same_rows(result(loose_files.submission_characters), expected)


@on_all_inputs
def test_active_list_scan(result, folder):
    expected = []
    for file, line_no, line in read_loose_file_lines(folder, "cuits"):
        header = parse_header(file["contenido"], "utf-8")
        if line_no > 1 and "cuit" in header:
            text = read_value(
                dict(enumerate(fields_of(line))).get(header.index("cuit")), "string"
            )
            expected.append(
                (file["archivo_id"], line_no, text, read_value(text, "long"))
            )
    assert_same_rows(result(loose_files.active_list_scan), expected)

    file_ids_by_cuit = {}
    for file, *_, cuit in expected:
        file_ids_by_cuit.setdefault(cuit, []).append(file)
    expected_merged = [
        (cuit, len(ids), len(set(ids)))
        for cuit, ids in file_ids_by_cuit.items()
        if cuit is not None
    ]
    assert_same_rows(result(loose_files.merged_active_list), expected_merged)


@on_all_inputs
def test_roster_extracts(result, folder):
    expected = parse_roster_records(
        entry for entry in read_loose_file_lines(folder, "b00") if entry[1] > 1
    )
    assert_same_rows(result(loose_files.roster_extracts), expected)


@on_all_inputs
def test_schema_inference_maps_columns_by_header(result, folder):
    raw_records = {}
    for file, line_no, line in read_loose_file_lines(folder, "b00"):
        header = parse_header(file["contenido"], "utf-8")
        if line_no > 1 and len(fields_of(line)) == len(header):
            raw_records[file["archivo_id"], line_no] = dict(
                zip(header[::-1], fields_of(line)[::-1])
            )
    actual = {row[:2]: row for row in result(loose_files.roster_extracts_inferred)}
    assert_same_rows(actual, raw_records)
    for name in {name for record in raw_records.values() for name in record}:
        raw_values = {
            key: read_value(record.get(name), "string")
            for key, record in raw_records.items()
        }
        data_type = next(
            data_type
            for data_type in ("long", "number", "date", "string")
            if all(
                read_value(text, data_type) is not None
                for text in raw_values.values()
                if text
            )
        )
        assert all(
            actual[key][name] == read_value(text, data_type)
            for key, text in raw_values.items()
        )


@on_all_inputs
def test_headerless_extracts_skip_first_line_only_if_header(result, folder):
    expected = parse_roster_records(
        (file, line_no, line)
        for file, line_no, line in read_loose_file_lines(folder, "b00_sin_titulo")
        if line_no > 1 or parse_header(file["contenido"], "utf-8") != names(ROSTER)
    )
    assert_same_rows(result(loose_files.headerless_roster_extracts), expected)

    expected_profile = [
        (
            name,
            position,
            data_type,
            len(expected),
            sum(row[position + 1] is not None for row in expected),
        )
        for position, (name, data_type) in enumerate(ROSTER, start=1)
    ]
    assert_same_rows(result(loose_files.headerless_roster_profile), expected_profile)


@on_all_inputs
def test_roster_profile(result, folder):
    rows = [
        fields_of(line)
        for _, line_no, line in read_loose_file_lines(folder, "b00")
        if line_no > 1
    ]
    valid_rows = [row for row in rows if len(row) == len(ROSTER)]
    expected = []
    for index, (name, data_type) in enumerate(ROSTER):
        n_present, n_parsed = (
            sum(read_value(row[index], target_type) is not None for row in valid_rows)
            for target_type in ("string", data_type)
        )
        expected.append(
            (
                name,
                index + 1,
                data_type,
                len(valid_rows),
                n_parsed,
                n_present - n_parsed,
            )
        )
    assert_same_rows(result(loose_files.loose_roster_profile), expected)


@on_all_inputs
def test_submission_reconciliation(result, folder):
    sent_counts = Counter(
        line[15:24].strip(" ")
        for _, _, line in read_loose_file_lines(folder, "envio", "cp1252")
    )
    returned_by_form = {}
    for row in read_rows(folder, "b00"):
        returned_by_form.setdefault(
            (row["nro_formulario"] or "").strip(" "), []
        ).append(row["id_persona"])
    expected = []
    for form in {*sent_counts, *returned_by_form} - {""}:
        rows = returned_by_form.get(form, [])
        person_ids = set(rows) - {None}
        status_checks = {
            "not_returned": rows,
            "not_sent": sent_counts[form],
            "unidentified": person_ids,
        }
        status = next(
            (name for name, found in status_checks.items() if not found), "identified"
        )
        expected.append((form, sent_counts[form], len(rows), len(person_ids), status))
    assert_same_rows(result(submission_reconciliation), expected)


def test_profile_counts_skipped_lines(spark, tmp_path):
    (tmp_path / "a.txt").write_text("a\tb\n1\tx\n\nshort\n1\t2\t3\nbad\ty\n")
    profile, n_skipped = loose_files.profile_tsv(
        spark, str(tmp_path), fields("a:long b")
    )
    assert n_skipped == 2
    assert_same_rows(profile, [("a", 1, "long", 2, 1, 1), ("b", 2, "string", 2, 2, 0)])
