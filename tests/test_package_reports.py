"""Compare archive reports with expected rows computed from the same archives in plain Python."""

import re
from collections import Counter
from itertools import pairwise

import pytest

from cotejo.catalog import CODE_LISTS, DATA_TABLES, EMPLOYMENT_TABLE, TABLES, names
from cotejo.jobs import deliveries, loading, upload
from cotejo.plans import holdings, intake, offices
from cotejo.rules import RULES
from cotejo.streaming.archives import stream_package_screen
from tests.by_hand import archives_in, read_value, load_readable_archives
from tests.checks import assert_same_rows, read_rows

pytestmark = pytest.mark.parametrize(
    "folder", ["messy", "sample", "empty"], indirect=True
)


def list_data_files(folder):
    return [
        (archive, table, layout)
        for archive in load_readable_archives(folder)
        for table, layout in DATA_TABLES.items()
    ]


def test_manifest(result, folder):
    def build_manifest_entry(archive, table):
        if archive.files is None:
            return "unreadable", None, None, 0
        if not (candidates := archive.candidates(table)):
            return "missing", None, None, 0
        return "found", candidates[0][0], len(candidates[0][1]), len(candidates)

    expected = [
        (a.id, table, *build_manifest_entry(a, table))
        for a in archives_in(folder)
        for table in TABLES
    ]
    assert_same_rows(result(intake.package_manifest), expected)
    selected_files = [
        (*row[:2], row[3], row[5] - 1) for row in expected if row[2] == "found"
    ]
    assert_same_rows(result(intake.delivered_files), selected_files)


def test_tables_read_as_empty(result, folder):
    def get_empty_reason(archive, table):
        if not archive.candidates(table):
            return "no_file"
        return "no_valid_line" if archive.content(table) else "empty_file"

    expected = [
        (archive.id, table, get_empty_reason(archive, table))
        for archive, table, _ in list_data_files(folder)
        if not archive.rows(table)
    ]
    assert_same_rows(result(intake.tables_read_as_empty), expected)


def test_header_layouts(result, folder):
    layout_counts = Counter(
        (table, header[0], ",".join(header))
        for archive, table, _ in list_data_files(folder)
        if (header := archive.header(table))
    )
    expected = [(*layout, count) for layout, count in layout_counts.items()]
    assert_same_rows(result(intake.header_layouts), expected)


def test_scan(result, folder):
    expected = [
        (
            archive.id,
            table,
            archive.candidates(table)[0][0],
            line_no,
            read_value(fields[0], "long"),
            "|".join(read_value(field, "string") or "" for field in fields),
        )
        for archive, table, layout in list_data_files(folder)
        for line_no, _, fields in archive.lines(table)
        if len(fields) == len(layout)
    ]
    assert_same_rows(result(deliveries.package_scan), expected)


def test_code_tables(result, folder):
    expected = [
        (archive.id, table, *row.values())
        for archive in load_readable_archives(folder)
        for table in CODE_LISTS
        for row in archive.rows(table)
    ]
    assert_same_rows(result(intake.package_code_tables), expected)

    counts = Counter(
        entry[1:] for entry in {(*row[:2], *row[3:]) for row in expected if row[3]}
    )
    ranked = sorted(
        counts, key=lambda entry: (entry[2] is None, -counts[entry], entry[2] or "")
    )
    most_common = {entry[:2]: (*entry, counts[entry]) for entry in reversed(ranked)}
    assert_same_rows(result(intake.consolidated_code_lists), most_common.values())


def test_quarantine(result, folder):
    error_codes = {"long": "bad_integer", "date": "bad_date", "number": "bad_number"}
    expected = []
    for archive, table, layout in list_data_files(folder):
        for line_no, line, fields in archive.lines(table):
            if len(fields) != len(layout):
                expected.append((archive.id, table, line_no, "*", "field_count", line))
                continue
            expected += [
                (archive.id, table, line_no, name, error_codes[dtype], text)
                for (name, dtype), text in zip(layout, fields)
                if read_value(text, "string") is not None
                and read_value(text, dtype) is None
            ]
    assert_same_rows(result(deliveries.package_quarantine), expected)


def test_profile(result, folder):
    expected = []
    for archive, table, layout in list_data_files(folder):
        rows = archive.rows(table)
        for position, (name, dtype) in enumerate(layout, start=1):
            non_null_count = sum(row[name] is not None for row in rows)
            expected.append(
                (archive.id, table, name, position, dtype, len(rows), non_null_count)
            )
    assert_same_rows(result(intake.package_profile), expected)


def test_inferred_types(result, folder):
    dtype_by_label = {
        "long": "long",
        "double": "number",
        "date": "date",
        "string": "string",
    }
    expected = []
    for archive, table, _ in list_data_files(folder):
        header = archive.header(table)
        lines = [
            fields
            for _, _, fields in archive.lines(table)
            if len(fields) == len(header)
        ]
        for col_index, name in enumerate(header):
            values = [
                line[col_index]
                for line in lines
                if read_value(line[col_index], "string")
            ]
            compatible_types = (
                label
                for label, dtype in dtype_by_label.items()
                if all(read_value(text, dtype) is not None for text in values)
            )
            label = next(compatible_types) if values else "empty"
            expected.append(
                (archive.id, table, col_index + 1, name, label, len(values))
            )
    assert_same_rows(result(intake.package_inferred_types), expected)


def test_header_drift(result, folder):
    expected = []
    for archive, table, layout in list_data_files(folder):
        headers = (archive.header(table), names(layout))
        for name in {*headers[0], *headers[1]} if headers[0] else ():
            file_pos, catalog_pos = (
                cols.index(name) + 1 if name in cols else None for cols in headers
            )
            change = (
                "added" if not catalog_pos else "dropped" if not file_pos else "moved"
            )
            if file_pos != catalog_pos:
                expected.append(
                    (archive.id, table, name, change, file_pos, catalog_pos)
                )
    assert_same_rows(result(intake.package_header_drift), expected)


def test_vehicle_layouts(result, folder):
    table = "PADRON_AUTOMOTORES"
    layout = [*TABLES[table], ("modelo", "string")]
    expected = []
    for archive in load_readable_archives(folder):
        header = archive.header(table)
        for line_no, _, fields in archive.lines(table):
            if len(fields) == len(header):
                fields_by_name = dict(zip(reversed(header), reversed(fields)))
                values = (
                    read_value(fields_by_name.get(name), dtype)
                    for name, dtype in layout
                )
                expected.append((archive.id, line_no, *values))
    assert_same_rows(result(deliveries.package_vehicle_layouts), expected)


def test_table_dump(result, folder):
    expected = []
    for archive, table, layout in list_data_files(folder):
        rows = archive.rows(table)
        non_null_count = sum(
            row[name] is not None for row in rows for name in names(layout)
        )
        expected.append(
            (archive.id, table, len(rows), len(archive.people(table)), non_null_count)
        )
    assert_same_rows(result(deliveries.package_table_dump), expected)


def test_dumped_rows_preserve_values_and_position(result, folder):
    expected = [
        (a.id, *row.values())
        for a in load_readable_archives(folder)
        for row in a.rows(EMPLOYMENT_TABLE)
    ]
    assert_same_rows(result(deliveries.dumped_job_records), expected)


def test_boat_and_aircraft_owners(result, folder):
    expected = []
    for archive in load_readable_archives(folder):
        for person in archive.people("EMBARCACIONES") | archive.people("AERONAVES"):
            boats, aircraft = (
                [row for row in archive.rows(table) if row["id_persona"] == person]
                for table in ("EMBARCACIONES", "AERONAVES")
            )
            counts = (
                len({r["matricula"] for r in rows} - {None})
                for rows in (boats, aircraft)
            )
            values = {
                read_value(row["valuacion"], "number") for row in boats + aircraft
            } - {None}
            on_roster = person in archive.people("B00")
            expected.append(
                (archive.id, person, *counts, max(values, default=None), on_roster)
            )
    assert_same_rows(result(holdings.boat_and_aircraft_owners), expected)


def test_volume_changes_between_snapshots(result, folder):
    snapshots = {
        (a.receipt["oficina"], a.receipt["corte"]): a
        for a in load_readable_archives(folder)
    }
    expected = []
    for previous_key, current_key in pairwise(sorted(snapshots)):
        for table in DATA_TABLES if previous_key[0] == current_key[0] else ():
            row_counts = [
                len(snapshots[key].rows(table)) for key in (previous_key, current_key)
            ]
            if max(row_counts) > 2 * min(row_counts):
                expected.append((*current_key, previous_key[1], table, *row_counts))
    assert_same_rows(result(offices.package_volume_swings), expected)


def test_members_of_several_offices(result, folder):
    latest_by_office = {
        archive.receipt["oficina"]: archive
        for archive in load_readable_archives(folder)
    }
    members = [
        (person, office, archive.receipt["corte"], archive.id)
        for office, archive in latest_by_office.items()
        for person in archive.people("B00")
    ]
    office_counts = Counter(member[0] for member in members)
    expected = [member for member in members if office_counts[member[0]] > 1]
    assert_same_rows(result(offices.members_of_several_offices), expected)


def collect_reasons(screened_rows):
    violations = {}
    for row in screened_rows:
        rules = {rule for rule, flag in zip(RULES, row[-7:]) if flag == "Si"}
        violations.setdefault(row[:2], set()).update(rules)
    return {
        key: ",".join(sorted(rules, key=RULES.index))
        for key, rules in violations.items()
    }


def test_office_list_reconciliation(result, folder):
    snapshots = {
        (a.receipt["oficina"], a.receipt["corte"]): a
        for a in load_readable_archives(folder)
    }
    latest_rosters, roster_history = {}, set()
    for (office, _), archive in snapshots.items():
        latest_rosters[office] = {row["cuit"] for row in archive.rows("B00")}
        roster_history |= {(office, cuit) for cuit in latest_rosters[office]}

    def get_roster_status(office, cuit):
        if current_offices := [
            other for other, cuits in latest_rosters.items() if cuit in cuits
        ]:
            return "on_roster" if office in current_offices else "other_office"
        return "dropped" if (office, cuit) in roster_history else "unknown"

    counts = Counter(tuple(row.values()) for row in read_rows(folder, "cuits_oficinas"))
    expected = [
        (*key, n, get_roster_status(*key))
        for key, n in counts.items()
        if key[1] is not None
    ]
    assert_same_rows(result(offices.office_list_reconciliation), expected)


def test_self_employment_history(result, folder):
    history = {}
    snapshots = {
        (a.receipt["oficina"], a.receipt["corte"]): a
        for a in load_readable_archives(folder)
    }
    for archive in snapshots.values():
        for row in archive.rows("EMPLEO_INDEPENDIENTE"):
            period = (row["periodo_base"] or "").strip(" ")
            if row["id_persona"] is not None and re.fullmatch(
                "[0-9]{4}(0[1-9]|1[0-2])", period
            ):
                history.setdefault(row["id_persona"], []).append(
                    (period, row["categoria"])
                )
    expected = []
    for person, entries in history.items():
        periods = {period for period, _ in entries}
        categories = [
            category for _, category in sorted(e for e in entries if e[1] is not None)
        ]
        latest = categories[-1] if categories else None
        expected.append(
            (
                person,
                min(periods),
                max(periods),
                len(periods),
                len(set(categories)),
                latest,
            )
        )
    assert_same_rows(result(offices.self_employment_history), expected)


def test_resumable_load(result, folder):
    def build_load_entry(archive):
        content = archive.receipt["contenido"]
        original_id = min(
            a.id for a in archives_in(folder) if a.receipt["contenido"] == content
        )
        if archive.files is None:
            return "unreadable", None, 0
        if original_id < archive.id:
            return "duplicate", original_id, 0
        return "loaded", None, sum(len(archive.rows(table)) for table in DATA_TABLES)

    expected = [
        (archive.id, *build_load_entry(archive)) for archive in archives_in(folder)
    ]
    assert_same_rows(result(loading.package_resumable_load), expected)


def test_identity_upsert(result, folder):
    latest_by_person = {
        row["id_persona"]: (
            *list(row.values())[1:],
            archive.id,
            archive.receipt["corte"],
        )
        for archive in load_readable_archives(folder)
        for row in reversed(archive.rows("DATOS"))
        if row["id_persona"] is not None
    }
    assert_same_rows(result(loading.package_identity_upsert), latest_by_person.values())


def test_office_snapshot(result, folder):
    latest_by_office = {
        archive.receipt["oficina"]: archive
        for archive in load_readable_archives(folder)
    }
    expected = [
        (
            office,
            table,
            archive.id,
            len(archive.rows(table)),
            len(archive.people(table)),
        )
        for office, archive in latest_by_office.items()
        for table in DATA_TABLES
    ]
    assert_same_rows(result(loading.office_snapshot_refresh), expected)


def test_database_upload(result, folder):
    counts = [
        (a.id, table.lower(), len(a.rows(table)))
        for a, table, _ in list_data_files(folder)
    ]
    counts += [
        (archive.id, "tca", sum(len(archive.rows(table)) for table in CODE_LISTS))
        for archive in load_readable_archives(folder)
    ]
    assert_same_rows(result(upload.database_upload), [row for row in counts if row[2]])
