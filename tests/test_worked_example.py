"""Test null and duplicate handling against manually computed results for nine people."""

from datetime import date

import pytest

from cotejo.plans import addresses, coverage, holdings, screening, worklists
from cotejo.rules import RULES, Limits
from cotejo.sources.delivery import StoredDelivery
from tests.checks import assert_same_rows
from tests.inputs import records, write_tables


@pytest.fixture(scope="module")
def example(tmp_path_factory):
    forms = [(person, "A", "x") for person in (1, 2, 3, 4, 5, 7)]
    forms += [(6, "B", "y"), (7, "B", "y"), (8, None, "z"), (9, "B", "y")]
    plates = {
        1: ["a", "b", "c", None],
        2: ["d", "e", None],
        3: ["f", "g"],
        9: ["h", "i", "j"],
    }
    pension_table = "JUBILACIONES_PENSIONES"
    return write_tables(
        tmp_path_factory.mktemp("example"),
        b00=records(
            "id_persona prov_actividad localidad cuit",
            *((*f, 100 + f[0]) for f in forms)
        ),
        datos=records(
            "id_persona sexo",
            (1, "1"),
            (2, "2"),
            (3, "1"),
            (3, "1"),
            (4, None),
            (5, "3"),
            (6, "2"),
            (7, "1"),
            (8, "2"),
        ),
        padron_automotores=[
            {"id_persona": owner, "dominio": plate}
            for owner in plates
            for plate in plates[owner]
        ],
        inmuebles=[{"id_persona": owner} for owner in (2, 4, 4, 9, 9, None, None)],
        empleo_dependiente=records(
            "id_persona base monto",
            (5, "105", 100),
            (5, "100", 80000),
            (5, "100", 10),
            (6, "100", 70981),
            (8, "100", None),
        ),
        beneficios=records(
            "tabla id_persona monto",
            (pension_table, 6, "50000"),
            (pension_table, 7, "10"),
            (pension_table, 7, "70982"),
            ("PNC", 2, None),
            ("PNC", 2, None),
            ("RUBPS", 9, None),
        ),
        fallecidos=records("id_persona ffall", (4, "2020-01-01"), (4, "2020-01-02")),
        personas_juridicas=[{"id_persona": 1}],
        cuits=[{"cuit": cuit} for cuit in (101, 107, 107)],
    )


def collect_flags(report_df):
    return sorted(
        (row.id_persona, " ".join(rule for rule in RULES if row[rule] == "Si"))
        for row in report_df.collect()
    )


@pytest.mark.parametrize(
    ("report", "owners"),
    [
        (holdings.multi_vehicle_owners, [1, 1, 1, 1, 3, 3]),
        (holdings.multi_vehicle_owners_all_rows, [1, 1, 1, 1, 2, 2, 2, 3, 3]),
        (holdings.multi_property_owners, [4, 4, 9, 9]),
    ],
)
def test_detail_reports_list_owners_in_order(spark, example, report, owners):
    assert [row.id_persona for row in report(spark, example).collect()] == owners


@pytest.mark.parametrize(
    "report", [screening.eligibility_screen_first_record, worklists.death_register]
)
def test_reports_are_sorted_by_person_id(spark, messy, report):
    person_ids = [row.id_persona for row in report(spark, messy).collect()]
    assert person_ids == sorted(
        person_ids, key=lambda person: (person is not None, person)
    )


def test_screening_does_not_merge_flags_across_records(spark, example):
    assert collect_flags(screening.eligibility_screen(spark, example)) == [
        (1, "muebles juridicas"),
        (3, "muebles"),
        (4, "inmuebles fallecido"),
        (4, "inmuebles fallecido"),
        (5, "dependiente"),
        (5, "servicio_domestico"),
        (7, "jub_pen"),
    ]


def test_early_screening_uses_lower_income_limit_and_omits_death_date(spark, example):
    assert collect_flags(screening.eligibility_screen_early(spark, example)) == [
        (1, "muebles juridicas"),
        (3, "muebles"),
        (4, "inmuebles fallecido"),
        (5, "dependiente"),
        (5, "servicio_domestico"),
        (6, "dependiente jub_pen"),
        (7, "jub_pen"),
    ]


def test_legacy_screening_checks_only_first_records(spark, example):
    assert collect_flags(screening.eligibility_screen_first_record(spark, example)) == [
        (1, "muebles juridicas"),
        (2, "inmuebles muebles"),
        (3, "muebles"),
        (3, "muebles"),
        (4, "inmuebles fallecido"),
        (5, "servicio_domestico"),
    ]


def test_limits_and_as_of_date_are_configurable(spark, example):
    delivery = StoredDelivery(spark, example)
    limits = Limits(income=80000, vehicles=3, properties=2, domestic_service_base=7)
    assert collect_flags(screening.screen(delivery, limits, show_death_date=False)) == [
        (1, "juridicas"),
        (3, "muebles"),
        (4, "fallecido"),
    ]
    as_of_df = screening.screen_as_of(delivery, date(2019, 12, 31), limits)
    assert_same_rows(as_of_df, [(1, "juridicas")])


def test_coverage_applies_labels_after_grouping_and_adds_total_row(spark, example):
    assert_same_rows(
        coverage.coverage_by_area(spark, example),
        [
            ("A", "x", "M", 3, 0, 1, 0, 0, 0, 1, 0),
            ("A", "x", "F", 1, 1, 0, 0, 0, 0, 0, 0),
            ("A", "x", "F", 1, 0, 0, 1, 0, 0, 0, 0),
            ("A", "x", "F", 1, 0, 0, 0, 0, 1, 0, 0),
            ("B", "y", "M", 1, 0, 1, 0, 0, 0, 0, 0),
            ("B", "y", "F", 1, 0, 1, 1, 0, 0, 0, 0),
            ("B", "y", "F", 1, 0, 0, 0, 0, 0, 0, 1),
            (None, "z", "F", 1, 0, 0, 1, 0, 0, 0, 0),
            ("TOTAL", None, None, 10, 1, 3, 3, 0, 1, 1, 1),
        ],
    )


def test_active_counts_include_duplicate_join_matches(spark, example):
    columns = (
        "provincia",
        "efectores",
        "efectores_activos",
        "jub_pen",
        "jub_pen_activos",
    )
    assert_same_rows(
        coverage.active_coverage(spark, example).select(*columns),
        [
            ("A", 6, 3, 1, 2),
            ("B", 3, 2, 2, 2),
            (None, 1, 0, 0, 0),
            ("TOTAL", 10, 5, 3, 4),
        ],
    )


def test_home_property_match_selects_best_address_match(spark, tmp_path):
    address = {
        "calle": "Av. Peña",
        "numero": "012",
        "depto": "b",
        "localidad": "El Río",
        "cod_post": "1",
    }
    folder = write_tables(
        tmp_path,
        b00=[
            address | {"id_persona": person}
            for person in (1, 1, 2, 3, 4, 5, 6, 7, None)
        ],
        inmuebles=records(
            "id_persona partida domicilio_fiscal calle numero apartamento localidad cod_postal",
            (1, "flat A", None, "PENA", "12", "A", "EL RIO", None),
            (1, "flat B", None, "AVENIDA PENA", "12", "B", "EL RIO", None),
            (2, "fiscal", "AV. PEÑA 12 FONDO", None, None, None, "el río", None),
            (3, "postcode", None, "PENA", "12", None, "RIO", "1"),
            (4, "no street", None, None, "12", None, "EL RIO", None),
            (5, "next door", None, "PENA", "14", None, "EL RIO", "1"),
            (5, "other street", None, "LUNA", "12", None, "EL RIO", "1"),
            (5, "other town", None, "PENA", "12", None, "LA LOMA", "2"),
            (6, "no town", None, "PENA", "12", None, None, None),
            (8, "no member", None, "PENA", "12", None, "EL RIO", "1"),
        ),
    )
    matches_df = addresses.home_property_match(spark, folder).drop(
        "provincia", "matricula"
    )
    assert_same_rows(
        matches_df,
        [
            (1, 2, "dwelling", "flat B"),
            (2, 1, "building", "fiscal"),
            (3, 1, "building_by_postcode", "postcode"),
            (4, 1, "number_and_town", "no street"),
            (5, 3, "none", None),
            (6, 1, "street_and_number", "no town"),
        ],
    )
