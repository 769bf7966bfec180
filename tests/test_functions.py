from datetime import date

import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql.functions import col, expr

from cotejo.catalog import CODE_LISTS, DATA_TABLES, FORM_FIELDS, FORM_WIDTHS
from cotejo.functions import labels, text, values
from tests.by_hand import fields_of, read_value
from tests.checks import make_df


@pytest.fixture(scope="module")
def apply(spark):
    def evaluate(column, inputs, data_type="string"):
        df = make_df(spark, f"x {data_type}", [(value,) for value in inputs])
        return [row[0] for row in df.select(column).collect()]

    return evaluate


def test_catalog_is_complete():
    assert (len(DATA_TABLES), sum(map(len, DATA_TABLES.values())), len(CODE_LISTS)) == (
        14,
        212,
        19,
    )
    assert (len(FORM_FIELDS), len(FORM_WIDTHS), sum(FORM_WIDTHS)) == (38, 38, 872)


@pytest.mark.parametrize(
    ("reader", "readable", "unreadable"),
    [
        (
            values.as_integer,
            {"0105": 105, " -7 ": -7, "+3": 3, "9223372036854775807": 2**63 - 1},
            ["12.0", "1 2", "20-1", "9223372036854775808", "7\n", "\t7", "٣", "", None],
        ),
        (
            values.as_number,
            {"1.50": 1.5, " -2 ": -2.0, "70981.001": 70981.001},
            ["1,5", ".5", "5.", "1e3", "NaN", "Infinity", "1d", "$ 8"],
        ),
        (
            values.as_date,
            {" 2020-02-29 ": date(2020, 2, 29)},
            [
                "2021-02-29",
                "2021-07",
                "2021-7-1",
                "31/01/2021",
                "0000-01-01",
                "2021-01-01T00",
            ],
        ),
        (
            values.as_period,
            {" 202112 ": 202112},
            ["202113", "202100", "2021-07", "20211", "+20211"],
        ),
        (
            text.fold,
            {" peña\tDEL  río.": "PENA DEL RIO", "Nº 1’Š": "N 1"},
            ["", " - ", None],
        ),
        (text.plate, {" ab-12 3": "AB123", "ñ1": "1"}, ["", "---", None]),
        (labels.sex_label, {"1": "M", " 01": "M", "2": "F", "3": "F", None: "F"}, []),
        (labels.strict_sex_label, {"1": "M", "02": "F"}, ["3", "x", None]),
    ],
)
def test_parsers_convert_valid_input_and_return_null_otherwise(
    apply, reader, readable, unreadable
):
    expected = readable | dict.fromkeys(unreadable)
    assert apply(reader("x"), expected) == list(expected.values())


def test_amount_functions_handle_null_and_non_finite_values(apply):
    amounts = [70981.0, 70981.01, float("nan"), None, float("inf"), float("-inf")]
    exceeds_threshold = apply(values.exceeds("x", 70981), amounts, "double")
    assert exceeds_threshold == [False, True, False, False, True, False]
    assert apply(values.finite("x"), amounts, "double") == [
        70981.0,
        70981.01,
        *[None] * 4,
    ]


@given(st.lists(st.text("0123456789+-. eNA", max_size=6), min_size=60, max_size=120))
def test_parsed_values_match_reference_parser(apply, texts):
    for data_type in ("long", "number", "string"):
        actual = apply(expr(values.parse_field_sql("x", data_type)), texts)
        assert actual == [read_value(value, data_type) for value in texts]


@given(st.lists(st.text('a"\t \\', min_size=1, max_size=12), min_size=60, max_size=120))
def test_split_fields_matches_csv_module(apply, lines):
    assert apply(text.split_fields("x"), lines) == list(map(fields_of, lines))


def test_split_fields_handles_long_quoted_field(apply):
    body = 'a""\t' * 100_000
    assert apply(text.split_fields("x"), [f'"{body}"\tend']) == [
        [body.replace('""', '"'), "end"]
    ]


def test_code_page_decoding(apply):
    assigned_bytes = bytes(set(range(256)) - {0x81, 0x8D, 0x8F, 0x90, 0x9D})
    decoded = apply(
        text.decode(col("x"), "windows-1252"), [assigned_bytes, b"\x81"], "binary"
    )
    assert decoded == [assigned_bytes.decode("cp1252"), "\x81"]
    assert apply(text.decode(col("x"), "utf8"), [b"\xc3\xb1\xff"], "binary") == ["ñ�"]
    with pytest.raises(ValueError, match="single-byte"):
        text.get_code_page_characters("shift_jis")
