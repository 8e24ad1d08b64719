"""Unit tests for column functions. The malformed input strings are synthetic."""

from datetime import date, datetime
from decimal import Decimal

import pytest
from pyspark.sql.functions import col, concat_ws

from martwright.functions import dates, numbers, parsing, text
from martwright.functions.columns import concat_matching_names, quoted
from martwright.session import literal_frame
from tests.samples import values


@pytest.fixture
def assert_maps(spark):
    """Assert that a column function maps each key of ``expected`` to its value."""

    def check(column_fn, expected: dict, data_type: str = "string") -> None:
        df = literal_frame(spark, ([value] for value in expected), f"given {data_type}")
        assert dict(df.select("given", column_fn("given")).collect()) == expected

    return check


def test_amounts_are_rounded_half_up_to_four_places(assert_maps):
    valid = {
        "12.50": "12.5",
        ".0000": "0",
        "\t-3\N{NO-BREAK SPACE}": "-3",
        "+4.": "4",
        "1.5E2": "150",
        **dict.fromkeys(["1e-10000", "0e10000", " -.0E+100 ", "7e-" + "9" * 400], "0"),
        "0." + "0" * 9999 + "3e10000": "3",
        "0.00005": "0.0001",
        "-0.00005": "-0.0001",
        "99999999999999.9999": "99999999999999.9999",
    }
    assert_maps(parsing.amount, {raw: Decimal(value) for raw, value in valid.items()})


def test_invalid_amounts_parse_to_null(assert_maps):
    malformed = [
        None,
        "",
        " ",
        ".",
        "n/a",
        "1,299.00",
        "$45",
        "12abc",
        "NaN",
        "1d",
        "1e",
        "1 2",
    ]
    out_of_range = ["99999999999999.99995", "1e15", "1e999999999"]
    non_ascii_digits = ["\N{ARABIC-INDIC DIGIT ONE}"]
    assert_maps(
        parsing.amount, dict.fromkeys(malformed + out_of_range + non_ascii_digits)
    )


def test_integer_parses_only_64_bit_integers(assert_maps):
    valid = {" +7\n": 7, "-007": -7, str(2**63 - 1): 2**63 - 1, str(-(2**63)): -(2**63)}
    assert_maps(
        parsing.integer, valid | dict.fromkeys([str(2**63), "1.0", "1e3", "", None])
    )


def test_timestamp_accepts_exactly_three_formats(assert_maps):
    valid = {
        "2024-02-29": datetime(2024, 2, 29),
        " 2024-03-10 02:30:00\r": datetime(2024, 3, 10, 2, 30),
        "2024-03-09 23:59:59.999": datetime(2024, 3, 9, 23, 59, 59, 999_000),
    }
    invalid = [
        "2023-02-29",
        "2024-1-5",
        "31/12/2023",
        "2024",
        "2024-01-05T10:00:00",
        "",
    ]
    invalid += ["2024-01-05 24:00:00", "2024-01-05 10:00", "2024-01-05 10:00:00Z", None]
    assert_maps(parsing.timestamp, valid | dict.fromkeys(invalid))


def test_is_time_after_string_prefilter_keeps_all_later_timestamps(assert_maps):
    later = [
        "2024-06-01 12:00:00.001",
        " 2024-06-02",
        "\N{IDEOGRAPHIC SPACE}2030-01-01",
    ]
    excluded = [
        "2024-06-01 12:00:00",
        "2024-06-01",
        " 2020-01-01",
        "tomorrow",
        "",
        None,
    ]
    assert_maps(
        lambda column: parsing.is_time_after(
            column, datetime(2024, 6, 1, 12)
        ).eqNullSafe(True),
        dict.fromkeys(later, True) | dict.fromkeys(excluded, False),
    )


def test_timestamps_with_offsets_are_converted_to_utc(assert_maps):
    noon = datetime(2024, 3, 10, 12)
    timestamps = [
        "2024-03-10T12:00:00",
        "2024-03-10T12:00:00Z",
        "2024-03-10 17:30:00+05:30",
    ]
    assert_maps(
        parsing.utc_timestamp, dict.fromkeys(timestamps, noon) | {"never": None}
    )


def test_json_object_parses_only_a_single_complete_object(assert_maps):
    valid = {' {"a": "x\\ty", "b": null}\n': {"a": "x\ty", "b": None}, "{}": {}}
    invalid = [
        '{"a": "x"',
        '{"a": "x"} y',
        '{"a": "x"}}',
        "{}{}",
        "[{}]",
        "{'a': 'x'}",
        "null",
        "",
    ]
    invalid += ['{"a": "x"},"b": 1', '{"a": "x"},{}', '{"a": "x"}]', '{},{"end": ""}]']
    assert_maps(parsing.json_object, valid | dict.fromkeys([*invalid, None]))


def test_trimming_removes_all_unicode_whitespace_and_nothing_else(assert_maps):
    content = "\N{ZERO WIDTH SPACE}a  b\x1f"
    assert_maps(
        text.trimmed, {text.WHITESPACE + content + text.WHITESPACE: content, " \t": ""}
    )


def test_standard_color_title_cases_and_normalizes_missing_values(assert_maps):
    colors = {
        " silver/BLACK": "Silver/Black",
        "o'neil  3xl": "O'Neil  3Xl",
        "écru-CAFÉ": "Écru-Café",
        "navy": "Navy",
    }
    missing = dict.fromkeys([None, "", " ", "na", "NA", "n/a"], "N/A")
    assert_maps(text.standard_color, colors | missing)


def test_search_term_is_matched_literally(assert_maps):
    expected = {"10% OFF.": True, "10 offs": False, None: None}
    assert_maps(lambda column: text.contains_term([column], " % off. "), expected)


def test_calendar_labels_and_keys(assert_maps):
    def format_date_parts(date_col):
        label_fns = (
            dates.year_label,
            dates.quarter_label,
            dates.month_label,
            dates.day_label,
        )
        key = dates.date_key(date_col)
        parts = [label_fn(date_col) for label_fn in label_fns] + [
            dates.month_name(date_col),
            key,
        ]
        return concat_ws(" ", *parts, dates.date_from_key(key))

    expected = "2024 2024-Q4 2024-12 2024-12-31 December 20241231 2024-12-31"
    assert_maps(format_date_parts, {date(2024, 12, 31): expected}, "date")


def test_timestamp_in_dst_gap_is_formatted_without_shifting(assert_maps):
    expected = {datetime(2024, 3, 10, 2, 30, 0, 250_900): "2024-03-10 02:30:00.250"}
    assert_maps(dates.time_text, expected, "timestamp_ntz")


def test_mean_avoids_double_rounding(spark):
    prices = [[Decimal("0.005")]] * 99_999 + [[Decimal("0.0049")]]
    df = literal_frame(spark, prices, "price decimal(18,4)")
    assert values(
        df.agg(numbers.round_to_cents(numbers.mean("price")).alias("mean"))
    ) == [0.0]


def test_concat_matching_names_preserves_order(assert_maps):
    def classify(column):
        return concat_matching_names(
            {"positive": col(column) > 0, "even": col(column) % 2 == 0}
        )

    assert_maps(classify, {2: "positive,even", 0: "even", -1: None, None: None}, "int")


def test_any_column_name_can_be_quoted(spark):
    assert spark.range(1).toDF("a.b `c`").select(quoted("a.b `c`")).collect() == [(0,)]
