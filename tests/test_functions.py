from datetime import UTC, date, datetime

from citewell.functions import dates, display, loose_json, text, works
from citewell.functions.sql import literal
from tests.builders import make_df


def assert_maps(
    spark, expression: str, expected: dict, input_type: str = "string"
) -> None:
    """Assert that the SQL expression maps each key of ``expected``, passed as column ``x``, to its value."""
    input_df = make_df(spark, enumerate(expected), f"place int, x {input_type}")
    results = dict(input_df.selectExpr("place", expression).collect())
    assert {value: results[index] for index, value in enumerate(expected)} == expected


def test_literal_round_trips_special_characters(spark):
    special_chars = 'it\'s \\ ${spark.app.name} "quoted"\n'
    assert spark.sql(f"SELECT {literal(special_chars)}").first()[0] == special_chars


def test_parse_iso_date_accepts_only_complete_valid_dates(spark):
    invalid = [
        "2025-02-29",
        "2021",
        "2021-1-01",
        " 2021-01-01",
        "2021-01-01\n",
        "0000-01-01",
        None,
    ]
    assert_maps(
        spark,
        dates.parse_iso_date("x"),
        {"2024-02-29": date(2024, 2, 29)} | dict.fromkeys(invalid),
    )


def test_utc_day_handles_pre_epoch_timestamps(spark):
    cases = {
        datetime(1969, 12, 31, 23, 59, 59, 999_999, UTC): date(1969, 12, 31),
        datetime(1970, 1, 1, tzinfo=UTC): date(1970, 1, 1),
    }
    assert_maps(spark, dates.utc_day("x"), cases, "timestamp")


def test_titles_are_truncated_at_fifty_code_points(spark):
    cases = {
        "😀" * 49: "😀" * 49,
        "😀" * 50: "😀" * 50 + "...",
        "a" * 80: "a" * 50 + "...",
        None: None,
    }
    assert_maps(spark, display.truncate_title("x"), cases)


def test_format_thousands_inserts_separators(spark):
    assert_maps(
        spark,
        display.format_thousands("x"),
        {1234567: "1,234,567", -1000: "-1,000", 0: "0"},
        "bigint",
    )


def test_format_percent_rounds_half_to_even(spark):
    cases = {245: "12.2%", 247: "12.4%", 1: "0.0%", 3: "0.2%", 2000: "100.0%"}
    assert_maps(spark, display.format_percent("x", "2000"), cases, "bigint")
    assert_maps(spark, display.format_percent("x", "x"), {0: None}, "bigint")


def test_doi_key_lowercases_only_ascii(spark):
    assert_maps(
        spark, works.doi_key("x"), {"HTTP://doi/10.1/AÉ  ": "10.1/aÉ", "10-1": None}
    )


def test_ngrams_respect_minimum_length(spark):
    cases = {
        "a b c": ["a b", "b c", "a b c"],
        "a b": ["a b"],
        "a": [],
        "": [],
        None: None,
    }
    assert_maps(spark, text.ngrams(text.words("x")), cases)


def test_extract_object_ids_requires_single_valid_array_of_objects(spark):
    # The malformed bodies are synthetic test data.
    malformed = ["[{}] x", "[],[]", "[]]", "[null]", "[1]", "{}", "", None]
    malformed += ["[{'id': 1}]", '[{"a": [NaN]}]', "[{},]"]
    cases = {"[]": [], ' [\n{"id": "a"}, {"x": [1]}] ': ["a", None]} | dict.fromkeys(
        malformed
    )
    assert_maps(spark, loose_json.extract_object_ids("x"), cases)


def test_is_json_object_requires_single_valid_object(spark):
    cases = {" {} ": True} | dict.fromkeys(
        ["{}{}", "{},{}", "[{}]", "null", '{"a": 1', "", None], False
    )
    assert_maps(spark, loose_json.is_json_object("x"), cases)


def test_lenient_boolean_parsing(spark):
    cases = {
        "YES": True,
        "1": True,
        "False": False,
        "0": False,
        "y": None,
        " true": None,
        "1.0": None,
    }
    assert_maps(spark, loose_json.as_boolean("x"), cases)


def test_lenient_double_parsing(spark):
    cases = {"1.5": 1.5, "-.5e1": -5.0} | dict.fromkeys(
        ["1,5", "NaN", "inf", "1e999", "1d", "0x1p2"]
    )
    assert_maps(spark, loose_json.as_double("x"), cases)


def test_lenient_integer_parsing(spark):
    cases = {"3.7": 3, "-3.7": -3, "1e3": 1000, '"+7"': 7} | dict.fromkeys(
        ['"3.7"', "true", "[1]", "9" * 30]
    )
    assert_maps(spark, loose_json.as_integer("parse_json(x)"), cases)


def test_number_literals_are_preserved(spark):
    cases = {
        r'{"b": "\" 1", "a": 1.50}': "1.50",
        '{"a": 1e3}': "1e3",
        '{"a": {"n": 1}}': '{"n":1}',
    }
    cases |= {
        '{"a": 1e999}': "1e999",
        '{"a": -1E999}': "-1E999",
        r'{"a": "\"Infinity\""}': '"Infinity"',
    }
    assert_maps(
        spark,
        loose_json.preserve_number_literal("from_json(x, 'a string').a", "x", "a"),
        cases,
    )
