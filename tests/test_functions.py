from datetime import datetime

from pyspark.sql.functions import col

from reelmill.functions.dates import epoch_micros, parse_day, parse_instant
from reelmill.functions.text import normal_form
from reelmill.operators.credits import trim_credits
from reelmill.schemas import CREDIT_RESPONSE, EXPORT_LINE, TEXT, build_struct
from reelmill.sources.export import parse_lines
from tests.builders import create_df
from tests.compare import assert_same_rows


def assert_column_mapping(spark, column_fn, expected: dict):
    input_df = create_df(
        spark, build_struct(text=TEXT), [{"text": text} for text in expected]
    )
    assert_same_rows(input_df.select("text", column_fn(col("text"))), expected.items())


def parsed(spark, *lines: str):
    return parse_lines(
        create_df(
            spark,
            EXPORT_LINE,
            [{"line_id": line_id, "body": line} for line_id, line in enumerate(lines)],
        )
    )


def test_parse_day_requires_valid_date_in_strict_format(spark):
    valid_cases = {
        "2024-02-29": datetime(2024, 2, 29),
        "0001-01-01": datetime(1, 1, 1),
        "9999-12-31": datetime(9999, 12, 31),
    }
    invalid_inputs = [
        None,
        "",
        "2023-02-29",
        "2024-1-5",
        "0000-01-01",
        " 2024-01-05",
        "2024-01-05\n",
        "2024-01-05T00:00:00",
    ]
    assert_column_mapping(spark, parse_day, valid_cases | dict.fromkeys(invalid_inputs))


def test_parse_instant_accepts_iso_8601_or_epoch_millis(spark):
    valid_cases = {
        "2024-03-10T02:30:00Z": datetime(2024, 3, 10, 2, 30),
        "2024-03-10T02:30:00.250Z": datetime(2024, 3, 10, 2, 30, 0, 250_000),
        "-1": datetime(1969, 12, 31, 23, 59, 59, 999_000),
        "253402300799999": datetime(9999, 12, 31, 23, 59, 59, 999_000),
    }
    invalid_inputs = [
        "253402300800000",
        "+1",
        "1e3",
        "2024-03-10",
        "2024-03-10T02:30:00",
        "2024-03-10T02:30:60Z",
    ]
    assert_column_mapping(
        spark, parse_instant, valid_cases | dict.fromkeys(invalid_inputs)
    )


def test_epoch_micros_ignores_dst_gaps_in_session_time_zone(spark):
    expected = {
        "2024-03-10 02:30:00.000001": 1_710_037_800_000_001,
        "1969-12-31 23:59:59.5": -500_000,
    }
    assert_column_mapping(
        spark, lambda column: epoch_micros(column.cast("timestamp_ntz")), expected
    )


def test_normal_form_normalizes_case_whitespace_and_unicode_but_keeps_accents(spark):
    expected = {
        " Ann\t\r\nLEE ": "ann lee",
        "ZOË": "zoë",
        "Zoe": "zoe",
        "ΟΔΟΣ": "οδος",
        "\n": "",
        None: None,
    }
    assert_column_mapping(spark, normal_form, expected)


def test_trim_credits_keeps_null_members_and_converts_empty_arrays_to_null(spark):
    cast_member = {"person_id": 1, "original_name": "Ann", "billing": 0}
    responses_df = create_df(
        spark, CREDIT_RESPONSE, [{"cast_list": [cast_member, None], "crew_list": []}]
    )
    expected_cast = [{"known_for_department": None, "original_name": "Ann"}, None]
    assert_same_rows(
        trim_credits(responses_df).select("cast_list", "crew_list"),
        [(expected_cast, None)],
    )


def test_type_mismatch_nulls_only_the_affected_value(spark):
    line = """{"id": "7", "title": 7, "overview": "kept", "popularity": 3, "adult": "true", "genre_ids": [1, "2"],
               "cast": [{"original_name": 5, "known_for_department": "Acting"}, 3], "crew": {}}"""
    columns = (
        "status",
        "id",
        "title",
        "overview",
        "popularity",
        "adult",
        "genre_ids",
        "cast_list",
        "crew_list",
    )
    expected_cast = [{"known_for_department": "Acting", "original_name": None}, None]
    expected = ("loaded", None, None, "kept", 3.0, None, [1, None], expected_cast, None)
    assert_same_rows(parsed(spark, line).select(*columns), [expected])


def test_rejects_lines_that_are_not_a_single_json_object(spark):
    # Synthetic, intentionally malformed lines.
    lines = [
        "",
        "[]",
        '{"id": 1',
        '{"id": 1} trailing',
        '{"id": 1},{"id": 2}',
        '{"id": 1,}',
    ]
    assert_same_rows(
        parsed(spark, *lines).select("status", "rejected_text"),
        [("rejected", line) for line in lines],
    )


def test_all_date_encodings_parse_to_same_timestamp(spark):
    extended_json_values = [
        '"1969-12-31T00:00:00Z"',
        "-86400000",
        '"-86400000"',
        '{"$numberLong": "-86400000"}',
    ]
    dates = [
        '"1969-12-31"',
        *(f'{{"$date": {value}}}' for value in extended_json_values),
    ]
    parsed_df = parsed(spark, *(f'{{"created_at": {date}}}' for date in dates))
    assert_same_rows(
        parsed_df.select("created_at"), [(datetime(1969, 12, 31),)] * len(dates)
    )
