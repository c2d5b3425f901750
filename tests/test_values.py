from datetime import date, datetime

import pytest
from pyspark.sql.functions import col, explode, lit
from pyspark.sql.types import IntegerType, LongType

from ranktide.functions.records import archive_date
from ranktide.functions.responses import is_json_object
from ranktide.functions.text import hashtags, query_match_ratio, words
from ranktide.functions.values import truncate_to_hour, parse_counter, parse_time
from ranktide.settings import overridden


def evaluate(spark, column_fn, texts) -> dict:
    df = spark.range(1).select(explode(lit(list(texts))).alias("text"))
    return dict(df.select("text", column_fn(col("text"))).collect())


@pytest.mark.parametrize("ansi", ["true", "false"])
def test_parse_counter_accepts_only_unsigned_integers_in_range(spark, ansi):
    expected = {
        "0": 0,
        "007": 7,
        "12.0": 12,
        "2147483647": 2**31 - 1,
        "0" * 30 + "5": 5,
    }
    expected |= dict.fromkeys(
        ["2147483648", "", " 1", "1\n", "-1", "+1", "1.00", "1e3", "٣", None]
    )
    with overridden(spark, {"spark.sql.ansi.enabled": ansi}):
        assert (
            evaluate(spark, lambda text: parse_counter(text, IntegerType()), expected)
            == expected
        )


def test_parse_counter_accepts_values_up_to_bigint_max(spark):
    expected = {str(2**63 - 1): 2**63 - 1, str(2**63): None}
    assert (
        evaluate(spark, lambda text: parse_counter(text, LongType()), expected)
        == expected
    )


def test_parse_time_preserves_wall_clock_time_in_session_dst_gap(spark):
    expected = {"2024-03-10T02:30:00Z": datetime(2024, 3, 10, 2, 30)}
    invalid = ["2023-02-29T10:00:00Z", "2023-05-01T24:00:00Z", "2023-05-01T10:00:60Z"]
    malformed = ["2023-05-01T10:00:00", "2023-5-1T10:00:00Z", "0000-01-01T00:00:00Z"]
    expected |= dict.fromkeys(invalid + malformed)
    assert evaluate(spark, parse_time, expected) == expected

    hours = evaluate(
        spark, lambda text: truncate_to_hour(parse_time(text)), ["2024-03-10T02:30:00Z"]
    )
    assert list(hours.values()) == [datetime(2024, 3, 10, 2)]


def test_words_are_lowercase_alphanumeric_tokens(spark):
    expected = {
        "Кот, КОТ &amp; 4K_x": ["кот", "amp", "4k", "x"],
        "İz ミゾ🎈½": ["İz".lower(), "ミゾ"],
        None: [],
    }
    assert evaluate(spark, words, expected) == expected


def test_hashtags_are_found_anywhere_in_long_text(spark):
    expected = {"#a#B_2 # #a": ["a", "b_2"], "x " * 50_000 + "#End": ["end"], None: []}
    assert evaluate(spark, hashtags, expected) == expected


def test_query_without_words_has_zero_match_ratio(spark):
    expected = {"b A a": 1.0, "a z": 0.5, "?!": 0.0}
    assert (
        evaluate(spark, lambda query: query_match_ratio(query, lit("a b c")), expected)
        == expected
    )


def test_is_json_object_requires_single_complete_object(spark):
    # These malformed lines are synthetic test data.
    malformed = [
        '{"a":1} x',
        '{"a":1}{}',
        '{"a":1}}',
        '{"a":1},"seal":1}',
        '{"a":',
        "[{}]",
        "{'a':1}",
    ]
    expected = dict.fromkeys([*malformed, '{"a":NaN}', '{"a":"\\x"}', ""], False)
    expected |= dict.fromkeys(["{}", ' {"a":{"b":[1]},"a":2}\r'], True)
    assert evaluate(spark, is_json_object, expected) == expected


def test_archive_date_is_parsed_from_filename_suffix(spark):
    expected = {"a_2020-01-01/b_2024-02-29.csv": date(2024, 2, 29)}
    expected |= dict.fromkeys(
        ["b_2023-02-29.csv", "b_2024-02-29.csv.bak", "2024-02-29.csv"]
    )
    assert evaluate(spark, archive_date, expected) == expected
