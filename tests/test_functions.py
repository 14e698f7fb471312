"""Test column expressions against plain Python reference implementations."""

from __future__ import annotations

from datetime import date, datetime, timedelta
from decimal import ROUND_HALF_UP, Decimal
from itertools import product

import pytest
from pyspark.sql import functions as F

from strongroom.functions.keys import hub_key, link_key, row_hash
from strongroom.functions.ratios import percent
from strongroom.functions.text import truncate_to_bytes, strip_quotes
from strongroom.functions.tiers import tier_name, tier_start
from strongroom.functions.times import instant, seconds_between, add_interval
from tests.made_up import make_dataframe


def test_hub_key_is_same_for_int_and_bigint(spark):
    ids = make_dataframe(spark, "narrow int, wide bigint", [(5, 5), (-1, -1)])
    assert ids.filter(hub_key("narrow") != hub_key("wide")).isEmpty()


def test_link_key_is_unique_per_ordered_pair(spark):
    pairs = make_dataframe(
        spark, "a bigint, b bigint", list(product(range(-20, 80), repeat=2))
    )
    assert (
        pairs.select(link_key(hub_key("a"), hub_key("b"))).distinct().count()
        == 100 * 100
    )


def test_row_hash_distinguishes_null_positions_and_column_boundaries(spark):
    values = [None, "", "a", "aa"]
    df = make_dataframe(spark, "a string, b string", list(product(values, repeat=2)))
    assert df.select(row_hash(["a", "b"])).distinct().count() == len(values) ** 2


def test_percent_rounds_exact_halves_up(spark):
    counts = make_dataframe(
        spark, "part bigint, whole bigint", list(product(range(200), range(1, 200)))
    )
    for part, whole, actual in counts.select("*", percent("part", "whole")).collect():
        expected = (Decimal(100 * part) / whole).quantize(Decimal("0.1"), ROUND_HALF_UP)
        assert actual == float(expected)


def test_text_is_truncated_at_code_point_boundaries(spark):
    texts = [
        "".join(parts) for parts in product(["", "a", "я", "\ufffd", "😀"], repeat=3)
    ]
    limits = range(13)
    truncated = F.array(*(truncate_to_bytes(F.col("text"), limit) for limit in limits))
    df = make_dataframe(spark, "text string", [(text,) for text in texts])
    for text, actual in df.select("text", truncated).collect():
        assert actual == [
            text.encode()[:limit].decode(errors="ignore") for limit in limits
        ]


def test_only_enclosing_quotes_are_stripped(spark):
    expected = {'"a ""b"""': 'a "b"', '""': "", '"': '"', 'a""b': 'a""b', '"a': '"a'}
    df = make_dataframe(spark, "text string", [(text,) for text in expected])
    assert dict(df.select("text", strip_quotes(F.col("text"))).collect()) == expected


@pytest.mark.parametrize(
    "as_of", [date(2024, 7, 1), date(2025, 1, 15), date(2024, 3, 31)]
)
def test_tiers_use_calendar_months_and_years(spark, as_of):
    def get_expected_tier(day: date | None) -> tuple:
        if day is None:
            return "none", None
        years = as_of.year - day.year
        if years >= 2:
            return "year", day.replace(month=1, day=1)
        if 12 * years + as_of.month - day.month >= 3:
            return "month", day.replace(day=1)
        return "day", day

    days = [
        None,
        *(date(2021, 12, 1) + timedelta(days=offset) for offset in range(1300)),
    ]
    df = make_dataframe(spark, "day date", [(day,) for day in days])
    column = F.col("day")
    tiers = df.select("day", tier_name(column, as_of), tier_start(column, as_of))
    for day, name, start in tiers.collect():
        assert (name, start) == get_expected_tier(day)


def test_timestamp_arithmetic_ignores_daylight_saving(spark):
    before_dst_df = spark.range(1).select(
        instant(datetime(2024, 3, 9, 2, 30, 0, 5)).alias("eve")
    )
    interval_df = before_dst_df.withColumn(
        "after", add_interval("eve", timedelta(hours=24, microseconds=-1))
    )
    actual = interval_df.select("after", seconds_between("eve", "after")).first()
    assert tuple(actual) == (datetime(2024, 3, 10, 2, 30, 0, 4), 86_399)
