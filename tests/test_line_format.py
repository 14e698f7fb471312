"""Test parsing of extract lines. All lines are synthetic; some are deliberately malformed."""

from __future__ import annotations

from datetime import datetime
from itertools import product

from pyspark.sql import functions as F

from strongroom.functions.line_format import field_text, split_fields
from strongroom.model.entities import GROUP_LOG, GROUPS
from strongroom.operators.parsing import get_valid_rows, parse_lines, get_rejected_rows
from tests.made_up import make_dataframe

NOON = "2020-02-29 12:00:00"


def lines(spark, texts):
    return make_dataframe(spark, "raw_line string", [(text,) for text in texts])


def reference_split_line(line: str) -> list[str | None]:
    fields, position = [""], 0
    while position < len(line):
        escaped = line[position : position + 2] in ("\\,", "\\\\")
        position += escaped
        if line[position] == "," and not escaped:
            fields.append("")
        else:
            fields[-1] += line[position]
        position += 1
    return [field or None for field in fields]


def test_split_fields_matches_reference_for_all_short_lines(spark):
    texts = [
        "".join(chars)
        for length in range(6)
        for chars in product('\\,\x01bdm"', repeat=length)
    ]
    fields = F.transform(split_fields(F.col("raw_line")), field_text)
    for line, actual in lines(spark, texts).select("raw_line", fields).collect():
        assert actual == reference_split_line(line)


def test_valid_lines_are_parsed_to_typed_values(spark):
    noon = datetime(2020, 2, 29, 12)
    after_noon = datetime(2020, 2, 29, 12, 0, 0, 500_000)
    expected = {
        f"1,2,plain,{NOON},True": (1, 2, "plain", noon, True),
        f"+1,-007, a\\,b\\\\ ,{NOON}.5,N": (1, -7, " a,b\\ ", after_noon, False),
        "9223372036854775807,,,,": (2**63 - 1, None, None, None, None),
        '1,,"\\n",0001-01-02 00:00:00,0': (1, None, '"\\n"', datetime(1, 1, 2), False),
        f"1,,a{'я' * 60},,yes": (1, None, "a" + "я" * 49, None, True),
    }
    valid_df = get_valid_rows(parse_lines(lines(spark, expected), GROUPS), GROUPS)
    actual = valid_df.select("raw_line", F.struct(*GROUPS.field_names)).collect()
    assert {line: tuple(values) for line, values in actual} == expected


def test_rejected_lines_report_first_validation_error(spark):
    expected = {
        "": "field_count",
        "1,2,short": "field_count",
        f'1,2,"a,b",{NOON},t': "field_count",
        "id,admin_id,group_name,registration_dt,is_private": "id",
        f",2,a,{NOON},t": "id",
        f"1,2,a,{NOON},on": "is_private",
        f"1,2,a,{NOON},t\r": "is_private",
    }
    for invalid_id in (" 2", "2.0", "1e3", "NULL", "-", "٢", "9223372036854775808"):
        expected[f"1,{invalid_id},a,never,t"] = "admin_id"
    for invalid_timestamp in (
        "2020-02-29",
        "2021-02-29 12:00:00",
        "2020-2-29 12:00:00",
        "2020-02-29T12:00:00",
        "2020-02-29 24:00:00",
        "2020-02-29 23:59:60",
        "0000-01-01 00:00:00",
        f"{NOON}.",
        f"{NOON}.1234567",
        f"{NOON}Z",
    ):
        expected[f"1,2,a,{invalid_timestamp},t"] = "registration_dt"

    rejected_df = get_rejected_rows(parse_lines(lines(spark, expected), GROUPS))
    assert dict(rejected_df.select("raw_line", "reason").collect()) == expected


def test_log_line_with_all_empty_fields_is_valid(spark):
    assert get_rejected_rows(parse_lines(lines(spark, [",,,,"]), GROUP_LOG)).isEmpty()
