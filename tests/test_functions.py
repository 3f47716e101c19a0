"""Edge case tests for column expressions."""

from datetime import datetime
from decimal import Decimal

import pytest
from pyspark.sql.functions import col, lit

from tallywatch.functions import times
from tallywatch.functions.numbers import is_multiple, round_to_cents
from tallywatch.functions.payloads import (
    is_json_object,
    parse_json_fields,
    parse_json_number,
)
from tallywatch.functions.templates import render_template
from tests.support import make_dataframe


def assert_expression_results(spark, data_type, build_expression, cases):
    df = make_dataframe(
        spark, f"x {data_type}", [(input_value,) for input_value in cases]
    )
    results = [row[0] for row in df.select(build_expression(col("x"))).collect()]
    assert dict(zip(cases, results)) == cases


def test_amounts_are_scaled_before_half_even_rounding(spark):
    cases = {
        1000.004: Decimal("1000.00"),
        1000.006: Decimal("1000.01"),
        1000.125: Decimal("1000.12"),
        1.015: Decimal("1.01"),
        -0.375: Decimal("-0.38"),
        250_000_000.0: Decimal("250000000.00"),
        1e16: None,
        -1e300: None,
        float("nan"): None,
        float("inf"): None,
    }
    assert_expression_results(spark, "double", round_to_cents, cases)


@pytest.mark.parametrize(
    ("count_cents", "matching"),
    [
        (False, {"1000", "1000.75", "0.50", "0", "-2000"}),
        (True, {"1000", "0", "-2000"}),
    ],
)
def test_is_multiple(spark, count_cents, matching):
    amounts = ["1000", "1000.75", "999.99", "0.50", "0", "-2000", "-999.99", "1500"]
    cases = {Decimal(amount): amount in matching for amount in amounts}
    assert_expression_results(
        spark, "decimal(18,2)", lambda x: is_multiple(x, 1000, count_cents), cases
    )


def test_date_status(spark):
    cases = {
        None: "missing",
        "  ": "missing",
        "2024-02-29": "ok",
        " 2024-01-31T23:59:59.999999 ": "ok",
        "2023-02-29": "unreadable",
        "31/01/2024": "unreadable",
        "2024-01-31 24:00:00": "unreadable",
        "2024-01-31 10:00:00+01:00": "unreadable",
        "2024-01-31\n": "unreadable",
    }
    assert_expression_results(spark, "string", times.date_status, cases)


def test_timestamp_formatting_is_timezone_independent(spark):
    cases = {
        datetime(2024, 3, 10, 2, 30): "2024-03-10 02:30:00.000000",
        datetime(1969, 12, 31, 23, 59, 59, 50_000): "1969-12-31 23:59:59.050000",
        None: None,
    }
    assert_expression_results(spark, "timestamp_ntz", times.format_micros, cases)


def test_is_json_object_requires_single_well_formed_object(spark):
    # The malformed payloads are synthetic test data.
    valid = ["{}", ' \n{"a": {"b": [1, "}"]}} ', '{"damaged": 1, "any": [2]}']
    invalid = [
        None,
        "",
        "null",
        "7",
        '""',
        "[{}]",
        "{}{}",
        "{},{}",
        "{}}",
        "{}]",
        '{}, "b": 1',
    ]
    invalid += [
        "{'a': 1}",
        '{"a": 1,}',
        '{"a": 01}',
        '{"a": NaN}',
        '{"a": "x\ny"}',
        '{"a": 1',
    ]
    cases = dict.fromkeys(valid, True) | dict.fromkeys(invalid, False)
    assert_expression_results(spark, "string", is_json_object, cases)


def test_parses_only_finite_numbers_and_uses_last_duplicate_key(spark):
    cases = {
        '{"a": 1}': 1.0,
        '{"a": -2.5E-3}': -0.0025,
        '{"a": 0.1234567890123456789}': 0.1234567890123456789,
        '{"a": "x", "a": 2}': 2.0,
        '{"a": 2, "a": "x"}': None,
        '{"a": "1"}': None,
        '{"a": true}': None,
        '{"a": [1]}': None,
        '{"a": 1e999}': None,
        '{"A": 1}': None,
        '{"b": {"a": 1}}': None,
    }
    assert_expression_results(
        spark,
        "string",
        lambda x: parse_json_number(parse_json_fields(x, ["a"])["a"]),
        cases,
    )


def test_templates_escape_values_and_preserve_literal_text(spark):
    cases = {
        "<b>&amp;\"'": "<i>&lt;b&gt;&amp;amp;&quot;&#39; {%s}</i>",
        "{{ x }} %d\n": "<i>{{ x }} %d\n {%s}</i>",
        None: "<i> {%s}</i>",
    }
    assert_expression_results(
        spark,
        "string",
        lambda x: render_template("<i>{{x }} {%s}</i>", {"x": x}),
        cases,
    )


def test_rejects_unknown_template_field(spark):
    with pytest.raises(ValueError, match="amuont"):
        render_template("{{ amuont }}", {"amount": lit(1)})
