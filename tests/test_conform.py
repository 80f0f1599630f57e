"""Tests for type conversion and schema conformance."""

import pytest
from pyspark.sql.types import IntegerType

from tests.support import collect_sorted_rows
from tollbook.operators.conform import (
    align_columns,
    cast_shared_columns,
    conform,
    add_missing_columns,
    union_feeds,
)
from tollbook.schema import BOOLEAN, DOUBLE, LONG, STRING, build_schema

NAN, INFINITY = float("nan"), float("inf")
CONVERSIONS = [
    (
        STRING,
        LONG,
        {
            "3.7": 3,
            "-3.7": -3,
            " 2022 ": 2022,
            "+5.": 5,
            "-.9": 0,
            "1.5e3": 1500,
            "1e-999999999": 0,
        },
    ),
    (
        STRING,
        LONG,
        {"9223372036854775807.9": 2**63 - 1, "9223372036854775808": None, "1e30": None},
    ),
    (
        STRING,
        LONG,
        dict.fromkeys(["", "abc", "1,200", "0x10", "1d", "NaN", ".", "1 2", "٣", None]),
    ),
    (
        STRING,
        DOUBLE,
        {
            " -1.5 ": -1.5,
            "2e2": 200.0,
            "NaN": None,
            "inf": None,
            "1e999": None,
            "1f": None,
            "": None,
        },
    ),
    (
        STRING,
        BOOLEAN,
        {
            "TRUE": True,
            "False": False,
            "1.0": True,
            "0.5": True,
            "-0": False,
            "yes": None,
        },
    ),
    (
        DOUBLE,
        LONG,
        {
            3.7: 3,
            -3.7: -3,
            NAN: None,
            INFINITY: None,
            1e30: None,
            2.0**63: None,
            -(2.0**63): -(2**63),
        },
    ),
    (DOUBLE, BOOLEAN, {0.0: False, 0.1: True, NAN: None}),
    (LONG, BOOLEAN, {0: False, 1: True, 2: True, None: None}),
    (LONG, IntegerType(), {7: 7, 3_000_000_000: None}),
]
TARGET = build_schema(year=LONG, country=STRING, source=STRING)


@pytest.mark.parametrize("ansi", ["true", "false"])
@pytest.mark.parametrize(("source", "target", "expected"), CONVERSIONS)
def test_casts_valid_values_and_nulls_invalid_values(
    spark, configure, ansi, source, target, expected
):
    configure({"spark.sql.ansi.enabled": ansi})
    df = spark.createDataFrame(
        [(value,) for value in expected], build_schema(value=source)
    )
    assert [
        row.value for row in conform(df, build_schema(value=target)).collect()
    ] == list(expected.values())


@pytest.fixture
def drifted(spark):
    return spark.createDataFrame(
        [("Northia", "Clear", "2022.7")], "Country string, status string, YEAR string"
    )


def test_conform_applies_target_column_names_order_and_types(drifted):
    conformed_df = conform(drifted, TARGET)
    assert conformed_df.dtypes == [
        ("year", "bigint"),
        ("country", "string"),
        ("source", "string"),
    ]
    assert (
        collect_sorted_rows(conformed_df)
        == collect_sorted_rows(conform(conformed_df, TARGET))
        == [(2022, "Northia", None)]
    )


def test_cast_add_and_align_steps_match_conform(drifted):
    cast_df = cast_shared_columns(drifted, TARGET)
    assert cast_df.dtypes == [
        ("country", "string"),
        ("status", "string"),
        ("year", "bigint"),
    ]
    filled_df = add_missing_columns(cast_df, TARGET)
    assert filled_df.columns == ["country", "status", "year", "source"]
    assert (
        align_columns(filled_df, TARGET).collect() == conform(drifted, TARGET).collect()
    )


def test_align_columns_reports_missing_column(drifted):
    with pytest.raises(ValueError, match="source"):
        align_columns(drifted, TARGET)


def test_conform_uses_first_case_insensitive_match_and_treats_dots_literally(spark):
    df = spark.createDataFrame(
        [("first", "second", "7")], ["COUNTRY", "country", "a.b"]
    )
    assert conform(df, build_schema(country=STRING, **{"a.b": LONG})).collect() == [
        ("first", 7)
    ]


def test_union_preserves_duplicates_and_uses_first_schema(spark, drifted):
    base_df = spark.createDataFrame([(2022, "Northia", None)], TARGET)
    assert (
        collect_sorted_rows(union_feeds(base_df, drifted, drifted))
        == [(2022, "Northia", None)] * 3
    )
