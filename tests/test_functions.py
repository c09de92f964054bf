"""Tests for scalar column expressions. All malformed inputs are synthetic."""

from __future__ import annotations

import csv
import io
import json
from collections.abc import Callable, Iterable
from datetime import date

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import Column
from pyspark.sql import functions as F

from geoevents.functions import json_text, text
from geoevents.functions.geojson import extract_area_labels
from geoevents.functions.grid import CITY_GRID, Grid

fast_settings = settings(max_examples=8, deadline=None, database=None, derandomize=True)


def evaluate(
    spark, function: Callable[[Column], Column], values: Iterable[str | None]
) -> list:
    df = spark.range(0, 1, 1, 1).select(
        F.explode(F.lit(list(values)).cast("array<string>"))
    )
    return [row[0] for row in df.select(function(F.col("col"))).collect()]


def assert_outputs(spark, function: Callable[[Column], Column], expected: dict) -> None:
    assert dict(zip(expected, evaluate(spark, function, expected))) == expected


def member_v(document: Column) -> Column:
    return json_text.plain_text(json_text.members(json_text.parse_json(document))["v"])


def test_name_normalization_matches_in_python_and_spark(spark):
    expected = {
        " LOC_LAT ": "loc_lat",
        "Catégorie": "cat_gorie",
        "Date (UTC)": "date_utc_",
        "a - b": "a_b",
        "a_ b": "a__b",
        "\N{NO-BREAK SPACE}_id\n": "_id",
    }
    assert {name: text.normalize_name(name) for name in expected} == expected
    assert_outputs(spark, text.normalized_name, expected)


def test_parse_date_accepts_only_iso_like_dates(spark):
    same_day = [
        "2021-03-04",
        "\t2021-3-4 ",
        "2021-03-04T23:59:00-05:00",
        "2021-03-04 any\nthing",
    ]
    invalid = [
        "2021/03/04",
        "20210304",
        "2021-02-30",
        "2021-03 x",
        "12021",
        "-2021",
        "0000",
        "",
        None,
    ]
    expected = {
        "2021-03": date(2021, 3, 1),
        "2021": date(2021, 1, 1),
        "9999-12-31": date.max,
    }
    expected |= dict.fromkeys(same_day, date(2021, 3, 4)) | dict.fromkeys(invalid)
    assert_outputs(spark, text.parse_date, expected)


def test_parse_date_accepts_extra_formats(spark):
    expected = {
        " 2021/03/04": date(2021, 3, 4),
        "2021-03-05": date(2021, 3, 5),
        "2021/13/04": None,
    }
    assert_outputs(
        spark, lambda value: text.parse_date(value, ["yyyy/MM/dd"]), expected
    )


def test_parses_only_finite_decimal_numbers(spark):
    invalid = [
        "45,5",
        "",
        "NaN",
        "inf",
        "-Infinity",
        "1e999",
        "4.5d",
        "0x1p3",
        "1 2",
        "e5",
        None,
    ]
    expected = {
        " 45.5 ": 45.5,
        "4.55E+01": 45.5,
        "-.5": -0.5,
        "+7.": 7.0,
    } | dict.fromkeys(invalid)
    assert_outputs(
        spark, lambda value: text.finite_or_null(text.parse_number(value)), expected
    )


def test_extracts_file_name_from_url_path(spark):
    expected = {
        "http://h/x/a+b%20c%C3%A9.csv?q=a/b.json#top": "a+b cé.csv",
        "http://h/100%.csv": "100%.csv",
        "http://h/x/": "downloaded_resource",
        "http://host.json": "downloaded_resource",
        "relative.csv": "relative.csv",
    }
    assert_outputs(spark, text.url_file_name, expected)


def test_json_values_are_preserved_verbatim(spark):
    literals = [
        "45.50",
        "1E3",
        "-0",
        "12345678901234567890.10",
        "true",
        '{"a":1.0,"b":"1.0"}',
    ]
    expected = {f'{{"x:1": ":2", "v" : {value}}}': value for value in literals}
    expected |= {
        '{"v": "\\"a\\": 1.0"}': '"a": 1.0',
        '{"v": ""}': "",
        '{"v": null}': None,
    }
    assert_outputs(spark, member_v, expected)


def test_parse_json_returns_null_unless_entire_document_is_valid(spark):
    invalid = [
        "",
        "{} x",
        "{}{}",
        "{},{}",
        "{}]",
        '{"a":01}',
        '{"a":1.}',
        '{"a":NaN}',
        "{'a':1}",
        "[1,",
    ]
    assert_outputs(spark, json_text.parse_json, dict.fromkeys([*invalid, None]))


@fast_settings
@given(
    st.lists(
        st.dictionaries(st.text(':"\\a1é'), st.text(':"\\ 1\n{') | st.integers()),
        min_size=9,
    )
)
def test_json_round_trips_through_parse_json_and_plain_text(spark, objects):
    json_strings = [json.dumps(value, indent=1) for value in objects]
    restored = evaluate(
        spark,
        lambda value: json_text.plain_text(json_text.parse_json(value)),
        json_strings,
    )
    assert list(map(json.loads, restored)) == objects


def test_area_labels_fall_back_when_properties_are_falsy(spark):
    expected = {
        '{"name": "", "NOM": "A", "ID": 0}': ["A", "A"],
        '{"nom": "B", "ID": "0"}': ["0", "B"],
        '{"code": false, "ID": 0.0, "id": 7.50}': ["7.50", None],
        '{"NAME": "C", "borough": ""}': ["", ""],
        "null": [None, None],
    }

    def extract_labels(properties: Column) -> Column:
        return F.array(
            *extract_area_labels(json_text.members(json_text.parse_json(properties)))
        )

    assert_outputs(spark, extract_labels, expected)


def test_assigns_points_to_grid_cells(spark):
    points_df = spark.sql(
        "VALUES (45.5017D, -73.5673D), (NULL, 0D) AS points(lat, lon)"
    )
    cells = [row[2:] for row in CITY_GRID.with_cells(points_df).collect()]
    assert cells == [(42573, 54200, "bin_42573_54200"), (72000, None, None)]


@pytest.mark.parametrize("size", [0, -1, float("nan"), float("inf")])
def test_cell_size_must_be_positive(size):
    with pytest.raises(ValueError, match="positive"):
        Grid(size)
