"""Column helpers: lenient parsing, flags, lists, decades, rounding, buckets, text keys."""

from __future__ import annotations

import math

import pytest
from pyspark.sql import functions as F

from reelhouse.functions import (
    decade_of,
    lenient_float,
    lenient_int,
    parse_flag,
    round_half_even,
    runtime_bucket,
    split_list,
)
from reelhouse.functions.text import normal_form, normalize_text


def _one_col(spark, values, expr):
    df = spark.createDataFrame([(v,) for v in values], "s string")
    return [r[0] for r in df.select(expr(F.col("s"))).collect()]


def test_lenient_int(spark):
    values = ["90", " 95 ", "+2001", "-5", "90.0", "1h30", "19xx", "2147483648", "", None,
              "Documentary", "2147483647", "-2147483648", "\t7\n", "1e2", "0x10", " 1 2"]
    want = [90, 95, 2001, -5, None, None, None, None, None, None,
            None, 2147483647, -2147483648, 7, None, None, None]
    assert _one_col(spark, values, lenient_int) == want


def test_lenient_float(spark):
    values = ["8.5", " 7.3 ", "7.25", "11.2", "0.0", "-1", "NaN", "8,5", "n/a", "", None,
              "1.5f", "inf", "Infinity", "-Infinity", ".5", "5.", "1e3", "0x1p3"]
    got = _one_col(spark, values, lenient_float)
    import numpy as np

    def f32(x):
        return float(np.float32(x))

    assert got[:6] == [f32(8.5), f32(7.3), f32(7.25), f32(11.2), 0.0, -1.0]
    assert math.isnan(got[6])
    assert got[7:13] == [None, None, None, None, None, None]
    assert got[13:] == [math.inf, -math.inf, 0.5, 5.0, 1000.0, None]


def test_float_is_32_bit(spark):
    got = _one_col(spark, ["8.1"], lenient_float)[0]
    assert got != 8.1
    import numpy as np

    assert got == float(np.float32(8.1))


def test_parse_flag(spark):
    assert _one_col(spark, ["1", "0", "2019", "0 ", None, "Drama"], parse_flag) == [
        True, False, False, False, None, False]


def test_split_list(spark):
    got = _one_col(spark, ["Documentary,Short", "", "Drama,", "a,,b,", None], split_list)
    assert got == [["Documentary", "Short"], [""], ["Drama", ""], ["a", "", "b", ""], []]


def test_decade(spark):
    df = spark.createDataFrame([(1994,), (2000,), (None,), (-5,), (9,)], "y int")
    assert [r[0] for r in df.select(decade_of("y")).collect()] == [1990, 2000, None, -10, 0]


def test_round_half_even_on_binary_value(spark):
    df = spark.createDataFrame([(7.125,), (1.015,), (8.345,), (None,), (float("nan"),)], "x double")
    got = [r[0] for r in df.select(round_half_even("x")).collect()]
    assert got[:4] == [7.12, 1.01, 8.35, None]
    assert math.isnan(got[4])


def test_runtime_bucket(spark):
    df = spark.createDataFrame([(59,), (60,), (89,), (90,), (120,), (179,), (180,), (None,)], "m int")
    got = [r[0] for r in df.select(runtime_bucket("m")).collect()]
    assert got == ["<60m", "60-90m", "60-90m", "90-120m", "120-180m", "120-180m", "180m+", "180m+"]


@pytest.mark.parametrize(
    "text, key",
    [
        ("  Episode  #1.1 ", "episode #1.1"),
        ("STRASSE", "strasse"),
        ("Straße", "strasse"),
        ("Café", "café"),
        ("Café", "café"),
        ("ﬁlm", "film"),
        ("　全角　", "全角"),
        ("", ""),
    ],
)
def test_normalize_text(text, key):
    assert normalize_text(text) == key


def test_normal_form_column(spark):
    got = _one_col(spark, ["  A\tB ", None, "Café"], normal_form)
    assert got == ["a b", None, "café"]


def test_numbers_before_unicode_line_ends_are_not_numbers(spark):
    from reelhouse.functions.parsing import lenient_float, lenient_int

    rows = spark.createDataFrame([("95\u0085",), ("95 ",), ("95\n",)], "s string")
    got = rows.select(lenient_int("s"), lenient_float("s")).collect()
    assert [tuple(r) for r in got] == [(None, None), (None, None), (95, 95.0)]
