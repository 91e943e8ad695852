"""Column functions: strict parsing, blanks, bins, exact rounding and labels."""

import pytest
from pyspark.sql import functions as F

from compoundry.functions.parsing import is_blank, is_unparseable_number, parse_number, parse_text
from compoundry.functions.properties import potency_class, solubility_class
from compoundry.functions.rounding import fixed_two_decimals, round_half_even, round_ratio_half_up

NUMBERS = [
    (" 7 ", 7.0), ("+6.62", 6.62), ("4.701E+02", 470.1), ("7.", 7.0), (".5", 0.5), ("-4.35\t", -4.35),
    ("　 5 ", 5.0), ("7,6", None), ("1.2.3", None), ("<5", None), ("~7", None), ("NA", None),
    ("", None), ("nan", None), ("Infinity", None), ("1e999", None), ("1.5d", None), ("٣", None),
    (None, None), ("n.d.", None), ("0x10", None),
]


@pytest.mark.parametrize("text,value", NUMBERS)
def test_parse_number(spark, text, value):
    got = spark.createDataFrame([(text,)], "t string").select(parse_number("t").alias("v")).first()["v"]
    assert got == value


def test_unparseable_and_tokens(spark):
    df = spark.createDataFrame([("<5",), ("NA",), (" N/A ",), ("",), (None,), ("7",), ("n.d.",)], "t string")
    got = [r["u"] for r in df.select(is_unparseable_number("t").alias("u")).collect()]
    assert got == [True, False, False, False, False, False, True]
    texts = spark.createDataFrame([("NA",), ("na",), (" NA",), ("",), ("null",), ("x",)], "t string")
    assert [r["v"] for r in texts.select(parse_text("t").alias("v")).collect()] == [None, "na", " NA", None, None, "x"]


@pytest.mark.parametrize(
    "text,blank",
    [("", True), ("  ", True), ("\t\r\n", True), (" ", True), ("　", True), ("\x1c", True),
     ("​", False), ("C", False), (" C ", False), (None, True)],
)
def test_blank(spark, text, blank):
    got = spark.createDataFrame([(text,)], "t string").select(is_blank("t").alias("b")).first()["b"]
    assert got is blank


def test_bins_are_right_closed(spark):
    df = spark.createDataFrame([(-6.0, 7.0), (-4.0, 8.0), (-2.0, 8.0001), (-1.99, 6.9), (None, None)], "logs double, pic50 double")
    got = [(r[0], r[1]) for r in df.select(solubility_class("logs"), potency_class("pic50")).collect()]
    assert got == [
        ("Insoluble", "Low"), ("Poorly Soluble", "Moderate"), ("Moderately Soluble", "High"),
        ("Soluble", "Low"), (None, None),
    ]


def test_exact_half_up_rounding_of_means(spark):
    # The mean of these eight values is exactly 2.0125; a floating mean rounds it down.
    vals = [2.0, 2.0, 2.0, 2.0, 2.0, 2.0, 2.0, 2.1]
    df = spark.createDataFrame([(v,) for v in vals] , "x double")
    from compoundry.functions.rounding import rounded_mean

    assert df.agg(rounded_mean("x", 3)).first()[0] == 2.013
    neg = spark.createDataFrame([(-v,) for v in vals], "x double")
    assert neg.agg(rounded_mean("x", 3)).first()[0] == -2.013
    ratio = spark.createDataFrame([(1, 8)], "a long, b long")
    assert ratio.select(round_ratio_half_up(F.col("a") * 100, F.col("b"), 1)).first()[0] == 12.5


def test_half_even_and_two_decimal_labels(spark):
    df = spark.createDataFrame([(0.0625,), (2.5e-3,), (1.0005,)], "x double")
    assert [r[0] for r in df.select(round_half_even("x", 3)).collect()] == [0.062, 0.002, 1.0]
    labels = spark.createDataFrame([(7.925,), (0.125,), (0.375,), (2.675,), (1234.5,), (None,)], "x double")
    assert [r[0] for r in labels.select(fixed_two_decimals("x")).collect()] == ["7.92", "0.12", "0.38", "2.67", "1234.50", None]
