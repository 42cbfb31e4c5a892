"""Cleaning of callsigns and type descriptions."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from airstate.functions.text import clean_callsign, clean_desc

# Descriptions and callsigns are made up for the test, some deliberately malformed.
DESCRIPTIONS = [
    (None, None), ("", None), ("  ", None), (" Boeing 737 ", "Boeing 737"), ("{}", None),
    ('{"A, B",c}', "A, B"), ('{" A ",c}', " A "), ("{ A ,b}", "A"), ("{,a}", None),
    ('{"",a}', None), ("{NULL,a}", "NULL"), ('{"abc}', "ab"), ('{"}', None), ('{"a\\"b"}', "a\\"),
    ('{ "a",b}', '"a"'), ("{{a,b},{c}}", "{a"), ("{abc", "{abc"), ("{", "{"),
    (" { x , y}\t", "x"),
]


def test_descriptions(spark):
    df = spark.createDataFrame([(i, v) for i, (v, _) in enumerate(DESCRIPTIONS)], "i int, v string")
    got = dict(df.select("i", clean_desc(F.col("v")).alias("d")).collect())
    for i, (value, expected) in enumerate(DESCRIPTIONS):
        assert got[i] == expected, value


@pytest.mark.parametrize("value,expected", [
    (" UAL1 ", "UAL1"), ("\tBAW2\n", "BAW2"), (" AFR3 ", "AFR3"), ("   ", None), ("", None), (None, None),
])
def test_callsigns(spark, value, expected):
    df = spark.createDataFrame([(value,)], "v string")
    assert df.select(clean_callsign(F.col("v"))).first()[0] == expected
