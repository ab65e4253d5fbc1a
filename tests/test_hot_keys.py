"""Joins that keep hot keys out of single tasks give the rows of the plain join."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from ledgerloom.operators.joins import join_measured, skew_split_join


def rows(df):
    return sorted(map(tuple, df.collect()), key=repr)


@pytest.fixture(scope="module")
def sides(spark):
    big = [(1, i % 50) for i in range(150)] + [(k, k) for k in range(2, 20)] + [(None, 7), (99, 1)]
    small = [(1, d) for d in range(5)] + [(k, d) for k in range(2, 20, 2) for d in (0, 30)] + [(None, 0)]
    return spark.createDataFrame(big, "k int, v int"), spark.createDataFrame(small, "s int, since int")


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
@pytest.mark.parametrize("limit", [0, 1000])
def test_split_join_equals_plain_join(sides, how, limit):
    big, small = sides
    since = F.col("since") <= F.col("v")
    plain = big.join(small, (F.col("k") == F.col("s")) & since, how)
    assert rows(skew_split_join(big, small, "k", "s", [1], how, since, limit)) == rows(plain)


@pytest.mark.parametrize("limit", [0, 1000])
def test_measured_join_equals_plain_join(sides, limit):
    big, small = sides
    assert rows(join_measured(big, small, "k", "s", "left", limit=limit)) == rows(big.join(small, F.col("k") == F.col("s"), "left"))
