import datetime as dt

import numpy as np
import pytest
from pyspark.sql import functions as F

from reelstats.functions import (
    best_thumbnail,
    contains_literal,
    iso_duration_seconds,
    join_tags,
    parse_day,
    parse_instant,
    pearson,
    rnd,
    standardize_id,
    truncate_text,
    week_end,
    whole_number,
)
from reelstats.functions.numeric import exact_mean, exact_median, exact_ratio


def one_col(spark, values, ddl):
    return spark.createDataFrame([(v,) for v in values], f"x {ddl}")


def test_iso_durations(spark):
    values = ["PT4M13S", "PT1H2M", "P1DT1S", "P5M", "P", "PT", "P0D", " PT9S ",
              "P1W", "PT1.5S", "pt5s", "", None]
    got = [r[0] for r in one_col(spark, values, "string").select(iso_duration_seconds("x")).collect()]
    assert got == [253.0, 3720.0, 86401.0, 300.0, 0.0, 0.0, 0.0, 9.0, None, None, None, None, None]


def test_standardize_id_strips_unicode_space_keeps_case(spark):
    got = [r[0] for r in one_col(spark, [" aB\t", "　x ", None], "string")
           .select(standardize_id("x")).collect()]
    assert got == ["aB", "x", None]


def test_parse_instant_forms(spark):
    values = ["2024-01-01T05:30:00+05:30", "2024-01-01 15:48:58+00:00",
              "2021-03-05T04:47:50.000Z", "2024-01-01", "2024-01-01T05:30:00",
              "NA", "", "x", "2024", "2024-1-5", "2023-02-30T00:00:00Z", None]
    got = [r[0] for r in one_col(spark, values, "string").select(parse_instant("x")).collect()]
    assert got[:5] == [
        dt.datetime(2024, 1, 1, 0, 0),
        dt.datetime(2024, 1, 1, 15, 48, 58),
        dt.datetime(2021, 3, 5, 4, 47, 50),
        dt.datetime(2024, 1, 1),
        dt.datetime(2024, 1, 1, 5, 30),
    ]
    assert got[5:] == [None] * 7


def test_parse_day_is_strict(spark):
    got = [r[0] for r in one_col(spark, ["2024-02-29", "2023-02-30", "NA", "2024-2-1", None], "string")
           .select(parse_day("x")).collect()]
    assert got == [dt.date(2024, 2, 29), None, None, None, None]


def test_week_end_is_sunday(spark):
    got = [r[0] for r in one_col(spark, [dt.date(2024, 1, 7), dt.date(2024, 1, 8), dt.date(2024, 1, 14)], "date")
           .select(week_end("x")).collect()]
    assert got == [dt.date(2024, 1, 7), dt.date(2024, 1, 14), dt.date(2024, 1, 14)]


def test_rnd_is_half_even_after_scaling(spark):
    values = [0.125, 0.135, 2.5, -2.5, 19.355, None]
    got = [r[0] for r in one_col(spark, values, "double").select(rnd("x", 2)).collect()]
    assert got == [0.12, 0.14, 2.5, -2.5, round(19.355 * 100) / 100, None]
    # the published percent needs both roundings: 6 reactions on 31 views
    row = spark.range(1).select(rnd(rnd(F.lit(6.0) / F.lit(31.0), 5) * 100, 2)).first()[0]
    assert row == 19.36


def test_exact_mean_and_median_round_ties_to_even(spark):
    df = one_col(spark, [6.398, 6.399, None], "double")
    r = df.agg(exact_mean("x", 3, 3), exact_median("x", 3, 3), exact_mean("x", 3, 2, 2)).first()
    assert tuple(r) == (6.398, 6.398, 639.85)
    empty = one_col(spark, [None], "double").agg(exact_mean("x", 3, 3)).first()[0]
    assert empty is None
    ratios = spark.createDataFrame([(1, 80), (3, 8), (0, 0)], "n long, t long").select(
        exact_ratio(F.col("n"), F.col("t"), 1, 2)).collect()
    assert [x[0] for x in ratios] == [1.2, 37.5, None]


def test_pearson_is_null_for_constant_or_single_pairs(spark):
    const = spark.createDataFrame([(1.0, 2.0), (1.0, 3.0)], "a double, b double")
    single = spark.createDataFrame([(1.0, 2.0)], "a double, b double")
    line = spark.createDataFrame([(1.0, 2.0), (2.0, 4.0), (3.0, 6.1)], "a double, b double")
    assert const.agg(pearson("a", "b")).first()[0] is None
    assert single.agg(pearson("a", "b")).first()[0] is None
    expected = float(np.corrcoef([1.0, 2.0, 3.0], [2.0, 4.0, 6.1])[0, 1])
    assert line.agg(pearson("a", "b")).first()[0] == pytest.approx(expected, rel=1e-12)


def test_truncate_text_counts_code_points(spark):
    t35 = "a" * 34 + "😀"
    t36 = t35 + "b"
    got = [r[0] for r in one_col(spark, [t35, t36, None], "string")
           .select(truncate_text("x", 35, "…")).collect()]
    assert got == [t35, t35 + "…", None]


def test_best_thumbnail_takes_first_non_empty_entry(spark):
    rows = [
        ({"maxres": {}, "high": {"url": "h"}, "default": {"url": "d"}},),
        ({"maxres": {"width": "1"}, "high": {"url": "h"}},),
        (None,),
    ]
    df = spark.createDataFrame(rows, "t map<string, map<string, string>>")
    assert [r[0] for r in df.select(best_thumbnail("t")).collect()] == ["h", None, None]


def test_tags_and_whole_numbers(spark):
    df = spark.createDataFrame([(["a", "b"], "12"), ([], "1.5"), (None, None)], "t array<string>, n string")
    got = df.select(join_tags("t"), whole_number("n")).collect()
    assert [tuple(r) for r in got] == [("a|b", 12), ("", None), ("", None)]


def test_contains_literal_treats_wildcards_literally(spark):
    df = one_col(spark, ["100% Guide", "guide_x", "plain", None], "string")
    pct = [r[0] for r in df.select(contains_literal("x", "%")).collect()]
    assert pct == [True, False, False, None]
    assert [r[0] for r in df.select(contains_literal("x", "GUIDE")).collect()] == [True, True, False, None]
