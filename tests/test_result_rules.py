"""Results do not depend on sizes, sessions or time zones, and checks cannot be skipped."""

import random

import pytest

from meridian.functions.calendar import parse_timestamp
from meridian.operators import hosts, profile, reshape
from meridian.operators.positions import exact_quantiles
from meridian.session import output_dir, work_dir
from meridian.sources.csv import read_csv_by_header


def test_quantiles_are_equal_bit_for_bit_on_both_paths(spark):
    rng = random.Random(5)
    df = spark.createDataFrame([(i % 3, rng.random() * 1000) for i in range(500)], "g int, v double")
    probs = [i / 37 for i in range(38)]
    small, large = (
        {(r.g, r.p): r.value for r in exact_quantiles(df, "v", probs, ["g"], buffered_pairs=n).collect()} for n in (10_000, 0)
    )
    assert small == large


def test_empty_keyword_matches_every_host_at_any_table_size(spark):
    rules = spark.createDataFrame([(1, "shops", "shop"), (2, "any", ""), (3, "late", "net")], "priority int, category string, keyword string")
    names = spark.createDataFrame([("my-shop.net",), ("x.net",), ("y",), (None,)], "host string")
    for rows in (100, 0):
        got = {r.host: r.category for r in hosts.keyword_labels(names, rules, broadcast_rows=rows).collect()}
        assert got == {"my-shop.net": "shops", "x.net": "any", "y": "any", None: "Others"}


def test_skipped_hour_is_kept_as_written(spark):
    zone = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        df = spark.createDataFrame([("2024-03-10 02:30:00",), ("10.03.2024 02:30",), ("2024-03-10x",)], "t string")
        got = [r[0] for r in df.select(parse_timestamp("t").cast("string")).collect()]
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)
    assert got == ["2024-03-10 02:30:00", "2024-03-10 02:30:00", None]


def test_results_outlive_the_session_folder(spark):
    assert work_dir(spark, "x").startswith(spark.sparkContext.getCheckpointDir())
    assert spark.sparkContext.getCheckpointDir().rsplit("/", 1)[1] not in output_dir(spark, "x")


def test_files_of_forty_columns_and_without_a_column(spark, tmp_path):
    wide = [f"c{i}" for i in range(40)]
    (tmp_path / "a.csv").write_text(",".join(wide) + "\n" + ",".join(map(str, range(40))) + "\n")
    (tmp_path / "b.csv").write_text("c1,c0\n7,8\n")
    read = lambda **options: sorted(
        (tuple(r) for r in read_csv_by_header(spark, str(tmp_path), ["c0", "c39"], **options).collect()), key=str
    )
    assert read() == [("0", "39", "a.csv")]
    assert read(fill_absent=True) == [("0", "39", "a.csv"), ("8", None, "b.csv")]


def test_null_keys_have_no_bounds_and_null_text_stays(spark):
    df = spark.createDataFrame([("a", 1), ("a", 4), (None, 2), ("nan", 3), ("NaN", 3)], "k string, v int")
    got = sorted(((r.k, r.v, r.first, r.last) for r in reshape.group_bounds(df, "k", "v").collect()), key=str)
    assert got == sorted([("a", 1, 1, 4), ("a", 4, 1, 4), (None, 2, None, None), ("nan", 3, 3, 3), ("NaN", 3, 3, 3)], key=str)
    assert {r.k for r in profile.without_text(df, "k", "nan").collect()} == {"a", None, "NaN"}
