"""Operator edge cases on small rows built here (nulls, blanks, ties, boundaries)."""

from __future__ import annotations

import datetime as dt
import os
import random
import tempfile
from collections import Counter

import pytest
from pyspark.sql import functions as F

from dataloom.functions.dates import epoch_to_timestamp, parse_iso_date
from dataloom.functions.geo import polygon_strictly_contains, with_geohash, wkt_point
from dataloom.functions.text import shortest_decimal
from dataloom.operators.dedupe import keep_first
from dataloom.operators.joins import duplicate_rows, mark_membership
from dataloom.operators.quality import (check_scores, custom_expr, custom_statement, fresh, member_of, no_duplicates, not_blank, not_null, run_suite, run_suite_on_dates, share_in)
from dataloom.operators.spatial import points_in_polygons, polygon_cells
from dataloom.sources.convert import convert_format, existing_partitions, writer_options

GEOHASH_ALPHABET = "0123456789bcdefghjkmnpqrstuvwxyz"


def brute_geohash(lon: float, lat: float, precision: int) -> str:
    """Textbook bisection geohash, for comparison."""
    lo_x, hi_x, lo_y, hi_y = -180.0, 180.0, -90.0, 90.0
    bits, even = [], True
    while len(bits) < 5 * precision:
        if even:
            mid = (lo_x + hi_x) / 2
            bits.append(1 if lon >= mid else 0)
            lo_x, hi_x = (mid, hi_x) if lon >= mid else (lo_x, mid)
        else:
            mid = (lo_y + hi_y) / 2
            bits.append(1 if lat >= mid else 0)
            lo_y, hi_y = (mid, hi_y) if lat >= mid else (lo_y, mid)
        even = not even
    return "".join(GEOHASH_ALPHABET[int("".join(map(str, bits[i:i + 5])), 2)] for i in range(0, len(bits), 5))


def test_geohash_known_value_and_bisection(spark):
    rnd = random.Random(7)
    points = [(10.40744, 57.64911), (0.0, 0.0), (-180.0, -90.0), (180.0, 90.0), (-90.0, 45.0), (22.5, -67.5)]
    points += [(rnd.uniform(-180, 180), rnd.uniform(-90, 90)) for _ in range(300)]
    df = spark.createDataFrame(points, "lon double, lat double")
    got = {(r.lon, r.lat): r.g for r in with_geohash(df, "lon", "lat", "g", 12).collect()}
    assert with_geohash(spark.createDataFrame([(10.40744, 57.64911)], "lon double, lat double"),
                        "lon", "lat", "g", 11).first().g == "u4pruydqqvj"
    for (lon, lat), g in got.items():
        assert g == brute_geohash(lon, lat, 12), (lon, lat)


def test_geohash_null_and_out_of_range(spark):
    df = spark.createDataFrame([(None, 1.0), (1.0, None), (181.0, 0.0), (0.0, -90.5)], "lon double, lat double")
    assert [r.g for r in with_geohash(df, "lon", "lat", "g").collect()] == [None] * 4


def test_wkt_uses_shortest_decimals(spark):
    df = spark.createDataFrame([(-100.468638, 42.019499), (1e-05, 42.0), (None, 1.0)], "lon double, lat double")
    assert [r.w for r in df.select(wkt_point("lon", "lat").alias("w")).collect()] == [
        "POINT(-100.468638 42.019499)", "POINT(0.00001 42.0)", None]
    big = spark.createDataFrame([(1710380000.123,), (-2.5e-7,)], "x double")
    assert [r.s for r in big.select(shortest_decimal("x").alias("s")).collect()] == ["1710380000.123", "-0.00000025"]


def test_epoch_rounds_half_away_from_zero_and_dates_parse_strictly(spark):
    df = spark.createDataFrame([(2.5, "2024-03-14"), (2.4, "2024-3-14"), (None, "2023-02-30"), (-0.5, "x")],
                               "e double, d string")
    rows = df.select(epoch_to_timestamp("e").alias("t"), parse_iso_date("d").alias("p")).collect()
    assert rows[0].t == dt.datetime(1970, 1, 1, 0, 0, 3) and rows[0].p == dt.date(2024, 3, 14)
    assert rows[1].t == dt.datetime(1970, 1, 1, 0, 0, 2) and rows[1].p is None
    assert rows[2].t is None and rows[2].p is None
    assert rows[3].t == dt.datetime(1969, 12, 31, 23, 59, 59)


def test_keep_first_takes_smallest_coordinates_nulls_last(spark):
    df = spark.createDataFrame([("a", 2.0, 1.0), ("a", 1.0, 5.0), ("a", 1.0, None), ("b", None, 1.0),
                                ("b", None, 0.5), (None, 3.0, 3.0), (None, 4.0, 0.0)],
                               "k string, lat double, lon double")
    out = {r.k: (r.lat, r.lon) for r in keep_first(df, ["k"], ["lat", "lon"]).collect()}
    assert out == {"a": (1.0, 5.0), "b": (None, 0.5), None: (3.0, 3.0)}


def test_duplicate_rows_keys_with_nulls(spark):
    df = spark.createDataFrame([("a",), ("a",), ("b",), (None,), (None,)], "k string")
    assert sorted(r.k for r in duplicate_rows(df, ["k"]).collect()) == ["a", "a"]


def test_not_null_and_not_blank_counts(spark):
    # A tab-only value and an empty string are blanks; null counts as failed only for NOT_NULL.
    df = spark.createDataFrame([("x",), ("",), (" ",), ("\t",), (None,)], "v string")
    rows = {r.rule_id: r for r in run_suite(df, [not_null("B", "v"), not_blank("B", "v")], "2024-03-15").collect()}
    assert (rows["NOT_NULL"].success_count, rows["NOT_NULL"].failed_count, rows["NOT_NULL"].null_count) == (4, 1, 0)
    assert (rows["NOT_BLANK"].success_count, rows["NOT_BLANK"].failed_count, rows["NOT_BLANK"].null_count) == (1, 3, 1)


def test_membership_keeps_three_valued_logic(spark):
    df = spark.createDataFrame([(1,), (2,), (None,)], "v bigint")
    ref = spark.createDataFrame([(1,), (None,)], "r bigint")
    flags = [r.f for r in mark_membership(df, "v", ref, "r", "f").orderBy("v").collect()]
    assert flags == [None, True, False]
    texts = spark.createDataFrame([("1",), ("x",)], "r string").where("r != 'x'")
    assert [r.f for r in mark_membership(df, "v", texts, "r", "f").orderBy("v").collect()] == [None, True, False]
    out = run_suite(df, [member_of("B", "IN_REF", "v", ref, "r")], "2024-03-15").first()
    assert (out.success_count, out.failed_count, out.null_count) == (1, 1, 1)


@pytest.mark.parametrize("days_old,passed", [(1, True), (2, False), (None, False)])
def test_freshness_boundary_and_empty_table(spark, days_old, passed):
    rows = [] if days_old is None else [((dt.date(2024, 3, 15) - dt.timedelta(days=days_old)).isoformat(),)]
    df = spark.createDataFrame(rows, "dt string")
    assert run_suite(df, [fresh("dt", "dt", 1)], "2024-03-15").first().passed is passed


@pytest.mark.parametrize("values,passed", [(["M", "F", "M", "x"], True), (["M", "F", "x", None], False), ([], True)])
def test_share_rule_with_tolerance(spark, values, passed):
    df = spark.createDataFrame([(v,) for v in values], "g string")
    assert run_suite(df, [share_in("A", "SHARE", "g", ["M", "F"], 25.0)], "2024-03-15").first().passed is passed


def test_one_count_reports_a_suite_for_every_run_date(spark):
    df = spark.createDataFrame([("a", "2024-03-12", "M"), ("a", "2024-03-13", None), (None, "no date", "X")],
                               "id string, dt string, g string")
    checks = [not_null("B", "id"), no_duplicates("B", "id"), fresh("id", "dt", 1), share_in("A", "S", "g", ["M"], 25.0),
              custom_statement("B", "T", "id", "select * from data where g = 'X'", "correctness")]
    dates = ["2024-03-13", "2024-03-14", "2024-03-15"]
    found = run_suite_on_dates(df, checks, dates)
    for date in dates:
        rows = found.where(F.col("as_of") == date).drop("as_of").collect()
        assert sorted(map(str, rows)) == sorted(map(str, run_suite(df, checks, date).collect()))
    assert [r.passed for r in found.where("dimension = 'timeliness'").orderBy("as_of").collect()] == [True, True, False]


def test_unknown_column_path_raises(spark):
    df = spark.createDataFrame([(1,)], "a bigint")
    with pytest.raises(Exception):
        run_suite(df, [not_null("B", "originating.event_ids")], "2024-03-15")


def test_check_scores(spark):
    summary = spark.createDataFrame(
        [("completeness", 3, 1, None, True), ("completeness", 0, 0, None, True), ("duplication", None, None, 2, False)],
        "dimension string, success_count bigint, failed_count bigint, violation_count bigint, passed boolean")
    scores = [(r.tag_dimension, r.score) for r in check_scores(summary).collect()]
    assert scores == [("completeness", 75.0), ("completeness", None), ("uniqueness", 0.0)]


def test_unique_column_groups_and_statement_arguments(spark):
    df = spark.createDataFrame([("a", 1), ("a", 2), ("a", 2), ("b", None), ("b", None)], "k string, v int")
    checks = [no_duplicates("PAIRS", "k", columns=["k", "v"]),
              custom_statement("BIG", "OVER", "v", "SELECT * FROM data WHERE v > $most -- too large\n;", "accuracy", most=1),
              custom_statement("NONE", "OVER", "v", "SELECT * FROM data WHERE v > $most;", "accuracy", most=5),
              custom_expr("TEXT", "LETTER", "k", "$column rlike '^[a-b]$'", "conformance")]
    found = {r.binding_id: (r.violation_count, r.passed) for r in run_suite(df, checks, "2024-03-15").collect()}
    assert found == {"PAIRS": (2, False), "BIG": (2, False), "NONE": (0, True), "TEXT": (None, True)}
    assert not spark.catalog.tableExists("data")


def square(x0, y0, x1, y1):
    x0, y0, x1, y1 = map(float, (x0, y0, x1, y1))
    return [{"lon": x0, "lat": y0}, {"lon": x1, "lat": y0}, {"lon": x1, "lat": y1}, {"lon": x0, "lat": y1},
            {"lon": x0, "lat": y0}]


def test_point_in_polygon_edges_vertices_and_holes(spark):
    rings = [square(0, 0, 10, 10), square(4, 4, 6, 6)]
    points = [(1.0, 1.0, True), (10.0, 5.0, False), (0.0, 0.0, False), (5.0, 5.0, False), (4.0, 5.0, False),
              (3.9, 5.0, True), (11.0, 5.0, False), (None, 5.0, False)]
    df = spark.createDataFrame([(x, y, rings) for x, y, _ in points],
                               "x double, y double, rings array<array<struct<lon:double,lat:double>>>")
    got = [r.inside for r in df.select(polygon_strictly_contains("rings", "x", "y").alias("inside")).collect()]
    assert got == [p[2] for p in points]


def test_a_country_among_districts_costs_few_cells(spark):
    ring = "array<array<struct<lon:double,lat:double>>>"
    squares = [(-40.0, -30.0, 45.0, 38.0), (0.0, 0.0, 0.0, 0.0), (-1.0, -1.0, 1.0, 1.0)]
    squares += [(x / 50, y / 50, x / 50 + 0.02, y / 50 + 0.02) for x in range(-5, 5) for y in range(-5, 5)]
    areas = spark.createDataFrame([(i, [square(*s)]) for i, s in enumerate(squares)] + [(900, None), (901, [[]])],
                                  f"area int, zip_code_geom {ring}")
    assert polygon_cells(areas).count() <= 4 * len(squares)
    draw = random.Random(3)
    points = [(draw.uniform(-0.2, 0.2), draw.uniform(-0.2, 0.2)) for _ in range(200)]
    points += [(0.01, 0.01), (-0.1, 0.03), (44.9, 37.9), (45.0, 0.0), (170.0, 80.0)]
    found = points_in_polygons(spark.createDataFrame(points + [(None, 1.0)], "longitude double, latitude double"), areas)
    expected = [(x, y, i) for x, y in points for i, (x0, y0, x1, y1) in enumerate(squares) if x0 < x < x1 and y0 < y < y1]
    assert sorted((r.longitude, r.latitude, r.area) for r in found.collect()) == sorted(expected)
    assert points_in_polygons(found.select("longitude", "latitude"), areas.limit(0)).count() == 0


def test_conversion_modes(spark):
    run = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    dest = os.path.join(run, "out")
    rows = spark.createDataFrame([(1, "2024-03-01"), (2, "2024-03-01"), (3, "2024-03-02")], "v bigint, dt string")
    with pytest.raises(ValueError):
        writer_options("PARQUET", "BZIP2")
    convert_format(rows.where("dt = '2024-03-01'").limit(1), dest)
    with pytest.raises(FileExistsError):
        convert_format(rows, dest, if_exists="FAIL")
    assert sorted(r.dt for r in existing_partitions(spark, dest).collect()) == ["2024-03-01"]
    convert_format(rows, dest, if_exists="SKIP")
    counts = {r.dt: r["count"] for r in spark.read.schema("v bigint, dt string").parquet(dest).groupBy("dt").count().collect()}
    assert counts == {"2024-03-01": 1, "2024-03-02": 1}
    convert_format(rows, dest, if_exists="OVERWRITE")
    counts = {r.dt: r["count"] for r in spark.read.schema("v bigint, dt string").parquet(dest).groupBy("dt").count().collect()}
    assert counts == {"2024-03-01": 2, "2024-03-02": 1}
    avro = os.path.join(run, "avro")
    convert_format(rows, avro, "AVRO", "BZIP2")
    assert spark.read.format("org.apache.spark.sql.avro.AvroFileFormat").load(avro).count() == 3


def test_verify_only_tokens_confirm_but_do_not_reveal(spark):
    from dataloom.functions.crypto import decrypt_text, verifies
    from dataloom.operators.protect import tokenize
    # Made-up values and key for the test.
    df = spark.createDataFrame([("123-45-6789",), (None,)], "ssn string").withColumn(
        "keyset", F.unhex(F.sha2(F.lit("test key"), 256)))
    tok = tokenize(df, {"ssn": "ssn"}, reversible=False)["ssn"]
    out = df.select(tok.alias("t"), "keyset", "ssn").select(
        "t", verifies(F.col("t"), F.lit("123-45-6789"), F.col("keyset"), "ssn").alias("ok"),
        verifies(F.col("t"), F.lit("999-99-9999"), F.col("keyset"), "ssn").alias("wrong")).collect()
    assert out[0].ok is True and out[0].wrong is False
    assert out[1].t is None
    with pytest.raises(Exception):
        df.select(tok.alias("t"), "keyset").select(decrypt_text(F.col("t"), F.col("keyset"), "ssn")) \
            .where(F.col("t").isNotNull()).collect()


def test_scan_partitioned_keeps_dates_as_text(spark):
    from dataloom.sources.feeds import scan_partitioned
    folder = os.path.join(tempfile.mkdtemp(prefix="run-", dir="/tmp"), "t")
    spark.createDataFrame([(1, "2024-03-14")], "v bigint, dt string").write.partitionBy("dt").parquet(folder)
    df = scan_partitioned(spark, folder, "v bigint, dt string")
    assert dict(df.dtypes)["dt"] == "string" and df.first().dt == "2024-03-14"
