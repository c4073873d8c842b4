"""Sources over real files, and property tests of the quality and dedupe operators."""

from __future__ import annotations

import os
import tempfile
from collections import Counter

import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from dataloom import schemas
from dataloom.operators.dedupe import keep_first
from dataloom.operators.quality import matches, not_blank, not_null, run_suite
from dataloom.plans import loads
from dataloom.sources.delimited import read_delimited_files
from dataloom.sources.feeds import read_table
from dataloom.sources.inventory import file_inventory, landing_inventory
from dataloom.sources.lookups import load_lookup_files, read_evolving
from dataloom.sources.tables import Warehouse

from .conftest import SMALL


def _write_landing_files(spark, root: str) -> None:
    """Write the landing lines back out as the pipe-delimited files they came from."""
    for r in read_table(spark, SMALL, "customer_files").orderBy("path", "line_no").collect():
        path = os.path.join(root, r.path)
        os.makedirs(os.path.dirname(path), exist_ok=True)
        with open(path, "a", encoding="utf-8", newline="") as f:
            f.write(r.line + "\n")


def test_delimited_files_read_by_spark_match_line_parsing(spark):
    root = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    _write_landing_files(spark, root)
    schema = schemas.struct_of(spark, schemas.CUSTOMER_FEED)
    files = read_delimited_files(spark, os.path.join(root, "customers_data"), schema)
    parsed = loads.run_read_pipe_delimited(spark, SMALL)
    # Well-formed lines of files with the plain 17-column header read the same either way (the CSV
    # source maps fields by position, so files that add a column are left to the line parser).
    plain = read_table(spark, SMALL, "customer_files").where(
        (F.col("line_no") == 1) & ~F.col("line").contains("loyalty_tier")).select(F.col("path").alias("source_path"))
    fit = parsed.where(~F.col("malformed")).join(plain, "source_path", "left_semi").select(*schema.fieldNames())
    got = Counter(tuple(r) for r in files.where(F.col("_corrupt_record").isNull()).select(*schema.fieldNames())
                  .collect())
    want = Counter(tuple(r) for r in fit.collect())
    assert want and not (want - got)


def test_file_inventory_matches_line_inventory(spark):
    root = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    _write_landing_files(spark, root)
    listed = spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(root).select("path", "length")
    by_files = {(r.entity, r.dt): (r.format, r.files, r.bytes) for r in file_inventory(listed).collect()}
    by_lines = {(r.entity, r.dt): (r.format, r.files, r.bytes)
                for r in landing_inventory(read_table(spark, SMALL, "customer_files")).collect()}
    assert by_files == by_lines


def test_lookup_files_detect_types_and_reject_changes(spark):
    # Lookup files made up for the test.
    wh = Warehouse.for_run(spark, "lookups")

    def load(**files):
        paths = {}
        for name, text in files.items():
            folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")
            paths[name] = os.path.join(folder, "part.csv")
            with open(paths[name], "w", encoding="utf-8") as out:
                out.write(text)
        return {(r.lookup, r.column_name): (r.column_type, r.rows, r.non_null_count)
                for r in load_lookup_files(wh, paths).collect()}

    assert load(codes='code,label,rate\n1,"a ""b"", c",1.5\n2,,2\n') == {
        ("codes", "code"): ("bigint", 2, 2), ("codes", "label"): ("string", 2, 1), ("codes", "rate"): ("double", 2, 2)}
    assert load(codes="code,label,rate,since\n9999999999,007,3,2024-03-01\n") == {
        ("codes", "code"): ("bigint", 3, 3), ("codes", "label"): ("string", 3, 2), ("codes", "rate"): ("double", 3, 3),
        ("codes", "since"): ("date", 3, 1)}
    assert load(codes="code,rate\n,4\n")["codes", "code"] == ("bigint", 4, 3)
    stored = read_evolving(spark, wh.path("codes"))
    assert {r.label for r in stored.collect()} == {'a "b", c', None, "007"}
    with pytest.raises(TypeError, match="code changes type"):
        load(others="x\n1\n", codes="code\nabc\n")
    assert read_evolving(spark, wh.path("codes")).count() == 4 and not wh.exists("others")


texts = st.one_of(st.none(), st.text(alphabet=" \t\r\n@ab-0123456789", max_size=12))


@settings(max_examples=15, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(texts, max_size=30))
def test_row_rules_classify_every_row_once(spark, values):
    df = spark.createDataFrame([(v,) for v in values], "v string")
    checks = [not_null("B", "v"), not_blank("B", "v"), matches("B", "SHAPE", "v", r"^[^@]+@[^@]+\z")]
    for r in run_suite(df, checks, "2024-03-15").collect():
        assert r.success_count + r.failed_count + r.null_count == r.rows_checked == len(values)
        assert r.passed == (r.failed_count == 0)


coords = st.one_of(st.none(), st.sampled_from([0.0, 1.5, -2.25, 10.0]))


@settings(max_examples=15, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(st.tuples(st.sampled_from(["a", "b", None]), coords, coords), max_size=25))
def test_dedupe_is_idempotent_and_keeps_one_row_per_group(spark, rows):
    df = spark.createDataFrame(rows, "k string, lat double, lon double")
    once = keep_first(df, ["k"], ["lat", "lon"])
    twice = keep_first(once, ["k"], ["lat", "lon"])
    assert Counter(map(tuple, once.collect())) == Counter(map(tuple, twice.collect()))
    assert once.count() == len({r[0] for r in rows})
