"""Laws and brute-force checks of products whose results SQL cannot state exactly."""

from __future__ import annotations

import base64
import datetime as dt
from collections import Counter

import pytest
from pyspark.sql import functions as F

from dataloom import schemas
from dataloom.functions.crypto import decrypt_text
from dataloom.operators.quality import check_scores, run_suite
from dataloom.plans import checks, governance, jobs, loads, products, suites
from dataloom.plans.calendar import business_days
from dataloom.sources.feeds import read_table
from dataloom.sources.incremental import copy_new_partitions, loaded_units
from dataloom.sources.load_sql import apply_sql
from dataloom.sources.lookups import append_evolving, read_evolving
from dataloom.sources.tables import Warehouse

from .conftest import ODD, SMALL, assert_same_rows, duck, duck_rows, norm, spark_rows
from .test_operators import brute_geohash

TOKEN_FIELDS = ["client_id", "ssn", "first_name", "last_name", "dob", "gender", "street", "city", "state",
                "zip_code", "geohash", "phonenum", "email"]


@pytest.fixture(scope="module")
def tokenized(spark):
    wh = Warehouse.for_run(spark, "tokenized-test")
    tokens = products.build_tokenized_customers(wh, read_table(spark, SMALL, "raw_customers"), "2024-03-14")
    keys = wh.read("customer_keysets", schemas.CUSTOMER_KEYSETS)
    return wh, tokens, keys


def test_keys_are_stored_distinct_and_32_bytes(tokenized):
    _, _, keys = tokenized
    rows = keys.collect()
    assert rows and all(len(r.keyset) == 32 for r in rows)
    assert len({bytes(r.keyset) for r in rows}) == len(rows) == len({r.key_id for r in rows})
    assert Counter(bytes(r.keyset) for r in keys.collect()) == Counter(bytes(r.keyset) for r in rows)


def test_tokens_decrypt_to_keyset_values(spark, tokenized):
    _, tokens, keys = tokenized
    plain = products.detokenized_customer_data(tokens, keys)
    expected = keys.withColumnsRenamed({"zip": "zip_code"}).select(
        "key_id", "client_id", "ssn", "first_name", "last_name", F.date_format("dob", "yyyy-MM-dd").alias("dob"),
        "gender", "street", "city", "state", F.col("zip_code").cast("string").alias("zip_code"), "longitude",
        "latitude", "phonenum", "email")
    geo = {r.key_id: brute_geohash(r.longitude, r.latitude, 12) if r.longitude is not None
           and r.latitude is not None else None for r in expected.collect()}
    want = {r.key_id: tuple(r[c] for c in TOKEN_FIELDS if c != "geohash") + (geo[r.key_id],)
            for r in expected.collect()}
    got = {r.key_id: tuple(r[c] for c in TOKEN_FIELDS if c != "geohash") + (r.geohash,) for r in plain.collect()}
    assert got == want


def test_tokens_are_base64_without_breaks_and_randomized(tokenized):
    _, tokens, _ = tokenized
    rows = tokens.collect()
    for r in rows:
        for value in (r.client_id, r.street if hasattr(r, "street") else None, r.address_with_history[0].street):
            if value is not None:
                assert "\n" not in value and "\r" not in value
                assert len(base64.b64decode(value)) >= 12 + 16
    # Equal plain values (the status field is constant, gender repeats) still give different ciphertexts.
    genders = [r.gender for r in rows if r.gender is not None]
    assert len(set(genders)) == len(genders)


def test_wrong_key_fails(spark, tokenized):
    _, tokens, _ = tokenized
    wrong = tokens.select(decrypt_text(F.col("ssn"), F.unhex(F.sha2(F.lit("made-up key for the test"), 256)),
                                       "ssn").alias("v"))
    with pytest.raises(Exception):
        wrong.where(F.col("v").isNotNull()).collect()


def test_missing_key_raises(spark, tokenized):
    _, tokens, keys = tokenized
    with pytest.raises(Exception):
        products.detokenized_customer_data(tokens, keys.limit(0)).collect()


def test_card_tokens_decrypt_to_card_numbers(spark):
    wh = Warehouse.for_run(spark, "card-tokens-test")
    products.store_card_keys(wh, products.cc_customer_data(read_table(spark, SMALL, "raw_cards"), "2024-03-14"))
    keys = wh.read("card_keys", schemas.CARD_KEYS)
    tokens = products.tokenized_card_data(keys)
    back = tokens.join(keys.select("key_id", "keyset", F.col("cc_number").alias("plain")), "key_id").select(
        decrypt_text(F.col("cc_number"), F.col("keyset"), "cc_number").alias("v"), "plain")
    rows = back.collect()
    assert rows and all(r.v == (None if r.plain is None else str(r.plain)) for r in rows)


def rings_contain(rings, x, y) -> bool:
    """Plain-Python even-odd test with boundaries outside, for comparison."""
    def on_edge(ring):
        for a, b in zip(ring, ring[1:] + ring[:1]):
            x1, y1, x2, y2 = a["lon"], a["lat"], b["lon"], b["lat"]
            cross = (x2 - x1) * (y - y1) - (y2 - y1) * (x - x1)
            if cross == 0 and min(x1, x2) <= x <= max(x1, x2) and min(y1, y2) <= y <= max(y1, y2):
                return True
        return False

    def odd(ring):
        inside = False
        for a, b in zip(ring, ring[1:] + ring[:1]):
            x1, y1, x2, y2 = a["lon"], a["lat"], b["lon"], b["lat"]
            if (y1 > y) != (y2 > y) and x < (x2 - x1) * (y - y1) / (y2 - y1) + x1:
                inside = not inside
        return inside

    rings = [[p.asDict() for p in r] for r in rings]
    if not odd(rings[0]) or on_edge(rings[0]):
        return False
    return not any(odd(h) or on_edge(h) for h in rings[1:])


@pytest.mark.parametrize("root", [SMALL, ODD], ids=["small", "odd"])
def test_merchants_in_zip_areas_equals_all_pairs(spark, root):
    merchants = read_table(spark, root, "raw_merchants").collect()
    areas = read_table(spark, root, "zip_areas").collect()
    expected = Counter()
    for m in merchants:
        if m.longitude is None or m.latitude is None:
            continue
        for a in areas:
            if a.zip_code_geom and rings_contain(a.zip_code_geom, m.longitude, m.latitude):
                expected[(m.merchant_id, m.dt, a.zip_code, a.city, a.state_name)] += 1
    assert_same_rows(spark_rows(products.run_merchants_in_zip_areas(spark, root)), expected)


@pytest.mark.parametrize("root", [SMALL, ODD], ids=["small", "odd"])
def test_geocoded_merchants_take_missing_fields_from_their_area(spark, root):
    areas = [a for a in read_table(spark, root, "zip_areas").collect() if a.zip_code_geom]
    # Many merchants lack one of the three fields here, so that each is seen to be filled.
    merchants = read_table(spark, root, "raw_merchants").withColumns({
        c: F.when(F.pmod(F.xxhash64("merchant_id"), F.lit(4)) != i, F.col(c)) for i, c in enumerate(["city", "state", "zip"])})
    codes = read_table(spark, root, "mcc_codes")
    expected = Counter()
    for m in products.core_merchants(merchants, codes).collect():
        for a in areas:
            if m.longitude is not None and m.latitude is not None and rings_contain(a.zip_code_geom, m.longitude, m.latitude):
                found = m.asDict()
                for field, value in {"city": a.city, "state": a.state_name, "zip": a.zip_code}.items():
                    found[field] = value if found[field] is None else found[field]
                expected[tuple(norm(v) for v in found.values())] += 1
    assert expected
    assert_same_rows(spark_rows(products.geocoded_merchants(merchants, codes, read_table(spark, root, "zip_areas"))), expected)


def test_geohash_customers_matches_bisection(spark):
    for r in products.run_geohash_customers(spark, ODD).collect():
        assert r.geohash is None or len(r.geohash) == 12
    rows = read_table(spark, ODD, "raw_customers").collect()
    got = Counter((r.client_id, r.dt, r.geohash) for r in products.run_geohash_customers(spark, ODD).collect())
    want = Counter((r.client_id, r.dt, None if r.longitude is None or r.latitude is None
                    or not (-180 <= r.longitude <= 180 and -90 <= r.latitude <= 90)
                    else brute_geohash(r.longitude, r.latitude, 12)) for r in rows)
    assert got == want


def test_quality_trend_equals_suite_rerun_per_day(spark):
    trend = {(r.entity, r.run_date, r.dimension): r.score for r in governance.run_quality_trend(spark, SMALL).collect()}
    feeds = {"customers_data": ("raw_customers", suites.customer_raw_checks()),
             "merchants_data": ("raw_merchants", suites.merchant_checks(read_table(spark, SMALL, "mcc_codes"), "dt")),
             "auth_data": ("raw_auths", suites.auth_checks("dt"))}
    for entity, (table, rules) in feeds.items():
        df = read_table(spark, SMALL, table)
        for run_date in ("2024-03-02", "2024-03-09", "2024-03-15"):
            seen = df.where(F.expr(f"try_to_date(dt, 'yyyy-MM-dd') < DATE'{run_date}'"))
            scored = check_scores(run_suite(seen, rules, run_date)).collect()
            dims = {}
            for r in scored:
                dims.setdefault(r.tag_dimension, []).append(r.score)
            means = {d: (sum(v for v in s if v is not None) / len([v for v in s if v is not None])
                         if any(v is not None for v in s) else None) for d, s in dims.items()}
            day = dt.date.fromisoformat(run_date)
            for d, score in means.items():
                assert trend[(entity, day, d)] == pytest.approx(score, nan_ok=True), (entity, run_date, d)


@pytest.mark.parametrize("root", [SMALL, ODD], ids=["small", "odd"])
def test_trend_from_stored_days_equals_trend_from_all_rows(spark, root):
    wh = Warehouse.for_run(spark, "trend")
    trend = governance.run_quality_trend_daily(spark, root, warehouse=wh)
    assert_same_rows(spark_rows(trend), spark_rows(governance.run_quality_trend(spark, root)))
    stored = {(r.entity, r.run_date, r.dimension): (r.score, r.change) for r in trend.collect()}
    for (entity, day, dimension), (score, change) in stored.items():
        before = stored.get((entity, day - dt.timedelta(days=1), dimension), (None, None))[0]
        assert change == (None if before is None or score is None else pytest.approx(score - before))
    feed, suite = read_table(spark, root, "raw_customers"), suites.customer_raw_checks()
    late = feed.where("dt = '2024-03-01'").withColumn("dt", F.lit("2024-03-20"))
    again = Warehouse(spark, wh.root)
    assert governance.summarize_new_days(again, "customers_data", feed.where("dt < '2024-03-15'").union(late), suite) == ["2024-03-20"]


def test_scorecard_from_recorded_results(spark):
    card = {r.entity: r for r in governance.run_quality_scorecard(spark, SMALL).collect()}
    assert set(card) == {"customers_data", "customer_data", "tokenized_customer_data", "merchants_data",
                         "core_merchants", "auth_data", "auth_table", "credit_card_transaction_data"}
    raw = suites.run_customer_raw_suite(spark, SMALL)
    dims = {}
    for r in check_scores(raw).collect():
        if r.score is not None:
            dims.setdefault(r.tag_dimension, []).append(r.score)
    means = {d: sum(v) / len(v) for d, v in dims.items()}
    assert card["customers_data"].quality_score == pytest.approx(sum(means.values()) / len(means))
    assert card["customers_data"].uniqueness_score == pytest.approx(means["uniqueness"])


@pytest.mark.parametrize("root", [SMALL, ODD], ids=["small", "odd"])
def test_approximate_profiles_within_tolerance(spark, root):
    con = duck(root)
    for r in checks.run_approx_unique_check(spark, root).collect():
        exact = con.execute(f"SELECT count(DISTINCT {r.column_id}), count({r.column_id}) FROM {r.entity}").fetchone()
        assert r.rows_checked == exact[1]
        assert abs(r.distinct_estimate - exact[0]) <= 0.02 * exact[0]
    for r in checks.run_column_profile_approx(spark, root).collect():
        exact = con.execute(f'SELECT count(DISTINCT "{r.column_id}"), count(*) - count("{r.column_id}"), count(*) '
                            f"FROM {r.entity}").fetchone()
        assert (r.rows, r.null_count) == (exact[2], exact[1])
        if exact[0] <= 1000:
            assert r.distinct_estimate == exact[0], r.column_id
        else:
            assert abs(r.distinct_estimate - exact[0]) <= 0.03 * exact[0]


def test_refine_feeds_rerun_and_resume_copy_each_partition_once(spark):
    wh = Warehouse.for_run(spark, "refine-test")
    feed = read_table(spark, SMALL, "raw_auths")
    ddl = loads.refined_ddl("raw_auths")
    # A stop after writing two days but before logging them: the rerun rewrites those days once.
    from dataloom.operators.shape import add_ingest_date
    wh.write(add_ingest_date(feed.where("dt IN ('2024-03-01', '2024-03-02')")), "auth_data", ddl,
             partition_by=("ingest_date", "dt"))
    first = copy_new_partitions(feed, wh, "auth_data", ddl)
    second = copy_new_partitions(feed, wh, "auth_data", ddl)
    assert first and not second
    assert sorted(r.unit for r in loaded_units(wh, "auth_data").collect()) == sorted(first)
    assert wh.read("auth_data", ddl).count() == feed.count()
    assert Counter(map(tuple, wh.read("auth_data", ddl).drop("ingest_date").select(*feed.columns).collect())) \
        == Counter(map(tuple, feed.collect()))


def test_customer_file_load_rerun_and_quarantine(spark):
    wh = Warehouse.for_run(spark, "file-load-test")
    lines = read_table(spark, SMALL, "customer_files")
    loaded = loads.load_customer_files(wh, lines)
    assert loaded and loads.load_customer_files(wh, lines) == []
    con = duck(SMALL)
    from dataloom.plans.expected import expected_sql
    assert_same_rows(spark_rows(wh.read("customers_refined", loads.refined_ddl("raw_customers"))
                                .select(*schemas.CUSTOMER_COLUMNS, "dt", "ingest_date")),
                     duck_rows(con, expected_sql("customer_file_load")))
    bad = wh.read("customers_quarantine", "path string, line_no bigint, line string, reason string, dt string")
    flagged = loads.run_read_pipe_delimited(spark, SMALL).where("malformed").count()
    assert bad.count() == flagged


def test_lookup_appends_evolve_and_reject_type_changes(spark, tmp_path):
    path = str(tmp_path / "codes")
    append_evolving(spark.createDataFrame([(1, "a")], "code bigint, label string"), path)
    append_evolving(spark.createDataFrame([(2, "b", "x")], "code bigint, label string, extra string"), path)
    with pytest.raises(TypeError):
        append_evolving(spark.createDataFrame([("3", "c")], "code string, label string"), path)
    rows = sorted(read_evolving(spark, path).collect(), key=lambda r: r.code)
    assert [(r.code, r.label, r.extra) for r in rows] == [(1, "a", None), (2, "b", "x")]


def test_load_sql_parse_error_raises(spark):
    df = spark.createDataFrame([(1,)], "a bigint")
    with pytest.raises(Exception):
        apply_sql(df, "SELEC * FROM __table__")
    assert apply_sql(df, "SELECT a + 1 AS b FROM __table__").first().b == 2


def test_checked_load_continue_builds_and_abort_writes_nothing(spark):
    aborted = jobs.run_checked_customer_load(spark, SMALL, "abort")
    assert aborted.count() == 0
    assert jobs.run_checked_customer_load(spark, SMALL, "continue").count() == \
        products.customer_data(read_table(spark, SMALL, "raw_customers")).count()


def test_card_retention_drops_old_partitions(spark):
    kept = loads.run_card_retention(spark, ODD)
    assert kept.where(F.col("ingest_date") <= dt.date(2023, 3, 15)).count() == 0
    raw = read_table(spark, ODD, "raw_cards").where("dt > '2023-03-15'").count()
    assert kept.count() == raw


def test_business_days():
    assert business_days("2024-03-01", "2024-03-03") == ["2024-03-01", "2024-03-02", "2024-03-03"]


def test_catalog_search_is_a_filter(spark):
    listed = spark.createDataFrame([(d, e) for d, es in governance.PRODUCT_DOMAINS.items() for e in es],
                                   "domain string, entity string")
    card = spark.createDataFrame([("auth_table", 80.0)], "entity string, quality_score double")
    catalog = governance.product_catalog(listed, card, "2024-03-15")
    found = governance.search_catalog(catalog, "domain = 'customer' AND array_contains(related_data_products, "
                                               "'cc_customer_data')").collect()
    assert sorted(r.entity for r in found) == ["customer_data", "tokenized_customer_data"]
    assert {r.entity: r.quality_score for r in catalog.collect()}["auth_table"] == 80.0


def test_product_tables_hold_the_products_of_a_day(spark):
    wh = Warehouse.for_run(spark, "product-tables-test")
    counts = {r.table_name: r.rows for r in loads.run_ensure_product_tables(spark, SMALL, warehouse=wh).collect()}
    cards = products.run_cc_customer_data(spark, SMALL).count()
    assert set(counts) == set(schemas.PRODUCT_TABLES) and all(counts.values())
    assert counts["cc_customer_data"] == counts["card_keys"] == cards
    assert counts["auth_table"] == products.run_auth_table(spark, SMALL).count()
    assert counts["customer_keysets"] == counts["tokenized_customer_data"]
    keys = spark_rows(wh.read("card_keys", schemas.CARD_KEYS))
    assert {r.table_name: r.rows for r in loads.run_ensure_product_tables(spark, SMALL, warehouse=wh).collect()} == counts
    assert spark_rows(wh.read("card_keys", schemas.CARD_KEYS)) == keys
