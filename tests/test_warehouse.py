"""A warehouse that lasts from one run to the next."""

from __future__ import annotations

import datetime

import pytest

from dataloom.plans.warehouse import CARD_DAYS, TABLES, warehouse_day
from dataloom.sources.tables import Warehouse

from .conftest import SMALL

DDL = "id long, ingest_date date"


@pytest.fixture
def days(spark):
    return spark.sql("SELECT id, date_add(DATE '2024-03-01', CAST(id % 10 AS INT)) AS ingest_date FROM range(1000) "
                     "UNION ALL SELECT 1, NULL")


def test_expiry_lasts_and_expired_days_never_return(spark, days):
    first = Warehouse.for_run(spark, "expiry")
    first.write(days, "t", DDL)
    later = Warehouse(spark, first.root)
    gone = later.expire("t", DDL, 3, "2024-03-08")
    assert sorted(map(str, gone)) == [f"2024-03-0{d}" for d in range(1, 6)] + ["None"]
    assert len(later.expired_folders("t", DDL)) == 6
    kept = [datetime.date(2024, 3, d) for d in range(6, 11)]
    for warehouse in (later, Warehouse(spark, first.root)):
        assert sorted(r["ingest_date"] for r in warehouse.partition_counts("t", DDL).collect()) == kept
    again = Warehouse(spark, first.root)
    again.write(days, "t", DDL)
    assert again.expire("t", DDL, 3, "2024-03-02") == []
    assert again.read("t", DDL).count() == 500


def test_expiry_deletes_the_folders_of_a_new_table(spark, days):
    warehouse = Warehouse.for_run(spark, "expiry")
    warehouse.write(days, "t", DDL)
    warehouse.expire("t", DDL, 3, "2024-03-08")
    assert warehouse.expired_folders("t", DDL) == []


def test_writes_gather_each_day_into_few_files(spark, days):
    warehouse = Warehouse.for_run(spark, "files")
    warehouse.write(days.repartition(40), "t", DDL)
    assert len(warehouse.read("t", DDL).inputFiles()) <= 12


def test_a_large_day_is_written_by_several_tasks(spark, monkeypatch):
    key = "spark.sql.adaptive.advisoryPartitionSizeInBytes"
    before = spark.conf.get(key, None)
    monkeypatch.setattr("dataloom.sources.tables.WRITE_TASK_BYTES", 20_000)
    warehouse = Warehouse.for_run(spark, "large-day")
    day = spark.range(0, 40_000, numPartitions=8).selectExpr("id", "date'2024-03-01' as ingest_date")
    warehouse.write(day, "t", "id bigint, ingest_date date")
    written = warehouse.read("t", "id bigint, ingest_date date")
    assert written.where("id is not null").selectExpr("input_file_name() as f").distinct().count() > 3
    assert written.count() == 40_000
    assert spark.conf.get(key, None) == before


def test_a_stopped_day_is_finished_by_the_next_run(spark):
    place = Warehouse.for_run(spark, "stopped").root
    with pytest.raises(RuntimeError, match="stopped"):
        broken = Warehouse(spark, place)
        write = broken.write

        def stop(rows, name, *rest, **options):
            if name == "core_merchants":
                raise RuntimeError("stopped")
            write(rows, name, *rest, **options)

        broken.write = stop
        warehouse_day(broken, SMALL, "2024-03-14")
    counts = []
    for _ in range(2):
        warehouse = Warehouse(spark, place)
        warehouse_day(warehouse, SMALL, "2024-03-14")
        counts.append({name: warehouse.read(name, ddl).count() for name, ddl in TABLES.items()})
    assert counts[0] == counts[1] and all(counts[0].values())
    oldest = warehouse.read("cc_customers_data", TABLES["cc_customers_data"]).agg({"ingest_date": "min"}).first()[0]
    assert oldest > datetime.date(2024, 3, 14) - datetime.timedelta(days=CARD_DAYS)
