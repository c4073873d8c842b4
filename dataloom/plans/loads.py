"""Loading jobs: landing files into refined tables, feed partitions into refined
tables, lookups into the warehouse, format conversion, table creation,
partition-replacing product writes and retention."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dataloom import schemas
from dataloom.functions.dates import parse_iso_date
from dataloom.operators.shape import add_ingest_date
from dataloom.plans import products
from dataloom.plans.calendar import WORKING_DATE
from dataloom.plans.jobs import card_analytics_day
from dataloom.sources.convert import convert_format, read_converted
from dataloom.sources.delimited import parse_landing_files, read_pipe_delimited
from dataloom.sources.feeds import FEED_ENTITIES, FEEDS, LOOKUP_TABLES, CodeTables, Feeds, read_table
from dataloom.sources.incremental import copy_new_partitions, mark_loaded, new_units
from dataloom.sources.inventory import landing_inventory
from dataloom.sources.landing import landing_files, read_landing_files
from dataloom.sources.load_sql import ADD_INGEST_DATE_SQL, apply_sql
from dataloom.sources.lookups import append_evolving, read_evolving
from dataloom.sources.tables import Warehouse

FEED_DDL = {
    "raw_customers": schemas.CUSTOMER_FEED,
    "raw_cards": schemas.CARD_FEED,
    "raw_merchants": schemas.MERCHANT_FEED,
    "raw_auths": schemas.AUTH_FEED,
}


def refined_ddl(feed: str) -> str:
    """A refined feed table: the feed's columns, its ``dt`` and the parsed ``ingest_date``."""
    return f"{FEED_DDL[feed]}, dt string, ingest_date date"


# ---------------------------------------------------------------- landing files

def customer_feed_schema(spark: SparkSession):
    return schemas.struct_of(spark, schemas.CUSTOMER_FEED)


def run_read_pipe_delimited(spark: SparkSession, root: str) -> DataFrame:
    """Every customer landing line typed against the customer schema, flagged when malformed."""
    lines = read_table(spark, root, "customer_files")
    return read_pipe_delimited(lines, customer_feed_schema(spark), optional=("loyalty_tier",))


def load_customer_files(warehouse: Warehouse, lines: DataFrame) -> list[str]:
    """Load landing dates not yet in the refined customer table; quarantine malformed lines.

    Each date is logged as loaded only after its partitions are written, and a
    rewrite replaces a date's partitions, so reruns and restarts load no line
    twice. Returns the dates loaded.
    """
    spark = warehouse.spark
    dated = lines.withColumn("dt", F.regexp_extract("path", r"dt=([^/]*)", 1))
    dates = new_units(dated, warehouse, "customers_refined", "dt")
    if not dates:
        return []
    batch = dated.where(F.col("dt").isin(dates)).drop("dt")
    refined, quarantine = parse_landing_files(batch, customer_feed_schema(spark))
    warehouse.write(refined, "customers_refined", refined_ddl("raw_customers"), partition_by=("ingest_date", "dt"))
    warehouse.write(quarantine, "customers_quarantine",
                    "path string, line_no bigint, line string, reason string, dt string", partition_by=("dt",))
    mark_loaded(warehouse, "customers_refined", dates)
    return dates


def run_customer_file_load(spark: SparkSession, root: str, warehouse: Warehouse | None = None) -> DataFrame:
    """Parse the customer landing files into the typed refined customer table."""
    wh = warehouse or Warehouse.for_run(spark, "customer_file_load")
    load_customer_files(wh, read_table(spark, root, "customer_files"))
    return wh.read("customers_refined", refined_ddl("raw_customers")) \
        .select(*schemas.CUSTOMER_COLUMNS, "dt", "ingest_date")


def run_discover_landing_entities(spark: SparkSession, root: str) -> DataFrame:
    """Inventory of the landing zone per entity and date partition."""
    return landing_inventory(read_table(spark, root, "customer_files"))


# ---------------------------------------------------------------- refined feeds

def refine_feeds(warehouse: Warehouse, spark: SparkSession, root: str, upto: str | None = None) -> dict[str, list[str]]:
    """Copy each raw feed's new ``dt`` partitions into its refined table; returns what was copied.

    With ``upto``, only partitions whose ``dt`` is a date not later than that are copied.
    """
    copied = {}
    for feed in FEEDS:
        entity, source = FEED_ENTITIES[feed], read_table(spark, root, feed)
        if upto is not None:
            source = source.where(parse_iso_date("dt") <= F.lit(upto).cast("date"))
        copied[entity] = copy_new_partitions(source, warehouse, entity, refined_ddl(feed))
    return copied


def refined_counts(warehouse: Warehouse) -> DataFrame:
    parts = []
    for feed in FEEDS:
        entity = FEED_ENTITIES[feed]
        parts.append(warehouse.read(entity, refined_ddl(feed)).groupBy("ingest_date")
                     .agg(F.count(F.lit(1)).alias("rows")).select(F.lit(entity).alias("entity"), "ingest_date", "rows"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def run_refine_feeds(spark: SparkSession, root: str, warehouse: Warehouse | None = None) -> DataFrame:
    """Refine the four feeds incrementally; rows per entity and ingest date afterwards."""
    wh = warehouse or Warehouse.for_run(spark, "refine_feeds")
    refine_feeds(wh, spark, root)
    return refined_counts(wh)


# ---------------------------------------------------------------- landing zone

def load_landing_zone(warehouse: Warehouse, landing: str) -> dict[str, list[str]]:
    """Load the landing files of all four feeds, ``<landing>/<entity>/dt=<dt>/``, into their refined tables.

    Only ``dt`` partitions that are not loaded yet are read. One counts as loaded
    after its write, so a load that failed is done again. Returns what was loaded.
    """
    spark, loaded = warehouse.spark, {}
    for feed in FEEDS:
        entity = FEED_ENTITIES[feed]
        folder = f"{landing}/{entity}"
        files = landing_files(spark, folder)
        units = new_units(files, warehouse, entity)
        loaded[entity] = units
        if units:
            paths = [r["path"] for r in files.where(F.col("dt").isin(units)).orderBy("path").collect()]
            rows = read_landing_files(spark, folder, paths, schemas.struct_of(spark, FEED_DDL[feed]))
            warehouse.write(add_ingest_date(rows), entity, refined_ddl(feed), partition_by=("ingest_date", "dt"))
            mark_loaded(warehouse, entity, units)
    return loaded


def load_report(warehouse: Warehouse) -> DataFrame:
    """Per refined table, ingest date and feed column: rows, values, and the range of text and whole numbers."""
    parts = []
    for feed in FEEDS:
        fields = schemas.struct_of(warehouse.spark, FEED_DDL[feed]).fields
        ranged = {f.name for f in fields if f.dataType.simpleString() in ("string", "bigint")}
        edge = lambda of, name: (of(name) if name in ranged else F.lit(None)).cast("string")
        columns = F.array(*[F.struct(F.lit(f.name).alias("column_name"), F.count(f.name).alias("non_null_rows"),
                                     edge(F.min, f.name).alias("min_value"), edge(F.max, f.name).alias("max_value")) for f in fields])
        days = (warehouse.read(FEED_ENTITIES[feed], refined_ddl(feed)).groupBy("ingest_date")
                .agg(F.count(F.lit(1)).alias("rows"), columns.alias("columns")))
        parts.append(days.select(F.lit(FEED_ENTITIES[feed]).alias("entity"), "ingest_date", "rows", F.inline("columns")))
    return reduce(DataFrame.unionByName, parts).select("entity", "ingest_date", "column_name", "rows", "non_null_rows",
                                                       "min_value", "max_value")


# ---------------------------------------------------------------- lookups

def load_lookups(spark: SparkSession, root: str, dest: str) -> None:
    """Append each reference table to a warehouse table of the same name."""
    for name in LOOKUP_TABLES:
        append_evolving(read_table(spark, root, name), f"{dest}/{name}")


def run_lookup_load(spark: SparkSession, root: str, warehouse: Warehouse | None = None) -> DataFrame:
    """Load the six reference tables once into an empty warehouse; rows and columns of each."""
    wh = warehouse or Warehouse.for_run(spark, "lookup_load")
    load_lookups(spark, root, wh.root)
    parts = []
    for name in LOOKUP_TABLES:
        table = read_evolving(spark, f"{wh.root}/{name}")
        parts.append(table.agg(F.lit(name).alias("lookup"), F.count(F.lit(1)).alias("rows"),
                               F.lit(len(table.columns)).cast("bigint").alias("columns")))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


# ---------------------------------------------------------------- conversion and load SQL

def run_convert_format(spark: SparkSession, root: str, fmt: str = "PARQUET", codec: str = "SNAPPY", warehouse: Warehouse | None = None) -> DataFrame:
    """Convert the authorization feed, partitioned by dt, and read it back."""
    wh = warehouse or Warehouse.for_run(spark, "convert_format")
    dest = wh.path("auth_data")
    convert_format(read_table(spark, root, "raw_auths"), dest, fmt, codec)
    return read_converted(spark, dest, f"{schemas.AUTH_FEED}, dt string", fmt).select(*schemas.AUTH_COLUMNS, "dt")


def run_apply_load_sql(spark: SparkSession, root: str, sql: str = ADD_INGEST_DATE_SQL) -> DataFrame:
    """The merchant feed through the load SQL (by default: add ingest_date)."""
    return apply_sql(read_table(spark, root, "raw_merchants"), sql)


# ---------------------------------------------------------------- product tables

def ensure_product_tables(warehouse: Warehouse) -> DataFrame:
    """Create the eight product and key tables (typed, partitioned by ingest_date) if absent.

    Returns one row per table read back from storage: name, location, number
    of columns and rows.
    """
    parts = []
    for name, ddl in schemas.PRODUCT_TABLES.items():
        path = warehouse.ensure(name, ddl)
        table = warehouse.read(name, ddl)
        parts.append(table.agg(F.lit(name).alias("table_name"), F.lit(path).alias("location"),
                               F.lit(len(table.columns)).cast("bigint").alias("columns"),
                               F.count(F.lit(1)).alias("rows")))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def write_products(warehouse: Warehouse, root: str, date: str) -> None:
    """Write one day's rows of all eight product and key tables; stored keys are kept."""
    spark = warehouse.spark
    feeds = Feeds.read(spark, root)
    warehouse.write(products.customer_data(feeds.customers, date), "customer_data", schemas.CUSTOMER_DATA)
    products.build_tokenized_customers(warehouse, feeds.customers, date)
    keys = warehouse.read("card_keys", schemas.CARD_KEYS).where(F.col("ingest_date") == F.lit(date).cast("date"))
    if keys.isEmpty():
        products.store_card_keys(warehouse, products.cc_customer_data(feeds.cards, date))
    card_analytics_day(warehouse, feeds, read_table(spark, root, "mcc_codes"), CodeTables.read(spark, root), date)


def run_ensure_product_tables(spark: SparkSession, root: str, date: str = WORKING_DATE, warehouse: Warehouse | None = None) -> DataFrame:
    """Create the typed product tables, then write the products of ``date`` into them; rows of each table."""
    wh = warehouse or Warehouse.for_run(spark, "product_tables")
    ensure_product_tables(wh)
    write_products(wh, root, date)
    return ensure_product_tables(wh)


def run_write_product_partition(spark: SparkSession, root: str, mode: str = "replace", warehouse: Warehouse | None = None) -> DataFrame:
    """Write auth_table for 2024-03-13, then 2024-03-14 twice; the table read back."""
    wh = warehouse or Warehouse.for_run(spark, "write_product_partition")
    auths, codes = read_table(spark, root, "raw_auths"), CodeTables.read(spark, root)
    for date in ("2024-03-13", WORKING_DATE, WORKING_DATE):
        wh.write(products.auth_table(auths, codes, date), "auth_table", schemas.AUTH_TABLE, mode=mode)
    return wh.read("auth_table", schemas.AUTH_TABLE)


def run_card_retention(spark: SparkSession, root: str, days: int = 365, as_of: str = WORKING_DATE, warehouse: Warehouse | None = None) -> DataFrame:
    """Refine the card feed, then drop ingest-date partitions older than ``days`` before ``as_of``."""
    wh = warehouse or Warehouse.for_run(spark, "card_retention")
    ddl = refined_ddl("raw_cards")
    wh.write(add_ingest_date(read_table(spark, root, "raw_cards")), "cards_refined", ddl)
    wh.expire("cards_refined", ddl, days, as_of)
    return wh.read("cards_refined", ddl).select(*schemas.CARD_COLUMNS, "dt", "ingest_date")
