"""What analysts ask of the lake: trends, profiles of the sources, copies without personal data."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lakeloom.jobs import STAMP, Tables
from lakeloom.operators.merge import latest_per_key
from lakeloom.operators.profile import profile
from lakeloom.operators.sharing import hide_small_groups, reference
from lakeloom.session import new_work_dir
from lakeloom.sinks.load import write_load_table

# Parameters of the shared copy; a real secret comes from the caller.
SHARING_SECRET, SMALLEST_GROUP = "orchard-4417", 5


def _plain(column: str) -> Column:
    return F.lower(F.trim(F.col(column)))


def segment_trend(batches: DataFrame) -> DataFrame:
    """Customers, active customers and credit limit per segment, as the customers view stood each evening.

    Every change of a customer leaves the old segment and enters the new one on
    its day.  These steps are added up per day and segment before anything is
    accumulated, so only a calendar's worth of rows is ever ordered by time.
    """
    dated = batches.withColumn("day", F.substring(STAMP, 1, 10).cast("date"))
    last_day = dated.agg(F.max("day")).first()[0]
    evenings = latest_per_key(dated, ["customer_id", "day"], [STAMP])
    state = F.struct(_plain("customer_segment").alias("segment"), F.coalesce("is_active", F.lit(False)).cast("int").alias("active"),
                     F.coalesce("credit_limit", F.lit(0)).cast("decimal(12,2)").alias("credit"))
    before = F.lag("state").over(Window.partitionBy("customer_id").orderBy("day"))
    changes = evenings.select("customer_id", "day", state.alias("state")).withColumn("before", before)
    steps = changes.select("day", F.explode(F.array(F.struct(F.lit(1).alias("sign"), F.col("state")),
                                                    F.struct(F.lit(-1).alias("sign"), F.col("before").alias("state")))).alias("x"))
    daily = (steps.where(F.col("x.state").isNotNull()).groupBy("day", F.col("x.state.segment").alias("segment"))
             .agg(F.sum("x.sign").alias("customers"), F.sum(F.col("x.sign") * F.col("x.state.active")).alias("active"),
                  F.sum(F.col("x.sign") * F.col("x.state.credit")).alias("credit")))
    by_day = Window.partitionBy("segment").orderBy("day")
    until = F.coalesce(F.date_sub(F.lead("day").over(by_day), 1), F.lit(last_day).cast("date"))
    running = daily.select("segment", "day", until.alias("until"), F.sum("customers").over(by_day).alias("customers"),
                           F.sum("active").over(by_day).alias("active_customers"),
                           F.sum("credit").over(by_day).cast("decimal(22,2)").alias("credit_limit"))
    return running.where(F.col("customers") > 0).select(
        F.explode(F.sequence("day", "until")).alias("day"), "segment", "customers", "active_customers", "credit_limit")


def segment_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The daily trend of customer segments over the whole raw zone."""
    return segment_trend(Tables(spark, tables_dir).customer_batches)


def source_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A profile of every column of the four operational tables."""
    t = Tables(spark, tables_dir)
    return reduce(DataFrame.unionByName, [profile(getattr(t, name), name)
                                          for name in ("accounts", "customers", "employees", "purchases")])


def shareable_lake_copy(spark: SparkSession, tables_dir: str, secret: str = SHARING_SECRET,
                        smallest_group: int = SMALLEST_GROUP) -> DataFrame:
    """Customers, accounts and purchases written without personal data; the shared customers.

    Free text (names, contacts, notes, attributes) stays behind, and a reference
    that only the secret's holder can compute replaces the customer's id.
    """
    t, lake = Tables(spark, tables_dir), new_work_dir(spark, "shared")
    groups = ["customer_segment", "account_type", "country_code"]
    customers = t.customers.select(reference(secret, F.col("customer_id")).alias("customer_ref"),
                                   *[_plain(c).alias(c) for c in groups], "is_active", "credit_limit")
    for name, key, free_text in (("accounts", "CustomerID", ()), ("purchases", "customer_id", ("attributes",))):
        rows = getattr(t, name)
        write_load_table(rows.select(reference(secret, F.col(key)).alias("customer_ref"),
                                     *[c for c in rows.columns if c not in (key, *free_text)]), lake, name)
    return write_load_table(hide_small_groups(customers, groups, smallest_group), lake, "customers")


# Reference SQL (DuckDB dialect) of the jobs above, used to test them.

SEGMENT_HISTORY_SQL = """
WITH days AS (
  SELECT unnest(generate_series(min(d), max(d), INTERVAL 1 DAY))::DATE AS day
  FROM (SELECT substr(jdbc_extract_time, 1, 10)::DATE AS d FROM customer_batches)),
evening AS (
  SELECT day, customer_id, arg_max(struct_pack(s := customer_segment, a := is_active, c := credit_limit), jdbc_extract_time) AS v
  FROM days JOIN customer_batches ON substr(jdbc_extract_time, 1, 10)::DATE <= day GROUP BY ALL)
SELECT day, lower(trim(v.s, ' ')) AS segment, count(*) AS customers, count(*) FILTER (v.a) AS active_customers,
       coalesce(sum(v.c), 0)::DECIMAL(22,2) AS credit_limit
FROM evening GROUP BY ALL
"""

SHARED_CUSTOMERS_SQL = """
WITH plain AS (
  SELECT sha256('orchard-4417:' || customer_id) AS customer_ref, lower(trim(customer_segment, ' ')) AS s,
         lower(trim(account_type, ' ')) AS a, lower(trim(country_code, ' ')) AS c, is_active, credit_limit
  FROM customers),
counted AS (SELECT *, count(*) OVER (PARTITION BY s, a, c) AS n FROM plain)
SELECT customer_ref, CASE WHEN n < 5 THEN '*' ELSE s END AS customer_segment,
       CASE WHEN n < 5 THEN '*' ELSE a END AS account_type, CASE WHEN n < 5 THEN '*' ELSE c END AS country_code,
       is_active, credit_limit
FROM counted
"""
