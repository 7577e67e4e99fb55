"""Tables about customers built from several lake tables."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeloom.jobs import STAMP, Tables
from lakeloom.operators.asof import as_of_join
from lakeloom.operators.merge import latest_per_key
from lakeloom.session import new_work_dir
from lakeloom.sinks.load import write_load_table


def point_in_time_customer_join(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each purchase with its customer as the lake knew them at the time of sale.

    Reports and models built on it never see what was learned later.
    """
    t = Tables(spark, tables_dir)
    purchases = t.purchases.select("sale_id", "customer_id", "sold_at", "currency", "amount")
    return as_of_join(purchases, t.customer_batches, "customer_id", "sold_at", STAMP,
                      ["customer_segment", "account_type", "credit_limit"])


def _currency(column: str) -> Column:
    return F.upper(F.trim(F.col(column)))


def balances_and_sales(accounts: DataFrame, purchases: DataFrame, customers: DataFrame) -> DataFrame:
    """Accounts and purchases per customer and currency, with the customer's attributes.

    Both kinds of rows are counted in one grouping, so neither multiplies the
    other, and NULL customers or currencies keep groups of their own.
    ``customers`` has one row per customer.
    """
    money = "decimal(14,2)"
    held = accounts.select(F.col("CustomerID").alias("customer_id"), _currency("Currency").alias("currency"),
                           F.lit(1).alias("account"), F.col("Balance").cast(money).alias("balance"))
    sold = purchases.select("customer_id", _currency("currency").alias("currency"), F.lit(1).alias("purchase"),
                            F.col("amount").cast(money).alias("amount"), "sold_at")

    def total(column: str, dtype: str) -> Column:
        return F.coalesce(F.sum(column), F.lit(0)).cast(dtype)

    facts = held.unionByName(sold, allowMissingColumns=True).groupBy("customer_id", "currency").agg(
        total("account", "bigint").alias("account_count"), total("balance", "decimal(24,2)").alias("balance"),
        total("purchase", "bigint").alias("purchase_count"), total("amount", "decimal(24,2)").alias("sales_amount"),
        F.max("sold_at").alias("last_sold_at"))
    known = customers.select("customer_id", "customer_segment", "country_code")
    return facts.join(known, "customer_id", "left").select(
        "customer_id", "currency", "customer_segment", "country_code", "account_count", "balance",
        "purchase_count", "sales_amount", "last_sold_at")


def customer_currency_load(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Balances and sales per customer and currency, written as a table of the load zone."""
    t = Tables(spark, tables_dir)
    current = latest_per_key(t.customer_batches, ["customer_id"], [STAMP])
    table = balances_and_sales(t.accounts, t.purchases, current)
    return write_load_table(table, new_work_dir(spark, "load"), "customer_currency")


# Reference SQL (DuckDB dialect) of the jobs above, used to test them.

POINT_IN_TIME_CUSTOMERS_SQL = """
WITH versions AS (
  SELECT DISTINCT customer_id, customer_segment, account_type, credit_limit, jdbc_extract_time AS version_time,
         strptime(jdbc_extract_time, '%Y-%m-%d_%H-%M-%S') AS known_from
  FROM customer_batches WHERE customer_id IS NOT NULL)
SELECT p.sale_id, p.customer_id, p.sold_at, p.currency, p.amount,
       v.customer_segment, v.account_type, v.credit_limit, v.version_time
FROM purchases p ASOF LEFT JOIN versions v
  ON p.customer_id = v.customer_id AND p.sold_at >= v.known_from
"""

CUSTOMER_CURRENCY_SQL = """
WITH facts AS (
  SELECT CustomerID AS customer_id, upper(trim(Currency, ' ')) AS currency, 1 AS a, Balance AS balance,
         0 AS p, NULL AS amount, NULL::TIMESTAMP AS sold_at FROM accounts
  UNION ALL
  SELECT customer_id, upper(trim(currency, ' ')), 0, NULL, 1, amount, sold_at FROM purchases),
sums AS (
  SELECT customer_id, currency, sum(a)::BIGINT AS account_count, coalesce(sum(balance), 0)::DECIMAL(24,2) AS balance,
         sum(p)::BIGINT AS purchase_count, coalesce(sum(amount), 0)::DECIMAL(24,2) AS sales_amount,
         max(sold_at) AS last_sold_at
  FROM facts GROUP BY ALL),
current_view AS (
  SELECT customer_id, arg_max(struct_pack(s := customer_segment, c := country_code), jdbc_extract_time) AS v
  FROM customer_batches GROUP BY customer_id)
SELECT sums.customer_id, currency, v.s AS customer_segment, v.c AS country_code, account_count, balance,
       purchase_count, sales_amount, last_sold_at
FROM sums LEFT JOIN current_view ON sums.customer_id = current_view.customer_id
"""
