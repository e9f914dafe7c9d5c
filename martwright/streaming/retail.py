"""Continuous maintenance of the retail marts and payment checks with Structured Streaming.

Raw extracts arrive as Parquet files. Keyed state lives in Spark's state
store (checkpointed with the query's progress), and each micro-batch's
changed keys go to a :class:`~martwright.streaming.changelog.KeyedChangelog`,
so a stop, crash or restart neither loses nor double counts a row. Order rows
that the marts need whole go through the Parquet file sink, which is
exactly-once through its metadata log. ``current_*`` functions assemble the
maintained state into the same relations the batch models compute.

Each ``maintain_*`` function starts its queries and returns them; callers
choose the trigger (``{"availableNow": True}`` drains what has arrived and
stops; ``{"processingTime": "1 minute"}`` keeps running).
"""

from __future__ import annotations

from typing import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from martwright.plans import retail
from martwright.session import partitions_for
from martwright.streaming.changelog import KeyedChangelog, append_sink_rows

ORDER_PAYMENTS_SCHEMA = ("order_id bigint, credit_card_amount decimal(28,2), coupon_amount decimal(28,2), "
                         "bank_transfer_amount decimal(28,2), gift_card_amount decimal(28,2), "
                         "total_amount decimal(28,2)")
ACTIVITY_SCHEMA = "customer_id bigint, first_order date, most_recent_order date, number_of_orders bigint"
ORDER_ROWS_SCHEMA = "order_id bigint, customer_id bigint, order_date date, status string"
CHECK_FACTS_SCHEMA = "kind string, key string, n bigint"

# Payment ids that one task counts.
IDS_PER_TASK = 2_000_000

DEFAULT_TRIGGER = {"availableNow": True}


def _start_keyed(agg: DataFrame, log: KeyedChangelog, checkpoint: str, name: str,
                 trigger: dict | None) -> StreamingQuery:
    return (agg.writeStream.queryName(name).outputMode("update").foreachBatch(log.write_batch)
            .option("checkpointLocation", checkpoint).trigger(**(trigger or DEFAULT_TRIGGER)).start())


def _start_rows(rows: DataFrame, path: str, checkpoint: str, name: str, trigger: dict | None) -> StreamingQuery:
    return (rows.writeStream.queryName(name).format("parquet").option("path", path)
            .option("checkpointLocation", checkpoint).trigger(**(trigger or DEFAULT_TRIGGER)).start())


def await_all(queries: Sequence[StreamingQuery]) -> None:
    """Wait for queries started with an ``availableNow`` trigger to finish."""
    for q in queries:
        q.awaitTermination()


# -- per-order payment amounts ------------------------------------------------

def _order_payments_log(state_dir: str) -> KeyedChangelog:
    return KeyedChangelog(f"{state_dir}/order_payments", ["order_id"], ORDER_PAYMENTS_SCHEMA)


def maintain_order_payments(payments: DataFrame, state_dir: str, trigger: dict | None = None) -> list[StreamingQuery]:
    """Keep per-order amounts by listed method and in total from a raw payment stream."""
    agg = retail.order_payment_amounts(retail.stage_payments(payments))
    return [_start_keyed(agg, _order_payments_log(state_dir), f"{state_dir}/checkpoints/order_payments",
                         f"order_payments_{abs(hash(state_dir))}", trigger)]


def current_order_payments(spark: SparkSession, state_dir: str) -> DataFrame:
    """Current per-order amounts (NULL order as one group)."""
    return _order_payments_log(state_dir).current(spark)


# -- per-customer order activity ----------------------------------------------

def _activity_log(state_dir: str) -> KeyedChangelog:
    return KeyedChangelog(f"{state_dir}/customer_activity", ["customer_id"], ACTIVITY_SCHEMA)


def maintain_customer_activity(orders: DataFrame, state_dir: str, trigger: dict | None = None) -> list[StreamingQuery]:
    """Keep each customer's first and latest order date and order count from a raw order stream.

    Late rows with old dates simply lower the minimum; no watermark drops them.
    """
    agg = retail.customer_order_activity(retail.stage_orders(orders))
    return [_start_keyed(agg, _activity_log(state_dir), f"{state_dir}/checkpoints/customer_activity",
                         f"customer_activity_{abs(hash(state_dir))}", trigger)]


def current_customer_activity(spark: SparkSession, state_dir: str) -> DataFrame:
    """Current activity per customer id (NULL as one group)."""
    return _activity_log(state_dir).current(spark)


# -- orders that arrive again ----------------------------------------------------

CURRENT_ORDERS_SCHEMA = "id bigint, latest struct<stage:int,order_date:date,user_id:bigint,status:string>"
OPEN, COMPLETED, RETURNED = ("placed", "shipped"), ("completed",), ("return_pending", "returned")


def _current_orders_log(state_dir: str) -> KeyedChangelog:
    return KeyedChangelog(f"{state_dir}/current_orders", ["id"], CURRENT_ORDERS_SCHEMA)


def maintain_current_orders(orders: DataFrame, state_dir: str, trigger: dict | None = None) -> list[StreamingQuery]:
    """Keep the current version of each order from a raw order stream that sends changed orders again.

    The version furthest along the documented statuses counts, whatever the order of arrival; of equal ones that with the
    latest date, greatest customer and greatest status. A newer version takes the old one's place.
    """
    stage = F.coalesce(*[F.when(F.col("status") == s, F.lit(k + 1)) for k, s in enumerate(retail.ORDER_STATUSES)], F.lit(0))
    version = F.struct(stage.alias("stage"), "order_date", "user_id", "status")  # NULL sorts lowest
    agg = orders.groupBy("id").agg(F.max(version).alias("latest"))
    return [_start_keyed(agg, _current_orders_log(state_dir), f"{state_dir}/checkpoints/current_orders",
                         f"current_orders_{abs(hash(state_dir))}", trigger)]


def current_customer_orders(spark: SparkSession, state_dir: str) -> DataFrame:
    """Order figures per customer (NULL as one) from the current version of each order; replaced versions count nowhere."""
    orders = _current_orders_log(state_dir).current(spark).select("id", "latest.*")
    count = lambda name, *statuses: F.count_if(F.coalesce(F.col("status").isin(*statuses), F.lit(False))).alias(name)
    return orders.groupBy("user_id").agg(
        F.count(F.lit(1)).alias("number_of_orders"), F.min("order_date").alias("first_order"),
        F.max("order_date").alias("most_recent_order"), count("open_orders", *OPEN), count("completed_orders", *COMPLETED),
        count("returned_orders", *RETURNED), F.count_if(F.col("stage") == 0).alias("other_orders"))


# -- marts ---------------------------------------------------------------------

def _order_rows_path(state_dir: str) -> str:
    return f"{state_dir}/order_rows"


def _maintain_order_rows(orders: DataFrame, state_dir: str, trigger: dict | None) -> StreamingQuery:
    return _start_rows(retail.stage_orders(orders), _order_rows_path(state_dir),
                       f"{state_dir}/checkpoints/order_rows", f"order_rows_{abs(hash(state_dir))}", trigger)


def maintain_order_mart(orders: DataFrame, payments: DataFrame, state_dir: str,
                        trigger: dict | None = None) -> list[StreamingQuery]:
    """Keep the order mart's inputs: order rows as they arrive and per-order payment amounts.

    Payments may arrive before their order; their amounts wait in state
    until the order row shows up.
    """
    return [_maintain_order_rows(orders, state_dir, trigger), *maintain_order_payments(payments, state_dir, trigger)]


def current_order_mart(spark: SparkSession, state_dir: str) -> DataFrame:
    """The order mart over everything processed so far."""
    orders = append_sink_rows(spark, _order_rows_path(state_dir), ORDER_ROWS_SCHEMA)
    amounts = current_order_payments(spark, state_dir).where(F.col("order_id").isNotNull())
    return (orders.join(amounts, "order_id", "left").withColumnRenamed("total_amount", "amount")
            .select(*retail.ORDER_MART_COLUMNS))


def maintain_customer_mart(orders: DataFrame, payments: DataFrame, state_dir: str,
                           trigger: dict | None = None) -> list[StreamingQuery]:
    """Keep the customer mart's inputs: order rows, per-customer activity, per-order payments."""
    return [*maintain_order_mart(orders, payments, state_dir, trigger),
            *maintain_customer_activity(orders, state_dir, trigger)]


def current_customer_mart(spark: SparkSession, customers: DataFrame, state_dir: str) -> DataFrame:
    """The customer mart for the static (raw) customer table over everything processed so far."""
    order_rows = append_sink_rows(spark, _order_rows_path(state_dir), ORDER_ROWS_SCHEMA) \
        .where(F.col("customer_id").isNotNull()).select("order_id", "customer_id")
    per_order = current_order_payments(spark, state_dir).select("order_id", "total_amount")
    value = (order_rows.join(per_order, "order_id", "left").groupBy("customer_id")
             .agg(F.sum("total_amount").cast("decimal(28,2)").alias("customer_lifetime_value")))
    activity = current_customer_activity(spark, state_dir).where(F.col("customer_id").isNotNull())
    return (retail.stage_customers(customers).join(activity, "customer_id", "left")
            .join(value, "customer_id", "left").select(*retail.CUSTOMER_MART_COLUMNS))


# -- payment data tests --------------------------------------------------------

def _checks_log(state_dir: str) -> KeyedChangelog:
    return KeyedChangelog(f"{state_dir}/payment_facts", ["kind", "key"], CHECK_FACTS_SCHEMA)


def _payment_ids_path(state_dir: str) -> str:
    return f"{state_dir}/payment_ids"


def maintain_payment_checks(payments: DataFrame, orders: DataFrame, state_dir: str,
                            trigger: dict | None = None) -> list[StreamingQuery]:
    """Keep the counts behind the payment data tests from a raw payment stream.

    Each payment contributes facts -- its method, a mark if it has no id and
    another if its order id matches no order of the static ``orders`` -- and
    state counts rows per fact. Counts are sums, so batch boundaries do not
    change them. Ids are as many as payments, too many for state: they go
    through the Parquet file sink and are counted when the checks are read.
    """
    known = orders.select(F.col("id").alias("_order_key")).distinct()
    tagged = payments.join(known, payments["order_id"] == known["_order_key"], "left")
    orphan = F.col("order_id").isNotNull() & F.col("_order_key").isNull()
    facts = tagged.select(F.explode(F.array(
        F.struct(F.when(F.col("id").isNull(), F.lit("id")).alias("kind"), F.lit(None).cast("string").alias("key")),
        F.struct(F.lit("method").alias("kind"), F.col("payment_method").alias("key")),
        F.struct(F.when(orphan, F.lit("orphan")).alias("kind"), F.lit(None).cast("string").alias("key")),
    )).alias("f")).where(F.col("f.kind").isNotNull()).select("f.kind", "f.key")
    agg = facts.groupBy("kind", "key").agg(F.count(F.lit(1)).alias("n"))
    ids = payments.where(F.col("id").isNotNull()).select("id")
    with partitions_for(orders):
        return [_start_keyed(agg, _checks_log(state_dir), f"{state_dir}/checkpoints/payment_facts",
                             f"payment_facts_{abs(hash(state_dir))}", trigger),
                _start_rows(ids, _payment_ids_path(state_dir), f"{state_dir}/checkpoints/payment_ids",
                            f"payment_ids_{abs(hash(state_dir))}", trigger)]


def current_payment_checks(spark: SparkSession, state_dir: str) -> DataFrame:
    """One row per payment check: ``check, violations``."""
    facts = _checks_log(state_dir).current(spark)
    kind, key, n = F.col("kind"), F.col("key"), F.col("n")
    totals = facts.agg(
        F.coalesce(F.sum(F.when(kind == "id", n)), F.lit(0)).alias("payment_id_not_null"),
        F.count_if((kind == "method") & key.isNotNull() & ~key.isin(*retail.PAYMENT_METHODS))
        .alias("payment_method_accepted"),
        F.coalesce(F.sum(F.when(kind == "orphan", n)), F.lit(0)).alias("order_id_relationship"))
    ids = append_sink_rows(spark, _payment_ids_path(state_dir), "id bigint")
    repeated = (ids.repartition(ids.count() // IDS_PER_TASK + 1, "id").groupBy("id").agg(F.count(F.lit(1)).alias("n"))
                .agg(F.count_if(F.col("n") > 1).alias("payment_id_unique")))
    names = ["payment_id_not_null", "payment_id_unique", "payment_method_accepted", "order_id_relationship"]
    rows = F.explode(F.array(*[F.struct(F.lit(c).alias("check"), F.col(c).cast("bigint").alias("violations"))
                               for c in names]))
    return totals.crossJoin(repeated).select(rows.alias("r")).select("r.check", "r.violations")
