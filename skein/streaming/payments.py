"""Payment totals from a record stream, with unreadable records in quarantine.

Every micro-batch has two outputs, partial totals and quarantined records.  They count only once
a third write names the micro-batch as complete, so readers see both or neither.  A micro-batch
that failed in between runs again and replaces what it had written.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from skein.functions.json_values import json_object, json_type
from skein.functions.timebuckets import epoch_floor
from skein.operators.offsets import OFFSET_BLOCK_BITS
from skein.streaming.once import unseen
from skein.streaming.runner import run_foreach_batch

AMOUNT = "decimal(38,2)"


def payment(value: Column | str) -> Column:
    """(amount, currency) of a record value, or null where it is not a readable payment.

    The amount is a plain decimal number with at most two decimal places, as JSON text or number;
    the currency is non-empty text and becomes upper case.
    """
    fields = json_object(value)
    amount, currency = (F.try_variant_get(fields, f"$.{name}", "variant") for name in ("amount", "currency"))
    text = F.try_variant_get(amount, "$", "string")
    plain = (json_type(amount).isin("number", "string") & (F.schema_of_variant(amount) != "DOUBLE")
             & F.regexp_like(text, F.lit(r"^-?[0-9]+(\.[0-9]{1,2})?$")))
    exact = text.try_cast(AMOUNT)
    name = F.when(json_type(currency) == "string", F.upper(F.try_variant_get(currency, "$", "string")))
    return F.when(plain & exact.isNotNull() & (name != ""),
                  F.struct(exact.alias("amount"), name.alias("currency")))


def run_payment_totals(spark: SparkSession, records: DataFrame, job_dir: str, trigger: dict | None = None,
                       wait: bool = True, after_totals: Callable[[int], None] | None = None):
    """Total the payments of the record stream ``records`` (one topic) per hour and currency.

    Records repeated at one position count once, however late; null values count nowhere.
    ``after_totals`` is called with the micro-batch id between the two outputs.  Returns the
    streaming query, still running if ``wait`` is off.
    """
    def per_batch(batch: DataFrame, batch_id: int) -> None:
        rows = batch.filter("value IS NOT NULL").select("partition", "offset", "timestamp", "value")
        paid, unread = Observation(), Observation()
        with unseen(rows, f"{job_dir}/seen", batch_id, ["partition", "offset"],
                    F.shiftright("offset", OFFSET_BLOCK_BITS)) as fresh:
            read = fresh.withColumn("payment", payment("value"))
            (read.filter("payment IS NOT NULL").observe(paid, F.count(F.lit(1)).alias("n"))
             .groupBy(epoch_floor("timestamp", 3600).alias("hour_start"), "payment.currency")
             .agg(F.count(F.lit(1)).alias("n_payments"), F.sum("payment.amount").cast(AMOUNT).alias("total"),
                  F.max("payment.amount").alias("largest"))
             .write.mode("overwrite").parquet(f"{job_dir}/totals/batch_id={batch_id}"))
            if after_totals is not None:
                after_totals(batch_id)
            (read.filter("payment IS NULL").drop("payment").observe(unread, F.count(F.lit(1)).alias("n"))
             .write.mode("overwrite").parquet(f"{job_dir}/quarantine/batch_id={batch_id}"))
        (batch.sparkSession.createDataFrame([(paid.get["n"], unread.get["n"])], "n_payments long, n_quarantined long")
         .write.mode("overwrite").parquet(f"{job_dir}/complete/batch_id={batch_id}"))

    return run_foreach_batch(records, per_batch, f"{job_dir}/checkpoint", "payment_totals", trigger, wait)


def _complete(spark: SparkSession, job_dir: str, output: str) -> DataFrame:
    done = spark.read.parquet(f"{job_dir}/complete").select("batch_id")
    return spark.read.parquet(f"{job_dir}/{output}").join(done, "batch_id", "left_semi")


def read_payment_totals(spark: SparkSession, job_dir: str) -> DataFrame:
    """Number, exact total and largest amount of the payments per hour and currency."""
    return (_complete(spark, job_dir, "totals").groupBy("hour_start", "currency")
            .agg(F.sum("n_payments").alias("n_payments"), F.sum("total").cast(AMOUNT).alias("total"),
                 F.max("largest").alias("largest")))


def read_quarantine(spark: SparkSession, job_dir: str) -> DataFrame:
    """Records whose value is not a readable payment, with their position."""
    return _complete(spark, job_dir, "quarantine").select("partition", "offset", "timestamp", "value")


def read_batch_sizes(spark: SparkSession, job_dir: str) -> DataFrame:
    """Payments and quarantined records of every complete micro-batch, as counted while written."""
    return spark.read.parquet(f"{job_dir}/complete")
