"""Payment export cleaning and headline figures."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from meridian.functions.calendar import month_start, parse_timestamp, week_start
from meridian.functions.numbers import MONEY, money_sum
from meridian.operators.positions import quantile_columns

# Fixed conversion rates to roubles used by the payment reports: currency code -> RUB per unit.
RUB_RATES: Mapping[str, float] = {"USD": 96.7821, "EUR": 100.4991, "BYN": 28.6227}

# Russian status names in the export and their English equivalents.
STATUS_RECODE: Mapping[str, str] = {"Завершена": "Completed", "Отклонена": "Declined"}

UNKNOWN_CUSTOMER = "Unknown_1"
COMPLETED = "Completed"
PAYMENT_TYPE = "Оплата"

CLEAN_COLUMNS = [
    "id", "order_id", "customer", "day", "week", "month", "year", "status", "type", "aim",
    "operation_currency", "operation_sum", "final_sum", "comission_sum", "comission_perc", "amount_rub",
]


def recode_status(c: Column, mapping: Mapping[str, str] = STATUS_RECODE) -> Column:
    """Exact-match recoding; other values (case and blanks included) pass unchanged."""
    out = c
    for src, dst in mapping.items():
        out = F.when(c == F.lit(src), F.lit(dst)).otherwise(out)
    return out


def to_roubles(amount: Column, currency: Column, rates: Mapping[str, float] = RUB_RATES) -> Column:
    """amount x rate for known currencies; other, unknown and null currencies keep the amount."""
    rate = F.lit(None).cast("double")
    for code, value in rates.items():
        rate = F.when(currency == F.lit(code), F.lit(value)).otherwise(rate)
    return amount * F.coalesce(rate, F.lit(1.0))


def classify_payments(raw: DataFrame, rates: Mapping[str, float] = RUB_RATES) -> DataFrame:
    """Every raw row, unchanged, with ``reason`` and the cleaned values in ``_``-prefixed columns.

    Reasons, tested in order: 'not_completed', 'no_date', 'no_final_sum', else 'kept'.
    A projection only: no shuffle.
    """
    df = raw.withColumn("_ts", parse_timestamp("action_date")).withColumn("_status", recode_status(F.col("status")))
    reason = (
        F.when(F.coalesce(F.col("_status") == F.lit(COMPLETED), F.lit(False)) == F.lit(False), F.lit("not_completed"))
        .when(F.col("_ts").isNull(), F.lit("no_date"))
        .when(F.col("final_sum").isNull(), F.lit("no_final_sum"))
        .otherwise(F.lit("kept"))
    )
    return df.withColumn("reason", reason)


def cleaned(classified: DataFrame, rates: Mapping[str, float] = RUB_RATES) -> DataFrame:
    """The kept rows of :func:`classify_payments` as clean payments."""
    day = F.to_date(F.col("_ts"))
    return classified.where(F.col("reason") == "kept").select(
        "id", "order_id",
        F.coalesce(F.col("customer"), F.lit(UNKNOWN_CUSTOMER)).alias("customer"),
        day.alias("day"), week_start(day).alias("week"), month_start(day).alias("month"), F.year(day).alias("year"),
        F.col("_status").alias("status"), "type", "aim", "operation_currency", "operation_sum", "final_sum",
        "comission_sum", "comission_perc",
        to_roubles(F.col("final_sum"), F.col("operation_currency"), rates).alias("amount_rub"),
    )


def clean_payments(raw: DataFrame, rates: Mapping[str, float] = RUB_RATES) -> DataFrame:
    """Completed, dated payments with a final sum, calendar periods and a rouble amount.

    Repeated rows are kept: they are payments as exported and count downstream.
    """
    return cleaned(classify_payments(raw, rates), rates)


def rejected_payments(raw: DataFrame, rates: Mapping[str, float] = RUB_RATES) -> DataFrame:
    """Raw rows that cleaning drops, as exported, with the rule that dropped them."""
    return classify_payments(raw, rates).where(F.col("reason") != "kept").select(*raw.columns, "reason")


def cleaning_summary(raw: DataFrame, rates: Mapping[str, float] = RUB_RATES) -> DataFrame:
    """Rows per keep/reject reason; every input row has exactly one reason."""
    return rows_by_reason(classify_payments(raw, rates))


def rows_by_reason(classified: DataFrame) -> DataFrame:
    return classified.groupBy("reason").agg(F.count(F.lit(1)).alias("rows"))


def payment_kpis(clean: DataFrame) -> DataFrame:
    """One row of headline figures; amounts are summed in their own currencies."""
    op = F.col("operation_sum")
    figures = clean.agg(
        F.count_distinct("customer").alias("customers"),
        F.count_distinct(F.when(F.col("type") == F.lit(PAYMENT_TYPE), F.col("customer"))).alias("paying_customers"),
        F.sum(F.col("final_sum").cast(MONEY)).cast("long").alias("revenue"),
        money_sum("comission_sum").alias("commission"),
        money_sum(op).alias("operation_total"),
        (F.sum(op.cast(MONEY)) / F.count(op)).cast("double").alias("operation_mean"),
    )
    median = quantile_columns(clean, "operation_sum", {"operation_median": 0.5})
    return figures.select(
        "customers", "paying_customers", "revenue", "commission", "operation_total", "operation_mean",
        median.select("operation_median").scalar().alias("operation_median"),
    )
