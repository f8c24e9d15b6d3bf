"""Payment jobs over the raw ``payments`` export."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.errors import AnalysisException
from pyspark.sql import functions as F
from pyspark.sql import types as T

from meridian.catalog import table
from meridian.functions.calendar import parse_timestamp
from meridian.operators import cohorts, engagement, forecast, orders, payments, profile, returning, rfm
from meridian.operators.reshape import group_bounds
from meridian.operators.segment_moves import segment_moves
from meridian.session import output_dir
from meridian.sources.archives import read_workbooks
from meridian.sources.tables import TableSet, read_published

COHORT_METRICS = ("payments", "customers", "revenue", "mean_payment", "retention", "churn", "running_revenue")

RAW_COLUMNS = [
    "id", "order_id", "customer", "action_date", "status", "type", "aim", "operation_currency",
    "operation_sum", "final_sum", "comission_sum", "comission_perc",
]

# The columns of a payment workbook.
WORKBOOK_SCHEMA = T.StructType([
    T.StructField(name, T.LongType() if name == "id" else T.DoubleType() if name.endswith(("_sum", "_perc")) else T.StringType())
    for name in RAW_COLUMNS
])


def raw_payments(spark: SparkSession, base: str) -> DataFrame:
    """The payment export as stored."""
    return table(spark, base, "payments")


def clean(spark: SparkSession, base: str) -> DataFrame:
    """Clean payments (see :func:`meridian.operators.payments.clean_payments`)."""
    return payments.clean_payments(raw_payments(spark, base))


def payments_clean(spark: SparkSession, base: str, out: str | None = None) -> DataFrame:
    """Cleaning job: publish the clean payments and the rejected rows with their rule; return the clean table."""
    raw = raw_payments(spark, base)
    run = TableSet(spark, out or output_dir(spark, "payments_clean"))
    run.write("rejected_payments", payments.rejected_payments(raw))
    kept = run.write("clean_payments", payments.clean_payments(raw))
    run.commit()
    return kept


def payer_return_scores(spark: SparkSession, base: str) -> DataFrame:
    """How likely every customer is to pay in the latest month, as a test, and in the coming one."""
    return returning.return_scores(clean(spark, base))


def order_recovery(spark: SparkSession, base: str) -> DataFrame:
    """Every order with its payment attempts: paid at once, made good later, or still unpaid."""
    return orders.order_recovery(raw_payments(spark, base))


def merge_workbooks(spark: SparkSession, folder: str, out: str) -> DataFrame:
    """Ingest job: merge the payment workbooks in ``folder`` into the table under ``out``, one row per payment.

    Dates may be date cells or text. A payment that the table or another workbook already
    holds is not added again, so workbooks may overlap and be loaded repeatedly.
    """
    found = read_workbooks(spark, folder, WORKBOOK_SCHEMA).withColumn("action_date", parse_timestamp("action_date"))
    try:
        found = found.unionByName(read_published(spark, out, "payments"))
    except AnalysisException as missing:  # the first load finds no table
        if missing.getCondition() != "PATH_NOT_FOUND":
            raise
    run = TableSet(spark, out)
    merged = run.write("payments", found.groupBy("id").agg(F.min(F.struct(*RAW_COLUMNS[1:])).alias("_row")).select("id", "_row.*"))
    run.commit()
    return merged


def payment_kpis(spark: SparkSession, base: str) -> DataFrame:
    """Headline figures: customers, paying customers, revenue, commission, operation sum, mean and median."""
    return payments.payment_kpis(clean(spark, base))


def cohort_ltv_forecast(spark: SparkSession, base: str) -> DataFrame:
    """Every cohort's revenue per customer up to the oldest cohort's age, forecast from how earlier cohorts grew."""
    return forecast.revenue_forecast(activity_cohort_report(spark, base))


def cohort_retention(spark: SparkSession, base: str) -> DataFrame:
    """Monthly activity retention per cohort and age."""
    return cohorts.cohort_retention(clean(spark, base))


def activity_cohort_report(spark: SparkSession, base: str, out: str | None = None) -> DataFrame:
    """Monthly activity cohorts: payments, customers, revenue, mean payment, retention, churn, running revenue.

    Publishes the long report and one age-by-cohort matrix per metric (empty cells 0,
    mean payment in whole units) and returns the stored report.
    """
    run = TableSet(spark, out or output_dir(spark, "activity_cohorts"))
    report = run.write("activity_cohorts", cohorts.activity_cohorts(clean(spark, base)))
    _write_cohort_matrices(run, report)
    run.commit()
    return report


def _write_cohort_matrices(run: TableSet, report: DataFrame) -> None:
    """Age-by-cohort matrices of every metric as one table partitioned by metric."""
    matrices = cohorts.metric_matrices(report, list(COHORT_METRICS), "age", "cohort", whole=("mean_payment",))
    run.write("cohort_matrices", matrices, partition_by=["metric"])


def cohort_matrix(spark: SparkSession, base: str, metric: str = "retention") -> DataFrame:
    """Age rows by cohort columns for one activity-cohort metric, empty cells 0."""
    return cohorts.cohort_matrix(cohorts.activity_cohorts(clean(spark, base)), metric)


def validated_join(spark: SparkSession, base: str) -> DataFrame:
    """Cohort sizes attached to cohort cells; fails if a cohort size row is repeated."""
    return cohorts.cohort_sizes_attached(clean(spark, base))


def lifetime_report(spark: SparkSession, base: str) -> DataFrame:
    """Lifetime cohorts: size, survival retention, step churn, LTV and mean payment per 30-day lifetime."""
    return cohorts.lifetime_cohorts(cohorts.lifetime_input(raw_payments(spark, base)))


def rfm_segmentation(spark: SparkSession, base: str) -> DataFrame:
    """Capped recency, frequency and money per customer, scored in three quantile bands, with the RFM code."""
    return rfm.rfm_segments(clean(spark, base))


def rfm_segment_moves(spark: SparkSession, base: str) -> DataFrame:
    """Moves of customers between RFM codes, from each month's end to the next."""
    return segment_moves(clean(spark, base))


def rfm_histograms(spark: SparkSession, base: str) -> DataFrame:
    """Thirty equal-width bin counts of each capped RFM metric."""
    return rfm.rfm_histograms(clean(spark, base))


def active_users(spark: SparkSession, base: str) -> DataFrame:
    """Mean daily, weekly and monthly active customers and stickiness."""
    return engagement.active_users(clean(spark, base))


def monthly_trend(spark: SparkSession, base: str) -> DataFrame:
    """Per month: mean payment, rolling mean, new and cumulative customers, revenue by acquisition month."""
    return engagement.monthly_trend(clean(spark, base))


def customer_360(spark: SparkSession, base: str) -> DataFrame:
    """One profile row per customer: first and last payment, cohort, lifetime, totals, currencies, RFM code."""
    return engagement.customer_profiles(clean(spark, base))


def approx_payment_quantiles(spark: SparkSession, base: str, accuracy: int = 10_000) -> DataFrame:
    """Approximate deciles and quartiles of completed final sums per month.

    ``percentile_approx`` keeps a fixed-size sketch per month, so a month holding a
    large share of payments costs no more memory than a small one. The rank error is
    at most n / accuracy.
    """
    probs = [0.1, 0.25, 0.5, 0.75, 0.9]
    per = clean(spark, base).where(F.col("final_sum").isNotNull()).groupBy("month").agg(
        F.percentile_approx("final_sum", probs, accuracy).alias("_q"),
        F.count(F.lit(1)).alias("n"),
    )
    return per.select(
        "month",
        F.inline(F.arrays_zip(F.array(*[F.lit(p) for p in probs]).alias("p"), F.col("_q").alias("value"))),
        "n",
    ).select("month", "p", "value", "n")


def sort_rows(spark: SparkSession, base: str) -> DataFrame:
    """Clean payments in (customer, day, id) order, nulls last; a global sort is range-partitioned."""
    return clean(spark, base).select("id", "customer", "day", "final_sum", "amount_rub").orderBy(
        F.asc_nulls_last("customer"), F.asc_nulls_last("day"), F.asc_nulls_last("id")
    )


def null_counts(spark: SparkSession, base: str) -> DataFrame:
    """Nulls per payment column, in table order."""
    return profile.null_counts(raw_payments(spark, base).select(*RAW_COLUMNS))


def null_breakdown(spark: SparkSession, base: str) -> DataFrame:
    """Raw status counts among payment rows missing the date, order id, final sum or aim."""
    return profile.null_breakdown(raw_payments(spark, base), ["action_date", "order_id", "final_sum", "aim"])


def value_counts(spark: SparkSession, base: str) -> DataFrame:
    """Frequencies and ranks of the raw values of action_date, status and type."""
    return profile.value_counts(raw_payments(spark, base), ["action_date", "status", "type"])


def pattern_counts(spark: SparkSession, base: str, pattern: str = "nan") -> DataFrame:
    """Customer values containing ``pattern`` and those that do not."""
    return profile.pattern_counts(raw_payments(spark, base), "customer", pattern)


def distinct_count(spark: SparkSession, base: str) -> DataFrame:
    """Distinct customers and rows among payments whose raw status means completed."""
    done = F.col("status").isin("Завершена", "Completed")
    return profile.distinct_count(raw_payments(spark, base), "customer", done)


def payment_dashboard(spark: SparkSession, base: str, out: str | None = None) -> DataFrame:
    """Whole payment job: clean once, publish every report table, return the cleaning summary.

    The parsed export is written first, by reason, and everything else reads it back or the clean
    table made from it, so the raw export is parsed once. Rejected rows are stored with their
    reason. The run becomes visible only when every table is written.
    """
    out = out or output_dir(spark, "payment_dashboard")
    raw = raw_payments(spark, base)
    run = TableSet(spark, out)
    classified = run.write("classified_payments", payments.classify_payments(raw), partition_by=["reason"])
    run.write("rejected_payments", classified.where(F.col("reason") != "kept").select(*raw.columns, "reason"))
    kept = run.write("clean_payments", payments.cleaned(classified))
    report = run.write("activity_cohorts", cohorts.activity_cohorts(kept))
    _write_cohort_matrices(run, report)
    run.write("payment_kpis", payments.payment_kpis(kept))
    run.write("monthly_trend", engagement.monthly_trend(kept))
    run.write("rfm_segments", rfm.rfm_segments(kept))
    run.write("active_users", engagement.active_users(kept))
    summary = run.write("cleaning_summary", payments.rows_by_reason(classified))
    run.commit()
    return summary


def rejected_payments(spark: SparkSession, base: str) -> DataFrame:
    """Raw payment rows that cleaning drops, each with the first rule that dropped it."""
    return payments.rejected_payments(raw_payments(spark, base))


def lifetime_tables(spark: SparkSession, base: str, out: str | None = None) -> DataFrame:
    """Lifetime job: publish the long report and cohort-by-lifetime tables of retention,
    churn, LTV and mean payment (lifetimes in numeric order); return the long report."""
    out = out or output_dir(spark, "lifetime_cohorts")
    run = TableSet(spark, out)
    report = run.write("lifetime_report", lifetime_report(spark, base))
    matrices = cohorts.metric_matrices(report, ["retention", "churn", "ltv", "mean_payment"], "cohort", "lifetime")
    run.write("lifetime_matrices", matrices, partition_by=["metric"])
    run.commit()
    return report


def lifetime_cohort_report(spark: SparkSession, base: str, out: str | None = None) -> DataFrame:
    """Lifetime cohorts: size, survival retention, step churn, LTV and mean payment per 30-day lifetime.

    Publishes the report and its cohort-by-lifetime tables (see :func:`lifetime_tables`).
    """
    return lifetime_tables(spark, base, out)


def cohort_matrix_values(spark: SparkSession, base: str) -> DataFrame:
    """The activity cohort matrices in long form: a value per cohort, age and metric, 0 where a cohort has none."""
    return cohorts.matrix_values(cohorts.activity_cohorts(clean(spark, base)), COHORT_METRICS)


def customer_bounds(spark: SparkSession, base: str) -> DataFrame:
    """Every completed payment with its customer's first and last payment time."""
    kept = payments.classify_payments(raw_payments(spark, base)).where(F.col("reason") == "kept")
    rows = kept.select("id", F.nullif("customer", F.lit("nan")).alias("customer"), F.col("_ts").alias("action_date"))
    return group_bounds(rows, "customer", "action_date", "session_start", "max_action_date").select(
        "id", "customer", "action_date", "session_start", "max_action_date"
    )


def payments_without_text(spark: SparkSession, base: str, text: str = "nan") -> DataFrame:
    """Raw payments whose customer does not contain ``text``; payments without a customer stay."""
    return profile.without_text(raw_payments(spark, base), "customer", text)


def strict_money_scores(spark: SparkSession, base: str, n: int = 3) -> DataFrame:
    """Customers in ``n`` equal quantile bands of money spent; fails when the bands cannot be told apart."""
    metrics = rfm.customer_metrics(clean(spark, base)).where(F.col("metric") == "monetary")
    capped = rfm.cap_outliers(metrics.withColumn("value", F.round("value", 2)))
    return rfm.quantile_scores_strict(capped, n).select("customer", F.col("value").alias("monetary"), "score")
