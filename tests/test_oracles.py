"""Each job with a SQL statement of its result is compared with DuckDB on the sf0.01 tables."""

import pytest

from meridian.plans import hosts, hosts_sql, journals, journals_sql, payments, payments_sql
from tests.compare import assert_same, duck

CASES = {
    "payments_clean": (payments.payments_clean, payments_sql.PAYMENTS_CLEAN_SQL),
    "order_recovery": (payments.order_recovery, payments_sql.ORDER_RECOVERY_SQL),
    "payment_kpis": (payments.payment_kpis, payments_sql.PAYMENT_KPIS_SQL),
    "cohort_retention": (payments.cohort_retention, payments_sql.COHORT_RETENTION_SQL),
    "activity_cohort_report": (payments.activity_cohort_report, payments_sql.ACTIVITY_COHORT_REPORT_SQL),
    "validated_join": (payments.validated_join, payments_sql.VALIDATED_JOIN_SQL),
    "lifetime_cohort_report": (payments.lifetime_cohort_report, payments_sql.LIFETIME_COHORT_REPORT_SQL),
    "rfm_segmentation": (payments.rfm_segmentation, payments_sql.RFM_SEGMENTATION_SQL),
    "rfm_histograms": (payments.rfm_histograms, payments_sql.RFM_HISTOGRAMS_SQL),
    "active_users": (payments.active_users, payments_sql.ACTIVE_USERS_SQL),
    "monthly_trend": (payments.monthly_trend, payments_sql.MONTHLY_TREND_SQL),
    "customer_360": (payments.customer_360, payments_sql.CUSTOMER_360_SQL),
    "payment_dashboard": (payments.payment_dashboard, payments_sql.PAYMENT_DASHBOARD_SQL),
    "null_counts": (payments.null_counts, payments_sql.NULL_COUNTS_SQL),
    "null_breakdown": (payments.null_breakdown, payments_sql.NULL_BREAKDOWN_SQL),
    "value_counts": (payments.value_counts, payments_sql.VALUE_COUNTS_SQL),
    "pattern_counts": (payments.pattern_counts, payments_sql.PATTERN_COUNTS_SQL),
    "distinct_count": (payments.distinct_count, payments_sql.DISTINCT_COUNT_SQL),
    "host_visit_rollup": (hosts.host_visit_rollup, hosts_sql.HOST_VISIT_ROLLUP_SQL),
    "head_hosts": (hosts.head_hosts, hosts_sql.HEAD_HOSTS_SQL),
    "lookup_requests": (hosts.lookup_requests, hosts_sql.LOOKUP_REQUESTS_SQL),
    "slice_rows": (hosts.slice_rows, hosts_sql.SLICE_ROWS_SQL),
    "keyword_labels": (hosts.keyword_labels, hosts_sql.KEYWORD_LABELS_SQL),
    "group_total": (hosts.group_total, hosts_sql.GROUP_TOTAL_SQL),
    "approx_heavy_hosts": (hosts.approx_heavy_hosts, hosts_sql.APPROX_HEAVY_HOSTS_SQL),
    "approx_daily_user_hosts": (hosts.approx_daily_user_hosts, hosts_sql.APPROX_DAILY_USER_HOSTS_SQL),
    "rejected_payments": (payments.rejected_payments, payments_sql.REJECTED_PAYMENTS_SQL),
    "lifetime_tables": (payments.lifetime_tables, payments_sql.LIFETIME_COHORT_REPORT_SQL),
    "keyword_others_share": (hosts.keyword_others_share, hosts_sql.KEYWORD_OTHERS_SHARE_SQL),
    "journals_prepare": (journals.journals_prepare, journals_sql.JOURNALS_PREPARE_SQL),
    "area_median": (journals.area_median, journals_sql.AREA_MEDIAN_SQL),
    "journal_share_change": (journals.journal_share_change, journals_sql.JOURNAL_SHARE_CHANGE_SQL),
    "top_areas_by_median": (journals.top_areas_by_median, journals_sql.TOP_AREAS_BY_MEDIAN_SQL),
    "box_stats_top_areas": (journals.box_stats_top_areas, journals_sql.BOX_STATS_TOP_AREAS_SQL),
    "box_stats_drilldown": (journals.box_stats_drilldown, journals_sql.BOX_STATS_DRILLDOWN_SQL),
    "journal_dashboard": (journals.journal_dashboard, journals_sql.JOURNAL_DASHBOARD_SQL),
}


@pytest.fixture(scope="module")
def con(sf001):
    return duck(sf001)


@pytest.mark.parametrize("name", sorted(CASES))
def test_matches_sql(spark, sf001, con, name):
    fn, sql = CASES[name]
    assert_same(fn(spark, sf001), con, sql)


def test_sorted_rows_in_order(spark, sf001, con):
    assert_same(payments.sort_rows(spark, sf001), con, payments_sql.SORT_ROWS_SQL, ordered=True)


@pytest.mark.parametrize("name", ["payments_clean", "lifetime_cohort_report", "rfm_segmentation", "head_hosts",
                                  "host_visit_rollup", "approx_daily_user_hosts", "group_total",
                                  "keyword_labels", "box_stats_top_areas", "order_recovery",
                                  "journal_share_change"])
def test_matches_sql_on_odd_rows(spark, odd_dir, name):
    fn, sql = CASES[name]
    assert_same(fn(spark, odd_dir), duck(odd_dir), sql)


@pytest.mark.parametrize("folder", ["sf001", "odd_dir"])
def test_revenue_forecast_matches_sql(spark, request, folder):
    base = request.getfixturevalue(folder)
    # A forecast is a long product, whose last digits depend on how sums turn into doubles.
    assert_same(payments.cohort_ltv_forecast(spark, base), duck(base), payments_sql.COHORT_LTV_FORECAST_SQL, digits=6)


def test_label_quarantine_holds_only_conflicts(spark, sf001):
    q = hosts.label_quarantine(spark, sf001)
    per_host = {r.host: r["count"] for r in q.groupBy("host").count().collect()}
    assert all(n >= 2 for n in per_host.values())
    merged = {r.host for r in hosts.merge_label_sources(spark, sf001).select("host").collect()}
    assert not (set(per_host) & merged)


def test_cohort_matrix_fills_empty_cells(spark, sf001):
    m = payments.cohort_matrix(spark, sf001, "retention")
    assert m.columns[0] == "age"
    assert m.where(" OR ".join(f"`{c}` IS NULL" for c in m.columns[1:])).count() == 0
    first = m.where("age = 0").first()
    assert all(first[c] == 1.0 for c in m.columns[1:])
