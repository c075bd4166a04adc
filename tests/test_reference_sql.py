"""Every query with reference SQL returns what DuckDB returns for that SQL."""

import os

import pytest

from paystream.plans import batch, payment_versions, streams
from paystream.plans.reference_sql import reference_sql
from tests.compare import diff, duckdb_rows

QUERIES = {
    "recharge_parse": batch.recharge_parse,
    "recharge_rejects": batch.recharge_rejects_query,
    "recharge_classify": batch.recharge_classify,
    "time_buckets": batch.time_buckets_query,
    "province_present_filter": batch.province_present_filter,
    "province_dictionary": batch.province_dictionary,
    "province_lookup": batch.province_lookup,
    "recharge_totals": batch.recharge_totals,
    "volume_per_minute": batch.volume_per_minute,
    "province_hourly_failures": batch.province_hourly_failures,
    "province_order_stats": batch.province_order_stats,
    "hourly_flow": batch.hourly_flow,
    "top_provinces": batch.top_provinces,
    "hourly_success_rate": batch.hourly_success_rate,
    "unknown_province_codes": batch.unknown_province_codes,
    "daily_province_summary": batch.daily_province_summary,
    "result_code_breakdown": batch.result_code_breakdown,
    "peak_minutes": batch.peak_minutes,
    "order_parse": batch.order_parse,
    "order_rejects": batch.order_rejects_query,
    "ip_range_load": batch.ip_range_load,
    "ip_range_rejects": batch.ip_range_rejects,
    "ip_number": batch.ip_number,
    "ip_geolocate": batch.ip_geolocate,
    "unlocated_orders": batch.unlocated_orders_query,
    "revenue_total": batch.revenue_total,
    "revenue_by_category": batch.revenue_by_category,
    "revenue_by_province": batch.revenue_by_province,
    "revenue_by_province_category": batch.revenue_by_province_category,
    "payment_parse": batch.payment_parse,
    "payment_rejects": batch.payment_rejects_query,
    "daily_payments": batch.daily_payments,
    "monthly_phone_average": batch.monthly_phone_average,
    "monthly_phone_recurrence": batch.monthly_phone_recurrence,
    "monthly_payments": batch.monthly_payments,
    "top_phones_by_month": batch.top_phones_by_month,
    "consumption_progress": batch.consumption_progress,
    "saved_positions": batch.saved_positions,
    "resume_positions": batch.resume_positions,
    "consumer_lag": batch.consumer_lag,
    "repeated_records": batch.repeated_records,
    "lateness_profile": batch.lateness_profile,
    "ingest_reconciliation": batch.ingest_reconciliation,
    "resume_from_saved_offsets": batch.resume_from_saved_offsets_batch,
    "notify_latency": batch.notify_latency,
    "province_hourly_success": batch.province_hourly_success,
    "category_hourly_revenue": batch.category_hourly_revenue,
    "province_daily_failure_trend": batch.province_daily_failure_trend,
    "phone_monthly_churn": batch.phone_monthly_churn,
    "failure_episodes": batch.failure_episodes,
    "hourly_volume_baseline": batch.hourly_volume_baseline,
    "category_affinity": batch.category_affinity,
    "daily_close_restatement": batch.daily_close_restatement,
    "recharge_retry_rate": batch.recharge_retry_rate,
    "legacy_payment_store": streams.legacy_payment_store,
    "payment_store_versions": payment_versions.payment_store_versions,
}

SQL = reference_sql()


def test_every_reference_has_a_query():
    assert set(SQL) <= set(QUERIES)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(SQL))
def test_matches_reference_sql(spark, data_root, folder, name):
    data_dir = os.path.join(data_root, folder)
    if not os.path.isdir(data_dir):
        pytest.skip(f"no {folder} tables")
    df = QUERIES[name](spark, data_dir)
    columns, expected = duckdb_rows(data_dir, SQL[name])
    assert df.columns == columns
    problems = diff(df.collect(), expected)
    assert not problems, problems
