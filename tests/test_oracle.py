"""Each job against its reference SQL in DuckDB, over the sf0.01 tables."""

import json

import pytest

from facetflow.plans import delivery, documents, facts, log_store, logs, payment_history, payments, runs, sales, sensors
from facetflow.streaming import jobs
from oracle import assert_same, data_dir, duck_rows

CASES = [
    (facts.typed_index_facets, facts.TYPED_FACETS_SQL),
    (facts.ranked_report, facts.RANKED_REPORT_SQL),
    (facts.keyword_filter_facets, facts.KEYWORD_FILTER_FACETS_SQL),
    (facts.category_counts, facts.CATEGORY_COUNTS_SQL),
    (facts.unknown_states, facts.UNKNOWN_STATES_SQL),
    (facts.state_region_totals, facts.STATE_REGION_TOTALS_SQL),
    (facts.fact_quality_checks, facts.FACT_QUALITY_CHECKS_SQL),
    (facts.batch_idempotent_load, facts.BATCH_IDEMPOTENT_LOAD_SQL),
    (facts.state_totals_merge, facts.STATE_TOTALS_MERGE_SQL),
    (facts.partitioned_state_write, facts.PARTITIONED_STATE_WRITE_SQL),
    (facts.object_store_roundtrip, facts.OBJECT_STORE_ROUNDTRIP_SQL),
    (facts.jdbc_roundtrip, facts.COLOR_TOTALS_SQL),
    (jobs.stream_state_totals, facts.STATE_TOTALS_SQL),
    (runs.run_kpis, runs.RUN_KPIS_SQL),
    (runs.run_alerts, runs.RUN_ALERTS_SQL),
    (sales.sales_by_region, sales.SALES_BY_REGION_SQL),
    (sales.top_products, sales.TOP_PRODUCTS_SQL),
    (sales.revenue_by_category, sales.REVENUE_BY_CATEGORY_SQL),
    (sales.sales_trend, sales.SALES_TREND_SQL),
    (payments.user_profile, payments.USER_PROFILE_SQL),
    (payments.user_risk_score, payments.USER_RISK_SCORE_SQL),
    (payments.amount_zscore_outliers, payments.AMOUNT_ZSCORE_OUTLIERS_SQL),
    (jobs.stream_user_spend, payments.STREAM_USER_SPEND_SQL),
    (logs.log_severity_counts, logs.LOG_SEVERITY_COUNTS_SQL),
    (jobs.stream_log_severity_counts, logs.LOG_SEVERITY_COUNTS_SQL),
    (logs.service_health_daily, logs.SERVICE_HEALTH_DAILY_SQL),
    (logs.log_error_search, logs.LOG_ERROR_SEARCH_SQL),
    (sensors.sensor_decode_quarantine, sensors.SENSOR_DECODE_QUARANTINE_SQL),
    (sensors.sensor_outages, sensors.SENSOR_OUTAGES_SQL),
    (logs.log_error_signatures, logs.LOG_ERROR_SIGNATURES_SQL),
    (payments.payment_fraud_alerts, payments.PAYMENT_FRAUD_ALERTS_SQL),
    (sensors.device_stats, sensors.DEVICE_STATS_SQL),
    (sensors.threshold_alerts, sensors.THRESHOLD_ALERTS_SQL),
    (sensors.sensor_daily_windows, sensors.SENSOR_DAILY_WINDOWS_SQL),
    (sensors.sensor_sliding_windows, sensors.SENSOR_SLIDING_WINDOWS_SQL),
    (sensors.geo_grid, sensors.GEO_GRID_SQL),
    (sensors.late_sensor_readings, sensors.LATE_SENSOR_READINGS_SQL),
    (sensors.sensor_message_dedup, sensors.SENSOR_MESSAGE_DEDUP_SQL),
    (sensors.topic_message_counts, sensors.TOPIC_MESSAGE_COUNTS_SQL),
    (jobs.device_latest_upsert, sensors.DEVICE_LATEST_SQL),
    (jobs.sensor_stream_resume, sensors.SENSOR_STREAM_RESUME_SQL),
    (documents.doc_term_frequencies, documents.DOC_TERM_FREQUENCIES_SQL),
    (documents.doc_text_search, documents.DOC_TEXT_SEARCH_SQL),
    (documents.doc_search_index, documents.DOC_SEARCH_INDEX_SQL),
    (payments.payment_text_search, payments.PAYMENT_TEXT_SEARCH_SQL),
    (logs.log_text_search, logs.LOG_TEXT_SEARCH_SQL),
    (documents.conform_six_type_docs, documents.CONFORM_SIX_TYPE_DOCS_SQL),
    (documents.doc_reject_summary, documents.DOC_REJECT_SUMMARY_SQL),
    (documents.six_type_index_load, documents.SIX_TYPE_INDEX_LOAD_SQL),
    (jobs.sensor_stream_daily_windows, sensors.SENSOR_STREAM_DAILY_WINDOWS_SQL),
    (sensors.sensor_topic_roundtrip, sensors.SENSOR_TOPIC_ROUNDTRIP_SQL),
    (facts.bulk_ndjson_export, facts.BULK_NDJSON_EXPORT_SQL),
    (facts.verify_published, facts.VERIFY_PUBLISHED_SQL),
    (delivery.gated_file_load, delivery.GATED_FILE_LOAD_SQL),
    (log_store.log_daily_index_load, log_store.LOG_DAILY_INDEX_LOAD_SQL),
    (payment_history.payment_history_features, payment_history.PAYMENT_HISTORY_FEATURES_SQL),
    (sales.sales_cube, sales.SALES_CUBE_SQL),
    (sensors.sensor_hourly_series, sensors.SENSOR_HOURLY_SERIES_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[f"{j.__module__.split('.')[-1]}.{j.__name__}" for j, _ in CASES])
@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_matches_reference_sql(spark, job, sql, scale):
    tables = data_dir(scale)
    assert_same(job(spark, tables), sql, tables)


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_order_documents_match_reference_sql(spark, scale):
    cols, want = duck_rows(sales.ORDER_SEARCH_DOCUMENTS_SQL, data_dir(scale))
    got = sales.order_search_documents(spark, data_dir(scale)).select(*cols).collect()
    plain = [(*row[:-1], [item.asDict() for item in row["items"]]) for row in got]
    assert sorted(map(repr, plain)) == sorted(repr((*row[:-1], json.loads(row[-1]))) for row in want)
