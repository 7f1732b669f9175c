"""Each job equals its DuckDB statement over the same tables, as a multiset."""

import pytest

from lakeshore.plans import feed, history, nps, price_audits, prices, search, sessions, trips
from lakeshore.streaming import jobs as streams
from oracle import diff, duckdb_over, rows_of_duckdb, rows_of_spark

CASES = [
    (trips.hourly_trip_report_job, trips.HOURLY_TRIP_REPORT_SQL),
    (trips.trip_enrich_job, trips.TRIP_ENRICH_SQL),
    (trips.trip_station_report_job, trips.TRIP_STATION_REPORT_SQL),
    (trips.stage_file_listing_job, trips.STAGE_FILE_LISTING_SQL),
    (trips.trip_rows_delete_job, trips.TRIP_ROWS_DELETE_SQL),
    (prices.day_range_extract_job, prices.DAY_RANGE_EXTRACT_SQL),
    (prices.prices_daily_replace_job, prices.PRICES_DAILY_REPLACE_SQL),
    (history.session_history_build_job, history.SESSION_HISTORY_BUILD_SQL),
    (search.search_request_batch_job, search.SEARCH_REQUEST_BATCH_SQL),
    (nps.monthly_nps_job, nps.MONTHLY_NPS_SQL),
    (nps.nps_load_audit_summary_job, nps.MONTHLY_NPS_SQL),
    (nps.nps_null_audit_job, nps.NPS_NULL_AUDIT_SQL),
    (nps.nps_range_audit_job, nps.NPS_RANGE_AUDIT_SQL),
    (nps.nps_duplicate_id_audit_job, nps.NPS_DUPLICATE_ID_AUDIT_SQL),
    (sessions.session_join_job, sessions.SESSION_JOIN_SQL),
    (sessions.session_row_number_job, sessions.SESSION_ROW_NUMBER_SQL),
    (sessions.session_duplicate_count_job, sessions.SESSION_DUPLICATE_COUNT_SQL),
    (sessions.session_dedup_summary_job, sessions.SESSION_DEDUP_SUMMARY_SQL),
    (sessions.session_not_null_test_job, sessions.SESSION_NOT_NULL_TEST_SQL),
    (sessions.session_unique_test_job, sessions.SESSION_UNIQUE_TEST_SQL),
    (sessions.weekly_active_users_job, sessions.WEEKLY_ACTIVE_USERS_SQL),
    (sessions.monthly_active_users_job, sessions.MONTHLY_ACTIVE_USERS_SQL),
    (sessions.session_column_contract_job, sessions.SESSION_COLUMN_CONTRACT_SQL),
    (sessions.session_load_dedup_summary_job, sessions.SESSION_LOAD_DEDUP_SUMMARY_SQL),
    (prices.daily_series_extract_job, prices.DAILY_SERIES_EXTRACT_SQL),
    (prices.price_history_merge_job, prices.PRICE_HISTORY_MERGE_SQL),
    (prices.latest_90_bars_job, prices.LATEST_90_BARS_SQL),
    (prices.prices_full_refresh_job, prices.PRICES_FULL_REFRESH_SQL),
    (prices.prices_daily_backfill_job, prices.PRICES_DAILY_BACKFILL_SQL),
    (history.snapshot_initial_job, history.SNAPSHOT_INITIAL_SQL),
    (history.snapshot_daily_replay_job, history.SNAPSHOT_DAILY_REPLAY_SQL),
    (feed.reviews_feed_export_job, feed.REVIEWS_FEED_SQL),
    (feed.feed_ingest_last_put_job, feed.FEED_INGEST_LAST_PUT_SQL),
    (search.review_terms_job, search.POSTINGS_SQL),
    (search.review_term_document_frequency_job, search.DOCUMENT_FREQUENCY_SQL),
    (search.review_field_lengths_job, search.FIELD_LENGTHS_SQL),
    (search.query_term_match_job, search.QUERY_TERM_MATCH_SQL),
    (search.keyword_search_bm25_job, search.bm25_sql(require_all=False)),
    (search.keyword_search_all_terms_job, search.bm25_sql(require_all=True)),
    (search.vector_nearest_neighbors_job, search.nearest_sql(100)),
    (search.semantic_search_job, search.SEMANTIC_SEARCH_SQL),
    (search.doc_lookup_by_id_job, search.DOC_LOOKUP_SQL),
    (search.recommend_similar_for_seeds_job, search.RECOMMEND_SIMILAR_SQL),
    (search.similar_items_all_products_job, search.SIMILAR_ITEMS_SQL),
    (trips.trip_station_hourly_report_job, trips.TRIP_STATION_HOURLY_REPORT_SQL),
    (trips.station_daily_balance_job, trips.STATION_DAILY_BALANCE_SQL),
    (sessions.user_retention_cohorts_job, sessions.USER_RETENTION_COHORTS_SQL),
    (sessions.active_user_models_build_job, sessions.ACTIVE_USER_MODELS_SQL),
    (price_audits.price_download_gaps_job, price_audits.PRICE_DOWNLOAD_GAPS_SQL),
    (price_audits.price_source_reconciliation_job, price_audits.PRICE_SOURCE_RECONCILIATION_SQL),
    (search.hybrid_search_job, search.HYBRID_SEARCH_SQL),
    (search.product_review_summary_job, search.PRODUCT_REVIEW_SUMMARY_SQL),
    (streams.trip_hourly_stream_job, trips.HOURLY_TRIP_REPORT_SQL),
    (streams.nps_monthly_stream_job, nps.MONTHLY_NPS_SQL),
    (streams.quote_days_stream_upsert_job, streams.QUOTE_DAYS_UPSERT_SQL),
    (streams.feed_stream_ingest_job, feed.FEED_INGEST_LAST_PUT_SQL),
]


@pytest.fixture(scope="module")
def con(sf001):
    return duckdb_over(sf001)


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_job_matches_sql(spark, sf001, con, job, sql):
    assert diff(rows_of_spark(job(spark, sf001)), rows_of_duckdb(con, sql)) is None


def test_trip_stream_load_equals_lenient_parse(spark, sf001):
    streamed = streams.trip_stage_stream_load_job(spark, sf001)
    parsed = trips.trip_csv_lenient_parse_job(spark, sf001).select(*streamed.columns)
    assert rows_of_spark(streamed) == rows_of_spark(parsed)


def test_copy_once_and_forced(spark, sf001):
    parsed = trips.trip_csv_lenient_parse_job(spark, sf001).groupBy("file_path").count()
    kept = {r["file_path"]: r["count"] for r in parsed.collect()}
    once = {r["file_path"]: r["rows_in_table"] for r in trips.stage_copy_once_job(spark, sf001).collect()}
    forced = {r["file_path"]: r["rows_in_table"] for r in trips.stage_copy_forced_job(spark, sf001).collect()}
    assert once == kept and forced == {k: 2 * v for k, v in kept.items()}


def test_staged_load_reports_equal_report_over_parsed_lines(spark, sf001):
    from lakeshore.operators.reports import hourly_trip_report
    from lakeshore.sources.stage import lenient_trip_records
    from lakeshore.sources.tables import read_table

    expected = rows_of_spark(hourly_trip_report(lenient_trip_records(read_table(spark, sf001, "staged_trip_lines"))))
    assert rows_of_spark(trips.trip_stage_load_hourly_report_job(spark, sf001)) == expected
    assert rows_of_spark(trips.trip_daily_incremental_report_job(spark, sf001)) == expected


@pytest.mark.parametrize("exact_job,approx_job", [
    (sessions.monthly_active_users_job, sessions.approx_monthly_active_users_job),
    (sessions.weekly_active_users_job, sessions.approx_weekly_active_users_job)], ids=["month", "week"])
@pytest.mark.parametrize("folder", ["sf0.01", "sf0.1"])
def test_approx_active_users_error(spark, data_dir, folder, exact_job, approx_job):
    import os
    base = os.path.join(data_dir, folder)
    exact, approx = (dict(map(tuple, job(spark, base).collect())) for job in (exact_job, approx_job))
    assert set(approx) == set(exact)
    for period, n in exact.items():
        if n < 100:
            assert approx[period] == n
        else:
            assert abs(approx[period] - n) <= 0.05 * n


def test_day_by_day_runs_equal_backfill(spark, data_dir):
    import os
    from pyspark.sql import functions as F
    from lakeshore.sources import stage
    from lakeshore.sources.tables import read_table
    from lakeshore.tables import Warehouse

    base = os.path.join(data_dir, "odd")
    lines = read_table(spark, base, "staged_trip_lines")
    days = [r[0] for r in stage.list_stage_files(lines).select(F.to_date("modified_at")).distinct()
            .orderBy(1).collect()]
    daily_wh = Warehouse.scratch(spark, "trips")
    trips.prepare_trip_tables(daily_wh, replace=True)
    for day in days + days[-1:]:
        trips.load_staging_day(daily_wh, lines, day)
    daily = daily_wh.read(daily_wh.table("analytics", "hourly_trip_report_daily"))

    back_wh = Warehouse.scratch(spark, "trips")
    trips.prepare_trip_tables(back_wh, replace=True)
    trips._load_new_files(back_wh, lines, stage.list_stage_files(lines))
    partials = back_wh.read(back_wh.table("analytics", "hourly_trip_partials"))
    backfill = trips._daily_reports(partials, days)
    assert rows_of_spark(daily) == rows_of_spark(backfill.select(*daily.columns))
    loaded = daily_wh.read(daily_wh.table("raw", "trip_data")).count()
    assert loaded == back_wh.read(back_wh.table("raw", "trip_data")).count()
