"""Every job with reference SQL returns exactly the rows of that SQL (as a multiset),
on the small sample tables and on the table copy with nulls and repeated keys."""

import os

import pytest

from marketspark import jobs
from marketspark import reference_sql as R

from compare import diff, duck, rows_of_duck, rows_of_spark

CASES = {
    "decode_klines": (jobs.decode_klines_job, R.DECODED_KLINES_SQL),
    "decode_market_chart": (jobs.decode_market_chart_job, R.DECODED_MARKET_CHART_SQL),
    "decode_day_candles": (jobs.decode_day_candles_job, R.DECODED_DAY_CANDLES_SQL),
    "decode_stock_sentiment": (jobs.decode_stock_sentiment_job, R.DECODED_STOCK_SENTIMENT_SQL),
    "decode_crypto_sentiment": (jobs.decode_crypto_sentiment_job, R.DECODED_CRYPTO_SENTIMENT_SQL),
    "decode_spot_tickers": (jobs.decode_spot_tickers_job, R.SPOT_PRICES_SQL),
    "decode_gold_settlements": (jobs.decode_gold_settlements_job, R.GOLD_SETTLEMENTS_SQL),
    "extract_html_rate_table": (jobs.extract_html_rate_table_job, R.RATE_TABLE_ROWS_SQL),
    "extract_html_labelled_value": (jobs.extract_html_labelled_value_job, R.LABELLED_RATES_SQL),
    "extract_html_price": (jobs.extract_html_price_job, R.PAGE_PRICES_SQL),
    "assemble_pages": (jobs.assemble_pages_job, R.KEPT_PAGES_SQL),
    "decode_close_bars": (jobs.decode_close_bars_job, R.NAMED_CLOSES_SQL),
    "payload_validation": (jobs.payload_validation_job, R.PAYLOAD_CLASS_COUNTS_SQL),
    "fx_rate_history": (jobs.fx_rate_history_job, R.FX_RATE_HISTORY_SQL),
    "gold_local_history": (jobs.gold_local_history_job, R.GOLD_LOCAL_HISTORY_SQL),
    "coin_price_history": (jobs.coin_price_history_job, R.COIN_PRICE_HISTORY_SQL),
    "crypto_sentiment_table": (jobs.crypto_sentiment_table_job, R.CRYPTO_SENTIMENT_TABLE_SQL),
    "stock_panel": (jobs.stock_panel_job, R.STOCK_PANEL_SQL),
    "coin_panel": (jobs.coin_panel_job, R.COIN_PANEL_SQL),
    "volatility_refresh": (jobs.volatility_refresh_job, R.VOLATILITY_REFRESH_SQL),
    "coin_premium_history": (jobs.coin_premium_history_job, R.COIN_PREMIUM_HISTORY_SQL),
    "gold_premium_history": (jobs.gold_premium_history_job, R.GOLD_PREMIUM_HISTORY_SQL),
    "coin_premium_spot": (jobs.coin_premium_spot_job, R.COIN_PREMIUM_SPOT_SQL),
    "gold_premium_spot": (jobs.gold_premium_spot_job, R.GOLD_PREMIUM_SPOT_SQL),
    "premium_with_sentiment": (jobs.premium_with_sentiment_job, R.PREMIUM_WITH_SENTIMENT_SQL),
    "chart_stock_view": (jobs.chart_stock_view_job, R.CHART_STOCK_VIEW_SQL),
    "chart_crypto_view": (jobs.chart_crypto_view_job, R.CHART_CRYPTO_VIEW_SQL),
    "chart_premium_view": (jobs.chart_premium_view_job, R.CHART_PREMIUM_VIEW_SQL),
    "sentiment_cards": (jobs.sentiment_cards_job, R.SENTIMENT_CARDS_SQL),
    "sentiment_band": (jobs.sentiment_band_job, R.SENTIMENT_BANDS_SQL),
    "align_outer": (jobs.align_outer_job, R.ALIGNED_OUTER_SQL),
    "align_inner": (jobs.align_inner_job, R.ALIGNED_INNER_SQL),
    "forward_fill": (jobs.forward_fill_job, R.FORWARD_FILLED_SQL),
    "clip_to_anchor": (jobs.clip_to_anchor_job, R.CLIPPED_CLOSES_SQL),
    "map_symbols": (jobs.map_symbols_job, R.SYMBOL_MAP_SQL),
    "prefer_source": (jobs.prefer_source_job, R.PREFERRED_ROWS_SQL),
    "quote_with_fallback": (jobs.quote_with_fallback_job, R.RATE_WITH_FALLBACK_SQL),
    "require_all_inputs": (jobs.require_all_inputs_job, R.COMPLETE_ASSET_QUOTES_SQL),
    "append_batches": (jobs.append_batches_job, R.APPENDED_BATCHES_SQL),
    "last_n_periods": (jobs.last_n_periods_job, R.NEWEST_ROWS_SQL),
    "dedup_keep_last": (jobs.dedup_keep_last_job, R.LAST_WRITTEN_SQL),
    "dedup_keep_first": (jobs.dedup_keep_first_job, R.FIRST_LANDED_CLOSES_SQL),
    "latest_valid": (jobs.latest_valid_job, R.LATEST_SCORES_SQL),
    "last_close": (jobs.last_close_job, R.LAST_CLOSES_SQL),
    "series_extent": (jobs.series_extent_job, R.SERIES_EXTENTS_SQL),
    "calendar_spine": (jobs.calendar_spine_job, R.CALENDAR_SPINE_SQL),
    "align_to_calendar": (jobs.align_to_calendar_job, R.CALENDAR_ALIGNED_SQL),
    "check_calendar": (jobs.check_calendar_job, R.CALENDAR_ISSUES_SQL),
    "check_values": (jobs.check_values_job, R.VALUE_CHECKS_SQL),
    "rename_present": (jobs.rename_present_job, R.RENAMED_PANELS_SQL),
    "select_present": (jobs.select_present_job, R.SELECTED_PANEL_COLUMNS_SQL),
    "migrate_legacy_panel": (jobs.migrate_legacy_panel_job, R.MIGRATED_PANELS_SQL),
    "drop_classification": (jobs.drop_classification_job, R.PANELS_WITHOUT_CLASSIFICATION_SQL),
    "clean_numeric": (jobs.clean_numeric_job, R.CLEANED_CLOSES_SQL),
    "filter_run_date": (jobs.filter_run_date_job, R.RUN_DATE_ROWS_SQL),
    "filter_date_range": (jobs.filter_date_range_job, R.DATE_RANGE_ROWS_SQL),
    "trailing_window": (jobs.trailing_window_job, R.TRAILING_ROWS_SQL),
    "select_series": (jobs.select_series_job, R.SWITCHED_ON_SERIES_SQL),
    "require_rate": (jobs.require_rate_job, R.PRESENT_RATES_SQL),
    "sort_by_date": (jobs.sort_by_date_job, R.DATE_POSITIONS_SQL),
    "write_snapshot": (jobs.write_snapshot_job, R.SNAPSHOT_ROWS_SQL),
    "upsert_table": (jobs.upsert_table_job, R.UPSERTED_CLOSES_SQL),
    "scan_csv_lenient": (jobs.scan_csv_lenient_job, R.LENIENT_ROWS_SQL),
    "parse_date_text": (jobs.parse_date_text_job, R.PARSED_DATES_SQL),
    "parse_amount": (jobs.parse_amount_job, R.PARSED_AMOUNTS_SQL),
    "parse_prefix_number": (jobs.parse_prefix_number_job, R.PREFIX_NUMBERS_SQL),
    "to_points": (jobs.to_points_job, R.CHART_TEXT_POINTS_SQL),
    "first_number": (jobs.first_number_job, R.FIRST_NUMBERS_SQL),
    "round_half_even": (jobs.round_half_even_job, R.HALF_EVEN_ROUNDED_SQL),
    "round_exact_decimal": (jobs.round_exact_decimal_job, R.EXACT_ROUNDED_SQL),
    "format_date": (jobs.format_date_job, R.FORMATTED_DATES_SQL),
    "scan_catalog": (jobs.scan_catalog_job, R.CATALOG_SQL),
    "consolidate_panels": (jobs.consolidate_panels_job, R.CONSOLIDATED_PANELS_SQL),
    "stream_decode_payloads": (jobs.stream_decode_payloads_job, R.DECODED_VALUES_SQL),
    "incremental_refresh_stream": (jobs.incremental_refresh_stream_job, R.REFRESHED_PRICES_SQL),
    "refresh_all_full": (jobs.refresh_all_full_job, R.REFRESH_FULL_COUNTS_SQL),
    "coin_premium_by_coin": (jobs.coin_premium_by_coin_job, R.PREMIUM_BY_COIN_SQL),
    "premium_with_sentiment_by_coin": (jobs.premium_with_sentiment_by_coin_job,
                                       R.PREMIUM_WITH_SENTIMENT_BY_COIN_SQL),
    "premium_summary": (jobs.premium_summary_job, R.PREMIUM_SUMMARY_SQL),
    "premium_outliers": (jobs.premium_outliers_job, R.PREMIUM_OUTLIERS_SQL),
    "series_gaps": (jobs.series_gaps_job, R.SERIES_GAPS_SQL),
    "landing_lag": (jobs.landing_lag_job, R.LANDING_LAG_SQL),
    "bar_revisions": (jobs.bar_revisions_job, R.BAR_REVISIONS_SQL),
    "daily_run_audit": (jobs.daily_run_audit_job, R.DAILY_RUN_AUDIT_SQL),
    "gold_premium_audit": (jobs.gold_premium_audit_job, R.GOLD_PREMIUM_AUDIT_SQL),
    "intraday_premium": (jobs.intraday_premium_job, R.INTRADAY_PREMIUM_SQL),
    "live_premium_stream": (jobs.live_premium_stream_job, R.LIVE_PREMIUMS_SQL),
    "source_outages": (jobs.source_outages_job, R.SOURCE_OUTAGES_SQL),
    "refresh_changed_premiums": (jobs.refresh_changed_premiums_job, R.CHANGED_PREMIUMS_SQL),
    "price_versions": (jobs.price_versions_job, R.PRICE_VERSIONS_SQL),
    "premium_episodes": (jobs.premium_episodes_job, R.PREMIUM_EPISODES_SQL),
    "coin_peers": (jobs.coin_peers_job, R.COIN_PEERS_SQL),
    "fallback_check": (jobs.fallback_check_job, R.FALLBACK_CHECK_SQL),
    "sentiment_forward_returns": (jobs.sentiment_forward_returns_job, R.SENTIMENT_FORWARD_RETURNS_SQL),
}


@pytest.mark.slow
@pytest.mark.parametrize("sample", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(CASES))
def test_job_matches_sql(spark, data_dir, sample, name):
    root = os.path.join(data_dir, sample)
    job, sql = CASES[name]
    df = job(spark, root)
    got = rows_of_spark(df)
    want = rows_of_duck(duck(root), sql, df.columns)
    assert not diff(got, want), diff(got, want)
