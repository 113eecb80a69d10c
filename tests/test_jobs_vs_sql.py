"""Each job that has reference SQL returns the same rows as DuckDB running it.

The SQL is stated beside each job in the library and runs over the input
tables registered as DuckDB views under their own names. Rows are compared
as multisets, doubles rounded to 6 places. Both the small scale and the
deliberately dirty copy of the tables (nulls, repeated rows and keys) are
used.
"""

from __future__ import annotations

import os

import pytest

from compare import assert_same, duck, tables_root
from tonetide.plans import activity, assets, fits, forecasts, foresight, prices, snapshots, tone, vocabulary
from tonetide.streaming import jobs as streams

CASES = [
    (tone.daily_tone_and_price, tone.DAILY_TONE_AND_PRICE_SQL),
    (tone.filter_topic_comments, tone.FILTER_TOPIC_COMMENTS_SQL),
    (tone.comment_days_job, tone.COMMENT_DAYS_SQL),
    (tone.tokenize_text, tone.TOKENIZE_TEXT_SQL),
    (tone.criterion_words, tone.CRITERION_WORDS_SQL),
    (tone.score_comments, tone.SCORE_COMMENTS_SQL),
    (tone.lexicon_normalized, tone.LEXICON_NORMALIZED_SQL),
    (tone.latest_comment_snapshots, tone.LATEST_COMMENT_SNAPSHOTS_SQL),
    (tone.daily_tone_deduped, tone.DAILY_TONE_DEDUPED_SQL),
    (tone.daily_tone_partitioned_write, tone.DAILY_TONE_PARTITIONED_WRITE_SQL),
    (tone.tone_in_window, tone.TONE_IN_WINDOW_SQL),
    (tone.daily_tone_all_criteria, tone.DAILY_TONE_ALL_CRITERIA_SQL),
    (tone.topic_share_by_day, tone.TOPIC_SHARE_BY_DAY_SQL),
    (tone.comment_volume_spikes, tone.COMMENT_VOLUME_SPIKES_SQL),
    (tone.top_tone_words_by_day, tone.TOP_TONE_WORDS_BY_DAY_SQL),
    (tone.lexicon_word_hits, tone.LEXICON_WORD_HITS_SQL),
    (tone.daily_text_profile, tone.DAILY_TEXT_PROFILE_SQL),
    (fits.tone_price_fit, fits.TONE_PRICE_FIT_SQL),
    (fits.tone_price_fit_stats, fits.TONE_PRICE_FIT_STATS_SQL),
    (fits.regress_price_on_tone, fits.REGRESS_PRICE_ON_TONE_SQL),
    (fits.rolling_tone_price_fit, fits.ROLLING_TONE_PRICE_FIT_SQL),
    (foresight.daily_tone_as_known, foresight.DAILY_TONE_AS_KNOWN_SQL),
    (foresight.tone_portfolio_backtest, foresight.TONE_PORTFOLIO_BACKTEST_SQL),
    (foresight.words_before_price_moves, foresight.WORDS_BEFORE_PRICE_MOVES_SQL),
    (forecasts.walk_forward_return_forecast, forecasts.WALK_FORWARD_RETURN_FORECAST_SQL),
    (forecasts.tone_price_break_date, forecasts.TONE_PRICE_BREAK_DATE_SQL),
    (forecasts.record_weighted_tone, forecasts.RECORD_WEIGHTED_TONE_SQL),
    (vocabulary.suggested_topic_keywords, vocabulary.SUGGESTED_TOPIC_KEYWORDS_SQL),
    (vocabulary.learned_abbreviations, vocabulary.LEARNED_ABBREVIATIONS_SQL),
    (snapshots.purge_withdrawn_comments, snapshots.PURGE_WITHDRAWN_COMMENTS_SQL),
    (prices.clean_price_export, prices.CLEAN_PRICE_EXPORT_SQL),
    (prices.clean_price_quotes, prices.CLEAN_PRICE_QUOTES_SQL),
    (prices.ingest_price_payloads, prices.INGEST_PRICE_PAYLOADS_SQL),
    (prices.rejected_price_payloads, prices.REJECTED_PRICE_PAYLOADS_SQL),
    (prices.current_bars_from_payloads, prices.CURRENT_BARS_FROM_PAYLOADS_SQL),
    (prices.payload_coverage, prices.PAYLOAD_COVERAGE_SQL),
    (prices.first_bar_days, prices.FIRST_BAR_DAYS_SQL),
    (prices.bar_quality_issues, prices.BAR_QUALITY_ISSUES_SQL),
    (prices.reconcile_quotes_with_bars, prices.RECONCILE_QUOTES_WITH_BARS_SQL),
    (prices.consolidated_daily_prices, prices.CONSOLIDATED_DAILY_PRICES_SQL),
    (prices.bars_round_trip_csv, prices.BARS_ROUND_TRIP_CSV_SQL),
    (prices.rolling_price_volatility, prices.ROLLING_PRICE_VOLATILITY_SQL),
    (assets.asset_mentions_daily, assets.ASSET_MENTIONS_DAILY_SQL),
    (assets.daily_tone_and_price_by_asset, assets.DAILY_TONE_AND_PRICE_BY_ASSET_SQL),
    (assets.board_asset_share_daily, assets.BOARD_ASSET_SHARE_DAILY_SQL),
    (assets.tone_vs_next_day_return, assets.TONE_VS_NEXT_DAY_RETURN_SQL),
    (assets.rolling_tone_return_correlation, assets.ROLLING_TONE_RETURN_CORRELATION_SQL),
    (assets.tone_event_window, assets.TONE_EVENT_WINDOW_SQL),
    (assets.tone_return_lead_lag, assets.TONE_RETURN_LEAD_LAG_SQL),
    (assets.weekly_tone_and_return, assets.WEEKLY_TONE_AND_RETURN_SQL),
    (activity.thread_tone, activity.THREAD_TONE_SQL),
    (activity.board_daily_tone, activity.BOARD_DAILY_TONE_SQL),
    (activity.author_activity, activity.AUTHOR_ACTIVITY_SQL),
    (activity.hot_thread_hourly_tone, activity.HOT_THREAD_HOURLY_TONE_SQL),
    (activity.scrape_lag_by_day, activity.SCRAPE_LAG_BY_DAY_SQL),
    (snapshots.upsert_comment_snapshots, tone.LATEST_COMMENT_SNAPSHOTS_SQL),
    (streams.stream_comment_snapshots, tone.LATEST_COMMENT_SNAPSHOTS_SQL),
    (streams.stream_price_payloads, prices.CURRENT_BARS_FROM_PAYLOADS_SQL),
    (streams.stream_board_daily_tone, activity.BOARD_DAILY_TONE_SQL),
    (streams.stream_asset_mentions_daily, assets.ASSET_MENTIONS_DAILY_SQL),
]

SCALES = ("odd", "sf0.001")


@pytest.fixture(scope="module")
def connections():
    return {s: duck(os.path.join(tables_root(), s)) for s in SCALES}


@pytest.mark.parametrize("scale", SCALES)
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_job_matches_sql(spark, connections, scale, job, sql):
    tables_dir = os.path.join(tables_root(), scale)
    assert_same(job(spark, tables_dir), connections[scale], sql)
