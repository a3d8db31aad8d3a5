"""Every job that has a closed form is compared with its DuckDB reference query."""

from __future__ import annotations

import pytest

from tests.oracle import assert_same, duck
from tickpanel.plans import (
    baselines,
    distributions,
    drift,
    evaluation,
    fundamentals,
    indicators,
    ingest,
    sentiment,
    signals,
    splits,
    studies,
    targets,
    trading,
)

CASES = [
    (drift.feature_drift, drift.FEATURE_DRIFT_SQL),
    (indicators.sma_features, indicators.SMA_FEATURES_SQL),
    (indicators.sma_unshifted, indicators.SMA_UNSHIFTED_SQL),
    (indicators.ema_features, indicators.EMA_FEATURES_SQL),
    (indicators.rsi_14, indicators.RSI_14_SQL),
    (indicators.macd_features, indicators.MACD_FEATURES_SQL),
    (indicators.bollinger_bands, indicators.BOLLINGER_BANDS_SQL),
    (indicators.volume_ratio, indicators.VOLUME_RATIO_SQL),
    (indicators.lagged_returns, indicators.LAGGED_RETURNS_SQL),
    (indicators.volatility_20d, indicators.VOLATILITY_20D_SQL),
    (indicators.daily_return, indicators.DAILY_RETURN_SQL),
    (targets.future_returns, targets.FUTURE_RETURNS_SQL),
    (targets.next_close_target, targets.NEXT_CLOSE_TARGET_SQL),
    (targets.direction_target, targets.DIRECTION_TARGET_SQL),
    (targets.binary_target, targets.BINARY_TARGET_SQL),
    (targets.fixed_pct_target, targets.FIXED_PCT_TARGET_SQL),
    (targets.deadzone_target, targets.DEADZONE_TARGET_SQL),
    (targets.updown_target, targets.UPDOWN_TARGET_SQL),
    (targets.quantile_target, targets.QUANTILE_TARGET_SQL),
    (targets.tails_target, targets.TAILS_TARGET_SQL),
    (splits.fixed_date_split, splits.FIXED_DATE_SPLIT_SQL),
    (splits.distinct_date_split, splits.DISTINCT_DATE_SPLIT_SQL),
    (splits.expanding_folds, splits.EXPANDING_FOLDS_SQL),
    (splits.robust_scaling, splits.ROBUST_SCALING_SQL),
    (splits.standard_scaling, splits.STANDARD_SCALING_SQL),
    (distributions.return_quantiles, distributions.RETURN_QUANTILES_SQL),
    (distributions.return_histogram, distributions.RETURN_HISTOGRAM_SQL),
    (distributions.return_box_by_sector, distributions.RETURN_BOX_BY_SECTOR_SQL),
    (distributions.fundamental_correlations, distributions.FUNDAMENTAL_CORRELATIONS_SQL),
    (distributions.most_covered_ticker_series, distributions.MOST_COVERED_TICKER_SERIES_SQL),
    (evaluation.forecast_regression_metrics, evaluation.FORECAST_REGRESSION_METRICS_SQL),
    (evaluation.forecast_direction_metrics, evaluation.FORECAST_DIRECTION_METRICS_SQL),
    (evaluation.forecast_auc, evaluation.FORECAST_AUC_SQL),
    (evaluation.forecast_auc_by_sector, evaluation.FORECAST_AUC_BY_SECTOR_SQL),
    (evaluation.forecast_residuals, evaluation.FORECAST_RESIDUALS_SQL),
    (evaluation.forecast_confusion_3class, evaluation.FORECAST_CONFUSION_3CLASS_SQL),
    (evaluation.pooled_threshold_accuracy, evaluation.POOLED_THRESHOLD_ACCURACY_SQL),
    (evaluation.backtest_pooled, evaluation.BACKTEST_POOLED_SQL),
    (evaluation.backtest_by_date, evaluation.BACKTEST_BY_DATE_SQL),
    (ingest.bars_quality_profile, ingest.BARS_QUALITY_PROFILE_SQL),
    (ingest.duplicate_bar_keys, ingest.DUPLICATE_BAR_KEYS_SQL),
    (ingest.news_text_prep, ingest.NEWS_TEXT_PREP_SQL),
    (ingest.unmapped_tickers, ingest.UNMAPPED_TICKERS_SQL),
    (ingest.panel_row_accounting, ingest.PANEL_ROW_ACCOUNTING_SQL),
    (ingest.sector_panel_counts, ingest.SECTOR_PANEL_COUNTS_SQL),
    (sentiment.headline_scores, sentiment.HEADLINE_SCORES_SQL),
    (sentiment.daily_sentiment_stats, sentiment.DAILY_SENTIMENT_STATS_SQL),
    (sentiment.daily_sentiment_mean, sentiment.DAILY_SENTIMENT_MEAN_SQL),
    (sentiment.sentiment_on_bars, sentiment.SENTIMENT_ON_BARS_SQL),
    (sentiment.sector_sentiment_mean, sentiment.SECTOR_SENTIMENT_MEAN_SQL),
    (sentiment.sentiment_label_shares, sentiment.SENTIMENT_LABEL_SHARES_SQL),
    (sentiment.news_source_coverage, sentiment.NEWS_SOURCE_COVERAGE_SQL),
    (fundamentals.fundamentals_asof_daily, fundamentals.FUNDAMENTALS_ASOF_DAILY_SQL),
    (fundamentals.fundamentals_point_in_time, fundamentals.FUNDAMENTALS_POINT_IN_TIME_SQL),
    (trading.trade_ledger, trading.TRADE_LEDGER_SQL),
    (trading.sector_bar_sample, trading.SECTOR_BAR_SAMPLE_SQL),  # small sets are drawn whole
    (trading.label_agreement, trading.LABEL_AGREEMENT_SQL),
    (fundamentals.fundamentals_daily_dense, fundamentals.FUNDAMENTALS_DAILY_DENSE_SQL),
    (baselines.random_walk_baseline, baselines.RANDOM_WALK_BASELINE_SQL),
    (baselines.ar1_baseline, baselines.AR1_BASELINE_SQL),
    (baselines.ar1_by_sector, baselines.AR1_BY_SECTOR_SQL),
    (baselines.baseline_fold_r2, baselines.BASELINE_FOLD_R2_SQL),
    (studies.forecast_rae_by_horizon, studies.FORECAST_RAE_BY_HORIZON_SQL),
    (studies.fundamentals_lookahead_audit, studies.FUNDAMENTALS_LOOKAHEAD_AUDIT_SQL),
    (studies.sentiment_event_study, studies.SENTIMENT_EVENT_STUDY_SQL),
    (signals.atr_adx, signals.ATR_ADX_SQL),
    (signals.decile_returns, signals.DECILE_RETURNS_SQL),
]

WRITING = [
    (ingest.bars_ingest, ingest.BARS_INGEST_SQL),
    (ingest.fundamentals_ingest, ingest.FUNDAMENTALS_INGEST_SQL),
    (ingest.news_ingest, ingest.NEWS_INGEST_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[f.__name__ for f, _ in CASES])
def test_small(spark, sf_small, job, sql):
    assert_same(job(spark, sf_small).toPandas(), duck(sf_small, sql))


@pytest.mark.parametrize("job,sql", CASES, ids=[f.__name__ for f, _ in CASES])
def test_odd(spark, odd_dir, job, sql):
    assert_same(job(spark, odd_dir).toPandas(), duck(odd_dir, sql))


@pytest.mark.parametrize("job,sql", WRITING, ids=[f.__name__ for f, _ in WRITING])
def test_ingest_written_table(spark, odd_dir, scratch, job, sql):
    got = job(spark, odd_dir, out_dir=f"{scratch}/out").toPandas()
    assert_same(got, duck(odd_dir, sql))
    again = job(spark, odd_dir, out_dir=f"{scratch}/out").toPandas()
    assert_same(again, got)
