"""Catalogue of the named jobs, for the command line and the test suite."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from shelfcast.plans import baselines, deliveries, exploration, features, forecasting, model_reports, outlook, preparation, sequences, training
from shelfcast.streaming import jobs as streaming

Job = Callable[[SparkSession, str], DataFrame]

JOBS: dict[str, Job] = {
    # preparation and validation
    "ingest_sales_files": preparation.ingest_sales_files,
    "build_region_dataset": preparation.build_region_dataset,
    "cut_quarter_dataset": preparation.cut_quarter_dataset,
    "sample_region_rows": preparation.sample_region_rows,
    "top_families": preparation.top_families,
    "region_store_list": preparation.region_store_list,
    "enrich_region_rows": preparation.enrich_region_rows,
    "ingest_german_upload": preparation.ingest_german_upload,
    "union_sales_batches": preparation.union_sales_batches,
    "validate_sales_keys": preparation.validate_sales_keys,
    "validate_forecast_requests": preparation.validate_forecast_requests,
    "reconcile_planner_upload": preparation.reconcile_planner_upload,
    # deliveries
    "load_csv_deliveries": deliveries.load_csv_deliveries,
    "current_sales_snapshot": deliveries.current_sales_snapshot,
    # exploration
    "profile_sales_table": exploration.profile_sales_table,
    "sales_null_counts": exploration.sales_null_counts,
    "describe_unit_sales": exploration.describe_unit_sales,
    "approx_unit_sales_quartiles": exploration.approx_unit_sales_quartiles,
    "describe_oil_prices": exploration.describe_oil_prices,
    "family_value_counts": exploration.family_value_counts,
    "families_per_store": exploration.families_per_store,
    "series_coverage": exploration.series_coverage,
    "series_gap_report": exploration.series_gap_report,
    "coverage_distribution": exploration.coverage_distribution,
    "daily_totals": exploration.daily_totals,
    "daily_totals_by_family": exploration.daily_totals_by_family,
    "weekday_totals": exploration.weekday_totals,
    "promo_effect": exploration.promo_effect,
    "promo_by_weekday": exploration.promo_by_weekday,
    "promo_by_family": exploration.promo_by_family,
    "sparsest_series": exploration.sparsest_series,
    "explore_quality_report": exploration.explore_quality_report,
    "differenced_daily_totals": exploration.differenced_daily_totals,
    "autocorrelation_daily_totals": exploration.autocorrelation_daily_totals,
    "autocorrelation_per_store": exploration.autocorrelation_per_store,
    # baselines
    "lag7_baseline_eval": baselines.lag7_baseline_eval,
    "store_weekday_means": baselines.store_weekday_means,
    "weekday_mean_baseline_eval": baselines.weekday_mean_baseline_eval,
    "weekday_baseline_mae_by_store": baselines.weekday_baseline_mae_by_store,
    "weekday_baseline_six_metrics": baselines.weekday_baseline_six_metrics,
    "lag7_baseline_per_series": baselines.lag7_baseline_per_series,
    "daily_error_lag7": baselines.daily_error_lag7,
    "metrics_by_family_lag7": baselines.metrics_by_family_lag7,
    "approx_error_medians": baselines.approx_error_medians,
    "first_test_pairs": baselines.first_test_pairs,
    "croston_forecast_all_series": baselines.croston_forecast_all_series,
    "choose_series_forecast": baselines.choose_series_forecast,
    # features
    "calendar_features": features.calendar_features,
    "lag_features": features.lag_features,
    "rolling_mean_feature": features.rolling_mean_feature,
    "feature_matrix_week2": features.feature_matrix_week2,
    "feature_matrix_week3": features.feature_matrix_week3,
    "densify_item_series": features.densify_item_series,
    "calendar_lags_dense": features.calendar_lags_dense,
    "family_sequences": features.family_sequences,
    "assign_cv_folds": features.assign_cv_folds,
    "forecast_window_rows": features.forecast_window_rows,
    "oil_price_features": features.oil_price_features,
    "promo_share_features": features.promo_share_features,
    # forecasting
    "store_total_series": forecasting.store_total_series,
    "store_family_series": forecasting.store_family_series,
    "eligible_items": forecasting.eligible_items,
    "forecast_series_gaps": forecasting.forecast_series_gaps,
    "backtest_all_levels_lag7": forecasting.backtest_all_levels_lag7,
    "backtest_requests_lag7": forecasting.backtest_requests_lag7,
    "forecast_summary_per_request": forecasting.forecast_summary_per_request,
    "answer_forecast_requests": forecasting.answer_forecast_requests,
    # models
    "train_week3_model": training.train_week3_model,
    "train_week2_model": training.train_week2_model,
    "feature_importance": training.feature_importance,
    "reload_model_scores": training.reload_model_scores,
    "score_all_rows": training.score_all_rows,
    "tune_week3_model": training.tune_week3_model,
    "compare_tuned_untuned": training.compare_tuned_untuned,
    "forecast_next_days": outlook.forecast_next_days,
    "rank_forecast_models": model_reports.rank_forecast_models,
    "monitor_model_error": model_reports.monitor_model_error,
    "compare_forecast_levels": model_reports.compare_forecast_levels,
    "measure_model_improvements": model_reports.measure_model_improvements,
    # sequence models
    "family_sequence_forecast": sequences.family_sequence_forecast,
    "sequence_forecast_all_series": sequences.sequence_forecast_all_series,
    # streaming
    "stream_ingest_upload": streaming.stream_ingest_upload,
    "stream_region_clean": streaming.stream_region_clean,
    "stream_store_daily_totals": streaming.stream_store_daily_totals,
}
