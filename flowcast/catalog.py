"""Registry of all jobs and reports that can be run on a data directory, keyed by name."""

from __future__ import annotations

from flowcast.plans.evaluation import accuracy, backtests
from flowcast.plans.forecasting import (
    challengers,
    coverage,
    derived,
    hindsight,
    publishing,
)
from flowcast.plans.forecasting import job as forecast_job
from flowcast.plans.forecasting import schedule as forecast_schedule
from flowcast.plans.ingest import archive, feed, registry
from flowcast.plans.quality import gates
from flowcast.plans.quality import readings as reading_quality
from flowcast.plans.quality import series as series_quality
from flowcast.plans.ridership import profiles, reports
from flowcast.plans.series import model_inputs, totals
from flowcast.plans.training import job as training_job
from flowcast.plans.training import resumable, upkeep, validation
from flowcast.plans.training import schedule as training_schedule
from flowcast.streaming import forecasts as live_forecasts
from flowcast.streaming import models as live_models
from flowcast.streaming import reporting as live_reporting
from flowcast.streaming import totals as live_totals

_ALL_QUERIES = (
    training_job.train_entry_models,
    training_job.train_exit_models,
    training_job.train_all_targets,
    training_job.train_from_archive,
    resumable.train_resume_after_stop,
    training_schedule.training_call_plan,
    upkeep.retrain_stale_models,
    upkeep.continue_stored_models,
    validation.holdout_station_forecasters,
    validation.tune_forecasters,
    validation.train_until_no_gain,
    validation.promote_better_models,
    forecast_job.forecast_entries,
    forecast_job.forecast_exits,
    forecast_job.forecast_nested,
    forecast_job.train_then_forecast,
    publishing.forecast_all_targets,
    publishing.forecast_after_retraining,
    publishing.forecast_after_feed,
    publishing.expand_and_label_runs,
    publishing.publish_forecast_runs,
    forecast_schedule.forecast_scheduled_calls,
    coverage.forecast_readiness,
    coverage.forecast_with_fallback,
    coverage.forecast_with_borrowed_model,
    hindsight.backfill_forecasts,
    hindsight.blend_forecasts,
    derived.forecast_intervals,
    derived.reconcile_granules,
    derived.line_forecast_totals,
    derived.crowding_alerts,
    challengers.smoothing_forecast,
    challengers.autoregressive_forecast,
    challengers.shared_network_forecaster,
    totals.totals_since_start,
    totals.totals_all_granules,
    model_inputs.station_series,
    model_inputs.series_stats,
    model_inputs.standardised_series,
    model_inputs.training_windows,
    model_inputs.training_batches,
    model_inputs.forecast_context,
    archive.archive_readings_by_day,
    feed.ingest_feed,
    feed.merge_feed_into_readings,
    feed.refresh_totals_from_feed,
    registry.import_model_store,
    accuracy.accuracy_by_station,
    accuracy.accuracy_by_horizon,
    accuracy.forecast_revisions,
    accuracy.skill_against_baselines,
    backtests.backtest_forecast,
    backtests.rolling_origin_backtest,
    backtests.stored_model_loss,
    backtests.forecast_context_variants,
    reading_quality.reading_quality_report,
    gates.silent_gates,
    reading_quality.totals_without_resends,
    reading_quality.totals_known_at_issue,
    reading_quality.approx_arrival_delay,
    reading_quality.approx_reporting_coverage,
    series_quality.series_gaps,
    series_quality.flat_series_runs,
    series_quality.flow_anomalies,
    series_quality.repair_series,
    series_quality.normalisation_drift,
    series_quality.series_autocorrelation,
    reports.weekly_profile,
    reports.daily_peak_hour,
    reports.network_flow_rollup,
    reports.busiest_stations_per_hour,
    reports.approx_flow_quantiles,
    profiles.approx_similar_stations,
    profiles.cluster_station_profiles,
    live_totals.stream_bucket_totals,
    live_totals.stream_feed_totals,
    live_totals.stream_sliding_hour_flow,
    live_forecasts.stream_live_forecast,
    live_forecasts.stream_forecast_errors,
    live_models.stream_model_updates,
    live_reporting.stream_late_readings,
    live_reporting.stream_reporting_sessions,
)

QUERIES = {query.__name__: query for query in _ALL_QUERIES}
