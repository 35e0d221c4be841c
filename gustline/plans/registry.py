"""Named queries, by name, for tools that run them over a folder of tables."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from gustline.plans import fleet_queries as fleet
from gustline.plans import ingest_queries as ingest
from gustline.plans import job_queries as stored
from gustline.plans import model_queries as model
from gustline.plans import readings_queries as readings
from gustline.plans import stream_queries as streams

Query = Callable[[SparkSession, str], DataFrame]


def named_queries() -> dict[str, Query]:
    """Every query that needs nothing but the folder of tables."""
    return {
        "daily_distinct_timestamps": readings.daily_distinct_timestamps,
        "daily_distinct_timestamps_approx": readings.daily_distinct_timestamps_approx,
        "hourly_signal_averages": readings.hourly_signal_averages,
        "band_readings": readings.band_readings,
        "band_hourly": readings.band_hourly,
        "rename_by_mapping": readings.rename_by_mapping,
        "signals_long": readings.signals_long,
        "label_signals": readings.label_signals,
        "day_filter": readings.day_filter,
        "hourly_band_counts": readings.hourly_band_counts,
        "reading_band_counts": readings.reading_band_counts,
        "hours_changed_since": readings.hours_changed_since,
        "ingest_quality_counts": readings.ingest_quality_counts,
        "table_scan_readings": readings.table_scan_readings,
        "preview_readings": readings.preview_readings,
        "mapping_lookup": readings.mapping_lookup,
        "hour_of_day": readings.hour_of_day,
        "measure_coercion": readings.measure_coercion,
        "parse_signal_date": ingest.parse_signal_date,
        "parse_signal_ts": ingest.parse_signal_ts,
        "flatten_signals": ingest.flatten_signals,
        "json_encode_rows": ingest.json_encode_rows,
        "json_decode_messages": ingest.json_decode_messages,
        "audit_stamp": ingest.audit_stamp,
        "csv_to_readings_batch": ingest.csv_to_readings_batch,
        "topic_to_hourly_features": ingest.topic_to_hourly_features,
        "replay_topic_messages": ingest.replay_topic_messages,
        "quarantine_undecodable_messages": ingest.quarantine_undecodable_messages,
        "ingest_messages_to_readings": ingest.ingest_messages_to_readings,
        "signal_report": stored.signal_report,
        "hourly_features_refresh": stored.hourly_features_refresh,
        "readings_write_by_date": stored.readings_write_by_date,
        "status_index": model.status_index,
        "assemble_features": model.assemble_features,
        "hash_train_test_split": model.hash_train_test_split,
        "random_train_test_split": model.random_train_test_split,
        "ridge_fit_coefficients": model.ridge_fit_coefficients,
        "score_holdout": model.score_holdout,
        "holdout_rmse": model.holdout_rmse,
        "holdout_mae": model.holdout_mae,
        "predict_all_hours": model.predict_all_hours,
        "power_model_day_predictions": model.power_model_day_predictions,
        "power_model_random_split": model.power_model_random_split,
        "stream_subscribe_values": streams.stream_subscribe_values,
        "stream_copy_readings": streams.stream_copy_readings,
        "stream_hourly_averages": streams.stream_hourly_averages,
        "stream_daily_distinct_approx": streams.stream_daily_distinct_approx,
        "stream_label_signals": streams.stream_label_signals,
        "stream_ingest_quality_counts": streams.stream_ingest_quality_counts,
        "stream_hourly_features": streams.stream_hourly_features,
        "stream_unique_messages": streams.stream_unique_messages,
        "hourly_features_by_sender": ingest.hourly_features_by_sender,
        "turbine_hourly_features": fleet.turbine_hourly_features,
        "latest_turbine_readings": fleet.latest_turbine_readings,
        "turbine_daily_energy": fleet.turbine_daily_energy,
        "turbine_outages": fleet.turbine_outages,
        "turbine_power_curve": fleet.turbine_power_curve,
        "abnormal_power_readings": fleet.abnormal_power_readings,
        "next_hour_power_forecast": fleet.next_hour_power_forecast,
        "stream_turbine_status": fleet.stream_turbine_status,
        "nearest_own_reading": fleet.nearest_own_reading,
        "ten_minute_series": fleet.ten_minute_series,
        "readings_as_known_at": fleet.readings_as_known_at,
        "underperformance_onset": fleet.underperformance_onset,
        "stream_outage_alerts": fleet.stream_outage_alerts,
    }
