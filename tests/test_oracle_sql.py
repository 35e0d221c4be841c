"""Each query with a stated SQL result returns exactly those rows, on clean and odd tables."""

from __future__ import annotations

import pytest

from gustline.plans import ingest_queries as ingest
from gustline.plans import job_queries as stored
from gustline.plans import model_queries as model
from gustline.plans import readings_queries as readings
from gustline.plans import stream_queries as streams
from tests.compare import assert_same
from tests.conftest import tables_dir

CASES = {
    "daily_distinct_timestamps": (readings.daily_distinct_timestamps, readings.DAILY_DISTINCT_TIMESTAMPS_SQL),
    "hourly_signal_averages": (readings.hourly_signal_averages, readings.HOURLY_SIGNAL_AVERAGES_SQL),
    "band_readings": (readings.band_readings, readings.BAND_READINGS_SQL),
    "band_hourly": (readings.band_hourly, readings.BAND_HOURLY_SQL),
    "rename_by_mapping": (readings.rename_by_mapping, readings.RENAME_BY_MAPPING_SQL),
    "signals_long": (readings.signals_long, readings.SIGNALS_LONG_SQL),
    "label_signals": (readings.label_signals, readings.LABEL_SIGNALS_SQL),
    "day_filter": (readings.day_filter, readings.DAY_FILTER_SQL),
    "hourly_band_counts": (readings.hourly_band_counts, readings.HOURLY_BAND_COUNTS_SQL),
    "reading_band_counts": (readings.reading_band_counts, readings.READING_BAND_COUNTS_SQL),
    "hours_changed_since": (readings.hours_changed_since, readings.HOURS_CHANGED_SINCE_SQL),
    "ingest_quality_counts": (readings.ingest_quality_counts, readings.INGEST_QUALITY_COUNTS_SQL),
    "table_scan_readings": (readings.table_scan_readings, readings.TABLE_SCAN_READINGS_SQL),
    "mapping_lookup": (readings.mapping_lookup, readings.MAPPING_LOOKUP_SQL),
    "hour_of_day": (readings.hour_of_day, readings.HOUR_OF_DAY_SQL),
    "measure_coercion": (readings.measure_coercion, readings.MEASURE_COERCION_SQL),
    "parse_signal_date": (ingest.parse_signal_date, ingest.PARSE_SIGNAL_DATE_SQL),
    "parse_signal_ts": (ingest.parse_signal_ts, ingest.PARSE_SIGNAL_TS_SQL),
    "flatten_signals": (ingest.flatten_signals, ingest.FLATTEN_SIGNALS_SQL),
    "audit_stamp": (ingest.audit_stamp, ingest.AUDIT_STAMP_SQL),
    "json_encode_rows": (ingest.json_encode_rows, ingest.JSON_ENCODE_ROWS_SQL),
    "replay_topic_messages": (ingest.replay_topic_messages, ingest.REPLAY_TOPIC_MESSAGES_SQL),
    "topic_to_hourly_features": (ingest.topic_to_hourly_features, ingest.TOPIC_TO_HOURLY_FEATURES_SQL),
    "quarantine_undecodable_messages": (ingest.quarantine_undecodable_messages,
                                        ingest.QUARANTINE_UNDECODABLE_MESSAGES_SQL),
    "hourly_features_by_sender": (ingest.hourly_features_by_sender, ingest.HOURLY_FEATURES_BY_SENDER_SQL),
    "stream_ingest_quality_counts": (streams.stream_ingest_quality_counts, streams.STREAM_INGEST_QUALITY_COUNTS_SQL),
    "stream_subscribe_values": (streams.stream_subscribe_values, streams.STREAM_SUBSCRIBE_VALUES_SQL),
    "stream_copy_readings": (streams.stream_copy_readings, streams.STREAM_COPY_READINGS_SQL),
    "stream_hourly_averages": (streams.stream_hourly_averages, streams.STREAM_HOURLY_AVERAGES_SQL),
    "stream_label_signals": (streams.stream_label_signals, streams.STREAM_LABEL_SIGNALS_SQL),
    "stream_hourly_features": (streams.stream_hourly_features, streams.STREAM_HOURLY_FEATURES_SQL),
    "stream_unique_messages": (streams.stream_unique_messages, streams.STREAM_UNIQUE_MESSAGES_SQL),
    "signal_report": (stored.signal_report, stored.SIGNAL_REPORT_SQL),
    "hourly_features_refresh": (stored.hourly_features_refresh, stored.HOURLY_FEATURES_REFRESH_SQL),
    "readings_write_by_date": (stored.readings_write_by_date, stored.READINGS_WRITE_BY_DATE_SQL),
    "status_index": (model.status_index, model.STATUS_INDEX_SQL),
    "hash_train_test_split": (model.hash_train_test_split, model.HASH_TRAIN_TEST_SPLIT_SQL),
    "assemble_features": (model.assemble_features, model.ASSEMBLE_FEATURES_SQL),
    "ridge_fit_coefficients": (model.ridge_fit_coefficients, model.RIDGE_FIT_COEFFICIENTS_SQL),
    "score_holdout": (model.score_holdout, model.SCORE_HOLDOUT_SQL),
    "holdout_rmse": (model.holdout_rmse, model.HOLDOUT_RMSE_SQL),
    "holdout_mae": (model.holdout_mae, model.HOLDOUT_MAE_SQL),
    "predict_all_hours": (model.predict_all_hours, model.PREDICT_ALL_HOURS_SQL),
    "power_model_day_predictions": (model.power_model_day_predictions, model.POWER_MODEL_DAY_PREDICTIONS_SQL),
}

@pytest.mark.parametrize("name", sorted(CASES))
def test_matches_sql_sf001(spark, name):
    query, sql = CASES[name]
    folder = tables_dir("sf0.01")
    assert_same(query(spark, folder), sql, folder)


@pytest.mark.parametrize("name", sorted(CASES))
def test_matches_sql_odd(spark, name):
    query, sql = CASES[name]
    folder = tables_dir("odd")
    assert_same(query(spark, folder), sql, folder)
