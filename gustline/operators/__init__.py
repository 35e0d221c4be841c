"""DataFrame operators: projections, aggregates, joins, renames, quality checks."""

from gustline.operators.aggregates import (
    band_counts,
    daily_distinct,
    daily_distinct_approx,
    hourly_averages,
    hourly_averages_by,
    hourly_state,
    hours_changed_since,
    ingest_quality_counts,
    ingested_since,
    reading_band_counts,
    report_state,
    state_means,
)
from gustline.operators.joins import label_signals
from gustline.operators.projections import (
    flatten_signals,
    for_day,
    measures_as_numbers,
    readings_from_logger_rows,
    readings_from_records,
    signals_long,
    to_readings,
    with_band,
)
from gustline.operators.quality import undecodable_records
from gustline.operators.renames import rename_columns, resolve_renames

__all__ = [
    "band_counts",
    "daily_distinct",
    "daily_distinct_approx",
    "flatten_signals",
    "for_day",
    "hourly_averages",
    "hourly_averages_by",
    "hourly_state",
    "hours_changed_since",
    "ingest_quality_counts",
    "label_signals",
    "measures_as_numbers",
    "ingested_since",
    "reading_band_counts",
    "readings_from_logger_rows",
    "readings_from_records",
    "rename_columns",
    "report_state",
    "resolve_renames",
    "signals_long",
    "state_means",
    "to_readings",
    "undecodable_records",
    "with_band",
]
