"""Column expressions: time parsing, measure coercion, bands, messages, clock."""

from gustline.functions.bands import band
from gustline.functions.clock import with_audit
from gustline.functions.measures import as_measure, is_finite, is_missing, measure
from gustline.functions.messages import decode, decode_messages, encode_messages, no_field, payload_text
from gustline.functions.timeparse import hour_of_day, signal_date, signal_ts, utc_date, utc_hour

__all__ = [
    "as_measure",
    "band",
    "decode",
    "decode_messages",
    "encode_messages",
    "hour_of_day",
    "is_finite",
    "is_missing",
    "measure",
    "no_field",
    "payload_text",
    "signal_date",
    "signal_ts",
    "utc_date",
    "utc_hour",
    "with_audit",
]
