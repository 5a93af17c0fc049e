"""Column expressions: JSON codec, safe statistics, time arithmetic."""

from smogwatch.functions.codec import encode_message, json_object, message_struct
from smogwatch.functions.columns import (
    epoch_day,
    epoch_to_timestamp,
    hour_start,
    largest_named,
    main_pollutant_of,
    nan_to_null,
    safe_corr,
    timestamp_day,
    trunc_toward_zero,
    utf8_text,
)

__all__ = [
    "encode_message", "json_object", "message_struct", "epoch_day", "epoch_to_timestamp",
    "hour_start", "largest_named", "main_pollutant_of", "nan_to_null", "safe_corr",
    "timestamp_day", "trunc_toward_zero", "utf8_text",
]
