"""Column expressions shared by the operators. All run inside the JVM."""

from tideline.functions.text import (
    java_split,
    java_string_hash,
    java_string_hash_sql,
    utf16_length,
)
from tideline.functions.parsing import comma_fields, strict_int, strict_long
from tideline.functions.timecols import (
    epoch_seconds_ts,
    micros_floor,
    seconds_floor,
)

__all__ = [
    "java_split", "java_string_hash", "java_string_hash_sql", "utf16_length",
    "comma_fields", "strict_int", "strict_long",
    "epoch_seconds_ts", "micros_floor", "seconds_floor",
]
