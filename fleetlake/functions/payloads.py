"""Message serialization: the key is the record ID and the value is a single UTF-8 JSON object."""

import uuid
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BooleanType, MapType, StructType, VariantType

from fleetlake.feeds import TEXT, TIME, build_schema
from fleetlake.functions.arrays import let
from fleetlake.functions.columns import expand_struct

# Trackers send timestamps with microsecond precision and no time zone.
SENT_TIME_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSSSSS"
# Matches a JSON-quoted ISO-8601 calendar date, in basic or extended format, with an optional time and UTC offset.
_ISO_TIME = (
    r'^"(?!\d+")(?<year>\d{4})(?<dash>-?)(?<month>\d\d)\k<dash>(?<day>\d\d)'
    r"(?:[T ](?<hour>\d\d)(?:(?<colon>:?)(?<minute>\d\d)(?:\k<colon>(?<second>\d\d)(?:[.,](?<part>\d+))?)?)?"
    r'(?<zone>Z|[-+]\d\d(?::?\d\d)?)?)?"\z'
)
_ISO_TIME_REPLACEMENT = (
    "${year}-${month}-${day} <${hour}>:<${minute}>:<${second}>.<${part}> (${zone})"
)
# Fast path: nearly all messages use this format, which needs no normalization.
_COMMON_TIME_PATTERN = r"^2\d{3}-\d\d-\d\dT\d\d:\d\d:\d\d(?:\.\d+)?\z"
# The field name is random so that a producer cannot forge the end of the array that wraps its payload.
_END_SENTINEL = uuid.uuid4().hex
# Years 1 to 9999 in epoch seconds. Epoch milliseconds sent by mistake fall far outside this range.
_VALID_EPOCH_RANGE_S = (-62_135_596_800, 253_402_300_799)


def decode_payload(value_col: str = "value") -> Column:
    """Decode message bytes to a string, returning null for invalid UTF-8."""
    return F.try_validate_utf8(F.col(value_col).cast("string"))


def _parse_single_object(text: Column, schema: StructType | MapType) -> Column:
    """Parse exactly one complete JSON object, or return null. ``schema`` must allow an ``_END_SENTINEL`` field."""
    # Spark ignores anything after the first object and returns the same result for malformed input as for ``{}``.
    # In a wrapper array, the sentinel is the second element only if exactly one well-formed value precedes it.
    wrapped = F.concat(F.lit("["), text, F.lit(f',{{"{_END_SENTINEL}":true}}]'))
    parsed = F.from_json(
        wrapped,
        ArrayType(schema),
        {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"},
    )
    return let(
        parsed,
        lambda items: F.when(F.get(items, 1)[_END_SENTINEL].isNotNull(), items[0]),
    )


def parse_fields(text: Column) -> Column:
    """Parse one complete JSON object into a map of field names to variants. Return null for any other input."""
    return _parse_single_object(text, MapType(TEXT, VariantType()))


def parse_object(text: Column, schema: StructType, zone: str = "UTC") -> Column:
    """Parse one complete JSON object into a struct. Return null for any other input instead of raising.

    Field names are case-sensitive and unknown fields are ignored. A missing or mistyped field becomes null
    without affecting the others. Timestamps are parsed by ``parse_event_time``.
    """
    time_fields = [field.name for field in schema if field.dataType == TIME]
    raw_types = {field.name: field.dataType for field in schema} | dict.fromkeys(
        time_fields, VariantType()
    )

    def apply_schema(raw: Column) -> Column:
        values = {name: raw[name] for name in schema.names} | {
            name: parse_event_time(raw[name], zone) for name in time_fields
        }
        return F.when(
            raw.isNotNull(),
            F.struct(*(value.alias(name) for name, value in values.items())),
        )

    return let(
        _parse_single_object(
            text, build_schema(**raw_types, **{_END_SENTINEL: BooleanType()})
        ),
        apply_schema,
    )


def parse_event_time(raw_value: Column, zone: str = "UTC") -> Column:
    """Parse a variant holding an ISO-8601 string or integer epoch seconds into a timestamp.

    Values without a time zone are interpreted in ``zone``. Timestamps outside the years 1 to 9999 become null.
    """
    normalized = F.regexp_replace(
        F.to_json(raw_value), _ISO_TIME, _ISO_TIME_REPLACEMENT
    )
    for placeholder, replacement in [
        ("<>", "0"),
        ("()", zone),
        *((bracket, "") for bracket in "<>()"),
    ]:
        normalized = F.replace(normalized, F.lit(placeholder), F.lit(replacement))
    variant_type = F.schema_of_variant(raw_value)
    seconds = raw_value.try_cast("long")
    timestamp = F.when(variant_type == "STRING", normalized.try_cast(TIME)).when(
        (variant_type == "BIGINT") & seconds.between(*_VALID_EPOCH_RANGE_S),
        F.timestamp_seconds(seconds),
    )
    fallback = let(
        timestamp,
        lambda ts: F.when(F.unix_seconds(ts).between(*_VALID_EPOCH_RANGE_S), ts),
    )
    text = raw_value.try_cast(TEXT)
    return F.when(
        text.rlike(_COMMON_TIME_PATTERN),
        F.concat(text, F.lit(f" {zone}")).try_cast(TIME),
    ).otherwise(fallback)


def decode(
    messages_df: DataFrame,
    schema: StructType,
    keep: Sequence[Column | str] = (),
    zone: str = "UTC",
) -> DataFrame:
    """Deserialize each message into a typed row, preceded by the passthrough columns in ``keep``.

    A value that is not a single JSON object produces null fields, so no message is dropped.
    """
    return messages_df.select(
        *keep, expand_struct(parse_object(decode_payload(), schema, zone))
    )


def encode(records_df: DataFrame, key: str = "id") -> DataFrame:
    """Serialize each row into a ``(key, value)`` message whose JSON value contains every column."""
    options = {
        "timestampFormat": SENT_TIME_FORMAT,
        "timeZone": "UTC",
        "ignoreNullFields": "false",
    }
    return records_df.select(
        F.col(key).cast("string").cast("binary").alias("key"),
        F.to_json(F.struct(*records_df.columns), options).cast("binary").alias("value"),
    )
