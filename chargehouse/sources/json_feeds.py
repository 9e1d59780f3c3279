"""Parsers for the three JSON feeds: status polls, the charger register and station locations.

Each parser takes a DataFrame of files (`file_name`, `body`) and returns validated rows. An invalid
file produces a single rejected row, so a corrupt download is never mistaken for an empty one.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat,
    explode,
    flatten,
    get,
    lit,
    posexplode,
    regexp_extract,
    schema_of_variant,
    size,
    struct,
    transform,
    try_parse_json,
    try_variant_get,
    when,
)

from chargehouse.functions.numbers import DECIMAL_PATTERN, parse_number
from chargehouse.functions.stamps import TimestampParts, parse_timestamp_digits
from chargehouse.operators.screening import (
    REJECT_REASON_COL,
    REJECTED_RECORD_COL,
    first_failure_reason,
)

STATUS_OPERATOR_SCHEMA = """struct<
    OperatorID string,
    OperatorName string,
    EVSEStatusRecord array<struct<EvseID string, EVSEStatus string>>
>"""

# Operators send postal codes and power values as numbers or strings; a variant preserves the type.
REGISTER_OPERATOR_SCHEMA = """struct<
    OperatorID string,
    OperatorName string,
    EVSEDataRecord array<struct<
        ChargingStationId string,
        EvseID string,
        Address struct<City string, PostalCode variant, Street string>,
        ChargingFacilities array<struct<power variant>>
    >>
>"""

LOCATION_FEATURE_SCHEMA = (
    "struct<id string, geometry struct<coordinates array<string>>>"
)

INVALID_JSON_REASON = "not a complete JSON document"
INVALID_STAMP_REASON = "no valid stamp in the file name"

_END_MARKER = "end of the body"


def with_capture_time(files: DataFrame) -> DataFrame:
    """Add `stamp`, `captured_at` and `date` from file names like `status_<stamp>_<page>.json`.

    The capture time comes from the file name rather than the processing time, so late or repeated
    loads produce the same rows. It is null if the timestamp is invalid.
    """
    timestamp_str = regexp_extract("file_name", r"\A[^_]*_([^_]*)_", 1)
    return with_capture_time_from_stamp(files.withColumn("stamp", timestamp_str))


def with_capture_time_from_stamp(df: DataFrame) -> DataFrame:
    """Add `captured_at` and `date` parsed from `stamp`. Both are null if it is invalid."""
    parts = TimestampParts(col("stamp_number"))
    return (
        df.withColumn("stamp_number", parse_timestamp_digits(col("stamp")))
        .withColumn("captured_at", when(parts.is_valid, parts.time))
        .withColumn("date", when(parts.is_valid, parts.date))
        .drop("stamp_number")
    )


def status_rows(files: DataFrame) -> DataFrame:
    """Return one row per status record, with its capture time and position in the file (`seq`).

    An operator with no records produces one row with a null EVSE.
    """
    timestamp_check = {INVALID_STAMP_REASON: col("date").isNotNull()}
    polls_df = _parse_json_files(
        with_capture_time(files),
        "EVSEStatuses",
        STATUS_OPERATOR_SCHEMA,
        timestamp_check,
    )
    return _explode_items(
        polls_df, _flatten_operator_records("EVSEStatusRecord")
    ).select(
        "file_name",
        col("position").alias("seq"),
        "item.operator_id",
        "item.operator_name",
        col("item.record.EvseID").alias("evse_id"),
        col("item.record.EVSEStatus").alias("evse_status"),
        "stamp",
        "captured_at",
        "date",
        REJECT_REASON_COL,
        REJECTED_RECORD_COL,
    )


def register_rows(files: DataFrame) -> DataFrame:
    """Return one row per EVSE record, with its address and its first charging facility's power."""
    pages_df = _parse_json_files(files, "EVSEData", REGISTER_OPERATOR_SCHEMA)
    record = col("item.record")
    return _explode_items(pages_df, _flatten_operator_records("EVSEDataRecord")).select(
        "file_name",
        "item.operator_id",
        "item.operator_name",
        record["ChargingStationId"].alias("charging_station_id"),
        record["EvseID"].alias("evse_id"),
        record["Address"]["City"].alias("city"),
        record["Address"]["PostalCode"].try_cast("string").alias("postal_code"),
        record["Address"]["Street"].alias("street"),
        _parse_number(get(record["ChargingFacilities"], 0)["power"]).alias("power_kw"),
        REJECT_REASON_COL,
        REJECTED_RECORD_COL,
    )


def location_rows(files: DataFrame) -> DataFrame:
    """Return one row per GeoJSON feature. Coordinates are validated later, in the warehouse."""
    pages_df = _parse_json_files(files, "features", LOCATION_FEATURE_SCHEMA)
    coordinates = col("item.geometry.coordinates")
    return _explode_items(pages_df, col("elements")).select(
        "file_name",
        col("item.id").alias("charging_station_id"),
        get(coordinates, 0).try_cast("double").alias("longitude"),
        get(coordinates, 1).try_cast("double").alias("latitude"),
        REJECT_REASON_COL,
        REJECTED_RECORD_COL,
    )


def _parse_json_files(
    files: DataFrame,
    field: str,
    element_type: str,
    extra_checks: dict[str, Column] | None = None,
) -> DataFrame:
    """Validate each file and replace `body` with `elements`, its top-level array `field`.

    The body is parsed once, into a variant, so a value that does not match the schema becomes null
    without affecting the other values.
    """
    # The parser ignores trailing text. To detect it, wrap the body in an array with an end marker.
    document = try_parse_json(concat(lit("["), "body", lit(f', "{_END_MARKER}"]')))
    parsed_df = files.withColumn("document", explode(array(document)))
    has_end_marker = try_variant_get("document", "$[1]", "string") == _END_MARKER
    reject_reason = first_failure_reason(
        {
            **(extra_checks or {}),
            INVALID_JSON_REASON: has_end_marker
            & try_variant_get("document", "$[2]", "variant").isNull(),
            f"no {field} array": col("elements").isNotNull(),
        }
    )
    elements = try_variant_get("document", f"$[0].{field}", f"array<{element_type}>")
    validated_df = parsed_df.withColumn("elements", elements).withColumn(
        REJECT_REASON_COL, reject_reason
    )
    return validated_df.drop("body", "document")


def _flatten_operator_records(field: str) -> Column:
    """Flatten all operators' records in file order. An operator with none gets one null record."""

    def get_operator_records(operator: Column) -> Column:
        records = when(size(operator[field]) > 0, operator[field])
        return transform(
            coalesce(records, array(lit(None))),
            lambda record: struct(
                operator["OperatorID"].alias("operator_id"),
                operator["OperatorName"].alias("operator_name"),
                record.alias("record"),
            ),
        )

    return flatten(transform("elements", get_operator_records))


def _explode_items(parsed_df: DataFrame, items: Column) -> DataFrame:
    """Explode valid files into one row per `item`. A rejected file gets one row with a null item."""
    is_rejected = col(REJECT_REASON_COL).isNotNull()
    items_or_placeholder = when(is_rejected, array(lit(None))).otherwise(items)
    exploded_df = parsed_df.select(
        "*", posexplode(items_or_placeholder).alias("position", "item")
    )
    return exploded_df.withColumn(
        REJECTED_RECORD_COL, when(is_rejected, col("file_name"))
    )


def _parse_number(value: Column) -> Column:
    """Convert a JSON number, or a string containing only a decimal number, to a double."""
    variant_type = schema_of_variant(value)
    parsed_string = parse_number(value.try_cast("string"), DECIMAL_PATTERN, "double")
    return when(variant_type == "STRING", parsed_string).when(
        variant_type != "BOOLEAN", value.try_cast("double")
    )
