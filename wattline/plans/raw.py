"""Jobs over the raw device stream: decode, flatten, classify, map, route,
quarantine and error alarms.

Every step works inside the row of its message: decoding and typing use
built-in VARIANT functions, flattening an Arrow-batched pandas UDF. The raw
ingest therefore scans the stream once and needs no shuffle; only the
per-minute error count (a partial aggregate per task, then a small shuffle)
and the topic routing join (against a small rules table) touch other rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..columns import IDENTITY, MEASURES, PHASES, VOLTAGES
from ..functions.timeops import utc_date
from ..operators import enrich, nesting
from ..operators.formats import (FormatSpec, TableSpec, apply_defaults, classify, epoch_to_timestamp,
                                 map_to_schema, mapped_doubles, source_keys, with_leaf_values)
from ..operators.once import evaluate_once
from ..operators.payload import member, object_members
from ..operators.records import decoded, flat_map, flattened
from ..sources.tables import read_table

# Typed reading columns both meter formats map onto.
READING_COLUMNS = (
    ("gateway_serial", "string"),
    ("timestamp", "timestamp"),
    *((c, "string") for c in IDENTITY),
    *((c, "double") for c in MEASURES),
)
# Where each of MEASURES, in that order, lies in a panel message.
PANEL_MEASURES = (
    *(f"readings_voltage_{p}" for p in PHASES),
    *(f"readings_current_{p}" for p in PHASES), "readings_current_n",
    *(f"readings_power_active_{p}" for p in PHASES), "readings_power_active_total",
    *(f"readings_power_reactive_{p}" for p in PHASES), "readings_power_reactive_total",
    *(f"readings_pf_{p}" for p in PHASES), "readings_pf_total",
    "readings_power_apparent_total", "readings_energy_import_kwh", "readings_analog", "readings_analog_1",
    "readings_unbalance_voltage", "readings_unbalance_current", "readings_frequency",
    "readings_thd_current", "readings_thd_current_1", "readings_thd_current_2",
    *(f"readings_harmonics_{p}" for p in PHASES), *(f"readings_harmonics_1_{p}" for p in PHASES),
)
# The item of a revenue meter's metrics list that holds each of MEASURES.
REVENUE_ITEMS = (*range(21), 33, 34, 22, 23, 21, *range(24, 33))
PANEL_TABLE = TableSpec("panel_readings", READING_COLUMNS + (
    ("device_online", "boolean"), ("note", "string"), ("rssi", "int")), ("date_extracted",))
REVENUE_TABLE = TableSpec("revenue_readings", READING_COLUMNS, ("date_extracted",))

# The two meter formats, in matching order. Keys are flat keys after every
# '_0' is removed, so the first list item carries no index.
PANEL = FormatSpec(
    name="panel",
    table=PANEL_TABLE,
    required=("gateway_serial", "device_name"),
    field_map=(
        ("gateway_serial", "gateway_serial"),
        ("timestamp", "timestamp"),
        *((c, c) for c in IDENTITY),
        *zip(PANEL_MEASURES, MEASURES, strict=True),
    ),
    units=(("timestamp", "ms"),),
    defaults=(
        ("device_online", "device_online", True),
        ("status_note", "note", "none"),
        ("diag_rssi", "rssi", -999),
    ),
)
REVENUE = FormatSpec(
    name="revenue",
    table=REVENUE_TABLE,
    key_count=82,
    required=("deviceId", "metrics_1_value"),
    field_map=(
        ("deviceId", "gateway_serial"),
        ("ts", "timestamp"),
        *((f"metrics_{k}_value" if k else "metrics_value", c) for k, c in zip(REVENUE_ITEMS, MEASURES, strict=True)),
    ),
    units=(("timestamp", "s"),),
)
CATALOGUE = (PANEL, REVENUE)

# What the quarantine stores of a message besides its number and the reason.
MESSAGE_COLUMNS = ("partition_key", "arrival_time", "data")

ROUTE_PREFIX = "route_raw_"
DEVICE_TOPIC_PREFIX = "meter/"


def messages(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "meter_messages")


def decode_envelope(msgs: DataFrame) -> DataFrame:
    """(seq, reason, text): the first failing decoding step of each record."""
    return flattened_records(msgs, flatten=False).select("seq", "reason", "text")


def flattened_records(msgs: DataFrame, flatten: bool = True, clean: bool = True) -> DataFrame:
    """Decoded records; with ``flatten`` also ``leaves`` and ``flat``.

    ``is_object`` marks records whose JSON root is an object.
    """
    if flatten:
        df = flattened(msgs, clean=clean)
        df = evaluate_once(df, {"flat": flat_map(F.col("leaves"))})
    else:
        df = decoded(msgs)
    return df.withColumn("is_object", object_members(F.col("value")).isNotNull())


def leaves_long(df: DataFrame) -> DataFrame:
    """(seq, key, value JSON text) for every leaf of object records."""
    return (df.where("is_object")
            .select("seq", F.explode("leaves").alias("leaf"))
            .select("seq", F.col("leaf.key").alias("key"), F.col("leaf.value").alias("value")))


def classified(msgs: DataFrame) -> DataFrame:
    """Object records with ``format`` and ``target_table`` (null when none match)."""
    df = flattened_records(msgs).where("is_object")
    fmt, table = classify(CATALOGUE, F.col("flat"))
    return df.withColumns({"format": fmt, "target_table": table})


def with_reason(df: DataFrame) -> DataFrame:
    """``reason``: the first failed ingest check, null for accepted records."""
    return df.withColumn("reason", F.coalesce(
        F.col("reason"),
        F.when(~F.col("is_object"), F.lit("bad_json")),
        F.when(F.col("format").isNull(), F.lit("no_format"))))


def checked(msgs: DataFrame) -> DataFrame:
    """All records, flattened and classified, with the ingest ``reason``."""
    df = flattened_records(msgs)
    fmt, table = classify(CATALOGUE, F.col("flat"))
    df = evaluate_once(df, {"format": F.when(F.col("is_object"), fmt),
                            "target_table": F.when(F.col("is_object"), table)})
    return with_reason(df)


def typed_messages(msgs: DataFrame) -> DataFrame:
    """All records as :func:`typed_readings`, with the ingest ``reason`` and what the quarantine stores of a message.

    The leaves are gone, so a row is small enough to be cached for several outputs.
    """
    return typed_readings(checked(msgs), keep=("reason", *MESSAGE_COLUMNS))


def typed_readings(df: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Records mapped onto the reading columns, with the UTC date, a panel's defaults and the ``keep`` columns.

    Each mapped leaf is parsed once. The reading columns of rejected records are null.
    """
    df = evaluate_once(df, {"doubles": mapped_doubles(CATALOGUE, F.col("format"), F.col("flat"), MEASURES)})
    others = [column for column in PANEL_TABLE.columns if column[0] not in MEASURES]
    df, value_of, present = with_leaf_values(df, F.col("flat"), source_keys(CATALOGUE, others))
    cols = map_to_schema(CATALOGUE, F.col("format"), value_of, [column for column in READING_COLUMNS if column in others])
    cols |= {c: F.get("doubles", k) for k, c in enumerate(MEASURES)}
    cols |= {k: F.when(F.col("format") == PANEL.name, v) for k, v in apply_defaults(PANEL, value_of, present).items()}
    out = df.select("seq", *keep, "format", *(v.alias(k) for k, v in cols.items()))
    return out.withColumn("date", utc_date(F.col("timestamp")))


def quarantine(df: DataFrame) -> DataFrame:
    """(seq, reason, data) of every record the ingest cannot take."""
    return df.where(F.col("reason").isNotNull()).select("seq", "reason", "data")


def epoch_times(msgs: DataFrame) -> DataFrame:
    """(seq, unit, ts) from the root member 'timestamp' (ms) or else 'ts' (s)."""
    df = flattened_records(msgs, flatten=False).where("is_object")
    root = object_members(F.col("value"))
    has_ms = F.map_contains_key(root, F.lit("timestamp"))
    has_s = F.map_contains_key(root, F.lit("ts"))
    unit = F.when(has_ms, F.lit("ms")).when(has_s, F.lit("s"))
    ts = (F.when(has_ms, epoch_to_timestamp(member(F.col("value"), "timestamp"), "ms"))
          .when(has_s, epoch_to_timestamp(member(F.col("value"), "ts"), "s")))
    return df.select("seq", unit.alias("unit"), ts.alias("ts")).where(F.col("unit").isNotNull())


def routed_devices(rules: DataFrame) -> DataFrame:
    """Devices that own a raw route rule (rule name minus the route prefix)."""
    return (rules.where(F.col("rule_name").startswith(ROUTE_PREFIX))
            .select(F.substring(F.col("rule_name"), len(ROUTE_PREFIX) + 1, 1 << 30).alias("device"))
            .distinct())


def topic_route(msgs: DataFrame, rules: DataFrame) -> DataFrame:
    """Messages published exactly on ``meter/<routed device>``."""
    devices = routed_devices(rules).withColumn(
        "topic", F.concat(F.lit(DEVICE_TOPIC_PREFIX), F.col("device")))
    return msgs.join(devices, "topic", "inner").select("seq", "device", "data")


def error_windows(msgs: DataFrame, period_s: int = 60) -> DataFrame:
    """Per epoch-aligned window of arrival time, the count of rejected messages."""
    df = checked(msgs.select("seq", "arrival_time", "data")).where(F.col("reason").isNotNull())
    us = F.unix_micros(F.col("arrival_time"))
    step = period_s * 1_000_000
    start = F.timestamp_micros(us - F.pmod(us, F.lit(step)))
    return df.groupBy(start.alias("window_start")).agg(F.count(F.lit(1)).alias("errors"))


# Jobs ---------------------------------------------------------------------

def decode_envelope_job(spark: SparkSession, folder: str) -> DataFrame:
    """Decoding outcome of each raw record."""
    return decode_envelope(messages(spark, folder))


def flatten_json_job(spark: SparkSession, folder: str) -> DataFrame:
    """Path-to-leaf pairs of each message object, list indexes kept."""
    return leaves_long(flattened_records(messages(spark, folder), clean=False))


def clean_keys_job(spark: SparkSession, folder: str) -> DataFrame:
    """Path-to-leaf pairs with every '_0' removed from the keys."""
    return leaves_long(flattened_records(messages(spark, folder), clean=True))


def classify_format_job(spark: SparkSession, folder: str) -> DataFrame:
    """Meter format and target table of each message object."""
    return classified(messages(spark, folder)).select("seq", "format", "target_table")


def map_to_schema_job(spark: SparkSession, folder: str) -> DataFrame:
    """Classified messages renamed and cast onto the reading columns."""
    df = classified(messages(spark, folder)).where(F.col("format").isNotNull())
    return typed_readings(df).select("seq", "format", "gateway_serial", *VOLTAGES, "frequency")


def apply_defaults_job(spark: SparkSession, folder: str) -> DataFrame:
    """Defaulted panel columns: used only when their key is absent."""
    df = classified(messages(spark, folder)).where(F.col("format") == PANEL.name)
    df, value_of, present = with_leaf_values(df, F.col("flat"), [k for k, _, _ in PANEL.defaults])
    cols = apply_defaults(PANEL, value_of, present)
    return df.select("seq", *(cols[c].alias(c) for c in ("device_online", "note", "rssi")))


def epoch_to_timestamp_job(spark: SparkSession, folder: str) -> DataFrame:
    """Measurement time of each message object in its declared unit."""
    return epoch_times(messages(spark, folder))


def topic_route_job(spark: SparkSession, folder: str) -> DataFrame:
    """Messages on the topics of routed devices."""
    return topic_route(messages(spark, folder), read_table(spark, folder, "topic_rules"))


def dead_letter_job(spark: SparkSession, folder: str) -> DataFrame:
    """Every raw message the ingest rejects, with its reason and payload."""
    return quarantine(checked(messages(spark, folder)))


def error_rate_alarm_job(spark: SparkSession, folder: str) -> DataFrame:
    """Minutes in which the raw ingest rejected at least one message."""
    return error_windows(messages(spark, folder))


def nest_arrays_job(spark: SparkSession, folder: str) -> DataFrame:
    """Message objects rebuilt from their flat leaves, index objects as lists."""
    df = flattened_records(messages(spark, folder), clean=False).where("is_object")
    return df.select("seq", nesting.nest_leaves(F.col("leaves")).alias("json"))


def explode_nested_job(spark: SparkSession, folder: str) -> DataFrame:
    """All members of message objects as columns, all list items as rows."""
    df = flattened_records(messages(spark, folder), flatten=False).where("is_object")
    found = df.agg(F.schema_of_variant_agg("value")).first()[0]
    typed = df.select("seq", F.from_json("text", nesting.text_leaves(found)).alias("message"))
    return nesting.explode_nested(typed, "message")


# Reference SQL (DuckDB dialect) stating what each job returns --------------

ROUTED_MESSAGES_SQL = """
SELECT m.seq, substr(m.topic, 7) AS device, m.data
FROM meter_messages m
JOIN (SELECT DISTINCT substr(rule_name, 11) AS device FROM topic_rules
      WHERE starts_with(rule_name, 'route_raw_')) r
  ON m.topic = 'meter/' || r.device
"""
