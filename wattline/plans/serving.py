"""The serving load over the parsed stream, and the jobs built on its stages.

Stages (each a DataFrame -> DataFrame step, shared with the streaming job):

1. ``parsed_rows``: one row per (seq, label) of each valid payload, with the
   gateway, epoch-ms time and the measures as doubles (null when unusable).
2. ``normalised``: safe doubles, per-phase absolute values.
3. ``measured``: Lagos wall-clock time and calendar parts, transformer
   capacity, derived metrics and the reason a reading cannot be measured.
4. ``keep_last``: the last arrival per (gateway_serial, timestamp).

Each job function takes ``(spark, folder)`` where ``folder`` holds the input
tables as ``<name>.parquet``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..columns import LOCAL_ZONE, PHASE_VALUES, SIGNED_VALUES, VOLTAGES
from ..functions.numbers import json_bigint, json_double, json_string
from ..functions.timeops import calendar_parts, epoch_ms_to_wall
from ..operators import enrich, metrics
from ..operators.payload import (explode_payload_rows, json_value, payload_cell, payload_labels,
                                payload_long)
from ..sources.tables import read_table

NORMALISED = PHASE_VALUES + SIGNED_VALUES


def parsed_rows(parsed: DataFrame, measures=NORMALISED,
                keep: tuple[str, ...] = ("partition_key",), texts: tuple[str, ...] = ()) -> DataFrame:
    """Readings of the parsed stream with raw double measures.

    Columns: seq, label, label_no, ``keep``, gateway_serial (JSON string
    member), timestamp_ms (JSON integer member), the ``texts`` string members
    and one double per measure (JSON number or numeric string, else null).
    """
    rows = explode_payload_rows(parsed, keep)
    cols = {
        "gateway_serial": json_string(payload_cell("gateway_serial")),
        "timestamp_ms": json_bigint(payload_cell("timestamp")),
    }
    for name in texts:
        cols[name] = json_string(payload_cell(name))
    for name in measures:
        cols[name] = json_double(payload_cell(name))
    return rows.select("seq", "label", "label_no", *keep,
                       *(v.alias(k) for k, v in cols.items()))


def normalised(parsed: DataFrame, keep: tuple[str, ...] = ("partition_key",)) -> DataFrame:
    """Parsed readings with the 18 normalised measures."""
    return metrics.phase_normalize(parsed_rows(parsed, NORMALISED, keep))


def local_time(df: DataFrame) -> DataFrame:
    """timestamp = Lagos wall clock of timestamp_ms, with date, month, year."""
    wall = epoch_ms_to_wall(F.col("timestamp_ms"), LOCAL_ZONE)
    return df.withColumn("timestamp", wall).withColumns(calendar_parts(F.col("timestamp")))


def capacity_table(spark: SparkSession, folder: str) -> DataFrame:
    return enrich.asset_capacity(read_table(spark, folder, "gateway_assets"),
                                 read_table(spark, folder, "transformers"))


def measured(norm: DataFrame, capacity: DataFrame) -> DataFrame:
    """Local time, capacity, derived metrics and reject_reason."""
    df = local_time(norm)
    df = enrich.with_capacity(df, capacity)
    df = metrics.serving_metrics(df)
    return df.withColumn("reject_reason", metrics.reject_reason())


def keep_last(readings: DataFrame, key=("gateway_serial", "timestamp"),
              order=("seq", "label_no"), copies: bool = False) -> DataFrame:
    """The last arrival per key: highest seq, then highest label.

    A hash aggregate with ``max_by`` instead of a sorted window: duplicates
    collapse map-side before the shuffle and no partition is sorted.
    """
    value_cols = [c for c in readings.columns if c not in key]
    winner = F.max_by(F.struct(*value_cols), F.struct(*order))
    aggs = [winner.alias("_w")]
    if copies:
        aggs.append(F.count(F.lit(1)).alias("copies"))
    out = readings.groupBy(*key).agg(*aggs).select(*key, "_w.*", *(["copies"] if copies else []))
    return out


# ---------------------------------------------------------------------------
# Jobs
# ---------------------------------------------------------------------------

def daily_summary(readings: DataFrame) -> DataFrame:
    """Per gateway and local day: count, peak/minimum load, energy, peaks."""
    return readings.groupBy("gateway_serial", "date").agg(
        F.count(F.lit(1)).alias("reading_count"),
        F.max("load").alias("daily_maximum_load"),
        F.min("load").alias("daily_minimum_load"),
        (F.sum("load") / F.lit(60.0)).alias("distributed_energy"),
        F.max("transformer_load_percentage").alias("peak_loading_percentage"),
        F.max("voltage_unbalance_factor").alias("peak_voltage_unbalance"),
    )


def accepted_readings(spark: SparkSession, folder: str) -> DataFrame:
    """Measured, accepted and deduplicated readings of the parsed stream."""
    parsed = read_table(spark, folder, "parsed_readings")
    m = measured(normalised(parsed), capacity_table(spark, folder))
    accepted = m.where(F.col("reject_reason").isNull())
    return keep_last(accepted.select(
        "gateway_serial", "timestamp", "seq", "label_no", "date", "load",
        "transformer_load_percentage", "voltage_unbalance_factor"))


def daily_summary_job(spark: SparkSession, folder: str) -> DataFrame:
    """How heavily each transformer was loaded per local day."""
    return daily_summary(accepted_readings(spark, folder))


def asset_enrich_job(spark: SparkSession, folder: str) -> DataFrame:
    """Asset and kVA capacity of each gateway seen on the parsed stream."""
    gateways = (read_table(spark, folder, "parsed_readings")
                .select(F.col("partition_key").alias("gateway_serial")).distinct())
    return enrich.enrich_gateways(gateways, capacity_table(spark, folder))


def parsed_decode_job(spark: SparkSession, folder: str) -> DataFrame:
    """Column-oriented payloads as one value per (seq, column, label)."""
    return payload_long(read_table(spark, folder, "parsed_readings"))


def _readings(spark, folder, measures=NORMALISED):
    return parsed_rows(read_table(spark, folder, "parsed_readings"), measures, keep=())


def utc_to_local_job(spark: SparkSession, folder: str) -> DataFrame:
    df = _readings(spark, folder, ())
    return df.select("seq", "label", "timestamp_ms",
                     epoch_ms_to_wall(F.col("timestamp_ms"), LOCAL_ZONE).alias("local_time"))


def calendar_parts_job(spark: SparkSession, folder: str) -> DataFrame:
    df = local_time(_readings(spark, folder, ()))
    return df.select("seq", "label", "date", "month", "year")


def safe_float_job(spark: SparkSession, folder: str) -> DataFrame:
    names = ("line_to_neutral_voltage_phase_a", "active_power_overall_total")
    df = _readings(spark, folder, names)
    return df.select("seq", "label", *(F.coalesce(F.col(n), F.lit(0.0)).alias(n) for n in names))


def phase_normalize_job(spark: SparkSession, folder: str) -> DataFrame:
    df = metrics.phase_normalize(_readings(spark, folder))
    return df.select("seq", "label", *PHASE_VALUES, *SIGNED_VALUES)


def power_totals_job(spark: SparkSession, folder: str) -> DataFrame:
    df = metrics.power_totals(metrics.phase_normalize(_readings(spark, folder)))
    return df.select("seq", "label", "load", "reactive_power_overall", "power_factor_overall")


def interval_energy_job(spark: SparkSession, folder: str) -> DataFrame:
    df = metrics.phase_normalize(_readings(spark, folder))
    df = metrics.interval_energy(df.withColumn("load", metrics.load()))
    return df.select("seq", "label", "load", "distributed_electricity", "energy")


def phase_unbalance_job(spark: SparkSession, folder: str) -> DataFrame:
    df = metrics.phase_unbalance(metrics.phase_normalize(_readings(spark, folder)))
    return df.select("seq", "label", "voltage_unbalance_factor", "current_unbalance_factor")


def transformer_loading_job(spark: SparkSession, folder: str) -> DataFrame:
    df = metrics.power_totals(metrics.phase_normalize(_readings(spark, folder)))
    df = enrich.with_capacity(df, capacity_table(spark, folder))
    df = metrics.transformer_loading(df)
    return df.select("seq", "label", "transformer_capacity", "transformer_load_percentage")


def reject_unmeasurable_job(spark: SparkSession, folder: str) -> DataFrame:
    df = metrics.phase_normalize(_readings(spark, folder))
    df = enrich.with_capacity(df, capacity_table(spark, folder))
    return df.select("seq", "label", "gateway_serial", metrics.reject_reason().alias("reject_reason"))


def dedupe_keep_last_job(spark: SparkSession, folder: str) -> DataFrame:
    """Last arrival per (gateway_serial, timestamp_ms) among parsed readings."""
    df = _readings(spark, folder, ())
    df = df.where(F.col("gateway_serial").isNotNull() & F.col("timestamp_ms").isNotNull())
    out = keep_last(df.select("gateway_serial", "timestamp_ms", "seq", "label_no", "label"),
                    key=("gateway_serial", "timestamp_ms"), copies=True)
    return out.select("gateway_serial", "timestamp_ms", "seq", "label", "copies")


def batch_summary(parsed: DataFrame, capacity: DataFrame) -> DataFrame:
    """Processed and rejected readings and failed payloads of one batch.

    One pass: each payload is parsed once; an undecodable payload keeps one
    row with a null label so it is counted, valid ones explode into readings.
    """
    rows = (
        parsed.select("seq", json_value(F.col("data")).alias("payload"))
        .select("seq", "payload",
                F.explode_outer(F.when(F.col("payload").isNotNull(),
                                       payload_labels(F.col("payload")))).alias("label"))
    )
    cols = {"gateway_serial": json_string(payload_cell("gateway_serial"))}
    for name in NORMALISED:
        cols[name] = json_double(payload_cell(name))
    rows = rows.select("payload", "label", *(v.alias(k) for k, v in cols.items()))
    norm = enrich.with_capacity(metrics.phase_normalize(rows), capacity)
    is_reading = F.col("label").isNotNull()
    reason = metrics.reject_reason()
    return norm.select(
        F.count_if(is_reading & reason.isNull()).alias("processed_readings"),
        F.count_if(is_reading & reason.isNotNull()).alias("rejected_readings"),
        F.count_if(F.col("payload").isNull()).alias("failed_payloads"),
    )


def batch_summary_job(spark: SparkSession, folder: str) -> DataFrame:
    return batch_summary(read_table(spark, folder, "parsed_readings"), capacity_table(spark, folder))
