"""Streaming jobs, run to completion, against plain-Python readings of their input."""

from __future__ import annotations

import datetime as dt
import json
import math
import re

import duckdb

from wattline.plans import raw
from wattline.session import fresh_dir
from wattline.streaming import raw_ingest, serving_load

NUMBER = re.compile(r"^\s*[+-]?((\d+\.?\d*|\.\d+)([eE][+-]?\d+)?|(?i:inf|infinity|nan))\s*$")
PHASES = ("a", "b", "c")
VOLTS = [f"line_to_neutral_voltage_phase_{p}" for p in PHASES]
AMPS = [f"line_current_overall_phase_{p}" for p in PHASES]
WATTS = [f"active_power_overall_phase_{p}" for p in PHASES]
PFS = [f"power_factor_overall_phase_{p}" for p in PHASES]


def _strict(pairs):
    keys = [k for k, _ in pairs]
    if len(keys) != len(set(keys)):
        raise ValueError("duplicate member")
    return dict(pairs)


def _no_constant(name):
    raise ValueError(name)


def number(v):
    if isinstance(v, bool) or v is None:
        return None
    if isinstance(v, (int, float)):
        return float(v)
    if isinstance(v, str) and NUMBER.match(v):
        return float(v)
    return None


def capacities(folder):
    con = duckdb.connect()
    return dict(con.execute(f"""
        SELECT g.gateway_serial, t.kva_rating FROM '{folder}/gateway_assets.parquet' g
        JOIN '{folder}/transformers.parquet' t ON g.asset_name = t.asset_name""").fetchall())


def accepted_reference(folder):
    """Accepted readings, last arrival per key: key -> (load, pf mean, capacity, voltage unbalance)."""
    con = duckdb.connect()
    caps = capacities(folder)
    best = {}
    for seq, data in con.execute(f"SELECT seq, data FROM '{folder}/parsed_readings.parquet'").fetchall():
        try:
            payload = json.loads(data, object_pairs_hook=_strict, parse_constant=_no_constant)
        except ValueError:
            continue
        if not isinstance(payload, dict):
            continue
        labels = {lab for col in payload.values() if isinstance(col, dict) for lab in col}
        for label in labels:
            def cell(name):
                col = payload.get(name)
                return col.get(label) if isinstance(col, dict) else None
            serial = cell("gateway_serial") if isinstance(cell("gateway_serial"), str) else None
            ms = cell("timestamp")
            ms = ms if isinstance(ms, int) and not isinstance(ms, bool) else None
            wall = None if ms is None else dt.datetime(1970, 1, 1) + dt.timedelta(milliseconds=ms, hours=1)
            m = {n: abs(number(cell(n)) or 0.0) for n in VOLTS + AMPS + WATTS + PFS}
            cap = float(caps.get(serial) or 0)

            def mean(names):
                return sum(m[n] for n in names) / 3

            if mean(VOLTS) == 0 or mean(AMPS) == 0 or mean(PFS) == 0 or cap == 0:
                continue
            key = (serial, wall)
            order = (seq, int(label))
            if key not in best or order > best[key][0]:
                load = m[WATTS[0]] + m[WATTS[1]] + m[WATTS[2]]
                v_mean = mean(VOLTS)
                unbalance = (max(m[n] for n in VOLTS) - v_mean) / v_mean * 100
                best[key] = (order, (load, mean(PFS), cap, unbalance))
    return {k: v[1] for k, v in best.items()}


def serving_reference(folder):
    con = duckdb.connect()
    stored = {(g, t) for g, t in con.execute(
        f"SELECT gateway_serial, timestamp FROM '{folder}/serving_readings.parquet'").fetchall()}
    out = {}
    for key, (load, pf, cap, _) in accepted_reference(folder).items():
        if key not in stored:
            out[key] = (load, load * 0.166667, load / 60, pf, cap, load / pf / cap * 100)
    return out


def spark_max(values):
    return math.nan if any(math.isnan(v) for v in values) else max(values)


def spark_min(values):
    plain = [v for v in values if not math.isnan(v)]
    return min(plain) if plain else math.nan


def test_daily_summary(spark, folder):
    from wattline.plans import serving

    days = {}
    for (serial, wall), (load, pf, cap, unbalance) in accepted_reference(folder).items():
        days.setdefault((serial, None if wall is None else wall.date()), []).append(
            (load, load / pf / cap * 100, unbalance))
    want = {k: (len(v), spark_max([x[0] for x in v]), spark_min([x[0] for x in v]), sum(x[0] for x in v) / 60,
                spark_max([x[1] for x in v]), spark_max([x[2] for x in v])) for k, v in days.items()}
    got = {(r.gateway_serial, r.date): (r.reading_count, r.daily_maximum_load, r.daily_minimum_load,
                                        r.distributed_energy, r.peak_loading_percentage, r.peak_voltage_unbalance)
           for r in serving.daily_summary_job(spark, folder).collect()}
    assert got.keys() == want.keys()
    for key, values in want.items():
        assert got[key][0] == values[0]
        assert all(close(a, b) for a, b in zip(got[key][1:], values[1:])), (key, got[key], values)


def close(a, b):
    if a is None or b is None:
        return a is None and b is None
    if math.isnan(a) or math.isnan(b):
        return math.isnan(a) and math.isnan(b)
    return abs(a - b) <= 1e-9 * max(1.0, abs(a), abs(b))


def test_stream_serving_load(spark, folder):
    got = {(r.gateway_serial, r.timestamp): (r.load, r.energy, r.distributed_electricity, r.power_factor_overall,
                                             r.transformer_capacity, r.transformer_load_percentage, r.date, r.month)
           for r in serving_load.stream_serving_load_job(spark, folder).collect()}
    want = serving_reference(folder)
    assert got.keys() == want.keys()
    for key, values in want.items():
        assert all(close(a, b) for a, b in zip(got[key][:6], values)), (key, got[key], values)
        assert got[key][6] == key[1].date() and got[key][7] == key[1].month


def test_raw_ingest_caches_typed_rows_only(spark, folder, monkeypatch):
    frame, cached = type(spark.range(0)), []
    persist = frame.persist
    monkeypatch.setattr(frame, "persist", lambda self, *level: cached.append(self) or persist(self, *level))
    raw_ingest.ingest_batch(raw.messages(spark, folder), 0, fresh_dir(spark, "ingest-test"))
    for rows in cached:
        assert not [name for name, kind in rows.dtypes if kind.startswith(("array", "map", "variant"))]
        assert rows.where("reason is null and data is not null").isEmpty()
    assert cached


def test_stream_raw_ingest_matches_batch(spark, folder):
    streamed = raw_ingest.stream_raw_ingest_job(spark, folder)
    batch = raw.typed_readings(raw.checked(raw.messages(spark, folder)).where("reason IS NULL"))
    cols = streamed.columns
    assert sorted(map(tuple, streamed.collect()), key=repr) == sorted(
        map(tuple, batch.select(*cols).collect()), key=repr)


def test_serving_load_report_matches_batch_summary(spark, folder):
    from wattline.plans import serving
    from wattline.session import fresh_dir

    out = fresh_dir(spark, "serving-load-report")
    serving_load.stream_serving_load(spark, folder, out)
    report = spark.read.parquet(out + "/report").groupBy().sum(
        "processed_readings", "rejected_readings", "failed_payloads").first()
    summary = serving.batch_summary_job(spark, folder).first()
    assert tuple(report) == (summary.processed_readings, summary.rejected_readings, summary.failed_payloads)
