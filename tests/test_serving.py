"""Per-reading jobs of the parsed stream against a plain-Python reading of the payloads."""

from __future__ import annotations

import json
import math
import re
from collections import Counter

import duckdb

from wattline.plans import serving

NUMBER = re.compile(r"^\s*[+-]?((\d+\.?\d*|\.\d+)([eE][+-]?\d+)?|(?i:inf|infinity|nan))\s*$")
PH = ("a", "b", "c")
NAMES = {
    "v": [f"line_to_neutral_voltage_phase_{p}" for p in PH],
    "i": [f"line_current_overall_phase_{p}" for p in PH],
    "p": [f"active_power_overall_phase_{p}" for p in PH],
    "q": [f"reactive_power_overall_phase_{p}" for p in PH],
    "pf": [f"power_factor_overall_phase_{p}" for p in PH],
}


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


def readings(folder):
    """(seq, label, cell function) for every reading; also the count of failed payloads."""
    con = duckdb.connect()
    out, failed = [], 0
    for seq, data in con.execute(f"SELECT seq, data FROM '{folder}/parsed_readings.parquet'").fetchall():
        try:
            payload = json.loads(data, object_pairs_hook=_strict, parse_constant=_no_constant)
        except ValueError:
            failed += 1
            continue
        if not isinstance(payload, dict):
            failed += 1
            continue
        labels = {lab for col in payload.values() if isinstance(col, dict) for lab in col}
        for label in labels:
            def cell(name, payload=payload, label=label):
                col = payload.get(name)
                return col.get(label) if isinstance(col, dict) else None
            out.append((seq, label, cell))
    return out, failed


def measures(cell):
    return {k: [abs(number(cell(n)) or 0.0) for n in names] for k, names in NAMES.items()}


def capacity(folder):
    con = duckdb.connect()
    return dict(con.execute(f"""
        SELECT g.gateway_serial, t.kva_rating FROM '{folder}/gateway_assets.parquet' g
        JOIN '{folder}/transformers.parquet' t ON g.asset_name = t.asset_name""").fetchall())


def reason(m, cap):
    for key, name in (("v", "zero_voltage"), ("i", "zero_current"), ("pf", "zero_power_factor")):
        if sum(m[key]) / 3 == 0:
            return name
    return "zero_capacity" if cap == 0 else None


def serial_of(cell):
    s = cell("gateway_serial")
    return s if isinstance(s, str) else None


def close(a, b):
    if math.isnan(a) or math.isnan(b):
        return math.isnan(a) and math.isnan(b)
    return abs(a - b) <= 1e-9 * max(1.0, abs(a), abs(b))


def test_reject_and_batch_summary(spark, folder):
    rows, failed = readings(folder)
    caps = capacity(folder)
    want = {(seq, label): (serial_of(cell), reason(measures(cell), float(caps.get(serial_of(cell)) or 0)))
            for seq, label, cell in rows}
    got = {(r.seq, r.label): (r.gateway_serial, r.reject_reason)
           for r in serving.reject_unmeasurable_job(spark, folder).collect()}
    assert got == want
    summary = serving.batch_summary_job(spark, folder).first()
    rejected = sum(1 for _, r in want.values() if r is not None)
    assert (summary.processed_readings, summary.rejected_readings, summary.failed_payloads) == (
        len(want) - rejected, rejected, failed)


def test_power_totals_and_energy(spark, folder):
    rows, _ = readings(folder)
    want = {}
    for seq, label, cell in rows:
        m = measures(cell)
        load = sum(m["p"])
        want[(seq, label)] = (load, sum(m["q"]), sum(m["pf"]) / 3, load / 60, load * 0.166667)
    totals = {(r.seq, r.label): (r.load, r.reactive_power_overall, r.power_factor_overall)
              for r in serving.power_totals_job(spark, folder).collect()}
    energy = {(r.seq, r.label): (r.distributed_electricity, r.energy)
              for r in serving.interval_energy_job(spark, folder).collect()}
    assert totals.keys() == want.keys() == energy.keys()
    for key, w in want.items():
        assert all(close(a, b) for a, b in zip(totals[key] + energy[key], w)), (key, totals[key], energy[key], w)


def test_dedupe_keep_last(spark, folder):
    rows, _ = readings(folder)
    winners, copies = {}, Counter()
    for seq, label, cell in rows:
        serial, ms = cell("gateway_serial"), cell("timestamp")
        if not isinstance(serial, str) or not isinstance(ms, int) or isinstance(ms, bool):
            continue
        key = (serial, ms)
        copies[key] += 1
        if key not in winners or (seq, int(label)) > winners[key]:
            winners[key] = (seq, int(label))
    got = {(r.gateway_serial, r.timestamp_ms): ((r.seq, int(r.label)), r.copies)
           for r in serving.dedupe_keep_last_job(spark, folder).collect()}
    assert got == {k: (v, copies[k]) for k, v in winners.items()}
