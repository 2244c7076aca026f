"""Raw device stream jobs against a plain-Python reading of the same records."""

from __future__ import annotations

import base64
import binascii
import datetime as dt
import json
import math
import re
from collections import Counter

import duckdb
import pytest

from wattline.operators.nesting import nest_record
from wattline.plans import raw

STRICT_B64 = re.compile(r"^([A-Za-z0-9+/]{4})*([A-Za-z0-9+/]{2}==|[A-Za-z0-9+/]{3}=)?$")


def _no_dupes(pairs):
    keys = [k for k, _ in pairs]
    if len(keys) != len(set(keys)):
        raise ValueError("duplicate member")
    return dict(pairs)


def _reject_constant(name):
    raise ValueError(name)


def decode(data):
    """(reason, text, parsed value) as the ingest decides them."""
    if data is None or not STRICT_B64.match(data):
        return "bad_base64", None, None
    try:
        raw_bytes = base64.b64decode(data, validate=True)
    except binascii.Error:
        return "bad_base64", None, None
    try:
        text = raw_bytes.decode("utf-8")
    except UnicodeDecodeError:
        return "bad_utf8", None, None
    try:
        value = json.loads(text, object_pairs_hook=_no_dupes, parse_constant=_reject_constant)
    except (ValueError, RecursionError):
        return "bad_json", None, None
    return None, text, value


def leaves(obj, path=None):
    if isinstance(obj, dict) and obj:
        for k, v in obj.items():
            yield from leaves(v, k if path is None else f"{path}_{k}")
    elif isinstance(obj, list) and obj:
        for i, v in enumerate(obj):
            yield from leaves(v, f"{path}_{i}")
    else:
        yield path, obj


def flat(obj, clean):
    out = {}
    for k, v in leaves(obj):
        out[k.replace("_0", "") if clean else k] = v
    return out


def fmt_of(keys):
    if "gateway_serial" in keys and "device_name" in keys:
        return "panel"
    if len(keys) == 82 and "deviceId" in keys and "metrics_1_value" in keys:
        return "revenue"
    return None


def rows(folder):
    con = duckdb.connect()
    return con.execute(
        f"SELECT seq, arrival_time, topic, data FROM '{folder}/meter_messages.parquet'").fetchall()


def as_double(v):
    if isinstance(v, bool) or v is None:
        return None
    if isinstance(v, (int, float)):
        return float(v)
    if isinstance(v, str) and re.match(r"^\s*[+-]?((\d+\.?\d*|\.\d+)([eE][+-]?\d+)?|(?i:inf|infinity|nan))\s*$", v):
        return float(v)
    return None


def same(a, b):
    if isinstance(a, float) and isinstance(b, float):
        return (math.isnan(a) and math.isnan(b)) or a == b or abs(a - b) <= 1e-9 * max(abs(a), abs(b))
    return a == b


def test_decode_envelope(spark, folder):
    got = {r.seq: (r.reason, r.text) for r in raw.decode_envelope_job(spark, folder).collect()}
    want = {seq: decode(data)[:2] for seq, _, _, data in rows(folder)}
    assert got == want


@pytest.mark.parametrize("clean", [False, True])
def test_flat_keys(spark, folder, clean):
    job = raw.clean_keys_job if clean else raw.flatten_json_job
    got = Counter((r.seq, r.key, json.dumps(json.loads(r.value), sort_keys=True))
                  for r in job(spark, folder).collect())
    want = Counter()
    for seq, _, _, data in rows(folder):
        reason, _, value = decode(data)
        if reason is None and isinstance(value, dict):
            for k, v in flat(value, clean).items():
                want[(seq, k, json.dumps(v, sort_keys=True))] += 1
    assert got == want


def test_classify_and_dead_letter(spark, folder):
    got = {r.seq: (r.format, r.target_table) for r in raw.classify_format_job(spark, folder).collect()}
    dead = {r.seq: (r.reason, r.data) for r in raw.dead_letter_job(spark, folder).collect()}
    want, want_dead = {}, {}
    tables = {"panel": "panel_readings", "revenue": "revenue_readings", None: None}
    for seq, _, _, data in rows(folder):
        reason, _, value = decode(data)
        if reason is None and not isinstance(value, dict):
            reason = "bad_json"
        if reason is None:
            f = fmt_of(flat(value, True))
            want[seq] = (f, tables[f])
            if f is None:
                reason = "no_format"
        if reason is not None:
            want_dead[seq] = (reason, data)
    assert got == want
    assert dead == want_dead


def test_map_to_schema(spark, folder):
    got = {r.seq: tuple(r)[1:] for r in raw.map_to_schema_job(spark, folder).collect()}
    maps = {"panel": ("gateway_serial", "readings_voltage_a", "readings_voltage_b", "readings_voltage_c",
                      "readings_frequency"),
            "revenue": ("deviceId", "metrics_value", "metrics_1_value", "metrics_2_value", "metrics_21_value")}
    want = {}
    for seq, _, _, data in rows(folder):
        reason, _, value = decode(data)
        if reason or not isinstance(value, dict):
            continue
        keys = flat(value, True)
        f = fmt_of(keys)
        if f is None:
            continue
        serial_key, *measure_keys = maps[f]
        serial = keys.get(serial_key)
        want[seq] = (f, serial if isinstance(serial, str) else None,
                     *(as_double(keys.get(k)) for k in measure_keys))
    assert got.keys() == want.keys()
    for seq in want:
        assert all(same(a, b) for a, b in zip(got[seq], want[seq])), (seq, got[seq], want[seq])


def test_apply_defaults(spark, folder):
    got = {r.seq: (r.device_online, r.note, r.rssi) for r in raw.apply_defaults_job(spark, folder).collect()}
    want = {}
    for seq, _, _, data in rows(folder):
        reason, _, value = decode(data)
        if reason or not isinstance(value, dict):
            continue
        keys = flat(value, True)
        if fmt_of(keys) != "panel":
            continue

        def pick(key, kind, default):
            if key not in keys:
                return default
            v = keys[key]
            return v if kind(v) else None

        want[seq] = (pick("device_online", lambda v: isinstance(v, bool), True),
                     pick("status_note", lambda v: isinstance(v, str), "none"),
                     pick("diag_rssi", lambda v: isinstance(v, int) and not isinstance(v, bool)
                          and -2**31 <= v < 2**31, -999))
    assert got == want


def epoch(v, unit):
    from decimal import Decimal, InvalidOperation
    if isinstance(v, bool) or v is None:
        return None
    if isinstance(v, (int, float)):
        d = Decimal(str(v)) if isinstance(v, float) else Decimal(v)
        ms = d > 10 ** 12
    elif isinstance(v, str) and re.match(r"^\s*[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?\s*$", v):
        try:
            d = Decimal(v.strip())
        except InvalidOperation:
            return None
        ms = unit == "ms"
    else:
        return None
    micros = int((d * (1000 if ms else 1000000)).to_integral_value(rounding="ROUND_FLOOR"))
    try:
        return dt.datetime(1970, 1, 1) + dt.timedelta(microseconds=micros)
    except OverflowError:
        return None


def test_epoch_to_timestamp(spark, folder):
    got = {r.seq: (r.unit, r.ts) for r in raw.epoch_to_timestamp_job(spark, folder).collect()}
    want = {}
    for seq, _, _, data in rows(folder):
        reason, _, value = decode(data)
        if reason or not isinstance(value, dict):
            continue
        if "timestamp" in value:
            want[seq] = ("ms", epoch(value["timestamp"], "ms"))
        elif "ts" in value:
            want[seq] = ("s", epoch(value["ts"], "s"))
    assert got == want


def test_error_rate_alarm(spark, folder):
    got = {r.window_start: r.errors for r in raw.error_rate_alarm_job(spark, folder).collect()}
    want = Counter()
    for seq, arrival, _, data in rows(folder):
        reason, _, value = decode(data)
        bad = reason is not None or not isinstance(value, dict) or fmt_of(flat(value, True)) is None
        if bad:
            t = arrival.astimezone(dt.timezone.utc).replace(tzinfo=None)
            want[t.replace(second=0, microsecond=0)] += 1
    assert got == dict(want)


def unflatten(pairs):
    return json.loads(nest_record([k for k, _ in pairs], [json.dumps(v) for _, v in pairs]))


def test_nest_record_rules():
    # Children named 0..n-1 become lists; others, and leading zeros, stay objects.
    assert unflatten([("a_0", 1), ("a_1", 2)]) == {"a": [1, 2]}
    assert unflatten([("diag_port_01", 1), ("diag_port_10", 2)]) == {"diag": {"port": {"01": 1, "10": 2}}}
    assert unflatten([("a_1", 1), ("a_2", 2)]) == {"a": {"1": 1, "2": 2}}
    # A key that is the path prefix of another key is dropped.
    assert unflatten([("a", 5), ("a_b", 1)]) == {"a": {"b": 1}}
    assert unflatten([("x_0_y", None), ("x_1", [])]) == {"x": [{"y": None}, []]}


def test_nest_arrays_round_trip(spark, folder):
    got = {r.seq: json.loads(r.json) for r in raw.nest_arrays_job(spark, folder).collect()}
    for seq, _, _, data in rows(folder):
        reason, _, value = decode(data)
        if reason or not isinstance(value, dict):
            continue
        assert got[seq] == unflatten(list(flat(value, False).items())), seq
