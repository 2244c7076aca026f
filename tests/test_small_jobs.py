"""Jobs that derive a few columns from each reading, file or path, against plain Python."""

from __future__ import annotations

import datetime as dt
import json
import math
import os
import re
from zoneinfo import ZoneInfo

import pytest
from test_streaming import AMPS, PFS, VOLTS, WATTS, _no_constant, _strict, capacities, close, number

from wattline.columns import PHASE_VALUES, SIGNED_VALUES
from wattline.plans import serving

LAGOS = dt.timedelta(hours=1)


def table(spark, folder, name):
    return spark.read.parquet(os.path.join(folder, f"{name}.parquet")).collect()


@pytest.fixture(scope="module")
def payloads(spark, folder):
    """Valid payloads by sequence number."""
    found = {}
    for row in table(spark, folder, "parsed_readings"):
        try:
            value = json.loads(row.data, object_pairs_hook=_strict, parse_constant=_no_constant)
        except ValueError:
            continue
        if isinstance(value, dict) and all(isinstance(column, dict) for column in value.values()):
            found[row.seq] = value
    return found


@pytest.fixture(scope="module")
def readings(payloads):
    """Members of each reading by (sequence number, label)."""
    return {(seq, label): {name: column.get(label) for name, column in value.items()}
            for seq, value in payloads.items() for label in {label for column in value.values() for label in column}}


def by_reading(df):
    rows = df.collect()
    found = {(row.seq, row.label): tuple(row)[2:] for row in rows}
    assert len(found) == len(rows)
    return found


def same(got, want):
    assert got.keys() == want.keys() and got
    for key, values in want.items():
        assert all(close(a, b) if isinstance(b, float) else a == b for a, b in zip(got[key], values, strict=True)), (key, got[key], values)


def size(reading, name):
    return abs(number(reading.get(name)) or 0.0)


def mean(reading, names):
    return sum(size(reading, name) for name in names) / 3


def test_parsed_decode(spark, folder, payloads):
    want = {}
    for seq, value in payloads.items():
        for column, cells in value.items():
            for label, cell in cells.items():
                plain = isinstance(cell, (int, float)) and not isinstance(cell, bool)
                want[seq, column, label] = cell if isinstance(cell, str) else None, float(cell) if plain else None
    rows = serving.parsed_decode_job(spark, folder).collect()
    assert len(rows) == len(want)
    same({tuple(row)[:3]: tuple(row)[3:] for row in rows}, want)


def test_times(spark, folder, readings):
    local = {}
    for key, reading in readings.items():
        ms = reading.get("timestamp")
        ms = ms if isinstance(ms, int) and not isinstance(ms, bool) else None
        local[key] = ms, None if ms is None else dt.datetime(1970, 1, 1) + dt.timedelta(milliseconds=ms) + LAGOS
    same(by_reading(serving.utc_to_local_job(spark, folder)), local)
    same(by_reading(serving.calendar_parts_job(spark, folder)),
         {key: (wall and wall.date(), wall and wall.month, wall and wall.year) for key, (_, wall) in local.items()})


def test_measures(spark, folder, readings):
    same(by_reading(serving.safe_float_job(spark, folder)),
         {key: tuple(number(r.get(name)) or 0.0 for name in (VOLTS[0], "active_power_overall_total")) for key, r in readings.items()})
    same(by_reading(serving.phase_normalize_job(spark, folder)),
         {key: (*(size(r, name) for name in PHASE_VALUES), *(number(r.get(name)) or 0.0 for name in SIGNED_VALUES)) for key, r in readings.items()})


def test_unbalance_and_loading(spark, folder, readings):
    def unbalance(reading, names):
        middle = mean(reading, names)
        return (max(size(reading, name) for name in names) - middle) / middle * 100 if middle else None

    same(by_reading(serving.phase_unbalance_job(spark, folder)), {key: (unbalance(r, VOLTS), unbalance(r, AMPS)) for key, r in readings.items()})
    known, want = capacities(folder), {}
    for key, reading in readings.items():
        rating, factor = float(known.get(reading.get("gateway_serial")) or 0), mean(reading, PFS)
        want[key] = rating, 3 * mean(reading, WATTS) / factor / rating * 100 if factor and rating else None
    same(by_reading(serving.transformer_loading_job(spark, folder)), want)


def test_asset_enrich(spark, folder):
    assets = {row.gateway_serial: row.asset_name for row in table(spark, folder, "gateway_assets")}
    known = capacities(folder)
    want = {serial: (assets.get(serial), float(known.get(serial) or 0)) for serial in {row.partition_key for row in table(spark, folder, "parsed_readings")}}
    same({row[0]: tuple(row)[1:] for row in serving.asset_enrich_job(spark, folder).collect()}, want)


def file_rows(row):
    """Header cells and data lines of a logger file."""
    lines = [line for line in re.split("\r?\n", row.content.removeprefix("\ufeff")) if line.strip(" ")]
    return lines[0].split(","), [line.split(",") for line in lines[1:]]


def instant(text):
    """UTC time of a logger time cell; None if it can't be read or a clock change skips or repeats it."""
    zone = ZoneInfo("America/New_York")
    try:
        if re.fullmatch(r"\d{4}-\d\d-\d\dT\d\d:\d\d:\d\d[+-]\d\d:\d\d", text or ""):
            return dt.datetime.fromisoformat(text).astimezone(dt.timezone.utc)
        if not re.fullmatch(r"\d{4}-\d\d-\d\d \d\d:\d\d:\d\d", text or ""):
            return None
        early, late = (dt.datetime.fromisoformat(text).replace(tzinfo=zone, fold=fold) for fold in (0, 1))
    except ValueError:
        return None
    return early.astimezone(dt.timezone.utc) if early.utcoffset() == late.utcoffset() else None
