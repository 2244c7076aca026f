"""Logger CSV jobs against a plain-Python reading of the same files."""

from __future__ import annotations

import datetime as dt
import math
import re
from zoneinfo import ZoneInfo

import duckdb

from wattline.columns import CSV_HEADER_MAP, TIME_HEADERS, VOLTAGES

NEW_YORK = ZoneInfo("America/New_York")
LAGOS = ZoneInfo("Africa/Lagos")
NUMBER = re.compile(r"^\s*[+-]?((\d+\.?\d*|\.\d+)([eE][+-]?\d+)?|(?i:inf|infinity|nan))\s*$")


def files(folder):
    con = duckdb.connect()
    return con.execute(
        f"SELECT path, modified_at, content FROM '{folder}/logger_files.parquet'").fetchall()


def parse(content):
    text = content[1:] if content.startswith("﻿") else content
    lines = [l for l in re.split(r"\r?\n", text) if l.strip() != ""]
    return lines[0].split(","), [l.split(",") for l in lines[1:]]


def time_index(header):
    for name in TIME_HEADERS:
        if name in header:
            return header.index(name)
    return None


def read_time(text):
    m = re.match(r"^(\d{4})-(\d{2})-(\d{2})([ T])(\d{2}):(\d{2}):(\d{2})(?:([+-])(\d{2}):(\d{2}))?$", text or "")
    if not m or (m.group(4) == " ") != (m.group(8) is None):
        return None
    try:
        wall = dt.datetime(*(int(m.group(i)) for i in (1, 2, 3, 5, 6, 7)))
    except ValueError:
        return None
    offset = None
    if m.group(8):
        offset = (-1 if m.group(8) == "-" else 1) * (int(m.group(9)) * 60 + int(m.group(10)))
    return wall, offset


def lagos(wall, offset):
    """(status, Lagos wall time) of a logger time."""
    if offset is not None:
        instant = (wall - dt.timedelta(minutes=offset)).replace(tzinfo=dt.timezone.utc)
        return "ok", instant.astimezone(LAGOS).replace(tzinfo=None)
    a = wall.replace(tzinfo=NEW_YORK, fold=0)
    b = wall.replace(tzinfo=NEW_YORK, fold=1)
    if a.utcoffset() != b.utcoffset():
        back = a.astimezone(dt.timezone.utc).astimezone(NEW_YORK).replace(tzinfo=None)
        return ("skipped" if back != wall else "repeated"), None
    return "ok", a.astimezone(LAGOS).replace(tzinfo=None)


def as_double(text):
    return float(text) if text is not None and NUMBER.match(text) else None


def upsert_reference(folder):
    """Fold logger lines onto stored rows one by one, in file and line order."""
    con = duckdb.connect()
    stored = {}
    for row in con.execute(f"""
            SELECT gateway_serial, timestamp, {', '.join(VOLTAGES)} FROM '{folder}/serving_readings.parquet'
            ORDER BY id DESC""").fetchall():
        stored[(row[0], row[1])] = dict(zip(VOLTAGES, row[2:]))
    current, touched, actions = {}, set(), {}
    for path, modified, content in sorted(files(folder), key=lambda f: (f[1], f[0])):
        serial = re.match(r"^([A-Z]{2}[0-9]+)", path.rsplit("/", 1)[-1])
        header, rows = parse(content)
        t = time_index(header)
        if serial is None or t is None:
            continue
        cols = {CSV_HEADER_MAP[h]: i for i, h in enumerate(header) if h in CSV_HEADER_MAP}
        for cells in rows:
            parsed = read_time(cells[t] if t < len(cells) else None)
            if parsed is None:
                continue
            status, local = lagos(*parsed)
            if status != "ok":
                continue
            key = (serial.group(1), local)
            if key not in touched:
                touched.add(key)
                if key in stored:
                    current[key] = dict(stored[key])
                    actions[key] = "kept"
                else:
                    actions[key] = "inserted"
            cur = current.get(key)
            if cur is None or all(cur[v] == 0.0 for v in VOLTAGES):
                new = dict(cur or {v: None for v in VOLTAGES})
                for v in VOLTAGES:
                    if v in cols:
                        new[v] = as_double(cells[cols[v]] if cols[v] < len(cells) else None)
                current[key] = new
                if actions[key] == "kept":
                    actions[key] = "repaired"
    return {k: (tuple(current[k][v] for v in VOLTAGES), actions[k]) for k in touched}


def same(a, b):
    return all((x is None and y is None) or (x is not None and y is not None and
               (x == y or (math.isnan(x) and math.isnan(y)))) for x, y in zip(a, b))


def test_stream_csv_ingest_voltages(spark, folder):
    from wattline.streaming import csv_ingest

    got = {(r.gateway_serial, r.timestamp): tuple(r[v] for v in VOLTAGES)
           for r in csv_ingest.stream_csv_ingest_job(spark, folder).collect()}
    want = upsert_reference(folder)
    assert got.keys() == want.keys()
    for key in want:
        assert same(got[key], want[key][0]), (key, got[key], want[key])
