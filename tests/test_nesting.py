"""Publishing, nesting and exploding: exact round trips and small built inputs."""

from __future__ import annotations

import datetime as dt
import json
import math

import duckdb

from wattline.operators import nesting
from wattline.plans import lake

SKIPPED = ("timestamp_extracted", "date_extracted", "date")


def test_parsed_publish_round_trip(spark, folder):
    con = duckdb.connect()
    cur = con.execute(f"SELECT * FROM '{folder}/lake_readings.parquet'")
    names = [d[0] for d in cur.description]
    want = []
    for row in cur.fetchall():
        rec = dict(zip(names, row))
        value = {}
        for k, v in rec.items():
            if k in SKIPPED:
                continue
            if isinstance(v, dt.datetime):
                v = int(v.timestamp() * 1000) if v.tzinfo else int(v.replace(tzinfo=dt.timezone.utc).timestamp() * 1000)
            elif isinstance(v, float) and math.isfinite(v):
                v = round(v, 10)
            value[k] = v
        want.append((rec["gateway_serial"], value))
    got = [(r.key, {k: v["0"] for k, v in json.loads(r.value).items()})
           for r in lake.parsed_publish_job(spark, folder).collect()]
    assert len(got) == len(want)

    def norm(pair):
        key, value = pair
        return json.dumps([key, {k: (round(v, 10) if isinstance(v, float) else v) for k, v in value.items()}],
                          sort_keys=True)
    assert sorted(map(norm, got)) == sorted(map(norm, want))


def test_nest_columns(spark, folder):
    rows = lake.nest_columns_job(spark, folder).collect()
    con = duckdb.connect()
    want = sorted(con.execute(
        f"""SELECT device_name, device_serial, gateway_model, gateway_name, gateway_serial, date_extracted
            FROM '{folder}/lake_readings.parquet'""").fetchall(), key=repr)
    got = sorted(((r.device.name, r.device.serial, r.gateway.model, r.gateway.name, r.gateway.serial,
                   r.date.extracted) for r in rows), key=repr)
    assert got == want


def test_explode_nested_rules(spark):
    # A made-up message: two sibling lists, one longer than the item limit, and a deep object.
    df = spark.createDataFrame(
        [(1, {"a": {"b": {"c": {"d": "deep"}}}, "xs": ["1", "2", "3", "4"], "ys": ["p"], "one": {"v": "x"}}),
         (2, {"a": None, "xs": [], "ys": None, "one": None})],
        "seq int, m struct<a:struct<b:struct<c:struct<d:string>>>, xs:array<string>, ys:array<string>, "
        "one:struct<v:string>>")
    out = nesting.explode_nested(df, "m", max_depth=3, max_items=3).orderBy("seq", "xs").collect()
    first = [r for r in out if r.seq == 1]
    assert [r.xs for r in first] == ["1", "2", "3"]
    assert [r.ys for r in first] == ["p", None, None]
    assert all(json.loads(r.xs_rest) == ["4"] and r.ys_rest is None for r in first)
    assert all(json.loads(r.a_b_c) == {"d": "deep"} for r in first)
    assert all(r.one == "x" for r in first)
    second = [r for r in out if r.seq == 2]
    assert len(second) == 1 and second[0].xs is None
