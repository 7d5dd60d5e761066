"""A row-at-a-time loader written straight from the load rules, used as the
brute-force reference for the Spark load.  Plain Python, small inputs only."""

from __future__ import annotations

import datetime as dt
import decimal
import json

import duckdb

INT32 = (-(2**31), 2**31 - 1)


def read(tables_dir: str, name: str) -> list[dict]:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    cur = con.execute(f"SELECT * FROM read_parquet('{tables_dir}/{name}.parquet')")
    cols = [d[0] for d in cur.description]
    out = []
    for r in cur.fetchall():
        row = dict(zip(cols, r))
        if isinstance(row.get("landed_at"), dt.datetime) and row["landed_at"].tzinfo:
            row["landed_at"] = row["landed_at"].astimezone(dt.timezone.utc).replace(tzinfo=None)
        out.append(row)
    return out


def parse_object(text: str):
    try:
        value = json.loads(text, parse_float=decimal.Decimal)
    except ValueError:
        return None
    return value if isinstance(value, dict) else None


def whole32(value):
    if isinstance(value, bool) or value is None:
        return None
    if isinstance(value, str):
        if not value.isascii() or not value.isdigit():
            return None
        n = int(value)
    elif isinstance(value, int):
        n = value
    elif isinstance(value, decimal.Decimal):
        if value != value.to_integral_value():
            return None
        n = int(value)
    else:
        return None
    return n if INT32[0] <= n <= INT32[1] else None


def iso(value):
    if not isinstance(value, str):
        return None
    try:
        parsed = dt.datetime.fromisoformat(value.strip())
    except ValueError:
        return None
    return parsed.replace(tzinfo=None)


def fits(text, limit):
    return len(text) <= limit or len(text.rstrip(" ")) <= limit


def elements_in_order(log: list[dict]):
    seen = {}
    for r in log:
        seen[(r["file"], r["landed_at"], r["pos"])] = r
    rows = sorted(seen.values(), key=lambda r: (r["landed_at"], r["file"], r["pos"]))
    bad = {(r["file"], r["landed_at"]) for r in rows if parse_object(r["record"]) is None}
    return rows, bad


def load_rooms(rooms: list[dict], log: list[dict]):
    table = {r["id"]: r["name"] for r in rooms}
    quarantine = {}
    rows, bad = elements_in_order(log)
    for r in rows:
        k = (r["file"], r["landed_at"], r["pos"])
        if (r["file"], r["landed_at"]) in bad:
            quarantine[k] = "malformed"
            continue
        obj = parse_object(r["record"])
        if obj.get("id") is None or obj.get("name") is None:
            quarantine[k] = "required"
            continue
        rid = whole32(obj["id"])
        if rid is None:
            quarantine[k] = "type"
            continue
        name = obj["name"] if isinstance(obj["name"], str) else json.dumps(obj["name"])
        if not fits(name, 255):
            quarantine[k] = "length"
            continue
        if rid not in table:
            table[rid] = name[:255]
    return table, quarantine


def load_students(students: list[dict], room_ids: set, log: list[dict]):
    table = {s["id"]: (s["birthday"], s["id"], s["name"], s["room"], s["sex"]) for s in students}
    quarantine = {}
    loaded_by = {}
    rows, bad = elements_in_order(log)
    for r in rows:
        k = (r["file"], r["landed_at"], r["pos"])
        if (r["file"], r["landed_at"]) in bad:
            quarantine[k] = "malformed"
            continue
        obj = parse_object(r["record"])
        if any(obj.get(f) is None for f in ("birthday", "id", "name", "room", "sex")):
            quarantine[k] = "required"
            continue
        sid, room, born = whole32(obj["id"]), whole32(obj["room"]), iso(obj["birthday"])
        if sid is None or room is None or born is None:
            quarantine[k] = "type"
            continue
        name, sex = obj["name"], obj["sex"]
        name = name if isinstance(name, str) else str(name)
        sex = sex if isinstance(sex, str) else str(sex)
        if not fits(name, 255) or not fits(sex, 1):
            quarantine[k] = "length"
            continue
        if sid in table:
            continue
        if room not in room_ids:
            quarantine[k] = "foreign_key"
            continue
        table[sid] = (born, sid, name[:255], room, sex[:1])
        loaded_by[sid] = k
    return table, quarantine, loaded_by
