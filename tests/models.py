"""Row-at-a-time Python models of the ordered rules, used as brute-force oracles."""

from __future__ import annotations

import json
import math
import re
import struct

MAX = 255


# ---------------------------------------------------------------- topics


def filter_kind(t: str) -> str:
    lv = t.split("/")
    if t == "" or any(("+" in x or "#" in x) and x not in ("+", "#") for x in lv) or "#" in lv[:-1]:
        return "bad_filter"
    return "wildcard" if any(x in ("+", "#") for x in lv) else "literal"


def matches(f: str, t: str) -> bool:
    if f[:1] in ("+", "#") and t.startswith("$"):
        return False
    fl, tl = f.split("/"), t.split("/")
    for i, x in enumerate(fl):
        if x == "#":
            return True
        if i >= len(tl) or (x != "+" and x != tl[i]):
            return False
    return len(tl) == len(fl)


# ---------------------------------------------------------------- registry


def check(cmd: dict) -> str:
    op = cmd["op"]
    if op not in ("create", "update", "delete"):
        return "bad_op"
    fields = (cmd["sensor_name"], cmd["sensor_type"], cmd["sensor_eqp_id"])
    if op in ("create", "update") and any(v is None for v in fields):
        return "missing_field"
    if op in ("update", "delete") and cmd["sensor_id"] is None:
        return "missing_field"
    if op in ("create", "update"):
        name, typ, eqp = fields
        if max(len(name), len(typ), len(eqp), len(typ) + 1 + len(eqp)) > MAX:
            return "too_long"
    return "ok"


def apply_log(registry: list[dict], commands: list[dict], versions: dict | None = None):
    """Sequential application; returns (final rows by id, status rows by seq).

    When ``versions`` is given it collects, per id, the list of
    ``(seq, topic, active)`` states the row went through, snapshot first.
    """
    rows = {r["sensor_id"]: dict(r) for r in registry}
    if versions is not None:
        for r in registry:
            versions[r["sensor_id"]] = [(None, r["topic"], r["active"])]
    next_id = max(rows, default=0)
    statuses = {}
    seen = set()
    for cmd in sorted(commands, key=lambda c: (c["ts"], c["seq"])):
        if cmd["seq"] in seen:
            continue
        seen.add(cmd["seq"])
        status = check(cmd)
        sid, topic = (cmd["sensor_id"] if cmd["op"] != "create" else None), None
        if status == "ok":
            if cmd["op"] == "create":
                next_id += 1
                sid = next_id
                topic = cmd["sensor_type"] + "/" + cmd["sensor_eqp_id"]
                rows[sid] = dict(
                    sensor_id=sid,
                    sensor_name=cmd["sensor_name"],
                    sensor_type=cmd["sensor_type"],
                    eqp_id=cmd["sensor_eqp_id"],
                    topic=topic,
                    active=True,
                )
                if versions is not None:
                    versions[sid] = [(cmd["seq"], topic, True)]
            else:
                row = rows.get(cmd["sensor_id"])
                if row is None or not row["active"]:
                    status = "not_found"
                elif cmd["op"] == "update":
                    topic = cmd["sensor_type"] + "/" + cmd["sensor_eqp_id"]
                    row.update(
                        sensor_name=cmd["sensor_name"],
                        sensor_type=cmd["sensor_type"],
                        eqp_id=cmd["sensor_eqp_id"],
                        topic=topic,
                    )
                else:
                    row["active"] = False
                if versions is not None and status == "ok":
                    versions[cmd["sensor_id"]].append((cmd["seq"], row["topic"], row["active"]))
        statuses[cmd["seq"]] = dict(seq=cmd["seq"], op=cmd["op"], status=status, sensor_id=sid, topic=topic)
    return rows, statuses


# ---------------------------------------------------------------- subscriptions


TOKEN = re.compile(r"[+-]?[0-9]+")


def parse_ids(text: str | None):
    """None for an absent list, "malformed", or the list of ids."""
    if text is None:
        return None
    out = []
    for tok in text.split(","):
        tok = tok.strip(" \t")
        if not TOKEN.fullmatch(tok) or not (-(2**63) <= int(tok) < 2**63):
            return "malformed"
        out.append(int(tok))
    return out


def intervals(events: list[tuple]) -> list[tuple]:
    """events: (order_key, filter, action, seq, ts); returns (filter, open_seq, start, end, close_seq)."""
    state: dict[str, tuple] = {}
    done = []
    for _, f, action, seq, ts in sorted(events, key=lambda e: e[0]):
        if action == "subscribe" and f not in state:
            state[f] = (seq, ts)
        elif action == "unsubscribe" and f in state:
            open_seq, start = state.pop(f)
            done.append((f, open_seq, start, ts, seq))
    done.extend((f, s, st, None, None) for f, (s, st) in state.items())
    return done


def drain(rows: list[tuple], opened: float, warmup: float, idle: float) -> list:
    """rows: (ts, seq) in any order; returns delivered times in (ts, seq) order (None if never)."""
    ready = opened + warmup
    out, prev, closed = [], ready, False
    for ts, _ in sorted(rows):
        t = max(ts, ready)
        if closed or t - prev > idle:
            closed = True
            out.append(None)
        else:
            out.append(t)
            prev = t
    return out


# ---------------------------------------------------------------- payloads


def _varint(b: bytes, i: int):
    v = s = 0
    for _ in range(10):
        if i >= len(b):
            raise ValueError
        c = b[i]
        i += 1
        v |= (c & 0x7F) << s
        if c < 0x80:
            return v & ((1 << 64) - 1), i
        s += 7
    raise ValueError


def reading(b: bytes):
    """Independent decode of a ``Reading``; None when malformed."""
    f = {"eqp_id": "", "sample_ms": 0, "value": 0.0, "unit": "", "battery": 0}
    i = 0
    try:
        while i < len(b):
            key, i = _varint(b, i)
            num, wt = key >> 3, key & 7
            if num == 0:
                return None
            if num in (1, 4):
                if wt != 2:
                    return None
                n, i = _varint(b, i)
                if i + n > len(b):
                    return None
                f["eqp_id" if num == 1 else "unit"] = b[i : i + n].decode("utf-8")
                i += n
            elif num in (2, 5):
                if wt != 0:
                    return None
                v, i = _varint(b, i)
                if num == 2:
                    f["sample_ms"] = v - (1 << 64) if v >> 63 else v
                else:
                    f["battery"] = v & 0xFFFFFFFF
            elif num == 3:
                if wt != 1 or i + 8 > len(b):
                    return None
                f["value"] = struct.unpack("<d", b[i : i + 8])[0]
                i += 8
            elif wt == 0:
                _, i = _varint(b, i)
            elif wt == 1:
                i += 8
            elif wt == 5:
                i += 4
            elif wt == 2:
                n, i = _varint(b, i)
                i += n
            else:
                return None
            if i > len(b):
                return None
    except (ValueError, UnicodeDecodeError):
        return None
    return f


def reading_value(payload: bytes):
    """(format, eqp_id, sample_ms, value, unit, battery) as the analytics read a payload."""
    if payload[:1] == b"{":
        try:
            doc = json.loads(payload.decode("utf-8"), parse_constant=lambda _: float("nan"))
        except (UnicodeDecodeError, ValueError):
            return ("bad", None, None, None, None, None)
        v = doc.get("v") if isinstance(doc, dict) else None
        if isinstance(v, bool) or not isinstance(v, (int, float)) or not math.isfinite(v):
            return ("bad", None, None, None, None, None)
        ms = doc.get("ms")
        ms = int(ms) if isinstance(ms, (int, float)) and not isinstance(ms, bool) and float(ms).is_integer() else None
        eqp, unit = doc.get("eqp"), doc.get("unit")
        return ("json", None if eqp is None else str(eqp), ms, float(v), None if unit is None else str(unit), None)
    r = reading(payload)
    if r is None or math.isnan(r["value"]):
        return ("bad", None, None, None, None, None)
    return ("protobuf", r["eqp_id"], r["sample_ms"], r["value"], r["unit"], r["battery"])
