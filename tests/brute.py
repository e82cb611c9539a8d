"""Plain sequential Python versions of the order-dependent rules, used as test oracles.

They read the Parquet tables with pandas and follow each rule row by row,
exactly as written, with no attention to scale.
"""

from __future__ import annotations

import decimal
from collections import defaultdict

import pandas as pd

Z = decimal.Decimal(0)


def read(data_dir: str, name: str) -> pd.DataFrame:
    return pd.read_parquet(f"{data_dir}/{name}.parquet")


def _none(v):
    if v is None:
        return None
    try:
        if pd.isna(v):
            return None
    except (TypeError, ValueError):
        pass
    return v


def _ts_key(v):
    v = _none(v)
    return (0, pd.Timestamp.min) if v is None else (1, pd.Timestamp(v))


ORDER_TAIL = ["weight", "status", "collector_id", "client_id", "type_id", "date_collected"]


def current_rows(collection: pd.DataFrame) -> dict[int, dict]:
    """Row per load id that comes last by recorded_at (NULL first), site, then the other columns."""

    def key(r):
        parts = [_ts_key(r["recorded_at"]), (r["site"] is not None, r["site"] or "")]
        for c in ORDER_TAIL:
            v = _none(r[c])
            parts.append((v is not None, v if v is not None else 0))
        return tuple(parts)

    best: dict[int, dict] = {}
    for r in collection.to_dict("records"):
        k = int(r["collection_id"])
        if k not in best or key(r) > key(best[k]):
            best[k] = r
    return best


def feed(changes: pd.DataFrame) -> list[dict]:
    rows = {}
    for r in changes.to_dict("records"):
        rows.setdefault(int(r["seq"]), r)
    out = []
    for s in sorted(rows):
        r = dict(rows[s])
        r["op"] = str(r["op"]).upper()
        out.append(r)
    return out


def admit_by_vehicle_capacity(d: str) -> dict[int, bool]:
    coll, ch, col = read(d, "collection"), read(d, "collection_change"), read(d, "collector")
    cap = {int(r.collector_id): _none(r.vehicle_capacity) for r in col.itertuples()}
    used = defaultdict(lambda: Z)
    for r in current_rows(coll).values():
        if _none(r["weight"]) is not None:
            used[(_none(r["collector_id"]), _none(r["date_collected"]))] += r["weight"]
    out = {}
    for r in feed(ch):
        if r["op"] != "INSERT":
            continue
        c, dt, w = _none(r["collector_id"]), _none(r["date_collected"]), _none(r["weight"])
        if c is None or dt is None or w is None or not w > 0:
            continue
        k = (c, dt)
        limit = cap.get(int(c))
        if limit is None or used[k] + w <= limit:
            used[k] += w
            out[int(r["seq"])] = True
        else:
            out[int(r["seq"])] = False
    return out


def active_limit(d: str):
    bl = read(d, "business_limit")
    for r in bl.itertuples():
        if r.rule_key == "MAX_DAILY_WEIGHT_PER_COLLECTOR" and r.active == "Y":
            return _none(r.threshold)
    return None


def enforce_daily_limit(d: str) -> tuple[dict[int, tuple[bool, str | None]], dict[int, dict]]:
    coll, ch = read(d, "collection"), read(d, "collection_change")
    limit = active_limit(d)
    state = {k: r for k, r in current_rows(coll).items()}
    out = {}
    for r in feed(ch):
        op, key = r["op"], _none(r["collection_id"])
        if op == "DELETE":
            if key is not None:
                state.pop(int(key), None)
            out[int(r["seq"])] = (True, None)
            continue
        if op not in ("INSERT", "UPDATE"):
            out[int(r["seq"])] = (False, "invalid")
            continue
        c, dt, w = _none(r["collector_id"]), _none(r["date_collected"]), _none(r["weight"])
        if key is None or c is None or dt is None or w is None or not w > 0:
            out[int(r["seq"])] = (False, "invalid")
            continue
        others = sum(
            (_none(v["weight"]) or Z)
            for k, v in state.items()
            if k != int(key) and _none(v["collector_id"]) == c and _none(v["date_collected"]) == dt
        )
        if limit is not None and others + w > limit:
            out[int(r["seq"])] = (False, "limit")
            continue
        state[int(key)] = {c2: r[c2] for c2 in ["collector_id", "client_id", "type_id", "date_collected", "weight", "status"]}
        out[int(r["seq"])] = (True, None)
    return out, state


def capacity_ledger(d: str) -> dict[int, tuple[bool, decimal.Decimal]]:
    coll, disp, plant = read(d, "collection"), read(d, "disposal"), read(d, "processing_plant")
    weights = defaultdict(set)
    for r in coll.itertuples():
        w = _none(r.weight)
        if w is not None:
            weights[int(r.collection_id)].add(w)
    weights = {k: v for k, v in weights.items() if len(v) == 1 and min(v) > 0}
    cap = {int(r.plant_id): r.capacity for r in plant.itertuples()}
    rows = []
    for r in disp.itertuples():
        cid, pid = _none(r.collection_id), _none(r.plant_id)
        if cid is None or pid is None or int(pid) not in cap or len(weights.get(int(cid), ())) != 1:
            continue
        rows.append((int(pid), pd.Timestamp(r.recorded_at), int(r.disposal_id), next(iter(weights[int(cid)]))))
    rows.sort()
    remaining = dict(cap)
    out = {}
    for pid, _, did, w in rows:
        if remaining[pid] - w > 0:
            remaining[pid] -= w
            out[did] = (True, remaining[pid])
        else:
            out[did] = (False, remaining[pid])
    return out


def audit_totals(d: str) -> dict[int, tuple]:
    """Audit per statement."""
    coll, ch = read(d, "collection"), read(d, "collection_change")
    present = {int(k) for k in coll["collection_id"].dropna()}
    rows = feed(ch)
    stmts = defaultdict(list)
    for r in rows:
        stmts[int(r["statement_id"])].append(r)
    order = sorted(stmts, key=lambda s: min(int(x["seq"]) for x in stmts[s]))
    out, prev = {}, None
    for s in order:
        affected = 0
        srows = sorted(stmts[s], key=lambda x: int(x["seq"]))
        for r in srows:
            key = _none(r["collection_id"])
            if key is None:
                continue
            key = int(key)
            if r["op"] == "INSERT" and key not in present:
                present.add(key)
                affected += 1
            elif r["op"] == "UPDATE" and key in present:
                affected += 1
            elif r["op"] == "DELETE" and key in present:
                present.discard(key)
                affected += 1
        out[s] = (srows[0]["op"], affected, prev, len(present))
        prev = len(present)
    return out


def guarded_collection_ingest(d: str) -> dict[int, str]:
    coll = read(d, "collection")
    col, cli, wt = read(d, "collector"), read(d, "client"), read(d, "waste_type")
    cap = {int(r.collector_id): _none(r.vehicle_capacity) for r in col.itertuples()}
    clients = set(int(x) for x in cli["client_id"])
    types = set(int(x) for x in wt["type_id"])

    def arrival(r):
        ts = _none(r["recorded_at"])
        tail = []
        for c in ["collector_id", "client_id", "type_id", "date_collected", "weight", "status"]:
            v = _none(r[c])
            tail.append((v is not None, v if v is not None else 0))
        return (ts is None, pd.Timestamp(ts) if ts is not None else pd.Timestamp.min, int(r["collection_id"]),
                r["site"], *tail)

    recs = sorted(coll.to_dict("records"), key=arrival)
    seen, used, out = set(), defaultdict(lambda: Z), {}
    for r in recs:
        k = int(r["collection_id"])
        if k in seen:
            continue
        seen.add(k)
        c, cl, ty, dt, w = (_none(r[x]) for x in ["collector_id", "client_id", "type_id", "date_collected", "weight"])
        if None in (c, cl, ty, dt, w) or not w > 0 or int(c) not in cap or int(cl) not in clients or int(ty) not in types:
            out[k] = "invalid"
            continue
        limit = cap[int(c)]
        if limit is None or used[(c, dt)] + w <= limit:
            used[(c, dt)] += w
            out[k] = "accepted"
        else:
            out[k] = "rejected"
    return out


def limit_audit(d: str) -> dict[int, tuple]:
    """Per statement of the daily-limit replay: operation, rows affected and rejected, loads before and after."""
    decisions, _ = enforce_daily_limit(d)
    present = set(current_rows(read(d, "collection")))
    found: dict[int, list] = {}
    last = None
    for r in feed(read(d, "collection_change")):
        key, ok = _none(r["collection_id"]), decisions[int(r["seq"])][0]
        row = found.setdefault(int(r["statement_id"]), [r["op"], 0, 0, last, None])
        row[1] += ok and (r["op"] != "DELETE" or key in present)
        row[2] += not ok
        if ok and r["op"] == "DELETE":
            present.discard(key)
        elif ok:
            present.add(key)
        last = row[4] = len(present)
    return {k: tuple(v) for k, v in found.items()}


def strict_replay(d: str) -> tuple[dict[int, tuple], set[int]]:
    """Per statement: applied, failing seq, rows affected and loads after; and the ids that are left."""
    known = {c: set(read(d, t)[c]) for c, t in (("collector_id", "collector"), ("client_id", "client"), ("type_id", "waste_type"))}
    present = set(current_rows(read(d, "collection")))
    statements = defaultdict(list)
    for r in feed(read(d, "collection_change")):
        statements[int(r["statement_id"])].append({k: _none(v) for k, v in r.items()})
    out = {}
    for statement, rows in sorted(statements.items(), key=lambda x: x[1][0]["seq"]):
        after, affected, failed = set(present), 0, None
        for r in rows:
            key, op = r["collection_id"], r["op"]
            if op in ("UPDATE", "DELETE") and key not in after:
                continue
            stored = all(r[c] is not None for c in ("collection_id", "date_collected", "weight")) and all(r[c] in ids for c, ids in known.items())
            good = stored and r["weight"] > 0 and r["status"] in (None, "SCHEDULED", "PENDING", "COMPLETED", "CANCELLED")
            if op != "DELETE" and (op not in ("INSERT", "UPDATE") or not good or (op == "INSERT" and key in after)):
                failed = int(r["seq"])
                break
            affected += 1
            (after.discard if op == "DELETE" else after.add)(key)
        if failed is None:
            present = after
        out[statement] = (failed is None, failed, affected if failed is None else 0, len(present))
    return out, present


def capacity_refunds(d: str) -> dict[int, tuple]:
    """Per judged disposal: accepted, capacity left just after it, and when its weight came back."""
    deletes = defaultdict(list)
    for r in feed(read(d, "collection_change")):
        if r["op"] == "DELETE" and _none(r["collection_id"]) is not None:
            deletes[int(r["collection_id"])].append(pd.Timestamp(r["changed_at"]))
    disposals = read(d, "disposal").set_index("disposal_id")
    weights = defaultdict(set)
    for r in read(d, "collection").itertuples():
        if _none(r.weight) is not None:
            weights[int(r.collection_id)].add(r.weight)
    left = {int(r.plant_id): r.capacity for r in read(d, "processing_plant").itertuples()}
    events, out = [], {}
    for i in capacity_ledger(d):
        r = disposals.loc[i]
        at, weight = pd.Timestamp(r.recorded_at), next(iter(weights[int(r.collection_id)]))
        back = min((x for x in deletes[int(r.collection_id)] if x >= at), default=None)
        events.append((at, 0, int(i), int(r.plant_id), weight, back))
        if back is not None:
            events.append((back, 1, int(i), int(r.plant_id), weight, back))
    for _, kind, i, plant, weight, back in sorted(events, key=lambda e: e[:3]):
        if kind:
            left[plant] += weight if out[i][0] else 0
        else:
            fits = left[plant] - weight > 0
            left[plant] -= weight if fits else 0
            out[i] = (fits, left[plant], back if fits else None)
    return out
