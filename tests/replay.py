"""Brute-force, delivery-by-delivery replays of the history strategies.

These are the plain sequential definitions, written with Python lists, used
to check the set-based Spark operators on small inputs.
"""

from __future__ import annotations

from collections import defaultdict

OPEN = "9999-12-31 00:00:00"


def replay_merge(facts):
    """facts: dicts with entity, key, diff, t, path and payload; returns version dicts."""
    by_entity = defaultdict(list)
    for f in facts:
        by_entity[f["entity"]].append(f)
    out = []
    for ent, rows in by_entity.items():
        deliveries = sorted({(r["t"], r["path"]) for r in rows})
        active = defaultdict(list)  # key -> list of version dicts
        for t, path in deliveries:
            batch = [r for r in rows if (r["t"], r["path"]) == (t, path)]
            by_key = defaultdict(list)
            for r in batch:
                by_key[r["key"]].append(r)
            for key, frs in by_key.items():
                diffs = {v["diff"] for v in active[key]}
                if any(r["diff"] not in diffs for r in frs):
                    for v in active[key]:
                        v["active"] = False
                        v["end"] = t
                        v["closed_by"] = path
                    active[key] = []
                    for r in frs:
                        v = dict(r, active=True, start=t, end=OPEN, closed_by=None)
                        out.append(v)
                        active[key].append(v)
    return out


def replay_flag_only(facts):
    by_entity = defaultdict(list)
    for f in facts:
        by_entity[f["entity"]].append(f)
    out = []
    for ent, rows in by_entity.items():
        deliveries = sorted({(r["t"], r["path"]) for r in rows})
        active = defaultdict(list)
        for t, path in deliveries:
            batch = [r for r in rows if (r["t"], r["path"]) == (t, path)]
            by_key = defaultdict(list)
            for r in batch:
                by_key[r["key"]].append(r)
            for key, frs in by_key.items():
                diffs = {r["diff"] for r in frs}
                keep = []
                for v in active[key]:
                    if any(d != v["diff"] for d in diffs):
                        v["active"] = False
                        v["closed_by"] = path
                    else:
                        keep.append(v)
                active[key] = keep
                if not keep:
                    for r in frs:
                        v = dict(r, active=True, start=t, end=OPEN, closed_by=None)
                        out.append(v)
                        active[key].append(v)
    return out


def replay_append_close(facts):
    by_entity = defaultdict(list)
    for f in facts:
        by_entity[f["entity"]].append(f)
    out = []
    for ent, rows in by_entity.items():
        deliveries = sorted({(r["t"], r["path"]) for r in rows})
        seen = set()
        versions = []
        for t, path in deliveries:
            batch = [r for r in rows if (r["t"], r["path"]) == (t, path)]
            new = [r for r in batch if (r["key"], r["diff"]) not in seen]
            for r in new:
                versions.append(dict(r, active=True, start=t, end=OPEN))
            seen.update((r["key"], r["diff"]) for r in batch)
        for v in versions:
            later = [w["t"] for w in versions if w["key"] == v["key"] and w["t"] > v["t"]]
            if later:
                v["active"] = False
                v["end"] = min(later)
        out.extend(versions)
    return out
