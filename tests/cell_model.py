"""A plain-Python, one-mutation-at-a-time model of the cell store, used as the expected
result of the Spark cell jobs.  It follows the written rules literally and makes no attempt at speed."""

from __future__ import annotations

import pandas as pd


def replay_admin(admin: pd.DataFrame):
    tables: dict[str, dict[str, int]] = {}
    outcomes = []
    for r in admin.sort_values("admin_id").itertuples(index=False):
        named = [] if r.families is None else list(r.families)
        t = r.table_name
        if r.action == "create":
            if t in tables:
                st = "exists"
            elif len(set(named)) != len(named):
                st = "error"
            else:
                tables[t] = {f: 1 for f in named}
                st = "created"
        elif r.action == "add_family":
            if t not in tables or len(set(named)) != len(named) or any(f in tables[t] for f in named):
                st = "error"
            else:
                for f in named:
                    tables[t][f] = int(r.max_versions)
                st = "added"
        else:
            st = "dropped" if t in tables else "missing"
            tables.pop(t, None)
        outcomes.append((int(r.admin_id), r.action, t, st))
    return tables, outcomes


def _v(r) -> int:
    if r.version is not None and not pd.isna(r.version):
        return int(r.version)
    return int(pd.Timestamp(r.written_at).value // 1_000_000)


def run_log(admin: pd.DataFrame, log: pd.DataFrame, ops=("put", "delete_row", "modify")):
    """Returns (writes, deletes, rejected, catalog): writes maps cell -> {version: (seq, value)}."""
    tables, _ = replay_admin(admin)
    writes: dict[tuple, dict[int, tuple[int, str]]] = {}
    deletes: dict[tuple, list[int]] = {}
    rejected = []
    for r in log.sort_values("mutation_id").itertuples(index=False):
        if r.op not in ops:
            continue
        value = None if r.value is None or (isinstance(r.value, float) and pd.isna(r.value)) else r.value
        if r.table_name not in tables:
            reason = "no_table"
        elif r.row_key == "":
            reason = "empty_row_key"
        elif r.op == "put" and r.family not in tables[r.table_name]:
            reason = "no_family"
        elif r.op in ("put", "modify") and value is None:
            reason = "null_value"
        else:
            reason = None
        if reason:
            rejected.append((int(r.mutation_id), r.table_name, r.op, r.row_key, r.family, reason))
            continue
        v = _v(r)
        row = (r.table_name, r.row_key)
        seq = int(r.mutation_id)
        if r.op == "put":
            cell = row + (r.family, r.qualifier)
            cur = writes.setdefault(cell, {})
            if v not in cur or cur[v][0] < seq:
                cur[v] = (seq, value)
        elif r.op == "delete_row":
            deletes.setdefault(row, []).append(v)
        else:
            hidden = max(deletes.get(row, []), default=None)
            for cell, versions in writes.items():
                if cell[:2] != row:
                    continue
                if any(hidden is None or ver > hidden for ver in versions):
                    if v not in versions or versions[v][0] < seq:
                        versions[v] = (seq, value)
    return writes, deletes, rejected, tables


def visible(writes, deletes):
    out = {}
    for cell, versions in writes.items():
        hidden = max(deletes.get(cell[:2], []), default=None)
        vis = {v: sv for v, sv in versions.items() if hidden is None or v > hidden}
        if vis:
            out[cell] = vis
    return out


def latest_rows(vis):
    rows = []
    for cell, versions in vis.items():
        v = max(versions)
        rows.append(cell + (versions[v][1], v))
    return rows


def retained_rows(vis, tables):
    rows = []
    for cell, versions in vis.items():
        keep = tables[cell[0]][cell[2]]
        for n, v in enumerate(sorted(versions, reverse=True)[:keep], start=1):
            rows.append(cell + (v, versions[v][1], n))
    return rows
