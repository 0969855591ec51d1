"""Order-insensitive comparison of a Spark result with a DuckDB result."""

from __future__ import annotations

import datetime as dt
import json
import math
import os

import duckdb

from thermograph.schemas import LANDED

# Two rounded values may differ by one cent where the unrounded value sits on a half-cent.
ROUNDING_SLACK = 0.0100001


def duckdb_over(data_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in LANDED:
        path = os.path.join(data_dir, f"{name}.parquet")
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def normalize(v):
    """Plain, comparable Python values: floats stay floats, maps become sorted pairs."""
    if v is None:
        return None
    if isinstance(v, float):
        return None if math.isnan(v) else v + 0.0
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    if isinstance(v, dict):
        if set(v.keys()) == {"key", "value"} and isinstance(v["key"], list):
            return tuple(sorted((k, normalize(x)) for k, x in zip(v["key"], v["value"])))
        return tuple(sorted((k, normalize(x)) for k, x in v.items()))
    if hasattr(v, "asDict"):
        return normalize(v.asDict())
    if isinstance(v, (list, tuple)):
        return tuple(normalize(x) for x in v)
    if hasattr(v, "tolist"):
        return normalize(v.tolist())
    return v


def normalize_json(text):
    return None if text is None else normalize(json.loads(text))


def _close(a, b, slack):
    if isinstance(a, float) and isinstance(b, (float, int)) or isinstance(b, float) and isinstance(a, (float, int)):
        return abs(a - b) <= max(slack, 1e-9 * max(1.0, abs(a), abs(b)))
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(_close(x, y, slack) for x, y in zip(a, b))
    return a == b


def _signature(v):
    """The value with every float blanked out, so rows group by their exact parts."""
    if isinstance(v, float):
        return "<float>"
    if isinstance(v, tuple):
        return tuple(_signature(x) for x in v)
    return v


def compare_rows(spark_rows, duck_rows, json_columns=(), slack=ROUNDING_SLACK):
    """Return a list of differences between two row lists (empty when equal as multisets).

    Rows are grouped by their non-float values; within a group they are
    matched in float order, allowing ``slack`` on each float.
    """
    def prep(rows):
        groups = {}
        for r in rows:
            vals = list(r)
            for i in json_columns:
                vals[i] = normalize_json(vals[i])
            row = tuple(normalize(x) for x in vals)
            groups.setdefault(repr(_signature(row)), []).append(row)
        return groups

    a, b = prep(spark_rows), prep(duck_rows)
    problems = []
    na, nb = sum(map(len, a.values())), sum(map(len, b.values()))
    if na != nb:
        problems.append(f"row count spark={na} duckdb={nb}")
    for sig in sorted(set(a) | set(b)):
        ra = sorted(a.get(sig, []), key=_float_key_sort)
        rb = sorted(b.get(sig, []), key=_float_key_sort)
        if len(ra) != len(rb):
            problems.append(f"group {sig[:200]}: spark {len(ra)} rows, duckdb {len(rb)} rows")
        for x, y in zip(ra, rb):
            if not _close(x, y, slack):
                problems.append(f"spark {x} vs duckdb {y}"[:600])
                break
        if len(problems) > 8:
            break
    return problems


def _float_key_sort(row):
    def flat(v):
        if isinstance(v, float):
            yield (0, v)
        elif v is None:
            yield (1, 0.0)
        elif isinstance(v, tuple):
            for x in v:
                yield from flat(x)
    return list(flat(row))
