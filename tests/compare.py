"""Compare a Spark result with rows from DuckDB, ignoring row order.

Values are normalised to plain Python: structs become tuples, arrays lists,
timestamps naive datetimes, JSON payload texts parsed objects. Floats are
compared with a relative tolerance after rows are matched by a key built
from their values rounded to 6 significant digits.
"""

import datetime
import json
import math
from decimal import Decimal

REL_TOL = 1e-9
ABS_TOL = 1e-9


def normalise(value, json_fields=(), name=None):
    if name in json_fields and isinstance(value, str):
        return normalise(json.loads(value))
    if isinstance(value, dict):
        return tuple(normalise(v) for v in value.values())
    if hasattr(value, "asDict"):
        return tuple(normalise(v) for v in value)
    if isinstance(value, tuple):
        return tuple(normalise(v) for v in value)
    if isinstance(value, list):
        return [normalise(v) for v in value]
    if isinstance(value, Decimal):
        return float(value)
    if isinstance(value, bool):
        return value
    if isinstance(value, int):
        return value
    if isinstance(value, float):
        return value
    if isinstance(value, datetime.datetime):
        return value.replace(tzinfo=None)
    return value


def _sort_key(value):
    if value is None:
        return (0, "")
    if isinstance(value, bool):
        return (1, str(value))
    if isinstance(value, int):
        return (2, float(value), "")
    if isinstance(value, float):
        if math.isnan(value):
            return (2, math.inf, "nan")
        return (2, float(f"{value:.6g}"), "")
    if isinstance(value, (list, tuple)):
        return (3, tuple(_sort_key(v) for v in value))
    return (4, str(value))


def _close(a, b) -> bool:
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, (list, tuple)) and isinstance(b, (list, tuple)):
        return len(a) == len(b) and all(_close(x, y) for x, y in zip(a, b))
    if isinstance(a, float) or isinstance(b, float):
        if isinstance(a, (int, float)) and isinstance(b, (int, float)):
            return math.isclose(float(a), float(b), rel_tol=REL_TOL, abs_tol=ABS_TOL)
        return False
    return a == b


def rows_of_spark(df, json_fields=()):
    names = df.columns
    return [tuple(normalise(v, json_fields, n) for n, v in zip(names, row)) for row in df.collect()]


def rows_of_duckdb(relation, json_fields=()):
    names = [d[0] for d in relation.description]
    return [tuple(normalise(v, json_fields, n) for n, v in zip(names, row)) for row in relation.fetchall()]


def diff(left: list[tuple], right: list[tuple], limit: int = 5) -> list[str]:
    """Differences between two row multisets; empty when they match.

    Rows are paired after sorting; rows whose rounded sort keys tie may pair
    up wrongly, so unpaired rows are matched again one by one with tolerance.
    """
    problems = []
    if len(left) != len(right):
        problems.append(f"row counts differ: {len(left)} != {len(right)}")
    ls = sorted(left, key=_sort_key)
    rs = sorted(right, key=_sort_key)
    loose_left, loose_right = [], []
    for a, b in zip(ls, rs):
        if not _close(a, b):
            loose_left.append(a)
            loose_right.append(b)
    for a in loose_left:
        match = next((i for i, b in enumerate(loose_right) if _close(a, b)), None)
        if match is None:
            problems.append(f"{a} has no match")
            if len(problems) >= limit:
                break
        else:
            loose_right.pop(match)
    return problems
