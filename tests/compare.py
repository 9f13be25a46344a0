"""Order-insensitive comparison of result rows with a float tolerance."""

from __future__ import annotations

import datetime
import math


def _norm(v):
    if isinstance(v, float):
        if math.isnan(v):
            return ("nan",)
        return v
    if isinstance(v, datetime.datetime):
        return v.replace(tzinfo=None)
    return v


def _key(row):
    return tuple((v is None, str(type(v).__name__), v if not isinstance(v, float) else round(v, 4)) for v in row)


def rows_equal(a: list[tuple], b: list[tuple], rel: float = 1e-9, abs_tol: float = 1e-6) -> tuple[bool, str]:
    """True when both row lists hold the same rows (any order), floats within tolerance."""
    if len(a) != len(b):
        return False, f"row count {len(a)} != {len(b)}"
    sa = sorted((tuple(_norm(v) for v in r) for r in a), key=_key)
    sb = sorted((tuple(_norm(v) for v in r) for r in b), key=_key)
    for ra, rb in zip(sa, sb, strict=True):
        if len(ra) != len(rb):
            return False, f"width {ra} vs {rb}"
        for x, y in zip(ra, rb, strict=True):
            if isinstance(x, float) and isinstance(y, (float, int)) and not isinstance(y, bool):
                if not math.isclose(x, float(y), rel_tol=rel, abs_tol=abs_tol):
                    return False, f"{ra} vs {rb}"
            elif isinstance(y, float) and isinstance(x, int) and not isinstance(x, bool):
                if not math.isclose(float(x), y, rel_tol=rel, abs_tol=abs_tol):
                    return False, f"{ra} vs {rb}"
            elif x != y:
                return False, f"{ra} vs {rb}"
    return True, ""
