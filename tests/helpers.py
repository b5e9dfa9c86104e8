import math


def norm(v):
    if isinstance(v, float):
        return "NaN" if math.isnan(v) else v
    if isinstance(v, list):
        return tuple(norm(x) for x in v)
    if hasattr(v, "isoformat"):
        return v.isoformat(sep=" ")[:19]
    return v


def _close(a, b):
    if isinstance(a, float) and isinstance(b, float):
        return math.isclose(a, b, rel_tol=1e-7, abs_tol=1e-9)
    return a == b


def same_rows(got, exp):
    """Equal as multisets of rows, floats compared with a small tolerance."""
    got = [tuple(norm(x) for x in r) for r in got]
    exp = [tuple(norm(x) for x in r) for r in exp]
    if len(got) != len(exp):
        return False
    key = lambda r: (repr(tuple(None if isinstance(x, float) else x for x in r)), repr(r))
    return all(len(a) == len(b) and all(_close(p, q) for p, q in zip(a, b)) for a, b in zip(sorted(got, key=key), sorted(exp, key=key)))
