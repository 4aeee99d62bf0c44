import datetime
import math

import duckdb

TABLES = ["listings", "comments", "features", "targets", "price_exports"]


def norm(v, digits=9):
    if isinstance(v, float):
        return None if math.isnan(v) else float(f"{v:.{digits}g}")
    if isinstance(v, datetime.datetime) and v.tzinfo is not None:
        return v.astimezone(datetime.timezone.utc).replace(tzinfo=None)
    if isinstance(v, (list, tuple)):
        return tuple(norm(x, digits) for x in v)
    return v


def rows_of(rows, digits=9):
    return sorted((tuple(norm(x, digits) for x in r) for r in rows), key=repr)


def close(a, b, rel=1e-9, abs_tol=1e-9):
    if isinstance(a, float) and isinstance(b, float):
        return math.isclose(a, b, rel_tol=rel, abs_tol=abs_tol)
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(close(x, y, rel, abs_tol) for x, y in zip(a, b))
    return a == b


def assert_same_rows(df, con, sql, rel=1e-9):
    got = rows_of(df.collect(), 6)
    res = con.execute(sql)
    cols = [d[0] for d in res.description]
    exp = rows_of(res.fetchall(), 6)
    assert df.columns == cols
    assert len(got) == len(exp)
    # Rows are ordered on values rounded to 6 digits, then compared with a tolerance.
    got_full = sorted((tuple(norm(x, 17) for x in r) for r in df.collect()),
                      key=lambda r: repr(tuple(norm(x, 6) for x in r)))
    exp_full = sorted((tuple(norm(x, 17) for x in r) for r in con.execute(sql).fetchall()),
                      key=lambda r: repr(tuple(norm(x, 6) for x in r)))
    bad = [(g, e) for g, e in zip(got_full, exp_full) if not close(g, e, rel)]
    assert not bad, bad[:3]


def murmur3_32(data: bytes, seed: int = 42) -> int:
    """Plain MurmurHash3 x86 32-bit, written out for checking bucket numbers."""
    c1, c2 = 0xCC9E2D51, 0x1B873593
    h = seed & 0xFFFFFFFF
    n = len(data) // 4 * 4
    for i in range(0, n, 4):
        k = int.from_bytes(data[i:i + 4], "little")
        k = (k * c1) & 0xFFFFFFFF
        k = ((k << 15) | (k >> 17)) & 0xFFFFFFFF
        k = (k * c2) & 0xFFFFFFFF
        h ^= k
        h = ((h << 13) | (h >> 19)) & 0xFFFFFFFF
        h = (h * 5 + 0xE6546B64) & 0xFFFFFFFF
    tail = data[n:]
    k = 0
    for i, b in enumerate(tail):
        k |= b << (8 * i)
    if tail:
        k = (k * c1) & 0xFFFFFFFF
        k = ((k << 15) | (k >> 17)) & 0xFFFFFFFF
        k = (k * c2) & 0xFFFFFFFF
        h ^= k
    h ^= len(data)
    h ^= h >> 16
    h = (h * 0x85EBCA6B) & 0xFFFFFFFF
    h ^= h >> 13
    h = (h * 0xC2B2AE35) & 0xFFFFFFFF
    h ^= h >> 16
    return h - (1 << 32) if h >= (1 << 31) else h


def bucket(term: str, num_features: int) -> int:
    return murmur3_32(term.encode("utf-8")) % num_features


def duck(data_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM '{data_dir}/{t}.parquet'")
    return con
