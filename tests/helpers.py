import math

import duckdb


def normalise(rows, digits=9):
    """Rows as sorted tuples, doubles rounded to ``digits`` significant digits."""
    out = []
    for r in rows:
        vals = []
        for v in r:
            if isinstance(v, float):
                if math.isnan(v):
                    v = None
                elif v != 0:
                    v = float(f"{v:.{digits}g}")
            vals.append(v)
        out.append(tuple(vals))
    return sorted(out, key=lambda t: tuple((x is None, str(type(x)), x if x is not None else 0) for x in t))


def duckdb_rows(tables_dir, sql, tables=("listings", "calendar", "reviews", "neighbourhoods")):
    con = duckdb.connect()
    for t in tables:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{tables_dir}/{t}.parquet')")
    return con.execute(sql).fetchall()
