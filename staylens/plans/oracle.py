"""DuckDB SQL stating what some jobs return, used to test them.

Each ``sql/NAME.sql`` file computes the result of the job ``NAME`` over
the raw tables registered as views under their own names.  Files that
need the cleaned and master rows start with ``WITH {master}``, which is
filled with the common table expressions of ``sql/master_ctes.sql``;
``{star}``, ``{hex}`` and ``{features}`` likewise bring in the star tables,
hexagon cells and price-model feature rows of the matching ``*_ctes.sql``.
"""

from __future__ import annotations

import os

_SQL_DIR = os.path.join(os.path.dirname(__file__), "sql")


def _read(name: str) -> str:
    with open(os.path.join(_SQL_DIR, name), encoding="utf-8") as fh:
        return fh.read()


def query_sql(name: str) -> str:
    """The SQL of job ``name`` with the master expressions filled in."""
    text = _read(f"{name}.sql")
    if "{master}" in text:
        text = text.replace("{master}", _read("master_ctes.sql"))
    if "{star}" in text:
        text = text.replace("{star}", _read("star_ctes.sql"))
    if "{hex}" in text:
        text = text.replace("{hex}", _read("hex_ctes.sql"))
    if "{features}" in text:
        text = text.replace("{features}", _read("features_ctes.sql"))
    return text


def all_sql() -> dict[str, str]:
    shared = {"master_ctes.sql", "star_ctes.sql", "hex_ctes.sql", "features_ctes.sql"}
    names = sorted(f[:-4] for f in os.listdir(_SQL_DIR) if f.endswith(".sql") and f not in shared)
    return {n: query_sql(n) for n in names}
