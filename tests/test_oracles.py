"""Each query with reference SQL equals DuckDB's answer on the same tables.

Run on sf0.01 and on the small ``odd`` copy (nulls, repeated rows, repeated
keys, ties between versions) when it is present beside the scale folders.
"""

from __future__ import annotations

import decimal
import glob
import os

import duckdb
import pytest

from rxquality.plans import queries as Q
from rxquality.plans.oracles import ORACLE_SQL


def _norm(v):
    if isinstance(v, float):
        return round(v, 9)
    if isinstance(v, decimal.Decimal):
        return round(float(v), 9)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, dict):
        return tuple(_norm(x) for x in v.values())
    return v


DATA_SETS = ["sf0.01", "odd"]
_DUCKS: dict[str, duckdb.DuckDBPyConnection] = {}


def _duck(folder: str) -> duckdb.DuckDBPyConnection:
    if folder not in _DUCKS:
        con = duckdb.connect()
        for path in glob.glob(os.path.join(folder, "*.parquet")):
            name = os.path.basename(path)[: -len(".parquet")]
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
        _DUCKS[folder] = con
    return _DUCKS[folder]


@pytest.mark.parametrize("data_set", DATA_SETS)
@pytest.mark.parametrize("name", sorted(ORACLE_SQL))
def test_query_matches_reference_sql(name, data_set, spark, data_dir):
    folder = os.path.join(data_dir, data_set)
    if not os.path.isdir(folder):
        pytest.skip(f"{data_set} not present")
    rel = _duck(folder).sql(ORACLE_SQL[name])
    cols = rel.columns
    expected = sorted((tuple(_norm(x) for x in row) for row in rel.fetchall()), key=repr)
    got_df = getattr(Q, name)(spark, folder)
    got = sorted((tuple(_norm(x) for x in row) for row in got_df.select(*cols).collect()),
                 key=repr)
    assert len(got) == len(expected)
    assert got == expected
