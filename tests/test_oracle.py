"""Each job with reference SQL returns exactly what DuckDB computes from the same tables."""

import datetime as dt
import os

import duckdb
import pytest

from table_data import data_dir, normalise_rows
from literalake.plans import catalog
from literalake.plans.oracle import ORACLE_SQL

TABLES = (
    "uf",
    "municipio",
    "meta_alfabetizacao_brasil",
    "meta_alfabetizacao_uf",
    "meta_alfabetizacao_municipio",
    "alunos",
    "alunos_eventos",
    "municipios_referencia",
)
CLOCK = {"_processed_at", "_gold_processed_at"}


def duck(folder):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    return con


def _fix_ts(v):
    if isinstance(v, dt.datetime) and v.tzinfo is not None:
        return v.astimezone(dt.timezone.utc).replace(tzinfo=None)
    return v


@pytest.mark.parametrize("folder_name", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(ORACLE_SQL))
def test_matches_reference_sql(spark, name, folder_name):
    root = data_dir()
    folder = os.path.join(root, folder_name)
    if not os.path.isdir(folder):
        folder = os.path.join(os.path.dirname(root.rstrip("/")), folder_name)
    if not os.path.isdir(folder):
        pytest.skip(f"no {folder_name} tables")
    df = getattr(catalog, name)(spark, folder)
    cols = [c for c in df.columns if c not in CLOCK]
    got = normalise_rows(df.select(*cols).collect(), cols)
    con = duck(folder)
    res = con.execute(ORACLE_SQL[name])
    names = [d[0] for d in res.description]
    assert names == cols
    want_rows = [dict(zip(names, (_fix_ts(v) for v in row))) for row in res.fetchall()]
    want = normalise_rows(want_rows, cols)
    assert len(got) == len(want)
    assert got == want


@pytest.mark.parametrize("folder_name", ["sf0.01", "odd"])
def test_exports_round_trip_exactly(spark, folder_name):
    root = data_dir()
    folder = os.path.join(root, folder_name)
    if not os.path.isdir(folder):
        folder = os.path.join(os.path.dirname(root.rstrip("/")), folder_name)
    if not os.path.isdir(folder):
        pytest.skip(f"no {folder_name} tables")

    def rows(df):
        return sorted(tuple(repr(v) for v in r) for r in df.drop("_gold_processed_at").collect())

    built = rows(catalog._indicator(spark, folder))
    assert rows(catalog.indicator_csv_export(spark, folder)) == built
    assert rows(catalog.indicator_parquet_export(spark, folder)) == built
