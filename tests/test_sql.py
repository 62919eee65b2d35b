"""Queries whose result SQL can state, compared with that SQL run by DuckDB."""

from __future__ import annotations

from collections import Counter

import duckdb
import pytest
from conftest import tables

from callprep import jobs
from callprep.operators.rowid import CALL_RECORD_ROW_IDS_SQL
from callprep.operators.stats import RAW_COLUMN_PROFILE_SQL
from callprep.plans.normalize import COMPLETE_CALL_RECORDS_SQL
from callprep.plans.split import DUPLICATE_RECORD_IDS_SQL
from callprep.sources.readers import STORED_CALL_RECORDS_SQL

CASES = [
    (jobs.duplicate_id_check, DUPLICATE_RECORD_IDS_SQL),
    (jobs.drop_incomplete, COMPLETE_CALL_RECORDS_SQL),
    (jobs.raw_column_profile, RAW_COLUMN_PROFILE_SQL),
    (jobs.assign_row_id_job, CALL_RECORD_ROW_IDS_SQL),
    (jobs.read_checked, STORED_CALL_RECORDS_SQL),
]


def _duckdb(folder: str, sql: str):
    con = duckdb.connect()
    for t in ("fc_records", "call_records"):
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    return con.execute(sql).fetchall()


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("job,sql", CASES)
def test_matches_sql(spark, folder, job, sql):
    d = tables(folder)
    got = Counter(tuple(r) for r in job(spark, d).collect())
    assert got == Counter(tuple(r) for r in _duckdb(d, sql))
