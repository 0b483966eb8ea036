"""Jobs compared with their SQL statements run in DuckDB over the same tables."""

import datetime as dt
import math
from decimal import Decimal

import duckdb
import pytest

from wattlens import jobs
from wattlens.operators.history import LATEST_RUN_PER_WEEK
from wattlens.operators.offers import OFFER_FUNNEL
from wattlens.plans.analytics import (DUPLICATE_CAPTURE_REPORT, FETCH_FAILURE_SUMMARY,
                                      LATE_RUN_AUDIT, OFFER_LIFECYCLE,
                                      POSTCODE_OFFER_COVERAGE, RETAILER_OFFER_COUNTS,
                                      RUN_COMPLETENESS)
from wattlens.sources.catalog import SITE_DIRECTORY_AUDIT
from wattlens.sources.legacy import LEGACY_HEADER_MAP
from wattlens.sources.tables import SCHEMAS


# Job name -> the SQL statement written beside its code.
ORACLE_SQL = {
    "latest_run_per_week": LATEST_RUN_PER_WEEK,
    "fetch_failure_summary": FETCH_FAILURE_SUMMARY,
    "legacy_header_map": LEGACY_HEADER_MAP,
    "duplicate_capture_report": DUPLICATE_CAPTURE_REPORT,
    "site_directory_audit": SITE_DIRECTORY_AUDIT,
    "offer_funnel": OFFER_FUNNEL,
    "late_run_audit": LATE_RUN_AUDIT,
    "run_completeness": RUN_COMPLETENESS,
    "postcode_offer_coverage": POSTCODE_OFFER_COVERAGE,
    "retailer_offer_counts": RETAILER_OFFER_COUNTS,
    "offer_lifecycle": OFFER_LIFECYCLE,
}


def _norm(v):
    if isinstance(v, dt.datetime):
        return v.astimezone(dt.timezone.utc).replace(tzinfo=None)
    if isinstance(v, float):
        return round(v, 9) if not math.isnan(v) else "nan"
    if isinstance(v, Decimal):
        return float(v)
    if isinstance(v, bool):
        return v
    return v


def _key(row):
    return tuple((x is None, str(x)) for x in row)


@pytest.mark.parametrize("name", sorted(ORACLE_SQL))
@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_job_matches_sql(spark, data_root, name, scale):
    root = f"{data_root}/{scale}"
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for table in SCHEMAS:
        con.execute(f"CREATE VIEW {table} AS SELECT * FROM read_parquet('{root}/{table}.parquet')")
    rel = con.execute(ORACLE_SQL[name])
    cols = [d[0] for d in rel.description]
    want = sorted((tuple(_norm(v) for v in r) for r in rel.fetchall()), key=_key)
    got_df = getattr(jobs, name)(spark, root).select(*cols)
    got = sorted((tuple(_norm(v) for v in r) for r in got_df.collect()), key=_key)
    assert got == want
