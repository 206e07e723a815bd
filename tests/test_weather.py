import glob
import gzip
import os

import pytest

from ordermill.plans import weather
from ordermill.sources import weather as ingest
from ordermill.tables import Tables
from tests.helpers import assert_same_rows, duck, rows_of


@pytest.mark.parametrize("name,sql", [("quality_report", weather.QUALITY_REPORT_SQL),
                                      ("station_monthly", weather.STATION_MONTHLY_SQL),
                                      ("daily_pivot", weather.DAILY_PIVOT_SQL),
                                      ("dry_spells", weather.DRY_SPELLS_SQL)])
def test_reports_match_sql(spark, odd, name, sql):
    got = rows_of(getattr(weather, name)(spark, odd))
    assert got
    assert_same_rows(got, duck(odd).sql(sql).fetchall())


def _write_gzip(path, lines):
    with gzip.open(path, "wt", encoding="utf-8") as f:
        f.write("".join(line + "\n" for line in lines))


# Made-up observation lines: a valid one, a repeat, a bad date, an empty date and empty fields.
LINES = [
    "ST1,20240101,TMAX,105,,,S,0700",
    "ST1,20240101,TMAX,105,,,S,0700",
    "ST1,2O240101,TMIN,-5,,,S,0700",
    "ST2,,PRCP,0,T,,a,",
    "ST2,20240230,PRCP,3,,,a,",
    "ST2,20240131,PRCP,7,,X,,",
]


def test_ingest_gzip_with_quarantine(spark, tmp):
    os.makedirs(f"{tmp}/in")
    _write_gzip(f"{tmp}/in/a.csv.gz", LINES[:3])
    _write_gzip(f"{tmp}/in/b.csv.gz", LINES[3:])
    typed = rows_of(ingest.ingest_files(spark, f"{tmp}/in", f"{tmp}/weather", f"{tmp}/bad"))
    assert sorted(str(r.obs_date) for r in typed) == ["2024-01-01", "2024-01-01", "2024-01-31"]
    last = [r for r in typed if r.station_id == "ST2"][0]
    assert (last.m_flag, last.q_flag, last.s_flag, last.obs_time) == (None, "X", None, None)
    bad = rows_of(spark.read.parquet(f"{tmp}/bad"))
    assert sorted(r.obs_date or "" for r in bad) == ["", "20240230", "2O240101"]


def test_incremental_ingest_resumes_without_doubles(spark, tmp):
    landing = f"{tmp}/landing"
    os.makedirs(landing)
    for i, line in enumerate(LINES):
        _write_gzip(f"{landing}/f{i}.csv.gz", [line])
        os.utime(f"{landing}/f{i}.csv.gz", (1000 + i, 1000 + i))

    def stop_at_two(batch, batch_id):
        if batch_id == 2:
            raise RuntimeError("stand-in crash")

    args = (spark, landing, f"{tmp}/w", f"{tmp}/q", f"{tmp}/ck")
    with pytest.raises(Exception):
        ingest.ingest_incremental(*args, max_files_per_batch=1, batch_hook=stop_at_two)
    ingest.ingest_incremental(*args, max_files_per_batch=2)
    _write_gzip(f"{landing}/late.csv.gz", ["ST3,20240301,SNOW,1,,,,"])
    ingest.ingest_incremental(*args)
    rows = rows_of(ingest.read_loaded(spark, f"{tmp}/w"))
    assert sorted(r.station_id for r in rows) == ["ST1", "ST1", "ST2", "ST3"]
    assert len(glob.glob(f"{tmp}/q/*/*.parquet")) >= 1


def test_observations_table_round_trip(spark, sf, tmp):
    obs = Tables(spark, sf).weather_obs
    obs.write.options(header="false", compression="gzip").csv(f"{tmp}/files")
    typed = ingest.ingest_files(spark, f"{tmp}/files", f"{tmp}/w", f"{tmp}/q")
    expected = duck(sf).sql("SELECT station_id, strptime(obs_date, '%Y%m%d')::DATE, element, value, m_flag, q_flag, "
                            "s_flag, obs_time FROM weather_obs WHERE regexp_full_match(obs_date, '[0-9]{8}') AND "
                            "try_strptime(obs_date, '%Y%m%d') IS NOT NULL").fetchall()
    assert_same_rows(rows_of(typed), expected)
