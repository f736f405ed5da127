"""The command line: job names and parameter values."""

from __future__ import annotations

import datetime as dt

import pytest

from quarry.__main__ import _value, resolve_job
from quarry.jobs import trips


def test_parameter_values():
    assert _value("month", "04") == "04"
    assert _value("year", "2025") == 2025
    assert _value("run_date", "2025-08-15") == dt.date(2025, 8, 15)
    assert _value("as_of", "2025-01-01T00:00:00Z") == dt.datetime(2025, 1, 1, tzinfo=dt.timezone.utc)
    assert _value("name", "public.student") == "public.student"


def test_job_names():
    assert resolve_job("trips.month_build") is trips.month_build
    for bad in ("trips", "trips._trips", "os.system", "trips.nothing"):
        with pytest.raises(SystemExit):
            resolve_job(bad)


def test_runs_a_job(sf0001, capsys):
    from quarry.__main__ import main

    main(["inflation.countries_without_data", "--data-dir", sf0001, "--show", "5"])
    assert "country_code" in capsys.readouterr().out


def test_s3a_settings():
    from quarry.session import s3a_settings

    settings = s3a_settings("http://objects.local:9000", path_style=True, secure=False)
    assert settings["spark.hadoop.fs.s3a.endpoint"] == "http://objects.local:9000"
    assert settings["spark.hadoop.fs.s3a.path.style.access"] == "true"
    assert "spark.hadoop.fs.s3a.endpoint" not in s3a_settings()
