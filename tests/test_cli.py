"""Test the CLI end to end, from sensor readings to reports and the warehouse."""

import pytest

from fleetlake.cli import main
from fleetlake.plans.registry import JOBS
from fleetlake.sources.tables import sensor_readings
from tests.building import plain
from tests.comparing import collect_rows


def test_run_applies_job_settings_and_rejects_unknown_keys(spark, awkward_dir, lake):
    forecast_args = [
        "run",
        "traffic_forecast",
        "--tables",
        awkward_dir,
        "--lake",
        lake.root,
        "--set",
    ]
    main([*forecast_args, "training_ends=2024-03-10T23:00"], spark)
    assert min(
        collect_rows(lake.table("traffic_forecast").read().select("hour_start"))
    ) == (plain(3_600),)
    with pytest.raises(SystemExit, match="no setting 'colour'"):
        main([*forecast_args, "colour=red"], spark)


def test_jobs_command_lists_all_registered_jobs(capsys):
    main(["jobs"])
    assert [line.split()[0] for line in capsys.readouterr().out.splitlines()] == list(
        JOBS
    )
