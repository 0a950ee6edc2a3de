"""The command line lists jobs and runs one into a new folder, refusing an existing one."""

from __future__ import annotations

import pytest

from strata.__main__ import jobs, main


def test_runs_a_job_into_a_new_folder(spark, small_dir, scratch):
    target = f"{scratch}/daily"
    main(["run", "daily_revenue", small_dir, target])
    assert spark.read.parquet(target).columns == ["order_date", "daily_revenue", "daily_orders"]
    with pytest.raises(Exception):
        main(["run", "daily_revenue", small_dir, target])
