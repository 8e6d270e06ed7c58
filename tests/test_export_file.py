"""The store export is valid JSON, whatever the last rows and the session time zone."""

from __future__ import annotations

import datetime
import json

from jobsieve.plans.batch import export_lines


def test_twins_at_the_end(spark):
    at = datetime.datetime(2025, 1, 1, 12, 0, 0)
    twins = [(f"s_{i}", "Técnico", None, None, None, "u", "s", 5, at) for i in range(2)]
    store = spark.createDataFrame(twins, "job_id string, title string, company string, location string, description string, url string, source string, score int, created_at timestamp").cache()
    store.count()
    spark.conf.set("spark.sql.session.timeZone", "Africa/Maputo")
    try:
        rows = json.loads("\n".join(r["value"] for r in export_lines(store).collect()))
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    store.unpersist()
    assert [r["created_at"] for r in rows] == ["2025-01-01 12:00:00"] * 2 and rows[0]["title"] == "Técnico"
