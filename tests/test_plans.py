"""Physical plans: what Spark actually runs for a few representative jobs."""

from __future__ import annotations

import contextlib
import io
import os
import re
import tempfile

import pytest

from torque import jobs


def plan_text(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain("formatted")
    return out.getvalue()


def test_reports_stay_in_the_jvm(spark, sf0001):
    for name in ("revenue_by_service", "recurring_customers", "daily_shop_occupancy",
                 "service_duration_stats", "quarantine_rejected_orders", "kpi_summary"):
        text = plan_text(getattr(jobs, name)(spark, sf0001))
        assert "EvalPython" not in text and "PythonUDF" not in text, name


def test_dedup_keeps_one_row_per_key_with_a_group_limit(spark, sf0001):
    text = plan_text(jobs.clean_orders(spark, sf0001))
    assert "WindowGroupLimit" in text


def test_dedup_keeps_the_map_side_group_limit(spark, sf0001):
    text = plan_text(jobs.clean_orders(spark, sf0001))
    assert "Partial" in text and "WindowGroupLimit" in text


def test_deliveries_are_traced_in_one_pass_over_each_range(spark, sf0001):
    """A frame that reaches the end of its group is gone through anew for every row."""
    text = plan_text(jobs.trace_stock_deliveries(spark, sf0001)).lower()
    assert "currentrow$()" in text and "unboundedfollowing" not in text


def test_dedup_moves_no_raw_text_next_to_its_typed_value(spark, sf0001):
    for name in ("clean_orders", "clean_stock", "late_arrival_report"):
        moved = re.findall(r"\) Exchange\nInput .*", plan_text(getattr(jobs, name)(spark, sf0001)))
        assert moved and not any("__raw_" in line for line in moved), name
