"""Tests for session configuration and concurrent Spark actions."""

import time

import pytest

from orderlens.session import configure, run_concurrently

SKEW_FACTOR_KEY = "spark.sql.adaptive.skewJoin.skewedPartitionFactor"


def test_required_settings_override_user_config_but_defaults_do_not(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.session.timeZone", "America/Sao_Paulo")
    session.conf.set(SKEW_FACTOR_KEY, "9")
    configure(session)
    assert session.conf.get("spark.sql.session.timeZone") == "UTC"
    assert session.conf.get(SKEW_FACTOR_KEY) == "9"
    assert configure(spark.newSession()).conf.get(SKEW_FACTOR_KEY) == "2"


def test_concurrent_actions_inherit_caller_local_properties(spark):
    sc = spark.sparkContext
    sc.setLocalProperty("team", "payments")
    try:
        results = run_concurrently(
            spark, spark.range(3).count, lambda: sc.getLocalProperty("team")
        )
    finally:
        sc.setLocalProperty("team", None)
    assert results == [3, "payments"]


def test_run_concurrently_waits_for_all_actions_before_raising(spark):
    completed = []
    with pytest.raises(ZeroDivisionError):
        run_concurrently(
            spark, lambda: 1 / 0, lambda: completed.append(time.sleep(0.2))
        )
    assert completed
