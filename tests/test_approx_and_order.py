"""Approximate reports against brute force, and consecutive positions."""

from __future__ import annotations

import math
import os

from pyspark.sql import functions as F

from leadwright import jobs
from leadwright.config import CAPABILITY_PREFIXES
from leadwright.functions.ordering import with_position
from leadwright.operators.reports import approx_active_accounts, approx_credit_quantiles
from leadwright.operators.usage import trailing_window
from leadwright.sources.tables import load_tables


def _window(spark, folder):
    return trailing_window(load_tables(spark, folder).usage, jobs.STANDARD_RULES)


def test_active_accounts_within_five_percent(spark, data_root):
    for scale in ("sf0.01", "odd"):
        folder = os.path.join(data_root, scale)
        if not os.path.isdir(folder):
            continue
        w = _window(spark, folder)
        exact = {
            r["workspace_id"]: r["n"]
            for r in w.groupBy("workspace_id").agg(F.count_distinct("account_id").alias("n")).collect()
        }
        approx = {r["workspace_id"]: r["active_accounts"] for r in approx_active_accounts(w).collect()}
        assert set(approx) == set(exact)
        for ws, n in exact.items():
            if n == 0:
                assert approx[ws] == 0
            else:
                assert abs(approx[ws] - n) <= 0.05 * n


def test_credit_quantiles_rank_error_is_small(spark, data_root):
    folder = os.path.join(data_root, "sf0.01")
    w = _window(spark, folder)
    listed = [c for c, _ in CAPABILITY_PREFIXES]
    values = {}
    for r in w.where(F.col("micro_credits").isNotNull() & F.col("capability").isin(listed)).collect():
        values.setdefault(r["capability"], []).append(r["micro_credits"] / 1e6)
    result = {r["capability"]: r for r in approx_credit_quantiles(w).collect()}
    assert set(result) == set(values)
    for cap, vs in values.items():
        vs.sort()
        n = len(vs)
        assert result[cap]["n"] == n
        for q, col in ((0.5, "p50"), (0.9, "p90"), (0.99, "p99")):
            target = math.ceil(q * n)
            got = result[cap][col]
            ranks = [i + 1 for i, v in enumerate(vs) if v == got]
            assert ranks, f"{cap} {col} is not one of the values"
            tolerance = max(1, 0.01 * n)
            assert min(abs(rank - target) for rank in ranks) <= tolerance


def test_positions_are_consecutive_and_follow_the_order(spark):
    # made-up rows with ties and NULLs
    rows = [(i % 7, None if i % 5 == 0 else f"k{i % 11}", i) for i in range(500)]
    df = spark.createDataFrame(rows, "a int, b string, c int").repartition(9)
    out = with_position(df, [F.col("a").desc(), F.col("b").asc_nulls_first(), F.col("c").asc()]).collect()
    positions = sorted(r["position"] for r in out)
    assert positions == list(range(1, 501))
    by_position = [r for r in sorted(out, key=lambda r: r["position"])]
    keys = [(-r["a"], r["b"] is not None, r["b"] or "", r["c"]) for r in by_position]
    assert keys == sorted(keys)
