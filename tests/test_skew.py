"""Hot keys: one patient owning a third of all encounters must not become one task."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from strata.jobs import appointments as appointment_jobs
from strata.plans import clinical, scale


@pytest.fixture()
def skew_conf(spark):
    keys = {"spark.sql.adaptive.autoBroadcastJoinThreshold": "-1",
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "64KB",
            "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "64KB",
            "spark.sql.adaptive.coalescePartitions.enabled": "false"}
    old = {k: spark.conf.get(k, None) for k in keys}
    for k, v in keys.items():
        spark.conf.set(k, v)
    yield
    for k, v in old.items():
        if v is None:
            spark.conf.unset(k)
        else:
            spark.conf.set(k, v)


def _skewed(spark):
    """Made-up patients and encounters: patient p0 owns a third of 300,000 encounters."""
    pat = spark.range(0, 3000).select(F.concat(F.lit("p"), F.col("id").cast("string")).alias("id"),
                                      F.lit("Name").alias("full_name"),
                                      F.lit("M").alias("gender"))
    enc = spark.range(0, 300_000).select(
        F.concat(F.lit("e"), F.col("id").cast("string")).alias("id"),
        F.when(F.col("id") % 3 == 0, F.lit("p0"))
        .otherwise(F.concat(F.lit("p"), (F.col("id") % 3000).cast("string"))).alias("patient"),
        F.lit(None).cast("timestamp").alias("start"),
        F.lit(1.0).alias("total_claim_cost"),
        F.lit("emergency").alias("encounterclass"))
    return pat.repartition(8), enc.repartition(16)


def _final_plan(df) -> str:
    """Run the frame's own query and return its final adaptive plan."""
    df.collect()
    return df._jdf.queryExecution().executedPlan().toString()


def test_hot_patient_join_is_split(spark, skew_conf):
    pat, enc = _skewed(spark)
    matched = enc.join(pat.select(F.col("id").alias("_pid")), F.col("patient") == F.col("_pid")) \
        .select("id")
    plan = _final_plan(matched)
    assert "SortMergeJoin(skew=true)" in plan and "AQEShuffleRead skewed" in plan


def test_pair_count_collapses_hot_key_before_join(spark, skew_conf):
    pat, enc = _skewed(spark)
    df = scale.pair_count(pat, enc)
    assert df.first()[0] == 300_000
    plan = df._jdf.queryExecution().executedPlan().toString()
    # Both join inputs are per-key partial aggregates.
    assert plan.count("partial_count") == 2


def test_reconciliation_counts_with_hot_key(spark, skew_conf):
    pat, enc = _skewed(spark)
    extra = spark.createDataFrame([("lone", "L", "F")], "id string, full_name string, gender string")
    out = scale.join_reconciliation(pat.unionByName(extra), enc)
    counts = {r[0]: r[1] for r in out.groupBy("join_type").count().collect()}
    referenced = {"p0"} | {f"p{i % 3000}" for i in range(300_000) if i % 3}
    lone = [f"p{k}" for k in range(3000) if f"p{k}" not in referenced] + ["lone"]
    assert counts == {"inner": 300_000, "left_only": len(lone)}


def test_wait_quantiles_brute_force(spark, sf001):
    s, dims, fact = appointment_jobs._star(spark, sf001)
    rows = (fact.where(~F.col("cancelamento_flag") & F.col("tempo_espera_min").isNotNull())
            .join(dims["dim_medico"].select("medico_sk", "especialidade"), "medico_sk")
            .select("especialidade", "tempo_espera_min").collect())
    groups = {}
    for r in rows:
        groups.setdefault(r[0], []).append(r[1])
    result = appointment_jobs.wait_time_quantiles_by_specialty(spark, sf001).collect()
    assert {r["especialidade"] for r in result} == set(groups)
    for r in result:
        values = sorted(groups[r["especialidade"]])
        n = len(values)
        assert r["rows"] == n

        def rank(v, values=values):
            return sum(1 for x in values if x <= v)

        for q, got in ((0.5, r["p50_wait_min"]), (0.9, r["p90_wait_min"])):
            exact = next(v for v in values if rank(v) >= q * n)
            assert got in values and abs(rank(got) - rank(exact)) <= 0.01 * n
