"""Joins, set operations, replication, inspection, sketches, table operations, layouts."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from conftest import assert_same_rows, duck
from strata.jobs import scale as jobs
from strata.plans import clinical, layout, scale, scale_sql as sql
from strata.sources import csv as csv_io

ORACLE = [
    ("filter_equality", sql.FILTER_EQUALITY_SQL),
    ("filter_like", sql.FILTER_LIKE_SQL),
    ("trigram_search", sql.FILTER_LIKE_SQL),
    ("clustered_filter_layout", sql.FILTER_EQUALITY_SQL),
    ("union_all", sql.UNION_ALL_SQL),
    ("union_distinct", sql.UNION_DISTINCT_SQL),
    ("inner_join_count", sql.INNER_JOIN_COUNT_SQL),
    ("bucketed_join_layout", sql.INNER_JOIN_COUNT_SQL),
    ("patients_without_encounters", sql.PATIENTS_WITHOUT_ENCOUNTERS_SQL),
    ("encounters_without_patients", sql.ENCOUNTERS_WITHOUT_PATIENTS_SQL),
    ("head_rows", sql.HEAD_ROWS_SQL),
    ("tail_rows", sql.TAIL_ROWS_SQL),
    ("storage_type_cast", sql.STORAGE_TYPE_CAST_SQL),
    ("table_append", sql.TABLE_APPEND_SQL),
    ("insert_select", sql.INSERT_SELECT_SQL),
    ("empty_table_like", sql.EMPTY_TABLE_LIKE_SQL),
    ("row_count", sql.ROW_COUNT_SQL),
]


@pytest.mark.parametrize("name,query", ORACLE, ids=[n for n, _ in ORACLE])
def test_matches_duckdb(spark, sf001, name, query):
    df = getattr(jobs, name)(spark, sf001)
    rel = duck(sf001).sql(query)
    assert df.columns == rel.columns
    expected = rel.fetchall()
    assert_same_rows(df, expected)
    if name in ("head_rows", "tail_rows"):
        assert [tuple(r)[0] for r in df.collect()] == [r[0] for r in expected]


def test_replication_and_scaled_reconciliation(spark, sf0001):
    pat = clinical.silver_patients(spark.read.parquet(f"{sf0001}/patients.parquet"))
    enc = clinical.silver_encounters(spark.read.parquet(f"{sf0001}/encounters.parquet"))
    con = duck(sf0001)
    silver = f"WITH {sql._SILVER} "
    rp = scale.replicate_patients(pat, 7, rows_per_task=100)
    assert_same_rows(rp, con.sql(silver + sql._REP_PATIENTS.format(n=7)).fetchall())
    re = scale.copy_encounters(scale.matched_encounters(enc, pat), 3, rows_per_task=500)
    assert_same_rows(re, con.sql(silver + sql._REP_ENCOUNTERS.format(n=3)).fetchall())
    recon = scale.join_reconciliation(rp, re)
    assert recon.where("join_type = 'inner'").count() == rp.join(re, rp["id"] == re["patient"]).count()
    tags = {r[0] for r in recon.select("join_type").distinct().collect()}
    assert tags == {"inner", "left_only"}


def test_reconciliation_tags_cover_inputs(spark):
    # Made-up patients and encounters: one match, one lone patient, one orphan encounter.
    pat = spark.createDataFrame([("p1", "A"), ("p2", "B"), ("p1", "A")], "id string, full_name string")
    enc = spark.createDataFrame([("e1", None, "p1", 1.0), ("e2", None, "zz", 2.0)],
                                "id string, start timestamp, patient string, total_claim_cost double")
    got = sorted((r["join_type"], r["patient_id"], r["encounter_id"])
                 for r in scale.join_reconciliation(pat, enc).collect())
    assert got == [("inner", "p1", "e1"), ("inner", "p1", "e1"), ("left_only", "p2", None),
                   ("right_only", None, "e2")]


def test_sketches_within_bounds(spark, sf001):
    enc = jobs._silver(spark, sf001)[1]
    exact = {r[0]: r[1] for r in enc.where("encounterclass is not null").groupBy("encounterclass")
             .agg(F.countDistinct("patient")).collect()}
    approx = {r[0]: r[1] for r in jobs.approx_distinct_patients_by_class(spark, sf001).collect()}
    assert exact.keys() == approx.keys()
    for k in exact:
        assert abs(approx[k] - exact[k]) <= 0.05 * exact[k]
    durations = {}
    for r in enc.where("encounterclass is not null and duration_hours is not null") \
            .select("encounterclass", "duration_hours").collect():
        durations.setdefault(r[0], []).append(r[1])
    for r in jobs.encounter_duration_quantiles(spark, sf001).collect():
        values = sorted(durations[r["encounterclass"]])
        n = len(values)

        def rank(v, values=values):
            return sum(1 for x in values if x <= v)

        for q, got in ((0.5, r["p50_hours"]), (0.9, r["p90_hours"]), (0.99, r["p99_hours"])):
            exact_v = next(v for v in values if rank(v) >= q * n)
            assert got in values and abs(rank(got) - rank(exact_v)) <= 0.01 * n


def test_trigram_search_any_text(spark, sf0001, tmp_path):
    enc = jobs._silver(spark, sf0001)[1]
    extra = spark.createDataFrame(
        [("x1", "50% off_sale (ação)"), ("x2", "ab"), ("x3", None), ("x4", "Revisão anual")],
        "id string, description string")
    table = enc.select("id", "description").unionByName(extra)
    layout.search_parts(table, "id", "description", 9).write.partitionBy("part").parquet(str(tmp_path / "parts"))
    stored = spark.read.parquet(str(tmp_path / "parts"))
    index = layout.build_trigram_index(stored, "description")
    for text in ["review", "Re", "e", "%", "_", "% off_", "ação", "(", "zzz", "visão an", ""]:
        got = sorted(r[0] for r in layout.trigram_search(stored, "description", "id", index, text).collect())
        plain = sorted(r[0] for r in table.where(F.col("description").contains(text)).select("id").collect())
        assert got == plain, text


def _files_read(df) -> int:
    """Files that the scan of a query opens. Spark counts them in the first run only."""
    df.collect()
    plan = df._jdf.queryExecution().executedPlan()
    for wrapper, inner in (("AdaptiveSparkPlanExec", "executedPlan"), ("ResultQueryStageExec", "plan")):
        if plan.getClass().getSimpleName() == wrapper:
            plan = getattr(plan, inner)()
    leaves = plan.collectLeaves()
    scans = [leaves.apply(i).metrics() for i in range(leaves.size())]
    return sum(m.get("numFiles").get().value() for m in scans if m.contains("numFiles"))


def test_trigram_search_opens_only_some_files(spark, sf001):
    parts, _ = jobs._search_layout(spark, sf001)
    text = parts.where("description is not null").orderBy(F.length("description").desc()).first()["description"]
    found, plain = jobs.trigram_search(spark, sf001, text), scale.filter_like(parts, text)
    assert 0 < _files_read(found) < _files_read(plain)
    assert sorted(found.collect()) == sorted(plain.collect()) != []


def test_trigram_index_reused_until_input_changes(spark, sf0001):
    first = jobs.trigram_index(spark, sf0001).inputFiles()
    second = jobs.trigram_index(spark, sf0001).inputFiles()
    assert first == second


def test_bucketed_join_has_no_exchange(spark, sf0001):
    total = jobs.bucketed_join_layout(spark, sf0001, rows_per_bucket=70).first()[0]
    assert total == jobs.inner_join_count(spark, sf0001).first()[0]
    db, _ = jobs._database(spark, sf0001)
    main = layout.bucketed_pair_count(spark, f"{db}.silver_patients", "id",
                                      f"{db}.silver_encounters_bucketed", "patient")
    text = main._jdf.queryExecution().executedPlan().toString()
    assert "Exchange hashpartitioning" not in text
    for table in ("silver_patients", "silver_encounters_bucketed"):
        files = spark.table(f"{db}.{table}").inputFiles()
        buckets = {f.rsplit("_", 1)[1] for f in files}
        assert len(files) == len(buckets) > 1
    # The hot patient's encounters are kept out of the buckets.
    hot = spark.table(f"{db}.silver_encounters_hot")
    assert hot.count() > 0 and hot.select("patient").distinct().count() <= 16
    stored, plain = spark.table(f"{db}.silver_encounters"), jobs._silver(spark, sf0001)[1]
    assert stored.exceptAll(plain).isEmpty() and plain.exceptAll(stored).isEmpty()


def test_clustered_table_keeps_class_values(spark, tmp_path):
    rows = [("a", "", "x"), ("b", "01", "x"), ("c", "1", "x"), ("d", None, None)]
    df = spark.createDataFrame(rows, "id string, encounterclass string, description string")
    stored = layout.write_clustered(df, str(tmp_path / "clustered"))
    assert sorted(tuple(r) for r in stored.collect()) == rows
    assert [r.id for r in layout.clustered_filter(stored, "x", "01").select("id").collect()] == ["b"]


def test_hot_keys_are_bounded(spark):
    # Made-up keys: one key holds half the rows.
    df = spark.range(0, 10_000).select(
        F.when(F.col("id") % 2 == 0, F.lit("hot")).otherwise(F.col("id").cast("string")).alias("k"))
    assert layout.hot_keys(df, "k", 16) == ["hot"]


def test_bulk_csv_round_trip(spark, tmp_path):
    from decimal import Decimal
    import datetime as dt
    # Made-up appointment rows with awkward text for the test.
    rows = [(1, 2, None, 4, dt.date(2025, 1, 2), Decimal("209.90"), "Realizada"),
            (2, None, 3, 4, None, None, None),
            (3, 1, 1, 1, dt.date(2024, 5, 6), Decimal("0.50"), 'say "hi", ok'),
            (4, 1, 1, 1, dt.date(2024, 5, 6), Decimal("1.00"), "line\nbreak"),
            (5, 1, 1, 1, dt.date(2024, 5, 6), Decimal("1.00"), r"\N"),
            (6, 1, 1, 1, dt.date(2024, 5, 6), Decimal("1.00"), "  padded "),
            (7, 1, 1, 1, dt.date(2024, 5, 6), Decimal("1.00"), "")]
    schema = ("id bigint, paciente_id bigint, medico_id bigint, clinica_id bigint, "
              "data_consulta date, valor decimal(10,2), status string")
    df = spark.createDataFrame(rows, schema)
    lines = [r[0] for r in csv_io.bulk_csv_lines(df).collect()]
    assert lines[0] == "1,2,\\N,4,2025-01-02,209.90,Realizada"
    assert lines[1] == "2,\\N,3,4,\\N,\\N,\\N"
    assert lines[2] == '3,1,1,1,2024-05-06,0.50,"say ""hi"", ok"'
    assert lines[4].endswith(',"\\N"') and lines[5].endswith(",  padded ")
    path = str(tmp_path / "csv")
    csv_io.write_bulk_csv(df, path)
    back = csv_io.read_bulk_csv(spark, path, schema)
    got = sorted((tuple(r) for r in back.collect()), key=lambda r: r[0])
    expected = rows
    assert len(got) == len(expected) and all(a == b for a, b in zip(got, expected))


def test_row_count_uses_stored_copies(spark, sf0001):
    copies = jobs.replicate_encounters(spark, sf0001, 3)
    jobs.replicate_patients(spark, sf0001, 2)
    counted = jobs.row_count(spark, sf0001, 2, 3)
    folder = copies.inputFiles()[0].rsplit("/", 1)[0]
    assert folder in {f.rsplit("/", 1)[0] for f in counted.inputFiles()}
    assert dict(map(tuple, counted.collect())) == {
        "patients_augmentation": 2 * jobs._silver(spark, sf0001)[0].count(), "encounters_augmentation": copies.count()}


def _bytes_a_row(copies):
    files = [f.removeprefix("file:").removeprefix("//") for f in copies.inputFiles()]
    return sum(os.path.getsize(f) for f in files) / copies.count()


def test_copied_patients_are_stored_compactly(spark, sf0001):
    assert _bytes_a_row(jobs.replicate_patients(spark, sf0001, 3000)) < 2


def test_copied_encounters_are_stored_compactly(spark, sf0001):
    assert _bytes_a_row(jobs.replicate_encounters(spark, sf0001, 300)) < 3


def test_counted_copies_are_stored_compactly(spark, sf0001):
    counted = {r.table_name: r.row_count for r in jobs.row_count(spark, sf0001, 3001, 301).collect()}
    stored = spark.read.parquet(jobs._database(spark, sf0001)[1].latest("patients_augmentation"))
    assert stored.count() == counted["patients_augmentation"] and _bytes_a_row(stored) < 2


def test_copies_of_many_patients_share_pages(spark, sf0001):
    assert _bytes_a_row(jobs.replicate_patients(spark, sf0001, 10_000)) < 0.1


def test_a_patients_copied_encounters_lie_together(spark, sf001):
    copies = jobs.replicate_encounters(spark, sf001, 2)
    first = copies.where("patient like '1|_%' escape '|'").select(F.spark_partition_id().alias("part"), "patient").collect()
    changes = sum(a != b for a, b in zip(first, first[1:]))
    assert changes < 2 * len({r.patient for r in first}) < len(first) / 2


def test_reconciled_copies_equal_plain_reconciliation(spark):
    # Made-up keys: repeated, null, without a copy number, with a number or an original that the other side lacks.
    pat = spark.createDataFrame([(k, f"n{i}") for i, k in enumerate(
        ["1_a", "1_a", "2_a", "3_a", "1_b", "2_b_c", "x", "", "_", "12_a", None, "1_", "1"])], "id string, full_name string")
    enc = spark.createDataFrame([(f"e{i}", None, k, float(i)) for i, k in enumerate(
        ["1_a", "1_a", "2_a", "2_c", "2_b_c", "x", "", "_", None, "4_a", "1_a_", "1"])],
        "id string, start timestamp, patient string, total_claim_cost double")
    got, expected = scale.reconcile_copies(pat, enc), scale.join_reconciliation(pat, enc)
    assert got.dtypes == expected.dtypes
    assert_same_rows(got, [tuple(r) for r in expected.collect()])


def test_reconciliation_moves_few_copied_patients(spark, sf0001):
    pat, enc = jobs.replicate_patients(spark, sf0001, 500), jobs.replicate_encounters(spark, sf0001, 2)
    plan = scale.reconcile_copies(pat, enc)._jdf.queryExecution().executedPlan().toString()
    # Copy numbers without encounters are told apart before any patient is moved.
    joins = [line for line in plan.splitlines() if "BroadcastHashJoin" in line]
    assert any("LeftAnti" in line for line in joins) and any("LeftSemi" in line for line in joins)
