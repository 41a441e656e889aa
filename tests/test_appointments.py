"""Appointment star schema: DuckDB comparisons and hand-made edge cases."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F
from strata.functions import age_band_by_calendar, age_band_by_days, title_case, trimmed_title
from strata.jobs import appointments as jobs
from strata.operators.keys import Numbered, dense_keys
from strata.plans import appointments
from strata.session import NARROW_PARTITION_BYTES
from strata.sources.tables import Warehouse
SORTED = {"revenue_by_year_star", "revenue_by_payment_method", "revenue_detail_star",
          "revenue_report_materialize"}


def test_constraint_summary_agrees_with_violations(spark, sf001):
    summary = jobs.appointments_constraint_summary(spark, sf001)
    assert summary.count() == sum(len(s.rules()) for s in jobs.SPECS)
    counts = (jobs.appointments_constraint_violations(spark, sf001)
              .groupBy("table_name", "column_name", "rule").count())
    nonzero = summary.where("violations > 0").select("table_name", "column_name", "rule",
                                                    F.col("violations").alias("count"))
    assert sorted(nonzero.collect()) == sorted(counts.collect())


def test_bronze_load_cascades_quarantine(spark, sf001):
    report = {r["table_name"]: r for r in jobs.appointments_bronze_load(spark, sf001).collect()}
    raw = {t: spark.read.parquet(f"{sf001}/{t}.parquet").count() for t in jobs.TABLES}
    for t in jobs.TABLES:
        assert report[t]["rows_loaded"] + report[t]["rows_quarantined"] == raw[t]
        kept = Warehouse.for_source(spark, sf001).read(f"quarantine_{t}")
        assert kept.where("size(broken_rules) = 0").isEmpty()
        source = spark.read.parquet(f"{sf001}/{t}.parquet")
        assert kept.drop("broken_rules").exceptAll(source).isEmpty()
    # Children only reference loaded parents.
    wh = Warehouse.for_source(spark, sf001)
    consulta, paciente = wh.read("bronze_consulta"), wh.read("bronze_paciente")
    orphans = consulta.where("paciente_id is not null").join(
        paciente, consulta.paciente_id == paciente.id, "left_anti").count()
    assert orphans == 0


def test_title_case_runs(spark):
    df = spark.createDataFrame([("  well-known o'neil 3rd ÉCOLE ",), ("ana-lu d'avila",),
                                (None,), ("",)], "s string")
    got = [r[0] for r in df.select(trimmed_title("s")).collect()]
    assert got == ["Well-Known O'Neil 3Rd École", "Ana-Lu D'Avila", None, ""]
    assert df.select(title_case(F.lit("clínico geral"))).first()[0] == "Clínico Geral"


def test_age_bands(spark):
    df = spark.createDataFrame([(dt.date(2025, 6, 1),), (dt.date(2012, 10, 3),), (None,),
                                (dt.date(1949, 9, 30),), (dt.date(2012, 2, 29),)], "b date")
    rows = df.select(age_band_by_days("b", dt.date(2025, 10, 1)),
                     age_band_by_calendar("b", dt.date(2025, 10, 1)),
                     age_band_by_calendar("b", dt.date(2025, 2, 28))).collect()
    assert [(r[0], r[1]) for r in rows[:3]] == [(None, "0-12"), ("13-17", "0-12"), (None, "75+")]
    assert rows[3][0] == "75+" and rows[3][1] == "75+"
    assert rows[4][2] == "0-12"  # 12 completed years on 2025-02-28


def test_dense_keys_independent_of_partitioning(spark):
    base = spark.range(0, 5000).select((F.col("id") * 7919 % 100003).alias("id"),
                                       (F.col("id") % 3).alias("v"))
    one = dense_keys(Numbered(base.coalesce(1), "sk", ["id"])).orderBy("id").collect()
    many = dense_keys(Numbered(base.repartition(7), "sk", ["id"])).orderBy("id").collect()
    assert [r["sk"] for r in one] == list(range(1, 5001))
    assert [tuple(r) for r in one] == [tuple(r) for r in many]
    repeated = spark.createDataFrame([(None, 2), (7, 1), (7, 3), (None, 1)], "id long, v long")
    assert [tuple(r) for r in dense_keys(Numbered(repeated, "sk", ["id", "v"])).orderBy("sk").collect()] == [
        (1, None, 1), (2, None, 2), (3, 7, 1), (4, 7, 3)]


def test_star_reports_on_hand_made_rows(spark):
    fact = spark.createDataFrame(
        [(1, 1, 1, 1, False, 10.0), (1, 1, 1, 1, False, 5.5), (2, 1, 1, 2, False, None), (1, 1, 1, 1, True, 99.0)],
        "medico_sk long, paciente_sk long, clinica_sk long, tempo_consulta_sk long, cancelamento_flag boolean, "
        "valor_pago double").withColumn("valor_pago", F.col("valor_pago").cast("decimal(10,2)"))
    medico = spark.createDataFrame([(1, "Cardio"), (2, "Derma")], "medico_sk long, especialidade string")
    tempo = spark.createDataFrame([(1, 2024, 3), (2, 2025, 1)], "tempo_sk long, ano int, mes int")
    paciente = spark.createDataFrame([(1, "0-12")], "paciente_sk long, faixa_etaria string")
    clinica = spark.createDataFrame([(1, "Sul")], "clinica_sk long, regiao string")
    number = lambda rows: [tuple(float(v) if v is not None and k == len(r) - 1 else v for k, v in enumerate(r)) for r in rows]
    assert number(appointments.revenue_by_year_star(fact, medico, tempo).collect()) == [
        ("Cardio", 2024, 15.5), ("Derma", 2025, None)]
    assert number(appointments.revenue_detail_star(fact, medico, paciente, clinica, tempo).collect()) == [
        ("Cardio", "0-12", "Sul", 2024, 3, 15.5), ("Derma", "0-12", "Sul", 2025, 1, None)]


def test_lookup_keeps_highest_key_and_grain(spark):
    from strata.operators.joins import lookup
    fact = spark.createDataFrame([(1, 10), (2, 20), (3, None)], "id int, k int")
    dim = spark.createDataFrame([(10, 1), (10, 5), (30, 2)], "k2 int, sk int")
    got = sorted(lookup(fact, "k", dim, "k2").select("id", "sk").collect())
    assert [tuple(r) for r in got] == [(1, 5), (2, None), (3, None)]


def test_star_reports_keep_unbilled_and_null_status(spark):
    consulta = spark.createDataFrame(
        [(1, 1, 1, 1, dt.date(2025, 1, 10), Decimal("100.00"), "Realizada"),
         (2, 1, 1, 1, dt.date(2025, 1, 11), Decimal("50.00"), None),
         (3, 1, 1, 1, dt.date(2025, 1, 12), Decimal("70.00"), "Cancelada"),
         (4, 1, 1, 1, dt.date(2025, 1, 13), Decimal("80.00"), "Agendada")],
        "id bigint, paciente_id bigint, medico_id bigint, clinica_id bigint, "
        "data_consulta date, valor decimal(10,2), status string")
    agenda = spark.createDataFrame([(1, dt.date(2025, 1, 1))], "consulta_id bigint, data_agendamento date")
    fat = spark.createDataFrame([(1, Decimal("100.00"), "PIX", None), (2, Decimal("50.00"), "pix", None)],
                                "consulta_id bigint, valor_pago decimal(10,2), "
                                "forma_pagamento string, data_pagamento date")
    pac = spark.createDataFrame([(1, "a", "F", dt.date(1990, 1, 1), "x", "SP")],
                                "id bigint, nome string, sexo string, nascimento date, "
                                "cidade string, estado string")
    med = spark.createDataFrame([(1, "a", "cardio", "1", "SP")],
                                "id bigint, nome string, especialidade string, crm string, "
                                "estado_crm string")
    cli = spark.createDataFrame([(1, "c", "x", "sp")], "id bigint, nome string, cidade string, estado string")
    s_c, s_a, s_f = (appointments.silver_consulta(consulta), appointments.silver_agenda(agenda),
                     appointments.silver_faturamento(fat))
    s_p, s_m, s_cl = (appointments.silver_paciente(pac), appointments.silver_medico(med),
                      appointments.silver_clinica(cli))
    d_t = appointments.dim_tempo(s_c, s_a)
    dims = [appointments.dim_paciente(s_p), appointments.dim_medico(s_m),
            appointments.dim_clinica(s_cl), appointments.dim_forma_pagamento(s_f), d_t]
    fact = appointments.fato_consulta(s_c, s_a, s_f, *dims)
    rows = {r["consulta_id_oltp"]: r for r in fact.collect()}
    assert rows[1]["tempo_espera_min"] == 9 * 1440 and rows[1]["tempo_agendamento_sk"] == 1
    assert rows[2]["cancelamento_flag"] is False and rows[3]["cancelamento_flag"] is True
    assert rows[1]["forma_pagamento_sk"] == rows[2]["forma_pagamento_sk"] == 1
    star = appointments.revenue_by_year_star(fact, dims[1], d_t).collect()
    assert [tuple(r) for r in star] == [("Cardio", 2025, Decimal("150.00"))]
    norm = appointments.revenue_by_year_normalized(s_c, s_m, s_f).collect()
    assert [tuple(r) for r in norm] == [("Cardio", 2025, Decimal("100.00"))]
    detail = appointments.revenue_detail_star(fact, dims[1], dims[0], dims[2], d_t).collect()
    assert len(detail) == 1 and detail[0]["total_faturado"] == Decimal("150.00")


def test_payment_method_totals_add_up_per_year(spark, sf001):
    _, dims, fact = jobs._star(spark, sf001)
    by_method = jobs.revenue_by_payment_method(spark, sf001)
    by_year = {r["ano"]: r["total"] for r in by_method.groupBy("ano").agg(
        F.sum("total_faturado").alias("total")).collect()}
    cal = dims["dim_tempo"].select(F.col("tempo_sk").alias("tempo_consulta_sk"), "ano")
    direct = {r["ano"]: r["total"] for r in fact.where(~F.col("cancelamento_flag"))
              .join(cal, "tempo_consulta_sk").groupBy("ano")
              .agg(F.sum("valor_pago").alias("total")).collect()}
    assert by_year == direct


def test_star_build_rerun_gives_identical_tables(spark, sf0001, tmp_path):
    from strata.sources.tables import Warehouse
    wh = Warehouse(spark, str(tmp_path / "star"))
    first = {r[0]: r[1] for r in jobs.run_star_build(spark, sf0001, wh).collect()}
    fact1 = sorted(tuple(r) for r in wh.read("gold_fato_consulta").collect())
    dim1 = sorted(tuple(r) for r in wh.read("gold_dim_paciente").collect())
    second = {r[0]: r[1] for r in jobs.run_star_build(spark, sf0001, wh).collect()}
    assert first == second and len(first) == 12
    assert sorted(tuple(r) for r in wh.read("gold_fato_consulta").collect()) == fact1
    assert sorted(tuple(r) for r in wh.read("gold_dim_paciente").collect()) == dim1
    assert [r[0] for r in sorted(fact1)] == list(range(1, len(fact1) + 1))


def test_numbered_tables_are_written_once(spark, sf0001, tmp_path):
    wh = Warehouse(spark, str(tmp_path / "once"))
    rows = spark.range(500).select((F.col("id") * 7 % 500).alias("id"), F.lit("x").alias("v"))
    written = wh.write(Numbered(rows, "sk", ["id"], ["id"]), "t")
    assert written.columns == ["sk", "id"]
    assert [tuple(r) for r in wh.read("t").orderBy("sk").collect()] == [(i + 1, i) for i in range(500)]
    stored = [p for p in (tmp_path / "once").rglob("*.parquet")]
    held = sum(spark.read.parquet(str(p)).count() for p in stored if "-rows" in str(p))
    assert held == 500 and all("t-rows" in str(p) or spark.read.parquet(str(p)).columns == ["range", "offset"] for p in stored)
    assert wh.write(Numbered(rows.limit(0), "sk", ["id"]), "none").count() == 0


def test_ages_follow_the_given_day(spark, sf0001):
    bands = lambda day: {r.id: r.faixa_etaria for r in jobs.silver_paciente(spark, sf0001, day).collect()}
    early, late = bands(dt.date(2020, 1, 1)), bands(dt.date(2040, 1, 1))
    assert early.keys() == late.keys() and early != late
    fact = jobs.fato_consulta(spark, sf0001, dt.date(2040, 1, 1))
    assert fact.count() == spark.read.parquet(f"{sf0001}/consulta.parquet").count()


def test_normalized_reports_on_hand_made_rows(spark):
    day = dt.date
    consulta = spark.createDataFrame(
        [(1, 1, 1, 1, day(2024, 3, 5), "realizada"), (2, 1, 1, 1, day(2024, 3, 9), "agendada"),
         (3, 2, 1, 2, day(2025, 1, 2), "realizada"), (4, 1, 2, 1, day(2024, 3, 5), "cancelada"),
         (5, 1, 2, 1, day(2024, 3, 6), None), (6, 1, None, 1, day(2024, 3, 6), "realizada"),
         (7, 1, 2, 1, None, "realizada"), (8, 1, 2, 1, day(2024, 4, 1), "realizada")],
        "id long, paciente_id long, medico_id long, clinica_id long, data_consulta date, status string")
    medico = spark.createDataFrame([(1, "Cardio"), (2, None)], "id long, especialidade string")
    paciente = spark.createDataFrame([(1, day(2020, 1, 1)), (2, day(1940, 1, 1))], "id long, nascimento date")
    clinica = spark.createDataFrame([(1, "SP"), (2, "BA")], "id long, estado string")
    # The last appointment has no bill.
    bills = spark.createDataFrame([(i, float(10**i)) for i in range(1, 8)], "consulta_id long, valor_pago double") \
        .withColumn("valor_pago", F.col("valor_pago").cast("decimal(10,2)"))
    by_year = appointments.revenue_by_year_normalized(consulta, medico, bills).collect()
    assert [tuple(r) for r in by_year] == [("Cardio", 2024, 110), ("Cardio", 2025, 1000), (None, None, 10**7)]
    detail = appointments.revenue_detail_normalized(consulta, medico, paciente, clinica, bills, day(2025, 10, 1)).collect()
    assert [tuple(r) for r in detail] == [
        ("Cardio", "0-12", "Sudeste", 2024, 3, 10), ("Cardio", "75+", "Nordeste", 2025, 1, 1000),
        (None, "0-12", "Sudeste", None, None, 10**7)]


def test_constraint_checks_join_few_keys_a_task(spark, sf0001, monkeypatch):
    size = "spark.sql.adaptive.advisoryPartitionSizeInBytes"
    usual, sizes, write = spark.conf.get(size), {}, Warehouse.write

    def seen(self, df, name, *args, **options):
        sizes[name] = spark.conf.get(size)
        return write(self, df, name, *args, **options)

    monkeypatch.setattr(Warehouse, "write", seen)
    jobs.appointments_constraint_violations(spark, sf0001)
    jobs.appointments_bronze_load(spark, sf0001)
    assert {sizes[n] for n in ("constraint_violations", "violations_consulta", "violations_paciente")} == {NARROW_PARTITION_BYTES}
    assert spark.conf.get(size) == usual != NARROW_PARTITION_BYTES
