"""Appointments: cleaned tables, a star schema and revenue reports.

Inputs are the six tables of the appointment database export: paciente,
medico, clinica, consulta (the fact grain), agenda (booking per appointment)
and faturamento (bill per appointment).

Scale notes.

* Dimension and fact keys number rows in id order over sorted ranges instead
  of one global window (:mod:`strata.operators.keys`). The ``*_rows`` functions
  describe a numbered table, which a warehouse writes once; the plain ones
  return it with its keys.
* The fact is built with equi-joins on the natural keys. The calendar is
  bounded by the date span (days, not rows), so it is broadcast; the other
  dimensions grow with the data, so :func:`strata.operators.joins.lookup`
  leaves them to adaptive execution, which broadcasts a side only after
  measuring it and otherwise keeps a shuffle join whose skewed partitions it
  splits (one clinic can hold a large share of appointments).
* Reports aggregate with partial (map-side) aggregation before the shuffle,
  so a hot specialty or clinic costs one row per task in the exchange.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from strata.functions import (age_band_by_calendar, age_band_by_days, cancellation_flag,
                              lower_trim, state_region, trimmed_title, unicode_trim, upper_trim,
                              wait_minutes, weekday_pt)
from strata.functions.dates import DEFAULT_AS_OF
from strata.operators.joins import lookup
from strata.operators.keys import Numbered, dense_keys


# ---------------------------------------------------------------- silver

def silver_paciente(paciente: DataFrame, as_of: _dt.date = DEFAULT_AS_OF) -> DataFrame:
    estado = upper_trim("estado")
    return paciente.select(
        F.col("id").cast("bigint").alias("id"),
        trimmed_title("nome").alias("nome"),
        upper_trim("sexo").alias("sexo"),
        F.col("nascimento").cast("date").alias("nascimento"),
        "cidade",
        estado.alias("estado"),
        age_band_by_days("nascimento", as_of).alias("faixa_etaria"),
        state_region(estado).alias("regiao"),
    )


def silver_medico(medico: DataFrame) -> DataFrame:
    return medico.select(
        F.col("id").cast("bigint").alias("id"),
        trimmed_title("nome").alias("nome"),
        trimmed_title("especialidade").alias("especialidade"),
        F.upper(unicode_trim("crm")).alias("crm"),
        upper_trim("estado_crm").alias("estado_crm"),
    )


def silver_clinica(clinica: DataFrame) -> DataFrame:
    estado = upper_trim("estado")
    return clinica.select(
        F.col("id").cast("bigint").alias("id"),
        trimmed_title("nome").alias("nome"),
        trimmed_title("cidade").alias("cidade"),
        estado.alias("estado"),
        state_region(estado).alias("regiao"),
    )


def silver_agenda(agenda: DataFrame) -> DataFrame:
    return agenda.select(F.col("consulta_id").cast("bigint").alias("consulta_id"),
                         F.col("data_agendamento").try_cast("date").alias("data_agendamento"))


def silver_consulta(consulta: DataFrame) -> DataFrame:
    return consulta.select(
        F.col("id").cast("bigint").alias("id"),
        F.col("paciente_id").cast("bigint").alias("paciente_id"),
        F.col("medico_id").cast("bigint").alias("medico_id"),
        F.col("clinica_id").cast("bigint").alias("clinica_id"),
        F.col("data_consulta").try_cast("date").alias("data_consulta"),
        F.col("valor").cast("decimal(10,2)").alias("valor"),
        lower_trim("status").alias("status"),
    )


def silver_faturamento(faturamento: DataFrame) -> DataFrame:
    return faturamento.select(
        F.col("consulta_id").cast("bigint").alias("consulta_id"),
        F.col("valor_pago").cast("decimal(10,2)").alias("valor_pago"),
        lower_trim("forma_pagamento").alias("forma_pagamento"),
        F.col("data_pagamento").try_cast("date").alias("data_pagamento"),
    )


# ---------------------------------------------------------------- dimensions

def _by_id(df: DataFrame) -> list[str]:
    """Key order: id first; the other columns only break ties between repeated
    ids, so keys stay the same on every run even then."""
    return ["id"] + [c for c in df.columns if c != "id"]


def paciente_rows(s_paciente: DataFrame) -> Numbered:
    return Numbered(s_paciente, "paciente_sk", _by_id(s_paciente))


def medico_rows(s_medico: DataFrame) -> Numbered:
    return Numbered(s_medico, "medico_sk", _by_id(s_medico))


def clinica_rows(s_clinica: DataFrame) -> Numbered:
    return Numbered(s_clinica, "clinica_sk", _by_id(s_clinica))


def forma_pagamento_rows(s_faturamento: DataFrame) -> Numbered:
    """Distinct non-null methods keyed 1..K by their smallest consulta_id."""
    first_seen = (s_faturamento.where(F.col("forma_pagamento").isNotNull())
                  .groupBy("forma_pagamento")
                  .agg(F.min("consulta_id").alias("_first")))
    return Numbered(first_seen, "forma_pagamento_sk", ["_first", "forma_pagamento"], ["forma_pagamento"])


def dim_paciente(s_paciente: DataFrame) -> DataFrame:
    return dense_keys(paciente_rows(s_paciente))


def dim_medico(s_medico: DataFrame) -> DataFrame:
    return dense_keys(medico_rows(s_medico))


def dim_clinica(s_clinica: DataFrame) -> DataFrame:
    return dense_keys(clinica_rows(s_clinica))


def dim_forma_pagamento(s_faturamento: DataFrame) -> DataFrame:
    return dense_keys(forma_pagamento_rows(s_faturamento))


def stack_dates(s_consulta: DataFrame, s_agenda: DataFrame) -> DataFrame:
    """Visit and booking dates stacked in one column ``data`` (NULLs dropped)."""
    visits = s_consulta.select(F.col("data_consulta").alias("data"))
    bookings = s_agenda.select(F.col("data_agendamento").alias("data"))
    return visits.unionByName(bookings).where(F.col("data").isNotNull())


def date_bounds(s_consulta: DataFrame, s_agenda: DataFrame) -> DataFrame:
    """One row: earliest and latest visit or booking date (NULLs when none)."""
    return stack_dates(s_consulta, s_agenda).agg(F.min("data").alias("min_date"),
                                                 F.max("data").alias("max_date"))


def dim_tempo(s_consulta: DataFrame, s_agenda: DataFrame) -> DataFrame:
    """Gap-free daily calendar from the earliest to the latest date.

    The bounds are one aggregate row; ``sequence`` + ``explode`` then makes
    one row per day. Its size is the span in days, independent of the number
    of appointments.
    """
    bounds = date_bounds(s_consulta, s_agenda).where(F.col("min_date").isNotNull())
    days = bounds.select("min_date", F.explode(
        F.sequence("min_date", "max_date", F.expr("INTERVAL 1 DAY"))).alias("data"))
    return days.select(
        (F.datediff("data", "min_date") + F.lit(1)).cast("bigint").alias("tempo_sk"),
        "data",
        F.year("data").alias("ano"),
        F.month("data").alias("mes"),
        F.dayofmonth("data").alias("dia"),
        weekday_pt("data").alias("dia_semana"),
        F.quarter("data").alias("trimestre"),
    )


# ---------------------------------------------------------------- fact and enrichment

def appointment_enrich(s_consulta: DataFrame, s_agenda: DataFrame,
                       s_faturamento: DataFrame) -> DataFrame:
    """Each appointment with its booking date and bill; one row per appointment.

    Booking and bill tables have at most one row per consulta_id (their
    primary key), so the left joins never multiply appointments.
    """
    return (s_consulta
            .join(s_agenda.withColumnRenamed("consulta_id", "id"), "id", "left")
            .join(s_faturamento.withColumnRenamed("consulta_id", "id"), "id", "left"))


def _sk(dim: DataFrame, sk: str, natural: str, alias: str) -> DataFrame:
    return dim.select(F.col(natural).alias(f"_{alias}_key"), F.col(sk).alias(alias))


def fato_rows(s_consulta: DataFrame, s_agenda: DataFrame, s_faturamento: DataFrame,
              d_paciente: DataFrame, d_medico: DataFrame, d_clinica: DataFrame,
              d_forma: DataFrame, d_tempo: DataFrame) -> Numbered:
    """One row per appointment with dimension keys, amounts, wait and cancellation flag.

    Neither the booking and bill joins nor the lookups add rows, so the
    finished rows are numbered, in the order of the appointments.
    """
    order = {f"_order_{i}": F.col(c) for i, c in enumerate(_by_id(s_consulta))}
    keyed = appointment_enrich(s_consulta.withColumns(order), s_agenda, s_faturamento)

    fact = lookup(keyed, "paciente_id", _sk(d_paciente, "paciente_sk", "id", "paciente_sk"),
                  "_paciente_sk_key")
    fact = lookup(fact, "medico_id", _sk(d_medico, "medico_sk", "id", "medico_sk"),
                  "_medico_sk_key")
    fact = lookup(fact, "clinica_id", _sk(d_clinica, "clinica_sk", "id", "clinica_sk"),
                  "_clinica_sk_key")
    fact = lookup(fact, "forma_pagamento",
                  _sk(d_forma, "forma_pagamento_sk", "forma_pagamento", "forma_pagamento_sk"),
                  "_forma_pagamento_sk_key")
    # The calendar has one row per day of the span: bounded, always broadcast.
    cal = d_tempo.select("data", "tempo_sk")
    fact = fact.join(F.broadcast(cal.select(F.col("data").alias("_dt_a"),
                                            F.col("tempo_sk").alias("tempo_agendamento_sk"))),
                     F.col("data_agendamento") == F.col("_dt_a"), "left")
    fact = fact.join(F.broadcast(cal.select(F.col("data").alias("_dt_c"),
                                            F.col("tempo_sk").alias("tempo_consulta_sk"))),
                     F.col("data_consulta") == F.col("_dt_c"), "left")
    columns = [
        F.col("id").alias("consulta_id_oltp"),
        "paciente_sk", "medico_sk", "clinica_sk",
        "tempo_agendamento_sk", "tempo_consulta_sk", "forma_pagamento_sk",
        "status", "valor", "valor_pago",
        wait_minutes("data_agendamento", "data_consulta").alias("tempo_espera_min"),
        cancellation_flag("status").alias("cancelamento_flag"),
    ]
    names = fact.select(*columns).columns
    return Numbered(fact.select(*columns, *order), "consulta_sk", list(order), names)


def fato_consulta(s_consulta: DataFrame, s_agenda: DataFrame, s_faturamento: DataFrame, *dims: DataFrame) -> DataFrame:
    """The appointment fact with its keys; ``dims`` as in :func:`fato_rows`."""
    return dense_keys(fato_rows(s_consulta, s_agenda, s_faturamento, *dims))


# ---------------------------------------------------------------- reports

def _sorted(df: DataFrame, cols: list[str]) -> DataFrame:
    return df.orderBy(*[F.col(c).asc_nulls_last() for c in cols])


def _revenue(df: DataFrame, group_cols: list[Column | str]) -> DataFrame:
    return df.groupBy(*group_cols).agg(
        F.sum("valor_pago").cast("decimal(20,2)").alias("total_faturado"))


def revenue_by_year_star(fact: DataFrame, d_medico: DataFrame, d_tempo: DataFrame) -> DataFrame:
    """Revenue by specialty and visit year from the star schema, cancelled excluded."""
    f = fact.where(~F.col("cancelamento_flag"))
    joined = (f.join(d_medico.select("medico_sk", "especialidade"), "medico_sk")
              .join(F.broadcast(d_tempo.select(F.col("tempo_sk").alias("tempo_consulta_sk"),
                                               "ano")), "tempo_consulta_sk"))
    cols = ["especialidade", "ano"]
    return _sorted(_revenue(joined, cols), cols)


def revenue_detail_star(fact: DataFrame, d_medico: DataFrame, d_paciente: DataFrame,
                        d_clinica: DataFrame, d_tempo: DataFrame) -> DataFrame:
    """Revenue by specialty, age band, clinic region, year and month from the star schema."""
    f = fact.where(~F.col("cancelamento_flag"))
    joined = (f.join(d_medico.select("medico_sk", "especialidade"), "medico_sk")
              .join(d_paciente.select("paciente_sk", "faixa_etaria"), "paciente_sk")
              .join(d_clinica.select("clinica_sk", F.col("regiao").alias("regiao_clinica")),
                    "clinica_sk")
              .join(F.broadcast(d_tempo.select(F.col("tempo_sk").alias("tempo_consulta_sk"),
                                               "ano", "mes")), "tempo_consulta_sk"))
    cols = ["especialidade", "faixa_etaria", "regiao_clinica", "ano", "mes"]
    return _sorted(_revenue(joined, cols), cols)


def revenue_by_payment_method(fact: DataFrame, d_forma: DataFrame, d_tempo: DataFrame) -> DataFrame:
    """Billed revenue and bills by normalised payment method and visit year from
    the star schema, cancelled appointments excluded.

    Appointments without a bill (no payment method) form the NULL group, so
    the groups of a year add up to that year's billed revenue.
    """
    f = fact.where(~F.col("cancelamento_flag"))
    joined = (f.join(d_forma, "forma_pagamento_sk", "left")
              .join(F.broadcast(d_tempo.select(F.col("tempo_sk").alias("tempo_consulta_sk"),
                                               "ano")), "tempo_consulta_sk"))
    cols = ["forma_pagamento", "ano"]
    grouped = joined.groupBy(*cols).agg(
        F.count("valor_pago").alias("bills"),
        F.sum("valor_pago").cast("decimal(20,2)").alias("total_faturado"))
    return _sorted(grouped, cols)


def revenue_by_year_normalized(s_consulta: DataFrame, s_medico: DataFrame,
                               s_faturamento: DataFrame) -> DataFrame:
    """Revenue by specialty and visit year from the cleaned tables; NULL status excluded."""
    c = s_consulta.where(F.lower("status") != F.lit("cancelada"))
    joined = (c.join(s_medico.select(F.col("id").alias("medico_id"), "especialidade"), "medico_id")
              .join(s_faturamento.select(F.col("consulta_id").alias("id"), "valor_pago"), "id"))
    grouped = _revenue(joined, ["especialidade", F.year("data_consulta").alias("ano")])
    return _sorted(grouped, ["especialidade", "ano"])


def revenue_detail_normalized(s_consulta: DataFrame, s_medico: DataFrame, s_paciente: DataFrame,
                              s_clinica: DataFrame, s_faturamento: DataFrame,
                              as_of: _dt.date = DEFAULT_AS_OF) -> DataFrame:
    """Revenue of completed appointments by specialty, calendar age band, clinic
    region, year and month from the cleaned tables."""
    c = s_consulta.where(F.lower("status") == F.lit("realizada"))
    joined = (c.join(s_medico.select(F.col("id").alias("medico_id"), "especialidade"), "medico_id")
              .join(s_paciente.select(F.col("id").alias("paciente_id"), "nascimento"),
                    "paciente_id")
              .join(s_clinica.select(F.col("id").alias("clinica_id"),
                                     F.col("estado").alias("_estado_clinica")), "clinica_id")
              .join(s_faturamento.select(F.col("consulta_id").alias("id"), "valor_pago"), "id"))
    grouped = _revenue(joined, [
        "especialidade",
        age_band_by_calendar("nascimento", as_of).alias("faixa_etaria"),
        state_region("_estado_clinica").alias("regiao_clinica"),
        F.year("data_consulta").alias("ano"),
        F.month("data_consulta").alias("mes"),
    ])
    return _sorted(grouped, ["especialidade", "faixa_etaria", "regiao_clinica", "ano", "mes"])


def revenue_report_raw(consulta: DataFrame, medico: DataFrame, faturamento: DataFrame) -> DataFrame:
    """Yearly revenue by specialty straight from the uncleaned export.

    Status is lower-cased but not trimmed, so 'CANCELADA ' passes; specialty
    spellings stay separate.
    """
    c = consulta.where(F.lower("status") != F.lit("cancelada"))
    joined = (c.join(medico.select(F.col("id").alias("medico_id"), "especialidade"), "medico_id")
              .join(faturamento.select(F.col("consulta_id").alias("id"), "valor_pago"), "id"))
    grouped = _revenue(joined, ["especialidade", F.year("data_consulta").alias("ano")])
    return _sorted(grouped, ["especialidade", "ano"])


def wait_time_quantiles(fact: DataFrame, d_medico: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Approximate median and 90th percentile of the wait per specialty.

    ``percentile_approx`` keeps a mergeable quantile sketch per group, built
    partially on each task before the shuffle, so a hot specialty never
    gathers its rows in one place. Relative rank error is about 1/accuracy.
    """
    f = fact.where(~F.col("cancelamento_flag") & F.col("tempo_espera_min").isNotNull())
    joined = f.join(d_medico.select("medico_sk", "especialidade"), "medico_sk")
    return joined.groupBy("especialidade").agg(
        F.count(F.lit(1)).alias("rows"),
        F.percentile_approx("tempo_espera_min", 0.5, accuracy).cast("double").alias("p50_wait_min"),
        F.percentile_approx("tempo_espera_min", 0.9, accuracy).cast("double").alias("p90_wait_min"),
    )


def billing_reconciliation(consulta: DataFrame, faturamento: DataFrame) -> DataFrame:
    """Every appointment and every bill once, with what is missing or how the amounts differ.

    Both sides have one row per appointment, so a full outer join on its id has no hot key.
    """
    c = consulta.select(F.col("id").alias("consulta_id"), "status", "valor", F.lit(True).alias("_agreed"))
    b = faturamento.select("consulta_id", "valor_pago", F.lit(True).alias("_billed"))
    gap = (F.col("valor") - F.col("valor_pago")).cast("decimal(11,2)")
    finding = (F.when(F.col("_agreed").isNull(), "sem_consulta").when(F.col("_billed").isNull(), "sem_fatura")
               .when(gap.isNull(), "indefinida").when(gap > 0, "parcial").when(gap == 0, "quitada").otherwise("a_maior"))
    return c.join(b, "consulta_id", "full").select("consulta_id", "status", "valor", "valor_pago",
                                                   gap.alias("diferenca"), finding.alias("situacao"))
