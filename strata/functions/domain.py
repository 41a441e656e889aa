"""Domain lookups and flags as Column expressions."""

from __future__ import annotations

from itertools import chain

from pyspark.sql import Column
from pyspark.sql import functions as F

# Brazilian state codes by region (IBGE macro-regions).
REGION_STATES = {
    "Norte": ["AC", "AM", "AP", "PA", "RO", "RR", "TO"],
    "Nordeste": ["AL", "BA", "CE", "MA", "PB", "PE", "PI", "RN", "SE"],
    "Centro-Oeste": ["DF", "GO", "MS", "MT"],
    "Sudeste": ["ES", "MG", "RJ", "SP"],
    "Sul": ["PR", "RS", "SC"],
}
UNKNOWN_REGION = "Desconhecida"

# Labels of change-capture operation codes.
CDC_OPERATIONS = {
    "c": "CREATE (Inserção)",
    "u": "UPDATE (Atualização)",
    "d": "DELETE (Remoção)",
    "r": "READ (Leitura/Snapshot)",
}
UNKNOWN_OPERATION = "Desconhecida"

# Declared allowed values of the appointment tables (case-sensitive).
ALLOWED_SEXO = ["M", "F"]
ALLOWED_STATUS = ["Agendada", "Realizada", "Cancelada"]
ALLOWED_FORMA_PAGAMENTO = ["Dinheiro", "Cartão Crédito", "Cartão Débito", "PIX", "Convênio"]


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def _map_literal(mapping: dict[str, str]) -> Column:
    return F.create_map(*[F.lit(x) for x in chain.from_iterable(mapping.items())])


def state_region(c) -> Column:
    """Region of a two-letter state code; unknown or NULL gives 'Desconhecida'."""
    lookup = _map_literal({s: region for region, states in REGION_STATES.items() for s in states})
    return F.coalesce(F.try_element_at(lookup, _col(c)), F.lit(UNKNOWN_REGION))


def vital_status(deathdate) -> Column:
    """'dead' when a death date is present, else 'alive'."""
    return F.when(_col(deathdate).isNotNull(), F.lit("dead")).otherwise(F.lit("alive"))


def coverage_minus_expenses(coverage, expenses) -> Column:
    """Coverage minus expenses, each NULL taken as 0."""
    return F.coalesce(_col(coverage), F.lit(0.0)) - F.coalesce(_col(expenses), F.lit(0.0))


def over_expenses(gap) -> Column:
    """1 when the coverage gap is below zero, else 0."""
    return (_col(gap) < F.lit(0)).cast("int")


def cancellation_flag(status) -> Column:
    """True when the lower-cased status is 'cancelada'; NULL gives false."""
    return F.lower(_col(status)).eqNullSafe(F.lit("cancelada"))


def cdc_operation_label(op) -> Column:
    """Readable label of a change operation code; anything else is 'Desconhecida'."""
    return F.coalesce(F.try_element_at(_map_literal(CDC_OPERATIONS), _col(op)),
                      F.lit(UNKNOWN_OPERATION))


def prefix_key(copy_number, key) -> Column:
    """``<copy>_<key>``; a NULL key stays NULL."""
    return F.concat(_col(copy_number).cast("string"), F.lit("_"), _col(key))
