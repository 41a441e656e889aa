"""CSV in and out.

Reading: header CSV files with every column as text first, a list of null
tokens mapped to NULL, then columns cast by header name (Spark applies an
explicit CSV schema by position, which breaks when files disagree on column
order).

Writing: the bulk-load text format of relational databases - no header,
``,`` separator, ``\\N`` for NULL, a field quoted with doubled inner quotes
only when it contains a separator, a quote, a line break, or equals ``\\N``.
The lines are built with Column expressions and written with the text
writer, so what is written is exactly what the rules say.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from strata.sources.records import NULL_MARK, read_records, typed_records

# Text read as missing, as common CSV readers do.
NULL_TOKENS = ["", "NA", "N/A", "n/a", "<NA>", "#NA", "#N/A", "#N/A N/A", "NULL", "null", "NaN", "nan", "-NaN", "-nan",
               "None", "1.#IND", "-1.#IND", "1.#QNAN", "-1.#QNAN"]


def read_csv_text(spark: SparkSession, path: str, multiline: bool = False,
                  infer_types: bool = False) -> DataFrame:
    """Header CSV with names trimmed and lower-cased and null tokens mapped to NULL.

    Columns are text unless ``infer_types`` is set (see :func:`inferred_types`);
    this reads the data an extra time, so casting by name (:func:`cast_by_name`)
    is the cheaper choice where types are known. Quoted line breaks need
    ``multiline``, which stops Spark from splitting a file across tasks, so it
    is opt-in.
    """
    raw = (spark.read.option("header", True).option("escape", '"').option("multiLine", multiline)
           .option("inferSchema", False).csv(path))
    names = [c.strip().lower() for c in raw.columns]
    if len(set(names)) != len(names):
        raise ValueError(f"column names collide after normalising: {raw.columns}")
    text = raw.toDF(*names).select(*[F.when(~F.col(c).isin(*NULL_TOKENS), F.col(c)).alias(c) for c in names])
    return cast_by_name(text, inferred_types(text)) if infer_types else text


# Types that text is tried as, in this order, and the form it must have besides being castable.
# Whole numbers too long for a bigint stay text: as doubles, different ids could become equal.
INFERRED = [("int", r"^\s*[+-]?\d+\s*$"), ("bigint", r"^\s*[+-]?\d+\s*$"), ("double", r"^(?!\s*[+-]?\d{16,}\s*$)"),
            ("boolean", r"(?i)^(true|false)$"), ("date", r"^\d{4}-\d\d-\d\d$"), ("timestamp", r"^\d{4}-\d\d-\d\d[ T]\d\d:\d\d")]


def inferred_types(text: DataFrame) -> dict[str, str]:
    """The first type of ``INFERRED`` that holds all values of each text column; others are left out.

    Whether a type fits is a conjunction over the rows, so tasks decide it for
    their rows and only one row of answers is merged. Nulls fit every type, and
    a column without values stays text, whatever the order of files is.
    """
    columns = text.columns
    fits = [F.bool_and(F.when(F.col(c).isNotNull(), F.col(c).rlike(form) & F.col(c).try_cast(kind).isNotNull()))
            for c in columns for kind, form in INFERRED]
    answers = iter(text.agg(*[f.alias(f"_{i}") for i, f in enumerate(fits)]).first() if columns else [])
    chosen = {c: next((kind for kind, fit in [(kind, next(answers)) for kind, _ in INFERRED] if fit), None) for c in columns}
    return {c: kind for c, kind in chosen.items() if kind}


def cast_by_name(df: DataFrame, types: dict[str, str]) -> DataFrame:
    """Cast named columns with ``try_cast`` (bad text becomes NULL)."""
    return df.select(*[F.col(c).try_cast(types[c]).alias(c) if c in types else F.col(c)
                       for c in df.columns])


def _field_text(field: T.StructField) -> Column:
    c = F.col(field.name)
    if isinstance(field.dataType, T.DecimalType):
        text = c.cast("string")
    elif isinstance(field.dataType, T.DateType):
        text = F.date_format(c, "yyyy-MM-dd")
    elif isinstance(field.dataType, (T.TimestampType, T.TimestampNTZType)):
        text = F.date_format(c, "yyyy-MM-dd HH:mm:ss.SSSSSS")
    elif isinstance(field.dataType, T.StringType):
        needs_quotes = (c.rlike('[,"\r\n]') | (c == F.lit(NULL_MARK)))
        text = F.when(needs_quotes, F.concat(F.lit('"'), F.replace(c, F.lit('"'), F.lit('""')),
                                              F.lit('"'))).otherwise(c)
    else:
        text = c.cast("string")
    return F.coalesce(text, F.lit(NULL_MARK))


def bulk_csv_lines(df: DataFrame) -> DataFrame:
    """One ``line`` per row in the bulk-load CSV format."""
    return df.select(F.concat_ws(",", *[_field_text(f) for f in df.schema.fields]).alias("line"))


def write_bulk_csv(df: DataFrame, path: str) -> DataFrame:
    """Write the bulk-load CSV files into folder ``path``; return the lines written."""
    lines = bulk_csv_lines(df)
    lines.write.mode("errorifexists").option("lineSep", "\n").text(path)
    return df.sparkSession.read.option("lineSep", "\n").text(path).withColumnRenamed("value", "line")


def read_bulk_csv(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """Read files written by :func:`write_bulk_csv` back into the rows that were written."""
    rows = typed_records(read_records(spark, path), schema)
    return rows.drop("fits", "record")
