"""Reading bulk-load CSV files record by record.

Spark's CSV reader doesn't tell a quoted ``\\N`` from an unquoted one, loses the
text of a record, and can't split files that have line breaks inside quotes.
Here files are read as lines, which can be split. A line continues a record if an
odd number of quotes precedes it in its file; quotes are counted per block of a
file, and the few numbers of each block are then added up over the file.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

NULL_MARK = r"\N"
# Text forms that hold a value of the type exactly. A cast alone would trim, round or cut others.
_WHOLE = r"^[+-]?[0-9]+$"
_FORMS = {"bigint": _WHOLE, "int": _WHOLE, "smallint": _WHOLE, "tinyint": _WHOLE, "date": r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"}


def read_records(spark: SparkSession, path: str) -> DataFrame:
    """One ``record`` per CSV record at ``path``: its text as in the file, without the final line feed.

    Quotes must be balanced, as :func:`strata.sources.csv.write_bulk_csv` writes them.
    """
    odd = (F.length("value") - F.length(F.replace("value", F.lit('"')))) % 2
    lines = spark.read.option("lineSep", "\n").text(path).select(
        "value", F.col("_metadata.file_path").alias("file"), F.col("_metadata.file_block_start").alias("block"),
        F.monotonically_increasing_id().alias("pos"), odd.alias("odd"))
    in_block = Window.partitionBy("file", "block").orderBy("pos")
    quoted = F.coalesce(F.sum("odd").over(in_block.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)) % 2
    # A block begins inside quotes or outside; the records that begin in it are counted for both cases.
    so_far = in_block.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    lines = lines.withColumn("quoted", quoted).withColumns({
        "outside": F.count_if(F.col("quoted") == 0).over(so_far), "inside": F.count_if(F.col("quoted") == 1).over(so_far)})
    earlier = Window.partitionBy("file").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    blocks = (lines.groupBy("file", "block").agg(F.sum("odd").alias("odd"), F.max("outside").alias("outside"),
                                                 F.max("inside").alias("inside"))
              .withColumn("open", F.coalesce(F.sum("odd").over(earlier), F.lit(0)) % 2)
              .withColumn("begun", F.when(F.col("open") == 0, F.col("outside")).otherwise(F.col("inside")))
              .select("file", "block", "open", F.coalesce(F.sum("begun").over(earlier), F.lit(0)).alias("before")))
    number = F.col("before") + F.when(F.col("open") == 0, F.col("outside")).otherwise(F.col("inside"))
    placed = lines.join(blocks, ["file", "block"]).select("file", "block", "pos", "value", number.alias("number"),
                                                          ((F.col("open") == F.col("quoted")) & (F.col("odd") == 0)).alias("whole"))
    parts = F.array_sort(F.collect_list(F.struct("block", "pos", "value")))
    joined = (placed.where(~F.col("whole")).groupBy("file", "number")
              .agg(F.array_join(F.transform(parts, lambda p: p["value"]), "\n").alias("record")))
    return placed.where("whole").select(F.col("value").alias("record")).unionByName(joined.select("record"))


def record_fields(record: Column) -> Column:
    """The fields of a record as an array of values, null for an unquoted ``\\N``.

    Commas outside quotes become a control character before the record is
    split; where texts hold that character themselves, it is escaped meanwhile.
    """
    safe = F.replace(F.replace(record, F.lit("\x02"), F.lit("\x02b")), F.lit("\x01"), F.lit("\x02a"))
    # Every second piece between quotes is inside them.
    pieces = F.transform(F.split(safe, '"', -1), lambda piece, i: F.when(
        i % 2 == 0, F.replace(piece, F.lit(","), F.lit("\x01"))).otherwise(piece))
    def value(raw: Column) -> Column:
        text = F.when(raw.startswith('"'), F.replace(F.substring(raw, F.lit(2), F.length(raw) - 2), F.lit('""'), F.lit('"'))).otherwise(raw)
        plain = F.replace(F.replace(text, F.lit("\x02a"), F.lit("\x01")), F.lit("\x02b"), F.lit("\x02"))
        return F.when(raw != NULL_MARK, plain)
    return F.transform(F.split(F.array_join(pieces, '"'), "\x01", -1), value)


def _typed(text: Column, kind: T.DataType) -> Column:
    """The value in its type, null where the text doesn't fit it exactly."""
    form = _FORMS.get(kind.simpleString())
    if isinstance(kind, T.DecimalType):
        form = rf"^[+-]?[0-9]+(\.[0-9]{{0,{kind.scale}}}0*)?$"
    value = text.try_cast(kind)
    return F.when(text.rlike(form), value) if form else value


def typed_records(records: DataFrame, schema: str) -> DataFrame:
    """The columns of ``schema``, ``fits`` and ``record``.

    ``fits`` is false if a value doesn't fit its type, and is then null, or if
    the record has another number of fields than the schema.
    """
    columns = T.StructType.fromDDL(schema).fields
    split = records.select("record", record_fields(F.col("record")).alias("_fields"))
    fields = [F.get("_fields", F.lit(i)) for i in range(len(columns))]
    values = [_typed(text, c.dataType) for text, c in zip(fields, columns)]
    fits = F.size("_fields") == len(columns)
    for text, value in zip(fields, values):
        fits = fits & (text.isNull() | value.isNotNull())
    return split.select(*[v.alias(c.name) for v, c in zip(values, columns)], fits.alias("fits"), "record")
