"""CSV records with line breaks, quotes and values that don't fit, over files read in small pieces."""

from __future__ import annotations

import random
from decimal import Decimal

from pyspark.sql import functions as F

from strata.jobs.appointments import load_csv_export
from strata.sources.csv import read_bulk_csv, write_bulk_csv
from strata.sources.records import read_records, typed_records
from strata.sources.tables import Warehouse


def test_records_survive_any_split_of_the_file(spark, tmp_path):
    # Made-up text of awkward characters for the test.
    rng = random.Random(5)
    texts = ["".join(rng.choice('ab,"\n\r\x01\x02\\N ') for _ in range(rng.randrange(12))) for _ in range(400)]
    rows = [(i, t, rng.choice([None, "", "\\N", t])) for i, t in enumerate(texts)]
    schema = "id bigint, a string, b string"
    path = str(tmp_path / "csv")
    write_bulk_csv(spark.createDataFrame(rows, schema).coalesce(1), path)
    keys = {"spark.sql.files.maxPartitionBytes": "500", "spark.sql.files.openCostInBytes": "0"}
    before = {k: spark.conf.get(k) for k in keys}
    try:
        for k, v in keys.items():
            spark.conf.set(k, v)
        assert read_records(spark, path).select(F.count("*")).first()[0] == len(rows)
        back = read_bulk_csv(spark, path, schema).collect()
    finally:
        for k, v in before.items():
            spark.conf.set(k, v)
    assert sorted(map(tuple, back), key=lambda r: r[0]) == rows


def test_values_are_never_rounded_or_cut(spark):
    # Made-up records for the test.
    lines = ["1,2.50,2024-02-29", "2,2.505,2024-02-30", "3.0,2.500,\\N", "4,123456789.00,2024-01-01", "5,1", "6,1,\\N,7", "\\N,\\N,\\N"]
    got = typed_records(spark.createDataFrame([(r,) for r in lines], "record string"), "id bigint, v decimal(10,2), d date")
    rows = {r["record"]: r for r in got.collect()}
    assert [rows[r]["fits"] for r in lines] == [True, False, False, False, False, False, True]
    assert rows[lines[1]]["v"] is None and rows[lines[1]]["d"] is None and rows[lines[1]]["id"] == 2
    assert rows[lines[2]]["id"] is None and rows[lines[2]]["v"] == Decimal("2.50")


def test_each_record_is_loaded_or_set_aside(spark, tmp_path):
    # Made-up appointments for the test; the second has a price of too many digits.
    (tmp_path / "consulta").mkdir()
    (tmp_path / "consulta" / "part.csv").write_text(
        '1,2,3,4,2024-01-01,10.00,"a\nb"\n2,2,3,4,2024-01-01,100000010.00,"c\n""d"""\n')
    wh = Warehouse(spark, str(tmp_path / "wh"))
    got = {r["id"]: r for r in load_csv_export(spark, str(tmp_path / "consulta"), "consulta", wh).collect()}
    assert got[1]["status"] == "a\nb" and got[1]["outcome"] == "loaded" and got[1]["record"] is None
    assert got[2]["valor"] is None and got[2]["record"] == '2,2,3,4,2024-01-01,100000010.00,"c\n""d"""'
    assert wh.read("bronze_consulta").count() == 1 and wh.read("quarantine_consulta_records").count() == 1
