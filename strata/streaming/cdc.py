"""Change-data-capture envelopes of flight events.

Each message value is ``{"payload": {"op", "before", "after", "source", ...}}``
with row images ``{id, voo_id, timestamp (epoch microseconds), evento,
observacoes}``. Tombstones (NULL value), text that is not one JSON object,
and absent, NULL or empty payloads are skipped. Parsing goes through the
VARIANT type, which keeps the difference between an absent field, a JSON
null and an empty object that ``from_json`` would blur.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from strata.functions import cdc_operation_label, format_epoch_micros
from strata.functions.text import is_json_object

IMAGE_FIELDS = [("id", "bigint"), ("voo_id", "bigint"), ("timestamp", "bigint"),
                ("evento", "string"), ("observacoes", "string")]
UPSERT_OPS = ["c", "r", "u"]
DELETE_OP = "d"
# A stored change with the one that follows it.
HISTORY_SCHEMA = ("id bigint, lsn bigint, op string, voo_id bigint, event_time timestamp, evento string, "
                  "observacoes string, valid_from timestamp, next_lsn bigint, valid_to timestamp")


def _is_object(v: Column) -> Column:
    return F.coalesce(F.schema_of_variant(v).startswith("OBJECT"), F.lit(False))


def _is_empty_object(v: Column) -> Column:
    return F.schema_of_variant(v) == F.lit("OBJECT<>")


def _image(payload: Column, name: str) -> Column:
    """The before/after image as a struct; NULL when absent, JSON null or ``{}``."""
    img = F.variant_get(payload, f"$.{name}", "variant")
    fields = [F.try_variant_get(img, f"$.{f}", t).alias(f) for f, t in IMAGE_FIELDS]
    present = _is_object(img) & ~_is_empty_object(img)
    return F.when(present, F.struct(*fields))


def unwrap_changes(messages: DataFrame, with_json: bool = False, with_time: bool = False) -> DataFrame:
    """One row per usable change message: op, images, source fields and lsn.

    ``with_time`` adds ``changed_at``, when the database made the change.

    ``with_json`` adds ``before_json``, the before image with exactly the fields
    that were sent, nulls included; the struct can't tell an absent field from a null one.
    """
    parsed = messages.where(F.col("value").isNotNull()).withColumn("_v", F.try_parse_json("value"))
    v = F.col("_v")
    payload = F.variant_get(v, "$.payload", "variant")
    usable = (is_json_object("value")
              & _is_object(payload) & ~_is_empty_object(payload))
    source = F.variant_get(payload, "$.source", "variant")
    before_json = F.when(F.col("before").isNotNull(), F.to_json(F.variant_get(payload, "$.before", "variant")))
    sent = [before_json.alias("before_json")] if with_json else []
    if with_time:
        sent.append(F.timestamp_millis(F.try_variant_get(source, "$.ts_ms", "bigint")).alias("changed_at"))
    return (parsed.where(F.coalesce(usable, F.lit(False)))
            .withColumn("before", _image(payload, "before"))
            .select("kafka_partition", "kafka_offset",
                    F.try_variant_get(payload, "$.op", "string").alias("op"),
                    "before",
                    _image(payload, "after").alias("after"),
                    F.try_variant_get(source, "$.connector", "string").alias("source_connector"),
                    F.try_variant_get(source, "$.db", "string").alias("source_db"),
                    F.try_variant_get(source, "$.schema", "string").alias("source_schema"),
                    F.try_variant_get(source, "$.table", "string").alias("source_table"),
                    F.try_variant_get(source, "$.lsn", "bigint").alias("lsn"), *sent))


def audit_rows(changes: DataFrame) -> DataFrame:
    """One readable audit row per change of :func:`unwrap_changes` with ``before_json``."""
    after = F.col("after")
    event_ts = F.when(after.isNotNull(), format_epoch_micros(after["timestamp"], "N/A"))
    return changes.select(
        "kafka_partition", "kafka_offset",
        cdc_operation_label("op").alias("operacao"),
        "before_json",
        after["voo_id"].alias("voo_id"),
        after["evento"].alias("evento"),
        event_ts.alias("evento_timestamp"),
        after["observacoes"].alias("observacoes"),
        F.col("source_connector").alias("conector"),
        F.col("source_db").alias("banco"),
        F.concat(F.col("source_schema"), F.lit("."), F.col("source_table")).alias("tabela"),
    )


def change_rows(changes: DataFrame) -> DataFrame:
    """Changes that affect the current table, keyed by the row id they concern.

    Upserts (c, r, u) need an after image and concern ``after.id``; deletes
    concern ``before.id``. Other operations are ignored.
    """
    upserts = changes.where(F.col("op").isin(*UPSERT_OPS) & F.col("after").isNotNull())
    deletes = changes.where(F.col("op") == F.lit(DELETE_OP))
    def cols(key: Column) -> list:
        return [key.alias("id"), "op", "lsn",
                F.col("after.voo_id").alias("voo_id"),
                F.timestamp_micros(F.col("after.timestamp")).alias("event_time"),
                F.col("after.evento").alias("evento"),
                F.col("after.observacoes").alias("observacoes")]

    u = upserts.select(*cols(F.col("after.id")))
    d = deletes.select(*cols(F.col("before.id"))).select(
        "id", "op", "lsn", *[F.lit(None).cast(t).alias(c) for c, t in
                             [("voo_id", "bigint"), ("event_time", "timestamp"),
                              ("evento", "string"), ("observacoes", "string")]])
    return u.unionByName(d).where(F.col("id").isNotNull())


def latest_per_id(rows: DataFrame) -> DataFrame:
    """Keep, per id, the change with the greatest lsn (deletes included as markers).

    A partially aggregated ``max_by`` per id: each id ends as one row however
    many changes it had, and a hot id is collapsed before the shuffle.
    """
    latest = rows.groupBy("id").agg(F.max_by(F.struct(*[c for c in rows.columns if c != "id"]),
                                             F.col("lsn")).alias("_c"))
    return latest.select("id", "_c.*")


def merge_changes(previous: DataFrame | None, batch_changes: DataFrame) -> DataFrame:
    """Merge a batch of change rows into the stored latest-change table."""
    rows = change_rows(batch_changes)
    if previous is not None:
        rows = previous.unionByName(rows)
    return latest_per_id(rows)


def current_state(latest: DataFrame) -> DataFrame:
    """The current table: latest changes that are not deletes."""
    return latest.where(F.col("op") != F.lit(DELETE_OP)).select(
        "id", "voo_id", "event_time", "evento", "observacoes", "lsn")


def images_with_load_defaults(messages: DataFrame, loaded_at) -> DataFrame:
    """After images of inserts, snapshots and updates prepared for loading into
    the flight-event table, whose ``timestamp`` column is NOT NULL with a
    load-time default.

    An image that omits ``timestamp`` gets ``loaded_at``; one that gives an
    explicit JSON null is rejected, as a NOT NULL column rejects an explicit
    NULL even when it has a default. ``outcome`` is 'loaded' or 'rejected'.
    """
    parsed = messages.where(F.col("value").isNotNull()).withColumn("_v", F.try_parse_json("value"))
    payload = F.variant_get(F.col("_v"), "$.payload", "variant")
    after = F.variant_get(payload, "$.after", "variant")
    usable = (is_json_object("value")
              & F.try_variant_get(payload, "$.op", "string").isin(*UPSERT_OPS)
              & _is_object(after) & ~_is_empty_object(after))
    stamp = F.variant_get(after, "$.timestamp", "variant")
    given = stamp.isNotNull()
    micros = F.try_variant_get(after, "$.timestamp", "bigint")
    event_time = F.when(given, F.timestamp_micros(micros)).otherwise(F.lit(loaded_at).cast("timestamp"))
    rejected = given & micros.isNull()
    return (parsed.where(F.coalesce(usable, F.lit(False)))
            .select("kafka_partition", "kafka_offset",
                    F.try_variant_get(after, "$.id", "bigint").alias("id"),
                    F.try_variant_get(after, "$.voo_id", "bigint").alias("voo_id"),
                    event_time.alias("timestamp"),
                    F.try_variant_get(after, "$.evento", "string").alias("evento"),
                    F.try_variant_get(after, "$.observacoes", "string").alias("observacoes"),
                    F.when(given, F.lit("given")).otherwise(F.lit("default"))
                    .alias("timestamp_source"),
                    F.when(rejected, F.lit("rejected")).otherwise(F.lit("loaded")).alias("outcome"),
                    F.when(rejected, F.lit("timestamp is null")).alias("reason")))


def history_rows(changes: DataFrame) -> DataFrame:
    """The changes of :func:`unwrap_changes` with their time, each once, by the id they concern."""
    upsert = F.col("op").isin(*UPSERT_OPS) & F.col("after").isNotNull()
    key = F.when(upsert, F.col("after.id")).when(F.col("op") == DELETE_OP, F.col("before.id"))
    after = F.when(upsert, F.col("after"))
    return (changes.select(key.alias("id"), "lsn", "op", after["voo_id"].alias("voo_id"),
                           F.timestamp_micros(after["timestamp"]).alias("event_time"), after["evento"].alias("evento"),
                           after["observacoes"].alias("observacoes"), F.col("changed_at").alias("valid_from"))
            .where(F.col("id").isNotNull() & F.col("lsn").isNotNull()).dropDuplicates(["id", "lsn"]))


def follow_up(stored: DataFrame, rows: DataFrame) -> DataFrame:
    """The stored changes and new ``rows``, as far as they are new or get another successor.

    Only ids that have new rows are looked at. A change that arrives late takes
    its place between those that are stored.
    """
    touched = rows.select("id").distinct()
    new = rows.join(stored.select("id", "lsn"), ["id", "lsn"], "left_anti")
    columns = rows.columns
    known = stored.join(touched, "id", "left_semi").withColumn("_next", F.col("next_lsn")).withColumn("_stored", F.lit(True))
    fresh = new.withColumns({"_next": F.lit(None).cast("bigint"), "_stored": F.lit(False)})
    order = Window.partitionBy("id").orderBy("lsn")
    return (known.select(*columns, "_next", "_stored").unionByName(fresh.select(*columns, "_next", "_stored"))
            .withColumns({"next_lsn": F.lead("lsn").over(order), "valid_to": F.lead("valid_from").over(order)})
            .where(~F.col("_stored") | ~F.col("_next").eqNullSafe(F.col("next_lsn"))).drop("_next", "_stored"))


def versions(stored: DataFrame) -> DataFrame:
    """The versions among stored changes; deletes only end the version before them."""
    return stored.where(F.col("op") != DELETE_OP).select(
        "id", "lsn", "voo_id", "event_time", "evento", "observacoes", "valid_from", "valid_to",
        F.col("next_lsn").isNull().alias("is_current"))
