"""The sensor registry: reads, validation and ordered create/update/delete commands.

Internally a registry is ``sensor_id, sensor_name, sensor_type, eqp_id,
topic, active``.  The stored layout keeps the relational store's column names
and its backwards flag (``sensor_delete_yn = 'Y'`` means *live*).

Applying a command log in order is expressed with set operations rather than
a loop: deletion is final and an update replaces every field, so

1. valid creates get consecutive ids after the largest existing id,
2. an update or delete only counts against a row that exists (was in the
   snapshot and live, or was created earlier in the log),
3. the first such delete is the row's death; anything later is ``not_found``,
4. the last update before the death gives the final fields.

Each step is a join or a grouped aggregate keyed by ``sensor_id``, so a hot
id is split by adaptive skew handling instead of landing in one task.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sensorgrid.functions.time import MICROS_PER_DAY
from sensorgrid.functions.topics import derive_topic, filter_kind
from sensorgrid.operators.components import connected_components
from sensorgrid.operators.ordering import positions, running_sum, time_bucket
from sensorgrid.sources.tables import distinct_commands
from sensorgrid.sources.workspace import cut_lineage

LIVE = "Y"
DELETED = "N"
MAX_CHARS = 255

CREATE, UPDATE, DELETE = "create", "update", "delete"
OK, NOT_FOUND, MISSING_FIELD, TOO_LONG, BAD_OP = (
    "ok",
    "not_found",
    "missing_field",
    "too_long",
    "bad_op",
)

REGISTRY_COLUMNS = ["sensor_id", "sensor_name", "sensor_type", "eqp_id", "topic", "active"]
STORED_COLUMNS = [
    "id",
    "sensor_name",
    "sensor_topic",
    "sensor_type",
    "sensor_eqp_id",
    "sensor_delete_yn",
]


# ---------------------------------------------------------------- layout


def from_stored(sensor: DataFrame) -> DataFrame:
    """Stored layout to registry rows; ``active`` is true only for the exact flag ``'Y'``."""
    return sensor.select(
        F.col("id").alias("sensor_id"),
        "sensor_name",
        "sensor_type",
        F.col("sensor_eqp_id").alias("eqp_id"),
        F.col("sensor_topic").alias("topic"),
        F.coalesce(F.col("sensor_delete_yn") == LIVE, F.lit(False)).alias("active"),
    )


def to_stored(registry: DataFrame) -> DataFrame:
    """Registry rows to the stored layout with the ``Y``/``N`` flag."""
    return registry.select(
        F.col("sensor_id").alias("id"),
        "sensor_name",
        F.col("topic").alias("sensor_topic"),
        "sensor_type",
        F.col("eqp_id").alias("sensor_eqp_id"),
        F.when(F.col("active"), F.lit(LIVE)).otherwise(F.lit(DELETED)).alias("sensor_delete_yn"),
    )


def store_changes(before: DataFrame, after: DataFrame) -> DataFrame:
    """Registry rows of ``after`` that ``before`` lacks (``insert``) or has otherwise (``update``), with ``change``."""
    fields = [c for c in REGISTRY_COLUMNS if c != "sensor_id"]
    old = before.select("sensor_id", F.struct(*fields).alias("_old"))
    compared = after.select("sensor_id", *fields, F.struct(*fields).alias("_new")).join(old, "sensor_id", "left")
    change = F.when(F.col("_old").isNull(), F.lit("insert")).otherwise(F.lit("update"))
    return compared.filter(~F.col("_new").eqNullSafe(F.col("_old"))).select(change.alias("change"), *REGISTRY_COLUMNS)


def live(registry: DataFrame) -> DataFrame:
    return registry.filter(F.col("active"))


def list_live(registry: DataFrame) -> DataFrame:
    """Id, name, type, topic and equipment of every live sensor, values as stored."""
    return live(registry).select("sensor_id", "sensor_name", "sensor_type", "topic", "eqp_id")


def to_json_list(registry: DataFrame) -> DataFrame:
    """The list endpoint's JSON objects, one per live sensor."""
    body = F.struct(
        F.col("sensor_id").alias("sensorId"),
        F.col("sensor_name").alias("sensorName"),
        F.col("sensor_type").alias("sensorType"),
        F.col("topic").alias("sensorTopic"),
        F.col("eqp_id").alias("sensorEqpId"),
    )
    return live(registry).select(
        "sensor_id", F.to_json(body, {"ignoreNullFields": "false"}).alias("json")
    )


# ---------------------------------------------------------------- validation


def validation_status(
    op: Column | None = None,
    sensor_id: Column | None = None,
    name: Column | None = None,
    sensor_type: Column | None = None,
    eqp_id: Column | None = None,
) -> Column:
    """``bad_op``, ``missing_field``, ``too_long`` or ``ok`` for a command, ignoring registry state.

    Create and update need all three strings; update and delete need an id.
    Lengths are counted in characters, and the derived topic must fit too.
    Empty and blank strings pass unchanged.
    """
    op = F.col("op") if op is None else op
    sensor_id = F.col("sensor_id") if sensor_id is None else sensor_id
    name = F.col("sensor_name") if name is None else name
    sensor_type = F.col("sensor_type") if sensor_type is None else sensor_type
    eqp_id = F.col("sensor_eqp_id") if eqp_id is None else eqp_id
    with_fields = op.isin(CREATE, UPDATE)
    with_id = op.isin(UPDATE, DELETE)
    missing = (with_fields & (name.isNull() | sensor_type.isNull() | eqp_id.isNull())) | (
        with_id & sensor_id.isNull()
    )
    too_long = with_fields & (
        (F.length(name) > MAX_CHARS)
        | (F.length(sensor_type) > MAX_CHARS)
        | (F.length(eqp_id) > MAX_CHARS)
        | (F.length(sensor_type) + 1 + F.length(eqp_id) > MAX_CHARS)
    )
    return (
        F.when(op.isNull() | ~op.isin(CREATE, UPDATE, DELETE), F.lit(BAD_OP))
        .when(missing, F.lit(MISSING_FIELD))
        .when(too_long, F.lit(TOO_LONG))
        .otherwise(F.lit(OK))
    )


def validate_commands(commands: DataFrame) -> DataFrame:
    """Distinct commands with a ``status`` from the field rules alone."""
    return distinct_commands(commands).withColumn("status", validation_status())


# ---------------------------------------------------------------- ordered application


def _key() -> Column:
    return F.struct("ts", "seq")


def assign_ids(
    registry: DataFrame, creates: DataFrame, bucket_micros: int = MICROS_PER_DAY
) -> DataFrame:
    """Give valid creates ids ``max(sensor_id) + 1, + 2, ...`` in ``(ts, seq)`` order.

    The largest id comes from a scalar subquery over all registry rows, live or
    not, and the rank from a bucketed running count, so neither step needs a
    single-partition sort.
    """
    max_id = registry.select(F.max("sensor_id")).scalar()
    ranked = positions(creates, [], ["ts", "seq"], time_bucket("ts", bucket_micros), "_rank")
    return ranked.withColumn("new_id", F.coalesce(max_id, F.lit(0)) + F.col("_rank")).drop(
        "_rank"
    )


@dataclass
class AppliedLog:
    """Everything that applying a command log determines."""

    registry: DataFrame
    """One row per sensor after all commands."""
    statuses: DataFrame
    """``seq, ts, op, status, sensor_id, topic`` per distinct command."""
    changes: DataFrame
    """Accepted creates, updates and deletes: ``seq, ts, op, sensor_id`` and the fields they leave."""


def apply_commands(
    registry: DataFrame, commands: DataFrame, bucket_micros: int = MICROS_PER_DAY
) -> AppliedLog:
    """Apply create, update and delete commands in ``(ts, seq)`` order."""
    checked = validate_commands(commands)
    valid = checked.filter(F.col("status") == OK)

    creates = assign_ids(registry, valid.filter(F.col("op") == CREATE), bucket_micros)
    created = creates.select(
        F.col("new_id").alias("sensor_id"),
        "sensor_name",
        "sensor_type",
        F.col("sensor_eqp_id").alias("eqp_id"),
        derive_topic("sensor_type", "sensor_eqp_id").alias("topic"),
        F.lit(True).alias("active"),
        _key().alias("born"),
        "seq",
        "ts",
    )
    base = registry.select(
        *REGISTRY_COLUMNS,
        F.lit(None).cast("struct<ts:timestamp,seq:bigint>").alias("born"),
    ).unionByName(created.drop("seq", "ts"))

    edits = valid.filter(F.col("op").isin(UPDATE, DELETE)).join(
        base.select("sensor_id", F.col("active").alias("_exists"), "born"), "sensor_id", "left"
    )
    edits = edits.withColumn(
        "_eligible",
        F.coalesce(F.col("_exists"), F.lit(False))
        & (F.col("born").isNull() | (_key() > F.col("born"))),
    )
    deaths = (
        edits.filter(F.col("_eligible") & (F.col("op") == DELETE))
        .groupBy("sensor_id")
        .agg(F.min(_key()).alias("death"))
    )
    edits = edits.join(deaths, "sensor_id", "left").withColumn(
        "_ok", F.col("_eligible") & (F.col("death").isNull() | (_key() <= F.col("death")))
    )
    last_update = (
        edits.filter(F.col("_ok") & (F.col("op") == UPDATE))
        .groupBy("sensor_id")
        .agg(
            F.max(
                F.struct(
                    _key().alias("k"),
                    F.col("sensor_name").alias("sensor_name"),
                    F.col("sensor_type").alias("sensor_type"),
                    F.col("sensor_eqp_id").alias("eqp_id"),
                )
            ).alias("upd")
        )
    )

    final = base.join(last_update, "sensor_id", "left").join(deaths, "sensor_id", "left")
    updated = F.col("upd").isNotNull()
    final_registry = final.select(
        "sensor_id",
        F.when(updated, F.col("upd.sensor_name")).otherwise(F.col("sensor_name")).alias("sensor_name"),
        F.when(updated, F.col("upd.sensor_type")).otherwise(F.col("sensor_type")).alias("sensor_type"),
        F.when(updated, F.col("upd.eqp_id")).otherwise(F.col("eqp_id")).alias("eqp_id"),
        F.when(updated, derive_topic("upd.sensor_type", "upd.eqp_id"))
        .otherwise(F.col("topic"))
        .alias("topic"),
        (F.col("active") & F.col("death").isNull()).alias("active"),
    )

    rejected = checked.filter(F.col("status") != OK).select(
        "seq",
        "ts",
        "op",
        "status",
        F.when(F.col("op") != CREATE, F.col("sensor_id")).alias("sensor_id"),
        F.lit(None).cast("string").alias("topic"),
    )
    created_status = creates.select(
        "seq",
        "ts",
        "op",
        F.lit(OK).alias("status"),
        F.col("new_id").alias("sensor_id"),
        derive_topic("sensor_type", "sensor_eqp_id").alias("topic"),
    )
    edit_status = edits.select(
        "seq",
        "ts",
        "op",
        F.when(F.col("_ok"), F.lit(OK)).otherwise(F.lit(NOT_FOUND)).alias("status"),
        "sensor_id",
        F.when(F.col("_ok") & (F.col("op") == UPDATE), derive_topic("sensor_type", "sensor_eqp_id"))
        .alias("topic"),
    )
    statuses = rejected.unionByName(created_status).unionByName(edit_status)

    accepted_edits = edits.filter(F.col("_ok")).select(
        "seq",
        "ts",
        "op",
        "sensor_id",
        F.col("sensor_name"),
        F.col("sensor_type"),
        F.col("sensor_eqp_id").alias("eqp_id"),
    )
    changes = created.select(
        "seq",
        "ts",
        F.lit(CREATE).alias("op"),
        "sensor_id",
        "sensor_name",
        "sensor_type",
        "eqp_id",
    ).unionByName(accepted_edits)
    return AppliedLog(final_registry, statuses, changes)


def deletion_topics(registry: DataFrame, log: AppliedLog) -> DataFrame:
    """``seq, ts, sensor_id, topic`` of each accepted delete, with the topic the row had then.

    That topic comes from the last accepted update before the delete (all
    accepted updates of a row precede its delete), else from the snapshot or
    the create.
    """
    changes = cut_lineage(log.changes, "registry-changes")
    last_update = (
        changes.filter(F.col("op") == UPDATE)
        .groupBy("sensor_id")
        .agg(F.max(F.struct(_key().alias("k"), derive_topic("sensor_type", "eqp_id").alias("t"))).alias("u"))
    )
    created = changes.filter(F.col("op") == CREATE).select(
        "sensor_id", derive_topic("sensor_type", "eqp_id").alias("_created_topic")
    )
    deletes = changes.filter(F.col("op") == DELETE).select("seq", "ts", "sensor_id")
    return (
        deletes.join(last_update, "sensor_id", "left")
        .join(registry.select("sensor_id", F.col("topic").alias("_stored")), "sensor_id", "left")
        .join(created, "sensor_id", "left")
        .select(
            "seq",
            "ts",
            "sensor_id",
            F.coalesce(F.col("u.t"), F.col("_created_topic"), F.col("_stored")).alias("topic"),
        )
    )


def history(registry: DataFrame, log: AppliedLog, bucket_micros: int = MICROS_PER_DAY) -> DataFrame:
    """Versioned rows per sensor: version 0 is the snapshot, each accepted command adds one.

    A created sensor's first version is its create, numbered 1.

    Version numbers come from a bucketed running count per id, and ``valid_to``
    from an equi-join of version ``n`` to version ``n + 1``.
    """
    snapshot = registry.select(
        "sensor_id",
        F.lit(0).alias("version"),
        F.lit(None).cast("timestamp").alias("valid_from"),
        "sensor_name",
        "sensor_type",
        "eqp_id",
        "topic",
        "active",
        F.lit(None).cast("long").alias("seq"),
    )
    changes = cut_lineage(log.changes, "registry-changes")
    numbered = running_sum(
        changes, ["sensor_id"], ["ts", "seq"], F.lit(1), time_bucket("ts", bucket_micros), "_n"
    )
    last_update = (
        changes.filter(F.col("op") == UPDATE)
        .groupBy("sensor_id")
        .agg(F.max(F.struct(_key().alias("k"), "sensor_name", "sensor_type", "eqp_id")).alias("u"))
    )
    stored = registry.select(
        "sensor_id",
        F.col("sensor_name").alias("_s_name"),
        F.col("sensor_type").alias("_s_type"),
        F.col("eqp_id").alias("_s_eqp"),
        F.col("topic").alias("_s_topic"),
    )
    created_fields = changes.filter(F.col("op") == CREATE).select(
        "sensor_id",
        F.col("sensor_name").alias("_c_name"),
        F.col("sensor_type").alias("_c_type"),
        F.col("eqp_id").alias("_c_eqp"),
    )
    versions = (
        numbered.join(last_update, "sensor_id", "left")
        .join(stored, "sensor_id", "left")
        .join(created_fields, "sensor_id", "left")
    )
    is_delete = F.col("op") == DELETE

    def field(own: str, upd: str, created: str, snap: str) -> Column:
        return F.when(~is_delete, F.col(own)).otherwise(
            F.coalesce(F.col(f"u.{upd}"), F.col(created), F.col(snap))
        )

    # A stored topic need not follow from type and equipment; a delete leaves it alone.
    kept_as_stored = is_delete & F.col("u").isNull() & F.col("_c_type").isNull()
    name = field("sensor_name", "sensor_name", "_c_name", "_s_name")
    stype = field("sensor_type", "sensor_type", "_c_type", "_s_type")
    eqp = field("eqp_id", "eqp_id", "_c_eqp", "_s_eqp")
    changed = versions.select(
        "sensor_id",
        F.col("_n").cast("int").alias("version"),
        F.col("ts").alias("valid_from"),
        name.alias("sensor_name"),
        stype.alias("sensor_type"),
        eqp.alias("eqp_id"),
        F.when(kept_as_stored, F.col("_s_topic")).otherwise(derive_topic(stype, eqp)).alias("topic"),
        (~is_delete).alias("active"),
        "seq",
    )
    all_versions = snapshot.unionByName(changed)
    following = all_versions.select(
        "sensor_id",
        (F.col("version") - 1).alias("version"),
        F.col("valid_from").alias("valid_to"),
    )
    return all_versions.join(following, ["sensor_id", "version"], "left").select(
        "sensor_id",
        "version",
        "valid_from",
        "valid_to",
        "sensor_name",
        "sensor_type",
        "eqp_id",
        "topic",
        "active",
        "seq",
    )


# ---------------------------------------------------------------- single-operation jobs


def create_sensors(
    registry: DataFrame, commands: DataFrame, bucket_micros: int = MICROS_PER_DAY
) -> DataFrame:
    """Valid creates with their new ids: ``seq, sensor_id, sensor_name, sensor_type, eqp_id, topic``."""
    valid = validate_commands(commands.filter(F.col("op") == CREATE)).filter(F.col("status") == OK)
    return assign_ids(registry, valid, bucket_micros).select(
        "seq",
        F.col("new_id").alias("sensor_id"),
        "sensor_name",
        "sensor_type",
        F.col("sensor_eqp_id").alias("eqp_id"),
        derive_topic("sensor_type", "sensor_eqp_id").alias("topic"),
    )


def append_created(registry: DataFrame, created: DataFrame) -> DataFrame:
    """The registry with newly created live rows appended."""
    return registry.unionByName(
        created.select(
            "sensor_id", "sensor_name", "sensor_type", "eqp_id", "topic", F.lit(True).alias("active")
        )
    )


def update_sensors(registry: DataFrame, commands: DataFrame) -> DataFrame:
    """Final fields of each live sensor changed by valid updates; the last update wins."""
    valid = validate_commands(commands.filter(F.col("op") == UPDATE)).filter(F.col("status") == OK)
    last = valid.groupBy("sensor_id").agg(
        F.max(F.struct(_key().alias("k"), "sensor_name", "sensor_type", "sensor_eqp_id")).alias("u")
    )
    return last.join(live(registry).select("sensor_id"), "sensor_id").select(
        "sensor_id",
        F.col("u.sensor_name").alias("sensor_name"),
        F.col("u.sensor_type").alias("sensor_type"),
        F.col("u.sensor_eqp_id").alias("eqp_id"),
        derive_topic("u.sensor_type", "u.sensor_eqp_id").alias("topic"),
    )


def delete_sensors(registry: DataFrame, commands: DataFrame) -> DataFrame:
    """The registry after soft-deleting every live id named by a delete command."""
    named = (
        commands.filter((F.col("op") == DELETE) & F.col("sensor_id").isNotNull())
        .select("sensor_id")
        .distinct()
        .withColumn("_named", F.lit(True))
    )
    return registry.join(named, "sensor_id", "left").select(
        "sensor_id",
        "sensor_name",
        "sensor_type",
        "eqp_id",
        "topic",
        (F.col("active") & F.col("_named").isNull()).alias("active"),
    )


# ---------------------------------------------------------------- audits and overviews


def topic_mismatches(sensor: DataFrame) -> DataFrame:
    """Stored rows whose topic differs from ``type/eqp`` (exact, case- and space-sensitive)."""
    derived = derive_topic("sensor_type", "sensor_eqp_id")
    return sensor.filter(~F.col("sensor_topic").eqNullSafe(derived)).select(
        F.col("id").alias("sensor_id"),
        F.col("sensor_topic").alias("stored_topic"),
        derived.alias("derived_topic"),
        (F.col("sensor_delete_yn") == LIVE).alias("active"),
    )


def shared_topics(registry: DataFrame) -> DataFrame:
    """Topics held by two or more live sensors, with their ids in ascending order."""
    return (
        live(registry)
        .groupBy("topic")
        .agg(F.count("*").alias("n_sensors"), F.sort_array(F.collect_list("sensor_id")).alias("sensor_ids"))
        .filter(F.col("n_sensors") >= 2)
    )


def wildcard_sensors(registry: DataFrame) -> DataFrame:
    """Live sensors whose topic, used as a filter, is a wildcard or unusable."""
    return (
        live(registry)
        .select("sensor_id", "topic", filter_kind("topic").alias("kind"))
        .filter(F.col("kind") != "literal")
    )


def sensors_by_type(registry: DataFrame) -> DataFrame:
    """Live and deleted counts per stored type, with distinct live topics."""
    return registry.groupBy("sensor_type").agg(
        F.count_if(F.col("active")).alias("live"),
        F.count_if(~F.col("active")).alias("deleted"),
        F.count_distinct(F.when(F.col("active"), F.col("topic"))).alias("topics"),
    )


def lookup_ids(registry: DataFrame, ids: DataFrame) -> DataFrame:
    """For each distinct id: whether it is live, and then its stored fields."""
    found = live(registry).select(
        "sensor_id", "sensor_name", "sensor_type", "topic", "eqp_id", F.lit(True).alias("_found")
    )
    return (
        ids.select("sensor_id")
        .distinct()
        .join(found, "sensor_id", "left")
        .select(
            "sensor_id",
            F.coalesce(F.col("_found"), F.lit(False)).alias("found"),
            "sensor_name",
            "sensor_type",
            "topic",
            "eqp_id",
        )
    )


def sensor_groups(registry: DataFrame) -> DataFrame:
    """Connected components of live sensors linked by an equal topic or equal equipment id.

    Each sensor is tied to the least sensor with its topic and to the least with
    its equipment.  ``group_id`` is the least sensor id in the component.
    """
    nodes = live(registry).select("sensor_id", "topic", "eqp_id")
    ties = [
        nodes.join(nodes.groupBy(key).agg(F.min("sensor_id").alias("least")), key).select("sensor_id", "least")
        for key in ("topic", "eqp_id")
    ]
    groups = connected_components(ties[0].unionByName(ties[1]))
    sizes = groups.groupBy("component").agg(F.count("*").alias("group_size"))
    return groups.join(sizes, "component").select(
        F.col("node").alias("sensor_id"), F.col("component").alias("group_id"), "group_size"
    )
