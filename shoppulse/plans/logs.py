"""App messages: stamping, routing, parsing and quarantine.

A message is one distinct ``msg_offset``; redelivered copies repeat the whole
row. Queries whose answer does not change with copies (earliest launch per
key, distinct counts) skip the dedup shuffle; the row-per-message tables
dedup narrow parsed rows with ``distinct()``, a hash aggregate combined
map-side, instead of shuffling raw bodies.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shoppulse.functions import jsonfields as J
from shoppulse.functions.times import local_date_hour, utc_date, utc_hour
from shoppulse.sources.tables import app_logs

LAUNCH_TEXT_FIELDS = ["mid", "uid", "appid", "area", "os", "ch", "type", "vs"]
EVENT_TEXT_FIELDS = ["mid", "uid", "os", "appid", "area", "type", "evid"]
EVENT_INT_FIELDS = ["pgid", "npgid", "itemid"]

LAUNCH_COLUMNS = ["msg_offset", *LAUNCH_TEXT_FIELDS, "ts", "log_date", "log_hour"]
DAU_COLUMNS = ["mid", "uid", "appid", "area", "os", "ch", "type", "vs", "log_date", "log_hour", "ts"]
# Order that picks a device's earliest launch: time, then the launch's text
# fields, nulls first.
EARLIEST_LAUNCH_ORDER = ["ts", "uid", "appid", "area", "os", "ch", "vs"]


def fenced(df: DataFrame, name: str, expr: Column) -> DataFrame:
    """Add column ``name`` = ``expr``, evaluated once per row.

    The one-element ``explode`` is a fence: filters on the new column stay
    above it instead of being pushed into the projection below, where every
    reference would evaluate ``expr`` again.
    """
    return df.select(*df.columns, F.explode(F.array(expr)).alias(name))


def with_body(df: DataFrame) -> DataFrame:
    """Add ``v``: the body as a VARIANT object, null when it is not one."""
    return fenced(df, "v", J.parse_object(F.col("body")))


# Top-level fields the launch and event tables read, extracted in one pass:
# text fields as text, fields whose JSON type matters as VARIANT.
_FIELDS = ("struct<mid:variant,uid:string,appid:string,area:string,os:string,ch:string,"
           "type:string,vs:string,evid:string,pgid:variant,npgid:variant,itemid:variant>")


def _with_fields(msgs: DataFrame) -> DataFrame:
    return fenced(msgs, "f", F.try_variant_get(F.col("v"), "$", _FIELDS))


def _text(name: str) -> Column:
    """A field as text; a number keeps its digits as sent, such as the last zero of 1.50."""
    sent = F.from_json(J.with_quoted_numbers(F.col("body")), f"{name} string")[name]
    return F.when(J.has_long_number(F.col("body")) & sent.rlike(r"^-?[0-9]"), sent).otherwise(F.col("f")[name])


def _mid_text(f: Column) -> Column:
    """mid when it is a non-empty JSON string, else null."""
    text = F.try_variant_get(f["mid"], "$", "string")
    return F.when((F.schema_of_variant(f["mid"]) == "STRING") & (text != ""), text)


def _int_value(x: Column) -> Column:
    kind = F.schema_of_variant(x)
    text = F.try_variant_get(x, "$", "string")
    return (F.when(kind == "BIGINT", F.try_variant_get(x, "$", "int"))
            .when((kind == "STRING") & text.rlike(r"^[0-9]+\z"), text.try_cast("int")))


def is_launch(v: Column) -> Column:
    """Routed to the launch topic: type is exactly the string 'startup'."""
    return F.coalesce(J.string_field(v, "type") == "startup", F.lit(False))


def has_mid(v: Column) -> Column:
    return J.nonempty_string_field(v, "mid").isNotNull()


def parsed_messages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw messages with the parsed body, copies not yet removed."""
    return with_body(app_logs(spark, tables_dir).select("msg_offset", "recv_ms", "body"))


def launch_rows(msgs: DataFrame, tz: str = "UTC") -> DataFrame:
    """Typed launch rows from parsed messages (copies kept); log_date and
    log_hour are read in zone ``tz``."""
    f = F.col("f")
    log_date, log_hour = local_date_hour(F.col("recv_ms"), tz)
    return (_with_fields(msgs)
            .where(f.isNotNull() & F.coalesce(f["type"] == "startup", F.lit(False))
                   & _mid_text(f).isNotNull())
            .select("msg_offset", _mid_text(f).alias("mid"),
                    *[_text(c).alias(c) for c in LAUNCH_TEXT_FIELDS if c != "mid"],
                    F.col("recv_ms").alias("ts"), log_date.alias("log_date"),
                    log_hour.alias("log_hour")))


def launches(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Launch rows, copies kept; for answers that copies cannot change."""
    return launch_rows(parsed_messages(spark, tables_dir))


def parse_startup_logs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One typed launch row per launch message, stamped with receive time and
    its UTC date and hour. Bodies that are not JSON objects, other types and
    launches without a usable mid are left out."""
    return launches(spark, tables_dir).distinct()


def event_rows(msgs: DataFrame) -> DataFrame:
    """Typed event rows (copies kept): objects not routed to the launch topic,
    with a usable mid."""
    f = F.col("f")
    return (_with_fields(msgs)
            .where(f.isNotNull() & ~F.coalesce(f["type"] == "startup", F.lit(False))
                   & _mid_text(f).isNotNull())
            .select("msg_offset", _mid_text(f).alias("mid"),
                    *[_text(c).alias(c) for c in EVENT_TEXT_FIELDS if c != "mid"],
                    *[_int_value(f[c]).alias(c) for c in EVENT_INT_FIELDS],
                    F.col("recv_ms").alias("ts"),
                    utc_date(F.col("recv_ms")).alias("log_date"),
                    utc_hour(F.col("recv_ms")).alias("log_hour")))


def activity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One narrow row per usable message of either kind, parsed once: msg_offset, mid,
    uid, ts, ``launched`` (null for events), and an event's evid and pgid."""
    f = F.col("f")
    launched = F.coalesce(f["type"] == "startup", F.lit(False))
    return (_with_fields(parsed_messages(spark, tables_dir)).where(f.isNotNull() & _mid_text(f).isNotNull())
            .select("msg_offset", _mid_text(f).alias("mid"), _text("uid").alias("uid"), F.col("recv_ms").alias("ts"),
                    F.when(launched, True).alias("launched"), F.when(~launched, _text("evid")).alias("evid"),
                    F.when(~launched, _int_value(f["pgid"])).alias("pgid")).distinct())


def events(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Event rows, copies kept."""
    return event_rows(parsed_messages(spark, tables_dir))


def event_log_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One typed row per event message (type not exactly 'startup', usable
    mid), with integer page and item ids and UTC date and hour."""
    return events(spark, tables_dir).distinct()


def reject_reason(v: Column) -> Column:
    """'not_json', 'no_mid' or null for a usable message."""
    return (F.when(v.isNull(), F.lit("not_json"))
            .when(~has_mid(v), F.lit("no_mid")))


def rejects(msgs: DataFrame) -> DataFrame:
    return (msgs.select("msg_offset", reject_reason(F.col("v")).alias("reason"), "body")
            .where(F.col("reason").isNotNull()))


def log_rejects(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Messages no log job can use, with the reason: 'not_json' for bodies
    that are not a JSON object, 'no_mid' for objects without a non-empty
    string mid."""
    return rejects(parsed_messages(spark, tables_dir)).distinct()


def stamp(body: Column, v: Column, recv_ms: Column) -> Column:
    """The object as JSON text with field ts set to the receive time; every
    other field is kept as sent."""
    fields = F.map_filter(F.try_variant_get(v, "$", "map<string,variant>"), lambda k, _: k != "ts")
    stamped = F.to_json(F.map_concat(fields, F.create_map(F.lit("ts"), recv_ms.cast("variant"))))
    # A VARIANT rounds numbers of more than 38 digits, so these are taken from the body's own text.
    sent = F.from_json(body, "map<string,string>")
    members = F.transform(F.map_entries(fields), lambda e: F.concat(
        F.to_json(e["key"].cast("variant")), F.lit(":"),
        F.when(F.to_json(e["value"]).rlike(r"^[-0-9\[{]"), sent[e["key"]]).otherwise(F.to_json(e["value"]))))
    exact = F.concat(F.lit("{"), F.array_join(F.array_append(members, F.concat(F.lit('"ts":'), recv_ms)), ","), F.lit("}"))
    return F.when(J.has_long_number(body), F.coalesce(exact, stamped)).otherwise(stamped)


def route(v: Column) -> Column:
    return F.when(is_launch(v), F.lit("startup")).otherwise(F.lit("event"))


def collected(msgs: DataFrame) -> DataFrame:
    """Stamped and routed messages (copies kept); all but the offset is null where the
    body is no JSON object."""
    v = F.col("v")
    return msgs.select("msg_offset", F.when(v.isNotNull(), utc_date(F.col("recv_ms"))).alias("log_date"),
                       F.when(v.isNotNull(), route(v)).alias("topic"),
                       stamp(F.col("body"), v, F.col("recv_ms")).alias("value"))


def log_collect(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every JSON-object message stamped with ts = receive time, its UTC
    archive date and the topic it is routed to (startup or event)."""
    return collected(parsed_messages(spark, tables_dir).where("v is not null")).distinct()
