"""Serving operators: JSON rendering of reports, response envelopes, messages, lookups.

JSON is assembled from built-in string expressions so it stays on the JVM and
its format is exact: fields in a fixed order, ``null`` for missing values,
non-ASCII text unescaped, numbers as the shortest decimal that reads back to
the same double (with at least one digit after the point), no white space.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stackwatch.config import LEVEL_BY_ROUTE, SUCCESS_MESSAGE, TOPIC_BY_LEVEL
from stackwatch.functions import epoch_seconds, utc_date
from stackwatch.sources.sinks import SENDING

EMISSIONS = ["so2_emission", "nox_emission", "tdc_emission"]

# Field order of one JSON record at each report level.
FIELDS_BY_LEVEL = {
    "device": ["device_no", *EMISSIONS, "customer_id"],
    "branch": ["branch_factory", *EMISSIONS, "customer_id"],
    "factory": ["customer_id", *EMISSIONS],
}
SORT_KEY_BY_LEVEL = {"device": "device_no", "branch": "branch_factory", "factory": "customer_id"}


def json_string(c) -> F.Column:
    """A JSON string literal, or ``null``; quotes and control characters are escaped, non-ASCII is not."""
    wrapped = F.to_json(F.struct(c.alias("a")))
    # '{"a":' is five characters and the object ends with '}'.
    return F.when(c.isNull(), F.lit("null")).otherwise(wrapped.substr(F.lit(6), F.length(wrapped) - F.lit(6)))


def json_number(c) -> F.Column:
    """Shortest round-trip decimal text of a double, always with a fraction digit; ``null`` if NULL.

    Double-to-text conversion gives the shortest digits but switches to an
    exponent outside [1e-3, 1e7). There the point is moved within the text, so
    no digit is lost at any size. JSON has no infinite numbers, so they are ``null`` too.
    """
    text = c.cast("string")
    sign = F.when(text.startswith("-"), "-").otherwise("")
    digits = F.regexp_replace(F.regexp_extract(text, r"^-?([0-9.]+)E", 1), r"\.0$|\.", "")
    power = F.regexp_extract(text, r"E(-?[0-9]+)$", 1).try_cast("int")
    small = F.concat(F.lit("0."), F.repeat(F.lit("0"), -power - 1), digits)
    whole = F.rpad(digits, power + 1, "0")
    fraction = F.substring(digits, power + 2, F.lit(400))
    large = F.concat(whole, F.lit("."), F.when(fraction == "", "0").otherwise(fraction))
    moved = F.concat(sign, F.when(power < 0, small).otherwise(large))
    return F.when(c.isNull() | text.isin("Infinity", "-Infinity", "NaN"), F.lit("null")).when(text.contains("E"), moved).otherwise(text)


def json_integer(c) -> F.Column:
    return F.when(c.isNull(), F.lit("null")).otherwise(c.cast("string"))


def _record(level: str) -> F.Column:
    parts = []
    for i, name in enumerate(FIELDS_BY_LEVEL[level]):
        if name in EMISSIONS:
            val = json_number(F.col(name))
        elif name == "customer_id":
            val = json_integer(F.col(name))
        else:
            val = json_string(F.col(name))
        parts += [F.lit(("{" if i == 0 else ",") + f'"{name}":'), val]
    parts.append(F.lit("}"))
    return F.concat(*parts)


def report_json(reports: DataFrame) -> DataFrame:
    """One JSON array per (level, hour_start, customer_id) of the combined report table.

    Records are sorted by device number (device level) or branch (branch level),
    NULL first. A group is one customer's rows of one hour, bounded by its
    catalog, never by the readings.
    """
    frames = []
    for level in ("device", "branch", "factory"):
        key = F.col(SORT_KEY_BY_LEVEL[level])
        rows = reports.where(F.col("level") == level).select(
            "level", "hour_start", "customer_id", F.struct(key.cast("string").alias("k"), _record(level).alias("j")).alias("r")
        )
        frames.append(rows)
    rows = frames[0].unionByName(frames[1]).unionByName(frames[2])
    return rows.groupBy("level", "hour_start", "customer_id").agg(
        F.concat(
            F.lit("["), F.concat_ws(",", F.transform(F.sort_array(F.collect_list("r")), lambda x: x["j"])), F.lit("]")
        ).alias("json"),
        F.count(F.lit(1)).alias("n_rows"),
    )


def envelope(data_json) -> F.Column:
    """The success response around a JSON array."""
    return F.concat(F.lit('{"code":0,"msg":"' + SUCCESS_MESSAGE + '","data":'), F.coalesce(data_json, F.lit("[]")), F.lit("}"))


def newest_hours(reports: DataFrame) -> DataFrame:
    """Newest report hour of each level."""
    return reports.groupBy("level").agg(F.max("hour_start").alias("newest_hour"))


def customer_envelope(reports: DataFrame, jsons: DataFrame, customers: DataFrame) -> DataFrame:
    """For every customer and level, the response of the level's newest hour."""
    # Three rows, one per level: a broadcast of proven size.
    levels = newest_hours(reports)
    keyed = customers.select("customer_id").distinct().withColumn(
        "level", F.explode(F.array(*[F.lit(lv) for lv in FIELDS_BY_LEVEL]))
    )
    pairs = keyed.join(F.broadcast(levels), "level", "left")
    data = jsons.select("level", F.col("hour_start").alias("newest_hour"), "customer_id", "json")
    return pairs.join(data, ["level", "newest_hour", "customer_id"], "left").select(
        "level", "customer_id", F.col("newest_hour").alias("hour_start"), envelope(F.col("json")).alias("body")
    )


def message_key(hour, customer) -> F.Column:
    """Message key 'YYYY-MM-DDTHH:MM:SSZ/<customer>' in UTC."""
    s = epoch_seconds(hour)
    sod = F.pmod(s, F.lit(86400))

    def two(x):
        return F.lpad(x.cast("int").cast("string"), 2, "0")

    stamp = F.concat(
        utc_date(hour).cast("string"), F.lit("T"), two(sod / 3600), F.lit(":"), two(F.pmod(sod, F.lit(3600)) / 60), F.lit(":"), two(F.pmod(sod, F.lit(60))), F.lit("Z")
    )
    return F.concat(stamp, F.lit("/"), F.coalesce(customer.cast("string"), F.lit("null")))


def report_messages(jsons: DataFrame) -> DataFrame:
    """One message per report level, hour and customer, routed to the level's topic."""
    topic = None
    for level, name in TOPIC_BY_LEVEL:
        topic = (F.when if topic is None else topic.when)(F.col("level") == level, F.lit(name))
    return jsons.select(
        topic.alias("topic"),
        message_key(F.col("hour_start"), F.col("customer_id")).alias("key"),
        "hour_start",
        "customer_id",
        F.col("n_rows").cast("long").alias("n_rows"),
        F.col("json").alias("value"),
    )


def reports_of_messages(messages: DataFrame) -> DataFrame:
    """The combined report table from messages as sent (``topic``, ``key``, ``value``, ``headers``).

    The inverse of `report_messages`: one row per object in ``value``. Of several
    messages with the same topic and key the one sent last counts, once.
    """
    level = F.create_map(*[F.lit(x) for name, topic in TOPIC_BY_LEVEL for x in (topic, name)])
    sending = F.try_element_at(F.filter("headers", lambda h: h["key"] == SENDING), F.lit(1))["value"].cast("string").cast("long")
    newest = messages.groupBy("topic", "key").agg(F.max_by("value", F.coalesce(sending, F.lit(0))).alias("value"))
    fields = ["device_no: string", "branch_factory: string", "customer_id: bigint", *[f"{c}: double" for c in EMISSIONS]]
    return newest.select(
        level[F.col("topic")].alias("level"),
        F.substring_index("key", "/", 1).cast("timestamp").alias("hour_start"),
        F.explode(F.from_json("value", f"array<struct<{', '.join(fields)}>>")).alias("r"),
    ).select("level", "hour_start", "r.customer_id", "r.branch_factory", "r.device_no", *[f"r.{c}" for c in EMISSIONS])


def level_of_route(route) -> F.Column:
    out = None
    for r, level in LEVEL_BY_ROUTE:
        out = (F.when if out is None else out.when)(route == F.lit(r), F.lit(level))
    return out
