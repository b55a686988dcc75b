"""Parsing producer message lines into image records.

A line is one JSON object: mini-batch slot (``"0"``, ``"1"``, ...) mapped to a
record of ``feature-0`` .. ``feature-3071`` (a 32x32 RGB image, channel-first,
``j = c*1024 + y*32 + x``) and ``label``. Parsing is Spark's JSON reader
(``from_json``) plus array expressions; nothing is collected and no per-row
Python runs.

Lines rejected: ``blank`` (only white space) and ``malformed`` (not an object
whose values are all objects of numbers or nulls, or a slot key that is not an
integer). Records rejected in accepted lines: ``wrong_length`` (not exactly
the expected number of non-null feature values) and ``missing_label``.
Rejections are rows of a quarantine table, never silently dropped.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, functions as F

LINE_SCHEMA = "map<string,map<string,double>>"
IMAGE_SIDE = 32
IMAGE_CHANNELS = 3
FEATURES_PER_RECORD = IMAGE_SIDE * IMAGE_SIDE * IMAGE_CHANNELS


def canonical_lines(messages: DataFrame, key: str = "offset") -> DataFrame:
    """One row per offset: the earliest received copy of a redelivered line.

    Ties on ``received_at`` go to the smaller value, then sender, so the choice
    never depends on partitioning. Map-side partial aggregation already drops
    copies within each input split before the shuffle.
    """
    order = F.struct("received_at", "value", "sender")
    best = F.min_by(F.struct("sender", "received_at", "value"), order)
    return (messages.groupBy(key).agg(best.alias("_c"))
            .select(key, "_c.sender", "_c.received_at", "_c.value"))


def redeliveries(messages: DataFrame) -> DataFrame:
    """Offsets logged more than once, with copy count, time span and agreement."""
    return (messages.groupBy("offset").agg(
        F.count(F.lit(1)).alias("copies"),
        F.min("received_at").alias("first_received_at"),
        F.max("received_at").alias("last_received_at"),
        (F.min("value") == F.max("value")).alias("same_value"))
        .where(F.col("copies") > 1))


def parse_lines(lines: DataFrame) -> DataFrame:
    """Add ``line_status`` (``ok``, ``blank`` or ``malformed``) and ``records``."""
    # As the only element of an array: a second object on the line would be another element.
    elements = F.from_json(F.concat(F.lit("["), "value", F.lit("]")), f"array<{LINE_SCHEMA}>",
                           {"allowSingleQuotes": "false"})
    parsed = F.transform(F.array(elements), lambda e: F.when(F.size(e) == 1, e[0]))[0]
    blank = F.col("value").rlike(r"^\s*$")
    shaped = F.col("value").rlike(r"^\s*\{") & F.col("value").rlike(r"\}\s*$")
    keys_ok = F.forall(F.map_keys("records"), lambda k: k.rlike(r"^-?[0-9]{1,9}$"))
    values_ok = F.forall(F.map_values("records"), lambda r: r.isNotNull())
    status = (F.when(blank, F.lit("blank"))
              .when(F.col("records").isNull() | ~shaped | ~keys_ok | ~values_ok,
                    F.lit("malformed"))
              .otherwise(F.lit("ok")))
    return lines.withColumn("records", parsed).withColumn("line_status", status)


def explode_lines(parsed: DataFrame, keep=("offset",)) -> DataFrame:
    """``keep + (slot, record, line_status)``: a row per record, and one for each rejected line.

    A line's one row has no slot if it is rejected.
    """
    # The status is tested inside the projection: as a filter it would be pushed below and
    # parse every line again.
    accepted = F.when(F.col("line_status") == "ok", F.col("records"))
    return (parsed.select(*keep, "line_status", F.explode_outer(accepted).alias("slot", "record"))
            .where(F.col("slot").isNotNull() | (F.col("line_status") != "ok"))
            .select(*keep, F.col("slot").cast("int").alias("slot"), "record", "line_status"))


def explode_records(parsed: DataFrame, keep=("offset",)) -> DataFrame:
    """One row per record of each accepted line: ``keep + (slot, record)``."""
    return explode_lines(parsed, keep).where(F.col("slot").isNotNull()).drop("line_status")


def _feature_entries() -> F.Column:
    """``feature-j`` entries of ``record`` with a value, as ``(j, v)`` structs."""
    entries = F.filter(F.map_entries("record"),
                       lambda e: e["key"].startswith("feature-") & e["value"].isNotNull())
    return F.transform(entries, lambda e: F.struct(
        F.substring(e["key"], 9, 12).try_cast("int").alias("j"), e["value"].alias("v")))


def feature_values() -> F.Column:
    """Feature values of ``record`` ordered by the number j (not as text)."""
    return F.transform(F.sort_array(_feature_entries()), lambda e: e["v"])


def interleaved_values(area: int = IMAGE_SIDE ** 2, channels: int = IMAGE_CHANNELS) -> F.Column:
    """Feature values reordered from channel-first j to interleaved ``(y*w + x)*C + c``.

    ``area`` is the number of pixels of a channel.

    One sort on the target index does the reordering, so no value is looked
    up by position (positional lookups would re-evaluate the sorted array).
    """
    keyed = F.transform(_feature_entries(), lambda e: F.struct(
        ((e["j"] % area) * channels + F.floor(e["j"] / area)).cast("int").alias("i"),
        e["v"].alias("v")))
    return F.transform(F.sort_array(keyed), lambda e: e["v"])


def record_fields(records: DataFrame, expected: int = FEATURES_PER_RECORD) -> DataFrame:
    """Add ``n_values``, ``raw_label`` and ``record_status`` to exploded records."""
    n_values = F.size(F.filter(F.map_entries("record"), lambda e: e["key"].startswith(
        "feature-") & e["value"].isNotNull()))
    fields = (records.withColumn("n_values", n_values)
              .withColumn("raw_label", F.element_at("record", F.lit("label"))))
    status = (F.when(F.col("n_values") != expected, F.lit("wrong_length"))
              .when(F.col("raw_label").isNull(), F.lit("missing_label"))
              .otherwise(F.lit("ok")))
    return fields.withColumn("record_status", status)


def wrap_byte(v: F.Column) -> F.Column:
    """Truncate toward zero, then wrap into 0-255 as an unsigned byte cast does."""
    return F.pmod(v.try_cast("bigint"), F.lit(256)).cast("int")


def record_pixels(wrap: bool = True, area: int = IMAGE_SIDE ** 2, channels: int = IMAGE_CHANNELS) -> F.Column:
    """The record's image, interleaved (32x32 RGB by default), optionally wrapped to 0-255."""
    return F.transform(interleaved_values(area, channels), wrap_byte if wrap else lambda v: v.try_cast("int"))


def record_values(wrap: bool = True) -> F.Column:
    """The record's values in feature order, optionally wrapped to 0-255."""
    return F.transform(feature_values(), wrap_byte if wrap else lambda v: v.try_cast("int"))


@dataclass
class ParsedMessages:
    """One set of lines, parsed. Store ``outcomes`` to have records and rejections from one parse."""
    outcomes: DataFrame     # kept columns, slot, label, pixels, reason
    fields: DataFrame       # exploded records with values and status

    @property
    def records(self) -> DataFrame:
        return valid_records(self.outcomes)

    @property
    def quarantine(self) -> DataFrame:
        return rejections(self.outcomes)


def valid_records(outcomes: DataFrame) -> DataFrame:
    """Kept columns, ``slot, label, pixels``."""
    return outcomes.where(F.col("reason").isNull()).drop("reason")


def rejections(outcomes: DataFrame) -> DataFrame:
    """Kept columns, ``slot, reason``; a rejected line has no slot."""
    return outcomes.where(F.col("reason").isNotNull()).drop("label", "pixels")


def parse_messages(lines: DataFrame, keep=("offset",), area: int = IMAGE_SIDE ** 2,
                   channels: int = IMAGE_CHANNELS) -> ParsedMessages:
    """Parse canonical lines into valid image records and a quarantine.

    ``area`` (pixels of a channel) and ``channels`` say which images the lines hold.
    """
    fields = record_fields(explode_lines(parse_lines(lines), keep), area * channels)
    reason = (F.when(F.col("line_status") != "ok", F.col("line_status"))
              .when(F.col("record_status") != "ok", F.col("record_status")))
    good = F.col("record_status") == "ok"
    outcomes = fields.select(
        *keep, "slot", F.when(good, F.col("raw_label").try_cast("int")).alias("label"),
        F.when(good, record_pixels(True, area, channels)).alias("pixels"), reason.alias("reason"))
    return ParsedMessages(outcomes, fields.where(F.col("slot").isNotNull()))
