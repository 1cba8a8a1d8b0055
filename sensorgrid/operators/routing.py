"""Routing broker messages to subscribed topic filters.

Matching wildcard filters against topics is a pattern predicate, which Spark
could only evaluate as a nested-loop join.  Instead every candidate pair is
produced by an equi-join:

* literal filters join topics on equality;
* a wildcard filter with a literal level joins the ``(position, level)``
  pairs of each distinct topic on its first literal level, and the full
  match is checked on the much smaller candidate set;
* filters made only of ``+`` and a final ``#`` are generated from each
  topic (a topic of ``n`` levels is matched by at most ``n + 2`` of them)
  and joined on the filter text.

All of this runs on *distinct* topics, so it is as small as the topic space.
Messages then meet subscription intervals on ``(topic, day)``: each interval
is listed once per day it covers (a still-open one up to the last day its
topic has traffic, taken from the same per-topic aggregate), which turns the
time-range condition into an equi-join plus a filter and spreads a hot topic
over its days.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sensorgrid.functions.text import utf8_text
from sensorgrid.functions.time import MICROS_PER_DAY, bucket_number
from sensorgrid.functions.topics import (
    LITERAL,
    WILDCARD,
    all_wildcard_filters_for,
    filter_kind,
    filter_matches,
    first_literal_level,
    levels,
)


def filter_topic_pairs(filters: DataFrame, topics: DataFrame) -> DataFrame:
    """``topic_filter, topic, by_wildcard`` for every matching pair.

    ``filters`` has a ``topic_filter`` column and ``topics`` a ``topic``
    column, each distinct.  Unusable filters match nothing.
    """
    kinds = filters.select("topic_filter", filter_kind("topic_filter").alias("_kind"))
    literal = (
        kinds.filter(F.col("_kind") == LITERAL)
        .join(topics, F.col("topic_filter") == F.col("topic"))
        .select("topic_filter", "topic", F.lit(False).alias("by_wildcard"))
    )
    wild = kinds.filter(F.col("_kind") == WILDCARD).withColumn(
        "_anchor", first_literal_level("topic_filter")
    )
    anchored = wild.filter(F.col("_anchor").isNotNull()).select(
        "topic_filter", F.col("_anchor.pos").alias("_pos"), F.col("_anchor.level").alias("_level")
    )
    topic_levels = topics.select("topic", F.posexplode(levels("topic")).alias("_i", "_level")).select(
        "topic", (F.col("_i") + 1).alias("_pos"), "_level"
    )
    by_anchor = (
        anchored.join(topic_levels, ["_pos", "_level"])
        .filter(filter_matches("topic_filter", "topic"))
        .select("topic_filter", "topic", F.lit(True).alias("by_wildcard"))
    )
    bare = wild.filter(F.col("_anchor").isNull()).select("topic_filter")
    generated = topics.select("topic", F.explode(all_wildcard_filters_for("topic")).alias("topic_filter"))
    by_shape = bare.join(generated, "topic_filter").select(
        "topic_filter", "topic", F.lit(True).alias("by_wildcard")
    )
    return literal.unionByName(by_anchor).unionByName(by_shape)


def last_buckets(messages: DataFrame, bucket_micros: int = MICROS_PER_DAY) -> DataFrame:
    """``topic, _last_b``: each topic with the last bucket of time in which it has a message."""
    return messages.groupBy("topic").agg(F.max(bucket_number("ts", bucket_micros)).alias("_last_b"))


def route(
    messages: DataFrame,
    intervals: DataFrame,
    bucket_micros: int = MICROS_PER_DAY,
    interval_columns: tuple[str, ...] = (),
    topic_days: DataFrame | None = None,
) -> DataFrame:
    """Messages joined to every open interval whose filter matches their topic.

    ``messages`` needs ``seq, ts, topic`` (and any other columns to carry).
    It may hold repeated copies of a message: copies are identical, so the
    routed rows are made distinct after the join, where they are far fewer
    than the messages, instead of deduplicating the whole message table
    first.  ``intervals`` needs ``topic_filter, start_ts, end_ts`` with NULL
    ``end_ts`` for still-open intervals.  Returns the message columns plus
    ``topic_filter``, ``by_wildcard`` and any ``interval_columns`` (such as
    ``open_seq``) of the interval that received the message.

    The topics are used in several places, each of which reads all messages for
    them.  ``topic_days`` avoids that: the stored result of ``last_buckets``.
    """
    filters = intervals.select("topic_filter").distinct()
    topic_days = last_buckets(messages, bucket_micros) if topic_days is None else topic_days
    pairs = filter_topic_pairs(filters, topic_days.select("topic"))
    first = bucket_number("start_ts", bucket_micros)
    last = F.coalesce(bucket_number("end_ts", bucket_micros), F.greatest(first, F.col("_last_b")))
    spans = (
        pairs.join(intervals.select("topic_filter", "start_ts", "end_ts", *interval_columns), "topic_filter")
        .join(topic_days, "topic")
        .withColumn("_b", F.explode(F.sequence(first, last)))
        .drop("_last_b")
    )
    keyed = messages.withColumn("_b", bucket_number("ts", bucket_micros))
    return (
        keyed.join(spans, ["topic", "_b"])
        .filter(
            (F.col("start_ts") <= F.col("ts"))
            & (F.col("end_ts").isNull() | (F.col("ts") < F.col("end_ts")))
        )
        .drop("_b", "start_ts", "end_ts")
        .distinct()
    )


def deliveries(messages: DataFrame, intervals: DataFrame, bucket_micros: int = MICROS_PER_DAY) -> DataFrame:
    """``topic_filter, seq, ts, topic, text``: routed messages whose payload is valid UTF-8."""
    decoded = messages.select("seq", "ts", "topic", utf8_text("payload").alias("text")).filter(
        F.col("text").isNotNull()
    )
    return route(decoded, intervals, bucket_micros).select("topic_filter", "seq", "ts", "topic", "text")


def unmatched_topics(filters: DataFrame, topics: DataFrame) -> DataFrame:
    """Topics that no filter matches."""
    pairs = filter_topic_pairs(filters, topics)
    return topics.join(pairs.select("topic").distinct(), "topic", "left_anti")
