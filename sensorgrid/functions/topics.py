"""MQTT topic and topic-filter expressions.

A sensor's topic is ``sensor_type + "/" + eqp_id``.  When a subscription uses
that topic as a filter, a ``+`` level matches exactly one topic level (which
may be empty), a final ``#`` level matches zero or more further levels, other
levels must be equal, matching is case-sensitive, and a filter that starts
with ``+`` or ``#`` never matches a topic that starts with ``$``.

All expressions are built from Spark's array functions, so they run inside
whole-stage code generation and never use regular expressions on the data.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

LITERAL = "literal"
WILDCARD = "wildcard"
BAD_FILTER = "bad_filter"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def derive_topic(sensor_type: Column | str, eqp_id: Column | str) -> Column:
    """``type/eqp`` with no trimming or escaping; NULL if either part is NULL."""
    return F.concat(_col(sensor_type), F.lit("/"), _col(eqp_id))


def levels(topic: Column | str) -> Column:
    """Split a topic or filter on ``/``, keeping empty levels at both ends."""
    return F.split(_col(topic), "/", -1)


def is_bad_filter(topic: Column | str) -> Column:
    """True for an unusable filter: empty, ``+``/``#`` mixed into a level, or ``#`` not last."""
    t = _col(topic)
    lv = levels(t)
    mixed = F.exists(lv, lambda x: (x.contains("+") | x.contains("#")) & ~x.isin("+", "#"))
    hash_pos = F.array_position(lv, "#")
    hash_not_last = (hash_pos > 0) & (hash_pos != F.size(lv))
    return (t == "") | mixed | hash_not_last


def has_wildcard(topic: Column | str) -> Column:
    """True when a level is exactly ``+`` or ``#``."""
    return F.exists(levels(topic), lambda x: x.isin("+", "#"))


def filter_kind(topic: Column | str) -> Column:
    """``bad_filter``, ``wildcard`` or ``literal`` for a topic used as a subscription filter."""
    return (
        F.when(is_bad_filter(topic), F.lit(BAD_FILTER))
        .when(has_wildcard(topic), F.lit(WILDCARD))
        .otherwise(F.lit(LITERAL))
    )


def filter_matches(topic_filter: Column | str, topic: Column | str) -> Column:
    """Whether a valid filter matches a topic (MQTT 3.1.1 section 4.7 rules)."""
    f = _col(topic_filter)
    t = _col(topic)
    fl = levels(f)
    tl = levels(t)
    ends_with_hash = F.element_at(fl, -1) == "#"
    fixed = F.when(ends_with_hash, F.size(fl) - 1).otherwise(F.size(fl))
    size_ok = F.when(ends_with_hash, F.size(tl) >= fixed).otherwise(F.size(tl) == fixed)
    same = F.forall(
        F.zip_with(F.slice(fl, 1, fixed), F.slice(tl, 1, fixed), lambda a, b: (a == "+") | (a == b)),
        lambda ok: F.coalesce(ok, F.lit(False)),
    )
    dollar_blocked = F.substring(f, 1, 1).isin("+", "#") & t.startswith("$")
    return size_ok & same & ~dollar_blocked


def first_literal_level(topic_filter: Column | str) -> Column:
    """``struct(pos, level)`` of a wildcard filter's first literal level, or NULL if it has none.

    Every topic the filter matches has this exact level at this position, so
    it serves as an equi-join key between filters and topics.
    """
    lv = levels(topic_filter)
    indexed = F.transform(lv, lambda x, i: F.struct((i + 1).alias("pos"), x.alias("level")))
    literal = F.filter(indexed, lambda s: ~s["level"].isin("+", "#"))
    return F.when(F.size(literal) > 0, F.element_at(literal, 1))


def all_wildcard_filters_for(topic: Column | str) -> Column:
    """The filters built only from ``+`` and a final ``#`` that match ``topic``.

    For a topic of ``n`` levels these are ``+`` repeated ``n`` times, and
    ``+/`` repeated ``j`` times followed by ``#`` for ``j`` in ``0..n``.  Topics
    starting with ``$`` get none, since leading wildcards never match them.
    """
    t = _col(topic)
    n = F.size(levels(t))
    plus_only = F.array_join(F.array_repeat(F.lit("+"), n), "/")
    hashes = F.transform(
        F.sequence(F.lit(0), n),
        lambda j: F.concat(F.repeat(F.lit("+/"), j), F.lit("#")),
    )
    return F.when(t.startswith("$"), F.array().cast("array<string>")).otherwise(
        F.concat(F.array(plus_only), hashes)
    )
