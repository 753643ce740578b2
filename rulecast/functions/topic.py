"""Topic functions: split an envelope topic into named segments, build reply topics.

Grammar: `<c>kind/project/type/id[/verb]`. The first character (normally
`$`) is dropped whatever it is, trailing slashes are ignored, and segments
are compared exactly, without trimming or case folding.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

SEGMENT_NAMES = ("kind", "project", "thing_type", "thing_id", "verb")


def segments(topic: Column) -> Column:
    """Array of topic segments: first character dropped, trailing '/' removed."""
    rest = F.regexp_replace(F.substring(topic, 2, 1 << 30), "/+$", "")
    return F.split(rest, "/", -1)


def named_segments(topic: Column) -> list[Column]:
    """Columns n, kind, project, thing_type, thing_id, verb for a topic column."""
    seg = segments(topic)
    cols = [F.size(seg).cast("int").alias("n")]
    for i, name in enumerate(SEGMENT_NAMES):
        cols.append(F.get(seg, i).alias(name))
    # size() of a null array is -1; a null topic has no segments at all.
    cols[0] = F.when(topic.isNotNull(), F.size(seg)).cast("int").alias("n")
    return cols


def reply_topic(project: Column, thing_type: Column, thing_id: Column) -> Column:
    """The five-segment topic a device's state is published on."""
    return F.concat(
        F.lit("$state/"), project, F.lit("/"), thing_type, F.lit("/"), thing_id, F.lit("/response")
    )
