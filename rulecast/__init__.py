"""rulecast: a Spark engine that runs SQL rules over JSON device messages.

Raw broker records are decoded and routed by topic; alerts are logged,
device state is kept and served, each project's rules are evaluated per
message, hourly rules fire on a clock, and every outgoing message lands in
an outbox table. The same DataFrame operators serve a batch backfill and a
Structured Streaming job.
"""

from rulecast.session import configure, work_dir

__all__ = ["configure", "work_dir"]
