"""Physical plans: rule matching broadcasts, scans are pruned, nothing runs Python per row."""

import contextlib
import io

from rulecast.plans import jobs


def plan_text(df) -> str:
    buf = io.StringIO()
    with contextlib.redirect_stdout(buf):
        df.explain("formatted")
    return buf.getvalue()


def test_rule_matching_broadcasts_the_rules(spark, sf0001):
    text = plan_text(jobs.match_rules(spark, sf0001))
    assert "BroadcastHashJoin" in text
    assert "SortMergeJoin" not in text


def test_feed_scan_reads_only_needed_columns(spark, sf0001):
    text = plan_text(jobs.route_messages(spark, sf0001))
    assert "ReadSchema: struct<msg_seq:bigint,arrived_at:timestamp,body:string>" in text
    assert "msg_key" not in text


def test_no_python_in_plans(spark, sf0001):
    for name in ("route_messages", "latest_state", "state_lookup_device", "match_rules", "producer_retries",
                 "payload_field_profile", "time_rules_due"):
        text = plan_text(getattr(jobs, name)(spark, sf0001))
        assert "PythonUDF" not in text and "ArrowEvalPython" not in text and "BatchEvalPython" not in text, name


def test_route_filter_stays_above_decoding(spark, sf0001):
    """The JSON parse runs in a projection, not inside a filter on the route."""
    text = plan_text(jobs.filter_rule_inputs(spark, sf0001))
    for line in text.splitlines():
        if line.startswith("Condition") and "route" in line:
            assert "parse_json" not in line
