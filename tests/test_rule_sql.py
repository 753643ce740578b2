"""Batch rule evaluation equals running each rule's SQL on a one-row view of its message."""

import json
import re

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from helpers import canonical_json

from rulecast.functions import json as J
from rulecast.operators import routing, rule_sql, rules
from rulecast.sources import tables


def _matches(spark, base):
    routed = routing.route_messages(tables.read_feed(spark, base))
    scanned = rules.scan_rules(tables.read_table(spark, base, "message_rules"))
    return rules.match_rules(routing.filter_rule_inputs(routed), scanned)


def _alone(spark, payload, ddl, query):
    """Run `query` with `message` = the one payload; returns (rows, first row JSON) or None on failure."""
    one = spark.createDataFrame([(payload,)], "payload STRING").select(F.try_parse_json("payload").alias("value"))
    try:
        one.selectExpr(*(f"{sql} AS {rule_sql.quote(name)}" for name, sql in rule_sql.typed_fields(ddl, "value"))
                       ).createOrReplaceTempView("message")
        out = spark.sql(query)
        rows = out.collect()
    except Exception:
        return None
    if not rows:
        return 0, None
    first = out.limit(1)
    text = first.select(J.row_to_json(F.struct(*[first[c] for c in first.columns]))).first()[0]
    return len(rows), text


def test_per_message_equivalence(spark, tmp_path, sf0001):
    m = _matches(spark, sf0001)
    ev = rule_sql.evaluate(spark, m, str(tmp_path / "eval"), with_counts=True)
    res = {(r["msg_seq"], r["rule_id"]): r for r in ev.results.collect()}
    failed = {(r["msg_seq"], r["rule_id"]) for r in ev.failures.collect()}
    assert len(res) + len(failed) == m.count()
    # One pair of every query and payload shape, chosen by message id.
    fields = rule_sql.payload_fields(F.col("payload"))
    read = F.to_json(rule_sql.fields_read_by(fields, F.col("query")))
    w = Window.partitionBy("query", "payload_schema", read).orderBy("msg_seq")
    sample = m.withColumn("ddl", F.coalesce("payload_schema", rule_sql.fields_ddl(fields))).withColumn(
        "_k", F.row_number().over(w)).where(F.col("_k") <= 1).select("msg_seq", "rule_id", "payload", "query", "ddl").collect()
    for r in sample:
        key = (r["msg_seq"], r["rule_id"])
        want = _alone(spark, r["payload"], r["ddl"], r["query"])
        if want is None:
            assert key in failed, f"rule {r['rule_id']} should fail on {r['msg_seq']}"
            continue
        assert key in res, f"{r['query']} fails"
        got = res[key]
        assert got["n_rows"] == want[0], f"rule {r['rule_id']} on {r['msg_seq']}: {got['n_rows']} vs {want[0]}"
        ordered = re.search(r"\border\s+by\b", r["query"], re.I) is not None
        if want[0] == 1 or (want[0] > 1 and ordered):
            assert canonical_json(got["result"]) == canonical_json(want[1]), (r["query"], got["result"], want[1])
    assert len(sample) > 50


# Made-up queries over the payload {"temp": 35, "unit": "C"} and what each returns.
CASES = {
    "SELECT *, temp + 1 AS t1 FROM message": {"temp": 35, "unit": "C", "t1": 36},
    "SELECT message.* FROM message": {"temp": 35, "unit": "C"},
    "SELECT*FROM message": {"temp": 35, "unit": "C"},
    "SELECT m.temp FROM message AS m WHERE m.temp > 30": {"temp": 35},
    "SELECT to_json(struct(*)) AS j FROM message": {"j": '{"temp":35,"unit":"C"}'},
    "SELECT 'over the limit' AS msg FROM message WHERE temp > 30": {"msg": "over the limit"},
    "SELECT temp + 1 FROM message": {"(temp + 1)": 36},
    "SELECT (SELECT max(temp) FROM message) AS m, unit FROM message": {"m": 35, "unit": "C"},
    "SELECT temp FROM message WHERE temp = (SELECT max(temp) FROM message)": {"temp": 35},
    "SELECT count(*) AS n FROM message WHERE temp > 99": {"n": 0},
    "SELECT DISTINCT unit FROM message": {"unit": "C"},
    "SELECT sum(temp) AS s FROM (SELECT temp FROM message UNION ALL SELECT temp FROM message)": {"s": 70},
    "SELECT temp FROM message m WHERE EXISTS (SELECT 1 FROM message x WHERE x.temp > 30)": {"temp": 35},
    "SELECT temp FROM message WHERE NOT EXISTS (SELECT 1 FROM message x WHERE x.temp > 30)": None,
    "SELECT temp FROM message WHERE temp IN (SELECT max(temp) FROM message)": {"temp": 35},
    "SELECT temp FROM message WHERE (temp + 1) NOT IN (SELECT temp FROM message)": {"temp": 35},
    "SELECT temp, (SELECT max(x.temp) FROM message x WHERE x.unit = m.unit) AS most FROM message m": {"temp": 35, "most": 35},
    "SELECT temp FROM message WHERE EXISTS (SELECT 1 FROM message x WHERE x.temp = (SELECT min(temp) FROM message))": {"temp": 35},
    "SELECT max(temp) AS m FROM message HAVING max(temp) IN (SELECT temp FROM message)": {"m": 35},
    "SELECT unit, count(*) AS c FROM message GROUP BY unit HAVING count(*) > (SELECT count(*) FROM message WHERE temp > 99)": {"unit": "C", "c": 1},
    "SELECT temp FROM message TABLESAMPLE (1 ROWS)": {"temp": 35},
    "SELECT temp, rank() OVER (ORDER BY temp) AS r FROM message": {"temp": 35, "r": 1},
    "SELECT temp FROM message WHERE temp > 99": None,
}
PLAIN = list(CASES)[:7] + list(CASES)[-1:]

# Made-up queries with groupings and set operations: their number of rows and the first row.
GROUPINGS = {
    "SELECT temp, count(*) AS c FROM message GROUP BY ROLLUP(temp) ORDER BY temp NULLS LAST": (2, {"temp": 35, "c": 1}),
    "SELECT temp, count(*) AS c FROM message GROUP BY temp WITH ROLLUP ORDER BY 1 NULLS FIRST LIMIT 1": (1, {"temp": None, "c": 1}),
    "SELECT temp, unit FROM message GROUP BY CUBE(temp, unit) HAVING count(*) > 0 ORDER BY temp DESC, unit DESC": (4, {"temp": 35, "unit": "C"}),
    "SELECT temp, unit FROM message GROUP BY temp, unit GROUPING SETS ((temp), (unit)) ORDER BY temp NULLS LAST": (2, {"temp": 35, "unit": None}),
    "SELECT temp, unit FROM message WHERE temp > 99 GROUP BY GROUPING SETS ((temp), (unit))": (0, None),
    "SELECT unit, max(temp) AS m FROM message GROUP BY ALL": (1, {"unit": "C", "m": 35}),
    "SELECT temp / 2 AS h FROM message INTERSECT SELECT temp / 2 FROM message": (1, {"h": 17.5}),
    "SELECT temp FROM message EXCEPT SELECT temp FROM message WHERE temp > 9": (0, None),
    "SELECT temp FROM message UNION ALL SELECT 1 FROM message ORDER BY temp LIMIT 1": (1, {"temp": 1}),
}


@pytest.fixture(scope="module")
def evaluated(spark, tmp_path_factory):
    queries = [*CASES, *GROUPINGS,
               "SELECT assert_true(temp > 30) AS ok FROM message", "SELECT nothing FROM message", "SELEC temp"]
    payloads = ['{"temp":35,"unit":"C"}', '{"temp":5,"unit":"C"}']
    rows = [(m, r, p, q, None) for m, p in enumerate(payloads) for r, q in enumerate(queries)]
    matches = spark.createDataFrame(rows, "msg_seq BIGINT, rule_id BIGINT, payload STRING, query STRING, payload_schema STRING")
    ev = rule_sql.evaluate(spark, matches, str(tmp_path_factory.mktemp("rules")), with_counts=True)
    results = {(r["msg_seq"], queries[r["rule_id"]]): r for r in ev.results.collect()}
    return results, {(r["msg_seq"], queries[r["rule_id"]]): r["reason"] for r in ev.failures.collect()}


@pytest.mark.parametrize("query", CASES)
def test_results(evaluated, query):
    row = evaluated[0][0, query]
    assert (json.loads(row["result"]) if row["result"] else None) == CASES[query]
    assert row["n_rows"] == (CASES[query] is not None)
    assert row["form"] == ("simple" if query in PLAIN else "general")


@pytest.mark.parametrize("query", GROUPINGS)
def test_groupings(evaluated, query):
    row = evaluated[0][0, query]
    assert (row["n_rows"], json.loads(row["result"]) if row["result"] else None) == GROUPINGS[query]


@pytest.mark.parametrize("query", [*CASES, *GROUPINGS])
def test_each_message_is_alone(spark, evaluated, query):
    """The other message of the batch gives what a one-row view of it gives."""
    rows, first = _alone(spark, '{"temp":5,"unit":"C"}', "temp BIGINT, unit STRING", query)
    row = evaluated[0][1, query]
    assert (row["n_rows"], row["result"]) == (rows, first)


def test_only_failing_pairs_fail(evaluated):
    results, failures = evaluated
    assert json.loads(results[0, "SELECT assert_true(temp > 30) AS ok FROM message"]["result"]) == {"ok": None}
    assert {q for m, q in failures if m == 0} == {"SELECT nothing FROM message", "SELEC temp"}
    assert "temp > 30" in failures[1, "SELECT assert_true(temp > 30) AS ok FROM message"]


def test_plans_do_not_grow_with_messages(spark, tmp_path):
    def plans(n):
        rows = [(m, 1, '{"temp":%d.5}' % m, "SELECT temp FROM message", None) for m in range(n)]
        matches = spark.createDataFrame(rows, "msg_seq BIGINT, rule_id BIGINT, payload STRING, query STRING, payload_schema STRING")
        return rule_sql.evaluate(spark, matches, str(tmp_path / str(n))).plans

    assert plans(2) == plans(50) == 1


def test_tasks_can_share_the_messages_of_one_plan(spark, tmp_path):
    """However many messages a rule matches, no task must take more than a few megabytes of them."""
    note = "array_join(transform(sequence(1, 120), i -> sha2(concat(id, '-', i), 256)), '')"  # made up; hardly compresses
    matches = spark.range(0, 3000, 1, 1).selectExpr(
        "id AS msg_seq", "1L AS rule_id", f"""concat('{{"temp":1,"note":"', {note}, '"}}') AS payload""",
        "'SELECT temp FROM message' AS query", "CAST(NULL AS STRING) AS payload_schema")
    assert rule_sql.evaluate(spark, matches, str(tmp_path)).results.count() == 3000
    files = [pq.ParquetFile(f).metadata for f in tmp_path.glob("*/matched_pairs/*/*.parquet")]
    assert max(f.row_group(k).total_byte_size for f in files for k in range(f.num_row_groups)) < 12 << 20


def test_declared_types(spark):
    """Values of another JSON type than declared are null, also inside objects."""
    payload = '{"a":"NaN","b":{"c":3,"d":"x"},"e":[1,"2"],"f":2.5}'
    ddl = "a DOUBLE, b STRUCT<c: STRING, d: STRING>, e ARRAY<BIGINT>, f BIGINT"
    matches = spark.createDataFrame([(1, 1, payload, ddl)], "msg_seq BIGINT, rule_id BIGINT, payload STRING, payload_schema STRING")
    assert json.loads(rule_sql.typed_json(matches).first()["json"]) == {
        "a": None, "b": {"c": None, "d": "x"}, "e": [1, None], "f": None}


def test_errors_need_no_jobs_of_their_own(spark, tmp_path):
    """Half of the messages fail: as many jobs as with two that fail; a second run repeats nothing."""
    tracker = spark.sparkContext.statusTracker()

    def jobs(n):
        queries = ["SELECT assert_true(temp % 2 = 0) AS ok FROM message",
                   "SELECT (SELECT explode(sequence(0, temp % 2)) FROM message) AS v FROM message"]
        rows = [(m, r, '{"temp":%d}' % m, q, None) for m in range(n) for r, q in enumerate(queries)]
        matches = spark.createDataFrame(rows, "msg_seq BIGINT, rule_id BIGINT, payload STRING, query STRING, payload_schema STRING")
        spark.sparkContext.setJobGroup(f"errors-{n}", "")
        for _ in range(2):
            ev = rule_sql.evaluate(spark, matches, str(tmp_path / str(n)))
        spark.sparkContext.setJobGroup("", "")
        assert ev.results.where("n_rows > 0").count() == ev.failures.count() == n
        return len(tracker.getJobIdsForGroup(f"errors-{n}"))

    assert jobs(4) >= jobs(1000) - 2
