"""Run each matched rule's SQL on its one message alone, for whole batches.

A rule's query reads a one-row relation `message` whose columns are payload
fields: the rule's declared `payload_schema`, or, when it declares none, the
payload's own top-level fields typed from that payload alone (whole numbers
BIGINT, other numbers DOUBLE, text STRING, booleans BOOLEAN, objects STRUCT,
arrays ARRAY, null STRING).

Registering a whole batch as `message` would be wrong: `count(*)`,
`DISTINCT`, `LIMIT` and windows would span messages. Instead every distinct
pair of query and schema gets one plan, whatever the number of messages:

* Spark analyses the query against an empty `message`. That gives the names of
  the result's columns, tells a plain filter and projection from other forms,
  and finds queries that fail on every message.
* Plain filters and projections are row-local. Many of them run together in one
  pass over the pairs, each pair taking the branch of its own plan.
* Any other query runs as a correlated `LATERAL` subquery in which `message` is
  the outer row. Subqueries inside its expressions (`EXISTS`, `IN`, scalar ones)
  depend on nothing but the message, so each gets a `LATERAL` of its own before it.
* Queries of a form known to be safe (one grouping of the message, grouping sets
  included, or set operations) run over all messages at once, with the message as a
  further key.

Spark's parser says where the parts of a query stand. Errors of a plain query, and
subqueries that return too many rows, are values in the same pass. Another query
that fails at run time, on some of its messages only, has its pairs halved until
the failing ones are found. Errors that don't come from a query, such as a lost
executor, are raised.
"""

from __future__ import annotations

import re
import uuid
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass
from functools import lru_cache, reduce
from itertools import chain, count

from pyspark import SparkContext
from pyspark.errors import AnalysisException, ParseException
from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType, BooleanType, ByteType, DataType, DecimalType, DoubleType, FloatType, IntegerType, LongType, MapType,
    ShortType, StringType, StructType, VariantType,
)

from rulecast.functions import json as J
from rulecast.session import configure

RESULT_SCHEMA = "msg_seq BIGINT, rule_id BIGINT, n_rows BIGINT, result STRING, form STRING"
# What became of each pair: `reason` tells why it failed, `plan` stands there if the plan's error says it.
OUTCOME_SCHEMA = RESULT_SCHEMA + ", plan BIGINT, failed BOOLEAN, reason STRING"

#: Plans that run together in one pass or one job.
SIMPLE_AT_ONCE, GENERAL_AT_ONCE = 40, 8
JOBS_AT_ONCE = 6

#: Stored pairs that one task takes at least.
PAIRS_BYTES = 8 << 20

_HIDDEN = re.compile(
    r"""'(?:[^'\\]|\\.)*'|"(?:[^"\\]|\\.)*"|`(?:[^`]|``)*`|--[^\n]*|/\*.*?\*/""", re.DOTALL)
_SIMPLE = re.compile(
    r"^\s*select\b\s*(?P<list>.+?)\s*\bfrom\s+message\b\s*(?P<alias>(?:as\s+)?(?!where\b)\w+)?"
    r"\s*(?:\bwhere\b\s*(?P<cond>.+?))?\s*;?\s*$", re.IGNORECASE | re.DOTALL)
_SELECT_ALL = r"(?i)^\s*select\s*\*\s*from\s+message\s*;?\s*$"
# A star that is no multiplication, or a form that reads columns without naming them.
_ALL_FIELDS = r"(?i)(^|[^\w\s)`'\"]|\b(select|distinct|all))\s*\*|\bnatural\b|\btable\b|^\s*from\b"
_COUNT_ALL = r"(?i)\bcount\s*\(\s*\*\s*\)"


def masked(query: str) -> str:
    """The query with quoted text and comments blotted out, every character in its place."""
    return _HIDDEN.sub(lambda m: (" " if m[0][0] in "-/" else "x") * len(m[0]), query)


def simple_parts(query: str) -> tuple[str, str | None, str] | None:
    """Select list, condition and alias of `SELECT list FROM message [WHERE condition]`."""
    m = _SIMPLE.match(masked(query))
    if not m:
        return None
    part = lambda name: query[slice(*m.span(name))] if m[name] else None
    return part("list"), part("cond"), re.sub(r"(?i)^as\s+", "", part("alias") or "message")


def reads_all_fields(query: str) -> bool:
    """True if the query may read fields that its text doesn't name."""
    return re.search(_ALL_FIELDS, re.sub(_COUNT_ALL, "", query)) is not None


def quote(name: str) -> str:
    return "`" + name.replace("`", "``") + "`"


def literal(text: str) -> str:
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"


# --------------------------------------------------------------------------
# payload typing

def _normalize_type(t: Column) -> Column:
    """Spark type text of a variant value, mapped to the types rules see."""
    t = F.regexp_replace(t, r"DECIMAL\(\d+,\d+\)", "DOUBLE")
    t = F.regexp_replace(t, r"\bFLOAT\b", "DOUBLE")
    t = F.regexp_replace(t, r"\b(VOID|VARIANT)\b", "STRING")
    return F.regexp_replace(t, r"OBJECT<", "STRUCT<")


def payload_fields(payload: Column) -> Column:
    """Array of `name`/`type` structs: the payload's top-level fields with the
    type each value infers to on its own (sorted by name)."""
    entries = F.map_entries(F.try_variant_get(F.try_parse_json(payload), "$", "map<string,variant>"))
    return F.transform(
        entries,
        lambda e: F.struct(e["key"].alias("name"), _normalize_type(F.schema_of_variant(e["value"])).alias("type")),
    )


def fields_read_by(fields: Column, query: Column) -> Column:
    """The fields a query can read: those whose name (case-insensitive) occurs in
    it as a word or a quoted name, or all. Payloads that differ only in other
    fields then share a plan."""
    words = F.transform(F.regexp_extract_all(query, F.lit(r"([A-Za-z_0-9]+)"), 1), lambda w: F.lower(w))
    quoted = F.transform(F.regexp_extract_all(query, F.lit(r"`((?:[^`]|``)+)`"), 1),
                         lambda w: F.lower(F.replace(w, F.lit("``"), F.lit("`"))))
    read = F.filter(fields, lambda f: F.array_contains(words, F.lower(f["name"]))
                    | F.array_contains(quoted, F.lower(f["name"])))
    return F.when(F.regexp_replace(query, _COUNT_ALL, "").rlike(_ALL_FIELDS), fields).otherwise(read)


def fields_ddl(fields: Column) -> Column:
    """The schema text of an array of `name`/`type` structs."""
    name = lambda f: F.concat(F.lit("`"), F.replace(f["name"], F.lit("`"), F.lit("``")), F.lit("` "), f["type"])
    return F.array_join(F.transform(fields, name), ", ")


_NUMBERS = (ByteType, ShortType, IntegerType, LongType)
_FRACTIONS = (FloatType, DoubleType, DecimalType)


def typed(value: str, kind: DataType, depth: int = 0) -> str:
    """SQL for a VARIANT as a value of type `kind`, null where the JSON type differs."""
    as_type = lambda t: f"try_variant_get({value}, '$', '{t}')"
    found = f"schema_of_variant({value})"
    if isinstance(kind, VariantType):
        return value
    if isinstance(kind, StructType):
        parts = ", ".join(f"{literal(f.name)}, {typed(member(value, f.name), f.dataType, depth)}" for f in kind.fields)
        return f"CASE WHEN {found} LIKE 'OBJECT<%' THEN named_struct({parts}) END"
    if isinstance(kind, ArrayType):
        return f"transform({as_type('array<variant>')}, v{depth} -> {typed(f'v{depth}', kind.elementType, depth + 1)})"
    if isinstance(kind, MapType):
        inner = typed(f"v{depth}", kind.valueType, depth + 1)
        return f"transform_values({as_type('map<string,variant>')}, (k{depth}, v{depth}) -> {inner})"
    if isinstance(kind, _NUMBERS):
        fits = f"{found} = 'BIGINT'"
    elif isinstance(kind, _FRACTIONS):
        fits = f"{found} RLIKE '^(BIGINT|DOUBLE|FLOAT|DECIMAL)'"
    elif isinstance(kind, BooleanType):
        fits = f"{found} = 'BOOLEAN'"
    else:
        fits = f"{found} = 'STRING'"
    return f"CASE WHEN {fits} THEN {as_type(kind.simpleString())} END"


def member(value: str, name: str) -> str:
    """SQL for a field of a VARIANT object."""
    if name and not re.search(r"['\"\\\[\]]", name):
        return f"""try_variant_get({value}, "$['{name}']", 'variant')"""
    return f"try_variant_get({value}, '$', 'map<string,variant>')[{literal(name)}]"


@lru_cache(maxsize=4096)
def _schema(ddl: str) -> StructType:
    return StructType.fromDDL(ddl) if ddl.strip() else StructType([])


def typed_fields(ddl: str, value: str) -> list[tuple[str, str]]:
    """Name and SQL of each field of a schema, read from the VARIANT `value`."""
    return [(f.name, typed(member(value, f.name), f.dataType)) for f in _schema(ddl).fields]


# --------------------------------------------------------------------------
# plans

@dataclass(frozen=True)
class Subquery:
    """A subquery inside an expression, and where it and the part it replaces stand."""

    kind: str  # ScalarSubquery, Exists or InSubquery
    begin: int  # of the replaced part
    end: int
    inner_begin: int  # of the query within its brackets
    inner_end: int
    operand: tuple[int, int] = (0, 0)  # the left side of IN
    negated: bool = False


def _items(seq):
    it = seq.iterator()
    while it.hasNext():
        yield it.next()


def _span(node) -> tuple[int, int]:
    origin = node.origin()
    return origin.startIndex().get(), origin.stopIndex().get() + 1


def find_subqueries(session: SparkSession, query: str) -> tuple[list[Subquery], list[str]]:
    """The subqueries in a query's expressions, inner ones first, and the names `message` goes by.

    There are no such names if an outer join may blank out the message's fields.
    """
    text, found, names, outer = masked(query), [], ["message"], []

    def subquery(node, plan, operands) -> None:
        visit(plan)
        inner = _span(plan)[0]
        begin = text.rindex("(", 0, inner)
        depth, end = 0, begin
        for end in range(begin, len(text)):
            depth += {"(": 1, ")": -1}.get(text[end], 0)
            if not depth:
                break
        kind, first, operand, negated = node.nodeName(), begin, (0, 0), False
        if kind == "Exists":
            first = re.search(r"\bexists\s*$", text[:begin], re.IGNORECASE).start()
        elif kind == "InSubquery":
            word = re.search(r"(\bnot\s+)?\bin\s*$", text[:begin], re.IGNORECASE)
            first, negated = min(_span(o)[0] for o in operands), bool(word[1])
            while text.count(")", first, word.start()) > text.count("(", first, word.start()):
                first = text.rindex("(", 0, first)
            operand = (first, word.start())
        found.append(Subquery(kind, first, end + 1, begin + 1, end, operand, negated))

    def visit(node, relation: bool = True) -> None:
        kind = node.nodeName()
        if kind == "InSubquery":
            for o in _items(node.values()):
                visit(o, False)
            return subquery(node, node.query().plan(), list(_items(node.values())))
        if kind in ("ScalarSubquery", "Exists"):
            return subquery(node, node.plan(), ())
        if kind == "SubqueryAlias" and node.child().nodeName() == "UnresolvedRelation" and node.child().name().lower() == "message":
            names.append(node.identifier().name())
        if kind == "Join" and "Outer" in node.joinType().toString():
            outer.append(node)
        if relation:
            for child in (*_items(node.expressions()), *_items(node.innerChildren())):
                visit(child, child.nodeName() == "SubqueryAlias")
        for child in _items(node.children()):
            visit(child, relation)

    visit(session._jsparkSession.sessionState().sqlParser().parsePlan(query))
    return found, [] if outer else list(dict.fromkeys(names))


@dataclass(frozen=True)
class Analysis:
    columns: tuple[str, ...] = ()
    simple: bool = False
    together: bool = False  # may run over all messages at once
    subqueries: tuple[Subquery, ...] = ()
    aliases: tuple[str, ...] = ()
    error: str | None = None


# Signs of trouble with the cluster or its files, not with a query.
_OUTSIDE = re.compile(
    r"ExecutorLost|FetchFailed|OutOfMemory|Interrupted|SparkContext was shut|SparkContext has been|cancelled|"
    r"No space left|IOException|FileNotFound|PATH_(ALREADY_EXISTS|NOT_FOUND)|FAILED_READ_FILE|BlockManager|Py4JNetwork")


def reason(e: Exception) -> str | None:
    """What went wrong in a query; None if the error does not come from a query."""
    java = getattr(e, "java_exception", None)
    text = f"{e}\n{getattr(e, '_stackTrace', None) or ''}\n{java.toString() if java is not None else ''}"
    while java is not None:
        text += "\n" + java.toString()
        java = java.getCause()
    if _OUTSIDE.search(text):
        return None
    raised = re.search(r"Spark\w*Exception: (\[[A-Z_0-9.]+\][^\n]*)", text)
    return raised[1] if raised and not isinstance(e, (AnalysisException, ParseException)) else str(e).strip()


@lru_cache(maxsize=1)
def _analysis_sessions(context: SparkContext) -> list[SparkSession]:
    """One session for each query that is analysed at the same time."""
    return [configure(SparkSession(context).newSession()) for _ in range(JOBS_AT_ONCE)]


# What a plain query consists of, and what one may add that runs over all messages at
# once: either one grouping, or operations on sets.
_ROW_BY_ROW = {"Project", "Filter", "SubqueryAlias", "View"}
_GROUPED = {"Aggregate", "Expand", "Sort", "GlobalLimit", "LocalLimit"}
_SET_OPERATIONS = {"Union", "Intersect", "Except"}
_COMBINED = _SET_OPERATIONS | {"Distinct", "Sort", "GlobalLimit", "LocalLimit"}


def _kinds(node) -> tuple[list[str], bool, bool]:
    """The operators of an analysed query over `message`, whether it groups by
    anything, and whether no expression holds a subquery."""
    kinds, keys, plain = [node.nodeName().split()[0]], False, node.subqueries().isEmpty()
    if kinds == ["Aggregate"]:
        keys = not node.groupingExpressions().isEmpty()
    for child in _items(node.children()) if kinds != ["View"] else ():
        more, grouped, no_subquery = _kinds(child)
        kinds, keys, plain = kinds + more, keys or grouped, plain and no_subquery
    return kinds, keys, plain


@lru_cache(maxsize=16384)
def analyse(session: SparkSession, query: str, ddl: str) -> Analysis:
    """What Spark makes of a query over `message`. `session` is one of its own, as it registers that view."""
    try:
        session.createDataFrame([], _schema(ddl)).createOrReplaceTempView("message")
        text = query.strip().rstrip(";")
        df = session.sql(text)
        kinds, keys, plain = _kinds(df._jdf.queryExecution().analyzed())
        simple = plain and set(kinds) <= _ROW_BY_ROW and kinds.count("View") == 1 and simple_parts(query) is not None
        grouped = plain and keys and set(kinds) <= _ROW_BY_ROW | _GROUPED and kinds.count("Aggregate") == kinds.count("View") == 1
        combined = plain and bool(_SET_OPERATIONS & set(kinds)) and set(kinds) <= _ROW_BY_ROW | _COMBINED
        subqueries, aliases = ([], []) if plain else find_subqueries(session, text)
        return Analysis(tuple(df.columns), simple, grouped or combined, tuple(subqueries), tuple(aliases))
    except Exception as e:
        why = reason(e)
        if why is None:
            raise
        return Analysis(error=why)


@dataclass
class Plan:
    """One query over one schema."""

    number: int
    query: str
    ddl: str
    whole: bool
    analysis: Analysis

    def result(self, columns: str) -> str:
        """SQL for a result row as JSON; the row's columns are c0, c1 and so on."""
        if not self.analysis.columns:
            return "'{}'"
        pairs = ", ".join(f"{literal(name)}, {columns}.c{i}" for i, name in enumerate(self.analysis.columns))
        return f"to_json(named_struct({pairs}), map('ignoreNullFields', 'false'))"

    def names(self) -> str:
        return ", ".join(f"c{i}" for i in range(len(self.analysis.columns)))


def _simple(spark: SparkSession, pairs: str, plans: list[Plan], errors: bool = False) -> DataFrame:
    """Plain filters and projections in one pass, without a shuffle.

    Each plan is a one-row subquery without a filter, which Spark turns into an
    expression; only the branch of the pair's own plan is computed. A branch
    that raises an error gives null, one that doesn't fire empty text; with
    `errors`, errors are raised.
    """
    branches, laterals = [], []
    for k, p in enumerate(plans):
        if p.whole:
            branches.append(f"WHEN {p.number} THEN to_json(t.value)")
            continue
        listed, cond, alias = simple_parts(p.query)
        fields = ", ".join(f"{sql} AS {quote(name)}" for name, sql in typed_fields(p.ddl, "t.value")) or "1 AS none"
        json = f"CASE WHEN x.fires THEN {p.result('x')} ELSE '' END"
        if not errors:  # this function gives null for any error in what it is given
            json = f"CAST(try_to_binary({json}, 'utf-8') AS STRING)"
        laterals.append(
            f", LATERAL (SELECT {json} AS json FROM (\n"
            f"SELECT ({cond or 'true'}\n) AS fires, {listed}\nFROM (SELECT {fields}) AS {alias}) AS x(fires, {p.names()})) AS r{k}")
        branches.append(f"WHEN {p.number} THEN r{k}.json")
    out = spark.sql(f"SELECT t.msg_seq, t.rule_id, t.plan, CASE t.plan {' '.join(branches)} END AS json FROM {pairs} t {' '.join(laterals)}")
    fires = F.col("json") != ""
    return out.select("msg_seq", "rule_id", fires.cast("bigint").alias("n_rows"), F.when(fires, F.col("json")).alias("result"),
                      F.lit("simple").alias("form"), "plan", F.col("json").isNull().alias("failed"), F.lit(None).cast("string").alias("reason"))


def over_all_messages(query: str) -> tuple[str, int | None]:
    """A query with one grouping or with set operations that returns and groups by
    `rulecast_pair` too, and its limit.

    The key goes last in each select list, so that column numbers still hold.
    """
    limit = re.search(r"\blimit\s+(\d+)\s*$", masked(query), re.IGNORECASE)
    query = query[:limit.start()] if limit else query
    text = masked(query)
    if by := re.search(r"\bgroup\s+by\b(?!\s+all\b)", text, re.IGNORECASE):
        rest = re.search(r"\b(having|order\s+by|sort\s+by)\b", text[by.end():], re.IGNORECASE)
        end = by.end() + rest.start() if rest else len(query)
        keys, hidden = query[by.end():end], text[by.end():end]
        if every := re.search(r"\s+with\s+(rollup|cube)\s*$", hidden, re.IGNORECASE):
            keys = f"{every[1]}({keys[:every.start()]})"
        elif sets := re.search(r"(?<=[^\s,])\s+grouping\s+sets\b", hidden, re.IGNORECASE):
            keys = keys[sets.start():]
        query = f"{query[:by.end()]} rulecast_pair, {keys} {query[end:]}"
    for source in reversed(list(re.finditer(r"\bfrom\s+message\b", masked(query), re.IGNORECASE))):
        query = f"{query[:source.start()]}, rulecast_pair {query[source.start():]}"
    return query, int(limit[1]) if limit else None


def with_subqueries(query: str, found: tuple[Subquery, ...], message: str, membership: str) -> tuple[str, str]:
    """The query with every subquery replaced by a column, and the `LATERAL`s that give the columns."""
    given = []

    def replaced(begin: int, end: int) -> str:
        text, at = "", begin
        inside = [(k, s) for k, s in enumerate(found) if begin <= s.begin and s.end <= end]
        outermost = [(k, s) for k, s in inside if not any(o.begin <= s.begin and s.end <= o.end and o is not s for _, o in inside)]
        for k, s in sorted(outermost, key=lambda found: found[1].begin):
            value = f"rulecast_s{k}.v"
            if s.kind == "InSubquery":
                value = membership.format(set=value, value=replaced(*s.operand))
                value = f"(NOT {value})" if s.negated else f"({value})"
            text += query[at:s.begin] + value
            at = s.end
        return text + query[at:end]

    value = {"ScalarSubquery": "count(*) > 1 AS many, first(x.v) AS v", "Exists": "count(*) > 0 AS v",
             "InSubquery": "collect_list(struct(x.v)) AS v"}
    for k, s in enumerate(found):
        rows = f"(\n{replaced(s.inner_begin, s.inner_end)}\n) AS x{'' if s.kind == 'Exists' else '(v)'}"
        given.append(f", LATERAL (WITH message AS ({message}) SELECT {value[s.kind]} FROM {rows}) AS rulecast_s{k}")
    return replaced(0, len(query)), " ".join(given)


# `value IN (set)` for a set held in an array; the second form also works in aggregates.
_MEMBERSHIP = ("exists({set}, e -> e.v = ({value}))", "size({set}) > 0 AND array_contains({set}.v, {value})")


def _general(spark: SparkSession, pairs: str, p: Plan, with_counts: bool) -> DataFrame:
    """Any other query, as a subquery that sees one message.

    Tries the forms Spark can plan, one after the other; raises the first one's
    error when it can plan none.
    """
    query = p.query.strip().rstrip(";")
    view = f"{pairs}_{'n' if p.number < 0 else ''}{abs(p.number)}"
    fields = typed_fields(p.ddl, "value")
    columns = ", ".join(["struct(msg_seq, rule_id) AS rule_key", *(f"{sql} AS f{i}" for i, (_, sql) in enumerate(fields))])
    spark.sql(f"SELECT {columns} FROM {pairs} WHERE plan = {p.number}").createOrReplaceTempView(view)
    own = ", ".join(f"rulecast_t.f{i} AS {quote(name)}" for i, (name, _) in enumerate(fields)) or "1 AS none"
    listed = ", ".join(f"x.f{i} AS {quote(name)}" for i, (name, _) in enumerate(fields)) or "1 AS none"
    scalars = [f"rulecast_s{k}.many" for k, s in enumerate(p.analysis.subqueries) if s.kind == "ScalarSubquery"]
    failed = " OR ".join(scalars) or "false"
    every = with_counts or scalars

    def lateral(message: str, membership: str) -> DataFrame:
        text, before = with_subqueries(query, p.analysis.subqueries, f"SELECT {own}", membership)
        if before:  # subqueries may name the message that the query around them reads
            before = " ".join(f", LATERAL (SELECT {own}) AS {quote(name)}" for name in p.analysis.aliases) + before
        rows = f"WITH message AS ({message})\nSELECT * FROM (\n{text}\n)"
        total = f", LATERAL (SELECT count(*) AS n FROM (\n{rows}\n)) AS rulecast_n" if with_counts else ""
        return spark.sql(
            f"SELECT rulecast_t.rule_key, {'rulecast_n.n' if with_counts else 'CAST(rulecast_r.found AS BIGINT)'} AS n_rows, "
            f"CASE WHEN rulecast_r.found THEN {p.result('rulecast_r')} END AS result, {failed} AS failed "
            f"FROM {view} rulecast_t {before} {total} {'LEFT' if every else 'INNER'} JOIN LATERAL "
            f"(SELECT true AS found, * FROM (\n{rows}\n) LIMIT 1) AS rulecast_r(found, {p.names()}) ON true")

    def together() -> DataFrame:
        text, limit = over_all_messages(query)
        rows = spark.sql(f"WITH message AS (SELECT {listed}, x.rule_key AS rulecast_pair FROM {view} x)\n{text}")
        rows = rows.toDF(*(f"c{i}" for i in range(len(p.analysis.columns))), "rule_key")
        row = J.row_to_json(F.struct(*(F.col(f"c{i}").alias(name) for i, name in enumerate(p.analysis.columns))))
        rows = rows.select("rule_key", row.alias("row"), F.monotonically_increasing_id().alias("nth"))  # keeps the query's order
        n = F.count("*") if limit is None else F.least(F.count("*"), F.lit(limit))
        found = rows.groupBy("rule_key").agg(n.alias("n_rows"), F.min_by("row", "nth").alias("result"), F.lit(False).alias("failed"))
        if with_counts:
            found = spark.table(view).select("rule_key").join(found, "rule_key", "left").fillna({"n_rows": 0, "failed": False})
        return found

    copy = f"SELECT {listed} FROM {view} x WHERE x.rule_key = rulecast_t.rule_key"
    forms = [lambda m=m, member=member: lateral(m, member) for m in (f"SELECT {own}", copy) for member in _MEMBERSHIP]
    if p.analysis.together:
        forms = [together, *forms]
    first = None
    for form in forms:
        try:
            out = form()
            out._jdf.queryExecution().optimizedPlan()  # some forms fail only here
            break
        except Exception as e:
            first = first or e
    else:
        raise first
    many = F.when(F.col("failed"), "a subquery used as an expression returned more than one row")
    return out.select("rule_key.msg_seq", "rule_key.rule_id", "n_rows", "result", F.lit("general").alias("form"),
                      F.lit(p.number).alias("plan"), F.coalesce("failed", F.lit(False)).alias("failed"), many.alias("reason"))


# --------------------------------------------------------------------------
# evaluation

@dataclass
class Evaluation:
    results: DataFrame     # msg_seq, rule_id, n_rows, result, form
    failures: DataFrame    # msg_seq, rule_id, reason
    pairs: DataFrame       # msg_seq, rule_id of everything evaluated
    plans: int


def evaluate(spark: SparkSession, matches: DataFrame, work: str, with_counts: bool = False) -> Evaluation:
    """Evaluate every matched pair's rule on its message alone.

    `matches` needs msg_seq, rule_id, payload, query and payload_schema. The
    pairs are written once in a new folder under `work`, by plan; what becomes of
    them is written there too and returned as read back. Only the distinct queries and
    schemas come to the driver.
    """
    configure(spark)
    work = f"{work}/{uuid.uuid4().hex}"  # a repeated batch must not find the rows of the first try
    # A test that always holds, but which Spark can't move: each payload is looked through once.
    found = F.when(F.col("payload_schema").isNull() & (F.spark_partition_id() >= 0), payload_fields(F.col("payload")))
    matches, fields = matches.withColumn("rulecast_fields", found), F.col("rulecast_fields")
    whole = F.col("payload_schema").isNull() & F.col("query").rlike(_SELECT_ALL) & ~F.exists(fields, lambda f: f["type"].contains("ARRAY<"))
    ddl = F.when(whole, "").otherwise(F.coalesce("payload_schema", fields_ddl(fields_read_by(fields, F.col("query")))))
    pairs = matches.select("msg_seq", "rule_id", "payload", "query", ddl.alias("ddl"), F.coalesce(whole, F.lit(False)).alias("whole"))
    pairs = pairs.withColumn("plan", F.xxhash64("query", "ddl", "whole"))
    # Rules take far more time than reading, so tasks must be able to share a file.
    pairs.hint("rebalance", "plan").write.partitionBy("plan").option("parquet.block.size", PAIRS_BYTES).parquet(f"{work}/matched_pairs")
    schema = "msg_seq BIGINT, rule_id BIGINT, payload STRING, query STRING, ddl STRING, whole BOOLEAN, plan BIGINT"
    stored = spark.read.schema(schema).parquet(f"{work}/matched_pairs")

    def analysed(session: SparkSession, rows: list[Row]) -> list[Analysis]:
        return [Analysis(error="no query") if row["query"] is None else Analysis(simple=True) if row["whole"]
                else analyse(session, row["query"], row["ddl"] or "") for row in rows]

    sessions = _analysis_sessions(spark.sparkContext)
    shares = [[] for _ in sessions]
    for row in stored.select("plan", "query", "ddl", "whole").distinct().collect():
        shares[row["plan"] % len(sessions)].append(row)  # a query comes to the same session, which knows it, in every batch
    with ThreadPoolExecutor(len(sessions)) as pool:
        analyses = list(pool.map(analysed, sessions, shares))
    plans, reasons = [], {}
    for row, found in zip(chain(*shares), chain(*analyses)):
        if found.error:
            reasons[row["plan"]] = found.error
        else:
            plans.append(Plan(row["plan"], row["query"], row["ddl"] or "", row["whole"], found))

    view = f"rule_pairs_{uuid.uuid4().hex[:8]}"
    parts = count(1)

    def write(rows: DataFrame) -> None:
        rows.write.parquet(f"{work}/outcomes/part={next(parts)}")

    def fail(rows: DataFrame, why: str | None = None) -> None:
        """Without `why`, the reason is that of the pair's plan."""
        known = {"n_rows": "0L", "form": "''", "failed": "true", "reason": literal(why) if why else "CAST(NULL AS STRING)"}
        write(rows.select("msg_seq", "rule_id", F.expr("CAST(NULL AS STRING) AS result"), "plan",
                          *(F.expr(f"{value} AS {name}") for name, value in known.items())))

    def pairs_of(some: list[Plan], rows: DataFrame) -> str:
        name = f"{view}_{next(parts)}"
        rows.where(F.col("plan").isin([p.number for p in some])).select(
            "msg_seq", "rule_id", "plan", F.try_parse_json("payload").alias("value")).createOrReplaceTempView(name)
        return name

    def build(some: list[Plan], rows: DataFrame) -> DataFrame | None:
        name = pairs_of(some, rows)
        if all(p.analysis.simple for p in some):
            try:
                return _simple(spark, name, some)
            except (AnalysisException, ParseException):
                if len(some) > 1:
                    return reduce(DataFrame.unionByName, filter(None, [build([p], rows) for p in some]))
        built = []
        for p in some:
            try:
                built.append(_general(spark, name, p, with_counts))
            except Exception as e:  # Spark has no plan for this query, whatever the message
                fail(rows.where(F.col("plan") == p.number), reason(e) or str(e).strip())
        return reduce(DataFrame.unionByName, built) if built else None

    def run(some: list[Plan], rows: DataFrame) -> None:
        """Write the outcomes of some plans; on errors halve the plans, then the messages."""
        out = build(some, rows)
        if out is None:
            return
        try:
            write(out)
            return
        except Exception as e:
            why = reason(e)
            if why is None:
                raise
        if len(some) > 1:
            run(some[:len(some) // 2], rows)
            run(some[len(some) // 2:], rows)
            return
        mine = rows.where(F.col("plan") == some[0].number)
        low, high = mine.agg(F.min("msg_seq"), F.max("msg_seq")).first()
        if low == high or "[INTERNAL_ERROR" in why:  # the latter comes with any message
            fail(mine, why)
            return
        run(some, mine.where(F.col("msg_seq") <= (low + high) // 2))
        run(some, mine.where(F.col("msg_seq") > (low + high) // 2))

    def explain(plan: Plan, msg_seq: int, rule_id: int) -> None:
        """Run one failing pair by itself to see why."""
        rows = stored.where((F.col("msg_seq") == msg_seq) & (F.col("rule_id") == rule_id))
        try:
            _simple(spark, pairs_of([plan], rows), [plan], errors=True).collect()
        except Exception as e:
            reasons[plan.number] = reason(e)

    simple = [p for p in plans if p.analysis.simple]
    general = [p for p in plans if not p.analysis.simple]
    groups = [chosen[k:k + size] for chosen, size in ((simple, SIMPLE_AT_ONCE), (general, GENERAL_AT_ONCE))
              for k in range(0, len(chosen), size)]
    if reasons:
        fail(stored.where(F.col("plan").isin(list(reasons))))
    outcomes = spark.read.schema(OUTCOME_SCHEMA)
    with ThreadPoolExecutor(JOBS_AT_ONCE) as pool:  # most of a small batch's time is planning
        list(pool.map(lambda some: run(some, stored), groups))
        write(spark.createDataFrame([], OUTCOME_SCHEMA))
        outcomes = outcomes.parquet(f"{work}/outcomes")
        unclear = outcomes.where("failed AND reason IS NULL AND form = 'simple'").groupBy("plan").agg(F.min(F.struct("msg_seq", "rule_id")).alias("at"))
        by_number = {p.number: p for p in plans}
        list(pool.map(lambda r: explain(by_number[r["plan"]], *r["at"]), unclear.collect()))
    known = spark.createDataFrame(list(reasons.items()), "plan BIGINT, why STRING")
    failures = outcomes.where("failed").join(known, "plan", "left").select(
        "msg_seq", "rule_id", F.coalesce("reason", "why", F.lit("an error at run time")).alias("reason"))
    return Evaluation(outcomes.where("NOT failed").select("msg_seq", "rule_id", "n_rows", "result", "form"), failures, stored.select("msg_seq", "rule_id"), len(plans) + len(reasons))


# --------------------------------------------------------------------------
# payload schemas

def typed_json(matches: DataFrame, rules: DataFrame | None = None) -> DataFrame:
    """Payloads typed by each rule's declared schema and serialized back to
    JSON: exactly the declared fields in declared order, null when absent or
    of the wrong JSON type. Each distinct schema is one branch of one pass over
    the matches; `rules`, if given, tell which schemas there are without computing
    the matches for it."""
    branches = []
    for row in (matches if rules is None else rules).where("payload_schema IS NOT NULL").select("payload_schema").distinct().collect():
        ddl = row["payload_schema"]
        try:
            fields = typed_fields(ddl, "value")
        except (AnalysisException, ParseException):
            continue
        parts = ", ".join(f"{literal(name)}, {sql}" for name, sql in fields)
        branches.append(f"WHEN {literal(ddl)} THEN to_json(named_struct({parts}), map('ignoreNullFields', 'false'))")
    json = F.expr(f"CASE payload_schema {' '.join(branches)} END" if branches else "CAST(NULL AS STRING)")
    parsed = matches.select("msg_seq", "rule_id", "payload_schema", F.try_parse_json("payload").alias("value"))
    return parsed.select("msg_seq", "rule_id", json.alias("json")).where("json IS NOT NULL")


def infer_rule_schemas(matches: DataFrame) -> DataFrame:
    """Fields and types of the payloads each schema-less rule matches.

    Each top-level field's values are classified by JSON kind, combined per
    rule and field with an aggregate that runs map-side: whole numbers give
    bigint, any fraction double, all booleans boolean, all objects struct,
    all arrays array, only nulls null, anything else string.
    """
    entries = matches.select(
        "rule_id", "msg_seq",
        F.explode(F.map_entries(F.try_variant_get(F.try_parse_json(F.col("payload")), "$",
                                                  "map<string,variant>"))).alias("e"),
    )
    t = F.schema_of_variant(F.col("e.value"))
    kind = (
        F.when(t == "BIGINT", "whole")
        .when((t == "DOUBLE") | (t == "FLOAT") | t.startswith("DECIMAL"), "fraction")
        .when(t == "BOOLEAN", "boolean")
        .when(t.startswith("OBJECT"), "struct")
        .when(t.startswith("ARRAY"), "array")
        .when(t == "VOID", "null")
        .otherwise("string")
    )
    per = entries.select("rule_id", "msg_seq", F.col("e.key").alias("field"), kind.alias("_k"))
    agg = per.groupBy("rule_id", "field").agg(
        F.count(F.lit(1)).alias("present"),
        F.collect_set(F.when(F.col("_k") != "null", F.col("_k"))).alias("_kinds"),
    )
    kinds = F.col("_kinds")

    def only(k):
        return (F.size(kinds) == 1) & F.array_contains(kinds, k)

    numeric = F.forall(kinds, lambda k: k.isin("whole", "fraction"))
    typ = (
        F.when(F.size(kinds) == 0, "null")
        .when(only("whole"), "bigint")
        .when(numeric, "double")
        .when(only("boolean"), "boolean")
        .when(only("struct"), "struct")
        .when(only("array"), "array")
        .otherwise("string")
    )
    return agg.select("rule_id", "field", typ.alias("type"), F.col("present").cast("bigint"))


def merged_payload_schema(payloads: DataFrame, col: str = "payload") -> str:
    """DDL of one schema covering every payload: the union of their fields,
    conflicting kinds widened to STRING, fractions and whole numbers mixed to
    DOUBLE. Merged by an aggregate over all rows; only the one resulting
    schema reaches the driver."""
    row = payloads.agg(F.schema_of_variant_agg(F.try_parse_json(F.col(col))).alias("s")).first()
    text = row["s"] if row is not None else None
    if not text or not text.startswith("OBJECT<"):
        return ""
    ddl = text.replace("OBJECT<", "STRUCT<", 1)
    ddl = re.sub(r"DECIMAL\(\d+,\d+\)", "DOUBLE", ddl)
    ddl = re.sub(r"\bFLOAT\b", "DOUBLE", ddl)
    ddl = re.sub(r"\b(VOID|VARIANT)\b", "STRING", ddl)
    return ddl.replace("OBJECT<", "STRUCT<")


def type_conflicts(payloads: DataFrame, col: str = "payload") -> DataFrame:
    """Fields that hold values of several JSON types: each type, how many
    payloads have it, and the type that the merged schema gives the field.

    Whole numbers and fractions, or objects with different fields, merge without
    loss, and null has no type.
    """
    merged = [(f.name, f.dataType.simpleString()) for f in _schema(merged_payload_schema(payloads, col)).fields]
    values = F.map_entries(F.try_variant_get(F.try_parse_json(F.col(col)), "$", "map<string,variant>"))
    fields = payloads.select(F.explode(values).alias("f")).select(F.col("f.key").alias("field"), F.schema_of_variant("f.value").alias("found"))
    fields = fields.where("found != 'VOID'").select("field", _normalize_type(F.col("found")).alias("type"))
    kind = (F.when(F.col("type").startswith("STRUCT"), "object").when(F.col("type").startswith("ARRAY"), "array")
            .when(F.col("type").isin("BIGINT", "DOUBLE"), "number").otherwise(F.lower("type")))
    counts = fields.groupBy("field", kind.alias("type")).agg(F.count("*").alias("payloads"))
    several = counts.groupBy("field").agg(F.count("*").alias("types")).where("types > 1").select("field")
    known = payloads.sparkSession.createDataFrame(merged, "field STRING, merged_type STRING")
    return counts.join(several, "field").join(known, "field", "left").select("field", "type", "payloads", "merged_type")


def typed_payloads(payloads: DataFrame, col: str = "payload") -> DataFrame:
    """Payloads as a typed struct column `data` under the merged schema."""
    ddl = merged_payload_schema(payloads, col)
    if not ddl:
        return payloads.withColumn("data", F.lit(None).cast("struct<>"))
    return payloads.withColumn("data", F.from_json(F.col(col), ddl))
