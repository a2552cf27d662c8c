"""Answers to all spending questions, with the look-ups behind each.

Questions that the keyword rules route are answered by them. The others are a
dialogue with a language model: in each turn it either asks for spending tools or
gives its answer. Its turns are read from a table; the calls of all dialogues run
as one table of requests.
"""

from __future__ import annotations

import json

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wonledger import vocab
from wonledger.functions.lineage import ensure_checkpoint_dir
from wonledger.functions.textcols import strip_space
from wonledger.functions.udfs import ship_package_with_udfs
from wonledger.operators.questions import ANSWER_QUESTIONS_SQL, QUESTION_INTENTS_SQL, answer_intents, question_intents
from wonledger.operators.requests import ANSWER_REQUESTS_SQL, evaluate_requests

MAX_STEPS = 3
ARGUMENTS = ("period", "category", "merchant")
CALLS = "array<struct<tool:string,period:string,category:string,merchant:string,error:string,total:bigint,count:bigint>>"


def call_arguments(raw: str | None) -> dict | None:
    """The arguments of a tool call, or None if the text is not a JSON object."""
    try:
        found = json.loads(raw or "")
        if not isinstance(found, dict):
            return None
        given = {k: v if v is None or isinstance(v, str) else json.dumps(v, ensure_ascii=False)
                 for k, v in found.items() if k in ARGUMENTS}
        "".join(v for v in given.values() if v).encode()  # lone surrogates cannot be stored
    except (ValueError, RecursionError):
        return None
    return given


def _read_arguments(texts: Column) -> Column:
    ship_package_with_udfs()

    @F.pandas_udf("struct<ok:boolean,period:string,category:string,merchant:string>")
    def read(texts: pd.Series) -> pd.DataFrame:
        found = [call_arguments(t) for t in texts]
        return pd.DataFrame({"ok": [f is not None for f in found]} | {
            k: pd.Series([None if f is None else f.get(k) for f in found], dtype=object) for k in ARGUMENTS})

    return read(texts)


def prose(content: Column) -> Column:
    """A model's text without its closed ``<think>`` spans and outer white space."""
    return strip_space(F.regexp_replace(F.coalesce(content, F.lit("")), "(?s)<think>.*?</think>", ""))


def read_turns(turns: DataFrame) -> DataFrame:
    """One row per tool call (``k`` is its place in the turn), or one with a null
    ``k`` for a turn without calls. ``bad`` marks calls that cannot run."""
    once = turns.filter(F.col("step").between(1, MAX_STEPS)).dropDuplicates(["question_id", "step"])
    calls = once.select("question_id", "step", "content", F.posexplode_outer("tool_calls").alias("k", "c"))
    known = F.coalesce(F.col("c.name").isin(*vocab.TOOLS), F.lit(False))
    return calls.withColumn("a", _read_arguments(F.col("c.arguments"))).select(
        "question_id", "step", "content", "k", F.col("c.name").alias("tool"), *[F.col(f"a.{k}").alias(k) for k in ARGUMENTS],
        (F.col("k").isNotNull() & ~(known & F.col("a.ok"))).alias("bad"))


def dialogue_ends(asked: DataFrame, calls: DataFrame) -> DataFrame:
    """How the dialogue of each ``asked`` question ends: answer or error, and the
    number of turns read."""
    def at(step: int, value: Column) -> Column:
        return F.max(F.when(F.col("step") == step, value))

    steps = range(1, MAX_STEPS + 1)
    turns = calls.groupBy("question_id").agg(*[
        at(s, F.struct(F.col("k").isNotNull().alias("asks"), "content")).alias(f"t{s}") for s in steps
    ], *[at(s, F.col("bad")).alias(f"bad{s}") for s in steps])

    def end(error: str | None, read: int, answer: Column | None = None) -> Column:
        return F.struct(F.lit(error).cast("string").alias("error"), F.lit(read).alias("steps"),
                        (F.lit(None).cast("string") if answer is None else answer).alias("answer"))

    last = end("too_complex", MAX_STEPS)
    for s in reversed(steps):
        turn = F.col(f"t{s}")
        last = (F.when(turn.isNull(), end("model_unavailable", s - 1))
                .when(~turn["asks"], end(None, s, prose(turn["content"])))
                .when(F.col(f"bad{s}"), end("bad_call", s)).otherwise(last))
    return asked.join(turns.hint("merge"), "question_id", "left").select("question_id", last.alias("end")).select("question_id", "end.*")


def question_responses(questions: DataFrame, turns: DataFrame, ledger: DataFrame) -> DataFrame:
    """Answer or error of every question, the number of model turns read and all
    spending look-ups in the order asked, with their results."""
    ensure_checkpoint_dir(questions.sparkSession)
    intents = question_intents(questions, ledger).checkpoint()
    by_rule = F.col("intent") != F.lit("unrouted")
    open_ones = intents.filter(~by_rule).select("question_id")
    calls = read_turns(turns.join(open_ones.hint("merge"), "question_id", "left_semi")).checkpoint()
    ends = dialogue_ends(open_ones, calls).checkpoint()

    looked_up = calls.filter(F.col("k").isNotNull()).join(ends.filter(F.col("error").isNull()).select("question_id", "steps").hint("merge"), "question_id")
    asked = intents.filter(by_rule).select(
        "question_id", F.lit(0).alias("step"), F.posexplode("periods").alias("k", "period"), F.lit("query_spending").alias("tool"),
        "category", F.lit(None).cast("string").alias("merchant"),
    ).unionByName(looked_up.filter("step < steps").select("question_id", "step", "k", "period", "tool", "category", "merchant"))
    requests = asked.join(intents.select("question_id", "account_id", "asked_at").hint("merge"), "question_id").withColumn(
        "request_id", F.concat_ws("-", "question_id", "step", "k")).checkpoint()
    results, _ = evaluate_requests(ledger, requests)
    listed = requests.join(results.select("request_id", "error", "total", "count").hint("merge"), "request_id").groupBy("question_id").agg(
        F.sort_array(F.collect_list(F.struct("step", "k", F.struct(
            "tool", "period", "category", "merchant", "error", "total", "count").alias("call")))).alias("calls"))

    ruled = answer_intents(intents, ledger).filter(by_rule).select(
        "question_id", F.lit(None).cast("string").alias("error"), "steps", "answer", "used_llm")
    return intents.select("question_id", "account_id").join(
        ruled.unionByName(ends.withColumn("used_llm", F.lit(True))).hint("merge"), "question_id",
    ).join(listed.hint("merge"), "question_id", "left").select(
        "question_id", "account_id", "answer", "error", "steps", "used_llm",
        F.coalesce(F.transform("calls", lambda c: c["call"]), F.array()).cast(CALLS).alias("calls"))


QUESTION_RESPONSES_SQL = f"""
WITH i AS MATERIALIZED ({QUESTION_INTENTS_SQL}),
t AS (SELECT DISTINCT question_id, step, content, coalesce(tool_calls, []) AS c FROM question_turns
      WHERE question_id IN (SELECT question_id FROM i WHERE intent = 'unrouted')),
bad AS (
  SELECT DISTINCT question_id, step FROM (SELECT question_id, step, unnest(c) AS x FROM t)
  WHERE x.name IS NULL OR x.name NOT IN ('query_spending', 'list_transactions')
     OR CASE WHEN json_valid(x.arguments) THEN json_type(x.arguments) <> 'OBJECT' ELSE true END
),
stop AS (  -- the first turn that ends a dialogue
  SELECT i.question_id, min(n) AS n FROM i, range(1, 5) AS r(n)
  LEFT JOIN t ON t.question_id = i.question_id AND t.step = n
  LEFT JOIN bad ON bad.question_id = i.question_id AND bad.step = n
  WHERE i.intent = 'unrouted' AND (t.step IS NULL OR len(t.c) = 0 OR bad.step IS NOT NULL OR n = 3) GROUP BY 1
),
e AS (
  SELECT s.question_id, s.n, t.content,
    CASE WHEN t.step IS NULL THEN 'model_unavailable' WHEN len(t.c) = 0 THEN NULL
         WHEN bad.step IS NOT NULL THEN 'bad_call' ELSE 'too_complex' END AS error
  FROM stop s LEFT JOIN t ON t.question_id = s.question_id AND t.step = s.n
  LEFT JOIN bad ON bad.question_id = s.question_id AND bad.step = s.n
),
asked AS (
  SELECT question_id, 0 AS step, k, 'query_spending' AS tool, p AS period, category, NULL AS merchant
  FROM i, UNNEST(i.periods) WITH ORDINALITY AS u(p, k) WHERE intent <> 'unrouted'
  UNION ALL
  SELECT question_id, step, k, x.name, x.arguments ->> '$.period', x.arguments ->> '$.category', x.arguments ->> '$.merchant'
  FROM t JOIN e USING (question_id), UNNEST(t.c) WITH ORDINALITY AS u(x, k) WHERE error IS NULL AND step < n
),
spend_requests AS MATERIALIZED (
  SELECT row_number() OVER (ORDER BY question_id, step, k) AS request_id, a.*, q.account_id, q.asked_at
  FROM asked a JOIN questions q USING (question_id)
),
calls AS (
  SELECT s.question_id, list({{'tool': s.tool, 'period': s.period, 'category': s.category, 'merchant': s.merchant,
                              'error': r.error, 'total': r.total, 'count': r.count}} ORDER BY request_id) AS calls
  FROM spend_requests s JOIN ({ANSWER_REQUESTS_SQL}) r USING (request_id) GROUP BY 1
)
SELECT i.question_id, i.account_id,
  CASE WHEN i.intent <> 'unrouted' THEN a.answer WHEN e.error IS NULL THEN regexp_replace(
    regexp_replace(coalesce(e.content, ''), '(?s)<think>.*?</think>', '', 'g'), '^[\\s\\p{{Z}}]+|[\\s\\p{{Z}}]+$', '', 'g') END AS answer,
  e.error, CAST(CASE WHEN i.intent <> 'unrouted' THEN 0 WHEN e.error = 'model_unavailable' THEN e.n - 1 ELSE e.n END AS INTEGER) AS steps,
  i.intent = 'unrouted' AS used_llm, coalesce(c.calls, []) AS calls
FROM i JOIN ({ANSWER_QUESTIONS_SQL}) a USING (question_id) LEFT JOIN e USING (question_id) LEFT JOIN calls c USING (question_id)
"""
