"""Spending questions in Korean answered by keyword rules.

A question is labelled with the periods it names (in the fixed order this
week, last week, this month, last month), the one category it names, and an
intent; the first matching rule wins:

1. it mentions a brand of the asking account, or two or more categories –
   ``unrouted`` (left to a language model);
2. two periods, no category, a comparison word – ``compare``;
3. one period, no comparison word, "most", no category – ``top_category``;
4. one period, no comparison word, "얼마", one category – ``category_total``;
5. the same without a category – ``total``;
6. anything else – ``unrouted``.

Routed questions become tool requests evaluated by
``wonledger.operators.requests`` with ``asked_at`` as now, and the figures
are written into fixed sentence templates.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wonledger import vocab
from wonledger.functions.lineage import ensure_checkpoint_dir
from wonledger.functions.money import won_digits
from wonledger.operators.reports import BRAND_DICTIONARY_SQL, brand_dictionary
from wonledger.operators.requests import range_totals, with_bounds
from wonledger.operators.spend import spend_rows
from wonledger.operators.textjoin import contains_join

# Period keywords, in the fixed order periods are reported.
PERIOD_PATTERNS = (
    ("this_week", r"(?U)이번\s*주"),
    ("last_week", r"(?U)(지난|저번)\s*주"),
    ("this_month", r"(?U)이번\s*달"),
    ("last_month", r"(?U)(지난|저번)\s*달"),
)
COMPARE_WORDS = r"(늘었|줄었|비교|보다)"
MOST_WORDS = r"(?U)(제일|가장)\s*많이"
HOW_MUCH = "얼마"


def with_brand(questions: DataFrame, ledger: DataFrame) -> DataFrame:
    """``questions`` with ``brand``, the longest brand word of the asking account
    (see ``brand_dictionary``) that occurs in the question, or null."""
    texts = questions.select("account_id", "question").distinct()
    hits = contains_join(texts, "question", brand_dictionary(ledger), "brand", keys=["account_id"])
    longest = hits.groupBy("account_id", "question").agg(
        F.max_by("brand", F.struct(F.char_length("brand"), F.col("brand"))).alias("brand"))
    return questions.join(longest.hint("merge"), ["account_id", "question"], "left")


def flag_brand_mentions(questions: DataFrame, ledger: DataFrame) -> DataFrame:
    """``mentions_brand`` per question: a brand word of the asking account
    (see ``brand_dictionary``) occurs in the question."""
    return with_brand(questions, ledger).select(
        "question_id", "account_id", F.col("brand").isNotNull().alias("mentions_brand"))


def question_intents(questions: DataFrame, ledger: DataFrame) -> DataFrame:
    return label_questions(with_brand(questions, ledger)).drop("question", "brand")


def label_questions(questions: DataFrame) -> DataFrame:
    """Periods, category and intent of questions that carry their ``brand``."""
    q = F.col("question")
    periods = F.filter(F.array(*[F.when(q.rlike(p), F.lit(name)) for name, p in PERIOD_PATTERNS]),
                       lambda x: x.isNotNull())
    cats = F.filter(F.array(*[F.when(q.contains(c), F.lit(c)) for c in vocab.CATEGORIES]),
                    lambda x: x.isNotNull())
    base = questions.select(
        "question_id", "account_id", "question", "brand", "asked_at", periods.alias("periods"), cats.alias("_cats"),
        q.rlike(COMPARE_WORDS).alias("_cmp"), q.rlike(MOST_WORDS).alias("_most"),
        q.contains(HOW_MUCH).alias("_how"),
    )
    n_p = F.size("periods")
    n_c = F.size("_cats")
    intent = (
        F.when(F.col("brand").isNotNull() | (n_c >= 2), F.lit("unrouted"))
        .when((n_p == 2) & (n_c == 0) & F.col("_cmp"), F.lit("compare"))
        .when((n_p == 1) & ~F.col("_cmp") & F.col("_most") & (n_c == 0), F.lit("top_category"))
        .when((n_p == 1) & ~F.col("_cmp") & F.col("_how") & (n_c == 1), F.lit("category_total"))
        .when((n_p == 1) & ~F.col("_cmp") & F.col("_how") & (n_c == 0), F.lit("total"))
        .otherwise(F.lit("unrouted"))
    )
    return base.select(
        "question_id", "account_id", "question", "brand", "asked_at", "periods",
        F.when(n_c == 1, F.col("_cats")[0]).alias("category"),
        intent.alias("intent"),
    )


def _label(period: Column) -> Column:
    m = F.create_map(*[x for k, v in vocab.PERIOD_LABELS.items() for x in (F.lit(k), F.lit(v))])
    return F.element_at(m, period)


def answer_questions(questions: DataFrame, ledger: DataFrame) -> DataFrame:
    """Templated answer per question; unrouted questions get a null answer.

    The labelled questions are checkpointed (a checkpoint directory is
    needed) since both the requests and the final answers read them.
    """
    ensure_checkpoint_dir(questions.sparkSession)
    return answer_intents(question_intents(questions, ledger).checkpoint(), ledger)


def answer_intents(intents: DataFrame, ledger: DataFrame) -> DataFrame:
    """``answer_questions`` for labelled questions (see ``question_intents``)."""
    routed = intents.filter(F.col("intent") != F.lit("unrouted"))
    reqs = routed.select(
        "question_id", "account_id", "asked_at", "intent",
        F.posexplode("periods").alias("k", "period"),
        F.when(F.col("intent") == F.lit("category_total"), F.col("category")).alias("category"),
        F.lit(None).cast("string").alias("merchant"),
    ).withColumn("request_id", F.col("question_id") * 4 + F.col("k"))
    asked = with_bounds(reqs)
    # Questions look back a few weeks: earlier payments are not even read.
    since, whole = asked.agg(F.min(F.unix_micros("lo")), F.bool_or(F.col("lo").isNull())).first()
    spend = spend_rows(ledger)
    if since is not None and not whole:
        spend = spend.filter(F.col("created_at") >= F.timestamp_micros(F.lit(since)))
    per_cat = range_totals(spend, asked).filter(F.col("count") > 0)
    totals = per_cat.groupBy("request_id").agg(
        F.sum("total").alias("t"), F.sum("count").alias("n"),
        F.min_by(F.struct("category", "total", "count"),
                 F.struct((-F.col("total")).alias("k"), F.col("category"))).alias("top"),
    )
    figures = reqs.join(totals.hint("merge"), "request_id", "left").select(
        "question_id", "k", "period",
        F.coalesce("t", F.lit(0).cast("long")).alias("t"),
        F.coalesce("n", F.lit(0).cast("long")).alias("n"), "top",
    ).groupBy("question_id").agg(F.sort_array(F.collect_list(F.struct("k", "period", "t", "n", "top"))).alias("f"))

    f1 = F.col("f")[0]
    f2 = F.col("f")[1]
    l1, l2 = _label(f1["period"]), _label(f2["period"])
    diff = f1["t"] - f2["t"]
    verb = F.when(diff > 0, F.lit("늘었어요")).when(diff < 0, F.lit("줄었어요")).otherwise(F.lit("똑같아요"))
    compare = F.format_string("%s 지출은 %s원, %s 지출은 %s원으로 %s원 %s.",
                              l1, won_digits(f1["t"]), l2, won_digits(f2["t"]), won_digits(F.abs(diff)), verb)
    top = f1["top"]
    top_text = F.when(f1["n"] == 0, F.format_string("%s에는 지출 내역이 없어요.", l1)).otherwise(
        F.format_string("%s에는 %s에 가장 많이 썼어요 (%s원, %s건).", l1, top["category"],
                        won_digits(top["total"]), top["count"].cast("string"))
    )
    cat = F.col("category")
    cat_text = F.when(f1["t"] == 0, F.format_string("%s에는 %s 지출이 없어요.", l1, cat)).otherwise(
        F.format_string("%s %s 지출은 총 %s원이에요 (%s건).", l1, cat, won_digits(f1["t"]), f1["n"].cast("string"))
    )
    total_text = F.format_string("%s 총 지출은 %s원이에요 (%s건).", l1, won_digits(f1["t"]), f1["n"].cast("string"))
    intent = F.col("intent")
    answer = (
        F.when(intent == "compare", compare)
        .when(intent == "top_category", top_text)
        .when(intent == "category_total", cat_text)
        .when(intent == "total", total_text)
    )
    return intents.join(figures.hint("merge"), "question_id", "left").select(
        "question_id", "account_id", "intent", answer.alias("answer"),
        F.lit(0).alias("steps"), F.lit(False).alias("used_llm"),
    )


# ---------------------------------------------------------------------------
# Questions the keyword rules leave unrouted
# ---------------------------------------------------------------------------

CALL_TYPE = "array<struct<tool:string,period:string,category:string,merchant:string>>"
WEEKDAY_WORDS = "요일"
PRICIEST_WORDS = r"(?U)(비싼|비쌌|큰\s*금액|최고\s*금액)"


class ToolPlanner:
    """Chooses spending tool calls for questions.

    ``plan(questions)`` receives question_id, account_id, question, asked_at
    (and the labelled periods, category and matched ``brand``) and returns
    question_id with ``calls`` (an array of tool, period, category, merchant)
    and ``used_llm``.
    """

    def plan(self, questions: DataFrame) -> DataFrame:
        raise NotImplementedError


class KeywordPlanner(ToolPlanner):
    """Offline planner: one call per named period (``all`` when none) and per
    named category, filtered by the mentioned brand; questions about weekdays
    or the most expensive payment list transactions instead of summing."""

    def plan(self, questions: DataFrame) -> DataFrame:
        q = F.col("question")
        listing = q.contains(WEEKDAY_WORDS) | q.rlike(PRICIEST_WORDS)
        tool = F.when(listing, F.lit("list_transactions")).otherwise(F.lit("query_spending"))
        periods = F.when(F.size("periods") > 0, F.col("periods")).otherwise(F.array(F.lit("all")))
        cats = F.when(F.size("_cats") > 0, F.col("_cats").cast("array<string>")).otherwise(
            F.array(F.lit(None).cast("string")))
        calls = F.flatten(F.transform(periods, lambda p: F.transform(cats, lambda c: F.struct(
            tool.alias("tool"), p.alias("period"), c.alias("category"), F.regexp_replace("brand", r"([%_\\])", r"\\$1").alias("merchant"),
        ))))
        return questions.select("question_id", calls.alias("calls"), F.lit(False).alias("used_llm"))


class ModelPlanner(ToolPlanner):
    """Lets a caller's language model choose the calls, in Arrow batches.

    ``model(pdf)`` receives question_id, question and asked_at and returns,
    per row, JSON text of a list of objects with tool, period, category and
    merchant. Replies are checkpointed before use so no question is asked
    twice; unreadable replies plan no calls.
    """

    def __init__(self, model):
        self.model = model

    def plan(self, questions: DataFrame) -> DataFrame:
        model = self.model

        def call(batches):
            import pandas as pd
            for pdf in batches:
                try:
                    texts = list(model(pdf))
                except Exception:
                    texts = [None] * len(pdf)
                yield pd.DataFrame({"question_id": pdf["question_id"], "reply": pd.Series(texts, dtype="object")})

        ensure_checkpoint_dir(questions.sparkSession)
        replies = questions.select("question_id", "question", "asked_at").mapInPandas(
            call, "question_id long, reply string").checkpoint()
        parsed = F.from_json(F.col("reply"), CALL_TYPE, {"allowSingleQuotes": "false"})
        return replies.select("question_id", F.coalesce(parsed, F.array().cast(CALL_TYPE)).alias("calls"),
                              F.lit(True).alias("used_llm"))


def answer_unrouted_questions(questions: DataFrame, ledger: DataFrame,
                              planner: ToolPlanner | None = None) -> DataFrame:
    """Answers for questions the keyword rules leave unrouted.

    A planner (the offline ``KeywordPlanner`` unless a model planner is
    given) turns each question into tool calls; the calls run as one table
    of requests (``evaluate_requests``) with the question's ``asked_at`` as
    now, and the results are written into sentences. Columns: question_id,
    account_id, answer, calls (with their results), steps, used_llm.
    """
    from wonledger.operators.requests import evaluate_requests, matching_highlights

    ensure_checkpoint_dir(questions.sparkSession)
    planner = planner or KeywordPlanner()
    q = F.col("question")
    cats = F.filter(F.array(*[F.when(q.contains(c), F.lit(c)) for c in vocab.CATEGORIES]), lambda x: x.isNotNull())
    base = label_questions(with_brand(questions, ledger)).filter(F.col("intent") == F.lit("unrouted")).select(
        "question_id", "account_id", "question", "brand", "asked_at", "periods", cats.alias("_cats")).checkpoint()
    plans = planner.plan(base).checkpoint()
    calls = plans.select("question_id", "used_llm", F.posexplode("calls").alias("k", "c"))
    most_calls = plans.agg(F.max(F.size("calls"))).first()[0] or 1
    requests = calls.join(base.select("question_id", "account_id", "asked_at").hint("merge"), "question_id").select(
        (F.col("question_id") * most_calls + F.col("k")).alias("request_id"), "question_id", "k", "account_id",
        F.col("c.tool").alias("tool"), F.coalesce(F.col("c.period"), F.lit("all")).alias("period"),
        F.col("c.category").alias("category"), F.col("c.merchant").alias("merchant"), "asked_at",
    )
    answers, _ = evaluate_requests(ledger, requests)
    picks = matching_highlights(ledger, requests.filter(F.col("tool") == F.lit("list_transactions")))
    label = F.coalesce(_label(F.col("period")), F.lit("전체 기간"))
    subject = F.concat_ws(" ", F.regexp_replace("merchant", r"\\([%_\\])", "$1"), F.col("category"))
    sentence = (
        F.when(~F.col("ok"), F.lit(None).cast("string"))
        .when(F.col("tool") == F.lit("query_spending"), F.format_string(
            "%s %s 지출은 %s원이에요 (%s건).", label, F.when(subject == "", F.lit("총")).otherwise(subject),
            won_digits(F.col("total")), F.col("count").cast("string")))
        .when(F.coalesce(F.col("listed"), F.lit(0)) == 0, F.format_string("%s에는 해당하는 결제가 없어요.", label))
        .when(F.col("question").contains(WEEKDAY_WORDS), F.format_string(
            "%s에는 %s요일 결제가 가장 많았어요.", label, F.col("weekday")))
        .otherwise(F.format_string("%s 가장 큰 결제는 %s %s원이에요.", label, F.col("top.merchant"),
                                   won_digits(F.col("top.amount"))))
    )
    results = (
        requests.join(answers.drop("account_id").hint("merge"), "request_id")
        .join(picks.hint("merge"), "request_id", "left")
        .join(base.select("question_id", "question").hint("merge"), "question_id")
        .select("question_id", "k", sentence.alias("sentence"), F.struct(
            "tool", "period", "category", "merchant", "ok", "error", "total", "count", "truncated",
        ).alias("call"))
    )
    per_question = results.groupBy("question_id").agg(
        F.sort_array(F.collect_list(F.struct("k", "sentence", "call"))).alias("r")
    )
    text = F.array_join(F.transform("r", lambda x: x["sentence"]), " ")
    return (
        base.select("question_id", "account_id").join(plans.select("question_id", "used_llm").hint("merge"), "question_id")
        .join(per_question.hint("merge"), "question_id", "left")
        .select(
            "question_id", "account_id",
            F.when(F.coalesce(F.size("r"), F.lit(0)) > 0, F.nullif(text, F.lit(""))).alias("answer"),
            F.coalesce(F.transform("r", lambda x: x["call"]),
                       F.array().cast("array<struct<tool:string,period:string,category:string,merchant:string,"
                                      "ok:boolean,error:string,total:bigint,count:bigint,truncated:boolean>>"))
            .alias("calls"),
            F.lit(1).alias("steps"), "used_llm",
        )
    )


def _intents_sql() -> str:
    sp = r"[\s\p{Z}]*"
    cats = ", ".join(f"'{c}'" for c in vocab.CATEGORIES)
    brands = BRAND_DICTIONARY_SQL
    return f"""
WITH b AS ({brands}),
f AS (
  SELECT q.question_id,
         EXISTS (SELECT 1 FROM b WHERE b.account_id = q.account_id AND contains(q.question, b.brand)) AS mentions_brand
  FROM questions q
),
x AS (
  SELECT q.question_id, q.account_id, f.mentions_brand,
    list_filter([
      CASE WHEN regexp_matches(q.question, '이번{sp}주') THEN 'this_week' END,
      CASE WHEN regexp_matches(q.question, '(지난|저번){sp}주') THEN 'last_week' END,
      CASE WHEN regexp_matches(q.question, '이번{sp}달') THEN 'this_month' END,
      CASE WHEN regexp_matches(q.question, '(지난|저번){sp}달') THEN 'last_month' END
    ], lambda p: p IS NOT NULL) AS periods,
    list_filter([{cats}], lambda c: contains(q.question, c)) AS cats,
    regexp_matches(q.question, '(늘었|줄었|비교|보다)') AS cmp,
    regexp_matches(q.question, '(제일|가장){sp}많이') AS most,
    contains(q.question, '얼마') AS how
  FROM questions q JOIN f USING (question_id)
)
"""


FLAG_BRAND_MENTIONS_SQL = _intents_sql() + """
SELECT question_id, account_id, mentions_brand FROM x
"""

QUESTION_INTENTS_SQL = _intents_sql() + """
SELECT question_id, account_id, periods,
  CASE WHEN len(cats) = 1 THEN cats[1] END AS category,
  CASE
    WHEN mentions_brand OR len(cats) >= 2 THEN 'unrouted'
    WHEN len(periods) = 2 AND len(cats) = 0 AND cmp THEN 'compare'
    WHEN len(periods) = 1 AND NOT cmp AND most AND len(cats) = 0 THEN 'top_category'
    WHEN len(periods) = 1 AND NOT cmp AND how AND len(cats) = 1 THEN 'category_total'
    WHEN len(periods) = 1 AND NOT cmp AND how AND len(cats) = 0 THEN 'total'
    ELSE 'unrouted' END AS intent
FROM x
"""


def _answer_sql() -> str:
    labels = "CASE p WHEN 'this_week' THEN '이번 주' WHEN 'last_week' THEN '지난주' " \
             "WHEN 'this_month' THEN '이번 달' WHEN 'last_month' THEN '지난달' END"
    return f"""
WITH i AS ({QUESTION_INTENTS_SQL}),
r AS (
  SELECT i.question_id, i.account_id, i.intent, i.category, q.asked_at, k, p
  FROM i JOIN questions q USING (question_id), UNNEST(i.periods) WITH ORDINALITY AS u(p, k)
  WHERE i.intent <> 'unrouted'
),
c AS (
  SELECT r.question_id, r.k, l.category, SUM(l.amount) AS total, COUNT(*) AS n
  FROM r JOIN ledger l ON l.account_id = r.account_id
  WHERE l.decision = 'confirm' AND l.category IS NOT NULL
    AND (r.intent <> 'category_total' OR l.category = r.category)
    AND CASE r.p
      WHEN 'this_week' THEN l.created_at >= r.asked_at - INTERVAL 7 DAY
      WHEN 'last_week' THEN l.created_at >= r.asked_at - INTERVAL 14 DAY AND l.created_at < r.asked_at - INTERVAL 7 DAY
      WHEN 'this_month' THEN date_trunc('month', l.created_at AT TIME ZONE 'UTC') = date_trunc('month', r.asked_at AT TIME ZONE 'UTC')
      WHEN 'last_month' THEN date_trunc('month', l.created_at AT TIME ZONE 'UTC')
                             = date_trunc('month', r.asked_at AT TIME ZONE 'UTC') - INTERVAL 1 MONTH
      ELSE TRUE END
  GROUP BY 1, 2, 3
),
t AS (
  SELECT r.question_id, r.k, r.p, r.intent, r.category,
    CAST(coalesce(SUM(c.total), 0) AS BIGINT) AS t, coalesce(SUM(c.n), 0) AS n,
    arg_min(c.category, (-c.total, c.category)) AS top_c,
    CAST(max(c.total) AS BIGINT) AS top_t,
    arg_min(c.n, (-c.total, c.category)) AS top_n,
    {labels} AS lab
  FROM r LEFT JOIN c USING (question_id, k)
  GROUP BY 1, 2, 3, 4, 5
),
w AS (
  SELECT a.question_id, a.intent,
    CASE a.intent
      WHEN 'compare' THEN format('{{}} 지출은 {{:,}}원, {{}} 지출은 {{:,}}원으로 {{:,}}원 {{}}.', a.lab, a.t, b.lab, b.t,
                                 abs(a.t - b.t),
                                 CASE WHEN a.t > b.t THEN '늘었어요' WHEN a.t < b.t THEN '줄었어요' ELSE '똑같아요' END)
      WHEN 'top_category' THEN CASE WHEN a.n = 0 THEN format('{{}}에는 지출 내역이 없어요.', a.lab)
        ELSE format('{{}}에는 {{}}에 가장 많이 썼어요 ({{:,}}원, {{}}건).', a.lab, a.top_c, a.top_t, a.top_n) END
      WHEN 'category_total' THEN CASE WHEN a.t = 0 THEN format('{{}}에는 {{}} 지출이 없어요.', a.lab, a.category)
        ELSE format('{{}} {{}} 지출은 총 {{:,}}원이에요 ({{}}건).', a.lab, a.category, a.t, a.n) END
      WHEN 'total' THEN format('{{}} 총 지출은 {{:,}}원이에요 ({{}}건).', a.lab, a.t, a.n)
    END AS answer
  FROM t a LEFT JOIN t b ON b.question_id = a.question_id AND b.k = 2
  WHERE a.k = 1
)
SELECT i.question_id, i.account_id, i.intent, w.answer, 0 AS steps, false AS used_llm
FROM i LEFT JOIN w USING (question_id)
"""


ANSWER_QUESTIONS_SQL = _answer_sql()
