"""Routing payments through the learned merchant-to-category map.

Each payment sees the map as it stood just before it. Per (account,
merchant) the map starts from its resolved value; afterwards

* a payment confirmed by the judge while the map was empty writes its
  category (later payments of that merchant are then cache hits);
* a valid human correction writes its category at its own time;
* escalations and failures write nothing, so the next payment is judged
  again; withdrawals neither read nor write the map.

Because the judge is deterministic per (merchant, amount), this sequential
rule has a closed form: the first event that could write (a correction or a
judge confirmation) is the first write, and a payment's category is the last
write before it, else the starting value — an as-of join evaluated with
aggregates per (key, bucket) and ``last(..., ignorenulls)`` over running
frames (see ``learn_categories``).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wonledger import vocab
from wonledger.operators.judge import ATTACH_EVIDENCE_SQL, NORMALIZE_DECISIONS_SQL, RULE_JUDGE_SQL

ROUTE_HIT = "hit"
ROUTE_MISS = "miss"
ROUTE_JUDGE = "judge"
ROUTE_WITHDRAWAL = "withdrawal"

DECISION_COLUMNS = ("route", "decision", "category", "confidence", "reason")


def withdrawal_decision() -> list[Column]:
    return [
        F.lit(ROUTE_WITHDRAWAL).alias("route"),
        F.lit(vocab.ESCALATE).alias("decision"),
        F.lit(None).cast("string").alias("category"),
        F.lit(None).cast("double").alias("confidence"),
        F.lit(vocab.REASON_WITHDRAWAL).alias("reason"),
    ]


def lookup_category(payments: DataFrame, current_map: DataFrame) -> DataFrame:
    """Route payments against a fixed map (no learning): exact merchant match
    within the account confirms, withdrawals escalate, the rest are misses
    with null decision fields."""
    m = current_map.select("account_id", "merchant", F.col("category").alias("_mapped"))
    joined = payments.join(m, ["account_id", "merchant"], "left")
    hit = F.col("_mapped").isNotNull()
    w = F.col("force_escalate")
    return joined.select(
        *[c for c in payments.columns],
        F.when(w, F.lit(ROUTE_WITHDRAWAL)).when(hit, F.lit(ROUTE_HIT)).otherwise(F.lit(ROUTE_MISS)).alias("route"),
        F.when(w, F.lit(vocab.ESCALATE)).when(hit, F.lit(vocab.CONFIRM)).alias("decision"),
        F.when(~w & hit, F.col("_mapped")).alias("category"),
        F.when(~w & hit, F.lit(1.0)).alias("confidence"),
        F.when(w, F.lit(vocab.REASON_WITHDRAWAL)).when(hit, F.lit(vocab.REASON_CACHE_HIT)).alias("reason"),
    )


def learn_categories(
    payments: DataFrame,
    start_map: DataFrame,
    judged: DataFrame,
    order: list[str],
    map_events: DataFrame | None = None,
    scope: list[str] | None = None,
    bucket: Column | None = None,
) -> DataFrame:
    """Route every payment in event order with a map that learns.

    ``payments`` carry account_id, merchant, amount, force_escalate and the
    ``order`` columns (a total order within an account). ``start_map`` has
    (account_id, merchant, category). ``judged`` is the judge outcome per
    (merchant, amount). ``map_events`` are extra writes (account_id,
    merchant, category and the same ``order`` columns), e.g. corrections.
    ``scope`` adds partition columns to the learning key, e.g. a file id when
    every file is replayed from the same starting map.

    The first event of a key that can write (a map event, or a payment the
    judge confirms) is its first write; afterwards only map events change
    the value, and they always come later. So a payment's category is the
    last map event before it, else the first judge confirmation if that came
    before it and the starting map was empty, else the starting value.

    ``bucket`` (an expression over the order columns that never decreases
    along the order, e.g. the hour of arrival) splits each key: per-(key,
    bucket) summaries are aggregated first and combined over a key's buckets
    in a small table, and only the final "last event before this row inside
    its bucket" runs as a window over (key, bucket). One merchant of one
    account holding a large share of all rows is then spread over its
    buckets instead of sorted in one task.

    Returns the payments with route (hit, judge or withdrawal), decision,
    category, confidence, reason, plus ``calls``/``searches`` of the judge
    and ``judge_outcome`` (confirm, escalate or failure) for judged rows.
    """
    cols = payments.columns
    key = ["account_id", "merchant", *(scope or [])]
    withdrawals = payments.filter(F.col("force_escalate")).select(
        *cols, *withdrawal_decision(),
        F.lit(None).cast("int").alias("calls"), F.lit(None).cast("int").alias("searches"),
        F.lit(None).cast("string").alias("judge_outcome"),
    )
    cards = payments.filter(~F.col("force_escalate"))
    verdicts = judged.select(
        "merchant", "amount", F.col("outcome").alias("_j"), F.col("category").alias("_jc"),
        F.col("confidence").alias("_jconf"), F.col("reason").alias("_jr"),
        F.col("calls").alias("_calls"), F.col("searches").alias("_searches"),
    )
    events = cards.join(verdicts, ["merchant", "amount"], "left").select(
        "*", F.lit(0).alias("_kind"), F.lit(None).cast("string").alias("_event_cat")
    )
    if map_events is not None:
        extra = map_events.select(
            *key, *order, F.lit(1).alias("_kind"), F.col("category").alias("_event_cat"),
        )
        events = events.unionByName(extra, allowMissingColumns=True)
    pos = F.struct(*[F.col(c) for c in order], F.col("_kind"))
    is_event = F.col("_kind") == 1
    candidate = is_event | (F.col("_j") == F.lit(vocab.CONFIRM))
    events = events.withColumn("_pos", pos).withColumn(
        "_bucket", (bucket if bucket is not None else F.lit(0)).cast("long")
    ).withColumn("_cand_cat", F.when(is_event, F.col("_event_cat")).otherwise(F.col("_jc")))

    # Per (key, bucket): earliest candidate and last map event.
    summary = events.groupBy(*key, "_bucket").agg(
        F.min(F.when(candidate, F.col("_pos"))).alias("_cmin"),
        F.min_by(F.struct(F.col("_kind").alias("k"), F.col("_cand_cat").alias("c")),
                 F.when(candidate, F.col("_pos"))).alias("_cfirst"),
        F.max_by("_event_cat", F.when(is_event, F.col("_pos"))).alias("_elast"),
    )
    over_key = Window.partitionBy(*key)
    earlier_buckets = over_key.orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    start = start_map.select("account_id", "merchant", F.col("category").alias("_v0"))
    per_bucket = summary.select(
        *key, "_bucket",
        F.min("_cmin").over(over_key).alias("_fc_pos"),
        F.min_by("_cfirst", "_cmin").over(over_key).alias("_fc"),
        F.last("_elast", ignorenulls=True).over(earlier_buckets).alias("_event_before"),
    ).join(start, ["account_id", "merchant"], "left")

    within = Window.partitionBy(*key, "_bucket").orderBy("_pos").rowsBetween(Window.unboundedPreceding, -1)
    staged = (
        events.join(per_bucket, [*key, "_bucket"])
        .withColumn("_event_in", F.last("_event_cat", ignorenulls=True).over(within))
    )
    first_confirm_before = (
        (F.col("_fc.k") == 0) & F.col("_v0").isNull() & (F.col("_fc_pos") < F.col("_pos"))
    )
    value = F.coalesce(
        F.col("_event_in"), F.col("_event_before"),
        F.when(first_confirm_before, F.col("_fc.c")), F.col("_v0"),
    )
    hit = value.isNotNull()
    judged_ok = F.col("_j").isin(vocab.CONFIRM, vocab.ESCALATE)
    routed = staged.filter(F.col("_kind") == 0).select(
        *cols,
        F.when(hit, F.lit(ROUTE_HIT)).otherwise(F.lit(ROUTE_JUDGE)).alias("route"),
        F.when(hit, F.lit(vocab.CONFIRM)).when(judged_ok, F.col("_j")).alias("decision"),
        F.when(hit, value).otherwise(F.col("_jc")).alias("category"),
        F.when(hit, F.lit(1.0)).otherwise(F.col("_jconf")).alias("confidence"),
        F.when(hit, F.lit(vocab.REASON_CACHE_HIT)).otherwise(F.col("_jr")).alias("reason"),
        F.when(~hit, F.col("_calls")).alias("calls"),
        F.when(~hit, F.col("_searches")).alias("searches"),
        F.when(~hit, F.coalesce(F.col("_j"), F.lit("failure"))).alias("judge_outcome"),
    )
    return routed.unionByName(withdrawals)


def _map_sql() -> str:
    return """
SELECT account_id, merchant, arg_max(category, (seq, updated_at, category)) AS category
FROM category_changes GROUP BY 1, 2
"""


def lookup_category_sql() -> str:
    from wonledger.operators.extract import accepted_payments_sql

    return f"""
WITH p AS ({accepted_payments_sql()}),
m AS ({_map_sql()})
SELECT p.capture_id, p.block_index, p.account_id, p.merchant,
  CASE WHEN p.force_escalate THEN 'withdrawal' WHEN m.category IS NOT NULL THEN 'hit' ELSE 'miss' END AS route,
  CASE WHEN p.force_escalate THEN 'escalate' WHEN m.category IS NOT NULL THEN 'confirm' END AS decision,
  CASE WHEN NOT p.force_escalate THEN m.category END AS category,
  CASE WHEN NOT p.force_escalate AND m.category IS NOT NULL THEN 1.0 END AS confidence,
  CASE WHEN p.force_escalate THEN '{vocab.REASON_WITHDRAWAL}'
       WHEN m.category IS NOT NULL THEN '{vocab.REASON_CACHE_HIT}' END AS reason
FROM p LEFT JOIN m ON m.account_id = p.account_id AND m.merchant = p.merchant
"""


LOOKUP_CATEGORY_SQL = lookup_category_sql()


def misses_sql() -> str:
    """SQL: (merchant, amount) of accepted payments the fixed map misses."""
    return f"SELECT merchant, amount FROM ({lookup_category_sql()}) l " \
           f"JOIN (SELECT capture_id, block_index, amount FROM ({_accepted()})) p USING (capture_id, block_index) " \
           f"WHERE route = 'miss'"


def _accepted() -> str:
    from wonledger.operators.extract import accepted_payments_sql
    return accepted_payments_sql()


_CATEGORY_LIST = ", ".join(f"'{c}'" for c in vocab.CATEGORIES)


def learning_sql(with_corrections: bool) -> str:
    """SQL: every accepted payment routed through the learning map in
    arrival order, with judge outcome, amount and payment time; with
    ``with_corrections`` valid human corrections write the map at their
    corrected_at (before payments received later)."""
    from wonledger.operators.extract import RESOLVE_PAYMENT_TIME_SQL, status_rows_sql, _payments_sql
    from wonledger.operators.judge import judge_merchants_sql

    fixes = f"""
  SELECT c.account_id, l.merchant, c.category, c.corrected_at
  FROM (SELECT DISTINCT * FROM corrections) c
  JOIN ledger l ON l.account_id = c.account_id AND l.id = c.id
  WHERE c.category IN ({_CATEGORY_LIST})""" if with_corrections else """
  SELECT CAST(NULL AS BIGINT) AS account_id, CAST(NULL AS VARCHAR) AS merchant,
         CAST(NULL AS VARCHAR) AS category, CAST(NULL AS TIMESTAMPTZ) AS corrected_at WHERE false"""
    return f"""
WITH st AS MATERIALIZED ({status_rows_sql()}),
pay AS MATERIALIZED (
  SELECT p.capture_id, p.block_index, p.account_id, p.merchant, p.amount, p.force_escalate, p.received_at
  FROM ({_payments_sql()}) p JOIN st ON st.capture_id = p.capture_id AND st.status = 'accepted'
),
tm AS MATERIALIZED (SELECT capture_id, block_index, occurred_at FROM ({RESOLVE_PAYMENT_TIME_SQL})),
m AS ({_map_sql()}),
lk AS MATERIALIZED (
  SELECT pay.*, m.category AS v0 FROM pay LEFT JOIN m USING (account_id, merchant)
),
j AS MATERIALIZED ({judge_merchants_sql("SELECT merchant, amount FROM lk WHERE NOT force_escalate AND v0 IS NULL")}),
fx AS ({fixes}),
ev AS (
  SELECT lk.account_id, lk.merchant, lk.received_at AS t, 0 AS tie, lk.capture_id, lk.block_index, lk.amount,
         j.outcome, j.category AS jc, j.confidence AS jconf, j.reason AS jr, j.calls, j.searches,
         CAST(NULL AS VARCHAR) AS ccat
  FROM lk LEFT JOIN j USING (merchant, amount) WHERE NOT lk.force_escalate
  UNION ALL
  SELECT account_id, merchant, corrected_at, 1, NULL, NULL, NULL, NULL, NULL, NULL, NULL, NULL, NULL, category
  FROM fx
),
o AS (
  SELECT ev.*, m.category AS v0,
         row_number() OVER (PARTITION BY ev.account_id, ev.merchant ORDER BY t, tie, capture_id, block_index) AS rn
  FROM ev LEFT JOIN m USING (account_id, merchant)
),
f AS (
  SELECT *, min(CASE WHEN tie = 1 OR outcome = 'confirm' THEN rn END)
              OVER (PARTITION BY account_id, merchant) AS fc_rn
  FROM o
),
g AS (
  SELECT *,
    max(CASE WHEN rn = fc_rn THEN tie END) OVER (PARTITION BY account_id, merchant) AS fc_tie,
    max(CASE WHEN rn = fc_rn THEN coalesce(ccat, jc) END) OVER (PARTITION BY account_id, merchant) AS fc_cat,
    last_value(ccat IGNORE NULLS) OVER (PARTITION BY account_id, merchant ORDER BY rn
                                        ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS corr_before
  FROM f
),
val AS (
  SELECT *, coalesce(corr_before, CASE WHEN fc_tie = 0 AND v0 IS NULL AND fc_rn < rn THEN fc_cat END, v0) AS value
  FROM g WHERE tie = 0
)
SELECT capture_id, block_index, account_id, merchant, amount,
  CASE WHEN value IS NOT NULL THEN 'hit' ELSE 'judge' END AS route,
  CASE WHEN value IS NOT NULL THEN 'confirm' WHEN outcome IN ('confirm', 'escalate') THEN outcome END AS decision,
  CASE WHEN value IS NOT NULL THEN value ELSE jc END AS category,
  CASE WHEN value IS NOT NULL THEN 1.0 ELSE jconf END AS confidence,
  CASE WHEN value IS NOT NULL THEN '{vocab.REASON_CACHE_HIT}' ELSE jr END AS reason,
  CASE WHEN value IS NULL THEN coalesce(outcome, 'failure') END AS judge_outcome,
  tm.occurred_at
FROM val LEFT JOIN tm USING (capture_id, block_index)
UNION ALL
SELECT lk.capture_id, lk.block_index, lk.account_id, lk.merchant, lk.amount, 'withdrawal', 'escalate',
  NULL, NULL, '{vocab.REASON_WITHDRAWAL}', NULL, tm.occurred_at
FROM lk LEFT JOIN tm USING (capture_id, block_index) WHERE lk.force_escalate
"""


LEARN_CATEGORIES_SQL = f"""
SELECT capture_id, block_index, account_id, merchant, route, decision, category, confidence, reason
FROM ({learning_sql(True)})
"""

PROCESS_CAPTURES_SQL = f"""
SELECT capture_id, block_index, account_id, merchant, amount, category, decision, confidence, reason,
       occurred_at AS created_at
FROM ({learning_sql(False)}) WHERE decision IS NOT NULL
"""


def _review_sql() -> str:
    from wonledger.operators.extract import status_rows_sql

    return f"""
WITH st AS MATERIALIZED ({status_rows_sql()}),
lr AS MATERIALIZED ({learning_sql(False)})
SELECT capture_id, CAST(NULL AS INTEGER) AS block_index, account_id, '{vocab.REVIEW_STALE}' AS reason, raw_text
FROM st WHERE status = 'stale'
UNION ALL
SELECT capture_id, NULL, account_id, '{vocab.REVIEW_PARSE_FAIL}', raw_text FROM st WHERE status = 'parse_failed'
UNION ALL
SELECT capture_id, NULL, account_id, '{vocab.REVIEW_PARTIAL}', raw_text FROM st WHERE partial
UNION ALL
SELECT capture_id, block_index, account_id, '{vocab.REVIEW_LLM_UNAVAILABLE}',
       merchant || ' / ' || CAST(amount AS VARCHAR) || '원 — 가맹점 판단 실패'
FROM lr WHERE route = 'judge' AND judge_outcome = 'failure'
"""


REVIEW_QUEUE_SQL = _review_sql()

REVIEW_BACKLOG_SQL = f"""
WITH r AS ({REVIEW_QUEUE_SQL}),
t AS (SELECT DISTINCT capture_id, received_at FROM captures)
SELECT r.account_id, r.reason, COUNT(*) AS items, min(t.received_at) AS oldest, max(t.received_at) AS newest
FROM r JOIN t USING (capture_id) GROUP BY 1, 2
"""

ESCALATION_ALERTS_SQL = f"""
WITH p AS ({PROCESS_CAPTURES_SQL})
SELECT p.capture_id, p.block_index, p.account_id, a.notify_topic AS topic, '{vocab.ALERT_TITLE}' AS title,
       p.merchant || ' / ' || format('{{:,}}', p.amount) || '원' AS message,
       a.review_base_url || '/review/' || 'c' || CAST(p.capture_id AS VARCHAR) || '-' || CAST(p.block_index AS VARCHAR)
         AS url
FROM p JOIN accounts a ON a.account_id = p.account_id
WHERE p.decision = 'escalate' AND a.notify_topic IS NOT NULL AND a.review_base_url IS NOT NULL
"""


STREAM_LEDGER_SQL = f"""
SELECT capture_id, block_index, account_id, merchant, amount, category, decision, confidence, reason,
       occurred_at AS created_at
FROM ({learning_sql(True)}) WHERE decision IS NOT NULL
"""


MODEL_CALL_LOG_SQL = f"""
WITH lr AS MATERIALIZED ({learning_sql(True)}),
t AS (SELECT capture_id, min(received_at) AS received_at FROM captures GROUP BY 1),
need AS (
  SELECT merchant, amount, count(*) AS payments, count(DISTINCT account_id) AS accounts, min(received_at) AS first_needed_at
  FROM lr JOIN t USING (capture_id) WHERE route = 'judge' GROUP BY 1, 2
),
n AS MATERIALIZED ({NORMALIZE_DECISIONS_SQL}),
ev AS ({ATTACH_EVIDENCE_SQL}),
one AS (
  SELECT need.*, coalesce(n.ok, false) AS ok, n.effective, coalesce(n.search_query, '') AS query
  FROM need LEFT JOIN n ON n.merchant = need.merchant AND n.amount = need.amount AND n.round = 1
)
SELECT merchant, amount, 1 AS round, '가맹점명: ' || merchant || chr(10) || '금액: ' || amount || '원' AS message, ok,
       payments, accounts, first_needed_at FROM one
UNION ALL
SELECT one.merchant, one.amount, 2, '검색 결과: ' || ev.snippet, coalesce(n.ok, false), payments, accounts, first_needed_at
FROM one JOIN ev ON ev.query = one.query
LEFT JOIN n ON n.merchant = one.merchant AND n.amount = one.amount AND n.round = 2
WHERE one.ok AND one.effective = 'search'
"""


# The ledger rows that payments with a failed model call get later: from the
# map that their own batch leaves, else from the keyword rules.
RETRY_FAILED_PAYMENTS_SQL = f"""
WITH lr AS MATERIALIZED ({learning_sql(False)}),
t AS (SELECT capture_id, min(received_at) AS received_at FROM captures GROUP BY 1),
late AS (
  SELECT account_id, merchant, arg_max(category, (received_at, capture_id, block_index)) AS category
  FROM lr JOIN t USING (capture_id) WHERE decision = 'confirm' GROUP BY 1, 2
),
m AS ({_map_sql()}),
r AS ({RULE_JUDGE_SQL.replace("FROM ledger", "FROM lr")})
SELECT capture_id, block_index, account_id, merchant, amount,
  CASE WHEN known IS NULL THEN 'rules' ELSE 'map' END AS source,
  CASE WHEN known IS NULL THEN r.decision ELSE 'confirm' END AS decision,
  coalesce(known, r.category) AS category, CASE WHEN known IS NOT NULL THEN 1.0 END AS confidence,
  coalesce(occurred_at, TIMESTAMPTZ '2025-06-30T12:00:00Z') AS created_at
FROM (
  SELECT lr.*, coalesce(late.category, m.category) AS known FROM lr
  LEFT JOIN late USING (account_id, merchant) LEFT JOIN m USING (account_id, merchant)
  WHERE lr.judge_outcome = 'failure'
) f JOIN r USING (merchant)
"""
