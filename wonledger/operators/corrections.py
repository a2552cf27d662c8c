"""Human corrections and the merchant-to-category map.

Parquet cannot update rows in place, so both the map and the corrections
are append-only logs resolved on read: the current map value of an
(account, merchant) is its change with the largest ``seq``, and a corrected
ledger row is the ledger row overlaid with its latest valid correction.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wonledger import vocab
from wonledger.functions import timecols
from wonledger.operators import ranking

LEDGER_COLUMNS = ("id", "account_id", "merchant", "amount", "category", "decision",
                  "confidence", "reason", "created_at")
MAP_COLUMNS = ("account_id", "merchant", "category", "updated_at", "seq")


def is_category(col) -> F.Column:
    return col.isin(*vocab.CATEGORIES)


class CorrectionResult(NamedTuple):
    corrected: DataFrame     # one corrected ledger row per corrected id
    rejected: DataFrame      # corrections with reason unknown_category / unknown_id
    map_changes: DataFrame   # one map change per valid correction


def apply_corrections(ledger: DataFrame, corrections: DataFrame) -> CorrectionResult:
    """Apply human category choices to ledger rows.

    A correction is valid when its category is one of the 14 exactly and its
    id is a ledger id of the same account. Per ledger id the valid correction
    with the largest seq wins; the row becomes a confirmed, human-decided row
    and nothing else about it (or about other rows of the merchant) changes.
    """
    distinct = corrections.dropDuplicates()
    ledger_keys = ledger.select(
        "account_id", "id", F.col("merchant").alias("_merchant"), F.lit(True).alias("_found")
    )
    checked = distinct.join(ledger_keys, ["account_id", "id"], "left").withColumn(
        "reject_reason",
        F.when(~is_category(F.col("category")) | F.col("category").isNull(), F.lit("unknown_category"))
        .when(F.col("_found").isNull(), F.lit("unknown_id")),
    )
    valid = checked.filter(F.col("reject_reason").isNull())
    rejected = checked.filter(F.col("reject_reason").isNotNull()).select(
        "id", "account_id", "category", "corrected_at", "seq", "reject_reason"
    )
    winners = valid.groupBy("account_id", "id").agg(
        F.max_by("category", "seq").alias("_category")
    )
    corrected = (
        ledger.join(winners, ["account_id", "id"])
        .select(
            "id", "account_id", "merchant", "amount",
            F.col("_category").alias("category"),
            F.lit(vocab.CONFIRM).alias("decision"),
            F.lit(None).cast("double").alias("confidence"),
            F.lit(vocab.REASON_HUMAN).alias("reason"),
            "created_at",
        )
    )
    map_changes = valid.select(
        "account_id", F.col("_merchant").alias("merchant"), "category",
        F.col("corrected_at").alias("updated_at"), "seq",
    )
    return CorrectionResult(corrected, rejected, map_changes)


def corrected_ledger(ledger: DataFrame, corrections: DataFrame) -> DataFrame:
    """The whole ledger with valid corrections applied, as reports should
    read it: one left join of the ledger to the winning correction per id."""
    fixed = apply_corrections(ledger, corrections).corrected.select(
        "account_id", "id", F.col("category").alias("_c")
    )
    hit = F.col("_c").isNotNull()
    return ledger.join(fixed, ["account_id", "id"], "left").select(*[
        F.when(hit, F.col("_c")).otherwise(F.col("category")).alias("category") if c == "category"
        else F.when(hit, F.lit(vocab.CONFIRM)).otherwise(F.col("decision")).alias("decision") if c == "decision"
        else F.when(hit, F.lit(None).cast("double")).otherwise(F.col("confidence")).alias("confidence")
        if c == "confidence"
        else F.when(hit, F.lit(vocab.REASON_HUMAN)).otherwise(F.col("reason")).alias("reason") if c == "reason"
        else F.col(c)
        for c in ledger.columns
    ])


def resolve_map(changes: DataFrame) -> DataFrame:
    """Current map: per (account, merchant) the change with the largest seq,
    then the later updated_at, then the larger category."""
    return (
        changes.groupBy("account_id", "merchant")
        .agg(F.max(F.struct("seq", "updated_at", "category")).alias("w"))
        .select("account_id", "merchant", "w.category", "w.updated_at", "w.seq")
    )


def upsert_category_map(category_changes: DataFrame, corrections: DataFrame,
                        ledger: DataFrame) -> DataFrame:
    """The category map fed by recorded changes and valid corrections; last
    write wins per account and merchant."""
    from_corrections = apply_corrections(ledger, corrections).map_changes
    events = category_changes.select(*MAP_COLUMNS).unionByName(from_corrections).distinct()
    return resolve_map(events)


UPSERT_CATEGORY_MAP_SQL = """
WITH c AS (SELECT DISTINCT * FROM corrections),
valid AS (
  SELECT c.account_id, l.merchant, c.category, c.corrected_at AS updated_at, c.seq
  FROM c JOIN ledger l ON l.account_id = c.account_id AND l.id = c.id
  WHERE c.category IN ('음식점','카페','베이커리','편의점','쇼핑','의류','식료품','교육','여가/오락','의료','미용','교통','여행','기타')
),
ev AS (SELECT DISTINCT * FROM (
  SELECT account_id, merchant, category, updated_at, seq FROM category_changes
  UNION ALL SELECT * FROM valid))
SELECT account_id, merchant, category, updated_at, seq FROM (
  SELECT *, row_number() OVER (PARTITION BY account_id, merchant
                               ORDER BY seq DESC, updated_at DESC, category DESC) AS r FROM ev
) WHERE r = 1
"""


def category_map_as_of(category_changes: DataFrame, at) -> DataFrame:
    """The map as it stood at instant ``at``: among changes made at or before
    it, the one with the largest seq per (account, merchant)."""
    return (
        category_changes.filter(F.col("updated_at") <= timecols.instant(at))
        .groupBy("account_id", "merchant")
        .agg(F.max(F.struct("seq", "category")).alias("w"))
        .select("account_id", "merchant", "w.category", "w.seq")
    )


def category_map_as_of_sql(at: str) -> str:
    return f"""
SELECT account_id, merchant, category, seq FROM (
  SELECT *, row_number() OVER (PARTITION BY account_id, merchant ORDER BY seq DESC, category DESC) AS r
  FROM category_changes WHERE updated_at <= TIMESTAMPTZ '{at}'
) WHERE r = 1
"""


def pending_escalations(ledger: DataFrame, corrections: DataFrame) -> DataFrame:
    """Escalated rows still awaiting a human (valid corrections remove them),
    ranked per account by payment time, newest first, ties by seq."""
    fixed = apply_corrections(ledger, corrections).corrected.select("account_id", "id")
    waiting = (
        ledger.filter(F.col("decision") == F.lit(vocab.ESCALATE))
        .join(fixed, ["account_id", "id"], "left_anti")
    )
    ranked = ranking.bucketed_rank(
        waiting, ["account_id"], [F.desc("created_at"), F.desc("seq")],
        timecols.local_date(F.col("created_at"), "UTC"),
    )
    return ranked.select("id", "account_id", "merchant", "amount", "category", "confidence",
                         "reason", "created_at", "rank")


PENDING_ESCALATIONS_SQL = """
WITH c AS (SELECT DISTINCT * FROM corrections),
fixed AS (
  SELECT DISTINCT c.account_id, c.id FROM c JOIN ledger l ON l.account_id = c.account_id AND l.id = c.id
  WHERE c.category IN ('음식점','카페','베이커리','편의점','쇼핑','의류','식료품','교육','여가/오락','의료','미용','교통','여행','기타')
)
SELECT id, account_id, merchant, amount, category, confidence, reason, created_at,
       CAST(row_number() OVER (PARTITION BY account_id ORDER BY created_at DESC, seq DESC) AS INTEGER) AS rank
FROM ledger l WHERE decision = 'escalate'
  AND NOT EXISTS (SELECT 1 FROM fixed f WHERE f.account_id = l.account_id AND f.id = l.id)
"""


def judge_accuracy(ledger: DataFrame, corrections: DataFrame) -> DataFrame:
    """How often people corrected the model's categories, by confidence.

    One row per category and confidence band (0, 10, ... 90 percent; null for a
    missing or impossible confidence) of the payments that a model confirmed.
    """
    own = F.coalesce(F.col("reason").isin(vocab.REASON_CACHE_HIT, vocab.REASON_HUMAN), F.lit(False))
    judged = ledger.filter((F.col("decision") == F.lit(vocab.CONFIRM)) & ~own)
    fixes = apply_corrections(ledger, corrections).corrected.select("account_id", "id", F.col("category").alias("_right"))
    # Compared with the band's lower bound as a literal: multiplying by ten can round up into the next band.
    band = F.when(F.col("confidence").between(0, 1), F.greatest(*[
        F.when(F.col("confidence") >= F.lit(b / 100), F.lit(b)) for b in range(0, 100, 10)]))
    reviewed, wrong = F.count("_right"), F.count_if(~F.col("_right").eqNullSafe(F.col("category")) & F.col("_right").isNotNull())
    return judged.join(fixes, ["account_id", "id"], "left").groupBy("category", band.alias("band")).agg(
        F.count(F.lit(1)).alias("judged"), reviewed.alias("reviewed"), wrong.alias("wrong"),
        F.try_divide(wrong, reviewed).alias("error_rate"))


JUDGE_ACCURACY_SQL = """
WITH c AS (SELECT DISTINCT * FROM corrections),
w AS (
  SELECT c.account_id, c.id, arg_max(c.category, c.seq) AS fixed
  FROM c JOIN ledger l ON l.account_id = c.account_id AND l.id = c.id
  WHERE c.category IN ('음식점','카페','베이커리','편의점','쇼핑','의류','식료품','교육','여가/오락','의료','미용','교통','여행','기타')
  GROUP BY 1, 2
)
SELECT l.category,
  CASE WHEN confidence BETWEEN 0 AND 1 THEN
    CAST(least(90, floor(CAST(confidence AS DECIMAL(18, 12)) * 10) * 10) AS INTEGER) END AS band,
  count(*) AS judged, count(fixed) AS reviewed,
  count(*) FILTER (WHERE fixed IS NOT NULL AND fixed IS DISTINCT FROM l.category) AS wrong,
  count(*) FILTER (WHERE fixed IS NOT NULL AND fixed IS DISTINCT FROM l.category) / nullif(count(fixed), 0) AS error_rate
FROM ledger l LEFT JOIN w ON w.account_id = l.account_id AND w.id = l.id
WHERE decision = 'confirm' AND (reason IS NULL OR reason NOT IN ('0차 정확 매칭', '사람이 직접 지정'))
GROUP BY 1, 2
"""


STORE_CORRECTIONS_SQL = f"""
WITH cc AS (SELECT DISTINCT * FROM corrections),
w AS (
  SELECT c.account_id, c.id, arg_max(c.category, c.seq) AS fixed
  FROM cc c JOIN ledger l ON l.account_id = c.account_id AND l.id = c.id
  WHERE c.category IN ('음식점','카페','베이커리','편의점','쇼핑','의류','식료품','교육','여가/오락','의료','미용','교통','여행','기타')
  GROUP BY 1, 2
),
m AS ({UPSERT_CATEGORY_MAP_SQL})
SELECT l.id, l.account_id, l.merchant, l.amount, coalesce(fixed, l.category) AS category,
  CASE WHEN fixed IS NULL THEN decision ELSE 'confirm' END AS decision,
  CASE WHEN fixed IS NULL THEN confidence END AS confidence,
  CASE WHEN fixed IS NULL THEN reason ELSE '사람이 직접 지정' END AS reason,
  l.created_at, l.seq, m.category AS map_category
FROM ledger l LEFT JOIN w ON w.account_id = l.account_id AND w.id = l.id
LEFT JOIN m ON m.account_id = l.account_id AND m.merchant = l.merchant
"""


def spread_corrections(ledger: DataFrame, corrections: DataFrame) -> DataFrame:
    """Payments that take the category people chose for their merchant.

    Per account and exact merchant the latest valid correction counts. Payments
    that a person decided keep their category. Withdrawals neither give nor take
    one: their merchant says nothing about it. Returns only payments that change,
    with the correction's source_id, corrected_at and seq.
    """
    withdrawal = F.coalesce(F.col("reason") == F.lit(vocab.REASON_WITHDRAWAL), F.lit(False))
    distinct = corrections.dropDuplicates().filter(is_category(F.col("category")))
    valid = distinct.withColumnsRenamed({"category": "_category", "seq": "_seq"}).join(
        ledger.select("account_id", "id", "merchant", withdrawal.alias("_out")), ["account_id", "id"]).checkpoint()
    chosen = valid.filter("NOT _out").groupBy("account_id", "merchant").agg(
        F.max(F.struct("_seq", "_category", "id", "corrected_at")).alias("_fix"))
    human = F.coalesce(F.col("reason") == F.lit(vocab.REASON_HUMAN), F.lit(False))
    others = ledger.filter(~withdrawal & ~human).join(valid.select("account_id", "id"), ["account_id", "id"], "left_anti")
    same = (F.col("decision") == F.lit(vocab.CONFIRM)) & F.col("category").eqNullSafe(F.col("_fix._category"))
    return others.join(chosen, ["account_id", "merchant"]).filter(~same).select(
        "id", "account_id", "merchant", "amount", F.col("category").alias("old_category"), F.col("decision").alias("old_decision"),
        F.col("_fix._category").alias("category"), F.col("_fix.id").alias("source_id"), "_fix.corrected_at", F.col("_fix._seq").alias("seq"))


SPREAD_CORRECTIONS_SQL = """
WITH v AS (
  SELECT DISTINCT c.*, l.merchant, l.reason FROM corrections c JOIN ledger l ON l.account_id = c.account_id AND l.id = c.id
  WHERE c.category IN ('음식점','카페','베이커리','편의점','쇼핑','의류','식료품','교육','여가/오락','의료','미용','교통','여행','기타')
),
w AS (
  SELECT account_id, merchant, arg_max(category, seq) AS category, arg_max(id, seq) AS source_id
  FROM v WHERE reason IS DISTINCT FROM '가맹점 정보 없음 — 계좌 출금/충전 알림이라 자동 판단 불가' GROUP BY 1, 2
)
SELECT l.id, l.account_id, l.merchant, l.amount, l.category AS old_category, l.decision AS old_decision, w.category, source_id
FROM ledger l JOIN w USING (account_id, merchant)
WHERE (l.reason IS NULL OR l.reason NOT IN ('가맹점 정보 없음 — 계좌 출금/충전 알림이라 자동 판단 불가', '사람이 직접 지정'))
  AND NOT EXISTS (SELECT 1 FROM v WHERE v.account_id = l.account_id AND v.id = l.id)
  AND NOT (l.decision = 'confirm' AND l.category IS NOT DISTINCT FROM w.category)
"""


def get_transactions(ledger: DataFrame, requested: DataFrame) -> DataFrame:
    """Ledger rows for each requested (account_id, id), whatever their
    decision; ``found`` is false for ids the account does not have."""
    keys = requested.select("account_id", "id").distinct()
    rows = ledger.select("account_id", "id", "merchant", "amount", "category", "decision",
                         "created_at", F.lit(True).alias("_hit"))
    return keys.join(rows, ["account_id", "id"], "left").select(
        "account_id", "id", F.coalesce("_hit", F.lit(False)).alias("found"),
        "merchant", "amount", "category", "decision", "created_at",
    )


GET_TRANSACTIONS_SQL = """
SELECT k.account_id, k.id, l.id IS NOT NULL AS found, l.merchant, l.amount, l.category, l.decision, l.created_at
FROM (SELECT DISTINCT account_id, id FROM corrections) k
LEFT JOIN ledger l ON l.account_id = k.account_id AND l.id = k.id
"""


APPLY_CORRECTIONS_SQL = """
WITH c AS (SELECT DISTINCT * FROM corrections),
v AS (
  SELECT c.* FROM c JOIN ledger l ON l.account_id = c.account_id AND l.id = c.id
  WHERE c.category IN ('음식점','카페','베이커리','편의점','쇼핑','의류','식료품','교육','여가/오락','의료','미용','교통','여행','기타')
),
w AS (SELECT account_id, id, arg_max(category, seq) AS category FROM v GROUP BY 1, 2)
SELECT l.id, l.account_id, l.merchant, l.amount, w.category, 'confirm' AS decision,
       CAST(NULL AS DOUBLE) AS confidence, '사람이 직접 지정' AS reason, l.created_at
FROM ledger l JOIN w ON w.account_id = l.account_id AND w.id = l.id
"""


REJECTED_CORRECTIONS_SQL = """
WITH c AS (SELECT DISTINCT * FROM corrections)
SELECT c.id, c.account_id, c.category, c.corrected_at, c.seq,
  CASE WHEN c.category IS NULL OR c.category NOT IN
         ('음식점','카페','베이커리','편의점','쇼핑','의류','식료품','교육','여가/오락','의료','미용','교통','여행','기타')
       THEN 'unknown_category' ELSE 'unknown_id' END AS reject_reason
FROM c
WHERE c.category IS NULL
   OR c.category NOT IN ('음식점','카페','베이커리','편의점','쇼핑','의류','식료품','교육','여가/오락','의료','미용','교통','여행','기타')
   OR NOT EXISTS (SELECT 1 FROM ledger l WHERE l.account_id = c.account_id AND l.id = c.id)
"""
