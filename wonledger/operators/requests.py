"""Spending tool requests: aggregate (query_spending) and listing
(list_transactions) requests evaluated together.

Each request names an account, a period relative to its ``asked_at``, an
optional exact category and an optional case-insensitive merchant pattern.
A request is cut into *streams*: one per category of the account (or the
requested one) and, with a merchant pattern, one per matching merchant. A
stream's rows in [lo, hi) are counted by as-of lookups of running totals
(``prefix.totals_before``), and listings take the newest ranks of each
stream directly, so no request is ever paired with all rows of its account.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wonledger import vocab
from wonledger.functions import timecols
from wonledger.functions.lineage import ensure_checkpoint_dir
from wonledger.operators import ranking
from wonledger.operators.prefix import totals_before
from wonledger.operators.spend import merchant_matches, period_bounds, spend_rows
from wonledger.operators.textjoin import contains_join

DAY, HOUR = 86_400, 3_600
REQUEST_COLUMNS = ("request_id", "account_id", "tool", "period", "category", "merchant", "asked_at")


def request_error(tool: Column, period: Column, category: Column) -> Column:
    """First failing check, exact and case-sensitive, or null."""
    return (
        F.when(~F.coalesce(tool.isin(*vocab.TOOLS), F.lit(False)), F.lit("unknown_tool"))
        .when(~F.coalesce(period.isin(*vocab.PERIODS), F.lit(False)), F.lit("unknown_period"))
        .when(category.isNotNull() & ~category.isin(*vocab.CATEGORIES), F.lit("unknown_category"))
    )


def with_bounds(requests: DataFrame, now: str = "asked_at") -> DataFrame:
    """Add ``lo``/``hi`` (null = unbounded) for valid periods."""
    lo = F.lit(None).cast("timestamp")
    hi = F.lit(None).cast("timestamp")
    for p in vocab.PERIODS:
        a, b = period_bounds(p, F.col(now))
        is_p = F.col("period") == F.lit(p)
        lo = F.when(is_p, a if a is not None else F.lit(None).cast("timestamp")).otherwise(lo)
        hi = F.when(is_p, b if b is not None else F.lit(None).cast("timestamp")).otherwise(hi)
    return requests.withColumn("lo", lo).withColumn("hi", hi)


def longest_piece(pattern: Column) -> Column:
    """The longest part of a LIKE pattern without wildcards and backslashes."""
    pieces = F.transform(F.split(pattern, r"[%_\\]"), lambda p: F.struct(F.char_length(p).alias("n"), p.alias("piece")))
    return F.array_max(pieces)["piece"]


def _stream(category: str, merchant: str | None = None) -> Column:
    """A stream as a 64-bit hash, so that rows carry a number and not its names
    from step to step. Without ``merchant`` it spans all merchants of the category."""
    name = [] if merchant is None else [F.col(merchant)]
    return F.xxhash64(F.lit(len(name)), "account_id", category, *name)


def streams(spend: DataFrame, requests: DataFrame) -> DataFrame:
    """(request_id, lo, hi, stream, category) per stream.

    Only (account, category) and (account, merchant, category) combinations that
    have spend rows are listed. Accounts, requests and streams grow together, and
    Spark would take them for small and broadcast them, so joins merge.
    """
    has_pattern = F.col("merchant").isNotNull() & (F.col("merchant") != F.lit(""))
    plain = requests.filter(~has_pattern)
    patterned = requests.filter(has_pattern)
    cats = spend.select("account_id", F.col("category").alias("_c")).distinct()
    by_cat = plain.join(cats.hint("merge"), "account_id").filter(
        F.col("category").isNull() | (F.col("category") == F.col("_c"))
    ).select("request_id", "lo", "hi", _stream("_c").alias("stream"), F.col("_c").alias("scat"))
    merchants = spend.select("account_id", F.col("merchant").alias("_m"), F.col("category").alias("_c")).distinct().withColumn(
        "_name", F.lower("_m"))
    merchants = merchants.join(patterned.select("account_id").distinct().hint("merge"), "account_id", "left_semi")
    # A matching name holds every literal piece of the pattern, so the longest piece finds the names to compare.
    patterned = patterned.withColumn("_piece", longest_piece(F.lower("merchant")))
    near = contains_join(merchants.select("account_id", "_name").distinct(), "_name",
                         patterned.select("account_id", "_piece").distinct(), "_piece", keys=["account_id"])
    by_merchant = patterned.join(near.hint("merge"), ["account_id", "_piece"]).join(merchants.hint("merge"), ["account_id", "_name"]).filter(
        (F.col("category").isNull() | (F.col("category") == F.col("_c")))
        & merchant_matches(F.col("_m"), F.col("merchant"))
    ).select("request_id", "lo", "hi", _stream("_c", "_m").alias("stream"), F.col("_c").alias("scat"))
    return by_cat.unionByName(by_merchant)


def _stream_rows(spend: DataFrame) -> DataFrame:
    """Each spend row in its two streams: of its category, and of its merchant there."""
    return spend.select(F.explode(F.array(_stream("category"), _stream("category", "merchant"))).alias("stream"),
                        "merchant", "created_at", "amount", "seq", "id")


def stream_counts(spend: DataFrame, requests: DataFrame) -> DataFrame:
    """Per stream: sum and count of rows in [lo, hi), and the counts of rows
    before lo and before hi (the stream's rank interval).

    Both bounds of every stream are looked up in one as-of pass over the
    spend rows in both of their streams."""
    ensure_checkpoint_dir(requests.sparkSession)
    st = streams(spend, requests).checkpoint()
    points = st.select("request_id", "stream", "scat", F.lit("hi").alias("edge"), F.col("hi").alias("at")).unionByName(
        st.filter(F.col("lo").isNotNull()).select("request_id", "stream", "scat", F.lit("lo").alias("edge"),
                                                  F.col("lo").alias("at"))
    )
    got = totals_before(_stream_rows(spend), points, ["stream"])
    edge = F.col("edge")
    per_stream = got.groupBy("request_id", "stream", "scat").agg(
        F.sum(F.when(edge == "hi", F.col("sum_before"))).alias("s_hi"),
        F.sum(F.when(edge == "hi", F.col("count_before"))).alias("n_hi"),
        F.coalesce(F.sum(F.when(edge == "lo", F.col("sum_before"))), F.lit(0).cast("long")).alias("s_lo"),
        F.coalesce(F.sum(F.when(edge == "lo", F.col("count_before"))), F.lit(0).cast("long")).alias("n_lo"),
    )
    return (
        per_stream
        .withColumn("total", F.col("s_hi") - F.col("s_lo"))
        .withColumn("count", F.col("n_hi") - F.col("n_lo"))
    )


def range_totals(spend: DataFrame, requests: DataFrame) -> DataFrame:
    """Per (request_id, category): total and count of matching spend rows."""
    return stream_counts(spend, requests).groupBy("request_id", F.col("scat").alias("category")).agg(
        F.sum("total").alias("total"), F.sum("count").alias("count")
    )


def list_rows(spend: DataFrame, requests: DataFrame, limit: int = vocab.MAX_LISTED,
              counts: DataFrame | None = None) -> DataFrame:
    """The newest ``limit`` matching rows per request (by created_at, then
    seq), with ``truncated`` when more than ``limit`` rows match.

    Each stream contributes at most ``limit`` + 1 of its newest ranks inside
    the range, joined to the rows by (stream, rank); the per-request merge
    is then a bounded top-k.
    """
    if counts is None:
        counts = stream_counts(spend, requests)
    else:
        counts = counts.join(requests.select("request_id").hint("merge"), "request_id", "left_semi")
    order = [F.asc("created_at"), F.asc("seq")]
    found = counts.filter(F.col("count") > 0)
    ranked = ranking.bucketed_rank(
        _stream_rows(spend), ["stream"], order, timecols.local_date(F.col("created_at"), "UTC"),
        bucket_descending=False, rank_col="srank",
        only=found.groupBy("stream").agg(F.min(F.greatest(F.col("n_lo") + 1, F.col("n_hi") - F.lit(limit))).alias("first"),
                                         F.max("n_hi").alias("last")),
    )
    want = found.select(
        "request_id", "stream", "scat",
        F.explode(F.sequence(
            F.greatest(F.col("n_lo") + 1, F.col("n_hi") - F.lit(limit)), F.col("n_hi")
        ).cast("array<int>")).alias("srank"),
    )
    picked = want.join(ranked.hint("merge"), ["stream", "srank"])
    totals = counts.groupBy("request_id").agg(F.sum("count").alias("_matching"))
    top = ranking.top_k(picked, ["request_id"], [F.desc("created_at"), F.desc("seq")], limit)
    return top.join(totals.hint("merge"), "request_id").select(
        "request_id", "rank", "id", "merchant", "amount", F.col("scat").alias("category"), "created_at",
        (F.col("_matching") > F.lit(limit)).alias("truncated"),
    )


def matching_highlights(ledger: DataFrame, requests: DataFrame) -> DataFrame:
    """Per valid request with matching spend rows: ``top`` (merchant and amount
    of the largest payment, the newest of equals), the ``weekday`` with most
    payments (UTC label, first by code point among equals) and ``listed``, the
    number of rows. All matching rows count, not only those a listing shows.

    No request is paired with all rows of its account: whole days between its
    bounds are read from sums per day, whole hours of the bounds' days from sums per
    hour, and only the bounds' own hours row by row."""
    ensure_checkpoint_dir(requests.sparkSession)
    valid = with_bounds(requests.filter(request_error(F.col("tool"), F.col("period"), F.col("category")).isNull()))
    spend = spend_rows(ledger)
    asked = streams(spend, valid).checkpoint()
    keys = ["stream"]

    def unit(ts: str, seconds: int) -> Column:
        return F.floor(F.unix_seconds(ts) / seconds)

    def between(value: Column, seconds: int) -> Column:
        return (F.coalesce(value > unit("lo", seconds), F.lit(True))) & (F.coalesce(value < unit("hi", seconds), F.lit(True)))

    def at_bounds(seconds: int, name: str) -> DataFrame:
        return asked.select("*", F.explode(F.array_distinct(F.array_compact(F.array(unit("lo", seconds), unit("hi", seconds))))).alias(name))

    labels = F.array(*[F.lit(d) for d in vocab.WEEKDAY_LABELS])
    rows = _stream_rows(spend).join(asked.select(*keys).distinct().hint("merge"), keys, "left_semi").select(
        *keys, "created_at", unit("created_at", DAY).alias("_day"), unit("created_at", HOUR).alias("_hour"),
        F.element_at(labels, timecols.local_weekday(F.col("created_at"), "UTC") + 1).alias("weekday"),
        F.struct("amount", "created_at", "seq", "merchant").alias("top"), F.lit(1).cast("long").alias("listed"))
    both = [F.max("top").alias("top"), F.sum("listed").alias("listed")]
    hours = rows.groupBy(*keys, "weekday", "_day", "_hour").agg(*both)
    days = hours.groupBy(*keys, "weekday", "_day").agg(*both)
    in_range = F.coalesce(F.col("created_at") >= F.col("lo"), F.lit(True)) & F.coalesce(F.col("created_at") < F.col("hi"), F.lit(True))
    parts = (
        asked.join(days.hint("merge"), keys).filter(between(F.col("_day"), DAY)),
        at_bounds(DAY, "_day").join(hours.hint("merge"), [*keys, "_day"]).filter(between(F.col("_hour"), HOUR)),
        at_bounds(HOUR, "_hour").join(rows.hint("merge"), [*keys, "_hour"]).filter(in_range),
    )
    whole, edge_hours, edge_rows = [p.select("request_id", "weekday", "top", "listed") for p in parts]
    per_weekday = whole.union(edge_hours).union(edge_rows).groupBy("request_id", "weekday").agg(*both)
    return per_weekday.groupBy("request_id").agg(
        F.max("top").alias("top"), F.min_by("weekday", F.struct(-F.col("listed"), "weekday")).alias("weekday"),
        F.sum("listed").alias("listed"))


def evaluate_requests(ledger: DataFrame, requests: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(answers, listings) for a table of requests.

    The checked requests and the per-stream counts are checkpointed (the
    session needs a checkpoint directory): both outputs read them, and the
    caller's request table is not recomputed per branch.

    answers: request_id, account_id, ok, error, total, count, truncated.
    listings: list_transactions rows of valid listing requests.
    """
    spend = spend_rows(ledger)
    checked = requests.withColumn(
        "error", request_error(F.col("tool"), F.col("period"), F.col("category"))
    )
    ensure_checkpoint_dir(requests.sparkSession)
    checked = checked.checkpoint()
    valid = with_bounds(checked.filter(F.col("error").isNull()))
    counts = stream_counts(spend, valid).checkpoint()
    sums = counts.groupBy("request_id").agg(F.sum("total").alias("_t"), F.sum("count").alias("_n"))
    is_list = F.col("tool") == F.lit("list_transactions")
    limit = vocab.MAX_LISTED
    n = F.coalesce(F.col("_n"), F.lit(0).cast("long"))
    answers = checked.join(sums.hint("merge"), "request_id", "left").select(
        "request_id", "account_id",
        F.col("error").isNull().alias("ok"),
        "error",
        F.when(F.col("error").isNull() & ~is_list, F.coalesce(F.col("_t"), F.lit(0).cast("long"))).alias("total"),
        F.when(F.col("error").isNull(), F.when(is_list, F.least(n, F.lit(limit).cast("long"))).otherwise(n))
        .alias("count"),
        F.when(F.col("error").isNull() & is_list, n > F.lit(limit)).alias("truncated"),
    )
    listings = list_rows(spend, valid.filter(F.col("tool") == F.lit("list_transactions")), limit, counts)
    labels = F.array(*[F.lit(x) for x in vocab.WEEKDAY_LABELS])
    utc_day = timecols.local_date(F.col("created_at"), "UTC")
    listings = listings.select(
        "request_id", "rank", "id", "merchant", "amount", "category",
        F.date_format(utc_day, "yyyy-MM-dd").alias("date"),
        F.element_at(labels, F.weekday(utc_day) + 1).alias("weekday"),
        "truncated",
    )
    return answers, listings


_CATS_SQL = "('음식점','카페','베이커리','편의점','쇼핑','의류','식료품','교육','여가/오락','의료','미용','교통','여행','기타')"

REQUEST_MATCHES_SQL = f"""
WITH r AS (
  SELECT *, CASE
    WHEN tool IS NULL OR tool NOT IN ('query_spending', 'list_transactions') THEN 'unknown_tool'
    WHEN period IS NULL OR period NOT IN ('this_week','last_week','this_month','last_month','all') THEN 'unknown_period'
    WHEN category IS NOT NULL AND category NOT IN {_CATS_SQL} THEN 'unknown_category' END AS error
  FROM spend_requests
),
m AS (
  SELECT r.request_id, l.id, l.merchant, l.amount, l.category, l.created_at, l.seq
  FROM r JOIN ledger l ON l.account_id = r.account_id
  WHERE r.error IS NULL AND l.decision = 'confirm' AND l.category IS NOT NULL
    AND (r.category IS NULL OR l.category = r.category)
    AND (r.merchant IS NULL OR r.merchant = ''
         OR l.merchant ILIKE '%' || regexp_replace(r.merchant, '\\\\([^%_\\\\])', '\\1', 'g') || '%' ESCAPE '\\')
    AND CASE r.period
      WHEN 'this_week' THEN l.created_at >= r.asked_at - INTERVAL 7 DAY
      WHEN 'last_week' THEN l.created_at >= r.asked_at - INTERVAL 14 DAY AND l.created_at < r.asked_at - INTERVAL 7 DAY
      WHEN 'this_month' THEN date_trunc('month', l.created_at AT TIME ZONE 'UTC') = date_trunc('month', r.asked_at AT TIME ZONE 'UTC')
      WHEN 'last_month' THEN date_trunc('month', l.created_at AT TIME ZONE 'UTC') = date_trunc('month', r.asked_at AT TIME ZONE 'UTC') - INTERVAL 1 MONTH
      ELSE TRUE END
)
"""

ANSWER_REQUESTS_SQL = REQUEST_MATCHES_SQL + """
, agg AS (SELECT request_id, SUM(amount) AS t, COUNT(*) AS n FROM m GROUP BY 1)
SELECT r.request_id, r.account_id, r.error IS NULL AS ok, r.error,
  CAST(CASE WHEN r.error IS NULL AND r.tool = 'query_spending' THEN COALESCE(agg.t, 0) END AS BIGINT) AS total,
  CAST(CASE WHEN r.error IS NULL THEN CASE WHEN r.tool = 'list_transactions' THEN LEAST(COALESCE(agg.n, 0), 200)
       ELSE COALESCE(agg.n, 0) END END AS BIGINT) AS count,
  CASE WHEN r.error IS NULL AND r.tool = 'list_transactions' THEN COALESCE(agg.n, 0) > 200 END AS truncated
FROM r LEFT JOIN agg USING (request_id)
"""

LIST_TRANSACTIONS_SQL = REQUEST_MATCHES_SQL + """
, lm AS (SELECT m.* FROM m JOIN r USING (request_id) WHERE r.tool = 'list_transactions'),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY request_id ORDER BY created_at DESC, seq DESC) AS rk,
         COUNT(*) OVER (PARTITION BY request_id) AS total_n
  FROM lm
)
SELECT request_id, CAST(rk AS INTEGER) AS rank, id, merchant, amount, category,
       strftime(created_at AT TIME ZONE 'UTC', '%Y-%m-%d') AS date,
       ['월','화','수','목','금','토','일'][isodow(created_at AT TIME ZONE 'UTC')] AS weekday,
       total_n > 200 AS truncated
FROM ranked WHERE rk <= 200
"""
