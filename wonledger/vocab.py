"""Closed vocabularies and fixed texts shared by all jobs.

These values are part of the data contract with the ledger and the users of
the reports, so they are spelled out exactly as they are stored or shown.
"""

# The 14 spending categories, in display order.
CATEGORIES = (
    "음식점", "카페", "베이커리", "편의점", "쇼핑", "의류", "식료품",
    "교육", "여가/오락", "의료", "미용", "교통", "여행", "기타",
)
FALLBACK_CATEGORY = "기타"

# Ledger decisions and judge decisions.
CONFIRM = "confirm"
ESCALATE = "escalate"
SEARCH = "search"

# Ledger reasons written by the pipeline itself.
REASON_CACHE_HIT = "0차 정확 매칭"
REASON_WITHDRAWAL = "가맹점 정보 없음 — 계좌 출금/충전 알림이라 자동 판단 불가"
REASON_SEARCH_EXHAUSTED = "재시도 2회 초과"
REASON_HUMAN = "사람이 직접 지정"
REASON_SPREAD = "같은 가맹점의 수정 반영"
REASON_RULES = "키워드 규칙"

# Text the search step returns when no evidence keyword matches.
NO_SEARCH_RESULT = "검색 결과 없음"

# Capture gate statuses, in rule order.
STATUS_DUPLICATE = "duplicate"
STATUS_STALE = "stale"
STATUS_PARSE_FAILED = "parse_failed"
STATUS_ACCEPTED = "accepted"

# Review-queue reasons.
REVIEW_STALE = "stale_capture"
REVIEW_PARSE_FAIL = "ocr_parse_fail"
REVIEW_PARTIAL = "partial_parse_fail"
REVIEW_LLM_UNAVAILABLE = "llm_unavailable"

# A capture received more than this many seconds after it was taken is stale.
STALE_AFTER_SECONDS = 300

# Relative periods of spending questions, in their fixed order, and labels.
PERIODS = ("this_week", "last_week", "this_month", "last_month", "all")
PERIOD_LABELS = {
    "this_week": "이번 주",
    "last_week": "지난주",
    "this_month": "이번 달",
    "last_month": "지난달",
}

# Weekday labels, Monday first.
WEEKDAY_LABELS = ("월", "화", "수", "목", "금", "토", "일")

# Listing requests return at most this many rows.
MAX_LISTED = 200

# Alert and briefing texts.
ALERT_TITLE = "카테고리 확인 필요"
BRIEFING_EMPTY = "이번 주는 기록된 소비가 없어요."
BRIEFING_FAILED = "지금 AI 서비스에 문제가 있어서 요약 문장을 못 만들었어요. 아래 집계 숫자는 정상입니다."

# Dashboard calendar units are Korean local time; question periods are UTC.
REPORT_TZ = "Asia/Seoul"
QUERY_TZ = "UTC"

# Request tools a listing/aggregate request may name.
TOOLS = ("query_spending", "list_transactions")

# Hour ranges [start, end) used to give date-only history rows a time of day.
CATEGORY_HOUR_RANGES = {
    "카페": ((7, 11), (14, 17)),
    "베이커리": ((7, 10), (15, 18)),
    "음식점": ((11, 14), (17, 20)),
    "편의점": ((8, 23),),
    "쇼핑": ((12, 20),),
    "의류": ((12, 19),),
    "식료품": ((10, 20),),
    "교육": ((9, 18),),
    "여가/오락": ((13, 22),),
    "의료": ((9, 17),),
    "미용": ((10, 19),),
    "교통": ((7, 9), (17, 20)),
    "여행": ((6, 22),),
    "기타": ((9, 21),),
}
DEFAULT_HOUR_RANGES = ((9, 21),)
