"""Questions answered by rule or from a model's turns."""

import os

import pytest

from oracle import assert_same
from wonledger.operators import dialogues
from wonledger.plans import questions


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_responses_match_sql(spark, data_dir, folder):
    base = os.path.join(data_dir, folder)
    assert_same(questions.question_responses(spark, base), base, dialogues.QUESTION_RESPONSES_SQL)


def test_how_dialogues_end(spark):
    # Made-up model turns.
    good, cut = ("query_spending", '{"period": "all"}'), ("query_spending", '{"period": "all"')
    turns = [
        (1, 1, "<think>a\nb</think> 답 <think>c", None),
        (2, 1, None, [good]), (2, 2, None, []),
        (3, 1, None, [good]),
        (4, 1, "x", [good, cut]), (4, 2, "답", None),
        (5, 1, None, [good]), (5, 2, None, [good]), (5, 3, None, [good]), (5, 4, "답", None),
        (6, 1, None, [("delete_all", "{}")]),
        (7, 1, None, [good]), (7, 2, None, [good]), (7, 3, None, [("query_spending", "[]")]),
        (8, 2, "답", None),
    ]
    frame = spark.createDataFrame(turns + turns[:2], "question_id long, step int, content string, "
                                                     "tool_calls array<struct<name:string,arguments:string>>")
    asked = spark.range(1, 10).toDF("question_id")
    found = {r.question_id: (r.answer, r.error, r.steps) for r in dialogues.dialogue_ends(asked, dialogues.read_turns(frame)).collect()}
    assert found == {
        1: ("답 <think>c", None, 1), 2: ("", None, 2), 3: (None, "model_unavailable", 1), 4: (None, "bad_call", 1),
        5: (None, "too_complex", 3), 6: (None, "bad_call", 1), 7: (None, "bad_call", 3),
        8: (None, "model_unavailable", 0), 9: (None, "model_unavailable", 0),
    }


def test_call_arguments():
    assert dialogues.call_arguments('{"period": "all", "merchant": null, "other": 1}') == {"period": "all", "merchant": None}
    assert dialogues.call_arguments('{"category": 5}') == {"category": "5"}
    assert [dialogues.call_arguments(t) for t in (None, "", "null", "[]", "{} x", '{"period": "\\ud800"}')] == [None] * 6
