"""Strict reading of JSON in answers and question lines. All texts are made up for the test."""

import pytest
from basketlens.sources.questions import parsed_lines

#: format hint, raw answer, converted, value, valid, formatted answer.
REPLIES = [
    ("list", '"a", "b"', False, '"\\"a\\", \\"b\\""', False, '"\\"a\\", \\"b\\""'),
    ("list", "[1] [2]", False, '"[1] [2]"', False, '"[1] [2]"'),
    ("list", "[100.0, 1.50]", True, "[100.0,1.5]", True, "[100.0,1.5]"),
    ("list", ' {"b": "x  y", "a": 2} ', True, '{"b":"x  y","a":2}', False, '[{"b":"x  y","a":2}]'),
    ("list", "0", True, "0", False, "[]"),
    ("{k: v}", '{"b": 1, "a": 2}', True, '{"b":1,"a":2}', True, '{"b":1,"a":2}'),
    ("{k: v}", '{"a": 1, "a": 2}', True, '{"a":2}', True, '{"a":2}'),
    ("{k: v}", "7", True, "7", False, '{"value":7}'),
    ("int", "1e20", True, "100000000000000000000", True, "100000000000000000000"),
    ("int", " -3.9 ", True, "-3", True, "-3"),
    ("int", "nan", False, '"nan"', False, '"nan"'),
    ("str", None, False, None, False, None),
]


@pytest.mark.parametrize(
    "raw,reason",
    [
        ('{"id":"a","question":"b"}', None),
        (' {"question":"b","id":"a"}\n', None),
        ('{"id":"x","id":"a","question":"b"}', None),
        ('{"id":"a","question":"b"} {"x":1}', "not a json object"),
        ('{"id":"a","question":"b"} junk }', "not a json object"),
        ('{"id":"a","question":"b"},{}', "not a json object"),
        ('{"id":"a","question":', "not a json object"),
        ('["a"]', "not a json object"),
        ('{"id":1,"question":"b"}', "missing id"),
        ('{"id":"a"}', "missing question"),
    ],
)
def test_question_lines_hold_exactly_one_object(spark, raw, reason):
    log = spark.createDataFrame([(1, None, raw)], "line_id long, received_at timestamp, raw string")
    row = parsed_lines(log).first()
    assert row.reason == reason
    assert reason or (row.question_id, row.question) == ("a", "b")
