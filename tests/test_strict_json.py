"""What counts as one JSON message, and what its values look like. All lines are made up for the test."""

import pytest

from chaffsieve.sources import messages

GOOD = '{"uid":"1","body":"b"}'


@pytest.mark.parametrize("line", [
    GOOD + ',"x":{}', GOOD + ',"message":{"uid":"2","body":"c"}', GOOD + "} x", GOOD + " x", GOOD + GOOD, f"[{GOOD}]",
    GOOD + ',"end of message":"end of message"}', '{"uid":"1","body":NaN}', '{"uid":"1","body":01}',
])
def test_nothing_may_stand_beside_the_object(spark, line):
    frame = spark.createDataFrame([(1, line)], "line_id long, raw string")
    assert [r.reason for r in messages.scan_rejects(frame).collect()] == ["malformed"]
    assert messages.scan_messages(frame).count() == 0


def test_numbers_keep_their_digits(spark):
    values = {"1.50": "1.50", "1e3": "1e3", "-0": "-0", "12345678901234567890.10": "12345678901234567890.10", "7": "7",
              '"1.50"': "1.50", "true": "true", '"a \\"b\\": 1.50, -2e5"': 'a "b": 1.50, -2e5', '{"a":1.5}': '{"a":1.5}'}
    rows = [(i, f' {{"ext": [1.0, "2.0"], "uid" : {v}, "time":"12:30:00", "body": "{{1.0}}", "group_no":2.0}}') for i, v in enumerate(values)]
    got = messages.scan_messages(spark.createDataFrame(rows, "line_id long, raw string")).orderBy("line_id").collect()
    assert [r.uid for r in got] == list(values.values())
    assert {(r.time, r.body, r.group_no) for r in got} == {("12:30:00", "{1.0}", "2.0")}
    assert [r.raw for r in got] == [raw for _, raw in rows]


def test_elements_of_bundles(spark):
    twice = '{"uid":"1","uid":"2","body":"b"}'
    payloads = [f"[{GOOD}] x", f"[{GOOD}][{GOOD}]", f"[{GOOD}", GOOD, "[]", f'[{GOOD}],"x":[{GOOD}]',
                f'[1, "{{\\"uid\\":\\"9\\"}}", null, {twice}, "\\u007b}}", [], {{"uid":1.50}}]']
    frame = spark.createDataFrame(list(enumerate(payloads)), "bundle_id long, payload string")
    got = messages.unnest_json_arrays(frame).orderBy("pos").collect()
    assert [(r.bundle_id, r.pos, r.uid, r.body) for r in got] == [(6, 3, "2", "b"), (6, 6, "1.50", None)]
