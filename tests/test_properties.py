"""Properties of reply classification over randomly mutated replies (all made up for the test)."""

import datetime as dt
import json
import re

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from meteoflow.operators import replies as ops
from meteoflow.schemas import REPLIES_SCHEMA, REPLY_LEAVES
from tests.test_functions import good_body

_BLANK = re.compile(r"[ \t\n\x0b\f\r]*")


def python_reason(status, body):
    """The rejection rules written directly in Python, as an independent check."""
    if status is None:
        return "transport"
    if body is None or _BLANK.fullmatch(body):
        return "empty_body"
    try:
        doc = json.loads(body, parse_constant=lambda c: (_ for _ in ()).throw(ValueError(c)))
    except ValueError:
        return "not_json_object"
    if not isinstance(doc, dict):
        return "not_json_object"
    loc = doc.get("location")
    if not isinstance(loc, dict):
        return "error_message"
    lt = loc.get("localtime")
    if not isinstance(lt, str):
        return "missing_localtime"
    head = lt[:10]
    try:
        ok = re.fullmatch(r"[0-9]{4}-[0-9]{2}-[0-9]{2}", head) and dt.date.fromisoformat(head)
    except ValueError:
        ok = False
    if not ok:
        return "bad_localtime"
    for path, t in REPLY_LEAVES:
        node = doc
        for part in path.split("."):
            node = node.get(part) if isinstance(node, dict) else None
        if node is None:
            continue
        if t == "string" and not isinstance(node, str):
            return "bad_type"
        if t == "double" and (isinstance(node, bool) or not isinstance(node, (int, float))):
            return "bad_type"
        if t == "bigint" and (isinstance(node, bool) or not isinstance(node, int)):
            return "bad_type"
    return None


values = st.one_of(
    st.none(), st.booleans(), st.integers(-(2**62), 2**62),
    st.floats(allow_nan=False, allow_infinity=False, width=64), st.text(max_size=8),
    st.lists(st.integers(0, 9), max_size=3), st.dictionaries(st.sampled_from(["a", "b"]), st.integers(0, 9), max_size=2),
)
local_times = st.sampled_from(["2024-03-01 9:05", "2024-02-30 10:00", "2024-03-01", "garbage", "", "2024-3-1 10:00",
                               "2024-03-01 09:05:07", "9999-12-31 23:59"])
paths = st.sampled_from([p for p, _ in REPLY_LEAVES])


@st.composite
def replies(draw):
    doc = json.loads(good_body())
    for _ in range(draw(st.integers(0, 3))):
        kind = draw(st.integers(0, 4))
        path = draw(paths).split(".")
        node = doc
        for part in path[:-1]:
            node = node.get(part) if isinstance(node, dict) else None
        if not isinstance(node, dict):
            continue
        if kind == 0:
            node.pop(path[-1], None)
        elif kind == 1:
            node[path[-1]] = draw(values)
        elif kind == 2:
            if isinstance(doc.get("location"), dict):
                doc["location"]["localtime"] = draw(local_times)
        elif kind == 3:
            node["unknown_" + path[-1]] = draw(values)
        else:
            doc[draw(st.sampled_from(["location", "current"]))] = draw(values)
    text = json.dumps(doc, ensure_ascii=draw(st.booleans()), indent=draw(st.sampled_from([None, 2])))
    shape = draw(st.integers(0, 9))
    if shape == 0:
        text = text[: draw(st.integers(0, len(text) - 1))]
    elif shape == 1:
        text = "[" + text + "]"
    elif shape == 2:
        text = draw(st.sampled_from(["", "  \n", "<html>502</html>", '{"message": "over quota"}', "null", "42"]))
    status = None if draw(st.integers(0, 19)) == 0 else draw(st.sampled_from([200, 403, 429, 502]))
    return status, text


@settings(max_examples=10, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(replies(), min_size=1, max_size=60))
def test_every_reply_gets_the_reason_python_gives(spark, batch):
    rows = [(i, 1, "q", dt.datetime(2024, 1, 1), status, body, None) for i, (status, body) in enumerate(batch)]
    df = spark.createDataFrame(rows, REPLIES_SCHEMA)
    got = {r["seq"]: (r["accepted"], r["reason"]) for r in ops.split_bad_responses(df).collect()}
    assert len(got) == len(rows)
    for i, (status, body) in enumerate(batch):
        want = python_reason(status, body)
        assert got[i] == (want is None, want), (status, body)
    landed = ops.landed_rows(ops.classify_replies(df)).count()
    quarantined = ops.quarantined_replies(ops.classify_replies(df)).count()
    assert landed + quarantined == len(rows)
