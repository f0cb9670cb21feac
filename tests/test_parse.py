"""Trace lines and feed messages: what parses, what is set aside, and the file names."""

import pytest
from pyspark.errors import PySparkException

from fleettrace.operators.feed import decode_messages, quarantine_messages
from fleettrace.operators.parse import parse_pings, quarantine_trace_lines
from fleettrace.sources.traces import read_trace_files, read_trace_lines

# Made-up trace lines covering every way a line can be good or bad.
LINES = [
    ("traces/a b+c.txt", "37.75 -122.40 0 1211184000", True),
    ("traces/a b+c.txt", "37.75 -122.40 0 1211184000 extra", True),
    ("traces/a b+c.txt", "37.75 -122.40 0 1211184000 ", True),
    ("traces/a b+c.txt", "37.75 -122.40 1 99999999", True),
    ("traces/a b+c.txt", "37.75 -122.40 1 2211878234", True),
    ("traces/a b+c.txt", "0.00000 0.00000 0 1211184001", True),
    ("traces/new_été.txt", "-37 122 0 -5", True),
    ("traces/x.txt.txt", "1.5 2.5 0 7", True),
    ("traces/a b+c.txt", "", False),
    ("traces/a b+c.txt", "   ", False),
    ("traces/a b+c.txt", "37.75 -122.40 0", False),
    ("traces/a b+c.txt", "37.75,-122.40,0,1211184000", False),
    ("traces/a b+c.txt", "37.75  -122.40 0 1211184000", False),
    ("traces/a b+c.txt", "lat lng occ ts", False),
    ("traces/a b+c.txt", "37.75 -122.40 0 12e8", False),
    ("traces/a b+c.txt", "37. -122.40 0 1211184000", False),
    ("traces/a b+c.txt", ".5 -122.40 0 1211184000", False),
    ("traces/a b+c.txt", "+37.5 -122.40 0 1211184000", False),
    ("traces/a b+c.txt", "37.5 -122.40 3000000000 1211184000", False),
    ("traces/a b+c.txt", "37.5 -122.40 0 99999999999999999999", False),
    ("traces/a b+c.txt", "xxxxxxxxxxxxxxxxxxxxxxxxxxxx37.5 -122.40 0 1211184000", False),
    ("traces/_cabs.txt", "a b+c", None),
]


@pytest.fixture()
def lines(spark):
    return spark.createDataFrame([(p, l) for p, l, _ in LINES], "path string, line string")


def test_good_lines_parse_and_bad_lines_are_quarantined(lines):
    good = parse_pings(lines).collect()
    bad = quarantine_trace_lines(lines).collect()
    assert len(good) == sum(1 for *_, ok in LINES if ok is True)
    assert sorted(r.line for r in bad) == sorted(l for _, l, ok in LINES if ok is False)
    ids = {r.cab_id for r in good}
    assert ids == {"a b+c", "new_été", "x.txt"}
    big = [r for r in good if r.ts == 2211878234]
    assert big and big[0].occ == 1
    assert any(r.ts == -5 and r.lat == -37.0 for r in good)


def test_every_trace_line_is_read_except_the_index(lines):
    rows = read_trace_lines(lines).collect()
    assert len(rows) == len(LINES) - 1
    assert all(r.cab_id != "_cabs" for r in rows)


def test_strict_mode_fails_on_a_bad_line(lines):
    with pytest.raises(PySparkException, match="unparsable trace line"):
        parse_pings(lines, on_error="fail").collect()


def test_strict_mode_passes_clean_input(spark):
    clean = spark.createDataFrame([("traces/a.txt", "1.0 2.0 0 5")], "path string, line string")
    assert parse_pings(clean, on_error="fail").count() == 1


def test_text_files_with_odd_names(spark, scratch):
    for name in ("a b+c.txt", "new_été.txt", "_cabs.txt"):
        with open(f"{scratch}/{name}", "w", encoding="utf-8") as f:
            f.write("37.75 -122.40 0 1211184000\r\n37.76 -122.41 1 1211184060\n")
    pings = parse_pings(read_trace_files(spark, scratch + "/*"))
    assert sorted({r.cab_id for r in pings.collect()}) == ["a b+c", "new_été"]
    assert pings.count() == 4


# Made-up topic messages, one per decoding rule.
MESSAGES = [
    ("cab", "cab,37.75,-122.40,0,1211184000", True),
    ("cab", "(cab,37.75,-122.40,0,1211184000)", True),
    ("cab 1 2", "cab,37.75,-122.40,0,1211184000,junk", True),
    (None, "cab,37.75,-122.40,0,1211184000,", True),
    # Only a matching pair of brackets is removed, so this cab id is "(cab".
    ("cab", "(cab,37.75,-122.40,0,1211184000", True),
    ("cab", None, False),
    ("cab", ",37.75,-122.40,0,1211184000", False),
    ("cab", "cab,37.75,-122.40,0", False),
    ("cab", "cab,37.75,-122.40,x,1211184000", False),
    ("cab", "cab, 37.75,-122.40,0,1211184000", False),
    ("cab", "cab,37.75,-122.40,0,1211184000junk", False),
]


def test_messages_decode_or_are_set_aside(spark):
    rows = [(k, v, "t", 0, i, None) for i, (k, v, _) in enumerate(MESSAGES)]
    msgs = spark.createDataFrame(rows, "key string, value string, topic string, partition int, "
                                       "offset bigint, timestamp timestamp_ntz")
    decoded = {r.offset for r in decode_messages(msgs).collect()}
    rejected = {r.offset for r in quarantine_messages(msgs).collect()}
    assert decoded == {i for i, m in enumerate(MESSAGES) if m[2]}
    assert rejected == {i for i, m in enumerate(MESSAGES) if not m[2]}
    assert sorted(r.cab_id for r in decode_messages(msgs).select("cab_id").distinct().collect()) == ["(cab", "cab"]
