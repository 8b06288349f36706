"""Line parsing and quarantine of landed participant JSON."""

from silt.plans import feed
from tests.conftest import assert_same_rows


def test_matches_sql(spark, tdir, duck):
    assert_same_rows(feed.participant_feed_scan_job(spark, tdir), duck, feed.PARTICIPANT_FEED_SCAN_SQL)


def test_line_cases(spark):
    # Made-up lines for the test, including broken ones.
    lines = [
        '{"userId": "u1", "recordKeeperId": "RK1", "planOwnerId": "007", "age": 40, "accounts": {"a": {"payoutAmount": 1.5}, "b": {"payoutAmount": null}}}',
        '{"userId": 12, "age": "40", "extra": [1, 2]}',
        '{"userId": "u3", "age": 4',
        '',
        '   {"userId": "u5", "age": 4.0}  \r',
        '[1, 2]',
        '{"userId": "u7"} trailing',
    ]
    df = spark.createDataFrame([("f", i + 1, s) for i, s in enumerate(lines)], "file_key string, line_no int, line string")
    got = {r.line_no: (r.status, r.userId, r.planOwnerId, r.age, r.payout_total) for r in feed.parse_lines(df).collect()}
    assert got == {
        1: ("parsed", "u1", "007", 40, 1.5),
        2: ("parsed", None, None, None, None),
        3: ("quarantined", None, None, None, None),
        4: ("quarantined", None, None, None, None),
        5: ("parsed", "u5", None, None, None),
        6: ("quarantined", None, None, None, None),
        7: ("quarantined", None, None, None, None),
    }
    recs = feed.parsed_records(feed.scan_lines(df)).collect()
    assert sorted(r.line_no for r in recs) == [1, 2, 5]
    assert [r.line_no for r in feed.quarantined_lines(feed.scan_lines(df)).collect()] == [3, 4, 6, 7]


def test_only_one_whole_object_is_a_record(spark):
    spark.conf.unset("spark.sql.variant.allowDuplicateKeys")  # the result must not depend on the session
    # Deliberately malformed lines.
    lines = {'{"userId":"a"}': True, '{"userId":"a"}{"userId":"b"}': False, '{"userId":"a"} junk }': False,
             '{"userId":"a"},{"userId":"b"}': False, '{"userId":"a","userId":"b"}': True, '[{"userId":"a"}]': False, '{}': True,
             '{"userId":"a"}] }': False, '{"userId":"a"}], "x":{"b":1}': False, '{"userId":"a"}}': False, '{"userId":"a"}, "y":{}': False}
    rows = spark.createDataFrame([(line, 1, line) for line in lines], "file_key string, line_no int, line string")
    assert {r.file_key: r.status == "parsed" for r in feed.parse_lines(rows).collect()} == lines
    assert {r.userId for r in feed.parse_lines(rows).where("status = 'parsed'").collect()} <= {"a", "b", None}
