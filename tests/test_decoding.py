"""Exact decoding of message bodies: one JSON value, whole CSV documents, long fractions."""

from pyspark.sql import functions as F

from moodlake.functions import codec
from moodlake.functions.csvdoc import parse_csv_records
from moodlake.functions.dates import parse_instant
from moodlake.operators.messages import POST_HEADER, split_post_documents


def test_a_body_is_one_json_value(spark):
    cases = {'{"a":1}': None, ' {"a":"]}"} \n': None, '{"a":1}{"b":2}': "not_json", '{"a":1}\n{"b":2}': "not_json",
             '{"title":"x"} }': "not_json", '{"a":1},{"b":2}': "not_json", "1 2": "not_json", "[1][2]": "not_json",
             "[1,2]": "not_object", "null": "not_object", '"x"': "not_object", " ": "not_json", "{bad": "not_json"}
    rows = spark.createDataFrame([(t, bytearray(t.encode())) for t in cases], "text string, value binary")
    got = {r.text: r.reason for r in rows.select("text", codec.json_object_reason("value").alias("reason")).collect()}
    assert got == cases


def test_csv_documents_keep_long_fields_and_line_ends(spark):
    long = "x" * 200_000
    assert parse_csv_records(f'{long},"a\rb"\r\nc,d\n', 2) == [[long, "a\rb"], ["c", "d"]]
    assert parse_csv_records("a,b\rc,d\n", 2) is None
    line = ",".join("0123456789")
    bodies = [f"{POST_HEADER}\n{line}\n", f"{POST_HEADER}\r\n{line}\r\n", f"{POST_HEADER}x\n{line}\n"]
    rows = spark.createDataFrame([(i, bytearray(b.encode())) for i, b in enumerate(bodies)], "i int, value binary")
    got = {r.i: (r.reason, r.records) for r in split_post_documents(rows).collect()}
    assert got == {0: (None, [list("0123456789")]), 1: (None, [list("0123456789")]), 2: ("bad_header", None)}


def test_long_fractions(spark):
    rows = spark.createDataFrame([("2026-03-01T00:00:00.123456789012Z",)], "t string")
    assert rows.select(F.date_format(parse_instant("t"), "ss.SSSSSS")).first()[0] == "00.123456"
