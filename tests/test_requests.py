"""Request-log merges on small made-up request logs (names and emails are invented)."""

import datetime as dt

from pyspark.sql import functions as F

from stridelake.functions.json_text import lone_json
from stridelake.sources.tables import API_REQUESTS, USERS

T0 = dt.datetime(2026, 6, 1, tzinfo=dt.timezone.utc)


def _req(spark, rows):
    return spark.createDataFrame([(rid, uid, kind, body, T0 + dt.timedelta(minutes=m)) for rid, uid, kind, body, m in rows], API_REQUESTS)


def _users(spark, rows):
    return spark.createDataFrame([(i, u, e, r, T0, T0) for i, u, e, r in rows], USERS)


def test_a_body_is_one_json_value(spark):
    texts = ['{"a":1}', ' [1, 2] ', "null", '{"a":1} xyz', "1 2", "1,2", "1] x", "1}", "1}]", "", "{bad", '{"a":1,"a":2}', None]
    frame = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "i int, t string")
    read = frame.select("i", lone_json(F.col("t")).cast("string").alias("v"), lone_json(F.col("t")).isNotNull().alias("ok")).orderBy("i").collect()
    assert [r.ok for r in read] == [True] * 3 + [False] * 8 + [True, False]
    assert read[11].v == '{"a":2}'
