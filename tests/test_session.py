"""Helpers of the session."""

from stridelake.session import stage


def test_staged_tables_are_compressed_well(spark):
    assert all(".zstd." in name for name in stage(spark.range(10)).inputFiles())
