"""Streams read a message table whole, whether it is one file or a folder; text
that ends in a line break does not parse."""

import os

from pyspark.sql import functions as F

from dispatchlens.functions.csvtext import strip_cr
from dispatchlens.functions.parsing import strict_hour
from dispatchlens.plans import streams


def test_folder_and_file_give_the_same_volume(spark, data_root, tmp_path):
    data = os.path.join(data_root, "sf0.001")
    table = spark.read.parquet(f"{data}/feed_messages.parquet")
    table.repartition(3).write.parquet(f"{tmp_path}/feed_messages.parquet")
    volume = lambda folder: sorted(map(tuple, streams.stream_volume_by_borough(spark, folder).collect()), key=str)
    assert volume(str(tmp_path)) == volume(data) != []


def test_trailing_line_breaks(spark):
    row = spark.range(1).select(strict_hour(F.lit("07:05:00\n")), strict_hour(F.lit("07:05:00")), strip_cr(F.lit("a\r\r"))).first()
    assert tuple(row) == (None, 7, "a\r")
