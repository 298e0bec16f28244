"""Texts survive a written and reread CSV file."""

from __future__ import annotations

import os
import tempfile

from pyspark.sql import types as T

from farebox.sources.sinks import write_csv
from farebox.sources.tables import read_csv_columns

# Made-up texts for the test, each with characters that a CSV file treats specially.
TEXTS = ["a@x", "a@x ", " a", "\t", "a,b", 'q"uo"te', '"', "line\nbreak", "end\n", "cr\rx", "crlf\r\nx", "São Paulo", "\\back\\", "#c", None]


def test_texts_survive(spark):
    folder = os.path.join(tempfile.mkdtemp(prefix="farebox-csv-"), "texts")
    write_csv(spark.createDataFrame(list(enumerate([*TEXTS, ""])), "k int, t string").repartition(3), folder)
    back = read_csv_columns(spark, folder, T.StructType().add("k", "integer").add("t", "string"))
    assert {r.k: r.t for r in back.collect()} == dict(enumerate([*TEXTS, None]))
