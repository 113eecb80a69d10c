"""Small hand-made frames shared by the unit tests.

All rows are invented for the tests: the words, comments, prices and
headline lists are made up so that every expected value can be checked by
hand.
"""

from __future__ import annotations

import datetime as dt

LEXICON_ROWS = [
    # word, negative, positive, uncertainty, litigious
    ("FRAUD", 2009, 0, 0, 0),
    ("LOSS", 2009, 0, 0, 0),
    ("BAD", 2009, 0, 0, 0),
    ("bad", 2009, 0, 0, 0),
    ("GAIN", 0, 2009, 0, 0),
    ("MAY", 0, 0, 2009, 0),
    ("LAWSUIT", 2009, 0, 0, 2009),
    ("TOTAL", -2020, 0, 0, 0),
]
LEXICON_SCHEMA = "word string, negative int, positive int, uncertainty int, litigious int"

COMMENT_ROWS = [
    (dt.datetime(2022, 5, 8, 10, 0, 0), "Terra is a fraud, a total loss!"),
    (dt.datetime(2022, 5, 8, 23, 59, 59), "LUNA isn't bad. Bad, bad."),
    (dt.datetime(2022, 5, 9, 0, 0, 0), "Mediterranean gain"),
    (dt.datetime(2022, 5, 9, 8, 0, 0), "bitcoin loss"),
    (dt.datetime(2022, 5, 9, 9, 0, 0), None),
    (dt.datetime(2022, 5, 10, 12, 0, 0), "luna may face a lawsuit"),
    (None, "terra loss"),
]
COMMENT_SCHEMA = "comment_time timestamp_ntz, comment_text string"
KEYWORDS = ("terra", "luna")

PRICE_ROWS = [
    ("X", '"2022-05-08"', "64.0"),
    ("X", "2022-05-09 00:00:00", " 30.0 "),
    ("X", "2022-05-11T00:00:00Z", "1e0"),
]
PRICE_SCHEMA = "symbol string, date string, price string, export_name string"


def lexicon(spark):
    return spark.createDataFrame(LEXICON_ROWS, LEXICON_SCHEMA)


def comments(spark):
    return spark.createDataFrame(COMMENT_ROWS, COMMENT_SCHEMA)


def quotes(spark, extra=()):
    rows = [(*r, "export-a") for r in [*PRICE_ROWS, *extra]]
    return spark.createDataFrame(rows, PRICE_SCHEMA)
