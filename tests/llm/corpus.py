"""Small document tables for the corpus operators, and plain-Python word splitting."""

import re

TABLE = "doc_id long, text string, lang string, source string, n_chars long"

ALNUM_WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
SPACED_WORD = re.compile(r"[^\x20\x09-\x0D]+")


def lower(text):
    return re.sub("[A-Z]+", lambda m: m[0].lower(), text or "")


def documents(spark, texts, source="web", first=1):
    """Documents from texts (made up by the tests), numbered from ``first``."""
    rows = [(first + i, t, "en", source, None if t is None else len(t)) for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, TABLE)


#: Made-up texts with the odd shapes that corpora hold: null, empty, blank, repeated, long, not ASCII.
ODD_TEXTS = [None, "", " \n\t ", "one", "ONE two", "été ÉTÉ 日本語 ½", "same text here\nsame text here\n\nsame text here",
             "a\x00b\x0bc d e f g", "x" * 5000, "word " * 3000, "same text here\nsame text here\n\nsame text here",
             "😀 emoji, and\r\nlines\r\n" * 30, "#*$% &|<> 1,000.5"]


def by_id(df):
    return {row["doc_id"]: row.asDict() for row in df.collect()}


def all_texts(spark, folder):
    """Documents of a folder of tables with the odd texts added."""
    table = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text", "lang", "source", "n_chars")
    return table.unionByName(documents(spark, ODD_TEXTS, first=10_000_000))
