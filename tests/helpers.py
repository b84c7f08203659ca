"""Small-table builders and comparison helpers shared by the tests."""

import math

from grantlens.schema import FACT, RAW_EXTRACT
from grantlens.sources.extract import apply_null_tokens


def raw_lines(spark, rows):
    """An extract from dicts keyed by extract column (renamed spelling); others null."""
    names = [f.name for f in RAW_EXTRACT.fields]
    data = [tuple(r.get(n) for n in names) for r in rows]
    return apply_null_tokens(spark.createDataFrame(data, RAW_EXTRACT))


def fact_rows(spark, rows):
    """A typed fact table from dicts; missing columns are null."""
    names = [f.name for f in FACT.fields]
    return spark.createDataFrame([tuple(r.get(n) for n in names) for r in rows], FACT)


def norm(v):
    if isinstance(v, float):
        return "nan" if math.isnan(v) else float("%.9g" % v)
    if isinstance(v, (list, tuple)):
        return tuple(norm(x) for x in v)
    if hasattr(v, "asDict"):
        return tuple(norm(x) for x in v)
    if hasattr(v, "isoformat"):
        return v.replace(tzinfo=None).isoformat()
    return v


def rows_of(df):
    return sorted((tuple(norm(x) for x in r) for r in df.collect()), key=repr)


def tuples(rows):
    return sorted((tuple(norm(x) for x in r) for r in rows), key=repr)

