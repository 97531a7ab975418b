"""Column functions against plain-Python versions over generated text."""

import datetime as dt
import re

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from profilekit.functions import age_years, email_domain, is_uuid, normalise_text_key

AS_OF = dt.date(2024, 6, 10)
UUID = re.compile(r"[0-9a-fA-F]{8}-[0-9a-fA-F]{4}-[0-9a-fA-F]{4}-[0-9a-fA-F]{4}-[0-9a-fA-F]{12}")
DATE = re.compile(r"([0-9]{4})-([0-9]{2})-([0-9]{2})(T.*)?", re.S)

hexchar = st.sampled_from("0123456789abcdefABCDEFg-{} ")
uuid_like = st.builds(
    lambda a, b, c, d, e, extra: f"{a}-{b}-{c}-{d}-{e}{extra}",
    *[st.text(hexchar, min_size=n - 1, max_size=n + 1) for n in (8, 4, 4, 4, 12)],
    st.sampled_from(["", "", "", "\n", " ", "}"]),
)
emails = st.one_of(st.none(), st.text(st.sampled_from("ab@. XY\t"), max_size=8))
dates = st.one_of(
    st.none(),
    st.builds(
        lambda y, m, d, tail: f"{y:04d}-{m:02d}-{d:02d}{tail}",
        st.integers(1900, 2100), st.integers(0, 13), st.integers(0, 32),
        st.sampled_from(["", "T12:00:00.000Z", "T", " ", "x", "T\n"]),
    ),
    st.text(st.sampled_from("0123456789-T/ "), max_size=12),
)
keys = st.one_of(st.none(), st.text(st.sampled_from("aBc \t\n"), max_size=6))


def py_domain(e):
    if e is None or "@" not in e:
        return ""
    return e.split("@")[1]


def py_age(s):
    if s is None:
        return None
    m = DATE.fullmatch(s)
    if not m:
        return None
    try:
        d = dt.date(int(m.group(1)), int(m.group(2)), int(m.group(3)))
    except ValueError:
        return None
    return int((AS_OF - d).days / 365)


def run(spark, values, expr, dtype="string"):
    df = spark.createDataFrame([(i, v) for i, v in enumerate(values)], f"i int, v {dtype}")
    return [r[0] for r in df.orderBy("i").select(expr(F.col("v"))).collect()]


@settings(max_examples=5, deadline=None)
@given(st.lists(uuid_like, min_size=1, max_size=100))
def test_is_uuid(spark, values):
    assert run(spark, values, is_uuid) == [bool(UUID.fullmatch(v)) for v in values]


@settings(max_examples=5, deadline=None)
@given(st.lists(emails, min_size=1, max_size=100))
def test_email_domain(spark, values):
    assert run(spark, values, email_domain) == [py_domain(v) for v in values]


@settings(max_examples=5, deadline=None)
@given(st.lists(dates, min_size=1, max_size=100))
def test_age_years(spark, values):
    assert run(spark, values, lambda c: age_years(c, AS_OF)) == [py_age(v) for v in values]


@settings(max_examples=5, deadline=None)
@given(st.lists(keys, min_size=1, max_size=100))
def test_normalise_text_key(spark, values):
    assert run(spark, values, normalise_text_key) == [None if v is None else v.strip().lower() for v in values]
