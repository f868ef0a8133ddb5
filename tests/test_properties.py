"""Property tests: strict parsing and exact percentiles against plain-Python statements of the rules."""

import datetime as dt
import math
import re

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import types as T

from payprep.operators.quantiles import bracketed_quantiles
from payprep.sources.parsing import typed_field

SETTINGS = settings(max_examples=12, deadline=None, suppress_health_check=list(HealthCheck))

TOKENS = st.one_of(
    st.integers(min_value=-(2**64), max_value=2**64).map(str),
    st.sampled_from(["", '""', '"12"', "+7", "-0", "12.0", "7.5", ".5", "5.", "NaN", "nan", "abc", "n/a",
                     "NULL", "-", "T-88", " 5", "5 ", "1e5", "2147483648", "-2147483649", '"', '"7.25"']),
    st.text(alphabet="0123456789.+-\"aN ", max_size=8),
)


def unwrap(token: str) -> str:
    return token[1:-1] if len(token) >= 2 and token.startswith('"') and token.endswith('"') else token


def expected(token: str, kind: str):
    """The rule as stated: unwrap, empty is missing, ids and integers are signed digits in range."""
    v = unwrap(token)
    if v == "":
        return None
    if kind in ("bigint", "int"):
        if not re.fullmatch(r"[+-]?[0-9]+", v):
            return None
        n = int(v)
        bound = 2**63 if kind == "bigint" else 2**31
        return n if -bound <= n < bound else None
    if v == "NaN":
        return "NaN"
    if re.fullmatch(r"[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)", v):
        return float(v)
    return None


@SETTINGS
@given(st.lists(TOKENS, min_size=1, max_size=40))
def test_strict_parsing(spark, tokens):
    df = spark.createDataFrame([(t,) for t in tokens], "t string")
    got = df.select(
        "t",
        typed_field(df["t"], T.LongType()).alias("b"),
        typed_field(df["t"], T.IntegerType()).alias("i"),
        typed_field(df["t"], T.DoubleType()).alias("d"),
    ).collect()
    for row in got:
        d = row["d"]
        d = "NaN" if isinstance(d, float) and math.isnan(d) else d
        assert (row["b"], row["i"], d) == (
            expected(row["t"], "bigint"),
            expected(row["t"], "int"),
            expected(row["t"], "double"),
        ), row["t"]


VALUES = st.one_of(
    st.none(),
    st.just(float("nan")),
    st.integers(min_value=-5, max_value=40).map(float),
    st.floats(min_value=-1e6, max_value=1e6, allow_nan=False),
)


def brute_force(values, p):
    finite = sorted(v for v in values if v is not None and not math.isnan(v))
    if not finite:
        return None, None
    k = max(1, math.ceil(round(p * len(finite), 9)))
    return finite[k - 1], finite[-1]


@SETTINGS
@given(
    st.dictionaries(st.integers(min_value=0, max_value=4), st.lists(VALUES, max_size=120), min_size=1, max_size=4),
    st.sampled_from([0.0, 0.5, 0.9, 0.99, 1.0]),
)
def test_bracketed_percentile_is_exact(spark, groups, p):
    rows = [(dt.date(2021, 6, 1 + g), v) for g, values in groups.items() for v in values]
    if not rows:
        return
    df = spark.createDataFrame(rows, "batch_date date, tx_amount double")
    # A coarse sketch makes the bracket wide and its edges land on ties.
    got = {
        r["batch_date"]: (r["quantile_value"], r["max_value"])
        for r in bracketed_quantiles(df, ["tx_amount"], p, accuracy=20).collect()
    }
    for g, values in groups.items():
        day = dt.date(2021, 6, 1 + g)
        if not values:
            continue
        assert got[day] == brute_force(values, p), (values, p)


@SETTINGS
@given(
    st.dictionaries(st.integers(min_value=0, max_value=3), st.lists(VALUES, max_size=150), min_size=1, max_size=3),
    st.sampled_from([0.0, 0.5, 0.99, 1.0]),
    st.sampled_from([1.0, 2.0, 100.0]),
)
def test_two_pass_outlier_counts_are_exact(spark, groups, p, factor):
    from payprep.operators import audit

    rows = [(dt.date(2021, 6, 1 + g), v) for g, values in groups.items() for v in values]
    if not rows:
        return
    df = spark.createDataFrame(rows, "batch_date date, tx_amount double")
    checks = [audit.nan_check("tx_amount"), audit.outlier_check("tx_amount", factor)]
    # A coarse sketch makes the bracket wide and its edges land on ties.
    fused = audit._two_pass_counts(df, checks, ["batch_date"], p, accuracy=20)
    got = {(r["batch_date"], r["check_name"]): r["n_bad"] for r in fused.collect()}
    for g, values in groups.items():
        if not values:
            continue
        day = dt.date(2021, 6, 1 + g)
        q, _ = brute_force(values, p)
        finite = [v for v in values if v is not None and not math.isnan(v)]
        want = 0 if q is None else sum(1 for v in finite if v > factor * q)
        assert got[(day, "outlier")] == want, (values, p, factor)
        assert got[(day, "nan")] == sum(1 for v in values if v is not None and math.isnan(v))
