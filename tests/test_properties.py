"""Property tests: the integer parser against an exact decimal reference,
and average ranks against a brute-force count, on generated values."""

from decimal import ROUND_HALF_UP, Decimal, InvalidOperation

from hypothesis import given, settings
from hypothesis import strategies as st

from quadro.functions import parse_int
from quadro.operators.stats import average_rank

NUMBERISH = st.one_of(
    st.integers(-10**12, 10**12).map(str),
    st.decimals(-10**6, 10**6, places=3, allow_nan=False, allow_infinity=False).map(str),
    st.text(alphabet="0123456789.,-+ eEx\t", max_size=8),
)


def _expected(text):
    t = text.strip(" \t\n\x0b\x0c\r")
    if not t or any(ch not in "0123456789.-+eE" for ch in t):
        return None
    try:
        d = Decimal(t)
    except InvalidOperation:
        return None
    if not d.is_finite() or abs(d) > 2**32:
        return None
    v = int(d.quantize(Decimal(1), rounding=ROUND_HALF_UP))
    return v if -2**31 <= v < 2**31 else None


@settings(max_examples=5, deadline=None)
@given(st.lists(NUMBERISH, min_size=50, max_size=200))
def test_parse_int_matches_decimal_reference(spark, values):
    df = spark.createDataFrame([(v,) for v in values], "v string")
    got = [r.x for r in df.select(parse_int("v").alias("x")).collect()]
    for v, g in zip(values, got):
        if "e" in v.lower():
            # exponent forms follow Spark's decimal parser: the exact value or NULL
            assert g is None or g == _expected(v)
        else:
            assert g == _expected(v), v


@settings(max_examples=5, deadline=None)
@given(st.lists(st.integers(0, 20), min_size=1, max_size=300))
def test_average_rank_matches_counting(spark, xs):
    df = spark.createDataFrame([(i, float(x)) for i, x in enumerate(xs)], "i int, x double")
    got = {r.i: r.rk for r in average_rank(df, "x", "rk").collect()}
    for i, x in enumerate(xs):
        below = sum(1 for y in xs if y < x)
        ties = sum(1 for y in xs if y == x)
        assert got[i] == below + (ties + 1) / 2
