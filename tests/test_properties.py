"""Property tests: random payloads against the brute-force rules, and profile consistency."""

import json

from hypothesis import HealthCheck, Phase, given, settings
from hypothesis import strategies as st

from tests import brute_force as ref
from tidemark.operators import stream_rules
from tidemark.plans import ingest
from tidemark.presets import PROFILE_FIELDS

# Made-up field values: text with odd spacing, case, digits and line breaks,
# numbers, booleans, nulls and nested values.
_text = st.one_of(
    st.text(max_size=35),
    st.sampled_from(["male", "female", "other", "Male", "", " ", "a@b.co", "a@b.co\n", "x@y", "abc",
                     "2020-01-01T00:00:00.000Z", "2020-01-01T00:00:00Z", "２０２０-01-01T00:00:00.000Z"]),
)
_value = st.one_of(_text, st.integers(-5, 10**6), st.booleans(), st.none(), st.floats(allow_nan=False, allow_infinity=False, width=32),
                   st.lists(st.integers(), max_size=2), st.dictionaries(st.text(max_size=3), st.integers(), max_size=2))
_record = st.dictionaries(st.sampled_from(PROFILE_FIELDS + ("extra",)), _value, max_size=12)


@st.composite
def _payload(draw):
    rec = draw(_record)
    text = json.dumps(rec, ensure_ascii=draw(st.booleans()))
    cut = draw(st.sampled_from([None, None, None, 1, 5, -1]))
    if cut is not None:
        text = text[:cut]
    return text.encode("utf-8")


@settings(max_examples=3, deadline=None, suppress_health_check=list(HealthCheck), phases=[Phase.generate])
@given(st.lists(_payload(), min_size=50, max_size=120))
def test_random_payloads_decode_and_gate_like_brute_force(spark, payloads):
    df = spark.createDataFrame([(i, p) for i, p in enumerate(payloads)], "id int, value binary")
    flagged = stream_rules.with_gate_flags(stream_rules.decode_profiles(df, keep=("id",)))
    for r in flagged.collect():
        exp = ref.decode_message(payloads[r["id"]])
        assert r["corrupt"] == (exp is None), payloads[r["id"]]
        o = exp or {f: None for f in PROFILE_FIELDS}
        for f in PROFILE_FIELDS:
            if isinstance(o[f], str) and o[f] and o[f][0] in "[{":
                continue  # nested values: JSON text spacing is not fixed
            if isinstance(o[f], str) and o[f] and (o[f][0].isdigit() or o[f][0] == "-") and "." in o[f]:
                continue  # fractional numbers: rendering of the parsed number
            assert r[f] == o[f], (payloads[r["id"]], f)
        assert r["is_valid"] == ref.stream_valid(o), payloads[r["id"]]


def test_records_valid_on_ingest_are_valid_in_the_stream(spark, sf001):
    diff = ingest.validator_profile_diff(spark, sf001).collect()
    assert all(not r.ingest_valid and r.stream_valid for r in diff)
