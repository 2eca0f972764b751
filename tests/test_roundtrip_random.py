"""Randomized round trips: encode then parse change messages, write then read
export lines. Inputs are generated text, including quotes, pipes, commas and
line breaks."""

import datetime as dt

from hypothesis import HealthCheck, Phase, given, settings
from hypothesis import strategies as st

from reelstats import schemas
from reelstats.sources.export_file import encode_export, parse_export_lines
from reelstats.sources.messages import encode_changes, parse_changes

TEXT = st.text(alphabet=st.sampled_from(list('ab ,|"\n\r\'é漢0-9')), max_size=12)
IDS = st.one_of(st.none(), st.integers(min_value=-2**63, max_value=2**63 - 1))

CHANGE_ROWS = st.lists(
    st.tuples(st.integers(min_value=-2**63, max_value=2**63 - 1), TEXT, TEXT, IDS,
              st.one_of(st.none(), TEXT)),
    min_size=1, max_size=60, unique_by=lambda r: r[0],
)


@settings(max_examples=15, deadline=None, phases=[Phase.explicit, Phase.generate],
          suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(rows=CHANGE_ROWS)
def test_message_round_trip(spark, rows):
    changes = spark.createDataFrame(rows, schemas.CHANGES)
    events, rejects = parse_changes(encode_changes(changes))
    want = sorted((r for r in rows if r[3] is not None and r[4]), key=repr)
    assert sorted((tuple(r) for r in events.collect()), key=repr) == want
    assert rejects.count() == len(rows) - len(want)


SAFE_TEXT = st.text(alphabet=st.sampled_from(list('ab ,"\'é漢')), max_size=10)
GENRE = st.text(alphabet=st.sampled_from(list('ab "\'é')), min_size=1, max_size=6)
EXPORT_ROWS = st.lists(
    st.tuples(
        st.integers(min_value=-2**63, max_value=2**63 - 1),
        st.one_of(st.none(), SAFE_TEXT),
        st.one_of(st.none(), st.integers(min_value=-2**31, max_value=2**31 - 1)),
        st.lists(GENRE, min_size=1, max_size=3),
        st.integers(min_value=-2**63, max_value=2**63 - 1),
        st.one_of(st.none(), st.integers(min_value=0, max_value=10)),
        st.one_of(st.none(), SAFE_TEXT),
        st.one_of(st.none(), st.integers(min_value=-2**33, max_value=2**35)),
    ),
    min_size=1, max_size=40,
)


@settings(max_examples=15, deadline=None, phases=[Phase.explicit, Phase.generate],
          suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(rows=EXPORT_ROWS)
def test_export_round_trip(spark, rows):
    epoch = dt.datetime(1970, 1, 1)
    typed = [r[:7] + (None if r[7] is None else epoch + dt.timedelta(seconds=r[7]),) for r in rows]
    df = spark.createDataFrame(typed, schemas.EXPORT)
    lines, refused = encode_export(df)
    assert refused.count() == 0
    back, rejects = parse_export_lines(lines.select("value"))
    assert rejects.count() == 0

    def blank_to_null(v):
        return None if v == "" else v

    want = sorted(
        ((r[0], blank_to_null(r[1]), r[2], r[3], r[4], r[5], blank_to_null(r[6]), r[7])
         for r in typed),
        key=repr,
    )
    assert sorted((tuple(x) for x in back.collect()), key=repr) == want
