"""Properties of the colour and balance pipelines against plain sequential folds."""

from hypothesis import given, settings
from hypothesis import strategies as st

from keyedflow.plans import balances, votes

from .conftest import in_buckets, make_log, spark_rows

USERS = ["ann", "ANN", "bo", "", "İz"]
COLOURS = ["red", "Blue", "GREEN", "pink", " red", ""]
vote_text = st.one_of(
    st.none(),
    st.builds(lambda u, c: f"{u},{c}", st.sampled_from(USERS), st.sampled_from(COLOURS)),
    st.sampled_from(["nocomma", ",", "a;red"]),
)


def fold_votes(records):
    """Sequential reading of the vote log: current colour per user and counts per colour."""
    current, colours, history = {}, set(), []
    counts = {}
    for off, text in sorted(dict(records).items()):
        if text is None or "," not in text:
            continue
        user = text.split(",")[0].lower()
        colour = (text.split(",") + [""])[1].upper()
        if colour not in ("RED", "BLUE", "GREEN"):
            continue
        colours.add(colour)
        prev = current.get(user)
        if prev == colour:
            continue
        current[user] = colour
        counts[colour] = counts.get(colour, 0) + 1
        history.append((off, colour, counts[colour]))
        if prev is not None:
            counts[prev] -= 1
            history.append((off, prev, counts[prev]))
    return {c: counts.get(c, 0) for c in colours}, history


@settings(max_examples=8, deadline=None)
@given(st.lists(st.tuples(st.integers(0, 60), vote_text), max_size=40, unique_by=lambda r: r[0]), st.integers(1, 5))
def test_colour_counts_equal_sequential_fold(spark, records, parts):
    redelivered = records + records[: len(records) // 3]
    log = make_log(spark, [(o, None, v) for o, v in redelivered]).repartition(parts)
    want_counts, want_history = fold_votes(records)
    got = dict(spark_rows(votes.favourite_color_counts(log)))
    assert got == want_counts
    assert all(n >= 0 for n in got.values())
    deltas = votes.color_changes(in_buckets(votes.valid_votes(log), "log_offset", 5))
    history = spark_rows(votes.color_count_history(deltas), ["log_offset", "color", "n"])
    assert history == sorted(want_history, key=repr)


@settings(max_examples=6, deadline=None)
@given(
    st.lists(
        st.tuples(st.integers(0, 80), st.sampled_from(["A", "a", "B", None]), st.one_of(st.none(), st.integers(-5, 2**31 - 1))),
        max_size=30,
        unique_by=lambda r: r[0],
    ),
    st.integers(1, 4),
)
def test_balances_equal_sequential_fold(spark, records, parts):
    rows = [(o, k, None if a is None else (0, f"n{o}", f"t{o}", a)) for o, k, a in records]
    log = make_log(spark, rows + rows[:3], balances_value_type()).repartition(parts)
    want = {}
    for o, k, a in sorted(records):
        if k is None or a is None:
            continue
        total = want.get(k, (None, None, None, 0))[3] + a
        want[k] = (0, f"n{o}", f"t{o}", total)
    got = spark_rows(balances.balances(balances.counted_deposits(log)))
    assert got == sorted(((k, *v) for k, v in want.items()), key=repr)


def balances_value_type():
    return "struct<id:int, customer_name:string, deposited_at:string, amount_deposited:int>"
