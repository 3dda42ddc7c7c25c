from hypothesis import given
from hypothesis import strategies as st

from tocsin.streaming.timeline import PROBATION_BATCHES, Timeline

LEAD, DISORDER, TOMORROW = 10, 1, 1440


def take(timeline, *times):
    """Process a batch of event times and return the times from 0 to 2000 that it finalizes."""
    return expand_spans(timeline.take([(time, time, 1) for time in times])[0])


def expand_spans(spans):
    return [
        time for low, high in spans for time in range(max(low, 0), min(high, 2000) + 1)
    ]


def test_clock_jump_is_deferred_and_timeline_resumes_after_correction():
    timeline = Timeline(LEAD, DISORDER)
    assert take(timeline, 0, 1, 2) == [0, 1]
    assert timeline.take([(TOMORROW, TOMORROW + 30, 31)]) == (
        [],
        [(TOMORROW, TOMORROW + 30)],
    )
    assert take(timeline, 3, 4, TOMORROW + 31, TOMORROW + 32, TOMORROW + 33) == [2, 3]


def test_sustained_clock_jump_is_accepted_and_skipped_range_stays_open():
    timeline = Timeline(LEAD, DISORDER)
    take(timeline, 0, 1, 2)
    finalized = [
        take(timeline, TOMORROW + 5 * step) for step in range(PROBATION_BATCHES)
    ]
    assert finalized[:-1] == [[]] * (PROBATION_BATCHES - 1) and {
        2,
        TOMORROW,
        TOMORROW + 5,
    } <= set(finalized[-1])
    assert {30, 31} <= set(take(timeline, 30, 31, 32))


def test_minority_clock_skew_neither_advances_nor_stalls_timeline():
    timeline = Timeline(LEAD, DISORDER)
    finalized = [
        time
        for now in range(500, 530)
        for time in take(timeline, now - 400, now, now, now + TOMORROW)
    ]
    assert set(range(500, 529)) <= set(finalized) and max(finalized) == 528


@given(st.lists(st.lists(st.integers(0, 300), min_size=1, max_size=4), max_size=40))
def test_each_time_is_finalized_exactly_once_with_bounded_state(batches):
    timeline = Timeline(LEAD // 3, DISORDER)
    finalized = [time for batch in batches for time in take(timeline, *batch)]
    assert len(timeline.finished) <= 8
    assert (
        sorted(finalized + expand_spans(timeline.promise(2001))) == list(range(2001))
        and not timeline.stretches
    )


@given(st.lists(st.integers(0, 600), min_size=1), st.integers(1, 5))
def test_in_order_rows_are_never_late_regardless_of_gaps(times, batch_size):
    timeline = Timeline(LEAD, DISORDER)
    finalized = set()
    times = sorted(times)
    for start in range(0, len(times), batch_size):
        assert finalized.isdisjoint(times[start:])
        finalized.update(take(timeline, *times[start : start + batch_size]))
