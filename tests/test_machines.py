"""Property tests of the ordered decision machines against direct restatements of the rules."""

import datetime as dt

import pandas as pd
from hypothesis import given, settings
from hypothesis import strategies as st
from siteworks.streaming.machines import DailyQuota, RateLimit, SeatAdmission, VoteCooldown

T0 = dt.datetime(2025, 1, 1)


def _times(offsets):
    return pd.Series([T0 + dt.timedelta(seconds=s) for s in sorted(offsets)])


@settings(max_examples=150, deadline=None)
@given(st.lists(st.integers(0, 4 * 86400), max_size=40), st.integers(1, 5),
       st.lists(st.integers(1, 4), min_size=1, max_size=4))
def test_rate_limit_split_anywhere(offsets, limit, cuts):
    rows = pd.DataFrame({"view_id": range(len(offsets)), "form_id": 1, "date_created": _times(offsets)})
    m = RateLimit(limit, 86400, "view_id", "form_id", "date_created")
    whole, _ = m.step(m.initial(), rows)
    # the same rows fed in arbitrary consecutive chunks give the same outcomes
    state, parts, i = m.initial(), [], 0
    for c in cuts * 20:
        if i >= len(rows):
            break
        out, state = m.step(state, rows.iloc[i:i + c].reset_index(drop=True))
        parts.append(out)
        i += c
    if i < len(rows):
        out, state = m.step(state, rows.iloc[i:].reset_index(drop=True))
        parts.append(out)
    chunked = pd.concat(parts, ignore_index=True) if parts else whole
    assert list(chunked["outcome"]) == list(whole["outcome"])
    # restated rule
    opened, n, want = None, 0, []
    for s in sorted(offsets):
        if opened is None or s > opened + 86400:
            opened, n = s, 0
        n += 1
        want.append("pass" if n <= limit else ("marker" if n == limit + 1 else "drop"))
    assert list(whole["outcome"]) == want


@settings(max_examples=150, deadline=None)
@given(st.lists(st.integers(0, 5 * 3600), max_size=30), st.integers(1, 7200))
def test_vote_cooldown(offsets, cooldown):
    rows = pd.DataFrame({"entry_id": range(len(offsets)), "form_id": 81, "voter": "1.2.3.4",
                         "date_created": _times(offsets)})
    out, _ = VoteCooldown(cooldown).step(None, rows)
    last, want = None, []
    for s in sorted(offsets):
        ok = last is None or s - last >= cooldown
        want.append(ok)
        if ok:
            last = s
    assert list(out["accepted"]) == want


@settings(max_examples=150, deadline=None)
@given(st.lists(st.tuples(st.sampled_from(["book", "cancel"]), st.sampled_from(["a", "b", "c", "d"])), max_size=30),
       st.integers(1, 3))
def test_seats_never_exceed_capacity(requests, capacity):
    rows = pd.DataFrame({"request_id": range(len(requests)), "session_id": 1,
                         "action": [a for a, _ in requests], "email_key": [k for _, k in requests],
                         "capacity": capacity, "pre": None, "requested_at": _times(range(len(requests)))})
    out, seats = SeatAdmission().step(set(), rows)
    held = set()
    for (action, key), outcome in zip(requests, out["outcome"]):
        if outcome == "confirmed":
            assert key not in held and len(held) < capacity
            held.add(key)
        elif outcome == "cancelled":
            held.discard(key)
        assert len(held) <= capacity
    assert held == seats


@given(st.lists(st.integers(0, 500), max_size=30), st.integers(0, 2000))
def test_quota_running_sum(sizes, limit):
    rows = pd.DataFrame({"event_id": range(len(sizes)), "user_id": 1, "day": dt.date(2025, 1, 1), "bytes": sizes})
    out, (used, _) = DailyQuota(limit).step(DailyQuota(limit).initial(), rows)
    total = 0
    for s, u, ex, rep in zip(sizes, out["used"], out["exceeded"], out["reported"]):
        total += s
        assert (u, ex, rep) == (total, total > limit, min(total, limit))
    assert used == total
