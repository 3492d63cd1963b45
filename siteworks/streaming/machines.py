"""The site's ordered decision rules as per-key machines (see :mod:`siteworks.streaming.ordered`)."""

from __future__ import annotations

import pandas as pd

from siteworks.streaming.ordered import event_micros


class SeatAdmission:
    """Per session: confirm or reject book requests against capacity; cancellations free seats.

    Rows carry ``pre`` (a verdict decided without state: missing, bad_email,
    no_session) and ``capacity``.  State is the set of email keys holding a
    confirmed seat, so it is bounded by the session's capacity.
    """

    def initial(self):
        return set()

    def step(self, seats: set, rows: pd.DataFrame):
        outcomes = []
        for action, key, cap, pre in zip(rows["action"], rows["email_key"], rows["capacity"], rows["pre"]):
            if action == "book":
                if isinstance(pre, str):
                    outcomes.append(pre)
                elif len(seats) >= int(cap):
                    outcomes.append("full")
                elif key in seats:
                    outcomes.append("duplicate")
                else:
                    seats.add(key)
                    outcomes.append("confirmed")
            elif isinstance(key, str) and key in seats:
                seats.discard(key)
                outcomes.append("cancelled")
            else:
                outcomes.append("ignored")
        out = pd.DataFrame({"request_id": rows["request_id"], "session_id": rows["session_id"],
                            "action": rows["action"], "outcome": outcomes, "email_key": rows["email_key"],
                            "requested_at": pd.to_datetime(rows["requested_at"])})
        return out, seats

    def expires(self, seats: set) -> None:
        """A confirmed seat counts until it is cancelled."""


class RateLimit:
    """The first event opens a window [t, t + window]; an event strictly after its end opens
    the next.  In each window the first ``limit`` pass, the next is a marker, the rest drop."""

    def __init__(self, limit: int, window_seconds: int, id_col: str, key_col: str, time_col: str):
        self.limit, self.window = limit, window_seconds * 1_000_000
        self.id_col, self.key_col, self.time_col = id_col, key_col, time_col

    def initial(self):
        return (None, 0)

    def step(self, state, rows: pd.DataFrame):
        opened, n = state
        outcomes = []
        for t in event_micros(rows[self.time_col]):
            if opened is None or t > opened + self.window:
                opened, n = int(t), 0
            n += 1
            outcomes.append("pass" if n <= self.limit else ("marker" if n == self.limit + 1 else "drop"))
        out = pd.DataFrame({self.id_col: rows[self.id_col], self.key_col: rows[self.key_col], "outcome": outcomes})
        return out, (opened, n)

    def expires(self, state) -> int | None:
        return None if state[0] is None else state[0] + self.window + 1


class VoteCooldown:
    """Accept a voter's vote when there is no earlier accepted one or ``cooldown`` has passed
    since the last accepted vote; rejected votes do not restart the cooldown."""

    def __init__(self, cooldown_seconds: int):
        self.cooldown = cooldown_seconds * 1_000_000

    def initial(self):
        return None

    def step(self, last, rows: pd.DataFrame):
        accepted = []
        for t, voter in zip(event_micros(rows["date_created"]), rows["voter"]):
            if voter is None or (isinstance(voter, float) and pd.isna(voter)):
                accepted.append(True)
            elif last is None or t - last >= self.cooldown:
                last = int(t)
                accepted.append(True)
            else:
                accepted.append(False)
        out = pd.DataFrame({"entry_id": rows["entry_id"], "form_id": rows["form_id"], "accepted": accepted})
        return out, last

    def expires(self, last) -> int | None:
        return None if last is None else last + self.cooldown


class DailyQuota:
    """Running bytes per (user, day); exceeded only strictly above the limit, reported
    use capped at the limit."""

    def __init__(self, limit: int):
        self.limit = limit

    def initial(self):
        return 0, None

    def step(self, state, rows: pd.DataFrame):
        used, ends = state
        running = used + rows["bytes"].astype("int64").cumsum()
        out = pd.DataFrame({"event_id": rows["event_id"], "user_id": rows["user_id"], "day": rows["day"],
                            "used": running, "exceeded": running > self.limit,
                            "reported": running.clip(upper=self.limit)})
        if len(rows):
            used, ends = int(running.iloc[-1]), int(event_micros(rows["day"]).iloc[0]) + 86_400_000_000
        return out, (used, ends)

    def expires(self, state) -> int | None:
        """No event of a day comes after its end."""
        return state[1]
