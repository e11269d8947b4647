"""The streaming state of one patient. All messages are made up for the test."""

import datetime as dt

import pandas as pd

from stridelake.streaming import state

NOON = dt.datetime(2026, 6, 1, 12, tzinfo=dt.timezone.utc)


class State:
    exists = hasTimedOut = False

    def getCurrentWatermarkMs(self):
        return 1 << 50

    def update(self, value):
        self.value = value

    def setTimeoutTimestamp(self, at):
        pass


def test_stream_state_hands_over_rows_in_parts():
    n = 3 * state.ROWS_AT_ONCE
    rows = pd.DataFrame({"partition": 0, "offset": range(n), "timestamp": pd.date_range(NOON, periods=n, freq="s"), "is_start": False, "samples": [[0.5]] * n})
    parts = list(state.advance((7,), iter([rows]), State()))
    assert len(parts) > 2 and max(map(len, parts)) <= state.ROWS_AT_ONCE + 1
    kinds = [kind for part in parts for kind in part["kind"]]
    assert kinds.count("message") == n and kinds.count("window") == n // 3000


def test_waiting_samples_are_kept_at_eight_bytes_each():
    class Early(State):
        def getCurrentWatermarkMs(self):
            return 0

    state_of_patient = Early()
    rows = pd.DataFrame({"partition": 0, "offset": [1], "timestamp": [NOON], "is_start": False, "samples": [[0.5, None, 2.0]]})
    assert list(state.advance((7,), iter([rows]), state_of_patient)) == []
    waiting = state_of_patient.value[-1][0]
    assert waiting.itemsize * len(waiting) == 24 and [waiting[0], waiting[2]] == [0.5, 2.0] and waiting[1] != waiting[1]
