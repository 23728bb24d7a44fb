"""Track the trains on one route from arrival predictions that have no train number.

Each prediction is converted to an *offset*: the time its train would have been at the route's first station, assuming
typical running times. An on-time train has a constant offset across stations and polls, and a delay increases it.
Trains do not overtake, so they are matched one-to-one by sequence alignment: first between stations within a poll,
then between polls. Each poll depends on the previous one, so each route and day is processed in a single task.
"""

from __future__ import annotations

from collections import Counter, namedtuple
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from itertools import groupby
from operator import attrgetter

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from citytide.operators.workers import find_run_starts, register_module_by_value

STOP_CALLS_SCHEMA = """first_call bigint, stop_no int, previous string, station string, arrival bigint, hop_s bigint,
    reports bigint, countdown_error_s bigint"""

# A route's stations are polled within seconds of each other, so a longer gap starts a new poll.
POLL_GAP_S = 20

# Running time between adjacent stations, in seconds: the minimum, and the default when no countdown is available.
SHORTEST_HOP_S, USUAL_HOP_S = 30, 120

# Prediction error margin: fixed seconds plus a fraction of the countdown. Position-only predictions get twice the
# fixed margin.
_MARGIN_S, _MARGIN_SHARE = 45, 0.1

# Matching costs, as negative log-likelihoods, for a train that enters or leaves the route, one that is held, and one
# that is missing from a board that should list it.
_ENDS, _HELD, _MISSING = 0.5, 2.0, 4.0

# A vanished train expires once it is this overdue at its last station. Equal to the longest possible countdown.
_OVERDUE_S = 3600

# One prediction, or a whole route section's predictions with an array per field. Tuples sort into tracking order.
_Sighting = namedtuple("_Sighting", "poll stop made offset row margin seconds")


@dataclass
class _TrainState:
    """The state of a train in one poll, with the prediction ``rows`` assigned to it so far."""

    rows: list[int]
    seen: int
    stop: (
        int  # first station that lists the train; offset and margin are measured there
    )
    offset: float
    margin: float
    passed: int  # last polled station before `stop`, or -1
    far_offset: float = 0  # offset at the last station that lists the train
    has_countdown: bool = False
    has_vanished: bool = (
        False  # dropped off the boards early, as happens when a countdown gets too long to display
    )


def _match_in_order(
    left: Sequence, right: Sequence, score_fn: Callable
) -> list[tuple[int, int]]:
    """Align two sequences, returning the order-preserving index pairs with the highest total score."""
    best = [(0.0, ())] * (len(right) + 1)
    for i, left_item in enumerate(left):
        diagonal = current_best = best[0]
        for j, right_item in enumerate(right):
            above = best[j + 1]
            if above > current_best:
                current_best = above
            total = diagonal[0] + score_fn(left_item, right_item)
            if total > current_best[0]:
                current_best = (total, (*diagonal[1], (i, j)))
            diagonal, best[j + 1] = above, current_best
    return list(best[-1][1])


def _lines(stations: list[str], next_stations: list[str | None]) -> Iterator[list[str]]:
    """Yield route sections as stations in travel order, longest first. A section ends at any never-polled station."""
    hop_counts = Counter(
        hop for hop in zip(stations, next_stations) if hop[1] is not None
    )
    successors = dict(sorted(hop_counts, key=lambda hop: (hop_counts[hop], hop)))
    remaining = set(stations)

    def trace_path(station: str) -> list[str]:
        path = {}
        while station in remaining and station not in path:
            path[station], station = None, successors.get(station)
        return list(path)

    for start in sorted(
        remaining, key=lambda station: (-len(trace_path(station)), station)
    ):
        if section := trace_path(start):
            remaining -= set(section)
            yield section


def _estimate_running_times(
    polls: np.ndarray, stops: np.ndarray, due: np.ndarray, num_stations: int
) -> np.ndarray:
    """Estimate the seconds from the first station to each station, using same-poll countdowns at adjacent stations."""
    # Encode countdowns as complex numbers so they sort by board, then by due time.
    countdowns = np.sort(
        (polls * (num_stations + 1) + stops + 1j * due)[~np.isnan(due)]
    )
    deltas = (
        np.append(countdowns, -1)[
            np.searchsorted(countdowns, countdowns + 1 + 1j * SHORTEST_HOP_S)
        ]
        - countdowns
    )
    hops = np.sort(
        (countdowns.real % (num_stations + 1) + 1j * deltas.imag)[deltas.real == 1]
    )
    run_starts = find_run_starts(hops.real)
    counts = np.diff(run_starts, append=len(hops))
    medians = (
        hops[run_starts + (counts - 1) // 2] + hops[run_starts + counts // 2]
    ) / 2
    hop_times = np.full(num_stations - 1, float(USUAL_HOP_S))
    hop_times[medians.real.astype(int)] = medians.imag
    return np.append(0, hop_times.cumsum())


def _chain_poll_predictions(predictions: list[_Sighting]) -> list[_TrainState]:
    """Group one poll's predictions into trains by matching them from station to station."""

    def score_match(train: _TrainState, prediction: _Sighting) -> float:
        delay = prediction.offset - train.far_offset
        return max(
            1 - abs(delay) / max(prediction.margin, train.margin),
            1e-3 / (1 + delay) if delay > 0 else 0,
        )

    trains, prev_stop = [], -1
    for (stop, predicted_at), board in groupby(predictions, attrgetter("stop", "made")):
        board = list(board)
        trains.sort(key=attrgetter("far_offset"))
        assigned = {
            j: trains[i] for i, j in _match_in_order(trains, board, score_match)
        }
        for j, prediction in enumerate(board):
            if j not in assigned:
                assigned[j] = _TrainState(
                    [],
                    predicted_at,
                    stop,
                    prediction.offset,
                    prediction.margin,
                    min(prev_stop, stop - 1),
                )
                trains.append(assigned[j])
            assigned[j].rows.append(prediction.row)
            assigned[j].far_offset = prediction.offset
            assigned[j].has_countdown |= prediction.seconds >= 0
        prev_stop = stop
    return sorted(trains, key=attrgetter("offset"))


def _track_journeys(
    predictions: _Sighting, running_times: np.ndarray
) -> list[list[int]]:
    """Return the row indices of each journey along one route section."""
    # The -inf sentinel represents the non-existent station before the first.
    padded_times = [-np.inf, *running_times.tolist()]
    last_poll_at = -np.inf

    def compute_unmatched_cost(old: _TrainState, new: _TrainState) -> float:
        is_en_route = old.offset + padded_times[-1] > new.seen
        was_en_route = padded_times[new.stop] > new.seen - last_poll_at
        return (_MISSING if is_en_route else _ENDS) + (
            _MISSING if was_en_route else _ENDS
        )

    def score_progress(old: _TrainState, new: _TrainState) -> float:
        delay = new.offset - old.offset
        margin = max(old.margin, new.margin)
        cost = (delay / margin) ** 2
        if 0 < delay <= new.seen - old.seen + margin:
            cost = min(cost, _HELD + delay / _OVERDUE_S)
        is_too_far = old.offset + padded_times[new.passed + 1] > new.seen + margin
        return (
            compute_unmatched_cost(old, new)
            - cost
            - _MISSING * is_too_far
            - _ENDS * (old.seen < last_poll_at)
        )

    def score_announced_delay(old: _TrainState, new: _TrainState) -> float:
        """Score a match as an announced delay, since a countdown can increase by any amount between polls."""
        delay = new.offset - old.offset
        is_feasible = new.has_countdown and delay > 0 and new.stop >= old.stop
        return (
            compute_unmatched_cost(old, new) - _MISSING + 1 / (1 + delay)
            if is_feasible
            else 0
        )

    journeys, active = [], []
    ordered = sorted(map(_Sighting, *(values.tolist() for values in predictions)))
    for _, poll in groupby(ordered, attrgetter("poll")):
        observed = unmatched = _chain_poll_predictions(list(poll))
        for score_fn in (score_progress, score_announced_delay):
            matches = dict(_match_in_order(active, unmatched, score_fn))
            for i, j in matches.items():
                active[i].rows += unmatched[j].rows
                unmatched[j].rows = active[i].rows
            active = [train for i, train in enumerate(active) if i not in matches]
            unmatched = [
                train for j, train in enumerate(unmatched) if j not in matches.values()
            ]
        journeys += [train.rows for train in unmatched]
        last_poll_at = min(train.seen for train in observed)
        for train in active:
            train.has_vanished |= (
                train.has_countdown
                and train.offset + padded_times[-1] > last_poll_at + train.margin
            )
        unexpired = [
            train
            for train in active
            if train.offset + padded_times[-1] + _OVERDUE_S * train.has_vanished
            > last_poll_at
        ]
        active = sorted(unexpired + observed, key=attrgetter("offset"))
    return journeys


def track_trains(predictions: pa.Table) -> pa.Table:
    """Add a ``journey`` ID, ``stop`` index and ``due`` time (in seconds) to one route's predictions.

    Each prediction has a ``station``, a ``next_station``, the time in seconds at which it was ``made``, and either a
    countdown in ``seconds`` or the train's distance in ``stops``.
    """
    sort_keys = ("made", "station", "seconds", "stops", "next_station")
    predictions = predictions.sort_by([(name, "ascending") for name in sort_keys])
    numeric_cols = [
        predictions[name].to_numpy() for name in ("made", "seconds", "stops")
    ]
    polls = np.cumsum(
        np.diff(numeric_cols[0], prepend=numeric_cols[0][:1]) > POLL_GAP_S
    )
    output_cols = np.zeros((3, len(predictions)), np.int64)
    journey_id = 0
    for section in _lines(
        predictions["station"].to_pylist(), predictions["next_station"].to_pylist()
    ):
        stop_indices = (
            pc.index_in(predictions["station"], pa.array(section))
            .fill_null(-1)
            .to_numpy()
        )
        rows = np.flatnonzero(stop_indices >= 0)
        poll, stop, predicted_at, seconds, stops_away = (
            values[rows] for values in (polls, stop_indices, *numeric_cols)
        )
        running_times = _estimate_running_times(
            poll, stop, predicted_at + seconds, len(section)
        )
        position = stop - stops_away
        is_position_only = np.isnan(seconds)
        elapsed = (
            np.interp(position, range(len(section)), running_times)
            + position.clip(max=0) * USUAL_HOP_S
        )
        due = predicted_at + np.where(
            is_position_only, running_times[stop] - elapsed, seconds
        )
        margin = np.where(
            is_position_only, 2 * _MARGIN_S, _MARGIN_S + _MARGIN_SHARE * seconds
        )
        output_cols[1:, rows] = stop, due.round()
        for journey in _track_journeys(
            _Sighting(
                poll,
                stop,
                predicted_at,
                due - running_times[stop],
                rows,
                margin,
                seconds,
            ),
            running_times,
        ):
            output_cols[0, journey] = journey_id = journey_id + 1
    return pa.table(
        [*predictions.columns, *output_cols],
        [*predictions.column_names, "journey", "stop", "due"],
    )


def extract_stop_calls(tracked: pa.Table) -> pa.Table:
    """Aggregate :func:`track_trains` output into :data:`STOP_CALLS_SCHEMA`: one row per journey and stop, in order.

    The arrival time is when the train was first seen at the station, falling back to the latest prediction. A journey
    is identified by ``first_call``, the 1-based index of its first call. The maximum ``train_id`` among each call's
    predictions is appended as the last column.
    """
    tracked = tracked.sort_by(
        [(name, "ascending") for name in ("journey", "stop", "made", "due")]
    )
    columns = ("journey", "stop", "made", "due", "seconds", "stops", "reports")
    journey, stop, predicted_at, due, seconds, stops_away, reports = (
        tracked[name].to_numpy() for name in columns
    )
    first_rows = find_run_starts(journey, stop)
    last_rows = np.append(first_rows[1:], len(tracked)) - 1

    def find_first_or_last(mask: np.ndarray) -> np.ndarray:
        """Return the index of each call's first row that matches ``mask``, or its last row if none does."""
        matches = np.flatnonzero(np.append(mask, True))
        return np.minimum(matches[np.searchsorted(matches, first_rows)], last_rows)

    at_station_rows = find_first_or_last(stops_away == 0)
    countdown_rows = find_first_or_last(~np.isnan(seconds))
    arrival = np.where(
        stops_away[at_station_rows] == 0, predicted_at[at_station_rows], due[last_rows]
    )
    journey_starts = find_run_starts(journey[first_rows])
    first_call = np.repeat(
        journey_starts, np.diff(journey_starts, append=len(first_rows))
    )
    call_indices = np.arange(len(first_rows))
    is_first = call_indices == first_call
    train_ids = pa.table(
        {
            "call": np.repeat(call_indices, last_rows - first_rows + 1),
            "train_id": tracked["train_id"],
        }
    )
    train_ids = train_ids.sort_by([("call", "ascending"), ("train_id", "descending")])
    return pa.table(
        {
            "first_call": first_call + 1,
            "stop_no": (call_indices - first_call + 1).astype(np.int32),
            "previous": tracked["station"].take(
                pa.array(np.roll(first_rows, 1), mask=is_first)
            ),
            "station": tracked["station"].take(first_rows),
            "arrival": arrival,
            "hop_s": pa.array(arrival - np.roll(arrival, 1), mask=is_first),
            "reports": np.add.reduceat(reports, first_rows),
            "countdown_error_s": pa.array(
                arrival - due[countdown_rows],
                mask=predicted_at[countdown_rows] == predicted_at[last_rows],
            ),
            "train_id": train_ids["train_id"].take(first_rows),
        }
    )


def extract_route_stop_calls(predictions: pa.Table, keys: Sequence[str]) -> pa.Table:
    """Track one route's predictions, apply :func:`extract_stop_calls` and prepend the grouping ``keys``."""
    calls = extract_stop_calls(track_trains(predictions.drop_columns(list(keys))))
    key_cols = [pa.repeat(predictions[key][0], len(calls)) for key in keys]
    return pa.table([*key_cols, *calls.columns], [*keys, *calls.column_names])


register_module_by_value(__name__)
