from collections import defaultdict, deque

import pytest
from straphanger.queries import taps as queries
from tests.support import assert_matches_sql


def simulate_seating_labels(rides):
    """Compute reference labels by replaying each trip with a FIFO queue of standing riders."""
    rides_by_trip, labels = defaultdict(list), {}
    for ride in rides:
        rides_by_trip[ride["trip_round_id"]].append(ride)
    for riders in rides_by_trip.values():
        event_times = {
            r[k] for r in riders for k in ("board_datetime", "alight_datetime") if r[k]
        }
        for rider in riders:
            board_time = rider["board_datetime"]
            alight_time = rider["alight_datetime"]
            rider["ends"] = (
                alight_time
                if alight_time and alight_time >= board_time
                else max(event_times)
            )
        seated, queue = [], deque()
        for now in sorted(event_times):
            previously_standing = list(queue)
            seated = [rider for rider in seated if rider["ends"] > now]
            queue = deque(rider for rider in queue if rider["ends"] > now)
            while queue and len(seated) < queue[0]["seat_capacity"]:
                seated.append(queue.popleft())
            for rider in previously_standing:
                labels[rider["tap_id"]][2] = (
                    now - rider["board_datetime"]
                ).total_seconds()
            boarding = [rider for rider in riders if rider["board_datetime"] == now]
            for rider in sorted(boarding, key=lambda rider: rider["tap_id"]):
                is_full = len(seated) == rider["seat_capacity"]
                labels[rider["tap_id"]] = [
                    len(seated) + len(queue),
                    "Y" if is_full else "N",
                    0,
                ]
                if rider["ends"] > now:
                    (queue if is_full else seated).append(rider)
    return {tap_id: tuple(label) for tap_id, label in labels.items()}


@pytest.mark.parametrize(
    "name",
    [
        "onboard_counts",
        "stop_load_profile",
        "open_ride_sensitivity",
        "trip_rounds",
        "build_roster",
    ],
)
def test_slicing_large_groups_preserves_results(spark, odd_tables, as_if_large, name):
    result_df = getattr(queries, name)(spark, odd_tables)
    assert_matches_sql(result_df, getattr(queries, f"{name.upper()}_SQL"), odd_tables)
