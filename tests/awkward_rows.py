"""Generate small synthetic source tables with a high proportion of edge cases.

Low-cardinality IDs and coarse-grained timestamps produce frequent ties, adjacent and nested
intervals, duplicate rows and boundary values. The data also covers nulls, blank and misspelt IDs,
out-of-order timestamps, clock resets, month ends and daylight saving time transitions.
"""

import random
from datetime import datetime, timedelta

from apron.columns import FLIGHT_TIMES
from apron.sources import extracts

ID_RANGES = [-3_000_000, 0, 5_000_000_000]
AIRLINES = [*"AAAAAABBB", "a", " A", "", "É", None]
GATES = [*["G1"] * 6, *["G2"] * 3, "G3", "g1", "G–1", "", None]
DEVICES = [*["D1"] * 5, "D2", "D2", "D3", "", None]
AIRPORTS = [*"XXXYYZWV", "x", "", None]
TEXTS = [
    "domestic",
    "domestic",
    "",
    " padded ",
    'a, "b"',
    "two\nlines",
    "c\\d",
    "ü😀",
    None,
]
BURST_START_TIMES = [
    "2026-03-07 21:00",
    "2026-04-30 18:00",
    "2026-05-09 21:00",
    "2026-05-15 09:00",
    "2026-05-19 09:00",
    "2026-05-24 18:00",
    "2026-05-30 21:00",
    "2026-05-31 18:00",
]
LATER_BURST_START_TIMES = [
    "2026-05-31 18:00",
    "2026-06-01 21:00",
    "2026-06-02 21:00",
    "2026-06-03 21:00",
]
CLOCK_CHANGES = ["2025-10-26 00:30", "2026-03-29 00:30", "2025-12-31 18:00"]
EDGE_CASE_SECONDS = [
    -3600,
    -60,
    0,
    299,
    300,
    599,
    600,
    30000,
    30001,
    36000,
    36001,
    86400,
    86401,
    900000,
]
# Deliberately unparseable or blank timestamps.
MALFORMED_TIMESTAMPS = [
    "",
    "  ",
    "n/a",
    "09/01/2026 14:05",
    "2026-02-30 10:00:00",
    "2026-01-09 24:00:00",
    "2026-01-09 23:59:60",
    "2026-01-09",
    "2026-1-9 4:05",
    "2026-01-09 14:05:00Z",
    "2026-01-09 14:05:00.1234567",
    "2026-01-09 14:05:00\n",
    "\t2026-01-09 14:05",
    "0000-01-01 00:00",
]


def build(seed: int) -> dict[str, list[dict]]:
    """Generate rows for all seven source tables, keyed by table name."""
    factory = _RowFactory(seed)
    flights = (
        factory.many(260, lambda: factory.flight(BURST_START_TIMES))
        + factory.queue_at_gate()
    )
    routes = factory.many(260, lambda: factory.route(flights))
    return {
        extracts.FLIGHTS: flights,
        extracts.FLIGHT_UPDATES: factory.many(
            260, lambda: factory.update(flights[:40])
        ),
        extracts.FLIGHT_ARCHIVE: factory.many(150, factory.archived_flight),
        extracts.GPU: factory.feed(170),
        extracts.PCA: factory.feed(260),
        extracts.ROUTES: routes,
        extracts.NEXT_ROUTES: routes[:150]
        + factory.many(100, lambda: factory.route(flights)),
    }


class _RowFactory(random.Random):
    def many(self, count, make_row):
        rows = [make_row() for _ in range(count)]
        return rows + self.choices(rows, k=count // 8)

    def sometimes_null(self, value):
        return None if self.random() < 0.05 else value

    def moment(self, burst_starts):
        burst_start = datetime.fromisoformat(self.choice(burst_starts))
        return burst_start + timedelta(minutes=5 * self.randrange(40))

    def after(self, timestamp, *minutes):
        seconds = (
            self.choice(EDGE_CASE_SECONDS)
            if self.random() < 0.15
            else 60 * self.choice(minutes)
        )
        return timestamp + timedelta(seconds=seconds)

    def reading(self, timestamp):
        return self.sometimes_null(
            timestamp + timedelta(seconds=self.choice([0] * 9 + [0.1, 0.9, 1]))
        )

    def flight(self, burst_starts):
        on_block = self.moment(burst_starts)
        off_block = self.after(on_block, 5, 10, 15, 40)
        times = (
            self.after(on_block, -25, -20, -5, 10),
            self.after(on_block, 0, 15, 45),
            self.after(on_block, -15, -5, 0),
            self.after(self.choice([on_block, off_block]), 10, 15, 30),
            on_block,
            off_block,
        )
        return {
            "flight_id": self.sometimes_null(
                self.choice(ID_RANGES) + self.randrange(60)
            ),
            "airline_id": self.choice(AIRLINES),
            "gate_id": self.choice(GATES),
            **{
                name: self.reading(timestamp)
                for name, timestamp in zip(FLIGHT_TIMES, times)
            },
        }

    def queue_at_gate(self):
        """Generate back-to-back flights at a gate without ground power."""
        rows, off_block = [], datetime(2026, 5, 12, 8)
        for _ in range(30):
            on_block = off_block + timedelta(
                seconds=self.choice([-1, 0, 0, 60, 600, 601])
            )
            touch_down = off_block - timedelta(seconds=self.choice([0, 1, 300, 300]))
            off_block = on_block + timedelta(minutes=self.choice([1, 2, 25]))
            times = {
                "touch_down_time": touch_down,
                "on_block_time": on_block,
                "off_block_time": off_block,
            }
            rows.append({**self.flight(BURST_START_TIMES), "gate_id": "G4", **times})
        return rows

    def update(self, existing_flights):
        row = self.flight(LATER_BURST_START_TIMES)
        if self.random() < 0.5:
            row = self.choice(existing_flights) | self.choice(
                [{}, {}, {"gate_id": row["gate_id"]}]
            )
        received_at = datetime(
            2026, 6, self.randint(1, 3), self.choice([0, 12]), self.choice([0, 1])
        )
        return {**row, "received_at": received_at, "remarks": self.choice(TEXTS)}

    def archived_flight(self):
        row = self.flight(CLOCK_CHANGES)
        formats = ["%Y-%m-%d %H:%M:%S", "%Y-%m-%dT%H:%M", " %Y-%m-%d %H:%M:%S.%f "]
        for name in FLIGHT_TIMES:
            formatted = row[name] and row[name].strftime(self.choice(formats))
            row[name] = (
                self.choice(MALFORMED_TIMESTAMPS) if self.random() < 0.1 else formatted
            )
        return row

    def feed(self, count):
        rows = self.many(count, self.session)
        for row in self.choices(rows, k=count // 6):
            resent_at = row["received_at"] + timedelta(days=self.choice([1, 2, 16]))
            rows.append(row | {"received_at": resent_at})
        return rows

    def session(self):
        start = self.moment(BURST_START_TIMES)
        end = self.after(start, 3, 5, 8, 10, 20)
        recorded_start = datetime(2000, 1, 1) if self.random() < 0.02 else start
        return {
            "device_id": self.choice(DEVICES),
            "airline_id": self.choice(AIRLINES),
            "gate_id": self.choice(GATES),
            "event_start_time": self.reading(recorded_start),
            "event_end_time": self.reading(end),
            "received_at": self.after(start, 10, 60, 1440, 3000),
            "remarks": self.choice(TEXTS),
        }

    def route(self, flights):
        departure = self.choice(flights)
        drift = timedelta(
            seconds=self.choice([0] * 8 + [-30, 30, -60, 60, 60.001, 0.5])
        )
        return {
            "airline_id": departure["airline_id"],
            "take_off_time": departure["take_off_time"]
            and departure["take_off_time"] + drift,
            "source": self.choice(AIRPORTS),
            "destination": self.choice([*AIRPORTS, "END"]),
            "type_of_flight": self.choice(TEXTS),
            "published_at": self.reading(self.moment(BURST_START_TIMES)),
        }
