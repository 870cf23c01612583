"""A small market dataset covering all known edge cases.

All data is synthetic, including the malformed responses and the crash logs.
"""

from __future__ import annotations

import json
from datetime import datetime, timedelta, timezone
from decimal import Decimal
from itertools import count
from pathlib import Path
from random import Random

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from bookwatch.plans.staging import CUTOFF
from bookwatch.sources.inputs import SCHEMAS

HOUR = timedelta(hours=1)
MICROSECOND = timedelta(microseconds=1)

BUSY, RIVAL, FIXED_PRICE, FIXED_SUPPLY, SIGNED, SPARSE, CORNERED, UNPRICED, RETIRED = (
    range(1, 10)
)
UNTRACKED, UNTRADED = 20, 30
TRACKED_ITEM_IDS = (BUSY, BUSY, FIXED_PRICE, SIGNED, SPARSE, RETIRED, UNTRADED)


def to_arrow_table(schema: str, rows: list[tuple]) -> pa.Table:
    """Convert `rows` to an Arrow table using the DDL string `schema`."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    return pa.Table.from_pylist(
        [dict(zip(arrow_schema.names, row)) for row in rows], arrow_schema
    )


def create_df(spark: SparkSession, schema: str, rows: list[tuple]) -> DataFrame:
    """Create a DataFrame from `rows`, where `schema` is an input table name or a DDL string."""
    return spark.createDataFrame(to_arrow_table(SCHEMAS.get(schema, schema), rows))


def collect_sorted_tuples(df: DataFrame) -> list[tuple]:
    """Collect `df` as sorted tuples, with nulls last and timestamps in UTC."""
    table = df.toArrow()
    rows = zip(*[column.to_pylist() for column in table.columns])
    return sorted(rows, key=lambda row: [(value is None, value) for value in row])


def write_inputs(input_dir: Path, inputs: dict[str, list[tuple]]) -> str:
    """Write each input table to `input_dir` as Parquet. Tables missing from `inputs` are empty."""
    for name, schema in SCHEMAS.items():
        table = to_arrow_table(schema, inputs.get(name, []))
        if name == "raw_listings":
            table = table.add_column(
                0, "id", pa.array(range(table.num_rows), pa.int64())
            )
        pq.write_table(table, input_dir / f"{name}.parquet")
    return str(input_dir)


def generate_edge_case_market(seed: int = 7) -> dict[str, list[tuple]]:
    """Generate rows for every input table, keyed by table name."""
    rng = Random(seed)
    snapshot_times = _generate_snapshot_times(rng)
    history = _generate_history(rng, snapshot_times)

    return {
        "raw_listings": history,
        "listing_backlog": _generate_backlog(rng, history, snapshot_times),
        "book_pulls": _generate_pulls(rng, history, snapshot_times),
        "run_log": _generate_run_log(rng, history, snapshot_times),
        "basket": [(item_id,) for item_id in TRACKED_ITEM_IDS],
        "item_lookup": [
            (BUSY, 'Ash, "Select"'),
            (BUSY, "ash"),
            (RIVAL, ' Ébène\\\n\\" '),
            (FIXED_PRICE, None),
            (FIXED_SUPPLY, "Flint\r\nWax\r"),
            (FIXED_SUPPLY, "Flint\r\nWax\r"),
            (SIGNED, ""),
            (None, "# to be looked up"),
            (None, None),
            (105, None),
            *[
                (999, name)
                for name in ("null", '"', '""', "\\", "\t", "\x00a", "\ufeffa", "\n")
            ],
        ],
        "tier_pairs": [
            ("Ash", BUSY, RIVAL),
            (" ash ", RIVAL, BUSY),
            ("Flint", FIXED_PRICE, FIXED_SUPPLY),
            ("Steady", FIXED_PRICE, BUSY),
            ("Same", SIGNED, SIGNED),
            ("Wax", SPARSE, UNTRACKED),
            ("Dead", UNTRADED, 998),
            *[(f"Link {n}", 400 + n, 401 + n) for n in range(12)],
            ("Bridge", 105, 400),
            ("Other bridge", 412, 300),
        ],
        "item_catalog": _generate_catalog(rng),
        "item_probes": _generate_probes(rng),
        "name_searches": _generate_searches(rng),
        "price_checks": _generate_price_notes(rng, snapshot_times),
    }


def _generate_snapshot_times(rng: Random) -> list[datetime]:
    """Generate times around both DST changes and the cutoff, with gaps at and just over each threshold."""
    dst_end = datetime(2025, 11, 2, 8, 30, tzinfo=timezone.utc)
    dst_start = datetime(2026, 3, 8, 9, 30, tzinfo=timezone.utc)
    snapshot_times = [
        dst_end,
        dst_end + HOUR,
        dst_start,
        dst_start + HOUR,
        CUTOFF - MICROSECOND,
        CUTOFF,
    ]
    thresholds = [1.5 * HOUR, 2 * HOUR, 6 * HOUR]
    gaps = (
        [HOUR] * 70
        + [HOUR / 4] * 4
        + thresholds
        + [threshold + MICROSECOND for threshold in thresholds]
        + [50 * HOUR]
    )
    rng.shuffle(gaps)
    for gap in gaps:
        snapshot_times.append(snapshot_times[-1] + gap)
    return snapshot_times


def _generate_history(rng: Random, snapshot_times: list[datetime]) -> list[tuple]:
    auction_ids, rows = count(5_000_000_000), []
    price_samplers = {
        BUSY: lambda: rng.choice([None, 0, 1, 10**10, *range(900, 1300, 25)]),
        RIVAL: lambda: rng.choice([100, *range(900, 1200, 100)]),
        SIGNED: lambda: rng.choice([-500, -20, -1, 0, 0, 3, 40]),
    }
    active_listings = {item_id: [] for item_id in price_samplers}
    for step, time in enumerate(snapshot_times):
        books = {}
        for item_id, price in price_samplers.items():
            carried_over = [
                (auction_id, units and rng.choice([units, units - 1]), ask)
                for auction_id, units, ask in active_listings[item_id]
                if rng.random() < 0.6
            ]
            units = [
                rng.choice([None, 0, -2, 1, 5, 40]) for _ in range(rng.randrange(7))
            ]
            active_listings[item_id] = carried_over + [
                (next(auction_ids), quantity, price()) for quantity in units
            ]
            books[item_id] = [
                listing for listing in active_listings[item_id] if rng.random() < 0.9
            ]
        books[FIXED_PRICE] = [(1, rng.randrange(1, 9), 700)]
        books[FIXED_SUPPLY] = [(2, 5, rng.choice([600, 700, 800, 800, 800, 800]))]
        books[UNPRICED] = [(3, None, None)]
        books[SPARSE if step % 9 == 0 else RETIRED] = [(4, 1, 50)] if step < 40 else []
        # Two spikes exactly at the detection threshold: one lasts for days, the other never ends.
        books[CORNERED] = [
            (5, 75, 500) if 10 < step < 50 or step > 75 else (5, 100, 400)
        ]
        if step == 20:
            tail_prices = [round(1000 * 1.5**power) for power in range(12)]
            prices = [rng.randrange(900, 1100) for _ in range(800)] + tail_prices
            books[BUSY] += [(next(auction_ids), 1, price) for price in prices]
        if step == 21:
            boundary_prices = (9, 10, 100, 120, 140, 180, 200, 350, 351)
            books[SPARSE] = [(next(auction_ids), 1, price) for price in boundary_prices]
        for item_id, listings in books.items():
            for auction_id, quantity, price in listings:
                delay = rng.choice(
                    [HOUR / 60] * 20 + [2 * HOUR, 2 * HOUR + MICROSECOND, 70 * HOUR]
                )
                rows.append((time, auction_id, item_id, quantity, price, time + delay))
    hour_boundary = (snapshot_times[-1] + 80 * HOUR).replace(
        minute=0, second=0, microsecond=0
    )
    rows.append(
        (snapshot_times[-1] + HOUR, next(auction_ids), SIGNED, 1, -5, hour_boundary)
    )
    rng.shuffle(rows)
    return rows


def _generate_backlog(
    rng: Random, history: list[tuple], snapshot_times: list[datetime]
) -> list[tuple]:
    rows = []
    for batch_id in range(1, 13):
        for position in range(1, 26):
            existing_row = list(rng.choice(history)[:5])
            new_row = [
                rng.choice([*snapshot_times[3:9], snapshot_times[-1] + 9 * HOUR]),
                rng.randrange(100, 120),
                rng.choice([BUSY, SIGNED, UNPRICED]),
                rng.choice(
                    [None, 3, 3, 3, 2**31 - 1] + [2**31, -(2**31) - 1] * (batch_id % 2)
                ),
                rng.choice([None, -90_000, 1, 1000, 1100]),
            ]
            conflicting_row = existing_row[:2] + new_row[2:]
            values = (
                existing_row
                if batch_id > 10
                else rng.choice([existing_row, new_row, conflicting_row])
            )
            if batch_id in (2, 3, 4) and position in (5, 6):
                values[batch_id - 2] = None
            received_at = snapshot_times[-1] + batch_id * 5 * HOUR
            rows += [(batch_id, position, received_at, *values)] * rng.choice([1, 1, 2])
    return rows


def _generate_pulls(
    rng: Random, history: list[tuple], snapshot_times: list[datetime]
) -> list[tuple]:
    def format_date_header(time: datetime) -> str:
        return (
            f"Mon, {time.day:02d} Jul {time:%Y %H:%M:%S} {rng.choice(['GMT', 'UTC'])}"
        )

    def generate_body(time: datetime) -> str:
        existing_ids = [row[1] for row in history if row[0] == time][:3]
        prices = [None, 0, 49, 50, -50, 950, 1000, 1050, 12_345_678_950]
        auctions = [
            {
                "unit_price": rng.choice(prices),
                "id": rng.choice([*existing_ids, *range(200, 230)]),
                "item": {
                    "id": rng.choice([BUSY, RIVAL, SPARSE, UNTRACKED, 21]),
                    "bonus": [1],
                },
                **rng.choice(
                    [{}, {"quantity": None}, {"quantity": 4}, {"quantity": 2**33}]
                ),
            }
            for _ in range(20)
        ]
        return json.dumps({"auctions": auctions}, indent=rng.choice([None, 1]))

    candidate_times = [*snapshot_times[4:8], snapshot_times[-1] + 2 * HOUR]
    responses = [
        (200, format_date_header(time), generate_body(time))
        for time in rng.choices(candidate_times, k=14)
    ]
    valid_header = format_date_header(snapshot_times[6])
    valid_body = generate_body(snapshot_times[6])
    responses += [(status, valid_header, valid_body) for status in (None, 304, 503)]
    edge_case_headers = [
        None,
        "",
        " ",
        valid_header.lower(),
        valid_header + "\n",
        "Tue, 31 Jun 2026 07:03:23 GMT",
        "Tue, 8 Jul 2026 07:03:23 GMT",
        "Tue, 28 Jul 2026 24:00:00 GMT",
        "Tue, 28 Jul 2026 07:03:23 PST",
        "Thu, 29 Feb 2024 07:03:23 GMT",
        "Thu, 29 Feb 2026 07:03:23 GMT",
        "2026-07-28T07:03:23",
    ]
    responses += [(200, header, valid_body) for header in edge_case_headers]
    valid_fields = '"id": 7, "item": {"id": 1}'
    edge_case_bodies = [
        *[
            None,
            "",
            "null",
            "[]",
            "[{}]",
            "{}",
            " {} \n",
            "{} {}",
            "{},{}",
            "<html></html>",
        ],
        *[valid_body[:-2], valid_body + "x", "{'auctions': []}"],
        *[
            f'{{"auctions": {value}}}'
            for value in ("null", "[]", "{}", '""', "[null]", "[3]")
        ],
        *[
            f'{{"auctions": [{{{valid_fields}}}, {{{fields}}}]}}'
            for fields in (
                '"id": 8',
                '"item": {"id": 1}',
                '"id": 8, "item": {"id": null}',
                '"id": 8, "item": 1',
                '"id": "8", "item": {"id": 1}',
                f'{valid_fields}, "unit_price": 1.5',
                f'{valid_fields}, "quantity": true',
                f'{valid_fields}, "quantity": {10**30}',
            )
        ],
    ]
    responses += [(200, valid_header, body) for body in edge_case_bodies]
    rng.shuffle(responses)
    suffixes = [
        '],"x":[1',
        '],"closed":true} <html>',
        ',{"seal":0}]}',
        '],"values":[{}',
    ]
    responses += [(200, valid_header, valid_body + suffix) for suffix in suffixes]
    return [
        (
            pull_id,
            pull_id % 4,
            snapshot_times[8] + pull_id * (HOUR / 2 + MICROSECOND),
            *response,
        )
        for pull_id, response in enumerate(responses, 1)
    ]


def _generate_run_log(
    rng: Random, history: list[tuple], snapshot_times: list[datetime]
) -> list[tuple]:
    noise_lines = [
        *[
            "",
            " ",
            "WARNING: no header",
            "warning",
            "Nothing to insert.",
            "Nothing to insert",
        ],
        *[
            "Inserted up to 3 rows.",
            "Inserted up to 04 rows.",
            " Inserted up to 5 rows.",
        ],
        *[
            "Matched 9 listings across 1 / 2 items.",
            "Matched 8 listings across 1 / 2 items.!",
        ],
        *["Traceback (most recent call last):", '  File "poll.py", line 3'] * 3,
        *[
            "MemoryError",
            "KeyError: 'item': 2",
            ":",
            "This led to the following exception:",
        ],
        *[
            "Meanwhile another exception occurred:",
            "Snapshot time: 2026-02-30T09:03:07+00:00",
        ],
    ]
    rows = []
    for collector_id in range(1, 5):
        lines = ["Meanwhile another exception occurred:", "", "Traceback"] * (
            collector_id % 2
        )
        logged_times = sorted(
            rng.choices(snapshot_times, k=60 // collector_id)
        ) + rng.choices(snapshot_times, k=2)
        for time in logged_times:
            matched_count = rng.choice([0, sum(row[0] == time for row in history)])
            lines += rng.choices(noise_lines, k=rng.choice([0, 0, 2, 9]))
            lines += [f"Snapshot time: {time.isoformat()}"]
            lines += [
                f"Matched {matched_count} listings across 3 / 4 items."
            ] * rng.randrange(2)
        lines += [
            "Traceback",
            "OSError",
            "the following exception:",
            "Traceback",
            " x",
        ][collector_id:]
        line_numbers = sorted(rng.sample(range(1, 2 * len(lines)), len(lines)))
        line_ending = "\r" * (collector_id == 2)
        rows += [
            (collector_id, line_number, line + line_ending)
            for line_number, line in zip(line_numbers, lines)
        ]
    rng.shuffle(rows)
    return rows


def _generate_word(rng: Random) -> str:
    return "".join(rng.choices("aAbéÉ %_🌿", k=rng.randrange(1, 9)))


def _generate_catalog(rng: Random) -> list[tuple]:
    names = {
        BUSY: "ash",
        RIVAL: "Ash",
        FIXED_PRICE: "",
        FIXED_SUPPLY: None,
        UNTRADED: "long " * 30,
    }
    names |= {100 + n: _generate_word(rng) for n in range(120)}
    names |= {300 + n: "Unused Placeholder" for n in range(70)}
    names[299] = "Unused"
    qualities = [None, {"type": "RARE", "name": "Rare"}, {"type": None, "name": None}]
    items = [
        (
            item_id,
            {"en_us": name, "de_de": "x"},
            rng.choice(qualities),
            rng.choice([None, 7]),
        )
        for item_id, name in names.items()
    ]
    return [*items, (SIGNED, None, None, None)]


def _generate_searches(rng: Random) -> list[tuple]:
    search_terms = [
        "",
        " ",
        "ASH",
        "ash",
        "ash",
        " ash",
        "unused",
        "Unused Placehodler",
    ]
    search_terms += ["long " * 29 + "lung", *[_generate_word(rng) for _ in range(50)]]
    rows = []
    for search_id, term in enumerate(search_terms):
        result_names = [
            term.upper(),
            term + " ",
            None,
            _generate_word(rng),
            _generate_word(rng),
            _generate_word(rng),
        ]
        hits = [None, {"data": None}, {"data": {"id": 5, "name": None}}] + [
            {
                "data": {
                    "id": rng.choice([None, BUSY, 105, 106, 107]),
                    "name": {"en_us": name},
                }
            }
            for name in result_names
        ]
        results = rng.choice(
            [None, [], *[rng.choices(hits, k=size) for size in (1, 3, 9)]]
        )
        rows.append((search_id, term, CUTOFF + rng.randrange(3) * HOUR, results))
    return rows


def _generate_probes(rng: Random) -> list[tuple]:
    bodies = [
        json.dumps(
            {"id": 0, "name": 'É "x" 🌿', "quality": {"type": "RARE"}, "level": 3}
        ),
        *[
            "{}",
            '{"name": null, "quality": null}',
            '{"name": ""}',
            '{"name": "a',
            "[]",
            "",
            None,
        ],
        *[
            '{"name": 5}',
            '{"name": {"en_us": "a"}}',
            '{"quality": "RARE"}',
            '{"level": "3"}',
        ],
        *['{"quality": {"name": true}}', f'{{"level": {2**31}}}', '{"id": 1.5}'],
    ]
    rows = [(500 + n, CUTOFF, 200, body) for n, body in enumerate(bodies)]
    rows += [
        (
            rng.choice([BUSY, RIVAL, SPARSE, UNTRACKED, 998, *range(400, 408)]),
            CUTOFF + rng.randrange(2) * HOUR,
            rng.choice([200, 200, 404, 500, None]),
            rng.choice(bodies[:5]),
        )
        for _ in range(40)
    ]
    return [(probe_id, *row) for probe_id, row in enumerate(rows)]


def _generate_price_notes(rng: Random, snapshot_times: list[datetime]) -> list[tuple]:
    delays = [-MICROSECOND, 0 * HOUR, HOUR / 2, 2 * HOUR, 2 * HOUR + MICROSECOND]
    return [
        (
            check_id,
            rng.choice(["Ash", " ASH", "flint ", "Same", "Wax", "Flnit", None]),
            rng.choice(["Gold", " gold", "SILVER", "Silver", "Bronze", None]),
            rng.choice(
                [None, *[rng.choice(snapshot_times) + delay for delay in delays]]
            ),
            rng.choice([None, *map(Decimal, ["0.075", "0.07", "0.09", "1", "-1"])]),
        )
        for check_id in range(400)
    ]
