"""A small test dataset covering edge cases.

All data is synthetic, and the malformed payloads and timestamps are intentional. Values are sampled
from short lists with a fixed seed, so ties, duplicates and key conflicts are frequent.
"""

import json
import math
import random
from datetime import date

from quoteloom.defaults import BENCHMARK_TICKER, POLICY_RATE_SERIES
from tests.builders import INF, NAN, day, document, hour, observation, price

TICKERS = [
    BENCHMARK_TICKER,
    "AAA",
    "aaa",
    "AAA ",
    "",
    "CL=F",
    "Ñ-USD",
    "\U0001f4c8",
    "\uff21",
]
SERIES = [POLICY_RATE_SERIES, "CPI", "cpi", "", "GDP "]
VENUES = [
    "oficial",
    "binance",
    "Oficial",
    "binance ",
    "p2p_ÑANDÚ-24h",
    "d'él s.r.l.",
    "",
    None,
]
NAMES = [
    'A, "quoted" & co\\',
    " padded ",
    "two\nlines",
    "cr\r\nlf",
    "Índice",
    "zeta",
    "",
    None,
]

MALFORMED_TIMESTAMPS = [
    None,
    "",
    "NaT",
    "2024-05",
    "2024-5-7 00:00",
    "2024-02-30",
    " 2024-01-02",
]
MALFORMED_PAYLOADS = [
    None,
    "",
    "null",
    "<html>Bad gateway</html>",
    '{"error_code": 429}',
    '{"observations": null}',
    '{"observations": {"date": "2024-01-01", "value": "1"}}',
    '{"observations": [null]}',
    '{"observations": [{"date": "2024-01-01", "value": "1"}, 7]}',
    '{"observations": [{"date": "2024-01-01", "value": "1"}',
    '{"observations": []} trailing',
    '{"observations": []}]',
    '[{"observations": []}]',
    "{'observations': []}",
    '{"observations": [{"date": "2024-01-01"}, {"value": "1"}, {}]}',
    '{"observations": [{"date": "2024-05", "value": "x"}, {"date": 20240101, "value": 1}]}',
    '{"observations": [{"date": "2024-01-01\\n", "value": "1"}, {"date": null, "value": "1"}]}',
]
MALFORMED_VALUES = [
    "1d",
    "1,204.5",
    "NaN",
    " 1",
    "1\n",
    "",
    "..",
    "0x1p3",
    True,
    [1],
    "\u0661",
]


def tables(seed=7):
    rng = random.Random(seed)
    return {
        "prices": _generate_prices(rng),
        "price_feed": _with_duplicates(rng, _generate_bars(rng)),
        "price_runs": [
            (
                run_id,
                hour(run_id),
                "5d",
                rng.choices([*TICKERS, "NEW", "GONE", None], k=run_id % 6),
            )
            for run_id in range(5, 50)
        ],
        "macro_observations": _generate_observations(rng),
        "macro_feed": _with_duplicates(rng, _generate_documents(rng)),
        "exchange_rates": _with_duplicates(
            rng, [_generate_quote(rng) for _ in range(300)]
        ),
        "asset_catalog": _generate_catalog(
            rng, TICKERS, ["crypto", "commodity", "Crypto", None], NAMES
        ),
        "indicator_catalog": _generate_catalog(
            rng, SERIES, NAMES, ["%", "index", None]
        ),
        "price_requests": _with_duplicates(
            rng, [_generate_price_request(rng, n) for n in range(200)]
        ),
        "macro_requests": _with_duplicates(
            rng,
            [
                (
                    n,
                    hour(rng.randrange(-4, 130) / 2),
                    rng.choice([*SERIES, "GAPS", "NEW", "NONE"]),
                )
                for n in range(300)
            ],
        ),
        **_generate_due_runs(rng),
    }


def _with_duplicates(rng, rows):
    rows = rows + rng.choices(rows, k=len(rows) // 5)
    rng.shuffle(rows)
    return rows


def _generate_prices(rng):
    rows = []
    for ticker in TICKERS:
        base_price = 100.0
        for day_number in sorted(
            rng.sample(range(-400, 140), 200) + list(range(140, 146))
        ):
            base_price = round(base_price * math.exp(rng.gauss(0, 0.02)))
            ohlc = [base_price + offset for offset in (0.0, 1.0, -1.0, 0.0)]
            if rng.random() < 0.15:
                ohlc[rng.randrange(4)] = rng.choice(
                    [0.0, -5.0, NAN, INF, -INF, base_price * 100.0]
                )
            volume = rng.choice([0, -3, 10, 10, 10, 2**63 - 1, -(2**63)])
            rows.append(
                (ticker, day(day_number), *ohlc, volume, hour(rng.choice([-5, 500])))
            )
    rows += [price("FLAT", day_number, 5.0) for day_number in range(-200, 146)]
    rows += [
        price("RISING", day_number, float(day_number)) for day_number in range(1, 30)
    ]
    return [*rows, price("SINGLE", 3, 1.0), price("WORTHLESS", 3, 0.0)]


def _generate_bars(rng):
    rows = []
    for bar_id in range(900):
        run_id = rng.randrange(40)
        ticker = rng.choice([*TICKERS, "FLAT", "FLAT", "NEW"])
        ts = f"{day(rng.randrange(143, 148))} 00:00:00{rng.choice(['+09:00', '-05:00', 'junk'])}"
        ohlcv = [
            5.0,
            5.0,
            5.0,
            rng.choice([5.0, 5.0, 6.0, INF]),
            rng.choice([1.0, 1.9, -7.5]),
        ]
        if rng.random() < 0.1:
            ohlcv[rng.randrange(5)] = rng.choice([None, NAN])
        if run_id < 10:
            ticker = rng.choice([ticker] * 5 + [None])
            ts = rng.choice([ts] * 20 + MALFORMED_TIMESTAMPS)
            ohlcv[4] = rng.choice([ohlcv[4]] * 9 + [2.0**63, -(2.0**63), INF])
        rows.append((bar_id, run_id, hour(run_id * 7 % 13 * 4.5), ticker, ts, *ohlcv))
    return rows


def _generate_observations(rng):
    values = [None, None, 0.0, -1.5, 2.0, 3.25, NAN, INF]
    rows = [
        observation(series_id, day_number, rng.choice(values), hour_offset)
        for series_id, hour_offset in zip(SERIES, [-5, 500, -5, 20, -5], strict=True)
        for day_number in rng.sample(range(-420, 60), 120) + [60, 61, 62]
    ]
    rows += [observation("GAPS", day_number, None) for day_number in (1, 2, 3)]
    rows += [
        ("OLD", date(year, 2, 1), float(year), hour(0)) for year in (1958, 1959, 1971)
    ]
    return [*rows, observation("DOOMED", 61, 1.0)]


def _generate_documents(rng):
    values = ["2", 2, "2.0", "-1.5e0", "+3.25", 0.5, ".", ".", None]
    payloads = [
        [(rng.randrange(58, 66), rng.choice(values)) for _ in range(rng.randrange(6))]
        for _ in range(120)
    ]
    rows = [
        document(
            n,
            rng.choice([*SERIES, "GAPS", "NEW"]),
            payload,
            n % 30,
            n % 30 * 7 % 12 * 5,
        )
        for n, payload in enumerate(payloads)
    ]
    invalid_payloads = MALFORMED_PAYLOADS + [
        [(-900, "1"), (-899, value)] for value in MALFORMED_VALUES
    ]
    rows += [
        document(200 + n, "CPI", payload, n % 5)
        for n, payload in enumerate(invalid_payloads)
    ]
    return [
        *rows,
        document(300, None, "{", run=5),
        document(301, "DOOMED", [(61, "."), (-900, ".")], run=40),
        document(302, "CPI", [], run=41, fetched=99),
    ]


def _generate_quote(rng):
    fecha = rng.choice(
        [None, *[day(day_number) for day_number in range(-300, 150, 45)]]
    )
    venta = rng.choice([None, 0.0, 6.96, 6.96, 9.5, 9.5, NAN, INF])
    gap = rng.choice([None, 1.5, 2.5])
    return (fecha, rng.choice(VENUES), 6.0, venta, gap, rng.choice([True, False, None]))


def _generate_catalog(rng, keys, *column_choices):
    rows = [
        (rng.choice([*keys[1:], "IDLE", None]), *map(rng.choice, column_choices))
        for _ in range(12)
    ]
    return _with_duplicates(rng, rows) + [(None, None, None)]


def _generate_price_request(rng, request_id):
    date_bounds = [
        rng.choice([None, day(3), day(rng.randrange(-500, 300))]) for _ in range(2)
    ]
    ticker = rng.choice([*TICKERS, "SINGLE", "IDLE", " AAA"])
    return (request_id, hour(rng.randrange(200) / 2), ticker, *date_bounds)


def _generate_due_runs(rng):
    def generate_price_payload():
        ohlc = dict.fromkeys(
            ["open", "high", "low", "close"], rng.choice([1, 2.5, -3e-7])
        )
        bars = [
            {"ts": f"{day(rng.randrange(4))} 00:00:00-05:00", **ohlc, "volume": volume}
            for volume in rng.choices(
                [7, 7.9, 8, 9, None, "7", [7]], k=rng.randrange(5)
            )
        ]
        return json.dumps(
            {"bars": bars + rng.choice([[], [], [], [None, 5], [{"open": 1}]])}
        )

    def generate_macro_payload():
        entries = [
            (rng.randrange(4), rng.choice(["1", 2.5, "."]))
            for _ in range(rng.randrange(4))
        ]
        return document(0, None, entries)[-1]

    feeds = [
        ("price", TICKERS, generate_price_payload),
        ("macro", SERIES, generate_macro_payload),
    ]
    runs, responses = [], []
    for run_id in range(80):
        feed, known_keys, generate_payload = rng.choice(feeds)
        keys = rng.choices([*known_keys, "NEW", None], k=run_id % 4)
        period = "5d" if feed == "price" else None
        runs.append((run_id, feed, hour(rng.randrange(5)), period, None, keys))
        for key in dict.fromkeys(key for key in keys if key is not None):
            for attempt in rng.sample([1, 2, 3, 4], k=3):
                payload = (
                    generate_payload()
                    if rng.random() < 0.8
                    else rng.choice(MALFORMED_PAYLOADS)
                )
                responses.append(
                    (
                        run_id,
                        key,
                        attempt,
                        rng.choice([200, 200, 200, 400, None]),
                        payload,
                    )
                )
    return {"fetch_runs": runs, "provider_responses": _with_duplicates(rng, responses)}
