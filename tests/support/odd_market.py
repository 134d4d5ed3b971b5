"""A small synthetic market dataset with frequent edge cases. Corrupted text is also synthetic.

Timestamps fall on a five-minute grid or microseconds off it, and many prices come from a short
list, so that ties and exact boundary values occur frequently.
"""

import datetime as dt
import json
import math
from random import Random

from marketlake.schemas import REPORTED_CHANGE_COLUMNS
from tests.support.rows import (
    time_at,
    make_bronze_file,
    envelope,
    item,
    make_quote,
    make_response,
)

_NAN, _INFINITY = float("nan"), float("inf")
# The last two IDs sort differently by code point than by UTF-16 code unit.
_EDGE_CASE_IDS = ["", " ", "Alpha", "alpha ", "a,b", "～", "\U0001f600"]
_LOADINGS = {
    "alpha": 1.0,
    "beta": 1.0,
    "gamma": 0.9,
    "delta": -1.0,
    "echo": -1.0,
    "solo": 0.0,
}
_COINS = [*_LOADINGS, "peg", "steps", *_EDGE_CASE_IDS]
_EDGE_CASE_NUMBERS = [None, 0.0, -0.0, -3.0, _NAN, _INFINITY, -_INFINITY, 1e-11, 1e7]
_EDGE_CASE_PARTITIONS = [
    *({"ingest_hour": hour} for hour in ("7", "24", "xx", "", None)),
    *(
        {"ingest_date": date, "ingest_hour": "07"}
        for date in ("2024-02-30", "2024-3-1", "", None)
    ),
]
_EDGE_CASE_BODIES = [
    "",
    " \n",
    "null",
    "7",
    '"text"',
    "[]",
    "[null]",
    '{"error":1}',
    "<html>",
    '[{"id"',
]


def generate_edge_case_tables(seed: int = 7) -> dict[str, list[dict]]:
    """Generate rows for every table in a data directory, keyed by table name."""
    rng = Random(seed)
    id_lists = [
        None,
        "",
        "alpha,beta,",
        "alpha,alpha, beta",
        ",".join(_COINS),
        "steps,peg,unknown",
    ]
    requests = [
        (ids, currency) for ids in id_lists for currency in ("usd", "eur", None)
    ]
    run_times = [
        time_at(-1, 5),
        time_at(0),
        time_at(0, 59.5),
        time_at(1, micros=-1),
        time_at(1, 5),
        time_at(1, 5),
        time_at(9, 5),
    ]
    return {
        "silver_quotes": _generate_quotes(rng),
        "bronze_files": _generate_bronze_files(rng),
        "api_responses": _generate_responses(rng),
        "market_listings": _generate_listings(rng),
        "watchlists": [
            {
                "watchlist_id": watchlist_id,
                "vs_currency": currency,
                "requested_ids": ids,
            }
            for watchlist_id, (ids, currency) in enumerate(requests)
        ],
        "trigger_runs": [
            {"run_id": run_id, "run_at": time} for run_id, time in enumerate(run_times)
        ],
        "market_sweeps": _generate_sweeps(rng),
    }


def _generate_quotes(rng: Random) -> list[dict]:
    rows = []
    log_prices = dict.fromkeys(_LOADINGS, 0.0)
    for hour in range(-200, 3):
        market_return = rng.gauss(0, 0.02)
        for coin, loading in _LOADINGS.items():
            log_prices[coin] += loading * market_return + rng.gauss(0, 0.004)
        for _ in range(rng.choice([0, 2, 3, 3, 4, 4, 5, 24])):
            time = _random_time_in_hour(rng, hour)
            poll_metadata = {
                "ingest_ts_utc": _random_timestamp_string(rng, time),
                "ingest_hour": (
                    "00" if time.hour < 7 else "07" if time.hour < 23 else "23"
                ),
                "vs_currency": rng.choice(
                    [*["usd"] * 9, "eur", "eur", "USD", "", None]
                ),
                "source": rng.choice(["test", "test", None]),
                **(
                    rng.choice(_EDGE_CASE_PARTITIONS)
                    if hour > -20 and rng.random() < 0.3
                    else {}
                ),
            }
            prices = {
                coin: 10 * math.exp(log_price) for coin, log_price in log_prices.items()
            }
            prices |= {"peg": 1.0, "steps": rng.choice([*[2.0] * 9, 3.0, 1.0, 8.0])}
            prices |= {rng.choice(_EDGE_CASE_IDS): rng.choice([1.0, 2.0])}
            for coin, price in [*prices.items(), ("steps", 2.0)]:
                metrics = _random_metrics(rng, price, surge=hour // 24 == -3)
                row = make_quote(coin, time, price, **poll_metadata, **metrics)
                if rng.random() < 0.1:
                    row[rng.choice(["current_price", *metrics])] = rng.choice(
                        _EDGE_CASE_NUMBERS
                    )
                if rng.random() < 0.02:
                    row[rng.choice(["symbol", "name"])] = rng.choice(
                        [None, "", "É", "é"]
                    )
                rows += [row] * rng.choice([1, 1, 1, 1, 2])
    invalid_time_quote = make_quote(
        "untimed", time_at(), ingest_ts_utc="soon", ingest_hour="xx"
    )
    rows += [
        invalid_time_quote,
        invalid_time_quote,
        make_quote("nameless", time_at(), symbol=None, market_cap_rank=3),
    ]
    rng.shuffle(rows)
    return rows


def _generate_sweeps(rng: Random) -> list[dict]:
    """Generate quotes with prices and market caps randomly rescaled per coin and day."""
    rows = _generate_quotes(rng)[::4]
    for row in rows:
        coin_day_rng = Random(f"{row['id']} {row['ingest_date']}")
        for column in ("current_price", "market_cap"):
            factor = coin_day_rng.choice([1, 1, 1.25, 8])
            row[column] = row[column] and row[column] * factor
    return rows


def _random_metrics(rng: Random, price: float, surge: bool) -> dict:
    return {
        "market_cap": price * rng.choice([1000, 1001]),
        "total_volume": rng.uniform(90, 110) * (1e6 if surge else 1),
        "high_24h": price * rng.choice([1.1, 1.1, 1.0, 0.8]),
        "low_24h": price * 0.9,
        **{column: rng.gauss(0, 3) for column in REPORTED_CHANGE_COLUMNS.values()},
    }


def _random_time_in_hour(rng: Random, hour: int) -> dt.datetime:
    return time_at(hour, 5 * rng.randrange(12), rng.choice([0, 0, 0, 1, 120]))


def _random_timestamp_string(rng: Random, time: dt.datetime) -> str | None:
    if rng.random() < 0.8:
        return time.isoformat()
    naive_time = time.replace(tzinfo=None)
    local_time = time.astimezone(dt.timezone(dt.timedelta(hours=rng.choice([5.5, -8]))))
    parseable = [
        f"{naive_time.isoformat()}Z",
        str(naive_time),
        local_time.isoformat(),
        f"{local_time}Z",
    ]
    return rng.choice(
        [*parseable, *parseable, None, "", "07:30:00", "2024-02-30T00:00:00+00:00"]
    )


def _random_payload(rng: Random) -> list:
    edge_case_values = [None, "2.5", "n/a", "", True, 7, -3.7, 1e-11, [1], {"a": 1}]
    payload = []
    for coin in rng.choices([*_COINS, "newcomer", None], k=rng.randrange(1, 9)):
        element = item(
            coin, rng.choice([1.5, 2, 4.25]), market_cap=10**14, total_volume=5
        )
        fields = [
            "current_price",
            "market_cap",
            "market_cap_rank",
            "verified",
            "Verified",
            "a:b",
        ]
        element[rng.choice(fields)] = rng.choice(edge_case_values)
        element["symbol"] = rng.choice([*[element["symbol"]] * 6, None, 42])
        payload.append(rng.choice([*[element] * 12, None, 5, "text", [element], {}]))
    return payload


def _generate_bronze_files(rng: Random) -> list[dict]:
    files = [
        make_bronze_file(time_at(-17), []),
        make_bronze_file(time_at(5), _random_payload(rng), ingest_hour="xx"),
    ]
    for hour in rng.choices([-3, -2, -1, 0, 1, 2, 7], k=120):
        time = _random_time_in_hour(rng, hour)
        requested_ids = rng.choice([None, "", "alpha,beta,,alpha", "gamma, beta,Alpha"])
        data = rng.choice(
            [*[_random_payload(rng)] * 8, None, [], [None], {"id": "alpha"}]
        )
        text = envelope(
            time,
            data,
            ingest_ts_utc=_random_timestamp_string(rng, time),
            requested_ids=requested_ids,
        )
        corrupted_variants = [
            text[:-1],
            f"{text} x",
            f"[{text}]",
            text.replace(', "', ',\n"'),
            *_EDGE_CASE_BODIES,
        ]
        content = text if rng.random() < 0.8 else rng.choice(corrupted_variants)
        for _ in range(rng.choice([1, 1, 1, 1, 2, 3])):
            landed_at = rng.choice(
                [
                    time,
                    time,
                    time,
                    time_at(hour, 65),
                    time_at(hour, 70),
                    time_at(hour + 6),
                ]
            )
            files.append(make_bronze_file(time, content=content, landed_at=landed_at))
    return files


def _generate_responses(rng: Random) -> list[dict]:
    rows = []
    for hour in rng.choices([-1, 0, 1], k=120):
        indent = rng.choice([None, 1])
        fields = {
            "watchlist_id": rng.choice([1, 1, 2]),
            "http_status": rng.choice(
                [*[200] * 14, 204, 299, 199, 300, 429, 429, 502, None]
            ),
            "vs_currency": rng.choice(["usd", "eur", None]),
            "requested_ids": rng.choice(["alpha,beta", "a,b,", "", None]),
            "body": json.dumps(_random_payload(rng), indent=indent, ensure_ascii=False),
        }
        if rng.random() < 0.25:
            fields["body"] = rng.choice([None, *_EDGE_CASE_BODIES])
        time = _random_time_in_hour(rng, hour)
        for _ in range(rng.choice([1, 1, 1, 2])):
            rows.append(make_response(len(rows) * 2**32 - 5, time, **fields))
    return rows


def _generate_listings(rng: Random) -> list[dict]:
    coins = [*_COINS, None, *(f"coin{i}" for i in range(400))]
    listings = [(0, "usd", 600), (1, "usd", 600), (5, "usd", 9), (1, "eur", 40)]
    return [
        {
            "listed_at": time_at(hour),
            "vs_currency": currency,
            **item(coin, rng.choice([1.0, 2.0, None, _NAN])),
            "symbol": f"{rng.choice('tT')}{rng.randrange(5000)}",
            "market_cap": rng.choice(
                [*[float(rng.randrange(99))] * 60, *_EDGE_CASE_NUMBERS]
            ),
        }
        for hour, currency, size in listings
        for coin in rng.choices(coins, k=size)
    ]
