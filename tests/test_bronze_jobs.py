"""Tests for the Bronze landing, restore and quarantine jobs. Corrupt bodies are synthetic."""

import json
import re
from pathlib import Path

import pytest

from marketlake.jobs.bronze import (
    land_responses,
    quarantine_files,
    quote_lineage,
    restore_bronze,
    read_envelopes,
)
from marketlake.operators import envelopes
from marketlake.operators.envelopes import EnvelopeSettings
from marketlake.operators.flatten import flatten_quotes
from marketlake.schemas import RESPONSE_SCHEMA
from marketlake.session import sql_settings
from marketlake.sources.bronze import read_bronze
from marketlake.sources.datasets import read_table
from tests.support.compare import assert_same_rows
from tests.support.rows import (
    time_at,
    make_bronze_file,
    make_bronze_df,
    data_files,
    make_df,
    item,
    make_quote,
    make_response,
    make_silver_df,
    values,
)


def envelopes_on_disk(root):
    return [
        (str(Path(path).parent), json.loads(line))
        for path in sorted(data_files(root))
        for line in Path(root, path).read_bytes().splitlines()
    ]


def test_response_lands_as_single_line_envelope_with_nine_fields(spark, lake):
    data = [item("étoile", 1e-11, nested={"list": [1, None]}), None]
    response = make_response(
        1, time_at(7, 5, 120), body=json.dumps(data, indent=2), requested_ids=None
    )
    settings = EnvelopeSettings("feed", "https://feed.invalid", "prices", "landing/")
    receipts_df = land_responses(
        make_df(spark, RESPONSE_SCHEMA, [response]), lake.bronze + "/", settings
    )

    expected = {
        "source": "feed",
        "base_url": "https://feed.invalid",
        "endpoint": "prices",
        "ingest_ts_utc": "2024-03-01T07:05:00.000120+00:00",
        "vs_currency": "usd",
        "requested_ids": None,
        "http_status": 200,
        "item_count": 2,
        "data": data,
    }
    partition_dir = "ingest_date=2024-03-01/ingest_hour=07"
    assert envelopes_on_disk(lake.bronze) == [(partition_dir, expected)]
    [(key, coin_count, item_count)] = values(
        receipts_df, "object_key", "coins_requested", "items_returned"
    )
    assert re.fullmatch(
        rf"landing/{partition_dir}/markets_20240301_070500_[0-9a-f]{{8}}\.json", key
    )
    assert (coin_count, item_count) == (None, 2)


def test_only_successful_responses_with_valid_json_land(spark, lake):
    valid_cases = [{"body": "null"}, {"body": '{"error":1}'}, {"http_status": 299}]
    invalid_cases = [{"body": body} for body in (None, "", "<html>", "[1", "[] x")]
    invalid_cases += [{"http_status": status} for status in (None, 199, 300, 429)]
    rows = (
        make_response(n, time_at(), **fields)
        for n, fields in enumerate(valid_cases + invalid_cases)
    )
    receipts_df = land_responses(make_df(spark, RESPONSE_SCHEMA, rows), lake.bronze)
    assert values(receipts_df, "response_id", "items_returned") == [
        (0, None),
        (1, None),
        (2, 0),
    ]
    bodies = sorted(
        json.dumps(envelope["data"]) for _, envelope in envelopes_on_disk(lake.bronze)
    )
    assert bodies == ["[]", "null", '{"error": 1}']


def test_landing_preserves_existing_envelopes(spark, lake):
    responses_df = make_df(
        spark, RESPONSE_SCHEMA, [make_response(1, time_at(), [item("alpha")])]
    )
    land_responses(responses_df, lake.bronze)
    files_before = data_files(lake.bronze)
    land_responses(responses_df, lake.bronze)
    assert files_before < data_files(lake.bronze)
    assert len(envelopes_on_disk(lake.bronze)) == 2


def test_object_keys_are_unique_for_polls_in_same_second(spark, lake):
    responses_df = make_df(
        spark, RESPONSE_SCHEMA, (make_response(n, time_at()) for n in range(20_000))
    )
    keys = values(land_responses(responses_df, lake.bronze), "object_key")
    assert len(set(keys)) == 20_000
    assert any(key.endswith("01.json") for key in keys)


def test_response_body_is_stored_verbatim(spark, lake):
    body = '[{"id": "\\u00e9", "id":"a", "price": 1.0, "cap": 1e400}]'
    land_responses(
        make_df(spark, RESPONSE_SCHEMA, [make_response(1, time_at(), body=body)]),
        lake.bronze,
    )
    [path] = data_files(lake.bronze)
    assert Path(lake.bronze, path).read_text().endswith(f',"data":{body}}}\n')


def test_receipts_resolve_to_correct_envelopes_after_later_landings(spark, lake):
    rows = [
        make_response(n, time_at(n % 2 * 24, n % 7), [None, item(f"coin{n}", n)])
        for n in range(300)
    ]
    first_receipts_df = land_responses(
        make_df(spark, RESPONSE_SCHEMA, rows), lake.bronze
    )
    land_responses(
        make_df(spark, RESPONSE_SCHEMA, [rows[7], make_response(999, time_at(), {})]),
        lake.bronze,
    )
    with sql_settings(spark, {"spark.sql.files.maxPartitionBytes": "10k"}):
        lineage_rows = values(
            quote_lineage(spark, lake.bronze),
            "response_id",
            "element_number",
            "id",
            "object_key",
        )
    expected = [(n, 2, f"coin{n}") for n in sorted([*range(300), 7])] + [(999, 0, None)]
    assert [row[:3] for row in lineage_rows] == expected
    assert len({row[3] for row in lineage_rows}) == len(expected)

    key = dict(values(first_receipts_df, "response_id", "object_key"))[123]
    [content] = values(read_envelopes(spark, lake.bronze, [key, "unknown"]), "content")
    assert json.loads(content)["data"] == [None, item("coin123", 123)]


def test_restored_envelopes_flatten_to_original_rows(spark, lake, odd_dir):
    # Partition paths cannot distinguish an empty string from null.
    quotes_df = read_table(spark, odd_dir, "silver_quotes")
    quotes_df = quotes_df.replace("", None, subset=["ingest_date", "ingest_hour"])
    restore_bronze(quotes_df, lake.bronze)
    assert_same_rows(flatten_quotes(read_bronze(spark, lake.bronze)), quotes_df)


def test_restore_sorts_quotes_by_market_cap_and_preserves_null_fields(spark, lake):
    market_caps = {
        "nan": float("nan"),
        "big": 9.0,
        "tie-a": 1.0,
        "tie-b": 1.0,
        "minus": -1.0,
        "no": None,
    }
    rows = (
        make_quote(coin, time_at(), market_cap=cap)
        for coin, cap in sorted(market_caps.items())
    )
    summary_df = restore_bronze(make_silver_df(spark, *rows), lake.bronze)
    [(_, envelope)] = envelopes_on_disk(lake.bronze)
    assert [element["id"] for element in envelope["data"]] == list(market_caps)
    assert {len(element) for element in envelope["data"]} == {13}
    assert values(summary_df, "item_count", "ids") == [(6, ",".join(market_caps))]


def test_restore_writes_large_poll_as_one_envelope_and_raises_above_row_limit(
    spark, lake, monkeypatch
):
    quotes_df = make_silver_df(
        spark, *[make_quote("alpha", time_at(), ingest_ts_utc=None)] * 10_001
    )
    assert values(restore_bronze(quotes_df, lake.bronze), "item_count") == [10_001]
    assert [
        len(envelope["data"]) for _, envelope in envelopes_on_disk(lake.bronze)
    ] == [10_001]
    monkeypatch.setattr(envelopes, "MAX_POLL_ROWS", 10_000)
    with pytest.raises(Exception, match="too many quotes for one envelope.*2024-03-01"):
        restore_bronze(quotes_df, lake.path("other"))


def test_quarantine_preserves_content_of_rejected_files(spark, lake):
    bronze_df = make_bronze_df(
        spark,
        make_bronze_file(time_at(), [item("alpha")], object_key="good"),
        make_bronze_file(time_at(), object_key="cut", content='{"data":\n[{"id"'),
        make_bronze_file(time_at(), object_key="void", content=""),
    )
    verdicts_df = quarantine_files(bronze_df, lake.path("quarantine"))
    quote_counts = dict(values(verdicts_df, "object_key", "quote_count"))
    assert quote_counts == {"good": 1, "cut": None, "void": None}
    quarantined_df = spark.read.parquet(lake.path("quarantine"))
    assert values(quarantined_df, "object_key", "verdict", "content") == [
        ("cut", "malformed", '{"data":\n[{"id"'),
        ("void", "empty", ""),
    ]
