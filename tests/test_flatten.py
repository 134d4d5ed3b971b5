"""Tests for flattening Bronze JSON into Silver rows. Corrupt inputs are synthetic."""

import json
from random import Random

from marketlake.operators.bronze_checks import discover_quote_fields, with_verdict
from marketlake.operators.envelopes import decode_responses
from marketlake.operators.flatten import flatten_quotes
from marketlake.schemas import SILVER_SCHEMA
from tests.support.rows import time_at, make_bronze_file, make_bronze_df, item, values

VALID_ENVELOPE = '{"data":[{"id":"alpha"}]}'


def test_output_has_silver_schema_and_source_partition_hour(spark):
    file = make_bronze_file(
        time_at(8), [item("alpha", 2.5, staking={"rate": 1})], ingest_hour="07"
    )
    quotes_df = flatten_quotes(make_bronze_df(spark, file))
    assert quotes_df.schema.simpleString() == SILVER_SCHEMA.simpleString()
    assert values(
        quotes_df, "ingest_ts_utc", "ingest_hour", "source", "name", "market_cap"
    ) == [(time_at(8).isoformat(), "07", "test", "alpha", None)]


def test_values_are_cast_or_set_to_null(spark):
    data = [
        item("a", "2.5", market_cap_rank=3.7, symbol=42),
        item("b", "n/a", market_cap_rank="-3.7", symbol='É"\n'),
        item("c", "", market_cap_rank=10**12, symbol=None),
        item("d", True, market_cap_rank=[1]),
        item("e", 1.2345678901234567e-11, market_cap_rank="7"),
    ]
    quotes_df = flatten_quotes(make_bronze_df(spark, make_bronze_file(time_at(), data)))
    assert values(quotes_df, "id", "current_price", "market_cap_rank", "symbol") == [
        ("a", 2.5, 3, "42"),
        ("b", None, -3, 'É"\n'),
        ("c", None, None, None),
        ("d", None, None, "d"),
        ("e", 1.2345678901234567e-11, 7, "e"),
    ]


def test_only_decimal_strings_are_parsed_as_numbers(spark):
    expected_prices = {
        "1d": None,
        "2f": None,
        "0x1p3": None,
        "1_0": None,
        " .5 ": 0.5,
        "-1E2": -100.0,
    }
    quotes_df = flatten_quotes(
        make_bronze_df(
            spark, make_bronze_file(time_at(), [item(p, p) for p in expected_prices])
        )
    )
    assert dict(values(quotes_df, "id", "current_price")) == expected_prices


def test_non_object_element_does_not_affect_other_quotes(spark):
    quote_json = '{"id":1e2,"symbol":100.0,"name":[1.50],"current_price":0.10,"market_cap":1e400}'
    non_objects = [
        "null",
        "7",
        f"[{quote_json}]",
        json.dumps(quote_json),
        json.dumps(quote_json).replace("{", r"\u007b"),
    ]
    files = (
        make_bronze_file(time_at(), content=f'{{"data":[{element},{quote_json}]}}')
        for element in non_objects
    )
    rows = values(flatten_quotes(make_bronze_df(spark, *files)))
    assert rows == rows[:1] * len(non_objects)
    assert rows[0][7] == "100.0"


def test_building_plan_does_not_change_session_config(spark):
    session = spark.newSession()
    conf_before = session.conf.getAll
    bronze_df = make_bronze_df(session)
    for operator in (flatten_quotes, with_verdict, discover_quote_fields):
        operator(bronze_df)
    assert session.conf.getAll == conf_before


def test_drops_elements_without_id_and_keeps_duplicates(spark):
    data = [
        None,
        5,
        "text",
        [item("nested")],
        {},
        item(None),
        item(""),
        item("a"),
        item("a", None),
    ]
    quotes_df = flatten_quotes(make_bronze_df(spark, make_bronze_file(time_at(), data)))
    assert values(quotes_df, "id") == ["", "a", "a"]


def test_files_are_validated_as_strict_json(spark):
    expected_verdicts = {
        "": "empty",
        " \t\r\n": "empty",
        VALID_ENVELOPE[:-1]: "malformed",
        VALID_ENVELOPE + " x": "malformed",
        VALID_ENVELOPE + "]": "malformed",
        VALID_ENVELOPE + ',{"_end":"marketlake:end-of-document"}]}': "malformed",
        VALID_ENVELOPE + "," + VALID_ENVELOPE: "malformed",
        VALID_ENVELOPE + "\n" + VALID_ENVELOPE: "malformed",
        f"[{VALID_ENVELOPE}]": "malformed",
        VALID_ENVELOPE.replace('"', "'"): "malformed",
        '{"data":[{"id":"alpha"},]}': "malformed",
        '{"data":[{"id":"alpha","current_price":NaN}]}': "malformed",
        "null": "malformed",
        "{}": "no_array",
        '{"data":null}': "no_array",
        '{"data":{"id":"alpha"}}': "no_array",
        '{"data":"[]"}': "no_array",
        '{"Data":[{"id":"alpha"}]}': "no_array",
        '{"data":[]}': "no_quotes",
        '{"data":[null,{"ID":"alpha"}]}': "no_quotes",
        f"\n {VALID_ENVELOPE}\n": "ok",
        '{"http_status":"fine","data":[1,{"id":"alpha"}]}': "ok",
    }
    bronze_df = make_bronze_df(
        spark,
        *(make_bronze_file(time_at(), content=text) for text in expected_verdicts),
    )
    assert (
        dict(values(with_verdict(bronze_df), "content", "verdict")) == expected_verdicts
    )
    assert values(flatten_quotes(bronze_df), "id") == ["alpha", "alpha"]


def test_duplicate_json_key_uses_last_value(spark):
    text = '{"data":[{"id":1,"id":"alpha","big":1e999},{"id":"beta","big":1.50}]}'
    bronze_df = make_bronze_df(spark, make_bronze_file(time_at(), content=text))
    assert values(flatten_quotes(bronze_df), "id") == ["alpha", "beta"]
    assert values(discover_quote_fields(bronze_df).drop("first_seen", "last_seen")) == [
        ("big", "number", 2, 1),
        ("id", "string", 2, 1),
    ]


def test_fuzzed_json_parsing_matches_python_parser(spark):
    rng = Random(9)
    fragments = [
        *'{}[],:" \\\n0-.e/',
        "null",
        '"id":',
        '"data":',
        '{"id":"z"}',
        "[]",
        "1,",
    ]
    fuzzed_texts = set()
    while len(fuzzed_texts) < 20_000:
        text = '{"item_count":2,"data":[{"id":"a","more":{"data":[1.5]}},null,{"id":"b\\n"}],"x":0}'
        for _ in range(rng.randint(1, 3)):
            offset = rng.randrange(len(text) + 1)
            text = (
                text[:offset]
                + rng.choice(["", *fragments])
                + text[offset + rng.randrange(4) :]
            )
        fuzzed_texts.add(text)

    valid_texts = set()
    quote_counts = dict.fromkeys(fuzzed_texts)
    for text in fuzzed_texts:
        try:
            document = json.loads(text)
        except ValueError:
            continue
        valid_texts.add(text)
        if isinstance(document, dict) and isinstance(
            data := document.get("data"), list
        ):
            objects = (element for element in data if isinstance(element, dict))
            quote_counts[text] = sum(
                element.get("id") is not None for element in objects
            )

    bronze_df = make_bronze_df(
        spark, *(make_bronze_file(time_at(), content=text) for text in fuzzed_texts)
    )
    assert (
        dict(values(with_verdict(bronze_df), "content", "quote_count")) == quote_counts
    )
    decoded_df = decode_responses(bronze_df.withColumnRenamed("content", "body"))
    assert set(values(decoded_df.filter("is_json"), "body")) == valid_texts
