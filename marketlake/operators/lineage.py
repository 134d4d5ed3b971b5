"""Trace the lineage of stored quotes back to their source responses."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketlake.operators.flatten import typed_field, with_envelope
from marketlake.schemas import ENVELOPE_LOCATION_SCHEMA, QUOTE_SCHEMA

_LINEAGE_QUOTE_FIELDS = ("id", "current_price")


def trace_quotes(receipts: DataFrame, envelopes: DataFrame) -> DataFrame:
    """Return one row per receipt and quote in its envelope, with a 1-based `element_number`.

    An envelope without quotes produces one row with `element_number` 0. Quotes are extracted
    before the join to avoid shuffling the raw envelope content.
    """
    numbered_quotes = F.transform(
        "envelope.data", lambda quote, index: quote.withField("number", index + 1)
    )
    quotes = F.explode_outer(
        F.filter(numbered_quotes, lambda quote: quote["id"].isNotNull())
    )
    return (
        with_envelope(envelopes, _LINEAGE_QUOTE_FIELDS)
        .select(*ENVELOPE_LOCATION_SCHEMA.names, quotes.alias("quote"))
        .join(receipts, ENVELOPE_LOCATION_SCHEMA.names)
        .selectExpr(
            "response_id",
            "coalesce(quote.number, 0) AS element_number",
            *("watchlist_id", "fetched_at", "object_key"),
            *(typed_field(QUOTE_SCHEMA[name]) for name in _LINEAGE_QUOTE_FIELDS),
        )
    )
