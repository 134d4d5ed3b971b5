"""Hourly tumbling-window metrics, emitted once when the window closes and never updated."""

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from marketlake.functions.time import (
    DAY,
    HOUR,
    MINUTE,
    floor_time,
    to_micros,
    period_number,
    shift_timestamp,
    utc_date,
)
from marketlake.operators.aggregates import (
    QUOTE_INPUT_COLUMNS,
    metric_columns,
    totals_aggs,
)
from marketlake.operators.flatten import flatten_quotes
from marketlake.operators.quote_time import with_quote_time
from marketlake.schemas import DATE, METRICS_SCHEMA, TIMESTAMP, STRING, struct_of
from marketlake.sources.files import reject_batch_output
from marketlake.sources.table import Table
from marketlake.streaming.runner import StreamConfig, replay_in_order

_CLOSED_HOUR_SCHEMA = struct_of(
    struct_of(id=STRING, symbol=STRING, window_start=TIMESTAMP),
    METRICS_SCHEMA,
    window_date=DATE,
)


def closed_hours_table(root: str) -> Table:
    """Return the table of finalized hourly metrics, partitioned by window date."""
    return Table(root, _CLOSED_HOUR_SCHEMA, ("window_date",))


def closed_hours(
    bronze_df: DataFrame, grace_period: timedelta = 10 * MINUTE
) -> DataFrame:
    """Compute finalized hourly metrics per coin from a stream of Bronze files in landing order.

    A quote is included if its file landed less than `grace_period` after its window ended. A window
    closes, and its state is evicted, once both event time and landing time pass that deadline.
    Requiring both prevents a poller with a fast clock from closing windows early for all pollers.
    """
    watermark_delay = f"{to_micros(grace_period)} microseconds"
    deadline = shift_timestamp(floor_time("quote_time", HOUR), HOUR + grace_period)
    events = (
        with_quote_time(
            flatten_quotes(bronze_df, QUOTE_INPUT_COLUMNS, keep=["landed_at"])
        )
        .filter(F.col("symbol").isNotNull() & (F.col("landed_at") < deadline))
        .select("quote_time", *QUOTE_INPUT_COLUMNS)
        .withWatermark("quote_time", watermark_delay)
    )
    # Spark uses the minimum watermark of a union's inputs. Landing events have a null id.
    landing_events = bronze_df.select(F.col("landed_at").alias("quote_time"))
    landing_events = landing_events.withWatermark("quote_time", watermark_delay)
    events = events.unionByName(landing_events, allowMissingColumns=True)
    return (
        events.groupBy(F.window("quote_time", "1 hour"), "id", "symbol")
        .agg(*totals_aggs(), F.count("id").alias("quotes"))
        .filter(F.col("quotes") > 0)
        .select(
            "id",
            "symbol",
            F.col("window.start").alias("window_start"),
            *metric_columns(),
        )
    )


def start_closed_hours_stream(
    hours: DataFrame, table_root: str, run: StreamConfig
) -> StreamingQuery:
    """Append the output of `closed_hours` to a `closed_hours_table` with exactly-once semantics."""
    reject_batch_output(hours.sparkSession, table_root)
    writer = hours.withColumn("window_date", utc_date("window_start")).writeStream
    return run.start(writer.format("parquet").partitionBy("window_date"), table_root)


def replay_closed_hours(
    bronze_df: DataFrame, table_root: str, checkpoint: str, step: timedelta = DAY
) -> None:
    """Replay a static Bronze table through the stream, one `step` of landing time per micro-batch.

    A sentinel row with a far-future landing time advances the landing watermark at end of input.
    """
    stream_config = StreamConfig(checkpoint, interval="0 seconds")
    batched_df = bronze_df.withColumn("step", period_number("landed_at", step))
    sentinel_time = F.lit("9999-01-01T00:00:00Z").cast("timestamp").alias("landed_at")
    sentinel_df = batched_df.agg(
        F.nvl(F.max("step"), F.lit(0)).alias("step"), sentinel_time
    )
    replay_in_order(
        batched_df.unionByName(sentinel_df, allowMissingColumns=True),
        F.col("step"),
        stream_config.state_path("replay"),
        lambda stream_df: start_closed_hours_stream(
            closed_hours(stream_df), table_root, stream_config
        ),
    )
