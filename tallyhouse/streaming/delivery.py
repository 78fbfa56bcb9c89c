"""How long messages take from their creation to the broker, measured on two running streams."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.schemas import MESSAGE_ID

LONGEST_DELAY = "1 hour"
ARRIVAL_WATERMARK = "10 minutes"


def delivery_delays(messages: DataFrame, arrivals: DataFrame, longest: str = LONGEST_DELAY) -> DataFrame:
    """Pair each message with its arrival, where it took no longer than ``longest``.

    ``arrivals`` has the message id and ``arrived``. Either stream may be
    ahead of the other. A row waits for its partner only while one can still
    come: the watermarks of both streams bound what is kept.
    """
    created = messages.select(*MESSAGE_ID, F.col("timestamp").alias("created")).withWatermark("created", f"{longest} 1 second")
    arrived = arrivals.select(*[F.col(name).alias(f"arrival_{name}") for name in MESSAGE_ID], "arrived")
    arrived = arrived.withWatermark("arrived", ARRIVAL_WATERMARK)
    same = [F.col(name) == F.col(f"arrival_{name}") for name in MESSAGE_ID]
    in_time = F.expr(f"arrived >= created AND arrived <= created + INTERVAL {longest}")
    seconds = (F.unix_micros("arrived") - F.unix_micros("created")) / 1_000_000
    return created.join(arrived, [*same, in_time]).select(*MESSAGE_ID, "created", "arrived", seconds.alias("delay_seconds"))
