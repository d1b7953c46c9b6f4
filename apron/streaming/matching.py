"""Stream-stream join of equipment sessions to the flight at the gate, in any arrival order."""

from itertools import accumulate

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    broadcast,
    col,
    explode,
    least,
    lit,
    sequence,
    to_date,
    xxhash64,
)
from pyspark.sql.streaming import DataStreamWriter

from apron.columns import EQUIPMENT_JOIN_KEY, FLIGHT_IDS, SESSION_IDS, DEVICE_KEY
from apron.functions.times import (
    DAY,
    MINUTE,
    from_epoch_day,
    seconds_to_minutes,
    to_epoch_period,
)
from apron.operators import facts
from apron.operators.facts import SESSION_SPAN, STAY_SPAN
from apron.operators.intervals import CELL_SECONDS
from apron.scratch import materialized
from apron.settings import DEFAULT_RULES, Rules
from apron.sources.table import Table
from apron.sources.warehouse import Layer, Warehouse
from apron.streaming.batches import checkpointed_writer

_MATCH_KEY = (*EQUIPMENT_JOIN_KEY, "cell")

# Maximum number of join key hashes to broadcast per batch, at eight bytes each.
_MAX_BROADCAST_KEYS = 200_000


def match_table(warehouse: Warehouse) -> Table:
    """Return the table of distinct pairs of a flight and a session started during its gate stay."""
    return warehouse.table(
        Layer.GOLD, "flight_session_matches", day=to_date("event_start_time")
    )


def join_state_table(warehouse: Warehouse) -> Table:
    """Return the state table of gate stays and sessions seen so far, by time bucket (``cell``)."""
    day = from_epoch_day(to_epoch_period(col("cell") * CELL_SECONDS, DAY))
    return warehouse.table(Layer.SILVER, "stays_and_sessions_seen", day=day)


def match_sessions(
    flights_df: DataFrame,
    equipment_df: DataFrame,
    warehouse: Warehouse,
    rules: Rules = DEFAULT_RULES,
) -> DataStreamWriter:
    """Append each match to ``match_table`` as soon as both sides of the join have arrived.

    A session matches a flight with the same airline and gate if it starts during the gate stay and
    no later than on-block plus the maximum normal turnaround. Both sides are kept without expiry in
    a state table partitioned by day, and are joined only within short time buckets.
    """
    output_table = match_table(warehouse)
    state_table = join_state_table(warehouse)
    window_end = least(
        "off_block", col("on_block") + rules.turnaround.high * MINUTE + 1
    )
    buckets = sequence(
        to_epoch_period("on_block", CELL_SECONDS),
        to_epoch_period(window_end - 1, CELL_SECONDS),
    )
    stays_df = (
        flights_df.select(*FLIGHT_IDS, *facts.as_local_seconds(rules, *STAY_SPAN))
        .filter("off_block > on_block")
        .select(
            *FLIGHT_IDS,
            "on_block",
            window_end.alias("until"),
            explode(buckets).alias("cell"),
        )
    )
    sessions_df = equipment_df.select(
        *SESSION_IDS, *facts.as_local_seconds(rules, *SESSION_SPAN)
    ).withColumn("cell", to_epoch_period("start", CELL_SECONDS))
    events_df = stays_df.unionByName(sessions_df, allowMissingColumns=True).dropna(
        subset=[*_MATCH_KEY]
    )

    def process_batch(batch_df: DataFrame, _batch_id: int) -> None:
        with materialized(batch_df.distinct()) as incoming_df:
            candidates_df = incoming_df.withColumn("is_new", lit(True))
            if state_table.exists():
                state_df = prune_join_state(
                    state_table.read_partitions_of(incoming_df), incoming_df
                )
                candidates_df = candidates_df.unionByName(
                    state_df.withColumn("is_new", lit(False))
                )
            output_table.insert_missing(_find_new_matches(candidates_df))
            # A replay appends duplicate state rows, which is safe: match inserts are idempotent.
            state_table.append(incoming_df)

    return checkpointed_writer(events_df, warehouse, output_table.name).foreachBatch(
        process_batch
    )


def prune_join_state(
    state_df: DataFrame,
    incoming_df: DataFrame,
    max_broadcast_keys: int = _MAX_BROADCAST_KEYS,
) -> DataFrame:
    """Filter the join state to rows that may match an incoming row, without shuffling the state.

    A few late rows can touch most daily partitions. The time buckets with the fewest incoming rows,
    up to ``max_broadcast_keys`` rows in total, are filtered by a broadcast semi join on the join
    key hash; larger buckets are kept in full. One count per bucket is collected to the driver, and
    the number of buckets is bounded by the date range.
    """
    bucket_counts = sorted(
        incoming_df.groupBy("cell").count().collect(), key=lambda row: row["count"]
    )
    running_totals = accumulate(count for _, count in bucket_counts)
    hot_buckets = [
        bucket
        for (bucket, _), total in zip(bucket_counts, running_totals)
        if total > max_broadcast_keys
    ]
    is_hot_bucket = col("cell").isin(hot_buckets)
    key_hash = xxhash64(*_MATCH_KEY)
    key_hashes_df = broadcast(
        incoming_df.filter(~is_hot_bucket).select(key_hash.alias("_point"))
    )
    matched_df = state_df.filter(~is_hot_bucket).join(
        key_hashes_df, key_hash == col("_point"), "semi"
    )
    return state_df.filter(is_hot_bucket).unionByName(matched_df)


def _find_new_matches(candidates_df: DataFrame) -> DataFrame:
    """Join gate stays to sessions, keeping matches where at least one side has ``is_new`` set."""
    stays_df = candidates_df.select(
        *_MATCH_KEY, "flight_id", "on_block", "until", "is_new"
    )
    sessions_df = candidates_df.selectExpr(
        *_MATCH_KEY, *DEVICE_KEY, *SESSION_SPAN, "is_new AS is_new_session"
    )
    return (
        stays_df.join(sessions_df, list(_MATCH_KEY))
        .filter("start >= on_block AND start < until AND (is_new OR is_new_session)")
        .select(
            *FLIGHT_IDS,
            *facts.as_timestamps("on_block"),
            *DEVICE_KEY,
            *facts.as_timestamps(*SESSION_SPAN),
            seconds_to_minutes(facts.length(SESSION_SPAN)).alias("usage_in_mins"),
        )
    )
