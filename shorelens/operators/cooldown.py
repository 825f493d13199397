"""Throttle messages to at most one per key in any period, without scanning a key's messages in a single task.

Whether a message is emitted depends on the previously emitted one, so emitted messages form a linked chain. Each
timestamp's successor is computed first, which requires only nearby timestamps. The chains are then traversed from their
heads by pointer doubling, in a number of iterations logarithmic in the length of the longest chain.
"""

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shorelens.functions.times import to_micros
from shorelens.session import checkpoint, checkpoint_to_parquet

_PERIODS_PER_BLOCK = 6


def throttle(messages: DataFrame, period: timedelta) -> DataFrame:
    """Return the messages that arrive at least `period` after the last emitted message with the same key.

    `n_held` is the number of messages suppressed by each emitted message.
    """
    nodes = checkpoint(_find_successors(messages, to_micros(period)))
    while not nodes.filter("passes AND next_at IS NOT NULL").isEmpty():
        nodes = checkpoint_to_parquet(_double_pointers(nodes))
    return nodes.filter("passes").selectExpr(
        "first.*", "message_key", "timestamp_micros(at) AS appended_at", "n_held"
    )


def _double_pointers(nodes: DataFrame) -> DataFrame:
    """Run one pointer-doubling iteration: propagate `passes` to successors and double each pointer's distance.

    An unmarked node with no incoming pointer can never be emitted and is pruned, so each iteration is cheaper than the
    previous one.
    """
    with_successor = nodes.filter("next_at IS NOT NULL")
    targets = with_successor.groupBy("message_key", F.expr("next_at AS at")).agg(
        F.expr("bool_or(passes) AS is_reached")
    )
    jumps = with_successor.selectExpr("message_key", "at AS via", "next_at AS jump_to")
    return (
        nodes.join(targets, ["message_key", "at"], "left")
        .filter("passes OR is_reached IS NOT NULL")
        # Without a successor, join on the node's own timestamp, which has no match; null join keys would cause skew.
        .withColumn("via", F.coalesce("next_at", "at"))
        .join(jumps, ["message_key", "via"], "left")
        .selectExpr(
            "message_key",
            "at",
            "first",
            "n_held",
            "passes OR is_reached AS passes",
            "jump_to AS next_at",
        )
    )


def _find_successors(messages: DataFrame, period_micros: int) -> DataFrame:
    """For each distinct key and timestamp, compute `n_held` and the successor `next_at`, assuming it is emitted.

    A timestamp that follows a gap of at least one period is always emitted (`passes`). It starts a new chain, so it
    has no incoming pointer.
    """
    timestamps = messages.groupBy(
        "message_key", F.expr("unix_micros(appended_at) AS at")
    ).agg(
        F.expr("count(*) AS n"),
        F.expr("min(struct(partition_no, log_offset)) AS first"),
    )

    def block_id_expr(offset_micros: int) -> str:
        return f"((at + {offset_micros}) DIV {_PERIODS_PER_BLOCK * period_micros})"

    # Each time block also includes one period before it and two after it. Anything further away is separated from the
    # relevant rows by a gap of at least one period.
    blocks = timestamps.selectExpr(
        "*",
        f"explode(sequence({block_id_expr(-2 * period_micros)}, {block_id_expr(period_micros)})) AS block",
    )
    desc_window = "PARTITION BY message_key, block ORDER BY at DESC"
    from_current_window = (
        f"({desc_window} RANGE BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)"
    )
    after_cooldown_window = f"({desc_window} RANGE BETWEEN UNBOUNDED PRECEDING AND {period_micros} PRECEDING)"
    return (
        blocks.selectExpr(
            "*",
            f"coalesce(at - lead(at) OVER ({desc_window}) >= {period_micros}, true) AS passes",
            f"sum(n) OVER {from_current_window} - coalesce(sum(n) OVER {after_cooldown_window}, 0) - 1 AS n_held",
        )
        .selectExpr(
            "*", f"last(if(passes, NULL, at)) OVER {after_cooldown_window} AS next_at"
        )
        .filter(f"block = {block_id_expr(0)}")
        .drop("block", "n")
    )
