"""The sequences of steps that shoppers take on their way to a checkout."""

from __future__ import annotations

import math
from fractions import Fraction

from pyspark.ml.fpm import PrefixSpan
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from brewlake.functions.paging import global_position
from brewlake.functions.storage import materialize
from brewlake.functions.trips import NEVER, with_trip_end
from brewlake.sources import requests as rq


def journeys(classified: DataFrame) -> DataFrame:
    """``(user_id, until, steps)``: the routes of each signed-in user between two checkouts, in order of time.

    Journeys without a step have no row.  Each journey is one row, however long.
    """
    log = rq.one_per_seq(classified.where(F.col("user_id").isNotNull())).select("user_id", "ts", "seq", "route")
    # Numbered over all tasks, so that a busy user's log is cut in stretches.
    placed = global_position(log, [F.col("user_id"), F.col("ts"), F.col("seq")], "place")
    events = placed.select("user_id", F.col("place").alias("seq"), "route")
    ends = events.where(F.col("route") == rq.CHECKOUT)
    steps = with_trip_end(events.where(F.col("route") != rq.CHECKOUT), ends).where(F.col("until") < NEVER)
    return steps.groupBy("user_id", "until").agg(F.array_sort(F.collect_list(F.struct("seq", "route"))).alias("steps")).withColumn(
        "steps", F.col("steps.route")
    )


def checkout_paths(classified: DataFrame, share: str = "0.05") -> DataFrame:
    """``(path, steps, journeys, share)``: every path that at least ``share`` of all journeys to a checkout contain.

    A path is a sequence of routes, which may repeat; a journey contains it if
    it has them in this order, whatever lies between.  Journeys without a step
    count among all journeys.
    """
    total = rq.one_per_seq(classified.where(F.col("user_id").isNotNull() & (F.col("route") == rq.CHECKOUT))).count()
    walked = materialize(journeys(classified).select(F.transform("steps", lambda s: F.array(s)).alias("sequence")))
    least, filled = max(1, math.ceil(Fraction(share) * total)), max(1, walked.count())
    # The miner rounds its share up to a number of sequences; half a sequence less keeps that number exact.
    miner = PrefixSpan(minSupport=min(1.0, (least - 0.5) / filled), maxPatternLength=2**31 - 1, sequenceCol="sequence")
    found = miner.findFrequentSequentialPatterns(walked).where(F.col("freq") >= least)
    return found.select(F.flatten("sequence").alias("path"), F.size("sequence").alias("steps"), F.col("freq").alias("journeys")).withColumn(
        "share", F.col("journeys") / F.lit(float(max(1, total)))
    )
