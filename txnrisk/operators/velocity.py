"""Recent activity of each transaction's sender.

One busy sender may hold a large share of all transactions, so no step
orders all rows of a sender.  Rows are first added up for each second; then a
sender's day, with the day before it, is all that a look back of 24 hours
needs, and holds at most two days of seconds however busy the sender is.
What a look back adds up is the difference of two running sums, so a second
costs the same however many seconds lie in the 24 hours before it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from txnrisk.functions.calendar import ntz_seconds

DAY = 86_400


def sender_velocity(transactions: DataFrame) -> DataFrame:
    """What each transaction's sender did before it, counting only earlier seconds.

    Returns ``transaction_id``, ``sent_24h`` and ``amount_24h`` (number, and
    amount in the same currency, of the last 24 hours), ``seconds_since_last``
    (null for the first) and ``new_receiver`` (nothing sent to the receiver
    before).  A transaction without a time has nothing before it.
    """
    rows = transactions.select("transaction_id", F.col("sender_account_id").alias("sender"), F.col("receiver_account_id").alias("receiver"),
                               "currency", "amount", ntz_seconds("transaction_timestamp").alias("second"))
    timed = rows.where("second is not null")
    seconds = (timed.groupBy("sender", "currency", "second").agg(F.count(F.lit(1)).alias("n"), F.sum("amount").alias("amount"))
               .withColumn("day", F.floor(F.col("second") / DAY)))

    day_ends = seconds.groupBy("sender", "day").agg(F.max("second").alias("last"))
    earlier_days = day_ends.select("sender", "day", F.lag("last").over(Window.partitionBy("sender").orderBy("day")).alias("last_before"))

    in_day = Window.partitionBy("sender", "seen_from").orderBy("second")
    same_currency = Window.partitionBy("sender", "seen_from", "currency").orderBy("second")

    def last_24h(value: str, window: WindowSpec) -> Column:
        until = [F.sum(value).over(window.rangeBetween(Window.unboundedPreceding, end)) for end in (-1, -DAY - 1)]
        return until[0] - F.coalesce(until[1], F.lit(0))

    recent = (seconds.withColumn("seen_from", F.explode(F.array("day", F.col("day") + 1)))
              .select("*", last_24h("n", in_day).alias("sent_24h"), last_24h("amount", same_currency).alias("amount_24h"),
                      F.max("second").over(in_day.rangeBetween(Window.unboundedPreceding, -1)).alias("last_near"))
              .where("seen_from = day"))
    before = (recent.alias("r").join(earlier_days.alias("e"), F.col("r.sender").eqNullSafe(F.col("e.sender")) & (F.col("r.day") == F.col("e.day")))
              .select(F.col("r.sender").alias("_sender"), F.col("currency").alias("_currency"), F.col("second").alias("_second"),
                      "sent_24h", "amount_24h", F.coalesce("last_near", "last_before").alias("last")))
    first = timed.groupBy(F.col("sender").alias("_from"), F.col("receiver").alias("_to")).agg(F.min("second").alias("_first"))
    return (rows
            .join(before, F.col("sender").eqNullSafe(F.col("_sender")) & F.col("currency").eqNullSafe(F.col("_currency"))
                  & (F.col("second") == F.col("_second")), "left")
            .join(first, F.col("sender").eqNullSafe(F.col("_from")) & F.col("receiver").eqNullSafe(F.col("_to"))
                  & (F.col("second") == F.col("_first")), "left")
            .select("transaction_id", F.coalesce("sent_24h", F.lit(0)).cast("long").alias("sent_24h"),
                    F.coalesce("amount_24h", F.lit(0)).cast("decimal(28, 2)").alias("amount_24h"),
                    (F.col("second") - F.col("last")).alias("seconds_since_last"),
                    (F.col("_first").isNotNull() | F.col("second").isNull()).alias("new_receiver")))
