"""Stream leak-site posts into per-group weekly counts.

Windows are ``(end - 7 days, end]`` with ``end`` on a Monday 00:00 UTC. The stream's state holds, for each
window and group, which items of each landed file were counted. So a run reads new posts only, posts
count however late they land, and copies and replayed batches count once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from threatlake.functions.text import name_key
from threatlake.functions.times import utc_date
from threatlake.plans.stores import read_stored
from threatlake.session import default_store
from threatlake.sources import records as rec
from threatlake.sources.landing import stream_of

# Epoch day 0 is a Thursday; windows offset by 4 days start on Mondays.
MONDAY_OFFSET = "4 days"


def posts_in_windows(posts: DataFrame) -> DataFrame:
    """The window and group of each valid post.

    Spark windows are closed on the left, so times are shifted back by one microsecond.
    """
    checked = rec.check_posts(posts.withColumn("run_date", utc_date(F.col("fetched_at"))))
    shifted = F.col("discovered") - F.expr("INTERVAL 1 MICROSECOND")
    return checked.filter(F.size("reasons") == 0).select(
        "fetch_id", "pos", F.window(shifted, "7 days", "7 days", MONDAY_OFFSET)["end"].alias("window_end"),
        name_key(F.col("group_name")).alias("group_key"))


STORED = "window_end timestamp, group_key string, fetch_id bigint, posts int, batch_id bigint"


def stream_weekly_activity(spark: SparkSession, root: str, store: str | None = None) -> DataFrame:
    """Read posts not seen yet and return (window_end, group_key, posts) over all so far.

    A feed without valid posts gives no rows. ``store`` (by default a folder under the shared checkpoint
    folder) holds the stream's state, so calling this again resumes.
    """
    base = store or default_store(spark, root, "stream_weekly_activity")
    # One state per landed file keeps each small, also for a group with very many posts.
    counted = posts_in_windows(stream_of(spark, root, "ransom_post_feed")).groupBy("window_end", "group_key", "fetch_id").agg(
        F.size(F.collect_set("pos")).alias("posts"))

    def store_batch(changed: DataFrame, batch_id: int) -> None:
        changed.withColumn("batch_id", F.lit(batch_id).cast("long")).write.mode("append").parquet(f"{base}/counts")

    (counted.writeStream.outputMode("update").foreachBatch(store_batch).option("checkpointLocation", f"{base}/checkpoint")
     .trigger(availableNow=True).start().awaitTermination())
    return (read_stored(spark, f"{base}/counts", STORED).groupBy("window_end", "group_key", "fetch_id")
            .agg(F.max_by("posts", "batch_id").alias("posts")).groupBy("window_end", "group_key").agg(F.sum("posts").alias("posts")))
