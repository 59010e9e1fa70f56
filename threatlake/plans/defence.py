"""Jobs that put the merged addresses to use: block lists for firewalls and searches of connection logs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from threatlake.functions.ip import with_ip, with_ip_text
from threatlake.operators.networks import fewest_networks
from threatlake.plans.stores import day_key, new_run_token
from threatlake.plans.tables import Tables
from threatlake.session import default_store

#: Tasks that share the connections to one address.
USER_SLOTS = 32


def blocklist_export(spark: SparkSession, root: str, store: str | None = None) -> DataFrame:
    """Per run: the fewest networks that hold exactly the merged addresses that are online.

    Also writes them as text, one ``network/length`` per line in address order, under
    ``<store>/<run token>/lists/period=<yyyyMMdd>``. Spellings of one address count as one.
    """
    folder = f"{store or default_store(spark, root, 'blocklist_export')}/{new_run_token()}"
    online = Tables(spark, root).merged_ips.where("status = 'online'").select("period_end", "ip_address")
    networks = fewest_networks(with_ip(online, "ip_address", "").where("family is not null"), ["period_end"], folder)
    named = with_ip_text(networks, "family", "hi", "lo", "network")
    order = ["period", "family", "hi", "lo"]
    (named.withColumn("period", day_key("period_end")).repartitionByRange(*order).sortWithinPartitions(*order)
     .select("period", F.concat_ws("/", "network", "prefix_len").alias("line"))
     .write.partitionBy("period").text(f"{folder}/lists"))
    return named.select("period_end", "family", "network", "prefix_len", "addresses")


def listed_contacts(connections: DataFrame, merged: DataFrame) -> DataFrame:
    """Who contacted a listed address, from a log of ``user_id``, ``ip_address`` and ``seen_at``.

    ``merged`` holds the merged addresses of all runs. One row per user and address, with the contacts
    before the address was first listed counted apart: no check at their time could find them.

    Listings shrink to one row per address first. Connections meet them before they are grouped, so only
    hits are shuffled by user. An address may have very many of the connections, so the users of
    each are dealt to ``USER_SLOTS`` tasks, and its listing goes to all of them.
    """
    listed = merged.groupBy("ip_address").agg(F.min("period_end").alias("first_listed"),
                                              F.max_by("malware", "period_end").alias("malware"))
    everywhere = listed.withColumn("slot", F.explode(F.sequence(F.lit(0), F.lit(USER_SLOTS - 1))))
    hits = (connections.where("user_id is not null and seen_at is not null and ip_address is not null")
            .withColumn("slot", F.pmod(F.hash("user_id"), F.lit(USER_SLOTS))).join(everywhere, ["ip_address", "slot"]))
    return hits.groupBy("user_id", "ip_address").agg(
        F.count("*").alias("connections"), F.min("seen_at").alias("first_contact"), F.max("seen_at").alias("last_contact"),
        F.first("first_listed").alias("first_listed"),
        F.count_if(F.col("seen_at") < F.col("first_listed")).alias("before_listing"), F.first("malware").alias("malware"))
