"""Customer accounts that belong to one person."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riverbed.sources.sinks import publish
from riverbed.sources.tables import read_table


def linked_groups(links: DataFrame) -> DataFrame:
    """``id`` and ``group``, the smallest id it is linked with through shared tokens, directly or over others.

    ``links`` has ``id`` and ``token``. Each round every id takes the smallest
    group met at its tokens, then the group that this one has taken; that
    doubles the reach, so long chains need few rounds. A token that many ids
    share is summed up before it is shuffled.
    """
    links = publish(links.distinct(), "account_links")
    groups = publish(links.select("id").distinct().withColumn("group", F.col("id")), "account_groups")
    while True:
        least = links.join(groups, "id").groupBy("token").agg(F.min("group").alias("least"))
        near = links.join(least, "token").groupBy("id").agg(F.min("least").alias("near"))
        taken = groups.select(F.col("id").alias("near"), F.col("group").alias("further"))
        new = (groups.join(near, "id").join(taken, "near")
               .select("id", F.col("group").alias("old"), F.least("near", "further").alias("group")))
        new = publish(new, "account_groups")
        groups = new.select("id", "group")
        if new.filter(F.col("group") != F.col("old")).isEmpty():
            return groups


def duplicate_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """The person behind each customer account: accounts linked by a shared email or card, over any number of steps."""
    feed = read_table(spark, data_dir, "customer_feed").filter("customer_id IS NOT NULL")
    tokens = F.array(F.concat(F.lit("email "), F.nullif(F.lower(F.trim("email")), F.lit(""))),
                     F.concat(F.lit("card "), F.nullif(F.trim("card_number"), F.lit(""))),
                     F.concat(F.lit("id "), F.col("customer_id").cast("string")))
    groups = linked_groups(feed.select(F.col("customer_id").alias("id"), F.explode(tokens).alias("token")).filter("token IS NOT NULL"))
    sizes = groups.groupBy("group").agg(F.count("*").alias("accounts"))
    return groups.join(sizes, "group").select(F.col("id").alias("customer_id"), F.col("group").alias("person_id"), "accounts")
