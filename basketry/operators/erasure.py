"""Erasing accounts from stored tables that are partitioned by date."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from basketry.schema import USER
from basketry.session import materialize
from basketry.sources.store import in_partitions, replace_partitions

#: Accounts sent to every task, at 8 bytes each before hashing. More are joined by a shuffle.
SENT_ACCOUNTS = 1_000_000


def erase_accounts(requests: DataFrame, tables: dict[str, tuple[str, str, Column]]) -> DataFrame:
    """Remove all rows of the accounts in ``requests.user_id`` and return how many went.

    ``tables`` maps the name of a count to a file table: its path, the date column it
    is partitioned by, and the account number of a row, null where it names none. Rows
    are counted per partition and account first, so only partitions that hold one of the
    accounts are written again. The record has one row per account, with a count per
    table, also where nothing was found. A second run finds nothing.
    """
    spark = requests.sparkSession
    accounts = materialize(requests.select(F.col(USER).cast("long").alias("_account")).where("_account IS NOT NULL").distinct(), "accounts-to-erase")
    sent = F.broadcast(accounts) if accounts.count() <= SENT_ACCOUNTS else accounts
    record = accounts
    for name, (path, column, account) in tables.items():
        table = spark.read.parquet(path)
        rows = table.withColumn("_account", account)
        held = rows.groupBy(column, "_account").agg(F.count("*").alias(name)).join(sent, "_account", "left_semi")
        held = materialize(held, "rows-to-erase")
        touched = [r[0] for r in held.select(column).distinct().collect()]
        if touched:
            rest = rows.where(in_partitions(column, touched)).join(sent, "_account", "left_anti")
            replace_partitions(rest.select(*table.columns), path, column, touched)
        record = record.join(held.groupBy("_account").agg(F.sum(name).alias(name)), "_account", "left")
    return record.select(F.col("_account").alias(USER), *(F.coalesce(name, F.lit(0)).alias(name) for name in tables))
