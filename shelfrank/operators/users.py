"""Account table maintenance: username lookups and change-request merges."""

from __future__ import annotations

import bisect
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions.ranking import global_positions, running_total
from ..session import shared_dir

USER_COLUMNS = ["user_id", "username", "first", "created_at"]


def lookup_users_by_name(requests: DataFrame, users: DataFrame) -> DataFrame:
    """Each requested name with every account holding exactly that name (null if none)."""
    names = users.select(F.col("username").alias("requested"), "user_id")
    return requests.select("requested").join(names, "requested", "left").select("requested", "user_id")


def _top_drops(lasting: int):
    """A task function: by how much each deletion lowers the largest id in use.

    Takes rows in order of time: the accounts above ``lasting`` (at 0), then
    deletions with the number of accounts added before them.  Keeps the ids in
    use above ``lasting`` as stretches.
    """
    def run(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        lows, highs, seen = [], [], 0
        for frame in frames:
            found = []
            for at, uid, added in zip(frame["at"].tolist(), frame["user_id"].tolist(), frame["added"].tolist()):
                grown, seen = (1 if at == 0 else added - seen), (0 if at == 0 else added)
                if at == 0 and (not highs or highs[-1] + 1 != uid):
                    lows.append(uid)
                    highs.append(uid)
                elif highs:
                    highs[-1] += grown
                elif grown:
                    lows.append(lasting + 1)
                    highs.append(lasting + grown)
                i = bisect.bisect_right(lows, uid) - 1
                if at == 0 or i < 0 or uid > highs[i]:
                    continue
                top = highs[-1]
                parts = [(a, b) for a, b in ((lows[i], uid - 1), (uid + 1, highs[i])) if a <= b]
                lows[i:i + 1], highs[i:i + 1] = [a for a, _ in parts], [b for _, b in parts]
                if uid == top:
                    found.append((at, top - (highs[-1] if highs else lasting)))
            yield pd.DataFrame(found, columns=["at", "drop"]).astype("int64")
    return run


def _number_accounts(steps: DataFrame, accounts: DataFrame, lasting: int, largest: int, lowering: bool) -> DataFrame:
    """Give every accepted insert the largest id in use plus one.

    Each insert raises that id by one, so it is a running count, less what
    deletions took off its top.  Only deletions above ``lasting``, the largest
    account that no change deletes, can do so: ``lowering`` says if there are any.
    """
    steps = steps.withColumn("step", F.col("accepted").cast("long"))
    if lowering:
        above = F.col("user_id") > lasting
        deletes = running_total(steps, "at", "step", "added").filter((F.col("op") == "delete") & above)
        rows = accounts.filter(above).select(F.lit(0).cast("long").alias("at"), "user_id", F.lit(0).cast("long").alias("added"))
        drops = (rows.union(deletes.select("at", "user_id", "added")).repartition(1).sortWithinPartitions("at", "user_id")
                 .mapInPandas(_top_drops(lasting), "at long, drop long"))
        steps = steps.join(drops, "at", "left").withColumn("step", F.col("step") - F.coalesce("drop", F.lit(0))).drop("drop")
    numbered = running_total(steps, "at", "step", "total")
    return numbered.filter("accepted").withColumn("user_id", F.lit(largest) + F.col("total")).drop("step", "total")


def _account_states(events: DataFrame) -> DataFrame:
    """What every event leaves of its account: alive, username, first, created_at."""
    by_id = Window.partitionBy("user_id").orderBy("at")
    life = F.sum((F.col("op") != "update").cast("int")).over(by_id)        # births and deaths so far
    so_far = Window.partitionBy("user_id", "life").orderBy("at")
    latest = [F.last(c, ignorenulls=True).over(so_far).alias(c) for c in ("username", "first")]
    return events.withColumn("life", life).select(
        "user_id", "at", F.first("op").over(so_far).isin("account", "insert").alias("alive"), *latest,
        F.first("created_at").over(so_far).alias("created_at"))


def _free_names(states: DataFrame, inserts: DataFrame) -> DataFrame:
    """The inserts with ``free``: whether no account holds the username just before."""
    by_id = Window.partitionBy("user_id").orderBy("at")
    held = F.when(F.col("alive"), F.col("username"))
    changes = states.select("at", held.alias("now"), F.lag(held).over(by_id).alias("before"))
    holders = (changes.select("at", F.col("now").alias("username"), F.lit(1).alias("more"))
               .union(changes.select("at", "before", F.lit(-1))).filter("username is not null"))
    earlier = Window.partitionBy("username").orderBy("at").rangeBetween(Window.unboundedPreceding, -1)
    asked = inserts.withColumn("more", F.lit(0)).unionByName(holders, allowMissingColumns=True)
    return (asked.withColumn("free", F.coalesce(F.sum("more").over(earlier), F.lit(0)) == 0)
            .filter("op is not null").drop("more"))


def merge_users(users: DataFrame, changes: DataFrame) -> DataFrame:
    """Apply account changes in (changed_at, change_id) order.

    insert: skipped when the username is null, empty or held by a current
    account; otherwise a new account gets the current largest id + 1.
    update: patches username (when non-empty) and first (when non-null) of an
    existing id.  delete: removes the id if present.

    Whether an insert counts depends on earlier changes, and so do the ids of
    later ones.  Rounds settle this: from a guess at the accepted inserts follow
    their ids, from these the history of every account, and from the histories
    which names were free.  A round that confirms its guess ends them.  Every
    round settles at least the earliest open decision, in practice nearly all.
    Changes are grouped by id and by username.  Only deletions of ids above the
    largest lasting account go through one task, as three numbers each.
    """
    spark = users.sparkSession
    shared_dir(spark)
    users = users.select(*USER_COLUMNS)
    named = F.when(F.col("username") != "", F.col("username"))
    valid = changes.dropDuplicates(["change_id"]).withColumn("username", named).filter(
        F.when(F.col("op") == "insert", F.col("username").isNotNull())
        .otherwise(F.col("op").isin("update", "delete") & F.col("user_id").isNotNull()))
    steps = global_positions(valid.select("change_id", "op", "user_id", "username", "first", "changed_at"),
                             [F.col("changed_at"), F.col("change_id")], "at").drop("change_id").checkpoint(eager=True)
    inserts, others = steps.filter("op = 'insert'").drop("user_id"), steps.filter("op != 'insert'")

    deleted = steps.filter("op = 'delete'").select("user_id").distinct()
    lasting = users.join(deleted, "user_id", "left_anti").agg(F.max("user_id")).first()[0] or 0
    largest = users.agg(F.max("user_id")).first()[0] or 0
    lowering = not deleted.filter(F.col("user_id") > lasting).isEmpty()
    mentioned = users.join(others.select("user_id"), "user_id", "left_semi").union(
        users.join(inserts.select("username"), "username", "left_semi").select(*USER_COLUMNS)).distinct()
    accounts = mentioned.select("user_id", F.lit("account").alias("op"), F.lit(0).cast("long").alias("at"),
                                "username", "first", "created_at").checkpoint(eager=True)

    first_asked = F.row_number().over(Window.partitionBy("username").orderBy("at")) == 1
    guess = inserts.withColumn("accepted", first_asked).join(
        accounts.select("username", F.lit(True).alias("held")).distinct(), "username", "left").withColumn(
        "accepted", F.col("accepted") & F.col("held").isNull()).drop("held").checkpoint(eager=True)
    while True:
        added = _number_accounts(guess.unionByName(others.withColumn("accepted", F.lit(False)), allowMissingColumns=True),
                                 accounts, lasting, largest, lowering)
        events = accounts.unionByName(added.withColumn("created_at", F.col("changed_at")).drop("accepted", "changed_at")).unionByName(
            others.withColumn("created_at", F.lit(None).cast("timestamp")).drop("changed_at"))
        states = _account_states(events).checkpoint(eager=True)
        checked = _free_names(states, guess).checkpoint(eager=True)
        if checked.filter("free != accepted").isEmpty():
            break
        guess = checked.withColumn("accepted", F.col("free")).drop("free")

    last = F.row_number().over(Window.partitionBy("user_id").orderBy(F.col("at").desc())) == 1
    final = states.withColumn("last", last).filter("last and alive").select(*USER_COLUMNS)
    return users.join(states.select("user_id").distinct(), "user_id", "left_anti").unionByName(final)
