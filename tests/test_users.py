"""Account merges: sequential rules on made-up accounts, and a brute-force replay."""

from __future__ import annotations

import datetime as dt
import random

import pandas as pd

from shelfrank.operators.users import lookup_users_by_name, merge_users
from shelfrank.plans import users as plans
from shelfrank.sources.tables import read_published, read_table

USERS = "user_id long, username string, first int, created_at timestamp"
CHANGES = "change_id long, op string, user_id long, username string, first int, changed_at timestamp"


def t(minute: int) -> dt.datetime:
    return dt.datetime(2025, 1, 1, 0, minute)


def test_sequential_rules(spark):
    # made-up accounts and requests for the test
    users = spark.createDataFrame([(1, "ann", 0, t(0)), (2, "bob", 1, t(0)), (5, "cy", 1, t(0))], USERS)
    changes = spark.createDataFrame([
        (1, "insert", None, "ann", 1, t(1)),        # name taken: skipped
        (2, "insert", None, "ANN", 1, t(2)),        # case differs: new id 6
        (3, "delete", 6, None, None, t(3)),         # removes the new account
        (4, "insert", None, "dee", 0, t(4)),        # largest is 5 again: id 6
        (5, "update", 2, "", None, t(5)),           # empty name: keep bob, first unchanged
        (6, "update", 2, "bo", 0, t(6)),            # rename and patch first
        (7, "insert", None, "bob", 1, t(7)),        # bob is free again: id 7
        (8, "update", 99, "zed", 1, t(8)),          # unknown id: no effect
        (9, "delete", 42, None, None, t(9)),        # unknown id: no effect
        (9, "delete", 42, None, None, t(9)),        # a copy of the same change
        (10, "insert", None, None, 1, t(10)),       # null name: skipped
    ], CHANGES)
    got = sorted((r.user_id, r.username, r.first) for r in merge_users(users, changes).collect())
    assert got == [(1, "ann", 0), (2, "bo", 0), (5, "cy", 1), (6, "dee", 0), (7, "bob", 1)]


def test_lookup_exact_names(spark):
    users = spark.createDataFrame([(1, "ann", 0, t(0)), (2, "ann", 1, t(0)), (3, " Ann", 1, t(0))], USERS)
    requests = spark.createDataFrame([("ann",), ("Ann",)], "requested string")
    got = sorted((r.requested, r.user_id) for r in lookup_users_by_name(requests, users).collect())
    assert got == [("Ann", None), ("ann", 1), ("ann", 2)]


def brute_force_merge(users: pd.DataFrame, changes: pd.DataFrame) -> set:
    table = {int(r.user_id): (r.username, None if pd.isna(r.first) else int(r.first))
             for r in users.itertuples()}
    for r in changes.drop_duplicates("change_id").sort_values(["changed_at", "change_id"]).itertuples():
        if r.op == "insert":
            if isinstance(r.username, str) and r.username and r.username not in {v[0] for v in table.values()}:
                table[max(table, default=0) + 1] = (r.username, None if pd.isna(r.first) else int(r.first))
        elif r.op == "update" and not pd.isna(r.user_id) and int(r.user_id) in table:
            name, first = table[int(r.user_id)]
            table[int(r.user_id)] = (r.username if isinstance(r.username, str) and r.username else name,
                                     first if pd.isna(r.first) else int(r.first))
        elif r.op == "delete" and not pd.isna(r.user_id):
            table.pop(int(r.user_id), None)
    return {(k, v[0], v[1]) for k, v in table.items()}


def test_against_brute_force(spark, sf01):
    users = spark.read.parquet(f"{sf01}/shop_users.parquet")
    changes = spark.read.parquet(f"{sf01}/account_changes.parquet")
    got = {(r.user_id, r.username, r.first) for r in merge_users(users, changes).collect()}
    assert got == brute_force_merge(users.toPandas(), changes.toPandas())


def test_a_batch_a_third_the_size_of_the_table(spark):
    """Made-up changes that often free names, reuse them, and delete the newest accounts."""
    rng = random.Random(11)
    for size in (900, 30, 0):
        users = [(i * 2, f"u{rng.randrange(size)}", i % 2, t(0)) for i in range(1, size + 1)]
        changes, top = [], 2 * size
        for i in range(max(size // 3, 12)):
            op = rng.choice(["insert", "insert", "update", "delete"])
            near_top = rng.random() < .4
            uid = None if op == "insert" else top + rng.randint(-4, 12) if near_top else rng.randint(1, max(top, 1))
            name = rng.choice([None, "", f"u{rng.randrange(size + 5)}", f"n{rng.randrange(20)}"])
            changes.append((i, op, uid, name, rng.choice([None, 0, 1]), t(i % 50)))
        users, changes = spark.createDataFrame(users, USERS), spark.createDataFrame(changes, CHANGES)
        merged = merge_users(users, changes).collect()
        got = {(r.user_id, r.username, r.first) for r in merged}
        assert len(got) == len(merged) and got == brute_force_merge(users.toPandas(), changes.toPandas())


def test_activity_segments_against_sql(spark, sf001, compare, duckdb_sql):
    compare(plans.run_user_activity_segments(spark, sf001), duckdb_sql(sf001, plans.USER_ACTIVITY_SEGMENTS_SQL))


def test_erasing_deleted_users(spark, sf01, compare, duckdb_sql, tmp_path):
    removed = plans.run_erase_deleted_users(spark, sf01, out_root=str(tmp_path))
    compare(removed, duckdb_sql(sf01, plans.ERASE_DELETED_USERS_SQL))
    sums = removed.groupBy().sum("ratings_removed", "interests_removed", "vectors_removed").first()
    for name, gone in zip(("ratings", "user_interests", "user_factors"), sums):
        before, after = read_table(spark, sf01, name), read_published(spark, str(tmp_path), f"{name}_erased")
        assert after.columns == before.columns and after.count() == before.count() - gone
    assert sums[0] > 0
