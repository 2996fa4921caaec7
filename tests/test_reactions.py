import datetime as dt
import random

from pyspark.sql import functions as F

from tessitura.plans import reactions as R

EVENT_SCHEMA = "seq bigint, ts timestamp_ntz, user_id bigint, target_type string, target_id bigint, action string, value boolean"
T0 = dt.datetime(2024, 1, 1)


def events(spark, rows):
    return spark.createDataFrame([(s, T0 + dt.timedelta(minutes=s), u, t, i, a, v) for s, u, t, i, a, v in rows],
                                 EVENT_SCHEMA)


def random_log(n, seed):
    rng = random.Random(seed)
    return [(s, rng.randint(1, 3), "track", rng.randint(10, 14), rng.choice(R.ACTIONS), rng.random() < 0.6)
            for s in rng.sample(range(1, 10_000), n)]


def step_by_step_flags(log):
    state = {}
    for s, u, t, i, a, v in sorted(log):
        liked = v if a == "like" else False
        disliked = v if a == "dislike" else False
        favorite = False if a == "dislike" else v
        state[(u, t, i)] = (liked, disliked, favorite)
    return state


def test_last_event_sets_all_flags(spark):
    # Like true, then favorite true: no longer liked.
    df = R.fold_reactions(events(spark, [(1, 7, "track", 5, "like", True), (2, 7, "track", 5, "favorite", True)]))
    row = df.first()
    assert (row.liked, row.disliked, row.favorite) == (False, False, True)
    assert row.created_at == T0 + dt.timedelta(minutes=1)


def test_fold_matches_loop_and_pieces(spark):
    log = random_log(300, 1)
    whole = {(r.user_id, r.target_type, r.target_id): (r.liked, r.disliked, r.favorite)
             for r in R.fold_reactions(events(spark, log)).collect()}
    assert whole == step_by_step_flags(log)
    ordered = sorted(log)
    first, second = ordered[:120], ordered[120:]
    state = R.fold_reactions(events(spark, first))
    merged = R.merge_reaction_state(state, events(spark, second))
    pieces = {(r.user_id, r.target_type, r.target_id): (r.liked, r.disliked, r.favorite, r.created_at)
              for r in merged.collect()}
    once = {(r.user_id, r.target_type, r.target_id): (r.liked, r.disliked, r.favorite, r.created_at)
            for r in R.fold_reactions(events(spark, log)).collect()}
    assert pieces == once


def test_floored_counter_matches_loop(spark):
    log = [(s, 1, "track", i, "favorite", v) for s, _, _, i, _, v in random_log(400, 2)]
    starts = spark.createDataFrame([("track", i, i - 11) for i in range(10, 15)] + [("track", 14, None)][:0],
                                   "target_type string, target_id bigint, start_count bigint")
    start = {i: max(i - 11, 0) for i in range(10, 15)}
    want = dict(start)
    for s, _, _, i, _, v in sorted(log):
        want[i] = max(0, want[i] + (1 if v else -1))
    got = {r.target_id: r.final_count for r in R.counter_updates(events(spark, log), starts).collect()}
    assert got == {i: want[i] for i in got}
    small = R.counter_updates(events(spark, [(1, 1, "track", 9, "favorite", False), (2, 1, "track", 9, "favorite", False),
                                             (3, 1, "track", 9, "favorite", True)]), starts).first()
    assert (small.start_count, small.final_count) == (0, 1)


def test_floored_counter_across_chunks(spark):
    steps = spark.createDataFrame([("t", 1, s, -1 if s < 50 else 1) for s in range(100)],
                                  "target_type string, target_id int, seq bigint, step int")
    row = R.floored_counter(steps, ["target_type", "target_id"], chunk=7).first()
    assert (row.total_step, row.min_running) == (0, -50)


def loop_favorites(stored, log):
    lists = {u: [p for p in (v or "").split(",") if p.strip()] for u, v in stored.items()}
    touched = set()
    for s, u, t, i, a, v in sorted(log):
        touched.add(u)
        parts = lists.setdefault(u, [])
        key = str(i)
        if a == "like" and v:
            if key not in parts:
                parts.append(key)
        else:
            lists[u] = [p for p in parts if p != key]
    return {u: (",".join(lists[u]) if u in touched else stored.get(u)) for u in set(stored) | touched}


def test_favorite_lists_match_loop(spark):
    stored = {1: "10, 11,12,,12", 2: None, 4: "13"}
    log = random_log(200, 3)
    favs = spark.createDataFrame(list(stored.items()), "user_id bigint, user_favorite_tracks string")
    got = {r.user_id: r.user_favorite_tracks for r in R.sync_favorite_lists(favs, events(spark, log)).collect()}
    assert got == loop_favorites(stored, log)


def test_validation_reasons(spark):
    # Made-up events, one per rule, plus a redelivered duplicate.
    log = events(spark, [(1, 1, "Track", 10, "like", True), (2, 1, "track", 10, "share", True),
                         (3, 1, "track", 10, "like", None), (4, 9, "track", 10, "like", True),
                         (5, 1, "album", 10, "like", True), (6, 1, "track", 10, "like", True),
                         (6, 1, "track", 10, "like", True)])
    users = spark.createDataFrame([(1,)], "user_id bigint")
    targets = spark.createDataFrame([("track", 10)], "target_type string, target_id bigint")
    got = {r.seq: r.reason for r in R.check_events(log, users, targets).collect()}
    assert got == {1: "bad_type", 2: "bad_action", 3: "null_value", 4: "unknown_user", 5: "unknown_target", 6: None}


def plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def made_log(spark):
    """Events made up for the tests, as a range that plans show by its name."""
    return spark.range(50).selectExpr("id as seq", "timestamp_ntz'2020-01-01' as ts", "id % 5 as user_id", "'track' as target_type",
                                      "id % 7 as target_id", "if(id % 3 = 0, 'dislike', 'like') as action", "id % 4 > 0 as value")


def test_valid_events_are_hashed_instead_of_sorted(spark):
    log = made_log(spark)
    checked = R.check_events(log, spark.range(5).toDF("user_id"), spark.range(7).selectExpr("'track' as target_type", "id as target_id"))
    for table in (R.fold_reactions(log), checked.where("reason is null")):
        assert "HashAggregate" in plan(table) and "SortAggregate" not in plan(table)


def test_moves_are_computed_once_for_playlists_and_favorites(spark):
    headers = spark.createDataFrame([(5, 1, "Titres liké")], "playlist_id long, owner_user_id long, playlist_name string")
    entries = spark.createDataFrame([(5, 9, 0)], "playlist_id long, track_id long, position int")
    favorites = spark.createDataFrame([(1, "9,3")], "user_id long, user_favorite_tracks string")
    for table in (R.sync_liked_items(headers, entries, made_log(spark), 100), R.sync_favorite_lists(favorites, made_log(spark))):
        assert plan(table).count("Range (") == 1
