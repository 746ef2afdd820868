"""Worked cases and boundaries, each on small tables built by the test.

All chat messages, keyword lists, topic records and reviews in these tests are made up for the
tests."""

import datetime as dt

from pyspark.sql import functions as F

from eventide.plans import alerts, apps, chat, fx, keyed, risk, shop, tags
from tests.tables import MESSAGE_SCHEMA, message, write_tables

UTC = dt.timezone.utc
H = 3_600_000


def ts(s):
    return dt.datetime.fromisoformat(s).replace(tzinfo=UTC)


PROBES = "probe_id long, r_currency string, ts timestamp, amount long"
RATES = "r_currency string, r_rate long, ts timestamp, seq long"


def test_pair_average_example(spark, tmp_path):
    rows = [(i + 1, "A", ts("2024-03-01 00:00:00"), v) for i, v in enumerate([3, 5, 7, 4, 2, 3])]
    rows += [(7, None, ts("2024-03-01 00:00:00"), 100), (8, "B", ts("2024-03-01 00:00:00"), 9)]
    d = write_tables(spark, tmp_path, {"fx_probes": (rows, PROBES)})
    got = sorted(tuple(r) for r in fx.pair_average(spark, d, block_ids=2).collect())
    assert got == [("A", 1, 4), ("A", 2, 5), ("A", 3, 2)]


def test_sorted_and_top_values_example(spark, tmp_path):
    amounts = [40, 55, 49, 73, 12, 27, 98, 81, 64, 36, 78]
    rows = [(i + 1, "A", ts("2024-03-01 00:00:00"), v) for i, v in enumerate(amounts)]
    d = write_tables(spark, tmp_path, {"fx_probes": (rows, PROBES)})
    s = fx.sorted_values(spark, d).orderBy("position").collect()
    assert [r.amount for r in s] == sorted(amounts)
    assert [r.position for r in s] == list(range(1, 12))
    t = fx.top_values(spark, d).orderBy("rank").collect()
    assert [(r.rank, r.amount) for r in t] == [(1, 98), (2, 81), (3, 78)]
    dv = fx.doubled_values(spark, d).where("probe_id <= 3").orderBy("probe_id").collect()
    assert [(r.amount_text, r.doubled) for r in dv] == [("40", 80), ("55", 110), ("49", 98)]


def test_global_positions_span_partitions(spark):
    from eventide.operators.ranking import global_positions
    df = spark.range(0, 1000).select((F.col("id") * 7919 % 1000).alias("v"), F.col("id"))
    got = global_positions(df, [F.col("v"), F.col("id")], partitions=7).orderBy("position").collect()
    assert [r.position for r in got] == list(range(1, 1001))
    assert [r.v for r in got] == sorted(r.v for r in got)


def test_rates_latest_example(spark, tmp_path):
    names = [("US Dollar", 102), ("Euro", 114), ("Yen", 1), ("Euro", 116), ("Euro", 119)]
    rows = [(c, r, ts(f"2024-03-01 0{i}:00:00"), i + 1) for i, (c, r) in enumerate(names)]
    d = write_tables(spark, tmp_path, {"rates": (rows, RATES)})
    got = {(r.r_currency, r.r_rate) for r in fx.rates_latest(spark, d).collect()}
    assert got == {("US Dollar", 102), ("Euro", 119), ("Yen", 1)}


def test_rates_as_of_boundaries(spark, tmp_path):
    rates = [("EUR", 10, ts("2024-03-01 00:00:00"), 1), ("EUR", 11, ts("2024-03-02 00:00:00"), 2),
             ("EUR", 12, ts("2024-03-02 00:00:00"), 3), ("EUR", 13, ts("2024-03-05 12:00:00"), 4)]
    probes = [(1, "EUR", ts("2024-02-29 23:59:59"), 1),  # before the first version
              (2, "EUR", ts("2024-03-01 00:00:00"), 1),  # exactly at a version
              (3, "EUR", ts("2024-03-02 00:00:00"), 1),  # two versions share the time: later seq wins
              (4, "EUR", ts("2024-03-04 08:00:00"), 1),  # several days into a version
              (5, "eur", ts("2024-03-04 08:00:00"), 1),  # codes compare exactly
              (6, None, ts("2024-03-04 08:00:00"), 1),
              (7, "EUR", ts("2024-03-09 00:00:00"), 1)]  # open last version
    d = write_tables(spark, tmp_path, {"rates": (rates, RATES), "fx_probes": (probes, PROBES)})
    got = {r.probe_id: r.r_rate for r in fx.rates_as_of(spark, d).collect()}
    assert got == {1: None, 2: 10, 3: 12, 4: 12, 5: None, 6: None, 7: 13}


REPORTS = "ts string, city string, cn int, type int, other string"


def test_risk_level_lone_report_and_reject(spark, tmp_path):
    rows = [("2020-03-06 15:35:07", "Hub", 2, 0, "x"), ("2020-03-06 15:35:67", "Hub", 2, 0, "bad time"),
            ("2020-03-06", "Hub", 2, 0, "no time"), ("2020-03-06 15:35:07", None, 2, 0, "no city")]
    d = write_tables(spark, tmp_path, {"case_reports": (rows, REPORTS)})
    got = risk.city_risk_level(spark, d).collect()
    assert [(r.level, r.cases, r.outbreaks) for r in got] == [(3, 2, 0)]
    assert risk.city_risk_rejects(spark, d).count() == 3


def test_risk_window_includes_both_ends(spark, tmp_path):
    rows = [("2024-03-01 10:00:00", "A", 60, 0, None), ("2024-03-15 10:00:00", "A", 40, 0, None),
            ("2024-03-15 10:00:01", "A", 0, 0, None), ("2024-03-29 10:00:00", "A", 0, 0, None),
            ("2024-03-29 10:00:01", "A", 0, 0, None)]
    d = write_tables(spark, tmp_path, {"case_reports": (rows, REPORTS)})
    from eventide.plans.risk import parse_reports, rolling_levels
    from eventide.sources.tables import read_table
    parsed = parse_reports(read_table(spark, d, "case_reports"))[0]
    for block in (1 << 20, 2, 1):
        got = sorted((r.ts, r.cases, r.level) for r in rolling_levels(parsed, rows_per_block=block).collect())
        # Exactly 14 days back still counts; one second more does not.
        assert [(c, lv) for _, c, lv in got] == [(60, 2), (100, 1), (40, 2), (40, 2), (0, 4)]


def test_risk_level_thresholds(spark):
    from eventide.functions.risk import risk_level
    cases = [(0, 0, 4), (1, 0, 3), (9, 0, 3), (10, 0, 2), (99, 0, 2), (100, 0, 1),
             (0, 4, 3), (0, 5, 2), (0, 19, 2), (0, 20, 1)]
    df = spark.createDataFrame(cases, "c long, o long, want int")
    assert df.where(risk_level("c", "o") != F.col("want")).count() == 0


def test_token_count_windows_seventeen(spark, tmp_path):
    rows = [(i, "tag" if i % 2 else " tag, ,x") for i in range(1, 18)]
    d = write_tables(spark, tmp_path, {"word_lines": (rows, "line_no long, value string")})
    got = sorted((r.token, r.occurrence, r["count"]) for r in tags.token_count_windows(spark, d, block_lines=3).collect())
    assert [g for g in got if g[0] == "tag"] == [("tag", 5, 5), ("tag", 10, 10), ("tag", 15, 10)]
    rows_ = tags.token_rows(spark, d).where("line_no = 2").orderBy("position").collect()
    assert [(r.position, r.token) for r in rows_] == [(1, "tag"), (2, "x")]


def test_keyword_hits_example(spark, tmp_path):
    changes = [("k1", "abc", True, ts("2024-01-01 00:00:00"), 1), ("k2", "bc", True, ts("2024-01-01 00:00:00"), 2),
               ("k3", "xyz", True, ts("2024-01-01 00:00:00"), 3), ("k4", "a-a", True, ts("2024-01-01 00:00:00"), 4),
               ("k5", "##", True, ts("2024-01-01 00:00:00"), 5)]
    msgs = [message(id=1, chatCreateTime=1709222400000, content="bc,q a#b$c xy"),
            message(id=2, chatCreateTime=1709222400000, content="aaa"),
            message(id=3, chatCreateTime=1709222400000, content=""),
            message(id=4, chatCreateTime=1709222400000, content="ABC")]
    d = write_tables(spark, tmp_path, {"keyword_changes": (changes, "id string, word string, status boolean, ts timestamp, seq long"),
                                       "messages": (msgs, MESSAGE_SCHEMA)})
    got = sorted(tuple(r) for r in alerts.keyword_hits(spark, d).collect())
    assert got == [(1, "abc", 1), (1, "bc", 2), (2, "aa", 2)]


def test_keyword_changelog_states(spark, tmp_path):
    def t(day):
        return ts(f"2024-03-0{day} 00:00:00")

    changes = [("k1", "alpha", True, t(1), 1), ("k1", "beta", True, t(2), 2), ("k1", "beta", False, t(3), 3),
               ("k1", "gamma", True, t(4), 4), ("k2", "shared", True, t(1), 5), ("k3", "shared", True, t(1), 6),
               ("k3", "shared", None, t(2), 7), ("k3", "shared", None, t(2), 7)]
    d = write_tables(spark, tmp_path, {"keyword_changes": (changes, "id string, word string, status boolean, ts timestamp, seq long")})
    final = {(r.id, r.word) for r in alerts.keyword_snapshot(spark, d).collect()}
    assert final == {("k1", "gamma"), ("k2", "shared")}
    mid = {(r.id, r.word) for r in alerts.keyword_snapshot(spark, d, at=F.lit(t(3))).collect()}
    assert mid == {("k2", "shared")}
    early = {(r.id, r.word) for r in alerts.keyword_snapshot(spark, d, at=F.lit(t(1))).collect()}
    assert early == {("k1", "alpha"), ("k2", "shared"), ("k3", "shared")}
    iv = {(r.id, r.word, r.valid_to) for r in alerts.keyword_validity(spark, d).collect()}
    assert ("k1", "alpha", t(2).replace(tzinfo=None)) in iv and ("k1", "gamma", None) in iv and len(iv) == 5


def test_matches_and_hits_equal_a_search_for_every_word(spark):
    import random

    from eventide.operators.keywords import hit_counts, matches
    rng = random.Random(1)
    made_up = lambda least, most: "".join(rng.choice("aabcö中😀") for _ in range(rng.randint(least, most)))
    texts = [(i, i % 10, made_up(0, 30)) for i in range(300)] + [(900, 5, None), (901, None, "aaaa")]
    words = [(made_up(1, 6), rng.randrange(10), rng.choice([None, 8])) for _ in range(80)] + [("abcabcabca", 0, None)]
    t = spark.createDataFrame(texts, "id long, at long, text string")
    w = spark.createDataFrame(words, "word string, from_ms long, to_ms long")
    got = sorted((r.id, r.word) for r in matches(t, w, "text", "at").collect())
    want = [(i, x) for i, at, text in texts for x, lo, hi in set(words) if text and x in text and at is not None and lo <= at and (hi is None or at < hi)]
    assert got == sorted(want) and len(want) > 500
    hits = {(r.id, r.word): r.hits for r in hit_counts(t, w, "text").collect()}
    assert hits == {(i, x): n for i, _, text in texts if text for x in {x for x, _, _ in words} if (n := sum(text.startswith(x, k) for k in range(len(text))))}
    assert matches(t, w.limit(0), "text", "at").count() == 0


def test_intervals_of_one_word_are_joined(spark):
    from eventide.operators.keywords import cleaned_intervals
    t = lambda s: dt.datetime(2024, 3, 1, 0, 0, s, tzinfo=dt.timezone.utc)
    ms = lambda s: int(t(s).timestamp() * 1000)
    # Two entries enable the same word: together from 1 to 9 and from 20 on.
    changes = [("k1", "a-b", True, t(1), 1), ("k2", "ab", True, t(3), 2), ("k1", "a-b", False, t(5), 3), ("k2", "ab", True, t(7), 4),
               ("k2", "ab", False, t(9), 5), ("k1", "ab", True, t(20), 6), ("k2", "a b", True, t(21), 7), ("k2", "ab", None, t(22), 8)]
    c = spark.createDataFrame(changes, "id string, word string, status boolean, ts timestamp, seq long")
    assert sorted(cleaned_intervals(c).select("word", "from_ms", "to_ms").collect()) == [("ab", ms(1), ms(9)), ("ab", ms(20), None)]


def test_hash_examples(spark, tmp_path):
    from eventide.functions.hashing import bitmap_offset, storage_bucket
    df = spark.createDataFrame([("1", 49, 0), ("543462", 398203944, 13), ("98765432109876543", 397140063, 10)],
                               "s string, off long, b int")
    bad = df.where((bitmap_offset("s") != F.col("off")) | (storage_bucket("s") != F.col("b")))
    assert bad.count() == 0
    msgs = [message(id=7, wxId="54", talker="3462", chatCreateTime=1709222400000)]
    d = write_tables(spark, tmp_path, {"messages": (msgs, MESSAGE_SCHEMA)})
    r = keyed.bucketed_row_keys(spark, d).collect()[0]
    assert r.bucket == 13 and r.row_key.startswith("013_20240301_") and r.row_key.endswith("_7")


def _burst_rows(start_id, n, gap_ms, sender, base=1709222400000):
    return [message(id=start_id + i, wxId="w", talker="9@chatroom", roomMsgWxId=sender,
                    chatCreateTime=base + i * gap_ms) for i in range(n)]


def test_bursts_nine_ten_eleven_and_exact_span(spark, tmp_path):
    rows = (_burst_rows(100, 9, 60_000, "a") + _burst_rows(200, 10, 60_000, "b") + _burst_rows(300, 11, 60_000, "c")
            + _burst_rows(400, 10, 2_000_000, "d"))  # 9 gaps of 2,000,000 ms = exactly 5 h
    rows += rows[:3]  # re-deliveries
    d = write_tables(spark, tmp_path, {"messages": (rows, MESSAGE_SCHEMA)})
    m = chat.message_bursts(spark, d).collect()
    starts = sorted({r.match_id for r in m})
    assert starts == [200, 300, 301]
    assert len(m) == 30


def test_bursts_across_chunks_match_whole(spark, sf001):
    from eventide.operators.sequences import runs_within
    m = chat.messages(spark, sf001, chat.KEY + ["chatCreateTime"])
    a = {(r.id, r.complete) for r in runs_within(m, chat.KEY, "chatCreateTime", "id", 10, 48 * H).collect()}
    b = {(r.id, r.complete) for r in runs_within(m, chat.KEY, "chatCreateTime", "id", 10, 48 * H, rows_per_chunk=50).collect()}
    assert a == b and any(c for _, c in a)


def test_business_day_boundary(spark, tmp_path):
    rows = [message(id=1, chatCreateTime=1709308799999), message(id=2, chatCreateTime=1709308800000)]
    d = write_tables(spark, tmp_path, {"messages": (rows, MESSAGE_SCHEMA)})
    got = sorted(str(r.day) for r in chat.daily_chat_pv(spark, d).collect())
    assert got == ["2024-03-01", "2024-03-02"]


def test_lateness_trace(spark, tmp_path):
    # One key, 1-minute windows, 5 s delay and 5 s lateness; times are mm:ss past 17:00 UTC+8
    # on 2020-05-11, in arrival order.
    base = 1589188260_000 - 11 * 60_000
    order = ["11:11", "11:55", "11:59", "12:00", "12:01", "12:05", "11:58", "11:30", "12:09", "11:31", "12:10",
             "11:29", "12:12", "12:15", "11:59", "11:54"]
    ms = [base + int(t[:2]) * 60_000 + int(t[3:]) * 1000 for t in order]
    rows = [message(id=i + 1, talker="t", chatCreateTime=v) for i, v in enumerate(ms)]
    d = write_tables(spark, tmp_path, {"messages": (rows, MESSAGE_SCHEMA)})
    got = sorted((r.window_end, r["count"]) for r in chat.lateness_window_counts(spark, d, block_ids=3).collect())
    assert [c for _, c in got] == [6, 7]


def test_count_deltas_example(spark, tmp_path):
    base = 1709222400000
    rows = [message(id=i, wxId="w", talker="1@chatroom", roomMsgWxId="s", chatCreateTime=base + i * 1000) for i in range(6)]
    rows += [message(id=10 + i, wxId="w", talker="1@chatroom", roomMsgWxId="s", chatCreateTime=base + 130_000 + i) for i in range(4)]
    d = write_tables(spark, tmp_path, {"messages": (rows, MESSAGE_SCHEMA)})
    got = [(r.delta, r.total) for r in chat.count_deltas(spark, d).orderBy("tick_end").collect()]
    assert got == [(6, 6), (4, 10)]


def test_blocked_watermarks_equal_single_block(spark, sf001):
    a = {tuple(r) for r in chat.late_events(spark, sf001).collect()}
    b = {tuple(r) for r in chat.late_events(spark, sf001, block_ids=97).collect()}
    assert a == b
    assert {r[-1] for r in a} == {"on_time", "accepted", "dropped"} or len({r[-1] for r in a}) >= 2


def test_salted_equals_plain(spark, sf001):
    salted = {tuple(r) for r in chat.salted_count(spark, sf001, salts=20).collect()}
    plain = {tuple(r) for r in chat.salted_count(spark, sf001, salts=1).collect()}
    assert salted == plain


def test_routes_partition_ids(spark, odd):
    r = chat.chat_routing(spark, odd)
    ids = r.groupBy("id").count()
    assert ids.where("count > 1").count() == 0
    assert ids.count() == chat.message_dedup(spark, odd).count()


def test_bitmap_uv_never_above_exact(spark, sf001):
    b = {r.window_end: r.uv for r in shop.hourly_uv(spark, sf001).collect()}
    e = {r.window_end: r.uv for r in shop.hourly_uv_exact(spark, sf001).collect()}
    assert b.keys() == e.keys() and all(b[k] <= e[k] for k in b)
    small = {r.window_end: r.uv for r in shop.hourly_uv(spark, sf001, bits=64).collect()}
    assert any(small[k] < e[k] for k in small)


def test_approx_uv_within_bounds(spark, sf001):
    e = {r.window_end: r.uv for r in shop.hourly_uv_exact(spark, sf001).collect()}
    a = {r.window_end: r.uv for r in shop.hourly_uv_approx(spark, sf001).collect()}
    assert a.keys() == e.keys()
    for k in e:
        assert abs(a[k] - e[k]) <= 0.1 * e[k]
        if e[k] <= 100:
            assert a[k] == e[k]


def test_filter_group_forms_agree(spark, odd):
    a = {tuple(r) for r in shop.filter_group(spark, odd).collect()}
    b = {tuple(r) for r in shop.filter_group_sql(spark, odd).collect()}
    assert a == b and len(a) > 0


def test_app_lines_valid_plus_rejects_is_input(spark, tmp_path):
    lines = ["u1,click,appmarket,1709222400000", " u2 , install , SOCIAL , 1709222400001 ", "u3,click,social",
             "u4,click,social,1,2", "", "u5,download,social,2024-03-01 08:00:00", "u1,click,appmarket,1709222400000"]
    d = write_tables(spark, tmp_path, {"app_event_lines": ([(v,) for v in lines], "value string")})
    rows = apps.app_event_ingest(spark, d).collect()
    assert len(rows) == 3 and apps.app_event_rejects(spark, d).count() == 4
    assert {(r.user_id, r.behavior, r.channel) for r in rows} == {("u1", "click", "appmarket"), ("u2", "install", "SOCIAL")}


def test_ad_click_rejects(spark, tmp_path):
    lines = ["1,2,3,4,5,6,2024-03-01 08:00:00", "1,2,3,4,5,6,2024-03-01 25:61:00", "1,2,3,4,5,x,2024-03-01 08:00:00",
             "1,2,3,4,5,6,1709222400000", "1,2,3"]
    d = write_tables(spark, tmp_path, {"ad_click_lines": ([(v,) for v in lines], "value string")})
    rows = apps.ad_click_ingest(spark, d).collect()
    assert len(rows) == 1 and rows[0].reach_time == dt.datetime(2024, 3, 1, 0, 0)
    assert apps.ad_click_rejects(spark, d).count() == 4


def test_user_bitmap_offsets_examples(spark, tmp_path):
    rows = [(1, 1, 1, "pv", 1), (543462, 1, 1, "pv", 1), (98765432109876543, 1, 1, "buy", 1), (None, 1, 1, "pv", 1)]
    d = write_tables(spark, tmp_path, {"user_behavior": (rows, shop.BEHAVIOR_SCHEMA)})
    got = {(r.user_id, r.offset) for r in shop.user_bitmap_offsets(spark, d).collect()}
    assert got == {(1, 49), (543462, 398203944), (98765432109876543, 397140063)}


def test_idle_runs_across_many_blocks(spark):
    from eventide.operators.sequences import idle_runs
    base = 1709222400000
    times = [base + i * 600_000 for i in range(31)]          # one session of 31 rows, 10 min apart
    times += [times[-1] + 2_400_000 + i * 60_000 for i in range(3)]  # 40 min gap, then 3 more
    rows = [(i + 1, "k", t) for i, t in enumerate(times)] + [(100, None, base), (101, None, base + 1_800_000)]
    df = spark.createDataFrame(rows, "id long, key string, ms long")
    for rows_per_chunk in (2, 5, 12, 1000):
        got = {r.id: r.running for r in idle_runs(df, ["key"], "ms", "id", 1_800_000, rows_per_chunk).collect()}
        assert [got[i + 1] for i in range(34)] == list(range(1, 32)) + [1, 2, 3]
        assert got[100] == 1 and got[101] == 1  # exactly 30 min later restarts


def test_idle_runs_small_blocks_match(spark, sf001):
    from eventide.operators.sequences import idle_runs
    m = chat.messages(spark, sf001, chat.KEY + ["chatCreateTime"]).where(chat.is_group())
    a = {tuple(r) for r in idle_runs(m, chat.KEY, "chatCreateTime", "id", 1_800_000).select("id", "running").collect()}
    b = {tuple(r) for r in idle_runs(m, chat.KEY, "chatCreateTime", "id", 1_800_000, rows_per_chunk=50)
         .select("id", "running").collect()}
    assert a == b


def test_review_sentiment_beats_majority_on_held_out(spark):
    import os
    from eventide.plans import reviews
    base = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1")
    r = reviews.review_sentiment(spark, base).where("split = 'test'").toPandas()
    majority = max(r.label.mean(), 1 - r.label.mean())
    accuracy = (r.label == r.prediction).mean()
    assert len(r) > 100 and accuracy > majority
    assert r.p_positive.between(0, 1).all()


def test_review_csv_header_skipped(spark, tmp_path):
    from eventide.plans import reviews
    p = tmp_path / "reviews.csv"
    # Made-up review lines for the test.
    p.write_text('label,review\n1,"clean room, kind staff"\n0,noisy\n1,\n', encoding="utf-8")
    rows = reviews.read_review_csv(spark, str(p)).collect()
    assert [(r.label, r.review) for r in rows] == [(1, "clean room, kind staff"), (0, "noisy"), (1, None)]


def test_behavior_csv_round_trip(spark, tmp_path):
    ub = [(1, 10, 100, "pv", 1709222400), (2, None, 101, "PV", 1709222401), (3, 12, None, None, None)]
    p = tmp_path / "behavior.csv"
    p.write_text("1,10,100,pv,1709222400\n2,,101,PV,1709222401\n3,12,,,\n", encoding="utf-8")
    rows = shop.read_behavior_csv(spark, str(p)).collect()
    assert [tuple(r) for r in rows] == ub


def test_avro_export_round_trip(spark, sf001):
    from eventide.plans import exports
    back = exports.avro_export(spark, sf001)
    assert sorted(map(tuple, back.collect()), key=repr) == sorted(map(tuple, keyed.chat_normalize(spark, sf001).collect()), key=repr)


def test_raw_landing_brute_force(spark, odd):
    import json
    import os

    import pyarrow.parquet as pq
    feed = pq.read_table(os.path.join(odd, "message_feed.parquet")).to_pandas()
    want = {}
    for _, r in feed.iterrows():
        try:
            obj = json.loads(r["value"])
        except ValueError:
            continue
        if not isinstance(obj, dict):
            continue
        conv = {}
        for k, v in obj.items():
            if v is None:
                conv[k] = None
            elif isinstance(v, str):
                conv[k] = v
            elif isinstance(v, bool):
                conv[k] = "true" if v else "false"
            elif isinstance(v, (dict, list)):
                conv[k] = json.dumps(v, separators=(",", ":"), ensure_ascii=False)
            else:
                conv[k] = json.dumps(v)
        want[(int(r["kafka_partition"]), int(r["kafka_offset"]))] = conv
    from eventide.plans import warehouse
    got = {(r.kafka_partition, r.kafka_offset): dict(r.fields) for r in warehouse.raw_landing(spark, odd).collect()}
    assert got == want


def test_alert_json_records(spark, sf001):
    import json
    recs = {r.id: json.loads(r.value) for r in alerts.alert_json_publish(spark, sf001).collect()}
    rows = {r.id: r for r in alerts.keyword_alerts(spark, sf001).collect()}
    assert recs.keys() == rows.keys() and recs
    for i, v in recs.items():
        a = rows[i]
        assert set(v) == {"wxId", "talker", "roomMsgWxId", "chatCreateTime", "content", "isSend"}
        assert (v["wxId"], v["talker"], v["roomMsgWxId"], v["chatCreateTime"], v["content"], v["isSend"]) == \
            (a.wx_id, a.talker, a.sender, a.chat_create_time, a.content, a.is_send)


def test_feed_replay_starts(spark, odd):
    from eventide.plans import warehouse
    allr = warehouse.feed_replay(spark, odd)
    assert warehouse.feed_replay(spark, odd, "latest").count() == 0
    stamps = sorted(r.kafka_ts for r in allr.select("kafka_ts").collect())
    t = stamps[len(stamps) // 2]
    assert warehouse.feed_replay(spark, odd, t).count() == allr.where(F.col("kafka_ts") >= F.lit(t)).count()
    got = warehouse.feed_replay(spark, odd, {0: 5}).count()
    assert got == allr.where("kafka_partition <> 0 OR kafka_offset >= 5").count()


def test_feed_rejects_reasons(spark, tmp_path):
    import datetime as dt
    # Made-up raw topic records for the test.
    vals = ['', '   ', 'null', '{"id": 1, "chatCreateTime": "17"', 'heartbeat 1', '{"id": 2}',
            '{"id": 3, "chatCreateTime": 1.5}', '{"id": 4, "chatCreateTime": "1709222400000", "talker": " x"}']
    rows = [("t", 0, i, dt.datetime(2024, 3, 1, tzinfo=dt.timezone.utc), v) for i, v in enumerate(vals)]
    rows.append(rows[-1])
    from eventide.plans import warehouse
    d = write_tables(spark, tmp_path, {"message_feed": (rows, "topic string, kafka_partition int, kafka_offset long, kafka_ts timestamp, value string")})
    rej = {r.kafka_offset: r.reason for r in warehouse.feed_rejects(spark, d).collect()}
    assert rej == {0: "empty", 1: "empty", 2: "not_object", 3: "not_object", 4: "not_object", 5: "bad_time", 6: "bad_time"}
    ok = warehouse.json_ingest(spark, d).collect()
    assert [(r.id, r.chat_create_time, r.talker) for r in ok] == [(4, 1709222400000, " x")]
