"""Upserts merge in any order and idempotently; approximate and graph
operators agree with brute-force answers."""

from __future__ import annotations

import bisect
from collections import Counter, defaultdict

from pyspark.sql import functions as F

from moodlake.functions import text as textf
from moodlake.operators import clusters, messages, news, posts, responses
from moodlake.sources.tables import read_table
from tests.conftest import assert_same_rows, data_root, multiset


def _thirds(df):
    return [df.where(F.pmod(F.col("listing_id"), F.lit(3)) == i) for i in range(3)]


def test_post_state_merge_any_order_and_repeats(spark):
    listings = read_table(spark, data_root("odd"), "post_listings")
    want = posts.post_current_state(listings)
    a, b, c = _thirds(listings)
    state = None
    for batch in (c, a, c, b, a):
        state = posts.merge_post_state(state, batch).checkpoint()
    got = posts.post_state_view(state)
    assert_same_rows(multiset(got.collect(), want.columns), multiset(want.collect(), want.columns))


def test_article_catalog_reapplied_batches_change_nothing(spark):
    resp = read_table(spark, data_root("odd"), "news_responses")
    once = responses.article_catalog_view(responses.merge_article_catalog(None, resp))
    halves = [resp.where(F.pmod("response_id", F.lit(2)) == i) for i in range(2)]
    state = None
    for batch in (halves[1], halves[0], halves[1], resp):
        state = responses.merge_article_catalog(state, batch).checkpoint()
    again = responses.article_catalog_view(state)
    assert_same_rows(multiset(again.collect(), once.columns), multiset(once.collect(), once.columns))


def test_approx_distinct_authors_within_five_percent(spark):
    listings = read_table(spark, data_root("sf0.1"), "post_listings")
    exact = {r["subreddit_id"]: r["n"] for r in posts.latest_snapshots(listings)
             .groupBy("subreddit_id").agg(F.countDistinct("author").alias("n")).collect()}
    for r in posts.approx_distinct_authors(listings).collect():
        assert abs(r["approx_authors"] - exact[r["subreddit_id"]]) <= 0.05 * exact[r["subreddit_id"]]


def test_approx_quantiles_are_scores_near_the_exact_rank(spark):
    listings = read_table(spark, data_root("sf0.1"), "post_listings")
    scores = defaultdict(list)
    for r in posts.latest_snapshots(listings).select("subreddit_id", "score").collect():
        scores[r[0]].append(r[1])
    for r in posts.approx_score_quantiles(listings).collect():
        values = sorted(scores[r["subreddit_id"]])
        n = len(values)
        assert r["posts"] == n
        for q, col in ((0.5, "p50"), (0.9, "p90"), (0.99, "p99")):
            v = r[col]
            lo, hi = bisect.bisect_left(values, v) + 1, bisect.bisect_right(values, v)
            assert lo <= hi, (col, v)
            slack = max(1.0, 0.01 * n)
            assert lo - slack <= q * n <= hi + slack, (col, v, lo, hi, q * n)


def test_top_hosts_meet_the_heavy_hitter_bounds(spark):
    arts = messages.news_articles(read_table(spark, data_root("sf0.1"), "topic_messages"))
    exact = Counter(r[0] for r in arts.select(textf.url_host("url")).collect() if r[0] is not None)
    total = sum(exact.values())
    got = {r["host"]: r["approx_messages"] for r in news.approx_top_hosts(arts).collect()}
    for host, n in exact.items():
        if n >= 0.01 * total:
            assert host in got
        if n < 0.005 * total:
            assert host not in got
    for host, n in got.items():
        assert abs(n - exact[host]) <= 0.005 * total


def _union_find(nodes, edges):
    parent = {n: n for n in nodes}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for a, b in edges:
        ra, rb = find(a), find(b)
        if ra != rb:
            parent[max(ra, rb)] = min(ra, rb)
    comp = defaultdict(list)
    for n in nodes:
        comp[find(n)].append(n)
    return {n: (min(c), len(c)) for c in comp.values() for n in c}


def test_story_clusters_match_union_find(spark):
    root = data_root("sf0.01")
    p = posts.latest_snapshots(read_table(spark, root, "post_listings"))
    a = messages.news_articles(read_table(spark, root, "topic_messages"))
    # Made-up rows sharing a url and a title across the feeds, to force links.
    extra = spark.createDataFrame(
        [("news_topic-9-1", "https://shared.example/x", "  Same Story\t"),
         ("news_topic-9-2", "https://other.example/y", "same story"),
         ("news_topic-9-3", "https://other.example/y", "")],
        "record_key STRING, url STRING, title STRING")
    a = a.select("record_key", "url", "title").unionByName(extra)
    p = p.select("id", "url", "title").unionByName(spark.createDataFrame(
        [("zz1", "https://shared.example/x", "unrelated")], "id STRING, url STRING, title STRING"))
    got = {r["node"]: (r["cluster"], r["size"]) for r in clusters.story_clusters(p, a).collect()}
    nodes, by_key = [], defaultdict(list)
    for r in p.collect():
        nodes.append("post:" + r["id"])
        if r["url"] is not None:
            by_key["u:" + r["url"]].append("post:" + r["id"])
        t = (r["title"] or "").strip(" \t\r\n").lower()
        if t:
            by_key["t:" + t].append("post:" + r["id"])
    for r in a.collect():
        nodes.append(r["record_key"])
        if r["url"] is not None:
            by_key["u:" + r["url"]].append(r["record_key"])
        t = (r["title"] or "").strip(" \t\r\n").lower()
        if t:
            by_key["t:" + t].append(r["record_key"])
    edges = [(ns[0], n) for ns in by_key.values() for n in ns[1:]]
    want = _union_find(nodes, edges)
    assert got == want
    assert got["news_topic-9-2"] == got["post:zz1"]


def test_a_long_chain_of_stories_is_one_cluster(spark):
    # Made-up articles: each shares its url with the one before, its title with the one after.
    n = 1000
    chain = spark.range(n).select(
        F.format_string("a-%04d", "id").alias("record_key"),
        F.format_string("https://x.example/%d", F.expr("(id + 1) div 2")).alias("url"),
        F.format_string("Story %d", F.expr("id div 2")).alias("title"))
    none = spark.createDataFrame([], "id STRING, url STRING, title STRING")
    got = clusters.story_clusters(none, chain).groupBy("cluster", "size").count().collect()
    assert [tuple(r) for r in got] == [("a-0000", n, n)]


def test_phrase_matching_agrees_with_brute_force(spark):
    root = data_root("odd")
    arts = messages.news_articles(read_table(spark, root, "topic_messages")).select(
        "record_key", "title", "description")
    # Made-up rows: short phrases, characters outside the basic plane, texts that end in a phrase.
    arts = arts.unionByName(spark.createDataFrame(
        [("x-1", "Z", None), ("x-2", None, "ends in \U0001f489 SHOT"), ("x-3", "", ""),
         ("x-4", "one half", "of two")], arts.schema))
    phrases = read_table(spark, root, "watch_phrases")
    phrases = phrases.unionByName(spark.createDataFrame(
        [(9001, "vaccines", "z", True), (9002, "vaccines", "\U0001f489 shot", True),
         (9003, "vaccines", "\U0001f489", True), (9004, "vaccines", "half\nof", True)],
        "phrase_id BIGINT, topic STRING, phrase STRING, active BOOLEAN"), allowMissingColumns=True)
    matches = news.phrase_matches(arts, phrases)
    plan = matches._jdf.queryExecution().toString()
    assert "NestedLoop" not in plan and "CartesianProduct" not in plan
    found = [(r[0], r[1]) for r in matches.select("record_key", "phrase_id").collect()]
    rows = arts.collect()
    want = set()
    for ph in phrases.collect():
        p = ph["phrase"]
        if not p.strip():
            continue
        lp = p.lower()
        for r in rows:
            if any(t is not None and lp in t.lower() for t in (r["title"], r["description"])):
                want.add((r["record_key"], ph["phrase_id"]))
    assert set(found) == want
    assert news.phrase_matches(arts, phrases.where("false")).count() == 0
    keep = news.phrase_filter(arts, phrases, "vaccines").collect()
    active = {r["phrase_id"] for r in phrases.where("topic = 'vaccines' AND active").collect()}
    expect = defaultdict(set)
    for k, pid in want:
        if pid in active:
            expect[k].add(pid)
    assert {r["record_key"]: tuple(r["matched_phrases"]) for r in keep} == \
        {k: tuple(sorted(v)) for k, v in expect.items()}


def test_score_trajectory_does_not_depend_on_the_bucket(spark):
    listings = read_table(spark, data_root("odd"), "post_listings")
    base = posts.post_score_trajectory(listings, "month")
    for bucket in ("hour", "day", "year"):
        other = posts.post_score_trajectory(listings, bucket)
        assert_same_rows(multiset(other.collect(), base.columns), multiset(base.collect(), base.columns))
