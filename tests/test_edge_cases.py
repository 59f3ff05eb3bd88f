"""Edge cases on small rows built by the tests."""

from __future__ import annotations

import math
from datetime import date, datetime, timezone

import pytest
from pyspark.sql import functions as F

from cinewire.functions.labels import age_group
from cinewire.functions.numeric import round_half_even
from cinewire.functions.sentiment import lexicon_hits
from cinewire.functions.text import clean_text, parse_post_date, parse_post_instant, slug_url
from cinewire.operators import articles as art
from cinewire.operators import ratings as ops
from cinewire.operators import sentiment as sen
from cinewire.operators import similarity as sim
from cinewire.operators import splits
from cinewire.operators import warehouse as wh
from cinewire.operators.positions import exact_median, with_global_position
from cinewire.sources.tables import GENRE_FLAGS

RATINGS = "seq long, user_id long, movie_id long, rating int, rated_at long"


def test_age_bands(spark):
    df = spark.createDataFrame([(19,), (20,), (25,), (35,), (45,), (None,)], "age int")
    got = [r[0] for r in df.select(age_group("age")).collect()]
    assert got == ["Under 20", "20-25", "25-35", "35-45", "45+", "Under 20"]


def test_genre_flags_to_labels(spark):
    flags = {f: 0 for f in GENRE_FLAGS}
    both = dict(flags, sci_fi=1, childrens=1)
    rows = [(1, "A (1990)", *both.values()), (2, "B (1991)", *flags.values())]
    schema = "movie_id long, title string, " + ", ".join(f"{f} int" for f in GENRE_FLAGS)
    got = ops.movie_genres(spark.createDataFrame(rows, schema)).collect()
    assert sorted((r.movie_id, r.genre) for r in got) == [(1, "Children's"), (1, "Sci-Fi")]


def test_resolve_title_is_literal_and_errors_on_miss(spark):
    movies = spark.createDataFrame(
        [(1, "Blue Kite (1990)", "01-Jan-1990"), (2, None, None), (3, "blue kite (1990) redux", "")],
        "movie_id long, title string, release_date string")
    assert sim.resolve_movie_title(movies, "Blue Kite (1990)").first().movie_id == 1
    with pytest.raises(sim.TitleNotFound):
        sim.resolve_movie_title(movies, "No Such Film")


def test_mean_age_example(spark):
    users = spark.createDataFrame(
        [(1, 20, "a"), (2, 30, "a"), (3, 40, "b"), (4, None, "c"), (5, 50, None)],
        "user_id long, age int, occupation string")
    got = {r.occupation: r for r in ops.mean_age_by_occupation(users).collect()}
    assert got["a"].mean_age == 25.0 and got["a"].std_dev == 7.07
    assert got["b"].std_dev == 0.0 and got["b"].user_count == 1
    assert got["c"].user_count == 0 and got["c"].mean_age is None
    assert [got[k].age_rank for k in ("b", "a", "c")] == [1, 2, 3]
    assert None not in got


def test_top_movies_minimum_is_inclusive(spark):
    rows = [(i, i, 1, 5, 0) for i in range(34)] + [(100 + i, i, 2, 4, 0) for i in range(35)]
    ratings = spark.createDataFrame(rows, RATINGS)
    movies = spark.createDataFrame([(1, "One", None), (2, "Two", "")],
                                   "movie_id long, title string, release_date string")
    got = ops.top_rated_movies(ratings, movies, min_ratings=35).collect()
    assert [(r.movie_id, r.rank, r.release_date, r.rating_std) for r in got] == [(2, 1, "Unknown", 0.0)]


def test_round_half_even_matches_numpy(spark):
    df = spark.createDataFrame([(4.0625,), (2.675,), (0.0005,)], "x double")
    got = [r[0] for r in df.select(round_half_even("x", 3)).collect()]
    assert got == [4.062, 2.675, 0.0]


def _pairs_brute(rows, target):
    by_user = {}
    for _, u, m, r, _ in rows:
        if r is not None:
            by_user.setdefault(u, {}).setdefault(m, []).append(r)
    out = {}
    for u, movies in by_user.items():
        if target not in movies:
            continue
        for m, ys in movies.items():
            if m == target:
                continue
            entry = out.setdefault(m, {"users": set(), "pairs": []})
            entry["users"].add(u)
            entry["pairs"] += [(x, y) for x in movies[target] for y in ys]
    result = {}
    for m, e in out.items():
        xs, ys = zip(*e["pairs"])
        n = len(xs)
        if n < 2:
            r = None
        else:
            mx, my = sum(xs) / n, sum(ys) / n
            vx = sum((x - mx) ** 2 for x in xs)
            vy = sum((y - my) ** 2 for y in ys)
            r = 0.0 if vx == 0 or vy == 0 else sum(
                (x - mx) * (y - my) for x, y in e["pairs"]) / math.sqrt(vx * vy)
        result[m] = (len(e["users"]), n, r)
    return result


def test_pearson_examples(spark):
    # Target ratings 1,2,3 against 2,3,4 (r=1), 3,2,1 (r=-1) and 3,3,3 (constant).
    rows = []
    seq = 0
    for user, (t, a, b, c) in enumerate([(1, 2, 3, 3), (2, 3, 2, 3), (3, 4, 1, 3)], start=1):
        for movie, value in ((9, t), (10, a), (11, b), (12, c)):
            seq += 1
            rows.append((seq, user, movie, value, 0))
    got = {r.movie_id: r for r in sim.target_pair_correlation(spark.createDataFrame(rows, RATINGS), 9).collect()}
    assert got[10].correlation == pytest.approx(1.0)
    assert got[11].correlation == pytest.approx(-1.0)
    assert got[12].correlation == 0.0
    scores = {m: (r.correlation + 1) / 2 for m, r in got.items()}
    assert scores[10] == pytest.approx(1.0) and scores[11] == pytest.approx(0.0) and scores[12] == 0.5


def test_equal_correlations_tie_exactly_and_rank_by_movie_id(spark):
    # Users 1-3 rate the target 5,1,3 and movie 20 5,1,1; users 4-6 rate the
    # target 1,2,3 and movie 30 1,4,4.  Both give r^2 = 3/4 from different
    # sums, which cov / (sqrt(vx) * sqrt(vy)) separates in the last bit.  The
    # tie must be exact so the lower movie_id ranks first.
    plan = [(1, 5, 20, 5), (2, 1, 20, 1), (3, 3, 20, 1), (4, 1, 30, 1), (5, 2, 30, 4), (6, 3, 30, 4)]
    rows, seq = [], 0
    for user, t, movie, value in plan:
        for m, v in ((9, t), (movie, value)):
            seq += 1
            rows.append((seq, user, m, v, 0))
    ratings = spark.createDataFrame(rows, RATINGS)
    got = {r.movie_id: r.correlation for r in sim.target_pair_correlation(ratings, 9).collect()}
    assert got[20] == got[30] == pytest.approx(math.sqrt(0.75))
    movies = spark.createDataFrame([(m, f"Movie {m}", "") for m in (9, 20, 30)],
                                   "movie_id long, title string, release_date string")
    ranked = sim.rank_similar(sim.pair_correlations(ratings, [9]), movies, 0.0, 1, 2).collect()
    assert [(r.similarity_rank, r.movie_id) for r in ranked] == [(1, 20), (2, 30)]


def test_pair_statistics_match_brute_force_with_repeats(spark):
    # Repeated rows multiply pairs but not co-raters; null ratings drop out.
    rows = [(1, 1, 7, 5, 0), (2, 1, 7, 5, 0), (3, 1, 8, 3, 0), (4, 2, 7, 2, 0), (5, 2, 8, 4, 0),
            (6, 2, 8, 1, 0), (7, 3, 7, 4, 0), (8, 3, 9, None, 0), (9, 3, 8, 2, 0), (10, 4, 8, 5, 0),
            (11, 2, 9, 3, 0), (12, 1, 9, 3, 0), (13, 3, 10, 1, 0)]
    expected = _pairs_brute(rows, 7)
    got = sim.target_pair_correlation(spark.createDataFrame(rows, RATINGS), 7).collect()
    assert {r.movie_id for r in got} == set(expected)
    for r in got:
        users, pairs, corr = expected[r.movie_id]
        assert (r.cooccurrence_count, r.pair_count) == (users, pairs)
        assert (r.correlation is None) == (corr is None)
        if corr is not None:
            assert r.correlation == pytest.approx(corr)


def test_similarity_is_symmetric(spark):
    rows = [(i, u, m, (u * m) % 5 + 1, 0) for i, (u, m) in enumerate(
        [(u, m) for u in range(1, 9) for m in (1, 2, 3) if (u + m) % 4])]
    ratings = spark.createDataFrame(rows, RATINGS)
    ab = {r.movie_id: r.correlation for r in sim.target_pair_correlation(ratings, 1).collect()}
    ba = {r.movie_id: r.correlation for r in sim.target_pair_correlation(ratings, 2).collect()}
    assert ab[2] == pytest.approx(ba[1])


def test_keyword_quota_first_keyword_wins_shared_posts(spark):
    posts = spark.createDataFrame(
        [(1, "p1", "a b", ""), (2, "p2", "a b", ""), (3, "p3", "b only", "")],
        "post_rank int, id string, title string, excerpt string").withColumns(
        {"url": F.lit(None).cast("string"), "updated_at": F.lit(None).cast("string")})
    got = art.keyword_quota(posts, ["a", "b"], quota=1).collect()
    assert sorted((r.keyword, r.id) for r in got) == [("a", "p1"), ("b", "p2")]


def test_keyword_quota_matches_sequential_model(spark):
    import random

    rng = random.Random(7)
    rows = [(i, f"p{i}", rng.choice(["HDFC x", "tata motors", "HDFC and Tata Motors", "none", None]),
             rng.choice(["", "hdfc", None])) for i in range(1, 60)]
    posts = spark.createDataFrame(rows, "post_rank int, id string, title string, excerpt string") \
        .withColumns({"url": F.lit(None).cast("string"), "updated_at": F.lit(None).cast("string")})
    got = sorted((r.keyword, r.pick_rank, r.id) for r in art.keyword_quota(posts).collect())
    taken, expected = set(), []
    for kw in art.DEFAULT_KEYWORDS:
        n = 0
        for rank, pid, title, excerpt in rows:
            text = [(title or "").lower(), (excerpt or "").lower()]
            if pid not in taken and n < 5 and any(kw.lower() in t for t in text):
                n += 1
                taken.add(pid)
                expected.append((kw, n, pid))
    assert got == sorted(expected)


def test_many_targets_get_what_each_gets_alone(spark):
    rows = [(u, m, 1 + (u * m + m) % 5) for u in range(1, 9) for m in range(1, 6) if (u + m) % 4]
    rows += [(1, 1, 2), (1, 1, 2), (2, 3, 5)]  # rated again
    rows += [(3, 2, None), (None, 1, 4), (None, 3, 4), (20, 4, 3), (20, 5, 1)]  # 20 rated no target
    ratings = spark.createDataFrame([(i, *r, 0) for i, r in enumerate(rows)], RATINGS)
    together = sim.pair_correlations(ratings, [1, 2, 3, 99]).collect()
    alone = [r for t in (1, 2, 3, 99) for r in sim.pair_correlations(ratings, [t]).collect()]
    assert len(together) == 12 and sorted(together, key=str) == sorted(alone, key=str)


def test_holdout_positions_and_cap(spark):
    rows = [(1, 1, 10, 4, 0), (2, 1, 11, 4, 0), (3, 1, 12, 4, 0), (4, 1, 13, 4, 0)]
    got = splits.per_user_holdout(spark.createDataFrame(rows, RATINGS), start=2, stop=3, max_test=1)
    assert [r.split for r in got.orderBy("seq").collect()] == ["train", "test", "train", "train"]


def test_holdout_cap_is_global_by_seq(spark):
    rows = [(s, 1 + s % 3, s, 3, 0) for s in range(1, 31)]
    got = splits.per_user_holdout(spark.createDataFrame(rows, RATINGS), start=1, stop=4, max_test=5)
    tests = sorted(r.seq for r in got.collect() if r.split == "test")
    candidates = sorted(s for s in range(1, 31) if sorted(
        x for x in range(1, 31) if 1 + x % 3 == 1 + s % 3).index(s) < 4)
    assert tests == candidates[:5]


def test_kfold_ten_rows_five_folds(spark):
    rows = [(s * 3, 1, s, 3, 0) for s in range(1, 11)]
    got = splits.kfold_split(spark.createDataFrame(rows, RATINGS), 5)
    assert [r.fold for r in got.orderBy("seq").collect()] == [1, 1, 2, 2, 3, 3, 4, 4, 5, 5]


def test_global_position_spans_ranges(spark):
    df = spark.range(0, 5000).select((F.col("id") * 7 + 3).alias("k"))
    got = with_global_position(df, "k", "p").orderBy("k").collect()
    assert [r.p for r in got] == list(range(1, 5001))


def test_exact_median(spark):
    assert exact_median(spark.createDataFrame([(v,) for v in [5, 1, 3]], "v long"), "v") == 3.0
    assert exact_median(spark.createDataFrame([(v,) for v in [4, 1, 3, 2]], "v long"), "v") == 2.5
    assert exact_median(spark.createDataFrame([(v,) for v in [2, 2, 2, 9]], "v long"), "v") == 2.0


def test_clean_text_rules(spark):
    df = spark.createDataFrame([("Café  it's 40% (ok)!",), (None,), ("a\tb\nc ½ é",)], "s string")
    got = [r[0] for r in df.select(clean_text("s")).collect()]
    assert got == ["Café it s 40 (ok)!", "", "a b c ½ e"]
    again = df.select(clean_text(clean_text("s"))).collect()
    assert [r[0] for r in again] == got


def test_parse_dates(spark):
    raws = ["2024-01-15T01:30:00.000+05:30", "2024-1-5", "2024-02-30", "2024-01-15Tjunk",
            "2024-01-15T10:00:00Z", " 2024-01-05", "2024-01-15T10:00:00",
            "2024-01-15T10:00:00Z\n", "2024-01-05\n"]
    df = spark.createDataFrame([(r,) for r in raws], "raw string")
    got = df.select(parse_post_date("raw").alias("d"),
                    F.unix_seconds(parse_post_instant("raw")).alias("t")).collect()
    assert [r.d for r in got] == [date(2024, 1, 15), date(2024, 1, 5), None, None,
                                  date(2024, 1, 15), None, date(2024, 1, 15), None, None]

    def epoch(*parts):
        return int(datetime(*parts, tzinfo=timezone.utc).timestamp())

    assert [r.t for r in got] == [epoch(2024, 1, 14, 20), epoch(2024, 1, 5), None, None,
                                  epoch(2024, 1, 15, 10), None, epoch(2024, 1, 15, 10), None, None]


def test_slug_url(spark):
    df = spark.createDataFrame([("Tata Motors: Q3, up!",)], "t string")
    assert df.select(slug_url("t", "https://x.invalid/")).first()[0] == "https://x.invalid/tata-motors-q3-up!"


def test_lexicon_substring_hits(spark):
    df = spark.createDataFrame([("weakness",), ("growth growth",)], "t string")
    got = df.select(lexicon_hits(F.col("t"), ["weak", "weakness"]).alias("n"),
                    lexicon_hits(F.col("t"), ["growth"]).alias("p")).collect()
    assert (got[0].n, got[1].p) == (2, 1)


def _articles(spark, rows):
    return spark.createDataFrame(rows, "id long, title string, full_text string")


def test_sentiment_examples(spark):
    # Invented articles for the test.
    rows = [(1, "Strong growth", "robust and impressive quarter"),
            (2, "Production trouble", "a challenge and an issue; difficulties and declining output"),
            (3, "Sector update", "the company shared information")]
    got = {r.id: r for r in sen.score_articles(_articles(spark, rows)).collect()}
    assert (got[1].sentiment_score, got[1].sentiment_label, got[1].sentiment_confidence) == (1.0, "positive", 0.95)
    assert (got[2].sentiment_score, got[2].sentiment_label, got[2].sentiment_confidence) == (0.0, "negative", 0.95)
    assert (got[3].sentiment_score, got[3].sentiment_label, got[3].sentiment_confidence) == (0.5, "neutral", 0.7)
    summary = sen.sentiment_summary(sen.score_articles(_articles(spark, rows))).first()
    assert (summary.total_articles, summary.positive_count, summary.negative_count,
            summary.neutral_count, summary.average_score) == (3, 1, 1, 1, 0.5)


def test_threshold_ties_are_neutral(spark):
    rows = [(1, "", "strong growth robust weak risk"), (2, "", "weak risk drop strong growth")]
    got = {r.id: r for r in sen.score_articles(_articles(spark, rows)).collect()}
    assert (got[1].sentiment_score, got[1].sentiment_label) == (0.6, "neutral")
    assert (got[2].sentiment_score, got[2].sentiment_label) == (0.4, "neutral")


def test_empty_summary_is_zeros(spark):
    empty = spark.createDataFrame([], "id long, sentiment_score double, sentiment_label string")
    row = sen.sentiment_summary(empty).first()
    assert tuple(row) == (0, 0, 0, 0, 0.0)


def test_jitter_is_repeatable_and_bounded(spark):
    rows = [(i, "", "strong growth" if i % 2 else "") for i in range(50)]
    a = sen.score_jitter(_articles(spark, rows), seed=3).orderBy("id").collect()
    b = sen.score_jitter(_articles(spark, rows), seed=3).orderBy("id").collect()
    assert a == b
    assert all(0.0 <= r.sentiment_score <= 1.0 and abs(r.sentiment_score - r.base_score) <= 0.0505
               for r in a)


AS_OF = datetime(2025, 1, 1, tzinfo=timezone.utc)
STORE = ("id long, url string, source string, keyword string, title string, published_date date, "
         "excerpt string, full_text string, sentiment_score double, sentiment_label string, "
         "created_at timestamp, updated_at timestamp")
BATCH = ("line_no long, url string, source string, keyword string, title string, "
         "published_date date, excerpt string, full_text string, sentiment_score double, "
         "sentiment_label string")


def test_upsert_first_descriptive_last_score(spark):
    old = datetime(2024, 1, 1, tzinfo=timezone.utc)
    store = spark.createDataFrame(
        [(1, "u1", "s", "k", "Old title", None, "", "", 0.9, "positive", old, old)], STORE)
    batch = spark.createDataFrame(
        [(1, "u2", "s", "k", "First", None, "", "", 0.1, "negative"),
         (2, "u1", "s", "k", "New title", None, "", "", None, None),
         (3, "u2", "s", "k", "Second", None, "", "", 0.7, "positive")], BATCH)
    got = {r.url: r for r in wh.merge_articles(store, batch, AS_OF, max_id=1).collect()}
    assert got["u2"].title == "First" and got["u2"].sentiment_score == 0.7
    assert got["u2"].created_at == got["u2"].updated_at and got["u2"].id == 2
    assert got["u1"].title == "Old title" and got["u1"].sentiment_score is None
    assert got["u1"].created_at == datetime(2024, 1, 1)
    assert got["u1"].updated_at == datetime(2025, 1, 1)


def test_upsert_is_idempotent(spark):
    store = spark.createDataFrame([], STORE)
    batch = spark.createDataFrame([(1, "u", "s", "k", "T", None, "", "", 0.5, "neutral")], BATCH)
    once = wh.merge_articles(store, batch, AS_OF, 0).drop("change")
    twice = wh.merge_articles(once, batch, AS_OF, 1).drop("change")
    assert sorted(map(tuple, once.collect())) == sorted(map(tuple, twice.collect()))


def test_reject_rules(spark):
    rows = [(1, "s", "k", None, "u1"), (2, "x" * 51, "k", "t", "u2"), (3, "s", "k", "t", "u3")]
    df = spark.createDataFrame(rows, "line_no long, source string, keyword string, title string, url string")
    got = {r.line_no: r.reason for r in art.reject_invalid_rows(df).collect()}
    assert got == {1: "null_title", 2: "source_too_long", 3: None}


def test_expiry_boundary(spark):
    cutoff = datetime(2024, 12, 2, tzinfo=timezone.utc)
    rows = [(1, cutoff), (2, datetime(2024, 12, 1, 23, 59, 59, tzinfo=timezone.utc)), (3, None)]
    df = spark.createDataFrame(rows, "id long, created_at timestamp")
    assert sorted(r.id for r in wh.expire_articles(df, AS_OF, 30).collect()) == [1, 3]


def test_post_without_page_is_kept(spark):
    chosen = spark.createDataFrame([("p1", "HDFC", "u1"), ("p2", "HDFC", None)],
                                   "id string, keyword string, url string")
    pages = spark.createDataFrame([("u9", datetime(2024, 1, 1), 200, "<p>x</p>")],
                                  "url string, fetched_at timestamp, status int, html string")
    got = {r.id: r.html for r in art.attach_pages(chosen, pages).collect()}
    assert got == {"p1": "", "p2": ""}


def test_absent_columns_get_defaults_but_nulls_stay(spark):
    batch = spark.createDataFrame([("u", None)], "url string, sentiment_score double")
    row = wh.fill_article_defaults(batch).first()
    assert row.sentiment_score is None and row.sentiment_label == "neutral" and row.title == ""


def test_flatten_top_genres_round_trip(spark, sf001):
    from cinewire.plans import ratings_jobs as rj

    flat = rj.top_genres_by_cohort(spark, sf001)
    again = ops.flatten_top_genres(ops.cohort_genre_lists(flat))
    assert sorted(map(tuple, again.collect())) == sorted(map(tuple, flat.select(*again.columns).collect()))


def test_nested_article_stats(spark):
    from cinewire.operators import reports as rep

    store = spark.createDataFrame(
        [("wire", "HDFC", "positive", 0.8), ("wire", "HDFC", "positive", 0.6), (None, "HDFC", None, None)],
        "source string, keyword string, sentiment_label string, sentiment_score double")
    nested = rep.nested_article_stats(rep.article_stats(store)).first().stats
    assert nested["wire"]["HDFC"]["positive"]["count"] == 2
    assert nested["unknown"]["HDFC"]["unknown"]["avg_sentiment"] == 0.0


def test_latest_ratings_run(spark):
    from cinewire.operators import reports as rep

    log = spark.createDataFrame(
        [(date(2024, 1, 1), datetime(2024, 1, 1, 20)), (date(2024, 1, 2), datetime(2024, 1, 2, 20))],
        "run_date date, created_at timestamp")
    assert rep.latest_ratings_run(log).first().run_date == date(2024, 1, 2)
    assert rep.latest_ratings_run(log.limit(0)).count() == 0


def test_kfold_over_many_ranges_matches_brute_force(spark):
    import random

    rng = random.Random(3)
    seqs = rng.sample(range(1, 100000), 2003)
    rows = [(s, s % 17, s % 31, s % 5 + 1, 0) for s in seqs]
    got = splits.kfold_split(spark.createDataFrame(rows, RATINGS), 5)
    ordered = sorted(seqs)
    expected = {s: (p * 5) // len(ordered) + 1 for p, s in enumerate(ordered)}
    assert {r.seq: r.fold for r in got.collect()} == expected


@pytest.mark.parametrize("seqs", [
    [1, 2, 3, 3, 3, 3, 4, 5, 6, 7], [5] * 12, [None, None, None, 1, 2, 3], [2, 2], [9], []],
    ids=["over an edge", "all alike", "null", "pair", "one", "none"])
def test_kfold_sizes_hold_when_ratings_share_their_seq(spark, seqs):
    rows = [(s, 1, 2, 3, 0) for s in seqs]
    got = splits.kfold_split(spark.createDataFrame(rows, RATINGS), 5).collect()
    expected = [(s, p * 5 // len(seqs) + 1) for p, s in enumerate(seqs)]
    assert sorted(((r.seq, r.fold) for r in got), key=str) == sorted(expected, key=str)
