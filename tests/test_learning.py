"""Tests that models beat simple baselines on held-out data and handle edge-case and empty tables."""

import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from cartlake.learning import customers, demand, queries, recommendations, text, themes
from cartlake.plans.shop import Shop
from cartlake.plans.sql import GOLD_FACT_ORDERS, unnest_reviews
from cartlake.reports.sql import DATED_SALES, NET, SALES, UNITS
from tests import brute_force
from tests.support import (
    assert_matches_sql,
    make_timestamp,
    get_final_plan,
    make_df,
    records,
    run_sql,
    settings,
    values,
)


def as_pandas(df):
    return df.toArrow().to_pandas()


def rmse(errors):
    return np.sqrt(np.mean(np.square(errors)))


def split_train_holdout(data_dir):
    carts = defaultdict(lambda: defaultdict(set))
    for sale in run_sql(data_dir, GOLD_FACT_ORDERS).to_pylist():
        carts[sale["user_id"]][sale["cart_id"]].add(sale["product_id"])
    held_out = {
        user: user_carts.pop(max(user_carts))
        for user, user_carts in carts.items()
        if len(user_carts) > 1
    }
    return {
        user: set().union(*user_carts.values()) for user, user_carts in carts.items()
    }, held_out


def test_recommends_ten_ranked_unpurchased_products_per_buyer(spark, data_dir):
    training, held_out = split_train_holdout(data_dir)
    known_products = set().union(*training.values())
    recs_by_user = defaultdict(list)
    for user, *rec in values(queries.product_recommendations(spark, data_dir)):
        recs_by_user[user].append(rec)
    assert recs_by_user.keys() == {
        user for user, purchased in training.items() if purchased != known_products
    }
    for user, recs in recs_by_user.items():
        ranks, products, scores, hits = map(list, zip(*recs))
        assert ranks == list(
            range(1, min(10, len(known_products - training[user])) + 1)
        )
        assert len(set(products) & known_products - training[user]) == len(ranks)
        assert scores == sorted(scores, reverse=True) and np.isfinite(scores).all()
        assert hits == [product in held_out.get(user, ()) for product in products]


def test_recommendations_beat_popularity_baseline(spark, sample_dir):
    training, held_out = split_train_holdout(sample_dir)
    buyer_counts = Counter(
        product for purchased in training.values() for product in purchased
    )
    best_sellers = sorted(
        buyer_counts, key=lambda product: (-buyer_counts[product], product)
    )
    baseline_hits = sum(
        not relevant.isdisjoint(
            [product for product in best_sellers if product not in training[user]][:10]
        )
        for user, relevant in held_out.items()
    )
    model_hits = (
        queries.product_recommendations(spark, sample_dir)
        .where("hit")
        .select("user_id")
        .distinct()
        .count()
    )
    assert model_hits > 1.3 * baseline_hits


@pytest.mark.usefixtures("as_if_large")
def test_recommendations_match_brute_force_scoring(spark):
    rng = random.Random(4)
    category = {
        product: rng.choice(["a", "a", "b", "c", None]) for product in range(1200)
    }
    carts = [
        (n // 4, {int(rng.paretovariate(0.4)) % 1200 for _ in range(rng.randint(1, 8))})
        for n in range(160)
    ]
    carts += [
        (40, {product})
        for product in range(1200)
        if product not in (3, 5, 8, 13, 21, 34)
    ]
    purchased = defaultdict(set)
    for user, products in carts:
        purchased[user] |= products
    buyer_counts = Counter(
        product for products in purchased.values() for product in products
    )
    category_totals = Counter(category[product] for product in buyer_counts.elements())
    cooccurrences = defaultdict(Counter)
    for (a, b), pair_count in brute_force.count_item_pairs(
        products for _, products in carts
    ).items():
        cooccurrences[a][b] = cooccurrences[b][a] = pair_count

    expected = []
    for user, products in purchased.items():
        affinity, confidence = (
            Counter(category[product] for product in products),
            Counter(),
        )
        for counts in (cooccurrences[product] for product in products):
            confidence |= Counter(
                {
                    other: n / counts.total()
                    for other, n in counts.items()
                    if n >= recommendations.RULE_BASKETS
                }
            )
        weights = {
            name: affinity[name] / total + 5 / category_totals.total()
            for name, total in category_totals.items()
        }
        scores = {
            product: max(count * weights[category[product]], confidence[product])
            for product, count in buyer_counts.items()
            if product not in products
        }
        top_k = sorted(scores, key=lambda product: (-scores[product], product))[:4]
        expected += [
            (user, rank, product, pytest.approx(scores[product]))
            for rank, product in enumerate(top_k, 1)
        ]

    sales = [
        (n, user, product, category[product])
        for n, (user, products) in enumerate(carts)
        for product in products
    ]
    sales_df = make_df(
        spark,
        "cart_id BIGINT, user_id BIGINT, product_id BIGINT, category STRING",
        sales,
    )
    assert (
        values(
            recommendations.recommend(sales_df, 4),
            "user_id",
            "rank",
            "product_id",
            "score",
        )
        == expected
    )


def test_keeps_low_confidence_association_rules_for_best_seller(spark):
    # Each co-purchased product is under 1% of product 0's co-occurrences, and they share a separate category.
    sales = [
        (n, n, product, category)
        for n in range(600)
        for product, category in ((0, "a"), (1 + n % 120, "b"))
    ]
    sales += [(n, n, 1000 + n % 1000, "c") for n in range(1000, 8000)] + [
        (9999, -1, 0, "a")
    ]
    sales_df = make_df(
        spark,
        "cart_id BIGINT, user_id BIGINT, product_id BIGINT, category STRING",
        sales,
    )
    assert values(
        recommendations.recommend(sales_df, 1).where("user_id = -1"),
        "product_id",
        "score",
    ) == [(1, 5 / 600)]


def test_segments_cover_all_buyers_and_are_ordered_by_spend(spark, data_dir):
    segments_df = queries.customer_segments(spark, data_dir)
    expected_sql = f"""
        WITH {SALES}
        SELECT user_id, count(DISTINCT cart_id) AS carts, {UNITS} AS units, {NET} AS net FROM sales GROUP BY user_id"""
    assert_matches_sql(segments_df.drop("segment"), data_dir, expected_sql)
    mean_spend = as_pandas(segments_df).groupby("segment").net.mean()
    assert (
        list(mean_spend.index) == list(range(1, len(mean_spend) + 1))
        and mean_spend.is_monotonic_increasing
    )


def test_five_segments_explain_most_of_the_variance(spark, sample_dir):
    buyers = as_pandas(queries.customer_segments(spark, sample_dir))
    features = np.log1p(buyers[["carts", "units", "net"]].clip(lower=0))
    features = (features - features.mean()) / features.std(ddof=0)
    residuals = features - features.groupby(buyers.segment).transform("mean")
    assert buyers.segment.nunique() == 5
    assert (
        np.square(residuals.to_numpy()).sum()
        <= 0.3 * np.square(features.to_numpy()).sum()
    )


@pytest.mark.parametrize(
    ("amounts", "expected"), [([5.0] * 3, [1, 1, 1]), ([5.0, 90.0, 5.0], [1, 2, 1])]
)
def test_identical_buyers_share_a_segment(spark, amounts, expected):
    sales = [
        {"cart_id": n, "user_id": n, "quantity": 1, "discounted_total": net}
        for n, net in enumerate(amounts)
    ]
    segments_df = customers.customer_segments(make_df(spark, "fact_orders", sales))
    assert values(segments_df, "user_id", "segment") == list(enumerate(expected))


def test_repeat_purchase_model_scores_every_prior_buyer(spark, data_dir):
    scored_df = queries.repeat_purchase_model(spark, data_dir)
    expected_sql = f"""
        WITH {DATED_SALES}
        SELECT user_id, count(DISTINCT cart_id) FILTER (order_day < '2025-10-01') AS prior_carts,
               max(order_day) >= '2025-10-01' AS bought_again, user_id % 5 = 0 AS held_out
        FROM dated GROUP BY user_id HAVING prior_carts > 0"""
    assert_matches_sql(scored_df.drop("probability"), data_dir, expected_sql)
    assert as_pandas(scored_df).probability.between(0, 1).all()


def test_repeat_purchase_model_meets_auc_threshold(spark, sample_dir):
    held_out = as_pandas(
        queries.repeat_purchase_model(spark, sample_dir).where("held_out")
    )
    positives, negatives = (
        held_out.probability[held_out.bought_again == label].to_numpy()
        for label in (True, False)
    )
    assert (np.sign(positives[:, None] - negatives).mean() + 1) / 2 >= 0.7


def test_held_out_labels_do_not_leak_into_repeat_purchase_model(spark, sample_dir):
    shop = Shop(spark, sample_dir)
    post_cutoff_df = shop.cart_dates.groupBy("cart_id").agg(
        F.min("order_date").alias("first")
    )
    post_cutoff_df = post_cutoff_df.where(col("first") >= customers.DEFAULT_CUT_OFF)
    held_out_carts_df = (
        shop.fact_orders.where("user_id % 5 = 0")
        .join(post_cutoff_df, "cart_id")
        .select("cart_id")
    )
    with_held_out, without_held_out = (
        dict(
            values(
                customers.repeat_purchase_model(sales_df, shop.cart_dates),
                "user_id",
                "probability",
            )
        )
        for sales_df in (
            shop.fact_orders,
            shop.fact_orders.join(held_out_carts_df, "cart_id", "left_anti"),
        )
    )
    assert with_held_out == pytest.approx(without_held_out, abs=1e-6)


def test_forecast_covers_eight_weeks_per_category(spark, data_dir):
    forecast_df = queries.category_demand_forecast(spark, data_dir)
    expected_sql = f"""
        WITH {DATED_SALES},
        days AS (SELECT DISTINCT category, (SELECT max(order_day) FROM dated) + ahead::INT AS today, ahead <= 0 AS past
                 FROM dated, range(-27, 29) steps(ahead))
        SELECT days.category, today AS order_day, past AS backtest, CASE WHEN past THEN {UNITS} END AS actual_units
        FROM days LEFT JOIN dated ON dated.order_day = today AND dated.category IS NOT DISTINCT FROM days.category
        GROUP BY days.category, today, past"""
    assert_matches_sql(forecast_df.drop("forecast_units"), data_dir, expected_sql)
    assert (
        as_pandas(forecast_df).forecast_units.between(0, np.inf, inclusive="left").all()
    )


def run_demand_forecast(spark, units_by_day):
    sales = [
        {"cart_id": day, "category": "tea", "quantity": units}
        for day, units in enumerate(units_by_day)
    ]
    dates_df = make_df(
        spark,
        "cart_dates",
        [(day, make_timestamp(days=day)) for day in range(len(units_by_day))],
    )
    return as_pandas(
        demand.category_demand_forecast(
            make_df(spark, "fact_orders", sales), dates_df
        ).orderBy("order_day")
    )


def test_forecast_captures_trend_and_weekly_seasonality_without_backtest_leakage(spark):
    daily_units = [
        round((100 + day) * [1, 1, 1, 1, 1.5, 2, 0][day % 7]) for day in range(228)
    ]
    forecast = run_demand_forecast(spark, daily_units[:200])
    assert list(forecast.forecast_units) == pytest.approx(daily_units[172:], rel=0.03)
    perturbed = run_demand_forecast(spark, daily_units[:172] + [9999] * 28)
    assert list(perturbed.forecast_units[:28]) == pytest.approx(
        list(forecast.forecast_units[:28])
    )


@pytest.mark.parametrize("days", [35, 45])
def test_forecast_beats_mean_baseline_on_short_linear_trend(spark, days):
    units = [1000 + 100 * day for day in range(days)]
    backtest = run_demand_forecast(spark, units)[:28]
    assert rmse(backtest.forecast_units - backtest.actual_units) <= 0.9 * rmse(
        np.mean(units[:-28]) - units[-28:]
    )


def test_forecast_stays_near_mean_with_two_days_of_history(spark):
    forecast = run_demand_forecast(spark, [4, 8]).forecast_units
    assert list(forecast[:28]) == [0.0] * 28 and 6 < forecast[28] < 6.2


def test_backtest_beats_category_mean_baseline(spark, larger_sample_dir):
    backtest = as_pandas(
        queries.category_demand_forecast(spark, larger_sample_dir).where("backtest")
    )
    baseline_sql = f"""
        WITH {DATED_SALES}, span AS (SELECT min(order_day) AS first_day, max(order_day) - 27 AS start FROM dated)
        SELECT category, coalesce(sum(sold) FILTER (order_day < start), 0) / any_value(start - first_day) AS usual
        FROM dated, span GROUP BY category"""
    merged = backtest.merge(
        run_sql(larger_sample_dir, baseline_sql).to_pandas(), on="category"
    )
    assert rmse(merged.forecast_units - merged.actual_units) <= 0.9 * rmse(
        merged.usual - merged.actual_units
    )


def test_discount_regression_requires_nonzero_variance(spark):
    rows = [("sloped", 0.0, 1), ("sloped", 10.0, 3), ("flat", 0.0, 2), ("flat", 5.0, 2)]
    rows += [("one", 0.1, quantity) for quantity in range(9)]
    fits_df = demand.discount_response_model(
        make_df(spark, "category STRING, discount_pct DOUBLE, quantity INT", rows)
    )
    assert values(fits_df) == [
        ("flat", 2, 2.0, 0.0, None),
        ("one", 9, None, None, None),
        ("sloped", 2, 1.0, 0.2, 1.0),
    ]


def test_rating_model_predicts_in_range_for_every_comment(spark, data_dir):
    scored_df = queries.review_rating_model(spark, data_dir)
    expected_sql = f"""
        SELECT id AS product_id, review_no, review.rating AS rating, id % 5 = 0 AS held_out
        FROM {unnest_reviews()} WHERE review.comment <> ''"""
    assert_matches_sql(scored_df.drop("predicted_rating"), data_dir, expected_sql)
    comments = run_sql(
        data_dir,
        f"SELECT id AS product_id, review_no, review.comment AS comment FROM {unnest_reviews()}",
    )
    ratings = as_pandas(scored_df).merge(comments.to_pandas())
    assert ratings.predicted_rating.between(1, 5).all()
    assert (ratings.groupby("comment").predicted_rating.nunique() == 1).all()


def test_rating_model_beats_mean_baseline(spark, sample_dir):
    predictions = as_pandas(
        queries.review_rating_model(spark, sample_dir).where("rating BETWEEN 1 AND 5")
    )
    training = predictions[~predictions.held_out]
    held_out = predictions[predictions.held_out]
    assert rmse(held_out.predicted_rating - held_out.rating) <= 0.75 * rmse(
        training.rating.mean() - held_out.rating
    )


def test_category_model_predicts_a_training_label_for_every_product(spark, data_dir):
    scored_df = queries.product_category_model(spark, data_dir)
    expected_sql = "SELECT id AS product_id, category, id % 5 = 0 AS held_out FROM landing_products"
    assert_matches_sql(scored_df.drop("predicted_category"), data_dir, expected_sql)
    training_labels = set(
        values(scored_df.where("NOT held_out AND category IS NOT NULL"), "category")
    )
    assert set(values(scored_df, "predicted_category")) <= training_labels


def test_category_model_beats_majority_class_baseline(spark, sample_dir):
    labeled = as_pandas(queries.product_category_model(spark, sample_dir)).dropna(
        subset="category"
    )
    training = labeled[~labeled.held_out]
    held_out = labeled[labeled.held_out]
    baseline_accuracy = (held_out.category == training.category.mode()[0]).mean()
    assert (
        held_out.category == held_out.predicted_category
    ).mean() >= baseline_accuracy + 0.15


def test_category_model_uses_full_text_and_ignores_held_out_labels(spark):
    products = [
        {"id": 1, "category": "tea", "title": "oolong"},
        {"id": 2, "category": "pans", "tags": [None, "skillet"]},
        {"id": 5, "category": "hidden", "description": "filler " * 20_000 + "oolong"},
        {"id": 10, "category": "hidden", "description": "filler " * 20_000 + "skillet"},
    ]
    scored_df = text.product_category_model(
        make_df(spark, "landing_products", products)
    )
    assert values(scored_df, "product_id", "predicted_category") == [
        (1, "tea"),
        (2, "pans"),
        (5, "tea"),
        (10, "pans"),
    ]


def test_category_model_learns_thousands_of_classes_from_rare_terms(spark):
    products = [
        {"id": 5 * n + 1, "category": f"kind {n}", "title": f"a common product x{n}"}
        for n in range(9000)
    ]
    scored_df = text.product_category_model(
        make_df(spark, "landing_products", products)
    )
    assert scored_df.where("category = predicted_category").count() == 9000


def test_category_model_combines_scores_across_terms(spark):
    # Four categories share the same vocabulary, and "sets" ranks second for every term.
    terms = ["tea", "cup", "pot"]
    labeled = [
        (category, term)
        for category in terms
        for term in terms
        for _ in range(20 if term == category else 1)
    ]
    labeled += [("sets", "tea cup pot")] * 15 + [("garden", "spade")] * 200
    products = [
        {"id": 5 * n + 1, "category": category, "title": title}
        for n, (category, title) in enumerate(labeled)
    ]
    products += [
        {"id": 5 * n, "title": title} for n, title in enumerate([*terms, "tea cup pot"])
    ]
    scored_df = text.product_category_model(
        make_df(spark, "landing_products", products)
    ).where("held_out")
    assert values(scored_df, "product_id", "predicted_category") == [
        (0, "tea"),
        (5, "cup"),
        (10, "pot"),
        (15, "sets"),
    ]


@pytest.mark.parametrize("broadcast_limit", ["10m", "-1"])
def test_partitions_scale_with_vote_count_and_terms_are_never_broadcast(
    spark, monkeypatch, broadcast_limit
):
    def get_partition_count(num_products):
        products = [
            {"id": 5 * n + 1, "category": f"kind {n % 2}", "title": f"word{n % 2}"}
            for n in range(num_products)
        ]
        scored_df = text.product_category_model(
            make_df(spark, "landing_products", products)
        )
        assert all(
            row.category == row.predicted_category for row in scored_df.collect()
        )
        plan = get_final_plan(scored_df)
        assert re.search(r"Join \[coalesce\(term.*LeftOuter", plan)
        return int(
            re.search(
                r"hashpartitioning\(product_id#\w+, (\d+)\), REPARTITION_BY_NUM", plan
            )[1]
        )

    monkeypatch.setattr(text, "VOTES_PER_TASK", 10)
    cores = spark.sparkContext.defaultParallelism
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": broadcast_limit}):
        assert [get_partition_count(10 * cores), get_partition_count(30 * cores)] == [
            cores + 1,
            3 * cores + 1,
        ]


def test_text_models_handle_empty_training_set_or_vocabulary(spark):
    held_out_df = make_df(
        spark,
        "landing_products",
        [{"id": 5, "category": "tea", "reviews": [{"comment": "fine"}]}],
    )
    assert values(text.product_category_model(held_out_df), "predicted_category") == [
        (None,)
    ]
    assert values(text.review_rating_model(held_out_df), "predicted_rating") == [(3.0,)]
    no_terms_df = make_df(
        spark,
        "landing_products",
        [{"id": 1, "category": "", "reviews": [{"comment": "!", "rating": 4}]}],
    )
    assert values(text.product_category_model(no_terms_df), "predicted_category") == [
        ("",)
    ]
    assert values(text.review_rating_model(no_terms_df), "predicted_rating") == [(4.0,)]


def test_themes_distinguish_praise_from_complaints(spark):
    # The review comments are synthetic.
    comments = [
        *[("tea", 5, "The aroma is wonderful. Arrived on Monday")] * 5,
        ("tea", 4, "AROMA was very wonderful; aroma wonderful! Arrived on Monday"),
        *[("tea", 1, "Arrived on Monday, the tin was dented")] * 4,
        *[(None, 2, "the handle is loose")] * 3,
        *[
            ("tea", 3, "quite ordinary"),
            ("tea", None, "quite ordinary"),
            ("tea", 5, None),
        ]
        * 9,
    ]
    reviews_df = make_df(
        spark, "category STRING, product_rating INT, comment STRING", comments
    )
    assert values(
        themes.review_themes(reviews_df, count=1),
        "category",
        "sentiment",
        "key_words",
        "theme",
        "reviews",
    ) == [
        (None, "complaint", "handle loose", "the handle is loose", 3),
        ("tea", "complaint", "tin dented", "the tin was dented", 4),
        ("tea", "praise", "aroma wonderful", "the aroma is wonderful", 6),
    ]


def test_single_content_word_can_be_a_theme(spark):
    # The review comments are synthetic.
    comments = [
        ("tea", 5, "Very satisfied!"),
        ("tea", 1, "Very disappointed!"),
        ("tea", 2, "It was broken."),
    ] * 50
    reviews_df = make_df(
        spark, "category STRING, product_rating INT, comment STRING", comments
    )
    assert values(
        themes.review_themes(reviews_df), "sentiment", "theme", "reviews"
    ) == [
        ("complaint", "it was broken", 50),
        ("complaint", "very disappointed", 50),
        ("praise", "very satisfied", 50),
    ]


def test_distinctive_themes_exclude_phrases_common_to_all_categories(spark):
    # The review comments are synthetic.
    comments = [("tea", 1, "Awful buy! The tin is dented")] * 4 + [
        ("tea", 1, "Awful buy! Really dented tin")
    ] * 2
    comments += [("pans", 2, "Awful buy! Loose handle")] * 3 + [
        ("tea", 1, "Awful buy!"),
        ("pans", 1, "Awful buy!"),
    ] * 9
    reviews_df = make_df(
        spark, "category STRING, product_rating INT, comment STRING", comments
    )
    actual = values(
        themes.review_themes(reviews_df, count=1, distinctive=True),
        "category",
        "theme",
        "reviews",
    )
    assert actual == [("pans", "loose handle", 3), ("tea", "the tin is dented", 6)]


def test_finds_theme_at_end_of_very_long_clause(spark):
    # The long review comments are synthetic.
    comments = [
        ("tea", 1, " ".join(f"{letter}{n}" for n in range(30_000)) + " lid leaks")
        for letter in "xy"
    ]
    reviews_df = make_df(
        spark, "category STRING, product_rating INT, comment STRING", comments
    )
    assert values(themes.review_themes(reviews_df), "theme", "reviews") == [
        ("lid leaks", 2)
    ]


def test_themes_are_ranked_per_category_and_sentiment(spark, data_dir):
    ranks_by_group = defaultdict(list)
    for theme in records(queries.review_themes(spark, data_dir).orderBy("rank")):
        ranks_by_group[theme["category"], theme["sentiment"]].append(theme["rank"])
        assert 0 < theme["share"] <= 1 and (theme["avg_rating"] >= 4) == (
            theme["sentiment"] == "praise"
        )
    assert all(
        ranks == list(range(1, len(ranks) + 1)) and len(ranks) <= 5
        for ranks in ranks_by_group.values()
    )
