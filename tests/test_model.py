"""Properties of the ranking models: their exact scores are not specified, their shape is."""

import dataclasses
import os
from itertools import combinations

import numpy as np
import pytest
from pyspark.sql import functions as F

from order_advisor import jobs
from order_advisor.config import RuleSet
from order_advisor.operators import model
from order_advisor.plans.daily import DailyRun
from tests.rows import CONFIG


@pytest.fixture(scope="module")
def run(spark, data_root):
    return DailyRun.open(spark, os.path.join(data_root, "sf0.001"), RuleSet.production("als"))


def _check_permutation(cands, ratings, unbought_only=False):
    pdf = cands.toPandas()
    rat = ratings.toPandas()
    assert not pdf.duplicated(["customer_id", "sku"]).any()
    group_skus = rat.groupby("model_group")["sku"].apply(set).to_dict()
    customer_group = rat.drop_duplicates("customer_id").set_index("customer_id")["model_group"].to_dict()
    bought = set(zip(rat["customer_id"], rat["sku"]))
    assert set(pdf["customer_id"]) <= set(customer_group)
    for customer, rows in pdf.groupby("customer_id"):
        group = customer_group[customer]
        assert (rows["model_group"] == group).all()
        expected = group_skus[group]
        if unbought_only:
            expected = {s for s in expected if (customer, s) not in bought}
        assert set(rows["sku"]) == expected
        assert sorted(rows["model_rank"]) == list(range(1, len(expected) + 1))


def test_candidates_rank_every_sku_of_the_group(run):
    _check_permutation(run.model_candidates, run.ratings)


def test_raw_frequency_ranks_only_unbought(run):
    ratings = model.raw_frequency_ratings(run.frequency)
    _check_permutation(run.raw_candidates, ratings, unbought_only=True)


def test_slices_do_not_change_the_ranking(run):
    config = dataclasses.replace(run.config, model_slice_customers=3)
    sliced = model.rank_candidates(run.ratings, config)
    assert sorted(sliced.collect()) == sorted(run.model_candidates.collect())


def test_groups_of_the_usual_size_are_fitted_whole(run, monkeypatch):
    monkeypatch.setattr(model, "_fit_slices", None)  # steps over slices would fail
    fitted = model.fit_factors(run.ratings, run.config).where("kind = 'customer'")
    assert fitted.count() == run.ratings.select("customer_id").distinct().count()


@pytest.mark.parametrize("slice_customers", [3, 1_000])
def test_factors_cover_every_key_and_reproduce_the_ranking(run, slice_customers):
    config = dataclasses.replace(run.config, model_slice_customers=slice_customers)
    factors = model.model_factors(model.fit_factors(run.ratings, config)).collect()
    keys = [(r["model_group"], r["kind"], r["id"]) for r in factors]
    assert sorted(keys) == sorted((r["model_group"], r["kind"], r["id"]) for r in model.index_ids(run.ratings).collect())
    vec = dict(zip(keys, (np.array(r["factors"], dtype=float) for r in factors)))
    assert all(len(v) == 10 and np.isfinite(v).all() for v in vec.values())
    for customer, rows in run.model_candidates.toPandas().groupby("customer_id"):
        group = rows["model_group"].iloc[0]
        by_rank = rows.sort_values("model_rank")["sku"]
        scores = [float(vec[group, "customer", customer] @ vec[group, "sku", str(sku)]) for sku in by_rank]
        assert all(a >= b - 1e-4 for a, b in zip(scores, scores[1:]))


@pytest.mark.parametrize("n", [1, 5, 1000])
def test_the_short_ranking_is_the_start_of_the_full_one(run, n):
    factors = run.factors
    full = {tuple(r) for r in model.rank_factors(factors).collect() if r["model_rank"] <= n}
    assert {tuple(r) for r in model.rank_factors(factors, top=n).collect()} == full


def test_short_rankings_of_many_skus(monkeypatch):
    monkeypatch.setattr(model, "_SKUS_AT_ONCE", 3)
    random = np.random.default_rng(4)
    users, factors = random.standard_normal((50, 4)), random.standard_normal((200, 4)) * random.exponential(size=(200, 1))
    factors[100:120], users[0], factors[7] = factors[3], 0, 0  # equal scores go by SKU
    place, score = model._best(users, np.arange(200), factors, 6)
    full = np.round(users @ factors.T, 9)
    assert (place == np.argsort(-full, axis=1, kind="stable")[:, :6]).all() and (score == -np.sort(-full, axis=1)[:, :6]).all()


def test_normal_equations_equal_the_dense_ones():
    # Made-up purchases of 7 shops among 9 SKUs; two shops and one SKU have none.
    random = np.random.default_rng(5)
    weights, factors = random.integers(0, 3, (7, 9)) * 1.0, random.standard_normal((9, 3))
    weights[2], weights[6], weights[:, 4] = 0, 0, 0
    row, column = np.nonzero(weights)
    found = model._solve(factors.T @ factors, model._sum_purchases(row, 7, weights[row, column], factors, column), 0.1)
    for user, w in zip(found, weights):
        a = factors.T @ np.diag(1 + w) @ factors + 0.1 * max((w > 0).sum(), 1) * np.eye(3)
        assert user == pytest.approx(np.linalg.solve(a, factors.T @ ((1 + w) * (w > 0))))


def test_union_keeps_one_row_per_pair(spark):
    a = spark.createDataFrame([("g", "c", 1, 2), ("g", "c", 2, 1)], "model_group string, customer_id string, sku int, model_rank int")
    b = spark.createDataFrame([("g", "c", 1, 1)], "model_group string, customer_id string, sku int, model_rank int")
    got = sorted(tuple(r) for r in model.union_groups([a, b]).collect())
    assert got == [("g", "c", 1, 1), ("g", "c", 2, 1)]


def test_cluster_laws(run):
    clusters = {r["model_group"]: r["maxima"] for r in run.clusters.collect()}
    freq = run.frequency.toPandas()
    for group, rows in freq.groupby("model_group"):
        maxima = clusters[group]
        values = set(rows["frequency"])
        assert 1 <= len(maxima) <= min(5, len(values))
        assert maxima == sorted(set(maxima))
        assert set(maxima) <= values
        assert maxima[-1] == max(values)


@pytest.mark.parametrize("seed", range(8))
def test_no_other_split_has_a_smaller_error(seed):
    rng = np.random.default_rng(seed)
    values = np.unique(rng.integers(1, 40, size=12))
    weights, k = rng.integers(1, 50, size=len(values)), 2 + seed % 4

    def error(ends):
        parts = np.split(np.arange(len(values)), np.array(ends) + 1)
        return sum(np.cov(values[p], fweights=weights[p], ddof=0) * weights[p].sum() for p in parts if len(p))

    least = min(error(ends) for ends in combinations(range(len(values) - 1), k - 1))
    maxima = model.cluster_maxima(values, weights, k)
    assert len(maxima) == k and maxima[-1] == values[-1]
    assert error(np.searchsorted(values, maxima[:-1])) == pytest.approx(least)


def test_ratings_never_fall_as_frequency_rises(run):
    pdf = run.ratings.toPandas().sort_values(["model_group", "frequency"])
    for _, rows in pdf.groupby("model_group"):
        assert rows["rating"].is_monotonic_increasing
        assert rows["rating"].between(1, 5).all()


def test_dense_ids_are_one_to_one(run):
    ids = model.index_ids(run.ratings, buckets=4).toPandas()
    for _, rows in ids.groupby(["model_group", "kind"]):
        assert sorted(rows["idx"]) == list(range(len(rows)))
        assert rows["id"].is_unique


def test_planted_tastes_are_recovered(spark):
    # Two made-up groups of shops with disjoint favourite SKUs in one route.
    rows = []
    for c in range(20):
        liked = range(1, 6) if c < 10 else range(6, 11)
        rows += [("g", f"c{c}", s, 5) for s in liked if (c + s) % 5]
    ratings = spark.createDataFrame(rows, "model_group string, customer_id string, sku int, rating int")
    cands = model.rank_candidates(ratings, CONFIG).toPandas()
    for customer, rows_ in cands.groupby("customer_id"):
        top = set(rows_.sort_values("model_rank")["sku"].head(5))
        liked = set(range(1, 6)) if int(customer[1:]) < 10 else set(range(6, 11))
        assert top == liked


def test_daily_job_with_model_keeps_the_rule_outcome(spark, data_root):
    data_dir = os.path.join(data_root, "sf0.001")
    by_model = jobs.suggest_orders(spark, data_dir).toPandas()
    by_popularity = jobs.suggest_orders_by_popularity(spark, data_dir).toPandas()
    assert not by_model.duplicated(["Fecha", "Cliente", "Producto"]).any()
    assert by_model.groupby("Cliente").size().to_dict() == by_popularity.groupby("Cliente").size().to_dict()
    assert (by_model["Cajas"] == 1).all() and (by_model["Unidades"] == 0).all()


def test_jobs_share_the_fitted_model(spark, data_root, monkeypatch):
    data_dir = os.path.join(data_root, "sf0.001")
    ranked = jobs.generate_candidates(spark, data_dir)
    monkeypatch.setattr(model, "fit_factors", None)  # a second fit would fail
    assert jobs.als_factors(spark, data_dir).where("kind = 'customer'").count() == ranked.select("customer_id").distinct().count()
    short = {tuple(r) for r in jobs.shortlist_products(spark, data_dir, 3).collect()}
    assert short == {tuple(r) for r in ranked.where("model_rank <= 3").select("model_group", "customer_id", "sku", "model_rank").collect()}


def test_ratings_input_has_one_group_per_customer(run):
    per_customer = run.frequency.groupBy("customer_id").agg(F.count_distinct("model_group").alias("g"))
    assert per_customer.where(F.col("g") > 1).count() == 0


@pytest.mark.parametrize("slice_customers", [1, 3, 20_000])
def test_popularity_pairs_every_customer_with_every_route_sku_once(spark, slice_customers):
    # Route 1 holds most customers, route 2 one customer, route 3 SKUs but no
    # customer, and one customer has no route.
    customers = [(f"c{i}", 1) for i in range(10)] + [("solo", 2), ("lost", None)]
    route_sku = [(1, 100, 5), (1, 101, 7), (1, 102, 7), (2, 100, 1), (3, 200, 4)]
    got = model.popularity_candidates(
        spark.createDataFrame(route_sku, "route int, sku int, buyers long"),
        spark.createDataFrame(customers, "customer_id string, route int"),
        slice_customers,
    ).collect()
    rows = sorted((r["customer_id"], r["route"], r["sku"], r["model_rank"], r["buyers"]) for r in got)
    ranks = {}
    for route in {r for r, _, _ in route_sku}:
        skus = sorted((s for s in route_sku if s[0] == route), key=lambda s: (-s[2], s[1]))
        ranks.update({(route, s[1]): (n + 1, s[2]) for n, s in enumerate(skus)})
    want = sorted(
        (c, route, sku, *ranks[(route, sku)])
        for c, route in customers if route is not None
        for r, sku, _ in route_sku if r == route
    )
    assert rows == want
