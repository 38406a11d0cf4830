"""Ranking models: a popularity stand-in and a per-group implicit-feedback ALS.

Each model group (a route, or the pool of small routes) gets its own model, as the
rules expect: implicit ALS treats every unobserved pair as a weak negative, so one
global fit with group-prefixed ids would not be equivalent.

The fit uses the normal equations of Hu, Koren and Volinsky (2008). A task fits a group of the
usual size by itself, so its purchases are read once. The customers of larger groups are dealt
to slices: a step solves the customers of every slice against the SKU factors of their group,
adds up what each SKU needs over the slices, and solves the SKUs. The model then ranks every
SKU of the group for each customer.
"""

from __future__ import annotations

import sys

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from order_advisor.config import RunConfig
from order_advisor.operators.prepare import drop_incomplete

# The per-group fits below run in Python workers. Pickling this module's functions
# by value ships them with the task, so executors need no copy of the package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def popular_skus(route_sku: DataFrame) -> DataFrame:
    """The SKUs of each route, ranked by the number of the route's customers who bought
    them (ties by SKU), from 1.

    ``route_sku`` is ``signals.route_sku_activity`` (one row per route and SKU, with
    ``buyers``), so the window runs over that table, not over sales.
    """
    order = Window.partitionBy("route").orderBy(F.col("buyers").desc(), F.col("sku").asc())
    return route_sku.select("route", "sku", "buyers", F.row_number().over(order).cast("int").alias("model_rank"))


def pair_customers(route_skus: DataFrame, customers: DataFrame, slice_customers: int = 20_000) -> DataFrame:
    """Every customer, with all columns, paired with every row of their route.

    The pairing multiplies each customer by the route's SKU count, so a route with a
    large share of the customers would give one task that share of all candidates,
    while its input looks small. Each route's customers are therefore split into
    ``ceil(customers / slice_customers)`` slices by a hash of the customer, the
    route's SKUs are repeated once per slice, and the pairing joins on
    (route, slice): every customer still meets every SKU of its route exactly once.
    """
    slices = customers.groupBy("route").agg(
        F.ceil(F.count(F.lit(1)) / F.lit(slice_customers)).cast("int").alias("slices")
    )
    sliced_customers = customers.join(slices, "route").withColumn(
        "slice", F.pmod(F.xxhash64("customer_id"), F.col("slices")).cast("int")
    ).drop("slices")
    sliced_skus = route_skus.join(slices, "route").withColumn(
        "slice", F.explode(F.sequence(F.lit(0), F.col("slices") - 1))
    ).drop("slices")
    return sliced_customers.join(sliced_skus, ["route", "slice"]).drop("slice")


def popularity_candidates(route_sku: DataFrame, customers: DataFrame, slice_customers: int = 20_000) -> DataFrame:
    """Every customer (``customer_id``, ``route``) paired with every SKU of their route, in
    the order of ``popular_skus``."""
    return pair_customers(popular_skus(route_sku), customers.select("customer_id", "route"), slice_customers).select(
        "customer_id", "route", "sku", "model_rank", "buyers"
    )


def purchase_days(due: DataFrame) -> DataFrame:
    """Distinct purchase dates (``frequency``), lines and the latest date per (route, customer,
    SKU). Undated rows are dropped first."""
    daily = drop_incomplete(due).groupBy("route", "customer_id", "sku", "sale_date").agg(F.count(F.lit(1)).alias("lines"))
    return daily.groupBy("route", "customer_id", "sku").agg(
        F.count(F.lit(1)).alias("frequency"), F.sum("lines").alias("lines"), F.max("sale_date").alias("sale_date")
    )


def purchase_frequency(due: DataFrame, groups: DataFrame) -> DataFrame:
    """Distinct purchase dates (``frequency``) and lines per (customer, SKU), with the
    customer's model group."""
    return attach_groups(purchase_days(due), groups)


def attach_groups(purchases: DataFrame, groups: DataFrame) -> DataFrame:
    """``purchase_days`` with the model group of each customer's route."""
    return purchases.join(groups.select("route", "model_group"), "route").select(
        "model_group", "customer_id", "sku", "frequency", "lines"
    )


# ---------------------------------------------------------------- clustering

def cluster_maxima(values: np.ndarray, weights: np.ndarray, k: int) -> np.ndarray:
    """The largest value of each of ``k`` clusters, ascending: the best k-means in one dimension.

    ``values`` are the distinct observations, sorted; ``weights`` their counts. The clusters of
    the least squared error are intervals, so the best split of the first values into one
    cluster more follows from the best splits into one less.
    """
    n = len(values)
    if n <= k:
        return values.copy()
    total, first, second = (np.append(0, np.cumsum(weights * values.astype(float) ** power)) for power in range(3))
    begin, end = np.arange(n)[:, None], np.arange(1, n + 1)[None, :]
    with np.errstate(divide="ignore", invalid="ignore"):
        error = second[end] - second[begin] - (first[end] - first[begin]) ** 2 / (total[end] - total[begin])
    error[begin >= end] = np.inf
    best, starts = error[0], []
    for _ in range(1, k):
        split = np.append(np.inf, best[:-1])[:, None] + error
        starts.append(split.argmin(axis=0))
        best = split.min(axis=0)
    last = [n - 1]
    for start in reversed(starts):
        last.append(start[last[-1]] - 1)
    return values[last[::-1]]


CLUSTERS_SCHEMA = T.StructType([
    T.StructField("model_group", T.StringType()),
    T.StructField("maxima", T.ArrayType(T.IntegerType())),
])


def frequency_clusters(freq: DataFrame, config: RunConfig) -> DataFrame:
    """Per model group, the best 1-D k-means of the purchase frequencies; each cluster's maximum.

    The points are aggregated to a histogram (group, frequency, count) in Spark
    first, so each group's fit sees at most one row per distinct frequency - bounded
    by the number of sale dates, however many customers the group has.
    """
    hist = freq.groupBy("model_group", "frequency").agg(F.count(F.lit(1)).alias("points"))
    k = config.kmeans_k

    def fit(pdf: pd.DataFrame) -> pd.DataFrame:
        pdf = pdf.sort_values("frequency")
        maxima = cluster_maxima(pdf["frequency"].to_numpy(), pdf["points"].to_numpy(), k)
        return pd.DataFrame({"model_group": [pdf["model_group"].iloc[0]], "maxima": [[int(m) for m in maxima]]})

    # The histogram is so small that Spark would give all groups to one task.
    parts = int(freq.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return hist.repartition(parts, "model_group").groupBy("model_group").applyInPandas(fit, CLUSTERS_SCHEMA)


def frequency_ratings(freq: DataFrame, clusters: DataFrame) -> DataFrame:
    """Rating 1-5: 5 minus the number of cluster maxima, other than the largest, that
    exceed the frequency. A cluster's own maximum gets the next rating up."""
    sorted_maxima = F.array_sort(F.col("maxima"))
    lower = F.slice(sorted_maxima, 1, F.greatest(F.size(sorted_maxima) - 1, F.lit(0)))
    above = F.size(F.filter(lower, lambda m: m > F.col("frequency")))
    return freq.join(clusters, "model_group").select(
        "model_group", "customer_id", "sku", "frequency",
        sorted_maxima.alias("maxima"),
        (F.lit(5) - above).cast("int").alias("rating"),
    )


# ---------------------------------------------------------------- dense ids

def index_ids(ratings: DataFrame, buckets: int = 64) -> DataFrame:
    """Dense ids 0..n-1 for the customers and the SKUs of each model group.

    Distributed: ids are hashed into ``buckets`` per (group, kind), numbered inside
    each bucket, and shifted by the sizes of the buckets before it, so no group is
    ever numbered by a single task.
    """
    keys = ratings.select("model_group", F.lit("customer").alias("kind"), F.col("customer_id").alias("id")).union(
        ratings.select("model_group", F.lit("sku").alias("kind"), F.col("sku").cast("string").alias("id"))
    ).distinct().withColumn("bucket", F.pmod(F.xxhash64("id"), F.lit(buckets)))
    local = Window.partitionBy("model_group", "kind", "bucket").orderBy("id")
    numbered = keys.withColumn("local", F.row_number().over(local) - 1)
    sizes = keys.groupBy("model_group", "kind", "bucket").agg(F.count(F.lit(1)).alias("size"))
    before = Window.partitionBy("model_group", "kind").orderBy("bucket").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.withColumn("offset", F.coalesce(F.sum("size").over(before), F.lit(0)))
    return numbered.join(offsets, ["model_group", "kind", "bucket"]).select(
        "model_group", "kind", "id", (F.col("offset") + F.col("local")).cast("int").alias("idx")
    )


# ---------------------------------------------------------------- implicit ALS

#: Purchases whose products are held at once.
_AT_ONCE = 1 << 15
#: SKUs that the search for the best ones looks at together.
_SKUS_AT_ONCE = 64


def _products(factors: np.ndarray) -> np.ndarray:
    """The outer product of each row with itself, flattened."""
    return (factors[:, :, None] * factors[:, None, :]).reshape(len(factors), -1)


def _sum_purchases(keys: np.ndarray, count: int, weights: np.ndarray, factors: np.ndarray, others: np.ndarray) -> np.ndarray:
    """What the normal equations of each key (0 to ``count``) need from its purchases.

    ``others`` names the row of ``factors`` on the other side of each purchase. Columns are
    the weighted products, the weighted factors and the number of purchases.
    """
    k, order = factors.shape[1], np.argsort(keys, kind="stable")
    out = np.zeros((count, k * k + k + 1))
    for part in (order[i : i + _AT_ONCE] for i in range(0, len(order), _AT_ONCE)):
        weight, factor = weights[part, None], factors[others[part]]
        rows = np.hstack([weight * _products(factor), (weight + 1) * factor, np.ones((len(part), 1))])
        starts = np.flatnonzero(np.append(True, keys[part][1:] != keys[part][:-1]))
        out[keys[part][starts]] += np.add.reduceat(rows, starts, axis=0)
    return out


def _solve(gram: np.ndarray, sums: np.ndarray, reg: float) -> np.ndarray:
    """Least-squares factors from ``_sum_purchases``; ``gram`` covers all pairs with weight 1."""
    k = len(gram)
    weighted, targets, seen = sums[:, : k * k], sums[:, k * k : -1], sums[:, -1]
    a = gram + weighted.reshape(-1, k, k) + (reg * np.maximum(seen, 1))[:, None, None] * np.eye(k)
    return np.linalg.solve(a, targets[:, :, None])[:, :, 0]


class _Slice:
    """The purchases of a slice or a whole group, and the group's SKUs in order with their factors."""

    def __init__(self, ratings: pd.DataFrame, items: pd.DataFrame, alpha: float, reg: float):
        items = items.sort_values("sku")
        self.skus, self.factors = items["sku"].to_numpy(), np.stack(items["factors"].to_numpy())
        self.customers, self.row = np.unique(ratings["customer_id"].to_numpy(dtype=object).astype(str), return_inverse=True)
        self.column = np.searchsorted(self.skus, ratings["sku"].to_numpy())
        self.weights, self.reg = alpha * np.abs(ratings["rating"].to_numpy(dtype=float)), reg
        self.solve_customers()

    def solve_customers(self) -> None:
        sums = _sum_purchases(self.row, len(self.customers), self.weights, self.factors, self.column)
        self.users = _solve(self.factors.T @ self.factors, sums, self.reg)

    def solve_skus(self) -> None:
        """Solve the SKUs of a group whose customers are all here."""
        sums = _sum_purchases(self.column, len(self.skus), self.weights, self.users, self.row)
        self.factors = _solve(self.users.T @ self.users, sums, self.reg)


def _per_slice(customers: DataFrame, slices: DataFrame, items: DataFrame, function, schema: str) -> DataFrame:
    """Apply ``function`` to each slice's customers and the SKU factors of its group."""
    keys = ["model_group", "slice"]
    items = items.join(slices, "model_group")
    items = items.toDF(*items.columns)  # columns apart from those of the customers they come from
    return customers.groupBy(*keys).cogroup(items.groupBy(*keys)).applyInPandas(function, schema)


def fit_factors(ratings: DataFrame, config: RunConfig) -> DataFrame:
    """Fit implicit ALS to each model group: ``model_group``, ``kind`` (``customer`` or
    ``sku``), ``id``, ``slice`` and ``factors``.

    ``ratings`` has one row per (model_group, customer_id, sku) with a positive rating. Work
    and memory grow with the purchases, not with the pairs that were never bought. Groups of
    up to ``model_slice_customers`` customers are fitted whole, each in one task, and larger ones
    in slices. The first factors come from the SKU and the seed, so they are the same either way.
    """
    from order_advisor.sources.writers import stage_new

    ratings = stage_new(ratings.select("model_group", "customer_id", "sku", "rating"), "ratings")
    counts = stage_new(ratings.groupBy("model_group").agg(
        F.ceil(F.count_distinct("customer_id") / F.lit(config.model_slice_customers)).cast("int").alias("slices")
    ), "slices")
    sliced = ratings.join(counts, "model_group").withColumn("slice", F.pmod(F.xxhash64("customer_id"), F.col("slices")).cast("int"))
    whole = stage_new(_fit_whole(sliced.where("slices = 1"), config), "factors")
    large = sliced.where("slices > 1")
    return whole if counts.where("slices > 1").isEmpty() else whole.unionByName(_fit_slices(large, config))


def _first_factors(ratings: DataFrame, config: RunConfig) -> DataFrame:
    """The SKUs of each group with the factors that the fit starts from."""
    return ratings.select("model_group", "sku").distinct().withColumn(
        "factors", F.array(*[F.xxhash64("sku", F.lit(config.seed), F.lit(i)) / F.lit(2.0**63) for i in range(config.als_rank)])
    )


def _fit_whole(ratings: DataFrame, config: RunConfig) -> DataFrame:
    """Fit groups that have a single slice."""
    alpha, reg, iterations = config.als_alpha, config.als_reg, config.als_iterations

    def fit(ratings: pd.DataFrame, items: pd.DataFrame) -> pd.DataFrame:
        part = _Slice(ratings, items, alpha, reg)
        for _ in range(iterations):
            part.solve_skus()
            part.solve_customers()
        return pd.DataFrame({
            "model_group": ratings["model_group"].iloc[0],
            "kind": ["customer"] * len(part.customers) + ["sku"] * len(part.skus),
            "id": [*part.customers, *map(str, part.skus)], "slice": 0, "factors": [*part.users, *part.factors],
        })

    return _per_slice(ratings, ratings.select("model_group", "slice").distinct(), _first_factors(ratings, config), fit, FACTORS_SCHEMA)


def _fit_slices(ratings: DataFrame, config: RunConfig) -> DataFrame:
    """Fit groups whose customers are dealt to several slices.

    The sliced ratings are checkpointed in the layout that every step reads them in, and the
    SKU factors are staged after each step, which cuts the plan.
    """
    from order_advisor.sources.writers import checkpoint, stage_new

    parts = int(ratings.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    sliced = checkpoint(ratings.repartition(parts, "model_group", "slice"))
    slices = stage_new(sliced.select("model_group", "slice").distinct(), "slices")
    k, alpha, reg = config.als_rank, config.als_alpha, config.als_reg

    def add_up(ratings: pd.DataFrame, items: pd.DataFrame) -> pd.DataFrame:
        part = _Slice(ratings, items, alpha, reg)
        bought, column = np.unique(part.column, return_inverse=True)
        rows = _sum_purchases(column, len(bought), part.weights, part.users, part.row)
        # The row without a SKU holds the products of all customers.
        every = np.append((part.users.T @ part.users).ravel(), np.zeros(k + 1))
        skus = part.skus[bought].tolist()
        # As many buckets as slices, so each gets about as many rows as a slice makes.
        buckets = [*(sku % ratings["slices"].iloc[0] for sku in skus), -1]
        return pd.DataFrame({
            "model_group": ratings["model_group"].iloc[0], "bucket": buckets, "sku": pd.array([*skus, None], dtype="Int32"), "sums": [*rows, every],
        })

    def sum_slices(pdf: pd.DataFrame) -> pd.DataFrame:
        skus, row = np.unique(pdf["sku"].fillna(-1).to_numpy(dtype=np.int64), return_inverse=True)
        sums = np.zeros((len(skus), k * k + k + 1))
        np.add.at(sums, row, np.stack(pdf["sums"].to_numpy()))
        found = pd.array([None if pdf["bucket"].iloc[0] < 0 else sku for sku in skus.tolist()], dtype="Int32")
        return pd.DataFrame({"model_group": pdf["model_group"].iloc[0], "sku": found, "sums": list(sums)})

    def solve_skus(pdf: pd.DataFrame) -> pd.DataFrame:
        every = pdf["sku"].isna().to_numpy()
        sums = np.stack(pdf["sums"].to_numpy())
        return pd.DataFrame({
            "model_group": pdf["model_group"].iloc[0], "sku": pdf.loc[~every, "sku"].astype("int32"),
            "factors": list(_solve(sums[every][0, : k * k].reshape(k, k), sums[~every], reg)),
        })

    def solve_customers(ratings: pd.DataFrame, items: pd.DataFrame) -> pd.DataFrame:
        part = _Slice(ratings, items, alpha, reg)
        return pd.DataFrame({
            "model_group": ratings["model_group"].iloc[0], "kind": "customer", "id": part.customers,
            "slice": ratings["slice"].iloc[0], "factors": list(part.users),
        })

    items = _first_factors(sliced, config)
    schema = "model_group string, sku int, sums array<double>"
    for _ in range(config.als_iterations):
        found = _per_slice(sliced, slices, items, add_up, f"{schema}, bucket int").groupBy("model_group", "bucket").applyInPandas(sum_slices, schema)
        items = stage_new(found.groupBy("model_group").applyInPandas(solve_skus, "model_group string, sku int, factors array<double>"), "sku-factors")
    customers = _per_slice(sliced, slices, items, solve_customers, FACTORS_SCHEMA)
    return customers.unionByName(items.select(
        "model_group", F.lit("sku").alias("kind"), F.col("sku").cast("string").alias("id"), F.lit(0).alias("slice"), "factors"
    ))


FACTORS_SCHEMA = "model_group string, kind string, id string, slice int, factors array<double>"


def _best(users: np.ndarray, skus: np.ndarray, factors: np.ndarray, n: int) -> tuple[np.ndarray, np.ndarray]:
    """The places (in ``skus``, which is sorted) of each customer's ``n`` best SKUs, and their scores.

    A score is at most the length of the customer's factors times that of the SKU's. So SKUs
    are tried from the longest factors to the shortest, and a customer is done when the next
    length can't bring a SKU among the best any more.
    """
    length, n = np.linalg.norm(factors, axis=1), min(n, len(skus))
    order, reach = np.argsort(-length, kind="stable"), np.linalg.norm(users, axis=1)
    place, score = np.full((len(users), n), len(skus)), np.full((len(users), n), -np.inf)
    open_rows = np.arange(len(users))
    for start in range(0, len(order), _SKUS_AT_ONCE):
        tried = order[start : start + _SKUS_AT_ONCE]
        open_rows = open_rows[reach[open_rows] * length[tried[0]] >= score[open_rows, -1] - 1e-8]
        if not len(open_rows):
            break
        scores = np.hstack([score[open_rows], np.round(users[open_rows] @ factors[tried].T, 9)])
        places = np.hstack([place[open_rows], np.broadcast_to(tried, (len(open_rows), len(tried)))])
        kept = np.lexsort((places, -scores), axis=1)[:, :n]
        place[open_rows], score[open_rows] = np.take_along_axis(places, kept, 1), np.take_along_axis(scores, kept, 1)
    return place, score


def rank_factors(factors: DataFrame, top: int | None = None, bought: DataFrame | None = None) -> DataFrame:
    """Rank the SKUs of each customer's group by a fitted model (``fit_factors``), from 1.

    Scores count as equal up to nine decimals, so the order in which sums were added up
    doesn't show; equal ones go by SKU. With ``top``, only each customer's best are returned,
    and most SKUs needn't be scored. SKUs in ``bought`` (customer_id, sku) are left out.
    """
    customers = factors.where("kind = 'customer'").select("model_group", "slice", F.col("id").alias("customer_id"), "factors")
    unbought_only = bought is not None
    if unbought_only:  # at most the catalog for each customer
        known = bought.groupBy("customer_id").agg(F.collect_set("sku").alias("bought"))
        customers = customers.join(known, "customer_id", "left")
    items = factors.where("kind = 'sku'").select("model_group", F.col("id").cast("int").alias("sku"), "factors")

    def rank(customers: pd.DataFrame, items: pd.DataFrame) -> pd.DataFrame:
        items = items.sort_values("sku")
        skus, factors, users = items["sku"].to_numpy(), np.stack(items["factors"].to_numpy()), np.stack(customers["factors"].to_numpy())
        if top is not None and not unbought_only:
            place, score = _best(users, skus, factors, top)
        else:
            score = np.round(users @ factors.T, 9)
            if unbought_only:
                for row, known in enumerate(customers["bought"]):
                    score[row, np.isin(skus, known if known is not None else [])] = -np.inf
            place = np.argsort(-score, axis=1, kind="stable")[:, :top]
            score = np.take_along_axis(score, place, 1)
        row, rank = np.nonzero(np.isfinite(score))
        return pd.DataFrame({
            "model_group": customers["model_group"].iloc[0], "customer_id": customers["customer_id"].to_numpy()[row],
            "sku": skus[place[row, rank]].astype("int32"), "model_rank": (rank + 1).astype("int32"),
        })

    slices = customers.select("model_group", "slice").distinct()
    return _per_slice(customers, slices, items, rank, "model_group string, customer_id string, sku int, model_rank int")


def dedupe_candidates(cands: DataFrame) -> DataFrame:
    """One row per (group, customer, SKU), keeping the best model rank."""
    return cands.groupBy("model_group", "customer_id", "sku").agg(F.min("model_rank").alias("model_rank"))


def union_groups(parts: list[DataFrame]) -> DataFrame:
    """Stack per-group results by column name, one row per (group, customer, SKU)."""
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return dedupe_candidates(out) if len(parts) > 1 else out


def rank_candidates(ratings: DataFrame, config: RunConfig, unbought_only: bool = False) -> DataFrame:
    """Fit a model to ``ratings`` and rank every SKU of the group for each customer, or only
    never-bought ones."""
    return rank_factors(fit_factors(ratings, config), bought=ratings if unbought_only else None)


def model_factors(factors: DataFrame) -> DataFrame:
    """Customer and SKU factors of a fitted model; their products give its ranking."""
    return factors.select("model_group", "kind", "id", F.col("factors").cast("array<float>").alias("factors"))


def raw_frequency_ratings(freq: DataFrame) -> DataFrame:
    """Ratings of the variant model: the raw purchase frequency."""
    return freq.select("model_group", "customer_id", "sku", "frequency", F.col("frequency").alias("rating"))
