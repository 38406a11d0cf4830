"""The daily job, composed from the operators.

``DailyRun`` builds the whole run as lazy DataFrames, one attribute per stage:

    prepare (feeds -> due sales) -> candidates (model) -> rules -> selection -> order lines

Nothing is collected to the driver. A stage is computed only when asked for, and
each stage is built once per run, so a job that asks for several stages shares
their plans (and Spark reuses identical exchanges).
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from order_advisor.config import RuleSet, RunConfig
from order_advisor.operators import model, prepare, reports, rules, selection, signals
from order_advisor.sources.feeds import Feeds
from order_advisor.sources.readers import (
    load_order_history,
    read_active_products,
    read_sales_feed,
    read_visit_plan,
    sales_quarantine,
)

ANALYTICS_COLUMNS = [
    "customer_id", "category", "sku", "rank", "weight", "trend_rank", "model_rank", "category_count",
    "segment", "regularity", "tenure", "business_type", "business_subtype", "company", "branch", "route",
    "module", "customer_code", "visit_days", "cadence", "last_visit", "description",
]

#: The rules in the order that reports show them.
RULE_ORDER = ("route_recent", "authorized", "in_stock", "allowlist", "denylist", "history", "repurchase")

#: The columns of the due sales that the rules, the signals and the model read.
LINE_COLUMNS = [
    "customer_id", "company", "branch", "route", "sku", "sale_date", "month", "cases", "net_amount", "category",
    "business_type", "business_subtype", "created_date",
]

#: Tables on shops and SKUs that are the same for every ranking and order history.
SHARED_TABLES = ("activity", "customer_sku", "route_sku", "categories")

CANDIDATE_COLUMNS = ["customer_id", "route", "sku", "model_rank"]


class DailyRun:
    """One run of the daily job over a set of feeds.

    ``rules`` selects the ranking (ALS, raw-frequency ALS or popularity) and the
    rule variant. ``due_sales_source`` may replace the due sales with a staged copy,
    which cuts the lineage of every later stage.
    """

    def __init__(
        self,
        feeds: Feeds,
        config: RunConfig,
        rules: RuleSet | None = None,
        order_history: DataFrame | None = None,
    ):
        self.feeds = feeds
        self.config = config
        self.rules = rules or RuleSet.production()
        self._order_history = order_history
        self._due_sales: DataFrame | None = None
        self.stage_dir: str | None = None
        self._ranked = False

    @classmethod
    def open(cls, spark, data_dir: str, rules: RuleSet | None = None, config: RunConfig | None = None) -> "DailyRun":
        feeds = Feeds(spark, data_dir)
        return cls(feeds, config or RunConfig(run_date=feeds.run_date()), rules)

    def ranked_by(self, rules: RuleSet) -> "DailyRun":
        """The same run with another ranking. The tables on shops and SKUs don't depend on it, so
        both runs read the same ones."""
        other = DailyRun(self.feeds, self.config, rules, self._order_history)
        other.use_due_sales(self.due_sales, self.stage_dir)
        other.__dict__.update({name: getattr(self, name) for name in ("due", *SHARED_TABLES)})
        return other

    # ------------------------------------------------------------ inputs

    @cached_property
    def sales(self) -> DataFrame:
        """Today's batch of the sales feed, typed and cleaned (``read_sales_feed``)."""
        return read_sales_feed(self.feeds["sales_feed"], self.config)

    @cached_property
    def quarantine(self) -> DataFrame:
        return sales_quarantine(self.feeds["sales_feed"], self.config)

    @cached_property
    def visit_plan(self) -> DataFrame:
        return read_visit_plan(self.feeds["visit_plan"], self.config)

    @cached_property
    def products(self) -> DataFrame:
        return read_active_products(self.feeds["product_master"], self.config)

    @cached_property
    def history(self) -> DataFrame:
        source = self._order_history if self._order_history is not None else self.feeds["order_history"]
        return load_order_history(source, self.config)

    # ------------------------------------------------------------ prepare

    @cached_property
    def visits(self) -> DataFrame:
        """One visit row per in-scope shop (``latest_visit``)."""
        return prepare.latest_visit(self.feeds["visit_plan"], self.config)

    @cached_property
    def due(self) -> DataFrame:
        return prepare.due_customers(self.visits, self.config)

    @property
    def due_sales(self) -> DataFrame:
        if self._due_sales is None:
            self._due_sales = prepare.due_sales(self.feeds["sales_feed"], self.due, self.products, self.config)
        return self._due_sales

    def use_due_sales(self, df: DataFrame, stage_dir: str | None = None) -> None:
        """Continue from a staged copy of the due sales (same columns).

        With ``stage_dir``, the small tables that several stages read (customer and
        route activity, SKU categories, the candidates before the repurchase rule)
        are also written there once, instead of being recomputed by each reader.
        """
        self._due_sales = df
        self.stage_dir = stage_dir
        for name in list(self.__dict__):
            if name not in {"feeds", "config", "rules", "_due_sales", "_order_history", "stage_dir", "_ranked", "sales",
                            "quarantine", "visit_plan", "products", "history", "visits", "due"}:
                del self.__dict__[name]

    def stage_lines(self, folder: str) -> None:
        """Stage what the rules read of the due sales, and continue from there.

        The rules read the due sales a dozen times. One staged copy replaces as many joins of
        the feed, and cuts the lineage that a lost executor would otherwise recompute. What the
        visit plan says of a shop isn't repeated on each of its lines.
        """
        from order_advisor.sources.writers import stage_table

        self.stage_due(folder)
        self.use_due_sales(stage_table(self.due_sales.select(*LINE_COLUMNS), f"{folder}/due_sales"), f"{folder}/shared")

    def prepare(self, folder: str) -> None:
        """Stage the lines and the tables on shops and SKUs. None of them depends on the order history."""
        self.stage_lines(folder)
        for name in SHARED_TABLES:
            getattr(self, name)

    def use_history(self, order_history: DataFrame) -> None:
        """Suppress what this history holds. To be called before any rule is applied."""
        self._order_history = order_history

    def stage_due(self, folder: str) -> None:
        """Stage the due shops, which are few, so that their size is known to the joins with them."""
        self.__dict__["due"] = self._staged(self.due, f"{folder}/due")

    def use_candidates(self, ranked: DataFrame) -> None:
        """Continue from a staged ranking (``customer_id``, ``sku``, ``model_rank``)."""
        routes = self.profile.select("customer_id", "route")
        cands = ranked.drop("route").join(routes, "customer_id").select(*CANDIDATE_COLUMNS)
        self.__dict__["candidates"] = self._with_undated(cands)
        self._ranked = True

    def _with_undated(self, cands: DataFrame) -> DataFrame:
        """Candidates of the model and, for shops none of whose sales has a date, those of their
        route by popularity. The model learns from purchase dates, so it can't rank for them."""
        if self.rules.ranking != "als":
            return cands
        undated = self.activity.where(F.size("months") == 0).select("customer_id", "route")
        popular = model.popularity_candidates(self.route_sku, undated, self.config.popularity_slice_customers)
        return cands.unionByName(popular.select(*CANDIDATE_COLUMNS))

    def _shared(self, df: DataFrame, name: str) -> DataFrame:
        """``df`` as read by several stages: staged once when the run has a stage folder."""
        return df if self.stage_dir is None else self._staged(df, f"{self.stage_dir}/{name}")

    @staticmethod
    def _staged(df: DataFrame, folder: str) -> DataFrame:
        from order_advisor.sources.writers import stage_table

        return stage_table(df, folder)

    @cached_property
    def groups(self) -> DataFrame:
        return prepare.model_groups(self.purchases, self.config)

    @cached_property
    def purchases(self) -> DataFrame:
        """Purchase days per shop and SKU, from which both the groups and the ratings come."""
        return self._shared(model.purchase_days(self.due_sales), "purchases")

    @cached_property
    def activity(self) -> DataFrame:
        """One row per due customer: profile, tenure, months and demotion inputs."""
        carried = set(signals.SHOP_FIELDS) <= set(self.due_sales.columns)
        shops = None if carried else self.due.withColumn("segment", prepare.map_segment(F.col("potential"), self.config))
        return self._shared(signals.customer_activity(self.due_sales, shops), "customer_activity")

    @cached_property
    def customer_sku(self) -> DataFrame:
        return self._shared(signals.customer_sku_activity(self.due_sales, self.config), "customer_sku_activity")

    @cached_property
    def route_sku(self) -> DataFrame:
        return self._shared(signals.route_sku_activity(self.customer_sku), "route_sku_activity")

    @cached_property
    def profile(self) -> DataFrame:
        return signals.customer_profile(self.activity)

    @cached_property
    def segments(self) -> DataFrame:
        """The segment each customer's suggestions are capped by, per the rule set."""
        source = self.rules.segment_source
        if source == "potential":
            return self.profile.select("customer_id", "segment")
        if source == "file":
            return prepare.attach_segments(self.visits, self.feeds["customer_segments"], self.config).select(
                "customer_id", "segment"
            )
        if source == "demoted":
            return prepare.demote_nonpositive(self.activity, self.config).select("customer_id", "segment")
        raise ValueError(f"unknown segment source {source!r}")

    # ------------------------------------------------------------ signals

    @cached_property
    def categories(self) -> DataFrame:
        return self._shared(signals.sku_category(self.due_sales), "sku_category")

    @cached_property
    def trend(self) -> DataFrame:
        return signals.sales_trend(self.route_sku)

    @cached_property
    def cover(self) -> DataFrame:
        return signals.stock_cover(self.due_sales, self.feeds["branch_stock"], self.config, self.rules.stock_demand)

    @cached_property
    def weights(self) -> DataFrame:
        return signals.category_weights(self.due_sales)

    @cached_property
    def regularity(self) -> DataFrame:
        return signals.customer_regularity(self.activity, self.config)

    @cached_property
    def tenure(self) -> DataFrame:
        return signals.customer_tenure(self.activity, self.config)

    # ------------------------------------------------------------ model

    @cached_property
    def frequency(self) -> DataFrame:
        return model.attach_groups(self.purchases, self.groups)

    @cached_property
    def clusters(self) -> DataFrame:
        return model.frequency_clusters(self.frequency, self.config)

    @cached_property
    def ratings(self) -> DataFrame:
        return model.frequency_ratings(self.frequency, self.clusters)

    @cached_property
    def factors(self) -> DataFrame:
        """The fitted model that rankings and reports share."""
        return model.fit_factors(self.ratings, self.config)

    def use_model(self, factors: DataFrame) -> None:
        """Continue from a model that was fitted before."""
        self.__dict__["factors"] = factors

    @cached_property
    def model_candidates(self) -> DataFrame:
        """ALS ranking of every SKU of the group for each customer."""
        return model.rank_factors(self.factors)

    @cached_property
    def raw_candidates(self) -> DataFrame:
        """Variant ALS on raw frequencies, never-bought SKUs only, seed 42."""
        return model.rank_candidates(model.raw_frequency_ratings(self.frequency), self.config, unbought_only=True)

    @cached_property
    def popularity(self) -> DataFrame:
        return model.popularity_candidates(self.route_sku, self.profile, self.config.popularity_slice_customers)

    @cached_property
    def candidates(self) -> DataFrame:
        """Ranked (customer, SKU) candidates with the customer's route."""
        ranking = self.rules.ranking
        if ranking == "popularity":
            return self.popularity.select(*CANDIDATE_COLUMNS)
        ranked = self.model_candidates if ranking == "als" else self.raw_candidates
        return self._with_undated(ranked.join(self.profile.select("customer_id", "route"), "customer_id").select(*CANDIDATE_COLUMNS))

    # ------------------------------------------------------------ rules

    @cached_property
    def customers(self) -> DataFrame:
        """Company, branch and customer code of each due customer with sales."""
        return self.profile.select("customer_id", "company", "branch", "customer_code")

    @cached_property
    def keyed_candidates(self) -> DataFrame:
        """Candidates with the customer's company, branch and customer code, joined once
        so that the rules keyed on them need no further join."""
        return self.candidates.join(self.customers, "customer_id")

    @cached_property
    def sku_rules(self) -> dict[str, rules.Rule]:
        """The rules that look only at the route and the SKU."""
        steps = {"route_recent": rules.route_recent(signals.recent_route_skus(self.route_sku, self.config, self.rules.route_recent_days))}
        if self.rules.use_allowlist:
            steps["allowlist"] = rules.allowlist(self.feeds["sku_allowlist"])
        if self.rules.use_denylist:
            steps["denylist"] = rules.denylist(rules.default_denylist(self.feeds["product_master"], self.config))
        return steps

    @cached_property
    def customer_rules(self) -> dict[str, rules.Rule]:
        """The rules that look at the customer too, but for recent purchases."""
        steps = {"authorized": rules.authorized(self.feeds["assortment"])}
        if self.rules.use_stock_rule:
            steps["in_stock"] = rules.in_stock(self.cover)
        return steps | {"history": rules.not_in(self.history)}

    @cached_property
    def stage_names(self) -> list[str]:
        """The rules in use and the steps of the selection, in order."""
        used = {*self.sku_rules, *self.customer_rules, "repurchase"}
        return [*(name for name in RULE_ORDER if name in used), "best_per_category", "order_lines"]

    def _paired(self, change: str) -> DataFrame:
        """All candidates after the rules on SKUs were applied (``apply``) or marked (``mark``).

        A popularity ranking meets these rules before its SKUs are paired with customers.
        """
        popular = self.rules.ranking == "popularity" and not self._ranked
        df = model.popular_skus(self.route_sku) if popular else self.keyed_candidates
        for name, rule in self.sku_rules.items():
            df = rule.apply(df) if change == "apply" else rule.mark(df, name)
        if popular:
            shops = self.profile.select("customer_id", "route", "company", "branch", "customer_code")
            df = model.pair_customers(df, shops, self.config.popularity_slice_customers)
        return df

    @cached_property
    def marks(self) -> DataFrame:
        """Every candidate once, with ``passed``: the number of rules that it passes before the
        first one that it fails. Null when it passes all."""
        df, bought = self._paired("mark"), signals.recent_purchases(self.customer_sku, self.config)
        for name, rule in (self.customer_rules | {"repurchase": rules.not_in(bought)}).items():
            df = rule.mark(df, name)
        first = F.coalesce(*(F.when(F.col(name), F.lit(n)) for n, name in enumerate(self.stage_names[:-2])))
        return self._shared(df.select(*CANDIDATE_COLUMNS, first.alias("passed")), "rule_marks")

    @cached_property
    def before_repurchase(self) -> DataFrame:
        """Candidates that pass every rule but the one on recent purchases.

        Each rule only removes rows, so their order is free: a popularity ranking drops
        SKUs of a route before they are paired with its customers.
        """
        df = self._paired("apply")
        for rule in self.customer_rules.values():
            df = rule.apply(df)
        return df

    @cached_property
    def eligible_sets(self) -> tuple[DataFrame, DataFrame]:
        """(candidates before the repurchase rule, candidates after it), sharing one
        staged copy of the first."""
        before = self._shared(self.before_repurchase.select(*CANDIDATE_COLUMNS), "before_repurchase")
        bought = signals.recent_purchases(self.customer_sku, self.config)
        return before, rules.suppress_recent_purchases(before, bought)

    @cached_property
    def eligible(self) -> DataFrame:
        """Candidates that pass every rule."""
        return self.eligible_sets[1]

    @cached_property
    def category_count(self) -> DataFrame:
        return rules.category_count(self.eligible_sets[0], self.categories)

    # ------------------------------------------------------------ selection

    @cached_property
    def ranked(self) -> DataFrame:
        """Eligible candidates with category and trend rank."""
        with_cat = selection.attach_category(self.eligible, self.categories)
        return selection.attach_trend(with_cat, self.trend)

    @cached_property
    def best(self) -> DataFrame:
        return selection.best_per_category(self.ranked)

    @cached_property
    def top(self) -> DataFrame:
        weighted = selection.attach_weight(self.best, self.profile, self.weights, self.config)
        return selection.top_categories(weighted, self.config)

    @cached_property
    def capped(self) -> DataFrame:
        return selection.cap_by_segment(self.top, self.segments, self.config)

    @cached_property
    def analytics(self) -> DataFrame:
        """The analytics table: one row per (customer, chosen category)."""
        profile = self.profile.drop("segment")
        recs = (
            self.capped.join(self.category_count, "customer_id", "left")
            .join(self.regularity.select("customer_id", "regularity"), "customer_id", "left")
            .join(self.tenure.select("customer_id", "tenure"), "customer_id", "left")
            .join(profile, "customer_id", "left")
            .join(self.products, "sku", "left")
        )
        recs = recs.withColumn(
            "business_type",
            F.when(F.col("regularity") == F.lit("Irregular"), F.lit(None).cast("string")).otherwise(F.col("business_type")),
        ).withColumn("category_count", F.coalesce(F.col("category_count"), F.lit(0).cast("long")))
        return recs.select(*ANALYTICS_COLUMNS)

    @cached_property
    def order_lines(self) -> DataFrame:
        return selection.order_lines(self.analytics, self.config)

    # ------------------------------------------------------------ first orders

    @cached_property
    def new_shops(self) -> DataFrame:
        """Shops due tomorrow that have no sales yet."""
        return self.due.join(self.profile.select("customer_id"), "customer_id", "left_anti")

    @cached_property
    def first_orders(self) -> DataFrame:
        """Order lines of new shops: what their route buys most, one SKU of a category, as far as
        the rules allow it. A shop without purchases has no trend or category weights of its own."""
        skus = model.popular_skus(self.route_sku)
        for rule in self.sku_rules.values():
            skus = rule.apply(skus)
        keys = self.new_shops.select("customer_id", "route", "company", "branch", "customer_code")
        cands = model.pair_customers(skus, keys, self.config.popularity_slice_customers)
        for rule in self.customer_rules.values():
            cands = rule.apply(cands)
        best = selection.best_per_category(selection.attach_category(cands, self.categories).withColumn("trend_rank", F.lit(0)))
        order = Window.partitionBy("customer_id").orderBy("model_rank")
        segments = self.new_shops.select("customer_id", prepare.map_segment(F.col("potential"), self.config).alias("segment"))
        chosen = selection.cap_by_segment(best.withColumn("rank", F.row_number().over(order)), segments, self.config)
        shops = self.new_shops.select("customer_id", "company", "branch", "customer_code", "module")
        return selection.order_lines(chosen.join(shops, "customer_id"), self.config)

    # ------------------------------------------------------------ reports

    @cached_property
    def decided(self) -> DataFrame:
        """Every candidate with the number of ``stage_names`` that it passed."""
        eligible, n_rules = self.marks.where("passed is null").drop("passed"), len(self.stage_names) - 2
        ranked = selection.attach_trend(selection.attach_category(eligible, self.categories), self.trend)
        best = self._shared(selection.best_per_category(ranked), "best")
        top = selection.top_categories(selection.attach_weight(best, self.profile, self.weights, self.config), self.config)
        chosen = selection.cap_by_segment(top, self.segments, self.config).select("customer_id", "sku", F.lit(1).alias("chosen"))
        steps = best.select("customer_id", "sku").join(chosen, ["customer_id", "sku"], "left").select(
            "customer_id", "sku", (F.coalesce("chosen", F.lit(0)) + 1).alias("steps")
        )
        selected = eligible.join(steps, ["customer_id", "sku"], "left").select(
            *CANDIDATE_COLUMNS, (F.coalesce("steps", F.lit(0)) + n_rules).alias("passed")
        )
        return self.marks.where("passed is not null").unionByName(selected)

    @cached_property
    def funnel(self) -> DataFrame:
        return reports.rule_funnel(self.decided, self.stage_names)

    @cached_property
    def outcomes(self) -> DataFrame:
        """Every due shop with the SKUs of its route, and what became of each."""
        return reports.pair_outcomes(self.decided, self.stage_names).unionByName(
            self.new_shops.select("customer_id", "route", F.lit("no_sales").alias("outcome")), allowMissingColumns=True
        )
