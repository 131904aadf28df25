"""Analytics queries over a directory of landing tables."""

from pyspark.sql import DataFrame, SparkSession

from orderlake.analytics import (
    baskets,
    customers,
    identity,
    orders,
    products,
    returns,
    sales,
)
from orderlake.plans.marts import DAILY_SALES
from orderlake.plans.star import LandingStar
from orderlake.schemas import DIMENSIONS


def sales_cube(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Aggregate sales by week, category and city with all subtotals, for dashboards.

    ``level`` is the grouping id, a bitmask of the rolled-up dimensions: 4 for week, 2 for category and 1 for city.
    It distinguishes subtotal nulls from nulls in the data.
    """
    return sales.build_sales_cube(LandingStar(spark, sf_dir).sales(*DIMENSIONS))


def weekly_category_leaders(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the top ten products by revenue per category and week, with revenue share and prior-week rank."""
    return sales.rank_weekly_top_products(LandingStar(spark, sf_dir).sales("products"))


def revenue_trend(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return gap-filled daily revenue per category, with moving average, month-to-date and prior-week values."""
    star = LandingStar(spark, sf_dir)
    return sales.compute_revenue_trend(
        DAILY_SALES.aggregate(star.sales("products")), star.calendar("orders")
    )


def weekly_revenue_bridge(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Decompose each category's week-over-week revenue change into volume, price, and started or stopped products."""
    return sales.compute_revenue_bridge(LandingStar(spark, sf_dir).sales("products"))


def daily_sales_restatements(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Break down daily sales by batch to show how late-arriving orders restated each total."""
    return sales.compute_restatements(LandingStar(spark, sf_dir).sales("products"))


def order_status_rates(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Summarize cancelled and unknown-status orders, which the marts exclude, by category and city."""
    star = LandingStar(spark, sf_dir)
    return sales.compute_status_rates(
        star.enrich(star.unique_orders(newest=True), *DIMENSIONS)
    )


def product_abc_classes(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Classify each product with positive revenue as A, B or C by cumulative revenue share.

    A product is A if higher-ranked products account for under 80% of revenue, B if under 95%, and C otherwise.
    """
    return products.assign_abc_classes(LandingStar(spark, sf_dir).sales())


def catalogue_price_gaps(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute discounts and overcharges relative to the catalogue price as of the order date."""
    star = LandingStar(spark, sf_dir)
    return products.compute_price_gaps(star.sales(), star.dimension("products"))


def order_value_outliers(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Find sales whose value is an outlier for the product, such as pricing errors and bulk orders.

    A sale is flagged if it is more than five interquartile ranges below Q1 or above Q3 for a product with at
    least 20 sales.
    """
    return products.find_value_outliers(LandingStar(spark, sf_dir).sales())


def repeat_purchase_gaps(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute repeat buyer counts and days between purchases for each product."""
    return products.compute_repeat_purchase_gaps(LandingStar(spark, sf_dir).sales())


def price_elasticity(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Estimate each category's price elasticity of demand from daily units and catalogue prices.

    An elasticity of -1.5 means that a 1% higher price is associated with 1.5% fewer units. It is null if no
    product in the category changed price.
    """
    star = LandingStar(spark, sf_dir)
    return products.estimate_price_elasticity(star.sales(), star.dimension("products"))


def return_matching(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Match each return, which cleaning drops, to its most likely original purchase.

    The match is the same customer's latest prior purchase of the product within 30 days. Multiple returns may
    match the same purchase.
    """
    star = LandingStar(spark, sf_dir)
    return returns.match_returns_to_purchases(
        returns.find_returns(star.raw("orders")), star.sales()
    )


def product_net_revenue(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute product revenue net of re-sent duplicates, later cancellations and returns."""
    star = LandingStar(spark, sf_dir)
    return returns.net_revenue(
        star.unique_orders(newest=True), returns.find_returns(star.raw("orders"))
    )


def double_submitted_orders(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Find orders likely submitted twice under different ids, which deduplication by id cannot catch.

    An order is flagged if it follows one with the same customer, product and quantity within 60 seconds.
    """
    return orders.find_double_submissions(
        LandingStar(spark, sf_dir).unique_orders(newest=False)
    )


def order_sessions(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each customer's shopping sessions with order counts and revenue.

    A session ends after more than 30 minutes without an order. Orders are deduplicated, keeping the record from
    the latest batch.
    """
    return orders.sessionize_orders(
        LandingStar(spark, sf_dir).unique_orders(newest=True)
    )


def customer_rfm_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Score each buyer from 1 to 5 on recency, frequency and monetary value (RFM)."""
    star = LandingStar(spark, sf_dir)
    return customers.compute_rfm_scores(star.sales(), star.last_day())


def cohort_retention(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute weekly retention and revenue for cohorts defined by the week of first purchase."""
    return customers.compute_cohort_retention(LandingStar(spark, sf_dir).sales())


def rolling_active_customers(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count rolling seven-day active (new, retained or returning) and lapsed customers for each day.

    Retained customers also bought in the previous seven-day window, new customers first bought in the current one,
    and all other active customers are returning. Lapsed customers bought in the previous window but not this one.
    """
    star = LandingStar(spark, sf_dir)
    return customers.compute_rolling_active_customers(
        star.sales(), star.calendar("orders")
    )


def dormant_customers(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Find current customers who never bought or have lapsed, with contact details for win-back campaigns.

    A customer in the latest snapshot is considered lapsed after 14 days without a purchase.
    """
    star = LandingStar(spark, sf_dir)
    return customers.find_dormant_customers(
        star.dimension("customers"), star.sales(), star.last_day("customers")
    )


def signup_conversion(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute conversion rate and days to first completed order by sign-up week and city."""
    star = LandingStar(spark, sf_dir)
    return customers.compute_signup_conversion(
        star.members("customers", newest=False), star.sales(), star.first_day()
    )


def similar_customer_accounts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Find pairs of likely duplicate accounts by fuzzy name matching within each city.

    Names match if, ignoring case, they are equal or differ by one insertion, deletion or substitution.
    """
    return identity.find_similar_accounts(
        LandingStar(spark, sf_dir).members("customers", newest=True)
    )


def customer_identity_clusters(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Cluster accounts into identities by shared email address, with each identity's lifetime revenue.

    Links are transitive and span snapshot dates. The identity id is the lowest customer id in the cluster.
    """
    star = LandingStar(spark, sf_dir)
    return identity.resolve_identities(star.dimension("customers"), star.sales())


def product_affinity(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Find product pairs bought in the same basket, with confidence and lift, for cross-selling.

    A pair must occur in at least three baskets. A lift above 1 means it occurs more often than expected by chance.
    """
    return baskets.compute_product_affinity(LandingStar(spark, sf_dir).sales())


def frequent_product_sets(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Find frequent itemsets of two to four products as candidates for bundles.

    An itemset must occur in at least ten baskets. ``support`` is the fraction of all baskets that contain it.
    """
    return baskets.find_frequent_itemsets(LandingStar(spark, sf_dir).sales())


def product_network_rank(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Rank products by centrality in the co-purchase graph.

    ``score`` is the weighted PageRank after 20 iterations with a damping factor of 0.85. Scores sum to 1.
    """
    return baskets.compute_product_pagerank(LandingStar(spark, sf_dir).sales())
