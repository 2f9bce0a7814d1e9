"""Discount campaigns and the impact of discounts on profit."""

from __future__ import annotations

from dataclasses import dataclass
from decimal import Decimal, InvalidOperation

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillbook.functions.calendar import order_year
from tillbook.functions.labels import profit_category
from tillbook.functions.money import exact_sum, mean_discount, money_totals, share_pct
from tillbook.operators.lookup import flag_members, lookup
from tillbook.plans.joins import with_attributes
from tillbook.runtime.scratch import materialize, materialize_if_large
from tillbook.runtime.sizes import is_small
from tillbook.schema import FRACTION_TYPE, Star

MAX_DISCOUNT = Decimal("99.99")


@dataclass(frozen=True)
class Campaign:
    """An `amount` to add to the discount of all lines of one category sold to one region's customers."""

    category: str = "Technology"
    region: str = "West"
    amount: Decimal = Decimal("0.05")

    def __post_init__(self) -> None:
        if not isinstance(self.amount, Decimal) or self.amount != round(self.amount, 2):
            raise ValueError("a campaign's amount is a Decimal with at most two places")

    @classmethod
    def parse(cls, text: str) -> Campaign:
        """A campaign from its category, region and amount, such as 'Technology,West,0.05'."""
        category, region, amount = text.split(",")
        try:
            return cls(category, region, Decimal(amount))
        except InvalidOperation as error:
            raise ValueError(f"{amount!r} is not an amount") from error

    def products(self, star: Star) -> DataFrame:
        category_products = star.products.filter(F.col("category") == self.category)
        return materialize_if_large(
            category_products.select("product_id", "sub_category")
        )

    def customers(self, star: Star) -> DataFrame:
        region = star.regions.filter(F.col("region_name") == self.region)
        return materialize_if_large(
            lookup(star.customers, region, "region_id", "left_semi").select(
                "customer_id"
            )
        )

    def reached(self, star: Star, lines: DataFrame) -> DataFrame:
        """Filter `lines` to those eligible for the campaign and add their `sub_category`."""
        return _filter_by_products_and_customers(
            lines, self.products(star), self.customers(star), star
        )


def filter_overflow_candidates(lines: DataFrame, campaign: Campaign) -> DataFrame:
    """Keep lines whose discount would overflow with the campaign's amount. File statistics usually prune all files."""
    lower_bound = -MAX_DISCOUNT - campaign.amount
    upper_bound = MAX_DISCOUNT - campaign.amount
    return lines.filter(
        ~F.col("discount").between(
            max(lower_bound, -MAX_DISCOUNT), min(upper_bound, MAX_DISCOUNT)
        )
    )


def would_overflow(star: Star, campaign: Campaign) -> bool:
    """Return whether applying the campaign would overflow the discount column."""
    candidates = filter_overflow_candidates(star.sales_orders, campaign).select(
        "customer_id", "product_id"
    )
    return not candidates.isEmpty() and not campaign.reached(star, candidates).isEmpty()


def apply_campaign_discount(
    star: Star, campaign: Campaign, lines: DataFrame
) -> DataFrame:
    """Return all `lines` with the campaign applied. Null discounts stay null; sales and profit aren't recalculated.

    If the campaign's products and customers cannot be broadcast, eligible row ids are first computed from
    a three-column projection. Full rows are then shuffled at most once, on a join key that isn't skewed.
    """
    products = campaign.products(star).select("product_id")
    customers = campaign.customers(star)
    if is_small(products) and is_small(customers):
        flagged = flag_members(lines, products, "product_id", "_in_category")
        flagged = flag_members(flagged, customers, "customer_id", "_in_region")
        is_eligible = F.col("_in_category") & F.col("_in_region")
    else:
        eligible_lines = _filter_by_products_and_customers(
            lines.select("row_id", "customer_id", "product_id"),
            products,
            customers,
            star,
        )
        flagged = lines.join(
            materialize(eligible_lines.selectExpr("row_id", "true as _reached")),
            "row_id",
            "left",
        )
        is_eligible = F.col("_reached")
    new_discount = (
        F.col("discount") + F.when(is_eligible, campaign.amount).otherwise(0)
    ).cast(FRACTION_TYPE)
    return flagged.withColumn("discount", new_discount).selectExpr(*lines.columns)


def discount_campaign_report(star: Star, campaign: Campaign) -> DataFrame:
    """Summarize a campaign's eligible lines by year and sub-category, with its cost based on list price."""
    eligible_lines = campaign.reached(
        star, star.sales_orders.filter("discount is not null")
    )
    list_price = F.expr("if(discount < 1, double(sales) / double(1 - discount), null)")
    return eligible_lines.groupBy(order_year(), "sub_category").agg(
        F.count("*").alias("line_count"),
        F.count_distinct("customer_id").alias("customer_count"),
        mean_discount().alias("avg_discount_before"),
        mean_discount(F.col("discount") + campaign.amount).alias("avg_discount_after"),
        exact_sum("profit").alias("total_profit"),
        (F.sum(list_price) * float(campaign.amount)).alias("implied_cost"),
    )


def discount_profit_bands(star: Star) -> DataFrame:
    """Return the distribution of lines across the five profit bands for each category and discount level."""
    band_totals = (
        with_attributes(star, ["category"])
        .groupBy(
            "category",
            "discount",
            profit_category(F.col("profit")).alias("profit_category"),
        )
        .agg(F.count("*").alias("line_count"), *money_totals())
    )
    group_line_count = F.sum("line_count").over(
        Window.partitionBy("category", "discount")
    )
    return band_totals.withColumn(
        "share_pct", share_pct(F.col("line_count"), group_line_count)
    )


def _filter_by_products_and_customers(
    lines: DataFrame, products: DataFrame, customers: DataFrame, star: Star
) -> DataFrame:
    """Keep the lines that match both `products` and `customers`."""
    category_lines = lookup(lines, products, "product_id", keys_from=star.sales_orders)
    return lookup(
        category_lines,
        customers,
        "customer_id",
        "left_semi",
        keys_from=star.sales_orders,
    )
