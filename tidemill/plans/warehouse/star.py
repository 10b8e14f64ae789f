"""Star schema interface for reports, backed by stored tables or computed from the sources."""

from collections.abc import Mapping
from dataclasses import dataclass
from typing import Protocol

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidemill.operators.joins import lookup, lookup_size_aware
from tidemill.plans.warehouse import dimensions, facts
from tidemill.plans.warehouse.storage import BULK_ITEMS, ITEMS, ORDERS, read_full_table
from tidemill.workspace import materialize

# Order measures that require another source, as (columns, source table, function that adds them).
_ORDER_MEASURE_GROUPS = (
    (
        {*facts.PAYMENT_MEASURES, "primary_payment_type_sk"},
        "order_payments",
        facts.with_payments,
    ),
    (set(facts.ITEM_MEASURES), "order_items", facts.with_items),
    (set(facts.REVIEW_MEASURES), "order_reviews", facts.with_reviews),
)


class Star(Protocol):
    """Interface for selecting columns from the warehouse tables."""

    def select(self, table: str, *columns: str) -> DataFrame:
        """Select columns from a fact table or the customer, product or seller dimension."""

    def items_of(self, orders: DataFrame, *columns: str) -> DataFrame:
        """Select item ``columns`` and inner join them to ``orders``, rows of the order fact table."""


@dataclass(frozen=True)
class StoredStar:
    """A star schema backed by stored warehouse tables."""

    stored: Mapping[str, DataFrame]

    @property
    def tables(self) -> dict[str, DataFrame]:
        """The six dimensions and two fact tables, keyed by name."""
        table_names = (name for name in self.stored if name != BULK_ITEMS)
        return {name: read_full_table(self.stored, name) for name in table_names}

    def select(self, table: str, *columns: str) -> DataFrame:
        """See :meth:`Star.select`."""
        return read_full_table(self.stored, table).select(*columns)

    def items_of(self, orders: DataFrame, *columns: str) -> DataFrame:
        """See :meth:`Star.items_of`. Uses a bucketed join; only bulk orders are shuffled."""
        items = self.stored[ITEMS].select("order_id", *columns).join(orders, "order_id")
        if BULK_ITEMS not in self.stored:
            return items
        bulk_items = self.stored[BULK_ITEMS].select("order_id", *columns)
        bulk_order_ids = materialize(bulk_items.select("order_id").distinct())
        bulk_orders = materialize(
            lookup_size_aware(orders, bulk_order_ids, "order_id", "left_semi")
        )
        return items.unionByName(
            lookup_size_aware(bulk_items, bulk_orders, "order_id", "inner")
        )

    def during(self, date_filter: Column | str) -> "StoredStar":
        """Return the warehouse filtered to purchase dates that match a ``dim_date`` predicate.

        Dynamic partition pruning limits the scan to the matching years. The date dimension has
        one row per day and is bounded by four-digit years, so it is safe to broadcast.
        """
        join_keys = ["purchase_date_sk", facts.PURCHASE_YEAR]
        matching_dates = F.broadcast(
            self.stored["dim_date"].filter(date_filter).select("date_sk", "year")
        )
        tables = dict(self.stored)
        for name in tables.keys() & {ORDERS, ITEMS, BULK_ITEMS}:
            filtered_df = tables[name].join(
                matching_dates.toDF(*join_keys), join_keys, "left_semi"
            )
            tables[name] = filtered_df.select(*tables[name].columns)
        return StoredStar(tables)


@dataclass(frozen=True)
class VirtualStar:
    """A star schema computed on demand from the sources, so reports can run without a refresh.

    Natural keys replace the surrogate keys of the non-static dimensions. They give the same join
    results and avoid a sort. Only the sources needed for the requested columns are read.
    """

    sources: Mapping[str, DataFrame]

    def select(self, table: str, *columns: str) -> DataFrame:
        """See :meth:`Star.select`."""
        match table:
            case "fact_orders":
                df = self._orders(set(columns))
            case "fact_order_items":
                df = self._items(set(columns))
            case "dim_customer":
                df = _with_natural_keys(self.sources["shop_customers"], "customer")
            case "dim_seller":
                df = _with_natural_keys(self.sources["sellers"], "seller")
            case "dim_product":
                product_sources = (
                    self.sources["products"],
                    self.sources["category_translations"],
                )
                df = _with_natural_keys(
                    dimensions.enrich_products(*product_sources), "product"
                )
            case _:
                raise KeyError(table)
        return df.select(*columns)

    def items_of(self, orders: DataFrame, *columns: str) -> DataFrame:
        """See :meth:`Star.items_of`."""
        return lookup(
            self.select(ITEMS, "order_id", *columns), orders, "order_id", "inner"
        )

    def _orders(self, required_columns: set[str]) -> DataFrame:
        headers = facts.build_order_headers(
            self.sources["shop_orders"], required_columns
        )
        orders = _with_natural_keys(headers, "customer")
        for measure_columns, source_table, add_measures in _ORDER_MEASURE_GROUPS:
            if measure_columns & required_columns:
                orders = add_measures(orders, self.sources[source_table])
        return orders

    def _items(self, required_columns: set[str]) -> DataFrame:
        items = _with_natural_keys(self.sources["order_items"], "product", "seller")
        if required_columns.intersection(facts.ORDER_CONTEXT):
            return facts.with_order_context(
                items, self._orders(set(facts.ORDER_CONTEXT))
            )
        return items


def _with_natural_keys(df: DataFrame, *entities: str) -> DataFrame:
    return df.withColumns(
        {f"{entity}_sk": F.col(f"{entity}_id") for entity in entities}
    )
