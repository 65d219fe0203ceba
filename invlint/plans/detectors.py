"""The fourteen issue detectors of the rule pack, as DataFrame plans over the entity tables.

Each detector takes the mapping of loaded tables (see ``invlint.sources.tables``) and returns one
row per finding, its last column ``issue_description``. Flags follow the rule pack: active is
exactly ``is_active = 1`` and inactive exactly ``is_active = 0``; NULL is neither.

``DETECTORS`` keeps them in their canonical order; snapshot, summary and ranking jobs are driven
by it, so adding a rule is one entry there.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping
from dataclasses import dataclass, field
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from invlint.functions.parsing import age_millis, lenient_real, parse_instant, whole_days
from invlint.functions.text import full_id, short_id
from invlint.operators.checks import (
    attribute_mismatch,
    broken_reference_reason,
    duplicate_values,
    max_measure_is_zero,
    referenced_status,
    union_all,
    unreferenced,
)

Tables = Mapping[str, DataFrame]

DEFAULT_AS_OF = "2026-07-01T00:00:00Z"
# Item types that must have a vendor link.
VENDOR_ITEM_TYPES = ("Stocked", "Serialized", "Lot Tracked", "Non-Stocked")
# Order statuses that count as open.
OPEN_STATUSES = ("Draft", "Issued", "Partial")
STALE_DRAFT_DAYS = 30


@dataclass(frozen=True)
class Options:
    """Detector parameters; the defaults are the rule pack's constants."""

    as_of: datetime | str = DEFAULT_AS_OF
    max_age_days: int = STALE_DRAFT_DAYS
    item_types: tuple[str, ...] = VENDOR_ITEM_TYPES
    open_statuses: tuple[str, ...] = OPEN_STATUSES


DEFAULT_OPTIONS = Options()


def _active(c: str = "is_active"):
    return F.col(c) == 1


def _described(df: DataFrame, text: str) -> DataFrame:
    return df.withColumn("issue_description", F.lit(text))


def products_missing_cost(t: Tables, o: Options = DEFAULT_OPTIONS) -> DataFrame:
    """Active products whose highest vendor cost is absent or zero."""
    products = t["products"].where(_active()).select(
        "product_id", "name", "sku", "item_type", "is_active"
    )
    costs = t["vendor_items"].select("product_id", lenient_real("cost").alias("cost"))
    found = max_measure_is_zero(products, costs, "product_id", F.col("cost"), "max_vendor_cost")
    return _described(
        found.select("product_id", "name", "sku", "item_type", "is_active", "max_vendor_cost"),
        "No vendor cost defined",
    )


def _duplicate_names(df: DataFrame, id_col: str, cols: list[str], text: str) -> DataFrame:
    found = duplicate_values(df.select(id_col, *cols), "name")
    return _described(found.select(id_col, *cols, "duplicate_count"), text)


def products_duplicate_names(t: Tables, o: Options = DEFAULT_OPTIONS) -> DataFrame:
    """Every product whose exact name is shared with another product, with the group size."""
    return _duplicate_names(
        t["products"],
        "product_id",
        ["name", "sku", "item_type", "is_active", "last_modified_date_time"],
        "Duplicate product name",
    )


def products_no_vendor(t: Tables, o: Options = DEFAULT_OPTIONS) -> DataFrame:
    """Active products of a stock-keeping type that no vendor item links to."""
    products = t["products"].where(_active() & F.col("item_type").isin(*o.item_types))
    found = unreferenced(products, t["vendor_items"], "product_id")
    return _described(
        found.select("product_id", "name", "sku", "item_type", "is_active"), "No vendor linked"
    )


def _active_parent_boms(t: Tables) -> DataFrame:
    parents = t["products"].where(_active()).select(
        F.col("product_id").alias("parent_product_id"), F.col("name").alias("parent_name")
    )
    boms = t["item_boms"].select(
        "item_bom_id", F.col("product_id").alias("parent_product_id"), "child_product_id"
    )
    return boms.join(parents, "parent_product_id", "inner")


def products_orphaned_boms(t: Tables, o: Options = DEFAULT_OPTIONS) -> DataFrame:
    """BOM rows of active parents whose component is missing or inactive."""
    rows = referenced_status(
        _active_parent_boms(t),
        t["products"],
        "child_product_id",
        "product_id",
        {"name": "child_name"},
        flag_alias="child_is_active",
    )
    reason = broken_reference_reason(
        F.col("_found"), F.col("child_is_active"), "Child product deleted", "Child product inactive"
    )
    return rows.withColumn("issue_description", reason).where(
        F.col("issue_description").isNotNull()
    ).select(
        "item_bom_id",
        "parent_product_id",
        "parent_name",
        "child_product_id",
        "child_name",
        "child_is_active",
        "issue_description",
    )


def products_inactive_in_active_boms(t: Tables, o: Options = DEFAULT_OPTIONS) -> DataFrame:
    """Inactive products still used as components by active parents.

    ``bom_usage_count`` counts BOM rows; ``used_in_products`` joins the distinct parent names in
    code-point order. Usage is pre-aggregated per (component, parent name) before the final
    grouping, so a very common component never ships its raw BOM rows to one task.
    """
    usage = (
        _active_parent_boms(t)
        .groupBy("child_product_id", "parent_name")
        .agg(F.count(F.lit(1)).alias("_rows"))
    )
    per_child = usage.groupBy("child_product_id").agg(
        F.sum("_rows").alias("bom_usage_count"),
        F.expr("listagg(parent_name, ',') WITHIN GROUP (ORDER BY parent_name)").alias(
            "used_in_products"
        ),
    )
    inactive = t["products"].where(F.col("is_active") == 0).select(
        "product_id", "name", "sku", "is_active"
    )
    found = inactive.join(
        per_child.withColumnRenamed("child_product_id", "product_id"), "product_id", "inner"
    )
    return _described(
        found.select(
            "product_id",
            "name",
            "sku",
            "is_active",
            F.col("bom_usage_count").cast("bigint").alias("bom_usage_count"),
            "used_in_products",
        ),
        "Inactive but used in active BOMs",
    )


def products_inconsistent_units(t: Tables, o: Options = DEFAULT_OPTIONS) -> DataFrame:
    """BOM rows whose unit differs from the component's standard unit (a multiset)."""
    products = t["products"]
    children = products.select(
        F.col("product_id").alias("child_product_id"),
        F.col("name").alias("_child_name"),
        "standard_uom_name",
    )
    parents = products.select(
        F.col("product_id").alias("_parent_id"), F.col("name").alias("parent_product")
    )
    boms = t["item_boms"].where(F.col("uom_name").isNotNull()).select(
        F.col("product_id").alias("_parent_id"), "child_product_id", F.col("uom_name").alias("bom_uom_name")
    )
    found = (
        boms.join(children, "child_product_id", "inner")
        .where(attribute_mismatch(F.col("standard_uom_name"), F.col("bom_uom_name")))
        .join(parents, "_parent_id", "inner")
    )
    return _described(
        found.select(
            F.col("child_product_id").alias("product_id"),
            F.col("_child_name").alias("name"),
            "standard_uom_name",
            "bom_uom_name",
            "parent_product",
        ),
        "UOM mismatch between product and BOM",
    )


def vendors_no_products(t: Tables, o: Options = DEFAULT_OPTIONS) -> DataFrame:
    """Vendors that no vendor item links to, whatever their activity."""
    found = unreferenced(t["vendor_accounts"], t["vendor_items"], "vendor_id")
    return _described(
        found.select("vendor_id", "name", "vendor_code", "is_active", "last_modified_date_time"),
        "No products linked",
    )


def vendors_duplicate_names(t: Tables, o: Options = DEFAULT_OPTIONS) -> DataFrame:
    """Every vendor whose exact name is shared with another vendor, with the group size."""
    return _duplicate_names(
        t["vendor_accounts"],
        "vendor_id",
        ["name", "vendor_code", "is_active", "last_modified_date_time"],
        "Duplicate vendor name",
    )


def customers_duplicate_names(t: Tables, o: Options = DEFAULT_OPTIONS) -> DataFrame:
    """Every customer whose exact name is shared with another customer, with the group size."""
    return _duplicate_names(
        t["customers"],
        "customer_id",
        ["name", "customer_code", "is_active", "last_modified_date_time"],
        "Duplicate customer name",
    )


def customers_no_orders(t: Tables, o: Options = DEFAULT_OPTIONS) -> DataFrame:
    """Customers that no sales order names, whatever its status or date."""
    found = unreferenced(t["customers"], t["sales_orders"], "customer_id")
    return _described(
        found.select("customer_id", "name", "customer_code", "is_active", "last_modified_date_time"),
        "No order history",
    )


def _stale_side(
    orders: DataFrame, id_col: str, party_ref: str, parties: DataFrame, party_id: str,
    order_type: str, o: Options,
) -> DataFrame:
    age = age_millis(parse_instant("order_date"), o.as_of)
    drafts = (
        orders.where(F.col("status") == "Draft")
        .withColumn("_age_ms", age)
        .where(F.col("_age_ms") > F.lit(o.max_age_days * 86_400_000))
    )
    names = parties.select(F.col(party_id).alias(party_ref), F.col("name").alias("counterparty_name"))
    joined = drafts.join(names, party_ref, "left")
    return joined.select(
        F.col(id_col).alias("order_id"),
        F.lit(order_type).alias("order_type"),
        "order_number",
        "status",
        "order_date",
        "counterparty_name",
        whole_days(F.col("_age_ms")).alias("days_old"),
    )


def orders_stale_draft(t: Tables, o: Options = DEFAULT_OPTIONS) -> DataFrame:
    """Draft purchase and sales orders older than ``max_age_days`` at ``as_of``."""
    po = _stale_side(
        t["purchase_orders"], "purchase_order_id", "vendor_id", t["vendor_accounts"], "vendor_id", "PO", o
    )
    so = _stale_side(
        t["sales_orders"], "sales_order_id", "customer_id", t["customers"], "customer_id", "SO", o
    )
    return _described(union_all([po, so]), f"Draft order older than {o.max_age_days} days")


def _orphaned_side(
    lines: DataFrame, line_id: str, header_ref: str, headers: DataFrame, header_id: str,
    products: DataFrame, order_type: str, o: Options,
) -> DataFrame:
    open_headers = headers.where(F.col("status").isin(*o.open_statuses)).select(
        F.col(header_id).alias(header_ref), "order_number", "status"
    )
    on_open = lines.select(line_id, header_ref, "product_id").join(open_headers, header_ref, "inner")
    rows = referenced_status(
        on_open, products, "product_id", "product_id",
        {"name": "product_name"}, flag_alias="product_is_active",
    )
    reason = broken_reference_reason(
        F.col("_found"), F.col("product_is_active"), "Product deleted", "Product inactive"
    )
    return rows.withColumn("issue_description", reason).where(
        F.col("issue_description").isNotNull()
    ).select(
        F.col(line_id).alias("line_id"),
        F.lit(order_type).alias("order_type"),
        "order_number",
        "status",
        "product_id",
        "product_name",
        "product_is_active",
        "issue_description",
    )


def orders_orphaned_lines(t: Tables, o: Options = DEFAULT_OPTIONS) -> DataFrame:
    """Lines of open purchase and sales orders whose product is missing or inactive."""
    po = _orphaned_side(
        t["purchase_order_lines"], "purchase_order_line_id", "purchase_order_id",
        t["purchase_orders"], "purchase_order_id", t["products"], "PO", o,
    )
    so = _orphaned_side(
        t["sales_order_lines"], "sales_order_line_id", "sales_order_id",
        t["sales_orders"], "sales_order_id", t["products"], "SO", o,
    )
    return union_all([po, so])


def _matched_stock(t: Tables, lines: DataFrame, location_filter=None) -> DataFrame:
    products = t["products"].select("product_id", F.col("name").alias("product_name"), "sku")
    locations = t["locations"]
    if location_filter is not None:
        locations = locations.where(location_filter)
    locations = locations.select(
        "location_id", F.col("name").alias("location_name"), F.col("is_active").alias("location_is_active")
    )
    return lines.join(locations, "location_id", "inner").join(products, "product_id", "inner")


def inventory_negative_stock(t: Tables, o: Options = DEFAULT_OPTIONS) -> DataFrame:
    """Stock lines at a known product and location whose quantity reads below zero."""
    lines = t["inventory_lines"].withColumn("quantity_on_hand", lenient_real("quantity_on_hand"))
    found = _matched_stock(t, lines.where(F.col("quantity_on_hand") < 0))
    return _described(
        found.select(
            "inventory_line_id", "product_id", "product_name", "sku",
            "location_id", "location_name", "quantity_on_hand",
        ),
        "Negative stock quantity",
    )


def inventory_phantom_stock(t: Tables, o: Options = DEFAULT_OPTIONS) -> DataFrame:
    """Positive stock at a known product and an inactive location."""
    lines = t["inventory_lines"].withColumn("quantity_on_hand", lenient_real("quantity_on_hand"))
    found = _matched_stock(t, lines.where(F.col("quantity_on_hand") > 0), F.col("is_active") == 0)
    return _described(
        found.select(
            "inventory_line_id", "product_id", "product_name", "sku",
            "location_id", "location_name", "location_is_active", "quantity_on_hand",
        ),
        "Stock in inactive location",
    )


# Report order of the three duplicate-name detectors: name ascending, then the last-modified
# text descending with NULL lowest, then the record id to make ties deterministic.
def _name_order(id_col: str) -> Callable[[], tuple]:
    def order() -> tuple:
        return (F.col("name").asc(), F.col("last_modified_date_time").desc_nulls_last(), F.col(id_col))

    return order


@dataclass(frozen=True)
class Detector:
    """A rule: its view name, its plan, the tables it reads and its report order (if any).

    Snapshots store findings unsorted; only direct reports apply ``order``.
    """

    name: str
    run: Callable[[Tables, Options], DataFrame]
    inputs: tuple[str, ...]
    order: Callable[[], tuple] | None = field(default=None)


# Canonical order of the rule pack's detectors.
DETECTORS: tuple[Detector, ...] = (
    Detector("products_missing_cost", products_missing_cost, ("products", "vendor_items")),
    Detector(
        "products_duplicate_names", products_duplicate_names, ("products",), _name_order("product_id")
    ),
    Detector("products_no_vendor", products_no_vendor, ("products", "vendor_items")),
    Detector("products_orphaned_boms", products_orphaned_boms, ("item_boms", "products")),
    Detector("products_inactive_in_active_boms", products_inactive_in_active_boms, ("products", "item_boms")),
    Detector("products_inconsistent_units", products_inconsistent_units, ("products", "item_boms")),
    Detector("vendors_no_products", vendors_no_products, ("vendor_accounts", "vendor_items")),
    Detector(
        "vendors_duplicate_names", vendors_duplicate_names, ("vendor_accounts",), _name_order("vendor_id")
    ),
    Detector(
        "customers_duplicate_names", customers_duplicate_names, ("customers",), _name_order("customer_id")
    ),
    Detector("customers_no_orders", customers_no_orders, ("customers", "sales_orders")),
    Detector(
        "orders_stale_draft", orders_stale_draft,
        ("purchase_orders", "vendor_accounts", "sales_orders", "customers"),
    ),
    Detector(
        "orders_orphaned_lines", orders_orphaned_lines,
        ("purchase_order_lines", "purchase_orders", "sales_order_lines", "sales_orders", "products"),
    ),
    Detector("inventory_negative_stock", inventory_negative_stock, ("inventory_lines", "products", "locations")),
    Detector("inventory_phantom_stock", inventory_phantom_stock, ("inventory_lines", "products", "locations")),
)

DETECTOR_NAMES: tuple[str, ...] = tuple(d.name for d in DETECTORS)
BY_NAME: dict[str, Detector] = {d.name: d for d in DETECTORS}


def _each_id(df: DataFrame, change: Callable[[str], Column]) -> DataFrame:
    return df.withColumns({c: change(c) for c in df.columns if c.endswith("_id")})


def run_detector(
    name: str, tables: Tables, options: Options = DEFAULT_OPTIONS, ordered: bool = True, short_ids: bool = False
) -> DataFrame:
    """Findings of one detector by name, in report order when ``ordered`` and it has one.

    Ids make up most of what the rules' joins move. With ``short_ids`` they are joined in a shorter form,
    which moves less and takes more CPU; it suits findings that are stored, not joined further.
    """
    detector = BY_NAME[name]
    if short_ids:
        found = _each_id(detector.run({t: _each_id(tables[t], short_id) for t in detector.inputs}, options), full_id)
    else:
        found = detector.run(tables, options)
    return found.orderBy(*detector.order()) if ordered and detector.order else found


def finding_record_id(name: str, findings: DataFrame):
    """The identifying column of a finding: the first column, prefixed ``PO:``/``SO:`` for orders."""
    first = F.col(findings.columns[0])
    if "order_type" in findings.columns and name.startswith("orders_"):
        return F.concat(F.col("order_type"), F.lit(":"), first)
    return first
