"""Cross-detector reports: stock netting, per-product issue matrix, scorecard, estimates, samples.

Every report aggregates before it joins: findings are reduced to one row per (record,
detector) and stock lines to one row per product before meeting the products table, so a hot
product or a detector with millions of findings is combined map-side, never gathered whole.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from invlint.functions.parsing import age_millis, lenient_real, parse_instant, whole_days, MS_PER_DAY
from invlint.operators.checks import union_all
from invlint.plans.detectors import DEFAULT_OPTIONS, DETECTORS, Options, Tables, finding_record_id, run_detector

# Detectors that name a products row, and the finding column holding its id.
PRODUCT_FINDINGS = (
    ("products_missing_cost", "product_id"),
    ("products_duplicate_names", "product_id"),
    ("products_no_vendor", "product_id"),
    ("products_inactive_in_active_boms", "product_id"),
    ("products_inconsistent_units", "product_id"),
    ("orders_orphaned_lines", "product_id"),
    ("inventory_negative_stock", "product_id"),
    ("inventory_phantom_stock", "product_id"),
    ("products_orphaned_boms", "child_product_id"),
)

# Per entity table: its id column and the (detector, finding id column, order type) that flag it.
SCORECARD = (
    ("products", "product_id", (
        ("products_missing_cost", "product_id", None),
        ("products_duplicate_names", "product_id", None),
        ("products_no_vendor", "product_id", None),
        ("products_inactive_in_active_boms", "product_id", None),
    )),
    ("item_boms", "item_bom_id", (("products_orphaned_boms", "item_bom_id", None),)),
    ("vendor_accounts", "vendor_id", (
        ("vendors_no_products", "vendor_id", None),
        ("vendors_duplicate_names", "vendor_id", None),
    )),
    ("customers", "customer_id", (
        ("customers_duplicate_names", "customer_id", None),
        ("customers_no_orders", "customer_id", None),
    )),
    ("purchase_orders", "purchase_order_id", (("orders_stale_draft", "order_id", "PO"),)),
    ("sales_orders", "sales_order_id", (("orders_stale_draft", "order_id", "SO"),)),
    ("purchase_order_lines", "purchase_order_line_id", (("orders_orphaned_lines", "line_id", "PO"),)),
    ("sales_order_lines", "sales_order_line_id", (("orders_orphaned_lines", "line_id", "SO"),)),
    ("inventory_lines", "inventory_line_id", (
        ("inventory_negative_stock", "inventory_line_id", None),
        ("inventory_phantom_stock", "inventory_line_id", None),
    )),
)


def product_net_stock(t: Tables) -> DataFrame:
    """Per non-NULL product id of the stock lines: lines, net and active-location quantity, negatives."""
    active = t["locations"].where(F.col("is_active") == 1).select("location_id", F.lit(True).alias("_active")).distinct()
    lines = t["inventory_lines"].where(F.col("product_id").isNotNull()).select(
        "product_id", "location_id", lenient_real("quantity_on_hand").alias("q")
    )
    return (
        lines.join(active, "location_id", "left")
        .groupBy("product_id")
        .agg(
            F.count(F.lit(1)).alias("line_count"),
            F.sum("q").alias("net_quantity"),
            F.sum(F.when(F.col("_active"), F.col("q"))).alias("active_quantity"),
            F.count(F.when(F.col("q") < 0, True)).alias("negative_lines"),
        )
    )


def products_negative_net_stock(t: Tables) -> DataFrame:
    """Known products whose stock over lines at known locations nets below zero."""
    locations = t["locations"].select("location_id").distinct()
    netted = (
        t["inventory_lines"]
        .join(locations, "location_id")
        .select("product_id", lenient_real("quantity_on_hand").alias("q"))
        .groupBy("product_id")
        .agg(
            F.sum("q").alias("net_quantity"),
            F.count(F.lit(1)).alias("line_count"),
            F.count(F.when(F.col("q") < 0, True)).alias("negative_lines"),
        )
        .where(F.col("net_quantity") < 0)
    )
    return t["products"].select("product_id", "name", "sku").join(netted, "product_id").select(
        "product_id", "name", "sku", "net_quantity", "line_count", "negative_lines"
    )


def record_issue_matrix(t: Tables, options: Options = DEFAULT_OPTIONS) -> DataFrame:
    """Per flagged product: the detectors naming it, their number and the findings counted."""
    hits = union_all(
        [
            run_detector(name, t, options, ordered=False)
            .where(F.col(column).isNotNull())
            .groupBy(F.col(column).alias("product_id"))
            .agg(F.count(F.lit(1)).alias("_n"))
            .withColumn("detector", F.lit(name))
            for name, column in PRODUCT_FINDINGS
        ]
    )
    per_product = hits.groupBy("product_id").agg(
        F.array_sort(F.collect_list("detector")).alias("detectors"),
        F.count(F.lit(1)).cast("int").alias("detector_count"),
        F.sum("_n").cast("bigint").alias("finding_count"),
    )
    return t["products"].select("product_id", "name").join(per_product, "product_id")


def entity_quality_scorecard(t: Tables, options: Options = DEFAULT_OPTIONS) -> DataFrame:
    """Per entity table: records, distinct records flagged by its detectors, and their share."""
    parts = []
    for table, key, flags in SCORECARD:
        flagged_ids = []
        for name, column, kind in flags:
            found = run_detector(name, t, options, ordered=False)
            if kind is not None:
                found = found.where(F.col("order_type") == kind)
            flagged_ids.append(found.select(F.col(column).alias("_id")))
        flagged = union_all(flagged_ids).where(F.col("_id").isNotNull()).distinct().agg(F.count(F.lit(1)))
        records = t[table].agg(F.count(F.lit(1)).alias("record_count"))
        parts.append(
            records.select(
                F.lit(table).alias("table_name"),
                "record_count",
                flagged.scalar().alias("flagged_records"),
            ).withColumn(
                "flagged_share",
                F.try_divide(F.col("flagged_records").cast("double"), F.col("record_count")),
            )
        )
    return union_all(parts)


def approx_distinct_names(t: Tables, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog estimate of distinct non-NULL names per party table, with the exact row count."""
    return union_all(
        [
            t[table].agg(
                F.approx_count_distinct("name", rsd).cast("double").alias("estimated_distinct"),
                F.count(F.lit(1)).alias("row_count"),
            ).select(F.lit(table).alias("table_name"), "estimated_distinct", "row_count")
            for table in ("products", "vendor_accounts", "customers")
        ]
    )


def approx_order_age_quantiles(t: Tables, as_of: datetime | str = DEFAULT_OPTIONS.as_of, accuracy: int = 10_000) -> DataFrame:
    """Approximate 50th, 90th and 99th percentile age in days per order type and status."""
    orders = union_all(
        [
            t[table].select(F.lit(kind).alias("order_type"), "status", "order_date")
            for kind, table in (("PO", "purchase_orders"), ("SO", "sales_orders"))
        ]
    )
    aged = orders.select(
        "order_type", "status", (age_millis(parse_instant("order_date"), as_of) / F.lit(MS_PER_DAY)).alias("age_days")
    ).where(F.col("age_days") >= 0)
    q = F.percentile_approx("age_days", [0.5, 0.9, 0.99], accuracy)
    return aged.groupBy("order_type", "status").agg(F.count(F.lit(1)).alias("order_count"), q.alias("_q")).select(
        "order_type",
        "status",
        "order_count",
        F.col("_q")[0].alias("p50_days"),
        F.col("_q")[1].alias("p90_days"),
        F.col("_q")[2].alias("p99_days"),
    )


def approx_hot_products(t: Tables, min_share: float = 0.01) -> DataFrame:
    """Products on at least ``min_share`` of all purchase and sales order lines.

    The counts are exact: a grouped count combines map-side, so even the product holding a
    tenth of the lines costs one partial row per task. The total is one global aggregate
    a scalar subquery.
    """
    refs = union_all(
        [t[table].select("product_id") for table in ("purchase_order_lines", "sales_order_lines")]
    ).where(F.col("product_id").isNotNull())
    counts = refs.groupBy("product_id").agg(F.count(F.lit(1)).alias("line_count"))
    total = refs.agg(F.count(F.lit(1))).scalar()
    return counts.where(F.col("line_count") >= total * F.lit(min_share)).select(
        "product_id", "line_count", (F.col("line_count") / total).alias("share")
    )


def review_sample(t: Tables, k: int = 20, seed: int = 7, options: Options = DEFAULT_OPTIONS) -> DataFrame:
    """A seeded uniform sample of min(k, n) findings per detector, shaped as snapshot rows.

    Each finding gets a pseudo-random key from the seed, its identity and its occurrence among
    identical copies, so the sample does not depend on partitioning; each detector keeps its k
    smallest keys with a per-task top-k and one merge, never gathering a detector's findings.
    """
    parts = []
    for d in DETECTORS:
        found = run_detector(d.name, t, options, ordered=False)
        shaped = found.select(
            F.lit(d.name).alias("view_name"),
            finding_record_id(d.name, found).cast("string").alias("record_id"),
            "issue_description",
        )
        copies = Window.partitionBy("record_id", "issue_description").orderBy("record_id")
        keyed = shaped.withColumn("_copy", F.row_number().over(copies)).withColumn(
            "_key", F.xxhash64(F.lit(seed), "view_name", "record_id", "issue_description", "_copy")
        )
        parts.append(keyed.orderBy("_key", "record_id", "_copy").limit(k).select("view_name", "record_id", "issue_description"))
    return union_all(parts)


def stock_quantity_outliers(t: Tables, threshold: float = 3.5) -> DataFrame:
    """Stock lines whose quantity is implausible for their product, scored for review.

    Quantities are compared by order of magnitude (``log10 |q|``) over a product's stocked
    lines (zero means no stock and says nothing about scale). Per product, the median and the
    median absolute deviation (MAD) of those magnitudes come from ``percentile_approx``, a
    mergeable sketch, so a product with a large share of the lines is summarised map-side.
    Both are averaged with those of all lines, which count as two more lines of the product: a
    product with one line is judged by what is usual, one with many by its own lines alone.
    A line's score is its robust z-score ``|x - median| / max(1.4826 * MAD, 0.25)``; the floor
    keeps products whose lines all agree from flagging a line a few units off. Lines are
    listed when the score exceeds ``threshold`` (for a tight product, about 7x the typical
    quantity) or the quantity is negative.
    Columns: inventory_line_id, product_id, location_id, location_name, quantity_on_hand,
    quantity, product_lines, typical_quantity, score, reason ('negative' or 'far from typical').
    """
    lines = t["inventory_lines"].where(F.col("product_id").isNotNull()).select(
        "inventory_line_id", "product_id", "location_id", "quantity_on_hand",
        lenient_real("quantity_on_hand").alias("quantity"),
    )
    stocked = lines.where(F.col("quantity").isNotNull() & ~F.isnan("quantity") & (F.col("quantity") != 0)).withColumn(
        "_x", F.log10(F.abs("quantity"))
    )
    middle = lambda x: F.percentile_approx(x, 0.5, 10_000)
    usual = stocked.agg(middle("_x")).first()[0] or 0.0
    usual_spread = stocked.agg(middle(F.abs(F.col("_x") - F.lit(usual)))).first()[0] or 0.0
    blend = lambda own, all_lines: (F.col("product_lines") * own + 2 * F.lit(all_lines)) / (F.col("product_lines") + 2)
    medians = stocked.groupBy("product_id").agg(F.count(F.lit(1)).alias("product_lines"), middle("_x").alias("_own"))
    medians = medians.withColumn("_median", blend(F.col("_own"), usual))
    deviation = F.abs(F.col("_x") - F.col("_median"))
    spread = stocked.join(medians, "product_id").groupBy("product_id").agg(
        middle(F.abs(F.col("_x") - F.col("_own"))).alias("_mad")
    )
    scale = F.greatest(blend(F.col("_mad"), usual_spread) * F.lit(1.4826), F.lit(0.25))
    scored = (
        stocked.join(medians, "product_id", "left")
        .join(spread, "product_id", "left")
        .withColumn("score", deviation / scale)
        .withColumn(
            "reason",
            F.when(F.col("quantity") < 0, F.lit("negative")).when(F.col("score") > threshold, F.lit("far from typical")),
        )
        .where(F.col("reason").isNotNull())
    )
    places = t["locations"].select("location_id", F.col("name").alias("location_name"))
    return scored.join(places, "location_id", "left").select(
        "inventory_line_id", "product_id", "location_id", "location_name", "quantity_on_hand", "quantity",
        "product_lines", F.pow(F.lit(10.0), F.col("_median")).alias("typical_quantity"), "score", "reason",
    )


def vendor_cost_spread(t: Tables, factor: float = 2.0) -> DataFrame:
    """Products for which two vendors' positive costs differ by at least ``factor``.

    Costs are read as the rule pack reads them (leading number of the text); only positive
    costs of links with a non-NULL vendor count. Costs of one and the same vendor are never
    compared. Columns: product_id, name, vendor_count (distinct vendors with a positive cost),
    min_cost and max_cost (the two vendors' costs that differ most), spread_ratio (max / min).

    The widest pair has the product's lowest or its highest cost on one side, so each is compared
    with the best of the other vendors, without pairing all vendors.
    """
    costs = t["vendor_items"].where(F.col("product_id").isNotNull() & F.col("vendor_id").isNotNull()).select(
        "product_id", "vendor_id", lenient_real("cost").alias("cost")
    ).where(F.col("cost") > 0)
    vendors = costs.groupBy("product_id", "vendor_id").agg(F.min("cost").alias("low"), F.max("cost").alias("high"))
    ends = vendors.groupBy("product_id").agg(
        F.count(F.lit(1)).alias("vendor_count"),
        F.min(F.struct("low", "vendor_id")).alias("lowest"),
        F.max(F.struct("high", "vendor_id")).alias("highest"),
    )
    ends = ends.where((F.col("vendor_count") >= 2) & (F.col("highest.high") >= F.col("lowest.low") * F.lit(factor)))
    others = vendors.join(ends, "product_id").groupBy("product_id").agg(
        F.first("vendor_count").alias("vendor_count"),
        F.first("lowest.low").alias("lowest"),
        F.first("highest.high").alias("highest"),
        F.max(F.when(F.col("vendor_id") != F.col("lowest.vendor_id"), F.col("high"))).alias("other_high"),
        F.min(F.when(F.col("vendor_id") != F.col("highest.vendor_id"), F.col("low"))).alias("other_low"),
    )
    from_lowest = F.col("other_high") / F.col("lowest") >= F.col("highest") / F.col("other_low")
    spread = others.select(
        "product_id", "vendor_count",
        F.when(from_lowest, F.col("lowest")).otherwise(F.col("other_low")).alias("min_cost"),
        F.when(from_lowest, F.col("other_high")).otherwise(F.col("highest")).alias("max_cost"),
    ).where(F.col("max_cost") >= F.col("min_cost") * F.lit(factor))
    names = t["products"].select("product_id", "name")
    return spread.join(names, "product_id", "left").select(
        "product_id", "name", "vendor_count", "min_cost", "max_cost",
        (F.col("max_cost") / F.col("min_cost")).alias("spread_ratio"),
    )


def _open_lines_per_product(
    lines: DataFrame, header_ref: str, headers: DataFrame, header_id: str, order_type: str, o: Options
) -> DataFrame:
    # Lines are counted per (order, product) before meeting the headers, so an order or a
    # product holding a third of all lines is combined map-side.
    per_order = lines.groupBy(header_ref, "product_id").agg(F.count(F.lit(1)).alias("line_count"))
    open_headers = headers.where(F.col("status").isin(*o.open_statuses)).select(
        F.col(header_id).alias(header_ref), "order_date", parse_instant("order_date").alias("_at")
    )
    return per_order.join(open_headers, header_ref).select(
        "product_id", F.col(header_ref).alias("order_id"), "line_count", "order_date", "_at",
        F.lit(order_type).alias("order_type"),
    )


def open_orders_for_inactive_products(t: Tables, o: Options = DEFAULT_OPTIONS) -> DataFrame:
    """Open order lines per missing or inactive product, largest first, for buyers to act on.

    Counts the lines of Draft, Issued and Partial purchase and sales orders by product, for
    products that are missing (NULL or unknown id) or inactive, the same lines
    ``orders_orphaned_lines`` reports one by one. Dates are read as instants; the oldest and
    newest are given as written, with the oldest's age in whole days at ``as_of``. Orders
    with no readable date count but have no date. Columns: product_id, product_name,
    issue_description, open_line_count, purchase_line_count, sales_line_count,
    open_order_count, oldest_order_date, newest_order_date, oldest_age_days; sorted by
    open_line_count descending, then product_id.
    """
    per_order = union_all([
        _open_lines_per_product(
            t["purchase_order_lines"], "purchase_order_id", t["purchase_orders"], "purchase_order_id", "PO", o
        ),
        _open_lines_per_product(
            t["sales_order_lines"], "sales_order_id", t["sales_orders"], "sales_order_id", "SO", o
        ),
    ])
    dated = F.when(F.col("_at").isNotNull(), F.struct(F.col("_at"), F.col("order_date")))
    # A header id written twice joins its lines twice (each row is an order as written), but
    # it is one order: orders are settled per (product, order) before counting them.
    per_distinct_order = per_order.groupBy("product_id", "order_type", "order_id").agg(
        F.sum("line_count").alias("line_count"),
        F.min(dated).alias("_oldest"),
        F.max(dated).alias("_newest"),
    )
    per_product = per_distinct_order.groupBy("product_id").agg(
        F.sum("line_count").alias("open_line_count"),
        F.sum(F.when(F.col("order_type") == "PO", F.col("line_count")).otherwise(0)).alias("purchase_line_count"),
        F.sum(F.when(F.col("order_type") == "SO", F.col("line_count")).otherwise(0)).alias("sales_line_count"),
        F.count(F.lit(1)).alias("open_order_count"),
        F.min("_oldest").alias("_oldest"),
        F.max("_newest").alias("_newest"),
    )
    products = t["products"].select(
        "product_id", F.col("name").alias("product_name"), "is_active", F.lit(True).alias("_found")
    )
    reason = F.when(F.col("_found").isNull(), F.lit("Product deleted")).when(
        F.col("is_active") == 0, F.lit("Product inactive")
    )
    return (
        per_product.join(products, "product_id", "left")
        .withColumn("issue_description", reason)
        .where(F.col("issue_description").isNotNull())
        .select(
            "product_id",
            "product_name",
            "issue_description",
            "open_line_count",
            "purchase_line_count",
            "sales_line_count",
            "open_order_count",
            F.col("_oldest.order_date").alias("oldest_order_date"),
            F.col("_newest.order_date").alias("newest_order_date"),
            whole_days(age_millis(F.col("_oldest._at"), o.as_of)).alias("oldest_age_days"),
        )
        .orderBy(F.col("open_line_count").desc(), F.col("product_id").asc_nulls_last())
    )
