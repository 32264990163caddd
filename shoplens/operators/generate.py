"""Synthetic shop tables of any size, generated as Spark jobs.

Every value is a function of ``(seed, table, column, row id)`` through an MD5
hash, so the same seed gives the same rows however the work is partitioned, and
nothing is generated on the driver. Dates hang off ``as_of``. Keys are 1..n.

Generated tables keep the shop's identities: a line's unit price is its
product's price, a subtotal is unit price times quantity, an order's total is the
sum of its subtotals, and each order has one to five lines with counts differing
by at most one.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplens.functions.dates import as_date
from shoplens.functions.money import MONEY

# Categories and suppliers that generated products draw from unless others are given.
CATEGORIES = ("Audio", "Bakeware", "Camping", "Cycling", "Gardening", "Lighting", "Luggage",
              "Pet Care", "Stationery", "Tools")
SUPPLIERS = ("Alder Goods", "Birch Trading", "Cedar Supply", "Dogwood Imports",
             "Elm Wholesale", "Fir & Sons")
# Order statuses with their shares in percent.
STATUS_WEIGHTS = (("Pending", 10), ("Processing", 20), ("Shipped", 35), ("Delivered", 30),
                  ("Cancelled", 5))

FIRST_NAMES = ("Ada", "Ben", "Cora", "Dev", "Elif", "Finn", "Gia", "Hugo", "Ines", "Jon", "Kira",
               "Liam", "Mina", "Noah", "Olga", "Pia", "Quinn", "Rosa", "Sami", "Tara", "Uma",
               "Vik", "Wen", "Xena", "Yara", "Zane", "Amir", "Bea", "Cai", "Dora")
LAST_NAMES = ("Abbott", "Baker", "Castillo", "Dunn", "Ellis", "Fischer", "Garcia", "Hale", "Iqbal",
              "Jensen", "Kowalski", "Lopez", "Moreau", "Nakamura", "Okafor", "Patel", "Quist",
              "Rossi", "Silva", "Tanaka", "Ueda", "Varga", "Weber", "Xu", "Young", "Zimmer")
STREETS = ("Oak", "Maple", "Cedar", "Pine", "Elm", "Birch", "Willow", "Aspen", "Hill", "Lake",
           "River", "Park", "Spring", "Meadow", "Forest", "Sunset")
STREET_KINDS = ("Street", "Avenue", "Road", "Lane", "Drive", "Court", "Way", "Place")
CITIES = ("Ashford", "Brookfield", "Clearwater", "Dover", "Easton", "Fairview", "Greenville",
          "Hartwell", "Irvington", "Jamestown", "Kingsport", "Lakewood", "Milford", "Newport",
          "Oakdale", "Pinehurst", "Riverside", "Salem", "Troy", "Westfield")
# US state postal codes.
STATES = ("AL", "AK", "AZ", "AR", "CA", "CO", "CT", "DE", "FL", "GA", "HI", "ID", "IL", "IN", "IA",
          "KS", "KY", "LA", "ME", "MD", "MA", "MI", "MN", "MS", "MO", "MT", "NE", "NV", "NH", "NJ",
          "NM", "NY", "NC", "ND", "OH", "OK", "OR", "PA", "RI", "SC", "SD", "TN", "TX", "UT", "VT",
          "VA", "WA", "WV", "WI", "WY")
PRODUCT_ADJECTIVES = ("Compact", "Deluxe", "Eco", "Smart", "Classic", "Portable", "Premium",
                      "Rugged", "Slim", "Wireless", "Modular", "Ergonomic")
PRODUCT_NOUNS = ("Lamp", "Kettle", "Backpack", "Speaker", "Blender", "Jacket", "Notebook", "Drill",
                 "Helmet", "Mixer", "Charger", "Chair", "Bottle", "Watch", "Puzzle", "Brush")
WORDS = ("quality", "great", "value", "fast", "shipping", "sturdy", "works", "well", "easy", "use",
         "love", "it", "would", "buy", "again", "poor", "broke", "after", "week", "size", "fits",
         "color", "as", "described", "price", "good", "item", "arrived", "late", "happy", "with",
         "purchase", "not", "worth", "the", "money", "recommend", "daily", "design", "solid")


def hashed(seed: int, table: str, tag: str, row_id: Column) -> Column:
    """A non-negative 60-bit number from ``md5(seed|table|tag|id)``: the row's draw for ``tag``."""
    digest = F.md5(F.concat_ws("|", F.lit(str(seed)), F.lit(table), F.lit(tag), row_id.cast("string")))
    return F.conv(F.substring(digest, 1, 15), 16, 10).cast("bigint")


def uniform_int(seed: int, table: str, tag: str, row_id: Column, low: int, high: int) -> Column:
    """An integer in ``low..high`` (ends included)."""
    return (F.lit(low) + F.pmod(hashed(seed, table, tag, row_id), F.lit(high - low + 1))).cast("bigint")


def pick(seed: int, table: str, tag: str, row_id: Column, values: tuple[str, ...]) -> Column:
    """A uniform choice from ``values``."""
    index = F.pmod(hashed(seed, table, tag, row_id), F.lit(len(values))) + 1
    return F.element_at(F.array(*[F.lit(v) for v in values]), index.cast("int"))


def recent_date(seed: int, table: str, tag: str, row_id: Column, as_of: dt.date,
                days: int = 730) -> Column:
    """A day within ``days`` days before ``as_of`` (both ends included)."""
    back = uniform_int(seed, table, tag, row_id, 0, days).cast("int")
    return F.date_sub(F.lit(as_of), back)


def sentence(seed: int, table: str, tag: str, row_id: Column, low: int, high: int) -> Column:
    """Text of ``low..high`` words drawn from the word list."""
    n = uniform_int(seed, table, f"{tag}-len", row_id, low, high).cast("int")
    words = F.array(*[F.lit(w) for w in WORDS])
    key = F.concat_ws("|", F.lit(str(seed)), F.lit(table), F.lit(tag), row_id.cast("string"))
    chosen = F.transform(F.sequence(F.lit(1), n), lambda i: F.element_at(
        words, (F.pmod(F.conv(F.substring(F.md5(F.concat_ws("#", key, i.cast("string"))), 1, 15), 16, 10)
                       .cast("bigint"), F.lit(len(WORDS))) + 1).cast("int")))
    return F.array_join(chosen, " ")


def generate_customers(spark: SparkSession, n: int, seed: int = 42,
                       as_of: dt.date | str = dt.date(2025, 11, 13)) -> DataFrame:
    """Customers 1..n with names, a unique email, contact data and a registration date."""
    day = as_date(as_of)
    cid = F.col("id")
    first = pick(seed, "customers", "first", cid, FIRST_NAMES)
    last = pick(seed, "customers", "last", cid, LAST_NAMES)
    return spark.range(1, n + 1).select(
        cid.alias("customer_id"), first.alias("first_name"), last.alias("last_name"),
        F.concat(F.lower(first), F.lit("."), F.lower(last), cid.cast("string"), F.lit("@example.com"))
        .alias("email"),
        F.format_string("+1-555-%03d-%04d", uniform_int(seed, "customers", "phone-a", cid, 0, 999),
                        uniform_int(seed, "customers", "phone-b", cid, 0, 9999)).alias("phone"),
        F.format_string("%d %s %s", uniform_int(seed, "customers", "house", cid, 1, 9999),
                        pick(seed, "customers", "street", cid, STREETS),
                        pick(seed, "customers", "kind", cid, STREET_KINDS)).alias("address"),
        pick(seed, "customers", "city", cid, CITIES).alias("city"),
        pick(seed, "customers", "state", cid, STATES).alias("state"),
        F.lpad(uniform_int(seed, "customers", "zip", cid, 0, 99999).cast("string"), 5, "0").alias("zip_code"),
        recent_date(seed, "customers", "registered", cid, day).alias("registration_date"))


def generate_products(spark: SparkSession, n: int, seed: int = 42, categories: Sequence[str] = CATEGORIES,
                      suppliers: Sequence[str] = SUPPLIERS) -> DataFrame:
    """Products 1..n: name, category, supplier, price 5.00-500.00 in cents, stock 0-500, description."""
    pid = F.col("id")
    cents = uniform_int(seed, "products", "price", pid, 500, 50000)
    return spark.range(1, n + 1).select(
        pid.alias("product_id"),
        F.concat_ws(" ", pick(seed, "products", "adjective", pid, PRODUCT_ADJECTIVES),
                    pick(seed, "products", "noun", pid, PRODUCT_NOUNS)).alias("product_name"),
        pick(seed, "products", "category", pid, categories).alias("category"),
        (cents / 100).cast(MONEY).alias("price"),
        uniform_int(seed, "products", "stock", pid, 0, 500).cast("int").alias("stock_quantity"),
        pick(seed, "products", "supplier", pid, suppliers).alias("supplier"),
        sentence(seed, "products", "description", pid, 8, 16).alias("description"))


def allocate_lines(spark: SparkSession, n_orders: int, n_lines: int, low: int = 1,
                   high: int = 5) -> DataFrame:
    """Spread exactly ``n_lines`` line ids over ``n_orders`` orders, ``low..high`` each.

    Order i (from 0) owns ids ``i*T div N + 1`` through ``(i+1)*T div N``, so
    counts differ by at most one and ids are contiguous; no shuffle is needed.
    """
    if n_orders <= 0 or not (n_orders * low <= n_lines <= n_orders * high):
        raise ValueError(f"cannot place {n_lines} lines on {n_orders} orders at {low}-{high} each")
    # Exact integer division on 38-digit decimals: i * T can exceed a long.
    first = F.expr(f"CAST(id AS DECIMAL(38,0)) * {n_lines} div {n_orders}") + 1
    last = F.expr(f"CAST(id + 1 AS DECIMAL(38,0)) * {n_lines} div {n_orders}")
    return (spark.range(0, n_orders)
            .select((F.col("id") + 1).alias("order_number"), first.cast("bigint").alias("first_line_id"),
                    last.cast("bigint").alias("last_line_id"))
            .withColumn("n_lines", (F.col("last_line_id") - F.col("first_line_id") + 1).cast("int")))


def generate_order_lines(allocation: DataFrame, products: DataFrame, seed: int = 42) -> DataFrame:
    """Order lines for allocated orders, priced from the catalogue.

    Within an order the products are ``start + k*step`` (mod P) for positions k,
    with ``1 <= step <= max(1, P div 5)``; with at least five products no product
    repeats in an order of up to five lines.
    """
    n_products = products.agg(F.max("product_id")).scalar()
    order = F.col("order_id")
    start = F.pmod(hashed(seed, "order_items", "start", order), n_products)
    step = F.lit(1) + F.pmod(hashed(seed, "order_items", "step", order),
                             F.greatest(F.lit(1), F.floor(n_products / 5)))
    lines = (allocation.select(F.col("order_number").alias("order_id"),
                               F.posexplode(F.sequence("first_line_id", "last_line_id"))
                               .alias("pos", "order_item_id"))
             .withColumn("product_id", (F.pmod(start + F.col("pos") * step, n_products) + 1).cast("bigint"))
             .withColumn("quantity", uniform_int(seed, "order_items", "quantity",
                                                 F.col("order_item_id"), 1, 4).cast("int")))
    return (lines.join(products.select("product_id", F.col("price").cast(MONEY).alias("unit_price")),
                       "product_id")
            .select("order_item_id", "order_id", "product_id", "quantity", "unit_price",
                    (F.col("unit_price") * F.col("quantity")).cast(MONEY).alias("subtotal")))


def weighted_status(seed: int, row_id: Column) -> Column:
    """A status drawn with the weights of ``STATUS_WEIGHTS``."""
    roll = F.pmod(hashed(seed, "orders", "status", row_id), F.lit(100))
    expr, cut = None, 0
    for name, weight in STATUS_WEIGHTS:
        cut += weight
        expr = F.when(roll < cut, F.lit(name)) if expr is None else expr.when(roll < cut, F.lit(name))
    return expr


def generate_orders(lines: DataFrame, n_customers: int, seed: int = 42,
                    as_of: dt.date | str = dt.date(2025, 11, 13)) -> DataFrame:
    """Order headers whose totals roll up from their lines, with customer, date, status, address."""
    day = as_date(as_of)
    oid = F.col("order_id")
    totals = lines.groupBy("order_id").agg(F.sum("subtotal").cast(MONEY).alias("total_amount"))
    return totals.select(
        "order_id",
        uniform_int(seed, "orders", "customer", oid, 1, n_customers).alias("customer_id"),
        recent_date(seed, "orders", "ordered", oid, day).alias("order_date"),
        "total_amount", weighted_status(seed, oid).alias("status"),
        F.format_string("%d %s %s, %s, %s", uniform_int(seed, "orders", "house", oid, 1, 9999),
                        pick(seed, "orders", "street", oid, STREETS),
                        pick(seed, "orders", "kind", oid, STREET_KINDS),
                        pick(seed, "orders", "city", oid, CITIES),
                        pick(seed, "orders", "state", oid, STATES)).alias("shipping_address"))


def generate_reviews(spark: SparkSession, n: int, n_customers: int, n_products: int, seed: int = 42,
                     as_of: dt.date | str = dt.date(2025, 11, 13)) -> DataFrame:
    """Reviews 1..n by uniform customers of uniform products, unrelated to purchases."""
    day = as_date(as_of)
    rid = F.col("id")
    return spark.range(1, n + 1).select(
        rid.alias("review_id"),
        uniform_int(seed, "reviews", "product", rid, 1, n_products).alias("product_id"),
        uniform_int(seed, "reviews", "customer", rid, 1, n_customers).alias("customer_id"),
        uniform_int(seed, "reviews", "rating", rid, 1, 5).cast("int").alias("rating"),
        sentence(seed, "reviews", "text", rid, 12, 25).alias("review_text"),
        recent_date(seed, "reviews", "reviewed", rid, day).alias("review_date"))
