"""Sale detail: one row per order line joined to its order, buyer and SKU,
and the dashboard's product-sale search, pies, map and product rankings."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shoppulse.functions.text import contains_all, plain_integer, search_terms
from shoppulse.functions.times import completed_years
from shoppulse.operators.asof import as_of_join
from shoppulse.operators.search import match_keywords
from shoppulse.plans import DEFAULT_DATE
from shoppulse.plans.cdc import entries, image_fields, table_changes, user_dim_upsert
from shoppulse.plans.orders import order_lines, orders_with_entry, parse_orders
from shoppulse.sources.tables import base_province, search_requests, sku_info

SALE_COLUMNS = ["order_detail_id", "order_id", "user_id", "sku_id", "user_gender", "user_age",
                "user_level", "sku_price", "sku_name", "sku_tm_id", "sku_num", "province_id", "dt"]

# Feed positions of a buyer's orders and profile changes that one task goes through at a time.
ENTRY_SPAN = 10_000_000

# Keyword used by the search queries when the caller gives none.
DEFAULT_KEYWORD = "red"

# Pie-chart age bands: below 20, 20 to 29, 30 and over (labels as displayed).
AGE_BANDS = [(1, "20岁以下"), (2, "20-30岁"), (3, "30岁以上")]
# Pie-chart genders: 'M' is shown as male, 'F' as female.
GENDERS = [(1, "男", "M"), (2, "女", "F")]


def sku_dimension(spark: SparkSession, tables_dir: str) -> DataFrame:
    """sku_id as decimal text with name, price and brand."""
    skus = sku_info(spark, tables_dir).select(
        F.col("sku_id").cast("string").alias("sku_id"), F.col("sku_name"),
        F.col("price").cast("decimal(16,2)").alias("sku_price"),
        F.col("tm_id").cast("string").alias("sku_tm_id"))
    return skus


def build_sale_detail(lines: DataFrame, orders: DataFrame, users: DataFrame,
                      skus: DataFrame) -> DataFrame:
    """Join lines to their orders (inner), buyers and SKUs (left)."""
    o = orders.select(F.col("id").alias("order_id"), "user_id", "province_id",
                      F.col("create_date").alias("dt"))
    u = users.select(F.col("id").alias("user_id"), F.col("gender").alias("user_gender"),
                     F.col("birthday"), F.col("user_level").alias("level_text"))
    joined = (lines.select("order_detail_id", "order_id", "sku_id", "sku_num")
              .join(o, "order_id").join(u, "user_id", "left").join(skus, "sku_id", "left"))
    return joined.select(
        "order_detail_id", "order_id", "user_id", "sku_id", "user_gender",
        completed_years(F.col("birthday"), F.col("dt")).alias("user_age"),
        plain_integer(F.col("level_text")).try_cast("int").alias("user_level"),
        "sku_price", "sku_name", "sku_tm_id", "sku_num", "province_id", "dt")


def user_changes(entry_df: DataFrame) -> DataFrame:
    """Every user_info change with the profile fields the sale detail uses:
    id, entry_id, row_no, event_type, gender, birthday, user_level."""
    changes = table_changes(entry_df, "user_info", ["INSERT", "UPDATE", "DELETE"])
    image = F.when(F.col("event_type") == "DELETE", F.col("before")).otherwise(F.col("after"))
    return (changes.select("entry_id", "row_no", "event_type",
                           *image_fields(image, ["id", "gender", "birthday", "user_level"]))
            .where(F.col("id").isNotNull() & (F.col("id") != "")))


def users_as_of(orders: DataFrame, changes: DataFrame) -> DataFrame:
    """Each order's buyer profile as of the order: the buyer's last change
    with an entry_id below the order's entry_id; null after a delete.

    Returns ``order_id, gender, birthday, user_level``. Orders and changes of a buyer are
    sorted together once, so an order never meets all changes of its buyer.
    """
    o = orders.select(F.col("id").alias("order_id"), "user_id", (F.col("entry_id") - 1).alias("before"))
    c = changes.select(F.col("id").alias("user_id"), "entry_id", "row_no", "event_type",
                       "gender", "birthday", "user_level")
    last = as_of_join(o, c, "user_id", "before", "entry_id", ["row_no"], ENTRY_SPAN).where("match is not null")
    alive = F.col("match.event_type") != "DELETE"
    return last.select("order_id", *[F.when(alive, F.col(f"match.{c}")).alias(c)
                                     for c in ("gender", "birthday", "user_level")])


def build_sale_detail_as_of(lines: DataFrame, orders: DataFrame, profiles: DataFrame,
                            skus: DataFrame) -> DataFrame:
    """Sale rows whose user columns come from ``profiles`` keyed by order_id."""
    o = orders.select(F.col("id").alias("order_id"), "user_id", "province_id",
                      F.col("create_date").alias("dt"))
    p = profiles.select("order_id", F.col("gender").alias("user_gender"), "birthday",
                        F.col("user_level").alias("level_text"))
    joined = (lines.select("order_detail_id", "order_id", "sku_id", "sku_num")
              .join(o, "order_id").join(p, "order_id", "left").join(skus, "sku_id", "left"))
    return joined.select(
        "order_detail_id", "order_id", "user_id", "sku_id", "user_gender",
        completed_years(F.col("birthday"), F.col("dt")).alias("user_age"),
        plain_integer(F.col("level_text")).try_cast("int").alias("user_level"),
        "sku_price", "sku_name", "sku_tm_id", "sku_num", "province_id", "dt")


def sale_detail_as_of_order(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The sale detail with each buyer's profile as it was when the order
    was inserted, rather than the current profile."""
    orders = orders_with_entry(spark, tables_dir)
    profiles = users_as_of(orders, user_changes(entries(spark, tables_dir)))
    return build_sale_detail_as_of(order_lines(spark, tables_dir), orders, profiles,
                                   sku_dimension(spark, tables_dir))


def sale_detail_build(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The sale-detail table: each order line of a known order with its
    order's date, buyer, province, the buyer's current profile and the SKU."""
    return build_sale_detail(order_lines(spark, tables_dir), parse_orders(spark, tables_dir),
                             user_dim_upsert(spark, tables_dir), sku_dimension(spark, tables_dir))


def sku_price_drift(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per day and SKU, the catalogue price against the mean price paid on order lines.

    Sums stay whole cents until the one division, so a SKU always sold at its catalogue
    price has a gap of exactly 0.
    """
    paid = order_lines(spark, tables_dir).select("order_detail_id", "order_price").where("order_price is not null")
    days = sale_detail_build(spark, tables_dir).join(paid, "order_detail_id").groupBy("dt", "sku_id").agg(
        F.count("*").alias("lines"), F.max("sku_price").alias("catalogue_price"), F.sum("order_price").alias("paid"))

    def per_line(amount: Column) -> Column:
        return (amount * 100).cast("double") / (F.col("lines") * 100)

    return days.select("dt", "sku_id", "lines", "catalogue_price", per_line(F.col("paid")).alias("avg_paid"),
                       per_line(F.col("catalogue_price") * F.col("lines") - F.col("paid")).alias("gap"))


def search_hits(detail: DataFrame, date: str, keyword: str | None) -> DataFrame:
    """Rows of ``date`` whose sku_name contains every term of ``keyword``."""
    terms = search_terms(F.lit(keyword).cast("string"))
    return detail.where((F.col("dt") == F.lit(date)) & contains_all(F.col("sku_name"), terms))


def sale_search(spark: SparkSession, tables_dir: str, date: str = DEFAULT_DATE,
                keyword: str | None = DEFAULT_KEYWORD) -> DataFrame:
    """A day's sale rows whose product name contains every keyword term,
    ignoring case; a blank keyword matches the whole day."""
    return search_hits(sale_detail_build(spark, tables_dir), date, keyword)


def sale_page(spark: SparkSession, tables_dir: str, date: str = DEFAULT_DATE,
              keyword: str | None = DEFAULT_KEYWORD, offset: int = 0,
              size: int = 20) -> DataFrame:
    """One page of a day's hits in order_detail_id order, with the unpaged total.

    The page is a bounded top-(offset + size) selection, so no task sorts
    more than that many rows per partition.
    """
    hits = sale_search(spark, tables_dir, date, keyword)
    offset = max(offset, 0)
    total = hits.groupBy("dt").agg(F.count("*").alias("total"))
    if size <= 0:
        page = hits.limit(0)
    else:
        page = hits.orderBy("order_detail_id").offset(offset).limit(size)
    pos = F.row_number().over(Window.orderBy("order_detail_id")) + offset
    page = page.withColumn("row_no", pos.cast("bigint"))
    return page.join(total, "dt").select("row_no", "total", *SALE_COLUMNS)


def _band_counts(hits: DataFrame) -> DataFrame:
    age = F.col("user_age")
    return hits.agg(F.count(F.when(age < 20, 1)).alias("b1"),
                    F.count(F.when((age >= 20) & (age < 30), 1)).alias("b2"),
                    F.count(F.when(age >= 30, 1)).alias("b3"),
                    F.count(F.when(F.col("user_gender") == "M", 1)).alias("g1"),
                    F.count(F.when(F.col("user_gender") == "F", 1)).alias("g2"))


def _shares(counts: DataFrame, entries: list[tuple[int, str, str]]) -> DataFrame:
    stack = F.inline(F.array(*[F.struct(F.lit(p).alias("position"), F.lit(n).alias("name"),
                                        F.col(c).alias("value")) for p, n, c in entries]))
    rows = counts.select(stack)
    total = F.sum("value").over(Window.partitionBy())
    return rows.select(F.col("position").cast("int"), "name", "value",
                       F.when(total > 0, F.col("value") * 100.0 / total).alias("pct"))


def sale_age_shares(spark: SparkSession, tables_dir: str, date: str = DEFAULT_DATE,
                    keyword: str | None = DEFAULT_KEYWORD) -> DataFrame:
    """Hits per age band (below 20, 20-29, 30 and over) with percentages."""
    counts = _band_counts(sale_search(spark, tables_dir, date, keyword))
    return _shares(counts, [(p, n, f"b{p}") for p, n in AGE_BANDS])


def sale_gender_shares(spark: SparkSession, tables_dir: str, date: str = DEFAULT_DATE,
                       keyword: str | None = DEFAULT_KEYWORD) -> DataFrame:
    """Hits by buyer gender ('M' male, 'F' female) with percentages."""
    counts = _band_counts(sale_search(spark, tables_dir, date, keyword))
    return _shares(counts, [(p, n, f"g{p}") for p, n, _ in GENDERS])


def province_sales(spark: SparkSession, tables_dir: str, date: str = DEFAULT_DATE) -> DataFrame:
    """Units sold per province on ``date``, every province listed (0 when none)."""
    units = (sale_detail_build(spark, tables_dir).where(F.col("dt") == F.lit(date))
             .groupBy("province_id").agg(F.sum("sku_num").alias("units")))
    provinces = base_province(spark, tables_dir).select(
        F.col("id").alias("pid"), "name", F.col("id").cast("string").alias("province_id"))
    return (provinces.join(units, "province_id", "left")
            .select(F.col("pid").alias("province_id"), "name",
                    F.coalesce(F.col("units"), F.lit(0)).cast("bigint").alias("value")))


def sku_sales_daily(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lines, units and revenue (price paid times units) per day and product."""
    detail = sale_detail_build(spark, tables_dir).select("order_detail_id", "dt", "sku_id",
                                                         "sku_num")
    prices = order_lines(spark, tables_dir).select("order_detail_id", "order_price")
    revenue = F.col("order_price") * F.col("sku_num")
    return (detail.join(prices, "order_detail_id", "left")
            .groupBy("dt", "sku_id")
            .agg(F.count("*").alias("lines"),
                 F.coalesce(F.sum("sku_num"), F.lit(0)).cast("bigint").alias("units"),
                 F.coalesce(F.sum(revenue), F.lit(0)).cast("decimal(22,2)").alias("revenue")))


def top_skus_per_day(spark: SparkSession, tables_dir: str, k: int = 10) -> DataFrame:
    """The ``k`` products with the most units each day, with catalogue names."""
    daily = sku_sales_daily(spark, tables_dir)
    rank = F.row_number().over(Window.partitionBy("dt").orderBy(F.desc("units"), "sku_id"))
    top = daily.withColumn("rank", rank).where(F.col("rank") <= k)
    names = sku_dimension(spark, tables_dir).select("sku_id", "sku_name")
    return (top.join(names, "sku_id", "left")
            .select("dt", F.col("rank").cast("int"), "sku_id", "sku_name", "units"))


def brand_sales_share(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each brand's share of the day's units."""
    per = (sale_detail_build(spark, tables_dir).groupBy("dt", "sku_tm_id")
           .agg(F.coalesce(F.sum("sku_num"), F.lit(0)).cast("bigint").alias("units")))
    day = F.sum("units").over(Window.partitionBy("dt"))
    return per.withColumn("share", F.when(day != 0, F.col("units") / day))


def age_gender_cube(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lines and units per day by age band and gender, with every subtotal."""
    age = F.col("user_age")
    band = (F.when(age.isNull(), "unknown").when(age < 20, AGE_BANDS[0][1])
            .when(age < 30, AGE_BANDS[1][1]).otherwise(AGE_BANDS[2][1]))
    gender = F.when(F.col("user_gender").isin("M", "F"), F.col("user_gender")).otherwise("other")
    rows = sale_detail_build(spark, tables_dir).select("dt", band.alias("age_band"),
                                                       gender.alias("gender"), "sku_num")
    cube = (rows.cube("dt", "age_band", "gender")
            .agg(F.count("*").alias("lines"),
                 F.coalesce(F.sum("sku_num"), F.lit(0)).cast("bigint").alias("units"),
                 F.grouping("dt").alias("gd")))
    return (cube.where(F.col("gd") == 0)
            .select("dt", F.coalesce("age_band", F.lit("all")).alias("age_band"),
                    F.coalesce("gender", F.lit("all")).alias("gender"), "lines", "units"))


def co_purchased_skus(spark: SparkSession, tables_dir: str, min_orders: int = 3) -> DataFrame:
    """Product pairs bought together in at least ``min_orders`` orders, with
    the support of the first product and the pair's confidence.

    Pairs are counted per order basket. Baskets are deduplicated first, and
    pairs are pruned to products that appear in ``min_orders`` baskets
    themselves, which cannot remove a qualifying pair.
    """
    baskets = sale_detail_build(spark, tables_dir).select("order_id", "sku_id").distinct()
    support = baskets.groupBy("sku_id").agg(F.count("*").alias("support"))
    frequent = support.where(F.col("support") >= min_orders).select("sku_id")
    kept = baskets.join(frequent, "sku_id", "left_semi")
    a = kept.select("order_id", F.col("sku_id").alias("sku_a"))
    b = kept.select("order_id", F.col("sku_id").alias("sku_b"))
    pairs = (a.join(b, "order_id").where(F.col("sku_a") < F.col("sku_b"))
             .groupBy("sku_a", "sku_b").agg(F.count("*").alias("orders"))
             .where(F.col("orders") >= min_orders))
    sa = support.select(F.col("sku_id").alias("sku_a"), F.col("support").alias("support_a"))
    return (pairs.join(sa, "sku_a")
            .select("sku_a", "sku_b", "orders", "support_a",
                    (F.col("orders") / F.col("support_a")).alias("confidence")))


def sale_search_requests(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Answer each logged search request: total hits, the requested page of
    hit ids, and age-band and gender counts.

    Keywords are matched against the day's distinct product names through
    an n-gram index. Requests that ask for the same day and keyword share one
    answer: counts are summed from a row per product name, and only the first
    hit ids, as far as the deepest page reaches, meet the requests.
    """
    reqs = search_requests(spark, tables_dir).select(
        "request_id", F.col("query_date").alias("dt"), "keyword", "start_row", "page_size")
    detail = sale_detail_build(spark, tables_dir)
    queries = reqs.select("dt", "keyword").distinct()
    names = detail.select("dt", "sku_name").distinct()
    matched = match_keywords(queries, names)

    def by_keyword(rows: DataFrame) -> DataFrame:
        """``rows`` with a dt and sku_name, under each keyword that finds them."""
        return (rows.alias("d")
                .join(matched.alias("m"), (F.col("d.dt") == F.col("m.dt"))
                      & F.col("d.sku_name").eqNullSafe(F.col("m.sku_name")))
                .select("m.keyword", "d.*").drop("sku_name"))

    def by_request(answers: DataFrame) -> DataFrame:
        """``answers`` with a dt and keyword, under each request for them."""
        return (reqs.alias("r")
                .join(answers.alias("a"), (F.col("r.dt") == F.col("a.dt"))
                      & F.col("r.keyword").eqNullSafe(F.col("a.keyword")))
                .select("r.request_id", "r.start_row", "r.page_size", "a.*"))

    age = F.col("user_age")
    counters = {"total": F.count("*"),
                "age_under_20": F.count(F.when(age < 20, 1)),
                "age_20_29": F.count(F.when((age >= 20) & (age < 30), 1)),
                "age_30_up": F.count(F.when(age >= 30, 1)),
                "male": F.count(F.when(F.col("user_gender") == "M", 1)),
                "female": F.count(F.when(F.col("user_gender") == "F", 1))}
    sums = [F.sum(c).alias(c) for c in counters]
    per_name = detail.groupBy("dt", "sku_name").agg(*[n.alias(c) for c, n in counters.items()])
    per_keyword = by_keyword(per_name).groupBy("dt", "keyword").agg(*sums)
    counts = by_request(per_keyword).groupBy("request_id").agg(*sums)
    # Pages: no page needs more ids of a product name, keyword or request than the
    # deepest page end asked for. With that bound as a literal Spark cuts every group
    # to it on the map side, before the shuffle.
    start = F.greatest(F.coalesce(F.col("start_row").cast("bigint"), F.lit(0)), F.lit(0))
    size = F.greatest(F.coalesce(F.col("page_size").cast("bigint"), F.lit(0)), F.lit(0))
    deepest = reqs.agg(F.max(start + size)).first()[0] or 0

    def first_ids(rows: DataFrame, *keys: str) -> DataFrame:
        rn = F.row_number().over(Window.partitionBy(*keys).orderBy("order_detail_id"))
        return rows.withColumn("rn", rn).where(F.col("rn") <= F.lit(deepest))

    name_ids = first_ids(detail.select("dt", "sku_name", "order_detail_id"), "dt", "sku_name").drop("rn")
    keyword_ids = first_ids(by_keyword(name_ids), "dt", "keyword").drop("rn")
    ranked = first_ids(by_request(keyword_ids), "request_id")
    pages = (ranked.where((F.col("rn") > start) & (F.col("rn") <= start + size))
             .groupBy("request_id")
             .agg(F.sort_array(F.collect_list("order_detail_id")).alias("page_ids")))
    zero = F.lit(0).cast("bigint")
    out = (reqs.select("request_id").join(counts, "request_id", "left")
           .join(pages, "request_id", "left")
           .select("request_id", F.coalesce("total", zero).alias("total"),
                   F.coalesce("page_ids", F.array().cast("array<string>")).alias("page_ids"),
                   *[F.coalesce(c, zero).alias(c) for c in
                     ("age_under_20", "age_20_29", "age_30_up", "male", "female")]))
    return out
