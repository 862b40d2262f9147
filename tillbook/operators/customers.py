"""Customer analytics. Each distinct ``customer_id`` is one customer, even for shared accounts."""

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillbook.cluster.graph import connected_components
from tillbook.cluster.joins import Lookup, lookup_join
from tillbook.cluster.ordering import OrderedGroups, value_at, rank_values
from tillbook.cluster.scratch import stage, stage_with_count, stage_with_metrics
from tillbook.functions.literals import date_literal
from tillbook.functions.money import exact_sum, share_pct
from tillbook.operators.slices import ALL


def aggregate_demographics(sales: DataFrame) -> DataFrame:
    """Aggregate sales by age band and gender, with subtotals and exact distinct customer counts."""
    per_customer = sales.groupBy("age_group", "gender", "customer_id").agg(
        F.expr("count(*) AS transactions"),
        F.expr("sum(quantity) AS units"),
        F.expr("sum(total_amount) AS revenue"),
    )
    sum_cols = ("transactions", "units", "revenue")
    cube_df = per_customer.cube("age_group", "gender").agg(
        *[F.expr(f"sum({name}) AS {name}") for name in sum_cols],
        F.expr("count(DISTINCT customer_id) AS customers"),
        F.expr(
            "elt(INT(grouping_id()) + 1, 'both', 'age_group', 'gender', 'total') AS breakdown"
        ),
    )
    return cube_df.selectExpr(
        "breakdown",
        f"coalesce(age_group, '{ALL}') AS age_group",
        f"coalesce(gender, '{ALL}') AS gender",
        *sum_cols,
        "customers",
        "revenue / customers AS revenue_per_customer",
    )


def get_top_customers(sales: DataFrame, top_n: int = 10) -> DataFrame:
    """Return the ``top_n`` customers by revenue per category and year, with their revenue share."""
    group_cols = ["product_category", "sale_year"]
    revenue = exact_sum("total_amount")
    customer_totals = sales.groupBy(*group_cols, "customer_id").agg(
        revenue.alias("revenue"), F.expr("count(*) AS transactions")
    )
    # Spark applies a limit on row_number in every task before the shuffle, so a large category
    # sends only `top_n` rows per task to the task that ranks it.
    rank_window = Window.partitionBy(*group_cols).orderBy(
        F.desc("revenue"), "customer_id"
    )
    return (
        customer_totals.withColumn("row_no", F.row_number().over(rank_window))
        .where(f"row_no <= {top_n}")
        .join(
            sales.groupBy(*group_cols).agg(revenue.alias("market_revenue")), group_cols
        )
        .select(
            *group_cols,
            "row_no",
            "customer_id",
            F.col("revenue").cast("double"),
            "transactions",
            share_pct(F.col("revenue"), F.col("market_revenue")).alias("share_pct"),
        )
    )


def with_recency(profiles: DataFrame) -> DataFrame:
    """Stage ``profiles`` and add ``recency_days``, measured from the maximum ``last_day``."""
    profiles, metrics = stage_with_metrics(
        profiles, F.expr("STRING(max(last_day)) AS today")
    )
    as_of_date = date_literal(metrics["today"] and date.fromisoformat(metrics["today"]))
    return profiles.withColumn("recency_days", F.datediff(as_of_date, "last_day"))


def compute_rfm_scores(sales: DataFrame, num_bins: int = 5) -> DataFrame:
    """Score recency, frequency and spend by the fraction of customers who rank strictly lower.

    A score depends only on how many exact quantile thresholds a value exceeds. The thresholds are
    computed over the distinct values, so the customers themselves are never sorted.
    """
    profiles = with_recency(
        sales.groupBy("customer_id").agg(
            F.expr("max(struct(sale_ts, transaction_id, gender, age_group)) AS latest"),
            F.expr("to_date(max(sale_ts)) AS last_day"),
            F.expr("count(*) AS transactions"),
            exact_sum("total_amount").alias("revenue"),
        )
    )
    rfm_exprs = {
        "recency_score": "CAST(-recency_days AS DECIMAL(38, 4))",
        "frequency_score": "CAST(transactions AS DECIMAL(38, 4))",
        "spend_score": "revenue",
    }
    rfm_values = profiles.selectExpr(
        *[f"{expr} AS {score_col}" for score_col, expr in rfm_exprs.items()]
    )
    quantiles = [
        value_at("merit", f"({i} * group_rows - 1) DIV {num_bins}")
        for i in range(1, num_bins)
    ]
    thresholds = dict(
        rank_values(
            rfm_values.unpivot([], list(rfm_exprs), "score", "merit"),
            ["score"],
            "merit",
        )
        .groupBy("score")
        .agg(F.array(*quantiles))
        .collect()
    )
    score_exprs = []
    for score_col, expr in rfm_exprs.items():
        indicators = [
            f"INT({expr} > {threshold}BD)"
            for threshold in thresholds.get(score_col, [])
        ]
        score_exprs.append(f"{' + '.join(['1', *indicators])} AS {score_col}")
    return profiles.selectExpr(
        "customer_id",
        "latest.gender",
        "latest.age_group",
        "recency_days",
        "transactions",
        "DOUBLE(revenue) AS revenue",
        *score_exprs,
    )


def build_purchase_histories(sales: DataFrame, *columns: str) -> OrderedGroups:
    """Group sales by customer, ordered by timestamp and transaction id, keeping ``columns``."""
    order_cols = ["sale_ts", "transaction_id"]
    return OrderedGroups(
        sales.select("customer_id", *order_cols, *columns), ["customer_id"], order_cols
    )


def compute_purchase_sequence(sales: DataFrame, lookback_days: int = 30) -> DataFrame:
    """Compute each sale's purchase number, gap in days, running revenue and recent sale count."""
    sales = sales.withColumn("day", F.expr("unix_date(to_date(sale_ts))"))
    histories = build_purchase_histories(sales, "day", "total_amount")

    def lookback_total(agg_expr, customer_window):
        # Subtract two running totals, because Spark re-aggregates a sliding frame whenever it moves.
        day_window = customer_window.orderBy("day")
        frames = [
            day_window.rangeBetween(Window.unboundedPreceding, -d)
            for d in (1, lookback_days + 1)
        ]
        return F.zeroifnull(agg_expr.over(frames[0])) - F.zeroifnull(
            agg_expr.over(frames[1])
        )

    sequenced = histories.calculate(
        {"purchase_no": F.lit(1), "running_revenue": F.col("total_amount")},
        previous_day=histories.previous("day"),
        recent_in_block=lookback_total(F.count("*"), histories.within_block),
    )
    # For customers split across blocks, derive the lookback count from daily counts.
    split_daily_counts = Lookup.staged(
        sales.where(histories.is_split)
        .groupBy("customer_id", "day")
        .count()
        .withColumn(
            "recent", lookback_total(F.sum("count"), Window.partitionBy("customer_id"))
        )
    )
    joined = lookup_join(
        sequenced, split_daily_counts, ["customer_id", "day"], "left", matches="count"
    )
    return joined.selectExpr(
        "transaction_id",
        "customer_id",
        "purchase_no",
        "day - previous_day AS days_since_previous",
        "running_revenue",
        f"coalesce(recent, recent_in_block) AS sales_prior_{lookback_days}_days",
    )


def build_customer_versions(
    sales: DataFrame, *columns: str
) -> tuple[DataFrame, DataFrame]:
    """Return the sales with ``columns`` and ``version_no``, and the SCD Type 2 customer versions.

    A version starts with a customer's first sale and whenever gender or age band differs from the
    previous sale. It is valid until the next one starts.
    """
    histories = build_purchase_histories(
        sales.withColumn("traits", F.struct("gender", "age_group")), "traits", *columns
    )
    has_changed = ~F.col("traits").eqNullSafe(histories.previous("traits"))
    flagged, sale_count = stage_with_count(
        histories.calculate(starts_version=has_changed)
    )
    ordered_sales = OrderedGroups(
        flagged, ["customer_id"], ["sale_ts", "transaction_id"], sale_count
    )
    versioned = stage(
        ordered_sales.calculate({"version_no": F.col("starts_version").cast("int")})
    )
    version_starts = versioned.where("starts_version").selectExpr(
        "customer_id",
        "version_no",
        "traits.*",
        "sale_ts AS valid_from",
        "-version_no AS recency",
    )
    latest_first = OrderedGroups(version_starts, ["customer_id"], ["recency"])
    versions = latest_first.calculate(valid_to=latest_first.previous("valid_from"))
    return versioned.drop("traits", "starts_version"), versions.drop("recency")


def cohort_retention(sales: DataFrame) -> DataFrame:
    """Compute monthly retention and revenue for cohorts defined by first purchase month."""
    active_months = (
        sales.groupBy(
            "customer_id", F.expr("trunc(to_date(sale_ts), 'month') AS month")
        )
        .agg(F.expr("sum(total_amount) AS revenue"))
        .selectExpr("*", "min(month) OVER (PARTITION BY customer_id) AS cohort_month")
    )
    months_since = (
        "(year(month) - year(cohort_month)) * 12 + month(month) - month(cohort_month)"
    )
    return (
        active_months.groupBy("cohort_month", F.expr(f"{months_since} AS months_since"))
        .agg(F.expr("count(*) AS active_customers"), F.expr("sum(revenue) AS revenue"))
        .selectExpr(
            "*", "max(active_customers) OVER (PARTITION BY cohort_month) AS cohort_size"
        )
        .selectExpr(
            "cohort_month",
            "months_since",
            "cohort_size",
            "active_customers",
            "active_customers / cohort_size AS retention",
            "revenue",
        )
    )


def find_linked_customers(valid_df: DataFrame) -> DataFrame:
    """Find connected components of customer ids linked by corrections to the same sale.

    A transaction id with exactly two customers links them. Ids with more are ignored as
    placeholders.
    """
    transaction_customers = stage(
        valid_df.select("transaction_id", "customer_id").distinct()
    )
    edges = (
        transaction_customers.groupBy("transaction_id")
        .agg(
            F.expr("min(customer_id) a"),
            F.expr("max(customer_id) b"),
            F.expr("count(*) ids"),
        )
        .where("ids = 2")
    )
    components = stage(connected_components(edges))
    groups = Lookup.staged(
        components.groupBy("component").agg(
            F.expr("min(node) AS group_id"), F.expr("count(*) AS group_size")
        )
    )
    linked = lookup_join(components, groups, ["component"], matches="group_size")
    return (
        transaction_customers.select("customer_id")
        .distinct()
        .join(linked.withColumnRenamed("node", "customer_id"), "customer_id", "left")
        .selectExpr(
            "customer_id",
            "coalesce(group_id, customer_id) AS group_id",
            "coalesce(group_size, 1) AS group_size",
        )
    )
