"""Reporting delays, run-off triangles and incurred but not reported (IBNR) reserves.

Claims are first aggregated by month or day. Every window function here runs over those aggregates,
so its input size is bounded by the date range rather than the size of the book.
"""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from qxbook.assumptions import STUDY_END, STUDY_START
from qxbook.frames import sort_report
from qxbook.functions.dates import iso_date, month_number, month_number_of, month_start
from qxbook.functions.labels import ALL, or_all
from qxbook.functions.rounding import round_half_up
from qxbook.functions.sketches import percentile_rows
from qxbook.operators.experience import Z_95
from qxbook.scaleout.scratch import checkpointed

DELAY_PERCENTILES = (50, 75, 90, 95, 99)


def report_delay_profile(claims: DataFrame) -> DataFrame:
    """Return the claim count, total, and mean and maximum reporting delay per accident year."""
    profile = claims.groupBy(F.year("accident_date").alias("accident_year")).agg(
        F.count("*").alias("claim_count"),
        round_half_up(F.sum("claim_amount"), 2).alias("claim_total"),
        round_half_up(F.avg("report_delay_days"), 2).alias("avg_delay_days"),
        F.max("report_delay_days").alias("max_delay_days"),
    )
    return sort_report(profile, "accident_year")


def delay_quantiles(
    claims: DataFrame, percentiles: Sequence[int] = DELAY_PERCENTILES
) -> DataFrame:
    """Return reporting delay percentiles per accident quarter and overall."""
    delays = claims.selectExpr(
        "year(accident_date) || '-Q' || quarter(accident_date) AS accident_quarter",
        "report_delay_days AS delay_days",
    )
    sketch = percentile_rows("delay_days", percentiles)
    return (
        delays.rollup("accident_quarter")
        .agg(F.count("*").alias("claim_count"), sketch.alias("at"))
        .select("*", F.inline("at"))
        .select(
            or_all("accident_quarter"), "percentile_no", "claim_count", "delay_days"
        )
    )


def report_triangle(claims: DataFrame, as_of: date = STUDY_END) -> DataFrame:
    """Return claims reported by ``as_of`` per accident month and lag, including empty cells."""
    return _build_triangle(_aggregate_development_cells(claims, as_of), as_of).select(
        month_start(F.col("month")).alias("accident_month"),
        "lag_months",
        "claim_count",
        "claim_total",
        "cumulative_count",
        "cumulative_total",
    )


def chain_ladder_ibnr(claims: DataFrame, as_of: date = STUDY_END) -> DataFrame:
    """Return each accident month's chain-ladder IBNR at ``as_of`` and the amount reported later."""
    cells = checkpointed(_aggregate_development_cells(claims, as_of))
    reported_later = cells.where("lag_months IS NULL").selectExpr(
        "month", "claim_total AS later"
    )
    return (
        _project_to_ultimate(_build_triangle(cells, as_of))
        .join(reported_later, "month", "left")
        .select(
            month_start(F.col("month")).alias("accident_month"),
            "reported_total",
            "development_factor",
            "ultimate_total",
            "ibnr",
            F.expr("coalesce(later, 0) AS reported_later"),
        )
    )


def ibnr_uncertainty(claims: DataFrame, as_of: date = STUDY_END) -> DataFrame:
    """Return the chain-ladder IBNR's standard error and 95% interval, per month and in total.

    The standard error follows Mack (1993), combining process error and estimation error. Accident
    months share development factors, so the error of the total includes their covariance. The
    interval is a normal approximation floored at 0. The customary lognormal interval excludes 0,
    and so misses the usual outcome for an older month: no further claims are reported.
    """
    ultimates = _project_to_ultimate(
        _build_triangle(
            checkpointed(_aggregate_development_cells(claims, as_of)), as_of
        )
    )
    later_months_window = Window.orderBy(F.desc("month")).rowsBetween(
        Window.unboundedPreceding, -1
    )
    errors = (
        ultimates.coalesce(1)
        .withColumn(
            "younger",
            F.coalesce(F.sum("ultimate_total").over(later_months_window), F.lit(0.0)),
        )
        .withColumn("accident_month", iso_date(month_start(F.col("month"))))
        .rollup("accident_month")
        .agg(
            F.expr("sum(reported_total) AS reported_total"),
            F.expr("sum(ibnr) AS ibnr"),
            F.expr("sum(ultimate_total * process_rate) AS process"),
            F.expr(
                "sum(ultimate_total * ultimate_total * estimation_rate) AS estimation"
            ),
            F.expr("sum(2 * ultimate_total * younger * estimation_rate) AS covariance"),
        )
        .selectExpr(
            f"coalesce(accident_month, '{ALL}') AS accident_month",
            "reported_total",
            "ibnr",
            "sqrt(process) AS process_error",
            "sqrt(estimation + IF(accident_month IS NULL, covariance, 0)) AS estimation_error",
        )
        .withColumn("std_error", F.hypot("process_error", "estimation_error"))
    )
    reserve = F.col("ibnr")
    margin = Z_95 * F.col("std_error")
    bounds = {
        "lower_95": F.greatest(reserve - margin, F.lit(0.0)),
        "upper_95": reserve + margin,
    }
    return sort_report(errors.withColumns(bounds), "accident_month")


def unreported_backlog(
    claims: DataFrame, first_day: date = STUDY_START, last_day: date = STUDY_END
) -> DataFrame:
    """Return the daily backlog of deaths that had occurred but were not yet reported.

    Amounts are only ever added. A running balance would also subtract them, leaving floating-point
    error on days with no unreported claims.
    """
    last_offset = (last_day - first_day).days
    open_intervals = (
        claims.withColumn(
            "died", F.datediff("accident_date", F.lit(first_day)).cast("bigint")
        )
        .selectExpr(
            "*",
            "greatest(died, 0) AS opens",
            f"least(died + report_delay_days - 1, {last_offset}) AS closes",
        )
        .where("opens <= closes")
        .groupBy("opens", "closes")
        .agg(
            F.expr("count(*) AS claims"),
            F.expr("sum(claim_amount) AS amount"),
            F.expr("min(died) AS died"),
        )
    )
    # For a given opening day, the set of open claims is constant between consecutive closing days.
    still_open_window = Window.partitionBy("opens").orderBy(F.desc("closes"))
    segments = open_intervals.select(
        F.coalesce(F.lead("closes").over(still_open_window) + 1, "opens").alias(
            "since"
        ),
        "closes",
        F.sum("claims").over(still_open_window).alias("claims"),
        F.sum("amount").over(still_open_window).alias("amount"),
        F.min("died").over(still_open_window).alias("died"),
    )
    date_spine = claims.sparkSession.range(
        0, last_offset + 1, numPartitions=1
    ).selectExpr("id AS day", "0L AS claims", "0D AS amount")
    return (
        segments.selectExpr(
            "explode(sequence(since, closes)) AS day", "claims", "amount", "died"
        )
        .unionByName(date_spine, allowMissingColumns=True)
        .groupBy(
            F.date_add(F.lit(first_day), F.col("day").cast("int")).alias("as_of_date")
        )
        .agg(
            F.expr("sum(claims) AS unreported_count"),
            F.expr("sum(amount) AS unreported_total"),
            F.expr("int(max(day - died)) AS longest_wait_days"),
        )
    )


def loss_ratio_trend(claims: DataFrame, policies: DataFrame) -> DataFrame:
    """Return monthly claims and the trailing 12-month loss ratio for each risk class."""
    policy_totals = claims.groupBy(
        "policy_id", month_number("accident_date").alias("month")
    ).agg(F.expr("count(*) AS claims"), F.expr("sum(claim_amount) AS amount"))
    monthly_totals = checkpointed(
        policy_totals.join(policies, "policy_id")
        .groupBy("risk_class", "month")
        .agg(F.expr("sum(claims) AS claim_count"), F.expr("sum(amount) AS claim_total"))
    )
    month_range = monthly_totals.agg(
        F.expr("sequence(min(month), max(month))")
    ).scalar()
    trailing_window = (
        Window.partitionBy("risk_class").orderBy("month").rowsBetween(-11, 0)
    )
    trailing_total = F.sum("claim_total").over(trailing_window)
    return (
        policies.groupBy("risk_class")
        .agg(F.expr("sum(annual_premium) AS premiums"))
        .withColumn("months", month_range)
        .withColumn("month", F.explode("months"))
        .join(monthly_totals, ["risk_class", "month"], "left")
        .fillna(0, ["claim_count", "claim_total"])
        .select(
            "risk_class",
            month_start(F.col("month")).alias("accident_month"),
            "claim_count",
            "claim_total",
            trailing_total.alias("trailing_total"),
            F.when(
                F.count("*").over(trailing_window) == 12,
                trailing_total / F.col("premiums"),
            ).alias("loss_ratio"),
        )
    )


def _aggregate_development_cells(claims: DataFrame, as_of: date) -> DataFrame:
    """Aggregate claims by accident month and lag. The lag is null if reported after ``as_of``."""
    is_reported = F.col("report_delay_days") <= F.datediff(
        F.lit(as_of), "accident_date"
    )
    reported_on = F.when(is_reported, F.date_add("accident_date", "report_delay_days"))
    return (
        claims.withColumns(
            {"month": month_number("accident_date"), "reported_on": reported_on}
        )
        .withColumn("lag_months", month_number("reported_on") - F.col("month"))
        .groupBy("month", "lag_months")
        .agg(
            F.expr("count(*) AS claim_count"),
            F.expr("sum(claim_amount) AS claim_total"),
        )
    )


def _build_triangle(cells: DataFrame, as_of: date) -> DataFrame:
    """Expand each month with a reported claim to every elapsed lag, and add running totals."""
    lag_window = Window.partitionBy("month").orderBy("lag_months")
    lag_map_expr = "map_from_entries(collect_list((lag_months, (claim_count, claim_total)))) AS filled"
    return (
        cells.where("lag_months IS NOT NULL")
        .groupBy("month")
        .agg(F.expr(lag_map_expr))
        .selectExpr(
            "*", f"explode(sequence(0, {month_number_of(as_of)} - month)) AS lag_months"
        )
        .selectExpr(
            "month",
            "lag_months",
            "coalesce(filled[lag_months].claim_count, 0) AS claim_count",
            "coalesce(filled[lag_months].claim_total, 0) AS claim_total",
        )
        .select(
            "*",
            F.sum("claim_count").over(lag_window).alias("cumulative_count"),
            F.sum("claim_total").over(lag_window).alias("cumulative_total"),
            F.lead("claim_total").over(lag_window).alias("added_next"),
        )
    )


def _estimate_development_pattern(triangle: DataFrame) -> DataFrame:
    """Estimate each lag's factor to ultimate and remaining process and estimation error rates."""
    lag_stats = (
        triangle.withColumn(
            "base", F.expr("IF(added_next IS NULL, 0, cumulative_total)")
        )
        .groupBy("lag_months")
        .agg(
            F.expr("sum(base) AS base"),
            F.expr("coalesce(try_divide(sum(added_next), sum(base)), 0) AS growth"),
            F.expr("collect_list((base, added_next)) FILTER (WHERE base > 0) AS seen"),
        )
        .selectExpr(
            "*",
            """aggregate(seen, 0D, (total, month) ->
                   total + pow(month.added_next - growth * month.base, 2) / month.base
               ) AS squares""",
        )
        .coalesce(1)
    )
    # A lag with one observation has no sample variance, so extrapolate the decay of the last two.
    asc_window = Window.orderBy("lag_months")
    desc_window = Window.orderBy(F.desc("lag_months"))
    decay_expr = "least(1, try_divide(prior, estimate), try_divide(estimate, prior))"
    extrapolated = F.expr(f"estimate * {decay_expr}")
    return (
        lag_stats.withColumn(
            "estimate", F.expr("IF(size(seen) > 1, squares / (size(seen) - 1), NULL)")
        )
        .withColumn("prior", F.lag("estimate").over(asc_window))
        .withColumn(
            "variance",
            F.coalesce("estimate", F.last(extrapolated, True).over(asc_window)),
        )
        .withColumn(
            "noise",
            F.expr("IF(base > 0, coalesce(variance, 0), 0) / pow(1 + growth, 2)"),
        )
        .withColumn(
            "development_factor", F.product(F.expr("1 + growth")).over(desc_window)
        )
        .select(
            "lag_months",
            "development_factor",
            F.expr("sum(noise * development_factor)")
            .over(desc_window)
            .alias("process_rate"),
            F.expr("sum(IF(base > 0, noise / base, 0))")
            .over(desc_window)
            .alias("estimation_rate"),
        )
    )


def _project_to_ultimate(triangle: DataFrame) -> DataFrame:
    """Project the triangle's latest diagonal to ultimate."""
    return (
        triangle.where("added_next IS NULL")
        .selectExpr("month", "lag_months", "cumulative_total AS reported_total")
        .join(_estimate_development_pattern(triangle), "lag_months")
        .withColumn("ultimate_total", F.expr("reported_total * development_factor"))
        .withColumn("ibnr", F.expr("ultimate_total - reported_total"))
    )
