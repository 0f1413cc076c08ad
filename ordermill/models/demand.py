"""Forecast weekly demand per product line.

The forecast combines moving averages of several lengths. Each line gets its own weights, inversely
proportional to each average's squared error in a rolling backtest of that line's history (Bates
and Granger, "The Combination of Forecasts", 1969). Stable lines give more weight to long windows and
changing lines to short ones. Weights fitted on little history are noisy, so the result is
shrunk toward the simple eight-week mean.
"""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

_BASELINE_WEEKS = 8
_AVERAGE_WEEKS = (4, _BASELINE_WEEKS, 13, 26)
_SHRINKAGE = 0.5
_PRODUCT_LINE_WINDOW = "PARTITION BY line_id_fk"


def forecast_line_demand(
    order_line: DataFrame,
    sales_order: DataFrame,
    product: DataFrame,
    start: date,
    weeks: int = 4,
) -> DataFrame:
    """Return the ``forecast``, a naive ``baseline`` and the ``actual`` for ``weeks`` weeks from ``start``.

    The forecast uses only orders dated before ``start``; later orders only supply ``actual``.
    """
    weekly_demand = _build_weekly_demand(order_line, sales_order, product, start, weeks)

    def moving_avg_sql(frame: str) -> str:
        return f"avg(double(demand)) OVER ({_PRODUCT_LINE_WINDOW} ORDER BY week ROWS BETWEEN {frame})"

    # For each week, pair the moving averages of prior weeks with the actual mean demand over the horizon.
    backtest = weekly_demand.selectExpr(
        "*",
        *(
            f"{moving_avg_sql(f'{n} PRECEDING AND 1 PRECEDING')} AS mean_{n}"
            for n in _AVERAGE_WEEKS
        ),
        f"if(week <= -{weeks}, {moving_avg_sql(f'CURRENT ROW AND {weeks - 1} FOLLOWING')}, NULL) AS outcome",
    )
    fitted = backtest.selectExpr(
        "line_id_fk",
        "week",
        "demand",
        f"sum(if(week BETWEEN -{_BASELINE_WEEKS} AND -1, demand, 0)) OVER ({_PRODUCT_LINE_WINDOW}) AS recent",
        *(
            f"max(if(week = 0, mean_{n}, NULL)) OVER ({_PRODUCT_LINE_WINDOW}) AS level_{n}"
            for n in _AVERAGE_WEEKS
        ),
        *(
            f"1 / (1 + nvl(avg(pow(mean_{n} - outcome, 2)) OVER ({_PRODUCT_LINE_WINDOW}), 0)) AS weight_{n}"
            for n in _AVERAGE_WEEKS
        ),
    )
    weighted_sum_sql = " + ".join(f"weight_{n} * level_{n}" for n in _AVERAGE_WEEKS)
    total_weight_sql = " + ".join(f"weight_{n}" for n in _AVERAGE_WEEKS)
    return fitted.filter("week >= 0").selectExpr(
        "line_id_fk",
        f"date_add(DATE '{start}', week * 7) AS week_start",
        "demand AS actual",
        f"double(recent) / {_BASELINE_WEEKS} AS baseline",
        f"{_SHRINKAGE} * baseline + {1 - _SHRINKAGE} * ({weighted_sum_sql}) / ({total_weight_sql}) AS forecast",
    )


def _build_weekly_demand(
    order_line: DataFrame,
    sales_order: DataFrame,
    product: DataFrame,
    start: date,
    weeks: int,
) -> DataFrame:
    """Return each line's zero-filled weekly ``demand`` since its first sale; week 0 begins at ``start``."""
    orders = sales_order.filter(
        f"order_date < date_add(DATE '{start}', {weeks * 7})"
    ).selectExpr(
        "order_id", f"int(floor(datediff(order_date, DATE '{start}') / 7)) AS week"
    )
    return (
        order_line.filter("quantity > 0")
        .join(orders, "order_id")
        .join(
            product.selectExpr("product_code", "line_id AS line_id_fk").dropna(),
            "product_code",
        )
        .groupBy("line_id_fk", "week")
        .agg(F.expr("sum(quantity) AS demand"))
        .groupBy("line_id_fk")
        .agg(
            F.expr("map_from_entries(collect_list(struct(week, demand))) AS by_week"),
            F.expr("min(week) AS first_week"),
        )
        .filter("first_week < 0")
        .selectExpr("*", f"explode(sequence(first_week, {weeks - 1})) AS week")
        .selectExpr("line_id_fk", "week", "nvl(by_week[week], 0) AS demand")
    )
