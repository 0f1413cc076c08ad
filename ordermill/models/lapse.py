"""Score each dealer's lapse (churn) risk with logistic regression."""

from datetime import date, timedelta

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from ordermill.storage import eager_checkpoint

# Training snapshots are taken this many days before the latest date with a fully observed horizon.
_SNAPSHOT_OFFSET_DAYS = (0, 30, 60)

_FEATURES = {
    "idleness": "ln(1 + days_idle)",
    "frequency": "ln(prior_orders)",
    "tenure": "ln(1 + days_known)",
    "recent_activity": "ln(1 + recent_orders)",
    "orders_overdue": "ln(1 + days_idle * prior_orders / (days_known - days_idle + 30))",
}


def predict_dealer_lapse(
    sales_order: DataFrame, cut_off: date, horizon_days: int = 90
) -> DataFrame:
    """Predict each dealer's ``risk`` of placing no order in the ``horizon_days`` starting at ``cut_off``.

    The model is trained on earlier snapshots whose horizons had ended by the cut-off, so later
    orders affect only ``lapsed``, the actual outcome.
    """
    training_dates = [
        cut_off - timedelta(horizon_days + offset) for offset in _SNAPSHOT_OFFSET_DAYS
    ]
    is_training = f"as_of < DATE '{cut_off}'"
    training_stats = Observation()
    snapshots = eager_checkpoint(
        _build_feature_snapshots(
            sales_order, [cut_off, *training_dates], horizon_days
        ).observe(
            training_stats,
            F.expr(f"count_if({is_training} AND lapsed) AS lapses"),
            F.expr(f"count_if({is_training}) AS examples"),
        )
    )
    lapse_count = training_stats.get["lapses"]
    example_count = training_stats.get["examples"]
    if 0 < lapse_count < example_count:
        risk_sql = _fit_risk_expression(snapshots.filter(is_training))
    else:
        # Fall back to a smoothed base rate when the training data doesn't contain both classes.
        risk_sql = f"{lapse_count + 1} / {example_count + 2}"
    return snapshots.filter(f"NOT {is_training}").selectExpr(
        "customer_code", "prior_orders", "days_idle", "lapsed", f"{risk_sql} AS risk"
    )


def _fit_risk_expression(examples: DataFrame) -> str:
    """Fit the model and return it as a SQL expression over the feature columns."""
    assembler = VectorAssembler(inputCols=list(_FEATURES), outputCol="features")
    training = assembler.transform(examples).selectExpr(
        "features", "double(lapsed) AS label"
    )
    model = LogisticRegression(regParam=0.01, maxIter=20, tol=1e-4).fit(training)
    terms = (
        f"{weight}D * {name}" for weight, name in zip(model.coefficients, _FEATURES)
    )
    return f"1 / (1 + exp(-({model.intercept}D + {' + '.join(terms)})))"


def _build_feature_snapshots(
    sales_order: DataFrame, snapshot_dates: list[date], horizon_days: int
) -> DataFrame:
    """Compute features and the ``lapsed`` label on each snapshot date for every dealer with prior orders."""
    dates_sql = ", ".join(f"DATE '{day}'" for day in snapshot_dates)
    return (
        sales_order.filter("customer_code IS NOT NULL")
        .selectExpr(
            "customer_code", "order_date", f"explode(array({dates_sql})) AS as_of"
        )
        .selectExpr("*", "datediff(as_of, order_date) AS age")
        .groupBy("customer_code", "as_of")
        .agg(
            F.expr("count_if(age > 0) AS prior_orders"),
            F.expr(f"count_if(age BETWEEN 1 AND {horizon_days}) AS recent_orders"),
            F.expr("min(age) FILTER (WHERE age > 0) AS days_idle"),
            F.expr("max(age) AS days_known"),
            F.expr(f"count_if(age <= 0 AND age > -{horizon_days}) = 0 AS lapsed"),
        )
        .filter("prior_orders > 0")
        .selectExpr(
            "*", *(f"{formula} AS {name}" for name, formula in _FEATURES.items())
        )
    )
