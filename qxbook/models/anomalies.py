"""Anomaly scoring and ranking of claims for review."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from qxbook.operators.lifecycle import with_status_at_death
from qxbook.operators.rating import HOLDER_CELL_COLUMNS, attach_mortality
from qxbook.scaleout.ordering import with_row_number
from qxbook.scaleout.scratch import checkpointed

# Anomaly signals as SQL expressions. Higher is more anomalous; null means the input is missing.
SIGNALS = {
    "large_amount": "ln(claim_amount)",
    "amount_mismatch": "abs(ln(claim_amount) - ln(sum_assured))",
    "late_report": "log1p(report_delay_days)",
    "low_risk_holder": "-ln(qx + 1e-12)",
    "recent_change": "-ln(days_since_change)",
    "not_in_force": "int(NOT in_force) + int(status_at_death IS NULL)",
}

# Signals are logarithms of doubles, so at this resolution each has under 100,000 levels.
_LEVELS_PER_UNIT = 64


def rank_claim_anomalies(
    claims: DataFrame,
    policies: DataFrame,
    life_table: DataFrame,
    status_changes: DataFrame,
) -> DataFrame:
    """Return each claim with its ``review_rank`` (most anomalous first) and top-scoring signal.

    Each signal's rarity score is the negative log10 of its empirical tail probability: 1 if 10% of
    claims are at least as extreme, 2 if 1% are. This assumes no distribution and puts all signals
    on one scale, so they can be summed into ``unusual_score``.
    """
    holders = policies.select("policy_id", *HOLDER_CELL_COLUMNS, "sum_assured")
    enriched = attach_mortality(
        with_status_at_death(claims, holders, status_changes), life_table, "left"
    )
    level_exprs = [
        f"int(rint(({sql}) * {_LEVELS_PER_UNIT})) AS {name}"
        for name, sql in SIGNALS.items()
    ]
    detail_columns = [
        *claims.columns,
        "sum_assured",
        "qx",
        "status_at_death",
        "days_since_change",
    ]
    signals_df = checkpointed(enriched.selectExpr(*detail_columns, *level_exprs))
    rarity_scores = F.broadcast(checkpointed(_compute_rarity_scores(signals_df)))
    for name in SIGNALS:
        join_condition = F.expr(
            f"mark = named_struct('signal', '{name}', 'level', {name})"
        )
        signals_df = signals_df.join(rarity_scores, join_condition, "left").selectExpr(
            f"* EXCEPT ({name}, mark, rarity)", f"coalesce(rarity, 0) AS {name}_score"
        )
    score_columns = [f"{name}_score" for name in SIGNALS]
    score_structs = ", ".join(
        f"struct({name}_score AS score, '{name}' AS name)" for name in SIGNALS
    )
    scored = signals_df.selectExpr(
        "*",
        f"{' + '.join(score_columns)} AS unusual_score",
        f"greatest({score_structs}).name AS main_signal",
    )
    ranked = with_row_number(
        scored, [F.desc("unusual_score"), "claim_id"], "review_rank"
    )
    return ranked.select(
        "review_rank", "unusual_score", "main_signal", *detail_columns, *score_columns
    )


def _compute_rarity_scores(signals_df: DataFrame) -> DataFrame:
    """Compute log10(total claims / claims at or above the level) for each signal and level."""
    counts = (
        signals_df.unpivot([], list(SIGNALS), "signal", "level")
        .groupBy("signal", "level")
        .count()
    )
    signal_window = Window.partitionBy("signal")
    tail_count = F.sum("count").over(signal_window.orderBy(F.desc("level")))
    rarity = F.log10(F.sum("count").over(signal_window) / tail_count)
    return counts.select(
        F.struct("signal", "level").alias("mark"), rarity.alias("rarity")
    )
