"""Policy scoring models, trained with 20% of the portfolio held out.

Policies with the same features get the same score, so each model is a lookup table with one row per
feature combination, and scoring is a broadcast join. The features have low cardinality: 252 cells,
three risk classes and ``COVER_BANDS`` limit the table to about 37,000 rows.
"""

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from qxbook.assumptions import DEFAULT_BASIS, MortalityBasis
from qxbook.functions.mortality import mortality_rate
from qxbook.numerics.regression import fit_logistic, logistic
from qxbook.operators.rating import HOLDER_CELL_COLUMNS, IS_CLAIMED
from qxbook.operators.underwriting import rule_class
from qxbook.schemas import PREFERRED, RISK_CLASSES, SUBSTANDARD

# Two bands per doubling of the sum assured, from about a thousand to over ten billion.
COVER_BANDS = range(20, 69)

# Predicted log odds are clipped to plus or minus this value.
_MAX_LOG_ODDS = 20.0

# Prior weight, in policies, of the coarser estimate at each level: nearby ages, same age, same cell.
_BACK_OFF_WEIGHTS = (1, 20, 100)
_NEARBY_YEARS = 2


def claim_probability_model(
    policies: DataFrame, basis: MortalityBasis = DEFAULT_BASIS, penalty: float = 25.0
) -> DataFrame:
    """Predict each policy's claim probability by logistic regression on its underwriting features.

    The offset is the mortality law scaled to the training claims. The regression learns corrections
    to it, which the ridge ``penalty`` shrinks towards zero when claims are sparse.
    """
    features = [*HOLDER_CELL_COLUMNS, "risk_class", "cover_band"]
    max_rate = basis.max_rate

    def fit_predict(cells: pd.DataFrame) -> pd.DataFrame:
        cells = cells.sort_values(features)
        lives, claims, base_rates = (
            cells[name].to_numpy() for name in ("lives", "claims", "law")
        )
        scaled_rates = np.minimum(
            base_rates * (claims.sum() + 0.5) / (lives @ base_rates + 0.5), max_rate
        )
        offset = np.log(scaled_rates / (1 - scaled_rates))
        # Standardise age and cover: centre on a typical claim and scale to roughly unit variance.
        age = (cells["holder_age"] - 55) / 15
        cover = (cells["cover_band"] - 34) / 3
        indicators = [
            cells["holder_gender"] == "Male",
            cells["is_smoker"],
            cells["risk_class"] == PREFERRED,
            cells["risk_class"] == SUBSTANDARD,
        ]
        design = np.column_stack(
            [np.ones(len(cells)), age, age * age, cover, *indicators]
        )
        log_odds = offset + design @ fit_logistic(
            design, claims, lives, offset, penalty
        )
        probability = logistic(log_odds.clip(-_MAX_LOG_ODDS, _MAX_LOG_ODDS))
        return cells[features].assign(claim_probability=probability)

    features_df = _with_features(policies).withColumn("claimed", F.expr(IS_CLAIMED))
    cells = features_df.groupBy(*features).agg(
        F.expr("count_if(NOT is_holdout) AS lives"),
        F.expr("count_if(claimed AND NOT is_holdout) AS claims"),
    )
    scores = (
        cells.withColumn("law", mortality_rate(*map(F.col, HOLDER_CELL_COLUMNS), basis))
        .groupBy()
        .applyInPandas(
            fit_predict, cells.selectExpr(*features, "0D AS claim_probability").schema
        )
    )
    scored = features_df.join(F.broadcast(scores), features)
    return scored.select("policy_id", "is_holdout", "claimed", "claim_probability")


def risk_class_model(policies: DataFrame) -> DataFrame:
    """Predict each policy's risk class from similar policies, alongside the rule-based class.

    Class probabilities use back-off smoothing from coarse to fine: the rule, nearby ages, the same
    age, then also the same gender and cover band. Each level uses the previous one as its prior, so
    its influence grows with its sample size.
    """
    features = [*HOLDER_CELL_COLUMNS, "cover_band"]
    features_df = _with_features(policies)
    vote_columns = {name: f"votes_{name.lower()}" for name in RISK_CLASSES}
    cells = features_df.groupBy(*features).agg(
        F.expr("count_if(NOT is_holdout) AS votes"),
        *[
            F.expr(f"count_if(risk_class = '{name}' AND NOT is_holdout) AS {column}")
            for name, column in vote_columns.items()
        ],
    )
    by_age = Window.partitionBy("is_smoker").orderBy("holder_age")
    age_windows = [
        by_age.rangeBetween(-_NEARBY_YEARS, _NEARBY_YEARS),
        by_age.rangeBetween(0, 0),
    ]

    def sum_by_level(column: str) -> list:
        return [*[F.sum(column).over(window) for window in age_windows], F.col(column)]

    candidates = []
    for name, column in vote_columns.items():
        probability = (F.col("rule_class") == name).cast("double")
        for count, total, weight in zip(
            sum_by_level(column), sum_by_level("votes"), _BACK_OFF_WEIGHTS
        ):
            probability = (count + weight * probability) / (total + weight)
        candidates.append(
            F.struct(probability.alias("share"), F.lit(name).alias("name"))
        )
    predictions = cells.withColumn("rule_class", rule_class()).select(
        *features,
        "rule_class",
        F.greatest(*candidates)["name"].alias("predicted_class"),
    )
    scored = features_df.join(F.broadcast(predictions), features)
    return scored.select(
        "policy_id", "is_holdout", "risk_class", "rule_class", "predicted_class"
    )


def _with_features(policies: DataFrame) -> DataFrame:
    band_expr = f"least(greatest(floor(2 * log2(sum_assured)), {COVER_BANDS[0]}), {COVER_BANDS[-1]})"
    return policies.selectExpr(
        "*",
        f"int({band_expr}) AS cover_band",
        "endswith(policy_id, '0') OR endswith(policy_id, '5') AS is_holdout",
    )
