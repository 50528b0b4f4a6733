"""A three-state Markov model of lapse, reinstatement and claim, fitted to the status change log."""

from datetime import date

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from qxbook.assumptions import DEFAULT_BANDS, STUDY_END, STUDY_START, AgeBands
from qxbook.frames import union_all
from qxbook.functions.dates import SECONDS_PER_DAY
from qxbook.numerics.markov import transition_probabilities
from qxbook.operators.constraints import filter_valid_rows
from qxbook.operators.lifecycle import DAYS_PER_YEAR
from qxbook.operators.rating import with_age_cohort
from qxbook.scaleout.ordering import NearestValue, OrderedGroups
from qxbook.schemas import ACTIVE, STATUS_CHANGES, STATUSES

GROUP_COLUMNS = ["risk_class", "age_cohort"]
TRANSITION_COLUMNS = ["from_status", "to_status"]

_MICROS_PER_DAY = SECONDS_PER_DAY * 1_000_000


def status_transition_model(
    policies: DataFrame,
    status_changes: DataFrame,
    start_date: date = STUDY_START,
    end_date: date = STUDY_END,
    bands: AgeBands = DEFAULT_BANDS,
) -> DataFrame:
    """Compute exposure, transitions, annual intensities and one-year probabilities.

    Results are grouped by risk class and age band. Each policy starts with the whole period as
    Active exposure. Each change then transfers the remaining time, in exact microseconds, from the
    old status to the new one, which avoids materialising status intervals.
    """
    start, end = (
        (day - date(1970, 1, 1)).days * _MICROS_PER_DAY
        for day in (start_date, end_date)
    )
    end += _MICROS_PER_DAY
    deduplicated_changes = (
        filter_valid_rows(status_changes, STATUS_CHANGES)
        .groupBy("policy_id", F.unix_micros("changed_at").alias("at"))
        .agg(F.expr("max_by(new_status, change_id) AS to_status"))
        .where(F.col("at") < end)
    )
    transitions = (
        OrderedGroups.of(deduplicated_changes, ["policy_id"], ["at"])
        .with_running(previous=NearestValue("to_status"))
        .rows.withColumn("from_status", F.coalesce("previous", F.lit(ACTIVE)))
        .where("from_status != to_status")
        .groupBy("policy_id", *TRANSITION_COLUMNS)
        .agg(
            F.expr(f"count_if(at >= {start}) AS transitions"),
            F.expr(f"sum(CAST({end} - greatest(at, {start}) AS decimal(28))) AS moved"),
        )
    )
    policy_groups = with_age_cohort(policies, bands).select("policy_id", *GROUP_COLUMNS)
    initial_exposure = policy_groups.selectExpr(
        *GROUP_COLUMNS, f"'{ACTIVE}' AS to_status", f"{end - start} AS moved"
    )
    totals = (
        union_all([transitions.join(policy_groups, "policy_id"), initial_exposure])
        .groupBy(*GROUP_COLUMNS, *TRANSITION_COLUMNS)
        .agg(F.expr("sum(transitions) AS transitions"), F.expr("sum(moved) AS moved"))
    )

    def fit_group(key: tuple[str, str], pdf: pd.DataFrame) -> pd.DataFrame:
        num_states = len(STATUSES)
        exposure_micros = dict.fromkeys(STATUSES, 0)
        counts = np.zeros((num_states, num_states), "int64")
        for row in pdf.itertuples():
            exposure_micros[row.to_status] += int(row.moved)
            if row.from_status in exposure_micros:
                exposure_micros[row.from_status] -= int(row.moved)
                index = STATUSES.index(row.from_status), STATUSES.index(row.to_status)
                counts[index] = row.transitions
        exposure_years = np.array(
            [
                [micros / (DAYS_PER_YEAR * _MICROS_PER_DAY)]
                for micros in exposure_micros.values()
            ]
        )
        intensities = np.divide(
            counts, exposure_years, out=np.zeros(counts.shape), where=exposure_years > 0
        )
        intensities -= np.diag(intensities.sum(axis=1))
        return pd.DataFrame(
            {
                **dict(zip(GROUP_COLUMNS, key)),
                "from_status": np.repeat(STATUSES, num_states),
                "to_status": np.tile(STATUSES, num_states),
                "exposure_years": np.repeat(exposure_years, num_states),
                "transitions": counts.ravel(),
                "intensity": intensities.ravel(),
                "one_year_probability": transition_probabilities(intensities).ravel(),
            }
        )

    return totals.groupBy(*GROUP_COLUMNS).applyInPandas(
        fit_group,
        "risk_class string, age_cohort string, from_status string, to_status string, "
        "exposure_years double, transitions bigint, intensity double, one_year_probability double",
    )
