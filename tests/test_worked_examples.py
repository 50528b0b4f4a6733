"""Job tests on small datasets with hand-calculated results and rows on each side of a boundary.

The valuation examples use a mortality rate of 0.48. At 4% interest, the combined one-year survival
and discount factor is then 0.5, and one year of cover for 1,300 has a present value of 600.
"""

from datetime import date, datetime, timedelta, timezone

import pytest

from qxbook.jobs import discover_jobs
from tests.support import (
    make_application,
    make_claim,
    make_feed_row,
    notice,
    policy,
    make_rate,
    collect_sorted_tuples,
    write_book,
)

SUB = "Substandard"
MICROSECOND = timedelta(microseconds=1)
EXAMPLES = {}


def register_example(job, expected, where="true", **tables):
    EXAMPLES[job] = tables, where, expected


def utc_midnight(*date_parts):
    return datetime(*date_parts, tzinfo=timezone.utc)


def make_status_change_at(change_id, policy_id, new_status, changed_at):
    return dict(
        change_id=change_id,
        policy_id=policy_id,
        new_status=new_status,
        changed_at=changed_at,
    )


def make_death_claim(claim_id, policy_id, date_parts, delay_days=10, amount=1000.0):
    return make_claim(
        claim_id,
        policy_id,
        accident_date=date(*date_parts),
        report_delay_days=delay_days,
        claim_amount=amount,
    )


def make_halving_rates(*ages):
    return [make_rate(age, 0.48) for age in ages]


def approx_equal(expected):
    return pytest.approx(expected, rel=1e-5)


# Valuation

VALUATION_POLICIES = [
    policy("A", sum_assured=1300.0),
    policy("no status", status=None),
    policy("gap", holder_age=61),
]

register_example(
    "policy_valuation",
    [("A", 1050, 350, 210, 910)],
    policies=VALUATION_POLICIES,
    mortality_life_table=make_halving_rates(60, 61, 62, 64),
)
QUOTE_FIELDS = {"holder_age": 60, "holder_gender": "Female", "sum_assured": 1300.0}
register_example(
    "term_quotes",
    [(1, 3, 1050, 600, 810), (1, 10, 1198.828125, 600, 810), (2, 3, 1050, 600, 810)],
    applicants=[
        *[make_application(1, **QUOTE_FIELDS, holder_name="x" * 100)] * 2,
        make_application(2, **{**QUOTE_FIELDS, "holder_age": 61}),
        make_application(3, **QUOTE_FIELDS, holder_name="x" * 101),
        make_application(4, **{**QUOTE_FIELDS, "sum_assured": 1e10}),
    ],
    mortality_life_table=make_halving_rates(*range(60, 70)),
)
# Mortality is 0 for nine years and 1 in the tenth, so premiums of 100 only accumulate interest.
SAVINGS = [
    104,
    212.16,
    324.6464,
    441.6323,
    563.2975,
    689.8294,
    821.4226,
    958.2795,
    1100.611,
]
register_example(
    "reserve_runoff",
    [
        ("A", year, approx_equal(100), approx_equal(reserve))
        for year, reserve in enumerate(SAVINGS, 1)
    ],
    policies=[policy("A", sum_assured=1248.63514), *VALUATION_POLICIES[1:]],
    mortality_life_table=[make_rate(age, float(age == 69)) for age in range(60, 70)],
)
register_example(
    "cash_flow_projection",
    [
        ("Standard", 1, 1, 0.48, 200, 120, 624, -520),
        ("Standard", 2, 0.52, 0.2496, 104, 62.4, 324.48, -260),
        (SUB, 1, 1, 0.48, 200, 120, 624, -520),
    ],
    policies=[
        *VALUATION_POLICIES,
        policy("old", holder_age=79, sum_assured=1300.0, risk_class="Standard"),
    ],
    mortality_life_table=make_halving_rates(60, 62, 79, 80, 81),
)
register_example(
    "sensitivity_grid",
    [
        (0, 100, SUB, 1, 1117.2096, 1432.32, 0, 0),
        (0, 800, SUB, 1, 1300, 800, 1, 500),
        (4, 100, SUB, 1, 1050, 1400, 0, 0),
        (4, 800, SUB, 1, 1250, 800, 1, 450),
    ],
    where="interest_percent IN (0, 4) AND mortality_percent IN (100, 800)",
    policies=[
        policy("A", sum_assured=1300.0, annual_premium=920.0),
        *VALUATION_POLICIES[1:],
    ],
    mortality_life_table=make_halving_rates(60, 61, 62),
)

# Experience, pricing and risk

RATES = [make_rate(60, 0.1), make_rate(19, 0.5), make_rate(40, 0.0)]
MIXED_POLICIES = [
    policy("A", status="Claimed"),
    policy("B", sum_assured=3000.0, annual_premium=500.0, status=None),
    policy("young", holder_age=19),
    policy("unrated", holder_age=61, status="Claimed"),
]
MIXED_BOOK = {"policies": MIXED_POLICIES, "mortality_life_table": RATES}
ACTIVE_BOOK = {
    "policies": [
        *(
            policy(policy_id, sum_assured=amount)
            for policy_id, amount in [("b", 2e3), ("B", 2e3), ("C", 1e3)]
        ),
        policy("safe", holder_age=40, sum_assured=5000.0),
        *VALUATION_POLICIES[1:],
    ],
    "mortality_life_table": RATES,
}
register_example(
    "policy_loadings",
    [
        ("A", SUB, 200, 100, 100, 0.5),
        ("B", SUB, 500, 300, 200, 0.4),
        ("young", SUB, 200, 500, -300, -1.5),
    ],
    **MIXED_BOOK,
)
register_example(
    "premium_split",
    [
        (SUB, "50-64", 2, 700, 400, 240, 60, 0.15, 1),
        (SUB, "65+", 1, 200, 500, 120, -420, -0.84, 1),
    ],
    **MIXED_BOOK,
)
register_example(
    "unrated_policies",
    [(61, "Female", False, 1, 1000, 200, 1)],
    policies=[
        *MIXED_POLICIES,
        policy("rated, though too old to insure", holder_age=85),
    ],
    mortality_life_table=[*RATES, make_rate(85, 0.2)],
)
register_example(
    "rate_revision_impact",
    [(SUB, "35-49", 1, 0, 0, 0, 0), (SUB, "50-64", 3, 3, 500, 1000, 2)],
    rate_feed=[
        make_feed_row(1, make_rate(60, 0.9)),
        make_feed_row(2, make_rate(60, 0.2)),
        make_feed_row(3, make_rate(60, 1.5)),
    ],
    **ACTIVE_BOOK,
)
register_example(
    "cover_concentration",
    [
        (25, 1, 1e3, 1e3, 100, 0.1),
        (50, 1, 2e3, 2e3, 200, 0.3),
        (75, 1, 2e3, 2e3, 200, 0.5),
        (100, 1, 5e3, 5e3, 0, 1),
    ],
    **ACTIVE_BOOK,
)
register_example(
    "largest_risks",
    [
        ("35-49", 1, "safe", 5000, 0, None),
        ("50-64", 1, "B", 2000, 36e4, 4 / 9),
        ("50-64", 2, "b", 2000, 36e4, 8 / 9),
        ("50-64", 3, "C", 1000, 9e4, 1),
    ],
    **ACTIVE_BOOK,
)
register_example(
    "risk_capital_allocation",
    [
        ("B", 4 / 9, 1030.4, -120 / 1030.4),
        ("C", 1 / 9, 257.6, -20 / 257.6),
        ("b", 4 / 9, 1030.4, -120 / 1030.4),
        ("safe", 0, 0, None),
    ],
    **ACTIVE_BOOK,
)
# At age 18 the premium formula gives 35 + 120 + 5.25. With a sum assured of 1, the premium is just
# the expense loading at any age.
register_example(
    "underwriting_audit",
    [
        (SUB, "Preferred", 3, 519.5, 440, 1, 0.5),
        (SUB, "Standard", 2, 400, 240, 0, 0),
        (SUB, SUB, 2, 400, 240, 0, 0),
    ],
    policies=[
        *(
            policy(f"{premium}", holder_age=18, sum_assured=1e5, annual_premium=premium)
            for premium in (159.5, 160.0)
        ),
        *(
            policy(f"{age}", holder_age=age, sum_assured=1.0)
            for age in (34, 35, 55, 56)
        ),
        policy("smoker", holder_age=20, is_smoker=True, sum_assured=1.0),
    ],
)
register_example(
    "office_premiums",
    [("A", SUB, 200, "Preferred", 35, 120, 5.25, 160)],
    policies=[policy("A", holder_age=18, sum_assured=1e5)],
)

# Policyholder matching

NAME_VARIANT_POLICIES = [
    policy("P10", holder_name="  ZOË  Lee "),
    policy("P2", holder_name="zoë lee", is_smoker=True, sum_assured=3000.0),
    policy("P3", holder_name="Zoe Lee"),
    policy("P4", holder_name="Zoe Leeh", status=None),
    policy("P5", holder_name="Zoe Lee", holder_age=61),
    policy("P6", holder_name="Zeo Lee"),
    policy("P7", holder_name=" "),
    policy("P8", holder_name=""),
    policy("P9", holder_name="z"),
]
register_example(
    "holder_accumulation",
    [("zoë lee", 60, "Female", 2, 4000, 400, 3000, "P10", True)],
    policies=NAME_VARIANT_POLICIES,
)
register_example(
    "holder_linkage",
    [
        *((f"P{n}", "P10", 4, 6000) for n in (10, 2, 3, 4)),
        *((f"P{n}", f"P{n}", 1, 1000) for n in range(5, 10)),
    ],
    policies=NAME_VARIANT_POLICIES,
)
register_example(
    "unclaimed_benefits",
    [
        ("P1", date(2024, 2, 1), "P10", 3, "Expired", 0),
        ("P2", date(2024, 2, 1), "P10", 3, "Active", 3000),
        ("P7", date(2024, 2, 1), "P7", 1, "Active", 1000),
    ],
    policies=[*NAME_VARIANT_POLICIES, policy("P1", holder_name="Zoë Lee")],
    claims=[make_death_claim("1", "P10", (2024, 2, 1))],
    death_notices=[
        notice(1, "P2"),
        notice(2, "P7"),
        notice(3, "P3", accident_date=None),
    ],
    status_changes=[
        make_status_change_at(
            1, "P1", "Expired", utc_midnight(2024, 2, 1) - MICROSECOND
        ),
        make_status_change_at(2, "P2", "Expired", utc_midnight(2024, 2, 1)),
    ],
)

# Claim development

register_example(
    "report_delay_profile",
    [(2023, 3, 2000.13, 3.67, 10), (2024, 1, 1000, 400, 400)],
    claims=[
        make_death_claim("1", "A", (2023, 1, 1), 0, 0.125),
        make_death_claim("2", "A", (2023, 6, 1), 1),
        make_death_claim("3", "B", (2023, 12, 31), 10),
        make_death_claim("4", "C", (2024, 1, 1), 400),
    ],
)
register_example(
    "report_triangle",
    [
        (date(2025, 10, 1), 0, 0, 0, 0, 0),
        (date(2025, 10, 1), 1, 1, 1000, 1, 1000),
        (date(2025, 10, 1), 2, 1, 5, 2, 1005),
        (date(2025, 12, 1), 0, 1, 1000, 1, 1000),
    ],
    claims=[
        make_death_claim("next day", "A", (2025, 10, 31), 1),
        make_death_claim("last day", "A", (2025, 10, 31), 61, 5.0),
        make_death_claim("a day late", "B", (2025, 11, 30), 32),
        make_death_claim("same month", "C", (2025, 12, 1), 30),
    ],
)
register_example(
    "unreported_backlog",
    [
        (date(2023, 1, 1), 1, 1000, 2),
        (date(2023, 1, 2), 2, 1005, 3),
        (date(2023, 1, 3), 1, 5, 1),
        (date(2023, 1, 4), 0, 0, None),
        (date(2025, 12, 31), 1, 1000, 0),
    ],
    where="as_of_date < '2023-01-05' OR unreported_count > 0",
    claims=[
        make_death_claim("1", "A", (2022, 12, 30), 4),
        make_death_claim("2", "A", (2023, 1, 2), 2, 5.0),
        make_death_claim("3", "B", (2023, 1, 4), 0),
        make_death_claim("4", "C", (2025, 12, 31), 9),
    ],
)
register_example(
    "loss_ratio_trend",
    [
        (SUB, date(2023, 11, 1), 0, 0, 1005, None),
        (SUB, date(2023, 12, 1), 0, 0, 1005, 2.5125),
        (SUB, date(2024, 1, 1), 1, 100, 100, 0.25),
    ],
    where="accident_month > '2023-10-01'",
    policies=[policy("A"), policy("B", status="Expired")],
    claims=[
        make_death_claim("1", "A", (2023, 1, 1)),
        make_death_claim("2", "A", (2023, 1, 31), amount=5.0),
        make_death_claim("3", "B", (2024, 1, 1), amount=100.0),
        make_death_claim("4", "nobody", (2025, 1, 1)),
    ],
)

# Policy status history

FEBRUARY = utc_midnight(2023, 2, 1)
MARCH = utc_midnight(2023, 3, 1)
STATUS_CHANGE_LOG = [
    make_status_change_at(9, "A", "Expired", FEBRUARY - MICROSECOND),
    make_status_change_at(1, "A", "Expired", FEBRUARY),
    make_status_change_at(2, "A", "Claimed", MARCH),
    *[make_status_change_at(3, "A", "Active", MARCH)] * 2,
    make_status_change_at(4, "A", "expired", MARCH),
    make_status_change_at(5, "B", "Claimed", None),
    make_status_change_at(6, "a", "Claimed", FEBRUARY),
]
STATUS_CHANGE_BOOK = {
    "policies": [policy("A"), policy("B", status="Expired")],
    "status_changes": STATUS_CHANGE_LOG,
}

register_example(
    "status_history",
    [
        ("A", 1, "Expired", FEBRUARY - MICROSECOND, MARCH, 9),
        ("A", 2, "Active", MARCH, None, 3),
    ],
    **STATUS_CHANGE_BOOK,
)
register_example(
    "status_at_death",
    [
        ("1", "A", "Active", None, None, True),
        ("2", "A", "Expired", 9, 1, False),
        ("3", "A", "Expired", 1, 28, False),
        ("4", "A", "Active", 3, 1, True),
        ("5", "a", None, None, None, False),
    ],
    claims=[
        make_death_claim("1", "A", (2023, 1, 31)),
        make_death_claim("2", "A", (2023, 2, 1)),
        make_death_claim("3", "A", (2023, 3, 1)),
        make_death_claim("4", "A", (2023, 3, 2)),
        make_death_claim("5", "a", (2023, 3, 2)),
    ],
    **STATUS_CHANGE_BOOK,
)
register_example(
    "inforce_movement",
    [
        (SUB, date(2023, 1, 1), 2, 1, 0, 0, 1, 1000),
        (SUB, date(2023, 2, 1), 1, 0, 0, 0, 1, 1000),
        (SUB, date(2023, 3, 1), 1, 0, 0, 1, 2, 2000),
        (SUB, date(2025, 12, 1), 2, 0, 0, 0, 2, 2000),
    ],
    where="month_start NOT BETWEEN '2023-04-01' AND '2025-11-01'",
    **STATUS_CHANGE_BOOK,
)
# One lapse in exactly two years of Active exposure; the observation period is 1,096 days.
LAPSED_YEARS = (2 * 1096 - 730.5) / 365.25
register_example(
    "status_transition_model",
    [
        (SUB, "50-64", "Active", "Active", 2, 0, -0.5, approx_equal(0.606531)),
        (SUB, "50-64", "Active", "Claimed", 2, 0, 0, 0),
        (SUB, "50-64", "Active", "Expired", 2, 1, 0.5, approx_equal(0.393469)),
        (SUB, "50-64", "Claimed", "Active", 0, 0, 0, 0),
        (SUB, "50-64", "Claimed", "Claimed", 0, 0, 0, 1),
        (SUB, "50-64", "Claimed", "Expired", 0, 0, 0, 0),
        (SUB, "50-64", "Expired", "Active", LAPSED_YEARS, 0, 0, 0),
        (SUB, "50-64", "Expired", "Claimed", LAPSED_YEARS, 0, 0, 0),
        (SUB, "50-64", "Expired", "Expired", LAPSED_YEARS, 0, 0, 1),
    ],
    policies=[policy("A"), policy("B")],
    status_changes=[
        make_status_change_at(
            1, "A", "Claimed", utc_midnight(2023, 1, 1) + timedelta(days=730.5)
        ),
        make_status_change_at(
            2, "A", "Expired", utc_midnight(2023, 1, 1) + timedelta(days=730.5)
        ),
        make_status_change_at(3, "A", "Active", utc_midnight(2026, 1, 1)),
        make_status_change_at(
            4, "B", "Expired", utc_midnight(2023, 1, 1) - MICROSECOND
        ),
        make_status_change_at(5, "B", "Expired", MARCH),
        make_status_change_at(6, "nobody", "Claimed", MARCH),
    ],
)

# Audits and feed ingestion

AUDIT_BOOK = {
    "policies": [
        policy("A", status=None),
        policy("B", status="Claimed"),
        policy("C", status="Claimed"),
    ],
    "claims": [
        make_claim("1", "A"),
        make_claim("2", "A", claim_amount=1000.006),
        make_claim("3", "B", claim_amount=1000.004),
        make_claim("4", "C "),
    ],
}
register_example(
    "claim_audit",
    [
        *(
            ("A", finding, 1000, 2, 2000.006)
            for finding in ("amount_differs", "not_marked", "several_claims")
        ),
        ("C", "no_claim", 1000, 0, 0),
    ],
    **AUDIT_BOOK,
)
register_example(
    "orphan_claims", [("4", "C ", 1000, date(2024, 3, 1), 10)], **AUDIT_BOOK
)
# The 2023 claims total 100 cents, so the sampling points fall on the odd-numbered cents.
register_example(
    "claim_audit_sample",
    [
        ("b", 2023, "A", 0.025, 2),
        ("d", 2023, "A", 0.96, 48),
        ("huge", 2024, "A", 1e28, 50),
    ],
    claims=[
        make_death_claim("z", "A", (2023, 1, 1), amount=0.01),
        make_death_claim("b", "A", (2023, 1, 2), amount=0.025),
        make_death_claim("c", "A", (2023, 1, 2), amount=0.004),
        make_death_claim("d", "A", (2023, 1, 2), amount=0.96),
        make_death_claim("huge", "A", (2024, 1, 1), amount=1e28),
        make_death_claim("small", "A", (2024, 1, 1)),
        make_death_claim("no cent", "A", (2025, 1, 1), amount=0.001),
    ],
)
register_example(
    "life_table_audit",
    [
        (60, "Female", False, "falls_with_age", 0.1, 1),
        (60, "Female", False, "gap_after", 0.1, 1),
        (62, "Female", True, "smoker_lighter", 0.04, 0),
    ],
    policies=[policy("A", status=None)],
    mortality_life_table=[
        *(
            make_rate(*age_and_qx)
            for age_and_qx in [(58, 0.2), (59, 0.2), (60, 0.1), (62, 0.05)]
        ),
        make_rate(62, 0.04, is_smoker=True),
    ],
)
POLICY_FEED_ROWS = [
    *[
        make_feed_row(
            1, policy("A"), holder_age="80", sum_assured="9999999999.99", status=""
        )
    ]
    * 2,
    make_feed_row(
        2,
        policy("A"),
        holder_age="81",
        is_smoker="TRUE",
        annual_premium="1e2",
        status=None,
    ),
    make_feed_row(
        3, policy(None), holder_name="", sum_assured="0", annual_premium=None
    ),
]
register_example(
    "conform_policy_feed",
    [
        (
            1,
            "A",
            "Holder of A",
            80,
            "Female",
            False,
            9999999999.99,
            200,
            SUB,
            "Active",
            0,
        ),
        (2, "A", "Holder of A", 81, "Female", None, 1000, None, SUB, None, 2),
        (3, None, "", 60, "Female", False, 0, None, SUB, "Active", 0),
    ],
    policy_feed=POLICY_FEED_ROWS,
)
register_example(
    "policy_row_violations",
    [
        (2, "annual_premium", "representable", "1e2"),
        (2, "holder_age", "range", "81"),
        (2, "is_smoker", "domain", "TRUE"),
        (3, "annual_premium", "required", None),
        (3, "policy_id", "required", None),
        (3, "sum_assured", "range", "0"),
    ],
    policy_feed=POLICY_FEED_ROWS,
)
FEEDS = {
    "claim_feed": [
        make_feed_row(
            1,
            make_claim("new", "A"),
            accident_date="2025-02-29",
            report_delay_days="-1",
        ),
        *[
            make_feed_row(
                2,
                make_claim("new", "A"),
                accident_date="2024-02-29",
                report_delay_days="0",
            )
        ]
        * 2,
        make_feed_row(3, make_claim("new", "A")),
        make_feed_row(4, make_claim("old", "A")),
        make_feed_row(5, make_claim("lost", "a")),
    ],
    "rate_feed": [
        make_feed_row(1, make_rate(61, 1.0)),
        make_feed_row(2, make_rate(61, 1.01), is_smoker="false"),
        make_feed_row(3, make_rate(60, 0.0), age="060"),
    ],
}
register_example(
    "claim_and_rate_violations",
    [
        ("claim_feed", 1, "accident_date", "representable", "2025-02-29"),
        ("claim_feed", 1, "report_delay_days", "range", "-1"),
        ("rate_feed", 2, "qx", "range", "1.01"),
    ],
    **FEEDS,
)
register_example(
    "duplicate_keys",
    [
        ("claim_feed", "new", 3, 3, 1, 3),
        ("policy_feed", "A", 2, 2, 1, 2),
        ("rate_feed", "61|Female|0", 2, 2, 1, 2),
    ],
    policy_feed=POLICY_FEED_ROWS,
    **FEEDS,
)
register_example(
    "bulk_insert_claims_and_rates",
    [
        ("claims", 1, 5, 1, 1, 1, 1, False, 1, 5),
        ("claims", 2, 1, 0, 0, 0, 0, True, 2, 1005),
        ("mortality_life_table", 1, 3, 1, 0, 1, 0, False, 3, 0.6),
        ("mortality_life_table", 2, 1, 0, 0, 0, 0, True, 4, 1.6),
    ],
    policies=[policy("A")],
    claims=[make_claim("old", "A", claim_amount=5.0)],
    mortality_life_table=RATES,
    **FEEDS,
)


@pytest.mark.concurrent
@pytest.mark.parametrize("name", EXAMPLES)
def test_worked_example(spark, tmp_path, name):
    tables, where, expected = EXAMPLES[name]
    actual = collect_sorted_tuples(
        discover_jobs()[name](spark, write_book(tmp_path / name, **tables)).where(where)
    )
    assert actual == [
        tuple(
            (
                pytest.approx(value, rel=1e-9, abs=0)
                if type(value) in (int, float)
                else value
            )
            for value in row
        )
        for row in expected
    ]
