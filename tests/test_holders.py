"""Test holder linkage against brute force, unclaimed benefit edge cases, and shuffle volumes."""

import random
from datetime import date
from itertools import combinations
from string import ascii_lowercase

import pytest

from qxbook.operators import holders
from qxbook.plans import risk
from qxbook.scaleout import joins
from qxbook.schemas import POLICIES
from tests.support import (
    make_status_change,
    make_claim,
    make_df,
    notice,
    policy,
    task_rows,
    collect_sorted_tuples,
    write_book,
)


def is_within_one_edit(left, right):
    shorter, longer = sorted((left, right), key=len)
    if len(shorter) == len(longer):
        return sum(a != b for a, b in zip(shorter, longer)) <= 1
    return any(longer[:n] + longer[n + 1 :] == shorter for n in range(len(longer)))


@pytest.mark.parametrize("bin_characters", [200, 1 << 21])
def test_linkage_matches_all_pairs_reference(spark, monkeypatch, bin_characters):
    monkeypatch.setattr(holders, "_MAX_BIN_CHARACTERS", bin_characters)
    rng, people = random.Random(1), []
    for length in range(1, 15):
        for position in range(length + 1):
            for num_replaced in (0, 1):
                name, age = "".join(rng.choices("abcdé😀", k=length)), rng.randrange(
                    30, 40
                )
                people += [
                    (name, age),
                    (f"{name[:position]}z{name[position + num_replaced :]}", age),
                ]
    people += people[::7]
    life_ids = list(range(len(people)))
    for (i, (left_name, age)), (j, (right_name, right_age)) in combinations(
        enumerate(people), 2
    ):
        if age == right_age and is_within_one_edit(left_name, right_name):
            min_id, max_id = sorted((life_ids[i], life_ids[j]))
            life_ids = [
                min_id if life_id == max_id else life_id for life_id in life_ids
            ]
    rows = [
        policy(f"P{n:04}", holder_name=name, holder_age=age)
        for n, (name, age) in enumerate(people)
    ]
    linked_df = holders.holder_linkage(make_df(spark, POLICIES, rows))
    assert collect_sorted_tuples(
        linked_df, "policy_id", "life_id", "life_policies"
    ) == [
        (f"P{n:04}", f"P{life_id:04}", life_ids.count(life_id))
        for n, life_id in enumerate(life_ids)
    ]


def test_shared_first_names_do_not_shuffle_one_row_per_character(spark, as_if_large):
    rng = random.Random(2)
    words = ["".join(rng.choices(ascii_lowercase, k=12)) for _ in range(3000)]
    rows = [
        policy(f"P{n}", holder_name=f"{words[n % 50]} {word}")
        for n, word in enumerate(words)
    ]
    with task_rows(spark) as stages:
        linked_df = holders.holder_linkage(make_df(spark, POLICIES, rows))
        assert linked_df.where("life_id = policy_id").count() == len(rows)
    assert sum(sum(stage.shuffled) for stage in stages) < 6 * len(rows)


@pytest.mark.parametrize("filter_words, rows_per_policy", [(1 << 19, 1), (1, 4)])
def test_unclaimed_benefits_limits_shuffle_of_living_holders(
    spark, tmp_path, as_if_large, monkeypatch, filter_words, rows_per_policy
):
    monkeypatch.setattr(joins, "_MAX_FILTER_WORDS", filter_words)
    num_policies = 10_000
    data_dir = write_book(
        tmp_path,
        files=2,
        policies=[
            policy(f"P{n}", holder_name=f"Holder {n // 2}") for n in range(num_policies)
        ],
        claims=[make_claim(f"C{n}", f"P{n}") for n in range(0, num_policies, 50)],
        status_changes=[
            make_status_change(n, f"P{n}", "Expired", hours=-24)
            for n in range(num_policies)
        ],
    )
    with task_rows(spark) as stages:
        actual = collect_sorted_tuples(risk.unclaimed_benefits(spark, data_dir))
    assert actual == sorted(
        (f"P{n + 1}", date(2024, 3, 1), f"P{n}", 2, "Expired", 0)
        for n in range(0, num_policies, 50)
    )
    assert sum(sum(stage.shuffled) for stage in stages) < rows_per_policy * num_policies


def test_unclaimed_benefits_handles_nulls_blank_names_and_duplicate_ids(
    spark, tmp_path
):
    id_name_pairs = [
        ("A", "Ann Lee"),
        ("B", "ann  lee "),
        ("B", "ann  lee "),
        (None, "Ann Lee"),
    ]
    id_name_pairs += [
        ("C", None),
        ("D", " "),
        ("E", ""),
        ("F", "One"),
        ("F", "Two"),
        ("G", "Two"),
    ]
    data_dir = write_book(
        tmp_path,
        policies=[
            policy(policy_id, holder_name=name) for policy_id, name in id_name_pairs
        ],
        claims=[
            make_claim("1", "A"),
            make_claim("2", "G", accident_date=None),
            make_claim("3", None),
        ],
        death_notices=[
            notice(n, policy_id) for n, policy_id in enumerate(["C", "D", "F", None])
        ]
        * 2,
        status_changes=[
            make_status_change(1, "B", "Expired", -24),
            make_status_change(2, None, "Expired", -24),
        ]
        * 2,
    )
    claim_death_date = date(2024, 3, 1)
    notice_death_date = date(2024, 2, 1)
    assert collect_sorted_tuples(risk.unclaimed_benefits(spark, data_dir)) == [
        (None, claim_death_date, "A", 4, "Active", 1000),
        ("B", claim_death_date, "A", 4, "Expired", 0),
        ("B", claim_death_date, "A", 4, "Expired", 0),
        ("D", notice_death_date, "D", 1, "Active", 1000),
        ("F", notice_death_date, "F", 1, "Active", 1000),
        ("F", notice_death_date, "F", 2, "Active", 1000),
        ("G", notice_death_date, "F", 2, "Active", 1000),
    ]


def test_unclaimed_benefits_is_empty_without_reported_deaths(spark, tmp_path):
    assert risk.unclaimed_benefits(
        spark, write_book(tmp_path, policies=[policy("A")])
    ).isEmpty()
