"""Tests for claimant identity resolution. All names are fictional."""

import random
import string

from claimledger.investigations.identities import resolve_identities
from tests.helpers import by, claim, make_df, policy, collect_rows


def test_merges_name_variants_and_separates_similar_names(spark):
    policyholders = ["Mira T. Vossberg", "Mira T. Vossberk", "Jonas Eskelund", None]
    expected = {
        ("POL-0", " MÏRA T VOSSBERG\t"): "Mira T. Vossberg",
        ("POL-2", "Vossberg, Mira T."): "Mira T. Vossberg",
        ("POL-0", "Vossbreg Mira T."): "Mira T. Vossberg",
        ("POL-0", "M. Vossberg"): "Mira T. Vossberg",
        ("POL-0", "Mira T. Vossberk"): "Mira T. Vossberk",
        ("POL-0", "Henrik Vossberg"): "Henrik Vossberg",
        ("POL-9", "Mira T. Vossberx"): "Mira T. Vossberx",
        ("POL-9", "Jonas Eskelunt"): "Jonas Eskelund",
        ("", "J. Eskelund"): "Jonas Eskelund",
        ("POL-3", "Bo"): "Bo",
    }
    rows = [
        claim(n, reference_no=reference, claimant_name=name)
        for n, (reference, name) in enumerate(expected)
    ]
    rows += [rows[0], claim(50, claimant_name=None), claim(51, claimant_name=" - ")]
    policies_df = make_df(
        spark,
        "reference_policies",
        [policy(n, policyholder=name) for n, name in enumerate(policyholders)],
    )
    result = collect_rows(
        resolve_identities(make_df(spark, "claim_fields", rows), policies_df)
    )
    assert {
        (row["reference_no"], row["claimant_name"]): row["identity_name"]
        for row in result
    } == expected
    assert {row["claims"] for row in result} == {1}


def test_merges_variants_across_policies_but_not_relative_on_same_policy(spark):
    variants = [
        "Mira Vossberg",
        "M. T. Vossberg",
        "M. Vossberg",
        "Mira T. Vossbreg",
        "Mira T. Bossberg",
        "M. Vosberg",
    ]
    non_matches = ["Mira K. Vossberg-Ulm", "Bo Ulm", "Jo Ulm"]
    rows = [
        claim(n, reference_no="POL-9", claimant_name=name)
        for n, name in enumerate(variants + non_matches)
    ]
    rows.append(claim(20, claimant_name="Nina T. Vossberg"))
    policies_df = make_df(
        spark, "reference_policies", [policy(policyholder="Mira T. Vossberg")]
    )
    result_df = resolve_identities(make_df(spark, "claim_fields", rows), policies_df)
    assert by(result_df, "claimant_name", "identity_name") == {
        **dict.fromkeys(variants, "Mira T. Vossberg"),
        **{name: name for name in [*non_matches, "Nina T. Vossberg"]},
    }


def test_recovers_ground_truth_identities(spark):
    rng = random.Random(2)

    def random_name() -> str:
        return "".join(rng.choices(string.ascii_lowercase, k=7)).title()

    def random_variant(first: str, last: str) -> str:
        typo_pos = rng.randrange(1, 7)
        misspelt = (
            last[:typo_pos]
            + rng.choice(["", "x", last[typo_pos] * 2])
            + last[typo_pos + 1 :]
        )
        return rng.choice(
            [
                *[f"{first} {last}"] * 4,
                f"{last} {first}",
                f"{first[0]}. {last}",
                f"{first} {misspelt}",
            ]
        )

    people = [(random_name(), random_name()) for _ in range(300)]
    policies = [
        policy(n, policyholder=" ".join(name)) for n, name in enumerate(people[:200])
    ]
    submissions = [
        (
            person_id,
            f"POL-{rng.choice([person_id, person_id, rng.randrange(200)])}",
            random_variant(*people[person_id]),
        )
        for person_id in list(range(300)) * 10
    ]
    rows = [
        claim(n, reference_no=reference, claimant_name=name)
        for n, (_, reference, name) in enumerate(submissions)
    ]
    result = collect_rows(
        resolve_identities(
            make_df(spark, "claim_fields", rows),
            make_df(spark, "reference_policies", policies),
        )
    )

    identity_ids = {
        (row["reference_no"], row["claimant_name"]): row["identity_id"]
        for row in result
    }
    matches = {
        (person_id, identity_ids[reference, name])
        for person_id, reference, name in submissions
    }
    assert len({identity_id for _, identity_id in matches}) == len(
        matches
    ), "two people share an identity"
    assert len(matches) <= 1.05 * len(people)
