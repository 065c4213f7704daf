"""Tests for claim parsing and adjudication under both profiles, using hand-computed expected results."""

import hashlib

import pytest

from claimledger import LENIENT, STRICT
from claimledger.operators.fields import parse_claims, with_content_key
from claimledger.operators.reconcile import adjudicate_claims
from tests.helpers import by, claim, make_df, policy

BOTH_PROFILES = pytest.mark.parametrize(
    "profile", [STRICT, LENIENT], ids=["strict", "lenient"]
)


def build_form_text(
    reference="POL-1", name="Mira Voss", date="2026-05-12", amount="$1,200.00"
) -> str:
    return (
        f"Reference Number: {reference}\nClaimant Name:\n{name}\nClaim Date: {date}\n"
        f"Claim Amount: {amount}\nReason for Claim: Hail \n"
    )


def parse_texts(spark, texts, profile):
    rows = [
        {**claim(submission_id), "raw_text": text}
        for submission_id, text in enumerate(texts)
    ]
    return parse_claims(make_df(spark, "claim_texts", rows), profile)


@BOTH_PROFILES
def test_adjudication_assigns_each_reason_code(spark, profile):
    policies = [
        policy(1),
        policy(2, policyholder="Ane Ulm", coverage_limit=10000.0),
        policy(
            3, policyholder="Jon Eske", coverage_limit=25000.0, policy_status="Expired"
        ),
    ]
    texts = [
        build_form_text(),
        build_form_text("POL-2", "Ane Ulm", amount="$15,000.00"),
        build_form_text("POL-999", "Bo Lind", amount="$5,000.00"),
        build_form_text(name="Eva Rask", amount="$450.00"),
        build_form_text("POL-3", "Jon Eske", amount="$3,500.00"),
        build_form_text(),
    ]
    verdicts_df = adjudicate_claims(
        parse_texts(spark, texts, profile),
        make_df(spark, "reference_policies", policies),
        profile,
    )
    assert by(verdicts_df, "submission_id", "reason_code", "amount_difference") == {
        0: ("OK", -3800.0),
        1: ("OVER_LIMIT", 5000.0),
        2: ("POLICY_NOT_FOUND", None if profile is STRICT else 0.0),
        3: ("NAME_MISMATCH", -4550.0),
        4: ("POLICY_INACTIVE", -21500.0),
        5: ("DUPLICATE", -3800.0),
    }
    assert by(verdicts_df, "submission_id", "claim_status", "rejection_reason")[1] == (
        (
            "REJECTED - COVERAGE EXCEEDED",
            "Claim amount exceeds the policy coverage limit.",
        )
        if profile is STRICT
        else (
            "REJECTED",
            "Claim amount $15,000.00 exceeds policy limit of $10,000.00 (Diff: $5,000.00).",
        )
    )


# Each case is (input text, field name, expected strict value, expected lenient value).
PARSING_CASES = [
    (build_form_text(amount="12.5"), "claim_amount", 12.5, 12.0),
    (build_form_text(amount="$1,200.00."), "claim_amount", None, 1200.0),
    (build_form_text(amount="1.200,00"), "claim_amount", 1.2, 1.2),
    (build_form_text(amount=", to follow"), "claim_amount", None, None),
    (build_form_text(amount="USD 80.00"), "claim_amount", None, None),
    (build_form_text(date="12/05/2026"), "claim_date", "12", "12/05/2026"),
    ("Date: 01/02/2026\nSent Date: 2026-03-04", "claim_date", "", "2026-03-04"),
    (
        build_form_text(name="pat o'neil-ray"),
        "claimant_name",
        "Pat O'neil-ray",
        "Pat O'Neil-Ray",
    ),
    (build_form_text(name="José Ruiz"), "claimant_name", "Jos", "Jos"),
    (build_form_text(name=""), "claimant_name", "Claim Date", "Claim Date"),
    (
        "Agent Name: Bo Lind\n" + build_form_text(),
        "claimant_name",
        "Mira Voss",
        "Bo Lind",
    ),
    ("Ref: POL-1", "reference_no", "", None),
    ("REFERENCE  no :\n pol-1 (old)", "reference_no", "POL-1", "POL-1"),
    (build_form_text(), "claim_reason", "Hail ", "Hail"),
    ("x" * 2_000_000 + build_form_text(), "claim_amount", 1200.0, 1200.0),
    (None, "has_key", False, False),
]


@BOTH_PROFILES
def test_field_parsing_edge_cases(spark, profile):
    rows = by(
        parse_texts(spark, [text for text, *_ in PARSING_CASES], profile).drop(
            "raw_text"
        ),
        "submission_id",
    )
    assert [
        rows[submission_id][field]
        for submission_id, (_, field, *_) in enumerate(PARSING_CASES)
    ] == [
        strict if profile is STRICT else lenient
        for *_, strict, lenient in PARSING_CASES
    ]


@BOTH_PROFILES
def test_surrogate_key_is_sha256_of_normalized_key_text(spark, profile):
    expected_amounts = {1200.0: ("1200.0",) * 2, 0.0: ("0.0", ""), None: ("", "")}
    expected_amounts |= {1e7: ("1.0E7", "10000000.0"), 0.0005: ("5.0E-4", "0.0005")}
    claims = [
        claim(n, claim_amount=amount, claimant_name=" mIRA voss")
        for n, amount in enumerate(expected_amounts)
    ]
    keyed_df = with_content_key(make_df(spark, "claim_fields", claims), profile)
    for amount, (key_text, key) in by(
        keyed_df, "claim_amount", "key_text", "surrogate_key"
    ).items():
        strict, lenient = expected_amounts[amount]
        name, amount_text = (
            ("Mira Voss", strict) if profile is STRICT else ("mira voss", lenient)
        )
        assert key_text == f"POL-1||{name}||2026-02-12||{amount_text}"
        assert key == hashlib.sha256(key_text.encode()).hexdigest()


# Each case is (claim overrides, policy overrides, strict reason code, lenient reason code).
# With no overrides, the claim is approved.
VALIDATION_CASES = [
    ({"claim_amount": 5000.0}, {}, "OK", "OK"),
    ({"claim_amount": 5000.01}, {}, "OVER_LIMIT", "OVER_LIMIT"),
    ({"claim_amount": None}, {}, "OK", "OK"),
    ({"claimant_name": None}, {}, "NAME_MISMATCH", "NAME_MISMATCH"),
    ({"claimant_name": "Mira Voss\t"}, {}, "NAME_MISMATCH", "OK"),
    ({}, {"policy_status": "active"}, "POLICY_INACTIVE", "OK"),
    ({}, {"policy_status": ""}, "OK", "POLICY_INACTIVE"),
    ({}, {"coverage_limit": None}, "OK", "OVER_LIMIT"),
    ({}, {"policyholder": ""}, "POLICY_NOT_FOUND", "NAME_MISMATCH"),
    ({"reference_no": "POL-X"}, {"reference_no": "pol-x"}, "POLICY_NOT_FOUND", "OK"),
    (
        {"reference_no": ""},
        {"reference_no": ""},
        "POLICY_NOT_FOUND",
        "POLICY_NOT_FOUND",
    ),
    (
        {"claimant_name": "Bo", "claim_amount": 9e3},
        {"policy_status": "Expired"},
        *["POLICY_INACTIVE"] * 2,
    ),
]


@BOTH_PROFILES
def test_validation_rule_edge_cases(spark, profile):
    claims = [
        {**claim(n, reference_no=f"POL-{n}"), **case[0]}
        for n, case in enumerate(VALIDATION_CASES)
    ]
    policies_df = make_df(
        spark,
        "reference_policies",
        [policy(n, **case[1]) for n, case in enumerate(VALIDATION_CASES)],
    )
    verdicts_df = adjudicate_claims(
        with_content_key(make_df(spark, "claim_fields", claims), profile),
        policies_df,
        profile,
    )
    assert by(verdicts_df, "submission_id", "reason_code") == {
        n: strict if profile is STRICT else lenient
        for n, (*_, strict, lenient) in enumerate(VALIDATION_CASES)
    }


@BOTH_PROFILES
def test_handles_duplicate_claims_blank_forms_and_duplicate_policies(spark, profile):
    null_fields = dict.fromkeys(
        ["reference_no", "claimant_name", "claim_date", "claim_amount"]
    )
    claims = [
        claim(4, claim_reason="Another story"),
        claim(3, reference_no="pol-1", claimant_name="MIRA VOSS"),
        claim(1),
        claim(1),
        claim(5, **null_fields),
        claim(6, **null_fields),
    ]
    policies_df = make_df(
        spark,
        "reference_policies",
        [policy(7, reference_no="POL-1", policy_status="Expired"), policy()],
    )
    verdicts_df = adjudicate_claims(
        with_content_key(make_df(spark, "claim_fields", claims), profile),
        policies_df,
        profile,
    )
    assert by(verdicts_df, "submission_id", "reason_code") == {
        1: "OK",
        3: "DUPLICATE",
        4: "DUPLICATE",
        5: "POLICY_NOT_FOUND",
        6: "POLICY_NOT_FOUND",
    }
