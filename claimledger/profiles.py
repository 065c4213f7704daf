"""The two rule sets for parsing claims, building content keys and adjudicating.

The streaming job uses `STRICT` and the claims desk uses `LENIENT`. They produce different
content keys, so a verdict store must not mix profiles.
"""

from abc import ABC, abstractmethod
from collections.abc import Mapping
from typing import ClassVar, NamedTuple

from pyspark.sql import Column
from pyspark.sql.functions import col, initcap, lower, trim, upper, when

from claimledger.functions.money import plain_decimal
from claimledger.functions.text import (
    normalize_text,
    empty_to_null,
    fill_null,
    strip,
    title_case,
)

# Claim statuses, as stored in Gold and shown to auditors.
APPROVED = "APPROVED"
REJECTED = "REJECTED"
FLAGGED = "FLAGGED - DUPLICATE (UNDER REVIEW)"
POLICY_NOT_FOUND = "REJECTED - POLICY NOT FOUND"
POLICY_EXPIRED = "REJECTED - POLICY EXPIRED"
CLAIMANT_MISMATCH = "REJECTED - CLAIMANT MISMATCH"
COVERAGE_EXCEEDED = "REJECTED - COVERAGE EXCEEDED"


class Outcome(NamedTuple):
    """The claim status and explanation for a reason code."""

    status: str
    reason: str


class Profile(ABC):
    """Base class for rule sets. Subclass it to parse or adjudicate another type of claim form."""

    # Case-insensitive regexes for each claim field, tried in order. Group 1 captures the value.
    patterns: ClassVar[Mapping[str, tuple[str, ...]]]
    outcomes: ClassVar[Mapping[str, Outcome]]

    @abstractmethod
    def cleaned_fields(self) -> dict[str, Column]:
        """Return expressions that normalize a claim's text fields for Silver."""

    @abstractmethod
    def key_parts(self) -> list[Column]:
        """Return a cleaned claim's reference, name, date and amount as key strings ('' if missing)."""

    @abstractmethod
    def policy_columns(self) -> dict[str, Column]:
        """Return expressions for the policy join key, `reference_no`, and the four `_db` columns."""

    @abstractmethod
    def checks(self) -> dict[str, Column]:
        """Return the name, status and limit checks for a claim joined to its policy."""


class StrictProfile(Profile):
    """Rule set that requires full labels and exact policy keys, and leaves unknown check results null."""

    # Regexes matching each form label and its value.
    patterns = {
        "reference_no": (r"Reference\s*(?:No|Number)?\s*:\s*([A-Z0-9-]+)",),
        "claimant_name": (r"Claimant\s*(?:Name)?\s*:\s*([A-Z \t.'-]+)",),
        "claim_date": (r"Claim\s*Date\s*:\s*([\d-]+)",),
        "claim_amount": (r"Claim\s*Amount\s*:\s*\$?([\d,.]+)",),
        "claim_reason": (r"Reason\s*(?:for\s*Claim)?\s*:\s*([^\n]+)",),
    }
    # Status and message for each reason code.
    outcomes = {
        "DUPLICATE": Outcome(
            FLAGGED, "Duplicate claim with identical details detected."
        ),
        "POLICY_NOT_FOUND": Outcome(
            POLICY_NOT_FOUND, "Reference policy number not found in reference database."
        ),
        "POLICY_INACTIVE": Outcome(
            POLICY_EXPIRED, "Target policy is inactive or expired."
        ),
        "NAME_MISMATCH": Outcome(
            CLAIMANT_MISMATCH, "Claimant name does not match policy owner."
        ),
        "OVER_LIMIT": Outcome(
            COVERAGE_EXCEEDED, "Claim amount exceeds the policy coverage limit."
        ),
        "OK": Outcome(
            APPROVED, "All validations passed. Policy matches and coverage approved."
        ),
    }

    def cleaned_fields(self) -> dict[str, Column]:
        return {
            "reference_no": upper(trim(fill_null("reference_no", ""))),
            "claimant_name": initcap(trim(fill_null("claimant_name", ""))),
            "claim_date": fill_null("claim_date", ""),
            "claim_reason": fill_null("claim_reason", ""),
        }

    def key_parts(self) -> list[Column]:
        amount = fill_null(col("claim_amount").cast("string"), "")
        return [col("reference_no"), col("claimant_name"), col("claim_date"), amount]

    def policy_columns(self) -> dict[str, Column]:
        return {
            "reference_no": col("reference_no"),
            "policyholder_db": empty_to_null("policyholder"),
            "policy_type_db": empty_to_null("policy_type"),
            "policy_status_db": empty_to_null("policy_status"),
            "coverage_limit_db": col("coverage_limit"),
        }

    def checks(self) -> dict[str, Column]:
        claimant = lower(trim("claimant_name"))
        policyholder = lower(trim("policyholder_db"))
        amount = col("claim_amount")
        limit = col("coverage_limit_db")
        return {
            "is_name_matched": claimant == policyholder,
            "is_policy_active": col("policy_status_db") == "Active",
            "is_limit_exceeded": amount > limit,
            "amount_difference": amount - limit,
        }


class LenientProfile(Profile):
    """Rule set that also accepts short labels and slash-separated dates.

    Matching ignores case and surrounding whitespace, and check results are never null.
    """

    # Regexes matching each form label and its value.
    patterns = {
        "reference_no": StrictProfile.patterns["reference_no"],
        "claimant_name": (r"(?:Claimant\s*(?:Name)?|Name)\s*:\s*([A-Z \t.'-]+)",),
        "claim_date": (
            r"Date\s*:\s*(\d{4}-\d\d-\d\d)",
            r"Date\s*:\s*(\d\d/\d\d/\d{4})",
        ),
        "claim_amount": (r"Amount\s*:\s*\$?([\d,]+(?:\.\d\d)?)",),
        "claim_reason": StrictProfile.patterns["claim_reason"],
    }
    # Status and message for each reason code.
    outcomes = {
        "DUPLICATE": Outcome(
            FLAGGED, "This claim has identical details to an already processed claim."
        ),
        "POLICY_NOT_FOUND": Outcome(
            REJECTED,
            "Policy reference '{reference}' was not found in the reference policies database.",
        ),
        "POLICY_INACTIVE": Outcome(
            REJECTED, "Policy '{reference}' is expired or inactive (Status: {status})."
        ),
        "NAME_MISMATCH": Outcome(
            REJECTED,
            "Claimant name '{name}' does not match policyholder name '{holder}'.",
        ),
        "OVER_LIMIT": Outcome(
            REJECTED,
            "Claim amount {amount} exceeds policy limit of {limit} (Diff: {difference}).",
        ),
        "OK": Outcome(APPROVED, "Verification check successful. All criteria matched."),
    }

    def cleaned_fields(self) -> dict[str, Column]:
        return {
            "reference_no": normalize_text("reference_no"),
            "claimant_name": title_case(strip("claimant_name")),
            "claim_date": strip("claim_date"),
            "claim_reason": strip("claim_reason"),
        }

    def key_parts(self) -> list[Column]:
        amount = col("claim_amount")
        amount_text = when(amount != 0, plain_decimal(amount))
        parts = ["reference_no", lower("claimant_name"), "claim_date", amount_text]
        return [fill_null(part, "") for part in parts]

    def policy_columns(self) -> dict[str, Column]:
        return {
            "reference_no": normalize_text("reference_no"),
            "policyholder_db": fill_null("policyholder", ""),
            "policy_type_db": fill_null("policy_type", ""),
            "policy_status_db": fill_null("policy_status", ""),
            "coverage_limit_db": fill_null("coverage_limit", 0.0),
        }

    def checks(self) -> dict[str, Column]:
        claimant = lower("claimant_name")
        policyholder = lower(strip("policyholder_db"))
        amount = fill_null("claim_amount", 0.0)
        limit = col("coverage_limit_db")
        return {
            "is_name_matched": fill_null(claimant == policyholder, False),
            "is_policy_active": fill_null(
                lower(strip("policy_status_db")) == "active", False
            ),
            "is_limit_exceeded": fill_null(amount > limit, False),
            "amount_difference": fill_null(amount - limit, 0.0),
        }


STRICT = StrictProfile()
LENIENT = LenientProfile()
# Profiles a workspace can switch to, keyed by the name persisted in the workspace.
PROFILES = {"strict": STRICT, "lenient": LENIENT}
