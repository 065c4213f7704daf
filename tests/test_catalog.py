"""Check that docs/jobs.md lists every job with its docstring summary."""

from pathlib import Path

from claimledger.plans.catalog import discover_jobs


def test_every_job_is_documented():
    jobs_doc = (
        Path(__file__).parents[1].joinpath("docs/jobs.md").read_text(encoding="utf-8")
    )
    for name, job in discover_jobs().items():
        assert f"| `{name}` | {job.__doc__.splitlines()[0]} |" in jobs_doc
