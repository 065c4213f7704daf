"""Jobs for the review workflow: quarantine, overrides, archiving and auditor workload."""
