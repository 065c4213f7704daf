"""Jobs that flag resubmissions, run policy checks and adjudicate claims."""
