"""Jobs that detect patterns the per-claim rules miss."""
