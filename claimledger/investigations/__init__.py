"""Cross-claim analysis to detect amended claims, split losses, fraud rings and aliases."""
