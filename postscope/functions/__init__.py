"""Column-level building blocks: missing-value markers, text patterns and logits."""
