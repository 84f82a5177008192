"""Match evaluation against ground truth, and distance statistics for threshold tuning."""
