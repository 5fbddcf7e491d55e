"""DataFrame-in, DataFrame-out operators of the payout analysis."""
