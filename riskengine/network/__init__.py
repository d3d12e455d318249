"""Network analysis: detect patterns that are only visible across multiple accounts or banks."""
