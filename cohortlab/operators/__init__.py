"""DataFrame-in, DataFrame-out operators for cohort analytics and classification."""
