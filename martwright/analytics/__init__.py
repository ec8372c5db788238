"""Advanced analytics: cohorts, logistics, catalogue, market baskets, approximate aggregates and city names."""
