"""DataFrame-in, DataFrame-out transformations: staging rules, star schema,
quality checks, profiles, marts, rankings, market basket, dashboard views and
presentation tables."""
