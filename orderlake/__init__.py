"""orderlake: validation, gating and daily KPIs for retail order feeds, as Spark jobs."""
