"""DataFrame-to-DataFrame operators: periods, visibility, categories, duplicates, as-of snapshots,
criteria, reports, histories, checks, graph components, near duplicates and the engagement model."""
