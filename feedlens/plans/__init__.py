"""Query plans: detail views, feedback correlation, reports and checks."""
