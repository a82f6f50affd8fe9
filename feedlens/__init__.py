"""feedlens: Spark jobs for analysing user feedback on a BI assistant.

Raw diagnostic log lines (one JSON document each) are flattened into typed
detail rows, votes are classified, linked to the request they answer and to
the logical SQL the assistant most recently generated for the same user, and
summarised into reports.  Everything is expressed as DataFrame -> DataFrame
functions so Catalyst plans the work and it scales with the cluster.
"""

__all__ = ["functions", "operators", "plans", "sources", "streaming"]
