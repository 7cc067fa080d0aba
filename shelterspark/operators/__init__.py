"""DataFrame -> DataFrame operators: cleaning, marts, scoring, scenarios and reports."""
