"""Domain queries: enrichment, indicators, reports, audits, network, models, publishing."""
