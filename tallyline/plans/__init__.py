"""Query patterns that keep joins, ordered scans and graph traversals parallel under key skew."""
