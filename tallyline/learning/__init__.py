"""Models that help staff prioritise manual review. They never create postings."""
