"""Store-level analyses: NPS trends, peer comparisons and response bias."""
