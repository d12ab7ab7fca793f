"""Keyword co-occurrence in titles: pairs, frequent itemsets and the co-occurrence graph."""
