"""Lazy DataFrame operators: cleaning, features, profiling, metrics and more."""
