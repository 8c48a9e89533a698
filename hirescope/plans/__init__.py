"""Compositions of operators: the analysis tables, the runnable jobs and the writers."""
