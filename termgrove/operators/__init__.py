"""Distributed operators: tokenizing, weighting, searching, statistics, evaluation."""
