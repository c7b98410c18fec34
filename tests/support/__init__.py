"""Test data builders, brute-force reference implementations of the jobs, and comparison helpers."""
