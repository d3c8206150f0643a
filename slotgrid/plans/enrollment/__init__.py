"""Seminar sign-ups: the enrollment report, table maintenance, and supplementary metrics."""
