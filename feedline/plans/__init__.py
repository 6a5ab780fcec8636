"""Whole plans: batch reports and jobs over captured topic tables."""
