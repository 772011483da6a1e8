"""Timekeeping: schedule adherence, roster coverage and payroll metrics."""
