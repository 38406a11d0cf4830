"""The daily job and its variants, composed from the operators."""

from order_advisor.plans.daily import DailyRun

__all__ = ["DailyRun"]
