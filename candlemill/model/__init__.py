"""The classifier: training windows, scaling, distributed fitting, scoring and evaluation."""
