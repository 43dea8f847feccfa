"""Operators for preparing training text: each module holds one operator and the job that runs it over ``documents``."""
