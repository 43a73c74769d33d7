"""Profile, clean and encode raw tables into model-ready datasets with Spark."""

import sys

from pyspark import cloudpickle

from deckwash.operators.checks import ValidationError
from deckwash.plans.job import PreprocessingJob
from deckwash.plans.passengers import PASSENGER_RECIPE
from deckwash.plans.per_source import prepare_each
from deckwash.plans.preparation import Preparation, prepare
from deckwash.plans.recipe import Duplicates, GroupSize, Recipe
from deckwash.plans.rules import FittedRules
from deckwash.session import build_session

# Pickle this package by value so executors need NumPy and Arrow installed, but not deckwash.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

__all__ = [
    "PASSENGER_RECIPE",
    "Duplicates",
    "FittedRules",
    "GroupSize",
    "Preparation",
    "PreprocessingJob",
    "Recipe",
    "ValidationError",
    "build_session",
    "prepare",
    "prepare_each",
]
