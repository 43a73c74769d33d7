"""Declarative preprocessing configuration for a table's columns."""

from __future__ import annotations

from collections.abc import Callable, Mapping
from dataclasses import dataclass, field
from enum import Enum, auto

from pyspark.sql import Column

from deckwash.operators.outliers import EXTREME_IQR_MULTIPLIER


class Duplicates(Enum):
    """Strategy for identifying duplicate rows.

    Use ``SAME_ID`` when the source guarantees that rows with the same id are identical. It then
    gives the same result as ``EQUAL_ROWS`` without shuffling unused columns.
    """

    EQUAL_ROWS = auto()
    SAME_ID = auto()
    NONE = auto()


@dataclass(frozen=True)
class GroupSize:
    """A feature that stores the record count per ``key`` in the column ``name``.

    ``shares`` maps each output column to the column that is divided by the group size.
    """

    key: str
    name: str
    shares: Mapping[str, str] = field(default_factory=dict)

    @property
    def outputs(self) -> tuple[str, ...]:
        """The names of the output columns."""
        return self.name, *self.shares


@dataclass(frozen=True, kw_only=True)
class Recipe:
    """Column roles and preprocessing settings, listed in pipeline order.

    Attributes:
        id_column: Identifies an output row. It is passed through and not used as a feature.
        target: The label column, also passed through. It may be absent at inference time.
        row_features: Builds the row-level feature expressions. They are added, or replace
            columns of the same name, before deduplication.
        duplicates: The deduplication strategy.
        group_size: The feature that counts records per group.
        derived_order: Optional order of the derived columns in the feature table.
        median_fills: Maps a numeric column to the grouping keys for median imputation.
            Without keys, the global median is used.
        mode_fills: The categorical columns to impute with their mode.
        tally_fills: Whether to fit imputation values from counts of value combinations. This
            saves several passes on low-cardinality data such as ages, with identical results.
        screened: The numeric columns used for outlier removal.
        outlier_multiplier: The IQR multiplier for the outlier fences, or None to keep all rows.
        features: The columns of the cleaned table after id and target.
        categories: The features that are one-hot encoded.
        scaled: The features that are standardized. All others pass through unchanged.
        notes: Notes to include in the imputation details.
    """

    id_column: str
    target: str | None = None
    row_features: Callable[[], Mapping[str, Column]] = dict
    duplicates: Duplicates = Duplicates.EQUAL_ROWS
    group_size: GroupSize | None = None
    derived_order: tuple[str, ...] = ()
    median_fills: Mapping[str, tuple[str, ...]] = field(default_factory=dict)
    mode_fills: tuple[str, ...] = ()
    tally_fills: bool = False
    screened: tuple[str, ...] = ()
    outlier_multiplier: float | None = EXTREME_IQR_MULTIPLIER
    features: tuple[str, ...]
    categories: tuple[str, ...] = ()
    scaled: tuple[str, ...] = ()
    notes: Mapping[str, str] = field(default_factory=dict)

    def __post_init__(self) -> None:
        if unknown := sorted({*self.categories, *self.scaled} - set(self.features)):
            raise ValueError(
                f"Only features can be encoded or scaled, not {', '.join(unknown)}."
            )
        if overlap := sorted(set(self.categories) & set(self.scaled)):
            raise ValueError(f"A category cannot be scaled: {', '.join(overlap)}.")
        if leaked := sorted({self.id_column, self.target} & set(self.features)):
            raise ValueError(
                f"The id and the target cannot be features: {', '.join(leaked)}."
            )

    @property
    def cleaned_columns(self) -> tuple[str, ...]:
        """The columns of the cleaned table."""
        return self.id_column, *([self.target] if self.target else []), *self.features

    @property
    def numeric_features(self) -> tuple[str, ...]:
        """The features that are not one-hot encoded."""
        return tuple(name for name in self.features if name not in self.categories)

    @property
    def filled(self) -> tuple[str, ...]:
        """The columns whose missing values are imputed."""
        return *self.median_fills, *self.mode_fills

    @property
    def median_keys(self) -> tuple[str, ...]:
        """The distinct grouping keys used for median imputation."""
        return tuple(
            dict.fromkeys(key for keys in self.median_fills.values() for key in keys)
        )

    @property
    def model_inputs(self) -> frozenset[str]:
        """Every column that the model table depends on once row-level features are derived."""
        group = self.group_size
        group_columns = (group.key, *group.shares.values()) if group else ()
        return frozenset(
            (*self.cleaned_columns, *self.screened, *self.median_keys, *group_columns)
        )
