"""The sample schema the engine works with.

A cytology sample has an integer id, nine graded cell features (1..10) and a
class label, 2 (benign) or 4 (malignant). Every operator takes the column names
from here, so a caller with a different labelled table can pass its own
``Spec`` instead.
"""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass, field

# Canonical columns of a delivered file, in header order. A header cell named
# col_N is the column at index N of this list.
CANONICAL_COLUMNS = (
    "id",
    "clump_thickness",
    "uniformity_cell_size",
    "uniformity_cell_shape",
    "marginal_adhesion",
    "single_epithelial_cell_size",
    "bare_nuclei",
    "bland_chromatin",
    "normal_nucleoli",
    "mitoses",
    "class",
)

# The nine features, in the order every feature vector uses.
FEATURES = CANONICAL_COLUMNS[1:10]

# Accepted header spellings per canonical column, after trimming, lower-casing
# and turning spaces into underscores. Each canonical name also matches itself.
HEADER_SYNONYMS = {
    "id": ("sample_code_number", "sam!"),
    "clump_thickness": ("clump_thickness_ty",),
    "uniformity_cell_size": ("uniformity_of_cell_size", "uniformity_cellsize_xx", "uni!"),
    "uniformity_cell_shape": ("uniformity_of_cell_shape",),
    "marginal_adhesion": ("mar!",),
    "single_epithelial_cell_size": ("sin!",),
    "bare_nuclei": ("barenucleix_wrong",),
    "bland_chromatin": (),
    "normal_nucleoli": (),
    "mitoses": ("mit!",),
    "class": ("classtype_v1", "classtype"),
}

# Keys accepted in key-value records, tried in this order.
RECORD_ID_KEYS = ("id", "sample_code_number", "sample_id")
RECORD_CLASS_KEYS = ("class", "tumor_class", "classtype", "classtype_v1")

# Delivered file formats by lower-cased extension.
DELIMITED_FORMATS = ("csv", "txt", "tsv")
WORKBOOK_FORMATS = ("xlsx",)
RECORD_FORMATS = ("json",)
SUPPORTED_FORMATS = DELIMITED_FORMATS + WORKBOOK_FORMATS + RECORD_FORMATS

BENIGN = 2
MALIGNANT = 4

# Metric names in report order.
METRICS = ("accuracy", "error_rate", "sensitivity", "specificity", "geometric_mean", "auc")


@dataclass(frozen=True)
class Spec:
    """Names and value rules of a labelled sample table.

    A delivered class cell is trimmed and lower-cased. It gives the label of the
    class_words entry it equals, else of the class_parts entry it holds, else of
    the class_numbers entry it is a plain number for.
    """

    id: str = "sample_id"
    label: str = "label"
    features: tuple[str, ...] = FEATURES
    low: int = 1
    high: int = 10
    classes: tuple[int, ...] = (BENIGN, MALIGNANT)
    positive: int = MALIGNANT
    extra: tuple[str, ...] = field(default_factory=tuple)
    class_words: Mapping[str, int] = field(default_factory=lambda: {"benign": BENIGN})
    class_parts: Mapping[str, int] = field(default_factory=lambda: {"malignant": MALIGNANT, "maligant": MALIGNANT})
    class_numbers: Mapping[int, int] = field(default_factory=lambda: {BENIGN: BENIGN, MALIGNANT: MALIGNANT})

    @property
    def columns(self) -> tuple[str, ...]:
        """The columns that a delivered file must have."""
        return ("id", *self.features, "class")

    @property
    def sample_columns(self) -> list[str]:
        """The columns of a clean sample."""
        return ["id", *self.features, "label"]


SAMPLES = Spec()
