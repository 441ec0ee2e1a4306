"""Dataset preparation: train/test splits, class labels and feature space sizing."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import expr

# Temporal split: train on older movies and evaluate on newer ones, matching how the models are used.
FIRST_TEST_YEAR = 2015

# A model has one weight per class and feature, and must fit in each executor's memory.
MAX_WEIGHTS = 1 << 23
_MOST_FEATURES, _FEWEST_FEATURES = 1 << 20, 1 << 7
MAX_CLASSES = MAX_WEIGHTS // _FEWEST_FEATURES


def split(is_labelled: str, held_out: str = f"year >= {FIRST_TEST_YEAR}") -> Column:
    """Assign each row to a split based on two SQL conditions.

    Rows are ``unknown`` unless ``is_labelled`` is true, then ``test`` if ``held_out`` is true and ``train`` otherwise.
    """
    return expr(
        f"CASE WHEN ({is_labelled}) IS NOT TRUE THEN 'unknown' WHEN {held_out} THEN 'test' ELSE 'train' END"
    )


def collect_classes(df: DataFrame, label_col: str) -> list:
    """Collect the distinct labels in ascending order. Raises ``ValueError`` if there are more than :data:`MAX_CLASSES`."""
    rows = df.select(label_col).distinct().orderBy(label_col).take(MAX_CLASSES + 1)
    if len(rows) > MAX_CLASSES:
        raise ValueError(
            f"{label_col} has more than {MAX_CLASSES} values, which is too many for a model"
        )
    return [row[label_col] for row in rows]


def choose_num_features(num_classes: int) -> int:
    """Return a hash bucket count that keeps a model with ``num_classes`` classes within :data:`MAX_WEIGHTS`."""
    return min(MAX_WEIGHTS // num_classes, _MOST_FEATURES)
