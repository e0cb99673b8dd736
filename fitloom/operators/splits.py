"""Deterministic data splits based on row IDs, independent of row order and partitioning."""

from collections.abc import Sequence
from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fitloom.functions.columns import ColumnOrName, column
from fitloom.functions.draws import uniform_draw
from fitloom.operators.joins import lookup
from fitloom.operators.ranking import with_position

SPLIT = "split"
TRAIN = "train"
VALID = "valid"
TEST = "test"


def get_split_name(is_holdout: Column, holdout_name: str = VALID) -> Column:
    """Return the `split` value: `holdout_name` where `is_holdout` is true, otherwise 'train'."""
    return F.when(is_holdout, holdout_name).otherwise(TRAIN)


def filter_training_rows(df: DataFrame) -> DataFrame:
    return df.filter(F.col(SPLIT) == TRAIN)


def filter_holdout_rows(df: DataFrame) -> DataFrame:
    return df.filter(F.col(SPLIT) != TRAIN)


def ceil_fraction(n: ColumnOrName, fraction: float) -> Column:
    """Compute ceil(n * fraction) with integer arithmetic, since 100 * 0.07 > 7 in floating point."""
    ratio = Fraction(str(fraction))
    return _integer_divide(
        column(n) * ratio.numerator + ratio.denominator - 1, ratio.denominator
    )


def _integer_divide(dividend: Column, divisor: Column | int) -> Column:
    return F.call_function("div", dividend.cast("long"), F.lit(divisor).cast("long"))


def random_sort_key(id_col: str, seed: int = 0) -> Column:
    """Return a unique sort key that orders rows pseudorandomly."""
    random_value = uniform_draw(id_col, seed=seed)
    return F.struct(random_value.alias("draw"), column(id_col).alias("id"))


def shuffle(
    df: DataFrame, id_col: str, group_cols: Sequence[str] = (), seed: int = 0
) -> DataFrame:
    """Add a random `position` within each group, the `group_size`, and the uniform sample `u`."""
    randomized_df = df.withColumn("u", uniform_draw(id_col, seed=seed))
    return with_position(randomized_df, ["u", id_col], group_cols)


def split_random(
    df: DataFrame, id_col: str, holdout: float = 0.25, seed: int = 0
) -> DataFrame:
    """Hold out each row with probability `holdout`. Does not require a shuffle."""
    return df.withColumn(
        SPLIT, get_split_name(uniform_draw(id_col, seed=seed) < holdout)
    )


def split_grouped(
    df: DataFrame, group_col: str, holdout: float = 0.25, seed: int = 0
) -> DataFrame:
    """Hold out entire groups to prevent leakage between the training and validation sets."""
    return split_random(df, group_col, holdout, seed)


def split_stratified(
    df: DataFrame, id_col: str, label_col: str, holdout: float = 0.25, seed: int = 0
) -> DataFrame:
    """Hold out exactly the `holdout` fraction of each class, rounded up. Drops unlabeled rows.

    Only IDs and labels are sorted, to find the sort key of each class's last holdout row. The full
    rows are then compared against that cutoff without being shuffled.
    """
    labeled_df = df.filter(column(label_col).isNotNull())
    ranked_df = shuffle(
        labeled_df.select(column(id_col), column(label_col)), id_col, [label_col], seed
    )
    sort_key = random_sort_key(id_col, seed)
    cutoffs_df = ranked_df.filter(
        F.col("position") == ceil_fraction("group_size", holdout) - 1
    ).select(column(label_col), sort_key.alias("_limit"))
    return lookup(labeled_df, cutoffs_df, [label_col], row_id=[id_col]).select(
        *map(column, df.columns),
        get_split_name(sort_key <= F.col("_limit")).alias(SPLIT)
    )


def split_by_position(
    df: DataFrame, id_col: str, train_fraction: float, seed: int = 0
) -> DataFrame:
    """Order rows randomly and train on the first `train_fraction`, rounded to the nearest row."""
    ratio = Fraction(str(train_fraction))
    n_train = _integer_divide(
        F.col("group_size") * (2 * ratio.numerator) + ratio.denominator,
        2 * ratio.denominator,
    )
    return shuffle(df, id_col, seed=seed).select(
        *map(column, df.columns),
        get_split_name(F.col("position") >= n_train).alias(SPLIT)
    )


def assign_folds(df: DataFrame, order_by: Sequence[str], k: int) -> DataFrame:
    """Assign ordered rows to `k` contiguous, 0-based folds. The first n mod k get an extra row."""
    position = F.col("position")
    fold_size = _integer_divide(F.col("group_size"), k)
    remainder = F.col("group_size") % k
    fold = F.when(
        position < remainder * (fold_size + 1), _integer_divide(position, fold_size + 1)
    ).otherwise(_integer_divide(position - remainder, fold_size))
    return with_position(df, order_by).select(
        *map(column, df.columns), fold.cast("int").alias("fold")
    )
