"""Ground-truth labels, with training set selection and accuracy evaluation on the held-out set."""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count_if,
    desc,
    struct,
    try_divide,
    when,
    zeroifnull,
)

from tallyweave.functions.columns import total


@dataclass(frozen=True)
class Labels:
    """A table with one row per `key`, a nullable `label` and a `held_out` flag."""

    rows: DataFrame
    key: str
    label: str

    def training(self, items: DataFrame) -> DataFrame:
        """Return the key and `label` of the `items` that are labelled and not held out."""
        train = self.rows.filter(col(self.label).isNotNull() & ~col("held_out"))
        return train.select(self.key, col(self.label).alias("label")).join(
            items.select(self.key), self.key, "semi"
        )

    def commonest(self, items: DataFrame) -> str | None:
        """Return the most frequent training label among `items` (the smallest on a tie), or None if there is none."""
        top_row = (
            self.training(items)
            .groupBy("label")
            .count()
            .orderBy(desc("count"), "label")
            .first()
        )
        return top_row["label"] if top_row else None

    def accuracy(self, predictions: DataFrame, prediction_col: str) -> DataFrame:
        """Return one row with the `test_items` count, test `accuracy` and majority-class `baseline_accuracy`."""
        label = col(self.label)
        is_test = col("held_out")
        label_counts = (
            predictions.join(self.rows.filter(label.isNotNull()), self.key)
            .groupBy(label)
            .agg(
                count_if(~is_test).alias("trained"),
                count_if(is_test).alias("tested"),
                count_if(is_test & (label == col(prediction_col))).alias("right"),
            )
        )
        majority_class = F.min(
            when(col("trained") > 0, struct(-col("trained"), label, "tested"))
        )
        return label_counts.agg(
            total("tested").alias("test_items"),
            try_divide(total("right"), total("tested")).alias("accuracy"),
            try_divide(zeroifnull(majority_class["tested"]), total("tested")).alias(
                "baseline_accuracy"
            ),
        )
