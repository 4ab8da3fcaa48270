"""What single attributes of a listing add to its price when the others are held equal."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def _determinant(m: list[list[Column]]) -> Column:
    (a, b, c), (d, e, f), (g, h, i) = m
    return a * (e * i - f * h) - b * (d * i - f * g) + c * (d * h - e * g)


def attribute_price_premiums(df: DataFrame) -> DataFrame:
    """What New condition, free shipping and a US seller each add to a category's prices, as fractions.

    Least squares of the logarithm of the price on the three marks. Rows with
    the same marks count through their number and their sum alone, so at most
    eight rows per category are left after the first aggregation. All premiums
    are null when the marks that occur don't determine every coefficient.
    """
    marks = {
        "new": F.col("condition") == "New",
        "free_shipping": F.col("shipping_cost") == 0,
        "us": F.col("seller_location") == "US",
    }
    cells = (
        df.where("price > 0")
        .select("category", F.log(F.col("price").cast("double")).alias("y"),
                *[F.coalesce(mark, F.lit(False)).cast("int").alias(name) for name, mark in marks.items()])
        .groupBy("category", *marks)
        .agg(F.count(F.lit(1)).alias("n"), F.sum("y").alias("y"))
    )

    def spread(weight: Column, left: Column, right: Column) -> Column:
        """The weighted sum of products less the product of sums, times the sum of weights."""
        return F.sum(weight) * F.sum(weight * left * right) - F.sum(weight * left) * F.sum(weight * right)

    one, n, mean = F.lit(1), F.col("n").cast("double"), F.col("y") / F.col("n")
    # Every combination of marks counted once: whole numbers, so a determinant of 0 is exact.
    occurring = _determinant([[spread(one, F.col(a), F.col(b)) for b in marks] for a in marks])
    weighted = [[spread(n, F.col(a), F.col(b)) / F.sum(n) for b in marks] for a in marks]
    prices = [spread(n, F.col(a), mean) / F.sum(n) for a in marks]

    def premium(j: int) -> Column:
        replaced = [[*row[:j], y, *row[j + 1 :]] for row, y in zip(weighted, prices, strict=True)]
        slope = F.try_divide(_determinant(replaced), _determinant(weighted))
        return F.when(occurring != 0, F.expm1(slope))

    return cells.groupBy("category").agg(
        F.sum("n").alias("rows"), *[premium(j).alias(f"{name}_premium") for j, name in enumerate(marks)]
    )
